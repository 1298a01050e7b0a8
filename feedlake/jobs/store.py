"""Ingestion tables stored under a common root directory."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.responses import ITEM_KEY
from feedlake.schemas import BOOLEAN, INT, LONG, POST, STRING, TIMESTAMP, struct_of
from feedlake.sources import upkeep
from feedlake.sources.catalogue import Catalogue, retention_cutoff
from feedlake.sources.day_table import DayTable
from feedlake.sources.keyed_table import KeyedTable

# Reads the current catalogue. It may prune to the given hours, as Catalogue.read does.
CatalogueReader = Callable[[set[int]], DataFrame]

CANDIDATE_KEY = ["response_id", "candidate_id"]
CANDIDATE_FIELDS = {
    "response_id": LONG,
    "candidate_id": STRING,
    "reasons": STRING,
    "requested_at": TIMESTAMP,
}

_REJECT = struct_of(
    response_id=LONG,
    instruction_no=INT,
    entry_no=INT,
    member_no=INT,
    reason=STRING,
    raw=STRING,
    received_at=TIMESTAMP,
)
_UNATTRIBUTED = struct_of(
    result_id=LONG, seq=INT, collector_id=LONG, received_at=TIMESTAMP, post=POST
)
_REQUEST = struct_of(**CANDIDATE_FIELDS, source_instance=STRING)


def request_table(spark: SparkSession, path: str) -> DayTable:
    """Return the request table of a ``WorkList``: every candidate, with the instance whose page produced it."""
    return DayTable(
        spark, path, _REQUEST, "requested_at", CANDIDATE_KEY, sort_by="candidate_id"
    )


class Store:
    """A directory of tables, each created on first write. Safe for concurrent runs.

    ``catalogue``
        Every sighting of a post.
    ``rejects``
        Records that could not be parsed.
    ``candidates``
        Every page's detail candidates, with the pending status assigned when the page was first ingested.
    ``unmatched``
        Pending candidates with no detail response yet. This is the collectors' work list.
    ``requests``
        Requests from instances that use a shared ``WorkList`` instead of running the ingestion cycle.
    ``unattributed``
        Posts from single results whose collector has no valid instance name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.catalogue = Catalogue(spark, f"{path}/catalogue")
        self.rejects = DayTable(
            spark, f"{path}/rejects", _REJECT, "received_at", ITEM_KEY
        )
        candidate_schema = struct_of(**CANDIDATE_FIELDS, is_pending=BOOLEAN)
        self.candidates = DayTable(
            spark, f"{path}/candidates", candidate_schema, "requested_at", CANDIDATE_KEY
        )
        self.unmatched = KeyedTable(
            spark, f"{path}/unmatched", struct_of(**CANDIDATE_FIELDS), CANDIDATE_KEY
        )
        self.requests = request_table(spark, f"{path}/requests")
        self.unattributed = DayTable(
            spark,
            f"{path}/unattributed",
            _UNATTRIBUTED,
            "received_at",
            ["result_id", "seq"],
        )

    def day_tables(self) -> dict[str, DayTable]:
        """Return the append-only tables by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, DayTable)
        }

    def compact(self, as_of: datetime) -> dict[str, upkeep.CompactionResult]:
        """Compact small files in every append-only table for the hours that have ended by ``as_of``."""
        return {
            name: upkeep.compact(table, as_of)
            for name, table in self.day_tables().items()
        }

    def apply_retention(self, as_of: datetime) -> dict[str, upkeep.ExpiryResult]:
        """Expire rows older than 30 days in every table and return the expired row counts per table."""
        cutoff = retention_cutoff(as_of)
        expired = {
            name: upkeep.expire(table, cutoff)
            for name, table in self.day_tables().items()
        }
        expired_unmatched = self.unmatched.delete_where(
            F.col("requested_at") < F.lit(cutoff)
        )
        return expired | {"unmatched": upkeep.ExpiryResult(retired=expired_unmatched)}

    def retired_files(self) -> list[str]:
        """List the files and directories that no table references any more."""
        retired = (
            path
            for table in self.day_tables().values()
            for path in upkeep.retired_files(table)
        )
        reservations = self.catalogue.reservations
        return [
            *retired,
            *reservations.shelves_before(reservations.last_version()),
            *self.unmatched.retired_files(),
        ]

    def abandoned_drafts(self, as_of: datetime) -> list[str]:
        """List uncommitted writes from runs killed long before ``as_of``. These were never visible to readers."""
        tables = [*self.day_tables().values(), self.unmatched]
        commit_logs = [
            self.catalogue.reservations,
            *(table.commits for table in tables),
        ]
        return [
            path
            for commit_log in commit_logs
            for path in commit_log.abandoned_drafts(as_of)
        ]
