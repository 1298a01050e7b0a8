"""``DayTable`` maintenance: compact the small files of closed hours and expire old rows.

Both operations can run concurrently with writers, readers, consumers and each other. Each stages its files and commits
atomically, so an interruption leaves the table unchanged. If another commit changes the same files first, it retries.
"""

import json
import posixpath
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import EPOCH, HOUR, as_utc
from feedlake.sources import files
from feedlake.sources.day_table import DayTable
from feedlake.sources.layout import Layout, count_by_hour, is_full
from feedlake.sources.snapshot import (
    APPENDED,
    MERGED,
    DataFile,
    Snapshot,
    data_files,
    to_mark,
)
from feedlake.sources.subscriptions import SUBSCRIBED_AT, Subscription


@dataclass(frozen=True)
class CompactionResult:
    """The number of ``rows`` rewritten, input files (``files_before``) and output files (``files_after``)."""

    rows: int = 0
    files_before: int = 0
    files_after: int = 0


@dataclass(frozen=True)
class ExpiryResult:
    """Counts of expired rows: physically ``deleted``, or ``retired`` (hidden from readers but still in storage)."""

    deleted: int = 0
    retired: int = 0


@dataclass(frozen=True)
class Backlog:
    """A consumer's ``unread`` file count, and how many of those have expired and are ``held`` only for consumers."""

    unread: int = 0
    held: int = 0


def _rewrite(
    table: DayTable, df: DataFrame, staging_dir: str, kind: str, **layout_options
) -> tuple[list[DataFile], int]:
    if not (counts := count_by_hour(df, table.time)):
        return [], 0
    layout = Layout(counts, **layout_options)
    written_files, metrics = table.write(
        table.lay_out(df, layout), layout, staging_dir, kind
    )
    return written_files, metrics["rows"]


def _find_fragmented_files(snapshot: Snapshot, open_from: int) -> set[DataFile]:
    """Return the small files that share a closed hour with another small file."""
    files_by_hour = defaultdict(list)
    for file in snapshot.files_of():
        for hour in file.hours:
            if hour is not None and hour < open_from and not is_full(file.rows):
                files_by_hour[hour].append(file)
    return {
        file
        for hour_files in files_by_hour.values()
        if len(hour_files) > 1
        for file in hour_files
    }


def compact(table: DayTable, as_of: datetime) -> CompactionResult:
    """Compact small files so that each hour closed by ``as_of`` has at most one. The data is unchanged.

    Full files are skipped, so a late row does not force a rewrite of a high-volume hour, and compaction is idempotent.
    Replaced files are retained for consumers and in-flight readers until their rows expire.
    """
    open_from = (as_utc(as_of) - EPOCH) // HOUR
    while input_files := _find_fragmented_files(table.snapshot(), open_from):
        with table.commits.draft() as staging_dir:
            output_files, row_count = _rewrite(
                table, table.scan(input_files), staging_dir, MERGED, open_from=open_from
            )

            def build_next_entry(latest: Snapshot) -> dict | None:
                return (
                    latest.next_entry(output_files, removed=list(input_files))
                    if input_files <= latest.files
                    else None
                )

            if table.commit(build_next_entry, staging_dir):
                return CompactionResult(row_count, len(input_files), len(output_files))
    return CompactionResult()


def _get_processed_files(spark: SparkSession, checkpoint: str) -> set[str]:
    """Return the names of the files in a streaming query's committed batches, according to its checkpoint."""
    batch_ids = [
        int(posixpath.basename(path))
        for path in files.find(spark, checkpoint, "commits/[0-9]*")
    ]
    source_logs = (
        files.read_text(spark, path)
        for path in files.find(spark, checkpoint, "sources/*/[0-9]*")
    )
    entries = (json.loads(line) for log in source_logs for line in log.splitlines()[1:])
    return {
        posixpath.basename(entry["path"])
        for entry in entries
        if entry["batchId"] <= max(batch_ids, default=-1)
    }


def _get_unread_files(
    table: DayTable, consumer: str, registration: dict, candidates: set[DataFile]
) -> set[DataFile]:
    """Return the candidate files that a consumer (a subscription or a stream) has yet to read."""
    if SUBSCRIBED_AT in registration:
        return Subscription(table, consumer).unread(
            candidates, registration[SUBSCRIBED_AT]
        )
    processed_names = _get_processed_files(table.spark, consumer)
    return {
        file
        for file in candidates
        if file.is_appended and posixpath.basename(file.name) not in processed_names
    }


def _get_fully_consumed_files(
    table: DayTable, snapshot: Snapshot, candidates: Iterable[DataFile]
) -> set[DataFile]:
    """Return the candidate files that no consumer still needs to read."""
    consumed_files = set(candidates)
    for consumer, registration in snapshot.followers.items() if consumed_files else ():
        consumed_files -= _get_unread_files(
            table, consumer, registration, consumed_files
        )
    return consumed_files


class RetentionPlan:
    """A plan to expire rows older than ``cutoff`` from the current snapshot. Rows with null timestamps never expire.

    Advancing the table's retention horizon hides the rows from all readers at once. A file is physically deleted only
    by the run that wrote it, and only after every consumer has read it. A partially expired file is first rewritten to
    keep its unexpired rows, unless the table has consumers, which would receive those rows twice.
    """

    def __init__(self, table: DayTable, cutoff: datetime):
        self.table, self.start = table, table.snapshot()
        self.cutoff = cutoff = max(as_utc(cutoff), self.start.horizon or as_utc(cutoff))
        owned = set(table.own_files())
        self.outlived = {file for file in self.start.files if file.ends_by(cutoff)}
        expiring = {
            file
            for file in owned & self.start.files
            if file.is_appended and file.starts_before(cutoff)
        }
        self.cut_down = set() if self.start.followers else expiring - self.outlived
        self.removable = self.cut_down | _get_fully_consumed_files(
            table, self.start, (file for file in owned if file.ends_by(cutoff))
        )
        self.removable |= owned & self.start.superseded

    def fates(self, *columns: Column) -> DataFrame:
        """Return ``columns`` for each expiring row, plus ``is_deleted``: true if deleted, false if only retired."""
        table = self.table
        time_col = F.col(self.table.time)
        affected = self.removable.union(
            file for file in self.start.files_of() if file.starts_before(self.cutoff)
        )
        scans = (
            table.scan(
                file
                for file in affected
                if (file in self.removable, file.is_appended)
                == (is_removable, is_original)
            )
            .select(
                F.struct(*table.key, time_col).alias("row"),
                F.struct(time_col, *columns).alias("shown"),
            )
            .withColumns(
                {"goes": F.lit(is_removable), "is_original": F.lit(is_original)}
            )
            for is_removable, is_original in product((False, True), repeat=2)
        )
        expired_df = reduce(DataFrame.unionByName, scans).filter(
            F.col("row")[table.time] < F.lit(self.cutoff)
        )
        outcomes_df = expired_df.groupBy("row", "shown").agg(
            (F.bool_and("goes") & F.bool_or("is_original")).alias("is_deleted")
        )
        return outcomes_df.select("shown.*", "is_deleted").filter(
            F.col("is_deleted") | table.not_before(self.start.horizon)
        )

    def _entry_after(
        self, latest: Snapshot, rewritten_files: list[DataFile]
    ) -> dict | None:
        is_metadata_unchanged = (latest.horizon, latest.followers) == (
            self.start.horizon,
            self.start.followers,
        )
        if (
            not is_metadata_unchanged
            or not self.outlived | self.cut_down <= latest.files
        ):
            return None
        superseded = self.cut_down.union(
            file for file in latest.superseded if not file.ends_by(self.cutoff)
        )
        changes = {
            "removed": list(self.outlived | self.cut_down),
            "superseded": list(superseded),
        }
        return latest.next_entry(
            rewritten_files, horizon=to_mark(self.cutoff), **changes
        )

    def apply(self) -> bool:
        """Execute the plan. Return False, leaving the table unchanged, if it conflicts with a concurrent commit."""
        table = self.table
        with table.commits.draft() as staging_dir:
            retained_df = table.scan(self.cut_down).filter(
                table.not_before(self.cutoff)
            )
            rewritten_files = (
                _rewrite(table, retained_df, staging_dir, APPENDED)[0]
                if self.cut_down
                else []
            )
            if not table.commit(
                lambda latest: self._entry_after(latest, rewritten_files), staging_dir
            ):
                return False
        for file in self.removable:
            files.remove_owned_path(table.spark, table.path_of(file))
            table.own_files().discard(file)
        return True


def expire(table: DayTable, cutoff: datetime) -> ExpiryResult:
    """Permanently expire rows older than ``cutoff``, as described in ``RetentionPlan``. See also ``retired_files``."""
    while True:
        plan = RetentionPlan(table, cutoff)
        result = ExpiryResult(
            *plan.fates()
            .agg(F.count_if("is_deleted"), F.count_if(~F.col("is_deleted")))
            .first()
        )
        if (
            result == ExpiryResult() and plan.removable <= plan.cut_down
        ) or plan.apply():
            return result


def _list_stored_files(table: DayTable) -> set[DataFile]:
    """Return every committed file that is still in storage, whether active or not."""
    existing = set(table.commits.find("[!_]*/part-*"))
    entries = (
        table.commits.entry(version) for version in {version for version, _ in existing}
    )
    return {
        file
        for entry in entries
        for file in data_files(entry["added"])
        if (file.version, file.name) in existing
    }


def get_backlogs(table: DayTable) -> dict[str, Backlog]:
    """Return each consumer's backlog. One whose ``held`` count only grows is abandoned; drop it with ``unfollow``."""
    snapshot, backlogs = table.snapshot(), {}
    stored_files = _list_stored_files(table) if snapshot.followers else set()
    for consumer, registration in sorted(snapshot.followers.items()):
        unread = _get_unread_files(table, consumer, registration, stored_files)
        backlogs[consumer] = Backlog(
            len(unread), sum(file.ends_by(snapshot.horizon) for file in unread)
        )
    return backlogs


def retired_files(table: DayTable) -> list[str]:
    """Return the paths left in storage because another run wrote them: fully expired files, then old commits.

    No reader or consumer needs them, so a storage lifecycle rule or an operator can purge them at any time.
    Purging also limits the commit log, which consumers list, to the retention period.
    """
    snapshot = table.snapshot()
    stored_files = _list_stored_files(table)
    retired = _get_fully_consumed_files(
        table,
        snapshot,
        (file for file in stored_files if file.ends_by(snapshot.horizon)),
    )
    subscription_versions = (
        Subscription(table, consumer).first_needed(registration[SUBSCRIBED_AT])
        for consumer, registration in snapshot.followers.items()
        if SUBSCRIBED_AT in registration
    )
    min_version = min(
        [
            snapshot.restated_at,
            *subscription_versions,
            *(file.version for file in stored_files - retired),
        ]
    )
    return [
        *sorted(map(table.path_of, retired)),
        *table.commits.shelves_before(min_version),
    ]
