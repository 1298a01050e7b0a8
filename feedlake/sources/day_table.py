"""An append-only Parquet table that independent runs can write, read and stream from concurrently."""

import posixpath
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions.times import within_hours
from feedlake.session import empty_table
from feedlake.sources import files, skipping
from feedlake.sources.commits import CommitLog
from feedlake.sources.layout import HourCounts, Layout, count_by_hour
from feedlake.sources.snapshot import (
    APPENDED,
    DataFile,
    Hour,
    Snapshot,
    data_files,
    from_mark,
    to_mark,
)

# Batches up to this size can broadcast their document IDs. The extra job pays off once their hours span MANY_FILES.
SMALL_BATCH_ROWS = 500_000
MANY_FILES = 200

# Small appends record hashes of their document IDs so that concurrent writers can cheaply rule out conflicts.
_LISTED_DOCUMENTS, _LISTED_ROWS = 2000, 50_000

# Files published and not yet removed, keyed by run and table. Retention deletes only the current run's files.
_published: dict[tuple[str, str], set[DataFile]] = defaultdict(set)


class DayTable:
    """A table with the given ``schema``, clustered by hour of ``time``. Appends are idempotent on ``key``.

    Rows with equal keys must have equal timestamps, so an append only needs to check the hours it touches. Files
    support data skipping on ``sort_by``; see ``skipping``. Every change is an atomic commit in ``commits``, so readers
    never see partial writes and writers need no other coordination.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        key: list[str],
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.time = time
        self.key = key
        self.sort_by = sort_by
        self.commits = CommitLog(spark, self.path)
        self._seen = Snapshot()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the table snapshot at ``version``, defaulting to the latest."""
        snapshot = self._seen.advanced(
            self.commits, self.commits.last_version() if version is None else version
        )
        self._seen = snapshot
        return snapshot

    def own_files(self) -> set[DataFile]:
        """Return the files that this run has published and not yet removed."""
        return _published[files.run_id(), self.path]

    def path_of(self, file: DataFile) -> str:
        """Return the full path of a data file."""
        return f"{self.commits.folder(file.version)}/{file.name}"

    def scan(
        self, input_files: Iterable[DataFile], may_have_gone: bool = False
    ) -> DataFrame:
        """Read all rows from the given files. Fully selected directories are read by path to avoid per-file listing.

        Set ``may_have_gone`` to pass each file explicitly, so a deleted file raises instead of silently dropping rows.
        """
        input_files = list(input_files)
        dir_counts = Counter(file.folder for file in input_files if not may_have_gone)
        paths = {
            (
                posixpath.dirname(self.path_of(file))
                if dir_counts[file.folder] == file.siblings
                else self.path_of(file)
            )
            for file in input_files
        }
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*sorted(paths))
            if paths
            else empty_table(self.spark, self.schema)
        )

    def not_before(self, horizon: datetime | None) -> Column:
        """Return a predicate for rows that have not expired under the retention cutoff ``horizon``."""
        time = F.col(self.time)
        return time.isNull() | (time >= F.lit(horizon)) if horizon else F.lit(True)

    def read(
        self, hours: Iterable[Hour] | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read each unexpired row in a snapshot once. Later commits do not affect the result.

        If ``hours`` is given, files containing none of those hours are pruned. The result includes all rows for those
        hours, and may also include rows for the hours between them.
        """
        snapshot = snapshot or self.snapshot()
        hours = None if hours is None else set(hours)
        rows = self.scan(snapshot.files_of(hours)).filter(
            self.not_before(snapshot.horizon)
        )
        return rows if hours is None else rows.filter(within_hours(self.time, hours))

    def appended(self, after: int = -1, up_to: int | None = None) -> DataFrame:
        """Return the rows appended in the version range ``(after, up_to]``, including expired rows.

        Unlike a ``Subscription``, this does not protect files from retention, and fails if one has been deleted.
        """
        snapshot = self.snapshot()
        entries = self._appends(after, snapshot.version if up_to is None else up_to)
        added_files = [file for entry in entries for file in data_files(entry["added"])]
        return self.scan(
            added_files,
            may_have_gone=any(
                file.starts_before(snapshot.horizon) for file in added_files
            ),
        )

    def follow(self, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of all current and future rows for the query that uses ``checkpoint``.

        Each row is emitted once, however long the query pauses, with no per-row state. The stream reads the originally
        appended files, never their compacted copies, and retention keeps them until the checkpoint marks them as read.
        Rows that expire after the first call are therefore still emitted. Call ``unfollow`` when retiring the query.
        """
        checkpoint = checkpoint.rstrip("/")

        def register(snapshot: Snapshot) -> dict | None:
            superseded = [posixpath.basename(file.name) for file in snapshot.superseded]
            start_state = {
                "horizon": to_mark(snapshot.horizon),
                "superseded": superseded,
            }
            followers = snapshot.followers | {checkpoint: start_state}
            return (
                None
                if checkpoint in snapshot.followers
                else snapshot.next_entry(followers=followers)
            )

        self.commit(register)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        rows = reader.parquet(self.commits.pattern(f"{APPENDED}-*"))
        start_state = self.snapshot().followers[checkpoint]
        if start_state["superseded"]:
            rows = rows.filter(
                ~F.col("_metadata.file_name").isin(start_state["superseded"])
            )
        return rows.filter(self.not_before(from_mark(start_state["horizon"])))

    def unfollow(self, checkpoint: str) -> None:
        """Stop retaining files for a consumer, identified by its stream checkpoint or subscription progress path."""

        def unregister(snapshot: Snapshot) -> dict:
            remaining = {
                name: state
                for name, state in snapshot.followers.items()
                if name != checkpoint.rstrip("/")
            }
            return snapshot.next_entry(followers=remaining)

        self.commit(unregister)

    def append(self, rows: DataFrame, counts: HourCounts | None = None) -> int:
        """Append unexpired rows whose keys are not already stored, and return the number inserted.

        ``rows`` must be unique by key and may be evaluated more than once. To save one pass over the data, provide
        ``counts``: a tight upper bound on the row count for every hour in the input.
        """
        return self._append(rows, self.key, counts)

    def write(
        self, df: DataFrame, layout: Layout, draft: str, kind: str, **metrics: Column
    ) -> tuple[list, dict]:
        """Write rows already partitioned by ``layout``. Return the draft's files, and ``metrics`` plus a row count."""
        subdir = f"{kind}-{files.run_id()}"
        observation = Observation()
        aggregates = (
            metric.alias(name)
            for name, metric in (metrics | {"rows": F.count(F.lit(1))}).items()
        )
        writer = df.select(*self.schema.names).observe(observation, *aggregates).write
        if self.sort_by:
            writer = writer.options(
                **skipping.write_options(
                    self.sort_by, max(count for _, count in layout.files)
                )
            )
        writer.parquet(f"{draft}/{subdir}")

        names = [
            posixpath.basename(path)
            for path in files.find(self.spark, draft, f"{subdir}/part-*")
        ]
        counts_match = observation.get["rows"] == sum(layout.counts.values())
        written_files = []
        for name in names:
            hours, row_count = layout.files[int(name.split("-")[1])]
            written_files.append(
                DataFile(
                    -1,
                    f"{subdir}/{name}",
                    hours,
                    row_count if counts_match else 0,
                    len(names),
                )
            )
        return written_files, observation.get

    def commit(
        self, build_entry: Callable[[Snapshot], dict | None], draft: str | None = None
    ) -> bool:
        """Commit the entry built from the latest snapshot, with any draft files. Return False if there is no entry."""

        def build_entry_at(version: int) -> dict | None:
            return build_entry(self.snapshot(version))

        entry = (
            self.commits.publish(draft, build_entry_at)
            if draft
            else self.commits.record(build_entry_at)
        )
        self.own_files().update(entry["added"] if entry else ())
        return entry is not None

    def lay_out(
        self, rows: DataFrame, layout: Layout, key: list[str] | None = None
    ) -> DataFrame:
        """Repartition rows to match the layout's files and apply the table's sort order."""
        return layout.apply(
            rows, self.time, key or self.key, [self.sort_by] if self.sort_by else []
        )

    def _append(
        self,
        rows: DataFrame,
        key: list[str],
        counts: HourCounts | None,
        finalize: Callable[[DataFrame, Layout], DataFrame] = lambda df, _: df,
    ) -> int:
        """Write and commit the new rows. On a conflict, retry without the rows that a concurrent writer has stored."""
        self.commits.create()
        counts = count_by_hour(rows, self.time) if counts is None else counts
        layout = Layout(counts, self.spark.sparkContext.defaultParallelism)
        hash_metric = (
            {"documents": F.collect_set(F.hash(key[0]))}
            if sum(counts.values()) <= _LISTED_ROWS
            else {}
        )
        while counts:
            snapshot = self.snapshot()
            partitioned_df = finalize(
                self.lay_out(self._absent(rows, key, counts, snapshot), layout, key),
                layout,
            )
            with self.commits.draft() as draft:
                added, stats = self.write(
                    partitioned_df, layout, draft, APPENDED, **hash_metric
                )
                keep_hashes = (
                    hash_metric and len(stats["documents"]) <= _LISTED_DOCUMENTS
                )
                append = {
                    "rows": stats["rows"],
                    "by": key[0],
                    "documents": stats["documents"] if keep_hashes else None,
                }
                if not stats["rows"] or self._publish_append(
                    draft, added, append, key, snapshot.version
                ):
                    return stats["rows"]
        return 0

    def _absent(
        self, rows: DataFrame, key: list[str], counts: HourCounts, snapshot: Snapshot
    ) -> DataFrame:
        """Anti-join against stored keys. Small batches prefilter large hours by broadcast to avoid shuffling them."""
        stored_keys = self.read(counts, snapshot).select(*key)
        if (
            sum(counts.values()) <= SMALL_BATCH_ROWS
            and len(snapshot.files_of(set(counts))) >= MANY_FILES
        ):
            stored_keys = stored_keys.join(
                F.broadcast(rows.select(key[0]).distinct()), key[0], "left_semi"
            )
        return rows.filter(self.not_before(snapshot.horizon)).join(
            stored_keys, key, "left_anti"
        )

    def _appends(self, after: int, up_to: int) -> list[dict]:
        return [
            entry
            for entry in map(self.commits.entry, range(after + 1, up_to + 1))
            if "append" in entry
        ]

    def _publish_append(
        self,
        draft: str,
        added: list[DataFile],
        append: dict,
        key: list[str],
        version: int,
    ) -> bool:
        """Commit the draft unless an append after ``version`` contains any of the same keys."""
        hours = {hour for file in added for hour in file.hours}

        def may_overlap(other: dict) -> bool:
            are_comparable = other["by"] == append["by"] and None not in (
                other["documents"],
                append["documents"],
            )
            return not (
                are_comparable
                and set(other["documents"]).isdisjoint(append["documents"])
            )

        def build_entry(snapshot: Snapshot) -> dict | None:
            nonlocal version
            concurrent = [
                entry
                for entry in self._appends(version, snapshot.version)
                if may_overlap(entry["append"])
            ]
            overlaps = [
                file
                for entry in concurrent
                for file in data_files(entry["added"])
                if hours & set(file.hours)
            ]
            if overlaps:
                draft_df = self.spark.read.schema(self.schema).parquet(
                    f"{draft}/{posixpath.dirname(added[0].name)}"
                )
                if (
                    not draft_df.select(*key)
                    .join(self.scan(overlaps), key, "left_semi")
                    .isEmpty()
                ):
                    return None
            version = snapshot.version
            return snapshot.next_entry(added, append=append)

        return self.commit(build_entry, draft)
