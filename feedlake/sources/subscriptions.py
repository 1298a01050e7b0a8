"""Incremental batch consumers of a ``DayTable`` that track a single offset: the last processed commit.

A file stream over the table lists every commit for each micro-batch. A subscription reads only new commits, so its
cost scales with the new rows regardless of the length of the table's history.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedlake.sources.commits import CommitLog
from feedlake.sources.day_table import DayTable
from feedlake.sources.snapshot import DataFile, Snapshot

COMMITS_PER_BATCH = 1000

# Key that marks an entry in a table's ``followers`` as a subscription. Its value is the starting version.
SUBSCRIBED_AT = "subscribed_at"


class _Batch(NamedTuple):
    """The appends in the version range ``(after, up_to]``, or the full snapshot at ``up_to`` if ``after`` is None."""

    after: int | None
    up_to: int
    is_done: bool = False

    @property
    def dealt_with(self) -> int | None:
        return self.up_to if self.is_done else self.after


def _next_batch(last: _Batch, newest: int, commits: int) -> _Batch | None:
    return (
        _Batch(last.up_to, min(newest, last.up_to + commits))
        if last.is_done and last.up_to < newest
        else None
    )


def _mark_done(last: _Batch, handled: _Batch) -> _Batch | None:
    return last._replace(is_done=True) if last == handled else None


class Subscription:
    """One consumer's offset in a table, persisted in ``progress_dir``.

    The consumer receives a full snapshot on its first catch-up, then every row appended later, each once. Compaction
    does not affect it, and retention preserves its unread data until ``table.unfollow(progress_dir)`` is called.
    """

    def __init__(self, table: DayTable, progress_dir: str):
        self.table = table
        self.progress = CommitLog(table.spark, progress_dir.rstrip("/"))

    def catch_up(
        self,
        on_batch: Callable[[DataFrame, int], int],
        commits_per_batch: int = COMMITS_PER_BATCH,
    ) -> int:
        """Call ``on_batch(df, version)`` for each batch up to the current version and return the sum of the results.

        Each batch's version range is logged before the call, so a restarted or concurrent run receives the same rows
        under the same version. Later batches have higher versions.
        """
        if commits_per_batch < 1:
            raise ValueError("a batch takes at least one commit")
        self.table.commit(self._registration)
        plan_batch = partial(
            _next_batch,
            newest=self.table.commits.last_version(),
            commits=commits_per_batch,
        )
        total = 0
        while not (batch := self._advance(plan_batch)).is_done:
            if (batch_df := self._rows(batch)).inputFiles():
                total += on_batch(batch_df, batch.up_to)
            self._advance(partial(_mark_done, handled=batch))
        return total

    def unread(
        self, candidates: Iterable[DataFile], subscribed_at: int
    ) -> set[DataFile]:
        """Return the candidate files that this subscription has yet to read."""
        offset, initial_files = self._last_batch(subscribed_at).dealt_with, set()
        if offset is None:
            offset, initial_files = subscribed_at, set(
                self.table.snapshot(subscribed_at).files_of()
            )
        return {
            file
            for file in candidates
            if file in initial_files or (file.is_appended and file.version > offset)
        }

    def first_needed(self, subscribed_at: int) -> int:
        """Return the oldest commit version that this subscription still needs."""
        offset = self._last_batch(subscribed_at).dealt_with
        return Snapshot(subscribed_at).restated_at if offset is None else offset + 1

    def _registration(self, snapshot: Snapshot) -> dict | None:
        consumers = snapshot.followers | {
            self.progress.path: {SUBSCRIBED_AT: snapshot.version}
        }
        return (
            None
            if self.progress.path in snapshot.followers
            else snapshot.next_entry(followers=consumers)
        )

    def _last_batch(self, subscribed_at: int, step: int | None = None) -> _Batch:
        step = self.progress.last_version() if step is None else step
        return (
            _Batch(*self.progress.entry(step)["batch"])
            if step >= 0
            else _Batch(None, subscribed_at)
        )

    def _advance(self, update_batch: Callable[[_Batch], _Batch | None]) -> _Batch:
        """Apply ``update_batch`` to the last batch, log the result if any, and return the latest logged batch."""
        get_last_batch = partial(
            self._last_batch,
            self.table.snapshot().followers[self.progress.path][SUBSCRIBED_AT],
        )

        def build_next_entry(step: int) -> dict | None:
            updated_batch = update_batch(get_last_batch(step))
            return updated_batch and {"batch": updated_batch}

        self.progress.record(build_next_entry)
        return get_last_batch()

    def _rows(self, batch: _Batch) -> DataFrame:
        if batch.after is None:
            return self.table.read(snapshot=self.table.snapshot(batch.up_to))
        return self.table.appended(batch.after, batch.up_to)
