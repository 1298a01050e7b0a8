"""Keyed streaming state that tracks each post's recent events and expires by event time.

Two events are enough to tell whether a post had any in the 72 hours before a timestamp: with time divided into 72-hour
slots, the first in the timestamp's slot and the last in the previous slot. A streaming aggregation keeps those two per
post and slot. It streams from the tables that record the events, so it also picks up writes from other runs, and a
slot's state is evicted when the watermark passes its end. A lookup is a row without an event: it changes nothing, but
makes Spark emit the state for its key. Each batch therefore reads only new data, not 72 hours of history.
"""

import posixpath
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import record
from feedlake.functions.times import HOUR, hours_around, micros, time_slot
from feedlake.operators.candidates import DETAIL_TTL
from feedlake.sources import files
from feedlake.sources.day_table import DayTable
from feedlake.streaming.runner import Schedule

ALLOWED_LATENESS = timedelta(hours=24)


class EventSource(NamedTuple):
    """A table and a ``select`` function that extracts ``(post id, time)`` rows for one kind of event."""

    table: DayTable
    select: Callable[[DataFrame], DataFrame]


class StateLookup(NamedTuple):
    """The state rows (``memory`` column) emitted with a batch, and the ``slots`` they cover."""

    rows: DataFrame
    slots: set[int]


def _format_interval(span: timedelta) -> str:
    return f"{int(span.total_seconds())} seconds"


class EventState:
    """State for the given ``kinds`` of events, scoped to one run of the query on ``schedule``.

    A lookup whose slot ended more than ``lateness`` before the latest lookup falls back to the tables, so that
    setting trades state size against table reads without affecting results.
    """

    def __init__(
        self,
        kinds: dict[str, EventSource],
        schedule: Schedule,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        self.kinds = kinds
        self.schedule = schedule
        self.lateness = lateness
        self._learned = self._versions()
        spark = next(iter(kinds.values())).table.spark
        self._replayed = set(
            map(posixpath.basename, files.find(spark, schedule.checkpoint, "offsets/*"))
        )

    def answers(self, lookups: DataFrame) -> DataFrame:
        """Return the state for ``(post id, time)`` lookups, as an update-mode stream with one column, ``memory``."""
        watermarked = lookups.toDF("post", "at").withWatermark(
            "at", _format_interval(self.lateness)
        )
        event_streams = (
            select(table.follow(self.schedule.checkpoint)).withColumn(
                "kind", F.lit(kind)
            )
            for kind, (table, select) in self.kinds.items()
        )
        combined = reduce(
            DataFrame.union,
            event_streams,
            watermarked.withColumn("kind", F.lit(None).cast("string")),
        )
        two_slot_window = F.window(
            "at", _format_interval(2 * DETAIL_TTL), _format_interval(DETAIL_TTL)
        )
        windowed = combined.select(
            "post", "kind", F.unix_micros("at").alias("moment"), two_slot_window
        )

        time_us = F.col("moment")
        in_later_slot = F.col("moment") >= F.unix_micros("window.start") + micros(
            DETAIL_TTL
        )
        boundary_times = {
            kind: F.array(
                F.min(F.when((F.col("kind") == kind) & in_later_slot, time_us)),
                F.max(F.when((F.col("kind") == kind) & ~in_later_slot, time_us)),
            )
            for kind in self.kinds
        }
        state_struct = record(
            post=F.col("post"),
            slot=time_slot("window.end", DETAIL_TTL) - 1,
            **boundary_times,
        )
        grouped = windowed.filter(F.isnotnull("kind") | in_later_slot).groupBy(
            "window", "post"
        )
        return grouped.agg(state_struct.alias("memory")).select("memory")

    def events(self, kind: str, lookup: StateLookup, hours: Iterable[int]) -> DataFrame:
        """Return enough ``(post, at)`` events to resolve the batch's lookups, which fall in ``hours``.

        The table is read only for late hours, and for files committed since the stream last listed its input.
        """
        table, select = self.kinds[kind]
        snapshot = table.snapshot()
        new_files = [
            file for file in snapshot.files if file.version > self._learned[kind]
        ]
        late_hours = hours_around(
            (hour for hour in hours if hour * HOUR // DETAIL_TTL not in lookup.slots),
            before=DETAIL_TTL,
        )
        pruned_snapshot = replace(
            snapshot, files=frozenset(new_files + snapshot.files_of(late_hours))
        )
        table_events = select(
            table.read(hours_around(hours, before=DETAIL_TTL), pruned_snapshot)
        )
        state_events = lookup.rows.select(
            "memory.post", F.explode(F.array_compact(f"memory.{kind}")).alias("at")
        )
        return state_events.withColumn("at", F.timestamp_micros("at")).union(
            table_events
        )

    def recall(
        self, state_df: DataFrame, slots: Iterable[int], batch_id: int
    ) -> StateLookup:
        """Return a batch's state. A batch replayed from an earlier run may miss its writes, so it counts as late."""
        return StateLookup(
            state_df, set() if str(batch_id) in self._replayed else set(slots)
        )

    def finish_batch(self) -> None:
        """Record the table versions the next batch will have read. An ``availableNow`` query lists files only once."""
        if self.schedule.every is not None:
            self._learned = self._versions()

    def _versions(self) -> dict[str, int]:
        return {
            kind: table.commits.last_version()
            for kind, (table, _) in self.kinds.items()
        }
