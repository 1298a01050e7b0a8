"""Partition rows into Parquet files by hour, splitting large hours and combining small ones within a UTC day."""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import DAY, HOUR, time_slot
from feedlake.sources.snapshot import Hour

ROWS_PER_FILE = 500_000

# Maximum combined row count for hours that share a file, and the minimum that justifies a separate task.
_LOW_VOLUME_ROWS = 20_000

_FILES_BY_DAY_AND_HOUR = "map<string, map<string, struct<first int, count int>>>"

# Row counts keyed by hour since the epoch.
HourCounts = dict[Hour, int]


def count_by_hour(rows: DataFrame, time_col: str) -> HourCounts:
    """Count the rows in each hour of a timestamp column."""
    return dict(rows.groupBy(time_slot(time_col, HOUR)).count().collect())


def is_full(rows: int) -> bool:
    """Return whether a file with this row count is large enough to skip compaction."""
    return 2 * rows >= ROWS_PER_FILE


@dataclass(frozen=True)
class Layout:
    """The output file plan for the given hourly row ``counts``, with one task per file.

    The target file size is reduced when that uses more of the available ``cores``. Hours from ``open_from`` onward
    never share a file with earlier hours.
    """

    counts: HourCounts
    cores: int = 1
    open_from: float = math.inf

    def _groups(self) -> Iterator[list[Hour]]:
        non_null_hours = sorted(self.counts.keys() - {None})
        for _, hours in groupby(
            non_null_hours, lambda hour: (hour // 24, hour >= self.open_from)
        ):
            group = []
            for hour in hours:
                if group and sum(map(self.counts.get, [*group, hour])) > min(
                    _LOW_VOLUME_ROWS, ROWS_PER_FILE
                ):
                    yield group
                    group = []
                group.append(hour)
            yield group
        if None in self.counts:
            yield [None]

    @cached_property
    def files(self) -> list[tuple[tuple[Hour, ...], int]]:
        """The hours and expected row count of each output file, indexed by partition ID."""
        target_rows = min(
            max(sum(self.counts.values()) / self.cores, _LOW_VOLUME_ROWS), ROWS_PER_FILE
        )
        planned_files = []
        for hours in self._groups():
            row_count = sum(map(self.counts.get, hours))
            file_count = max(math.ceil(row_count / target_rows), 1)
            planned_files += [
                (tuple(hours), math.ceil(row_count / file_count))
            ] * file_count
        return planned_files

    def apply(
        self, rows: DataFrame, time_col: str, key: list[str], sort_by: list[str]
    ) -> DataFrame:
        """Repartition into one sorted partition per planned file, splitting each hour by a hash of ``key``."""
        partition_ranges = {}
        for partition_id, (hours, _) in enumerate(self.files):
            for hour in hours:
                day_ranges = partition_ranges.setdefault(
                    None if hour is None else hour // 24, {}
                )
                day_ranges.setdefault(hour, {"first": partition_id, "count": 0})[
                    "count"
                ] += 1
        day, hour = (
            F.coalesce(time_slot(time_col, unit).cast("string"), F.lit("null"))
            for unit in (DAY, HOUR)
        )
        partition_range = F.from_json(
            F.lit(json.dumps(partition_ranges)), _FILES_BY_DAY_AND_HOUR
        )[day][hour]
        partition_id = (
            partition_range["first"]
            + F.pmod(F.xxhash64(*key), partition_range["count"])
        ).cast("int")
        missing_hour_error = F.raise_error(
            F.concat(F.lit("no row was counted for hour "), hour)
        )
        return rows.repartitionById(
            len(self.files), F.coalesce(partition_id, missing_hour_error)
        ).sortWithinPartitions(*sort_by, *key)
