"""Row volume monitoring for the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.times import utc_hour
from feedlake.schemas import LONG, TIMESTAMP, struct_of
from feedlake.sources.keyed_table import KeyedTable
from feedlake.streaming.runner import Schedule, start


def volume_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly row counts maintained by ``start_volume``."""
    return KeyedTable(
        spark, path, struct_of(hour_start=TIMESTAMP, rows_streamed=LONG), ["hour_start"]
    )


def start_volume(
    catalogue: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Count incoming rows by UTC hour of ``created_at``, including a null group. Retention does not affect counts."""
    counts = catalogue.groupBy(utc_hour("created_at").alias("hour_start")).agg(
        F.count("*").alias("rows_streamed")
    )
    return start(counts, lambda updates, _: table.upsert(updates), schedule, "update")
