"""Streaming views of instance polling: cursors, sessions and rate limits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.analytics.requests import ATTEMPT_KEY, is_rate_limited
from feedlake.functions.responses import TIMELINE
from feedlake.functions.times import micros, micros_between, time_slot
from feedlake.operators import timeline
from feedlake.operators.responses import filter_by_kind
from feedlake.schemas import LONG, STRING, TIMESTAMP, struct_of
from feedlake.sources.keyed_table import KeyedTable
from feedlake.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    Schedule,
    deduplicate_stream,
    start,
)

SESSION_GAP = timedelta(minutes=5)

# Alert when at least ALERT_MIN_COUNT attempts in a window, and at least 1 in ALERT_RATIO_DENOMINATOR, are rate-limited.
ALERT_WINDOW = "15 minutes"
ALERT_SLIDE = "5 minutes"
ALERT_MIN_COUNT = 3
ALERT_RATIO_DENOMINATOR = 5

_CURSOR_SCHEMA = struct_of(
    source_instance=STRING,
    response_id=LONG,
    received_at=TIMESTAMP,
    next_cursor=STRING,
    next_context=STRING,
)
_SESSION_SCHEMA = struct_of(
    source_instance=STRING, first_page_at=TIMESTAMP, last_page_at=TIMESTAMP, pages=LONG
)
_ALERT_SCHEMA = struct_of(
    collector_id=LONG, window_start=TIMESTAMP, attempts=LONG, rate_limited=LONG
)


def cursor_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each instance's latest page and the cursor for its next request."""
    return KeyedTable(spark, path, _CURSOR_SCHEMA, ["source_instance"])


def start_cursors(
    responses: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Keep ``cursor_table`` up to date, with one state row per instance. A newer page without a cursor clears it."""
    latest_page = F.max(F.struct("received_at", "response_id", "next_cursor")).alias(
        "page"
    )
    pages = timeline.with_cursors(responses).groupBy("source_instance").agg(latest_page)
    context = timeline.request_context(F.col("page.next_cursor")).alias("next_context")
    cursors = pages.select("source_instance", "page.*", context)
    return start(cursors, lambda updates, _: table.upsert(updates), schedule, "update")


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each instance's polling sessions, split at gaps longer than ``SESSION_GAP``."""
    return KeyedTable(
        spark, path, _SESSION_SCHEMA, ["source_instance", "first_page_at"]
    )


def _compute_session_changes(sessions: DataFrame, new_pages: DataFrame) -> DataFrame:
    """Return the sessions that new pages start, extend or merge, plus superseded ones flagged ``is_replaced``.

    Pages within one ``SESSION_GAP`` slot always share a session, so they are pre-aggregated. That leaves at most one
    row per instance and slot, regardless of page volume.
    """
    slots = new_pages.groupBy(
        "source_instance", time_slot("received_at", SESSION_GAP)
    ).agg(
        F.min("received_at").alias("first_page_at"),
        F.max("received_at").alias("last_page_at"),
        F.count("*").alias("pages"),
    )
    intervals = sessions.withColumn("is_new", F.lit(False)).unionByName(
        slots.select(*sessions.columns, F.lit(True).alias("is_new"))
    )
    instance_window = Window.partitionBy("source_instance").orderBy(
        "first_page_at", "is_new"
    )
    previous_end = F.max("last_page_at").over(
        instance_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~(
        micros_between(previous_end, "first_page_at") <= micros(SESSION_GAP)
    ).eqNullSafe(True)
    session_window = Window.partitionBy("source_instance", "session_no")
    return (
        intervals.withColumn("opens", is_session_start)
        .withColumn("session_no", F.count_if("opens").over(instance_window))
        .withColumns(
            {
                "last_page_at": F.max("last_page_at").over(session_window),
                "pages": F.sum("pages").over(session_window),
                "is_changed": F.bool_or("is_new").over(session_window),
            }
        )
        .filter(F.col("is_changed") & (F.col("opens") | ~F.col("is_new")))
        .select(*sessions.columns, (~F.col("opens")).alias("is_replaced"))
    )


def start_poll_sessions(
    responses: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Keep ``session_table`` up to date, including open sessions; ``F.session_window`` would emit only closed ones."""

    def merge_batch(new_pages: DataFrame, batch_id: int) -> None:
        last_batch_id = table.last_version()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{table.path} is ahead of {schedule.checkpoint}; they do not belong together"
            )
        if batch_id > last_batch_id:
            table.upsert(
                _compute_session_changes(table.read(), new_pages),
                F.col("is_replaced"),
                version=batch_id,
            )
        else:
            # Already merged before a restart. The batch must still be consumed to update the deduplication state.
            new_pages.write.format("noop").mode("append").save()

    pages = filter_by_kind(responses, TIMELINE).select(
        "response_id", "source_instance", "received_at"
    )
    return start(
        deduplicate_stream(pages, "received_at", lateness),
        merge_batch,
        schedule,
        settings=ROCKSDB_STATE_SETTINGS,
    )


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of windows in which a collector is being rate-limited."""
    return KeyedTable(spark, path, _ALERT_SCHEMA, ["collector_id", "window_start"])


def start_rate_limit_alerts(
    request_log: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Keep ``alert_table`` up to date. An alert is deleted when late successes bring its window below the threshold."""
    attempts = request_log.select(
        *ATTEMPT_KEY, "collector_id", "started_at", "status_code"
    )
    window_counts = (
        deduplicate_stream(attempts, "started_at", lateness)
        .groupBy("collector_id", F.window("started_at", ALERT_WINDOW, ALERT_SLIDE))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_rate_limited()).alias("rate_limited"),
        )
        .withColumn("window_start", F.col("window.start"))
    )

    def upsert_alerts(updates: DataFrame, _: int) -> None:
        limited_count = F.col("rate_limited")
        table.upsert(
            updates.filter(limited_count >= ALERT_MIN_COUNT),
            delete=limited_count * ALERT_RATIO_DENOMINATOR < F.col("attempts"),
        )

    return start(
        window_counts, upsert_alerts, schedule, "update", ROCKSDB_STATE_SETTINGS
    )
