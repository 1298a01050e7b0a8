"""Queries that replay a table through a streaming job in several micro-batches and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.records import sighting_columns
from feedlake.functions.times import within_hours
from feedlake.jobs.store import Store
from feedlake.session import run_concurrently
from feedlake.sources import streams
from feedlake.sources.scratch import scratch_path
from feedlake.sources.tables import resolve_table_path, read_table, split_by_time
from feedlake.streaming import cycle, follow_ups, ingest, polling, sightings, volume
from feedlake.streaming.runner import Schedule


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return streams.replay(spark, resolve_table_path(spark, data_dir, table), table)


def _catch_up_schedule(spark: SparkSession) -> Schedule:
    return Schedule(scratch_path(spark, "progress"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses into an empty catalogue and return its rows."""
    store = Store(spark, scratch_path(spark, "store"))
    ingest.start_ingest(
        _replay_table(spark, data_dir, "responses"), store, _catch_up_schedule(spark)
    ).awaitTermination()
    return store.catalogue.read().select(sighting_columns("response_id"))


def stream_ingest_cycle(
    spark: SparkSession, data_dir: str, periods: int = 3
) -> DataFrame:
    """Run the ingest feedback loop on a copy of the catalogue, period by period, and return candidate outcomes."""
    store = cycle.CycleStore(spark, scratch_path(spark, "store"))
    input_dir = scratch_path(spark, "inbox")
    schedule = _catch_up_schedule(spark)
    response_batches, _ = run_concurrently(
        spark,
        lambda: split_by_time(
            read_table(spark, data_dir, "responses"), "received_at", periods
        ),
        lambda: store.catalogue.load(read_table(spark, data_dir, "catalogue")),
    )
    for batch in response_batches:
        streams.write_stream_input(batch, input_dir)
        cycle.start_cycle(
            streams.read_stream(spark, input_dir, "responses"), store, schedule
        ).awaitTermination()
    return store.history()


def stream_pending_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue pending candidates as pages arrive and return the queue."""

    def read_catalogue(hours: set[int]) -> DataFrame:
        return read_table(spark, data_dir, "catalogue", hours).filter(
            within_hours("created_at", hours)
        )

    responses = _replay_table(spark, data_dir, "responses")
    queue = ingest.queue_table(spark, scratch_path(spark, "queue"))
    ingest.start_pending_details(
        responses, read_catalogue, queue, _catch_up_schedule(spark)
    ).awaitTermination()
    return queue.read()


def stream_detail_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each candidate to the detail responses fetched by the same instance within ten minutes."""
    event_table = follow_ups.event_table(spark, scratch_path(spark, "events"))
    match_table = follow_ups.match_table(spark, scratch_path(spark, "matches"))
    responses = _replay_table(spark, data_dir, "responses")
    follow_ups.start_follow_ups(
        responses, event_table, match_table, _catch_up_schedule(spark)
    ).awaitTermination()
    return match_table.read()


def stream_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's current pagination cursor."""
    table = polling.cursor_table(spark, scratch_path(spark, "cursors"))
    polling.start_cursors(
        _replay_table(spark, data_dir, "responses"), table, _catch_up_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each instance's polling activity. Gaps between sessions are outages."""
    table = polling.session_table(spark, scratch_path(spark, "sessions"))
    polling.start_poll_sessions(
        _replay_table(spark, data_dir, "responses"), table, _catch_up_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_rate_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding windows in which a collector was rate-limited."""
    table = polling.alert_table(spark, scratch_path(spark, "alerts"))
    polling.start_rate_limit_alerts(
        _replay_table(spark, data_dir, "request_log"), table, _catch_up_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct post with the instance and timestamp of its first stored sighting."""
    table = sightings.first_sighting_table(
        spark, scratch_path(spark, "first-sightings")
    )
    sightings.start_first_sightings(
        _replay_table(spark, data_dir, "catalogue"), table, _catch_up_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags and tickers per day by post count."""
    table = sightings.tag_count_table(spark, scratch_path(spark, "tag-counts"))
    sightings.start_tag_counts(
        _replay_table(spark, data_dir, "catalogue"), table, _catch_up_schedule(spark)
    ).awaitTermination()
    return sightings.trending_tags(table.read())


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count the rows inserted into the catalogue per hour."""
    table = volume.volume_table(spark, scratch_path(spark, "volume"))
    volume.start_volume(
        _replay_table(spark, data_dir, "catalogue"), table, _catch_up_schedule(spark)
    ).awaitTermination()
    return table.read()
