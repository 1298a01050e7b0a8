"""Streaming tests for late data, duplicate deliveries, restarts, and failures between a batch's write and commit."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlake.jobs.store import Store
from feedlake.operators import skew
from feedlake.plans import streams as stream_plans
from feedlake.sources.streams import read_stream
from feedlake.streaming import cycle, follow_ups, ingest, polling, runner, sightings
from feedlake.streaming.runner import Schedule
from tests import builders as make
from tests.builders import (
    article,
    at,
    attempt,
    detail,
    create_df,
    page,
    result,
    sighting,
)
from tests.compare import collect_tuples


@pytest.fixture
def feed(spark, tmp_path):
    """``feed(table, start_query)`` returns ``deliver(rows)``, which writes an input file and restarts the stream."""

    def create_feed(table: str, start_query):
        file_ids = count()

        def run_stream() -> None:
            stream_df = read_stream(spark, str(tmp_path / "inbox"), table)
            start_query(
                stream_df, Schedule(str(tmp_path / "progress"))
            ).awaitTermination()

        def deliver(rows: list[dict], expect_failure: bool = False) -> None:
            make.write_rows(
                tmp_path / "inbox" / f"{next(file_ids)}.parquet", table, rows
            )
            if expect_failure:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    run_stream()
            run_stream()

        return deliver

    return create_feed


def test_ingest_stores_each_response_once(spark, tmp_path, feed, stop_once):
    store = Store(spark, str(tmp_path / "store"))
    reports = []

    def start_query(df, schedule):
        return ingest.start_ingest(
            df, store, schedule, lambda *report: reports.append(report)
        )

    deliver = feed("responses", start_query)
    first_page = page(1, result("a"), result("a"), received_at=at(days=9))
    stop_once(store.catalogue, "add_sightings", after=True)
    deliver([first_page, first_page], expect_failure=True)
    deliver([first_page, detail(2, "b", result("b")), make.response(3, "")])
    assert collect_tuples(store.catalogue.read(), "response_id", "seq") == [
        (1, 0),
        (1, 1),
        (2, 0),
    ]
    assert collect_tuples(store.rejects.read(), "response_id") == [(3,)]
    assert reports == [(0, 0), (1, 1)]


def test_pending_details_queue_reads_current_catalogue_in_each_batch(
    spark, tmp_path, feed
):
    catalogue = Store(spark, str(tmp_path)).catalogue
    queue = ingest.queue_table(spark, str(tmp_path / "queue"))
    deliver = feed(
        "responses",
        lambda df, schedule: ingest.start_pending_details(
            df, catalogue.read, queue, schedule
        ),
    )
    deliver([page(1, article("a"))])
    catalogue.load(
        create_df(
            spark, "catalogue", [sighting(1, "a", at(hours=-71), tweet_source="detail")]
        )
    )
    deliver(
        [
            page(1, article("a")),
            page(2, article("a")),
            page(3, article("a"), received_at=at(hours=1)),
        ]
    )
    assert collect_tuples(queue.read(), "response_id") == [(1,), (3,)]


def test_stored_details_suppress_later_requests_across_instances(
    spark, tmp_path, feed, stop_once
):
    store = cycle.CycleStore(spark, str(tmp_path / "store"))
    deliver = feed(
        "responses", lambda df, schedule: cycle.start_cycle(df, store, schedule)
    )
    stop_once(store.catalogue, "add_sightings", after=True)
    deliver(
        [
            page(1, article("a"), article("slow"), article("never")),
            page(2, article("a"), received_at=at(seconds=1), instance="box-b"),
            detail(3, "a", result("parent"), article("a"), received_at=at(seconds=5)),
            detail(4, "a", article("a"), received_at=at(seconds=6)),
            detail(5, "late page", article("late page"), received_at=at(seconds=7)),
        ],
        expect_failure=True,
    )
    deliver(
        [
            page(
                6,
                article("a"),
                result("r", reply_to="parent"),
                received_at=at(hours=72),
                instance="box-c",
            ),
            page(7, article("a"), received_at=at(hours=73)),
            page(8, article("late page")),
            detail(9, "slow", article("slow"), received_at=at(hours=5)),
        ]
    )
    assert collect_tuples(
        store.history(), "response_id", "candidate_id", "decision", "detail_response_id"
    ) == [
        (1, "a", "requested", 3),
        (1, "never", "requested", None),
        (1, "slow", "requested", 9),
        (2, "a", "shared", None),
        (6, "a", "fresh", None),
        (6, "parent", "fresh", None),
        (7, "a", "requested", None),
        (8, "late page", "requested", 5),
    ]
    assert {
        row[0] for row in collect_tuples(store.catalogue.read(), "response_id")
    } == {1, 2, 3, 5, 6, 7, 8, 9}
    assert store.catalogue.read().count() == 12
    assert collect_tuples(store.unmatched.read(), "response_id", "candidate_id") == [
        (1, "never"),
        (7, "a"),
    ]


def test_cycle_reads_each_response_once_with_aqe_enabled(spark, tmp_path, monkeypatch):
    captured = []

    def fake_run_batch(parsed, store, memory, recall) -> int:
        aqe_enabled = parsed.sparkSession.conf.get("spark.sql.adaptive.enabled")
        captured.append(
            (
                collect_tuples(parsed, "response_id"),
                collect_tuples(recall.rows.select("memory.post").dropna()),
            )
        )
        captured.append(aqe_enabled)
        return 0

    monkeypatch.setattr(cycle, "run_batch", fake_run_batch)
    rows = [page(1, article("a")), page(1, article("a")), detail(2, "a", article("a"))]
    make.write_rows(tmp_path / "inbox" / "0.parquet", "responses", rows)
    stream_df = read_stream(spark, f"{tmp_path}/inbox", "responses")
    store = cycle.CycleStore(spark, f"{tmp_path}/store")
    query = cycle.start_cycle(stream_df, store, Schedule(f"{tmp_path}/progress"))
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == len(rows)
    assert captured == [([(1,), (2,)], [("a",)]), "true"]


def test_single_file_period_is_parsed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(batch_df, _) -> None:
        partition_sizes.extend(
            row_count
            for (row_count,) in collect_tuples(
                batch_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )

    monkeypatch.setattr(
        cycle,
        "start_cycle",
        lambda df, _, schedule: runner.start(df, record_partition_sizes, schedule),
    )
    tables = {
        "responses": create_df(
            spark, "responses", [page(n) for n in range(4000)]
        ).coalesce(1),
        "catalogue": create_df(spark, "catalogue", []),
    }
    monkeypatch.setattr(
        stream_plans, "read_table", lambda _, folder, table: tables[table]
    )
    stream_plans.stream_ingest_cycle(spark, str(tmp_path), periods=1)
    assert sum(partition_sizes) == 4000
    assert len(partition_sizes) >= min(spark.sparkContext.defaultParallelism, 2)


def test_late_detail_replaces_unmatched_candidate_row(spark, tmp_path, feed, stop_once):
    events = follow_ups.event_table(spark, str(tmp_path / "events"))
    table = follow_ups.match_table(spark, str(tmp_path / "matches"))
    deliver = feed(
        "responses",
        lambda df, schedule: follow_ups.start_follow_ups(df, events, table, schedule),
    )
    deliver(
        [
            page(1, article("a"), received_at=at(minutes=-1)),
            detail(2, "a", instance="box-b"),
        ]
    )
    assert collect_tuples(table.read()) == [(1, "a", None, None)]
    stop_once(table, "upsert")
    window_end = at(minutes=9)
    after_window_end = at(minutes=9, microseconds=1)
    deliver(
        [
            detail(3, "a", received_at=window_end),
            detail(4, "a", received_at=after_window_end),
        ],
        expect_failure=True,
    )
    assert collect_tuples(table.read()) == [(1, "a", 3, 600_000_000)]


def test_salting_spreads_skewed_time_bucket_without_losing_matches(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 16)
    partition_sizes = []
    original_salt = skew.salt_both_sides

    def salt_and_record_sizes(*args):
        salted_df = original_salt(*args)
        partition_sizes.extend(
            collect_tuples(salted_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return salted_df

    monkeypatch.setattr(follow_ups, "salt_both_sides", salt_and_record_sizes)
    events = follow_ups.event_table(spark, str(tmp_path / "events"))
    table = follow_ups.match_table(spark, str(tmp_path / "matches"))
    deliver = feed(
        "responses",
        lambda df, schedule: follow_ups.start_follow_ups(df, events, table, schedule),
    )
    pages = [page(n, article("a"), received_at=at(seconds=n)) for n in range(21)]
    deliver(
        pages + [detail(100 + n, "a", received_at=at(seconds=n)) for n in range(20)]
    )
    expected_matches = [
        (n, 100 + detail_index) for n in range(20) for detail_index in range(n, 20)
    ]
    assert collect_tuples(table.read(), "response_id", "detail_response_id") == [
        *expected_matches,
        (20, None),
    ]
    assert max(partition_sizes)[0] < 0.4 * sum(
        row_count for (row_count,) in partition_sizes
    )


def test_late_page_does_not_overwrite_newer_page_without_cursor(spark, tmp_path, feed):
    table = polling.cursor_table(spark, str(tmp_path / "cursors"))
    deliver = feed(
        "responses", lambda df, schedule: polling.start_cursors(df, table, schedule)
    )
    deliver([make.response(1, "{}", at(minutes=1))])
    deliver(
        [
            make.response(
                2, make.page_body(make.add_entries(make.cursor_entry("top", "old")))
            )
        ]
    )
    assert collect_tuples(table.read()) == [("box-a", 1, at(minutes=1), None, "launch")]


def test_late_page_merges_two_sessions(spark, tmp_path, feed, stop_once):
    table = polling.session_table(spark, str(tmp_path / "sessions"))
    deliver = feed(
        "responses",
        lambda df, schedule: polling.start_poll_sessions(df, table, schedule),
    )
    deliver([page(1), page(2, received_at=at(minutes=10))])
    assert table.read().count() == 2
    late_page = page(3, received_at=at(minutes=5))
    stop_once(table, "upsert", after=True)
    deliver([late_page, page(1)], expect_failure=True)
    deliver([late_page, page(4, received_at=at(minutes=-1))])
    assert collect_tuples(table.read()) == [
        ("box-a", at(minutes=-1), at(minutes=10), 4)
    ]


def test_late_successful_requests_retract_alert(spark, tmp_path, feed, stop_once):
    table = polling.alert_table(spark, str(tmp_path / "alerts"))
    deliver = feed(
        "request_log",
        lambda df, schedule: polling.start_rate_limit_alerts(df, table, schedule),
    )
    rate_limited_attempts = [attempt(n, at(), 429) for n in range(3)]
    deliver(rate_limited_attempts + [attempt(n, at()) for n in range(3, 15)])
    assert table.read().count() == 3
    stop_once(table, "upsert", after=True)
    deliver([*rate_limited_attempts, attempt(15, at(minutes=5))], expect_failure=True)
    assert collect_tuples(table.read()) == [(1, at(minutes=-10), 15, 3)]


def test_late_row_with_earlier_timestamp_replaces_first_sighting(
    spark, tmp_path, feed, stop_once
):
    table = sightings.first_sighting_table(spark, str(tmp_path / "firsts"))
    deliver = feed(
        "catalogue",
        lambda df, schedule: sightings.start_first_sightings(df, table, schedule),
    )
    deliver([sighting(1, "a", at(days=400))])
    stop_once(table, "upsert", after=True)
    deliver(
        [sighting(2, "a", at(), source_instance=None), sighting(3, "a", None)],
        expect_failure=True,
    )
    assert collect_tuples(table.read()) == [("a", 2, at(), None, "timeline", 2)]


def test_rows_rewritten_by_retention_are_not_reprocessed(spark, tmp_path):
    catalogue = Store(spark, str(tmp_path)).catalogue
    table = sightings.first_sighting_table(spark, f"{tmp_path}/firsts")
    catalogue.load(
        create_df(
            spark,
            "catalogue",
            [sighting(1, "a", at(minutes=1)), sighting(2, "b", at(minutes=9))],
        )
    )
    for _ in range(2):
        stream_df = read_stream(
            spark, catalogue.path, "catalogue", checkpoint=f"{tmp_path}/progress"
        )
        sightings.start_first_sightings(
            stream_df, table, Schedule(f"{tmp_path}/progress")
        ).awaitTermination()
        assert collect_tuples(table.read(), "tweet_id", "sightings") == [
            ("a", 1),
            ("b", 1),
        ]
        catalogue.apply_retention(at(days=30, minutes=5))


@pytest.mark.parametrize(("lateness", "posts"), [(None, 2), (timedelta(days=1), 1)])
def test_tag_counts_drop_late_rows_only_when_lateness_is_set(
    spark, tmp_path, feed, lateness, posts
):
    table = sightings.tag_count_table(spark, str(tmp_path / "tags"))
    deliver = feed(
        "catalogue",
        lambda df, schedule: sightings.start_tag_counts(df, table, schedule, lateness),
    )
    deliver(
        [sighting(1, "a", text="#Go #go"), sighting(2, "z", at(days=9), text="$new")]
    )
    deliver([sighting(3, "a", text="#go"), sighting(4, "b", text="#GO")])
    assert collect_tuples(table.read(), "tag", "posts") == [("#go", posts), ("$new", 1)]
