"""Tests for multiple instances sharing a catalogue, a work list or an entire store."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedlake.jobs import ingest, instance
from feedlake.jobs.instance import InstanceReport
from feedlake.jobs.store import Store
from feedlake.jobs.work_list import WorkList
from feedlake.sources.catalogue import Catalogue
from feedlake.sources.streams import read_stream
from feedlake.streaming import cycle
from feedlake.streaming.memory import EventState
from feedlake.streaming.runner import Schedule
from tests.builders import (
    article,
    at,
    detail,
    create_df,
    page,
    result,
    sighting,
    write_rows,
)
from tests.compare import query_duckdb, collect_tuples


def test_rerun_after_interrupted_write_appends_only_missing_rows(
    spark, tmp_path, stop_once
):
    responses = create_df(
        spark,
        "responses",
        [page(n, result("a"), received_at=at(hours=n)) for n in range(3)] * 2,
    )
    stop_once(Catalogue, "commit", call=2)
    with pytest.raises(InterruptedError):
        instance.append_responses(responses, str(tmp_path))
    assert instance.append_responses(responses, str(tmp_path), batches=1) == 2
    assert collect_tuples(Catalogue(spark, str(tmp_path)).read(), "response_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_detail_closes_requests_across_runs_regardless_of_arrival_order(
    spark, tmp_path, stop_once
):
    work_list = WorkList(
        spark, str(tmp_path / "list"), Catalogue(spark, str(tmp_path / "catalogue"))
    )

    def run_update(*responses: dict) -> InstanceReport:
        responses_df = create_df(spark, "responses", [*responses, *responses])
        return instance.update_work_list(
            responses_df, work_list.catalogue.path, work_list.requests.path, batches=1
        )

    first_batch = [
        page(2, article("after"), article("never")),
        detail(3, "before", article("before")),
    ]
    stop_once(WorkList, "enter", after=True)
    with pytest.raises(InterruptedError):
        run_update(*first_batch)
    assert run_update(
        page(1, article("never"), instance="box-b"),
        page(
            4,
            article("before"),
            received_at=at(hours=72, microseconds=-1),
            instance="box-b",
        ),
        page(5, article("before"), received_at=at(hours=72), instance="box-c"),
        detail(6, "after", article("after"), received_at=at(days=9), instance="box-b"),
    ) == InstanceReport(rows_inserted=1, requests=3)
    assert run_update(*first_batch) == InstanceReport(0, 0)
    assert collect_tuples(work_list.read()) == [
        ("after", 1, at(days=9), 0, None, None),
        ("before", 2, at(), 1, at(hours=72), "box-c"),
        ("never", 2, None, 2, at(), "box-b"),
    ]
    assert collect_tuples(work_list.due("box-c"), "candidate_id") == [("before",)]


def test_posts_of_inactive_instances_are_rebalanced_across_active_instances(
    spark, tmp_path
):
    work_list = WorkList(
        spark, str(tmp_path / "list"), Catalogue(spark, str(tmp_path / "catalogue"))
    )
    orphaned = [(0, f"post-{n}", "article", at(), "down") for n in range(300)]
    owned = [
        (hour, name, "article", at(hours=hour), name)
        for hour, name in enumerate(["box-a", "box-b", "box-c"], 4)
    ]
    work_list.requests.append(
        spark.createDataFrame(orphaned + owned, work_list.requests.schema).coalesce(1)
    )

    def get_assignments(hours: int) -> dict:
        return dict(
            collect_tuples(
                work_list.assignments(at(hours=hours)), "candidate_id", "assigned_to"
            )
        )

    before = get_assignments(6)
    after = get_assignments(10)
    posts_per_instance = Counter(before.values())
    assert sorted(posts_per_instance) == [
        before[name] for name in ("box-a", "box-b", "box-c")
    ]
    assert min(posts_per_instance.values()) > 80
    assert {post for post in before if after[post] != before[post]} == {
        post for post in before if before[post] == "box-a"
    }
    assert set(after.values()) == {"box-b", "box-c"}
    assert get_assignments(12) == dict.fromkeys(before)


def test_cycle_does_not_reopen_request_closed_by_concurrent_run(
    spark, tmp_path, cut_in
):
    store = Store(spark, str(tmp_path))
    concurrent_store = Store(spark, str(tmp_path))
    store.unmatched.upsert(
        spark.createDataFrame(
            [(1, "a", "article", at())], store.unmatched.schema
        ).coalesce(1)
    )
    detail_df = create_df(spark, "responses", [detail(2, "a", article("a"))])
    cut_in(
        store.unmatched, "upsert", lambda: ingest.run_cycle(detail_df, concurrent_store)
    )
    ingest.run_cycle(create_df(spark, "responses", [page(3, article("b"))]), store)
    assert collect_tuples(concurrent_store.unmatched.read(), "candidate_id") == [("b",)]
    assert collect_tuples(store.catalogue.read(), "tweet_id") == [("a",), ("b",)]


@pytest.fixture
def stream_cycle(spark, tmp_path):
    """``stream_cycle(name, *batches)`` writes response batches and runs the named stream against a shared store."""

    def run_stream(name: str, *batches: list[dict]):
        for batch in batches:
            write_rows(
                tmp_path / name / f"{batch[0]['response_id']}.parquet",
                "responses",
                batch,
            )
        stream_df = read_stream(
            spark, str(tmp_path / name), "responses", files_per_batch=1
        )
        store = cycle.CycleStore(spark, str(tmp_path / "store"))
        query = cycle.start_cycle(
            stream_df,
            store,
            Schedule(f"{tmp_path}/progress-{name}"),
            timedelta(hours=1),
        )
        query.awaitTermination()
        return query

    return run_stream


def test_stream_tracks_details_across_runs_and_reads_history_only_for_late_pages(
    spark, tmp_path, stream_cycle, monkeypatch
):
    store = cycle.CycleStore(spark, str(tmp_path / "store"))
    file_counts = []
    original_events = EventState.events

    def spy_events(*args):
        file_counts.append(
            len((events_df := original_events(*args)).inputFiles())
            - len(args[2].rows.inputFiles())
        )
        return events_df

    monkeypatch.setattr(EventState, "events", spy_events)
    store.catalogue.load(
        create_df(
            spark,
            "catalogue",
            [sighting(1, "old", at(days=-20), tweet_source="detail")],
        )
    )
    stream_cycle(
        "ours",
        [
            page(1, article("a"), article("b")),
            detail(2, "a", article("a"), received_at=at(hours=1)),
        ],
    )
    page_kwargs = {"received_at": at(hours=71), "instance": "box-b"}
    query = stream_cycle(
        "theirs",
        [page(3, article("a"), **page_kwargs)],
        [page(4, article("b"), **page_kwargs)],
    )
    assert file_counts[:4] == [0] * 4
    assert query.lastProgress["stateOperators"][0]["numRowsRemoved"] > 0
    stream_cycle(
        "theirs", [page(5, article("old"), received_at=at(days=-19), instance="box-b")]
    )
    assert file_counts[6:] == [1, 0]
    assert collect_tuples(store.history(), "response_id", "candidate_id", "decision")[
        2:
    ] == [
        (3, "a", "fresh"),
        (4, "b", "shared"),
        (5, "old", "fresh"),
    ]


def test_micro_batches_share_requests_across_restart(
    spark, tmp_path, stream_cycle, stop_once
):
    pages = [[page(1, article("a"))], [page(2, article("a"))], [page(3, article("a"))]]
    stop_once(cycle, "run_batch", call=3)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream_cycle("ours", *pages)
    stream_cycle("ours")
    decisions = collect_tuples(
        cycle.CycleStore(spark, str(tmp_path / "store")).history(), "decision"
    )
    assert decisions == [("requested",), ("shared",), ("shared",)]
