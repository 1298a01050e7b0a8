"""Tests that batch jobs are idempotent across interruptions and reruns."""

import json

import pytest

from feedlake.jobs import exchange, ingest, service
from feedlake.jobs.store import Store
from feedlake.sources.catalogue import Catalogue
from tests.builders import (
    article,
    at,
    detail,
    create_df,
    page,
    response,
    result,
    sighting,
    write_rows,
)
from tests.compare import assert_same_rows, collect_dicts, collect_tuples

RESPONSES = [
    page(
        1,
        article("wanted"),
        article("fresh"),
        result("10", reply_to="unanswered"),
        received_at=at(hours=30),
    ),
    # This detail predates the page, so once stored it would make its own candidate appear fresh on a rerun.
    detail(2, "wanted", article("wanted"), result("11"), received_at=at(hours=29)),
    detail(3, "fresh", article("fresh"), received_at=at(hours=31)),
    response(4, "<html>"),
]
SEED = [sighting(7, "fresh", at(), tweet_source="detail")]
EXPECTED_STORED_ROWS = [
    (None, None, "fresh"),
    (1, 0, "wanted"),
    (1, 1, "fresh"),
    (1, 2, "10"),
    (2, 0, "wanted"),
    (2, 1, "11"),
]


@pytest.fixture
def inputs(tmp_path):
    responses_path = write_rows(
        tmp_path / "responses.parquet", "responses", RESPONSES * 2
    )
    return responses_path, write_rows(tmp_path / "seed.parquet", "catalogue", SEED)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_rerun_completes_cycle_interrupted_after_insert(
    spark, inputs, store, stop_once
):
    responses_path, seed_path = inputs
    stop_once(Catalogue, "add_sightings", after=True)
    with pytest.raises(InterruptedError):
        ingest.ingest(spark, responses_path, store.path, seed_path)
    assert ingest.ingest(
        spark, responses_path, store.path, seed_path
    ) == ingest.CycleReport(0, 0, 0)
    assert (
        collect_tuples(store.catalogue.read(), "response_id", "seq", "tweet_id")
        == EXPECTED_STORED_ROWS
    )
    assert collect_tuples(store.unmatched.read(), "candidate_id", "reasons") == [
        ("unanswered", "missing_parent")
    ]
    assert collect_tuples(store.rejects.read(), "response_id", "reason", "raw") == [
        (4, "bad_body", "<html>")
    ]


def test_unrequested_details_produce_rejects_but_no_records(spark, store, monkeypatch):
    staged = []
    original_materialize = ingest.materialize
    monkeypatch.setattr(
        ingest,
        "materialize",
        lambda df: staged.append(original_materialize(df)) or staged[-1],
    )
    unrequested_detail = detail(
        5, "unasked", article("unasked"), {"__typename": "TweetTombstone"}
    )
    ingest.run_cycle(
        create_df(spark, "responses", [*RESPONSES[:2], unrequested_detail]), store
    )
    assert collect_tuples(staged[-1], "response_id", "kept.seq") == [
        (2, [0, 1]),
        (5, None),
    ]
    assert collect_tuples(store.rejects.read(), "response_id", "reason") == [
        (5, "tombstone")
    ]


def test_cycle_ingests_details_requested_by_earlier_cycle(spark, store):
    assert ingest.run_cycle(
        create_df(spark, "responses", RESPONSES[:1]), store
    ) == ingest.CycleReport(3, 0, 3)
    assert ingest.run_cycle(
        create_df(spark, "responses", RESPONSES[1:2]), store
    ) == ingest.CycleReport(2, 0, 0)
    assert collect_tuples(store.unmatched.read(), "candidate_id") == [
        ("fresh",),
        ("unanswered",),
    ]
    assert store.apply_retention(at(days=32))["unmatched"].retired == 2
    assert store.unmatched.read().isEmpty()


def test_service_is_idempotent_after_retention_deletes_detail_that_suppressed_request(
    spark, inputs, store
):
    settings = service.ServiceSettings(inputs[0], store.path, at(days=31), inputs[1])
    assert collect_tuples(service.run_service(spark, settings)) == [
        ("box-a", 1, 5, 1, 0, 5)
    ]
    first_run_rows = collect_dicts(store.catalogue.read())
    service.run_service(spark, settings)
    assert_same_rows(collect_dicts(store.catalogue.read()), first_run_rows)


def test_periodic_maintenance_applies_retention_hourly(spark, store):
    store.catalogue.load(
        create_df(spark, "catalogue", [sighting(1, "a", at(minutes=10))])
    )
    times = (at(days=30, minutes=minutes) for minutes in (0, 59, 60))
    run_maintenance = service.periodic_maintenance(store, clock=lambda: next(times))
    for expected_count in (1, 1, 0):
        run_maintenance()
        assert store.catalogue.read().count() == expected_count


def test_service_rejects_missing_required_settings():
    with pytest.raises(ValueError, match="store_path, as_of"):
        service.ServiceSettings("responses", " ", None)


def test_append_results_quarantines_results_without_instance(spark, store):
    collectors = create_df(
        spark,
        "collectors",
        [{"collector_id": 1, "account_name": " 'me' "}, {"collector_id": 2}],
    )
    body = json.dumps(result("1", quotes=result("2")))
    rows = [
        {"result_id": n, "collector_id": n, "received_at": at(), "body": body}
        for n in (1, 2)
    ]
    batch = create_df(spark, "post_results", rows)
    assert ingest.append_results(batch, collectors, store) == ingest.AppendReport(2, 2)
    assert ingest.append_results(batch, collectors, store) == ingest.AppendReport(0, 0)
    assert (
        collect_tuples(store.catalogue.read(), "machine_data.source_instance")
        == [("unknown-me",)] * 2
    )


def test_merge_dump_is_idempotent(spark, tmp_path):
    def make_dump_row(row_id, post_id, created_at, machine="{}"):
        data = json.dumps({"id": post_id, "text": "theirs"})
        return {
            "id": row_id,
            "tweet_id": post_id,
            "tweet_data": data,
            "machine_data": machine,
            "created_at": created_at,
        }

    target = exchange.current_posts_table(spark, str(tmp_path / "current"))
    quarantine = exchange.quarantine_table(spark, str(tmp_path / "quarantine"))
    catalogue_df = create_df(
        spark, "catalogue", [sighting(1, "tie", at()), sighting(2, "undated", None)]
    )
    dump_rows = [
        make_dump_row(1, "tie", at()),
        make_dump_row(2, "undated", at()),
        make_dump_row(3, "new", None),
        make_dump_row(4, "x", at(), "[]"),
    ]
    for _ in range(2):
        exchange.init_current_posts(catalogue_df, target)
        exchange.merge_dump(
            create_df(spark, "catalogue_dump", dump_rows), target, quarantine
        )
        assert collect_tuples(
            target.read(), "tweet_id", "action", "tweet_data.text"
        ) == [
            ("new", "inserted", "theirs"),
            ("tie", "kept", None),
            ("undated", "updated", "theirs"),
        ]
    assert collect_tuples(quarantine.read(), "status", "raw_machine_data") == [
        ("bad_machine_data", "[]")
    ]
