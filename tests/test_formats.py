"""Round-trip tests for capture directories, CSV exports and the relational table. Edge-case strings are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedlake.operators import timeline
from feedlake.operators.results import parse_saved_entries
from feedlake.schemas import CATALOGUE
from feedlake.sources import captures
from feedlake.sources.database import CatalogueDatabase, default_url
from tests import builders as make
from tests.builders import at, create_df, sighting
from tests.compare import assert_same_rows, collect_dicts, collect_tuples

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a,"b"',
    "back\\slash\\",
    "line\nfeed",
    "car\r\nriage",
    "#hash",
    " 😀",
    "null",
]


def test_responses_round_trip_through_capture_directory(spark, tmp_path):
    rows = [
        make.response(n, body, at(microseconds=n))
        for n, body in enumerate([*EDGE_CASE_STRINGS, "\x00", None])
    ]
    responses = create_df(spark, "responses", rows)
    captures.write_responses(responses, str(tmp_path / "captures"))
    assert_same_rows(
        collect_dicts(captures.read_responses(spark, str(tmp_path / "captures"))),
        collect_dicts(responses),
    )


def test_reads_raw_entries_and_pages_from_directory(spark, tmp_path):
    entry = make.post_entry(
        make.result("1", retweets=make.result("2")), "promoted-tweet-1"
    )
    (tmp_path / "a b+c.json").write_text(json.dumps(entry, indent=2))
    (tmp_path / "page.json").write_text(
        json.dumps(make.page_body(make.add_entries(make.post_entry(make.result("3")))))
    )
    (tmp_path / "cut.json").write_text(json.dumps(entry)[:50])
    (tmp_path / "notes.txt").write_text(json.dumps(entry))
    posts = parse_saved_entries(captures.read_documents(spark, str(tmp_path)))
    assert collect_tuples(posts, "file_name", "seq", "post.id") == [
        ("a b+c.json", 0, "2"),
        ("a b+c.json", 1, "1"),
    ]
    assert collect_tuples(
        timeline.items(captures.read_saved_pages(spark, str(tmp_path), "me")), "id"
    ) == [("3",)]


@pytest.mark.parametrize("url", [None, " ", "host:5432/name"])
def test_database_rejects_missing_or_invalid_url(spark, url):
    with pytest.raises(ValueError, match="address"):
        CatalogueDatabase(spark, url)


def test_embedded_database_deduplicates_rows(spark):
    database = CatalogueDatabase(spark, default_url(spark))
    rows = [
        sighting(1, "a", at(microseconds=1), text="x" * 100_000),
        sighting(2, "a ", None),
        sighting(3, "a", at()),
    ]
    assert database.append(create_df(spark, "catalogue", [])) == 0
    # Duplicate the input to simulate a task retry.
    assert database.append(create_df(spark, "catalogue", rows[:2] * 2)) == 2
    assert database.append(create_df(spark, "catalogue", rows)) == 1
    assert database.apply_retention(at(microseconds=1) + timedelta(days=30)) == 1
    text_length = F.length(F.get_json_object("tweet_data", "$.text"))
    assert collect_tuples(database.read(), "tweet_id", "created_at", text_length) == [
        ("a", at(microseconds=1), 100_000),
        ("a ", None, None),
    ]


def test_database_writes_bounded_batches_across_configured_connections(
    spark, monkeypatch
):
    monkeypatch.setattr("feedlake.sources.database.ROWS_PER_COMMIT", 10)
    writes, original_save = [], DataFrameWriter.save

    def spy_save(writer):
        writes.append(
            collect_tuples(writer._df.groupBy(F.spark_partition_id()).count())
        )
        original_save(writer)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    database = CatalogueDatabase(spark, default_url(spark), connections=6)
    assert (
        database.append(
            create_df(spark, "catalogue", [sighting(n * n, "a") for n in range(180)])
        )
        == 180
    )
    assert [(len(tasks), sum(count for _, count in tasks)) for tasks in writes] == [
        (6, pytest.approx(60, abs=2))
    ] * 3
    assert collect_tuples(database.read(), "catalogue_id") == [
        (n * n,) for n in range(180)
    ]
