"""Tests for concurrent runs on a shared table.

Competing operations are injected at worst-case points, so the races do not depend on timing.
"""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedlake.analytics.posts import sightings_of
from feedlake.functions.times import EPOCH, HOUR
from feedlake.operators.candidates import has_detail
from feedlake.schemas import LONG, STRING, struct_of
from feedlake.sources import commits, day_table, files, layout, upkeep
from feedlake.sources.catalogue import Catalogue
from feedlake.sources.commits import CommitLog
from feedlake.sources.keyed_table import KeyedTable
from feedlake.sources.streams import read_stream
from feedlake.sources.upkeep import CompactionResult, ExpiryResult
from feedlake.streaming.runner import Schedule, start
from tests.builders import at, create_df, new_sightings, sighting
from tests.compare import collect_scanned_rows, collect_tuples

LATER = at(days=1)


@pytest.fixture
def catalogue(spark, tmp_path) -> Catalogue:
    return Catalogue(spark, str(tmp_path / "catalogue"))


@pytest.fixture
def rival(spark, catalogue) -> Catalogue:
    return Catalogue(spark, catalogue.path)


@pytest.fixture
def follower(spark, tmp_path, catalogue):
    """``follower(name)`` runs the named stream consumer from its checkpoint until caught up and returns the IDs read."""

    def consume_available(name: str = "follower") -> list[int]:
        schedule, ids = Schedule(str(tmp_path / name)), []
        stream_df = read_stream(
            spark, catalogue.path, "catalogue", checkpoint=schedule.checkpoint
        )
        query = start(
            stream_df, lambda batch_df, _: ids.extend(collect_ids(batch_df)), schedule
        )
        query.awaitTermination()
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
        return sorted(ids)

    return consume_available


def load(catalogue: Catalogue, **timestamps) -> int:
    """Append one row for each ``row_<id>=<created_at>`` keyword argument."""
    rows = [
        sighting(int(name.removeprefix("row_")), "p", created_at)
        for name, created_at in timestamps.items()
    ]
    return catalogue.load(create_df(catalogue.spark, "catalogue", rows))


def collect_ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_tuples(df, "id")]


def test_concurrent_commits_get_unique_sequential_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "SHELF", 7)

    def increment_total(_) -> int:
        log = CommitLog(spark, str(tmp_path))
        return log.record(
            lambda version: {
                "total": 1 + (log.entry(version)["total"] if version >= 0 else 0)
            }
        )["total"]

    with ThreadPoolExecutor(6) as pool:
        assert sorted(pool.map(increment_total, range(24))) == list(range(1, 25))
    assert {path.name for path in tmp_path.glob("commits/*/*/_*")} == {"_commit.json"}
    assert not list(tmp_path.glob("_drafts/*"))


def test_storage_without_atomic_rename_is_rejected_unless_overridden(
    spark, monkeypatch
):
    # The bucket is fake and is never contacted.
    log = CommitLog(spark.newSession(), "s3a://bucket/catalogue")
    created_dirs = []
    monkeypatch.setattr(
        files, "make_folder", lambda _, folder: created_dirs.append(folder)
    )
    for write in (log.create, lambda: log.record(lambda _: {})):
        with pytest.raises(ValueError, match="renames by copying"):
            write()
    log.spark.conf.set(commits.ATOMIC_RENAME_SETTING, "true")
    log.create()
    assert created_dirs == ["s3a://bucket/catalogue/commits"]


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [
        (files, "rename_own", 1),
        (Catalogue, "write", 1),
        (Catalogue, "commit", 1),
        (files, "rename_own", 2),
    ],
    ids=["taking ids", "writing", "committing", "renaming"],
)
def test_concurrent_appends_lose_no_rows(
    spark, catalogue, rival, cut_in, owner, method, call
):
    cut_in(
        owner, method, lambda: rival.add_sightings(new_sightings(spark, 2, 10)), call
    )
    assert catalogue.add_sightings(new_sightings(spark, 1, 30)) == 30
    rows = collect_tuples(rival.read(), "response_id", "seq", "id")
    assert [row[:2] for row in rows] == [(1, seq) for seq in range(30)] + [
        (2, seq) for seq in range(10)
    ]
    assert len({row[2] for row in rows}) == 40


@pytest.mark.parametrize("listed_documents", [0, 10])
def test_concurrent_appends_of_same_response_are_deduplicated(
    spark, catalogue, rival, cut_in, monkeypatch, listed_documents
):
    monkeypatch.setattr(day_table, "_LISTED_DOCUMENTS", listed_documents)
    cut_in(catalogue, "commit", lambda: rival.add_sightings(new_sightings(spark, 1, 3)))
    assert catalogue.add_sightings(new_sightings(spark, 1, 5)) == 2
    assert collect_tuples(catalogue.appended(), "seq") == [(seq,) for seq in range(5)]


def test_append_fails_when_rows_exceed_reserved_ids(spark, catalogue):
    with pytest.raises(Exception, match="more sightings than were counted"):
        catalogue.add_sightings(
            new_sightings(spark, 1, 3), counts={(at() - EPOCH) // HOUR: 2}
        )
    assert catalogue.read().isEmpty()


def test_read_days_scans_and_returns_only_requested_range(catalogue):
    load(
        catalogue,
        row_1=at(microseconds=-1),
        row_2=at(),
        row_3=at(hours=47),
        row_4=at(hours=48),
        row_5=None,
    )
    range_df = catalogue.read_days(date(2026, 3, 26), date(2026, 3, 27))
    assert (
        collect_tuples(range_df, "id")
        == collect_scanned_rows(range_df, "id")
        == [(2,), (3,)]
    )


def test_consumer_lagging_behind_retention_reads_each_row_once(catalogue, follower):
    load(catalogue, row_1=at(days=-2))
    assert follower() == [1]
    load(
        catalogue,
        row_2=at(days=-1),
        row_3=at(minutes=1),
        row_4=at(minutes=9),
        row_5=None,
    )
    assert catalogue.apply_retention(at(days=30, minutes=5)) == ExpiryResult(
        deleted=1, retired=2
    )
    assert upkeep.retired_files(catalogue) == []
    assert list(upkeep.get_backlogs(catalogue).values()) == [
        upkeep.Backlog(unread=3, held=1)
    ]
    assert follower() == [2, 3, 4, 5]
    assert follower("newcomer") == collect_ids(catalogue.read()) == [4, 5]
    assert len(upkeep.retired_files(catalogue)) == 1
    assert catalogue.apply_retention(at(days=30, minutes=5)) == ExpiryResult(deleted=1)


def test_consumer_skips_duplicates_left_by_interrupted_retention(
    catalogue, follower, stop_once
):
    load(catalogue, row_1=at(minutes=1), row_2=at(minutes=9))
    stop_once(catalogue, "commit", after=True)
    with pytest.raises(InterruptedError):
        catalogue.apply_retention(at(days=30, minutes=5))
    assert follower() == [2]


def test_retention_replans_when_consumer_starts_concurrently(
    catalogue, follower, cut_in
):
    load(catalogue, row_1=at(minutes=1), row_2=at(minutes=9))
    streamed_ids = []
    cut_in(catalogue, "commit", lambda: streamed_ids.extend(follower()))
    assert catalogue.apply_retention(at(days=30, minutes=5)) == ExpiryResult(retired=1)
    assert streamed_ids + follower() == [1, 2]


def test_streaming_read_requires_checkpoint(spark, catalogue):
    catalogue.commits.create()
    with pytest.raises(ValueError, match="checkpoint"):
        read_stream(spark, catalogue.path, "catalogue")


def test_compaction_merges_closed_hours_without_affecting_readers_or_writers(
    catalogue, rival, follower, cut_in, stop_once
):
    def append(row_id: int) -> None:
        load(
            rival,
            **{
                f"row_{row_id}": at(hours=row_id % 2),
                f"row_{100 + row_id}": at(hours=30),
            },
        )

    append(0)
    assert follower() == [0, 100]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(1, 8)))
    rows_before = collect_tuples(catalogue.read())
    snapshot_df = catalogue.read()

    stop_once(catalogue, "commit")
    with pytest.raises(InterruptedError):
        upkeep.compact(catalogue, at(hours=30, minutes=59))
    cut_in(catalogue, "commit", lambda: append(8))
    assert upkeep.compact(catalogue, at(hours=30, minutes=59)) == CompactionResult(
        8, files_before=8, files_after=1
    )
    assert upkeep.compact(catalogue, at(hours=31)) == CompactionResult(
        18, files_before=11, files_after=2
    )
    assert upkeep.compact(catalogue, at(hours=31)) == CompactionResult()

    assert (
        collect_tuples(snapshot_df)
        == collect_tuples(rival.read().filter("id % 100 < 8"))
        == rows_before
    )
    assert len(rival.read().inputFiles()) == 2
    assert follower() == [*range(1, 9), *range(101, 109)]
    assert catalogue.apply_retention(at(days=40)) == ExpiryResult(deleted=16, retired=2)


def test_many_small_concurrent_appends_compact_into_one_file(
    spark, catalogue, follower
):
    first_hour = (at() - EPOCH) // HOUR
    template_df = new_sightings(spark, 0, 1)

    def append(response_id: int) -> int:
        batch_df = template_df.withColumns(
            {
                "response_id": F.lit(response_id).cast("long"),
                "created_at": F.lit(at(hours=response_id % 3)),
            }
        )
        if response_id % 40 == 39:
            upkeep.compact(catalogue, LATER)
        return Catalogue(spark, catalogue.path).add_sightings(
            batch_df, counts={first_hour + response_id % 3: 1}
        )

    with ThreadPoolExecutor(6) as pool:
        assert sum(pool.map(append, range(100))) == 100
    upkeep.compact(catalogue, LATER)
    stored_df = Catalogue(spark, catalogue.path).read()
    assert len(stored_df.inputFiles()) == 1
    assert collect_tuples(stored_df, "response_id") == [
        (response_id,) for response_id in range(100)
    ]
    assert follower() == sorted(set(collect_ids(stored_df))) == collect_ids(stored_df)


def test_only_one_concurrent_compaction_takes_effect(catalogue, rival, cut_in):
    load(catalogue, row_1=at())
    load(catalogue, row_2=at())
    cut_in(catalogue, "commit", lambda: upkeep.compact(rival, LATER))
    assert upkeep.compact(catalogue, LATER) == CompactionResult()
    assert collect_ids(catalogue.read()) == [1, 2]


def test_compacting_late_rows_does_not_rewrite_large_files(
    spark, catalogue, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 100)
    for response_id, row_count in enumerate([250, 2, 3]):
        catalogue.add_sightings(new_sightings(spark, response_id, row_count))
    assert upkeep.compact(catalogue, LATER) == CompactionResult(
        5, files_before=2, files_after=1
    )


def test_layout_merges_only_closed_low_volume_hours_of_same_day():
    counts = {22: 5, 23: 5, 24: 5, 25: 1_200_000, 26: 5, 27: 5, 28: 5, None: 1}
    hours_per_file = [hours for hours, _ in layout.Layout(counts, open_from=28).files]
    assert hours_per_file == [
        (22, 23),
        (24,),
        (25,),
        (25,),
        (25,),
        (26, 27),
        (28,),
        (None,),
    ]


def test_post_lookup_skips_most_rows_with_predicate_pushdown(spark, catalogue, capsys):
    id_col = F.explode(F.sequence(F.lit(0), F.lit(59_999)).cast("array<long>"))
    sightings_df = create_df(
        spark, "catalogue", [sighting(0, "", tweet_source="detail")]
    ).withColumn("id", id_col)
    created_at = F.col("created_at") + F.make_dt_interval(
        hours=F.lit(24) * (F.col("id") % 6).cast("int")
    )
    sightings_df = sightings_df.withColumns(
        {"tweet_id": F.xxhash64("id").cast("string"), "created_at": created_at}
    )
    for predicate in ("id < 30000", "id >= 30000"):
        catalogue.load(sightings_df.filter(predicate))
    assert upkeep.compact(catalogue, at(days=9)).files_after == 6

    expected = collect_tuples(sightings_df.filter("id IN (7, 44444)"), "id", "tweet_id")
    lookups = [
        {"lookup_id": n, "tweet_id": post_id, "asked_at": at(days=2)}
        for n, post_id in [*expected, (0, "5")]
    ]
    matched_df = sightings_of(
        catalogue.read(), create_df(spark, "post_lookups", lookups)
    )
    assert sorted(map(tuple, matched_df.collect())) == expected
    assert (
        collect_tuples(
            catalogue.sightings_of([post_id for _, post_id in expected]),
            "id",
            "tweet_id",
        )
        == expected
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    # Two of the six row groups contain a requested post. Within those, only one 2,000-row page is read per ID.
    assert scan.metrics().apply("numOutputRows").value() <= 2 * 3 * 2000

    freshness_df = has_detail(
        create_df(spark, "post_lookups", lookups), catalogue.read()
    )
    freshness_df.explain("formatted")
    assert "In(tweet_id" in capsys.readouterr().out
    assert collect_tuples(freshness_df, "lookup_id", "has_detail") == [
        (0, False),
        (7, True),
        (44444, True),
    ]


def test_concurrent_upserts_apply_in_commit_order(spark, tmp_path, cut_in):
    writer, other_writer = (
        KeyedTable(spark, str(tmp_path), struct_of(key=STRING, value=LONG), ["key"])
        for _ in range(2)
    )

    def upsert(table: KeyedTable, **values: int) -> None:
        table.upsert(
            spark.createDataFrame(list(values.items()), table.schema).coalesce(1)
        )

    cut_in(writer.commits, "publish", lambda: upsert(other_writer, a=1, b=1))
    upsert(writer, b=2, c=2)
    assert dict(collect_tuples(other_writer.read())) == {"a": 1, "b": 2, "c": 2}
    for concurrent_operation in (
        lambda: upsert(other_writer, c=3),
        other_writer.compact,
    ):
        cut_in(writer.commits, "publish", concurrent_operation)
        writer.compact()
        assert collect_tuples(other_writer.read()) == [("a", 1), ("b", 2), ("c", 3)]
