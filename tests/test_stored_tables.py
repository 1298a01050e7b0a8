"""Tests for appends, retention and upserts, including recovery from interrupted runs."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedlake.plans import details, operations
from feedlake.schemas import CATALOGUE, LONG, STRING, struct_of
from feedlake.sources import day_table, files, keyed_table, layout, scratch, upkeep
from feedlake.sources.catalogue import Catalogue
from feedlake.sources.commits import CommitLog
from feedlake.sources.layout import count_by_hour
from feedlake.sources.tables import read_table
from feedlake.sources.upkeep import ExpiryResult
from tests.builders import at, create_df, new_sightings, sighting
from tests.compare import (
    assert_same_rows,
    collect_scanned_rows,
    collect_dicts,
    collect_tuples,
)

CUTOFF = at(hours=12, minutes=30)
AS_OF = CUTOFF + timedelta(days=30)
EXPIRED = [
    sighting(1, "a", at(days=-9)),
    sighting(2, "a", CUTOFF - timedelta(microseconds=1)),
]
RETAINED = [
    sighting(3, "a", CUTOFF, text="é\n"),
    sighting(4, "b", None),
    sighting(5, "c", at(days=99), tags=[None]),
]


def _data_files(catalogue) -> list[str]:
    return sorted(map(str, Path(catalogue.path).rglob("*.parquet")))


def _read_ids_on_disk(spark, catalogue) -> list[int]:
    return [
        row_id
        for (row_id,) in collect_tuples(
            spark.read.parquet(*_data_files(catalogue)), "id"
        )
    ]


@pytest.fixture
def catalogue(spark, tmp_path):
    table = Catalogue(spark, str(tmp_path / "a store" / "catalogue"))
    table.load(create_df(spark, "catalogue", EXPIRED + RETAINED))
    return table


@pytest.fixture
def another_run():
    with files.independent_run():
        yield


@pytest.mark.parametrize("many_files", [1, day_table.MANY_FILES])
def test_ids_stay_unique_across_appends_replays_and_lost_reservations(
    spark, catalogue, monkeypatch, many_files
):
    monkeypatch.setattr(day_table, "MANY_FILES", many_files)
    assert catalogue.add_sightings(new_sightings(spark, 1, 30)) == 30
    assert catalogue.add_sightings(new_sightings(spark, 1, 40)) == 10
    assert catalogue.add_sightings(new_sightings(spark, 1, 1).limit(0)) == 0
    monkeypatch.setattr(
        catalogue, "reservations", CommitLog(spark, f"{catalogue.path}/_started_anew")
    )
    assert catalogue.add_sightings(new_sightings(spark, 2, 20, at(days=1))) == 20
    ids = _read_ids_on_disk(spark, catalogue)
    assert len(ids) == len(set(ids)) == 65


def test_append_scans_only_files_for_hours_in_batch(spark, catalogue):
    batch_df = new_sightings(spark, 1, 3, at(hours=5))
    assert catalogue.add_sightings(batch_df) == 3
    for hour in (4, 6, 100):
        catalogue.add_sightings(new_sightings(spark, hour, 3, at(hours=hour)))
    counts = count_by_hour(batch_df, "created_at")
    new_rows_df = catalogue._absent(
        batch_df, ["response_id", "seq"], counts, catalogue.snapshot()
    )
    assert collect_scanned_rows(new_rows_df, "created_at") == [(at(hours=5),)] * 3
    assert catalogue.add_sightings(batch_df) == 0


def test_orphaned_output_from_killed_application_is_never_committed(spark, catalogue):
    orphan_path = f"{catalogue.path}/_drafts/_killed/appended-killed"
    new_sightings(spark, 1, 3).withColumn("id", F.lit(-1).cast("long")).write.parquet(
        orphan_path
    )
    assert catalogue.add_sightings(new_sightings(spark, 1, 3)) == 3
    assert catalogue.read().filter("response_id = 1").count() == 3


def test_retried_write_tasks_count_and_store_rows_once(spark, tmp_path, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed by the test")

    table = Catalogue(spark, str(tmp_path))
    original_lay_out = table.lay_out

    def flaky_lay_out(*args):
        df = original_lay_out(*args)
        return df.mapInArrow(fail_first_attempt, df.schema)

    monkeypatch.setattr(layout, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(table, "lay_out", flaky_lay_out)
    assert table.add_sightings(new_sightings(spark, 1, 300)) == 300
    ids = _read_ids_on_disk(spark, table)
    assert len(ids) == len(set(ids)) == 300


def test_high_volume_day_is_split_into_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 50)
    table = Catalogue(spark, str(tmp_path))
    table.add_sightings(new_sightings(spark, 1, 300))
    assert len(table.read().inputFiles()) == 6
    assert len(set(_read_ids_on_disk(spark, table))) == 300


@pytest.mark.parametrize("stopped", [None, "before its commit", "after its commit"])
def test_retention_removes_exactly_the_expired_rows_from_disk(
    spark, catalogue, stop_once, stopped
):
    if stopped:
        stop_once(catalogue, "commit", after=stopped == "after its commit")
        with pytest.raises(InterruptedError):
            catalogue.apply_retention(AS_OF)
        assert collect_tuples(catalogue.read(), "id") == [
            (n,) for n in range(3 if "after" in stopped else 1, 6)
        ]
    assert catalogue.apply_retention(AS_OF) == ExpiryResult(deleted=2)
    assert catalogue.apply_retention(AS_OF) == ExpiryResult()
    assert _read_ids_on_disk(spark, catalogue) == [3, 4, 5]
    assert_same_rows(
        collect_dicts(catalogue.read().select(CATALOGUE.names)),
        collect_dicts(create_df(spark, "catalogue", RETAINED)),
    )


def test_retention_soft_deletes_rows_from_another_run_for_all_readers(
    spark, catalogue, another_run
):
    store_path = catalogue.path.removesuffix("/catalogue")
    files_before = _data_files(catalogue)
    assert catalogue.apply_retention(AS_OF) == ExpiryResult(deleted=0, retired=2)
    assert catalogue.apply_retention(AS_OF) == ExpiryResult()
    assert _data_files(catalogue) == files_before != []
    for df in (catalogue.read(), read_table(spark, store_path, "catalogue")):
        assert collect_tuples(df, "id") == [(3,), (4,), (5,)]
        assert (1,) not in collect_scanned_rows(df, "id")
    assert collect_tuples(
        operations.catalogue_counts(spark, store_path), F.sum("rows_inserted")
    ) == [(3,)]
    assert collect_tuples(
        spark.read.parquet(*upkeep.retired_files(catalogue)), "id"
    ) == [(1,)]
    assert catalogue.apply_retention(AS_OF + timedelta(hours=1)) == ExpiryResult(
        retired=1
    )
    assert len(upkeep.retired_files(catalogue)) == 2


def test_store_query_scans_only_requested_days(spark, catalogue):
    recent_df = details.recent_details(
        spark, catalogue.path.removesuffix("/catalogue"), as_of=at(days=100)
    )
    assert collect_scanned_rows(recent_df, "id") == [(5,)]


def test_only_paths_owned_by_current_run_can_be_removed(spark, tmp_path):
    with pytest.raises(ValueError, match="did not make it"):
        files.remove_owned_path(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_scope_cleans_up_on_exit(spark):
    with scratch.scratch_scope(spark):
        path = scratch.scratch_path(spark, "test")
        files.write_text(spark, f"{path}/note", "x")
        assert path.startswith(scratch.get_checkpoint_dir(spark))
    assert files.find(spark, path, "*") == []


def test_upserts_deletes_failed_writes_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), struct_of(key=STRING, value=LONG), ["key"]
    )
    expected = {}
    for changes in [
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {"b": None},
        {"b": 4},
        {"a": None},
        {None: 6},
    ]:
        table.upsert(
            spark.createDataFrame(list(changes.items()), table.schema),
            delete=F.col("value").isNull(),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(collect_tuples(table.read())) == expected
    assert len(list(tmp_path.glob("commits/*/*/rows-*"))) < 8

    with pytest.raises(Exception, match="made to fail"):
        table.upsert(
            table.read().withColumn("value", F.raise_error("made to fail").cast("long"))
        )
    assert dict(collect_tuples(table.read())) == expected
