"""Test loads into the relational table and extracts from it to the archive, using an embedded database."""

import pytest
from pyspark.sql import DataFrameWriter
from feedlake.schemas import CATALOGUE
from feedlake.sources.database import CatalogueDatabase, default_url
from tests.builders import at, create_df, sighting
from tests.compare import collect_tuples


@pytest.fixture
def database(spark) -> CatalogueDatabase:
    return CatalogueDatabase(spark, default_url(spark), connections=2)


def test_load_is_atomic_and_idempotent_when_tasks_run_twice(
    spark, database, monkeypatch, stop_once
):
    df = create_df(spark, "catalogue", [sighting(n, "a") for n in range(5)])
    visible_counts = []
    original_save = DataFrameWriter.save

    def save_twice(writer) -> None:
        original_save(writer)
        original_save(writer)
        visible_counts.append(database.read().count())

    assert database.load(df.filter("id = 3")) == 1
    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    stop_once(database, "_merge")
    with pytest.raises(InterruptedError):
        database.load(df)
    assert database.load(df) == 4
    assert visible_counts == [1, 1]
    assert collect_tuples(database.read(), "id") == [(n,) for n in range(5)]
    with database._connection() as connection:
        assert (
            not connection.getMetaData().getTables(None, None, "staging%", None).next()
        )
