"""Tests for subscriptions that checkpoint by commit version, and the incremental jobs built on them."""

import pytest
from pyspark.errors import AnalysisException

from feedlake.jobs import post_states
from feedlake.sources import commits, files, upkeep
from feedlake.sources.catalogue import Catalogue
from feedlake.sources.keyed_table import KeyedTable
from feedlake.sources.subscriptions import Subscription
from feedlake.sources.upkeep import Backlog, ExpiryResult
from tests.builders import at, create_df, sighting
from tests.compare import collect_tuples


@pytest.fixture
def catalogue(spark, tmp_path) -> Catalogue:
    return Catalogue(spark, str(tmp_path / "catalogue"))


@pytest.fixture
def subscription(spark, tmp_path, catalogue) -> Subscription:
    return Subscription(Catalogue(spark, catalogue.path), str(tmp_path / "progress"))


def load(catalogue: Catalogue, *rows: dict) -> None:
    catalogue.load(create_df(catalogue.spark, "catalogue", list(rows)))


def consume_batches(
    subscription: Subscription, **options
) -> list[tuple[int, list[int]]]:
    """Consume all pending batches and return the version and row ids of each."""
    batches = []

    def record_batch(batch_df, version: int) -> int:
        batches.append(
            (version, [row_id for (row_id,) in collect_tuples(batch_df, "id")])
        )
        return 1

    assert subscription.catch_up(record_batch, **options) == len(batches)
    return batches


def interrupt_first_batch(subscription: Subscription) -> None:
    def interrupt(*_) -> int:
        raise InterruptedError("stopped by the test")

    with pytest.raises(InterruptedError):
        subscription.catch_up(interrupt)


def test_delivers_rows_exactly_once_across_compaction_and_retention(
    catalogue, subscription
):
    assert consume_batches(subscription) == []
    load(catalogue, sighting(1, "p"), sighting(2, "p", None))
    load(catalogue, sighting(3, "p"))
    assert upkeep.compact(catalogue, at(days=1)).rows == 2
    assert catalogue.apply_retention(at(days=31)) == ExpiryResult(retired=2)
    assert upkeep.get_backlogs(catalogue) == {
        subscription.progress.path: Backlog(unread=3, held=2)
    }
    assert upkeep.retired_files(catalogue) == []

    assert consume_batches(subscription, commits_per_batch=1) == [(1, [1, 2]), (2, [3])]
    assert consume_batches(subscription) == []
    assert upkeep.get_backlogs(catalogue) == {subscription.progress.path: Backlog()}
    assert catalogue.apply_retention(at(days=31)) == ExpiryResult(deleted=2)


def test_interrupted_first_batch_replays_unchanged_after_compacted_file_expires(
    catalogue, subscription
):
    load(catalogue, sighting(1, "p"))
    load(catalogue, sighting(2, "p"))
    upkeep.compact(catalogue, at(days=1))
    interrupt_first_batch(subscription)
    catalogue.apply_retention(at(days=31))
    load(catalogue, sighting(3, "p", at(days=5)))
    assert consume_batches(subscription) == [(2, [1, 2]), (5, [3])]


def test_unregistered_subscription_fails_instead_of_skipping_deleted_rows(
    catalogue, subscription
):
    consume_batches(subscription)
    load(catalogue, sighting(1, "p"), sighting(2, "p", at(days=5)))
    catalogue.unfollow(subscription.progress.path)
    assert catalogue.apply_retention(at(days=31)) == ExpiryResult(deleted=1)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        consume_batches(subscription)


def test_interrupted_and_concurrent_refreshes_count_each_sighting_once(
    spark, tmp_path, catalogue, stop_once, cut_in
):
    state_table = post_states.state_table(spark, str(tmp_path / "states"))

    def refresh() -> int:
        return post_states.refresh(spark, catalogue.path, state_table.path)

    load(catalogue, sighting(5, "a"), sighting(6, "b", None), sighting(7, "c"))
    stop_once(KeyedTable, "upsert_once", after=True)
    with pytest.raises(InterruptedError), files.independent_run():
        refresh()
    load(catalogue, sighting(1, "a"), sighting(2, "a", at(days=-1)))
    assert refresh() == 2

    load(catalogue, sighting(3, "b"))
    cut_in(KeyedTable, "read", refresh)
    assert refresh() == 0
    assert collect_tuples(
        state_table.read(), "tweet_id", "id", "sightings", "first_seen_at"
    ) == [
        ("a", 5, 3, at(days=-1)),
        ("b", 3, 2, at()),
        ("c", 7, 1, at()),
    ]
