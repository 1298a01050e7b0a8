"""Tests for physical plan properties that determine job scalability."""

import re

import pytest

from feedlake.plans.registry import QUERIES
from feedlake.sources import tables


@pytest.fixture
def plan_of(spark, sample_dir, monkeypatch, capsys):
    """Return a function that gets a query's plan with the initial repartition skipped, as it is for large inputs."""
    monkeypatch.setattr(tables, "spread", lambda df: df)

    def explain(query: str) -> str:
        QUERIES[query](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def _find_operators(plan: str, name_pattern: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {name_pattern}\b.*\n((?:.+\n)*)", plan, re.MULTILINE)


def _count_body_parses(plan: str) -> int:
    lines = (
        line
        for details in _find_operators(plan, r"\w+")
        for line in details.splitlines()
    )
    return sum(
        "from_json(" in line for line in lines if re.search(r"\b(body|json)#", line)
    )


def test_single_results_are_parsed_once_without_shuffle(plan_of):
    plan = plan_of("normalize_items")
    assert _count_body_parses(plan) == 1
    assert not _find_operators(plan, "Exchange")
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", ["detail_posts", "detail_items", "timeline_posts", "detail_candidates"]
)
def test_responses_are_shuffled_once_without_body_column(plan_of, query):
    plan = plan_of(query)
    (exchange,) = _find_operators(plan, "Exchange")
    assert "body" not in exchange
    assert "EqualTo(kind," in plan
    assert "Python" not in plan
    assert _count_body_parses(plan) == 1


def test_page_burst_detection_prunes_body_column(
    spark, sample_dir, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    original_first = df_class.first
    monkeypatch.setattr(
        df_class, "first", lambda df: df.explain("formatted") or original_first(df)
    )
    QUERIES["cursor_chain"](spark, sample_dir)
    (schema,) = re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)
    assert "body" not in schema


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        ("redundant_details", "body"),
        ("has_detail", "text"),
        ("author_activity", "text"),
        ("retry_outcomes", "endpoint"),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(query))
    assert schemas
    assert not any(unread in schema for schema in schemas)


def test_detail_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(tweet_data.tweet_source,detail)" in plan_of("recent_details")


def test_daily_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert any(
        "Partial" in limit
        for limit in _find_operators(plan_of("top_shared_posts"), "WindowGroupLimit")
    )


@pytest.mark.parametrize(
    "query",
    ["has_detail", "instance_overlap", "posts_with_context", "approx_instance_overlap"],
)
def test_no_cartesian_or_nested_loop_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(query))
