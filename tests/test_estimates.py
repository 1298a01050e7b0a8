"""Validate sketches against exact counts and models against held-out data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from feedlake.models import engagement, rate_limits, topics
from feedlake.plans import content, operations
from feedlake.plans.statements import build_statement
from tests.builders import at, attempt, create_df, sighting
from tests.compare import query_duckdb, collect_dicts, collect_tuples

POSTS_PER_DAY = 60_000


def test_latency_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    groups = query_duckdb(
        data_dir,
        "SELECT coalesce(region, 'unknown') AS place, endpoint, list(duration_s ORDER BY duration_s) AS durations "
        "FROM (SELECT DISTINCT * FROM request_log) LEFT JOIN collectors USING (collector_id) "
        "WHERE status_code < 400 AND duration_s IS NOT NULL GROUP BY ALL ORDER BY ALL",
    )
    for group, row in zip(
        groups,
        collect_tuples(operations.approx_region_latency(spark, data_dir)),
        strict=True,
    ):
        n = len(group["durations"])
        assert row[:3] == (group["place"], group["endpoint"], n)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = [
                rank
                for rank, duration in enumerate(group["durations"], 1)
                if duration == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


@pytest.mark.parametrize("earlier_posts", [0, 1])
def test_forecast_handles_little_or_no_training_data(spark, earlier_posts):
    rows = [
        sighting(
            2 * post_id + hour,
            str(post_id),
            at(days=-post_id, hours=hour),
            favorite_count=5,
            publish_timestamp=1,
        )
        for post_id in range(earlier_posts + 1)
        for hour in (0, 1)
    ]
    forecast = engagement.forecast_likes(create_df(spark, "catalogue", rows), at())
    assert collect_tuples(forecast.predictions) == [("0", 5, 5, pytest.approx(5))]


def test_rate_limit_features_count_only_strictly_earlier_attempts_across_time_buckets(
    spark,
):
    minutes = [-16, -15, -1, 0, 0, 1]
    log_df = create_df(
        spark,
        "request_log",
        [attempt(n, at(minutes=minute), 429) for n, minute in enumerate(minutes)] * 2,
    )
    counts = collect_tuples(
        rate_limits.build_examples(log_df),
        "request_id",
        F.round(F.expm1("limited_15m")),
    )
    assert [count for _, count in counts] == [0, 1, 2, 2, 2, 3]


def test_recovers_synthetic_topics(spark):
    # Each synthetic text mixes common filler words with a few words from one topic.
    rng = random.Random(6)
    topic_names = ("sea", "farm", "law", "art", "ice", "tax")
    vocabulary = {
        topic: [topic + letter for letter in "abcdefghijkl"] for topic in topic_names
    }
    filler = ["fill" + letter for letter in "abcdefgh"]
    true_topics = rng.choices(list(vocabulary), k=900)
    texts = [
        rng.sample(rng.sample(vocabulary[topic], 4) + rng.sample(filler, 4), 8)
        for topic in true_topics
    ]
    rows = [sighting(n, str(n), text=" ".join(words)) for n, words in enumerate(texts)]
    rows.append(sighting(-1, "-1", text="https://a.example/x"))
    labelled = collect_dicts(topics.assign_topics(create_df(spark, "catalogue", rows)))

    assert len(labelled) == 901
    assert len({row["topic"] for row in labelled}) == len(vocabulary) + 1
    for row in labelled:
        if row["tweet_id"] == "-1":
            assert row["topic"] == topics.GENERAL_TOPIC
        else:
            assert {row["topic"], *row["typical_words"].split()} <= set(
                vocabulary[true_topics[int(row["tweet_id"])]]
            )


def test_author_communities_have_high_modularity(spark, sample_dir):
    authors = {
        row["author_id"]: row
        for row in collect_dicts(content.author_communities(spark, sample_dir))
    }
    volumes, internal_weight = Counter(), 0
    for edge in query_duckdb(sample_dir, build_statement("author_interactions")):
        community_ids = [
            authors[edge[column]]["community_id"]
            for column in ("from_author", "to_author")
        ]
        volumes.update(community_ids * edge["weight"])
        internal_weight += 2 * edge["weight"] * (community_ids[0] == community_ids[1])
    modularity = internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.45
    assert sum(
        row["interactions"] * row["inside_share"] for row in authors.values()
    ) == pytest.approx(internal_weight)
    sizes = Counter(row["community_id"] for row in authors.values())
    assert all(
        row["community_size"] == sizes[row["community_id"]] for row in authors.values()
    )
