"""Test the 72-hour TTL boundaries and compare the fetch schedule with a reference implementation."""

import random
from datetime import timedelta

from feedlake.operators import candidates, fetches
from tests.builders import at, create_df, sighting
from tests.compare import collect_tuples

_REQUEST_SCHEMA = "response_id long, candidate_id string, requested_at timestamp"


def test_freshness_has_microsecond_precision_regardless_of_time_bucket_alignment(spark):
    microsecond = timedelta(microseconds=1)
    ttl = candidates.DETAIL_TTL
    fresh_by_age = {
        -microsecond: False,
        timedelta(0): True,
        ttl - microsecond: True,
        ttl: False,
    }
    cases = [(at(hours=hour), age) for hour in range(0, 73, 12) for age in fresh_by_age]
    catalogue_rows = [
        sighting(n, str(n), requested_at - age, tweet_source="detail")
        for n, (requested_at, age) in enumerate(cases)
    ]
    catalogue_rows += [
        sighting(100, "0", at(), tweet_source="quote"),
        sighting(101, "0", None, tweet_source="detail"),
    ]
    requests_df = spark.createDataFrame(
        [(n, str(n), requested_at) for n, (requested_at, _) in enumerate(cases)],
        _REQUEST_SCHEMA,
    )
    catalogue_df = create_df(spark, "catalogue", catalogue_rows)

    expected = [(n, fresh_by_age[age]) for n, (_, age) in enumerate(cases)]
    flagged_df = candidates.mark_pending(requests_df, catalogue_df)
    assert (
        collect_tuples(flagged_df, "response_id", ~flagged_df["is_pending"]) == expected
    )
    freshness_df = candidates.has_detail(
        requests_df.toDF("lookup_id", "tweet_id", "asked_at"), catalogue_df
    )
    assert collect_tuples(freshness_df, "lookup_id", "has_detail") == expected


def test_fetch_schedule_matches_reference_when_post_needs_multiple_passes(
    spark, monkeypatch, everything_is_hot
):
    monkeypatch.setattr(fetches, "REQUESTS_PER_PASS", 4)
    rng = random.Random(5)
    requests = [
        (n, rng.choice(["hot"] * 6 + ["a", "b"]), at(hours=12 * rng.randrange(16)))
        for n in range(60)
    ]

    expected, latest_fetch = [], {}
    for response_id, post_id, requested_at in sorted(
        requests, key=lambda request: (request[2], request[0])
    ):
        if (
            post_id not in latest_fetch
            or requested_at - latest_fetch[post_id][1] >= candidates.DETAIL_TTL
        ):
            latest_fetch[post_id] = response_id, requested_at
        expected.append(
            (
                response_id,
                post_id,
                latest_fetch[post_id][0] == response_id,
                latest_fetch[post_id][0],
            )
        )
    assert collect_tuples(
        fetches.build_fetch_schedule(spark.createDataFrame(requests, _REQUEST_SCHEMA))
    ) == sorted(expected)
