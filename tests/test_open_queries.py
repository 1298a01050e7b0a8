"""Edge-case tests for queries with no unique SQL reference result, checked against exact values or plain Python."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from feedlake.operators.candidates import DETAIL_TTL
from feedlake.plans import operations, responses
from feedlake.plans.statements import build_statement
from tests.compare import query_duckdb, collect_tuples


@pytest.fixture(scope="module")
def sightings(messy_dir) -> list[dict]:
    rows = query_duckdb(messy_dir, build_statement("sightings"))
    return [
        row | {"author_id": None} if row["author_id"] in ("", "unknown") else row
        for row in rows
    ]


def test_instance_overlap(spark, messy_dir, sightings):
    posts = defaultdict(set)
    for row in sightings:
        posts[row["source_instance"]].add(row["tweet_id"])
    expected = [
        (
            a,
            b,
            len(posts[a] | posts[b]),
            pytest.approx(len(posts[a] & posts[b]) / len(posts[a] | posts[b])),
        )
        for a, b in combinations(sorted(posts.keys() - {None}), 2)
    ]
    assert (
        collect_tuples(operations.approx_instance_overlap(spark, messy_dir)) == expected
    )


def test_heavy_hitters_include_all_known_keys_in_small_catalogue(
    spark, messy_dir, sightings
):
    key_counts = Counter(
        key
        for row in sightings
        for key in (("post", row["tweet_id"]), ("author", row["author_id"]))
    )
    expected = sorted(
        (kind, key, count) for (kind, key), count in key_counts.items() if key
    )
    assert collect_tuples(operations.approx_heavy_hitters(spark, messy_dir)) == expected


def test_detail_filter(spark, messy_dir):
    fresh_ids = {
        row["tweet_id"]
        for row in query_duckdb(messy_dir, build_statement("recent_details"))
    }
    lookup_ids = {
        row["tweet_id"] for row in query_duckdb(messy_dir, "FROM post_lookups")
    } - {None}
    filter_results = dict(
        collect_tuples(operations.approx_detail_filter(spark, messy_dir))
    )
    positive_ids = {
        post_id for post_id, maybe_fresh in filter_results.items() if maybe_fresh
    }
    assert filter_results.keys() == lookup_ids
    assert set() < fresh_ids & lookup_ids <= positive_ids
    assert len(positive_ids - fresh_ids) <= 3


@pytest.fixture(scope="module")
def response_by_response(messy_dir) -> tuple[list[dict], set[tuple]]:
    """Compute the expected candidate outcomes and stored sighting keys sequentially, without batching."""
    candidates, fetches, posts, stored = (
        query_duckdb(messy_dir, build_statement(name))
        for name in (
            "detail_candidates",
            "detail_fetches",
            "union_sightings",
            "sightings",
        )
    )
    accepted_ids = {
        row["response_id"]
        for row in query_duckdb(messy_dir, "FROM responses WHERE kind = 'timeline'")
    }
    events = [
        (row["requested_at"], False, row["response_id"], row) for row in candidates
    ]
    events += [(row["received_at"], True, row["response_id"], row) for row in fetches]

    def is_within_ttl(earlier, later) -> bool:
        return earlier is not None and timedelta(0) <= later - earlier < DETAIL_TTL

    last_request = defaultdict(dict)
    for event_time, is_detail, response_id, row in sorted(
        events, key=lambda event: event[:3]
    ):
        post_id = row["focal_id" if is_detail else "candidate_id"]
        is_requested = is_within_ttl(
            last_request[post_id].get("requested_at"), event_time
        )
        if is_detail and is_requested and last_request[post_id]["answered_at"] is None:
            last_request[post_id] |= {
                "detail_response_id": response_id,
                "answered_at": event_time,
            }
            stored += [
                sighting for sighting in posts if sighting["response_id"] == response_id
            ]
            accepted_ids.add(response_id)
        elif not is_detail:
            details = (
                record
                for record in stored
                if (record["tweet_id"], record["tweet_source"]) == (post_id, "detail")
            )
            is_fresh = any(
                is_within_ttl(record["created_at"], event_time) for record in details
            )
            decision = (
                "fresh" if is_fresh else "shared" if is_requested else "requested"
            )
            row |= {
                "decision": decision,
                "detail_response_id": None,
                "answered_at": None,
            }
            if decision == "requested":
                last_request[post_id] = row
    assert {row["decision"] for row in candidates} == {"fresh", "shared", "requested"}
    return candidates, {
        (row["response_id"], row["seq"])
        for row in posts
        if row["response_id"] in accepted_ids
    }
