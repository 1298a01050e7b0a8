"""Tests for normalizing raw results into post records. All bodies, including malformed ones, are synthetic."""

import json

import pytest

from feedlake.operators.results import classify_results, normalize_results
from tests.builders import START, article, create_df, result, visibility_wrapper
from tests.compare import collect_dicts


def _post_with_user(**user_fields) -> dict:
    return result("1", core={"user_results": {"result": user_fields}})


def _post_with_date(created_at) -> dict:
    return result("1", legacy={"created_at": created_at})


def _make_media(*urls) -> dict:
    return {"media": [{"media_url_https": url} if url else {} for url in urls]}


def _post_with_note(**note_fields) -> dict:
    return result(
        "1", text="short", note_tweet={"note_tweet_results": {"result": note_fields}}
    )


def _make_post_chain(length: int, relation: str) -> dict:
    post = result("0", text="deepest")
    for post_id in range(1, length):
        post = result(str(post_id), **{relation: post})
    return post


FIELD_CASES = {
    "no user": (
        result("1", author=None),
        {"author_id": "unknown", "author_handle": "unknown"},
    ),
    "empty author id": (result("1", author=""), {"author_id": ""}),
    "handle ends the search": (
        _post_with_user(core={"screen_name": "a"}, legacy={"name": "B"}),
        {"author_name": "unknown"},
    ),
    "later place overwrites": (
        _post_with_user(
            core={"name": "A"}, legacy={"screen_name": "b", "name": "B"}, name="C"
        ),
        {"author_handle": "b", "author_name": "B"},
    ),
    "handle spelled unknown": (
        _post_with_user(
            core={"screen_name": "unknown", "name": "A"}, screen_name="c", name=""
        ),
        {"author_handle": "c", "author_name": "A"},
    ),
    "date with offset": (
        _post_with_date("Sun Jan 25 17:01:51 +0200 2026"),
        {"publish_timestamp": 1769353311},
    ),
    "mail date, wrong weekday": (
        _post_with_date("Fri, 1 Jan 1970 06:00:00 +0545"),
        {"publish_timestamp": 900},
    ),
    "impossible date": (
        _post_with_date("Mon Feb 30 09:15:00 +0000 2026"),
        {"publish_timestamp": 0},
    ),
    "iso date": (_post_with_date("2026-03-03T09:15:00Z"), {"publish_timestamp": 0}),
    "two media lists": (
        result(
            "1",
            legacy={
                "entities": _make_media("a", None, "a"),
                "extended_entities": _make_media("c", "b", "a", "c"),
            },
        ),
        {"media": ["a", "a", "c", "b"]},
    ),
    "article body": (
        article(
            "1",
            title="T",
            content_state={"blocks": [{"text": " a"}, {}, {"text": "b "}]},
        ),
        {"text": " a\n\nb ", "tags": ["article", "tweet"]},
    ),
    "blank article body": (
        article("1", title="T", content_state={"blocks": [{"text": "　\t"}]}),
        {"text": "T\n"},
    ),
    "empty article": (article("1"), {"text": "\n", "tags": ["article", "tweet"]}),
    "article without result": (
        result("1", article={}),
        {"text": "text 1", "tags": ["tweet"]},
    ),
    "empty note": (_post_with_note(text=""), {"text": ""}),
    "note without text": (_post_with_note(), {"text": "short"}),
    "retweet of an article": (
        result("1", retweets=article("2", title="T", preview_text="p")),
        {"text": "T\np", "tags": ["retweet"], "retweet_tweet_id": "2"},
    ),
    "retweet of a tombstone": (
        result("1", retweets={"__typename": "TweetTombstone"}),
        {"tags": [], "text": "text 1"},
    ),
    "retweet of a wrapped post": (
        result("1", retweets=visibility_wrapper(result("2"))),
        {"tags": [], "retweet_tweet_id": None},
    ),
    "retweet without id": (
        result("1", retweets={"__typename": "Tweet"}),
        {"tags": ["retweet"], "retweet_tweet_id": None},
    ),
    "long chain of retweets": (
        _make_post_chain(120, "retweets"),
        {"text": "deepest", "retweet_tweet_id": "118"},
    ),
    "members of wrong types": (
        result(
            "1",
            legacy={"favorite_count": [], "entities": 5, "reply_count": 2},
            views="many",
            core=[1],
        ),
        {"text": "text 1", "media": []},
    ),
}
TREE_CASES = {
    "retweet of a quote": (
        result("1", retweets=result("2", quotes=result("3"))),
        ["r", "rq", ""],
    ),
    "both children": (
        result("1", retweets=result("2"), quotes=result("3", retweets=result("4"))),
        ["r", "", "qr", "q"],
    ),
    "nothing below a skipped child": (
        result("1", quotes=result("", quotes=result("3"))),
        [""],
    ),
    "long chain of quotes": (
        _make_post_chain(150, "quotes"),
        ["q" * depth for depth in range(150)],
    ),
}
BODY_CASES = {
    json.dumps(visibility_wrapper(result("1"))): "ok",
    '{"legacy": {"id_str": ""}, "legacy": {"id_str": "1"}}': "ok",
    ' \n{"\\u006cegacy": {"id_str": "1"}}\n': "ok",
    json.dumps(visibility_wrapper(visibility_wrapper(result("1")))): "no_legacy",
    '{"legacy": {}}': "no_legacy",
    '{"legacy": {"lang": "en"}, "rest_id": "1"}': "no_id",
    '{"__typename": "TweetUnavailable"}': "unavailable",
    '{"__typename": "TweetTombstone", "tweet": null}': "tombstone",
    **dict.fromkeys([None, "", "[]", "[{}]", "null"], "malformed"),
    **dict.fromkeys(
        ["{", "{}}", "{} {}", "{},{}", "{'a': 1}", '{"a": NaN}'], "malformed"
    ),
}


def _make_post_results_df(spark, bodies):
    rows = [
        {"result_id": result_id, "received_at": START, "body": body}
        for result_id, body in enumerate(bodies)
    ]
    return create_df(spark, "post_results", rows)


@pytest.fixture(scope="module")
def parsed(spark) -> dict[str, dict[str, dict]]:
    """Return the parsed posts for each test case, keyed by path in emission order."""
    cases = FIELD_CASES | TREE_CASES
    posts_df = normalize_results(
        _make_post_results_df(spark, (json.dumps(raw) for raw, _ in cases.values()))
    )
    rows = collect_dicts(posts_df.orderBy("seq").select("result_id", "path", "post"))
    return {
        name: {row["path"]: row["post"] for row in rows if row["result_id"] == n}
        for n, name in enumerate(cases)
    }


@pytest.mark.parametrize("case", FIELD_CASES)
def test_fields(parsed, case):
    expected = FIELD_CASES[case][1]
    assert {name: parsed[case][""][name] for name in expected} == expected


@pytest.mark.parametrize("case", TREE_CASES)
def test_emission_order(parsed, case):
    assert list(parsed[case]) == TREE_CASES[case][1]


def test_statuses(spark):
    assert {
        row["body"]: row["status"]
        for row in collect_dicts(
            classify_results(_make_post_results_df(spark, BODY_CASES))
        )
    } == BODY_CASES
