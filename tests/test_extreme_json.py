"""Tests that valid JSON exceeding the parser's limits retains all posts and that invalid JSON is rejected.

All bodies are synthetic, and some are intentionally malformed.
"""

import json
import random

import pytest
from pyspark.sql import functions as F

from feedlake.functions.json_limits import replace_lone_surrogates
from feedlake.operators import responses, results
from feedlake.plans.registry import QUERIES
from tests import builders as make
from tests.builders import START, result
from tests.compare import collect_tuples

PLACEHOLDER = "<hole>"


def fill_placeholder(document: dict, text: str) -> str:
    return json.dumps(document).replace(f'"{PLACEHOLDER}"', text)


def escape_code_units(*code_units: int) -> str:
    return "".join(rf"\u{unit:04x}" for unit in code_units)


def make_post_chain(link_type: str, post_count: int) -> str:
    text = json.dumps(result("0"))
    for post_id in range(1, post_count):
        text = fill_placeholder(result(str(post_id), **{link_type: PLACEHOLDER}), text)
    return text


def with_unknown_field(value_json: str) -> str:
    return fill_placeholder(
        result("1", quotes=result("0", unknown=PLACEHOLDER)), value_json
    )


# Pairs of (result JSON, post count). Post IDs are sequential, starting at 0.
VALID_CASES = [
    (make_post_chain("quotes", 600), 600),
    (
        make_post_chain("retweets", 700).replace(
            "retweeted_", "retweeted" + escape_code_units(ord("_"))
        ),
        700,
    ),
    (with_unknown_field("1" * 5000), 2),
    (with_unknown_field('{"' + r"na\"me" * 20_000 + '" : "]}"}'), 2),
    (with_unknown_field('["é]",' * 20_000 + "0" + "]" * 20_000), 2),
    (with_unknown_field(r'{"\ud800":1,"\ud801":2}'), 2),
]
MALFORMED_SUFFIXES = ['],"x":[1', '],"closed":true} junk', ",{}", "}", '],"values":[{}']
EXPECTED = sorted(
    (index, str(post_id))
    for index, (_, count) in enumerate(VALID_CASES)
    for post_id in range(count)
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("extreme")
    entry = make.post_entry(PLACEHOLDER)

    def make_bodies(template: dict | str) -> enumerate:
        malformed = [
            fill_placeholder(template, make_post_chain("quotes", 1)) + suffix
            for suffix in MALFORMED_SUFFIXES
        ]
        return enumerate(
            [fill_placeholder(template, text) for text, _ in VALID_CASES] + malformed
        )

    pages = [
        make.response(n, body)
        for n, body in make_bodies(make.page_body(make.add_entries(entry)))
    ]
    detail_bodies = make_bodies(make.detail_body(make.add_entries(entry)))
    tables = {
        "responses": pages
        + [make.response(100 + n, body, focal_id="1") for n, body in detail_bodies],
        "post_results": [
            {"result_id": n, "received_at": START, "body": body}
            for n, body in make_bodies(PLACEHOLDER)
        ],
        "saved_entries": [
            {"file_name": str(n), "saved_at": START, "body": body}
            for n, body in make_bodies(entry)
        ],
    }
    for table, rows in tables.items():
        make.write_rows(data_dir / f"{table}.parquet", table, rows)
    return lambda query: QUERIES[query](spark, str(data_dir))


@pytest.mark.parametrize(
    ("query", "number"),
    [
        ("normalize_items", "result_id"),
        ("timeline_posts", "response_id"),
        ("detail_posts", "response_id - 100"),
    ],
)
def test_extracts_all_posts(run, query, number):
    posts = collect_tuples(
        run(query), F.expr(number), "id", "text", F.concat_ws(",", "tags")
    )
    assert [row[:2] for row in posts] == EXPECTED
    assert [row[2:] for row in posts if row[0] == 1] == [
        ("text 0", "tweet"),
        *[("text 0", "retweet")] * 699,
    ]


def test_extracts_all_posts_from_saved_entries(run):
    assert (
        collect_tuples(run("scan_entries"), F.col("file_name").cast("int"), "id")
        == EXPECTED
    )


def test_rejects_only_bodies_with_trailing_data(run):
    bad_ids = [
        offset + len(VALID_CASES) + n
        for offset in (0, 100)
        for n in range(len(MALFORMED_SUFFIXES))
    ]
    assert collect_tuples(run("quarantine_malformed"), "response_id", "reason") == [
        (n, "bad_body") for n in bad_ids
    ]
    statuses = [
        status
        for _, status in collect_tuples(run("unwrap_results"), "result_id", "status")
    ]
    assert statuses == ["ok"] * len(VALID_CASES) + ["malformed"] * len(
        MALFORMED_SUFFIXES
    )


def test_stream_ingest_stores_all_posts(run):
    assert collect_tuples(
        run("stream_ingest"), F.col("response_id") % 100, "tweet_id"
    ) == sorted(EXPECTED * 2)


def test_replace_lone_surrogates_preserves_pairs_and_escaped_backslashes(spark):
    pair = escape_code_units(0xD83D, 0xDE00)
    backslash = "\\\\"
    valid_prefix = f"{pair} {backslash}ud800 {escape_code_units(0xD7FF)} {backslash}"
    text = F.lit(
        valid_prefix
        + escape_code_units(0xDC00, 0xD83D)
        + pair
        + escape_code_units(0xD800)
    )
    assert collect_tuples(spark.range(1), replace_lone_surrogates(text)) == [
        (f"{valid_prefix}??{pair}?",)
    ]


def post_results(spark, bodies: list[str]):
    rows = [
        {"result_id": result_id, "received_at": START, "body": body}
        for result_id, body in enumerate(bodies)
    ]
    return make.create_df(spark, "post_results", rows).repartition(4)


def nest_json(text: str, depth: int) -> str:
    return '[{"a":' * (depth // 2) + text + "}]" * (depth // 2)


def is_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_syntax_validation_is_consistent_across_nesting_depths(spark):
    rng = random.Random(1)
    valid_json = '{"a":[1,{"b":"]\\"{"},[],-2.5e3,null],"":{"c":[[true]]}}'
    texts = [
        valid_json,
        "oops not json",
        "[1,]",
        "[1 2]",
        "[[][]]",
        "[}",
        "{]",
        "{1:2}",
        "'a'",
        "NaN",
        "01",
    ]
    texts += ['"\\x"', '"\n"']
    for _ in range(60):
        position = rng.randrange(len(valid_json))
        characters = ["", *'[]{}",:\\ 1a']
        texts.append(
            valid_json[:position]
            + rng.choice(characters)
            + valid_json[position + rng.randrange(2) :]
        )
    expected = [
        "ok" if is_json(with_unknown_field(nest_json(text, 10))) else "malformed"
        for text in texts
    ]
    assert 5 < expected.count("ok") < 40
    bodies = [
        with_unknown_field(nest_json(text, depth))
        for depth in (10, 1100, 2500)
        for text in texts
    ]
    classified = collect_tuples(
        results.classify_results(post_results(spark, bodies)), "result_id", "status"
    )
    assert [status for _, status in classified] == expected * 3


def test_accepts_nesting_depths_around_parser_limit(spark):
    bodies = [
        with_unknown_field("[" * depth + "]" * depth) for depth in range(988, 1004)
    ]
    assert collect_tuples(
        results.classify_results(post_results(spark, bodies)), "status"
    ) == [("ok",)] * len(bodies)


def test_input_fields_cannot_spoof_folded_posts(spark):
    spoofed_json = json.dumps({"result": result("invented")})
    spoofed_fields = dict.fromkeys(
        ["feedlake_folded", "folded", "folded_" + "0" * 16], spoofed_json
    )
    body = json.dumps(result("1", quoted_status_result=spoofed_fields))
    assert collect_tuples(
        results.expand_results(post_results(spark, [body])), "id"
    ) == [("1",)]


def test_retweet_of_post_without_id_keeps_tag_across_nesting_depths(spark):
    def make_quoted_retweet(depth: int) -> str:
        text = fill_placeholder(
            result("retweet", retweets=result("", unknown=PLACEHOLDER)),
            nest_json("0", 200),
        )
        for post_id in range(depth):
            text = fill_placeholder(result(str(post_id), quotes=PLACEHOLDER), text)
        return text

    posts = results.normalize_results(
        post_results(spark, [make_quoted_retweet(n) for n in (0, 3, *range(446, 452))])
    )
    assert (
        collect_tuples(posts.filter("id = 'retweet'"), "post.tags")
        == [(["retweet"],)] * 8
    )


def test_rejected_record_preserves_deeply_nested_raw_json(spark):
    tombstone = (
        '{"__typename":"TweetTombstone","deep":' + nest_json('"\\"é"', 1100) + "}"
    )
    body = fill_placeholder(
        make.page_body(make.add_entries(make.post_entry(PLACEHOLDER))), tombstone
    )
    rejected_df = responses.rejects(
        make.create_df(spark, "responses", [make.response(1, body)])
    )
    assert collect_tuples(rejected_df, "reason", "raw") == [("tombstone", tombstone)]
