"""Boundary-case tests for reports, using hand-written rows and manually calculated expected results."""

import pytest
from feedlake.plans.registry import QUERIES
from tests import builders as make
from tests.builders import START, article, at, attempt, member, result, sighting
from tests.compare import collect_tuples


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query: str, **tables: list[dict]) -> list[tuple]:
        for table, rows in tables.items():
            make.write_rows(tmp_path / f"{table}.parquet", table, rows)
        return collect_tuples(QUERIES[query](spark, str(tmp_path)))

    return run_report


def make_log_rows(*lines: str | None, run_id: int = 1) -> list[dict]:
    return [
        {"run_id": run_id, "line_no": n, "collector_id": 1, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def logged(message: str, level: str = "INFO", day: int = 26) -> str:
    return f"2026-03-{day} 00:00:00,000 - app - {level} - {message}"


def test_request_report(report):
    timed = [
        attempt(1, START, 399, duration_s=0.5, size_bytes=512),
        attempt(2, START, duration_s=2.0, size_bytes=1024),
    ]
    failed = [
        attempt(3, START, 400),
        attempt(3, START, None, 2),
        attempt(4, START, 429),
        attempt(5, START, 503),
    ]
    assert report("request_report", request_log=timed * 2 + failed) == [
        ("TweetDetail", "error", 2, 1, None, None, None),
        ("TweetDetail", "ok", 2, 2, 2.5, 2.0, 1.5),
        ("TweetDetail", "rate_limited", 1, 1, None, None, None),
        ("TweetDetail", "unavailable", 1, 1, None, None, None),
    ]


def test_retry_outcomes(report):
    requests = [
        {1: 429, 2: 399},
        {1: 503, 3: 429},
        {2: 503},
        {1: 400, 2: None, 3: None},
    ]
    rows = [
        attempt(n, START, status, attempt_no)
        for n, req in enumerate(requests)
        for attempt_no, status in req.items()
    ]
    assert report("retry_outcomes", request_log=rows * 2) == [
        (0, 2, 399, "ok", 5),
        (1, 2, 429, "gave_up", 25),
        (2, 1, 503, "unfinished", 20),
        (3, 3, None, "failed", 4),
    ]


def test_rate_limit_episodes(report):
    rows = [
        attempt(n, at(days=n), status)
        for n, status in enumerate([429, 429, None, 429, 400, 399, 429])
    ]
    assert [row[2:] for row in report("rate_limit_episodes", request_log=rows * 2)] == [
        (1, at(days=0), at(days=1), 2, at(days=5)),
        (2, at(days=3), at(days=3), 1, at(days=5)),
        (3, at(days=6), at(days=6), 1, None),
    ]


def test_timeline_stats(report):
    entries = make.add_entries(
        make.post_entry(result("1", quotes=result("2"))),
        make.post_entry(None),
        make.post_entry(result("3"), "promoted-0"),
        make.module_entry(
            member(result("1", retweets=result("4"))),
            member({"__typename": "TweetTombstone"}),
        ),
        make.cursor_entry("top", ""),
        make.cursor_entry("bottom", "b"),
    )
    rows = [
        make.response(1, make.page_body(entries)),
        make.response(2, None),
        make.detail(3, "1"),
    ]
    assert report("timeline_stats", responses=rows * 2) == [
        (1, 6, 2, 1, 2, 2, 4),
        (2, 0, 0, 0, 0, 0, 0),
    ]


def test_detail_stats(report):
    malformed = {
        "item": {"itemContent": {"itemType": "TimelineTweet", "tweet_results": {}}}
    }
    body = make.detail_body(
        make.add_entries(
            make.post_entry(result("focal", quotes=result("quoted", author="2"))),
            make.module_entry(
                member(result("own")), member(result("other", author="2"))
            ),
        ),
        {
            "type": "TimelineAddToModule",
            "moduleItems": [member(result("later")), malformed, member(result("lost"))],
        },
    )
    rows = [
        make.response(1, body, focal_id="focal"),
        make.response(2, body, focal_id="absent"),
    ]
    assert report("detail_stats", responses=rows) == [
        (1, 4, 1, 1, 3, 5, 3, True),
        (2, 4, 1, 1, 3, 5, 5, False),
    ]


def test_candidate_stats(report):
    posts = [
        *map(article, ["fresh", "fresh", "stale"]),
        result("1", reply_to="fresh"),
        result("2", reply_to="x"),
    ]
    details = [
        sighting(1, "fresh", at(hours=-72, microseconds=1), tweet_source="detail"),
        sighting(2, "stale", at(hours=-72), tweet_source="detail"),
        sighting(3, "x", at(microseconds=1), tweet_source="detail"),
    ]
    actual = report(
        "candidate_stats",
        responses=[make.page(1, *posts), make.page(2)],
        catalogue=details,
    )
    assert actual == [(1, 2, 3, 0, 3, 2, 1), (2, 0, 0, 0, 0, 0, 0)]


def test_parse_service_log(report):
    invalid_date_line = logged("no such day", day=32)
    rows = make_log_rows(
        "orphan",
        logged(" a - b ", "ERROR"),
        "Traceback",
        None,
        invalid_date_line,
        logged(""),
    )
    assert report(
        "parse_service_log",
        service_log=rows * 2 + make_log_rows("other file", run_id=2),
    ) == [
        (1, 2, START, "app", "ERROR", " a - b ", f"Traceback\n\n{invalid_date_line}"),
        (1, 6, START, "app", "INFO", "", None),
    ]


def test_cycle_report(report):
    counted = [
        "Parsed 5 tweets",
        "Inserted 4 entries",
        "Inserted 2 entries",
        "Details done: 1 fetched, 3 skipped",
    ]
    ignored = ["Parsed 7 twe", "parsed 7 tweets", "Inserted 1234567890 entries"]
    messages = ["Parsed 9 tweets", "Fetching timeline", *counted, *ignored]
    rows = make_log_rows(
        *map(logged, messages),
        logged("Error adding entries", "ERROR"),
        logged("Fetching timeline again"),
    )
    assert report("cycle_report", service_log=rows) == [
        (1, 2, START, 5, 6, 1, 3, 1, 1),
        (1, 11, START, *[0] * 6),
    ]


def test_instance_coverage_and_overlap(report):
    named = [
        ("p", None, "a"),
        ("p", at(), "B"),
        ("q", at(), "a"),
        ("q", at(), "B"),
        ("r", at(), "a"),
        ("r", at(), "a"),
    ]
    unnamed = [("r", at(days=-1), None), ("s", at(), None)]
    rows = [
        sighting(n, post, time, source_instance=name)
        for n, (post, time, name) in enumerate(named + unnamed)
    ]
    assert report("instance_coverage", catalogue=rows) == [
        ("B", 2, 2, 0, 1, 2 / 3),
        ("a", 4, 3, 1, 2, 1.0),
    ]
    assert report("instance_overlap") == [("B", "a", 2, 2 / 3)]


def test_detection_delay(report):
    now = int(START.timestamp())
    delays = [-5, 1, 2, 3, 4, 5, 6, 7, 8, 969]
    rows = [
        sighting(n, str(n), at(seconds=0.9), publish_timestamp=now - delay)
        for n, delay in enumerate(delays)
    ]
    ignored = [
        sighting(20, "0", at(hours=1), publish_timestamp=now),
        sighting(21, "1", at(hours=-1), publish_timestamp=now, tweet_source="detail"),
        sighting(22, "undated", publish_timestamp=0),
    ]
    assert report("detection_delay", catalogue=rows + ignored) == [
        (START.date(), 10, 100.0, 4, 8, 969)
    ]


def test_isolated_author_forms_singleton_community(report):
    rows = [
        sighting(1, "p", author_id="1"),
        sighting(2, "q", author_id="2", reply_to_id="p"),
        sighting(3, "r", author_id="3", reply_to_id="never stored"),
        sighting(4, "s", author_id="unknown"),
    ]
    expected = [("1", "1", 2, 1, 1.0), ("2", "1", 2, 1, 1.0), ("3", "3", 1, 0, 1.0)]
    assert report("author_communities", catalogue=rows) == expected
