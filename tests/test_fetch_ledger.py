"""Tests for the fetch ledger, using synthetic logs."""

from feedlake.analytics.logs import fetch_outcomes
from tests.builders import at, create_df
from tests.compare import collect_tuples

PAGE = "Fetching timeline"
DETAIL = "Fetching detail for "
STORED = "Inserted 3 entries"


def request_log_line(status: object) -> str:
    return f"Request GET /x | status={status} duration=1s"


def log_file(run_id: int, collector_id: int, *fetches: tuple) -> list[dict]:
    lines = [
        f"2026-03-26 00:00:{second:02d},000 - app - INFO - {msg}"
        for second, *msgs in fetches
        for msg in msgs
    ]
    return [
        dict(run_id=run_id, line_no=n, collector_id=collector_id, line=line)
        for n, line in enumerate(lines)
    ]


def test_fetch_outcomes_and_recovery_times(spark):
    first_log = log_file(
        1,
        7,
        (0, STORED),
        (1, PAGE, request_log_line(200), STORED, "Error adding entries: gone"),
        (2, PAGE, request_log_line(429), request_log_line(200)),
        (3, DETAIL + "7", request_log_line(200), request_log_line(503)),
        (4, DETAIL, request_log_line(200), "Request failed: timeout"),
        (5, DETAIL + "9", "request | status=200"),
    )
    second_log = log_file(
        2,
        7,
        (2, PAGE, STORED),
        (6, DETAIL, STORED),
        (7, PAGE, request_log_line(200), STORED),
    )
    third_log = log_file(
        3, 8, (3, DETAIL + "7", STORED), (4, PAGE, STORED), (8, DETAIL + "7", STORED)
    )
    ledger = fetch_outcomes(
        create_df(spark, "service_log", first_log * 2 + second_log + third_log)
    )
    rows = collect_tuples(
        ledger,
        "run_id",
        "line_no",
        "kind",
        "focal_id",
        "last_status",
        "outcome",
        "recovered_at",
    )
    assert [row[1:] for row in rows[:5]] == [
        (1, "timeline", None, 200, "insert_lost", at(seconds=2)),
        (5, "timeline", None, 200, "nothing_stored", at(seconds=7)),
        (8, "detail", "7", 503, "request_failed", at(seconds=8)),
        (11, "detail", None, None, "request_failed", None),
        (14, "detail", "9", None, "unfinished", None),
    ]
    assert [row[-2:] for row in rows[5:]] == [("stored", None)] * 6
