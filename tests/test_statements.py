"""Check that queries with a SQL equivalent match DuckDB's results on the sample and messy datasets."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from feedlake.plans.registry import QUERIES
from feedlake.plans.statements import build_statement
from tests.compare import assert_same_rows, query_duckdb, collect_dicts

KEYED_QUERIES = """
    ingest_cycle stream_detail_matches story_components thread_roots share_cascades detail_fetch_schedule match_details
    detail_wait_times redundant_details has_detail candidate_stats cursor_chain engagement_deltas posts_with_context
    author_name_history author_interactions rate_limit_episodes parse_service_log cycle_report fetch_ledger
    catalogue_lookup
""".split()


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir):
    return {"sample": sample_dir, "messy": messy_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future with the query result for each selected test case.

    Queries run concurrently because a single query leaves most cores idle on data this small.
    """

    def run_query(query: str, data: str) -> list[dict]:
        return collect_dicts(QUERIES[query](spark, folders[data]))

    comparison_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    )
    selected_cases = [item.callspec.params for item in comparison_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["data"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_rejects_match_sql_ignoring_json_formatting(spark, folders, data):
    def normalize_raw_json(rows: list[dict]) -> list[dict]:
        return [
            (
                row
                if row["reason"] == "bad_body"
                else row | {"raw": json.dumps(json.loads(row["raw"]), sort_keys=True)}
            )
            for row in rows
        ]

    actual = collect_dicts(QUERIES["quarantine_malformed"](spark, folders[data]))
    assert_same_rows(
        normalize_raw_json(actual),
        normalize_raw_json(query_duckdb(folders[data], build_statement("rejects"))),
    )
