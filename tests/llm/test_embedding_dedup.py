import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedlake.llm import embedding_dedup, queries, statements, tiles
from tests.compare import collect_tuples
from tests.llm.corpora import (
    query_duckdb,
    min_component_id,
    brute_force_components,
    sort_rows,
    table,
)

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

INVALID_VECTORS = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
EDGE_CASE_ROWS = [
    *((9000 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)),
    *[
        (9100, [1, 2], None),
        (9101, [1, 2], None),
        (9102, [1, 2], 1),
        (9103, [1, 2, 0], 0),
    ],
    *[
        (9104, [1, 2], 0),
        (9104, [1, 2], 0),
        (None, [1e-40, 2e-40], 0),
        (9105, [1e38, 2e38], 0),
        (9106, [-1, -2], 0),
    ],
    *[(None, [5], 0), (9107, [-5], 0), (9108, [-7], 0)],
]


def clusters(length: int, count: int, start_id: int = 0) -> list[tuple]:
    """Generate vectors around five centroids, with many pairs on either side of the similarity threshold."""
    rng = np.random.default_rng(length)
    centroids = rng.standard_normal((5, length))
    noise = rng.standard_normal((count, length)) * rng.uniform(0.08, 0.2, (count, 1))
    return [
        (start_id + n, (centroids[n % 5] + noise[n]).astype(np.float32).tolist(), n % 2)
        for n in range(count)
    ]


def alike(a: tuple, b: tuple) -> bool:
    if a[2] is None or a[2] != b[2] or not a[1] or len(a[1]) != len(b[1] or []):
        return False
    x = np.array(a[1], float)
    y = np.array(b[1], float)
    return (
        np.isfinite([x, y]).all()
        and x.any()
        and y.any()
        and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.98
    )


@pytest.mark.parametrize("large_data", [False, True])
def test_near_duplicates_match_brute_force(spark, request, monkeypatch, large_data):
    if large_data:
        request.getfixturevalue("everything_is_hot")
        monkeypatch.setattr(tiles, "LARGE_SIDE", 16)
        monkeypatch.setattr(embedding_dedup, "LARGE_SIDE", 2)
    rows = (
        clusters(64, 300)
        + clusters(13, 100, 1000)
        + clusters(64, 20, 2000)
        + EDGE_CASE_ROWS
    )
    counts, components = brute_force_components(rows, alike)
    min_ids = [min_component_id(rows, component) for component in components]
    assert 1000 < sum(counts) < 9000
    result_df = embedding_dedup.near_duplicate_vectors(
        table(spark, rows, EMBEDDING_SCHEMA)
    )
    assert collect_tuples(result_df) == sort_rows(
        (row[0], counts[n], min_ids[n], row[0] == min_ids[n])
        for n, row in enumerate(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_dedup.near_duplicate_vectors(
            table(spark, [], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, tmp_path):
    pq.write_table(
        pa.table(list(zip(*clusters(64, 200), strict=True)), EMBEDDING_SCHEMA),
        tmp_path / "embeddings.parquet",
    )
    expected = query_duckdb(str(tmp_path), "embeddings", statements.VECTOR_CLASSES)
    assert collect_tuples(queries.vector_classes(spark, str(tmp_path))) == expected
