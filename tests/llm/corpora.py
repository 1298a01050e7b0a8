"""Small synthetic corpora and plain-Python helpers for brute-force checks."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "kept",
    "group",
    "root",
    "node",
    "removed",
    "queue",
    "row_number",
    "position",
    "a.b",
]

_RANDOM = random.Random(0)
_WORDS = [
    "".join(_RANDOM.choices(string.ascii_lowercase, k=_RANDOM.randint(2, 8)))
    for _ in range(3000)
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = rng.choice(_WORDS)
    return " ".join(tokens)


def edge_case_documents() -> list[tuple]:
    """Return documents with nulls in every column, empty and huge texts, duplicate ids and rows, and odd characters."""
    return [
        (9000, None, "en", "web"),
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\x0b\x0c\n", "en", ""),
        (9004, "Short", None, "web"),
        (9005, "short ", "en", None),
        (9006, "Éa b c \U0001f600 İ \x00 \x1c\x85x", "fr", "\U0001f600"),
        (9007, random_text(9007, 30_000), "en", "￮"),
        (9008, "x" * 50_000, "en", "web"),
        (9009, random_text(9009, 70), "en", "web"),
        (9009, random_text(9009, 70), "en", "web"),
        (9010, random_text(9010, 70), "en", "web"),
        (9010, random_text(9011, 70), None, None),
        (None, random_text(9012, 70), "en", "web"),
        (None, random_text(9010, 70), "en", "web"),
        (-5, random_text(9013, 70), "en", "web"),
    ]


def make_documents(
    texts: Iterable[str], first: int = 0, lang: str = "en", source: str = "web"
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first)]


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: pa.Schema = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from the rows, adding each of ``CONFLICTING_COLUMNS`` with the literal value ``extra``."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(arrow_table)
        .repartition(partitions)
        .select("*", *extra_columns)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def brute_force_components(
    items: Sequence, is_similar: Callable
) -> tuple[list[int], list[set[int]]]:
    """Return each item's degree and the indices in its connected component, in input order."""
    degrees = [0] * len(items)
    components = [{index} for index in range(len(items))]
    for a, b in combinations(range(len(items)), 2):
        if is_similar(items[a], items[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                for index in (merged := components[a] | components[b]):
                    components[index] = merged
    return degrees, components


def min_component_id(rows: Sequence[tuple], component: set[int]) -> int | None:
    return min(
        (rows[index][0] for index in component if rows[index][0] is not None),
        default=None,
    )


def query_duckdb(data_dir: str, table_names: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in table_names.split():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return sort_rows(connection.execute(sql).fetchall())
