"""Data skipping for looking up a small set of IDs in a large Parquet table.

Each file is sorted by the ID column and has a Bloom filter on it. Pushing an ID list down to the scan skips nearly all
row groups by Bloom filter, and most pages in the remaining row groups by their min/max statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of IDs worth pushing down. At this limit, false positives cause 1% of row groups to be read.
FEW_IDS = 1000
_BLOOM_FILTER_FPP = 0.01 / FEW_IDS

_PAGE_ROWS = 2000
_MAX_BLOOM_FILTER_BYTES = 4 << 20


def write_options(column: str, rows: int) -> dict[str, object]:
    """Return Parquet write options for lookups by ``column``, given an approximate maximum of ``rows`` per file."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.expected.ndv#{column}": rows,
        f"parquet.bloom.filter.fpp#{column}": _BLOOM_FILTER_FPP,
        "parquet.bloom.filter.max.bytes": _MAX_BLOOM_FILTER_BYTES,
        "parquet.page.row.count.limit": _PAGE_ROWS,
    }


def collect_pushdown_ids(rows: DataFrame, column: str) -> list | None:
    """Return a column's sorted, distinct non-null values, or None if there are more than ``FEW_IDS``."""
    ids = [
        value for (value,) in rows.select(column).dropna().distinct().take(FEW_IDS + 1)
    ]
    return sorted(ids) if len(ids) <= FEW_IDS else None


def build_pushdown_filter(column: str, ids: list | None) -> Column:
    """Build a pushdown predicate from the result of ``collect_pushdown_ids``. If ``ids`` is None, match every row."""
    return F.lit(True) if ids is None else F.col(column).isin(ids)
