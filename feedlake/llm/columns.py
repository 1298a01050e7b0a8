"""Column expressions shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedlake.functions.arrays import record

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def has_word(text: Column) -> Column:
    """Check whether the text contains a word. Most texts start with one, which short-circuits the regex."""
    return (text >= "!") | text.rlike(WORD)


def word_count(text: Column | str) -> Column:
    """Count the ``words`` in the text."""
    return F.size(words(text)).cast("long")


def fingerprint(*cols: Column | str) -> Column:
    """Hash long values into a 128-bit grouping or join key. A 64-bit hash would collide in a large corpus."""
    return record(high=F.xxhash64(*cols), low=F.xxhash64(F.lit(1), *cols))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct with numbered fields to avoid name collisions with operator columns."""
    fields = [
        StructField(f"c{index}", field.dataType)
        for index, field in enumerate(df.schema)
    ]
    return F.struct("*").cast(StructType(fields)).alias("row")


def unpack_row(
    df: DataFrame, exclude: Iterable[str] = (), **overrides: Column
) -> list[Column]:
    """Restore the columns packed by ``pack_row`` to their names, dropping ``exclude`` and applying ``overrides``."""
    excluded = {name.lower() for name in exclude}
    return [
        overrides.get(name.lower(), F.col(f"row.c{index}")).alias(name)
        for index, name in enumerate(df.columns)
        if name.lower() not in excluded
    ]
