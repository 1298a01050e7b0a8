"""String helpers shared by parsing and reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

_OUTER_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_TAG = r"(?<!\S)[#$]\p{L}[\p{L}\p{Nd}_]*"


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def or_blank(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_unknown(value: Column) -> Column:
    """Replace an empty or ``unknown`` author id, handle or name with null."""
    return F.when(~value.isin("", UNKNOWN), value)


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(r"\P{IsWhite_Space}")


def clean_setting(value: Column) -> Column:
    """Strip surrounding whitespace, then surrounding quotes, from a manually entered setting."""
    return F.btrim(F.regexp_replace(value, _OUTER_SPACE, ""), F.lit("'\""))


def extract_tags(text: Column) -> Column:
    """Extract the distinct ``#hashtags`` and ``$tickers`` from the text, in lowercase."""
    tags = F.regexp_extract_all(text, F.lit(_TAG), 0)
    return F.array_distinct(F.transform(tags, lambda tag: F.lower(tag)))
