"""Parse JSON text that may be truncated or malformed, not match the schema, or exceed the parser's limits.

Spark's JSON readers stop after the first value and ignore trailing content. To detect it, the text is parsed as the
first element of an array whose second element is a sentinel. The array and the sentinel use a random field name that
the input cannot predict, so the sentinel is in the expected position only if the text is exactly one value.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from feedlake.functions.arrays import let, record
from feedlake.functions.json_limits import (
    flatten_containers,
    defer_deep_values,
    restore_deep_values,
    truncate_long_names,
    replace_lone_surrogates,
)
from feedlake.schemas import BOOLEAN, FOLDED_FIELD, STRING, VARIANT, struct_of
from feedlake.session import cached_expression

_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "misfit",
}


def _repair_json(text: Column) -> Column:
    """Rewrite JSON that the parser rejects to fit its limits. Return null if it already parses or is not JSON."""

    def repair_if_valid(shortened: Column) -> Column:
        wrapped = F.concat(
            F.lit('{"":['),
            flatten_containers(shortened),
            F.lit(f'],"{_SENTINEL_FIELD}":true}}'),
        )
        return F.when(
            F.from_json(
                wrapped, struct_of(**{_SENTINEL_FIELD: BOOLEAN}), _STRICT_JSON_OPTIONS
            )[_SENTINEL_FIELD],
            defer_deep_values(shortened),
        )

    at_wrapped_depth = F.concat(F.lit('{"":['), text, F.lit("]}"))
    is_rejected = F.json_object_keys(at_wrapped_depth).isNull() & text.rlike(
        r"\}\s*+\z"
    )
    return F.when(is_rejected, let(truncate_long_names(text), repair_if_valid))


@cached_expression
def readable(column: str) -> Column:
    """Sanitize a column's JSON text so that the parser accepts it, at the cost of one trial parse.

    The expression is large, so include it only once in a query plan and reuse the result.
    """
    return let(
        replace_lone_surrogates(F.col(column)),
        lambda text: F.coalesce(_repair_json(text), text),
    )


def read_column(
    column: str, parse: Callable[[Column], Column], data_type: DataType
) -> Column:
    """Return ``struct(json, value)``: a column's ``readable`` text and the result of ``parse``, of type ``data_type``.

    This skips the trial parse. The text is parsed as is, and is repaired and retried only if the result is null or an
    empty array.
    """

    def try_parse(acc: Column, is_retry: Column) -> Column:
        has_failed = acc["value"].isNull()
        if isinstance(data_type, ArrayType):
            has_failed |= F.size(acc["value"]) == 0

        def parse_if_needed(text: Column) -> Column:
            return F.when(is_retry & text.isNull(), acc).otherwise(
                record(json=text, value=parse(text))
            )

        return let(
            F.when(~is_retry, acc["json"]).when(has_failed, readable(column)),
            parse_if_needed,
        )

    initial = record(
        json=replace_lone_surrogates(F.col(column)), value=F.lit(None).cast(data_type)
    )
    return F.aggregate(F.lit([False, True]), initial, try_parse)


def _parse_wrapped(text: Column, value_type: DataType) -> Column:
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    return F.from_json(
        wrapped,
        struct_of(**{_SENTINEL_FIELD: ArrayType(value_type)}, misfit=STRING),
        _STRICT_JSON_OPTIONS,
    )


def cast_variant(
    value: Column, data_type: DataType, path: str | Column = "$"
) -> Column:
    """Extract ``path`` from a VARIANT as ``data_type``. Only the fields that cannot be cast become null."""
    return F.try_variant_get(value, path, data_type.simpleString())


def read_value(text: Column) -> Column:
    """Parse ``readable`` text as a VARIANT. Return null unless it is exactly one complete JSON value."""

    def unwrap(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2)
            & cast_variant(F.get(values, 1), BOOLEAN, f"$.{_SENTINEL_FIELD}"),
            values[0],
        )

    return let(_parse_wrapped(text, VARIANT)[_SENTINEL_FIELD], unwrap)


def read_object(text: Column, schema: StructType) -> Column:
    """Parse ``readable`` text as a struct. Return null unless it is exactly one complete JSON object.

    A field or array element of the wrong type becomes null without affecting its siblings. ``from_json`` does not
    guarantee that (one unexpected scalar nulls the whole array) but is twice as fast as a cast from VARIANT, so it runs
    first and only the documents that it flags as corrupt records are parsed again.
    """

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL_FIELD]
        return F.when(
            parsed["misfit"].isNotNull(), cast_variant(read_value(text), schema)
        ).when(
            (F.size(values) == 2) & F.get(values, 1)[_SENTINEL_FIELD],
            values[0].dropFields(_SENTINEL_FIELD),
        )

    return let(
        _parse_wrapped(text, StructType([*schema]).add(_SENTINEL_FIELD, BOOLEAN)),
        unwrap,
    )


def parse_deferred_result(container: Column) -> Column:
    """Parse the ``result`` of a container nested too deeply to be parsed with its document; otherwise return null."""
    text = container[FOLDED_FIELD]
    return F.when(
        text.isNotNull(),
        cast_variant(read_value(defer_deep_values(text)), VARIANT, "$.result"),
    )


def json_text(value: Column) -> Column:
    """Serialize a VARIANT parsed from ``readable`` text back to JSON, restoring deeply nested values."""
    return restore_deep_values(F.to_json(value))


def is_present(value: Column) -> Column:
    """Check whether a VARIANT field exists. JSON null counts as absent."""
    return value.isNotNull() & ~F.is_variant_null(value)


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
