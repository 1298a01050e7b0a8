"""Helper functions for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas. This aggregates over an empty array because
    ``transform``, the obvious choice, deep-copies its result.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def or_empty(array: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(array, F.array())


def flat_map(array: Column, func: Callable[..., Column]) -> Column:
    """Concatenate the arrays returned by ``func(element)`` or ``func(element, index)``, skipping null arrays."""
    return F.flatten(F.array_compact(F.transform(array, func)))


def find(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first matching element, or null."""
    return F.get(F.filter(array, predicate), 0)


def last(array: Column | str) -> Column:
    """Return the last element, or null."""
    return F.try_element_at(array, F.lit(-1))


def find_index(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based index of the first matching element, or -1."""
    return (
        F.coalesce(F.array_position(F.transform(array, predicate), True), F.lit(0)) - 1
    ).cast("int")


def count_where(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the matching elements."""
    return F.size(F.filter(array, predicate)).cast("long")


def take_through_first(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the elements up to and including the first match, or all of them if none matches."""

    def truncate(elements: Column) -> Column:
        flags = F.array_append(F.transform(elements, predicate), True)
        return F.slice(elements, 1, F.array_position(flags, True).cast("int"))

    return let(array, truncate)


def record(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
