"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, explode, when


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so predicate pushdown cannot inline it into downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    decode or parse each message twice. It never does so through a generator.
    """
    return explode(array(value))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
