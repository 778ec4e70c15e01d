"""Aggregate expressions that select values by log position.

They are unaffected by row order and duplicates. Spark partially aggregates them before the shuffle, so
a hot key emits one row per task. The same expressions work in batch and streaming aggregations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, when


def position(order: Sequence[str]) -> Column:
    """Combine the ``order`` columns into a single sort key."""
    return col(order[0]) if len(order) == 1 else struct(*order)


def last_written(value: Column, order: Sequence[str]) -> Column:
    """Return the last non-null ``value``, ordered by the ``order`` columns."""
    is_not_null = isnotnull(value)
    if len(order) == 1:
        return max_by(value, when(is_not_null, position(order)))
    # This is a third faster than ``max_by`` with a struct sort key.
    return F.max(when(is_not_null, struct(*order, value.alias("_value"))))["_value"]


def stamp_with_position(
    values: Mapping[str, Column], log_position: Column
) -> list[Column]:
    """Wrap each non-null value in a struct of its log position (``at``) and the ``value`` itself.

    The maximum struct holds the last-written value and has the same schema as its inputs, so ``max``
    is enough to merge a stored result with new rows or with other results.
    """
    return [
        when(
            isnotnull(value), struct(log_position.alias("at"), value.alias("value"))
        ).alias(name)
        for name, value in values.items()
    ]
