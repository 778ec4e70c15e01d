"""Partial updates (patches) for any entity: non-null fields overwrite, null fields leave the value unchanged."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from apronlog.functions.latest import last_written, position
from apronlog.operators.skew import salted_join


@dataclass(frozen=True)
class Entity:
    """The key, fields and patch validation rules of a record type.

    A patch is invalid if it sets an ``immutable`` field, or sets a field in ``allowed`` to an
    unlisted value. A record that holds a ``sentinel`` value is deleted by its next patch.
    """

    key: str
    fields: tuple[str, ...]
    immutable: tuple[str, ...] = ()
    allowed: Mapping[str, tuple] = field(default_factory=dict)
    sentinel: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if not set(self.sentinel) <= set(self.immutable):
            raise ValueError("only an immutable field can hold a sentinel")

    @property
    def mutable(self) -> tuple[str, ...]:
        """The fields that a patch may set."""
        return tuple(name for name in self.fields if name not in self.immutable)

    def has_bad_value(self) -> Column:
        """Return whether a patch sets a field to a disallowed value. Never null."""
        return _any(
            isnotnull(name) & ~col(name).isin(*values)
            for name, values in self.allowed.items()
        )

    def sets_immutable(self) -> Column:
        """Return whether a patch sets an immutable field, even to its current value. Never null."""
        return _any(isnotnull(name) for name in self.immutable)

    def holds_sentinel(self) -> Column:
        """Return whether a record holds a sentinel value, so that its next patch deletes it. Never null."""
        return _any(
            equal_null(name, lit(value)) for name, value in self.sentinel.items()
        )


def _any(conditions) -> Column:
    combined = lit(False)
    for condition in conditions:
        combined |= condition
    return combined


def is_valid(entity: Entity) -> Column:
    """Return whether a patch is not a tombstone and passes all validation rules. Never null."""
    return ~(col("deleted") | entity.has_bad_value() | entity.sets_immutable())


def squash_patches(
    patches: DataFrame, entity: Entity, order: Sequence[str]
) -> DataFrame:
    """Merge ``patches``, which must be valid and distinct, into one equivalent patch per key.

    ``n_patches`` is the number of patches merged and ``last_at`` is the position of the latest.
    """
    return (
        patches.filter(isnotnull(entity.key))
        .groupBy(entity.key)
        .agg(
            *[last_written(col(name), order).alias(name) for name in entity.mutable],
            count("*").alias("n_patches"),
            F.max(position(order)).alias("last_at"),
        )
    )


def _as_new_values(patches: DataFrame, entity: Entity, *extra_cols: str) -> DataFrame:
    return patches.select(
        entity.key,
        *extra_cols,
        *[col(name).alias(f"_new_{name}") for name in entity.mutable],
    )


def _patched_values(entity: Entity) -> dict[str, Column]:
    return {name: coalesce(f"_new_{name}", name) for name in entity.mutable}


def patch_table(
    table: DataFrame, patches: DataFrame, entity: Entity, order: Sequence[str]
) -> DataFrame:
    """Apply all valid ``patches`` to ``table``, adding each row's patch count as ``n_patches``.

    Patches are squashed first, so the join sees at most one per key regardless of their number.
    """
    squashed = _as_new_values(
        squash_patches(patches.filter(is_valid(entity)), entity, order),
        entity,
        "n_patches",
    )
    return (
        table.join(squashed, entity.key, "left")
        .filter(isnull("n_patches") | ~entity.holds_sentinel())
        .withColumns(_patched_values(entity))
        .select(*table.columns, zeroifnull("n_patches").alias("n_patches"))
    )


def patch_separately(
    table: DataFrame, patches: DataFrame, entity: Entity, order: Sequence[str]
) -> DataFrame:
    """Apply each distinct valid patch independently to its matching row in ``table``."""
    valid_patches = patches.filter(is_valid(entity) & isnotnull(entity.key))
    distinct_patches = _as_new_values(valid_patches, entity, *order).distinct()
    matched = salted_join(
        distinct_patches, table, [entity.key], order, like=valid_patches
    )
    patched = matched.withColumns(
        {"deleted": entity.holds_sentinel(), **_patched_values(entity)}
    )
    is_live = ~col("deleted")
    return patched.select(
        *order,
        entity.key,
        "deleted",
        *[when(is_live, col(name)).alias(name) for name in entity.fields],
    )
