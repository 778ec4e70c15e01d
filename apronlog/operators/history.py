"""Applying patches cumulatively to a log of whole records.

An *event* has the entity's key and fields, order columns, ``deleted`` and a ``kind``. Per key, a
whole record replaces the state and a tombstone clears it. A patch changes the state, clears one
that holds a sentinel, and is dropped if there is none.

There are two ways to evaluate this without walking through a key's events one by one. ``trace``
finds the state before every event with running values. ``digest`` finds only the final state, but
is a plain aggregation whose parts merge in any order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from apronlog.functions.latest import position, stamp_with_position
from apronlog.operators.patches import Entity, is_valid
from apronlog.operators.timeline import RunningAggregate, Timeline, last_before

# Kinds of event, in the order in which they take effect at one position. A result is a whole
# record that already contains the patch at its position.
RECORD, PATCH, RESULT = 0, 1, 2

IS_PATCH = f"kind = {PATCH}"
IS_FULL_RECORD = f"kind != {PATCH}"


def as_events(records: DataFrame, patches: DataFrame, entity: Entity) -> DataFrame:
    """Whole records and the valid, keyed ones among ``patches`` as one DataFrame of events."""
    usable = patches.filter(is_valid(entity) & isnotnull(entity.key))
    return records.withColumn("kind", lit(RECORD)).unionByName(
        usable.withColumn("kind", lit(PATCH))
    )


def last_full_record_value(value: Column) -> RunningAggregate:
    """``value`` as the key's last whole record before an event had it, tombstones included."""
    return last_before(when(expr(IS_FULL_RECORD), value))


def build_event_timeline(
    events: DataFrame, entity: Entity, order: Sequence[str]
) -> Timeline:
    """The order in which each key's events take effect."""
    return Timeline(events, [entity.key], [*order, "kind"])


def with_prior_state(
    events: DataFrame,
    entity: Entity,
    order: Sequence[str],
    like: DataFrame | None = None,
    **extra: RunningAggregate,
) -> DataFrame:
    """Every distinct event with the state that it met, and any ``extra`` running columns.

    ``existed`` tells whether there was a state, ``old_<field>`` holds its values, and ``clears``
    tells whether the event is a patch that met a sentinel. Hot keys are looked for in ``like``, by
    default the events themselves.
    """
    running = {
        "_was_live": last_full_record_value(~col("deleted")),
        "_was_sentinel": last_full_record_value(entity.holds_sentinel()),
        "_was_patched": last_before(expr(IS_PATCH)),
    }
    state = {
        "existed": expr(
            "coalesce(_was_live AND NOT (_was_sentinel AND _was_patched), false)"
        ),
        "clears": expr(
            f"coalesce({IS_PATCH} AND _was_live AND _was_sentinel AND NOT _was_patched, false)"
        ),
    }
    for name in entity.fields:
        # A null in a whole record empties the field, so the last value alone does not tell.
        is_set = expr(
            f"CASE WHEN `{name}` IS NOT NULL THEN true WHEN {IS_FULL_RECORD} THEN false END"
        )
        running[f"_was_set_{name}"] = last_before(is_set)
        running[f"_last_{name}"] = last_before(col(name))
        state[f"old_{name}"] = expr(f"IF(`_was_set_{name}`, `_last_{name}`, NULL)")
    scanned = build_event_timeline(
        events if like is None else like, entity, order
    ).scan(events, running | extra)
    return scanned.withColumns(state).drop(*running)


def writes(traced: DataFrame, entity: Entity) -> DataFrame:
    """What a ``trace`` adds to the log: whole records unchanged, and each patch that met a state
    as the new state or a tombstone."""
    values = {
        name: expr(
            f"CASE WHEN {IS_FULL_RECORD} THEN `{name}` WHEN NOT clears THEN coalesce(`{name}`, `old_{name}`) END"
        )
        for name in entity.fields
    }
    return traced.filter(f"{IS_FULL_RECORD} OR existed").withColumns(
        {"deleted": expr("deleted OR clears"), **values}
    )


def digest(events: DataFrame, entity: Entity, order: Sequence[str]) -> DataFrame:
    """One row per key with all that its final state depends on. Works on streams.

    That is the last whole record, the last value patched into each field, and their positions.
    ``merge_stamped`` combines the digests of any parts of the history, which may overlap.
    """
    at, is_patch = position(order), expr(IS_PATCH)
    values = {
        "record": when(
            ~is_patch,
            struct(
                "deleted", entity.holds_sentinel().alias("sentinel"), *entity.fields
            ),
        ),
        **{name: when(is_patch, col(name)) for name in entity.mutable},
    }
    # Stamping within the aggregates leaves the narrow events to be sorted, and not their many stamps.
    stamps = {
        "patched_at": when(col("kind") != RECORD, at),
        **dict(zip(values, stamp_with_position(values, at))),
    }
    keyed = events.filter(isnotnull(entity.key))
    return keyed.groupBy(entity.key).agg(
        *[F.max(stamp).alias(name) for name, stamp in stamps.items()]
    )


def resolve_digests(
    digests: DataFrame, entity: Entity, order: Sequence[str]
) -> DataFrame:
    """Each digest as one whole event at the key's last position; ``deleted`` if it has no state."""
    patched_last = (
        "patched_at IS NOT NULL AND (record IS NULL OR patched_at >= record.at)"
    )
    last_at = "greatest(record.at, patched_at)"
    places = (
        [f"{last_at} AS `{order[0]}`"]
        if len(order) == 1
        else [f"{last_at}.`{n}` AS `{n}`" for n in order]
    )
    values = {name: f"record.value.`{name}`" for name in entity.fields}
    values |= {
        name: f"IF(`{name}`.at >= record.at, `{name}`.value, {values[name]})"
        for name in entity.mutable
    }
    return digests.selectExpr(
        f"`{entity.key}`",
        *places,
        f"IF({patched_last}, {RESULT}, {RECORD}) AS kind",
        f"record IS NULL OR record.value.deleted OR (record.value.sentinel AND {patched_last}) AS deleted",
        *[f"{value} AS `{name}`" for name, value in values.items()],
    )
