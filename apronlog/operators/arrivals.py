"""Process a history incrementally, in batches that may contain late or redelivered events.

Redelivered events are identified by address; see ``addresses``. A patch is late if its key has already
advanced past its position. It is applied to the key's current state: it takes the key's position, and
``late`` keeps its original one. A late full record keeps its position, with later patches applied on top.
A write's position therefore determines what it supersedes, regardless of which batch delivered it.

Events have the schema described in ``history``, plus the ``late`` column.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from apronlog.operators import history
from apronlog.operators.history import IS_PATCH, IS_FULL_RECORD
from apronlog.operators.patches import Entity
from apronlog.operators.skew import salted_join


class IncrementalBatch:
    """Computes the writes for a batch of events, given the digests of all prior batches."""

    def __init__(self, entity: Entity, order: Sequence[str]):
        self._entity, self._order = entity, list(order)
        # Tie-break order within a position: record, patch, patch result, then late patches and their results.
        self._full_order = [*order, "late", "_step"]

    def digest(self, events: DataFrame) -> DataFrame:
        """Aggregate events into the per-key state that later batches need. Supports streaming."""
        return history.digest(self._stepped(events), self._entity, self._full_order)

    def may_overlap(self, prior_digests: DataFrame, patches: DataFrame) -> bool:
        """Return False if the patches definitely follow all prior events, making ``place`` a no-op."""
        patch_positions = patches.select(col(self._order[0]).alias("arrived"))
        last_positions = prior_digests.select(
            greatest("record.at", "patched_at")[self._order[0]].alias("reached")
        )
        positions = patch_positions.unionByName(
            last_positions, allowMissingColumns=True
        )
        return bool(positions.agg(F.min("arrived") <= F.max("reached")).first()[0])

    def place(self, prior_digests: DataFrame, patches: DataFrame) -> DataFrame:
        """Return the patches, with each late one moved to its key's latest position."""
        key = self._entity.key
        last_position = greatest("record.at", "patched_at")
        high_water_marks = prior_digests.select(
            key, last_position.dropFields("late", "_step").alias("_reached")
        )
        joined = salted_join(patches, high_water_marks, [key], self._order, "left")

        # A patch at exactly that position also counts as late, so it sorts after late patches from earlier positions.
        is_late = struct(self._order) <= col("_reached")
        late_values = {name: col("_reached")[name] for name in self._order}
        late_values["late"] = struct(
            lit(datetime.now(timezone.utc)).alias("applied_at"), *self._order
        )
        updates = {
            name: when(is_late, value).otherwise(col(name))
            for name, value in late_values.items()
        }
        return joined.withColumns(updates).select(patches.columns)

    def results(self, prior_digests: DataFrame, events: DataFrame) -> DataFrame:
        """Return the new state or tombstone produced by each patch. No patch may precede its key's position."""
        keyed_events = events.filter(isnotnull(self._entity.key))
        all_events = keyed_events.unionByName(
            self._unfolded(prior_digests), allowMissingColumns=True
        )
        with_state = history.with_prior_state(
            all_events, self._entity, [*self._order, "late"], like=keyed_events
        )
        return history.writes(
            with_state.filter(f"{IS_PATCH} AND _known IS NULL"), self._entity
        ).select(events.columns)

    def _unfolded(self, digests: DataFrame) -> DataFrame:
        """Expand each digest into its effective events: its record and the later patches whose values it retains.

        A late full record can then be ordered among them by position alone.
        """
        key = self._entity.key
        mutable = self._entity.mutable
        positions = array_distinct(
            array("record.at", "patched_at", *[col(name)["at"] for name in mutable])
        )
        effective_events = digests.withColumn("_at", explode(positions)).filter(
            "_at >= coalesce(record.at, _at)"
        )
        patch_exprs = {
            name: f"IF(`{name}`.at = _at, `{name}`.value, NULL)" for name in mutable
        }
        field_exprs = [
            f"IF({IS_FULL_RECORD}, record.value.`{n}`, {patch_exprs.get(n, 'NULL')}) AS `{n}`"
            for n in self._entity.fields
        ]
        return effective_events.withColumn("kind", col("_at._step")).selectExpr(
            f"`{key}`",
            *[f"_at.`{name}` AS `{name}`" for name in (*self._order, "late")],
            "kind",
            f"{IS_FULL_RECORD} AND record.value.deleted AS deleted",
            *field_exprs,
            "true AS _known",
        )

    @staticmethod
    def _stepped(events: DataFrame) -> DataFrame:
        return events.withColumn("_step", col("kind"))
