"""Distinguish redelivered records from late-arriving ones by their log addresses.

Addresses are tracked in blocks: one row lists the offsets seen in a range of the log. Adjacent records
usually arrive together, so a batch touches far fewer blocks than it has records. The comparison
shuffles only the addresses, not the records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    shiftright,
    when,
)

from apronlog.operators.history import PATCH, RESULT
from apronlog.operators.skew import make_joiner

HAS_REPEATS = "all_repeated OR size(repeated) > 0"


def all_offsets(name: str) -> Column:
    """Return an aggregate expression that concatenates a block's ``offsets`` arrays."""
    return flatten(collect_list(name))


class Addresses:
    """Tracks log addresses for deduplication. A result shares its patch's address and marks that patch as seen."""

    def __init__(
        self,
        kind: Column,
        address_cols: Sequence[Column],
        block_bits: int,
        tracked_kinds: Sequence[int],
    ):
        """The last of ``address_cols`` is a position, and each block spans ``2 ** block_bits`` positions.

        Only records whose kind is in ``tracked_kinds`` are tracked.
        """
        *prefix_cols, position_col = address_cols
        self._kind = kind
        self._kinds = list(tracked_kinds)
        self._offset = position_col.bitwiseAND(2**block_bits - 1).cast("int")
        self._block = {"_block": shiftright(position_col, block_bits)}
        self._block |= {
            f"_sequence_{index}": column for index, column in enumerate(prefix_cols)
        }
        self.keys, self.is_tracked = [*self._block, "_role"], kind.isin(self._kinds)

    def of(self, records: DataFrame) -> DataFrame:
        """Return the block and in-block offset of every address that a record covers. Supports streaming."""
        roles = array(self._kind, when(self._kind == RESULT, PATCH))
        addresses = self._located(records).select(
            *self._block, "_offset", self._kind.alias("_kind"), roles.alias("_all")
        )
        return (
            addresses.withColumn("_role", explode("_all"))
            .filter(col("_role").isin(self._kinds))
            .drop("_all")
        )

    def blocks(self, records: DataFrame) -> DataFrame:
        """Collect, per block, the records' own ``offsets`` and those of patches with a result (``answered``)."""
        own_offsets, applied_offsets = (
            expr(f"collect_list(IF(_role {op} _kind, _offset, NULL))")
            for op in ("=", "!=")
        )
        return (
            self.of(records)
            .groupBy(*self.keys)
            .agg(own_offsets.alias("offsets"), applied_offsets.alias("answered"))
        )

    def compare(self, records: DataFrame, seen_blocks: DataFrame) -> DataFrame:
        """Return, per block of ``records``, the ``offsets`` not in ``seen_blocks`` and the ``repeated`` ones.

        If a block's records are all duplicates, ``all_repeated`` is set and they are not listed.
        """
        joined = self.blocks(records).join(
            seen_blocks.withColumnRenamed("offsets", "known"), self.keys, "left"
        )
        comparison = joined.selectExpr(
            *self.keys,
            "array_except(concat(offsets, answered), coalesce(known, array())) AS fresh",
            "array_intersect(offsets, concat(answered, coalesce(known, array()))) AS repeated",
            "size(array_distinct(offsets)) AS n_arrived",
        )
        return comparison.selectExpr(
            *self.keys,
            "IF(size(fresh) > 0, fresh, NULL) AS offsets",
            "IF(size(repeated) < n_arrived, repeated, array()) AS repeated",
            "n_arrived > 0 AND size(repeated) = n_arrived AS all_repeated",
        )

    def first_arrivals(self, records: DataFrame, comparison: DataFrame) -> DataFrame:
        """Drop the records that ``compare`` flagged as redelivered. Duplicates of a new record are all kept."""
        duplicate_blocks = comparison.filter("all_repeated").select(self.keys)
        duplicate_offsets = comparison.select(
            *self.keys, explode("repeated").alias("_offset")
        )
        remaining = self._located(records).withColumn("_role", self._kind)
        for duplicates in (duplicate_blocks, duplicate_offsets):
            remaining = make_joiner(
                duplicates, duplicates.columns, ["_offset"], "left_anti"
            )(remaining)
        return remaining.select(records.columns)

    def _located(self, records: DataFrame) -> DataFrame:
        return records.withColumns({**self._block, "_offset": self._offset})
