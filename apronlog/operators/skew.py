"""Detect hot keys, which have too many rows for one task, and handle skewed joins.

Sampling affects only how work is partitioned, never the results.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from apronlog.functions.times import JSON_TIMESTAMP_OPTIONS

# Below this row count, processing a key in one task is faster than splitting it.
HOT_ROWS_SETTING = "spark.apronlog.minHotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# A key at the hot threshold is split into this many slices; larger keys get more slices of the same size.
SLICES_PER_HOT_SHARE = 4
SAMPLES_PER_SLICE = 16
MAX_HOT_KEYS = 8_192
MAX_SPLIT_POINTS = 2 * SLICES_PER_HOT_SHARE * MAX_HOT_KEYS

# For tables with a few numeric columns, this is on the order of 100 MB per executor.
MAX_BROADCAST_ROWS = 2_000_000

Joiner = Callable[[DataFrame], DataFrame]


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame, with split points that divide each into slices of similar size."""

    keys: Sequence[str]
    order: Sequence[str]
    hashes: Sequence[int] = ()
    cuts: Sequence[str] = ()
    cut_type: DataType | None = None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> "HotKeys":
        """Sample the key and ordering columns in one pass. A key is hot if it would fill half a shuffle partition.

        At most ``MAX_SPLIT_POINTS`` sampled rows are collected. If ``keys`` is empty, all rows form one hot group.
        """
        conf = df.sparkSession.conf
        initial_partitions = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        max_keys = min(
            2 * int(initial_partitions or conf.get("spark.sql.shuffle.partitions")),
            MAX_HOT_KEYS,
        )
        min_rows = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        min_samples = max(1, min(min_rows, SLICES_PER_HOT_SHARE * SAMPLES_PER_SLICE))
        positions = df.select(cls(keys, order)._place().alias("place"))
        sample = positions.sample(min_samples / max(min_rows, 1), seed=0).persist()
        try:
            n_samples = sample.count()
            # For so few rows, even a single task costs no more than splitting hot keys would.
            if n_samples <= 3 * min_samples:
                return cls(keys, order)
            # Downsample to a fixed size per shuffle partition, regardless of the input size.
            hot_threshold = min(
                max(min_samples, n_samples / max_keys),
                SLICES_PER_HOT_SHARE * SAMPLES_PER_SLICE,
            )
            downsampled = sample.sample(
                min(1.0, hot_threshold * max_keys / n_samples), seed=1
            )
            stride = max(1, int(hot_threshold / SLICES_PER_HOT_SHARE + 0.5))
            key_window = Window.partitionBy("place.key_hash").orderBy("place")
            full_window = key_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            split_points = (
                downsampled.withColumns(
                    {
                        "nth": row_number().over(key_window),
                        "n": count("place").over(full_window),
                    }
                )
                .filter(f"n >= {hot_threshold} AND nth % {stride} = 0")
                .orderBy(desc("n"), "place")
                .limit(MAX_SPLIT_POINTS)
                .orderBy("place")
                .select("place.key_hash", to_json("place", JSON_TIMESTAMP_OPTIONS))
                .collect()
            )
        finally:
            sample.unpersist()
        position_type = sample.schema.toNullable()["place"].dataType
        return cls(
            keys,
            order,
            [key_hash for key_hash, _ in split_points],
            [point for _, point in split_points],
            position_type,
        )

    def __bool__(self) -> bool:
        return bool(self.cuts)

    @property
    def has_hot_copies(self) -> bool:
        """Whether duplicates of one row fill an entire slice, which cannot be split further."""
        return len(set(self.cuts)) < len(self.cuts)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot."""
        hash_literals = ", ".join(
            f"{key_hash}L" for key_hash in sorted(set(self.hashes))
        )
        hash_args = ", ".join(["0", *(f"`{key}`" for key in self.keys)])
        return expr(f"xxhash64({hash_args}) IN ({hash_literals})")

    def slice_count(self) -> Column:
        """Return the number of slices for a row's key."""
        return self._by_key(dict(Counter(self.hashes).most_common())) + 1

    def with_turn(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice index like ``with_slice``, but starting from 0 within each key."""
        first_index_by_hash = {
            key_hash: index
            for index, key_hash in reversed(list(enumerate(self.hashes)))
        }
        return self.with_slice(df, name).withColumn(
            name, col(name) - self._by_key(first_index_by_hash)
        )

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice index that increases with position within a hot key, and is 0 for all other keys.

        A binary search counts the split points at or before the row. Each step is a separate projection
        over only the split points it can reach, so that the search runs as generated code.
        """
        position = col("_place")
        slice_index = col(name)
        df = df.withColumns(
            {
                name: lit(0),
                "_place": when(self.is_hot(), self._place().cast(self.cut_type)),
            }
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots_json = ",".join(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = get(
                from_json(
                    lit(f"[{pivots_json}]"),
                    ArrayType(self.cut_type),
                    JSON_TIMESTAMP_OPTIONS,
                ),
                slice_index,
            )
            df = df.withColumn(
                name, 2 * slice_index + when(pivot <= position, 1).otherwise(0)
            )
        return df.drop("_place")

    def _by_key(self, values_by_hash: dict[int, int]) -> Column:
        """Look up a row's key hash in ``values_by_hash``, returning 0 if the key is not hot."""
        lookup_map = from_json(lit(json.dumps(values_by_hash)), "map<string, int>")
        return when(
            self.is_hot(), lookup_map[_key_hash(self.keys).cast("string")]
        ).otherwise(0)

    def _place(self) -> Column:
        return struct(_key_hash(self.keys).alias("key_hash"), *self.order)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` on ``keys``, distributing each hot key of ``df`` across many tasks.

    Rows of a hot key are salted by a hash of ``salt_cols``, and only that key's rows in
    ``lookup_df`` are replicated for each salt. Spark's built-in skew handling does not apply when the
    other side is the direct output of an aggregation, as tables built from logs are.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``df`` is expensive to
    compute, pass a cheaper DataFrame with the same hot keys as ``like`` to sample it instead.
    """
    hot_keys = HotKeys.find(df if like is None else like, keys)
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    num_salts = hot_keys.slice_count()
    salted = df.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def make_joiner(
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> Joiner:
    """Return a function that joins its input with ``lookup_df``, an often small table of a few numeric columns.

    The table is counted eagerly. If it is small, it is broadcast to avoid shuffling the input;
    Spark would only detect this after starting the shuffle. Otherwise ``salted_join`` is used.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return lambda df: df.join(broadcast(lookup_df), list(keys), how)
    return lambda df: salted_join(df, lookup_df, keys, salt_cols, how)
