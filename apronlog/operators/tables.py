"""Read a keyed log as a table, and apply basic table operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType, TimestampType

from apronlog.functions.latest import position

_SAMPLE_BITS = 53


def latest_rows(log: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key. Supports streaming, and partially aggregates before the shuffle."""
    value_cols = [name for name in log.columns if name not in keys]
    latest = log.groupBy(*keys).agg(
        max_by(struct(*value_cols), position(order)).alias("_latest")
    )
    return latest.selectExpr(
        *[f"`{name}`" if name in keys else f"_latest.`{name}`" for name in log.columns]
    )


def merge_stamped(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, per key, the latest ``stamp_with_position`` value of each non-key column. Supports streaming.

    The result has the same schema as the input and can be merged again with overlapping rows.
    """
    return df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in df.columns if name not in keys]
    )


def compact(log: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Drop superseded and null-key records. Tombstones are kept so that readers still see deletions."""
    return latest_rows(log.filter(isnotnull(key)), [key], order)


def to_table(log: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, excluding deleted keys."""
    return compact(log, key, order).filter("NOT deleted").drop("deleted")


def sample_by_key(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Keep each key with probability ``rate``.

    Sampling hashes the seed and key, so it is deterministic across task retries and file layouts.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _SAMPLE_BITS)
    return df.filter(key_hash < int(rate * 2**_SAMPLE_BITS))


def project(
    df: DataFrame, schema: StructType, values: Mapping[str, Column]
) -> DataFrame:
    """Project ``df`` onto ``schema`` using ``values``, filling all other fields with null."""
    unknown_fields = set(values) - set(schema.names)
    if unknown_fields:
        raise ValueError(f"no such fields: {sorted(unknown_fields)}")
    return df.select(
        *[values.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by name; missing fields become null and unknown columns raise an error.

    A timestamp column mapped to a long field is converted to epoch microseconds.
    """
    target_types = {field.name: field.dataType for field in schema}
    values = {}
    for field in df.schema:
        name = field.name if field.name in target_types else field.name.lower()
        as_micros = (
            field.dataType == TimestampType() and target_types.get(name) == LongType()
        )
        values[name] = unix_micros(field.name) if as_micros else col(field.name)
    return project(df, schema, values)
