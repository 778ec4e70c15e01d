"""Replay stored logs through a streaming service.

The logs are split into a few chunks (deliveries) without modifying any records. After each delivery, the
service starts, processes the available input and stops, so a replay also exercises checkpoint recovery.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from apronlog.model import MAX_SEQ
from apronlog.operators.skew import make_joiner
from apronlog.plans.raw_log import PARTITION_COLUMNS
from apronlog.session import run_concurrently
from apronlog.sources.folders import Folder
from apronlog.sources.logs import write_compactly
from apronlog.streaming.runtime import CATCH_UP

NUM_DELIVERIES = 2


def compute_split_points(df: DataFrame, num_parts: int) -> list[int]:
    """Return approximate quantiles that split a single long column into ``num_parts``, or ``[]`` if it is empty."""
    quantiles = df.approxQuantile(
        df.columns[0], [i / num_parts for i in range(1, num_parts)], 0.05
    )
    return [min(int(quantile), MAX_SEQ) for quantile in quantiles]


def scrambled(
    log: DataFrame, position: str = "seq", deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split a log into out-of-order deliveries by hashing the ``position`` column."""
    return [
        log.filter(pmod(F.hash(position), lit(deliveries)) == bucket)
        for bucket in range(deliveries)
    ]


def split_by_seq(
    *logs: DataFrame, deliveries: int = NUM_DELIVERIES
) -> list[list[DataFrame]]:
    """Split each log into deliveries, using the same ``seq`` boundaries for all logs."""
    split_points = compute_split_points(
        reduce(lambda acc, df: acc.union(df), [log.select("seq") for log in logs]),
        deliveries,
    )
    return [
        _split_log(log, [col("seq") > point for point in split_points]) for log in logs
    ]


def split_by_log_time(
    raw_df: DataFrame, deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split a raw log into deliveries, using the same log-time boundaries for all partitions."""
    split_points = compute_split_points(
        raw_df.select(unix_micros("rec_ts").alias("sent")), deliveries
    )
    return (
        split_at_log_times(
            raw_df, [timestamp_micros(lit(point)) for point in split_points]
        )
        if split_points
        else [raw_df]
    )


def split_at_log_times(
    raw_df: DataFrame, timestamps: Sequence[Column | datetime]
) -> list[DataFrame]:
    """Split a raw log at the offsets where each partition's log time first reaches the ``timestamps``."""
    split_conditions = {
        f"cut_{i}": col("rec_ts") >= lit(timestamp)
        for i, timestamp in enumerate(timestamps)
    }
    split_offsets = [
        F.min(when(condition, col("log_offset"))).alias(name)
        for name, condition in split_conditions.items()
    ]
    joined_df = make_joiner(
        raw_df.groupBy(*PARTITION_COLUMNS).agg(*split_offsets),
        PARTITION_COLUMNS,
        ["log_offset"],
    )(raw_df)
    boundary_conditions = [
        expr(f"{name} IS NOT NULL AND log_offset >= {name}")
        for name in split_conditions
    ]
    return [
        delivery_df.select(*raw_df.columns)
        for delivery_df in _split_log(joined_df, boundary_conditions)
    ]


def split_at_send_times(
    log: DataFrame, timestamps: Sequence[datetime]
) -> list[DataFrame]:
    """Split a log at the given producer timestamps (``rec_ts``)."""
    return _split_log(
        log, [col("rec_ts") >= lit(timestamp) for timestamp in timestamps]
    )


def _split_log(
    log: DataFrame, boundary_conditions: Sequence[Column]
) -> list[DataFrame]:
    """Split a log into consecutive ranges. Each condition is true for records past its boundary."""
    return [
        log.filter(past_start & ~past_end)
        for past_start, past_end in pairwise(
            [lit(True), *boundary_conditions, lit(False)]
        )
    ]


def write_deliveries(
    deliveries_by_path: Mapping[str, list[DataFrame]],
) -> Iterator[int]:
    """Stage all deliveries, then publish them one at a time, yielding each 1-based delivery number.

    ``deliveries_by_path`` maps each input directory to its deliveries. All lists must have the same length.
    """
    spark = next(iter(deliveries_by_path.values()))[0].sparkSession
    input_dirs = [Folder(spark, path) for path in deliveries_by_path]
    deliveries = list(zip(*deliveries_by_path.values(), strict=True))
    staging_dirs = [[input_dir.draft() for input_dir in input_dirs] for _ in deliveries]
    pending_writes = zip(chain(*deliveries), chain(*staging_dirs))
    run_concurrently(
        spark,
        *[
            partial(write_compactly, df, staging_dir.path)
            for df, staging_dir in pending_writes
        ],
    )
    for delivery_number, delivery_dirs in enumerate(staging_dirs, start=1):
        for input_dir, staging_dir in zip(input_dirs, delivery_dirs):
            staging_dir.move_to(input_dir / f"delivery-{delivery_number}")
        yield delivery_number


def catch_up(
    start_service: Callable[..., StreamingQuery | list[StreamingQuery]],
) -> None:
    """Run a service until it has processed all available input. ``start_service`` must accept ``pace``."""
    queries = start_service(pace=CATCH_UP)
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


def replay(
    start_service: Callable[..., StreamingQuery | list[StreamingQuery]],
    deliveries_by_path: Mapping[str, list[DataFrame]],
) -> None:
    """Publish the deliveries in order, running the service with ``catch_up`` after each one."""
    for _ in write_deliveries(deliveries_by_path):
        catch_up(start_service)
