"""Helpers for creating and configuring a Spark session and running concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect query results.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single micro-batch generates more classes than the default codegen cache can retain for the next one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "apronlog", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def estimate_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return the shuffle partition count, increased if an even split of ``total_size`` exceeds ``max_partition_size``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // max_partition_size),
    )


@contextmanager
def meanwhile(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run independent Spark actions in background threads, waiting for them on exit and propagating failures."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
        for future in futures:
            future.result()


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], object],
    *other_actions: Callable[[], object]
) -> None:
    """Run independent Spark actions concurrently and wait for all of them, propagating failures."""
    with meanwhile(spark, *other_actions):
        first_action()
