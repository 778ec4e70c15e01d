"""Schemas, paths and readers for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from apronlog import model
from apronlog.sources.logs import read_log

SCHEMAS = {
    "flight_log": model.LOG,
    "order_log": model.LOG,
    "wire_log": model.RAW_LOG,
    "wire_schemas": model.REGISTERED_SCHEMAS,
    "offset_commits": model.COMMITS,
    "flight_feed": model.FEED,
    "lookup_requests": model.REQUESTS,
}


def location(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return read_log(spark, location(data_dir, name), SCHEMAS[name])


def read_typed_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the flight log and the order log."""
    return table(spark, data_dir, "flight_log"), table(spark, data_dir, "order_log")


def get_typed_log_locations(data_dir: str) -> tuple[str, str]:
    """Return the paths of the flight log and the order log."""
    return location(data_dir, "flight_log"), location(data_dir, "order_log")


def get_raw_log_locations(data_dir: str) -> tuple[str, str]:
    """Return the paths of the raw log and its schemas."""
    return location(data_dir, "wire_log"), location(data_dir, "wire_schemas")
