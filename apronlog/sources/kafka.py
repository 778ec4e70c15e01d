"""Read and write raw logs in Kafka, addressed as ``kafka://host1:9092,host2:9092/topic``.

Requires Spark's Kafka connector on the classpath. Session settings prefixed with
``spark.apronlog.kafka.`` are passed to the client (e.g. for authentication), and those prefixed
with ``spark.apronlog.kafkaSource.`` are passed to the reader (e.g. ``maxOffsetsPerTrigger``).

An order result is serialized like any other flight record. A header carries its ``result_at`` as JSON,
which readers use to identify it as a result and determine its position in the log.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from apronlog.functions.times import JSON_TIMESTAMP_OPTIONS
from apronlog.model import LIVE_RAW_LOG, RESULT_POSITION
from apronlog.operators.skew import HotKeys
from apronlog.sources.folders import Folder, scratch
from apronlog.sources.logs import (
    append_segment,
    create_logs,
    read_log,
    stream_log,
    write_parquet,
)

CONNECTOR = "kafka"
SCHEME = "kafka://"
RESULT_HEADER = "apronlog.result"
CLIENT_SETTINGS_PREFIX = "spark.apronlog.kafka."
SOURCE_SETTINGS_PREFIX = "spark.apronlog.kafkaSource."

# Kafka partitions with more records to read than this are split across tasks.
MAX_RECORDS_PER_TASK = 2_000_000


class Topics(NamedTuple):
    """Bootstrap servers and a mapping from each Kafka topic to the logical name that jobs use."""

    servers: str
    roles: dict[str, str]

    @classmethod
    def parse(cls, location: str) -> "Topics":
        """Parse a Kafka URI with comma-separated topics. ``orders=some-topic`` aliases ``some-topic`` as ``orders``."""
        servers, _, topic_spec = location.removeprefix(SCHEME).partition("/")
        entries = [entry.rpartition("=") for entry in topic_spec.split(",")]
        if not (
            location.startswith(SCHEME)
            and servers
            and all(topic for _, _, topic in entries)
        ):
            raise ValueError(f"expected {SCHEME}servers/topics, not {location}")
        return cls(servers, {topic: alias or topic for alias, _, topic in entries})


def _get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    return {
        name.removeprefix(prefix): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(prefix)
    }


def get_client_options(spark: SparkSession, topics: Topics) -> dict[str, str]:
    """Return the connector options for connecting to the brokers."""
    client_options = {
        f"kafka.{name}": value
        for name, value in _get_settings_with_prefix(
            spark, CLIENT_SETTINGS_PREFIX
        ).items()
    }
    return {**client_options, "kafka.bootstrap.servers": topics.servers}


def get_source_options(spark: SparkSession, topics: Topics) -> dict[str, str]:
    """Return the connector options for reading the topics, by default from the earliest offsets."""
    defaults = {
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": str(MAX_RECORDS_PER_TASK),
    }
    overrides = _get_settings_with_prefix(spark, SOURCE_SETTINGS_PREFIX)
    return {
        **defaults,
        **overrides,
        **get_client_options(spark, topics),
        "subscribe": ",".join(topics.roles),
    }


def from_kafka(records: DataFrame, topics: Topics) -> DataFrame:
    """Convert Kafka source rows to the raw log schema."""
    topic_aliases = create_map(
        *[lit(name) for entry in topics.roles.items() for name in entry]
    )
    header = expr(
        f"STRING(get(filter(headers, header -> header.key = '{RESULT_HEADER}'), 0).value)"
    )
    derived_columns = {
        "topic": topic_aliases[col("topic")],
        "result_at": from_json(header, RESULT_POSITION, JSON_TIMESTAMP_OPTIONS),
    }
    return records.withColumns(derived_columns).selectExpr(
        "topic",
        "CAST(partition AS BIGINT) AS partition_id",
        "offset AS log_offset",
        "timestamp AS rec_ts",
        "key AS key_bytes",
        "value AS value_bytes",
        "result_at",
    )


def to_kafka(encoded_df: DataFrame) -> DataFrame:
    """Convert encoded records to the Kafka sink schema."""
    columns = [col("key_bytes").alias("key"), col("value_bytes").alias("value")]
    if "result_at" in encoded_df.columns:
        value = to_json("result_at", JSON_TIMESTAMP_OPTIONS).cast("binary")
        header = struct(lit(RESULT_HEADER).alias("key"), value.alias("value"))
        columns.append(when(isnotnull("result_at"), array(header)).alias("headers"))
    return encoded_df.select(columns)


def _load(
    reader: DataFrameReader | DataStreamReader, spark: SparkSession, location: str
) -> DataFrame:
    topics = Topics.parse(location)
    records = (
        reader.format(CONNECTOR)
        .options(**get_source_options(spark, topics))
        .load(includeHeaders=True)
    )
    return from_kafka(records, topics)


def read_raw_log(spark: SparkSession, location: str) -> DataFrame:
    """Read all records of a raw log from Kafka or Parquet."""
    if location.startswith(SCHEME):
        return _load(spark.read, spark, location)
    return read_log(spark, location, LIVE_RAW_LOG)


def stream_raw_log(
    spark: SparkSession, location: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a raw log from Kafka or Parquet, starting at the earliest record."""
    if location.startswith(SCHEME):
        return _load(spark.readStream, spark, location)
    return stream_log(spark, location, LIVE_RAW_LOG, max_bytes)


def create_raw_logs(spark: SparkSession, *locations: str) -> None:
    """Create any missing Parquet log folders. Kafka topic creation is left to the brokers."""
    create_logs(
        spark, *[location for location in locations if not location.startswith(SCHEME)]
    )


def send(encoded_df: DataFrame, location: str, order: Sequence[str]) -> None:
    """Write encoded records to a single topic with at-least-once delivery.

    Kafka does not store our ordering columns, so each key's records are sent sorted by ``order``:
    from a single task, or in sequential chunks for a hot key. Records with a null key are unordered
    and spread across all tasks.
    """
    spark = encoded_df.sparkSession
    topics = Topics.parse(location)
    if len(topics.roles) != 1:
        raise ValueError(f"records can be sent to one topic only, not to {location}")
    options = {**get_client_options(spark, topics), "topic": next(iter(topics.roles))}

    def write_to_topic(records: DataFrame) -> None:
        partitioned_df = records.repartition(
            "key_bytes", when(isnull("key_bytes"), F.hash(*order))
        )
        to_kafka(partitioned_df.sortWithinPartitions(*order)).write.format(
            CONNECTOR
        ).options(**options).mode("append").save()

    hot_keys = HotKeys.find(
        encoded_df.filter("key_bytes IS NOT NULL"), ["key_bytes"], order
    )
    if not hot_keys:
        write_to_topic(encoded_df)
        return
    with scratch(spark, "sending") as scratch_dir:
        write_parquet(
            hot_keys.with_turn(encoded_df, "turn"),
            f"{scratch_dir}/turns",
            partition_by="turn",
        )
        for chunk_name in sorted(
            Folder(spark, f"{scratch_dir}/turns").names(),
            key=lambda name: int(name.partition("=")[2]),
        ):
            write_to_topic(
                read_log(spark, f"{scratch_dir}/turns/{chunk_name}", encoded_df.schema)
            )


def append_raw_log(
    encoded_df: DataFrame, location: str, label: str, order: Sequence[str]
) -> None:
    """Append encoded records to Parquet (exactly once per ``label``) or Kafka (at least once, via ``send``)."""
    if location.startswith(SCHEME):
        send(encoded_df, location, order)
    else:
        append_segment(encoded_df, location, label)
