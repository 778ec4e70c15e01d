"""Streaming ingestion of raw logs into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr, lit
from pyspark.sql.streaming import StreamingQuery

from apronlog.jobs.raw_logs import readable_records
from apronlog.model import (
    DEAD_LETTERS,
    DECODED_LOG,
    FIELDS,
    FLIGHTS_TOPIC,
    ORDERS_TOPIC,
)
from apronlog.plans import raw_log
from apronlog.plans.partitions import offset_bit, offset_word
from apronlog.session import meanwhile
from apronlog.sources.folders import Folder
from apronlog.sources.kafka import stream_raw_log
from apronlog.sources.logs import append_segment, read_log
from apronlog.streaming.inbox import StreamInput
from apronlog.streaming.memory import StatefulBatch, KeyedState
from apronlog.streaming.runtime import CONTINUOUS, Pace

# In Parquet logs, a result reuses its order's offset, which may collide with a flight's offset.
_BITMAP_WORD_KEY = ["word", "sequence", "partition_id"]


def start_ingest(
    spark: SparkSession,
    raw: str,
    schemas: str,
    output: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Start ingesting each raw record exactly once into ``flights``, ``orders`` or ``quarantine`` under ``output``.

    Records may arrive out of order and be redelivered at any time. Ingested offsets are tracked as a
    bitmap in Spark's state store, using 1/64 of the rows that streaming deduplication would need.
    """
    raw_df = raw_log.filter_by_topics(stream_raw_log(spark, raw, pace.max_bytes))
    offset_namespace = expr("IF(result_at IS NULL, topic, 'results')")
    indexed_df = raw_df.withColumns(
        {"sequence": offset_namespace, "word": offset_word(), "bits": offset_bit()}
    )
    flight_log, order_log, quarantine_log = (
        Folder(spark, f"{output}/{name}").create().path
        for name in (FLIGHTS_TOPIC, ORDERS_TOPIC, "quarantine")
    )

    def ingest_batch(batch: StatefulBatch) -> None:
        # A bitmap word covers at most 64 distinct records, so one shuffle by word serves the join and deduplication without skew.
        joined_df = batch.records.repartition(*_BITMAP_WORD_KEY).join(
            batch.earlier.withColumnRenamed("bits", "landed"), _BITMAP_WORD_KEY, "left"
        )
        new_df = joined_df.filter("landed IS NULL OR landed & bits = 0").distinct()
        with (
            batch.remembering(
                batch.records.groupBy(*_BITMAP_WORD_KEY).agg(
                    bit_or("bits").alias("bits")
                )
            ),
            readable_records(new_df, schemas, quarantine_log, batch.label) as valid_df,
            meanwhile(
                spark,
                lambda: append_segment(
                    raw_log.to_typed_log(valid_df, FLIGHTS_TOPIC),
                    flight_log,
                    batch.label,
                ),
            ),
        ):
            append_segment(
                raw_log.to_typed_log(valid_df, ORDERS_TOPIC), order_log, batch.label
            )

    state = KeyedState(
        indexed_df.select(*_BITMAP_WORD_KEY, "bits"),
        _BITMAP_WORD_KEY,
        checkpoint,
        merge=bit_or,
    )
    return state.for_each_batch(StreamInput(indexed_df, checkpoint, pace), ingest_batch)


def read_ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Read all records ingested under ``output``, with the ``outcome`` of each."""
    ingested_df = read_log(spark, f"{output}/quarantine", DEAD_LETTERS).withColumn(
        "outcome", lit("unreadable")
    )
    for topic in (FLIGHTS_TOPIC, ORDERS_TOPIC):
        metadata_columns = {
            "topic": lit(topic),
            "outcome": expr("IF(deleted, 'tombstone', 'record')"),
        }
        typed_df = read_log(spark, f"{output}/{topic}", DECODED_LOG).withColumns(
            metadata_columns
        )
        ingested_df = ingested_df.unionByName(typed_df, allowMissingColumns=True)
    return ingested_df.select(
        *raw_log.OFFSET_COLUMNS, "rec_ts", "outcome", "rec_key", *FIELDS
    )
