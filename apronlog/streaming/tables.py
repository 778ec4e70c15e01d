"""Streaming services that maintain tables derived from the flight log. Records may arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from apronlog.jobs.read_model import open_pair_table
from apronlog.model import ARRIVAL, DEPARTURE, LIVE_LOG, LOG
from apronlog.plans import flights, legs
from apronlog.session import meanwhile
from apronlog.sources.folders import Folder
from apronlog.sources.logs import append_segment, stream_log
from apronlog.streaming.runtime import (
    CONTINUOUS,
    Pace,
    advance_state,
    append_to_log,
    for_each_batch,
    maintain_table,
    get_or_create_table,
)


def start_current_flights(
    spark: SparkSession,
    flight_log: str,
    flight_table: str,
    checkpoint: str,
    name: str | None = None,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Keep a table of current flights, which SQL can query as ``name``.

    Tombstones stay in the state, so that a late record cannot revive a deleted flight.
    """
    latest_df = flights.compacted(
        stream_log(spark, flight_log, LIVE_LOG, pace.max_bytes)
    )
    table = get_or_create_table(
        flights.drop_tombstones(latest_df), flight_table, ["rec_key"]
    )
    return maintain_table(
        latest_df, table, checkpoint, pace, remove=col("deleted"), name=name
    )


def start_rekeying(
    spark: SparkSession,
    flight_log: str,
    name: str,
    rekeyed_log: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Start a query that rekeys the flight log by aircraft and publishes it as the catalog table ``name``."""
    rekeyed_df = flights.key_by_aircraft(
        stream_log(spark, flight_log, LOG, pace.max_bytes)
    )
    return append_to_log(rekeyed_df, rekeyed_log, checkpoint, pace, name)


def start_subscriber(
    spark: SparkSession,
    name: str,
    log_path: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Start a query that copies the catalog table ``name`` into the subscriber's own log."""
    return append_to_log(spark.readStream.table(name), log_path, checkpoint, pace)


def start_latest_legs(
    spark: SparkSession,
    flight_log: str,
    output: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Maintain the ``arrivals`` and ``departures`` tables and their ``changes`` log under ``output``."""
    latest_df = legs.latest_legs(
        stream_log(spark, flight_log, LIVE_LOG, pace.max_bytes)
    )
    arrivals_table = get_or_create_table(latest_df, f"{output}/arrivals", ["kkn_key"])
    departures_table = get_or_create_table(
        latest_df, f"{output}/departures", ["kkn_key"]
    )
    change_log = Folder(spark, f"{output}/changes").create()

    def publish_changes(batch_df: DataFrame, label: str) -> None:
        if (change_log / label).exists():
            advance_state(batch_df)
        changes_df = append_segment(batch_df, change_log.path, label)
        with meanwhile(
            spark,
            lambda: arrivals_table.upsert(
                changes_df.filter(col("lsk_agg") == ARRIVAL), label
            ),
        ):
            departures_table.upsert(
                changes_df.filter(col("lsk_agg") == DEPARTURE), label
            )

    return for_each_batch(latest_df, publish_changes, checkpoint, pace)


def start_leg_pairs(
    spark: SparkSession,
    flight_log: str,
    pair_table: str,
    checkpoint: str,
    name: str | None = None,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Maintain the pair table, optionally registered in the catalog as ``name``. Unpaired legs are held in state."""
    pairs_df = legs.pairs(stream_log(spark, flight_log, LIVE_LOG, pace.max_bytes))
    return maintain_table(
        pairs_df, open_pair_table(spark, pair_table), checkpoint, pace, name=name
    )
