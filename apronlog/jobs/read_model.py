"""Read model jobs: build the pair table from stored logs, update it incrementally and query it."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from apronlog.model import (
    ARRIVAL,
    DEPARTURE,
    LIVE_LOG,
    LOG,
    PAIR,
    PAIR_SCHEMA_ID,
    REGISTERED_SCHEMAS,
)
from apronlog.plans import legs, lookups
from apronlog.session import meanwhile
from apronlog.sources.folders import Folder
from apronlog.sources.keyed_table import KeyedTable, read_table
from apronlog.sources.logs import read_log, write_and_reload, write_parquet


def write_pairs(pairs: DataFrame, pair_table: str) -> DataFrame:
    """Write pairs sorted by aircraft, so that a point lookup reads only one page per file."""
    return write_and_reload(pairs.sortWithinPartitions("kkn_l"), pair_table)


def build_read_model(spark: SparkSession, flight_log: str, output: str) -> DataFrame:
    """Join each aircraft's most recently written arrival and departure.

    Under ``output``, writes the latest arrivals to ``legs/side=L``, the latest departures to
    ``legs/side=S`` and their join to ``pairs``. The log is scanned once.
    """
    latest_legs = legs.latest_legs(read_log(spark, flight_log, LIVE_LOG))
    sorted_legs = latest_legs.withColumn("side", col("lsk_agg")).sortWithinPartitions(
        "side", "kkn_key"
    )
    write_parquet(sorted_legs, f"{output}/legs", partition_by="side")
    arrivals, departures = (
        read_log(
            spark,
            Folder(spark, f"{output}/legs/side={side}").create().path,
            latest_legs.schema,
        )
        for side in (ARRIVAL, DEPARTURE)
    )
    return write_pairs(legs.join_legs(arrivals, departures), f"{output}/pairs")


def open_pair_table(spark: SparkSession, pair_table: str) -> KeyedTable:
    """Open the pair table maintained by batch loads or services, creating it if needed."""
    return KeyedTable.ensure(spark, pair_table, ["kkn_l"], PAIR)


def load_into_read_model(
    spark: SparkSession, flight_log: str, output: str, where: Column | None = None
) -> DataFrame:
    """Upsert a batch of flights, optionally filtered by ``where``, into a stored read model.

    Maintains the ``pairs`` and ``slots`` tables under ``output``. ``slots`` stores unpaired legs and the
    log position of every value, so loads are idempotent and may arrive out of order. Only the aircraft
    affected by a batch are read and rewritten.
    """
    log = read_log(spark, flight_log, LIVE_LOG)
    batch = log if where is None else log.filter(where)
    batch_label = f"load-{uuid4().hex}"
    slots = KeyedTable.ensure(
        spark, f"{output}/slots", ["kkn"], legs.build_versioned_slots(batch).schema
    )
    pairs = open_pair_table(spark, f"{output}/pairs")
    merged_slots = slots.upsert(
        legs.build_versioned_slots(batch, known=slots.lookup(legs.writes(batch))),
        batch_label,
    )
    return pairs.upsert(
        legs.select_pair_columns(
            legs.drop_slot_versions(merged_slots).filter(legs.IS_PAIRED)
        ),
        batch_label,
    )


def split_by_side(
    spark: SparkSession, flight_log: str, arrival_log: str, departure_log: str
) -> DataFrame:
    """Split the flight log into an arrival log and a departure log."""
    log = read_log(spark, flight_log, LOG)
    with meanwhile(
        spark,
        lambda: write_and_reload(legs.filter_by_side(log, DEPARTURE), departure_log),
    ):
        arrivals = write_and_reload(legs.filter_by_side(log, ARRIVAL), arrival_log)
    departures = read_log(spark, departure_log, LOG)
    return arrivals.selectExpr("'arrival' AS side", "*").unionByName(
        departures.selectExpr("'departure' AS side", "*")
    )


def look_up_aircraft(
    spark: SparkSession, pair_table: str, schemas: str, aircraft: int
) -> DataFrame:
    """Fetch one aircraft's arrival and departure times from a stored pair table.

    ``schema_known`` indicates whether the pair schema is registered; the result is returned either way.
    """
    matching_schemas = read_log(spark, schemas, REGISTERED_SCHEMAS).filter(
        col("schema_id") == PAIR_SCHEMA_ID
    )
    aircraft_times = lookups.get_aircraft_times(
        read_table(spark, pair_table, PAIR), aircraft
    )
    return aircraft_times.withColumn(
        "schema_known", lit(not matching_schemas.isEmpty())
    )


def look_up_by_name(spark: SparkSession, name: str, aircraft: int) -> DataFrame:
    """Fetch one aircraft's arrival and departure times via SQL from the pair table a service exposes as ``name``."""
    query = "SELECT kkn_l, stt_l, stt_s FROM IDENTIFIER(:name) WHERE kkn_l = :aircraft"
    return spark.sql(query, args={"name": name, "aircraft": aircraft})


def look_up_flight(spark: SparkSession, pair_table: str, flight: int) -> DataFrame:
    """Fetch the arrival and departure times of the pairs that contain the given flight."""
    return lookups.get_flight_times(read_table(spark, pair_table, PAIR), flight)
