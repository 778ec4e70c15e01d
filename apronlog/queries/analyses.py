"""Queries for aircraft rotations, service capacity planning and forecasts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from apronlog.jobs import forecasts
from apronlog.plans import capacity, rotations
from apronlog.queries.dataset import (
    location,
    table,
    get_typed_log_locations,
    read_typed_logs,
)
from apronlog.queries.flights import CURRENT_FLIGHTS_SQL
from apronlog.sources.folders import new_scratch_path

TRAINING_CUTOFF = datetime(2025, 4, 12, tzinfo=timezone.utc)

TURNAROUNDS_SQL = f"""
SELECT kkn, rec_key AS arrival_key, lead(rec_key) OVER timetable AS departure_key,
       stt AS stt_l, lead(stt) OVER timetable AS stt_s, epoch_us(stt_s) - epoch_us(stt_l) AS ground_micros
FROM ({CURRENT_FLIGHTS_SQL}) WHERE kkn IS NOT NULL AND stt IS NOT NULL AND lsk IN ('L', 'S')
WINDOW timetable AS (PARTITION BY kkn ORDER BY stt, lsk, rec_key)
QUALIFY lsk = 'L' AND lead(lsk) OVER timetable = 'S'
"""


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each scheduled arrival with the departure that follows it."""
    return rotations.find_turnarounds(table(spark, data_dir, "flight_log"))


def aircraft_swap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of aircraft linked by flight reassignments, whose pairs must be repaired together."""
    return rotations.find_swap_groups(table(spark, data_dir, "flight_log"))


def approx_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of active flights and aircraft, for state sizing."""
    return capacity.daily_activity(*read_typed_logs(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find hot flight and aircraft keys whose traffic would overload a single worker."""
    return capacity.find_hot_keys(*read_typed_logs(spark, data_dir), share)


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lateness quantiles of late-arriving raw records, to determine how long consumers should wait."""
    return capacity.lateness_quantiles(table(spark, data_dir, "wire_log"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay quantiles relative to the first published gate time, per service type and side."""
    return capacity.delay_quantiles(*read_typed_logs(spark, data_dir))


def predict_flight_delay(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted delay probability and actual outcome for flights from ``cutoff`` onward."""
    return forecasts.predict_delays(
        spark,
        *get_typed_log_locations(data_dir),
        new_scratch_path(spark, "delay-model"),
        cutoff,
    )


def predict_ground_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual ground time for arrivals from ``cutoff`` onward."""
    model_path = new_scratch_path(spark, "ground-time-model")
    return forecasts.predict_ground_times(
        spark, location(data_dir, "flight_log"), model_path, cutoff
    )
