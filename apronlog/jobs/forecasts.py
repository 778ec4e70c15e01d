"""Forecasting jobs that train on flights before a cutoff and score flights at or after it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, lower, trim

from apronlog.functions.times import DAY, HOUR, MINUTE, micros_since_start_of
from apronlog.model import LOG
from apronlog.operators import effects
from apronlog.plans import punctuality, rotations
from apronlog.sources.logs import read_log, materialize

LATE_MICROS = 15 * MINUTE


def _normalize_category(name: str) -> Column:
    """Trim and lowercase a categorical column, since producers vary in case and padding."""
    return lower(trim(name))


def _hour_of_day(name: str) -> Column:
    return floor(micros_since_start_of(name, DAY) / HOUR)


def predict_delays(
    spark: SparkSession, flight_log: str, order_log: str, model: str, cutoff: datetime
) -> DataFrame:
    """Predict the probability that a flight is at least 15 minutes late, using only its first record.

    Delays depend on the service type, accumulate over the day and recur for certain aircraft.
    """
    delays_df = punctuality.compute_delays(
        read_log(spark, flight_log, LOG), read_log(spark, order_log, LOG)
    )
    features_df = delays_df.select(
        "rec_key",
        "kkn",
        _normalize_category("fla").alias("service"),
        _normalize_category("lsk").alias("side"),
        _hour_of_day("stt").alias("hour"),
        (col("delay_micros") >= LATE_MICROS).alias("label"),
        (col("stt") < lit(cutoff)).alias("is_past"),
    )
    examples_df = materialize(features_df, "delay-examples")
    loss = effects.log_loss()
    effects.fit(
        examples_df.filter("is_past"),
        "rec_key",
        [["service", "side"], ["hour"], ["kkn"]],
        loss,
        model,
    )
    predictions_df = effects.predict(
        examples_df.filter("NOT is_past"), "rec_key", loss, model, "p_late"
    )
    return predictions_df.selectExpr("rec_key", "label AS is_late", "p_late")


def predict_ground_times(
    spark: SparkSession, flight_log: str, model: str, cutoff: datetime
) -> DataFrame:
    """Predict an aircraft's ground time in minutes, using only features of its arrival.

    The service type sets the baseline, turnaround time varies by aircraft, and arrivals late in the day
    stay overnight.
    """
    features_df = rotations.find_turnarounds(
        read_log(spark, flight_log, LOG), "fla"
    ).select(
        "arrival_key",
        "kkn",
        _normalize_category("fla_l").alias("service"),
        _hour_of_day("stt_l").alias("hour"),
        (col("ground_micros") / MINUTE).alias("label"),
        (col("stt_l") < lit(cutoff)).alias("is_past"),
    )
    examples_df = materialize(features_df, "ground-time-examples")
    loss = effects.relative_error()
    effects.fit(
        examples_df.filter("is_past"),
        "arrival_key",
        [["service"], ["kkn"], ["service", "hour"]],
        loss,
        model,
    )
    predictions_df = effects.predict(
        examples_df.filter("NOT is_past"),
        "arrival_key",
        loss,
        model,
        "predicted_minutes",
    )
    return predictions_df.selectExpr(
        "arrival_key", "kkn", "label AS ground_minutes", "predicted_minutes"
    )
