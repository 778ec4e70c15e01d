"""Audits for misleading results in the read model, which never retracts records and ignores gate times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from apronlog.functions.times import micros_between
from apronlog.operators.skew import salted_join
from apronlog.operators.tables import latest_rows
from apronlog.plans import flights, legs


def pair_health(log: DataFrame) -> DataFrame:
    """Check whether each aircraft's legs form a plausible turnaround and compute its ground time."""
    verdict_sql = """
        CASE WHEN has_s IS NULL THEN 'arrival_only'
             WHEN has_l IS NULL THEN 'departure_only'
             WHEN knr_l = knr_s THEN 'same_flight'
             WHEN ground_micros IS NULL THEN 'no_time'
             WHEN ground_micros < 0 THEN 'departure_first'
             ELSE 'ok' END AS verdict"""
    ground_times = legs.slots(log).withColumn(
        "ground_micros", micros_between("stt_l", "stt_s")
    )
    return ground_times.selectExpr("kkn", verdict_sql, "ground_micros")


def find_stale_legs(log: DataFrame) -> DataFrame:
    """Find legs whose flight has since been deleted or reassigned to another aircraft or side."""
    assignments = log.select("rec_key", "seq", "deleted", "kkn", "lsk")
    writes_df = legs.writes(assignments).selectExpr(
        "kkn", "lsk", "rec_key", "seq AS leg_seq"
    )
    latest_writes = latest_rows(writes_df, ["kkn", "lsk"], ["leg_seq"])
    latest_flights = flights.compacted(assignments).selectExpr(
        "rec_key",
        "seq AS newest_seq",
        "deleted",
        "kkn AS newest_kkn",
        "lsk AS newest_lsk",
    )
    reason_sql = """
        CASE WHEN deleted THEN 'deleted'
             WHEN newest_kkn IS DISTINCT FROM kkn THEN 'other_aircraft'
             WHEN newest_lsk IS DISTINCT FROM lsk THEN 'other_side' END AS reason"""
    return (
        salted_join(latest_writes, latest_flights, ["rec_key"], ["kkn"], like=writes_df)
        .selectExpr("kkn", "lsk", "rec_key", "leg_seq", "newest_seq", reason_sql)
        .filter("reason IS NOT NULL")
    )


def find_rebuild_differences(log: DataFrame) -> DataFrame:
    """Find pairs whose times would change or be lost if the model were rebuilt after compaction."""
    gate_times = log.select("rec_key", "seq", "deleted", "kkn", "lsk", "stt")
    current_pairs = (
        legs.slots(gate_times, fields=["stt"])
        .filter(legs.IS_PAIRED)
        .select("kkn", "stt_l", "stt_s")
    )
    rebuilt_pairs = (
        legs.slots(flights.compacted(gate_times), fields=["stt"])
        .filter(legs.IS_PAIRED)
        .selectExpr(
            "kkn", "true AS kept", "stt_l AS rebuilt_stt_l", "stt_s AS rebuilt_stt_s"
        )
    )
    return (
        current_pairs.join(rebuilt_pairs, "kkn", "left")
        .filter(
            "kept IS NULL OR stt_l IS DISTINCT FROM rebuilt_stt_l OR stt_s IS DISTINCT FROM rebuilt_stt_s"
        )
        .withColumn("verdict", expr("IF(kept, 'changed', 'lost')"))
        .select("kkn", "verdict", "stt_l", "stt_s", "rebuilt_stt_l", "rebuilt_stt_s")
    )
