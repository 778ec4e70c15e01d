"""Flight delays relative to the first published gate time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from apronlog.functions.latest import last_written
from apronlog.functions.times import micros_between
from apronlog.operators.history import IS_FULL_RECORD, RECORD
from apronlog.plans import updates


def compute_delays(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Return each flight's first record, with ``delay_micros`` from its initial to its latest gate time.

    Flights first published without a gate time are excluded.
    """
    gate_time_events = updates.build_events(flight_log, order_log).filter(
        f"rec_key IS NOT NULL AND NOT deleted AND ({IS_FULL_RECORD} OR stt IS NOT NULL)"
    )
    return (
        gate_time_events.groupBy("rec_key")
        .agg(
            expr(
                f"min_by(struct(fla, kkn, lsk, stt), IF(kind = {RECORD}, seq, NULL)) AS announced"
            ),
            last_written(col("stt"), ["seq", "kind"]).alias("final_stt"),
        )
        .filter("announced.stt IS NOT NULL")
        .select(
            "rec_key",
            "announced.*",
            micros_between("announced.stt", "final_stt").alias("delay_micros"),
        )
    )
