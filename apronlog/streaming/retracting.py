"""Read models over current flights, from which a deleted or changed flight is taken out again.

Spark's streaming aggregations only ever add. These services keep each flight's last record, and
derive changes from what it was before a batch and is after it. They accept records in any order.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from apronlog.functions.latest import stamp_with_position
from apronlog.functions.times import HOUR, truncate_timestamp
from apronlog.jobs.read_model import open_pair_table
from apronlog.model import ARRIVAL, DEPARTURE, FIELDS, LOG
from apronlog.operators.skew import make_joiner
from apronlog.operators.tables import merge_stamped
from apronlog.plans import flights, legs, shortlists
from apronlog.sources.folders import Folder
from apronlog.sources.logs import (
    create_empty_df,
    read_log,
    stored_meanwhile,
    stream_log,
)
from apronlog.streaming.inbox import StreamInput
from apronlog.streaming.memory import StatefulBatch, KeyedState
from apronlog.streaming.relay import StageBuffer
from apronlog.streaming.runtime import CONTINUOUS, Pace, get_or_create_table


def _get_versioned_movements(log: DataFrame) -> DataFrame:
    """Return each record's leg side and hour, versioned by ``seq``. The hour is null for uncounted records."""
    hour_start = when(
        ~col("deleted") & legs.has_valid_side(), truncate_timestamp("stt", HOUR)
    )
    movement = {"movement": struct("lsk", hour_start.alias("hour_start"))}
    return log.filter("rec_key IS NOT NULL").select(
        "rec_key", *stamp_with_position(movement, col("seq"))
    )


def _to_weighted_counts(movements_df: DataFrame, weight: int) -> DataFrame:
    valid_df = movements_df.select("movement.value.*").filter("hour_start IS NOT NULL")
    return valid_df.selectExpr(
        "hour_start",
        f"IF(lsk = '{ARRIVAL}', {weight}L, 0L) AS n_arrivals",
        f"IF(lsk = '{DEPARTURE}', {weight}L, 0L) AS n_departures",
    )


def start_hourly_movements(
    spark: SparkSession,
    flight_log: str,
    count_table: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Maintain arrival and departure counts per gate hour, adjusting for rescheduled and deleted flights."""
    log = stream_log(spark, flight_log, LOG, pace.max_bytes).select(
        "rec_key", "seq", "deleted", "lsk", "stt"
    )
    movements_df = _get_versioned_movements(log)
    table = get_or_create_table(
        _to_weighted_counts(movements_df, 1), count_table, ["hour_start"]
    )
    if table.last_label() and not Folder(spark, checkpoint).names():
        raise ValueError(
            f"{count_table} was counted under another checkpoint; its flights would count twice"
        )

    def update_counts(batch: StatefulBatch) -> None:
        incoming_df = _get_versioned_movements(batch.records)
        latest_df = merge_stamped(incoming_df.unionByName(batch.earlier), ["rec_key"])
        deltas_df = _to_weighted_counts(latest_df, 1).unionByName(
            _to_weighted_counts(batch.earlier, -1)
        )
        totals_df = (
            deltas_df.withColumn("touched", lit(True))
            .unionByName(table.read(before=batch.label), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                *[F.sum(name).alias(name) for name in ("n_arrivals", "n_departures")],
                expr("any(touched) touched"),
            )
            .filter("touched")
        )
        with batch.remembering(merge_stamped(incoming_df, ["rec_key"])):
            table.upsert(
                totals_df, batch.label, remove=expr("n_arrivals + n_departures = 0")
            )

    return KeyedState(movements_df, ["rec_key"], checkpoint).for_each_batch(
        StreamInput(log, checkpoint, pace), update_counts
    )


def start_live_pairs(
    spark: SparkSession,
    flight_log: str,
    pair_table: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> list[StreamingQuery]:
    """Maintain a pair table that falls back to an earlier flight when a leg is deleted or reassigned.

    The first stage tracks each flight's aircraft and emits change events for its old and new aircraft. The
    second stores a shortlist of each aircraft's latest flights as fallback candidates. The flight log is
    scanned only in the rare batch that removes every flight from a truncated shortlist.
    """
    log = (
        stream_log(spark, flight_log, LOG, pace.max_bytes)
        .filter("rec_key IS NOT NULL")
        .drop("rec_ts")
    )
    empty_df = create_empty_df(spark, log.schema)
    table = open_pair_table(spark, pair_table)
    change_buffer = StageBuffer(
        _notices(empty_df, _get_aircraft_assignments(empty_df)), f"{checkpoint}/notices"
    )

    def emit_changes(batch: StatefulBatch) -> None:
        with batch.remembering(
            merge_stamped(_get_aircraft_assignments(batch.records), ["rec_key"])
        ):
            change_buffer.append(_notices(batch.records, batch.earlier), batch.label)

    def update_pairs(batch: StatefulBatch) -> None:
        affected_aircraft_df = batch.records.select("kkn").distinct()
        previous_df = batch.earlier.join(
            affected_aircraft_df, "kkn", "left_semi"
        ).select("kkn", "lists.value.*")
        updated_df = shortlists.update_shortlists(
            previous_df, flights.compacted(batch.records.select("flight.*"))
        )
        with ExitStack() as stack:
            shortlists_df = stack.enter_context(
                stored_meanwhile(updated_df, "shortlists")
            )
            if not shortlists_df.filter(shortlists.is_exhausted()).isEmpty():
                rebuilt_df = _refilled(shortlists_df, read_log(spark, flight_log, LOG))
                shortlists_df = stack.enter_context(
                    stored_meanwhile(rebuilt_df, "shortlists")
                )
            # A retry must see the shortlists the pairs were derived from, even if the log has since grown.
            saved_df = batch.remember(
                _to_versioned_shortlists(shortlists_df, batch.number)
            )
        slots_df = shortlists.to_slots(saved_df.select("kkn", "lists.value.*"))
        table.upsert(
            legs.select_pair_columns(slots_df, "has_l", "has_s"),
            batch.label,
            remove=~expr(legs.IS_PAIRED),
        )

    flight_checkpoint = f"{checkpoint}/flights"
    aircraft_checkpoint = f"{checkpoint}/aircraft"
    flight_state = KeyedState(
        _get_aircraft_assignments(log), ["rec_key"], flight_checkpoint
    )
    aircraft_state = KeyedState(
        _to_versioned_shortlists(shortlists.build_shortlists(empty_df, empty_df), 0),
        ["kkn"],
        aircraft_checkpoint,
    )
    return change_buffer.start(
        pace,
        lambda: flight_state.for_each_batch(
            StreamInput(log, flight_checkpoint, pace), emit_changes
        ),
        lambda: aircraft_state.for_each_batch(
            StreamInput(change_buffer.stream, aircraft_checkpoint, pace), update_pairs
        ),
    )


def _get_aircraft_assignments(log: DataFrame) -> DataFrame:
    """Return each flight record's aircraft assignment, versioned by ``seq``."""
    return log.select(
        "rec_key", *stamp_with_position({"aircraft": struct("kkn")}, col("seq"))
    )


def _notices(incoming_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Return each changed ``flight``'s latest record, once per affected aircraft ``kkn`` (old and new)."""
    joined_df = flights.compacted(incoming_df).join(assignments_df, "rec_key", "left")
    latest_df = joined_df.filter("aircraft IS NULL OR seq > aircraft.at")
    affected_aircraft = explode(
        array_distinct(array_compact(array("kkn", "aircraft.value.kkn")))
    )
    return latest_df.select(
        affected_aircraft.alias("kkn"),
        struct("seq", "rec_key", "deleted", *FIELDS).alias("flight"),
    )


def _to_versioned_shortlists(lists: DataFrame, batch_id: int) -> DataFrame:
    return lists.select(
        "kkn",
        *stamp_with_position(
            {"lists": struct(lists.columns[1:])}, lit(batch_id).cast("long")
        ),
    )


def _refilled(lists: DataFrame, log: DataFrame) -> DataFrame:
    """Return the shortlists with exhausted ones rebuilt from the full flight log.

    The log may contain records the service has not processed yet. Their change events will be no-ops.
    """
    exhausted_df = lists.filter(shortlists.is_exhausted()).select("kkn")
    filter_by_aircraft = make_joiner(exhausted_df, ["kkn"], ["rec_key"], "left_semi")
    filter_by_flight_keys = make_joiner(
        filter_by_aircraft(log).select("rec_key").distinct(),
        ["rec_key"],
        ["seq"],
        "left_semi",
    )
    assigned_flights_df = filter_by_aircraft(
        flights.compacted(filter_by_flight_keys(log))
    )
    return lists.filter(~shortlists.is_exhausted()).unionByName(
        shortlists.build_shortlists(exhausted_df, assigned_flights_df)
    )
