"""Queries that replay the stored logs through a streaming service, including a restart, and read its output."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from apronlog.jobs.raw_logs import compact_raw_flights, current_raw_flights
from apronlog.jobs.read_model import look_up_by_name
from apronlog.model import (
    ANSWERS,
    ENCODED_CHANGES,
    FIELDS,
    FLIGHTS_TOPIC,
    LIVE_LOG,
    LOG,
    ORDERS_TOPIC,
    RAW_LOG,
)
from apronlog.operators.tables import latest_rows
from apronlog.plans import raw_log
from apronlog.queries.dataset import location, table, read_typed_logs
from apronlog.queries.flights import CURRENT_FLIGHTS_SQL
from apronlog.queries.orders import IS_VALID_SQL
from apronlog.queries.updates import UPDATED_LOG_SQL
from apronlog.sources.folders import new_scratch_path
from apronlog.sources.keyed_table import KeyedTable
from apronlog.sources.logs import append_segment, create_empty_df, read_log
from apronlog.streaming import (
    answering,
    ingest,
    raw_services,
    retracting,
    system,
    tables,
    updating,
    validation,
)
from apronlog.streaming.replay import (
    split_at_log_times,
    split_at_send_times,
    catch_up,
    write_deliveries,
    split_by_log_time,
    split_by_seq,
    replay,
    scrambled,
)
from apronlog.streaming.runtime import CATCH_UP, start_stages

START_OF_APRIL = datetime(2025, 4, 1, tzinfo=timezone.utc)
DELIVERY_DATES = datetime(2025, 3, 20, tzinfo=timezone.utc), datetime(
    2025, 4, 10, tzinfo=timezone.utc
)


class _ReplayContext:
    """Scratch paths and a unique catalog name for a single replay run."""

    def __init__(self, spark: SparkSession, purpose: str):
        root = new_scratch_path(spark, purpose)
        self.name = root.rsplit("/", 1)[-1].replace("-", "_")
        self.flights = f"{root}/flight_log"
        self.orders = f"{root}/order_log"
        self.requests = f"{root}/request_log"
        self.raw = f"{root}/raw_log"
        self.output = f"{root}/output"
        self.quarantine = f"{root}/quarantine"
        self.checkpoint = f"{root}/checkpoint"


def _build_table_from_flight_replay(
    spark: SparkSession, data_dir: str, run: _ReplayContext, start
) -> DataFrame:
    feeds = {run.flights: scrambled(table(spark, data_dir, "flight_log"))}
    replay(partial(start, spark, run.flights, run.output, run.checkpoint), feeds)
    return KeyedTable(spark, run.output).read()


def _replay_in_order(
    spark: SparkSession, data_dir: str, run: _ReplayContext, start
) -> None:
    feeds = dict(
        zip((run.flights, run.orders), split_by_seq(*read_typed_logs(spark, data_dir)))
    )
    replay(
        partial(start, spark, run.flights, run.orders, run.output, run.checkpoint),
        feeds,
    )


def stream_validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of valid orders written by the validation service."""
    run = _ReplayContext(spark, "validation")
    start = partial(
        validation.start_validation, spark, run.orders, run.output, run.checkpoint
    )
    replay(start, {run.orders: scrambled(table(spark, data_dir, "order_log"))})
    return read_log(spark, run.output, LOG)


HOURLY_ORDER_RATES_SQL = f"""
SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(rec_ts))))) AS hour_start,
       count(*) AS n_orders, count(*) FILTER (NOT {IS_VALID_SQL}) AS n_rejected, n_rejected / n_orders AS rejected_share
FROM order_log GROUP BY hour_start
"""


def stream_order_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring table of hourly order counts and rejection rates."""
    run = _ReplayContext(spark, "order-rates")
    start = partial(
        validation.start_order_rates, spark, run.orders, run.output, run.checkpoint
    )
    replay(start, {run.orders: scrambled(table(spark, data_dir, "order_log"))})
    return KeyedTable(spark, run.output).read()


ORDER_RESULTS_SQL = (
    f"SELECT * EXCLUDE (origin) FROM ({UPDATED_LOG_SQL}) WHERE origin = 'order'"
)


def stream_update_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records appended by the update service."""
    run = _ReplayContext(spark, "updates")
    _replay_in_order(spark, data_dir, run, updating.start_updates)
    return read_log(spark, run.output, LOG)


def stream_apply_late_orders(
    spark: SparkSession, data_dir: str, held_up_from: datetime = START_OF_APRIL
) -> DataFrame:
    """Return the update service's output when orders sent from ``held_up_from`` onward arrive after all flights.

    The full order log is redelivered at that point. Each result carries the ``seq`` of its order.
    """
    run, (flights, orders) = _ReplayContext(spark, "late-orders"), read_typed_logs(
        spark, data_dir
    )
    on_time_orders = split_at_send_times(orders, [held_up_from])[0]
    start = partial(
        updating.start_updates,
        spark,
        run.flights,
        run.orders,
        run.flights,
        run.checkpoint,
    )
    replay(
        start,
        {
            run.flights: [flights, create_empty_df(spark, LOG)],
            run.orders: [on_time_orders, orders],
        },
    )
    results = read_log(spark, run.flights, LIVE_LOG).filter("origin = 'order'")
    return results.selectExpr(
        "coalesce(late.seq, seq) AS seq", "rec_key", "deleted", *FIELDS
    )


def stream_update_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs out of order and return the table of updated flights."""
    run = _ReplayContext(spark, "unordered-updates")
    start = partial(
        updating.start_unordered_updates,
        spark,
        run.flights,
        run.orders,
        run.output,
        run.checkpoint,
    )
    replay(
        start,
        dict(
            zip(
                (run.flights, run.orders),
                map(scrambled, read_typed_logs(spark, data_dir)),
            )
        ),
    )
    return KeyedTable(spark, run.output).read()


def stream_current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scan, by its name, of the maintained table of current flights."""
    run = _ReplayContext(spark, "current-flights")
    _build_table_from_flight_replay(
        spark, data_dir, run, partial(tables.start_current_flights, name=run.name)
    )
    return spark.table(run.name)


FLIGHTS_BY_AIRCRAFT_SQL = """
SELECT seq, rec_ts, kkn AS aircraft_key, fla, kkn, knr, lsk, saa, stt FROM flight_log WHERE NOT deleted
"""


def stream_flights_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a downstream job receives when it subscribes to the re-keyed flight stream by name."""
    run = _ReplayContext(spark, "flights-by-aircraft")
    publisher_path = f"{run.output}/published"
    subscriber_path = f"{run.output}/followed"
    start = partial(
        tables.start_rekeying,
        spark,
        run.flights,
        run.name,
        publisher_path,
        f"{run.checkpoint}/publisher",
    )
    replay(start, {run.flights: scrambled(table(spark, data_dir, "flight_log"))})
    tables.start_subscriber(
        spark, run.name, subscriber_path, f"{run.checkpoint}/follower", CATCH_UP
    ).awaitTermination()
    return read_log(spark, subscriber_path, spark.table(run.name).schema)


def stream_latest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-arrival and latest-departure tables from the stream and return their union."""
    run = _ReplayContext(spark, "latest-legs")
    start = partial(
        tables.start_latest_legs, spark, run.flights, run.output, run.checkpoint
    )
    replay(start, {run.flights: scrambled(table(spark, data_dir, "flight_log"))})
    arrivals, departures = (
        KeyedTable(spark, f"{run.output}/{name}").read()
        for name in ("arrivals", "departures")
    )
    return arrivals.unionByName(departures)


def stream_leg_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair table maintained by the read-model service."""
    return _build_table_from_flight_replay(
        spark, data_dir, _ReplayContext(spark, "pairs"), tables.start_leg_pairs
    )


TIMES_AFTER_EACH_DELIVERY_SQL = """
SELECT delivery, kkn AS kkn_l,
       arg_max(stt, seq) FILTER (lsk = 'L') AS stt_l, arg_max(stt, seq) FILTER (lsk = 'S') AS stt_s
FROM flight_log JOIN range(1, 4) deliveries(delivery)
  ON delivery > (rec_ts >= TIMESTAMPTZ '2025-03-20 00:00:00Z')::INT
              + (rec_ts >= TIMESTAMPTZ '2025-04-10 00:00:00Z')::INT
WHERE kkn = 1 AND NOT deleted GROUP BY ALL HAVING bool_or(lsk = 'L') AND bool_or(lsk = 'S')
"""


def lookup_maintained_pairs(
    spark: SparkSession, data_dir: str, aircraft: int = 1
) -> DataFrame:
    """Query the pair table by its catalog name for one aircraft after each of three deliveries."""
    run = _ReplayContext(spark, "served-pairs")
    pairs_path = f"{run.output}/pairs"
    results_path = f"{run.output}/answers"
    deliveries = split_at_send_times(
        table(spark, data_dir, "flight_log"), DELIVERY_DATES
    )
    for delivery_number in write_deliveries({run.flights: deliveries}):
        catch_up(
            partial(
                tables.start_leg_pairs,
                spark,
                run.flights,
                pairs_path,
                run.checkpoint,
                run.name,
            )
        )
        result = look_up_by_name(spark, run.name, aircraft).selectExpr(
            f"{delivery_number}L AS delivery", "*"
        )
        append_segment(result, results_path, f"delivery-{delivery_number}")
    return read_log(spark, results_path, result.schema)


def stream_live_leg_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pair table from the stream, retracting deleted and reassigned flights."""
    return _build_table_from_flight_replay(
        spark,
        data_dir,
        _ReplayContext(spark, "live-pairs"),
        retracting.start_live_pairs,
    )


HOURLY_MOVEMENTS_SQL = f"""
SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(stt))))) AS hour_start,
       count(*) FILTER (lsk = 'L') AS n_arrivals, count(*) FILTER (lsk = 'S') AS n_departures
FROM ({CURRENT_FLIGHTS_SQL}) WHERE stt IS NOT NULL AND lsk IN ('L', 'S') GROUP BY hour_start
"""


def stream_hourly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of arrival and departure counts per hour of gate time from the stream."""
    return _build_table_from_flight_replay(
        spark,
        data_dir,
        _ReplayContext(spark, "movements"),
        retracting.start_hourly_movements,
    )


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup service's responses, each with the pair as of when the request was received."""
    run = _ReplayContext(spark, "answers")
    log_deliveries = split_by_seq(
        table(spark, data_dir, "flight_log"), table(spark, data_dir, "lookup_requests")
    )
    start = partial(
        answering.start_answering,
        spark,
        run.flights,
        run.requests,
        run.output,
        run.checkpoint,
    )
    replay(start, dict(zip((run.flights, run.requests), log_deliveries)))
    return read_log(spark, run.output, ANSWERS).drop("seq")


def stream_command_to_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay flights and orders through the end-to-end pipeline and return the pair table."""
    run = _ReplayContext(spark, "system")
    _replay_in_order(spark, data_dir, run, system.start_system)
    return KeyedTable(spark, f"{run.output}/pairs").read()


def stream_services_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pair table with three separate services, feeding update results back into the flight log.

    After the second delivery, the update service polls before the validation service, so flights are
    processed ahead of the orders that preceded them.
    """
    run = _ReplayContext(spark, "separate-services")
    start_validation, start_updates, start_pairs = system.separate_services(
        spark, run.flights, run.orders, run.output, run.checkpoint, CATCH_UP
    )
    feeds = dict(
        zip((run.flights, run.orders), split_by_seq(*read_typed_logs(spark, data_dir)))
    )
    for stages, _ in zip(
        [
            [start_validation, start_updates, start_pairs],
            [start_updates, start_validation, start_updates, start_pairs],
        ],
        write_deliveries(feeds),
    ):
        start_stages(CATCH_UP, *stages)
    return KeyedTable(spark, f"{run.output}/pairs").read()


def stream_pair_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pair table's encoded changelog and return a consumer's final state: the latest record per aircraft."""
    run = _ReplayContext(spark, "pair-changelog")
    _build_table_from_flight_replay(spark, data_dir, run, tables.start_leg_pairs)
    raw_services.start_pair_export(
        spark, run.output, run.raw, f"{run.checkpoint}-export", CATCH_UP
    ).awaitTermination()
    return latest_rows(
        read_log(spark, run.raw, ENCODED_CHANGES), ["key_bytes"], ["commit"]
    ).drop("commit")


def stream_wire_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records that the ingest service loads from the raw logs."""
    run = _ReplayContext(spark, "ingest")
    start = partial(
        ingest.start_ingest,
        spark,
        run.raw,
        location(data_dir, "wire_schemas"),
        run.output,
        run.checkpoint,
    )
    replay(
        start, {run.raw: scrambled(table(spark, data_dir, "wire_log"), "log_offset")}
    )
    return ingest.read_ingested_records(spark, run.output)


def _replay_raw(
    deliveries: list[DataFrame], data_dir: str, run: _ReplayContext, start
) -> None:
    locations = (
        run.raw,
        location(data_dir, "wire_schemas"),
        run.output,
        run.quarantine,
        run.checkpoint,
    )
    replay(
        partial(start, deliveries[0].sparkSession, *locations), {run.raw: deliveries}
    )


def stream_wire_validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw orders through the validation service and return the raw log of valid orders."""
    run = _ReplayContext(spark, "raw-validation")
    raw_orders = raw_log.filter_by_topics(
        table(spark, data_dir, "wire_log"), ORDERS_TOPIC
    )
    _replay_raw(
        scrambled(raw_orders, "log_offset"),
        data_dir,
        run,
        raw_services.start_raw_validation,
    )
    return read_log(spark, run.output, RAW_LOG).drop("topic")


def stream_wire_update_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw logs through the update service and return the encoded flights it appends."""
    run = _ReplayContext(spark, "raw-updates")
    _replay_raw(
        split_by_log_time(table(spark, data_dir, "wire_log")),
        data_dir,
        run,
        raw_services.start_raw_updates,
    )
    return read_log(spark, run.output, RAW_LOG).select(
        "partition_id", "log_offset", "key_bytes", "value_bytes"
    )


def recover_from_compacted_log(
    spark: SparkSession, data_dir: str, lost_at: datetime = START_OF_APRIL
) -> DataFrame:
    """Return the final flights after the raw update service loses its state and recovers from the compacted flight log."""
    failed_run = _ReplayContext(spark, "lost-service")
    recovery_run = _ReplayContext(spark, "new-service")
    schemas_path = location(data_dir, "wire_schemas")

    def replay_updates(run: _ReplayContext, records: DataFrame) -> None:
        locations = run.raw, schemas_path, run.raw, run.quarantine, run.checkpoint
        replay(
            partial(raw_services.start_raw_updates, spark, *locations),
            {run.raw: [records]},
        )

    before_failure, after_failure = split_at_log_times(
        table(spark, data_dir, "wire_log"), [lost_at]
    )
    replay_updates(failed_run, before_failure)
    compact_raw_flights(
        spark,
        failed_run.raw,
        schemas_path,
        f"{recovery_run.raw}/compacted",
        f"{failed_run.output}/unreadable",
    )
    replay_updates(recovery_run, after_failure)
    final_flights = current_raw_flights(
        spark,
        recovery_run.raw,
        schemas_path,
        f"{recovery_run.output}/flights",
        f"{recovery_run.output}/unreadable",
    )
    return final_flights.drop("partition_id")


def stream_wire_leg_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw flight log through the read-model service and return the pair table."""
    run = _ReplayContext(spark, "raw-pairs")
    raw_flights = raw_log.filter_by_topics(
        table(spark, data_dir, "wire_log"), FLIGHTS_TOPIC
    )
    _replay_raw(
        split_by_log_time(raw_flights), data_dir, run, raw_services.start_raw_leg_pairs
    )
    return KeyedTable(spark, run.output).read()


def stream_wire_command_to_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw logs through the end-to-end pipeline and return each aircraft's paired flight ids and times."""
    run = _ReplayContext(spark, "raw-system")
    _replay_raw(
        split_by_log_time(table(spark, data_dir, "wire_log")),
        data_dir,
        run,
        raw_services.start_raw_system,
    )
    pairs = KeyedTable(spark, f"{run.output}/pairs").read()
    return pairs.selectExpr("kkn_l AS kkn", "knr_l", "stt_l", "knr_s", "stt_s")
