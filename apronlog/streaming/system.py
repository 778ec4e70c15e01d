"""End-to-end streaming pipeline that validates orders, updates flights and maintains the pair table."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from apronlog.jobs.read_model import open_pair_table
from apronlog.model import LIVE_LOG, LOG
from apronlog.operators.history import IS_PATCH
from apronlog.plans import legs
from apronlog.session import meanwhile
from apronlog.sources.logs import append_segment, create_logs, stream_log
from apronlog.streaming.memory import StatefulBatch
from apronlog.streaming.runtime import CONTINUOUS, Pace, maintain_table, start_stages
from apronlog.streaming.tables import start_leg_pairs
from apronlog.streaming.updating import (
    append_results,
    for_each_event_batch,
    start_updates,
)
from apronlog.streaming.validation import start_validation


def start_system(
    spark: SparkSession,
    flight_log: str,
    order_log: str,
    output: str,
    checkpoint: str,
    name: str | None = None,
    pace: Pace = CONTINUOUS,
) -> list[StreamingQuery]:
    """Start all stages, writing ``valid_orders``, ``updated_flights`` and ``pairs`` under ``output``.

    Validation and updates share a micro-batch, so validation latency cannot reorder flights and orders.
    The result therefore matches the batch job if records arrive in ``seq`` order. The read model is
    order-independent and runs as a separate query. If ``name`` is set, its pair table is registered in the catalog.
    """
    valid_log = f"{output}/valid_orders"
    result_log = f"{output}/updated_flights"
    create_logs(spark, valid_log, result_log)

    def handle_commands(batch: StatefulBatch) -> None:
        valid_orders_df = batch.records.filter(IS_PATCH).select(LOG.names).distinct()
        with meanwhile(
            spark, lambda: append_segment(valid_orders_df, valid_log, batch.label)
        ):
            append_results(batch, result_log)

    flights_df = stream_log(spark, flight_log, LIVE_LOG).union(
        stream_log(spark, result_log, LIVE_LOG)
    )
    pair_table = open_pair_table(spark, f"{output}/pairs")
    return start_stages(
        pace,
        lambda: for_each_event_batch(
            spark,
            flight_log,
            order_log,
            handle_commands,
            f"{checkpoint}/commands",
            pace,
        ),
        lambda: maintain_table(
            legs.pairs(flights_df),
            pair_table,
            f"{checkpoint}/read_model",
            pace,
            name=name,
        ),
    )


def separate_services(
    spark: SparkSession,
    flight_log: str,
    order_log: str,
    output: str,
    checkpoint: str,
    pace: Pace,
) -> list[Callable[[], StreamingQuery]]:
    """Return start functions for the validation, update and read model services. See ``start_separate_services``."""
    valid_log = f"{output}/valid_orders"
    create_logs(spark, valid_log)
    return [
        lambda: start_validation(
            spark, order_log, valid_log, f"{checkpoint}/validation", pace
        ),
        lambda: start_updates(
            spark, flight_log, valid_log, flight_log, f"{checkpoint}/updates", pace
        ),
        lambda: start_leg_pairs(
            spark, flight_log, f"{output}/pairs", f"{checkpoint}/read_model", pace=pace
        ),
    ]


def start_separate_services(
    spark: SparkSession,
    flight_log: str,
    order_log: str,
    output: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> list[StreamingQuery]:
    """Start the stages as three services that share only logs and can be stopped independently.

    The update service appends its results to ``flight_log``, which both it and the read model consume.
    ``valid_orders`` and ``pairs`` are written under ``output``. Orders always apply cumulatively,
    however long a result takes to be read back. An order that is still being validated when its
    flight is republished is applied to the new record.
    """
    return start_stages(
        pace, *separate_services(spark, flight_log, order_log, output, checkpoint, pace)
    )
