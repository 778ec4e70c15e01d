"""Streaming service for point-in-time aircraft lookups."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from apronlog.model import LOG, REQUESTS
from apronlog.plans import lookups
from apronlog.sources.logs import append_segment, create_logs, stream_log
from apronlog.streaming.inbox import BY_SEQ, StreamInput
from apronlog.streaming.memory import StatefulBatch, KeyedState
from apronlog.streaming.runtime import CONTINUOUS, Pace


def start_answering(
    spark: SparkSession,
    flight_log: str,
    request_log: str,
    answer_log: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Start a query that answers each aircraft request once, with the flight pair as of the request's arrival.

    Flights and requests must arrive in ``seq`` order.
    """
    create_logs(spark, answer_log)
    events_df = lookups.union_writes_and_requests(
        stream_log(spark, flight_log, LOG), stream_log(spark, request_log, REQUESTS)
    )
    stream_input = StreamInput(events_df, checkpoint, pace, BY_SEQ)

    def answer_requests(batch: StatefulBatch) -> None:
        with batch.remembering(lookups.get_latest_slot_times(batch.records)):
            append_segment(
                lookups.lookup_as_of_request(batch.records, batch.earlier),
                answer_log,
                batch.label,
            )

    keyed_df = stream_input.records.withColumn(
        "asked_as", expr("IF(is_request, request_id, NULL)")
    )
    deduplicated_df = keyed_df.dropDuplicates(["seq", "asked_as"]).drop("asked_as")
    state = KeyedState(lookups.get_latest_slot_times(events_df), ["kkn"], checkpoint)
    return state.for_each_batch(
        stream_input, answer_requests, deduplicated_df, needs_earlier="is_request"
    )
