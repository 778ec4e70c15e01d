"""Transformations for raw logs, whose records are bytes identified by topic, partition and offset."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from apronlog.functions.avro_reader import LONG, STRING, TIME, AvroField
from apronlog.functions.times import micros_between
from apronlog.functions.wire import encode_key, encode_value
from apronlog.model import (
    DECODED_LOG,
    FIELDS,
    FLIGHT,
    FLIGHT_SCHEMA_ID,
    FLIGHTS_TOPIC,
    ORDER_SCHEMA_ID,
    ORDERS_TOPIC,
    PAIR,
    PAIR_SCHEMA_ID,
    RAW_LOG,
    REQUIRED_FIELDS,
)
from apronlog.operators import codec, history
from apronlog.operators.patches import is_valid
from apronlog.operators.tables import compact, latest_rows
from apronlog.operators.timeline import Timeline, max_before, number_rows
from apronlog.plans import flights
from apronlog.sources.logs import materialize
from apronlog.sources.registry import RegisteredSchema

PARTITION_COLUMNS = ("topic", "partition_id")
OFFSET_COLUMNS = (*PARTITION_COLUMNS, "log_offset")

# Total ordering across partitions that preserves offset order within each; see ``with_log_time``.
ARRIVAL_ORDER = ("log_time", *OFFSET_COLUMNS)

# The same ordering for ``extract_events``. Avoids strings because event positions are copied and stored often.
EVENT_ORDER = ("log_time", "is_order", "partition_id", "log_offset")

# Results of late orders sort after the record they were applied to; see ``operators.arrivals``.
WRITE_ORDER = (*EVENT_ORDER, "late")

_SENT, _RESULT, _CLOCK = range(3)

# Fields of the standard schemas, in encoding order.
_FIELD_TYPES = {
    "fla": STRING,
    "kkn": LONG,
    "knr": LONG,
    "lsk": STRING,
    "saa": STRING,
    "stt": TIME,
}
FLIGHT_FIELDS = tuple(
    AvroField(name, avro_type, name not in REQUIRED_FIELDS)
    for name, avro_type in _FIELD_TYPES.items()
)
ORDER_FIELDS = tuple(
    AvroField(name, avro_type, True) for name, avro_type in _FIELD_TYPES.items()
)
PAIR_FIELDS = tuple(
    AvroField(name, _FIELD_TYPES[name.split("_")[0]], True)
    for name in PAIR.names
    if name != "kkn_l"
)


def filter_by_topics(raw: DataFrame, *topics: str) -> DataFrame:
    """Filter records to ``topics``, defaulting to the flight and order topics."""
    return raw.filter(col("topic").isin(*(topics or (FLIGHTS_TOPIC, ORDERS_TOPIC))))


def decode(raw: DataFrame, registry: Sequence[RegisteredSchema]) -> DataFrame:
    """Decode each record into its key and six fields, setting ``fault`` on failure. Supports streaming.

    A flight with a missing required field is flagged as ``bad_body``.
    """
    is_full_flight_record = (col("topic") == FLIGHTS_TOPIC) & ~col("deleted")
    fault = coalesce(
        "fault", when(is_full_flight_record & flights.is_incomplete(), "bad_body")
    )
    return codec.decode(raw, registry, ORDER_FIELDS).withColumn("fault", fault)


def drop_decoded_bytes(decoded: DataFrame) -> DataFrame:
    """Null out ``value_bytes`` for successfully decoded records, which halves the stored size."""
    return decoded.withColumn(
        "value_bytes", expr("IF(fault IS NULL, NULL, value_bytes)")
    )


def filter_readable(decoded: DataFrame) -> DataFrame:
    """Return the records that decoded without a fault."""
    return decoded.filter("fault IS NULL")


def to_typed_log(records: DataFrame, topic: str) -> DataFrame:
    """Convert the readable records of one topic to a typed log."""
    return filter_by_topics(records, topic).select(*DECODED_LOG.names)


def get_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the records that failed to decode, with their raw columns and ``fault``."""
    return decoded.filter("fault IS NOT NULL").select(*RAW_LOG.names, "fault")


def kind() -> Column:
    """Classify a record as a flight, an order or an order result, without decoding it."""
    topic_kind = when(col("topic") == ORDERS_TOPIC, history.PATCH).otherwise(
        history.RECORD
    )
    return when(isnull("result_at"), topic_kind).otherwise(history.RESULT)


def source_offset_columns() -> list[Column]:
    """Return a record's partition and offset. Order results use those of their source order."""
    names = "partition_id", "log_offset"
    return [
        coalesce(f"result_at.late.{name}", f"result_at.{name}", name) for name in names
    ]


def event_position_columns() -> dict[str, Column]:
    """Return the event position of a record with ``log_time``. Order results inherit their order's position."""
    record_position = {name: col(name) for name in EVENT_ORDER} | {
        "is_order": col("topic") == ORDERS_TOPIC
    }
    event_position = {
        name: coalesce(f"result_at.{name}", value)
        for name, value in record_position.items()
    }
    return {**event_position, "late": col("result_at.late"), "kind": kind()}


def extract_events(records: DataFrame) -> DataFrame:
    """Extract flights, order results and valid keyed orders from readable records with ``log_time``."""
    events = records.withColumns(event_position_columns()).select(
        *event_position_columns(), "rec_key", "deleted", *FIELDS
    )
    return events.filter(
        expr(history.IS_FULL_RECORD) | (is_valid(FLIGHT) & isnotnull("rec_key"))
    )


def get_latest_flights(records: DataFrame) -> DataFrame:
    """Return the latest flight or tombstone per key across partitions, given readable records with ``log_time``."""
    position = struct(
        *[value.alias(name) for name, value in event_position_columns().items()]
    )
    return compact(
        filter_by_topics(records, FLIGHTS_TOPIC).withColumn("_at", position),
        "rec_key",
        ["_at"],
    ).drop("_at")


def encode_flight_value() -> Column:
    """Encode a flight with the standard schema, or return null for a tombstone."""
    return when(~col("deleted"), encode_value(FLIGHT_SCHEMA_ID, FLIGHT_FIELDS))


def encode_order_value() -> Column:
    """Encode an order with the standard schema, or return null for a tombstone."""
    return when(~col("deleted"), encode_value(ORDER_SCHEMA_ID, ORDER_FIELDS))


def _encode_records(
    records: DataFrame, key_column: str, value: Column, kept: Sequence[str]
) -> DataFrame:
    return records.select(
        *kept, encode_key(key_column).alias("key_bytes"), value.alias("value_bytes")
    )


def encode_flights(log: DataFrame, *kept: str) -> DataFrame:
    """Encode tombstones and complete flights, returning the ``kept`` columns followed by key and value bytes."""
    return _encode_records(
        log.filter(col("deleted") | ~flights.is_incomplete()),
        "rec_key",
        encode_flight_value(),
        kept,
    )


def to_raw_flight_log(results: DataFrame) -> DataFrame:
    """Encode the results of raw orders as a raw flight log, using each order's offset and log time."""
    order_offsets = {
        name: coalesce(f"late.{name}", name) for name in ("partition_id", "log_offset")
    }
    metadata = {
        "topic": lit(FLIGHTS_TOPIC),
        "rec_ts": col("log_time"),
        "result_at": struct(*WRITE_ORDER),
    }
    return encode_flights(
        results.withColumns(order_offsets | metadata),
        *OFFSET_COLUMNS,
        "rec_ts",
        "result_at",
    )


def find_unencodable_flights(log: DataFrame) -> DataFrame:
    """Return the flights that ``encode_flights`` drops, listing their missing fields in ``missing``."""
    return log.filter(~col("deleted") & flights.is_incomplete()).withColumn(
        "missing", flights.missing_fields()
    )


def encode_orders(log: DataFrame, *kept: str) -> DataFrame:
    """Encode all orders, returning the ``kept`` columns followed by key and value bytes."""
    return _encode_records(log, "rec_key", encode_order_value(), kept)


def encode_pairs(pairs: DataFrame) -> DataFrame:
    """Encode pairs as records keyed by aircraft."""
    return _encode_records(
        pairs, "kkn_l", encode_value(PAIR_SCHEMA_ID, PAIR_FIELDS), ["kkn_l"]
    )


def encode_pair_changes(changes: DataFrame, *kept: str) -> DataFrame:
    """Encode pair table changes as records keyed by aircraft, with tombstones for ``deleted`` rows."""
    return _encode_records(
        changes,
        "kkn_l",
        when(~col("deleted"), encode_value(PAIR_SCHEMA_ID, PAIR_FIELDS)),
        kept,
    )


def reencode_with_standard_schemas(records: DataFrame) -> DataFrame:
    """Re-encode readable flights and orders with the standard schemas, regardless of writer schema."""
    value = when(col("topic") == FLIGHTS_TOPIC, encode_flight_value()).otherwise(
        encode_order_value()
    )
    old_schema_id = col("schema_id").alias("old_schema_id")
    return records.select(
        *OFFSET_COLUMNS,
        "rec_ts",
        old_schema_id,
        "key_bytes",
        value.alias("value_bytes"),
        "result_at",
    )


def with_log_time(raw: DataFrame, reached: DataFrame | None = None) -> DataFrame:
    """Deduplicate records and add ``log_time``, the running maximum producer timestamp per partition.

    Producer clocks can move backwards, but ``log_time`` is monotonic within a partition. ``reached`` is the
    ``clocks`` output for earlier records. Order results inherit their order's time and do not advance the maximum.
    """
    result_time = (
        col("result_at.log_time")
        if "result_at" in raw.columns
        else lit(None).cast("timestamp")
    )
    records = scan_input = raw.withColumn(
        "_role", when(isnull(result_time), _SENT).otherwise(_RESULT)
    )
    if reached is not None:
        scan_input = records.unionByName(
            reached.withColumn("_role", lit(_CLOCK)), allowMissingColumns=True
        )
    aggregates = {"log_time": max_before(when(col("_role") != _RESULT, col("rec_ts")))}
    scanned = Timeline(records, PARTITION_COLUMNS, ["log_offset", "_role"]).scan(
        scan_input, aggregates
    )
    log_time = coalesce(result_time, greatest("log_time", "rec_ts")).alias("log_time")
    return scanned.filter(col("_role") != _CLOCK).select(*raw.columns, log_time)


def clocks(raw: DataFrame) -> DataFrame:
    """Return the maximum ``log_offset`` and ``rec_ts`` per partition. Can be reapplied to its own output."""
    return raw.groupBy(*PARTITION_COLUMNS).agg(
        F.max("log_offset").alias("log_offset"), F.max("rec_ts").alias("rec_ts")
    )


def assign_sequence_numbers(raw: DataFrame) -> DataFrame:
    """Return each distinct record's topic, partition and offset with its sequence number in ``ARRIVAL_ORDER``."""
    log_times = with_log_time(raw.select(*OFFSET_COLUMNS, "rec_ts")).drop("rec_ts")
    return number_rows(materialize(log_times, "log-times"), ARRIVAL_ORDER, "seq")


def compacted(raw: DataFrame, topic: str, retention: timedelta) -> DataFrame:
    """Compact a topic to the latest record per partition and key, dropping tombstones older than ``retention``.

    Records are not decoded. Age is measured from the topic's latest record, so reruns are deterministic.
    All order results are retained, as offsets cannot rank them against other records; see ``get_latest_flights``.
    """
    records = filter_by_topics(raw, topic)
    max_timestamp = records.agg(F.max("rec_ts")).scalar()
    is_retained = micros_between("rec_ts", max_timestamp) <= retention // timedelta(
        microseconds=1
    )
    latest = latest_rows(
        records.filter("key_bytes IS NOT NULL"),
        [*PARTITION_COLUMNS, "key_bytes", "result_at"],
        ["log_offset"],
    )
    return latest.filter(
        isnotnull("value_bytes") | isnotnull("result_at") | is_retained
    )
