"""The flight entity, its update rules and the schemas of all stored data.

A flight has six fields: ``fla`` service type, ``kkn`` aircraft, ``knr`` flight id, ``lsk`` side,
``saa`` status and ``stt`` gate time. An update order has the same fields, where null means "unchanged".
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from apronlog.operators.patches import Entity

ARRIVAL, DEPARTURE = "L", "S"
SIDES = (ARRIVAL, DEPARTURE)

FIELDS = ("fla", "kkn", "knr", "lsk", "saa", "stt")
REQUIRED_FIELDS = ("fla", "knr", "lsk", "saa", "stt")

MAX_SEQ = 2**63 - 1

# No orders are issued for this record key.
RESERVED_KEY = 0

# An order may not set the flight id or specify an unknown side. A flight stored with id 0 is
# deleted by its next order.
FLIGHT = Entity(
    key="rec_key",
    fields=FIELDS,
    immutable=("knr",),
    allowed={"lsk": SIDES},
    sentinel={"knr": 0},
)

# Raw log topics and the schema registry ids of the standard schemas.
FLIGHTS_TOPIC, ORDERS_TOPIC = "flights", "orders"
FLIGHT_SCHEMA_ID = 100051
ORDER_SCHEMA_ID = 100052
PAIR_SCHEMA_ID = 100056

_BYTES = BinaryType()
_FLAG = BooleanType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _pair_schema(time_type: DataType) -> StructType:
    leg_types = {
        "kkn": _LONG,
        "fla": _TEXT,
        "knr": _LONG,
        "lsk": _TEXT,
        "saa": _TEXT,
        "stt": time_type,
    }
    return _schema(
        **{
            f"{name}_{side.lower()}": data_type
            for side in SIDES
            for name, data_type in leg_types.items()
        }
    )


_FLIGHT_TYPES = {
    "fla": _TEXT,
    "kkn": _LONG,
    "knr": _LONG,
    "lsk": _TEXT,
    "saa": _TEXT,
    "stt": _TIME,
}

# Flight and order logs. ``seq`` is the arrival sequence number and ``rec_ts`` the producer timestamp.
LOG = _schema(seq=_LONG, rec_ts=_TIME, rec_key=_LONG, deleted=_FLAG, **_FLIGHT_TYPES)

# A flight log that also contains the results of orders. Their ``origin`` is "order".
UPDATED_LOG = StructType([StructField("origin", _TEXT), *LOG])

# An updated log that a service appends to. The result of a late-arriving order takes the ``seq`` of the record
# it was applied to, and ``late`` holds the order's original ``seq``. Other logs can also be read with this schema.
LIVE_LOG = StructType(
    [*UPDATED_LOG, StructField("late", _schema(applied_at=_TIME, seq=_LONG))]
)

# An order that has not been assigned a log position yet.
ORDER = _schema(rec_key=_LONG, deleted=_FLAG, **_FLIGHT_TYPES)

# A flight with all its orders applied, and the position of the last write.
FLIGHT_STATE = _schema(rec_key=_LONG, seq=_LONG, **_FLIGHT_TYPES)

PAIR = _pair_schema(_TIME)
PAIR_RECORD = _pair_schema(_LONG)

RAW_LOG = _schema(
    topic=_TEXT,
    partition_id=_LONG,
    log_offset=_LONG,
    rec_ts=_TIME,
    key_bytes=_BYTES,
    value_bytes=_BYTES,
)

# The result of a raw order is serialized like any other flight. ``result_at`` is its position in the history.
_RAW_POSITION = {
    "log_time": _TIME,
    "is_order": _FLAG,
    "partition_id": _LONG,
    "log_offset": _LONG,
}
RESULT_POSITION = _schema(
    **_RAW_POSITION, late=_schema(applied_at=_TIME, **_RAW_POSITION)
)
LIVE_RAW_LOG = StructType([*RAW_LOG, StructField("result_at", RESULT_POSITION)])

ENCODED_LOG = _schema(seq=_LONG, key_bytes=_BYTES, value_bytes=_BYTES)
ENCODED_CHANGES = _schema(commit=_LONG, key_bytes=_BYTES, value_bytes=_BYTES)
DEAD_LETTERS = StructType([*RAW_LOG, StructField("fault", _TEXT)])
DECODED_LOG = _schema(
    partition_id=_LONG,
    log_offset=_LONG,
    rec_ts=_TIME,
    schema_id=_LONG,
    rec_key=_LONG,
    deleted=_FLAG,
    **_FLIGHT_TYPES,
)
REGISTERED_SCHEMAS = _schema(
    schema_id=_LONG, subject=_TEXT, schema_version=IntegerType(), schema_json=_TEXT
)
COMMITS = _schema(
    service=_TEXT,
    topic=_TEXT,
    partition_id=_LONG,
    next_offset=_LONG,
    committed_at=_TIME,
)
FEED = _schema(
    feed_id=_LONG,
    fla=_TEXT,
    kkn=_LONG,
    knr=_LONG,
    lsk=_TEXT,
    saa=_TEXT,
    stt_micros=_LONG,
)
REQUESTS = _schema(request_id=_LONG, seq=_LONG, asked_at=_TIME, kkn=_LONG, knr=_LONG)
ANSWERS = _schema(
    request_id=_LONG, seq=_LONG, kkn=_LONG, found=_FLAG, stt_l=_TIME, stt_s=_TIME
)
