"""Test the wire format against known bytes, against the Avro library, and with round trips."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from apronlog.functions.avro_reader import LONG, STRING, TIME, AvroField, read_records
from apronlog.functions.wire import decode_key, encode_key, header_schema_id
from apronlog.model import LOG, RAW_LOG, REGISTERED_SCHEMAS
from apronlog.plans import raw_log
from apronlog.sources.registry import RegisteredSchema, parse_fields, parse_registry
from tests.support import awkward, by_hand
from tests.support.by_hand import FIELDS, VALID_TIMESTAMP_RANGE, encode_long
from tests.support.rows import assert_same_rows, create_df, select_fields, rows_of

TEN_AM_MICROS = 1_735_725_600_000_000


@pytest.fixture(scope="module")
def registry(spark):
    return parse_registry(create_df(spark, awkward.schemas(), REGISTERED_SCHEMAS))


@pytest.fixture(scope="module")
def boundary_orders():
    """Return orders with numbers and string lengths on both sides of each varint size boundary."""
    numbers = [
        sign * 2**power + delta
        for power in range(6, 63, 7)
        for sign in (1, -1)
        for delta in (-1, 0, 1)
    ]
    numbers += [0, 1, -1, awkward.LEAST, awkward.GREATEST]
    strings = ["x" * length for length in (0, 1, 63, 64, 8191, 8192, 2**20)] + [
        "🛬" * 16,
        "\0",
        "貨物",
    ]
    orders = [
        {"kkn": number, "stt": number if number in VALID_TIMESTAMP_RANGE else None}
        for number in numbers
    ]
    orders += [{"saa": text, "knr": 5} for text in strings]
    return [
        {**by_hand.NULL_FIELDS, **row, "seq": seq, "deleted": False}
        for seq, row in enumerate(orders)
    ]


def test_encodes_and_decodes_keys(spark):
    hex_by_key = {
        1: "0000000000000001",
        -1: "ffffffffffffffff",
        awkward.LEAST: "8000000000000000",
        0: "0000000000000000",
    }
    rows = [
        {"key": key, "raw": bytes.fromhex(key_hex)}
        for key, key_hex in hex_by_key.items()
    ] + [{"key": None, "raw": None}]
    keys_df = create_df(spark, rows, "key BIGINT, raw BINARY")
    assert_same_rows(
        keys_df.select(decode_key("raw").alias("key"), encode_key("key").alias("raw")),
        rows,
    )


def test_extracts_schema_id_from_header(spark):
    expected = {"00000186d8": 100056, "00fffffffe01": -2, "0080000000": -(2**31)}
    expected |= dict.fromkeys(["01000186d8", "000001", ""])
    headers_df = create_df(
        spark, [{"text": header_hex} for header_hex in expected], "text STRING"
    )
    assert (
        dict(headers_df.select("text", header_schema_id(unhex("text"))).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("encode", "values", "expected"),
    [
        (
            raw_log.encode_flights,
            {
                "fla": "pax",
                "kkn": 1,
                "knr": 1,
                "lsk": "L",
                "saa": "sch",
                "stt": TEN_AM_MICROS,
            },
            "00 000186d3 06706178 0202 02 024c 06736368 80a086bdc3a89506",
        ),
        (
            raw_log.encode_orders,
            {"saa": "del"},
            "00 000186d4 00 00 00 00 020664656c 00",
        ),
        (raw_log.encode_orders, {"saa": ""}, "00 000186d4 00 00 00 00 0200 00"),
        (raw_log.encode_orders, {}, "00 000186d4 00 00 00 00 00 00"),
    ],
)
def test_encoded_values_match_known_bytes(spark, encode, values, expected):
    assert encode(
        create_df(spark, [{"deleted": False, **values}], LOG)
    ).first().value_bytes == bytes.fromhex(expected)


def test_encoded_bodies_match_avro_library(spark, tmp_path, boundary_orders):
    small_orders = [row for row in boundary_orders if len(row["saa"] or "") < 10_000]
    orders_df = (
        create_df(spark, small_orders, LOG).coalesce(1).sortWithinPartitions("seq")
    )
    options = {
        "compression": "uncompressed",
        "avroSchema": awkward.schema_json("FLA? KKN? KNR? LSK? SAA? STT?"),
    }
    orders_df.select(*FIELDS).write.save(
        str(tmp_path / "avro"), "org.apache.spark.sql.avro.AvroFileFormat", **options
    )
    (avro_file,) = (tmp_path / "avro").glob("*.avro")
    bodies = b"".join(
        row.value_bytes[5:] for row in raw_log.encode_orders(orders_df).collect()
    )
    assert (
        encode_long(len(small_orders)) + encode_long(len(bodies)) + bodies
        in avro_file.read_bytes()
    )


def test_encode_decode_round_trip(spark, registry, boundary_orders):
    encoded_df = raw_log.encode_orders(
        create_df(spark, boundary_orders, LOG), "seq"
    ).withColumn("topic", lit("orders"))
    decoded_df = raw_log.filter_readable(raw_log.decode(encoded_df, registry))
    assert_same_rows(
        decoded_df.select("seq", *FIELDS),
        select_fields(boundary_orders, "seq", *FIELDS),
    )


# Edge-case and deliberately corrupted order bodies, as name -> (body, is_readable).
BODY_CASES = {
    "empty order": (bytes(6), True),
    "trailing bytes": (bytes(6) + b"\xff\xff", True),
    "number not in its shortest form": (b"\0\2\x82\x80\0" + bytes(4), True),
    "greatest number": (b"\0\2" + b"\xff" * 9 + b"\1" + bytes(4), True),
    "no body": (b"", False),
    "cut between fields": (bytes(5), False),
    "cut inside a text": (bytes(4) + b"\2\x08abc", False),
    "cut inside a number": (bytes(5) + b"\2\x80", False),
    "third branch": (b"\4" + bytes(5), False),
    "negative branch": (b"\1" + bytes(5), False),
    "negative length": (b"\2\1" + bytes(5), False),
    "huge length": (b"\2" + encode_long(awkward.GREATEST) + bytes(5), False),
    "65 bits": (b"\0\2" + b"\xff" * 9 + b"\2" + bytes(4), False),
    "eleven bytes": (b"\0\2" + b"\x80" * 10 + b"\0" + bytes(4), False),
    "stray byte in text": (b"\2\2\xff" + bytes(5), False),
    "half a surrogate pair": (b"\2\6\xed\xa0\x80" + bytes(5), False),
    "overlong character": (b"\2\4\xc0\x80" + bytes(5), False),
    "year 10000": (bytes(5) + b"\2" + encode_long(VALID_TIMESTAMP_RANGE.stop), False),
    "year 0": (bytes(5) + b"\2" + encode_long(VALID_TIMESTAMP_RANGE.start - 1), False),
}


def test_malformed_bodies_are_flagged_without_affecting_other_rows(spark, registry):
    header = by_hand.encode_header(100052)
    rows = [
        {"topic": "orders", "name": name, "value_bytes": header + body}
        for name, (body, _) in BODY_CASES.items()
    ]
    decoded_df = raw_log.decode(
        create_df(spark, rows, f"name STRING, {RAW_LOG.toDDL()}"), registry
    )
    expected = {
        name: None if is_readable else "bad_body"
        for name, (_, is_readable) in BODY_CASES.items()
    }
    assert dict(decoded_df.select("name", "fault").collect()) == expected


def test_fields_are_matched_by_name_only_when_types_are_compatible(spark):
    registry = [
        RegisteredSchema(1, "orders", (AvroField("kkn", STRING, False),)),
        RegisteredSchema(2, "orders", (AvroField("stt", LONG, False),)),
    ]
    values = [
        by_hand.encode_header(1) + b"\0",
        by_hand.encode_header(2) + b"\2",
        by_hand.encode_header(2) + encode_long(2**62),
    ]
    rows = [
        {"topic": "orders", "log_offset": offset, "value_bytes": value}
        for offset, value in enumerate(values)
    ]
    decoded_rows = rows_of(
        raw_log.decode(create_df(spark, rows, RAW_LOG), registry).orderBy("log_offset")
    )
    assert [(row["fault"], row["stt"]) for row in decoded_rows] == [
        ("bad_body", None),
        (None, 1),
        ("bad_body", None),
    ]


pieces = st.sampled_from(
    [b"\0", b"\0", b"\0", b"\2", b"\2\2a", b"\2\4\xc3\xa9", b"\xff" * 8]
) | st.binary(max_size=2)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(awkward.SCHEMA_LAYOUTS),
            st.lists(pieces, max_size=10).map(b"".join),
        ),
        max_size=20,
    )
)
def test_batch_decoding_matches_per_record_decoding(records):
    fields_by_schema_id = {
        schema_id: parse_fields(awkward.schema_json(layout))
        for schema_id, _, layout in awkward.SCHEMA_LAYOUTS
    }
    schema_ids = pa.array(
        [None, *[schema_id for (schema_id, _, _), _ in records]], pa.int64()
    )
    values = pa.array(
        [b"skipped", *[bytes(5) + body for _, body in records]], pa.binary()
    )
    expected = [
        by_hand.decode_body(body, awkward.schema_json(layout))
        for (_, _, layout), body in records
    ]
    assert (
        read_records(
            schema_ids[1:],
            values[1:],
            fields_by_schema_id,
            raw_log.ORDER_FIELDS,
            VALID_TIMESTAMP_RANGE,
        ).to_pylist()
        == expected
    )


def test_parses_schema_fields():
    expected = (
        AvroField("stt", TIME, True),
        AvroField("knr", LONG, False),
        AvroField("gat", STRING, True),
    )
    assert parse_fields(awkward.schema_json("STT? KNR GAT?")) == expected


@pytest.mark.parametrize(
    "avro_type",
    [
        "int",
        ["string", "null"],
        ["null", "long", "string"],
        {"type": "array", "items": "long"},
        None,
    ],
)
def test_parse_fields_returns_none_for_unsupported_types(avro_type):
    assert (
        parse_fields(
            json.dumps(
                {"type": "record", "fields": [{"name": "FLA", "type": avro_type}]}
            )
        )
        is None
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "{",
        "[]",
        '"string"',
        '{"type": "record"}',
        '{"type": "record", "fields": [3]}',
    ],
)
def test_parse_fields_returns_none_for_invalid_record_schema(text):
    assert parse_fields(text) is None
