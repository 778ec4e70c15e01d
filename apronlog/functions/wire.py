"""Spark expressions for encoding and decoding the wire format.

A key is a signed big-endian 8-byte integer. A value is a zero magic byte, a signed big-endian 4-byte
schema id and a binary-encoded Avro record.

Spark's Avro functions require a separate package and cannot select a schema per row. Keys, headers
and all encoding use built-in expressions here; only payload decoding needs ``avro_reader``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    expr,
    length,
    lit,
    lpad,
    shiftleft,
    shiftright,
    startswith,
    substring,
    unhex,
    when,
)

from apronlog.functions.avro_reader import HEADER_BYTES, STRING, TIME, AvroField

KEY_BYTES = 8


def encode_key(key: Column | str) -> Column:
    """Encode a long key as 8 bytes. Return null if the key is null."""
    return unhex(lpad(F.hex(key), 2 * KEY_BYTES, "0"))


def decode_key(key_bytes: Column | str) -> Column:
    """Decode an 8-byte key to a long. Return null for any other key."""
    return when(
        length(key_bytes) == KEY_BYTES, conv(F.hex(key_bytes), 16, -10).cast("long")
    )


def header_schema_id(value_bytes: Column | str) -> Column:
    """Extract the schema id from a value. Return null if the header is missing or truncated."""
    header = substring(value_bytes, 1, HEADER_BYTES)
    unsigned = conv(F.hex(header), 16, 10).cast("long")
    signed = shiftright(shiftleft(unsigned, 32), 32)
    return when(
        (length(header) == HEADER_BYTES) & startswith(header, lit(b"\0")), signed
    )


def encode_value(schema_id: int, fields: Sequence[AvroField]) -> Column:
    """Encode the columns named by ``fields`` as one value. Return null if a required field is null."""
    header = b"\0" + schema_id.to_bytes(HEADER_BYTES - 1, "big", signed=True)
    return concat(lit(header), *[expr(_encode_field_sql(field)) for field in fields])


def _encode_field_sql(field: AvroField) -> str:
    column = f"`{field.name}`"
    if field.kind == STRING:
        encoded = f"concat({_short_varint_sql(f'2L * octet_length({column})')}, CAST({column} AS BINARY))"
    else:
        signed = (
            f"coalesce(unix_micros({column}), 0L)"
            if field.kind == TIME
            else f"coalesce({column}, 0L)"
        )
        encoded = _long_varint_sql(f"shiftleft({signed}, 1) ^ shiftright({signed}, 63)")
    if field.nullable:
        return f"IF({column} IS NULL, X'00', concat(X'02', {encoded}))"
    return f"IF({column} IS NULL, NULL, {encoded})"


def _short_varint_sql(unsigned: str) -> str:
    """Build SQL to encode a varint: seven bits per byte, lowest first, with a continuation bit on all but the last.

    Intended for lengths, which almost always fit in one byte. The loop for larger values also excludes
    the projection from whole-stage code generation, where an entire record becomes one method that is
    too large for the JVM to JIT-compile and runs seven times slower.
    """
    remaining = f"shiftrightunsigned({unsigned}, _shift)"
    next_byte = (
        f"unhex(hex(IF({remaining} < 128, {remaining}, {remaining} & 127 | 128)))"
    )
    shifts = f"sequence(0, length(bin({unsigned})) - 1, 7)"
    multi_byte = (
        f"aggregate({shifts}, X'', (_bytes, _shift) -> concat(_bytes, {next_byte}))"
    )
    return f"IF({unsigned} < 128, unhex(hex({unsigned})), {multi_byte})"


def _long_varint_sql(unsigned: str) -> str:
    """Build unrolled varint SQL for ids and timestamps. All nine possible leading bytes are generated
    with the continuation bit set, then truncated to the required length."""
    groups = [
        f"(shiftrightunsigned({unsigned}, {shift}) & 127L | 128L)"
        for shift in range(0, 63, 7)
    ]
    first_eight = " | ".join(
        f"shiftleft({group}, {56 - 8 * index})"
        for index, group in enumerate(groups[:8])
    )
    n_leading = f"CAST((length(bin({unsigned})) - 1) DIV 7 AS INT)"
    leading = f"substring(unhex(concat(hex({first_eight}), hex({groups[8]}))), 1, {n_leading})"
    return f"concat({leading}, unhex(hex(shiftrightunsigned({unsigned}, 7 * {n_leading}))))"
