"""Vectorized decoding of flat Avro records in an Arrow batch, one field at a time across all rows.

This module is serialized with the task and shipped to executors, so it imports nothing else from the package.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

HEADER_BYTES = 5

STRING = "string"
LONG = "long"
TIME = "timestamp-micros"


class AvroField(NamedTuple):
    """A field of a flat Avro record. Nullable fields are unions with null as the first branch."""

    name: str
    kind: str
    nullable: bool


class _BatchDecoder:
    """Decode a batch of Avro payloads with one cursor per row. ``ok`` is false for rows that fail to decode."""

    def __init__(self, values: pa.LargeBinaryArray):
        _, offsets_buffer, self._buffer = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        self._bytes = np.frombuffer(self._buffer, np.uint8)
        self._at = offsets[:-1] + HEADER_BYTES
        self._end = offsets[1:]
        self.ok = np.ones(len(values), bool)

    def longs(self, present: np.ndarray) -> np.ndarray:
        unsigned = np.zeros(len(present), np.uint64)
        rows = np.flatnonzero(present & self.ok)
        for shift in range(0, 64, 7):
            if not len(rows):
                break
            has_byte = self._at[rows] < self._end[rows]
            self.ok[rows[~has_byte]] = False
            rows = rows[has_byte]
            byte = self._bytes[self._at[rows]]
            self._at[rows] += 1
            unsigned[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            # Only one bit of the tenth byte fits in a long. Treat overflow as an unterminated varint.
            rows = rows[byte > (1 if shift == 63 else 0x7F)]
        self.ok[rows] = False
        return (unsigned >> np.uint64(1)).astype(np.int64) ^ -(
            unsigned & np.uint64(1)
        ).astype(np.int64)

    def strings(self, present: np.ndarray) -> pa.Array:
        lengths = self.longs(present)
        self.ok &= (lengths >= 0) & (lengths <= self._end - self._at)
        starts, self._at = self._at, self._at + np.where(self.ok, lengths, 0)
        # View the buffer as alternating string and gap slices, then take only the strings.
        offsets_buffer = pa.py_buffer(np.column_stack([starts, self._at]).ravel())
        slices = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(starts) - 1, [None, offsets_buffer, self._buffer]
        )
        texts = slices.take(
            pa.array(2 * np.arange(len(starts)), mask=~(present & self.ok))
        )
        self.ok &= _is_utf8(texts)
        return texts.take(pa.array(np.arange(len(starts)), mask=~self.ok)).cast(
            pa.string()
        )


def _is_utf8(texts: pa.Array) -> np.ndarray:
    """Return a mask of valid UTF-8 values. Arrow only validates whole arrays, so bisect to find the rare failures."""
    try:
        texts.cast(pa.large_string())
        return np.ones(len(texts), bool)
    except pa.ArrowInvalid:
        if len(texts) == 1:
            return np.zeros(1, bool)
        mid = len(texts) // 2
        return np.concatenate([_is_utf8(texts[:mid]), _is_utf8(texts[mid:])])


def _read_fields(
    decoder: _BatchDecoder, fields: Sequence[AvroField], timestamp_range: range
) -> dict[str, pa.Array]:
    columns = {}
    for field in fields:
        present = decoder.ok.copy()
        if field.nullable:
            branch = decoder.longs(present)
            present = branch == 1
            decoder.ok &= present | (branch == 0)
        if field.kind == STRING:
            columns[field.name] = decoder.strings(present)
        else:
            values = decoder.longs(present)
            if field.kind == TIME:
                decoder.ok &= (values >= timestamp_range.start) & (
                    values < timestamp_range.stop
                )
            columns[field.name] = pa.array(values, mask=~present)
    return columns


def read_records(
    schema_ids: pa.Array,
    values: pa.Array,
    writer_schemas: Mapping[int, Sequence[AvroField]],
    reader_fields: Sequence[AvroField],
    timestamp_range: range,
) -> pa.StructArray:
    """Decode each value with the writer schema for its schema id and select ``reader_fields`` by name.

    Timestamps are returned as epoch microseconds and must be within ``timestamp_range``. A row is null
    if its schema id is null or unknown, or if its payload fails to decode.
    """
    struct_type = pa.struct(
        [
            (field.name, pa.string() if field.kind == STRING else pa.int64())
            for field in reader_fields
        ]
    )
    chunks = [pa.nulls(1, struct_type)]
    take_indices = np.zeros(len(values), np.int64)
    next_index = 1
    has_id = schema_ids.is_valid().to_numpy(zero_copy_only=False)
    ids = schema_ids.fill_null(0).to_numpy()
    for schema_id in writer_schemas.keys() & set(np.unique(ids[has_id]).tolist()):
        rows = np.flatnonzero(has_id & (ids == schema_id))
        decoder = _BatchDecoder(values.take(rows).cast(pa.large_binary()))
        columns = _read_fields(decoder, writer_schemas[schema_id], timestamp_range)
        arrays = [
            columns.get(field.name, pa.nulls(len(rows), field.type))
            for field in struct_type
        ]
        chunks.append(pa.StructArray.from_arrays(arrays, fields=list(struct_type)))
        take_indices[rows] = np.where(decoder.ok, next_index + np.arange(len(rows)), 0)
        next_index += len(rows)
    return pa.concat_arrays(chunks).take(take_indices)
