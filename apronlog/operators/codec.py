"""Decode raw keyed records with mixed schema versions into typed rows."""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from apronlog.functions import avro_reader
from apronlog.functions.avro_reader import STRING, TIME, AvroField, read_records
from apronlog.functions.times import EARLIEST_MICROS, LATEST_MICROS
from apronlog.functions.wire import KEY_BYTES, decode_key, header_schema_id
from apronlog.sources.registry import RegisteredSchema

# Pickle by value so that executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(avro_reader)


def decode(
    raw_df: DataFrame,
    registry: Sequence[RegisteredSchema],
    reader_fields: Sequence[AvroField],
) -> DataFrame:
    """Add ``schema_id``, ``rec_key``, ``deleted``, ``fault`` and the ``reader_fields`` to raw records.

    Each body is decoded with the writer schema identified in its header, which must be registered for
    its topic. ``fault`` is null for a decodable record, and otherwise the first of ``bad_key``,
    ``bad_header``, ``unknown_schema`` and ``bad_body`` that applies. Malformed records never fail the job.
    Supports streaming and requires no shuffle.
    """
    with_schema_id = raw_df.withColumn("schema_id", header_schema_id("value_bytes"))
    with_known_id = with_schema_id.withColumn(
        "_known_id", when(_is_registered(registry), col("schema_id"))
    )
    # Without the explode, Spark would inline the UDF into every downstream filter on its result and decode twice.
    body = explode(
        array(_make_body_reader(registry, reader_fields)("_known_id", "value_bytes"))
    )
    fault = expr(f"""CASE WHEN length(key_bytes) != {KEY_BYTES} THEN 'bad_key'
                 WHEN value_bytes IS NULL THEN NULL
                 WHEN schema_id IS NULL THEN 'bad_header'
                 WHEN _known_id IS NULL THEN 'unknown_schema'
                 WHEN _body IS NULL THEN 'bad_body' END""")
    columns = {
        "rec_key": decode_key("key_bytes"),
        "deleted": isnull("value_bytes"),
        "fault": fault,
    }
    for field in reader_fields:
        value = f"_body.`{field.name}`"
        columns[field.name] = expr(
            f"timestamp_micros({value})" if field.kind == TIME else value
        )
    return (
        with_known_id.withColumn("_body", body)
        .withColumns(columns)
        .drop("_known_id", "_body")
    )


def _is_registered(registry: Sequence[RegisteredSchema]) -> Column:
    ids_by_topic = defaultdict(list)
    for schema in registry:
        ids_by_topic[schema.topic].append(f"{schema.schema_id}L")
    registered = when(lit(False), False)
    for topic, ids in ids_by_topic.items():
        registered = registered.when(
            col("topic") == topic, expr(f"schema_id IN ({', '.join(ids)})")
        )
    return registered


def _make_body_reader(
    registry: Sequence[RegisteredSchema], reader_fields: Sequence[AvroField]
):
    fields_by_id = {
        schema.schema_id: _resolve_writer_fields(schema.fields, reader_fields)
        for schema in registry
    }
    fields_by_id = {
        schema_id: fields
        for schema_id, fields in fields_by_id.items()
        if fields is not None
    }
    valid_micros = range(EARLIEST_MICROS, LATEST_MICROS + 1)
    return_type = StructType(
        [
            StructField(f.name, StringType() if f.kind == STRING else LongType())
            for f in reader_fields
        ]
    )

    @arrow_udf(return_type)
    def read_body(schema_ids: pa.Array, values: pa.Array) -> pa.Array:
        return read_records(
            schema_ids, values, fields_by_id, reader_fields, valid_micros
        )

    return read_body


def _resolve_writer_fields(
    writer_fields: Sequence[AvroField] | None, reader_fields: Sequence[AvroField]
) -> list[AvroField] | None:
    """Resolve writer fields against the reader schema. Return None on a string/numeric type mismatch."""
    if writer_fields is None:
        return None
    reader_kinds = {field.name: field.kind for field in reader_fields}
    if any(
        (field.kind == STRING) != (reader_kinds.get(field.name, field.kind) == STRING)
        for field in writer_fields
    ):
        return None
    return [
        field._replace(kind=TIME) if reader_kinds.get(field.name) == TIME else field
        for field in writer_fields
    ]
