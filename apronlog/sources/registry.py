"""Load Avro record schemas from a table that mirrors a schema registry."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from apronlog.functions.avro_reader import LONG, STRING, TIME, AvroField
from apronlog.model import REGISTERED_SCHEMAS
from apronlog.sources.logs import read_log

# Schemas are handwritten, so their number does not grow with data volume. They are sent to every
# task, so a table that exceeds this limit is rejected rather than loaded.
MAX_SCHEMAS = 50_000


class RegisteredSchema(NamedTuple):
    """A registry entry. ``fields`` is None unless the schema is a flat record of strings, longs and timestamps."""

    schema_id: int
    topic: str
    fields: tuple[AvroField, ...] | None


def read_registry(spark: SparkSession, path: str) -> list[RegisteredSchema]:
    """Read all schemas from the registry table at ``path``."""
    return parse_registry(read_log(spark, path, REGISTERED_SCHEMAS))


def parse_registry(registry_df: DataFrame) -> list[RegisteredSchema]:
    """Collect and parse all schemas in a registry table."""
    rows = registry_df.select("schema_id", "subject", "schema_json").take(
        MAX_SCHEMAS + 1
    )
    if len(rows) > MAX_SCHEMAS:
        raise ValueError(
            f"more than {MAX_SCHEMAS} registered schemas; pass only those of the topics to read"
        )
    return [
        RegisteredSchema(schema_id, topic, parse_fields(schema_json))
        for schema_id, topic, schema_json in rows
    ]


def parse_fields(schema_json: str) -> tuple[AvroField, ...] | None:
    """Parse a flat Avro record schema into fields with lowercase names. Return None if invalid or unsupported."""
    try:
        schema = json.loads(schema_json)
    except ValueError:
        return None
    match schema:
        case {"type": "record", "fields": [*field_specs]}:
            fields = tuple(_parse_field(field_spec) for field_spec in field_specs)
            return None if None in fields else fields
    return None


def _parse_field(field_spec: object) -> AvroField | None:
    match field_spec:
        case {
            "name": str(name),
            "type": ["null" | {"type": "null"}, avro_type],
        } if kind := _kind(avro_type):
            return AvroField(name.lower(), kind, nullable=True)
        case {"name": str(name), "type": avro_type} if kind := _kind(avro_type):
            return AvroField(name.lower(), kind, nullable=False)
    return None


def _kind(avro_type: object) -> str | None:
    match avro_type:
        case {"type": "long", "logicalType": "timestamp-micros"}:
            return TIME
        case {"logicalType": _}:
            return None
        case "string" | {"type": "string"}:
            return STRING
        case "long" | {"type": "long"}:
            return LONG
    return None
