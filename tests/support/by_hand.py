"""Record-at-a-time reference implementation of the business rules, independent of Spark and apronlog."""

import io
import json

from tests.support.rows import distinct

FIELDS = ("fla", "kkn", "knr", "lsk", "saa", "stt")
NULL_FIELDS = dict.fromkeys(FIELDS)
VALID_TIMESTAMP_RANGE = range(-62_135_596_800_000_000, 253_402_300_800_000_000)


def is_valid(order: dict) -> bool:
    return (
        not order["deleted"]
        and order["knr"] is None
        and order["lsk"] in (None, "L", "S")
    )


def is_complete(flight: dict) -> bool:
    return all(flight[name] is not None for name in FIELDS if name != "kkn")


def merge_by_seq(flights: list[dict], orders: list[dict]) -> list[dict]:
    events = [{"origin": "flight", **row} for row in flights] + [
        {"origin": "order", **row} for row in orders
    ]
    return sorted(distinct(events), key=lambda row: (row["seq"], row["origin"]))


def apply_orders(events: list[dict]) -> list[dict]:
    """Replay flights and orders tagged with ``origin`` and return the flight log including the order results."""
    state, changelog = {}, []
    for row in events:
        if row["origin"] == "order":
            flight = state.get(row["rec_key"])
            if not is_valid(row) or flight is None or flight["deleted"]:
                continue
            if flight["knr"] == 0:
                row = {**row, **NULL_FIELDS, "deleted": True}
            else:
                row = {
                    **row,
                    **{name: flight[name] for name in FIELDS if row[name] is None},
                }
        if row["rec_key"] is not None:
            state[row["rec_key"]] = row
        changelog.append(row)
    return changelog


def apply_orders_with_positions(events: list[dict]) -> list[dict]:
    """Run ``apply_orders``, giving each late record a ``position`` just past its key's high-water mark."""
    high_water_marks, positioned_events = {}, []
    for arrival_index, row in enumerate(events):
        position = row["seq"], row["origin"] == "order", 0
        if row["rec_key"] is not None and (row["origin"] == "flight" or is_valid(row)):
            if position < high_water_marks.get(row["rec_key"], position):
                position = high_water_marks[row["rec_key"]][0], True, arrival_index
            high_water_marks[row["rec_key"]] = position
        positioned_events.append({**row, "position": position})
    return apply_orders(positioned_events)


def current(changelog: list[dict]) -> list[dict]:
    latest_by_key = {
        row["rec_key"]: row for row in changelog if row["rec_key"] is not None
    }
    return [row for row in latest_by_key.values() if not row["deleted"]]


def pairs(changelog: list[dict]) -> list[dict]:
    pairs_by_aircraft = {}
    for row in changelog:
        if not row["deleted"] and row["kkn"] is not None and row["lsk"] in ("L", "S"):
            pair = pairs_by_aircraft.setdefault(
                row["kkn"], {f"{name}_{side}": None for side in "ls" for name in FIELDS}
            )
            pair.update(
                {
                    f"{name}_{row['lsk'].lower()}": row[name]
                    for name in FIELDS
                    if row[name] is not None
                }
            )
    return [
        pair for pair in pairs_by_aircraft.values() if pair["lsk_l"] and pair["lsk_s"]
    ]


def find_connected_components(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_delays(flights: list[dict], orders: list[dict]) -> list[dict]:
    """Return each flight's first record with ``delay``, the final gate time minus the original one."""
    first_records, final_gate_times = {}, {}
    for row in merge_by_seq(flights, [order for order in orders if is_valid(order)]):
        if row["rec_key"] is not None and not row["deleted"]:
            if row["origin"] == "flight":
                first_records.setdefault(row["rec_key"], row)
            if row["stt"] is not None:
                final_gate_times[row["rec_key"]] = row["stt"]
    return [
        {**row, "delay": final_gate_times[key] - row["stt"]}
        for key, row in first_records.items()
        if row["stt"] is not None
    ]


def encode_long(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, zigzag])


def encode_field(value: str | int | None, nullable: bool) -> bytes:
    if value is None:
        return b"\0"
    body = (
        encode_long(len(value.encode())) + value.encode()
        if isinstance(value, str)
        else encode_long(value)
    )
    return b"\2" + body if nullable else body


def encode_header(schema_id: int) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big", signed=True)


def key_bytes(key: int | None) -> bytes | None:
    return None if key is None else key.to_bytes(8, "big", signed=True)


def flight_bytes(row: dict) -> bytes | None:
    return (
        None
        if row["deleted"]
        else encode_header(100051)
        + b"".join(encode_field(row[n], n == "kkn") for n in FIELDS)
    )


def order_bytes(row: dict) -> bytes | None:
    return (
        None
        if row["deleted"]
        else encode_header(100052)
        + b"".join(encode_field(row[n], True) for n in FIELDS)
    )


def encode_pair(pair: dict) -> bytes:
    names = [
        f"{name}_{side}"
        for side in "ls"
        for name in ("kkn", "fla", "knr", "lsk", "saa", "stt")
    ]
    return encode_header(100056) + b"".join(
        encode_field(pair.get(name), True) for name in names[1:]
    )


def _decode_value(stream: io.BytesIO, avro_type) -> str | int | None:
    """Decode one Avro value, raising ValueError or IndexError if the input is malformed or truncated."""
    if isinstance(avro_type, list):
        branch = (0, 1).index(_decode_value(stream, "long"))
        return _decode_value(stream, avro_type[1]) if branch else None
    if avro_type == "string":
        length = _decode_value(stream, "long")
        if not 0 <= length <= len(stream.getvalue()) - stream.tell():
            raise ValueError("impossible length")
        return stream.read(length).decode()
    varint_bytes = [stream.read(1)[0]]
    while varint_bytes[-1] >= 128:
        varint_bytes.append(stream.read(1)[0])
    zigzag = sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes))
    number = -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    if (
        len(varint_bytes) > 10
        or zigzag >= 2**64
        or (avro_type != "long" and number not in VALID_TIMESTAMP_RANGE)
    ):
        raise ValueError("impossible number")
    return number


def decode_body(body: bytes, schema_json: str) -> dict | None:
    """Decode an Avro body into the six ``FIELDS``, or return None if it is malformed."""
    stream = io.BytesIO(body)
    try:
        values = {
            field["name"].lower(): _decode_value(stream, field["type"])
            for field in json.loads(schema_json)["fields"]
        }
    except (ValueError, IndexError):
        return None
    return {name: values.get(name) for name in FIELDS}


def decode(record: dict, schemas: list[dict]) -> dict:
    """Return the raw record with a ``fault`` code, plus its decoded fields when ``fault`` is None."""
    key = record["key_bytes"]
    value = record["value_bytes"]
    if key is not None and len(key) != 8:
        return {**record, "fault": "bad_key"}
    schema_id, fields = None, NULL_FIELDS
    if value is not None:
        if len(value) < 5 or value[0] != 0:
            return {**record, "fault": "bad_header"}
        schema_id = int.from_bytes(value[1:5], "big", signed=True)
        matching_schemas = [
            s["schema_json"]
            for s in schemas
            if (s["schema_id"], s["subject"]) == (schema_id, record["topic"])
        ]
        if not matching_schemas:
            return {**record, "fault": "unknown_schema"}
        fields = decode_body(value[5:], matching_schemas[0])
        if fields is None or (record["topic"] == "flights" and not is_complete(fields)):
            return {**record, "fault": "bad_body"}
    rec_key = None if key is None else int.from_bytes(key, "big", signed=True)
    return {
        **record,
        "fault": None,
        "schema_id": schema_id,
        "rec_key": rec_key,
        "deleted": value is None,
        **fields,
    }


def _get_offset_key(record: dict) -> tuple:
    return record["topic"], record["partition_id"], record["log_offset"]


def sort_by_log_time(records: list[dict]) -> list[dict]:
    """Deduplicate raw records, add ``log_time`` and return them in arrival order."""
    max_ts_by_partition, timestamped_records = {}, []
    for record in sorted(distinct(records), key=_get_offset_key):
        partition = _get_offset_key(record)[:2]
        max_ts_by_partition[partition] = max(
            max_ts_by_partition.get(partition, record["rec_ts"]), record["rec_ts"]
        )
        timestamped_records.append(
            {**record, "log_time": max_ts_by_partition[partition]}
        )
    return sorted(
        timestamped_records,
        key=lambda record: (record["log_time"], *_get_offset_key(record)),
    )


def extract_raw_events(decoded: list[dict]) -> list[dict]:
    """Return the successfully decoded flights and orders as input events for ``apply_orders``."""
    origin_by_topic = {"flights": "flight", "orders": "order"}
    valid_rows = [
        row
        for row in sort_by_log_time(decoded)
        if row["fault"] is None and row["topic"] in origin_by_topic
    ]
    return [{**row, "origin": origin_by_topic[row["topic"]]} for row in valid_rows]
