"""Generate small synthetic tables covering the edge cases that production data may contain.

These include sequence numbers that tie across logs, extreme ids and timestamps, tombstones with
non-null values, a hot key, a heavily duplicated row, and deliberately corrupted records.
"""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from apronlog.queries.dataset import SCHEMAS
from tests.support import by_hand
from tests.support.rows import to_arrow

MARCH_FIRST_MICROS = 1_740_787_200_000_000
MICROS_PER_HOUR = 3_600_000_000
LEAST, GREATEST = -(2**63), 2**63 - 1

KEYS = [7] * 20 + [None, None, 0, -1, 2**53, 2**53 + 1, LEAST, GREATEST, *range(10, 45)]
AIRCRAFT = [0] * 14 + [
    None,
    None,
    None,
    1,
    1,
    -5,
    2**53,
    2**53 + 1,
    LEAST,
    GREATEST,
    *range(100, 130),
]
SIDES = ["L", "S"] * 7 + [None, "l", "S ", "", "Ｌ"]
TEXTS = ["pax", "sch", "del", "del", "DEL", "", "貨物🛬", "é", "é", "x" * 70, None]
TIMES = [
    None,
    None,
    0,
    -1,
    by_hand.VALID_TIMESTAMP_RANGE[0],
    by_hand.VALID_TIMESTAMP_RANGE[-1],
    MARCH_FIRST_MICROS + 5 * MICROS_PER_HOUR - 1,
]
TIMES += [
    MARCH_FIRST_MICROS + hours * MICROS_PER_HOUR + fraction
    for hours in (0, 5, 194, 197, 1200)
    for fraction in (0, 0, 120_000)
]

_TYPES = {
    "FLA": "string",
    "GAT": "string",
    "KKN": "long",
    "KNR": "long",
    "LSK": "string",
    "SAA": "string",
    "STT": {"type": "long", "logicalType": "timestamp-micros"},
}

# (schema id, topic, fields); a trailing question mark marks a field as nullable.
SCHEMA_LAYOUTS = [
    (100051, "flights", "FLA KKN? KNR LSK SAA STT"),
    (100041, "flights", "KNR FLA LSK SAA STT"),
    (100061, "flights", "FLA GAT? KKN? KNR LSK SAA STT"),
    (-3, "flights", "STT? SAA? LSK? KNR? KKN? FLA?"),
    (100052, "orders", "FLA? KKN? KNR? LSK? SAA? STT?"),
    (100042, "orders", "SAA? STT? LSK? FLA?"),
    (0, "orders", ""),
    (100056, "pairs", "GAT?"),
]
UNUSABLE_SCHEMA_ID = 66


def schema_json(layout: str) -> str:
    fields = [
        {
            "name": name[:3],
            "type": ["null", _TYPES[name[:3]]] if name.endswith("?") else _TYPES[name],
        }
        for name in layout.split()
    ]
    return json.dumps({"type": "record", "name": "Test", "fields": fields})


def schemas() -> list[dict]:
    entries = [
        (schema_id, topic, schema_json(layout))
        for schema_id, topic, layout in SCHEMA_LAYOUTS
    ]
    entries.append((UNUSABLE_SCHEMA_ID, "orders", "no schema at all"))
    return [
        {"schema_id": i, "subject": topic, "schema_version": 1, "schema_json": text}
        for i, topic, text in entries
    ]


def flight(random: Random) -> dict:
    key = random.choice(KEYS)
    return {
        "rec_key": key,
        "deleted": random.random() < 0.12,
        "fla": random.choice(TEXTS),
        "kkn": random.choice(AIRCRAFT),
        "knr": random.choice([key] * 7 + [0, None, 7]),
        "lsk": random.choice(SIDES),
        "saa": random.choice(TEXTS),
        "stt": random.choice(TIMES),
    }


def order(random: Random) -> dict:
    fill_rates = {
        "fla": 0.3,
        "kkn": 0.2,
        "knr": 0.08,
        "lsk": 0.4,
        "saa": 0.5,
        "stt": 0.4,
    }
    row = {
        name: value if random.random() < fill_rates.get(name, 1) else None
        for name, value in flight(random).items()
    }
    return {
        **row,
        "rec_key": random.choice([*KEYS, 999]),
        "deleted": random.random() < 0.04,
    }


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows
        + random.sample(rows, len(rows) // 10)
        + [random.choice(rows)] * (len(rows) // 3)
    )
    random.shuffle(rows)
    return rows


def _generate_send_time(random: Random, relative_position: float) -> int:
    """Return a timestamp that roughly follows log position, with frequent near-ties and occasional multi-day drift."""
    drift = random.choice(
        [
            0,
            0,
            0,
            1_000_000,
            1_000_001,
            -400_000,
            -100 * MICROS_PER_HOUR,
            7 * MICROS_PER_HOUR,
        ]
    )
    return (
        MARCH_FIRST_MICROS + int(relative_position * 55) * 24 * MICROS_PER_HOUR + drift
    )


def generate_typed_log(
    random: Random, make_row, n_rows: int, span: int = 700
) -> list[dict]:
    seqs = [LEAST, GREATEST, *random.sample(range(-span // 2, span // 2), n_rows)]
    relative_positions = [min(1.0, max(0.0, seq / span + 0.5)) for seq in seqs]
    return _add_duplicates(
        random,
        [
            {
                "seq": seq,
                "rec_ts": _generate_send_time(random, position),
                **make_row(random),
            }
            for seq, position in zip(seqs, relative_positions)
        ],
    )


def _value(random: Random, topic: str, row: dict) -> bytes | None:
    if row["deleted"]:
        return None
    topic_layouts = [
        (schema_id, layout)
        for schema_id, subject, layout in SCHEMA_LAYOUTS
        if subject == topic
    ]
    schema_id, layout = random.choice(topic_layouts[:1] * 4 + topic_layouts)
    fields = [
        (row.get(name[:3].lower(), "gate"), name.endswith("?"))
        for name in layout.split()
    ]
    body = b"".join(by_hand.encode_field(*field) for field in fields)
    header = by_hand.encode_header(schema_id)
    corruption_offset = random.randint(0, len(body))
    corrupted = [
        header + body[:corruption_offset],
        header + body + b"trailing",
        header
        + body[:corruption_offset]
        + random.randbytes(2)
        + body[corruption_offset:],
        header + body[:corruption_offset] + b"\xff" * 11,
        header[: random.randint(0, 4)],
        b"\1" + header[1:] + body,
        by_hand.encode_header(random.choice([100051, 100052, UNUSABLE_SCHEMA_ID, -2]))
        + body,
    ]
    return random.choice(corrupted) if random.random() < 0.2 else header + body


def raw_log(random: Random, n_per_partition: int = 110) -> list[dict]:
    start_offsets = {
        ("flights", 0): 0,
        ("flights", 1): -70,
        ("flights", 2**40): 5,
        ("pairs", 0): 3,
    }
    start_offsets |= {
        ("orders", 0): 2**53,
        ("orders", 1): 0,
        ("orders", 2): GREATEST - 1000,
        ("orders", 3): 60,
    }
    records = []
    for (topic, partition), offset in start_offsets.items():
        for index in range(n_per_partition):
            row = (order if topic == "orders" else flight)(random)
            key = (
                random.choice([b"", b"seven"])
                if random.random() < 0.03
                else by_hand.key_bytes(row["rec_key"])
            )
            metadata = {"topic": topic, "partition_id": partition, "log_offset": offset}
            send_time = _generate_send_time(
                random,
                index / n_per_partition if (partition, index) != (1, 60) else 0.9,
            )
            records.append(
                {
                    **metadata,
                    "rec_ts": send_time,
                    "key_bytes": key,
                    "value_bytes": _value(random, topic, row),
                }
            )
            offset += random.choice([1, 1, 1, 2, 5])
    return _add_duplicates(random, records)


def _generate_commits(random: Random, records: list[dict]) -> list[dict]:
    positions = [
        record
        for record in by_hand.sort_by_log_time(records)
        if record["partition_id"] != 3
    ]
    positions.append({"topic": "orders", "partition_id": 9, "log_offset": 4})
    commits = [
        {
            "service": random.choice(
                ["validator", "validator", "Validator", "updater"]
            ),
            "topic": position["topic"],
            "partition_id": position["partition_id"],
            "next_offset": position["log_offset"] + random.choice([0, 1, 1, 500, -500]),
            "committed_at": MARCH_FIRST_MICROS + random.randint(0, 2) * MICROS_PER_HOUR,
        }
        for position in [*random.sample(positions, 45), positions[-1]]
    ]
    return _add_duplicates(random, commits)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    out_of_range_times = [
        by_hand.VALID_TIMESTAMP_RANGE[0] - 1,
        by_hand.VALID_TIMESTAMP_RANGE[-1] + 1,
        LEAST,
        GREATEST,
    ]
    feed = [
        {
            **flight(random),
            "feed_id": feed_id,
            "stt_micros": random.choice(TIMES + out_of_range_times),
        }
        for feed_id in [LEAST, GREATEST, *range(0, 300, 2)]
    ]
    requests = [
        {
            "request_id": request_id,
            "seq": random.choice(
                [40, random.randint(-360, 360), random.randint(-360, 360)]
            ),
            "asked_at": MARCH_FIRST_MICROS,
            "kkn": random.choice([*AIRCRAFT, 999]),
            "knr": random.choice([*KEYS, 999]),
        }
        for request_id in range(-5, 200)
    ]
    records = raw_log(random)
    return {
        "flight_log": generate_typed_log(random, flight, 350),
        "order_log": generate_typed_log(random, order, 550),
        "wire_log": records,
        "wire_schemas": schemas(),
        "offset_commits": _generate_commits(random, records),
        "flight_feed": _add_duplicates(random, feed),
        "lookup_requests": requests,
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, rows in rows_by_table.items():
        pq.write_table(to_arrow(rows, SCHEMAS[name]), output_dir / f"{name}.parquet")
    return str(output_dir)
