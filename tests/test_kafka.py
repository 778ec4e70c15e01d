"""Tests for mapping raw logs to Kafka. No broker is required; the host names are placeholders."""

import pytest
from pyspark.sql.functions import lit

from apronlog.jobs import raw_logs, raw_producers
from apronlog.model import FEED, LIVE_RAW_LOG, LOG
from apronlog.operators.skew import HOT_ROWS_SETTING
from apronlog.queries import dataset
from apronlog.session import session_settings
from apronlog.sources import kafka
from apronlog.sources.keyed_table import KeyedTable
from apronlog.streaming import raw_services
from apronlog.streaming.runtime import Pace
from tests.support import by_hand, topics
from tests.support.rows import deliver, create_df, rows_of

LOCATION = "kafka://one.example:9092,two.example:9092/flights,orders=commands.v1"


def test_parses_kafka_location():
    expected = kafka.Topics(
        "one.example:9092,two.example:9092",
        {"flights": "flights", "commands.v1": "orders"},
    )
    assert kafka.Topics.parse(LOCATION) == expected


@pytest.mark.parametrize(
    "location",
    ["kafka://one.example:9092", "kafka:///flights", "kafka://one.example/orders="],
)
def test_rejects_incomplete_location(location):
    with pytest.raises(ValueError, match="expected kafka://"):
        kafka.Topics.parse(location)


def test_client_options_are_read_from_session_config(spark):
    with session_settings(spark, {"spark.apronlog.kafka.security.protocol": "SSL"}):
        options = kafka.get_client_options(
            spark, kafka.Topics.parse("kafka://one.example:9092/flights")
        )
    assert options == {
        "kafka.security.protocol": "SSL",
        "kafka.bootstrap.servers": "one.example:9092",
    }


def test_source_options_limit_partition_and_batch_size(spark):
    with session_settings(
        spark, {"spark.apronlog.kafkaSource.maxOffsetsPerTrigger": "500"}
    ):
        options = kafka.get_source_options(spark, kafka.Topics.parse(LOCATION))
    assert options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "flights,commands.v1",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": str(kafka.MAX_RECORDS_PER_TASK),
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_record_round_trip(spark):
    record = {
        "key": b"k",
        "value": None,
        "topic": "commands.v1",
        "partition": 2,
        "offset": 9,
        "timestamp": 5,
    }
    raw_df = kafka.from_kafka(
        create_df(spark, [record], topics.KAFKA_SCHEMA), kafka.Topics.parse(LOCATION)
    )
    assert raw_df.schema.simpleString() == LIVE_RAW_LOG.simpleString()
    assert rows_of(raw_df) == [
        dict(zip(LIVE_RAW_LOG.names, ["orders", 2, 9, 5, b"k", None, None]))
    ]
    assert rows_of(kafka.to_kafka(raw_df)) == [
        {"key": b"k", "value": None, "headers": None}
    ]


@pytest.fixture
def brokers(spark, tmp_path, monkeypatch):
    fake_connector = topics.make_fake_connector(tmp_path / "topics")
    spark.dataSource.register(fake_connector)
    monkeypatch.setattr(kafka, "CONNECTOR", fake_connector.name())
    return "kafka://one.example:9092"


def test_services_share_topics_and_write_results_to_flights_topic(
    spark, small_data, tmp_path, brokers
):
    schemas_path = dataset.location(small_data, "wire_schemas")
    record = {**by_hand.NULL_FIELDS, "rec_ts": 0, "deleted": False}
    flight = {**record, "fla": "pax", "kkn": 1, "saa": "sch", "stt": 0}
    flights = [
        {**flight, "seq": n, "rec_key": n, "knr": n, "lsk": side}
        for n, side in [(1, "L"), (2, "S")]
    ]
    changes = {
        5: {"saa": "dep"},
        6: {"lsk": "N", "saa": "cnx"},
        4: {"stt": 9},
        3: {"saa": "del"},
    }
    orders = [
        {**record, "seq": seq, "rec_key": 2, **change}
        for seq, change in changes.items()
    ]
    raw_logs.encode_flights(
        spark,
        deliver(tmp_path / "f", flights, LOG),
        f"{tmp_path}/flights",
        f"{tmp_path}/rejects",
    )
    raw_logs.encode_orders(
        spark, deliver(tmp_path / "o", orders, LOG), f"{tmp_path}/orders"
    )
    for topic in ("flights", "orders"):
        raw_logs.send_encoded(spark, f"{tmp_path}/{topic}", f"{brokers}/{topic}")

    for start, input_topics, output in [
        (raw_services.start_raw_validation, "orders", f"{brokers}/valid"),
        (raw_services.start_raw_updates, "flights,orders=valid", f"{brokers}/flights"),
        (raw_services.start_raw_leg_pairs, "flights", f"{tmp_path}/pairs"),
    ]:
        service_dir = f"{tmp_path}/{start.__name__}"
        queries = start(
            spark,
            f"{brokers}/{input_topics}",
            schemas_path,
            output,
            f"{service_dir}/faults",
            f"{service_dir}/cp",
            Pace("0 seconds"),
        )
        for query in queries if isinstance(queries, list) else [queries]:
            try:
                query.processAllAvailable()
            finally:
                query.stop()

    expected_log = by_hand.apply_orders(by_hand.merge_by_seq(flights, orders))
    topic_records = (
        kafka.read_raw_log(spark, f"{brokers}/flights").orderBy("log_offset").collect()
    )
    assert [row.value_bytes for row in topic_records[2:]] == [
        by_hand.flight_bytes(row) for row in expected_log[2:]
    ]
    assert [row.result_at and row.result_at.log_offset for row in topic_records] == [
        None,
        None,
        0,
        1,
        2,
    ]
    assert rows_of(KeyedTable(spark, f"{tmp_path}/pairs").read()) == by_hand.pairs(
        expected_log
    )


def test_new_service_bootstraps_from_compacted_results_topic(
    spark, small_data, tmp_path, brokers
):
    schemas_path = dataset.location(small_data, "wire_schemas")
    input_uri = f"{brokers}/flights,orders"
    flights_uri = f"{brokers}/flights"
    orders_uri = f"{brokers}/orders"
    dead_letter_path = f"{tmp_path}/faults"
    feed_row = {
        "feed_id": 1,
        "fla": "pax",
        "kkn": 1,
        "knr": 2,
        "lsk": "S",
        "saa": "sch",
        "stt_micros": 0,
    }
    raw_producers.publish_raw_flights(
        spark,
        deliver(tmp_path / "feed", [feed_row], FEED),
        input_uri,
        dead_letter_path,
        flights_uri,
    )
    for field, value in [("saa", "del"), ("fla", "cgo")]:
        table_path = f"{tmp_path}/table-{field}"
        checkpoint = f"{tmp_path}/checkpoint-{field}"
        raw_producers.issue_raw_orders(
            spark,
            input_uri,
            schemas_path,
            table_path,
            dead_letter_path,
            {field: lit(value)},
            1,
            orders_uri,
        )
        query = raw_services.start_raw_updates(
            spark,
            input_uri,
            schemas_path,
            flights_uri,
            dead_letter_path,
            checkpoint,
            Pace("0 seconds"),
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        topics.compact(tmp_path / "topics/flights")

    expected_bytes = by_hand.flight_bytes(
        {**feed_row, "deleted": False, "stt": 0, "saa": "del", "fla": "cgo"}
    )
    assert kafka.read_raw_log(spark, flights_uri).select(
        "log_offset", "value_bytes"
    ).collect() == [(2, expected_bytes)]


def test_send_splits_hot_key_in_order_and_distributes_null_keys_across_tasks(
    spark, tmp_path, brokers
):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN X'07' WHEN 1 THEN BINARY(STRING(id)) END AS key_bytes"
    )
    records_df = spark.range(3600).selectExpr(
        "id", key_expr, "BINARY(STRING(id)) AS value_bytes"
    )
    settings = {
        HOT_ROWS_SETTING: "600",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        kafka.send(records_df, f"{brokers}/flights", ["id"])
    sent = (
        kafka.read_raw_log(spark, f"{brokers}/flights").orderBy("log_offset").collect()
    )
    assert [int(row.value_bytes) for row in sent if row.key_bytes == b"\7"] == list(
        range(0, 3600, 3)
    )
    assert sorted(int(row.value_bytes) for row in sent) == list(range(3600))
    assert max(topics.get_sent_counts_per_task(tmp_path / "topics/flights")) < 1200
