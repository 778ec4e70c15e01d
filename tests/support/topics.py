"""A file-backed fake of Spark's Kafka connector that uses the same options and columns.

Each topic is a directory and has a single partition. Every write task adds one file of records.
"""

import pickle
import time
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

KAFKA_SCHEMA = """key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
             headers ARRAY<STRUCT<key: STRING, value: BINARY>>"""


def compact(topic_dir: Path) -> None:
    """Simulate log compaction by keeping only the latest record per key, preserving offsets."""
    records_by_file = {
        file: pickle.loads(file.read_bytes())
        for file in sorted(topic_dir.glob("*.sent"))
    }
    latest_by_key = {
        record[0]: record
        for records in records_by_file.values()
        for record in records
        if record
    }
    for file, records in records_by_file.items():
        file.write_bytes(
            pickle.dumps(
                [
                    record if record and latest_by_key[record[0]] is record else None
                    for record in records
                ]
            )
        )


def get_sent_counts_per_task(topic_dir: Path) -> list[int]:
    """Return the number of records each task wrote to the topic."""
    return [len(pickle.loads(file.read_bytes())) for file in topic_dir.glob("*.sent")]


def make_fake_connector(root: Path) -> type[DataSource]:
    """Build a fake Kafka data source that stores its topics under ``root``.

    The classes are defined locally so that they are pickled by value for Spark's Python workers.
    """

    def read_topic(topic):
        records = [
            record
            for file in sorted((root / topic).glob("*.sent"))
            for record in pickle.loads(file.read_bytes())
        ]
        return [
            (*record[:2], topic, 0, offset, *record[2:])
            for offset, record in enumerate(records)
            if record
        ]

    class Reader(DataSourceReader):
        def __init__(self, topics):
            self.topics = topics

        def read(self, partition):
            return (record for topic in self.topics for record in read_topic(topic))

    class StreamReader(DataSourceStreamReader):
        def __init__(self, topics):
            self.topics = topics

        def initialOffset(self):
            return dict.fromkeys(self.topics, 0)

        def latestOffset(self):
            return {topic: len(read_topic(topic)) for topic in self.topics}

        def partitions(self, start, end):
            return [
                InputPartition((topic, start[topic], end[topic]))
                for topic in self.topics
            ]

        def read(self, partition):
            topic, start, end = partition.value
            return iter(read_topic(topic)[start:end])

    class Writer(DataSourceWriter):
        def __init__(self, topic):
            self.folder = root / topic

        def write(self, rows):
            records = [
                (
                    row.key,
                    row.value,
                    datetime.now(timezone.utc),
                    row.asDict(True).get("headers"),
                )
                for row in rows
            ]
            self.folder.mkdir(parents=True, exist_ok=True)
            temp_file = self.folder / str(time.time_ns())
            temp_file.write_bytes(pickle.dumps(records))
            temp_file.rename(temp_file.with_suffix(".sent"))
            return WriterCommitMessage()

    class FolderTopics(DataSource):
        def schema(self):
            return KAFKA_SCHEMA

        def reader(self, schema):
            return Reader(self.options["subscribe"].split(","))

        def streamReader(self, schema):
            return StreamReader(self.options["subscribe"].split(","))

        def writer(self, schema, overwrite):
            return Writer(self.options["topic"])

    return FolderTopics
