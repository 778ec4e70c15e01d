"""Tests that each micro-batch receives exactly the state from earlier batches, and only for active keys."""

import os
import shutil

import pytest
from pyspark.sql.functions import bit_or
from pyspark.sql.types import StructType

from apronlog.jobs.retention import superseded_folders
from apronlog.sources.logs import stream_log
from apronlog.streaming.inbox import StreamInput
from apronlog.streaming.memory import KeyedState
from apronlog.streaming.runtime import CATCH_UP, Pace
from tests.support.rows import deliver

SCHEMA = StructType().add("key", "long").add("bits", "long")


class RecordingService:
    """Test service that records prior state: per key, a bitmask of the input batches it appeared in."""

    def __init__(self, spark, base_dir):
        self._spark, self._folder = spark, base_dir
        self._delivered = 0
        self.seen = []

    def deliver(self, keys):
        input_dir = self._folder / "in" / str(self._delivered)
        deliver(
            input_dir,
            [{"key": key, "bits": 1 << self._delivered} for key in keys],
            SCHEMA,
        )
        self._delivered += 1
        for file in input_dir.iterdir():
            os.utime(file, (self._delivered, self._delivered))

    def start(self, pace):
        def record_prior_state(batch):
            with batch.remembering(
                batch.records.groupBy("key").agg(bit_or("bits").alias("bits"))
            ):
                self.seen.append(dict(batch.earlier.collect()))

        stream_df = stream_log(
            self._spark, str(self._folder / "in"), SCHEMA, pace.max_bytes
        )
        state = KeyedState(
            stream_df, ["key"], str(self._folder / "checkpoint"), merge=bit_or
        )
        return state.for_each_batch(
            StreamInput(stream_df, str(self._folder / "checkpoint"), pace),
            record_prior_state,
        )


@pytest.fixture
def service(spark, tmp_path):
    return RecordingService(spark, tmp_path)


def test_state_carries_across_batches_in_catch_up_run(service):
    for _ in range(2):
        for _ in range(3):
            service.deliver([7])
        service.start(Pace(catch_up=True, max_bytes=1)).awaitTermination()
    assert service.seen == [
        {},
        {7: 0b1},
        {7: 0b11},
        {7: 0b111},
        {7: 0b1111},
        {7: 0b11111},
    ]


def test_running_query_becomes_idle_and_retains_state(service):
    service.deliver([7, 8])
    query = service.start(Pace(interval="0 seconds"))
    try:
        for keys in ([7], [9], [7, 8]):
            query.processAllAvailable()
            service.deliver(keys)
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(service.seen) == 4
    assert (service.seen[-1][7], service.seen[-1][8]) == (0b11, 0b1)


def test_idle_keys_stay_in_the_state_store(service):
    for keys in (range(1000), [1], [2]):
        service.deliver(keys)
        service.start(CATCH_UP).awaitTermination()
    assert service.seen[-1] == {1: 0b11, 2: 0b1}


def test_state_is_retained_after_deleting_superseded_segments(spark, service, tmp_path):
    for keys in ([7], [8], [9], [7, 8, 9]):
        service.deliver(keys)
        service.start(CATCH_UP).awaitTermination()
        for (folder,) in superseded_folders(spark, f"{tmp_path}/checkpoint").collect():
            shutil.rmtree(folder)
    assert service.seen[-1] == {7: 0b1, 8: 0b10, 9: 0b100}
    assert len(list((tmp_path / "checkpoint/journal").glob("batch-*"))) == 2
