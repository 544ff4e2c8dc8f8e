"""Tests for `KafkaTopic` using a fake connector that needs no broker."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from loadwatch.jobs.publishing import publish_loads
from loadwatch.schemas import LOAD_RUNS
from loadwatch.sources.topics import KafkaTopic
from loadwatch.streaming.chain import AlertPipeline
from loadwatch.streaming.triggers import AVAILABLE_NOW
from tests.support import START_TIME, make_df, collect_sorted_tuples


@pytest.fixture
def stand_in(spark, tmp_path):
    """Register a fake Kafka connector that stores each topic in a text file.

    The classes are defined locally so that they are serialized with the job.
    """

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.file = Path(tmp_path, options["topic"])

        def write(self, rows):
            self.file.write_text("\n".join(row["value"] for row in rows))
            return WriterCommitMessage()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.lines = Path(tmp_path, options["subscribe"]).read_bytes().splitlines()
            self.first = (
                0 if options["startingOffsets"] == "earliest" else len(self.lines)
            )

        def initialOffset(self):
            return {"next": self.first}

        def read(self, start):
            end = {"next": len(self.lines)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            offsets = range(start["next"], end["next"])
            return iter([(self.lines[i], 0, i, datetime.now(UTC)) for i in offsets])

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

    spark.dataSource.register(FakeKafkaDataSource)


@pytest.mark.usefixtures("stand_in")
def test_published_loads_are_ingested_into_load_table(spark, storage):
    topic = KafkaTopic("broker.example:9092", format="stand_in")
    runs = [
        {"batch_index": i, "started_at": START_TIME, "table_name": "größe"}
        for i in (4, 5)
    ]
    publish_loads(make_df(spark, LOAD_RUNS, runs).coalesce(1), topic)
    pipeline = AlertPipeline(topic, storage, "earliest")
    pipeline.start_ingest(spark, AVAILABLE_NOW).awaitTermination()
    stored = collect_sorted_tuples(
        pipeline.loads.read(spark), "log_offset", "run_id", "table_name"
    )
    assert stored == [(0, 5, "größe"), (1, 1, "größe")]
