"""Tests for ingestion, monitoring and alerting across stops, crashes and restarts."""

import time
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from loadwatch.schemas import ALERTS, INGESTED, MESSAGES, ROW_COUNT
from loadwatch.session import session_settings
from loadwatch.sources.catalog import read_input_stream
from loadwatch.sources.topics import FolderTopic
from loadwatch.streaming import ingest
from loadwatch.streaming.chain import AlertPipeline
from loadwatch.streaming.progress import supervise_jobs
from loadwatch.streaming.triggers import AVAILABLE_NOW, append_stream, for_each_trigger
from tests.support import (
    StreamingJobHarness,
    timestamp_at,
    delete_last_commit,
    make_df,
    make_message,
    collect_sorted_tuples,
    values,
)


def sent(offset, count=100, status="success", minutes=0, partition=0):
    record = {"batch_id": f"{offset:03}", ROW_COUNT: count, "process_status": status}
    return make_message(offset, record, timestamp_at(minutes), partition)


def test_backlog_is_skipped_only_on_first_start(spark, storage):
    topic = FolderTopic(storage.path("topic"))
    loads = storage.table("loads")
    checkpoint = storage.checkpoint("ingest")

    def publish_and_ingest(*messages):
        topic.table.append(make_df(spark, MESSAGES, messages))
        stream = topic.subscribe(spark, checkpoint, "latest")
        ingest.start_ingest(stream, loads, checkpoint, AVAILABLE_NOW).awaitTermination()
        return collect_sorted_tuples(
            loads.read(spark, INGESTED), "topic_partition", "log_offset"
        )

    assert publish_and_ingest(sent(1), sent(2)) == []
    assert publish_and_ingest(sent(7), make_message(0, None, partition=1)) == [
        (0, 7),
        (1, 0),
    ]
    delete_last_commit(checkpoint)
    assert publish_and_ingest() == [(0, 7), (1, 0)]


def test_each_message_is_loaded_or_quarantined_exactly_once(spark, storage):
    loads = storage.table("loads")
    quarantine = storage.table("quarantine")
    start_job = partial(
        ingest.start_validated_ingest, loads=loads, quarantine=quarantine
    )
    harness = StreamingJobHarness(spark, storage, MESSAGES, start_job)
    harness.deliver([sent(1), make_message(2, b"\xff{"), sent(3, count=-1)])
    harness.repeat_last_trigger()
    assert values(loads.read(spark), "log_offset") == [1]
    rejected = collect_sorted_tuples(
        quarantine.read(spark), "log_offset", "reject_reason", "payload"
    )
    assert rejected == [
        (2, "malformed", b"\xff{"),
        (3, "negative_count", sent(3, count=-1)[-1]),
    ]


def test_row_ids_are_consecutive_across_triggers(spark, storage):
    loads = storage.table("loads")
    start_job = partial(ingest.start_numbered_ingest, loads=loads)
    harness = StreamingJobHarness(spark, storage, MESSAGES, start_job)
    harness.deliver([sent(5), sent(4)])
    harness.deliver([sent(9)])
    harness.repeat_last_trigger()
    assert collect_sorted_tuples(loads.read(spark), "row_id", "log_offset") == [
        (1, 4),
        (2, 5),
        (3, 9),
    ]


def test_pipeline_scores_full_micro_batch_when_split_across_restarts(spark, storage):
    topic = FolderTopic(storage.path("topic"))
    pipeline = AlertPipeline(topic, storage, "earliest")
    topic.table.append(make_df(spark, MESSAGES, map(sent, range(5))))
    for _ in range(3):
        pipeline.catch_up(spark)
    anomalous = [
        sent(9, count=999),
        sent(10, 1, "failed", 30),
        sent(11, 1, "failed", 60),
    ]
    topic.table.append(make_df(spark, MESSAGES, [*map(sent, range(5, 9)), *anomalous]))
    pipeline.catch_up(spark, complete=True)
    delete_last_commit(storage.path("checkpoints"))
    pipeline.catch_up(spark, complete=True)

    log = pipeline.alerts.log.read(spark, ALERTS)
    assert collect_sorted_tuples(
        log, "alert_time", "failed_count", "zscore", "sent"
    ) == [
        (timestamp_at(0.5), 0, pytest.approx(3), True),
        (timestamp_at(30.5), 1, None, False),
        (timestamp_at(60.5), 1, None, True),
    ]
    assert values(pipeline.alerts.outbox.read(spark), "alert_time") == [
        timestamp_at(0.5),
        timestamp_at(60.5),
    ]


@pytest.fixture
def alerts_after(spark, storage):
    """Provide a function that feeds messages to one pipeline and returns its alert log and outbox."""
    topic = FolderTopic(storage.path("topic"))
    pipeline = AlertPipeline(topic, storage, "earliest")
    columns = ["alert_time", "failed_count", "zscore"]

    def run_pipeline(*messages, complete=False):
        topic.table.append(make_df(spark, MESSAGES, messages))
        pipeline.catch_up(spark, complete)
        log = pipeline.alerts.log.read_or_empty(spark, ALERTS)
        outbox = pipeline.alerts.outbox.read_or_empty(spark, ALERTS)
        return collect_sorted_tuples(log, *columns, "sent"), collect_sorted_tuples(
            outbox, *columns
        )

    return run_pipeline


def test_alert_waits_for_lagging_partition(alerts_after):
    leading = [
        sent(0, status="failed"),
        *map(sent, range(1, 7)),
        sent(20, 1, "failed", 10),
    ]
    assert alerts_after(*leading, sent(7, partition=1)) == ([], [])
    lagging = [
        sent(8, 100, "failed", 0, 1),
        sent(9, 999, partition=1),
        sent(10, 1, "success", 5, 1),
    ]
    expected_alert = (timestamp_at(0.5), 2, pytest.approx(3))
    assert alerts_after(*lagging) == ([(*expected_alert, True)], [expected_alert])


def test_late_messages_correct_alert_log_without_resending_alerts(
    storage, alerts_after
):
    spike_batch = [
        *(sent(n, minutes=10) for n in range(10, 19)),
        sent(19, 999, minutes=10),
    ]
    log, outbox = alerts_after(sent(0, status="failed"), *spike_batch, complete=True)
    assert log == [
        (timestamp_at(0.5), 1, None, True),
        (timestamp_at(10.5), 0, pytest.approx(3), False),
    ]
    late_messages = sent(1, status="failed", partition=1), sent(
        20, minutes=10, partition=1
    )
    assert alerts_after(*late_messages) == (
        [(timestamp_at(0.5), 2, None, True)],
        outbox,
    )
    delete_last_commit(storage.path("checkpoints"))
    assert alerts_after() == (
        [(timestamp_at(0.5), 2, None, True)],
        [(timestamp_at(0.5), 1, None)],
    )


def test_stored_topic_is_streamed_in_place_with_trigger_size_limit(spark, storage):
    loads = storage.table("loads")
    checkpoint = storage.checkpoint("ingest")
    for offsets in ([0, 1], [2]):
        for offset in offsets:
            df = make_df(spark, MESSAGES, [sent(offset)]).coalesce(1)
            df.write.mode("append").parquet(storage.path("load_messages.parquet"))
        messages = read_input_stream(
            spark, storage.root, "load_messages", trigger_bytes=1
        )
        query = ingest.start_ingest(messages, loads, checkpoint, AVAILABLE_NOW)
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [
            1
        ] * len(offsets)
    assert values(loads.read(spark, INGESTED), "log_offset") == [0, 1, 2]


def test_no_progress_metrics_are_lost_between_polls(spark, storage):
    source, sink, metrics = map(storage.table, ("feed", "copy", "metrics"))
    source.append(spark.range(6, numPartitions=6))
    stream = source.follow(spark, "id bigint", maxFilesPerTrigger="1")
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        query = append_stream(stream, sink, storage.checkpoint("copy"), AVAILABLE_NOW)
        supervise_jobs(spark, {"copy": query}, metrics, every=timedelta(hours=1))
    input_row_metrics = metrics.read(spark).filter("metric_name = 'input_rows.copy'")
    assert values(input_row_metrics, "metric_value") == [1] * 6


def test_last_failure_is_reported_when_topic_is_idle(spark, storage):
    topic = FolderTopic(storage.path("topic"))
    topic.table.append(make_df(spark, MESSAGES, [sent(1, status="failed")]))
    pipeline = AlertPipeline(topic, storage, "earliest", max_wait=timedelta(seconds=1))
    queries = pipeline.start(spark, "200 milliseconds")
    deadline = time.monotonic() + 120
    try:
        while pipeline.alerts.outbox.read_or_empty(spark, ALERTS).isEmpty():
            assert time.monotonic() < deadline and all(
                q.isActive for q in queries.values()
            )
            time.sleep(0.2)
    finally:
        for query in queries.values():
            query.stop()
    assert values(pipeline.alerts.outbox.read(spark), "failed_count") == [1]


@pytest.mark.parametrize("validate", [False, True])
def test_rejects_ingest_mode_change_that_would_hide_rows(spark, storage, validate):
    topic = FolderTopic(storage.path("topic"))
    topic.table.append(make_df(spark, MESSAGES, [sent(1)]))
    pipeline = AlertPipeline(topic, storage, "earliest", validate)
    pipeline.start_ingest(spark, AVAILABLE_NOW).awaitTermination()
    with pytest.raises(ValueError, match="another kind of ingest"):
        replace(pipeline, validate=not validate).start_ingest(spark, AVAILABLE_NOW)


def test_job_failure_stops_other_jobs(spark, storage):
    def fail_batch(batch, context):
        raise OSError("storage is away")

    source = storage.table("feed")
    source.append(spark.range(1))
    stream = source.follow(spark, "id bigint")
    queries = {
        name: for_each_trigger(stream, handler, storage.checkpoint(name), "1 second")
        for name, handler in (
            ("failing", fail_batch),
            ("healthy", lambda batch, context: None),
        )
    }
    with pytest.raises(StreamingQueryException, match="storage is away"):
        supervise_jobs(spark, queries)
    assert not queries["healthy"].isActive
