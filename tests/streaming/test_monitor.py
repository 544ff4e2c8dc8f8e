"""Tests that the monitor's log matches the batch result across trigger boundaries and restarts."""

from datetime import timedelta
from functools import partial

import pytest

from loadwatch.operators.anomalies import detect_anomalies
from loadwatch.schemas import ANOMALIES, LOAD_TABLE
from loadwatch.settings import MonitorSettings
from loadwatch.sources.catalog import read_input
from loadwatch.streaming.monitor import start_monitor
from loadwatch.streaming.settling import Frontier
from loadwatch.streaming.triggers import AVAILABLE_NOW
from tests.support import StreamingJobHarness, load, collect_sorted_tuples


@pytest.fixture
def tables(storage):
    return {name: storage.table(name) for name in ("anomalies", "handover")}


@pytest.fixture
def trial(spark, storage, tables):
    start_job = partial(start_monitor, source=storage.table("feed"), **tables)
    return StreamingJobHarness(spark, storage, LOAD_TABLE, start_job)


def test_monitor_writes_only_anomalies_and_is_idempotent(spark, trial, tables):
    trial.deliver([load(1)])
    assert not any(table.exists(spark) for table in tables.values())
    trial.deliver(
        [load(2, status="failed", micro_batch_id=1), load(3, micro_batch_id=2)]
    )
    trial.repeat_last_trigger()
    for table in tables.values():
        assert collect_sorted_tuples(table.read(spark), "row_id", "anomaly_type") == [
            (2, "failed")
        ]


def test_split_micro_batch_is_scored_in_full_across_idle_restarts(spark, trial, tables):
    def read_anomalies(table_name):
        return collect_sorted_tuples(
            tables[table_name].read_or_empty(spark, ANOMALIES), "row_id", "anomaly_type"
        )

    trial.deliver([load(0, status="failed"), *map(load, range(1, 9)), load(9, 999)])
    assert read_anomalies("anomalies") == [(0, "failed"), (9, "zscore")]
    trial.deliver(map(load, range(10, 15)))
    for _ in range(3):
        trial.restart()
    assert (read_anomalies("anomalies"), read_anomalies("handover")) == (
        [(0, "failed")],
        [],
    )
    trial.deliver(
        [*map(load, range(15, 19)), load(19, 999), load(20, micro_batch_id=1)]
    )
    trial.repeat_last_trigger()
    assert (
        read_anomalies("anomalies")
        == read_anomalies("handover")
        == [(0, "failed"), (19, "zscore")]
    )


def test_out_of_order_stream_matches_batch_result(spark, storage, sample_tables):
    history = read_input(spark, sample_tables, "table_batches")
    source = storage.table("feed")
    log = storage.table("log")
    checkpoint = storage.checkpoint("log")
    source.append(history.repartition(3, "row_id"))
    loads = source.follow(spark, LOAD_TABLE, maxFilesPerTrigger="1")
    settings = MonitorSettings(enable_forest=True)
    start_monitor(
        loads, source, log, checkpoint, AVAILABLE_NOW, settings
    ).awaitTermination()
    assert collect_sorted_tuples(log.read(spark)) == collect_sorted_tuples(
        detect_anomalies(history, settings)
    )


def test_frontier_tracks_slowest_source_until_timeout():
    timeout = timedelta(seconds=100)
    frontier = (
        Frontier()
        .advanced({"fast": 9, "slow": 3}, 0, timeout)
        .advanced({"fast": 12}, 60, timeout)
    )
    frontier = Frontier.from_json(frontier.to_json())
    assert frontier.settled_below == 3
    assert frontier.advanced({"slow": 7}, 70, timeout).settled_below == 7
    assert frontier.advanced({"slow": 1, "new": 0}, 70, timeout).settled_below == 3
    assert frontier.advanced({}, 100, timeout).settled_below == 10
    assert frontier.advanced({}, 160, timeout) == Frontier(
        13, {"fast": 12, "slow": 3}, []
    )
