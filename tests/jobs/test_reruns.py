"""Tests that batch jobs that maintain tables are safe to rerun."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest

from loadwatch.jobs import load_tables
from loadwatch.jobs.alerting import AlertTables, send_alerts
from loadwatch.jobs.anomaly_log import backfill_anomalies
from loadwatch.jobs.metric_log import append_metrics
from loadwatch.operators.anomalies import detect_anomalies
from loadwatch.schemas import LOAD_TABLE, METRICS
from loadwatch.settings import MonitorSettings
from loadwatch.sources.tables import Table
from tests.support import (
    timestamp_at,
    make_df,
    load,
    make_loads_df,
    collect_sorted_tuples,
    values,
)

FIRST_DAY = "2024-03-01-08:00:00"
SECOND_DAY = "2024-03-02-08:00:00"


def test_outcome_merge_is_idempotent_even_within_one_commit(spark, storage):
    outcomes = storage.table("outcomes")
    first_rows = [
        load(1, status="failed", table=None, batch_id="a"),
        load(2, batch_id=""),
    ]
    second_rows = [
        load(3, table=None, batch_id="a"),
        load(4, time=timestamp_at(5), batch_id="b"),
    ]
    for increment_id, rows in (
        (1, first_rows),
        (2, second_rows),
        (2, second_rows),
        (1, first_rows),
    ):
        load_tables.merge_load_outcomes(
            make_loads_df(spark, rows), increment_id, outcomes
        )
    stored_df = outcomes.read(spark, load_tables.LOAD_OUTCOMES_SCHEMA)
    assert collect_sorted_tuples(
        stored_df, "batch_id", "process_status", "deliveries", "ever_failed"
    ) == [
        ("a", "success", 2, True),
        ("b", "success", 1, False),
    ]


def test_outcome_merge_handles_edge_cases_in_existing_and_new_partitions(
    spark, storage
):
    outcomes = storage.table("outcomes")
    old_batch_id = "120240301080000"
    new_batch_id = "220240302080000"
    duplicate_row = load(3, None, None, None, batch_id=new_batch_id)
    increments = [
        [],
        [load(1, status="failed", batch_id=old_batch_id)],
        [
            load(2, batch_id=old_batch_id),
            duplicate_row,
            duplicate_row,
            load(4, batch_id="?"),
            load(5, batch_id=None),
        ],
        [load(6, batch_id="")],
        [load(7, status="failed", batch_id="?")],
    ]
    for increment_id, rows in enumerate(increments):
        for _ in range(2):
            load_tables.merge_load_outcomes(
                make_loads_df(spark, rows), increment_id, outcomes
            )
    stored_df = outcomes.read(spark, load_tables.LOAD_OUTCOMES_SCHEMA)
    assert collect_sorted_tuples(
        stored_df, "batch_id", "table_name", "last_row_id", "deliveries", "ever_failed"
    ) == [
        (old_batch_id, "orders", 2, 2, True),
        (new_batch_id, None, 3, 2, False),
        ("?", "orders", 7, 2, True),
    ]


def test_late_arriving_load_merges_into_profile_for_its_event_date(spark, storage):
    profile = storage.table("profile")
    initial_rows = [
        load(1, 10, table_timestamp=FIRST_DAY),
        load(2, None, table_timestamp=SECOND_DAY),
    ]
    late_rows = [load(3, 30, time=timestamp_at(days=5), table_timestamp=FIRST_DAY)]
    for increment_id, rows in ((1, initial_rows), (2, late_rows), (2, late_rows)):
        load_tables.merge_daily_profile(
            make_loads_df(spark, rows), increment_id, profile
        )
    assert collect_sorted_tuples(load_tables.read_daily_profile(spark, profile)) == [
        ("orders", date(2024, 3, 1), 2, 0, 10, 30, 20.0, 10.0),
        ("orders", date(2024, 3, 2), 1, 1, None, None, None, None),
    ]


def test_typed_table_is_overwritten_and_keeps_null_date_rows(spark, storage):
    typed_table = storage.table("typed")
    loads_df = make_loads_df(
        spark, [load(1, table_timestamp=FIRST_DAY), load(2, table_timestamp="?")]
    )
    wrong_date_df = make_loads_df(spark, [load(1, table_timestamp=SECOND_DAY)])
    for df in (wrong_date_df, loads_df, loads_df):
        load_tables.write_typed_loads(df, typed_table)
    assert collect_sorted_tuples(typed_table.read(spark), "row_id", "load_date") == [
        (1, date(2024, 3, 1)),
        (2, None),
    ]
    assert Path(typed_table.path, "load_date=2024-03-01").is_dir()


def test_snapshot_is_unaffected_by_later_appends(spark, storage):
    table = storage.table("loads")
    for version in range(3):
        table.append(
            make_loads_df(
                spark,
                [load(version, time=timestamp_at(version), micro_batch_id=version)],
            )
        )
    stored_df = table.read(spark, LOAD_TABLE)
    assert values(load_tables.get_snapshot(stored_df, 1), "row_id") == [0, 1]
    assert values(load_tables.get_snapshot(stored_df, timestamp_at(0.5)), "row_id") == [
        0
    ]
    assert load_tables.get_snapshot(stored_df, timestamp_at(-1)).isEmpty()


def test_backfill_adds_and_removes_entries_only_within_date_range(spark, storage):
    """Each day is one micro-batch ending in a spike. The third spike has a lower z-score."""
    final_counts_by_day = {0: [100, 900], 1: [100, 900], 2: [900, 900]}
    rows = [
        load(10 * day + i, count, time=timestamp_at(days=day), micro_batch_id=day)
        for day, final_counts in final_counts_by_day.items()
        for i, count in enumerate([100] * 8 + final_counts)
    ]
    loads_df = make_loads_df(spark, rows)
    log = storage.table("log")

    def backfill_day(day, threshold):
        settings = MonitorSettings(z_threshold=threshold)
        backfill_anomalies(
            loads_df,
            log,
            settings,
            timestamp_at(days=day).date(),
            timestamp_at(days=day).date(),
        )
        return collect_sorted_tuples(log.read(spark), "row_id", "z_threshold")

    backfill_anomalies(loads_df, log)
    assert backfill_day(1, 5.0) == [(9, 2.5)]
    assert backfill_day(2, 2.0) == backfill_day(2, 2.0) == [(9, 2.5), (29, 2.0)]


def test_metrics_are_appended_to_existing_log(spark, storage):
    log = storage.table("metrics")
    metrics_df = make_df(
        spark, "metric_name string, metric_value double", [("throughput", 1.5)]
    )
    append_metrics(metrics_df, log, timestamp_at(0))
    append_metrics(metrics_df, log, timestamp_at(1))
    assert values(log.read(spark, METRICS), "recorded_at") == [
        timestamp_at(0),
        timestamp_at(1),
    ]


def make_failure_anomalies(spark, *minutes):
    rows = [
        load(m, status="failed", time=timestamp_at(m), micro_batch_id=m)
        for m in minutes
    ]
    return detect_anomalies(make_loads_df(spark, rows))


def test_sent_alerts_are_written_to_outbox_once_with_reports(spark, storage):
    tables = AlertTables.within(storage)
    send_alerts(make_failure_anomalies(spark, 0, 30), tables)
    send_alerts(make_failure_anomalies(spark, 0, 30, 59, 60), tables)
    decisions = collect_sorted_tuples(tables.log.read(spark), "micro_batch_id", "sent")
    assert decisions == [(0, True), (30, False), (59, False), (60, True)]

    outbox_rows = collect_sorted_tuples(
        tables.outbox.read(spark), "micro_batch_id", "report_path"
    )
    assert [Path(path) for _, path in outbox_rows] == sorted(
        Path(tables.reports).glob("micro*")
    )
    assert [micro_batch_id for micro_batch_id, _ in outbox_rows] == [0, 60]
    for micro_batch_id, path in outbox_rows:
        (report_file,) = Path(path).glob("*.csv")
        (row,) = csv.DictReader(report_file.read_text().splitlines())
        assert (row["row_id"], row["anomaly_type"]) == (str(micro_batch_id), "failed")


def test_alerts_are_retried_on_next_run_after_outbox_write_fails(
    spark, storage, monkeypatch
):
    tables = AlertTables.within(storage)
    original_append = Table.append

    def fail_on_outbox_append(table, df):
        if table == tables.outbox:
            raise OSError("storage is away")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", fail_on_outbox_append)
        send_alerts(make_failure_anomalies(spark, 0, 1), tables, timedelta(0))
    send_alerts(make_failure_anomalies(spark, 0, 1), tables, timedelta(0))
    assert values(tables.outbox.read(spark), "micro_batch_id") == [0, 1]
    assert len(list(Path(tables.reports).rglob("*.csv"))) == 2
