"""Tests for quarantine replay, auditing and compaction. All invalid payloads are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from loadwatch.jobs.audit import audit_loads
from loadwatch.jobs.compaction import append_by_day, compact_partitions, day_files
from loadwatch.jobs.quarantine import replay_quarantine
from loadwatch.operators.records import TIMESTAMP_COLUMN_MAP, validate_payload
from loadwatch.schemas import LOAD_TABLE, MESSAGES, QUARANTINE, ROW_COUNT
from loadwatch.sources.topics import FolderTopic
from tests.support import (
    timestamp_at,
    fail_next_partition_swap,
    make_df,
    load,
    make_loads_df,
    make_message,
    collect_sorted_tuples,
)

# (rejected payload, reject reason after repair, repaired batch ID, repaired record count)
REJECTED_PAYLOAD_CASES = [
    ('{"batch_id":1.50,"source_record_count":"007"}', None, "1.50", 7),
    ('{"batch_id":-0,"source_record_count":"-0","more":true}', None, "-0", 0),
    ('{"batch_id":"a","source_record_count":"-1"}', "negative_count", None, None),
    ('{"source_record_count":"5"}', "missing_id", None, None),
    ('{"batch_id":"a","source_record_count":" 5"}', "wrong_type", None, None),
    ('{"batch_id":"a","source_record_count":"5\\n"}', "wrong_type", None, None),
    ('{"batch_id":"a","source_record_count":"+5"}', "wrong_type", None, None),
    ('{"batch_id":"a","source_record_count":"2147483648"}', "wrong_type", None, None),
    ('{"batch_id":"a","source_record_count":5.0}', "wrong_type", None, None),
    ('{"batch_id":true}', "wrong_type", None, None),
    (b"\xff{", "malformed", None, None),
    (None, "empty", None, None),
]
VALID_TIMESTAMPS = dict.fromkeys(TIMESTAMP_COLUMN_MAP, "2024-03-01-00:00:00")
VALID_TIMESTAMPS |= {"process_stage": "raw", "error_message": ""}


def test_replay_publishes_repaired_messages_once(spark, storage):
    quarantine = storage.table("quarantine")
    repairs = storage.table("repairs")
    topic = FolderTopic(storage.path("topic"))
    messages_df = make_df(
        spark,
        MESSAGES,
        [make_message(n, case[0]) for n, case in enumerate(REJECTED_PAYLOAD_CASES)],
    )
    quarantine.append(validate_payload(messages_df).select(*QUARANTINE.names))
    for _ in range(2):
        replay_quarantine(spark, quarantine, topic, repairs)
    repair_results = collect_sorted_tuples(
        repairs.read(spark), "log_offset", "remaining_reason", "batch_id", ROW_COUNT
    )
    assert repair_results == [
        (n, *case[1:]) for n, case in enumerate(REJECTED_PAYLOAD_CASES)
    ]
    published_df = validate_payload(topic.messages(spark))
    assert collect_sorted_tuples(published_df, "record.batch_id", "reject_reason") == [
        ("-0", None),
        ("1.50", None),
    ]
    assert collect_sorted_tuples(
        quarantine.read(spark, MESSAGES)
    ) == collect_sorted_tuples(messages_df)


def test_audit_overwrites_previous_results(spark, storage):
    violations = storage.table("violations")
    scores = storage.table("scores")
    audit_loads(
        make_loads_df(spark, [load(9, table="gone", time=timestamp_at(days=3))]),
        violations,
        scores,
    )
    rows = [load(1, **VALID_TIMESTAMPS), load(2, -1, "failed", **VALID_TIMESTAMPS)]
    audit_loads(make_loads_df(spark, rows), violations, scores)
    violated_rules = ["count", "load_time", "error_text"]
    assert collect_sorted_tuples(violations.read(spark), "row_id", "broken_rules") == [
        (2, violated_rules)
    ]
    score_rows = collect_sorted_tuples(
        scores.read(spark), "violation_rate", "first_row_id"
    )
    assert score_rows == [(0, None)] * 5 + [(0.5, 2)] * 3


@pytest.mark.parametrize("breaks_off", [False, True])
def test_compacts_closed_partitions_once(spark, storage, monkeypatch, breaks_off):
    table = storage.table("loads")
    first_open_day = date(2024, 3, 3)
    day_offsets = [0] * 95 + [1] * 4 + [2] * 4
    rows = [
        load(n, time=timestamp_at(days=d), error_message=["", None][n % 2])
        for n, d in enumerate(day_offsets)
    ]
    for part in range(4):
        append_by_day(make_loads_df(spark, rows[part::4]).coalesce(1), table)
    open_partition_files = set(Path(table.path).glob("*03-03/*.parquet"))
    if breaks_off:
        fail_next_partition_swap(monkeypatch)
        with pytest.raises(OSError):
            compact_partitions(spark, table, first_open_day, file_rows=10)
    compact_partitions(spark, table, first_open_day, file_rows=10)

    assert collect_sorted_tuples(
        table.read(spark, LOAD_TABLE)
    ) == collect_sorted_tuples(make_loads_df(spark, rows))
    large_stats, small_stats, _ = collect_sorted_tuples(
        day_files(spark, table), "ingest_date", "day_files", "fullest"
    )
    assert 10 <= large_stats[1] <= 19 and large_stats[2] == 10 and small_stats[1] == 1
    assert set(Path(table.path).glob("*03-03/*.parquet")) == open_partition_files
    assert compact_partitions(spark, table, first_open_day, file_rows=10) == []
