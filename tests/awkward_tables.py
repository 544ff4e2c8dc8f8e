"""Small synthetic input tables that cover the edge cases their schemas allow.

Each table is skewed so that one key holds a third of its rows. IDs and timestamps are ordered
differently, timestamps fall exactly on the boundaries that the jobs check, and values include
nulls, duplicates, extremes and malformed text.
"""

import json
import math
from datetime import timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadwatch.functions.times import utc
from loadwatch.sources.catalog import INPUT_TABLES

TABLE_NAMES = ["hot"] * 5 + [
    "flat",
    "huge",
    "off",
    "Hot",
    "hot ",
    "",
    "unknown",
    "größe 📦",
    None,
]
STATUSES = ["success"] * 6 + ["failed"] * 3 + ["FAILED", "failed ", "", None]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "1970-01-01-00:00:00",
    "1969-12-31-23:59:59",
    "0001-01-01-00:00:00",
    "1582-10-10-12:00:00",
    "2999-12-31-23:59:59",
    "2024-02-30-10:00:00",
    "2024-01-15-24:00:00",
    "2024-01-15-10:00:60",
    "2024-01-15 10:00:00",
    "2024-1-15-10:00:00",
    "2024-01-15-10:00:00\n",
    "2024-01-15-10:00:00.5",
]
EDGE_CASE_BATCH_IDS = [
    None,
    "",
    "x",
    "20240115100000",
    "720240230100000",
    "9" * 33,
    "～",
    "😀",
    " 7",
]
ERROR_MESSAGES = [
    None,
    "",
    "  ",
    "Timeout after 30 s",
    " TIMEOUT after 4711 s \nat step 2",
    'said "no", twice',
    '"',
    "ends in a backslash \\",
    "carriage\rreturn and\r\nboth\n",
    "\ttabbed\t",
    "#ÄRGER ٣",
    "long " * 2000,
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"{}",
    b"[1]",
    b"null",
    b'"text"',
    b'{"run_id": 1',
    b"\xff",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
DAYS = [4, 5, 9, 10, 14, 15, 15, 16, 16, 17, 19, 20, 21, 26, 27]
SETTINGS = [
    ("hot", 40, 1.75, "TRUE", "HOURLY", 1),
    ("flat", 0, math.nan, None, "", 0),
    ("huge", 2**31 - 1, 1.0, "true", "instant", 2**31 - 1),
    ("Hot", 1, -1.0, "true", None, None),
    ("", 3, 1.25, "True", "hourly ", 60),
    ("off", 10, 2.5, "true ", "hourly", 60),
    ("absent", None, None, None, None, 60),
]


def write_edge_case_tables(output_dir, seed=7):
    rng = Random(seed)
    tables = {
        "table_batches": _random_loads(rng, 2400),
        "load_messages": _random_messages(rng, 600),
        "load_runs": _with_duplicates(rng, [_random_run(rng) for _ in range(80)]),
        "system_metrics": _with_duplicates(
            rng, [_random_metric(rng) for _ in range(900)]
        ),
        "load_features": [
            _random_profile(rng, key) for key in rng.sample(range(-50, 1500), 1200)
        ],
        "load_reviews": _with_duplicates(
            rng, [_random_review(rng) for _ in range(2500)]
        ),
        "monitor_settings": [
            dict(zip(INPUT_TABLES["monitor_settings"].names, row, strict=True))
            for row in SETTINGS
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_timestamp(rng):
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 29_999_999]))
    return (
        utc(2024, 1, rng.choice(DAYS))
        + timedelta(minutes=30 * rng.randrange(26))
        + jitter
    )


def _random_timestamp_string(rng, timestamp):
    return (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.1
        else f"{timestamp:%Y-%m-%d-%H:%M:%S}"
    )


def _random_count(rng, table_name):
    if table_name == "flat":
        return 500
    if table_name == "huge":
        return 2**31 - 1 - rng.choice([0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 90])
    if rng.random() < 0.08:
        return rng.choice([None, -1, 0, -(2**31), 3_000_000, 40_000, 9_000])
    return rng.randrange(80, 130)


def _random_record(rng, arrival_time):
    table_name = rng.choice(TABLE_NAMES)
    start = arrival_time - timedelta(
        minutes=rng.choice([0, 1, 15, 45, 120, 121, 3000, -30])
    )
    end = start + timedelta(seconds=rng.choice([0, 1, 30, -5, rng.randrange(900)]))
    batch_id = f"{rng.randrange(30)}{start:%Y%m%d%H%M%S}"
    return {
        "batch_id": rng.choice(EDGE_CASE_BATCH_IDS) if rng.random() < 0.1 else batch_id,
        "run_id": rng.choice([1, 2, 3, 4, 5, None]),
        "table_id": rng.choice([1000, 2000, None]),
        "table_name": table_name,
        "table_timestamp": _random_timestamp_string(rng, start),
        "load_timestamp": _random_timestamp_string(rng, end),
        "process_stage": rng.choice(["raw", "raw", "enriched", "", None]),
        "process_status": rng.choice(STATUSES),
        "error_message": rng.choice(ERROR_MESSAGES),
        "source_record_count": _random_count(rng, table_name),
        "batch_start_timestamp": _random_timestamp_string(rng, start),
        "batch_end_timestamp": _random_timestamp_string(rng, end),
    }


def _random_loads(rng, num_rows):
    commit_times = {
        commit_id: _random_timestamp(rng)
        for commit_id in rng.sample(range(-20, 400), 140)
    }
    commit_ids, rows = list(commit_times), []
    for row_id in rng.sample(range(-100, 3 * num_rows), num_rows):
        commit_id = commit_ids[0] if rng.random() < 1 / 3 else rng.choice(commit_ids)
        arrival_time = (
            _random_timestamp(rng) if rng.random() < 0.1 else commit_times[commit_id]
        )
        record = _random_record(rng, arrival_time)
        if rows and rng.random() < 0.15:
            retry = rng.choice(rows) | {"process_status": "success"}
            record = rng.choice([rows[0], rows[0], rng.choice(rows), retry, {}])
        rows.append(
            record
            | {
                "row_id": row_id,
                "micro_batch_id": commit_id,
                "ingested_at": arrival_time,
            }
        )
    return rows


def _random_payload(rng, arrival_time):
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_PAYLOADS)
    record = _random_record(rng, arrival_time)
    if arrival_time >= utc(2024, 1, 16):
        record |= {
            "origin": rng.choice([{"zone": "b"}, [1], True, None]),
            "run_id": "3",
        }
        del record["table_id"]
    if rng.random() < 0.04:
        record["source_record_count"] = rng.choice(["7", 7.5, 2**31, False])
    if rng.random() < 0.05:
        record[rng.choice(["batch_id", "table_name"])] = 12
    return json.dumps(record, ensure_ascii=rng.random() < 0.5).encode()


def _random_messages(rng, num_rows):
    burst_times = [_random_timestamp(rng) for _ in range(45)]
    arrival_times = rng.choices(burst_times + burst_times[:1] * 20, k=num_rows)
    return [
        {
            "topic_partition": rng.choice([0, 0, 0, 1, 7]),
            "log_offset": 2**60 + offset,
            "broker_time": arrival_time,
            "payload": _random_payload(rng, arrival_time),
        }
        for offset, arrival_time in enumerate(
            sorted(arrival_times, key=lambda t: t.day + 9 * rng.random())
        )
    ]


def _random_run(rng):
    return {
        "batch_index": rng.choice([0, 1, 9, 10, -7, 2**62]),
        "table_id": rng.choice([1000, None]),
        "table_name": rng.choice(TABLE_NAMES),
        "process_stage": rng.choice(["raw", None]),
        "has_failed": rng.choice([True, False, None]),
        "error_message": rng.choice(ERROR_MESSAGES),
        "source_record_count": _random_count(rng, "hot"),
        "started_at": rng.choice(
            [_random_timestamp(rng), utc(1969, 12, 31, 23, 59, 59, 500_000)]
        ),
        "ended_at": rng.choice([_random_timestamp(rng), None]),
    }


def _random_metric(rng):
    names = [
        "batch_latency",
        "consumer_lag",
        "throughput.worker_1",
        "THROUGHPUT",
        "steady",
        ".",
    ]
    name = rng.choice(["throughput"] * 3 + names)
    recorded_at = _random_timestamp(rng)
    value = 0.1 if name == "steady" else rng.gauss(10 + 8 * (recorded_at.day > 15), 2)
    if name != "steady" and rng.random() < 0.1:
        value = rng.choice([*NON_FINITE_VALUES, 0.0, -3.0])
    return {"metric_name": name, "metric_value": value, "recorded_at": recorded_at}


def _random_profile(rng, key):
    table_name = rng.choice(TABLE_NAMES)
    observed_at = _random_timestamp(rng)
    if table_name == "off":
        table_name = "retired" if observed_at < utc(2024, 1, 16) else "newcomer"
    measures = {
        "record_count": float(rng.randrange(50, 60 + 5 * observed_at.day)),
        "size_kb": rng.lognormvariate(3, 1),
        "duration_seconds": rng.choice([0.0, -0.0, -2.0, 1.5, 9.0, 9.0]),
        "null_share": rng.random(),
        "retry_count": float(rng.random() < 0.1),
    }
    if table_name == "flat":
        measures = dict.fromkeys(measures, 0.1)
    if table_name == "unknown" or rng.random() < 0.1:
        measures[
            "size_kb" if table_name == "unknown" else rng.choice(list(measures))
        ] = rng.choice(NON_FINITE_VALUES)
    fill = [round(rng.betavariate(8, 1), 2) for _ in range(16)]
    edge_case_fills = [
        None,
        [],
        fill[1:],
        [*fill, 1.0],
        [None, *fill[1:]],
        [math.nan] * 16,
        [1.0] * 16,
    ]
    return measures | {
        "profile_id": key,
        "table_name": table_name,
        "observed_at": observed_at,
        "process_stage": rng.choice(["raw", "Raw", "", "null", None]),
        "source_format": rng.choice(["csv", f"v{observed_at.day // 8}"]),
        "column_fill": rng.choice(edge_case_fills) if rng.random() < 0.2 else fill,
        "prediction": rng.choice([0, 0, 0, 1, 1, 2, None]),
    }


def _random_review(rng):
    return {
        "profile_id": 5 if rng.random() < 1 / 3 else rng.randrange(-60, 1600),
        "is_bad": rng.choice([0, 0, 1, 1, 2, None]),
        "reviewed_at": _random_timestamp(rng),
    }
