"""Tests for stateful streams. Each input batch restarts the job, and a crash replays a trigger."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from loadwatch.functions.times import utc
from loadwatch.operators.bins import baseline_profile
from loadwatch.schemas import (
    LOAD_TABLE,
    MESSAGES,
    METRICS,
    PROFILES,
    TABLE_SETTINGS,
    VERDICTS,
)
from loadwatch.streaming import (
    alerting,
    dedup,
    drift,
    failures,
    model_errors,
    rolling,
    status,
)
from loadwatch.streaming.triggers import KeyedState
from tests.support import (
    StreamingJobHarness,
    timestamp_at,
    make_df,
    load,
    make_message,
    count_rows_written,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def output(storage):
    return storage.table("output")


@pytest.fixture
def trial_of(spark, storage):
    def make_harness(start, schema=LOAD_TABLE, **job_kwargs):
        return StreamingJobHarness(spark, storage, schema, partial(start, **job_kwargs))

    return make_harness


@pytest.fixture
def lookup_plans(monkeypatch, capsys):
    """Capture the query plan of the keys passed to each state lookup.

    A plan includes a cache's row count only if that cache has been materialized.
    """
    plans, original_recall = [], KeyedState.recall

    def explain_and_recall(state, context, keys):
        keys.select("*").explain("cost")
        plans.append(capsys.readouterr().out)
        return original_recall(state, context, keys)

    monkeypatch.setattr(KeyedState, "recall", explain_and_recall)
    return plans


def cached_rows(plan):
    return [
        int(count) for count in re.findall(r"InMemoryRelation .*rowCount=(\d+)", plan)
    ]


def make_failed_load(row_id, minutes, table="orders", **fields):
    return load(row_id, 10, "failed", table, timestamp_at(minutes), **fields)


def test_rolling_window_persists_across_restarts(spark, trial_of, output):
    harness = trial_of(rolling.start_rolling_zscore, hits=output)
    harness.deliver([load(i, table=None) for i in range(9)])
    harness.deliver([load(9, 999)])
    harness.deliver([load(10, 999, table=None)])
    harness.repeat_last_trigger()
    assert collect_sorted_tuples(output.read(spark), "row_id", "zscore") == [
        (10, pytest.approx(3))
    ]


def test_loads_are_cached_before_state_lookup_and_scoring(
    trial_of, output, lookup_plans
):
    harness = trial_of(rolling.start_rolling_zscore, hits=output)
    harness.deliver([load(1)])
    harness.deliver([load(2), load(3)])
    assert list(map(cached_rows, lookup_plans)) == [[1], [2]]


def test_rolling_window_retains_null_counts_and_duplicate_ids_after_crash(
    spark, trial_of, output, monkeypatch
):
    def fail_once(*_):
        monkeypatch.undo()
        raise OSError("the application died")

    harness = trial_of(rolling.start_rolling_zscore, hits=output)
    duplicate_loads = [load(i // 2, table=None) for i in range(9)]
    harness.deliver([*duplicate_loads, *map(load, range(10, 18)), load(18, None)])
    harness.deliver([])
    monkeypatch.setattr(rolling, "zscore_rolling", fail_once)
    with pytest.raises(StreamingQueryException):
        harness.deliver([load(20, 999, table=None), load(21, 999)])
    harness.restart()
    assert collect_sorted_tuples(output.read(spark), "row_id", "zscore") == [
        (20, pytest.approx(3))
    ]


def test_each_duplicate_extends_one_hour_dedup_window(spark, trial_of, output):
    def make_duplicate(row_id, minutes, **overrides):
        return load(row_id, time=timestamp_at(minutes), batch_id="a", **overrides)

    harness = trial_of(dedup.start_load_dedup, cleaned=output)
    harness.deliver(
        [
            make_duplicate(2, 0),
            make_duplicate(1, 0),
            make_duplicate(3, 50),
            make_duplicate(4, 50, status="failed"),
        ]
    )
    harness.deliver([make_duplicate(5, 110), make_duplicate(6, 170.01)])
    harness.repeat_last_trigger()
    assert values(output.read(spark), "row_id") == [1, 4, 6]


def test_records_are_cached_before_state_lookup_and_dedup(
    trial_of, output, lookup_plans
):
    harness = trial_of(dedup.start_load_dedup, cleaned=output)
    harness.deliver([load(1)])
    harness.deliver([load(2), load(3)])
    assert list(map(cached_rows, lookup_plans)) == [[1], [2]]


def test_dedup_handles_null_fields_duplicate_ids_and_empty_records(
    spark, trial_of, output
):
    def make_sparse_load(row_id, minutes, **fields):
        return {"row_id": row_id, "ingested_at": timestamp_at(minutes), **fields}

    harness = trial_of(dedup.start_load_dedup, cleaned=output)
    harness.deliver([make_sparse_load(1, 0)])
    harness.deliver(
        [
            make_sparse_load(2, 0, run_id=1),
            make_sparse_load(2, 0, run_id=1),
            make_sparse_load(2, 0, table_id=1),
        ]
    )
    harness.deliver([])
    harness.deliver(
        [
            make_sparse_load(3, 60, run_id=1),
            make_sparse_load(4, 60, run_id=1, error_message=""),
        ]
    )
    deduplicated = collect_sorted_tuples(
        output.read(spark), "row_id", "run_id", "table_id"
    )
    assert deduplicated == [(2, None, 1), (2, 1, None), (4, 1, None)]


def test_alerts_are_throttled_per_table(spark, storage, trial_of, output):
    outbox = storage.table("outbox")
    settings = make_df(
        spark, TABLE_SETTINGS, [{"table_name": "urgent", "email_mode": "instant"}]
    )
    harness = trial_of(
        alerting.start_table_alerts, settings=settings, alerts=output, outbox=outbox
    )
    harness.deliver([make_failed_load(1, 0), make_failed_load(2, 0, "urgent")])
    harness.deliver(
        [
            make_failed_load(3, 0),
            make_failed_load(4, 59),
            make_failed_load(5, 59, "urgent"),
            make_failed_load(6, 60),
        ]
    )
    harness.repeat_last_trigger()
    assert collect_sorted_tuples(output.read(spark)) == [
        ("orders", timestamp_at(0), 2, True),
        ("orders", timestamp_at(59), 1, False),
        ("orders", timestamp_at(60), 1, True),
        ("urgent", timestamp_at(0), 1, True),
        ("urgent", timestamp_at(59), 1, True),
    ]
    assert values(outbox.read(spark), "alert_time") == [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(59),
        timestamp_at(60),
    ]


def test_failure_count_accumulates_until_next_success(spark, trial_of, output):
    harness = trial_of(status.start_table_status, status=output)
    harness.deliver(
        [
            make_failed_load(1, 1),
            load(2, time=timestamp_at(2)),
            make_failed_load(3, 3),
            make_failed_load(4, 4, None),
        ]
    )
    harness.deliver(
        [
            make_failed_load(5, 5),
            load(6, None, None),
            load(7, table=None, time=timestamp_at(7)),
        ]
    )
    harness.repeat_last_trigger()
    assert collect_sorted_tuples(output.read(spark, status.TABLE_STATUS_SCHEMA)) == [
        (None, 7, "success", 100, 2, 1, timestamp_at(7), 0),
        ("orders", 6, None, None, 5, 3, timestamp_at(2), 2),
    ]


def test_silence_alert_is_emitted_immediately_and_updated_when_loads_resume(
    spark, trial_of, output
):
    def deliver_and_collect(*rows):
        harness.deliver(rows)
        return collect_sorted_tuples(
            output.read_or_empty(spark, status.SILENCE_ALERT_SCHEMA)
        )

    harness = trial_of(status.start_silence_watch, silences=output)
    assert (
        deliver_and_collect(load(1), load(2, table=None, time=timestamp_at(360))) == []
    )
    assert deliver_and_collect(load(3, table=None, time=timestamp_at(361))) == [
        ("orders", timestamp_at(0), timestamp_at(360), None)
    ]
    harness.repeat_last_trigger()
    assert deliver_and_collect(load(4, time=timestamp_at(900))) == [
        ("orders", timestamp_at(0), timestamp_at(360), timestamp_at(900))
    ]


def test_open_incident_is_not_split_by_restart(spark, trial_of, output):
    harness = trial_of(failures.start_incidents, incidents=output)
    harness.deliver([make_failed_load(1, 0), make_failed_load(2, 30, "other")])
    harness.deliver(
        [
            make_failed_load(3, 30),
            load(4, time=timestamp_at(40)),
            make_failed_load(5, 60),
            make_failed_load(6, 90.1),
        ]
    )
    harness.repeat_last_trigger()
    assert collect_sorted_tuples(output.read(spark)) == [
        ("orders", timestamp_at(0), timestamp_at(60), 3, 30),
        ("orders", timestamp_at(90.1), timestamp_at(90.1), 1, 10),
        ("other", timestamp_at(30), timestamp_at(30), 1, 10),
    ]


def test_incident_closes_without_subsequent_failures(spark, trial_of, output):
    harness = trial_of(failures.start_incidents, incidents=output)
    harness.deliver([make_failed_load(1, 0), load(2, time=timestamp_at(31))])
    assert collect_sorted_tuples(output.read(spark, failures.INCIDENTS)) == [
        ("orders", timestamp_at(0), timestamp_at(0), 1, 10)
    ]


def test_pre_epoch_failure_appears_in_incident_and_four_sliding_windows(
    spark, storage, output
):
    event_time = utc(1969, 12, 31, 12)
    rates = storage.table("rates")
    quarantine = storage.table("aside")
    pre_epoch_load = load(
        1, status="failed", time=event_time, table_timestamp="1969-12-31-12:00:00"
    )

    def start_queries(loads, checkpoint, trigger):
        rate_queries = failures.start_failure_rates(
            loads, rates, quarantine, checkpoint, trigger
        )
        incident_query = failures.start_incidents(
            loads, output, f"{checkpoint}/incidents", trigger
        )
        return rate_queries | {"incidents": incident_query}

    StreamingJobHarness(spark, storage, LOAD_TABLE, start_queries).deliver(
        [pre_epoch_load]
    )
    assert collect_sorted_tuples(output.read(spark)) == [
        ("orders", event_time, event_time, 1, 100)
    ]
    window_starts = [
        *(utc(1969, 12, 31, 11, minute) for minute in (15, 30, 45)),
        event_time,
    ]
    assert values(rates.read(spark), "window_start") == window_starts


@pytest.mark.parametrize(
    "start",
    [
        dedup.start_load_dedup,
        rolling.start_rolling_zscore,
        status.start_silence_watch,
        failures.start_incidents,
        alerting.start_table_alerts,
        rolling.start_metric_smoothing,
        model_errors.start_error_tracking,
        status.start_table_status,
    ],
)
def test_small_batch_after_large_batch_has_bounded_write_amplification(
    spark, storage, output, start
):
    replaces_rows = start in (status.start_table_status, failures.start_incidents)

    def start_job(loads, checkpoint, trigger):
        inputs = [loads]
        options = {"part_rows": 20} if replaces_rows else {}
        if start is alerting.start_table_alerts:
            inputs.append(make_df(spark, TABLE_SETTINGS, []))
        elif start is rolling.start_metric_smoothing:
            inputs = [
                loads.selectExpr("table_name", "1d", "ingested_at").toDF(*METRICS.names)
            ]
        elif start is model_errors.start_error_tracking:
            events = loads.selectExpr("row_id", "1", "ingested_at")
            predictions = events.toDF("profile_id", "prediction", "observed_at")
            inputs = [predictions, events.toDF(*VERDICTS.names)]
        return start(*inputs, output, checkpoint, trigger, **options)

    harness = StreamingJobHarness(spark, storage, LOAD_TABLE, start_job)
    harness.deliver([make_failed_load(n, 0, f"table {n}") for n in range(1000)])
    deliver_small_batch = partial(
        harness.deliver, [make_failed_load(1000 + n, 1, f"table {n}") for n in range(5)]
    )
    assert count_rows_written(deliver_small_batch, storage.root) <= (
        160 if replaces_rows else 15
    )


def test_windows_accept_late_loads_within_allowed_lateness(
    spark, storage, trial_of, output
):
    quarantine = storage.table("set_aside")
    time_fields = {"table_timestamp": "2024-03-01-00:14:00"}
    harness = trial_of(failures.start_failure_rates, rates=output, set_aside=quarantine)
    on_time_load = load(
        3,
        time=timestamp_at(134),
        table_timestamp="2024-03-01-02:14:00",
        process_stage="raw",
    )
    harness.deliver(
        [
            make_failed_load(1, 13, **time_fields),
            load(2, time=timestamp_at(14), **time_fields),
            on_time_load,
        ]
    )
    harness.deliver(
        [
            make_failed_load(4, 134, **time_fields),
            make_failed_load(5, 135, **time_fields),
            make_failed_load(6, 135),
        ]
    )
    harness.repeat_last_trigger()
    rates = output.read(spark, failures.FAILURE_RATES).filter("process_stage IS NULL")
    assert collect_sorted_tuples(rates) == [
        (None, timestamp_at(start), 2, 1, 0.5) for start in (-45, -30, -15, 0)
    ]
    reasons = collect_sorted_tuples(
        quarantine.read(spark), "row_id", "set_aside_reason"
    )
    assert reasons == [(1, "future"), (5, "late"), (6, "untimed")]


def test_moving_average_resumes_and_corrects_point_split_across_triggers(
    spark, trial_of, output
):
    harness = trial_of(rolling.start_metric_smoothing, METRICS, points=output, span=3)
    harness.deliver([("lag", 10.0, timestamp_at(0)), ("lag", 12.0, timestamp_at(1))])
    harness.deliver(
        [
            ("lag", 30.0, timestamp_at(1)),
            ("lag", 30.0, timestamp_at(2)),
            ("lag", None, timestamp_at(3)),
        ]
    )
    harness.repeat_last_trigger()
    assert collect_sorted_tuples(output.read(spark)) == [
        ("lag", timestamp_at(0), 10.0, 10.0, False),
        ("lag", timestamp_at(1), 30.0, 20.0, True),
        ("lag", timestamp_at(2), 30.0, 25.0, False),
    ]


def test_each_json_field_and_type_pair_is_reported_once(spark, trial_of, output):
    harness = trial_of(drift.start_schema_watch, MESSAGES, notices=output)
    harness.deliver(
        [make_message(2, {"run_id": 1}), make_message(1, {"run_id": 2, "zone": None})]
    )
    harness.deliver(
        [make_message(3, {"run_id": 1, "zone": "b"}), make_message(4, {"run_id": "1"})]
    )
    harness.repeat_last_trigger()
    assert collect_sorted_tuples(
        output.read(spark), "log_offset", "member_name", "verdict"
    ) == [
        (1, "run_id", "expected"),
        (3, "zone", "unknown_member"),
        (4, "run_id", "wrong_type"),
    ]


def test_late_profile_updates_psi_for_its_event_date(spark, storage, trial_of, output):
    def make_profile(size_kb, day):
        return {"size_kb": size_kb, "observed_at": timestamp_at(days=day)}

    baseline = storage.table("baseline")
    reference_profiles = make_df(
        spark, PROFILES, [make_profile(1.0, -1), make_profile(2.0, -1)]
    )
    baseline.create(baseline_profile(reference_profiles, ["size_kb"]))
    harness = trial_of(
        drift.start_psi_watch, PROFILES, baseline=baseline, daily_psi=output
    )
    harness.deliver([make_profile(1.0, 0), make_profile(9.0, 40)])
    harness.deliver([make_profile(2.0, 0)])
    harness.repeat_last_trigger()
    stable_day, drifted_day = collect_sorted_tuples(output.read(spark, drift.DAILY_PSI))
    assert stable_day == (date(2024, 3, 1), "size_kb", 2, 0.0)
    assert drifted_day[-1] > 1


def test_predictions_and_verdicts_join_in_either_arrival_order(
    spark, storage, trial_of, output
):
    def deliver_and_collect(profile_ids, verdicts):
        reviews.append(make_df(spark, VERDICTS, verdicts))
        harness.deliver(
            [
                {"profile_id": i, "observed_at": timestamp_at(i), "prediction": 1}
                for i in profile_ids
            ]
        )
        return collect_sorted_tuples(output.read(spark, model_errors.DAILY_ERRORS))[0][
            1:
        ]

    reviews = storage.table("reviews")
    reviews.initialise(spark, VERDICTS)
    job_kwargs = {"verdicts": reviews.follow(spark, VERDICTS), "daily_errors": output}
    harness = trial_of(model_errors.start_error_tracking, PROFILES, **job_kwargs)
    assert deliver_and_collect(
        [0, 1], [(0, 0, timestamp_at(5)), (2, 0, timestamp_at(6))]
    ) == (2, 1, 1, 0, 1.0)
    harness.repeat_last_trigger()
    assert deliver_and_collect(
        [2], [(0, 1, timestamp_at(hours=48)), (1, 0, timestamp_at(2, hours=48))]
    ) == (3, 2, 1, 0, 0.5)
