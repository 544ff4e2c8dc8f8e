from datetime import timedelta
from random import Random

import pytest

from loadwatch.operators.alerts import (
    build_alert_digest,
    build_backlog_reports,
    throttle_digests,
)
from loadwatch.operators.throttle import throttle_alerts
from loadwatch.schemas import ANOMALIES
from tests.support import (
    timestamp_at,
    make_df,
    load,
    make_loads_df,
    collect_sorted_tuples,
    values,
)


def test_throttle_interval_starts_at_last_sent_alert(spark):
    minutes = [0, 30, 59.99, 60, 105, 130, 185, 190]
    alerts_df = make_df(
        spark, "alert_time timestamp", [(timestamp_at(m),) for m in minutes]
    )
    sent_df = throttle_alerts(alerts_df).filter("sent")
    assert values(sent_df, "alert_time") == [
        timestamp_at(0),
        timestamp_at(60),
        timestamp_at(130),
        timestamp_at(190),
    ]
    assert all(values(throttle_alerts(alerts_df, min_gap=timedelta(0)), "sent"))


@pytest.mark.parametrize("task_limit", [1, 1000])
def test_throttling_is_consistent_for_short_and_long_histories(spark, task_limit):
    rng = Random(3)
    rows = [
        (rng.choice(["a", "b", None]), timestamp_at(20 * rng.randrange(20)), i)
        for i in range(70)
    ]
    last_sent = {
        "a": timestamp_at(-20),
        None: timestamp_at(100),
        "gone": timestamp_at(0),
    }
    alerts_df = make_df(spark, "name string, alert_time timestamp, id int", rows)
    last_sent_df = make_df(
        spark, "name string, alert_time timestamp", last_sent.items()
    )
    throttled_df = throttle_alerts(
        alerts_df, ["name"], timedelta(hours=1), ["id"], last_sent_df, task_limit
    )

    expected = {}
    for name, time, alert_id in sorted(rows, key=lambda row: row[1:]):
        expected[alert_id] = name not in last_sent or time - last_sent[
            name
        ] >= timedelta(hours=1)
        if expected[alert_id]:
            last_sent[name] = time
    assert collect_sorted_tuples(throttled_df, "id", "sent") == sorted(expected.items())


def test_digest_formats_message_and_uses_highest_severity(spark):
    anomalies = [
        (1, "failed"),
        (1, "zscore"),
        (2, "zscore"),
        (2, "iso_forest"),
        (3, "iso_forest"),
    ]
    rows = [
        {
            "micro_batch_id": n,
            "ingested_at": timestamp_at(40.9 * n),
            "anomaly_type": anomaly_type,
            "zscore": 3.0,
        }
        for n, anomaly_type in anomalies
    ]
    alerts_df = throttle_digests(build_alert_digest(make_df(spark, ANOMALIES, rows)))
    assert collect_sorted_tuples(
        alerts_df, "micro_batch_id", "anomaly_types", "severity", "subject"
    ) == [
        (1, "failed,zscore", "high", "🚨 Hourly Anomaly Report (2024-03-01 00:40 UTC)"),
        (2, "iso_forest,zscore", "medium", None),
        (3, "iso_forest", "low", "🚨 Hourly Anomaly Report (2024-03-01 02:02 UTC)"),
    ]
    assert values(alerts_df, "body")[0].splitlines()[1] == "Total anomalies: 1"


def test_throttled_failures_are_included_in_next_report(spark):
    failures = [
        load(i, status="failed", time=timestamp_at(m))
        for i, m in enumerate([0, 10, 10, 60, 70])
    ]
    assert collect_sorted_tuples(
        build_backlog_reports(make_loads_df(spark, failures))
    ) == [
        (None, 1, 1, 1, timestamp_at(70)),
        (timestamp_at(0), 1, 0, 1, timestamp_at(0)),
        (timestamp_at(60), 3, 2, 1, timestamp_at(10)),
    ]
