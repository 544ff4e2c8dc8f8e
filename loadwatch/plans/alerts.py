"""Plans that generate alerts from anomalies."""

from pyspark.sql import DataFrame, SparkSession

from loadwatch.jobs.alerting import AlertTables, send_alerts
from loadwatch.operators import alerts
from loadwatch.operators.anomalies import detect_anomalies
from loadwatch.plans.common import (
    ANOMALIES_CTE,
    LOADS_CTE,
    RECORDS_CTE,
    sent_times_sql,
    zscore_sql,
)
from loadwatch.schemas import ALERTS
from loadwatch.session import materialize
from loadwatch.sources.catalog import read_input
from loadwatch.sources.replay import Replay
from loadwatch.sources.tables import Storage
from loadwatch.sources.topics import FolderTopic
from loadwatch.streaming.alerting import TABLE_ALERTS, start_table_alerts
from loadwatch.streaming.chain import AlertPipeline
from loadwatch.streaming.triggers import AVAILABLE_NOW

_DIGESTS = f"""{ANOMALIES_CTE}, digests AS (
    SELECT micro_batch_id, alert_time, count(*) AS anomaly_count,
        string_agg(DISTINCT anomaly_type, ',' ORDER BY anomaly_type) AS anomaly_types
    FROM anomalies
    JOIN (SELECT micro_batch_id, max(ingested_at) AS alert_time FROM loads GROUP BY ALL)
        USING (micro_batch_id)
    GROUP BY ALL)"""


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one alert digest for each micro-batch with anomalies, without throttling."""
    loads = read_input(spark, data_dir, "table_batches")
    digests = alerts.build_alert_digest(detect_anomalies(loads), loads)
    table = Storage.scratch(spark, "digests").table("alerts")
    table.append(digests)
    return table.read(
        spark, digests.drop("failed_count", "isolated_count", "zscore").schema
    )


ALERT_DIGEST_SQL = f"""
WITH {_DIGESTS}
SELECT *, if(anomaly_types LIKE 'failed%', 'high', 'medium') AS severity,
    '{alerts.INSTANT_SUBJECT}' AS subject, printf('{alerts.BODY}', anomaly_count) AS body
FROM digests
"""


def hourly_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log with hourly throttling. Sent alerts get an outbox row and CSV report."""
    loads = read_input(spark, data_dir, "table_batches")
    tables = AlertTables.within(Storage.scratch(spark, "hourly-alerts"))
    send_alerts(materialize(detect_anomalies(loads)), tables, loads=loads)
    alert_log = tables.log.read_or_empty(spark, ALERTS)
    return alert_log.select(
        "micro_batch_id", "alert_time", "anomaly_count", "sent", "subject"
    )


HOURLY_ALERT_REPORT_SQL = f"""
WITH RECURSIVE {_DIGESTS}, {sent_times_sql("digests")}
SELECT micro_batch_id, alert_time, anomaly_count,
    sent_at IS NOT NULL
        AND micro_batch_id = min(micro_batch_id) OVER (PARTITION BY alert_time) AS sent,
    if(sent, printf('{alerts.HOURLY_SUBJECT}', strftime(alert_time, '%Y-%m-%d %H:%M')), NULL)
        AS subject
FROM digests LEFT JOIN sent_times ON sent_at = alert_time
"""


def messages_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, monitoring and alerting on the topic with a restart; return the alert log."""
    replay = Replay(read_input(spark, data_dir, "load_messages"), "broker_time", 2)
    storage = Storage.scratch(spark, "chain")
    pipeline = AlertPipeline(
        FolderTopic(replay.feed.path), storage, "earliest", with_reports=False
    )
    for _ in replay:
        pipeline.catch_up(spark, replay.is_complete)
    alert_log = pipeline.alerts.log.read_or_empty(spark, ALERTS)
    return alert_log.select("alert_time", "failed_count", "zscore", "sent")


MESSAGES_TO_ALERTS_SQL = f"""
WITH RECURSIVE {RECORDS_CTE}, loads AS (
    SELECT *, source_record_count::HUGEINT AS x,
        time_bucket(INTERVAL 30 SECOND, broker_time) + INTERVAL 30 SECOND AS alert_time
    FROM records
), latest AS (
    SELECT alert_time, {zscore_sql("recent")} AS z,
        count(*) FILTER (process_status = 'failed') OVER in_batch AS failed_count
    FROM loads
    WINDOW in_batch AS (
               PARTITION BY alert_time ORDER BY batch_id NULLS FIRST, topic_partition, log_offset),
           recent AS (in_batch ROWS 9 PRECEDING)
    QUALIFY lead(log_offset) OVER in_batch IS NULL
), raised AS MATERIALIZED (
    SELECT alert_time, failed_count, if(round(abs(z), 9) >= 2.5, z, NULL) AS zscore
    FROM latest WHERE failed_count > 0 OR zscore IS NOT NULL
), {sent_times_sql("raised")}
SELECT raised.*, sent_at IS NOT NULL AS sent
FROM raised LEFT JOIN sent_times ON sent_at = alert_time
"""


def alert_backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly failure reports, carrying throttled failures over to the next report."""
    return alerts.build_backlog_reports(read_input(spark, data_dir, "table_batches"))


ALERT_BACKLOG_REPORT_SQL = f"""
WITH RECURSIVE {LOADS_CTE},
    failures AS MATERIALIZED (SELECT table_name, ingested_at AS alert_time FROM loads WHERE failed),
    {sent_times_sql("failures")}
SELECT sent_at AS report_time, count(*) AS failure_count,
    count(*) FILTER (alert_time IS DISTINCT FROM sent_at) AS carried_count,
    count(DISTINCT table_name) AS table_count, min(alert_time) AS oldest_failure
FROM failures ASOF LEFT JOIN sent_times ON alert_time <= sent_at GROUP BY sent_at
"""


def alert_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream failure alerts per upstream table, limited to one per hour in hourly email mode."""
    storage = Storage.scratch(spark, "table-alerts")
    table = storage.table("alerts")
    checkpoint = storage.checkpoint("alerts")
    settings = read_input(spark, data_dir, "monitor_settings")
    history = read_input(spark, data_dir, "table_batches")
    load_statuses = history.select("ingested_at", "table_name", "process_status")
    for loads in Replay(load_statuses, "ingested_at"):
        start_table_alerts(
            loads, settings, table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    return table.read_or_empty(spark, TABLE_ALERTS)


ALERT_THROTTLE_STREAM_SQL = f"""
WITH RECURSIVE {LOADS_CTE}, raised AS MATERIALIZED (
    SELECT table_name, ingested_at AS alert_time, count(*) AS failure_count
    FROM loads WHERE failed GROUP BY ALL
), sent_times(sender, sent_at) AS (
    SELECT table_name, min(alert_time) FROM raised GROUP BY ALL
    UNION ALL
    SELECT sender, min(alert_time) FROM sent_times JOIN raised
        ON table_name IS NOT DISTINCT FROM sender AND alert_time >= sent_at + INTERVAL 1 HOUR
    GROUP BY sender)
SELECT raised.*, sent_at IS NOT NULL OR lower(coalesce(email_mode, 'hourly')) <> 'hourly' AS sent
FROM raised LEFT JOIN monitor_settings USING (table_name)
LEFT JOIN sent_times ON table_name IS NOT DISTINCT FROM sender AND alert_time = sent_at
"""
