"""Plans for the monitor and its anomaly log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch import schemas
from loadwatch.functions.stats import meets_threshold
from loadwatch.jobs.anomaly_log import DAILY_LOG_SCHEMA, backfill_anomalies
from loadwatch.operators import anomalies, table_rules, zscores
from loadwatch.operators.periods import split_at
from loadwatch.plans.common import (
    ANOMALIES_CTE,
    BASELINE_END,
    LOADS_CTE,
    deviation_sql,
    monitor_findings_sql,
    zscore_sql,
)
from loadwatch.schemas import BY_MICRO_BATCH, ROW_COUNT
from loadwatch.settings import MonitorSettings
from loadwatch.sources.catalog import read_input
from loadwatch.sources.csv_reports import read_csv_report, write_csv_report
from loadwatch.sources.replay import Replay
from loadwatch.sources.tables import Storage
from loadwatch.streaming.monitor import DEFAULT_WAIT, start_monitor
from loadwatch.streaming.triggers import AVAILABLE_NOW

MONITOR_ORDER = ("batch_id", "row_id")
BACKFILL_DAYS = (date(2024, 1, 10), date(2024, 1, 19))
BACKFILL_SETTINGS = MonitorSettings(window_n=20, z_threshold=2.25)
SWEPT_WINDOWS = [10, 15, 25]
SWEPT_THRESHOLDS = [2.25, 2.5, 2.75, 3.5]

_LOG_KEY = ("row_id", "anomaly_type", "micro_batch_id")


def monitor_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failed loads and abnormal row counts over the full history in batch mode."""
    detected = anomalies.detect_anomalies(read_input(spark, data_dir, "table_batches"))
    return detected.select(*_LOG_KEY, *anomalies.MONITORED_FIELDS, "zscore")


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming monitor with default settings and return its anomaly log."""
    log = _replay_through_monitor(spark, data_dir, MonitorSettings())
    return log.select(*_LOG_KEY, *anomalies.MONITORED_FIELDS, "zscore")


MONITOR_BATCH_SQL = MONITOR_STREAM_SQL = f"""
WITH {ANOMALIES_CTE}
SELECT row_id, anomaly_type, micro_batch_id, batch_id, process_status, source_record_count,
    table_name, load_timestamp, zscore
FROM anomalies
"""


def monitor_forest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming monitor's anomaly log with per-micro-batch isolation forests enabled."""
    log = _replay_through_monitor(spark, data_dir, MonitorSettings(enable_forest=True))
    return log.select(*_LOG_KEY, "batch_id", ROW_COUNT, "zscore", "iso_pred")


def micro_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score statistics that explain the flag on each micro-batch's latest row."""
    loads = read_input(spark, data_dir, "table_batches")
    defaults = MonitorSettings()
    scored = zscores.window_moments(
        loads, ROW_COUNT, BY_MICRO_BATCH, MONITOR_ORDER, defaults.window_n
    )
    return scored.select(
        "micro_batch_id",
        "row_id",
        ROW_COUNT,
        "window_rows",
        F.col("mean").alias("mean_count"),
        "deviation",
        "zscore",
        meets_threshold(F.abs("zscore"), defaults.z_threshold).alias("flagged"),
    )


MICRO_BATCH_SCORES_SQL = f"""
WITH {LOADS_CTE}, latest AS (
    SELECT micro_batch_id, row_id, source_record_count, count(*) OVER recent AS n,
        count(x) OVER recent = n AS complete, avg(x) OVER recent AS mean,
        {deviation_sql("recent")} AS spread, {zscore_sql("recent")} AS z
    FROM loads
    WINDOW in_batch AS (PARTITION BY micro_batch_id ORDER BY batch_id NULLS FIRST, row_id),
           recent AS (in_batch ROWS 9 PRECEDING)
    QUALIFY lead(row_id) OVER in_batch IS NULL)
SELECT micro_batch_id, row_id, source_record_count, n::INTEGER AS window_rows,
    if(complete, mean, NULL) AS mean_count,
    if(complete, if(spread = 0, 1, spread), NULL) AS deviation,
    if(complete, coalesce(z, 0), NULL) AS zscore,
    coalesce(round(abs(z), 9) >= 2.5, false) AS flagged
FROM latest
"""


def monitor_table_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failed loads and rolling z-score anomalies using per-table settings."""
    loads = read_input(spark, data_dir, "table_batches")
    return table_rules.apply_table_rules(
        loads, read_input(spark, data_dir, "monitor_settings")
    )


MONITOR_TABLE_SETTINGS_SQL = f"""
WITH {LOADS_CTE}, watched AS (
    SELECT row_id, table_name, x, failed, if(s.window_n > 0, s.window_n, 10) AS window_n,
        if(s.z_threshold > 0 AND NOT isnan(s.z_threshold), s.z_threshold, 2.5) AS z_threshold
    FROM loads LEFT JOIN monitor_settings s USING (table_name)
    WHERE lower(coalesce(enable_rules, 'true')) = 'true')
SELECT row_id, 'zscore' AS anomaly_type, table_name, {zscore_sql("recent")} AS zscore,
    window_n, z_threshold
FROM watched WINDOW recent AS (PARTITION BY table_name ORDER BY row_id ROWS window_n - 1 PRECEDING)
QUALIFY round(abs(zscore), 9) >= z_threshold
UNION ALL
SELECT row_id, 'failed', table_name, NULL, window_n, z_threshold FROM watched WHERE failed
"""


def zscore_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per window size and threshold, over all rows and over latest rows only."""
    loads = read_input(spark, data_dir, "table_batches")
    return zscores.zscore_sweep(
        loads, ROW_COUNT, BY_MICRO_BATCH, MONITOR_ORDER, SWEPT_WINDOWS, SWEPT_THRESHOLDS
    )


ZSCORE_SETTING_SWEEP_SQL = f"""
WITH {LOADS_CTE}, grid AS (
    SELECT *, unnest({SWEPT_THRESHOLDS})::DOUBLE AS z_threshold
    FROM (SELECT unnest({SWEPT_WINDOWS}) AS window_n)
), scored AS (
    SELECT window_n, round(abs({zscore_sql("recent")}), 9) AS distance,
        lead(row_id) OVER in_batch IS NULL AS is_last, bool_or(x IS NULL) OVER recent AS blocked
    FROM (SELECT *, unnest({SWEPT_WINDOWS}) AS window_n FROM loads)
    WINDOW in_batch AS (
               PARTITION BY window_n, micro_batch_id ORDER BY batch_id NULLS FIRST, row_id),
           recent AS (in_batch ROWS window_n - 1 PRECEDING))
SELECT window_n, z_threshold, count(*) FILTER (distance >= z_threshold) AS all_row_hits,
    count(*) FILTER (is_last AND distance >= z_threshold) AS latest_row_hits,
    count(*) FILTER (is_last AND blocked) AS blocked_batches
FROM grid LEFT JOIN scored USING (window_n) GROUP BY ALL
"""


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monitor's anomalies by day, upstream table and detector, with totals."""
    loads = read_input(spark, data_dir, "table_batches")
    return anomalies.anomaly_counts(anomalies.detect_anomalies(loads))


ANOMALY_COUNTS_SQL = f"""
WITH {ANOMALIES_CTE}, counts AS (
    SELECT ingested_at::DATE AS anomaly_date, table_name, anomaly_type, count(*) AS anomaly_count
    FROM anomalies GROUP BY ALL)
SELECT *, sum(anomaly_count) OVER (PARTITION BY anomaly_date, table_name)::BIGINT AS table_total,
    sum(anomaly_count) OVER (PARTITION BY anomaly_date)::BIGINT AS day_total
FROM counts
"""


def anomaly_log_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full anomaly log after a second append adds two columns (schema evolution)."""
    log = Storage.scratch(spark, "widened-log").table("anomalies")
    baseline, current = split_at(
        _failure_anomalies(spark, data_dir), "ingested_at", BASELINE_END
    )
    initial_columns = [
        "row_id",
        "batch_id",
        "table_name",
        ROW_COUNT,
        "anomaly_type",
        "zscore",
    ]
    evolved_columns = [*initial_columns, "process_stage", "error_message"]
    log.append_once(baseline.select(initial_columns), "failures", version=0)
    log.append_once(current.select(evolved_columns), "failures", version=1)
    return log.read(spark).select(evolved_columns)


ANOMALY_LOG_NEW_COLUMNS_SQL = f"""
WITH {LOADS_CTE}
SELECT row_id, batch_id, coalesce(table_name, 'unknown') AS table_name, source_record_count,
    'failed' AS anomaly_type, -9999.0::DOUBLE AS zscore,
    if(is_current, process_stage, NULL) AS process_stage,
    if(is_current, error_message, NULL) AS error_message
FROM loads WHERE failed
"""


def anomaly_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly log after a ten-day backfill with a longer window and lower threshold."""
    loads = read_input(spark, data_dir, "table_batches")
    log = Storage.scratch(spark, "backfill").table("anomalies")
    backfill_anomalies(loads, log)
    backfill_anomalies(loads, log, BACKFILL_SETTINGS, *BACKFILL_DAYS)
    return log.read_or_empty(spark, DAILY_LOG_SCHEMA).select(
        *_LOG_KEY, "zscore", "window_n"
    )


ANOMALY_LOG_BACKFILL_SQL = f"""
WITH {LOADS_CTE}, runs AS (
    SELECT micro_batch_id,
        if(max(ingested_at)::DATE BETWEEN '2024-01-10' AND '2024-01-19', 20, 10) AS window_n
    FROM loads GROUP BY micro_batch_id
), found AS (
    SELECT *, 10 AS window_n FROM ({monitor_findings_sql(10, 2.5)})
    UNION ALL
    SELECT *, 20 FROM ({monitor_findings_sql(20, 2.25)}))
SELECT row_id, anomaly_type, micro_batch_id, zscore, window_n
FROM found JOIN runs USING (micro_batch_id, window_n)
"""


def anomaly_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all failed loads with their full error messages to CSV and read the report back."""
    path = Storage.scratch(spark, "csv-export").path("failed_loads")
    report = _failure_anomalies(spark, data_dir).select(
        "row_id", *anomalies.MONITORED_FIELDS, "anomaly_type", "zscore", "error_message"
    )
    write_csv_report(report, path)
    return read_csv_report(spark, path, report.schema)


ANOMALY_CSV_EXPORT_SQL = f"""
WITH {LOADS_CTE}
SELECT row_id, nullif(batch_id, '') AS batch_id, process_status, source_record_count,
    nullif(coalesce(table_name, 'unknown'), '') AS table_name,
    nullif(load_timestamp, '') AS load_timestamp, 'failed' AS anomaly_type,
    -9999.0::DOUBLE AS zscore, nullif(error_message, '') AS error_message
FROM loads WHERE failed
"""


def _failure_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    failures = anomalies.failed_loads(read_input(spark, data_dir, "table_batches"))
    return anomalies.normalise_anomalies(anomalies.tag_anomalies(failures, "failed"))


def _replay_through_monitor(
    spark: SparkSession, data_dir: str, settings: MonitorSettings
) -> DataFrame:
    storage = Storage.scratch(spark, "monitor")
    log = storage.table("anomalies")
    outbox = storage.table("handover")
    checkpoint = storage.checkpoint("monitor")
    history = anomalies.select_monitored_columns(
        read_input(spark, data_dir, "table_batches")
    )
    # Split by arrival order so the restart occurs at an arbitrary point, usually mid-micro-batch.
    replay = Replay(history, "row_id", 2)
    for loads in replay:
        max_wait = timedelta(0) if replay.is_complete else DEFAULT_WAIT
        start_monitor(
            loads,
            replay.feed,
            log,
            checkpoint,
            AVAILABLE_NOW,
            settings,
            outbox,
            max_wait,
        ).awaitTermination()
    return log.read_or_empty(spark, schemas.ANOMALIES)
