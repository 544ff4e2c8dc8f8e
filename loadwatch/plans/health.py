"""Plans that report on the reliability and timeliness of upstream tables."""

from pyspark.sql import DataFrame, SparkSession

from loadwatch.functions.evaluation import prevent_pushdown
from loadwatch.functions.loads import load_duration
from loadwatch.functions.times import parse_wire_time, utc_date
from loadwatch.operators import gaps, health, sketches, table_rules
from loadwatch.operators.records import with_event_time
from loadwatch.plans.common import LOADS_CTE
from loadwatch.schemas import BY_TABLE, ROW_COUNT
from loadwatch.sources.catalog import read_input
from loadwatch.sources.replay import Replay
from loadwatch.sources.tables import Storage
from loadwatch.streaming import failures, status
from loadwatch.streaming.progress import supervise_jobs
from loadwatch.streaming.triggers import AVAILABLE_NOW

_OUTCOME_COLUMNS = ("ingested_at", "table_name", "process_status", ROW_COUNT)


def table_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loads, failures, corrupt counts and volume over a cube of table and day."""
    return health.health_rollup(_read_loads(spark, data_dir))


TABLE_HEALTH_ROLLUP_SQL = f"""
WITH {LOADS_CTE}
SELECT ['table_day', 'table', 'day', 'all'][grouping(table_name, load_date) + 1] AS rollup_level,
    table_name, load_date, count(*) AS load_count, count(*) FILTER (failed) AS failed_count,
    failed_count / load_count AS failure_rate, count(*) FILTER (x < 0) AS corrupt_count,
    count(DISTINCT batch_id) AS distinct_batches,
    coalesce(sum(x) FILTER (succeeded AND x >= 0), 0)::BIGINT AS loaded_records
FROM (SELECT *, ingested_at::DATE AS load_date FROM loads)
GROUP BY CUBE (table_name, load_date) HAVING count(*) > 0
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed loads per table and their time to recovery."""
    return health.failure_streaks(_read_loads(spark, data_dir))


FAILURE_STREAKS_SQL = f"""
WITH {LOADS_CTE}, outcomes AS (
    SELECT *, count(*) FILTER (succeeded) OVER by_arrival AS successes,
        lead(ingested_at) OVER by_arrival AS next_at
    FROM loads WHERE failed OR succeeded
    WINDOW by_arrival AS (PARTITION BY table_name ORDER BY row_id))
SELECT min(row_id) AS first_row_id, table_name, max(row_id) AS last_row_id, count(*) AS failures,
    first(ingested_at ORDER BY row_id) AS started_at, last(next_at ORDER BY row_id) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds
FROM outcomes WHERE failed GROUP BY table_name, successes
"""


def top_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent failure causes for each upstream table."""
    return health.top_error_causes(_read_loads(spark, data_dir))


TOP_ERROR_CAUSES_SQL = f"""
WITH {LOADS_CTE}, masked AS (
    SELECT *, translate(regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS first_line
    FROM loads WHERE failed
), causes AS (
    SELECT table_name, coalesce(nullif(trim(first_line, ' '), ''), 'unknown') AS cause,
        count(*) AS failures, max(ingested_at) AS last_seen
    FROM masked GROUP BY ALL)
SELECT table_name,
    row_number() OVER (per_table ORDER BY failures DESC, cause)::INTEGER AS cause_rank,
    cause, failures, failures / sum(failures) OVER per_table AS failure_share, last_seen
FROM causes WINDOW per_table AS (PARTITION BY table_name) QUALIFY cause_rank <= 3
"""


def missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of clock hours in which an upstream table had no loads."""
    gaps_df = gaps.find_missing_intervals(
        with_event_time(_read_loads(spark, data_dir)), "event_time", BY_TABLE
    )
    return gaps_df.withColumnRenamed("missing_intervals", "missing_hours")


MISSING_LOADS_SQL = f"""
WITH {LOADS_CTE}, hours AS (
    SELECT DISTINCT table_name, date_trunc('hour', table_time) AS gap_end
    FROM loads WHERE table_time IS NOT NULL)
SELECT table_name,
    lag(gap_end) OVER (PARTITION BY table_name ORDER BY gap_end) + INTERVAL 1 HOUR AS gap_start,
    gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM hours QUALIFY missing_hours > 0
"""


def overdue_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each configured table's freshness, flagging overdue and never-loaded tables."""
    settings = read_input(spark, data_dir, "monitor_settings")
    return table_rules.table_freshness(_read_loads(spark, data_dir), settings)


OVERDUE_TABLES_SQL = f"""
WITH {LOADS_CTE}, successes AS (
    SELECT table_name, max(load_time) AS last_success,
        date_diff('second', last_success, max(clock)) AS age_seconds
    FROM (SELECT *, date_trunc('second', max(ingested_at) OVER ()) AS clock FROM loads)
    WHERE succeeded AND load_time <= clock GROUP BY table_name)
SELECT table_name, last_success, age_seconds,
    CASE WHEN last_success IS NULL THEN 'never_loaded'
         WHEN coalesce(expected_every_minutes, 0) < 1 THEN 'unscheduled'
         WHEN age_seconds > expected_every_minutes::BIGINT * 60 THEN 'overdue'
         ELSE 'fresh' END AS freshness
FROM monitor_settings LEFT JOIN successes USING (table_name)
"""


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion lag statistics and counts of late-arriving load records."""
    return health.daily_ingest_lag(_read_loads(spark, data_dir))


INGEST_LAG_DAILY_SQL = f"""
WITH {LOADS_CTE}, lags AS (
    SELECT ingested_at::DATE AS ingest_date,
        (epoch_us(ingested_at) - epoch_us(end_time)) / 1e6 AS seconds,
        if(seconds >= 0, seconds, NULL) AS delay
    FROM loads)
SELECT ingest_date, count(*) - count(seconds) AS untimed_rows,
    count(*) FILTER (seconds < 0) AS early_rows, count(delay) AS timed_rows,
    count(*) FILTER (delay > 3600) AS late_rows, quantile_cont(delay, 0.5) AS p50_lag,
    quantile_cont(delay, 0.99) AS p99_lag, max(delay) AS max_lag
FROM lags GROUP BY ingest_date
"""


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling seven-day load duration percentiles per table from stored daily sketches."""
    durations = _read_loads(spark, data_dir).select(
        "table_name",
        utc_date(parse_wire_time("batch_end_timestamp")).alias("end_date"),
        prevent_pushdown(load_duration()).alias("seconds"),
    )
    daily_sketches = _write_and_read_back(
        sketches.quantile_summaries(durations, "seconds", [*BY_TABLE, "end_date"])
    )
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    rolling_quantiles = sketches.trailing_quantiles(
        daily_sketches, BY_TABLE, "end_date", 7, quantiles
    )
    return rolling_quantiles.withColumnRenamed("row_count", "load_count")


def distinct_loads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct load and active table counts from stored sketches."""
    dated_df = _read_loads(spark, data_dir).withColumn(
        "ingest_date", utc_date("ingested_at")
    )
    distinct_cols = {"loads": "batch_id", "tables": "table_name"}
    daily_sketches = _write_and_read_back(
        sketches.distinct_summaries(dated_df, "ingest_date", distinct_cols)
    )
    return sketches.distinct_to_date(daily_sketches, "ingest_date", list(distinct_cols))


def table_status_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each table's latest load, last success and subsequent failure count from a stream."""
    storage = Storage.scratch(spark, "table-status")
    sink = storage.table("status")
    checkpoint = storage.checkpoint("status")
    for loads in Replay(
        _read_loads(spark, data_dir).select("row_id", *_OUTCOME_COLUMNS), "row_id"
    ):
        status.start_table_status(
            loads, sink, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    return sink.read_or_empty(spark, status.TABLE_STATUS_SCHEMA)


TABLE_STATUS_UPSERT_STREAM_SQL = f"""
WITH {LOADS_CTE}, marked AS (
    SELECT *, max(row_id) FILTER (succeeded) OVER (PARTITION BY table_name) AS success_row
    FROM loads)
SELECT table_name, max(row_id) AS last_row_id, last(process_status ORDER BY row_id) AS last_status,
    last(source_record_count ORDER BY row_id) AS last_count, count(*) AS load_count,
    count(*) FILTER (failed) AS failed_count,
    max(ingested_at) FILTER (row_id = success_row) AS last_success_at,
    count(*) FILTER (failed AND coalesce(row_id > success_row, true)) AS failures_since_success
FROM marked GROUP BY table_name
"""


def silent_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an upstream table sends no records for more than six hours."""
    storage = Storage.scratch(spark, "silences")
    sink = storage.table("silences")
    checkpoint = storage.checkpoint("silences")
    for loads in Replay(
        _read_loads(spark, data_dir).select("table_name", "ingested_at"), "ingested_at"
    ):
        status.start_silence_watch(
            loads, sink, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    return sink.read_or_empty(spark, status.SILENCE_ALERT_SCHEMA)


SILENT_TABLE_STREAM_SQL = f"""
WITH {LOADS_CTE}, seen AS (SELECT DISTINCT table_name, ingested_at AS last_seen FROM loads)
SELECT table_name, last_seen, last_seen + INTERVAL 6 HOUR AS alert_time,
    lead(last_seen) OVER (PARTITION BY table_name ORDER BY last_seen) AS resumed_at
FROM seen
QUALIFY table_name IS NOT NULL AND coalesce(resumed_at, max(last_seen) OVER ()) > alert_time
"""


def failure_rate_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per processing stage in one-hour windows with a 15-minute slide."""
    storage = Storage.scratch(spark, "failure-rates")
    rates_table = storage.table("rates")
    excluded_table = storage.table("set_aside")
    checkpoint = storage.checkpoint("rates")
    history = _read_loads(spark, data_dir).select(
        "row_id", "ingested_at", "table_timestamp", "process_stage", "process_status"
    )
    for loads in Replay(history, "ingested_at"):
        queries = failures.start_failure_rates(
            loads, rates_table, excluded_table, checkpoint, AVAILABLE_NOW
        )
        supervise_jobs(spark, queries)
    return rates_table.read_or_empty(spark, failures.FAILURE_RATES)


FAILURE_RATE_WINDOW_STREAM_SQL = f"""
WITH {LOADS_CTE}, windowed AS (
    SELECT process_stage, failed,
        time_bucket(INTERVAL 15 MINUTE, table_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM loads WHERE table_time BETWEEN ingested_at - INTERVAL 2 HOUR AND ingested_at)
SELECT process_stage, window_start, count(*) AS load_count,
    count(*) FILTER (failed) AS failed_count, failed_count / load_count AS failure_rate
FROM windowed GROUP BY process_stage, window_start
"""


def failure_incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each table's failures into incidents so that each outage is reported once."""
    storage = Storage.scratch(spark, "incidents")
    sink = storage.table("incidents")
    checkpoint = storage.checkpoint("incidents")
    for loads in Replay(
        _read_loads(spark, data_dir).select(*_OUTCOME_COLUMNS), "ingested_at"
    ):
        failures.start_incidents(
            loads, sink, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    return sink.read_or_empty(spark, failures.INCIDENTS)


FAILURE_INCIDENT_STREAM_SQL = f"""
WITH {LOADS_CTE}, failures AS (
    SELECT *, ingested_at > lag(ingested_at) OVER (PARTITION BY table_name ORDER BY ingested_at)
        + INTERVAL 30 MINUTE AS after_calm
    FROM loads WHERE failed
), numbered AS (
    SELECT *, count(*) FILTER (after_calm) OVER (PARTITION BY table_name ORDER BY ingested_at)
        AS incident
    FROM failures)
SELECT table_name, min(ingested_at) AS first_failure, max(ingested_at) AS last_failure,
    count(*) AS failure_count, coalesce(sum(x) FILTER (x >= 0), 0)::BIGINT AS records_affected
FROM numbered GROUP BY table_name, incident
"""


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "table_batches")


def _write_and_read_back(summaries: DataFrame) -> DataFrame:
    table = Storage.scratch(summaries.sparkSession, "summaries").table("daily")
    table.append(summaries)
    return table.read(summaries.sparkSession, summaries.schema)
