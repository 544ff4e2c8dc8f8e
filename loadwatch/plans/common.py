"""The baseline period and SQL fragments shared by the plans."""

from loadwatch.functions.times import utc
from loadwatch.schemas import LOAD_RECORD, MEASURES, TEXT

# Drift plans compare data at or after this timestamp with the baseline period before it.
BASELINE_END = utc(2024, 1, 16)


def _utc_timestamp_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def _with_period_sql(table: str, time_col: str) -> str:
    return f"""SELECT * REPLACE ({_utc_timestamp_sql(time_col)} AS {time_col}),
        epoch({time_col}) >= {BASELINE_END.timestamp():.0f} AS is_current FROM {table}"""


def _parse_wire_time_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d-\d\d:\d\d:\d\d')
        AND {column} >= '0001' THEN try_strptime({column}, '%Y-%m-%d-%H:%M:%S') END"""


def _decode_field_sql(name: str) -> str:
    if LOAD_RECORD[name].dataType == TEXT:
        return f"document ->> '{name}' AS {name}"
    return f"""CASE WHEN json_type(document, '{name}') LIKE '%INT'
        THEN try_cast(document ->> '{name}' AS INTEGER) END AS {name}"""


def monitor_findings_sql(window_n: int = 10, threshold: float = 2.5) -> str:
    """Build a query that applies the failure and latest-row z-score rules to `loads`."""
    return f"""
    SELECT *, 'failed' AS anomaly_type, -9999.0::DOUBLE AS zscore FROM loads WHERE failed
    UNION ALL
    SELECT *, 'zscore', {zscore_sql("recent")} AS z FROM loads
    WINDOW in_batch AS (PARTITION BY micro_batch_id ORDER BY batch_id NULLS FIRST, row_id),
           recent AS (in_batch ROWS {window_n - 1} PRECEDING)
    QUALIFY lead(row_id) OVER in_batch IS NULL AND round(abs(z), 9) >= {threshold}"""


def deviation_sql(window: str) -> str:
    """Build SQL for the population stddev of row count `x` over a named window, from exact sums."""
    n = f"count(x) OVER {window}"
    total = f"sum(x) OVER {window}"
    return f"sqrt({n} * sum(x * x) OVER {window} - {total} * {total}) / {n}"


def zscore_sql(window: str) -> str:
    """Build SQL for the z-score of `x` over a named window.

    The score is null if the window has zero variance or contains a null.
    """
    n = f"count(x) OVER {window}"
    return f"""CASE WHEN {n} = count(*) OVER {window}
        THEN ({n} * x - sum(x) OVER {window}) / {n} / nullif({deviation_sql(window)}, 0) END"""


def sent_times_sql(table: str) -> str:
    """Build the recursive `sent_times` CTE of `alert_time` values that pass an hourly throttle."""
    return f"""sent_times(sent_at) AS (
        SELECT min(alert_time) FROM {table}
        UNION ALL
        SELECT (SELECT min(alert_time) FROM {table} WHERE alert_time >= sent_at + INTERVAL 1 HOUR)
        FROM sent_times WHERE sent_at IS NOT NULL)"""


LOADS_CTE = f"""loads AS (
    SELECT *, source_record_count::HUGEINT AS x,
        coalesce(process_status = 'failed', false) AS failed,
        coalesce(process_status = 'success', false) AS succeeded,
        {_parse_wire_time_sql("table_timestamp")} AS table_time,
        {_parse_wire_time_sql("load_timestamp")} AS load_time,
        {_parse_wire_time_sql("batch_start_timestamp")} AS start_time,
        {_parse_wire_time_sql("batch_end_timestamp")} AS end_time
    FROM ({_with_period_sql("table_batches", "ingested_at")}))"""

ANOMALIES_CTE = f"""{LOADS_CTE}, anomalies AS (
    SELECT * REPLACE (
        coalesce(process_status, 'unknown') AS process_status,
        coalesce(table_name, 'unknown') AS table_name,
        coalesce(load_timestamp, '') AS load_timestamp)
    FROM ({monitor_findings_sql()}))"""

MESSAGES_CTE = f"""messages AS (
    SELECT *, try(decode(payload)) AS body, CASE WHEN json_valid(body) THEN body END AS parsable,
        CASE WHEN json_type(parsable) = 'OBJECT' THEN parsable END AS document
    FROM ({_with_period_sql("load_messages", "broker_time")}))"""

RECORDS_CTE = f"""{MESSAGES_CTE}, records AS (
    SELECT *, {", ".join(map(_decode_field_sql, LOAD_RECORD.names))} FROM messages)"""

MEMBERS_CTE = f"""{MESSAGES_CTE}, members AS (
    SELECT *, CASE json_type(document, '/' || member_name)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS member_type
    FROM (SELECT *, unnest(json_keys(document)) AS member_name FROM messages))"""

PROFILES_CTE = f"profiles AS ({_with_period_sql('load_features', 'observed_at')})"

READINGS_CTE = f"""{PROFILES_CTE}, readings AS (
    SELECT * EXCLUDE (raw), CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (SELECT profile_id, table_name, observed_at, is_current,
        unnest({list(MEASURES)}) AS feature, unnest([{", ".join(MEASURES)}]) AS raw
        FROM profiles))"""

LABELS_CTE = """labels AS (
    SELECT profile_id, last(is_bad ORDER BY reviewed_at, is_bad) AS label
    FROM load_reviews WHERE is_bad IN (0, 1) GROUP BY profile_id)"""

METRIC_LOG_CTE = f"metric_log AS ({_with_period_sql('system_metrics', 'recorded_at')})"
