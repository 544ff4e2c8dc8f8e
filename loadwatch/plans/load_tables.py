"""Plans that clean, cast, version and summarise the load table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.functions.times import utc
from loadwatch.jobs import audit, load_tables
from loadwatch.operators import health, records
from loadwatch.plans.common import LOADS_CTE
from loadwatch.schemas import LOAD_FIELDS, LOAD_TABLE
from loadwatch.sources.catalog import read_input
from loadwatch.sources.replay import Replay
from loadwatch.sources.tables import Storage
from loadwatch.streaming.dedup import start_load_dedup
from loadwatch.streaming.triggers import AVAILABLE_NOW

SNAPSHOT_MOMENTS = (utc(2024, 1, 9, 12), utc(2024, 1, 16), utc(2024, 1, 31))
OUTCOME_CUTS = (utc(2024, 1, 11), utc(2024, 1, 21))
PROFILE_CUTS = (utc(2024, 1, 9, 12), utc(2024, 1, 21, 12))

_FIELDS = ", ".join(LOAD_FIELDS)
_HAS_CONTENT = " OR ".join(f"{name} IS NOT NULL" for name in LOAD_FIELDS)


def typed_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the load table with parsed timestamps, partitioned by day."""
    loads = read_input(spark, data_dir, "table_batches")
    table = Storage.scratch(spark, "typed-loads").table("loads")
    load_tables.write_typed_loads(loads, table)
    output_cols = [
        *records.TIMESTAMP_COLUMN_MAP.values(),
        "unreadable_times",
        "duration_seconds",
        "load_date",
    ]
    schema = (
        records.to_typed_loads(loads)
        .select("row_id", "table_name", *output_cols)
        .schema
    )
    return table.read_or_empty(spark, schema)


TYPED_LOAD_TABLE_SQL = f"""
WITH {LOADS_CTE}
SELECT row_id, table_name, table_time, load_time, start_time, end_time,
    (list_count([{", ".join(records.TIMESTAMP_COLUMN_MAP)}])
        - list_count([table_time, load_time, start_time, end_time]))::INTEGER AS unreadable_times,
    date_diff('second', start_time, end_time) AS duration_seconds, table_time::DATE AS load_date
FROM loads WHERE {_HAS_CONTENT}
"""


def batch_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch ID's counter, time, and lexicographic and numeric rank per micro-batch."""
    parsed_df = records.parse_batch_id(read_input(spark, data_dir, "table_batches"))
    sort_orders = {
        "text_position": ["batch_id", "row_id"],
        "numeric_position": ["key_counter", "key_time", "row_id"],
    }
    return records.with_batch_positions(parsed_df, sort_orders).select(
        "row_id",
        "micro_batch_id",
        "key_counter",
        "key_time",
        "run_id_matches",
        *sort_orders,
    )


BATCH_KEY_ORDER_SQL = """
WITH keyed AS (
    SELECT *,
        CASE WHEN regexp_full_match(batch_id, '[0-9]{15,32}') AND right(batch_id, 14) >= '0001'
            THEN try_strptime(right(batch_id, 14), '%Y%m%d%H%M%S') END AS key_time,
        if(key_time IS NULL, NULL, try_cast(left(batch_id, -14) AS BIGINT)) AS key_counter
    FROM table_batches)
SELECT row_id, micro_batch_id, key_counter, key_time,
    run_id = key_counter % 5 + 1 AS run_id_matches,
    row_number() OVER (in_batch ORDER BY batch_id NULLS FIRST, row_id) AS text_position,
    row_number() OVER (in_batch ORDER BY key_counter NULLS FIRST, key_time, row_id)
        AS numeric_position
FROM keyed WINDOW in_batch AS (PARTITION BY micro_batch_id)
"""


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-table totals from three point-in-time snapshots of the append-only load table."""
    loads = read_input(spark, data_dir, "table_batches")
    table = Storage.scratch(spark, "versioned-loads").table("loads")
    min_id, max_id = (
        loads.agg(F.min("micro_batch_id"), F.max("micro_batch_id")).fillna(0).first()
    )
    split_points = [min_id + (max_id - min_id) * i // 3 for i in (1, 2)]
    for increment_id, increment in enumerate(
        load_tables.split_into_increments(loads, "micro_batch_id", split_points)
    ):
        table.append_once(increment, "history", increment_id)
    stored_df = table.read(spark, LOAD_TABLE)

    totals = []
    versions = load_tables.get_versions_as_of(stored_df, SNAPSHOT_MOMENTS)
    for as_of, version in zip(SNAPSHOT_MOMENTS, versions, strict=True):
        snapshot_cols = {
            "as_of": F.lit(as_of),
            "table_version": F.lit(version).cast("long"),
        }
        totals.append(
            health.table_totals(
                load_tables.get_snapshot(stored_df, version)
            ).withColumns(snapshot_cols)
        )
    agg_cols = ["load_count", "failed_count", "record_sum", "last_row_id"]
    return reduce(DataFrame.union, totals).select(
        "as_of", "table_name", "table_version", *agg_cols
    )


TABLE_AS_OF_SQL = f"""
WITH {LOADS_CTE}, versions AS (
    SELECT as_of, max(micro_batch_id) AS table_version
    FROM (SELECT unnest({[f"{as_of:%F %T}" for as_of in SNAPSHOT_MOMENTS]})::TIMESTAMP AS as_of)
    JOIN loads ON ingested_at <= as_of GROUP BY as_of)
SELECT as_of, table_name, table_version, count(*) AS load_count,
    count(*) FILTER (failed) AS failed_count,
    coalesce(sum(x) FILTER (x >= 0), 0)::BIGINT AS record_sum, max(row_id) AS last_row_id
FROM versions JOIN loads ON micro_batch_id <= table_version GROUP BY ALL
"""


def load_outcome_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load's latest outcome, merging redeliveries and retries in three increments."""
    loads = read_input(spark, data_dir, "table_batches")
    table = Storage.scratch(spark, "load-outcomes").table("outcomes")
    for increment_id, increment in enumerate(
        load_tables.split_into_increments(loads, "ingested_at", OUTCOME_CUTS)
    ):
        load_tables.merge_load_outcomes(increment, increment_id, table)
    return table.read_or_empty(spark, load_tables.LOAD_OUTCOMES_SCHEMA)


LOAD_OUTCOME_UPSERT_SQL = f"""
WITH {LOADS_CTE}
SELECT batch_id, table_name, row_id AS last_row_id, process_status, source_record_count,
    load_timestamp, min(ingested_at) OVER per_load AS first_ingested_at,
    count(*) OVER per_load AS deliveries, bool_or(failed) OVER per_load AS ever_failed
FROM loads WHERE batch_id <> '' WINDOW per_load AS (PARTITION BY batch_id, table_name)
QUALIFY row_id = max(row_id) OVER per_load
"""


def daily_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-count statistics per table and day by merging three increments of new records."""
    loads = read_input(spark, data_dir, "table_batches")
    table = Storage.scratch(spark, "daily-profile").table("profile")
    for increment_id, increment in enumerate(
        load_tables.split_into_increments(loads, "ingested_at", PROFILE_CUTS)
    ):
        load_tables.merge_daily_profile(increment, increment_id, table)
    return load_tables.read_daily_profile(spark, table)


DAILY_PROFILE_MERGE_SQL = f"""
WITH {LOADS_CTE}
SELECT table_name, table_time::DATE AS load_date, count(*) AS load_count,
    count(*) - count(x) AS null_count, min(source_record_count) AS min_count,
    max(source_record_count) AS max_count, avg(x) AS mean_count,
    sqrt(count(x) * sum(x * x) - sum(x) * sum(x)) / count(x) AS deviation
FROM loads WHERE table_time IS NOT NULL GROUP BY ALL
"""


def load_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty load records and deduplicate records redelivered within one hour."""
    storage = Storage.scratch(spark, "deduplicated")
    sink = storage.table("loads")
    checkpoint = storage.checkpoint("dedup")
    history = read_input(spark, data_dir, "table_batches").drop("micro_batch_id")
    for loads in Replay(history, "ingested_at"):
        start_load_dedup(loads, sink, checkpoint, AVAILABLE_NOW).awaitTermination()
    return sink.read_or_empty(spark, history.schema)


LOAD_DEDUP_STREAM_SQL = f"""
WITH {LOADS_CTE}
SELECT row_id, ingested_at, {_FIELDS} FROM loads WHERE {_HAS_CONTENT}
WINDOW copies AS (PARTITION BY {_FIELDS} ORDER BY ingested_at, row_id)
QUALIFY coalesce(ingested_at > lag(ingested_at) OVER copies + INTERVAL 1 HOUR, true)
"""


def load_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the producer's data contract per upstream table and rule."""
    storage = Storage.scratch(spark, "audit")
    loads = read_input(spark, data_dir, "table_batches")
    scores_table = storage.table("scores")
    audit.audit_loads(loads, storage.table("violations"), scores_table)
    return scores_table.read(spark, audit.RULE_SCORES_SCHEMA)


LOAD_RECORD_AUDIT_SQL = f"""
WITH {LOADS_CTE}, checked AS (
    SELECT table_name, row_id, unnest(map_entries(MAP {{
        'id': batch_id <> '',
        'status': failed OR succeeded,
        'stage': process_stage IN ('raw', 'enriched'),
        'count': x >= 0,
        'load_time': if(failed, load_timestamp IS NULL, load_time IS NOT NULL),
        'error_text': if(failed, error_message <> '', error_message = ''),
        'start_time': table_time IS NOT NULL AND table_timestamp = batch_start_timestamp,
        'time_order': start_time <= end_time}}), recursive := true)
    FROM loads)
SELECT table_name, key AS rule_name, count(*) AS load_count,
    count(*) FILTER (value IS NOT true) AS violations, violations / load_count AS violation_rate,
    min(row_id) FILTER (value IS NOT true) AS first_row_id
FROM checked GROUP BY table_name, key
"""
