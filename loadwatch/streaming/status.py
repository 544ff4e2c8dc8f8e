"""Streaming jobs that track each upstream table's current status and alert on inactivity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwatch.functions.loads import has_failed, has_succeeded
from loadwatch.functions.stats import null_as_false
from loadwatch.functions.times import shift_time, utc_date
from loadwatch.operators.gaps import find_time_gaps
from loadwatch.operators.joins import join_group_stats, null_safe_join, max_timestamp
from loadwatch.schemas import BY_TABLE, INT, LONG, ROW_COUNT, TEXT, TIME, layout
from loadwatch.session import materialize
from loadwatch.sources.tables import Table
from loadwatch.streaming.triggers import (
    DEFAULT_TRIGGER,
    PART,
    PART_ROWS,
    TRIGGER_NUMBER,
    KeyedState,
    TriggerContext,
    for_each_trigger,
    assign_partitions,
)

TABLE_STATUS_SCHEMA = layout(
    table_name=TEXT,
    last_row_id=LONG,
    last_status=TEXT,
    last_count=INT,
    load_count=LONG,
    failed_count=LONG,
    last_success_at=TIME,
    failures_since_success=LONG,
)
SILENCE_ALERT_SCHEMA = (
    "table_name string, last_seen timestamp, alert_time timestamp, resumed_at timestamp"
)


def start_table_status(
    loads: DataFrame,
    status: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    part_rows: int = PART_ROWS,
) -> StreamingQuery:
    """Maintain one status row per upstream table. Loads must arrive in `row_id` order.

    Each trigger writes rows for the tables in its batch, in partitions of about `part_rows` rows,
    and deletes their old rows from existing partitions. No other partition is read or written.
    """
    state = KeyedState(
        checkpoint, "status", layout(TABLE_STATUS_SCHEMA, part=LONG), BY_TABLE
    )

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        previous = ctx.cache(state.recall(ctx, batch))
        current = ctx.cache(_merge_table_status(previous, table_status(batch)))
        current = assign_partitions(current, BY_TABLE, part_rows)
        ctx.upsert(status, current, previous.select(*BY_TABLE, TRIGGER_NUMBER, PART))
        state.add(ctx, current)

    outcomes = loads.select(
        "row_id", "ingested_at", "table_name", "process_status", ROW_COUNT
    )
    return for_each_trigger(outcomes, process_batch, checkpoint, trigger)


def table_status(loads: DataFrame) -> DataFrame:
    """Return each table's latest load, last success and failures since then, using only `loads`."""
    success_row_id = F.when(has_succeeded(), F.col("row_id"))
    # Group by status first to keep strings out of the aggregates and avoid a sort-based aggregation.
    per_status = loads.groupBy("table_name", "process_status").agg(
        F.max("row_id").alias("row_id"),
        F.max_by(ROW_COUNT, "row_id").alias(ROW_COUNT),
        F.max_by("ingested_at", "row_id").alias("ingested_at"),
        F.count("*").alias("loads"),
    )
    summary = materialize(
        per_status.groupBy("table_name").agg(
            F.max("row_id").alias("last_row_id"),
            F.max_by("process_status", "row_id").alias("last_status"),
            F.max_by(ROW_COUNT, "row_id").alias("last_count"),
            F.sum("loads").alias("load_count"),
            F.sum(F.when(has_failed(), F.col("loads")).otherwise(0)).alias(
                "failed_count"
            ),
            F.max_by("ingested_at", success_row_id).alias("last_success_at"),
            F.max(success_row_id).alias("success_row"),
        )
    )
    last_successes = summary.select("table_name", "success_row")
    failures_since_success = (
        join_group_stats(
            loads.filter(has_failed()), last_successes, BY_TABLE, stored=True
        )
        .filter("success_row IS NULL OR row_id > success_row")
        .groupBy("table_name")
        .agg(F.count("*").alias("failures_since_success"))
    )
    status = null_safe_join(
        summary.drop("success_row"), failures_since_success, BY_TABLE, "left"
    )
    return status.fillna(0, "failures_since_success")


def _merge_table_status(previous: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a trigger's `table_status` result with each table's previous status."""
    prior_failures = F.when(
        F.isnull("last_success_at"), F.col("old.failures_since_success")
    )
    merged_columns = {
        "load_count": F.zeroifnull("old.load_count") + F.col("load_count"),
        "failed_count": F.zeroifnull("old.failed_count") + F.col("failed_count"),
        "last_success_at": F.coalesce("last_success_at", "old.last_success_at"),
        "failures_since_success": F.zeroifnull(prior_failures)
        + F.col("failures_since_success"),
    }
    old = previous.select(*BY_TABLE, F.struct("*").alias("old"))
    return (
        null_safe_join(updates, old, BY_TABLE, "left")
        .withColumns(merged_columns)
        .drop("old")
    )


def start_silence_watch(
    loads: DataFrame,
    silences: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    limit: timedelta = timedelta(hours=6),
) -> StreamingQuery:
    """Write an alert when a table has no loads for longer than `limit`; resolve it when they resume.

    The current time is the maximum `ingested_at` seen, and loads must arrive in `ingested_at` order.
    """
    arrivals = loads.select("table_name", "ingested_at")
    state = KeyedState(checkpoint, "last_arrivals", arrivals.schema, BY_TABLE)

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        state_rows = state.entries(ctx)
        prev_time = max_timestamp(state_rows, "ingested_at")
        current_time = max_timestamp(batch, "ingested_at")

        def is_newly_stale(time_column: str) -> Column:
            is_stale, was_stale = (
                F.col(time_column) < shift_time(ts, -limit)
                for ts in (current_time, prev_time)
            )
            return is_stale & ~null_as_false(was_stale)

        affected = batch.union(
            state_rows.filter(is_newly_stale("ingested_at")).select(*batch.columns)
        )
        previous = state.recall(ctx, affected).select(*batch.columns)
        gaps = find_time_gaps(previous.union(batch), "ingested_at", BY_TABLE, limit)
        alert_time = shift_time("last_seen", limit)
        is_resolved = F.isnotnull("resumed_at")
        alerts = gaps.filter(
            F.isnotnull("table_name") & (is_resolved | is_newly_stale("last_seen"))
        )
        alert_columns = {
            "alert_time": alert_time,
            "alert_date": utc_date(alert_time),
            "is_over": is_resolved,
        }
        silences.merge(
            alerts.withColumns(alert_columns),
            [*BY_TABLE, "last_seen"],
            "alert_date",
            "is_over",
        )
        state.add(
            ctx, batch.groupBy(*BY_TABLE).agg(F.max("ingested_at").alias("ingested_at"))
        )

    return for_each_trigger(arrivals, process_batch, checkpoint, trigger)
