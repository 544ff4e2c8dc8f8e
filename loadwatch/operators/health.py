"""Health reports over the load table: volumes, failure streaks, error causes and ingestion lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwatch.functions.loads import (
    normalize_error_message,
    has_failed,
    has_succeeded,
    non_negative_record_count,
)
from loadwatch.functions.times import HOUR, parse_wire_time, seconds_between, utc_date
from loadwatch.operators.joins import null_safe_join, flag_possible_duplicates
from loadwatch.operators.ordered import SlicedWindow
from loadwatch.operators.quantiles import quantiles
from loadwatch.schemas import BY_TABLE, ROW_COUNT

# Levels of the table-and-day cube, in the order of Spark's grouping id.
_ROLLUP_LEVELS = ["table_day", "table", "day", "all"]


def health_rollup(loads: DataFrame) -> DataFrame:
    """Aggregate loads, failures, corrupt counts and volume per table and day, with all subtotals.

    A unique batch id adds 1 at every level, so only duplicate ids need a distinct count.
    """
    flagged = flag_possible_duplicates(loads, ["batch_id"]).withColumn(
        "load_date", utc_date("ingested_at")
    )
    cube = flagged.cube("table_name", "load_date")
    unique_id_count = F.count(F.expr("IF(may_repeat, NULL, batch_id)"))
    duplicate_id_count = F.count_distinct(F.expr("IF(may_repeat, batch_id, NULL)"))
    failed_count = F.count_if(has_failed())
    metrics = {
        "load_count": F.count("*"),
        "failed_count": failed_count,
        "failure_rate": failed_count / F.count("*"),
        "corrupt_count": F.count_if(F.col(ROW_COUNT) < 0),
        "distinct_batches": unique_id_count + duplicate_id_count,
        "loaded_records": F.sum(
            F.when(has_succeeded(), non_negative_record_count()).otherwise(0)
        ),
    }
    level = F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias(
        "rollup_level"
    )
    report = cube.agg(level, *[metric.alias(name) for name, metric in metrics.items()])
    return report.select("rollup_level", "table_name", "load_date", *metrics)


def table_totals(loads: DataFrame) -> DataFrame:
    """Return each table's load count, failure count, total records and latest `row_id`."""
    return loads.groupBy("table_name").agg(
        F.count("*").alias("load_count"),
        F.count_if(has_failed()).alias("failed_count"),
        F.sum(non_negative_record_count()).alias("record_sum"),
        F.max("row_id").alias("last_row_id"),
    )


def failure_streaks(loads: DataFrame) -> DataFrame:
    """Find runs of consecutive failures per table, and the successful load that ended each.

    A streak is keyed by the preceding success, which is the same for its failures and its recovery.
    Loads with any other status neither extend nor end a streak.
    """
    row_id = F.col("row_id")
    ingested_at = F.col("ingested_at")
    failed = F.col("failed")
    outcomes = loads.filter(has_failed() | has_succeeded()).select(
        "table_name",
        row_id,
        ingested_at,
        has_failed().alias("failed"),
        F.when(has_failed(), row_id).alias("last_failure"),
        F.when(has_succeeded(), row_id).alias("last_success"),
    )
    window = SlicedWindow(loads, BY_TABLE, ["row_id"])
    forward_filled = window.carry_forward(outcomes, ["last_failure", "last_success"])
    follows_failure = F.col("last_failure") == F.greatest(
        "last_failure", "last_success"
    )
    streaks = (
        forward_filled.filter(failed | follows_failure)
        .groupBy("table_name", "last_success")
        .agg(
            F.min(row_id).alias("first_row_id"),
            F.max(F.when(failed, row_id)).alias("last_row_id"),
            F.count_if(failed).alias("failures"),
            F.min_by(ingested_at, row_id).alias("started_at"),
            F.max(F.when(~failed, ingested_at)).alias("recovered_at"),
        )
    )
    return streaks.select(
        "first_row_id",
        "table_name",
        "last_row_id",
        "failures",
        "started_at",
        "recovered_at",
        seconds_between("started_at", "recovered_at").alias("recovery_seconds"),
    )


def top_error_causes(loads: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each table's `top_n` most frequent error causes and their share of its failures."""
    failures = loads.filter(has_failed())
    causes = failures.groupBy(
        "table_name", normalize_error_message().alias("cause")
    ).agg(F.count("*").alias("failures"), F.max("ingested_at").alias("last_seen"))
    rank_window = Window.partitionBy("table_name").orderBy(F.desc("failures"), "cause")
    ranked = causes.withColumn("cause_rank", F.row_number().over(rank_window))
    totals = failures.groupBy("table_name").agg(F.count("*").alias("all_failures"))
    return null_safe_join(
        ranked.filter(F.col("cause_rank") <= top_n), totals, BY_TABLE
    ).selectExpr(
        "table_name",
        "cause_rank",
        "cause",
        "failures",
        "failures / all_failures AS failure_share",
        "last_seen",
    )


def daily_ingest_lag(loads: DataFrame, late_after: timedelta = HOUR) -> DataFrame:
    """Summarise daily ingestion lag: the seconds from batch end to arrival in the load table."""
    lag = F.col("lag")
    lags = loads.select(
        utc_date("ingested_at").alias("ingest_date"),
        seconds_between(parse_wire_time("batch_end_timestamp"), "ingested_at").alias(
            "lag"
        ),
    ).withColumn("delay", F.when(lag >= 0, lag))
    counts = lags.groupBy("ingest_date").agg(
        F.count_if(lag.isNull()).alias("untimed_rows"),
        F.count_if(lag < 0).alias("early_rows"),
        F.count("delay").alias("timed_rows"),
        F.count_if(lag > late_after.total_seconds()).alias("late_rows"),
        F.max("delay").alias("max_lag"),
    )
    percentiles = quantiles(
        lags, "delay", ["ingest_date"], {"p50_lag": 0.5, "p99_lag": 0.99}
    )
    report = null_safe_join(counts, percentiles, ["ingest_date"], "left")
    return report.select(
        *counts.drop("max_lag").columns, "p50_lag", "p99_lag", "max_lag"
    )
