"""Checks configured per upstream table in the settings table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.loads import has_failed, has_succeeded
from loadwatch.functions.stats import meets_threshold
from loadwatch.functions.times import parse_wire_time
from loadwatch.operators.joins import join_group_stats, max_timestamp
from loadwatch.operators.ordered import SlicedWindow
from loadwatch.operators.zscores import with_rolling_zscore
from loadwatch.schemas import BY_TABLE, ROW_COUNT
from loadwatch.settings import MonitorSettings


def is_default_or(setting_col: str, expected: str) -> Column:
    """Check whether a manually entered setting is null or equals `expected`.

    The setting is lowercased but not trimmed before the comparison.
    """
    return F.coalesce(F.lower(setting_col) == expected, F.lit(True))


def apply_table_rules(
    loads: DataFrame, settings: DataFrame, defaults: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Detect failures and z-score anomalies using per-table window, threshold and enable flag."""
    rules = settings.select("table_name", "window_n", "z_threshold", "enable_rules")
    projected = loads.select("row_id", "table_name", "process_status", ROW_COUNT)
    effective_settings = {
        "window_n": _positive_or("window_n", defaults.window_n),
        "z_threshold": _positive_or("z_threshold", defaults.z_threshold),
    }
    monitored_loads = (
        join_group_stats(projected, rules, BY_TABLE, "left", stored=True)
        .filter(is_default_or("enable_rules", "true"))
        .withColumns(effective_settings)
    )
    arrival_window = SlicedWindow(projected, BY_TABLE, ["row_id"])
    scored = with_rolling_zscore(monitored_loads, ROW_COUNT, arrival_window, "window_n")
    outliers = scored.filter(meets_threshold(F.abs("zscore"), F.col("z_threshold")))
    failures = monitored_loads.filter(has_failed()).withColumn(
        "anomaly_type", F.lit("failed")
    )
    return (
        outliers.withColumn("anomaly_type", F.lit("zscore"))
        .unionByName(failures, allowMissingColumns=True)
        .select(
            "row_id", "anomaly_type", "table_name", "zscore", "window_n", "z_threshold"
        )
    )


def table_freshness(loads: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each configured table's time since its last successful load and freshness status.

    Age is measured from the latest `ingested_at` in `loads`. Successes dated after it are ignored.
    """
    now = F.unix_seconds(max_timestamp(loads, "ingested_at"))
    loaded_at = F.col("loaded_at")
    last_successes = (
        loads.filter(has_succeeded())
        .select("table_name", parse_wire_time("load_timestamp").alias("loaded_at"))
        .groupBy("table_name")
        .agg(
            F.max(F.when(F.unix_seconds(loaded_at) <= now, loaded_at)).alias(
                "last_success"
            )
        )
    )
    age = now - F.unix_seconds("last_success")
    max_age = F.zeroifnull("expected_every_minutes").cast("long") * 60
    freshness = (
        F.when(F.isnull("last_success"), "never_loaded")
        .when(max_age <= 0, "unscheduled")
        .when(age > max_age, "overdue")
        .otherwise("fresh")
    )
    return settings.join(last_successes, "table_name", "left").select(
        "table_name",
        "last_success",
        age.alias("age_seconds"),
        freshness.alias("freshness"),
    )


def _positive_or(column: str, default: float) -> Column:
    return F.when((F.col(column) > 0) & ~F.isnan(column), F.col(column)).otherwise(
        default
    )
