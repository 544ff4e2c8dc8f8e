"""Write the metric log and its hourly rollup."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.times import utc_date
from loadwatch.operators.metrics import METRIC_INTERVAL, hourly_rollup, interval_metrics
from loadwatch.sources.tables import Table

HOURLY_METRICS_SCHEMA = """
    metric_kind string, hour_start timestamp, series_count bigint, bad_readings bigint,
    readings bigint, min_value double, max_value double, mean_value double, p95_value double,
    latest_value double
"""


def append_metrics(
    metrics: DataFrame, log_table: Table, recorded_at: datetime | None = None
) -> None:
    """Append (`metric_name`, `metric_value`) rows with a `recorded_at` timestamp (default: now)."""
    log_table.append(
        metrics.withColumn("recorded_at", F.lit(recorded_at or datetime.now(UTC)))
    )


def collect_load_metrics(
    loads: DataFrame, log_table: Table, interval: timedelta = METRIC_INTERVAL
) -> None:
    """Append latency and throughput metrics for each interval in which a load finished."""
    append_metrics(interval_metrics(loads, interval), log_table)


def write_hourly_metrics(metrics: DataFrame, hourly_table: Table) -> None:
    """Overwrite the hourly rollup for each date in `metrics`, which must contain complete days."""
    rollup = hourly_rollup(metrics).withColumn("metric_date", utc_date("hour_start"))
    hourly_table.replace_partitions(rollup, "metric_date")
