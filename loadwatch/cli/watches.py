"""Streaming jobs that `loadwatch watch` can run alongside the main pipeline.

Each job streams input tables from one storage directory, using the names in `sources.catalog`, and
writes a table there named after the job. The job docstrings are used as the CLI help text.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadwatch.schemas import TABLE_SETTINGS
from loadwatch.sources.catalog import INPUT_TABLES
from loadwatch.sources.tables import Storage, Table
from loadwatch.streaming import (
    alerting,
    dedup,
    drift,
    failures,
    model_errors,
    rolling,
    status,
)

# Tables written by `loadwatch baseline` and read by the jobs that compare against a baseline.
BASELINE_BINS = "baseline_bins"
BASELINE_FOREST = "baseline_forest"


@dataclass(frozen=True)
class Watch:
    """Source, sink and checkpoint configuration for one streaming job."""

    spark: SparkSession
    storage: Storage
    name: str
    trigger: str
    read_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def output(self) -> Table:
        return self.storage.table(self.name)

    @property
    def checkpoint(self) -> str:
        return self.storage.checkpoint(self.name)

    def follow(self, table: str = "table_batches") -> DataFrame:
        source = self.storage.table(table)
        return source.follow(self.spark, INPUT_TABLES[table], **self.read_options)

    def start(self) -> dict[str, StreamingQuery]:
        result = WATCH_JOBS[self.name](self)
        return result if isinstance(result, dict) else {self.name: result}


def distinct_loads(job: Watch) -> StreamingQuery:
    """Deduplicate resent records from the load table."""
    return dedup.start_load_dedup(job.follow(), job.output, job.checkpoint, job.trigger)


def zscore_hits(job: Watch) -> StreamingQuery:
    """Flag z-score outliers against each table's last ten loads."""
    return rolling.start_rolling_zscore(
        job.follow(), job.output, job.checkpoint, job.trigger
    )


def table_status(job: Watch) -> StreamingQuery:
    """Track each table's latest load, last success and failures since that success."""
    return status.start_table_status(
        job.follow(), job.output, job.checkpoint, job.trigger
    )


def silences(job: Watch) -> StreamingQuery:
    """Detect tables that have reported no loads for six hours."""
    return status.start_silence_watch(
        job.follow(), job.output, job.checkpoint, job.trigger
    )


def incidents(job: Watch) -> StreamingQuery:
    """Group each table's failures into incidents."""
    return failures.start_incidents(
        job.follow(), job.output, job.checkpoint, job.trigger
    )


def failure_rates(job: Watch) -> dict[str, StreamingQuery]:
    """Compute each stage's failure rate over sliding windows."""
    loads_stream = job.follow()
    excluded_table = job.storage.table("set_aside_loads")
    return failures.start_failure_rates(
        loads_stream, job.output, excluded_table, job.checkpoint, job.trigger
    )


def table_alerts(job: Watch) -> StreamingQuery:
    """Emit failure alerts, throttled according to each table's mail mode."""
    settings_df = job.storage.table("monitor_settings").read_or_empty(
        job.spark, TABLE_SETTINGS
    )
    outbox = job.storage.table("table_alert_outbox")
    return alerting.start_table_alerts(
        job.follow(),
        settings_df,
        job.output,
        job.checkpoint,
        job.trigger,
        outbox=outbox,
    )


def schema_notices(job: Watch) -> StreamingQuery:
    """Record the first occurrence of each JSON field and type."""
    messages_stream = job.follow("load_messages")
    return drift.start_schema_watch(
        messages_stream, job.output, job.checkpoint, job.trigger
    )


def daily_psi(job: Watch) -> StreamingQuery:
    """Compute daily feature drift (PSI) against the stored baseline."""
    profiles_stream = job.follow("load_features")
    bins_table = job.storage.table(BASELINE_BINS)
    return drift.start_psi_watch(
        profiles_stream, bins_table, job.output, job.checkpoint, job.trigger
    )


def profile_scores(job: Watch) -> StreamingQuery:
    """Score profiles with the stored baseline isolation forest."""
    profiles_stream = job.follow("load_features")
    forest_table = job.storage.table(BASELINE_FOREST)
    return drift.start_forest_scoring(
        profiles_stream, forest_table, job.output, job.checkpoint, job.trigger
    )


def daily_errors(job: Watch) -> StreamingQuery:
    """Track the deployed model's daily error rate."""
    streams = job.follow("load_features"), job.follow("load_reviews")
    return model_errors.start_error_tracking(
        *streams, job.output, job.checkpoint, job.trigger
    )


def smoothed_metrics(job: Watch) -> StreamingQuery:
    """Compare metric values with their weighted moving average."""
    metrics_stream = job.follow("system_metrics")
    return rolling.start_metric_smoothing(
        metrics_stream, job.output, job.checkpoint, job.trigger
    )


WATCH_JOBS: dict[str, Callable[[Watch], StreamingQuery | dict[str, StreamingQuery]]] = {
    start_job.__name__: start_job
    for start_job in (
        distinct_loads,
        zscore_hits,
        table_status,
        silences,
        incidents,
        failure_rates,
        table_alerts,
        schema_notices,
        daily_psi,
        profile_scores,
        daily_errors,
        smoothed_metrics,
    )
}
