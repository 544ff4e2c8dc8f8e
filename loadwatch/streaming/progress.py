"""Record the latency, throughput and lag of streaming jobs in the metric log."""

from collections.abc import Iterator, Mapping
from contextlib import nullcontext
from datetime import datetime, timedelta
from queue import SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from loadwatch.schemas import METRICS
from loadwatch.session import create_small_df
from loadwatch.sources.tables import Table

_ARRIVALS_OBSERVATION = "arrivals"


def observe_arrivals(stream: DataFrame, time_column: str) -> DataFrame:
    """Observe each trigger's row count and its maximum `time_column`, which is used to compute lag."""
    max_time = F.max(time_column).cast("double").alias("newest")
    return stream.observe(_ARRIVALS_OBSERVATION, F.count("*").alias("rows"), max_time)


class ProgressRecorder(StreamingQueryListener):
    """Writes the progress reports of named jobs to the metric log, once per trigger with input.

    Metrics are named like `throughput.ingest`, so the metric checks and rollups apply to them.
    As a context manager it registers as a listener, since a query retains only its last 100 reports.
    """

    def __init__(
        self, spark: SparkSession, metrics: Table, jobs: Mapping[str, StreamingQuery]
    ):
        self._spark = spark
        self._metrics = metrics
        self._jobs = dict(jobs)
        self._heard = {query.id: SimpleQueue() for query in jobs.values()}
        self._recorded_through = dict.fromkeys(jobs, -1)

    def __enter__(self) -> "ProgressRecorder":
        self._spark.streams.addListener(self)
        for query in self._jobs.values():
            for progress in query.recentProgress:
                self._heard[query.id].put(progress)
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore start events, which carry no metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if report_queue := self._heard.get(str(event.progress.id)):
            report_queue.put(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Ignore termination events, which carry no metrics."""

    def record(self, job: str, source_end: float | None = None) -> None:
        """Append the metrics from any progress reports of `job` that are not yet recorded.

        Lag is relative to the trigger's end time or, for historical data, `source_end` (Unix seconds).
        """
        query = self._jobs[job]
        # The latest reports may not have reached the listener yet.
        reports = list(query.recentProgress)
        report_queue = self._heard[query.id]
        while not report_queue.empty():
            reports.append(report_queue.get())
        last_batch_id = self._recorded_through[job]
        new_reports = {
            p.batchId: p
            for p in reports
            if p.batchId > last_batch_id and "addBatch" in p.durationMs
        }
        if rows := [
            row
            for p in new_reports.values()
            for row in _extract_progress_metrics(job, p, source_end)
        ]:
            self._metrics.append_once(
                create_small_df(self._spark, rows, METRICS), query.id, max(new_reports)
            )
            self._recorded_through[job] = max(new_reports)


def supervise_jobs(
    spark: SparkSession,
    jobs: Mapping[str, StreamingQuery],
    metrics: Table | None = None,
    every: timedelta = timedelta(seconds=30),
    source_end: float | None = None,
) -> None:
    """Wait for all `jobs` to terminate, recording their progress. If one fails, stop them all."""
    running = dict(jobs)
    timeout_seconds = max(1, round(every.total_seconds() / max(len(jobs), 1)))
    try:
        with (
            ProgressRecorder(spark, metrics, jobs) if metrics else nullcontext()
        ) as recorder:
            while running:
                for job, query in list(running.items()):
                    if query.awaitTermination(timeout_seconds):
                        del running[job]
                    if recorder:
                        recorder.record(job, source_end)
    finally:
        for query in running.values():
            query.stop()


def _extract_progress_metrics(
    job: str, progress: StreamingQueryProgress, source_end: float | None
) -> Iterator[dict]:
    duration_seconds = progress.durationMs["triggerExecution"] / 1000
    end_time = datetime.fromisoformat(progress.timestamp) + timedelta(
        seconds=duration_seconds
    )
    arrivals = progress.observedMetrics.get(_ARRIVALS_OBSERVATION)
    row_count = arrivals["rows"] if arrivals else progress.numInputRows
    if not row_count:
        return
    values = {"input_rows": row_count, "batch_latency": duration_seconds}
    if duration_seconds:
        values["throughput"] = row_count / duration_seconds
    if arrivals and arrivals["newest"] is not None:
        values["consumer_lag"] = max(
            (source_end or end_time.timestamp()) - arrivals["newest"], 0
        )
    for source in progress.sources:
        if "maxOffsetsBehindLatest" in source.metrics:
            values["offset_lag"] = source.metrics["maxOffsetsBehindLatest"]
    for metric, value in values.items():
        yield {
            "metric_name": f"{metric}.{job}",
            "metric_value": float(value),
            "recorded_at": end_time,
        }
