"""The ingest, monitor and alerting pipeline. Stages communicate only through tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadwatch.functions.times import HOUR
from loadwatch.jobs.alerting import AlertTables
from loadwatch.schemas import INGESTED, INGESTED_ANOMALIES, handover_schema
from loadwatch.settings import MonitorSettings
from loadwatch.sources import files
from loadwatch.sources.tables import Storage, Table
from loadwatch.sources.topics import Topic
from loadwatch.streaming.alerting import start_alerting
from loadwatch.streaming.ingest import (
    INGEST_TRIGGER,
    start_ingest,
    start_numbered_ingest,
    start_validated_ingest,
)
from loadwatch.streaming.monitor import DEFAULT_WAIT, start_monitor
from loadwatch.streaming.progress import supervise_jobs
from loadwatch.streaming.triggers import AVAILABLE_NOW, DEFAULT_TRIGGER

# Names of the pipeline's tables under its storage root.
LOADS = "table_batches"
QUARANTINED = "quarantine"
ANOMALY_LOG = "table_anomalies"
HANDOVER = "anomaly_handover"

_HANDOVER_SCHEMA = handover_schema(INGESTED_ANOMALIES)


@dataclass(frozen=True)
class AlertPipeline:
    """A pipeline that turns messages from `topic` into throttled alerts, with tables in `storage`.

    Each stage has its own checkpoint and can be stopped and resumed independently. With
    `validate`, invalid messages are quarantined, and with `add_row_ids`, loads get a `row_id`.
    `monitor_options` are passed to the streaming source from which the monitor reads loads.
    """

    topic: Topic
    storage: Storage
    starting_offsets: str = "latest"
    validate: bool = False
    settings: MonitorSettings = field(default_factory=MonitorSettings)
    min_gap: timedelta = HOUR
    with_reports: bool = True
    add_row_ids: bool = False
    max_wait: timedelta = DEFAULT_WAIT
    monitor_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def loads(self) -> Table:
        return self.storage.table(LOADS)

    @property
    def anomalies(self) -> Table:
        return self.storage.table(ANOMALY_LOG)

    @property
    def handover(self) -> Table:
        return self.storage.table(HANDOVER)

    @property
    def alerts(self) -> AlertTables:
        return AlertTables.within(self.storage, self.with_reports)

    def start(
        self, spark: SparkSession, trigger: str | None = None, complete: bool = False
    ) -> dict[str, StreamingQuery]:
        """Start the stages in order and return their running queries."""
        return {
            "ingest": self.start_ingest(spark, trigger or INGEST_TRIGGER),
            "monitor": self.start_monitor(spark, trigger or DEFAULT_TRIGGER, complete),
            "alerting": self.start_alerting(spark, trigger or DEFAULT_TRIGGER),
        }

    def catch_up(
        self, spark: SparkSession, complete: bool = False, metrics: Table | None = None
    ) -> None:
        """Run the stages sequentially on all available data."""
        supervise_jobs(
            spark, {"ingest": self.start_ingest(spark, AVAILABLE_NOW)}, metrics
        )
        supervise_jobs(
            spark,
            {"monitor": self.start_monitor(spark, AVAILABLE_NOW, complete)},
            metrics,
        )
        supervise_jobs(
            spark, {"alerting": self.start_alerting(spark, AVAILABLE_NOW)}, metrics
        )

    def start_ingest(self, spark: SparkSession, trigger: str) -> StreamingQuery:
        checkpoint = self.storage.checkpoint("ingest")
        messages = self.topic.subscribe(spark, checkpoint, self.starting_offsets)
        self.loads.initialise(spark, INGESTED)
        quarantine = self.storage.table(QUARANTINED) if self.validate else None
        self._check_same_kind_of_ingest(spark, checkpoint)
        if self.add_row_ids:
            return start_numbered_ingest(
                messages, self.loads, checkpoint, trigger, quarantine
            )
        if quarantine:
            return start_validated_ingest(
                messages, self.loads, quarantine, checkpoint, trigger
            )
        return start_ingest(messages, self.loads, checkpoint, trigger)

    def start_monitor(
        self, spark: SparkSession, trigger: str, complete: bool = False
    ) -> StreamingQuery:
        """Start the monitor. Unless `complete`, the latest micro-batches' alerts await more rows."""
        loads = self.loads.follow(spark, INGESTED, **self.monitor_options)
        self.handover.initialise(spark, _HANDOVER_SCHEMA)
        return start_monitor(
            loads,
            self.loads,
            self.anomalies,
            self.storage.checkpoint("monitor"),
            trigger,
            self.settings,
            self.handover,
            timedelta(0) if complete else self.max_wait,
        )

    def start_alerting(self, spark: SparkSession, trigger: str) -> StreamingQuery:
        anomalies = self.handover.follow(spark, _HANDOVER_SCHEMA)
        checkpoint = self.storage.checkpoint("alerting")
        return start_alerting(anomalies, self.alerts, checkpoint, trigger, self.min_gap)

    def _check_same_kind_of_ingest(self, spark: SparkSession, checkpoint: str) -> None:
        """Reject mixed ingest modes: readers skip files not in plain ingest's `_spark_metadata`."""
        if self.storage.format == "delta" or not files.exists(
            spark, f"{checkpoint}/offsets"
        ):
            return
        has_sink_metadata = files.exists(spark, f"{self.loads.path}/_spark_metadata")
        if has_sink_metadata == (self.validate or self.add_row_ids):
            raise ValueError(
                "a plain ingest cannot share its table with another kind of ingest"
            )
