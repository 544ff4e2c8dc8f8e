"""Throttle alerts and queue them for delivery with their CSV reports.

The alert log records every decision and serves as the throttle state. Alerts marked as sent are
then copied to the outbox, which a mailer consumes. Each stage appends only rows missing from its
table, so a run can be repeated, or fail at any point, without sending duplicates.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.times import HOUR
from loadwatch.operators.alerts import build_alert_digest, throttle_digests
from loadwatch.operators.joins import join_group_stats
from loadwatch.operators.throttle import last_sent_times
from loadwatch.schemas import ALERTS, BY_MICRO_BATCH
from loadwatch.session import materialize, shuffle_partitions
from loadwatch.sources.csv_reports import write_csv_report
from loadwatch.sources.tables import Storage, Table

ROWS_PER_REPORT_FILE = 100_000


@dataclass(frozen=True)
class AlertTables:
    """Output locations for alerts. CSV reports are written only if `reports` is set."""

    log: Table
    outbox: Table
    reports: str | None = None

    @classmethod
    def within(cls, storage: Storage, with_reports: bool = True) -> "AlertTables":
        reports_path = storage.path("alert_reports") if with_reports else None
        return cls(storage.table("alerts"), storage.table("outbox"), reports_path)


def send_alerts(
    anomalies: DataFrame,
    tables: AlertTables,
    min_interval: timedelta = HOUR,
    loads: DataFrame | None = None,
) -> None:
    """Log an alert for each new micro-batch in `anomalies` and queue those that are not throttled.

    A zero `min_interval` disables throttling. `loads`, if given, supplies micro-batch timestamps.
    """
    spark = anomalies.sparkSession
    logged_alerts = tables.log.read_or_empty(spark, ALERTS)
    new_digests = build_alert_digest(anomalies, loads).join(
        logged_alerts, "micro_batch_id", "anti"
    )
    decisions = throttle_digests(
        new_digests, min_interval, last_sent_times(logged_alerts)
    )
    tables.log.append(decisions.select(*ALERTS.names))

    queued_alerts = tables.outbox.read_or_empty(spark, "micro_batch_id bigint")
    sent_alerts = tables.log.read(spark, ALERTS).filter("sent").drop("sent")
    pending_alerts = materialize(
        sent_alerts.join(queued_alerts, "micro_batch_id", "anti")
    )
    if not pending_alerts.isEmpty():
        tables.outbox.append(add_reports(pending_alerts, anomalies, tables.reports))


def add_reports(alerts: DataFrame, anomalies: DataFrame, path: str | None) -> DataFrame:
    """Write each alert's anomalies as CSV under `path`, if given, and add its `report_path`."""
    if path:
        _write_reports(anomalies, alerts, path)
    report_path = F.concat(
        F.lit(path), F.lit("/micro_batch_id="), F.col("micro_batch_id")
    )
    return alerts.withColumn("report_path", report_path)


def _write_reports(anomalies: DataFrame, alerts: DataFrame, path: str) -> None:
    """Write one directory per alert, with a single file unless the micro-batch is very large."""
    file_count = F.ceil(F.col("anomaly_count") / ROWS_PER_REPORT_FILE).alias("_files")
    files_per_batch = alerts.select("micro_batch_id", file_count)
    report_rows = join_group_stats(
        anomalies, files_per_batch, BY_MICRO_BATCH, stored=True
    )
    salt = F.pmod(F.xxhash64(*anomalies.columns), F.col("_files"))
    num_partitions = shuffle_partitions(anomalies.sparkSession)
    repartitioned = report_rows.repartition(num_partitions, "micro_batch_id", salt)
    write_csv_report(repartitioned.drop("_files"), path, folder_by="micro_batch_id")
