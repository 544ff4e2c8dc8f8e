"""An anomaly log partitioned by date, so past days can be backfilled with different settings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.times import utc_date
from loadwatch.operators.anomalies import detect_anomalies
from loadwatch.operators.joins import join_group_stats
from loadwatch.schemas import ANOMALIES, BY_MICRO_BATCH, DATE, DOUBLE, INT, layout
from loadwatch.session import materialize
from loadwatch.settings import MonitorSettings
from loadwatch.sources.tables import Table

DAILY_LOG_SCHEMA = layout(ANOMALIES, window_n=INT, z_threshold=DOUBLE, log_date=DATE)


def backfill_anomalies(
    loads: DataFrame,
    log_table: Table,
    settings: MonitorSettings = MonitorSettings(),
    start_date: date = date.min,
    end_date: date = date.max,
) -> None:
    """Overwrite log entries for micro-batches committed from `start_date` through `end_date`."""
    date_filter = f"log_date BETWEEN DATE '{start_date.isoformat()}' AND DATE '{end_date.isoformat()}'"
    commits = loads.groupBy("micro_batch_id").agg(
        utc_date(F.max("ingested_at")).alias("log_date")
    )
    commits = materialize(commits.filter(date_filter))
    # Micro-batch IDs increase over time, so a range filter lets the scan skip other days' files.
    min_id, max_id = commits.agg(
        F.min("micro_batch_id"), F.max("micro_batch_id")
    ).first()
    anomalies = detect_anomalies(
        loads.filter(F.col("micro_batch_id").between(min_id, max_id)), settings
    )
    settings_cols = {
        "window_n": F.lit(settings.window_n),
        "z_threshold": F.lit(float(settings.z_threshold)),
    }
    entries = join_group_stats(
        anomalies, commits, BY_MICRO_BATCH, stored=True
    ).withColumns(settings_cols)
    log_table.replace_where(entries, "log_date", date_filter)
