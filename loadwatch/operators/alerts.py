"""Build alerts from anomalies. Consumers of the outbox table handle delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.loads import has_failed
from loadwatch.functions.times import HOUR, format_utc
from loadwatch.operators.ordered import as_of_join
from loadwatch.operators.throttle import throttle_alerts
from loadwatch.schemas import BY_MICRO_BATCH
from loadwatch.session import materialize

# Alert email templates. Do not change the wording: recipients' mail filters depend on it.
INSTANT_SUBJECT = "🚨 Table Batch Anomalies Detected"
HOURLY_SUBJECT = "🚨 Hourly Anomaly Report (%s UTC)"
BODY = (
    "🚨 Anomalies detected in table batch ingestion.\n"
    "Total anomalies: %d\n"
    "See attached CSV for details."
)


def build_alert_digest(
    anomalies_df: DataFrame, loads: DataFrame | None = None
) -> DataFrame:
    """Build one alert per micro-batch with anomalies: counts, types, severity, subject and body.

    Severity is 'high' if a load failed, else 'medium' for a z-score anomaly, else 'low'. `alert_time`
    is the latest `ingested_at` among the micro-batch's anomalies and, if provided, its `loads`.
    """
    events_df = anomalies_df.select(
        "micro_batch_id", "ingested_at", "anomaly_type", "zscore"
    )
    if loads is not None:
        ingest_times_df = loads.select("micro_batch_id", "ingested_at")
        events_df = events_df.unionByName(ingest_times_df, allowMissingColumns=True)
    anomaly_type = F.col("anomaly_type")
    totals_df = events_df.groupBy("micro_batch_id").agg(
        F.max("ingested_at").alias("alert_time"),
        F.count(anomaly_type).alias("anomaly_count"),
        F.count_if(anomaly_type == "failed").alias("failed_count"),
        F.count_if(anomaly_type == "iso_forest").alias("isolated_count"),
        F.max(F.when(anomaly_type == "zscore", F.col("zscore"))).alias("zscore"),
    )
    triggered = {
        "failed": F.col("failed_count") > 0,
        "iso_forest": F.col("isolated_count") > 0,
        "zscore": F.isnotnull("zscore"),
    }
    severity = (
        F.when(triggered["failed"], "high")
        .when(triggered["zscore"], "medium")
        .otherwise("low")
    )
    return totals_df.filter("anomaly_count > 0").withColumns(
        {
            "anomaly_types": F.concat_ws(
                ",", *[F.when(cond, name) for name, cond in triggered.items()]
            ),
            "severity": severity,
            "subject": F.lit(INSTANT_SUBJECT),
            "body": F.format_string(BODY, "anomaly_count"),
        }
    )


def throttle_digests(
    digests_df: DataFrame,
    min_gap: timedelta = HOUR,
    last_sent_df: DataFrame | None = None,
) -> DataFrame:
    """Mark which alerts are `sent`. If throttling, they get a timestamped subject and others null."""
    throttled_df = throttle_alerts(
        digests_df, [], min_gap, BY_MICRO_BATCH, last_sent_df
    )
    if not min_gap:
        return throttled_df
    alert_minute = F.substring_index(format_utc("alert_time"), ":", 2)
    subject = F.when(F.col("sent"), F.format_string(HOURLY_SUBJECT, alert_minute))
    return throttled_df.withColumn("subject", subject)


def build_backlog_reports(loads: DataFrame, min_gap: timedelta = HOUR) -> DataFrame:
    """Build throttled failure reports, carrying suppressed failures over to the next report.

    Failures after the last report are aggregated into a row with a null `report_time`.
    """
    failures_df = materialize(
        loads.filter(has_failed())
        .groupBy("ingested_at", "table_name")
        .agg(F.count("*").alias("n"))
    )
    alert_times_df = failures_df.selectExpr("ingested_at AS alert_time").distinct()
    sent_df = throttle_alerts(alert_times_df, min_gap=min_gap).filter("sent")
    reports_df = materialize(
        sent_df.selectExpr("alert_time AS ingested_at", "alert_time AS report_time")
    )
    assigned_df = as_of_join(
        failures_df,
        reports_df,
        [],
        "ingested_at",
        forward=True,
        tie_break=["table_name"],
    )
    return assigned_df.groupBy("report_time").agg(
        F.sum("n").alias("failure_count"),
        F.sum(F.expr("IF(ingested_at <=> report_time, 0, n)")).alias("carried_count"),
        F.count_distinct("table_name").alias("table_count"),
        F.min("ingested_at").alias("oldest_failure"),
    )
