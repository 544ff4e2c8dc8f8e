"""Throttled streaming alerts, either for the monitor as a whole or per upstream table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from loadwatch.functions.loads import has_failed
from loadwatch.functions.times import HOUR
from loadwatch.jobs.alerting import AlertTables, add_reports
from loadwatch.operators.alerts import build_alert_digest, throttle_digests
from loadwatch.operators.joins import join_group_stats, null_safe_join
from loadwatch.operators.table_rules import is_default_or
from loadwatch.operators.throttle import throttle_alerts
from loadwatch.schemas import ALERTS, BY_TABLE, LONG, TEXT, TIME, layout
from loadwatch.sources.tables import Table
from loadwatch.streaming.triggers import (
    DEFAULT_TRIGGER,
    TRIGGER_NUMBER,
    TriggerState,
    KeyedState,
    TriggerContext,
    for_each_trigger,
)

TABLE_ALERTS = layout(
    table_name=TEXT, alert_time=TIME, failure_count=LONG, sent=BooleanType()
)


def start_alerting(
    anomaly_stream: DataFrame,
    tables: AlertTables,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    min_gap: timedelta = HOUR,
) -> StreamingQuery:
    """Consume the monitor's output in whole appends and send at most one alert per `min_gap`.

    The log has one row per micro-batch. If a micro-batch is re-evaluated, its row is updated, or
    deleted if no anomalies remain, and its alert is not resent. Only then are earlier alerts read.
    """
    state = TriggerState(
        checkpoint, "clock", "alert_time timestamp, decided_through bigint"
    )

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        prev_state = state.recall(ctx)
        revisions = batch.groupBy("micro_batch_id").agg(
            F.max("judgement").alias("judgement")
        )
        anomalies = batch.join(revisions, revisions.columns, "semi").select(
            *batch.columns
        )
        anomalies = anomalies.filter("anomaly_type IS NOT NULL").drop("judgement")
        throttled = throttle_digests(
            build_alert_digest(anomalies), min_gap, prev_state.select("alert_time")
        )
        decisions = ctx.cache(throttled.select(*ALERTS.names))
        to_send = decisions.filter("sent").drop("sent")

        last_batch_id = prev_state.agg(F.max("decided_through")).first()[0]
        reevaluated = revisions.filter(F.col("micro_batch_id") <= last_batch_id).drop(
            "judgement"
        )
        if reevaluated.isEmpty():
            ctx.append(tables.log, decisions)
        else:
            sent_alerts = tables.outbox.read_or_empty(ctx.spark, ALERTS)
            ctx.upsert(
                tables.log, _preserve_sent_alerts(decisions, sent_alerts), reevaluated
            )
            to_send = to_send.join(sent_alerts, "micro_batch_id", "anti")
        if not to_send.isEmpty():
            reports_path = tables.reports and f"{tables.reports}/trigger={ctx.number}"
            ctx.append(tables.outbox, add_reports(to_send, anomalies, reports_path))

        combined = prev_state.union(
            decisions.selectExpr("IF(sent, alert_time, NULL)", "micro_batch_id")
        )
        state.keep(
            ctx, combined.agg(*[F.max(name).alias(name) for name in combined.columns])
        )

    return for_each_trigger(anomaly_stream, process_batch, checkpoint, trigger)


def start_table_alerts(
    loads: DataFrame,
    settings: DataFrame,
    alerts: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    min_gap: timedelta = HOUR,
    outbox: Table | None = None,
) -> StreamingQuery:
    """Write one alert per upstream table and commit with failures, throttled per table.

    A table is throttled unless `settings` give it an `email_mode` other than 'hourly'. If a commit
    spans two triggers, its row is updated. The append-only `outbox` receives each sent alert once,
    with its values at send time. Loads must arrive in `ingested_at` order.
    """
    state = KeyedState(
        checkpoint, "last_alerts", layout(TABLE_ALERTS, last_sent=TIME), BY_TABLE
    )
    email_modes = settings.select("table_name", "email_mode")
    key = [*BY_TABLE, "alert_time"]

    def process_batch(failures: DataFrame, ctx: TriggerContext) -> None:
        failure_counts = ctx.cache(
            failures.groupBy(*key).agg(F.count("*").alias("arrived"))
        )
        prev_state = ctx.cache(state.recall(ctx, failure_counts))
        last_sent = prev_state.selectExpr("table_name", "last_sent AS alert_time")
        throttled = throttle_alerts(
            failure_counts, BY_TABLE, min_gap, last_sent=last_sent
        )
        throttled = join_group_stats(
            throttled, email_modes, BY_TABLE, "left", stored=True
        )
        should_send = F.col("passes") | ~is_default_or("email_mode", "hourly")
        decisions = ctx.cache(
            null_safe_join(
                throttled.withColumnRenamed("sent", "passes"), prev_state, key, "left"
            )
            .withColumn(
                "failure_count", F.zeroifnull("failure_count") + F.col("arrived")
            )
            .withColumn("sent", F.coalesce("sent", should_send))
        )
        updated_keys = decisions.filter(F.isnotnull(TRIGGER_NUMBER)).select(
            *key, TRIGGER_NUMBER
        )
        ctx.upsert(alerts, decisions.select(*TABLE_ALERTS.names), updated_keys)
        if outbox:
            newly_sent = decisions.filter(F.col("sent") & F.isnull(TRIGGER_NUMBER))
            ctx.append(outbox, newly_sent.select(*key, "failure_count"))

        updates = decisions.withColumn(
            "last_sent", F.when(F.col("passes"), F.col("alert_time"))
        )
        latest_exprs = [
            F.max_by(name, "order").alias(name) for name in TABLE_ALERTS.names[1:]
        ]
        combined = updates.unionByName(prev_state, allowMissingColumns=True)
        combined = combined.withColumn(
            "order", F.struct("alert_time", "failure_count")
        ).groupBy(*BY_TABLE)
        state.add(
            ctx, combined.agg(*latest_exprs, F.max("last_sent").alias("last_sent"))
        )

    failures = loads.filter(has_failed()).selectExpr(
        "table_name", "ingested_at AS alert_time"
    )
    return for_each_trigger(
        failures, process_batch, checkpoint, trigger, reads_once=True
    )


def _preserve_sent_alerts(decisions: DataFrame, sent_alerts: DataFrame) -> DataFrame:
    """Preserve the `sent` flag and original subject of previously sent alerts."""
    subjects = sent_alerts.selectExpr("micro_batch_id", "subject AS posted")
    updates = {
        "sent": F.expr("sent OR posted IS NOT NULL"),
        "subject": F.nvl("posted", "subject"),
    }
    return (
        decisions.join(subjects, "micro_batch_id", "left")
        .withColumns(updates)
        .drop("posted")
    )
