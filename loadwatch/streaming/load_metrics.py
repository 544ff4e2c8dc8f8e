"""Streaming job that keeps load latency and throughput up to date in the metric log."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwatch.functions.times import interval_index
from loadwatch.operators.metrics import (
    INTERVAL_SUMS,
    METRIC_INTERVAL,
    interval_sums,
    metrics_of_sums,
)
from loadwatch.schemas import ROW_COUNT
from loadwatch.sources.tables import Table
from loadwatch.streaming.triggers import (
    DEFAULT_TRIGGER,
    PART,
    PART_ROWS,
    TRIGGER_NUMBER,
    KeyedState,
    TriggerContext,
    for_each_trigger,
)

TIMED_FIELDS = ("batch_start_timestamp", "batch_end_timestamp", ROW_COUNT)


def start_load_metrics(
    loads: DataFrame,
    metric_log: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    interval: timedelta = METRIC_INTERVAL,
) -> StreamingQuery:
    """Upsert one row per metric into `metric_log` for every interval in which a load ended.

    The state holds three running sums per interval, so a load updates its interval no matter how
    late it arrives. Rows written to `metric_log` by other jobs are left unchanged.
    """
    key, *sum_columns = INTERVAL_SUMS.names
    state = KeyedState(checkpoint, "interval_sums", INTERVAL_SUMS, [key])
    # Partition by time, since late loads mostly fall into the newest partitions.
    partition = interval_index(key, interval * PART_ROWS).alias(PART)

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        batch_sums = ctx.cache(interval_sums(batch, interval))
        combined = batch_sums.unionByName(
            state.recall(ctx, batch_sums), allowMissingColumns=True
        )
        last_trigger = F.max(TRIGGER_NUMBER).alias(TRIGGER_NUMBER)
        sum_exprs = [F.sum(name).alias(name) for name in sum_columns]
        totals = ctx.cache(combined.groupBy(key).agg(*sum_exprs, last_trigger))
        recorded_at = F.lit(datetime.now(UTC)).alias("recorded_at")
        metrics = metrics_of_sums(totals, interval).select("*", recorded_at, partition)
        ctx.upsert(
            metric_log, metrics, totals.select(key, TRIGGER_NUMBER, partition).dropna()
        )
        state.add(ctx, totals)

    load_timings = loads.select(*TIMED_FIELDS)
    return for_each_trigger(
        load_timings, process_batch, checkpoint, trigger, reads_once=True
    )
