"""Streaming monitor that reads the load table and logs the anomalies in each micro-batch.

After every trigger, the log matches the batch result for the loads read so far, regardless of
trigger boundaries and restarts. Open micro-batches are kept in state and re-evaluated as rows
arrive. Complete ones are finalized and handed off for alerting. If a late row arrives for a
complete micro-batch, that micro-batch is reread from the load table and its entries are replaced.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwatch.operators.anomalies import (
    MONITORED_FIELDS,
    detect_anomalies,
    select_monitored_columns,
)
from loadwatch.operators.joins import join_group_stats
from loadwatch.schemas import BY_MICRO_BATCH, TEXT, layout
from loadwatch.session import materialize, create_small_df
from loadwatch.settings import MonitorSettings
from loadwatch.sources.tables import Table
from loadwatch.streaming.progress import observe_arrivals
from loadwatch.streaming.settling import Frontier
from loadwatch.streaming.triggers import (
    DEFAULT_TRIGGER,
    TriggerState,
    TriggerContext,
    for_each_trigger,
)

# Maximum time to delay a micro-batch's alert for a lagging or idle source partition.
DEFAULT_WAIT = timedelta(minutes=5)

_FRONTIER_SCHEMA = layout(frontier=TEXT)


def start_monitor(
    loads: DataFrame,
    source: Table,
    anomalies: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    settings: MonitorSettings = MonitorSettings(),
    handover: Table | None = None,
    max_wait: timedelta = DEFAULT_WAIT,
) -> StreamingQuery:
    """Keep `anomalies` up to date from `loads`, a streaming read of the `source` table.

    Once a micro-batch is complete, its anomalies are appended to `handover`, which can be read as
    a stream. After a late row, they are all appended again with a higher `judgement`. Loads without
    anomalies write to neither table.
    """
    projected = observe_arrivals(select_monitored_columns(loads), "ingested_at")
    frontier_state = TriggerState(checkpoint, "frontier", _FRONTIER_SCHEMA)
    open_batch_state = TriggerState(
        checkpoint, "growing_micro_batches", projected.schema
    )
    micro_batch_id = F.col("micro_batch_id")

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        frontier_row = frontier_state.recall(ctx).first() if ctx.number else None
        prev_frontier = (
            Frontier.from_json(frontier_row["frontier"]) if frontier_row else Frontier()
        )
        now, min_id, max_ids = _get_batch_bounds(batch)
        frontier = prev_frontier.advanced(max_ids, now, max_wait)
        frontier_state.keep(
            ctx,
            create_small_df(
                ctx.spark, [{"frontier": frontier.to_json()}], _FRONTIER_SCHEMA
            ),
        )
        if not max_ids and not prev_frontier.waiting:
            return

        new_rows = batch.select(*projected.columns)
        is_complete = micro_batch_id < frontier.settled_below
        rows = open_batch_state.recall(ctx).union(
            new_rows.filter(micro_batch_id >= prev_frontier.settled_below)
        )
        reopened_ids = None
        if max_ids and min_id < prev_frontier.settled_below:
            is_late = micro_batch_id.between(min_id, prev_frontier.settled_below - 1)
            reopened_ids = materialize(
                new_rows.filter(is_late).select(micro_batch_id).distinct()
            )
            history = source.read(
                ctx.spark, projected.schema, recursiveFileLookup="true"
            )
            rows = rows.union(
                join_group_stats(
                    history.filter(is_late), reopened_ids, BY_MICRO_BATCH, stored=True
                )
            )
        if frontier.waiting:
            open_batch_state.keep(ctx, rows.filter(~is_complete))

        # Anomalies are rare, so rebalance to avoid writing one small file per input task.
        detected = ctx.cache(detect_anomalies(rows, settings).hint("rebalance"))
        has_complete, has_open = detected.agg(
            F.bool_or(is_complete), F.bool_or(~is_complete)
        ).first()
        if has_open or (prev_frontier.waiting and anomalies.exists(ctx.spark)):
            anomalies.put(detected.filter(~is_complete), f"{ctx.query_id}_growing")
        if reopened_ids is not None and (has_complete or anomalies.exists(ctx.spark)):
            ctx.upsert(anomalies, detected.filter(is_complete), reopened_ids)
            # A marker row with no anomaly signals that a micro-batch was re-evaluated, even if now clean.
            _append_handoff_anomalies(
                ctx,
                handover,
                detected.filter(is_complete).unionByName(reopened_ids, True),
            )
        elif has_complete:
            ctx.append(anomalies, detected.filter(is_complete))
            _append_handoff_anomalies(ctx, handover, detected.filter(is_complete))

    return for_each_trigger(
        _with_trigger_time(projected), process_batch, checkpoint, trigger
    )


def start_record_monitor(
    records: DataFrame,
    anomalies: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    settings: MonitorSettings = MonitorSettings(),
    handover: Table | None = None,
) -> StreamingQuery:
    """Monitor load records that lack arrival metadata, such as those from another ingest job.

    Each trigger is treated as one micro-batch, so results depend on trigger timing.
    """

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        arrival_columns = {
            "row_id": F.monotonically_increasing_id(),
            "micro_batch_id": F.lit(ctx.number).cast("long"),
            "ingested_at": F.lit(datetime.now(UTC)),
        }
        detected = ctx.cache(
            detect_anomalies(materialize(batch.withColumns(arrival_columns)), settings)
        )
        if not detected.isEmpty():
            ctx.append(anomalies, detected)
            _append_handoff_anomalies(ctx, handover, detected)

    monitored = records.select(*MONITORED_FIELDS)
    return for_each_trigger(
        monitored, process_batch, checkpoint, trigger, reads_once=True
    )


def _append_handoff_anomalies(
    ctx: TriggerContext, handover: Table | None, anomalies: DataFrame
) -> None:
    if handover:
        ctx.append(
            handover, anomalies.withColumn("judgement", F.lit(ctx.number).cast("long"))
        )


def _get_batch_bounds(batch: DataFrame) -> tuple[float, int | None, dict[str, int]]:
    """Return the trigger time, the minimum micro-batch ID, and the maximum ID per topic partition."""
    partition = (
        F.col("topic_partition") if "topic_partition" in batch.columns else F.lit("all")
    )
    agg_exprs = F.max("trigger_time"), F.min("micro_batch_id"), F.max("micro_batch_id")
    partition_stats = batch.groupBy(partition.cast("string")).agg(*agg_exprs).collect()
    id_ranges = {
        name: (min_id, max_id)
        for name, _, min_id, max_id in partition_stats
        if max_id is not None
    }
    return (
        max(trigger_time for _, trigger_time, _, _ in partition_stats),
        min((min_id for min_id, _ in id_ranges.values()), default=None),
        {name: max_id for name, (_, max_id) in id_ranges.items()},
    )


def _with_trigger_time(stream: DataFrame) -> DataFrame:
    """Add a `trigger_time` column that stays the same when a trigger is retried.

    Spark skips triggers without input, so add an all-null heartbeat row to each to let timeouts fire.
    """
    rate_reader = stream.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = rate_reader.options(rowsPerBatch=1, numPartitions=1).load().select()
    with_heartbeats = stream.unionByName(heartbeats, allowMissingColumns=True)
    return with_heartbeats.withColumn(
        "trigger_time", F.current_timestamp().cast("double")
    )
