"""Sliding-window failure rates and sessionisation of failures into incidents."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwatch.functions.loads import has_failed, non_negative_record_count
from loadwatch.functions.times import (
    interval_index,
    month_start,
    parse_wire_time,
    shift_time,
    utc_date,
)
from loadwatch.operators.ordered import latest_row, cumulative_frame
from loadwatch.schemas import BY_TABLE, LONG, TEXT, TIME, layout
from loadwatch.sources.tables import Table
from loadwatch.streaming.triggers import (
    DEFAULT_TRIGGER,
    PART,
    PART_ROWS,
    TRIGGER_NUMBER,
    KeyedState,
    TriggerContext,
    append_stream,
    for_each_trigger,
    assign_partitions,
    limit_state_partitions,
    upsert_stream,
)

FAILURE_RATES = """
    process_stage string, window_start timestamp, load_count bigint, failed_count bigint,
    failure_rate double
"""
INCIDENTS = layout(
    table_name=TEXT,
    first_failure=TIME,
    last_failure=TIME,
    failure_count=LONG,
    records_affected=LONG,
)

# Spark's watermark starts at 1970 and drops older rows. This offset shifts even year 1 past it.
_CLOCK_OFFSET = timedelta(weeks=104_000)


def start_failure_rates(
    loads: DataFrame,
    rates: Table,
    set_aside: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    length: str = "1 hour",
    slide: str = "15 minutes",
    max_delay: timedelta = timedelta(hours=2),
    state_partitions: int = 8,
) -> dict[str, StreamingQuery]:
    """Maintain each stage's failure rate per sliding window, including open windows.

    Loads whose event time is unparseable, after ingestion or over `max_delay` before it go to
    `set_aside` with a reason. Lateness therefore depends on the row and not on the trigger, and if
    loads arrive in `ingested_at` order, the watermark only evicts state and never drops rows.
    The state is one row per stage and open window, in at most `state_partitions` partitions.
    """
    event_time = F.col("event_time")
    reject_reason = (
        F.when(event_time.isNull(), "untimed")
        .when(event_time > F.col("ingested_at"), "future")
        .when(event_time < shift_time("ingested_at", -max_delay), "late")
    )
    parsed = loads.withColumn("event_time", parse_wire_time("table_timestamp"))
    classified = parsed.withColumn("set_aside_reason", reject_reason)
    windowed_rates = (
        classified.filter("set_aside_reason IS NULL")
        .withColumn("event_time", shift_time(event_time, _CLOCK_OFFSET))
        .withWatermark("event_time", f"{max_delay.total_seconds():.0f} seconds")
        .groupBy("process_stage", F.window("event_time", length, slide))
        .agg(
            F.count("*").alias("load_count"),
            F.count_if(has_failed()).alias("failed_count"),
        )
        .withColumn("window_start", shift_time("window.start", -_CLOCK_OFFSET))
        .select(
            "process_stage",
            "window_start",
            "load_count",
            "failed_count",
            F.expr("failed_count / load_count AS failure_rate"),
            month_start(utc_date("window_start")).alias("month"),
        )
    )
    key = ["process_stage", "window_start"]
    merge = partial(rates.merge, key=key, partition="month", version="load_count")
    rejected = classified.filter("set_aside_reason IS NOT NULL").drop("event_time")
    with limit_state_partitions(loads.sparkSession, at_most=state_partitions):
        rates_query = upsert_stream(
            windowed_rates, merge, f"{checkpoint}/rates", trigger
        )
    return {
        "failure_rates": rates_query,
        "set_aside": append_stream(
            rejected, set_aside, f"{checkpoint}/set_aside", trigger
        ),
    }


def start_incidents(
    loads: DataFrame,
    incidents: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    gap: timedelta = timedelta(minutes=30),
    part_rows: int = PART_ROWS,
) -> StreamingQuery:
    """Sessionise each table's failures into incidents, grouping those at most `gap` apart.

    Each incident has one row, inserted on its first failure and updated as more arrive. Loads must
    arrive in `ingested_at` order.
    """
    state = KeyedState(
        checkpoint, "last_incidents", layout(INCIDENTS, part=LONG), BY_TABLE
    )
    key = [*BY_TABLE, "first_failure"]

    def upsert_incidents(batch: DataFrame, ctx: TriggerContext) -> None:
        combined = batch.unionByName(state.recall(ctx, batch), allowMissingColumns=True)
        changed = ctx.cache(_merge_incidents(combined, gap).filter("is_new"))
        updated_keys = changed.filter(F.isnotnull(TRIGGER_NUMBER)).select(
            *key, TRIGGER_NUMBER, PART
        )
        upserts = assign_partitions(changed.select(*INCIDENTS.names), key, part_rows)
        ctx.upsert(incidents, upserts, updated_keys)
        state.add(ctx, latest_row(upserts, BY_TABLE, ["first_failure"]))

    failures = loads.filter(has_failed()).select(
        "table_name",
        F.col("ingested_at").alias("first_failure"),
        F.col("ingested_at").alias("last_failure"),
        F.lit(1).alias("failure_count"),
        non_negative_record_count().alias("records_affected"),
        F.lit(True).alias("is_new"),
    )
    return for_each_trigger(failures, upsert_incidents, checkpoint, trigger)


def _merge_incidents(partial_incidents: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial incidents that are at most `gap` apart.

    Those ending in the same time bucket of length `gap` always merge, so they are pre-aggregated
    before the shuffle. A hot table then sends only one row per bucket to its window partition.
    """
    agg_exprs = [
        F.min("first_failure").alias("first_failure"),
        *[
            F.max(name).alias(name)
            for name in ("last_failure", "is_new", TRIGGER_NUMBER, PART)
        ],
        *[F.sum(name).alias(name) for name in ("failure_count", "records_affected")],
    ]
    window = Window.partitionBy(*BY_TABLE).orderBy("last_failure")
    exceeds_gap = F.col("first_failure") > shift_time(
        F.lag("last_failure").over(window), gap
    )
    return (
        partial_incidents.groupBy(*BY_TABLE, interval_index("last_failure", gap))
        .agg(*agg_exprs)
        .withColumn("after_calm", exceeds_gap)
        .withColumn("incident", F.count_if("after_calm").over(cumulative_frame(window)))
        .groupBy(*BY_TABLE, "incident")
        .agg(*agg_exprs)
    )
