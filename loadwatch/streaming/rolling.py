"""Stateful detectors that score each incoming row against the preceding rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwatch.functions.stats import EPSILON, null_as_false
from loadwatch.operators.metrics import finite_readings
from loadwatch.operators.ordered import latest_row, trailing_rows
from loadwatch.operators.smoothing import with_ewma
from loadwatch.operators.zscores import zscore_rolling
from loadwatch.schemas import BY_TABLE, DOUBLE, METRICS, ROW_COUNT, layout
from loadwatch.settings import MonitorSettings
from loadwatch.sources.tables import Table
from loadwatch.streaming.triggers import (
    DEFAULT_TRIGGER,
    TRIGGER_NUMBER,
    KeyedState,
    TriggerContext,
    for_each_trigger,
)

ZSCORE_HITS = (
    f"row_id bigint, table_name string, batch_id string, {ROW_COUNT} int, zscore double"
)
SMOOTHED_POINTS = "metric_name string, recorded_at timestamp, metric_value double, ewma double, flagged boolean"

# A metric's EWMA resumes from two seed rows: the average before its last point, and that point.
_PRIOR_AVERAGE, _LAST_POINT, _NEW_POINT = range(3)


def start_rolling_zscore(
    loads: DataFrame,
    hits: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    settings: MonitorSettings = MonitorSettings(),
) -> StreamingQuery:
    """Detect row count outliers per table by rolling z-score. Loads must arrive in `row_id` order."""
    counts = loads.select("row_id", "table_name", "batch_id", ROW_COUNT)
    window_size = settings.window_n
    order_by = ["row_id"]
    get_recent_loads = partial(
        trailing_rows, by=BY_TABLE, order=order_by, n=window_size - 1
    )
    state = KeyedState(
        checkpoint, "last_loads", counts.schema, BY_TABLE, get_recent_loads
    )

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        # Write state first to populate the cache: two readers of a cold cache would both scan the input.
        # A trigger never reads its own state updates, even when it is retried.
        state.add(ctx, get_recent_loads(batch))
        new_rows = batch.withColumn("is_new", F.lit(True))
        rows = new_rows.unionByName(
            ctx.cache(state.recall(ctx, batch)), allowMissingColumns=True
        )
        outliers = zscore_rolling(
            rows, ROW_COUNT, BY_TABLE, order_by, window_size, settings.z_threshold
        )
        ctx.append(hits, outliers.filter("is_new").select(*batch.columns, "zscore"))

    return for_each_trigger(counts, process_batch, checkpoint, trigger)


def start_metric_smoothing(
    metrics: DataFrame,
    points: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    span: int = 10,
    tolerance: float = 0.5,
) -> StreamingQuery:
    """Append each metric's points with their exponentially weighted moving average over `span`.

    A point is a metric's maximum reading at one timestamp. It is flagged if its relative deviation
    from the previous average exceeds `tolerance`. If a point's readings are split across triggers,
    its row is updated. Readings must arrive in time order; late ones are scored in arrival order.
    """
    group_by = ["metric_name"]
    order_by = ["role", "recorded_at"]
    alpha = 2 / (span + 1)
    state = KeyedState(
        checkpoint, "last_points", layout(METRICS, previous_ewma=DOUBLE), group_by
    )
    point_key = [*group_by, "recorded_at"]

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        previous = ctx.cache(state.recall(ctx, batch))
        seed_rows = previous.selectExpr(
            "metric_name",
            f"""stack(2,
                previous_ewma, NULL, {_PRIOR_AVERAGE},
                metric_value, recorded_at, {_LAST_POINT}
            ) AS (metric_value, recorded_at, role)""",
        ).filter("metric_value IS NOT NULL")
        readings = seed_rows.union(batch.withColumn("role", F.lit(_NEW_POINT)))
        merged = readings.groupBy(*point_key).agg(
            F.max("metric_value").alias("metric_value"),
            F.min("role").alias("role"),
            (F.max("role") == _NEW_POINT).alias("is_new"),
        )
        smoothed = ctx.cache(
            with_ewma(merged, "metric_value", group_by, order_by, alpha, readings)
        )
        excess = F.expr("abs(metric_value - previous_ewma)") - tolerance * F.abs(
            "previous_ewma"
        )
        scored = smoothed.filter("is_new").withColumn(
            "flagged", null_as_false(excess > EPSILON)
        )
        is_last_point = F.col("role") == _LAST_POINT
        replaced_keys = previous.select(*point_key, TRIGGER_NUMBER).join(
            scored.filter(is_last_point), point_key, "semi"
        )
        ctx.upsert(
            points,
            scored.select(*point_key, "metric_value", "ewma", "flagged"),
            replaced_keys,
        )
        state.add(ctx, latest_row(smoothed, group_by, order_by))

    return for_each_trigger(
        finite_readings(metrics), process_batch, checkpoint, trigger
    )
