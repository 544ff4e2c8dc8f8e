"""Exponentially weighted moving averages (EWMA), computed in parallel within a single series.

The recurrence is linear, so each slice of a series is smoothed independently and then corrected
using the EWMA carried in from earlier slices. The correction decays by a constant factor per row.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.operators.ordered import SlicedWindow, preceding_frame
from loadwatch.schemas import DOUBLE, layout
from loadwatch.session import materialize


def with_ewma(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    alpha: float,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `previous_ewma` and `ewma` = previous + alpha * (value - previous).

    `value` must be a column of finite doubles. On the first row of a series, `previous_ewma` is
    null and `ewma` is the row's own value. If `df` is expensive to compute, pass a similar
    DataFrame as `like` to plan the slices from.
    """
    window = SlicedWindow(df if like is None else like, by, order)
    numbered = (
        window.with_slice(df)
        .withColumn("_step", F.row_number().over(window.in_slice))
        .sortWithinPartitions(*window.slice_key, *order)
    )
    smoothed = numbered.mapInArrow(
        partial(_smooth_slices, value=value, alpha=alpha),
        layout(numbered.schema, previous_ewma=DOUBLE, ewma=DOUBLE),
    )
    if window.is_cut:
        smoothed = _correct_slice_ewma(materialize(smoothed), window, value, alpha)
    return smoothed.select(*df.columns, "previous_ewma", "ewma")


def _correct_slice_ewma(
    smoothed: DataFrame, window: SlicedWindow, value: str, alpha: float
) -> DataFrame:
    """Correct each slice's local EWMA using the EWMA carried in from the preceding slices."""

    def apply_correction(
        local_ewma: Column, steps: Column, seed: Column, carry_in: Column
    ) -> Column:
        return local_ewma + F.pow(1 - alpha, steps) * F.zeroifnull(carry_in - seed)

    slice_stats = smoothed.groupBy(*window.slice_key).agg(
        F.min_by(value, "_step").alias("seed"),
        F.max("_step").alias("steps"),
        F.max_by("ewma", "_step").alias("leaving"),
    )
    collected_stats = F.collect_list(F.struct("seed", "steps", "leaving"))
    carry_in_expr = F.aggregate(
        collected_stats.over(preceding_frame(window.across_slices)),
        F.lit(None).cast("double"),
        lambda acc, stats: apply_correction(
            stats["leaving"], stats["steps"], stats["seed"], acc
        ),
    )
    joined = window.join_slices(
        smoothed, slice_stats, {"_seed": F.col("seed"), "_entering": carry_in_expr}
    )
    step = F.col("_step")
    seed = F.col("_seed")
    carry_in = F.col("_entering")
    previous_ewma = apply_correction(F.col("previous_ewma"), step - 1, seed, carry_in)
    return joined.withColumns(
        {
            "previous_ewma": F.coalesce(previous_ewma, carry_in),
            "ewma": apply_correction(F.col("ewma"), step, seed, carry_in),
        }
    )


def _smooth_slices(
    batches: Iterator[pa.RecordBatch], value: str, alpha: float
) -> Iterator[pa.RecordBatch]:
    """Add the slice-local EWMA before and after each row. A slice may span multiple batches."""
    last_ewma = 0.0
    for batch in batches:
        values = pd.Series(np.concatenate([[last_ewma], batch[value].to_numpy()]))
        is_slice_start = batch["_step"].to_numpy() == 1
        slice_ids = np.concatenate([[0], np.cumsum(is_slice_start)])
        averages = (
            values.groupby(slice_ids).ewm(alpha=alpha, adjust=False).mean().to_numpy()
        )
        last_ewma = averages[-1]
        previous_ewma = pa.array(averages[:-1], mask=is_slice_start)
        ewma = pa.array(averages[1:])
        yield batch.append_column("previous_ewma", previous_ewma).append_column(
            "ewma", ewma
        )
