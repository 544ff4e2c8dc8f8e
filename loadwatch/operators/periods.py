"""Baseline and current periods for drift checks, in one DataFrame with an `is_current` flag."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_periods(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Label rows at or after `cutoff` as current and earlier rows as baseline."""
    return df.withColumn("is_current", F.col(time_col) >= cutoff)


def union_periods(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union separate baseline and current DataFrames, adding the `is_current` flag."""
    labelled_baseline = baseline_df.withColumn("is_current", F.lit(False))
    return labelled_baseline.unionByName(
        current_df.withColumn("is_current", F.lit(True))
    )


def split_at(
    df: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows before `cutoff` and rows at or after it."""
    return df.filter(F.col(time_col) < cutoff), df.filter(F.col(time_col) >= cutoff)


def period_counts() -> list[Column]:
    """Return the row count aggregates `base_rows` and `cur_rows`."""
    return [
        F.expr("count_if(NOT is_current)").alias("base_rows"),
        F.expr("count_if(is_current)").alias("cur_rows"),
    ]
