"""Gap detection: time intervals with no loads and offsets with no messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadwatch.functions.times import HOUR, interval_index, to_micros, shift_time
from loadwatch.operators.ordered import SlicedWindow


def find_missing_intervals(
    df: DataFrame, time_col: str, by: Sequence[str], interval: timedelta = HOUR
) -> DataFrame:
    """Find runs of empty clock-aligned intervals between each group's first and last row.

    Only non-empty intervals are listed and compared, so the cost does not depend on gap length,
    and each window partition is bounded by the number of intervals rather than the row count.
    """
    slots = df.select(*by, interval_index(time_col, interval).alias("slot")).distinct()
    first_empty = F.lag("slot").over(Window.partitionBy(*by).orderBy("slot")) + 1
    gaps = slots.withColumn("first_empty", first_empty).filter("first_empty < slot")
    return gaps.select(
        *by,
        F.timestamp_micros(F.col("first_empty") * to_micros(interval)).alias(
            "gap_start"
        ),
        F.timestamp_micros(F.col("slot") * to_micros(interval)).alias("gap_end"),
        (F.col("slot") - F.col("first_empty")).alias("missing_intervals"),
    )


def find_time_gaps(
    df: DataFrame, time_col: str, by: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Find gaps between a group's consecutive rows that are strictly longer than `max_gap`.

    A gap runs from `last_seen` to `resumed_at`. Every group also has an open-ended gap after its
    last row, with a null `resumed_at`. A qualifying gap cannot fit inside a time bucket of length
    `max_gap`, so only the minimum and maximum timestamp of each bucket are shuffled.
    """
    buckets = df.groupBy(*by, interval_index(time_col, max_gap)).agg(
        F.min(time_col).alias("first_seen"), F.max(time_col).alias("last_seen")
    )
    resumed_at = F.lead("first_seen").over(
        Window.partitionBy(*by).orderBy("first_seen")
    )
    return buckets.select(*by, "last_seen", resumed_at.alias("resumed_at")).filter(
        F.isnull("resumed_at")
        | (F.col("resumed_at") > shift_time("last_seen", max_gap))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the broker timestamps before and after."""

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "first_missing": F.lag("log_offset").over(window) + 1,
                "time_before": F.lag("broker_time").over(window),
            }
        )

    offsets = messages.select("topic_partition", "log_offset", "broker_time")
    window = SlicedWindow(offsets, ["topic_partition"], ["log_offset"])
    gaps = window.look_back(offsets, 1, add_lag_columns).filter(
        "first_missing < log_offset"
    )
    return gaps.selectExpr(
        "topic_partition",
        "first_missing",
        "log_offset - 1 AS last_missing",
        "log_offset - first_missing AS missing_count",
        "time_before",
        "broker_time AS time_after",
    )


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Return each partition's stored offset range and the number of offsets missing from it."""
    ranges = messages.groupBy("topic_partition").agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.count("*").alias("stored_rows"),
    )
    return ranges.withColumn(
        "lost_offsets", F.expr("last_offset - first_offset + 1 - stored_rows")
    )
