"""Incrementally maintained tables derived from the load table.

Increments must be merged in order of their IDs. Each stored row tracks the latest increment
merged into it, so merges are idempotent.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.functions.loads import batch_id_time, has_failed
from loadwatch.functions.times import utc_date
from loadwatch.operators import moments
from loadwatch.operators.records import to_typed_loads, with_event_time
from loadwatch.schemas import ROW_COUNT
from loadwatch.sources.tables import Table

LOAD_OUTCOMES_SCHEMA = """
    batch_id string, table_name string, last_row_id bigint, process_status string,
    source_record_count int, load_timestamp string, first_ingested_at timestamp, deliveries bigint,
    ever_failed boolean
"""
_PROFILE_SUMS_SCHEMA = """
    table_name string, load_date date, load_count bigint, min_count int, max_count int,
    n bigint, total decimal(24,0), squares decimal(32,0)
"""


def split_into_increments(
    df: DataFrame, order: str, boundaries: Sequence[datetime | float]
) -> Iterator[DataFrame]:
    """Split `df` into [start, stop) ranges of the `order` column at the ascending `boundaries`."""
    for start, stop in pairwise([None, *boundaries, None]):
        from_start = df if start is None else df.filter(F.col(order) >= start)
        yield from_start if stop is None else from_start.filter(F.col(order) < stop)


def write_typed_loads(loads: DataFrame, typed_table: Table) -> None:
    """Write loads with parsed timestamps, partitioned by date. A rerun overwrites the table."""
    typed_table.replace_where(to_typed_loads(loads), "load_date")


def merge_load_outcomes(
    increment: DataFrame, increment_id: int, outcomes_table: Table
) -> None:
    """Upsert the latest outcome of each load, merging redelivered and retried records into one row.

    The table is partitioned by the date in the batch ID, so an increment rewrites few partitions.
    """
    latest = F.max_by(F.struct("process_status", ROW_COUNT, "load_timestamp"), "row_id")
    updates = (
        increment.filter(F.col("batch_id") != "")
        .groupBy("batch_id", "table_name")
        .agg(
            F.max("row_id").alias("last_row_id"),
            latest.alias("latest"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.lit(increment_id).cast("long").alias("merged_through"),
            F.count("*").alias("deliveries"),
            (F.count_if(has_failed()) > 0).alias("ever_failed"),
        )
        .select("*", "latest.*", utc_date(batch_id_time("batch_id")).alias("key_date"))
        .drop("latest")
    )
    outcomes_table.merge(
        updates,
        ["batch_id", "table_name"],
        "key_date",
        "merged_through",
        _merge_outcome_columns,
    )


def _merge_outcome_columns(old: Column, new: Column) -> dict[str, Column]:
    latest = F.when(new["last_row_id"] > old["last_row_id"], new).otherwise(old)
    outcome_cols = ("last_row_id", "process_status", ROW_COUNT, "load_timestamp")
    return {
        **{name: latest[name] for name in outcome_cols},
        "first_ingested_at": F.least(
            old["first_ingested_at"], new["first_ingested_at"]
        ),
        "deliveries": old["deliveries"] + new["deliveries"],
        "ever_failed": old["ever_failed"] | new["ever_failed"],
    }


def merge_daily_profile(
    increment: DataFrame, increment_id: int, profile_table: Table
) -> None:
    """Upsert row count statistics by table and event date, no matter how late loads arrive."""
    sums = [
        column.alias(name) for name, column in moments.power_sums(ROW_COUNT).items()
    ]
    updates = (
        with_event_time(increment)
        .groupBy("table_name", utc_date("event_time").alias("load_date"))
        .agg(
            F.count("*").alias("load_count"),
            F.min(ROW_COUNT).alias("min_count"),
            F.max(ROW_COUNT).alias("max_count"),
            F.lit(increment_id).cast("long").alias("merged_through"),
            *sums,
        )
    )

    def merge_stats(old: Column, new: Column) -> dict[str, Column]:
        totals = {
            name: F.coalesce(old[name] + new[name], old[name], new[name])
            for name in ("load_count", "n", "total", "squares")
        }
        return {
            **totals,
            "min_count": F.least(old["min_count"], new["min_count"]),
            "max_count": F.greatest(old["max_count"], new["max_count"]),
        }

    profile_table.merge(
        updates, ["table_name"], "load_date", "merged_through", merge_stats
    )


def read_daily_profile(spark: SparkSession, profile_table: Table) -> DataFrame:
    """Read the daily profile, deriving mean and population standard deviation from stored sums."""
    moments_col = moments.moments_from_sums(
        F.col("n"), F.col("total"), F.col("squares")
    )
    profile = profile_table.read_or_empty(spark, _PROFILE_SUMS_SCHEMA).withColumn(
        "moments", moments_col
    )
    return profile.select(
        "table_name",
        "load_date",
        "load_count",
        F.expr("load_count - n AS null_count"),
        "min_count",
        "max_count",
        moments.mean().alias("mean_count"),
        moments.stddev().alias("deviation"),
    )


def get_versions_as_of(
    loads: DataFrame, timestamps: Sequence[datetime]
) -> list[int | None]:
    """Return the load table version (latest committed micro-batch ID) as of each timestamp."""
    committed_ids = [
        F.when(F.col("ingested_at") <= ts, F.col("micro_batch_id")) for ts in timestamps
    ]
    return list(loads.agg(*map(F.max, committed_ids)).first())


def get_snapshot(loads: DataFrame, as_of: int | datetime | None) -> DataFrame:
    """Return a snapshot of the append-only load table as of a version or timestamp.

    Each append covers a distinct version range, so file statistics let the scan skip later appends.
    """
    version = (
        get_versions_as_of(loads, [as_of])[0] if isinstance(as_of, datetime) else as_of
    )
    return loads.filter(F.col("micro_batch_id") <= F.lit(version))
