"""Compact the small files created by frequent appends to a date-partitioned load table."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.functions.times import utc_date
from loadwatch.sources.tables import Table

PARTITION_COLUMN = "ingest_date"
MAX_ROWS_PER_FILE = 1_000_000

# Each task writes about this many files, which limits the undersized files per partition.
_FILES_PER_TASK = 4
# Rewrite a month of partitions at a time to bound staging storage and the work lost in a crash.
_DAYS_PER_BATCH = 31


def append_by_day(loads: DataFrame, table: Table) -> None:
    """Append loads partitioned by `ingest_date`. Each task writes one file per date it holds."""
    dated_loads = loads.withColumn(PARTITION_COLUMN, utc_date("ingested_at"))
    dated_loads.write.save(table.path, table.format, "append", PARTITION_COLUMN)


def day_files(spark: SparkSession, table: Table) -> DataFrame:
    """Return each partition's `day_rows`, `day_files` and maximum rows per file (`fullest`)."""
    file_paths = table.read(spark, f"{PARTITION_COLUMN} date").select(
        PARTITION_COLUMN, "_metadata.file_path"
    )
    per_file = (
        file_paths.groupBy(PARTITION_COLUMN, "file_path")
        .agg(F.count("*").alias("n"))
        .groupBy(PARTITION_COLUMN)
    )
    return per_file.agg(
        F.sum("n").alias("day_rows"),
        F.count("*").alias("day_files"),
        F.max("n").alias("fullest"),
    )


def compact_partitions(
    spark: SparkSession,
    table: Table,
    cutoff_date: date,
    file_rows: int = MAX_ROWS_PER_FILE,
) -> list[str]:
    """Compact eligible partitions before `cutoff_date` and return their dates.

    A partition is eligible if any file exceeds `file_rows` rows or its files are under half full
    on average. A second run therefore rewrites nothing, and an interrupted run is safe to retry.
    """
    table.finish_rewrite(spark, PARTITION_COLUMN)
    to_compact = day_files(spark, table).filter(
        (F.col(PARTITION_COLUMN) < F.lit(cutoff_date.isoformat()))
        & F.expr(
            f"fullest > {file_rows} OR day_files > ceil(2 * day_rows / {file_rows})"
        )
    )
    # Collect dates as strings because very old dates do not round-trip through Python.
    partition_sizes = sorted(
        to_compact.select(F.col(PARTITION_COLUMN).cast("string"), "day_rows").collect()
    )
    for start in range(0, len(partition_sizes), _DAYS_PER_BATCH):
        days, row_counts = map(
            list, zip(*partition_sizes[start : start + _DAYS_PER_BATCH], strict=True)
        )
        batch_rows = table.read(spark).filter(
            F.col(PARTITION_COLUMN).cast("string").isin(days)
        )
        task_counts = F.lit(
            [math.ceil(n / (_FILES_PER_TASK * file_rows)) for n in row_counts]
        )
        num_tasks = F.map_from_arrays(F.lit(days), task_counts)[
            F.col(PARTITION_COLUMN).cast("string")
        ]
        table.rewrite(
            batch_rows,
            PARTITION_COLUMN,
            F.pmod(F.xxhash64(*batch_rows.columns), num_tasks),
            file_rows,
        )
    return [day for day, _ in partition_sizes]
