"""Spark session setup and the session configuration used by the operators."""

import re
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Session setting: a group with up to this many rows is always sorted by a single task.
UNSLICED_ROWS_KEY = "spark.loadwatch.unslicedRows"

_TEMP_CACHE_SETTINGS = {
    # Otherwise a cached result keeps every shuffle partition and writes one file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def session_builder(app_name: str = "loadwatch") -> SparkSession.Builder:
    """Return a builder with project defaults. The deployment sets master, sizing and credentials."""
    return (
        SparkSession.builder.appName(app_name).config(
            "spark.sql.session.timeZone", "UTC"
        )
        # The jobs run unattended, so don't open a Spark UI port by default.
        .config("spark.ui.enabled", "false")
        # Streams checkpoint small DataFrames on every trigger, which would otherwise accumulate.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Unlike the default INT96, this type has min/max statistics, so time filters can skip files.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Recording a Python call site for every expression slows down each trigger's planning.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_unsliced_rows(spark: SparkSession) -> int:
    return max(int(spark.conf.get(UNSLICED_ROWS_KEY, "25000")), 1)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder, visible to all executors, that the session names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a block. Partitions lost with an executor are recomputed."""
    with session_settings(df.sparkSession, _TEMP_CACHE_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow to avoid Python workers."""
    columns = {name: [row[name] for row in rows] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)
