"""Catalog of input tables, each a `<name>.parquet` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from loadwatch import schemas

INPUT_TABLES = {
    "table_batches": schemas.LOAD_TABLE,
    "load_messages": schemas.MESSAGES,
    "load_runs": schemas.LOAD_RUNS,
    "system_metrics": schemas.METRICS,
    "load_features": schemas.PROFILES,
    "load_reviews": schemas.VERDICTS,
    "monitor_settings": schemas.TABLE_SETTINGS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, trigger_bytes: int = 16 << 30
) -> DataFrame:
    """Stream the table's files in place, reading about `trigger_bytes` per trigger."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxBytesPerTrigger", trigger_bytes
    )
    # Use a glob, because the streaming file source only accepts a plain path if it is a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
