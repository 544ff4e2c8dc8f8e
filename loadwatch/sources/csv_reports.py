"""Read and write CSV reports in the RFC 4180 dialect, which differs from Spark's defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Double quotes instead of backslash-escaping them, and preserve whitespace and line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_report(df: DataFrame, path: str, folder_by: str | None = None) -> None:
    """Write a new report; null and '' both become an empty field.

    If `folder_by` is set, partition by that column with dynamic partition overwrite, so later
    writes add new partitions or replace only the matching ones.
    """
    writer = df.write.options(emptyValue="", **_CSV_OPTIONS)
    if folder_by:
        writer = writer.partitionBy(folder_by).mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )
