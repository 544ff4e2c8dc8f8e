"""File operations used by the jobs, for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def partition_exists(
    spark: SparkSession, path: str, column: str, value: str | None
) -> bool:
    """Check whether `path` has a `column=value` partition directory, given the value as a string."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return exists(
        spark, f"{path}/{catalog_utils.getPartitionPathString(column, value)}"
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def publish_folder(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Rename a staging directory to its final path, so readers see all of its files or none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target_dir)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_dir)[1], hadoop_path
    ):
        raise OSError(f"could not move {staging_dir} to {target_dir}")


def remove_working_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a working directory. The caller must have created it during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    # Use the session's Hadoop configuration, because storage credentials are often set there.
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
