"""Table storage with idempotent write operations, so that jobs can be rerun safely.

Parquet is the default format. With `format="delta"` and the Delta connector on the classpath, the
same calls run as Delta transactions.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loadwatch.operators.joins import null_safe_join
from loadwatch.schemas import TEXT, layout
from loadwatch.session import cached, session_settings, get_checkpoint_dir
from loadwatch.sources import files

# Session settings required by the Delta connector.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}
# In non-Delta formats, this partition column gives each `append_once` and `put` its own directory.
WRITE_ID = "write_id"
# Staging directory for the rows of an in-progress rewrite. Readers ignore it.
_PENDING = "_pending"

# Maps the existing and incoming rows (as structs) to custom update expressions, keyed by column.
Combine = Callable[[Column, Column], Mapping[str, Column]]

# Opening a file is slow regardless of row count, so spread small partitions across all cores.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}


@dataclass(frozen=True)
class Table:
    """A path-based table on any file system that Spark supports, such as abfss:// or hdfs://."""

    path: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if not self.path:
            raise ValueError("a table needs a storage location")

    def exists(self, spark: SparkSession) -> bool:
        return files.exists(spark, self.path)

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str | None = None,
        **options: str,
    ) -> DataFrame:
        """Read the columns in `schema`, defaulting to the merged schema of all writes."""
        reader = (
            spark.read.format(self.format)
            .option("mergeSchema", True)
            .options(**options)
        )
        return self._load(reader, schema)

    def read_or_empty(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(spark, schema) if self.exists(spark) else _empty_df(spark, schema)
        )

    def follow(
        self, spark: SparkSession, schema: StructType | str, **options: str
    ) -> DataFrame:
        """Read existing and future rows as a stream. The table must be append-only."""
        if not self.exists(spark):
            raise FileNotFoundError(
                f"no table at {self.path}; start the job that writes it first"
            )
        reader = spark.readStream.format(self.format).options(**options)
        return self._load(reader.option("recursiveFileLookup", True), schema)

    def initialise(self, spark: SparkSession, schema: StructType) -> None:
        """Create the table if it is missing, so that streams can read it before it has any rows."""
        if self.format != "delta":
            files.make_folder(spark, self.path)
        elif not self.exists(spark):
            self.create(self.read_or_empty(spark, schema))

    def create(self, df: DataFrame) -> None:
        """Write a new table, failing if it already exists."""
        df.write.format(self.format).save(self.path)

    def append(self, df: DataFrame) -> None:
        self.append_once(df, uuid4().hex)

    def append_once(self, df: DataFrame, app_id: str, version: int = 0) -> None:
        """Append `df` atomically, unless `app_id` has already committed this `version`.

        New columns are allowed. Files are never rewritten, so the table can be a streaming source.
        """
        spark = df.sparkSession
        writer = df.write.format(self.format)
        if self.format == "delta":
            writer = writer.options(
                txnAppId=app_id, txnVersion=version, mergeSchema=True
            )
            writer.mode("append").save(self.path)
            return
        target_path = self._folder_of(f"{app_id}_{version}")
        if not files.exists(spark, target_path):
            staging_path = f"{self.path}/_staged-{uuid4().hex}"
            writer.save(staging_path)
            files.publish_folder(spark, staging_path, target_path)

    def put(self, df: DataFrame, write_id: str, part_col: str | None = None) -> None:
        """Write `df`, overwriting any rows previously written with the same `write_id`.

        `part_col` splits the rows into writes named `<write_id>_<value>`, and is not stored.
        """
        if self.format == "delta":
            tagged = (df.drop(part_col) if part_col else df).withColumn(
                WRITE_ID, F.lit(write_id)
            )
            options = {
                "replaceWhere": f"{WRITE_ID} = '{write_id}'",
                "mergeSchema": True,
            }
            tagged.write.save(self.path, self.format, "overwrite", **options)
        elif part_col:
            tagged = df.withColumn(
                WRITE_ID, F.concat_ws("_", F.lit(write_id), part_col)
            )
            self.replace_partitions(tagged.drop(part_col), WRITE_ID)
        else:
            df.write.save(self._folder_of(write_id), self.format, "overwrite")

    def withdraw(
        self, keys_df: DataFrame, write_ids: Sequence[str] | None = None
    ) -> None:
        """Delete the rows that match a row of `keys_df` on all of its columns.

        Only writes with matching rows are rewritten. Pass their `write_ids` to avoid a table scan.
        """
        spark = keys_df.sparkSession
        key_cols = keys_df.columns
        if not self.exists(spark):
            return
        if self.format == "delta":
            condition = " AND ".join(f"old.{name} <=> gone.{name}" for name in key_cols)
            statement = (
                f"MERGE INTO delta.`{self.path}` old USING {{keys}} gone ON {condition}"
            )
            spark.sql(f"{statement} WHEN MATCHED THEN DELETE", keys=keys_df)
            return
        self.finish_rewrite(spark, WRITE_ID)
        if write_ids is None:
            target = self.read(spark, layout(keys_df.schema, **{WRITE_ID: TEXT}))
            matches = (
                null_safe_join(target, keys_df, key_cols, "semi")
                .select(WRITE_ID)
                .distinct()
            )
            write_ids = [write_id for (write_id,) in matches.collect()]
        paths = [
            path
            for path in map(self._folder_of, write_ids)
            if files.exists(spark, path)
        ]
        if paths:
            affected = spark.read.load(
                paths, self.format, basePath=self.path, mergeSchema=True
            )
            with self._emptying(affected, WRITE_ID):
                self.rewrite(
                    null_safe_join(affected, keys_df, key_cols, "anti"), WRITE_ID
                )

    def replace_partitions(
        self,
        df: DataFrame,
        partition: str,
        bucket: Column | None = None,
        max_file_rows: int = 0,
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Spark sizes the files, unless `bucket` specifies which rows of a partition share a task.
        A positive `max_file_rows` limits the number of rows per file.
        """
        shuffled = (
            df.hint("rebalance", partition)
            if bucket is None
            else df.repartition(partition, bucket)
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": max_file_rows,
        }
        with session_settings(df.sparkSession, _SMALL_PARTITION_SETTINGS):
            shuffled.write.save(
                self.path, self.format, "overwrite", partition, **options
            )

    def replace_where(
        self, df: DataFrame, partition: str, condition: str = "true"
    ) -> None:
        """Replace the partitions matching `condition` (by default, the whole table) with `df`."""
        if not self.exists(df.sparkSession):
            self.replace_partitions(df, partition)
        elif self.format == "delta":
            df.write.save(
                self.path, self.format, "overwrite", partition, replaceWhere=condition
            )
        else:
            with self._emptying(
                self.read(df.sparkSession, df.schema).filter(condition), partition
            ):
                self.replace_partitions(df, partition)

    def rewrite(
        self,
        df: DataFrame,
        partition: str,
        bucket: Column | None = None,
        max_file_rows: int = 0,
        added: DataFrame | None = None,
    ) -> None:
        """Like `replace_partitions`, but safe when `df` reads from the partitions it overwrites.

        Spark replaces a partition by deleting it and moving the new one in, so the rows are staged
        until the overwrite completes. Call `finish_rewrite` before reading them.

        `added` holds the rows of new partitions. They overwrite nothing, so they are not staged,
        and the caller must write them again after a crash.
        """

        def write_partitions(rows: DataFrame) -> None:
            rows = rows if added is None else rows.unionByName(added)
            self.replace_partitions(rows, partition, bucket, max_file_rows)

        if self.format == "delta":
            write_partitions(df)
            return
        spark = df.sparkSession
        staging_path = f"{self.path}/_staged-{uuid4().hex}"
        pending_path = f"{self.path}/{_PENDING}"
        df.write.parquet(f"{staging_path}/rows")
        files.publish_folder(spark, staging_path, pending_path)
        write_partitions(spark.read.schema(df.schema).parquet(f"{pending_path}/rows"))
        # Commit with one rename, so that recovery never reads a partially deleted directory.
        files.publish_folder(spark, pending_path, staging_path)
        files.remove_working_folder(spark, staging_path)

    def finish_rewrite(self, spark: SparkSession, partition: str) -> None:
        """Complete any interrupted `rewrite`. Its staged rows are retained in `_recovered-*`."""
        pending_path = f"{self.path}/{_PENDING}"
        if files.exists(spark, pending_path):
            self.replace_partitions(
                spark.read.parquet(f"{pending_path}/rows"), partition
            )
            files.publish_folder(
                spark, pending_path, f"{self.path}/_recovered-{uuid4().hex}"
            )

    def merge(
        self,
        source: DataFrame,
        key: Sequence[str],
        partition: str,
        version: str,
        combine: Combine | None = None,
    ) -> None:
        """Upsert `source` into the table, rewriting only the affected partitions.

        `source` must have one row per key, and a key must never change partition. An existing row
        is updated only by a row with a greater `version`, so the merge is idempotent and a retry
        completes an interrupted one. Updates take the source values, except in the columns that
        `combine` returns. Rows in new partitions are written unchanged.
        """
        if not self.exists(source.sparkSession):
            self.replace_partitions(source, partition)
            return
        self.finish_rewrite(source.sparkSession, partition)
        with cached(source):
            # Cast to string, because very old dates do not round-trip through Python.
            partition_values = source.select(F.col(partition).cast("string")).distinct()
            affected = [value for (value,) in partition_values.collect()]
            if not affected:
                return
            new = self._new_partitions(source.sparkSession, partition, affected)
            in_existing = _in_partitions(
                partition, [value for value in affected if value not in new]
            )
            target = self.read(source.sparkSession, source.schema).filter(in_existing)
            upserts = source.filter(in_existing)
            added = source.filter(_in_partitions(partition, new))
            merged = _merge_rows(target, upserts, [*key, partition], version, combine)
            self.rewrite(merged, partition, added=added)

    def _new_partitions(
        self, spark: SparkSession, partition: str, values: Collection[str | None]
    ) -> set[str | None]:
        """Return the `values` with no partition yet. Empty for Delta, where paths are unreliable."""
        if self.format == "delta":
            return set()
        return {
            v
            for v in values
            if not files.partition_exists(spark, self.path, partition, v)
        }

    @contextmanager
    def _emptying(self, old_rows: DataFrame, partition: str) -> Iterator[None]:
        """On exit, truncate the partitions of `old_rows` that the block did not overwrite."""
        sample_files = old_rows.groupBy(partition).agg(
            F.min("_metadata.file_path").alias("path")
        )
        paths = [unquote(path) for (path,) in sample_files.select("path").collect()]
        yield
        empty_df = _empty_df(old_rows.sparkSession, old_rows.drop(partition).schema)
        for path in paths:
            dir_name = path.split("/")[-2]
            if dir_name.startswith(f"{partition}=") and files.exists(
                old_rows.sparkSession, path
            ):
                empty_df.write.save(f"{self.path}/{dir_name}", self.format, "overwrite")

    def _folder_of(self, write_id: str) -> str:
        return f"{self.path}/{WRITE_ID}={write_id}"

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        schema: StructType | str | None,
    ) -> DataFrame:
        if schema is None:
            return reader.load(self.path).drop(WRITE_ID)
        if self.format != "delta":
            reader = reader.schema(schema)
        return reader.load(self.path).select(*_as_struct(schema).names)


@dataclass(frozen=True)
class Storage:
    """A root directory for related tables and the checkpoints of the jobs that write them."""

    root: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("a storage location is required")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Storage":
        """Return storage at a unique path under the cluster's shared checkpoint directory."""
        return cls(
            f"{get_checkpoint_dir(spark).rstrip('/')}/loadwatch-{purpose}-{uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.path(name), self.format)

    def checkpoint(self, job_name: str) -> str:
        return self.path(f"checkpoints/{job_name}")


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = _as_struct(schema).fields
    return spark.range(0).select(
        [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )


def _in_partitions(partition: str, values: Collection[str | None]) -> Column:
    is_match = F.col(partition).cast("string").isin(list(values))
    return is_match | F.isnull(partition) if None in values else is_match


def _merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    version: str,
    combine: Combine | None,
) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    joined = target.select(F.struct("*").alias("old")).join(
        source.select(F.struct("*").alias("new")),
        [old[name].eqNullSafe(new[name]) for name in dict.fromkeys(key)],
        "full",
    )
    overrides = combine(old, new) if combine else {}
    updated = F.struct(
        *[
            overrides.get(f.name, new[f.name]).cast(f.dataType).alias(f.name)
            for f in source.schema
        ]
    )
    row = (
        F.when(old.isNull(), new)
        .when(new[version] > old[version], updated)
        .otherwise(old)
    )
    return joined.select(row.alias("row")).select("row.*")
