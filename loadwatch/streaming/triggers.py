"""Helpers for starting streaming queries and making per-trigger processing idempotent."""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loadwatch.operators.joins import null_safe_join
from loadwatch.operators.ordered import latest_row
from loadwatch.schemas import LONG, layout
from loadwatch.session import cached, session_settings, shuffle_partitions
from loadwatch.sources import files
from loadwatch.sources.tables import Table

# A trigger is a processing-time interval or this value, which processes available data and stops.
AVAILABLE_NOW = "available-now"
DEFAULT_TRIGGER = "30 seconds"
# Column identifying the trigger that wrote a state row.
TRIGGER_NUMBER = "trigger_number"
# Partition column for large upserts, and the default number of rows per partition.
PART, PART_ROWS = "part", 2000


@dataclass
class TriggerContext:
    """Context for one trigger. After a crash, Spark retries it with the same number and rows."""

    spark: SparkSession
    query_id: str
    number: int
    cleanup: ExitStack = field(default_factory=ExitStack)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the trigger ends."""
        return self.cleanup.enter_context(cached(df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` unless a previous attempt already did. Call at most once per table and trigger."""
        table.append_once(df, self.query_id, self.number)

    def upsert(self, table: Table, df: DataFrame, replaced_keys: DataFrame) -> None:
        """Replace the rows matching `replaced_keys` with `df`. Call at most once per table and trigger.

        If `replaced_keys` includes the `TRIGGER_NUMBER` that wrote each row, plus its `PART` for
        rows partitioned with `assign_partitions`, only the files from those writes are read.
        """
        write_id_columns = [
            name for name in (TRIGGER_NUMBER, PART) if name in replaced_keys.columns
        ]
        write_ids = None
        if write_id_columns:
            write_ids_df = replaced_keys.select(
                F.concat_ws("_", F.lit(self.query_id), *write_id_columns)
            ).distinct()
            write_ids = [write_id for (write_id,) in write_ids_df.collect()]
        table.withdraw(replaced_keys.drop(*write_id_columns), write_ids)
        table.put(
            df, f"{self.query_id}_{self.number}", PART if PART in df.columns else None
        )


def assign_partitions(
    df: DataFrame, by: Sequence[str], rows_per_partition: int
) -> DataFrame:
    """Add a hash partition column `PART`, so that replacing a row later rewrites few other rows."""
    num_partitions = max(math.ceil(df.count() / rows_per_partition), 1)
    return df.withColumn(PART, F.pmod(F.xxhash64(*by), F.lit(num_partitions)))


class TriggerState:
    """Small state passed from each trigger to the next, stored under the query's checkpoint.

    If `span` is greater than 1, that many consecutive triggers append to the same state table.
    """

    def __init__(
        self, checkpoint: str, name: str, schema: StructType | str, span: int = 1
    ) -> None:
        self._folder = f"{checkpoint}/carried/{name}"
        self._schema, self._span = schema, span
        self._written: list[Table] = []

    def recall(self, ctx: TriggerContext) -> DataFrame:
        """Read the previous trigger's state table, or return an empty DataFrame if there is none."""
        return self._table(ctx.number - 1).read_or_empty(ctx.spark, self._schema)

    def keep(self, ctx: TriggerContext, df: DataFrame) -> None:
        table = self._table(ctx.number)
        if not table.exists(ctx.spark):
            self._written.append(table)
        ctx.append(table, df)
        # Only the current trigger can be retried, so older state tables from this run can be deleted.
        while len(self._written) > 2:
            files.remove_working_folder(ctx.spark, self._written.pop(0).path)

    def _table(self, trigger_number: int) -> Table:
        return Table(f"{self._folder}/{trigger_number // self._span}")


class KeyedState:
    """Query state keyed on the `by` columns that scales to any number of keys.

    Spark's built-in keyed state sends all rows for a key to one task. Here, state rows are instead
    prepended to a trigger's rows, so the batch operators can split a hot key as usual. A trigger
    fetches the keys it needs and appends only their changes. `compact` reduces a key's entries to
    its current state, by default the latest entry. All keys are compacted every `span` triggers.
    """

    def __init__(
        self,
        checkpoint: str,
        name: str,
        schema: StructType,
        by: Sequence[str],
        compact: Callable[[DataFrame], DataFrame] | None = None,
        span: int = 120,
    ) -> None:
        self._columns = [*schema.names, TRIGGER_NUMBER]
        self._by = list(by)
        self._span = span
        self._log = TriggerState(
            checkpoint, name, layout(schema, **{TRIGGER_NUMBER: LONG}), span
        )
        self._condense = compact or partial(latest_row, by=by, order=[TRIGGER_NUMBER])

    def entries(self, ctx: TriggerContext) -> DataFrame:
        """Return all state entries from earlier triggers, which may include superseded ones."""
        return self._log.recall(ctx).filter(F.col(TRIGGER_NUMBER) < ctx.number)

    def recall(self, ctx: TriggerContext, keys: DataFrame) -> DataFrame:
        """Return the compacted state for the keys in `keys`."""
        matched = null_safe_join(
            self.entries(ctx), keys.select(*self._by).distinct(), self._by, "semi"
        )
        return self._condense(matched).select(*self._columns)

    def add(
        self, ctx: TriggerContext, changes: DataFrame, needed: Column | None = None
    ) -> None:
        """Append `changes`; call exactly once per trigger. Rows not matching `needed` may be evicted."""
        rows = changes.withColumn(TRIGGER_NUMBER, F.lit(ctx.number).cast("long"))
        rows = rows.select(*self._columns)
        if ctx.number % self._span == 0:
            rows = rows.union(self._condense(self.entries(ctx)).select(*self._columns))
        self._log.keep(ctx, rows if needed is None else rows.filter(needed))


def append_stream(
    stream: DataFrame, table: Table, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Append every row of `stream` to `table` exactly once."""
    return (
        _build_stream_writer(stream, checkpoint, trigger)
        .format(table.format)
        .start(table.path)
    )


def for_each_trigger(
    stream: DataFrame,
    handler: Callable[[DataFrame, TriggerContext], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
    reads_once: bool = False,
) -> StreamingQuery:
    """Call `handler` with each trigger's batch, which is cached unless `reads_once` is set.

    An error stops the query, so no batch is lost.
    """

    def process_batch(batch: DataFrame, trigger_number: int) -> None:
        spark = batch.sparkSession
        # A new checkpoint resets trigger numbers, but it also gets a new query ID.
        ctx = TriggerContext(
            spark,
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            trigger_number,
        )
        with ctx.cleanup:
            handler(batch if reads_once else ctx.cache(batch), ctx)

    return (
        _build_stream_writer(stream, checkpoint, trigger)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def upsert_stream(
    aggregated: DataFrame,
    merge: Callable[[DataFrame], None],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Pass the groups updated by each trigger to `merge`, which writes them."""
    # No output waits on the watermark here, so a no-data micro-batch cannot update any group.
    spark_conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with session_settings(aggregated.sparkSession, spark_conf):
        return for_each_trigger(
            aggregated,
            lambda batch, _: merge(batch),
            checkpoint,
            trigger,
            "update",
            reads_once=True,
        )


def limit_state_partitions(
    spark: SparkSession, at_most: int
) -> AbstractContextManager[None]:
    """Cap the shuffle partitions of a stateful query started inside the `with` block.

    Each state partition commits a file on every trigger, even if empty, and is never coalesced.
    """
    num_partitions = min(shuffle_partitions(spark), at_most)
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def _build_stream_writer(
    stream: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    if not checkpoint:
        raise ValueError("a streaming job needs a checkpoint location")
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger_options
    )
