"""Deduplication of resent load records, to prevent duplicate anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwatch.functions.loads import has_content
from loadwatch.functions.stats import null_as_false
from loadwatch.functions.times import HOUR, interval_index, shift_time
from loadwatch.operators.joins import max_timestamp, flag_possible_duplicates
from loadwatch.schemas import LOAD_FIELDS
from loadwatch.sources.tables import Table
from loadwatch.streaming.triggers import (
    DEFAULT_TRIGGER,
    KeyedState,
    TriggerContext,
    for_each_trigger,
)

_COLUMNS = ("row_id", "ingested_at", *LOAD_FIELDS)


def start_load_dedup(
    loads: DataFrame,
    cleaned: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    within: timedelta = HOUR,
) -> StreamingQuery:
    """Append each record unless a duplicate, even a dropped one, arrived at most `within` earlier.

    All-null records are dropped. `dropDuplicatesWithinWatermark` would keep an arbitrary record and
    not extend the window with each duplicate. State holds only a hash and a timestamp per record,
    written once. Loads must arrive in `ingested_at` order.
    """
    record_json = F.to_json(F.struct(*LOAD_FIELDS), {"ignoreNullFields": "false"})
    digest = F.unhex(F.sha2(record_json, 256)).alias("digest")
    records = loads.filter(has_content()).select(*_COLUMNS, digest)
    state = KeyedState(
        checkpoint,
        "digests",
        records.select("digest", "ingested_at").schema,
        ["digest"],
    )

    def deduplicate(batch: DataFrame, ctx: TriggerContext) -> None:
        # Run this first to materialise the cache; otherwise two readers would each scan the input.
        cutoff = shift_time(max_timestamp(batch, "ingested_at"), -within)
        combined = batch.unionByName(
            ctx.cache(state.recall(ctx, batch)), allowMissingColumns=True
        )
        ctx.append(
            cleaned, _deduplicate_within(combined, within).filter("row_id IS NOT NULL")
        )
        is_recent = ~null_as_false(F.col("ingested_at") < cutoff)
        last_seen = F.max("ingested_at").alias("ingested_at")
        state.add(
            ctx,
            batch.filter(is_recent).groupBy("digest").agg(last_seen),
            needed=is_recent,
        )

    return for_each_trigger(records, deduplicate, checkpoint, trigger)


def _deduplicate_within(loads: DataFrame, within: timedelta) -> DataFrame:
    """Drop records that follow a record with the same digest by `within` or less.

    Unique records are never shuffled. The rest are grouped into time buckets of length `within`.
    Only the first in a bucket can qualify, so a burst of duplicates reduces to one row per bucket.
    """
    flagged = flag_possible_duplicates(loads, ["digest"])
    unique = flagged.filter("NOT may_repeat")
    candidates = flagged.filter("may_repeat")
    first_record = F.min(F.struct("ingested_at", "row_id", *LOAD_FIELDS)).alias("first")
    buckets = candidates.groupBy("digest", interval_index("ingested_at", within))
    buckets = buckets.agg(first_record, F.max("ingested_at").alias("last"))
    prev_seen_at = F.lag("last").over(Window.partitionBy("digest").orderBy("last"))
    is_duplicate = null_as_false(
        F.col("first.ingested_at") <= shift_time(prev_seen_at, within)
    )
    deduplicated = buckets.withColumn("is_repeat", is_duplicate).filter("NOT is_repeat")
    return unique.select(*_COLUMNS).unionByName(deduplicated.select("first.*"))
