"""Joins on group keys that handle null keys and data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.session import broadcast_threshold, materialize, shuffle_partitions

_SAMPLES_PER_PARTITION = 100


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `by`, treating null keys as equal. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in by}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_group_stats(
    df: DataFrame,
    stats: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join `stats`, which has one row per group, onto `df`; `how` is inner or left.

    `stats` is materialized, unless `stored` indicates it already is, and broadcast if its estimated
    size is within the session's threshold. Otherwise both sides are shuffled, with hot keys salted
    across multiple tasks.
    """
    if not by:
        return _join_single_row(df, stats, how)
    if not stored:
        stats = materialize(stats)
    if _size_in_bytes(stats) <= broadcast_threshold(df.sparkSession):
        return null_safe_join(df, F.broadcast(stats), by, how)
    return _salted_join(df, stats, by, how)


def skew_safe_join(
    df: DataFrame, stats: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a large aggregate on a potentially skewed key.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle,
    which requires materializing the aggregate first.
    """
    return df.join(materialize(stats), key, how)


def flag_possible_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `may_repeat`, which is false only for rows that are unique on `columns`.

    Only hashes are shuffled. When duplicates are rare, the expensive exact comparison can then be
    limited to the few flagged rows.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    dupes = (
        hashed.groupBy("_hash")
        .agg((F.count("*") > 1).alias("may_repeat"))
        .filter("may_repeat")
    )
    return (
        join_group_stats(hashed, dupes, ["_hash"], "left")
        .fillna(False, "may_repeat")
        .drop("_hash")
    )


def max_timestamps(df: DataFrame, *columns: str) -> list[Column]:
    """Return each timestamp column's maximum as a literal, or null if it has no values."""
    # Collect epoch microseconds, because Python would convert timestamps to the local time zone.
    max_micros = df.agg(*[F.unix_micros(F.max(column)) for column in columns]).first()
    return [F.timestamp_micros(F.lit(micros).cast("long")) for micros in max_micros]


def max_timestamp(df: DataFrame, column: str) -> Column:
    return max_timestamps(df, column)[0]


def _join_single_row(df: DataFrame, stats: DataFrame, how: str) -> DataFrame:
    with_stats = df.withColumn("_fact", stats.select(F.struct("*")).scalar())
    joined = with_stats if how == "left" else with_stats.filter("_fact IS NOT NULL")
    return joined.select(*df.columns, "_fact.*")


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` in a hash table from the byte length of its rows as JSON."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.agg(F.sum(F.octet_length(row_json))).first()[0] or 0


def _salted_join(
    df: DataFrame, stats: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    """Salt groups larger than an average partition, replicate their stats per salt, and join."""
    sample_size = _SAMPLES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sample = df.select(*by).sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
    salts = F.ceil(F.count("*") / _SAMPLES_PER_PARTITION).cast("int").alias("_salts")
    # A hot key exceeds one partition's share of the sample, so there is at most one per partition.
    hot_keys = F.broadcast(
        materialize(sample.groupBy(*by).agg(salts).filter("_salts > 1"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salt by input partition id, which unlike a random salt is stable across task retries.
    salted = null_safe_join(df, hot_keys, by, "left").withColumn(
        "_salt", F.pmod(F.spark_partition_id(), num_salts)
    )
    replicated = null_safe_join(stats, hot_keys, by, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    replicated = replicated.drop("_salts").hint("merge")
    return null_safe_join(salted, replicated, [*by, "_salt"], how).drop(
        "_salts", "_salt"
    )
