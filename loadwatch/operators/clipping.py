"""Iterative z-score (sigma) clipping, which detects outliers masked by more extreme ones.

Each pass removes values whose absolute z-score among the remaining values exceeds the threshold.
Equal values are removed together, so the passes run on each group's histogram instead of its rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.evaluation import bind
from loadwatch.functions.stats import EPSILON
from loadwatch.operators import moments
from loadwatch.operators.joins import join_group_stats
from loadwatch.session import materialize

# Histograms up to this many distinct values run all their passes inside one task.
TASK_HISTOGRAM_LIMIT = 200_000

# One element per pass: the moments it used and the bounds of the retained values.
_PASSES_TYPE = """array<struct<
    clip_round: int, low: bigint, high: bigint,
    moments: struct<n: bigint, centre: double, offset: double, deviation: double>
>>"""


def zscore_clipping(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    threshold: float = 2.5,
    max_passes: int = 20,
    task_limit: int = TASK_HISTOGRAM_LIMIT,
) -> DataFrame:
    """Return rows clipped on the 32-bit `value` column, with `clip_round` and its `zscore`."""
    non_null = df.filter(F.isnotnull(value))
    histogram = materialize(
        non_null.groupBy(*by, value).agg(F.count("*").alias("copies"))
    )
    sizes = histogram.groupBy(*by).agg(F.count("*").alias("_values"))
    oversized = materialize(sizes.filter(F.col("_values") > task_limit))
    max_z = threshold + EPSILON / 2

    if oversized.isEmpty():
        passes = _clip_within_tasks(histogram, value, by, max_z, max_passes)
    else:
        with_sizes = join_group_stats(histogram, oversized, by, "left", stored=True)
        small = with_sizes.filter("_values IS NULL")
        large = with_sizes.filter("_values IS NOT NULL")
        passes = _clip_within_tasks(small, value, by, max_z, max_passes).unionByName(
            _clip_across_tasks(large, value, by, max_z, max_passes)
        )

    outlier_passes = F.filter(
        "passes", lambda p: ~F.col(value).between(p["low"], p["high"])
    )
    inlier_bounds = {
        "_least": F.array_max("passes.low"),
        "_most": F.array_min("passes.high"),
    }
    return (
        join_group_stats(non_null, passes.withColumns(inlier_bounds), by)
        .filter(~F.col(value).between(F.col("_least"), F.col("_most")))
        .select(*df.columns, F.inline(F.slice(outlier_passes, 1, 1)))
        .select(*df.columns, "clip_round", moments.zscore(value).alias("zscore"))
    )


def _clip_across_tasks(
    histogram: DataFrame, value: str, by: Sequence[str], max_z: float, max_passes: int
) -> DataFrame:
    """Run one aggregation per pass over the remaining values of groups that have not converged."""
    sums = [
        column.alias(name)
        for name, column in moments.power_sums(value, "copies").items()
    ]
    min_max = [F.min(value).alias("least"), F.max(value).alias("most")]
    low, high = _clip_bounds(F.col("moments"), max_z)
    inlier_bounds = {"low": F.greatest("least", low), "high": F.least("most", high)}
    remaining, passes = histogram, []
    for clip_round in range(1, max_passes + 1):
        stats = materialize(
            remaining.groupBy(*by)
            .agg(*sums, *min_max, F.lit(clip_round).alias("clip_round"))
            .withColumn(
                "moments",
                moments.moments_from_sums(*map(F.col, ("n", "total", "squares"))),
            )
            .withColumns(inlier_bounds)
            .filter("low > least OR high < most")
        )
        passes.append(stats)
        if stats.isEmpty():
            break
        bounded = join_group_stats(
            histogram, stats.select(*by, "low", "high"), by, stored=True
        )
        remaining = bounded.filter(F.col(value).between(F.col("low"), F.col("high")))
    sorted_passes = F.sort_array(
        F.collect_list(F.struct("clip_round", "low", "high", "moments"))
    )
    return (
        reduce(DataFrame.union, passes).groupBy(*by).agg(sorted_passes.alias("passes"))
    )


def _clip_within_tasks(
    histogram: DataFrame, value: str, by: Sequence[str], max_z: float, max_passes: int
) -> DataFrame:
    """Run all passes as one fold per group histogram. An empty `bars` array marks convergence."""

    def run_pass(state: Column, index: Column) -> Column:
        def build_pass(stats: Column) -> Column:
            return F.array(F.struct(index, *_clip_bounds(stats, max_z), stats)).cast(
                _PASSES_TYPE
            )

        def apply_pass(step: Column) -> Column:
            def in_bounds(bucket: Column) -> Column:
                return bucket["value"].between(step[0]["low"], step[0]["high"])

            converged = state.withField("bars", F.slice(state["bars"], 1, 0))
            clipped = _clip_state(
                F.filter(state["bars"], in_bounds), F.concat(state["passes"], step)
            )
            return F.when(F.forall(state["bars"], in_bounds), converged).otherwise(
                clipped
            )

        next_state = bind(
            bind(_histogram_moments(state["bars"]), build_pass), apply_pass
        )
        return F.when(F.size(state["bars"]) > 1, next_state).otherwise(state)

    buckets = F.collect_list(
        F.struct(F.col(value).cast("long").alias("value"), "copies")
    )
    grouped = histogram.groupBy(*by).agg(
        buckets.alias("bars"), F.sum("copies").alias("n")
    )
    initial_state = _clip_state(F.col("bars"), F.array().cast(_PASSES_TYPE))
    result = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_passes)), initial_state, run_pass
    )
    # Skip groups too small to have outliers: with n values, |z| is at most sqrt(n - 1).
    return grouped.filter(F.col("n") - 1 > max_z**2).select(
        *by, result["passes"].alias("passes")
    )


def _clip_state(buckets: Column, passes: Column) -> Column:
    return F.struct(buckets.alias("bars"), passes.alias("passes"))


def _histogram_moments(buckets: Column) -> Column:
    sum_type = "decimal(38,0)"

    def merge(sums: Column, bucket: Column) -> Column:
        count = bucket["copies"].cast(sum_type)
        value = bucket["value"]
        powers = F.lit(1), value, value * value
        return F.array(*[sums[n] + count * power for n, power in enumerate(powers)])

    def finish(sums: Column) -> Column:
        return moments.moments_from_sums(sums[0].cast("long"), sums[1], sums[2])

    return F.aggregate(
        buckets, F.lit([0, 0, 0]).cast(f"array<{sum_type}>"), merge, finish
    )


def _clip_bounds(stats: Column, max_z: float) -> tuple[Column, Column]:
    """Return the smallest and largest integers within `max_z` standard deviations of the mean."""
    centre = stats["centre"].cast("long")
    margin = max_z * stats["deviation"]
    return centre + F.ceil(stats["offset"] - margin), centre + F.floor(
        stats["offset"] + margin
    )
