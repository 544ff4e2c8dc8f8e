"""Small, mergeable daily sketches and the statistics estimated from them.

Every window and join here runs over one summary per day, so its size scales with the number of
days rather than the number of loads.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwatch.functions.stats import ks_coefficient, two_sample_scale
from loadwatch.operators.ordered import preceding_frame, cumulative_frame
from loadwatch.operators.readings import unpivot_numeric_features

# A KLL sketch of this size has a rank error of about 0.4% and takes at most about 20 KB.
KLL_SIZE = 800
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
HLL_REGISTER_BITS = 14


def quantile_summaries(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact `row_count` and a quantile `sketch` of an integer column per group."""
    return (
        df.filter(F.isnotnull(value))
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint(value, KLL_SIZE).alias("sketch"),
        )
    )


def trailing_quantiles(
    summaries: DataFrame,
    by: Sequence[str],
    date_col: str,
    days: int,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute `row_count` and quantiles over the `days`-day window ending at each daily summary."""
    window = (
        Window.partitionBy(*by).orderBy(F.unix_date(date_col)).rangeBetween(1 - days, 0)
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", KLL_SIZE).over(window)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit(list(quantiles.values()))
    )
    rolling_stats = summaries.select(
        *by,
        date_col,
        F.sum("row_count").over(window).alias("row_count"),
        estimates.alias("estimates"),
    )
    quantile_cols = {
        name: F.get("estimates", i).cast("double") for i, name in enumerate(quantiles)
    }
    return rolling_stats.withColumns(quantile_cols).drop("estimates")


def distinct_summaries(
    df: DataFrame, date_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Compute the exact daily `row_count` and a named HLL sketch per string column.

    Empty strings are excluded from the sketches.
    """
    sketches = [
        F.hll_sketch_agg(F.nullif(column, F.lit("")), HLL_REGISTER_BITS).alias(name)
        for name, column in columns.items()
    ]
    return df.groupBy(date_col).agg(F.count("*").alias("row_count"), *sketches)


def distinct_to_date(
    summaries: DataFrame, date_col: str, sketch_cols: Sequence[str]
) -> DataFrame:
    """Estimate the distinct counts `day_<name>` and `<name>_to_date` from `distinct_summaries`."""
    cumulative_window = cumulative_frame(Window.orderBy(date_col))
    daily_counts = [
        F.hll_sketch_estimate(name).alias(f"day_{name}") for name in sketch_cols
    ]
    cumulative_counts = [
        F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
            f"{name}_to_date"
        )
        for name in sketch_cols
    ]
    return summaries.select(date_col, "row_count", *daily_counts, *cumulative_counts)


def ks_between_days(
    df: DataFrame,
    features: Sequence[str],
    date_col: str,
    max_error: float = 0.01,
    alpha: float = 0.05,
) -> DataFrame:
    """Estimate each feature's KS distance between every pair of days, to within `max_error`.

    Each day is approximated by m evenly spaced quantiles. Their empirical CDF is within 1/2m of
    the day's sketch, which is within 1/4m of the exact CDF, so m = 2 / max_error keeps the
    combined error of two days within the bound.
    """
    num_quantiles = round(2 / max_error)
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    daily_quantiles = (
        unpivot_numeric_features(df, features, [date_col])
        .filter("value IS NOT NULL")
        .groupBy("feature", F.col(date_col).alias("date"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", probabilities, 4 * num_quantiles).alias(
                "points"
            ),
        )
    )

    def with_prefix(prefix: str) -> DataFrame:
        return daily_quantiles.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("date", "n", "points")}
        )

    preceding_days = preceding_frame(
        Window.partitionBy("feature").orderBy("later_date")
    )
    day_pairs = (
        with_prefix("later")
        .withColumn("earlier_date", F.collect_list("later_date").over(preceding_days))
        .withColumn("earlier_date", F.explode("earlier_date"))
        .join(with_prefix("earlier").hint("shuffle_hash"), ["feature", "earlier_date"])
    )
    distance = (_max_cdf_gap("earlier_points", "later_points") / num_quantiles).alias(
        "ks_distance"
    )
    pair_distances = day_pairs.select(
        "feature", "earlier_date", "later_date", "earlier_n", "later_n", distance
    )
    critical_value = ks_coefficient(alpha) * two_sample_scale("earlier_n", "later_n")
    return pair_distances.withColumn("drifted", F.col("ks_distance") > critical_value)


def _max_cdf_gap(left_col: str, right_col: str) -> Column:
    """Return the maximum absolute difference between the cumulative counts of two arrays."""

    def tag_points(points_col: str, sign: int) -> Column:
        return F.transform(
            points_col, lambda x: F.struct(x.alias("at"), F.lit(sign).alias("by"))
        )

    def make_state(value: Column, count_diff: Column, max_gap: Column) -> Column:
        return F.struct(
            value.alias("at"), count_diff.alias("lead"), max_gap.alias("widest")
        )

    def update_state(acc: Column, point: Column) -> Column:
        # Measure the gap only after all points tied at the previous value have been counted.
        gap = F.when(point["at"] > acc["at"], F.abs(acc["lead"]))
        return make_state(
            point["at"], acc["lead"] + point["by"], F.greatest(acc["widest"], gap)
        )

    sorted_points = F.sort_array(
        F.concat(tag_points(left_col, 1), tag_points(right_col, -1))
    )
    initial_state = make_state(F.lit(None).cast("double"), F.lit(0), F.lit(0))
    return F.aggregate(
        sorted_points, initial_state, update_state, lambda acc: acc["widest"]
    )
