"""Drift statistics that compare current rows with a baseline, per group and feature.

The input is one DataFrame with both periods, distinguished by `is_current`. NaN and infinite values
are treated as null. A statistic is null when a period has no data, and such rows are never flagged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwatch.functions.stats import (
    DECIMALS,
    exceeds_threshold,
    null_as_false,
    ks_coefficient,
    percentage_point_change,
    psi_term,
    two_sample_scale,
    integer_divide,
)
from loadwatch.operators import moments
from loadwatch.operators.joins import join_group_stats
from loadwatch.operators.ordered import SlicedWindow
from loadwatch.operators.periods import period_counts
from loadwatch.operators.readings import (
    unpivot_categorical_features,
    unpivot_numeric_features,
)
from loadwatch.session import materialize


def cumulative_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute both periods' empirical distributions, used to derive PSI and the KS distance.

    Returns one row per group, feature and distinct value, including null. For `base` and `cur`,
    `_rows` counts rows with that value, `_so_far` the non-null values at or below it and `_total`
    all non-null values.
    """
    return _cumulate_readings(
        unpivot_numeric_features(df, features, [*by, "is_current"]), [*by, "feature"]
    )


def distribution_shift(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute `psi`, `drift_pct`, `ks_distance`, `mean_shift` and row counts with a single sort.

    Bins are right-closed and equal-frequency on the baseline, plus one bin for nulls. Edge k is the
    ceil(kn / bins)-th baseline value. It is below a value if and only if at least kn / bins
    baseline values are, so the running count determines the bin without an edge lookup.
    """
    group_cols = [*by, "feature"]
    count_below = F.expr("base_so_far - base_rows")
    edges_below = integer_divide(count_below * bins, F.greatest("base_total", F.lit(1)))
    bin_number = F.when(F.isnotnull("value"), F.least(edges_below, F.lit(bins - 1)))
    row_counts = [F.sum(name).alias(name) for name in ("base_rows", "cur_rows")]
    group_window = Window.partitionBy(*group_cols)
    shares = {
        "base_share": F.try_divide("base_rows", F.sum("base_rows").over(group_window)),
        "cur_share": F.try_divide("cur_rows", F.sum("cur_rows").over(group_window)),
        "base_mean": F.try_divide(F.sum("base_sum").over(group_window), "base_n"),
    }
    return (
        cumulative_counts(df, features, by)
        .groupBy(*group_cols, bin_number.alias("bin"))
        .agg(*row_counts, *_ks_aggregates(), *_moment_aggregates())
        .withColumns(shares)
        .groupBy(*group_cols)
        .agg(
            *row_counts,
            *[F.max(name).alias(name) for name in ("base_n", "cur_n", "ks_distance")],
            F.sum(psi_term(F.col("base_share"), F.col("cur_share"))).alias("psi"),
            F.expr("50 * sum(abs(cur_share - base_share))").alias("drift_pct"),
            _mean_shift().alias("mean_shift"),
        )
    )


def psi_drift(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the population stability index of numeric features on exact baseline quantiles."""
    shift = distribution_shift(df, features, by, bins)
    return shift.select(*by, "feature", "base_rows", "cur_rows", "psi")


def data_drift_pct(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the total variation distance between the binned distributions, as a percentage."""
    shift = distribution_shift(df, features, by, bins)
    return shift.select(*by, "feature", "base_rows", "cur_rows", "drift_pct")


def ks_drift(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run an exact two-sample Kolmogorov-Smirnov test on the non-null values."""
    return _ks_test(cumulative_counts(df, features, by), [*by, "feature"], alpha)


def ks_day_over_day(
    df: DataFrame, value: str, date: str, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run a KS test of each day against the previous calendar day, where both have values."""
    exploded = df.filter(F.isnotnull(value)).select(
        *by,
        date,
        F.col(value).alias("value"),
        F.explode(F.lit([True, False])).alias("is_current"),
    )
    aligned = exploded.withColumn(
        date, F.date_add(date, (~F.col("is_current")).cast("int"))
    )
    results = _ks_test(_cumulate_readings(aligned, [*by, date]), [*by, date], alpha)
    return results.filter("ks_distance IS NOT NULL").withColumnsRenamed(
        {"base_n": "previous_n", "cur_n": "day_n"}
    )


def psi_category_drift(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute PSI with one bin per distinct value, and count new and missing categories."""
    keys = [*by, "feature"]
    unpivoted = unpivot_categorical_features(df, features, [*by, "is_current"])
    categories = materialize(
        unpivoted.groupBy(*keys, "value").agg(*period_counts()).drop("value")
    )
    totals = categories.groupBy(*keys).agg(
        F.sum("base_rows").alias("base_total"), F.sum("cur_rows").alias("cur_total")
    )
    term = psi_term(
        F.try_divide("base_rows", "base_total"), F.try_divide("cur_rows", "cur_total")
    )
    return (
        join_group_stats(categories, totals, keys)
        .groupBy(*keys)
        .agg(
            F.sum("base_rows").alias("base_rows"),
            F.sum("cur_rows").alias("cur_rows"),
            F.sum(term).alias("psi"),
            F.count_if(F.col("base_rows") == 0).alias("new_categories"),
            F.count_if(F.col("cur_rows") == 0).alias("vanished_categories"),
        )
    )


def null_rate_change(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    max_increase: float = 5.0,
) -> DataFrame:
    """Compute each column's null percentage per period; flag rises above `max_increase` points."""
    non_null_counts = (
        df.groupBy(*by, "is_current")
        .agg(
            F.count("*").alias("_rows"),
            *[F.count(name).alias(name) for name in columns],
        )
        .unpivot([*by, "is_current", "_rows"], list(columns), "column_name", "_filled")
    )
    counts = non_null_counts.groupBy(*by, "column_name").agg(
        F.expr("sum(IF(is_current, 0, _rows))").alias("base_rows"),
        F.expr("sum(IF(is_current, _rows, 0))").alias("cur_rows"),
        F.expr("sum(IF(is_current, 0, _rows - _filled))").alias("base_nulls"),
        F.expr("sum(IF(is_current, _rows - _filled, 0))").alias("cur_nulls"),
    )
    change = percentage_point_change("base_nulls", "base_rows", "cur_nulls", "cur_rows")
    return counts.withColumns(
        {
            "base_null_pct": F.expr("try_divide(100 * base_nulls, base_rows)"),
            "cur_null_pct": F.expr("try_divide(100 * cur_nulls, cur_rows)"),
            "change_points": change,
            "flagged": null_as_false(change > max_increase),
        }
    ).drop("base_nulls", "cur_nulls")


def moment_drift(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    max_shift: float = 0.5,
    max_ratio: float = 2.0,
) -> DataFrame:
    """Compute the mean shift in baseline standard deviations, and the standard deviation ratio.

    `drifted` means an absolute shift above `max_shift` or a ratio outside
    [1 / `max_ratio`, `max_ratio`].
    """
    unpivoted = unpivot_numeric_features(df, features, [*by, "is_current"])
    per_period = moments.group_moments(
        unpivoted, "value", [*by, "feature", "is_current"]
    )
    is_current = F.col("is_current")
    stats = per_period.groupBy(*by, "feature").agg(
        F.max(F.when(~is_current, moments.mean())).alias("base_mean"),
        F.max(F.when(is_current, moments.mean())).alias("cur_mean"),
        F.max(F.when(~is_current, moments.stddev())).alias("base_deviation"),
        F.max(F.when(is_current, moments.stddev())).alias("cur_deviation"),
    )
    shift = F.expr("try_divide(cur_mean - base_mean, base_deviation)")
    ratio = F.expr("try_divide(cur_deviation, base_deviation)")
    stddev_drifted = null_as_false(
        ~F.round(ratio, DECIMALS).between(1 / max_ratio, max_ratio)
    )
    drifted = exceeds_threshold(F.abs(shift), max_shift) | stddev_drifted
    return stats.withColumns(
        {"mean_shift": shift, "deviation_ratio": ratio, "drifted": drifted}
    )


def concept_drift(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    max_z: float = 3.0,
) -> DataFrame:
    """Detect an increase in a binary classifier's error rate (pooled two-proportion z-test)."""
    is_current = F.col("is_current")
    is_error = (F.col(label) != F.col(prediction)).cast("int")
    rates = (
        df.filter(F.col(label).isin(0, 1) & F.col(prediction).isin(0, 1))
        .groupBy(*by)
        .agg(
            F.count_if(~is_current).alias("base_n"),
            F.count_if(is_current).alias("cur_n"),
            F.avg(F.when(~is_current, is_error)).alias("base_error"),
            F.avg(F.when(is_current, is_error)).alias("cur_error"),
            F.avg(is_error).alias("pooled"),
        )
    )
    standard_error = F.expr("sqrt(pooled * (1 - pooled))") * two_sample_scale(
        "base_n", "cur_n"
    )
    z = F.try_divide(F.col("cur_error") - F.col("base_error"), standard_error)
    return rates.withColumns({"z": z, "drifted": exceeds_threshold(z, max_z)}).drop(
        "pooled"
    )


def _cumulate_readings(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = {
        "base_rows": F.expr("count_if(NOT is_current)"),
        "cur_rows": F.expr("count_if(is_current)"),
        "base": F.expr("count_if(NOT is_current AND value IS NOT NULL)"),
        "cur": F.expr("count_if(is_current AND value IS NOT NULL)"),
    }
    return SlicedWindow(df, group_cols, ["value"]).cumulative(df, counts)


def _ks_aggregates() -> list[Column]:
    """Return aggregates for both sample sizes and the maximum distance between the ECDFs."""
    cdf_diff = F.try_divide("base_so_far", "base_total") - F.try_divide(
        "cur_so_far", "cur_total"
    )
    return [
        F.max("base_total").alias("base_n"),
        F.max("cur_total").alias("cur_n"),
        F.max(F.abs(cdf_diff)).alias("ks_distance"),
    ]


def _moment_aggregates() -> list[Column]:
    """Aggregate a bin's distinct values into sums and the baseline's sum of squared deviations.

    Spark has no weighted variance. Deriving it from two co-moments avoids squaring large values.
    """
    base_sum = F.expr("sum(base * value)")
    value = F.when(F.col("base") > 0, F.col("value"))
    mean = F.try_divide(base_sum, F.sum("base"))
    within_bin_ss = F.regr_sxy(F.col("base") * value, value) - mean * F.regr_sxy(
        "base", value
    )
    return [
        base_sum.alias("base_sum"),
        F.expr("sum(cur * value)").alias("cur_sum"),
        F.count(value).alias("base_distinct"),
        within_bin_ss.alias("base_scatter"),
    ]


def _mean_shift() -> Column:
    """Aggregate bins into the standardised mean shift; null if the baseline is constant."""
    between_bin_ss = F.expr(
        "base_rows * pow(try_divide(base_sum, base_rows) - base_mean, 2)"
    )
    variance = F.try_divide(
        F.sum(F.col("base_scatter") + between_bin_ss), F.max("base_n")
    )
    stddev = F.when(F.sum("base_distinct") > 1, F.nanvl(F.sqrt(variance), F.lit(None)))
    mean_diff = F.try_divide(F.sum("cur_sum"), F.max("cur_n")) - F.max("base_mean")
    return F.try_divide(mean_diff, stddev)


def _ks_test(
    cumulative: DataFrame, group_cols: Sequence[str], alpha: float
) -> DataFrame:
    critical = ks_coefficient(alpha) * two_sample_scale("base_n", "cur_n")
    result = {
        "critical_value": critical,
        "drifted": null_as_false(F.col("ks_distance") > critical),
    }
    return cumulative.groupBy(*group_cols).agg(*_ks_aggregates()).withColumns(result)
