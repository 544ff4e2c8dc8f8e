"""IQR and moving-average outlier detection, with detector comparison and evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loadwatch.functions.loads import has_failed
from loadwatch.functions.stats import (
    EPSILON,
    exceeds_threshold,
    finite_or_null,
    null_as_false,
)
from loadwatch.operators import moments
from loadwatch.operators.joins import join_group_stats, null_safe_join
from loadwatch.operators.ordered import SlicedWindow
from loadwatch.operators.quantiles import quantiles
from loadwatch.operators.readings import unpivot_numeric_features, add_placeholder_rows
from loadwatch.operators.verdicts import with_labels


def iqr_fences(
    df: DataFrame, value: str, by: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Return each group's `value_count`, exact `q1` and `q3`, and bounds `k` * IQR beyond them."""
    return _with_bounds(quantiles(df, value, by, {"q1": 0.25, "q3": 0.75}), k)


def approx_iqr_fences(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    k: float = 1.5,
    rank_error: float = 0.00025,
) -> DataFrame:
    """Approximate `iqr_fences` for each group and `feature`, within a relative `rank_error`.

    The quartiles come from fixed-size sketches, so no raw values are shuffled.
    """

    def summarise_feature(name: str) -> Column:
        quartiles = F.percentile_approx(name, [0.25, 0.75], round(1 / rank_error))
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )

    cleaned = df.withColumns({name: finite_or_null(name) for name in features})
    groups = cleaned.groupBy(*by).agg(
        F.array(*map(summarise_feature, features)).alias("summaries")
    )
    return _with_bounds(
        groups.select(*by, F.inline("summaries")).filter("value_count > 0"), k
    )


def fence_side(value: str, tolerance: float = 0.0) -> Column:
    """Return 'low' or 'high' if the value is out of bounds by more than `tolerance`, else null."""
    too_low = F.col("lower_bound") - F.col(value) > tolerance
    too_high = F.col(value) - F.col("upper_bound") > tolerance
    return F.when(too_low, "low").when(too_high, "high")


def iqr_outliers(
    df: DataFrame, value: str, by: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Return rows strictly outside their group's exact IQR fences, with the fences and `side`."""
    with_fences = join_group_stats(
        df, iqr_fences(df, value, by, k).drop("value_count"), by
    )
    return with_fences.withColumn("side", fence_side(value)).filter("side IS NOT NULL")


def count_outliers(
    df: DataFrame, value: str, by: Sequence[str], fences: DataFrame
) -> DataFrame:
    """Return each group's `fences` with exact counts of low and high outliers."""
    side = fence_side(value)
    return (
        join_group_stats(df, fences, by)
        .groupBy(*fences.columns)
        .agg(
            F.count_if(side == "low").alias("low_outliers"),
            F.count_if(side == "high").alias("high_outliers"),
        )
    )


def moving_avg_deviation(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    n: int = 10,
    tolerance: float = 0.5,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compare each row with the mean of the `n` preceding rows.

    Adds `moving_avg`, `abs_gap`, `rel_gap` and `flagged` (relative deviation above `tolerance`).
    If `df` is expensive to compute, pass a similar DataFrame as `like` to sample slice boundaries.
    """

    def add_sums(rows: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(-n, -1)
        sums = {"_sum": F.sum(value).over(frame), "_n": F.count(value).over(frame)}
        return rows.withColumns(sums)

    with_sums = SlicedWindow(df if like is None else like, by, order).look_back(
        df, n, add_sums
    )
    # Compare the deviation and mean before dividing by the row count, which is exact for integers.
    scaled_diff = F.abs(F.col(value) * F.col("_n") - F.col("_sum"))
    scaled_mean = F.abs("_sum")
    return with_sums.withColumns(
        {
            "moving_avg": F.try_divide("_sum", "_n"),
            "abs_gap": F.try_divide(scaled_diff, "_n"),
            "rel_gap": F.try_divide(scaled_diff, scaled_mean),
            "flagged": null_as_false(
                (scaled_mean > 0) & (scaled_diff > tolerance * scaled_mean)
            ),
        }
    ).drop("_sum", "_n")


def detector_agreement(
    loads: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    threshold: float = 2.5,
) -> DataFrame:
    """Count loads and failures per group for each combination of the three detectors' flags."""
    non_null_loads = loads.filter(F.isnotnull(value)).select(
        *by, *order, value, has_failed().alias("failed")
    )
    with_moving_avg = moving_avg_deviation(non_null_loads, value, by, order)
    with_stats = join_group_stats(
        with_moving_avg, _detector_stats(non_null_loads, value, by), by
    )
    return with_stats.groupBy(
        *by,
        exceeds_threshold(F.abs(moments.zscore(value)), threshold).alias("by_zscore"),
        fence_side(value).isNotNull().alias("by_iqr"),
        F.col("flagged").alias("by_moving_avg"),
    ).agg(F.count("*").alias("load_count"), F.count_if("failed").alias("failed_count"))


def evaluate_detectors(
    profiles: DataFrame,
    verdicts: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    threshold: float = 2.5,
) -> DataFrame:
    """Compute the z-score and IQR detectors' confusion matrix, precision and recall per feature.

    Unlabelled profiles contribute to the detector statistics but are not scored.
    """
    group_cols = [*by, "feature"]
    has_value = F.isnotnull("value")
    stats = _detector_stats(
        unpivot_numeric_features(profiles, features, by).filter(has_value),
        "value",
        group_cols,
    )
    labelled = with_labels(profiles, verdicts).filter("label IS NOT NULL")
    feature_values = unpivot_numeric_features(
        labelled, features, [*by, "label"]
    ).filter(has_value)
    with_stats = join_group_stats(feature_values, stats, group_cols)
    excess = F.abs(F.col("value") - moments.mean()) - threshold * moments.stddev()
    flags = with_stats.select(
        "feature",
        "label",
        null_as_false(excess > EPSILON).alias("zscore"),
        fence_side("value", EPSILON).isNotNull().alias("iqr"),
    )
    confusion_matrix = (
        add_placeholder_rows(flags, feature=features)
        .unpivot(["feature", "label"], ["zscore", "iqr"], "detector", "flagged")
        .groupBy("detector", "feature")
        .agg(
            F.count_if(F.expr("flagged AND label = 1")).alias("true_pos"),
            F.count_if(F.expr("flagged AND label = 0")).alias("false_pos"),
            F.count_if(F.expr("NOT flagged AND label = 1")).alias("false_neg"),
            F.count_if(F.expr("NOT flagged AND label = 0")).alias("true_neg"),
        )
    )
    return confusion_matrix.withColumns(
        {
            "precision_rate": F.expr("try_divide(true_pos, true_pos + false_pos)"),
            "recall_rate": F.expr("try_divide(true_pos, true_pos + false_neg)"),
        }
    )


def _with_bounds(quartiles: DataFrame, k: float) -> DataFrame:
    q1, q3 = F.col("q1"), F.col("q3")
    margin = k * (q3 - q1)
    return quartiles.withColumns(
        {"lower_bound": q1 - margin, "upper_bound": q3 + margin}
    )


def _detector_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return each group's moments and exact IQR fences."""
    fences = iqr_fences(df, value, by).select(*by, "lower_bound", "upper_bound")
    return null_safe_join(moments.group_moments(df, value, by), fences, by)
