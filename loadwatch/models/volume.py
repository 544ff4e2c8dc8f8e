"""Model the expected row count of an upstream table by time of day and weekday.

The expected count is the median for the six-hour UTC bucket, multiplied by a weekday factor. Both
are medians, so they are robust to the spikes the model should detect. Both are shrunk towards the
table's overall median, more strongly for smaller samples. The prediction interval comes from the
ratios of actual to expected counts in the table's own training loads.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.stats import null_as_false
from loadwatch.functions.times import interval_index, utc_date
from loadwatch.operators.joins import join_group_stats, null_safe_join
from loadwatch.operators.quantiles import quantiles
from loadwatch.schemas import BY_TABLE, ROW_COUNT
from loadwatch.session import materialize

# Minimum number of training rows required to fit a model for a table.
MIN_ROWS = 20

# A level estimated from n rows shrinks towards the overall median by up to this / n in log space.
_LEVEL_SHRINKAGE = 0.9
# Weekday factors are shrunk as if this many additional rows had shown no weekly seasonality.
_WEEKDAY_PRIOR_ROWS = 3
_WHOLE_DAY = -1


def fit_volume_model(
    train_df: DataFrame, time_col: str, coverage: float = 0.9
) -> DataFrame:
    """Fit `levels`, `factors` and interval ratios, one row per table with enough positive counts."""
    features_df = train_df.filter(F.col(ROW_COUNT) > 0).select(
        "table_name", ROW_COUNT, *_calendar_features(time_col)
    )
    features_df = materialize(features_df)

    buckets_df = features_df.withColumn(
        "quarter", F.explode(F.array("quarter", F.lit(_WHOLE_DAY)))
    )
    medians = _collect_map("quarter", F.struct("level", "value_count"))
    model_df = materialize(
        quantiles(buckets_df, ROW_COUNT, [*BY_TABLE, "quarter"], {"level": 0.5})
        .groupBy(*BY_TABLE)
        .agg(F.max("value_count").alias("training_rows"), medians.alias("levels"))
        .filter(F.col("training_rows") >= MIN_ROWS)
        .withColumn(
            "levels",
            F.transform_values(
                "levels", lambda _, median: _shrink_to_overall_median(median)
            ),
        )
    )

    ratios_df = _with_volume_ratio(features_df, model_df, _level())
    weight = F.col("value_count") / (F.col("value_count") + _WEEKDAY_PRIOR_ROWS)
    factors_df = (
        quantiles(ratios_df, "ratio", [*BY_TABLE, "weekday"], {"factor": 0.5})
        .groupBy(*BY_TABLE)
        .agg(_collect_map("weekday", F.pow("factor", weight)).alias("factors"))
    )
    model_df = materialize(null_safe_join(model_df, factors_df, BY_TABLE, "left"))

    ratios_df = _with_volume_ratio(features_df, model_df, _expected_count())
    probabilities = {"low_ratio": (1 - coverage) / 2, "high_ratio": (1 + coverage) / 2}
    intervals_df = quantiles(ratios_df, "ratio", BY_TABLE, probabilities).drop(
        "value_count"
    )
    return null_safe_join(model_df, intervals_df, BY_TABLE)


def apply_volume_model(
    loads: DataFrame, time_col: str, model_df: DataFrame
) -> DataFrame:
    """Add `expected_count`, its bounds and `flagged`. Tables without a model are never flagged."""
    expected = F.col("expected_count")
    low = expected * F.col("low_ratio")
    high = expected * F.col("high_ratio")
    # Round the bounds so that floating-point error cannot flag a count exactly on a boundary.
    bounds = {
        "lower_bound": F.least(expected, F.coalesce(F.nullifzero(F.rint(low)), low)),
        "upper_bound": F.greatest(expected, F.rint(high)),
    }
    in_bounds = F.col(ROW_COUNT).between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        join_group_stats(
            loads.select("*", *_calendar_features(time_col)), model_df, BY_TABLE, "left"
        )
        .withColumn("expected_count", _expected_count())
        .withColumns(bounds)
        .select(
            *loads.columns,
            expected,
            *bounds,
            null_as_false(~in_bounds).alias("flagged")
        )
    )


def _with_volume_ratio(
    df: DataFrame, model_df: DataFrame, expected: Column
) -> DataFrame:
    joined_df = join_group_stats(df, model_df, BY_TABLE, stored=True)
    return joined_df.withColumn("ratio", F.col(ROW_COUNT) / expected)


def _calendar_features(time_col: str) -> list[Column]:
    quarter_of_day = F.pmod(
        interval_index(time_col, timedelta(hours=6)), F.lit(4)
    ).cast("int")
    return [
        quarter_of_day.alias("quarter"),
        F.weekday(utc_date(time_col)).alias("weekday"),
    ]


def _shrink_to_overall_median(median: Column) -> Column:
    """Shrink a bucket's median towards the table's overall median, limited by its sample size."""
    overall_median = F.col("levels")[_WHOLE_DAY]["level"]
    max_factor = F.exp(_LEVEL_SHRINKAGE / median["value_count"])
    return F.least(
        F.greatest(overall_median, median["level"] / max_factor),
        median["level"] * max_factor,
    )


def _collect_map(key: str, value: Column) -> Column:
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct(key, value))))


def _level() -> Column:
    return F.coalesce(
        F.try_element_at("levels", "quarter"),
        F.try_element_at("levels", F.lit(_WHOLE_DAY)),
    )


def _expected_count() -> Column:
    return _level() * F.coalesce(F.try_element_at("factors", "weekday"), F.lit(1.0))
