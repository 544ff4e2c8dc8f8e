"""Numerically stable mean, population standard deviation and z-score.

Row counts are 32-bit integers that can be close to two billion yet differ only slightly. To avoid
catastrophic cancellation, their sums and sums of squares are stored as exact decimals and cast to
double only after centring. Other numeric types use Spark's floating-point aggregates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from loadwatch.functions.evaluation import prevent_pushdown
from loadwatch.functions.stats import is_finite

_SHORT_WINDOW = 32


def power_sums(value: str, weight: str | None = None) -> dict[str, Column]:
    """Return the additive aggregates `n`, `total` and `squares` for a 32-bit integer column."""
    as_long = F.col(value).cast("long")
    as_decimal = as_long.cast("decimal(14,0)")
    square = (as_long * as_long).cast("decimal(22,0)")
    if weight is None:
        return {
            "n": F.count(value),
            "total": F.sum(as_decimal),
            "squares": F.sum(square),
        }
    freq = F.col(weight)
    return {
        "n": F.sum(freq),
        "total": F.sum(as_decimal * freq),
        "squares": F.sum(square * freq),
    }


def moments_from_sums(n: Column, total: Column, squares: Column) -> Column:
    """Build the moments struct from `power_sums`. The mean is an integer `centre` plus `offset`."""
    centre = F.rint(F.try_divide(total.cast("double"), n)).cast("long")
    exact_centre = centre.cast("decimal(11,0)")
    remainder = total - exact_centre * n
    offset = F.try_divide(remainder.cast("double"), n)
    centred_squares = (squares - exact_centre * (total + remainder)).cast("double")
    std = F.sqrt(F.try_divide(centred_squares, n) - F.pow(offset, 2))
    return _moments_struct(n, centre.cast("double"), offset, std)


def group_moments(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return one row per group with the `moments` struct of its non-null values."""
    aggs = _window_aggregates(df, value, None)
    return _finalise_moments(df.groupBy(*by).agg(aggs.alias("moments")), "moments")


def with_moments(
    df: DataFrame, value: str, frame: WindowSpec, name: str = "moments"
) -> DataFrame:
    """Add the moments struct of the non-null values in each row's window `frame`."""
    return _finalise_moments(
        df.withColumn(name, _window_aggregates(df, value, frame)), name
    )


def with_trailing_moments(
    df: DataFrame, window: WindowSpec, value: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Add a rolling moments column for each name and window size in `sizes`.

    Each window ends at the current row, and the result is null if any value in it is missing.
    Short windows sum the differences between the preceding rows and the current row, which is as
    accurate as decimal arithmetic and several times faster.
    """
    if max(sizes.values()) > _SHORT_WINDOW:
        for name, size in sizes.items():
            frame = window.rowsBetween(1 - size, 0)
            has_no_nulls = F.col(f"{name}.n") == F.count("*").over(frame)
            df = with_moments(df, value, frame, name)
            df = df.withColumn(name, F.when(has_no_nulls, F.col(name)))
        return df

    # Before the start of the group, lag defaults to the current value, so the difference is zero.
    current = F.col(value)
    lag_diffs = {
        f"_gap{lag}": F.call_function("lag", current, F.lit(lag), current).over(window)
        - current.cast("double")
        for lag in range(1, max(sizes.values()))
    }
    lagged = df.withColumns(
        {**lag_diffs, "_gap0": current * 0.0, "_seen": F.row_number().over(window)}
    )
    for name, size in sizes.items():
        n = F.least("_seen", F.lit(size)).cast("long")
        total = F.expr(" + ".join(f"_gap{lag}" for lag in range(size)))
        squares = F.expr(" + ".join(f"_gap{lag} * _gap{lag}" for lag in range(size)))
        std = F.sqrt(n * squares - total * total) / n
        moments = _moments_struct(n, current.cast("double"), total / n, std)
        lagged = lagged.withColumn(
            name, prevent_pushdown(F.when(is_finite(total), moments))
        )
    return lagged.drop(*lag_diffs, "_gap0", "_seen")


def mean(moments: str = "moments") -> Column:
    return F.col(f"{moments}.centre") + F.col(f"{moments}.offset")


def stddev(moments: str = "moments") -> Column:
    """Return the population standard deviation, which is exactly 0 if all values are equal."""
    return F.col(f"{moments}.deviation")


def zscore(value: str, moments: str = "moments") -> Column:
    """Return the z-score of `value`, or null if all values are equal."""
    centred_value = (
        F.col(value) - F.col(f"{moments}.centre") - F.col(f"{moments}.offset")
    )
    return F.try_divide(centred_value, stddev(moments))


def _window_aggregates(df: DataFrame, value: str, frame: WindowSpec | None) -> Column:
    if isinstance(df.schema[value].dataType, ByteType | ShortType | IntegerType):
        aggs = power_sums(value)
    else:
        aggs = {
            "n": F.count(value),
            "mean": F.avg(value),
            "deviation": F.stddev_pop(value),
            "low": F.min(value),
            "high": F.max(value),
        }
    if frame is not None:
        aggs = {name: agg.over(frame) for name, agg in aggs.items()}
    return F.struct(*[agg.alias(name) for name, agg in aggs.items()])


def _finalise_moments(df: DataFrame, name: str) -> DataFrame:
    aggs = F.col(name)
    if "squares" in df.schema[name].dataType.names:
        exact_moments = moments_from_sums(aggs["n"], aggs["total"], aggs["squares"])
        return df.withColumn(name, prevent_pushdown(exact_moments))
    is_constant = aggs["low"] == aggs["high"]
    centre = F.when(is_constant, aggs["low"]).otherwise(aggs["mean"]).cast("double")
    std = F.when(is_constant, 0.0).otherwise(F.nanvl(aggs["deviation"], F.lit(None)))
    return df.withColumn(name, _moments_struct(aggs["n"], centre, F.lit(0.0), std))


def _moments_struct(n: Column, centre: Column, offset: Column, std: Column) -> Column:
    return F.struct(
        n.alias("n"),
        centre.alias("centre"),
        offset.alias("offset"),
        std.alias("deviation"),
    )
