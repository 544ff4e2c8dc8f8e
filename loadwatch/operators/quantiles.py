"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module
counts each distinct value first, then computes cumulative counts across multiple tasks.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.stats import integer_divide
from loadwatch.operators.ordered import SlicedWindow


def quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with `value_count` and a quantile for each named probability p.

    The quantile is linearly interpolated at position p(n - 1) of the n sorted non-null values.
    If `df` is expensive to compute, pass a similar DataFrame as `like` to sample slice boundaries.
    """
    ranked = _rank_values(df, value, by, like)
    columns = []
    for name, probability in probabilities.items():
        numerator, denominator = as_ratio(probability)
        scaled_rank = (F.col("n_total") - 1) * numerator
        lower = _value_at(value, integer_divide(scaled_rank, denominator))
        upper = _value_at(
            value, integer_divide(scaled_rank + (denominator - 1), denominator)
        )
        columns.append(
            (
                lower
                + (upper - lower) * (F.max(scaled_rank % denominator) / denominator)
            ).alias(name)
        )
    return ranked.groupBy(*by).agg(F.sum("n").alias("value_count"), *columns)


def bin_edges(df: DataFrame, value: str, by: Sequence[str], bins: int) -> DataFrame:
    """Return equal-frequency bin `edges` per group. Edge k is the value at rank ceil(kn / bins)."""
    ranks = [integer_divide(F.col("n_total") * k - 1, bins) for k in range(1, bins)]
    edges = F.array(*[_value_at(value, rank) for rank in ranks])
    return _rank_values(df, value, by, None).groupBy(*by).agg(edges.alias("edges"))


def as_ratio(fraction: float) -> tuple[int, int]:
    """Return (numerator, denominator) to avoid floating-point error, e.g. 0.7 * 90 < 63."""
    return Fraction(fraction).limit_denominator(10**6).as_integer_ratio()


def _rank_values(
    df: DataFrame, value: str, by: Sequence[str], like: DataFrame | None
) -> DataFrame:
    window = SlicedWindow(df if like is None else like, by, [value])
    return window.cumulative(df.filter(F.isnotnull(value)), {"n": F.count("*")})


def _value_at(value: str, rank: Column) -> Column:
    """Return an aggregate expression for the value at a 0-based `rank`."""
    return F.min(F.when(F.col("n_so_far") > rank, F.col(value))).cast("double")
