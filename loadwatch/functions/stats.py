"""Numeric column expressions shared by the detectors and drift checks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound on PSI bin proportions, which keeps the logarithm finite for empty bins.
MIN_PROPORTION = 1e-6
# Round to this many decimals before threshold comparisons, so floating-point error can't break ties.
DECIMALS = 9
EPSILON = 10.0**-DECIMALS


def is_finite(value: Column | str) -> Column:
    """Return false for +/-infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and +/-infinity with null."""
    value = F.col(col_name).cast("double")
    return F.when(is_finite(value), value)


def null_as_false(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def meets_threshold(statistic: Column, threshold: Column | float) -> Column:
    return _is_near_or_above(statistic, threshold) & (
        F.round(statistic, DECIMALS) >= threshold
    )


def exceeds_threshold(statistic: Column, threshold: Column | float) -> Column:
    return _is_near_or_above(statistic, threshold) & (
        F.round(statistic, DECIMALS) > threshold
    )


def _is_near_or_above(statistic: Column, threshold: Column | float) -> Column:
    """Pre-check the threshold so most rows skip slow decimal rounding. Null evaluates to false."""
    return null_as_false(statistic >= threshold - EPSILON)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_to_two_decimals(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding the exact quotient half up to two decimals."""
    return (
        integer_divide(dividend.cast("decimal(30,0)") * 200 + divisor, divisor * 2)
        / 100
    )


def percentage_point_change(
    base_count_col: str, base_total_col: str, cur_count_col: str, cur_total_col: str
) -> Column:
    """Return the current percentage minus the baseline's, or null if either period is empty.

    Counts are combined over a common denominator, so a change of exactly 5 evaluates to 5.0.
    """
    base_total, cur_total = (
        F.col(name).cast("decimal(18,0)") for name in (base_total_col, cur_total_col)
    )
    numerator = 100 * (
        F.col(cur_count_col) * base_total - F.col(base_count_col) * cur_total
    )
    return F.try_divide(
        numerator.cast("double"), (base_total * cur_total).cast("double")
    )


def psi_term(base_proportion: Column, cur_proportion: Column) -> Column:
    """Return one bin's population stability index (PSI) term, or null if a proportion is null."""
    base = F.greatest(base_proportion, F.lit(MIN_PROPORTION))
    cur = F.greatest(cur_proportion, F.lit(MIN_PROPORTION))
    return F.when(
        base_proportion.isNotNull() & cur_proportion.isNotNull(),
        (cur - base) * F.log(cur / base),
    )


def ks_coefficient(alpha: float) -> float:
    """Return the asymptotic two-sample Kolmogorov-Smirnov coefficient at significance `alpha`."""
    return math.sqrt(-math.log(alpha / 2) / 2)


def two_sample_scale(n_col: str, m_col: str) -> Column:
    """Return sqrt(1/n + 1/m) for sample sizes n and m, or null if either sample is empty."""
    return F.sqrt(F.try_divide(F.lit(1), n_col) + F.try_divide(F.lit(1), m_col))
