"""Z-score outlier detection for the latest row, rolling windows and whole groups.

A trailing window includes the row being scored, so |z| cannot exceed sqrt(n - 1): at threshold
2.5, windows with fewer than eight rows never trigger. A null in the window makes the score null.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwatch.functions.evaluation import prevent_pushdown
from loadwatch.functions.stats import exceeds_threshold, meets_threshold, integer_divide
from loadwatch.operators import moments
from loadwatch.operators.joins import join_group_stats
from loadwatch.operators.ordered import SlicedWindow, trailing_rows
from loadwatch.operators.readings import add_placeholder_rows

_BLOCK_ROWS = 1024


def window_moments(
    df: DataFrame, value: str, by: Sequence[str], order: Sequence[str], n: int = 10
) -> DataFrame:
    """Return each group's last row with `mean`, `deviation` and `zscore` over its last `n` rows.

    `window_rows` is the actual window size. A zero-variance window reports a standard deviation
    of 1 and a z-score of 0.
    """
    group_window = Window.partitionBy(*by)
    recent_rows = trailing_rows(df, by, order, n).withColumn(
        "window_rows", F.max("recency").over(group_window)
    )
    latest_rows = moments.with_moments(recent_rows, value, group_window).filter(
        "recency = 1"
    )
    has_no_nulls = F.col("moments.n") == F.col("window_rows")
    stat_cols = {
        "mean": moments.mean(),
        "deviation": F.coalesce(F.nullifzero(moments.stddev()), F.lit(1.0)),
        "zscore": F.zeroifnull(moments.zscore(value)),
    }
    stat_cols = {
        name: F.when(has_no_nulls, column) for name, column in stat_cols.items()
    }
    return latest_rows.withColumns(stat_cols).drop("moments", "recency")


def zscore_latest(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    n: int = 10,
    threshold: float = 2.5,
) -> DataFrame:
    """Return each group's last row with its `zscore` if |z| is at least `threshold`."""
    scored = window_moments(df, value, by, order, n)
    return scored.filter(meets_threshold(F.abs("zscore"), threshold)).select(
        *df.columns, "zscore"
    )


def zscore_rolling(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    n: int = 10,
    threshold: float = 2.5,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return rows whose |z| over the current and `n - 1` preceding rows is at least `threshold`.

    If `df` is expensive to compute, pass a similar DataFrame as `like` to plan the slices from.
    """
    add_moments = partial(
        moments.with_trailing_moments, value=value, sizes={"moments": n}
    )
    moments_df = SlicedWindow(df if like is None else like, by, order).look_back(
        df, n - 1, add_moments
    )
    return _flatten_moments(moments_df, value).filter(
        meets_threshold(F.abs("zscore"), threshold)
    )


def with_rolling_zscore(
    df: DataFrame, value: str, window: SlicedWindow, size_col: str
) -> DataFrame:
    """Add the `zscore` of a 32-bit integer `value` over the last `size_col` rows of `window`.

    `size_col` must be constant within each group. Window sums are computed as the difference of
    two running totals, so the cost does not depend on the window size.
    """
    long_value = F.zeroifnull(value).cast("long")
    terms = {
        "_rows": F.lit(1),
        "_n": F.isnotnull(value).cast("int"),
        "_sum": long_value.cast("decimal(14,0)"),
        "_squares": (long_value * long_value).cast("decimal(22,0)"),
    }
    totals = window.running_totals(df.withColumns(terms), list(terms))
    # Partition by row number modulo window size (`_lane`), so the totals to subtract are at lag 1.
    # Split each lane into small blocks (`_leg`), copying a block's last row into the next block.
    row_number = F.col("_rows_so_far")
    lane_offset = integer_divide(F.col("_rows_so_far"), F.col(size_col))
    block_id = integer_divide(lane_offset, _BLOCK_ROWS)
    next_row_block_id = integer_divide(lane_offset + 1, _BLOCK_ROWS)
    block_window = Window.partitionBy("_lane", "_leg", *window.by).orderBy(row_number)
    window_sums = {
        term: F.col(f"{term}_so_far") - F.lag(f"{term}_so_far", 1, 0).over(block_window)
        for term in terms
    }
    row_count, n, total, sum_squares = map(F.col, terms)
    moments_col = F.when(
        n == row_count, moments.moments_from_sums(n, total, sum_squares)
    )
    return (
        totals.withColumn("_lane", row_number % F.col(size_col))
        .withColumn("_leg", F.explode(F.sequence(block_id, next_row_block_id)))
        .withColumns(window_sums)
        .filter(F.col("_leg") == block_id)
        .withColumn("moments", prevent_pushdown(moments_col))
        .select(*df.columns, moments.zscore(value).alias("zscore"))
    )


def zscore_outliers(
    df: DataFrame, value: str, by: Sequence[str], threshold: float = 2.5
) -> DataFrame:
    """Return rows strictly more than `threshold` standard deviations from their group's mean."""
    non_null_df = df.filter(F.isnotnull(value))
    moments_df = join_group_stats(
        non_null_df, moments.group_moments(non_null_df, value, by), by
    )
    return _flatten_moments(moments_df, value).filter(
        exceeds_threshold(F.abs("zscore"), threshold)
    )


def zscore_sweep(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    sizes: Sequence[int],
    thresholds: Sequence[float],
) -> DataFrame:
    """Count outliers for each window size and threshold, sharing one sort across all sizes.

    `all_row_hits` covers every row and `latest_row_hits` only each group's last row.
    `blocked_batches` counts the groups whose last row has no score because of a null.
    """
    sizes_by_col = {f"moments_{n}": n for n in sizes}
    add_moments = partial(
        moments.with_trailing_moments, value=value, sizes=sizes_by_col
    )
    projected = df.select(*by, *order, value)
    all_rows = SlicedWindow(projected, by, order).look_back(
        projected, max(sizes) - 1, add_moments
    )
    recent_rows = trailing_rows(projected, by, order, max(sizes))
    latest_rows = add_moments(
        recent_rows, Window.partitionBy(*by).orderBy(*order)
    ).filter("recency = 1")

    size_results = F.array(*[_window_size_result(value, n) for n in sizes])
    results = all_rows.select(
        F.inline(size_results), F.lit(False).alias("is_last")
    ).union(latest_rows.select(F.inline(size_results), F.lit(True)))
    candidates = results.filter(
        meets_threshold(F.col("distance"), min(thresholds))
        | F.expr("is_last AND blocked")
    )
    is_outlier = meets_threshold(F.col("distance"), F.col("z_threshold"))
    return (
        add_placeholder_rows(candidates, window_n=sizes)
        .withColumn("z_threshold", F.explode(F.lit([float(t) for t in thresholds])))
        .groupBy("window_n", "z_threshold")
        .agg(
            F.count_if(is_outlier & ~F.col("is_last")).alias("all_row_hits"),
            F.count_if(is_outlier & F.col("is_last")).alias("latest_row_hits"),
            F.count_if(F.expr("is_last AND blocked")).alias("blocked_batches"),
        )
    )


def _window_size_result(value: str, n: int) -> Column:
    return F.struct(
        F.lit(n).alias("window_n"),
        F.abs(moments.zscore(value, f"moments_{n}")).alias("distance"),
        F.isnull(f"moments_{n}").alias("blocked"),
    )


def _flatten_moments(df: DataFrame, value: str) -> DataFrame:
    stat_cols = {"mean": moments.mean(), "deviation": moments.stddev()}
    return df.withColumns({**stat_cols, "zscore": moments.zscore(value)}).drop(
        "moments"
    )
