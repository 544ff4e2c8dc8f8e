"""Ordered window operations that stay parallel on skewed data.

`Window.partitionBy(key).orderBy(...)` sends each key to a single task. `SlicedWindow`
range-partitions skewed groups into slices, evaluates the window within each slice, and passes each
slice the state it needs from preceding slices. Slice boundaries are sampled, but they only affect
load balancing: results are always exact. If no group is skewed, a regular window is used.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadwatch.functions.evaluation import prevent_pushdown
from loadwatch.operators.joins import null_safe_join
from loadwatch.session import shuffle_partitions, max_unsliced_rows

SLICE = "_slice"

# A group is skewed if its row count exceeds the average shuffle partition size or this limit.
_MAX_TASK_ROWS = 20_000_000
# Use several slices per task so that hash partitioning distributes the rows evenly.
_SLICES_PER_TASK = 4
# Cap the size of the sample used to choose slice boundaries, regardless of input size.
_MAX_SLICES, _SAMPLES_PER_SLICE = 2**14, 25


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class SlicedWindow:
    """A skew-aware window, partitioned on `by` and sorted by `order` ascending, nulls first.

    Slice boundaries are sampled from `like` at construction. Pass either the DataFrame to be
    processed or a cheaper one with a similar distribution of the `by` and `order` columns.
    """

    def __init__(
        self, like: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> None:
        self.by, self.order = list(by), list(order)
        self._group = F.xxhash64(F.lit(0), *by)
        self._position = F.struct(self._group.alias("_group"), *order)
        positions = like.select(self._position.alias("at"))
        self._position_type = positions.schema["at"].dataType
        self._cuts = _sample_slice_boundaries(positions)
        self.slice_key = [*by, SLICE] if self.is_cut else self.by
        self.in_slice = Window.partitionBy(*self.slice_key).orderBy(*order)
        self.across_slices = Window.partitionBy(*by).orderBy(SLICE)

    @property
    def is_cut(self) -> bool:
        """Whether any group is large enough to be sliced."""
        return bool(self._cuts)

    def look_back(
        self,
        df: DataFrame,
        num_rows: int,
        compute: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Apply `compute` to add window columns that read at most `num_rows` preceding rows.

        `order` must have no ties. The last `num_rows` rows before each slice boundary are copied
        into the next slice as overlap, then dropped from the result.
        """
        if not self.is_cut:
            return compute(df, self.in_slice)
        slice_tails = trailing_rows(
            self._heavy_rows(df), self.slice_key, self.order, num_rows
        )
        lookahead = (
            Window.partitionBy(*self.by).orderBy(*self.order).rowsBetween(0, num_rows)
        )
        overlap = (
            slice_tails.select(
                *df.columns, SLICE, F.max(SLICE).over(lookahead).alias("_lent_until")
            )
            .filter(f"{SLICE} < _lent_until")
            .withColumn(SLICE, F.expr(f"explode(sequence({SLICE} + 1, _lent_until))"))
        )
        padded = self.with_slice(df).unionByName(overlap, allowMissingColumns=True)
        computed = compute(padded, self.in_slice)
        return computed.filter("_lent_until IS NULL").drop(SLICE, "_lent_until")

    def running_totals(self, df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        """Add `<col>_so_far` (including the current row) and `<col>_total` for non-null columns."""
        local_sums, offsets, global_sums = {}, {}, {}
        for name in sum_cols:
            sum_expr = F.sum(name)
            running_col = f"{name}_so_far"
            total_col = f"{name}_total"
            local_sums[running_col] = sum_expr.over(cumulative_frame(self.in_slice))
            local_sums[total_col] = sum_expr.over(unbounded_frame(self.in_slice))
            offsets[f"_{running_col}"] = sum_expr.over(
                preceding_frame(self.across_slices)
            )
            offsets[f"_{total_col}"] = sum_expr.over(
                unbounded_frame(self.across_slices)
            )
            global_sums[running_col] = F.expr(
                f"{running_col} + coalesce(_{running_col}, 0)"
            )
            global_sums[total_col] = F.coalesce(f"_{total_col}", total_col)
        with_local_sums = self.with_slice(df).withColumns(local_sums)
        if not self.is_cut:
            return with_local_sums
        sums = [F.sum(name).alias(name) for name in sum_cols]
        per_slice = self._heavy_rows(df).groupBy(*self.slice_key).agg(*sums)
        joined = self.join_slices(with_local_sums, per_slice, offsets)
        return joined.withColumns(global_sums).drop(SLICE, *offsets)

    def cumulative(self, df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
        """Return the `running_totals` of `counts`, one row per group and distinct `order` value.

        `counts` must be additive aggregates. They are computed before the sort, so duplicate
        values are reduced to a single row.
        """
        aggregated = df.groupBy(*self.by, *self.order).agg(*_alias_columns(counts))
        if self.is_cut:
            # Prevent column pruning of the counts so rows and slice totals can reuse this shuffle.
            aggregated = aggregated.select(
                *self.by, *self.order, F.inline(F.array(F.struct(*counts)))
            )
        return self.running_totals(aggregated, list(counts))

    def row_numbers(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based bigint row number within each group."""
        counted = self.running_totals(df.withColumn("_one", F.lit(1)), ["_one"])
        return counted.withColumnRenamed("_one_so_far", name).drop("_one", "_one_total")

    def carry_forward(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each of `columns` with its last non-null value in the group's preceding rows."""
        latest = {name: F.last(name, ignorenulls=True) for name in columns}
        local_fills = {
            name: expr.over(preceding_frame(self.in_slice))
            for name, expr in latest.items()
        }
        filled = self.with_slice(df).withColumns(local_fills)
        if not self.is_cut:
            return filled
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        last_values = {
            name: F.max_by(name, F.when(F.isnotnull(name), sort_key))
            for name in columns
        }
        per_slice = (
            self._heavy_rows(df)
            .groupBy(*self.slice_key)
            .agg(*_alias_columns(last_values))
        )
        prior_slices = preceding_frame(self.across_slices)
        prior_values = {
            f"_{name}_earlier": expr.over(prior_slices) for name, expr in latest.items()
        }
        global_fills = {name: F.coalesce(name, f"_{name}_earlier") for name in columns}
        joined = self.join_slices(filled, per_slice, prior_values)
        return joined.withColumns(global_fills).drop(SLICE, *prior_values)

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice ID if `slice_key` needs it, using a binary search for skewed groups."""
        if not self.is_cut:
            return df
        boundaries_json = f"[{','.join(position for _, position in self._cuts)}]"
        boundaries = F.from_json(F.lit(boundaries_json), ArrayType(self._position_type))

        def search_step(index: Column, stride: Column) -> Column:
            should_advance = F.get(boundaries, index + stride - 1) <= F.col("_position")
            return F.when(should_advance, index + stride).otherwise(index)

        strides = F.lit(
            [2**bit for bit in reversed(range(len(self._cuts).bit_length()))]
        )
        slice_id = F.when(F.isnull("_position"), 0).otherwise(
            F.aggregate(strides, F.lit(0), search_step)
        )
        with_position = df.withColumn(
            "_position", F.when(self._is_heavy(), self._position)
        )
        return with_position.withColumn(SLICE, slice_id).drop("_position")

    def join_slices(
        self, sliced: DataFrame, per_slice: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Evaluate window `columns` on one summary row per slice and join them to `sliced`.

        Unsliced groups get nulls, which limits the broadcast to two rows per slice boundary.
        """
        slice_stats = self._only_heavy(per_slice).select(
            *self.slice_key, *_alias_columns(columns)
        )
        return null_safe_join(sliced, F.broadcast(slice_stats), self.slice_key, "left")

    def _is_heavy(self) -> Column:
        return self._group.isin(sorted({group for group, _ in self._cuts}))

    def _heavy_rows(self, df: DataFrame) -> DataFrame:
        return self.with_slice(self._only_heavy(df))

    def _only_heavy(self, df: DataFrame) -> DataFrame:
        """Filter to skewed groups without predicate pushdown, so shuffles in `df` can be reused."""
        flagged = df.withColumn("_is_heavy", prevent_pushdown(self._is_heavy()))
        return flagged.filter("_is_heavy").drop("_is_heavy")


def trailing_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last `n` rows of each group, with a `recency` rank that is 1 for the last row.

    Spark applies the limit in each input task, which reduces skewed groups before the shuffle. If
    `n` exceeds the threshold for that optimisation, an extra window per input partition pre-filters
    the rows instead.
    """

    def take_last_n(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        recency = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*map(F.desc, order))
        )
        return rows.withColumn("recency", recency).filter(F.col("recency") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_last_n(
            df.withColumn("_task", F.spark_partition_id()), [*by, "_task"]
        ).drop("_task")
    return take_last_n(df, by)


def latest_row(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each group."""
    return trailing_rows(df, by, order, 1).drop("recency")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    time_col: str,
    forward: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to each right column's latest non-null value at or before `time_col`.

    With `forward`, use the earliest value at or after it. `right` must have one row per group and
    timestamp. The two sides are unioned and sorted, so there is no join fan-out. `tie_break` names
    left columns that allow rows with the same timestamp to be split across tasks.
    """
    value_cols = [name for name in right.columns if name not in (*by, time_col)]
    unioned = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False)), allowMissingColumns=True
    )
    unioned = unioned.withColumn(
        "_instant", F.unix_micros(time_col) * (-1 if forward else 1)
    )
    window = SlicedWindow(unioned, by, ["_instant", "_is_left", *tie_break])
    return (
        window.carry_forward(unioned, value_cols)
        .filter("_is_left")
        .select(*left.columns, *value_cols)
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _sample_slice_boundaries(positions: DataFrame) -> list[tuple[int, str]]:
    """Return sorted, evenly spaced boundaries in skewed groups as (group hash, JSON) pairs."""
    spark = positions.sparkSession
    row_count = positions.count()
    rows_per_task = max(
        min(row_count // shuffle_partitions(spark), _MAX_TASK_ROWS),
        max_unsliced_rows(spark),
    )
    if row_count <= rows_per_task:
        return []
    num_slices = min(
        math.ceil(_SLICES_PER_TASK * row_count / rows_per_task), _MAX_SLICES
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample_df = (
        positions.sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy("at")
        .limit(2 * sample_size)
    )
    samples = [
        tuple(row) for row in sample_df.select("at._group", F.to_json("at")).collect()
    ]
    samples_per_task = len(samples) * rows_per_task / row_count
    group_counts = Counter(group for group, _ in samples)
    step = max(len(samples) // num_slices, 1)
    return [
        (group, pos)
        for group, pos in samples[step::step]
        if group_counts[group] > samples_per_task
    ]
