"""Tests that sliced windows match standard windows while splitting skewed groups across tasks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadwatch.operators.ordered import (
    SLICE,
    SlicedWindow,
    as_of_join,
    latest_row,
    preceding_frame,
    cumulative_frame,
    trailing_rows,
)
from loadwatch.operators.smoothing import with_ewma
from tests.support import (
    timestamp_at,
    make_df,
    group_rows,
    get_physical_plan,
    records,
    collect_sorted_tuples,
    values,
)

pytestmark = pytest.mark.usefixtures("slicing")

BY, ORDER = ["name"], ["rank", "id"]


def make_reference_window():
    return Window.partitionBy(*BY).orderBy(*ORDER)


@pytest.fixture
def skewed(spark):
    rng = Random(1)
    names = ["hot"] * 4 + [None] * 3 + list("abc")
    ranks = [None, "", "é", 'q"', "z"]
    rows = [
        (rng.choice(names), rng.choice(ranks), i, rng.randrange(9)) for i in range(600)
    ]
    return make_df(spark, "name string, rank string, id int, amount int", rows)


def test_only_skewed_groups_are_split_into_small_slices(skewed):
    sizes_df = (
        SlicedWindow(skewed, BY, ORDER)
        .with_slice(skewed)
        .groupBy("name", SLICE)
        .count()
    )
    slices = group_rows(records(sizes_df), "name")
    assert len(slices[("hot",)]) > 4 and len(slices[(None,)]) > 4
    assert len(slices[("a",)]) == 1
    assert max(values(sizes_df, "count")) <= 600 / 8


@pytest.mark.parametrize("reach", [1, 70])
def test_look_back_spans_any_number_of_slices(skewed, reach):
    def add_rolling_sum(df, window):
        return df.withColumn(
            "sum", F.sum("amount").over(window.rowsBetween(-reach, -1))
        )

    actual_df = SlicedWindow(skewed, BY, ORDER).look_back(
        skewed, reach, add_rolling_sum
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        add_rolling_sum(skewed, make_reference_window())
    )


def test_running_totals_and_row_numbers(skewed):
    window = SlicedWindow(skewed, BY, ORDER)
    actual_df = window.row_numbers(window.running_totals(skewed, ["amount"]), "number")
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(cumulative_frame(make_reference_window())),
        F.sum("amount").over(Window.partitionBy(*BY)),
        F.row_number().over(make_reference_window()),
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_forward_fills_across_all_null_slices(skewed):
    sparse_df = skewed.withColumn("amount", F.expr("IF(id % 97 = 0, id, NULL)"))
    expected_df = sparse_df.withColumn(
        "amount", F.last("amount", True).over(preceding_frame(make_reference_window()))
    )
    actual_df = SlicedWindow(sparse_df, BY, ORDER).carry_forward(sparse_df, ["amount"])
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_slice_boundaries_from_unrepresentative_sample_give_exact_results(skewed):
    window = SlicedWindow(skewed.filter("rank = 'z'"), BY, ORDER)
    expected_df = skewed.withColumn(
        "number", F.row_number().over(make_reference_window())
    )
    assert collect_sorted_tuples(
        window.row_numbers(skewed, "number")
    ) == collect_sorted_tuples(expected_df)


def test_sliced_ewma_matches_sequential_recurrence(skewed):
    series_df = skewed.withColumn("amount", F.col("amount").cast("double"))
    for points in group_rows(
        records(with_ewma(series_df, "amount", BY, ["id"], 0.2)), *BY
    ).values():
        ewma = None
        for point in sorted(points, key=lambda row: row["id"]):
            assert point["previous_ewma"] == pytest.approx(ewma)
            value = point["amount"]
            ewma = value if ewma is None else ewma + 0.2 * (value - ewma)
            assert point["ewma"] == pytest.approx(ewma)


def test_trailing_rows_applies_group_limit_before_shuffle(skewed, capsys):
    recent_df = trailing_rows(skewed, BY, ["id"], 2)
    assert "Partial" in get_physical_plan(recent_df, capsys)
    assert (
        values(recent_df.filter("name = 'a'"), "id")
        == values(skewed.filter("name = 'a'"), "id")[-2:]
    )


def test_latest_row_depends_on_order_column_type(spark):
    counters_df = make_df(
        spark, "g int, number int, text string", [(1, n, str(n)) for n in (8, 9, 11)]
    )
    assert values(latest_row(counters_df, ["g"], ["number"]), "number") == [11]
    assert values(latest_row(counters_df, ["g"], ["text"]), "number") == [9]


@pytest.mark.parametrize(
    ("forward", "expected"),
    [(False, [None, "a", "a", "b", "b"]), (True, ["a", "a", "b", "b", None])],
)
def test_as_of_join_matches_equal_timestamps_without_duplicating_rows(
    spark, forward, expected
):
    left_df = make_df(
        spark,
        "id int, t timestamp",
        [(i, timestamp_at(5 + 5 * (i % 5))) for i in range(200)],
    )
    right_df = make_df(
        spark,
        "t timestamp, fact string",
        [(timestamp_at(10), "a"), (timestamp_at(20), "b")],
    )
    joined_df = as_of_join(left_df, right_df, [], "t", forward, tie_break=["id"])
    assert collect_sorted_tuples(joined_df, "id", "fact") == [
        (i, expected[i % 5]) for i in range(200)
    ]
