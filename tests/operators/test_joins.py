import pytest
from pyspark.sql import functions as F

from loadwatch.operators.joins import (
    join_group_stats,
    max_timestamp,
    flag_possible_duplicates,
)
from loadwatch.session import session_settings
from tests.support import (
    timestamp_at,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 50) END AS key"
    return spark.range(4000, numPartitions=16).selectExpr("id", key_expr)


@pytest.fixture
def facts(spark):
    return make_df(
        spark, "key string, fact int", [("hot", 1), (None, 2), ("3", 3), ("unused", 4)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "join"), [("10m", "BroadcastHash"), ("20b", "SortMerge")]
)
def test_group_stats_are_broadcast_only_within_threshold(
    spark, rows, facts, capsys, how, limit, join
):
    stats_by_key = dict(collect_sorted_tuples(facts))
    expected = [
        (i, k, stats_by_key.get(k))
        for i, k in collect_sorted_tuples(rows)
        if how == "left" or k in stats_by_key
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = join_group_stats(rows, facts, ["key"], how)
        assert get_physical_plan(joined_df, capsys).split("Join")[0].endswith(join)
        assert collect_sorted_tuples(joined_df) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_join_key_is_spread_across_partitions(spark, rows, facts):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partitions_df = join_group_stats(rows, facts, ["key"]).select(
            "key", F.spark_partition_id()
        )
        assert (
            len(
                {
                    partition_id
                    for key, partition_id in collect_sorted_tuples(partitions_df)
                    if key == "hot"
                }
            )
            >= 3
        )


def test_global_stats_are_attached_without_join_keys(rows, facts):
    stats_df = facts.filter("fact = 3").select("fact")
    assert set(values(join_group_stats(rows, stats_df, []), "fact")) == {3}
    assert join_group_stats(rows, stats_df.limit(0), []).isEmpty()
    assert set(
        values(join_group_stats(rows, stats_df.limit(0), [], "left"), "fact")
    ) == {None}


def test_flags_every_occurrence_of_duplicate_values(spark):
    df = make_df(spark, "text string", [("a",), ("a",), ("b",), (None,), (None,)])
    actual = collect_sorted_tuples(flag_possible_duplicates(df, ["text"]))
    assert actual == [
        (None, True),
        (None, True),
        ("a", True),
        ("a", True),
        ("b", False),
    ]


def test_max_timestamp_preserves_microsecond_precision(spark):
    df = make_df(
        spark,
        "t timestamp",
        [(timestamp_at(microseconds=1),), (timestamp_at(),), (None,)],
    )
    latest_df = df.filter(F.col("t") == max_timestamp(df, "t"))
    assert values(latest_df, "t") == [timestamp_at(microseconds=1)]
    assert df.filter(max_timestamp(df.limit(0), "t").isNotNull()).isEmpty()
