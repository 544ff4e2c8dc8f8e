from pathlib import Path

from pyspark.sql import functions as F

from loadwatch.session import shuffle_partitions
from loadwatch.streaming.triggers import (
    AVAILABLE_NOW,
    TriggerState,
    KeyedState,
    TriggerContext,
    for_each_trigger,
    limit_state_partitions,
    upsert_stream,
)
from tests.support import make_df, collect_sorted_tuples, values


def test_run_deletes_only_its_own_stale_state_snapshots(spark, storage):
    source = storage.table("feed")
    checkpoint = storage.checkpoint("sum")

    def run_triggers(count):
        state = TriggerState(checkpoint, "total", "id bigint")

        def update_total(batch, context):
            state.keep(
                context, state.recall(context).union(batch).agg(F.sum("id").alias("id"))
            )

        source.append(spark.range(1, count + 1, numPartitions=count))
        stream = source.follow(spark, "id bigint", maxFilesPerTrigger="1")
        for_each_trigger(
            stream, update_total, checkpoint, AVAILABLE_NOW
        ).awaitTermination()

    run_triggers(1)
    run_triggers(4)
    snapshots = sorted(Path(checkpoint, "carried", "total").iterdir())
    assert [snapshot.name for snapshot in snapshots] == ["0", "3", "4"]
    assert values(spark.read.parquet(str(snapshots[-1])), "id") == [11]


def test_keyed_state_compacts_periodically_and_tolerates_replayed_triggers(
    spark, storage
):
    keys = make_df(
        spark, "key string, value int", [("a", 0), ("b", 0), (None, 0), ("old", 0)]
    )
    state = KeyedState(storage.checkpoint("m"), "values", keys.schema, ["key"], span=2)
    for batch_id, row in enumerate(
        [(None, 5), ("old", 1), ("a", 6), ("a", 7), ("b", 8)]
    ):
        for _ in range(2):
            retention_filter = F.col("value") >= batch_id
            state.add(
                TriggerContext(spark, "query", batch_id),
                make_df(spark, keys.schema, [row]),
                retention_filter,
            )
    final_context = TriggerContext(spark, "query", 5)
    assert collect_sorted_tuples(
        state.recall(TriggerContext(spark, "query", 3), keys.filter("key = 'a'"))
    ) == [("a", 6, 2)]
    assert collect_sorted_tuples(state.recall(final_context, keys)) == [
        (None, 5, 0),
        ("a", 7, 3),
        ("b", 8, 4),
    ]
    assert state.entries(final_context).count() == 3


def test_state_partition_limit_is_scoped_to_one_query(spark, storage):
    source = storage.table("feed")
    original_partitions = shuffle_partitions(spark)
    row_counts = []
    source.append(spark.range(3))
    counts = source.follow(spark, "id bigint").groupBy("id").count()
    with limit_state_partitions(spark, at_most=2):
        query = upsert_stream(
            counts,
            lambda df: row_counts.append(df.count()),
            storage.checkpoint("n"),
            AVAILABLE_NOW,
        )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert (row_counts, shuffle_partitions(spark)) == ([3], original_partitions)
