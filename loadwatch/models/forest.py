"""Per-group isolation forests, fitted on the same rows that they score.

Small groups are batched into shared tasks. Large groups are sharded, with the training pool copied
to every shard, so each builds the same forest and no model has to be collected or broadcast.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadwatch.models.forest_parts import (
    ANOMALOUS,
    Features,
    to_feature_matrix,
    feature_vector,
    is_sample_candidate,
    is_usable,
    predict_anomaly,
    score_cutoffs,
    add_sampling_key,
)
from loadwatch.models.isolation_trees import (
    build_forests,
    isolation_scores,
    tree_sample_masks,
)
from loadwatch.operators.joins import join_group_stats
from loadwatch.operators.quantiles import as_ratio
from loadwatch.schemas import DOUBLE, layout
from loadwatch.session import materialize, shuffle_partitions
from loadwatch.settings import ForestSettings

# Groups with more rows than this are scored in multiple shards.
SHARD_ROWS = 100_000
# Smaller tasks do not justify the overhead of a separate Python worker.
_MIN_ROWS_PER_TASK = 10_000
_UNSHARDED_DEFAULTS = {
    "_shard": 0,
    "_pooled": True,
    "_at_home": True,
    "_is_split": False,
}


def compute_iforest_scores(
    df: DataFrame,
    features: Features,
    key: Sequence[str],
    by: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    explain: bool = False,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Fit a forest per group and return the usable rows with `score` and `iso_pred` added.

    `iso_pred` is -1 for scores strictly above the group's 1 - contamination quantile, else 1.
    `key` must uniquely identify a row. With `explain`, the `credit` array holds each feature's mean
    reduction in path length; together these contributions account for the whole score. The `usual`
    array then holds the feature medians over the rows sampled by the trees.
    """
    valid_df = add_sampling_key(df.filter(is_usable(features)), key, settings)
    group_sizes_df = valid_df.groupBy(*by).agg(F.count("*").alias("_size"))
    total_rows, max_group_size = (
        group_sizes_df.agg(F.sum("_size"), F.max("_size")).fillna(0).first()
    )
    if max_group_size > shard_rows:
        large_groups_df = group_sizes_df.filter(F.col("_size") > shard_rows)
        sharded_df = _assign_shards(
            join_group_stats(valid_df, large_groups_df, by, "left"),
            settings,
            shard_rows,
        )
    else:
        sharded_df = valid_df.withColumns(
            {name: F.lit(value) for name, value in _UNSHARDED_DEFAULTS.items()}
        )
    # Set the partition count explicitly: scoring costs far more than the data size suggests.
    num_partitions = min(
        1 + total_rows // _MIN_ROWS_PER_TASK, shuffle_partitions(df.sparkSession)
    )
    sorted_df = _repartition_and_sort(
        sharded_df, [*by, "_shard"], num_partitions
    ).withColumn("_vector", feature_vector(features))

    passthrough_schema = sorted_df.select(*df.columns, "_is_split").schema
    explanation_fields = dict.fromkeys(
        ["credit", "usual"] if explain else [], ArrayType(DOUBLE)
    )
    input_cols = [
        *passthrough_schema.names,
        "_vector",
        "_ticket",
        "_place",
        "_pooled",
        "_at_home",
    ]
    scored_df = sorted_df.select(*input_cols).mapInArrow(
        partial(
            _score_shards,
            columns=passthrough_schema.names,
            settings=settings,
            explain=explain,
        ),
        layout(passthrough_schema, score=DOUBLE, _own=DOUBLE, **explanation_fields),
    )
    # The shard-local cutoff is valid only if the shard contains the entire group.
    cutoff = F.col("_own")
    if max_group_size > shard_rows:
        scored_df = materialize(scored_df)
        scored_df = join_group_stats(
            scored_df,
            score_cutoffs(scored_df.filter("_is_split"), by, settings),
            by,
            "left",
        )
        cutoff = F.coalesce("cutoff", cutoff)
    return scored_df.withColumn("iso_pred", predict_anomaly(cutoff)).drop(
        "cutoff", "_own", "_is_split"
    )


def iforest_anomalies(
    df: DataFrame,
    features: Features,
    key: Sequence[str],
    by: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each group's highest-scoring rows. The quantile cutoff flags rows even in clean data."""
    return compute_iforest_scores(df, features, key, by, settings).filter(
        F.col("iso_pred") == ANOMALOUS
    )


def explain_anomalies(
    df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    by: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank all features of each flagged row by their contribution to its anomaly score.

    `splits_saved` is negative for a feature that lowered the score, and `share` is the feature's
    fraction of the total positive contribution. `reason` is a description for the alert text.
    """
    scored_df = compute_iforest_scores(df, features, key, by, settings, explain=True)
    contributions = F.arrays_zip(
        F.col("credit").alias("splits_saved"),
        F.lit(list(features)).alias("measure"),
        feature_vector(features).alias("value"),
        F.col("usual").alias("usual_value"),
    )
    positive_total = F.aggregate(
        "credit", F.lit(0.0), lambda acc, x: acc + F.greatest(x, F.lit(0.0))
    )
    ranked_df = scored_df.filter(F.col("iso_pred") == ANOMALOUS).select(
        *key,
        *by,
        "score",
        positive_total.alias("helpful"),
        F.posexplode(F.sort_array(contributions, asc=False)),
    )
    share = F.zeroifnull(
        F.try_divide(F.greatest("col.splits_saved", F.lit(0.0)), "helpful")
    )
    reason = F.format_string(
        "%s is %s, usually %s", "col.measure", "col.value", "col.usual_value"
    )
    return ranked_df.select(
        *key,
        *by,
        "score",
        (F.col("pos") + 1).alias("measure_rank"),
        "col.measure",
        "col.value",
        "col.usual_value",
        "col.splits_saved",
        share.alias("share"),
        reason.alias("reason"),
    )


def _assign_shards(
    df: DataFrame, settings: ForestSettings, shard_rows: int
) -> DataFrame:
    """Assign each row a primary `_shard` and replicate training rows to the group's other shards."""
    num_shards = F.ceil(F.coalesce("_size", F.lit(1)) / shard_rows)
    target_shards = F.when(F.col("_pooled"), F.sequence(F.lit(0), num_shards - 1))
    return (
        df.withColumn("_home", F.pmod("_ticket", num_shards))
        .withColumn(
            "_pooled", F.isnull("_size") | is_sample_candidate(F.col("_size"), settings)
        )
        .withColumn("_shard", F.explode(target_shards.otherwise(F.array("_home"))))
        .withColumns(
            {"_at_home": F.expr("_shard = _home"), "_is_split": num_shards > 1}
        )
    )


def _repartition_and_sort(
    df: DataFrame, shard_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Make each shard contiguous within one partition and add its 1-based row number, `_place`."""
    row_number = F.row_number().over(Window.partitionBy(*shard_cols).orderBy("_shard"))
    return (
        df.repartition(num_partitions, *shard_cols)
        .withColumn("_place", row_number)
        .sortWithinPartitions(*shard_cols)
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that contain only complete shards."""
    buffer = []
    for batch in batches:
        shard_starts = np.flatnonzero(batch["_place"].to_numpy() == 1)
        if buffer and len(shard_starts):
            yield pa.Table.from_batches([*buffer, batch.slice(0, shard_starts[-1])])
            buffer, batch = [], batch.slice(shard_starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _quantile_per_shard(
    values: np.ndarray, shard_ids: np.ndarray, quantile: float
) -> np.ndarray:
    """Return each shard's largest value at or below the given quantile, indexed by shard ID."""
    sizes = np.bincount(shard_ids)
    numerator, denominator = as_ratio(quantile)
    sorted_values = values[np.lexsort((values, shard_ids))]
    return sorted_values[
        np.cumsum(sizes) - sizes + (sizes - 1) * numerator // denominator
    ]


def _to_vectors(points: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, points.size + 1, len(points)), points.T.ravel()
    )


def _score_shards(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    settings: ForestSettings,
    explain: bool,
) -> Iterator[pa.RecordBatch]:
    """Fit on each shard's training pool and score its primary rows, once per distinct vector."""
    for unsorted_table in _rebatch_by_shard(batches):
        shard_ids = np.cumsum(unsorted_table["_place"].to_numpy() == 1) - 1
        table = unsorted_table.take(
            np.lexsort((*to_feature_matrix(unsorted_table["_vector"]), shard_ids))
        )
        points = to_feature_matrix(table["_vector"])
        in_pool, is_primary = table["_pooled"].to_numpy(), table["_at_home"].to_numpy()
        pool = points.compress(in_pool, axis=1)
        sampling_args = (
            table["_ticket"].to_numpy()[in_pool],
            np.bincount(shard_ids[in_pool]),
            settings,
        )
        forests = build_forests(pool, *sampling_args)

        is_first = np.diff(shard_ids, prepend=-1) > 0
        is_first[1:] |= (points[:, 1:] != points[:, :-1]).any(axis=0)
        unique_points = points.compress(is_first, axis=1)
        inverse_indices = (np.cumsum(is_first) - 1)[is_primary]
        contributions = np.zeros_like(unique_points) if explain else None
        scores = isolation_scores(
            forests, unique_points, shard_ids[is_first], contributions
        )[inverse_indices]

        primary_shard_ids = shard_ids[is_primary]
        cutoffs = _quantile_per_shard(
            scores, primary_shard_ids, 1 - settings.contamination
        )
        result_cols = {"score": scores, "_own": cutoffs[primary_shard_ids]}
        if explain:
            is_sampled = reduce(np.logical_or, tree_sample_masks(*sampling_args))
            medians = np.array(
                [
                    _quantile_per_shard(
                        v[is_sampled], shard_ids[in_pool][is_sampled], 0.5
                    )
                    for v in pool
                ]
            )
            result_cols["credit"] = _to_vectors(
                contributions[:, inverse_indices] / settings.trees
            )
            result_cols["usual"] = _to_vectors(medians[:, primary_shard_ids])
        passthrough_cols = {name: table[name].filter(is_primary) for name in columns}
        yield from pa.table(passthrough_cols | result_cols).to_batches()
