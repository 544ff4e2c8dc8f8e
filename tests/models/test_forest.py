import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwatch.models.forest import explain_anomalies, compute_iforest_scores
from loadwatch.models.isolation_trees import (
    average_path_length,
    build_forests,
    isolation_scores,
)
from loadwatch.models.shared_forest import ForestModel, fit_and_predict
from loadwatch.session import session_settings
from loadwatch.settings import ForestSettings
from tests.support import make_df, records, collect_sorted_tuples, values
from tests.textbook_forest import assert_close_scores, compute_average_scores

POINT_SCHEMA = "id int, name string, a double, b double"
INJECTED_OUTLIER_ID = 1500


@pytest.fixture
def cloud(spark):
    """Return normally distributed points plus one outlier that is extreme only in `b`."""
    points = [
        *np.random.default_rng(4).normal(size=(INJECTED_OUTLIER_ID, 2)),
        (0.0, 40.0),
    ]
    return make_df(
        spark, POINT_SCHEMA, [(i, "hot", a, b) for i, (a, b) in enumerate(points)]
    )


def collect_scores(df, **options):
    scored_df = compute_iforest_scores(df, ["a", "b"], ["id"], ["name"], **options)
    return collect_sorted_tuples(scored_df, "id", "score", "iso_pred")


def test_scores_are_independent_of_sharding_row_order_and_batch_size(spark, cloud):
    # Use few enough trees that the training sample pool is smaller than the group.
    few_trees = ForestSettings(trees=20, sample_size=64)
    unsharded = collect_scores(cloud, settings=few_trees)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}
    ):
        assert (
            collect_scores(cloud.orderBy("a"), settings=few_trees, shard_rows=200)
            == unsharded
        )
    assert sum(prediction == -1 for _, _, prediction in unsharded) == 150


def test_downsampling_large_group_before_shuffle_preserves_scores(spark):
    large_df = spark.range(20_000).selectExpr(
        "id", "'hot' AS name", "sin(id) AS a", "id % 97 AS b"
    )
    unsharded = collect_scores(large_df)
    assert collect_scores(large_df, shard_rows=8000) == unsharded
    assert (
        collect_sorted_tuples(
            fit_and_predict(large_df, ["a", "b"], ["id"])[1], "id", "score", "iso_pred"
        )
        == unsharded
    )


def test_scores_match_reference_implementation_and_flag_injected_outlier(cloud):
    actual = collect_scores(cloud)
    points = [row[1:] for row in collect_sorted_tuples(cloud, "id", "a", "b")]
    assert_close_scores(
        [score for _, score, _ in actual], compute_average_scores(points)
    )
    assert actual[INJECTED_OUTLIER_ID][2] == -1


def test_zero_variance_groups_score_one_half(spark):
    rows = [
        (0, "alone", 1.0, 2.0),
        (1, "broken", math.nan, 2.0),
        (2, "broken", 1.0, None),
    ]
    rows += [(i, None, 5.0, 5.0) for i in range(3, 300)]
    assert collect_scores(make_df(spark, POINT_SCHEMA, rows)) == [
        (i, 0.5, 1) for i in (0, *range(3, 300))
    ]
    assert collect_scores(make_df(spark, POINT_SCHEMA, [])) == []


def test_explanations_identify_anomalous_feature_and_reconstruct_score(cloud):
    explanations_df = explain_anomalies(cloud, ["a", "b"], ["id"], ["name"])
    first, second = records(
        explanations_df.filter(f"id = {INJECTED_OUTLIER_ID}").orderBy("measure_rank")
    )
    assert first["measure"] == "b" and first["reason"].startswith("b is 40.0, usually ")
    assert first["usual_value"] == np.median(values(cloud, "b"))
    path_reduction = (
        first["splits_saved"] + second["splits_saved"]
    ) / average_path_length(np.array(256))
    assert first["score"] == pytest.approx(2 ** (path_reduction - 1))


def test_save_and_load_preserves_predictions(spark, storage, cloud):
    model, predictions_df = fit_and_predict(cloud, ["a", "b"], ["id"])
    model.save(spark, storage.table("forest"))
    loaded = ForestModel.load(spark, storage.table("forest"))
    assert collect_sorted_tuples(
        loaded.judge(loaded.score(cloud, ["a", "b"])), *predictions_df.columns
    ) == collect_sorted_tuples(predictions_df)


FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
POINT_GROUPS = st.lists(
    st.tuples(FINITE_FLOATS, FINITE_FLOATS), min_size=1, max_size=12
)


@settings(deadline=None, database=None)
@given(st.lists(POINT_GROUPS, min_size=1, max_size=4))
def test_groups_in_same_task_are_scored_independently(groups):
    def score_groups(batch):
        points = np.concatenate(batch).T.copy()
        sizes = np.array([*map(len, batch)])
        sample_keys = np.concatenate([np.arange(size) for size in sizes])
        forest = build_forests(
            points, sample_keys, sizes, ForestSettings(trees=3, sample_size=8)
        )
        return isolation_scores(forest, points, np.repeat(np.arange(len(batch)), sizes))

    batched_scores = score_groups(groups)
    assert ((batched_scores > 0) & (batched_scores < 1)).all()
    assert (
        batched_scores == np.concatenate([score_groups([group]) for group in groups])
    ).all()
