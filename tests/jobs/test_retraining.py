from random import Random

import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from loadwatch.jobs.retraining import retrain_and_compare
from loadwatch.models.classifier import fit_classifier, evaluate_models, add_probability
from loadwatch.schemas import MEASURES, PROFILES, VERDICTS
from tests.support import timestamp_at, make_df, collect_sorted_tuples, values


def test_retraining_recovers_from_concept_drift(spark, storage):
    """The label depends on load size at first, then on duration. Other features are constant."""
    rng, profiles, labels = Random(6), [], []
    for profile_id in range(450):
        size = rng.uniform(1, 9)
        duration = rng.uniform(1, 9)
        measures = dict.fromkeys(MEASURES, 1.0) | {
            "size_kb": size,
            "duration_seconds": duration,
        }
        profiles.append(
            {
                "profile_id": profile_id,
                "observed_at": timestamp_at(profile_id),
                **measures,
            }
        )
        labels.append(
            (
                profile_id,
                int((size if profile_id < 150 else duration) > 6),
                timestamp_at(profile_id + 1),
            )
        )
    profiles = make_df(spark, PROFILES, profiles)
    labels = make_df(spark, VERDICTS, labels)
    quality_table = storage.table("quality")
    model_path = storage.path("model")
    scored_df = retrain_and_compare(
        profiles,
        labels,
        timestamp_at(150),
        timestamp_at(300),
        quality_table,
        model_path,
    )

    auc_by_model = dict(
        collect_sorted_tuples(quality_table.read(spark), "model", "auc")
    )
    assert auc_by_model["fresh"] > 0.98 and auc_by_model["stale"] < 0.7
    saved_model = GeneralizedLinearRegressionModel.load(model_path)
    rescored_df = add_probability(
        profiles.filter("profile_id >= 300"), saved_model, MEASURES, "chance"
    )
    expected = collect_sorted_tuples(scored_df, "profile_id", "fresh_probability")
    assert collect_sorted_tuples(rescored_df, "profile_id", "chance") == expected


def test_single_class_training_data_yields_null_probabilities(spark):
    single_class_df = make_df(
        spark, "x double, label int", [(1.0, 0), (2.0, 0), (3.0, None)]
    )
    model = fit_classifier(single_class_df, ["x"])
    assert (
        values(add_probability(single_class_df, model, ["x"], "chance"), "chance")
        == [None] * 3
    )


@pytest.mark.parametrize(("second", "expected"), [(1.0, [0.5, 0.5]), (1e300, [0, 1])])
def test_classifier_fits_on_two_rows(spark, second, expected):
    train_df = make_df(
        spark, "x double, y double, label int", [(1.0, 0.0, 0), (second, 0.0, 1)]
    )
    scored_df = add_probability(
        train_df, fit_classifier(train_df, ["x", "y"]), ["x", "y"], "chance"
    )
    assert values(scored_df, "chance") == pytest.approx(expected, abs=0.01)


def test_auc_gives_half_credit_to_tied_scores(spark):
    rows = [(0.1, 0), (0.6, 0), (0.6, 1), (0.9, 1), (0.5, None)]
    metrics_df = evaluate_models(
        make_df(spark, "chance double, label int", rows), ["chance"]
    )
    assert collect_sorted_tuples(metrics_df) == [
        ("chance", 4, pytest.approx(0.875), 0.25)
    ]
