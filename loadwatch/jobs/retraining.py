"""Evaluate whether retraining corrects for concept drift and save the retrained model."""

from datetime import datetime

from pyspark.sql import DataFrame

from loadwatch.models.classifier import fit_classifier, evaluate_models, add_probability
from loadwatch.models.forest_parts import is_usable
from loadwatch.operators.periods import split_at
from loadwatch.operators.verdicts import with_labels
from loadwatch.schemas import MEASURES
from loadwatch.session import materialize
from loadwatch.sources.tables import Table


def retrain_and_compare(
    profiles: DataFrame,
    verdicts: DataFrame,
    recent_start: datetime,
    holdout_start: datetime,
    quality_table: Table,
    model_path: str,
) -> DataFrame:
    """Score the holdout period with a stale and a fresh model and return the probabilities.

    The stale model is trained on profiles before `recent_start`, and the fresh model on those from
    then until `holdout_start`. Holdout metrics for both are appended to `quality_table`. The fresh
    model is saved to `model_path`, which must not already exist.
    """
    valid_profiles = profiles.filter(is_usable(MEASURES))
    features = valid_profiles.select("profile_id", "observed_at", *MEASURES)
    labelled = materialize(with_labels(features, verdicts))
    training, holdout = split_at(labelled, "observed_at", holdout_start)
    historical, recent = split_at(training, "observed_at", recent_start)
    stale_model = fit_classifier(historical, MEASURES)
    fresh_model = fit_classifier(recent, MEASURES)
    if fresh_model is not None:
        fresh_model.save(model_path)

    scored = add_probability(holdout, stale_model, MEASURES, "stale")
    scored = add_probability(scored, fresh_model, MEASURES, "fresh")
    scored = materialize(scored.select("profile_id", "label", "stale", "fresh"))
    quality_table.append(evaluate_models(scored, ["stale", "fresh"]))
    return scored.withColumnsRenamed(
        {"stale": "stale_probability", "fresh": "fresh_probability"}
    )
