"""Model-based plans: isolation forests, expected volume models and a classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.functions.times import utc
from loadwatch.jobs.retraining import retrain_and_compare
from loadwatch.models import forest
from loadwatch.models.shared_forest import fit_and_predict
from loadwatch.models.volume import apply_volume_model, fit_volume_model
from loadwatch.operators.periods import split_at
from loadwatch.operators.records import with_event_time
from loadwatch.plans.common import BASELINE_END
from loadwatch.schemas import BY_MICRO_BATCH, BY_TABLE, MEASURES, ROW_COUNT
from loadwatch.sources.catalog import read_input_stream, read_input
from loadwatch.sources.tables import Storage
from loadwatch.streaming.drift import PROFILE_SCORES, start_forest_scoring
from loadwatch.streaming.triggers import AVAILABLE_NOW

COLUMNS_PER_LOAD = 16
HELD_OUT_FROM = utc(2024, 1, 26)

_PROFILE_KEY = ("profile_id",)


def iforest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each load's row count with a per-table isolation forest and flag the top 10%."""
    counts = read_input(spark, data_dir, "table_batches").select(
        "row_id", "table_name", ROW_COUNT
    )
    return forest.compute_iforest_scores(counts, [ROW_COUNT], ["row_id"], BY_TABLE)


def iforest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's forest anomalies over the full history, with the scores its log omits."""
    loads = read_input(spark, data_dir, "table_batches")
    counts = loads.select("row_id", "micro_batch_id", "table_name", ROW_COUNT)
    return forest.iforest_anomalies(counts, [ROW_COUNT], ["row_id"], BY_MICRO_BATCH)


def iforest_multivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score loads on all numeric features with one multivariate isolation forest per table."""
    profiles = _read_measures(spark, data_dir)
    return forest.compute_iforest_scores(
        profiles, MEASURES, _PROFILE_KEY, BY_TABLE
    ).drop(*MEASURES)


def iforest_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their contribution for each load flagged by the per-table forest."""
    return forest.explain_anomalies(
        _read_measures(spark, data_dir), MEASURES, _PROFILE_KEY, BY_TABLE
    )


def iforest_high_dimensional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each load's column fill rates with a single isolation forest fitted on all loads."""
    profiles = read_input(spark, data_dir, "load_features")
    fill_rates = F.when(F.size("column_fill") == COLUMNS_PER_LOAD, F.col("column_fill"))
    _, scored = fit_and_predict(profiles, fill_rates, _PROFILE_KEY)
    return scored.select(
        "profile_id", F.isnotnull("score").alias("usable"), "score", "iso_pred"
    )


def iforest_saved_model_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score a forest on the baseline, then stream later loads through the saved model."""
    storage = Storage.scratch(spark, "saved-forest")
    model_table = storage.table("model")
    scores = storage.table("scores")
    checkpoint = storage.checkpoint("scores")
    train_df, _ = split_at(
        read_input(spark, data_dir, "load_features"), "observed_at", BASELINE_END
    )
    model, baseline = fit_and_predict(train_df, MEASURES, _PROFILE_KEY)
    if model.can_isolate:
        model.save(spark, model_table)
        profiles = read_input_stream(spark, data_dir, "load_features")
        _, stream = split_at(profiles, "observed_at", BASELINE_END)
        start_forest_scoring(
            stream, model_table, scores, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    baseline = baseline.filter(F.isnotnull("score") & model.can_isolate)
    current = scores.read_or_empty(spark, PROFILE_SCORES)
    combined = baseline.withColumn("period_name", F.lit("baseline")).unionByName(
        current.withColumn("period_name", F.lit("current"))
    )
    return combined.select("profile_id", "period_name", "score", "cutoff", "iso_pred")


def concept_drift_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out loads with a model trained on old labels and one trained on recent labels."""
    storage = Storage.scratch(spark, "retraining")
    return retrain_and_compare(
        read_input(spark, data_dir, "load_features"),
        read_input(spark, data_dir, "load_reviews"),
        BASELINE_END,
        HELD_OUT_FROM,
        storage.table("quality"),
        storage.path("fresh_model"),
    )


def expected_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load with its table's expected row count for that time of day and week."""
    non_empty_loads = read_input(spark, data_dir, "table_batches").filter(
        F.col(ROW_COUNT) > 0
    )
    timestamped = with_event_time(non_empty_loads)
    in_training = (F.col("event_time") < BASELINE_END).alias("in_training")
    loads = timestamped.select(
        "row_id", "table_name", ROW_COUNT, in_training, "event_time"
    )
    model = fit_volume_model(loads.filter("in_training"), "event_time")
    return apply_volume_model(loads, "event_time", model).drop("event_time")


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_input(spark, data_dir, "load_features")
    return profiles.select("profile_id", "table_name", *MEASURES)
