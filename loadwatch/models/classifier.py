"""Logistic regression on human labels, used to test whether retraining corrects concept drift."""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.stats import DECIMALS
from loadwatch.operators.drift import cumulative_counts
from loadwatch.session import cached

# Added to each feature's absolute value before the log transform, which compresses long tails.
LOG_OFFSET = 0.01


def add_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the log-transformed `features` vector used for training and inference."""
    log_features = F.array(*[F.log(LOG_OFFSET + F.abs(name)) for name in feature_cols])
    return df.withColumn("features", array_to_vector(log_features))


def fit_classifier(labelled_df: DataFrame, feature_cols: Sequence[str]) -> Model | None:
    """Fit on rows with a non-null `label`. Return None unless both classes are present.

    With so few features, Newton's method needs a fifth as many passes as gradient descent.
    """
    train_df = add_feature_vector(
        labelled_df.dropna(subset="label"), feature_cols
    ).select("features", "label")
    with cached(train_df):
        if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            return None
        # Light regularization keeps the system solvable when features are collinear.
        return GeneralizedLinearRegression(
            family="binomial", regParam=1e-5, tol=1e-2
        ).fit(train_df)


def add_probability(
    df: DataFrame, model: Model | None, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the predicted probability of label 1 as `output_col`, or null if `model` is None."""
    if model is None:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    predictions_df = model.transform(
        add_feature_vector(df, feature_cols), {model.predictionCol: output_col}
    )
    # Round because the last digits depend on the merge order of partial sums during training.
    return predictions_df.drop("features").withColumn(
        output_col, F.round(output_col, DECIMALS)
    )


def evaluate_models(scored_df: DataFrame, probability_cols: Sequence[str]) -> DataFrame:
    """Compute the labelled row count, exact ROC AUC and error rate per probability column."""
    # Reuse the drift counts, with good loads as the baseline and bad loads as the current period.
    labelled_df = scored_df.filter("label IS NOT NULL").withColumn(
        "is_current", F.col("label") == 1
    )
    counts_df = cumulative_counts(labelled_df, probability_cols).filter(
        "value IS NOT NULL"
    )
    negatives = F.col("base_rows")
    positives = F.col("cur_rows")
    # AUC is the probability that a bad load scores higher than a good one; ties count as half.
    negative_fraction_below = F.try_divide(
        F.col("base_so_far") - negatives / 2, "base_total"
    )
    errors = F.when(F.col("value") > 0.5, negatives).otherwise(positives)
    return counts_df.groupBy(F.col("feature").alias("model")).agg(
        F.sum(negatives + positives).alias("labelled_rows"),
        F.try_divide(
            F.sum(positives * negative_fraction_below), F.sum(positives)
        ).alias("auc"),
        (F.sum(errors) / F.sum(negatives + positives)).alias("error_rate"),
    )
