"""Unpivot feature columns into (feature, value) rows so they can be processed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.functions.stats import finite_or_null


def unpivot_numeric_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and numeric feature. NaN and infinite values become null."""
    cleaned = df.select(*keep, *[finite_or_null(name).alias(name) for name in features])
    # Re-alias the ID columns; otherwise two consumers' plans differ and cannot reuse a shuffle.
    id_cols = [F.col(name).alias(name) for name in keep]
    return cleaned.unpivot(id_cols, list(features), "feature", "value")


def unpivot_categorical_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and categorical feature, with the value cast to string."""
    string_df = df.select(*keep, *[F.col(name).cast("string") for name in features])
    return string_df.unpivot(list(keep), list(features), "feature", "value")


def value_grid(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Return the Cartesian product of `values`, such as a report's features and bins."""
    grid = spark.range(1, numPartitions=1)
    for name, column_values in values.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(column_values))))
    return grid.select(*values)


def add_placeholder_rows(df: DataFrame, **values: Sequence) -> DataFrame:
    """Add an otherwise null row per combination of `values`, so each appears in grouped output."""
    return df.unionByName(
        value_grid(df.sparkSession, **values), allowMissingColumns=True
    )
