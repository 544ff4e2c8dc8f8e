"""Feature validation, sampling and prediction helpers for per-group and shared isolation forests.

Each tree trains on only a few hundred rows, so fitting is cheap and scoring dominates the cost.
Regardless of group size, each tree samples the rows whose keys hash lowest for that tree. Filtering
out rows that no tree would sample therefore saves work without affecting the result. Results depend
only on the data and the seed, never on row order or partitioning.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.stats import null_as_false, is_finite
from loadwatch.models.isolation_trees import (
    LOT_RANGE,
    TICKET_BITS,
    sampling_hash_coefficients,
)
from loadwatch.operators.quantiles import quantiles
from loadwatch.settings import ForestSettings

ANOMALOUS, NORMAL = -1, 1

# Numeric column names, or one array column in which every usable value has the same length.
Features = Sequence[str] | Column


def is_usable(features: Features) -> Column:
    """Return whether all of a row's features are finite."""
    if isinstance(features, Column):
        return null_as_false(F.forall(features, is_finite))
    return null_as_false(
        reduce(and_, [is_finite(F.col(name).cast("double")) for name in features])
    )


def feature_vector(features: Features) -> Column:
    """Return the features as an array of doubles, or null if any is null or non-finite."""
    vector = features if isinstance(features, Column) else F.array(*features)
    return F.when(is_usable(features), vector.cast("array<double>"))


def to_feature_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow vectors to a matrix of shape (n_features, n_vectors)."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).T.copy()


def add_sampling_key(
    df: DataFrame, key: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Add the sampling key `_ticket`, a seeded hash of `key` used to derive per-tree hashes."""
    return df.withColumn("_ticket", F.xxhash64(F.lit(settings.seed), *key))


def is_sample_candidate(group_size: Column, settings: ForestSettings) -> Column:
    """Return whether any tree may sample the row.

    This keeps a few hundred rows per tree regardless of group size. The threshold is ten standard
    deviations above the sample size, so the probability of keeping too few rows is 1e-20.
    """
    oversample_size = settings.sample_size + 10 * settings.sample_size**0.5 + 50
    threshold = F.try_divide(F.lit(LOT_RANGE * oversample_size), group_size)
    high_bits = F.shiftrightunsigned("_ticket", 64 - TICKET_BITS)
    low_bits = F.col("_ticket").bitwiseAND(2**TICKET_BITS - 1)
    coefs = F.from_json(
        F.lit(str(sampling_hash_coefficients(settings).tolist())),
        "array<array<bigint>>",
    )
    return null_as_false(
        F.exists(
            coefs,
            lambda pair: (high_bits * pair[0] + low_bits * pair[1]) % LOT_RANGE
            < threshold,
        )
    )


def score_cutoffs(
    scored_df: DataFrame, by: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Compute each group's `cutoff` as the exact 1 - contamination quantile of its scores."""
    probabilities = {"cutoff": 1 - settings.contamination}
    return quantiles(scored_df, "score", by, probabilities).drop("value_count")


def predict_anomaly(cutoff: Column) -> Column:
    return F.when(F.col("score") > cutoff, ANOMALOUS).when(F.isnotnull("score"), NORMAL)
