"""A single isolation forest for all rows, which can be saved and applied to new data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadwatch.models.forest_parts import (
    Features,
    to_feature_matrix,
    feature_vector,
    is_sample_candidate,
    is_usable,
    predict_anomaly,
    score_cutoffs,
    add_sampling_key,
)
from loadwatch.models.isolation_trees import TreeArrays, build_forests, isolation_scores
from loadwatch.schemas import DOUBLE, INT, layout
from loadwatch.session import materialize, create_small_df
from loadwatch.settings import ForestSettings
from loadwatch.sources.tables import Table

_SAVED_TREES_SCHEMA = layout(
    tree=INT,
    cutoff=DOUBLE,
    feature=ArrayType(INT),
    threshold=ArrayType(DOUBLE),
    left=ArrayType(INT),
    path=ArrayType(DOUBLE),
)


@dataclass(frozen=True)
class ForestModel:
    """A fitted isolation forest. The settings bound its size, so it is shipped with every task."""

    trees: tuple[TreeArrays, ...]
    cutoff: float | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Features,
        key: Sequence[str],
        settings: ForestSettings = ForestSettings(),
    ) -> "ForestModel":
        """Fit on all usable rows of `df`. If there are none, the model returns null scores."""
        valid_df = df.filter(is_usable(features))
        pool = add_sampling_key(valid_df, key, settings).filter(
            is_sample_candidate(F.lit(valid_df.count()), settings)
        )
        pool = pool.select(
            feature_vector(features).alias("vector"), "_ticket"
        ).toArrow()
        if not len(pool):
            return cls(())
        pool = pool.take(np.lexsort(to_feature_matrix(pool["vector"])))
        points = to_feature_matrix(pool["vector"])
        sampling_keys = pool["_ticket"].to_numpy()
        return cls(
            tuple(build_forests(points, sampling_keys, np.array([len(pool)]), settings))
        )

    @property
    def can_isolate(self) -> bool:
        """Whether the forest was fitted on at least two rows."""
        return bool(self.trees and self.trees[0].path[0] > 0)

    def score(self, df: DataFrame, features: Features) -> DataFrame:
        """Add `score`, null for unusable rows. Requires no shuffle and supports streaming."""
        if not self.trees:
            return df.withColumn("score", F.lit(None).cast("double"))
        trees = self.trees

        @F.arrow_udf("double")
        def isolation_score(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            scores = np.zeros(len(vectors))
            if is_valid.any():
                roots = np.zeros(is_valid.sum(), int)
                scores[is_valid] = isolation_scores(
                    trees, to_feature_matrix(vectors.drop_null()), roots
                )
            return pa.array(scores, mask=~is_valid)

        return df.withColumn("score", isolation_score(feature_vector(features)))

    def calibrated(
        self, scored_df: DataFrame, settings: ForestSettings
    ) -> "ForestModel":
        """Return a copy whose cutoff is the 1 - contamination score quantile of `scored_df`."""
        return ForestModel(
            self.trees, score_cutoffs(scored_df, [], settings).first()["cutoff"]
        )

    def judge(self, scored_df: DataFrame) -> DataFrame:
        """Add `cutoff` and `iso_pred` to scored rows."""
        cutoff = F.lit(self.cutoff).cast("double")
        return scored_df.withColumns(
            {"cutoff": cutoff, "iso_pred": predict_anomaly(cutoff)}
        )

    def save(self, spark: SparkSession, table: Table) -> None:
        """Save the model as a new table with one row per tree."""
        rows = [
            {"tree": tree_id, "cutoff": self.cutoff, **tree._asdict()}
            for tree_id, tree in enumerate(self.trees)
        ]
        table.create(create_small_df(spark, rows, _SAVED_TREES_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, table: Table) -> "ForestModel":
        rows = sorted(
            table.read(spark, _SAVED_TREES_SCHEMA).collect(),
            key=lambda row: row["tree"],
        )
        trees = [
            TreeArrays(*[np.array(row[name]) for name in TreeArrays._fields])
            for row in rows
        ]
        return cls(tuple(trees), rows[0]["cutoff"] if rows else None)


def fit_and_predict(
    df: DataFrame,
    features: Features,
    key: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> tuple[ForestModel, DataFrame]:
    """Fit one forest on all of `df` and return the calibrated model and a prediction per `key`."""
    model = ForestModel.fit(df, features, key, settings)
    scored_df = materialize(model.score(df, features).select(*key, "score"))
    model = model.calibrated(scored_df, settings)
    return model, model.judge(scored_df)
