"""Build a training mix from raw documents in five stages, each writing a Parquet table.

Every stage selects the five `documents` columns and drops any others. Texts are never truncated,
and empty input produces empty output. Duplicate rows are treated identically until the third stage
deduplicates them. Null handling is documented per stage; `n_chars` is passed through unchanged.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.llm.contamination import find_benchmark_matches, drop_contaminated
from loadwatch.llm.corpus import (
    DOCUMENT_COLUMNS,
    add_quality_grades,
    read_table,
    build_standard_mix,
)
from loadwatch.llm.jaccard import drop_near_duplicates
from loadwatch.llm.language import fit_language_model, identify_language
from loadwatch.llm.mixing import repeat_documents
from loadwatch.llm.pieces import Vocabulary
from loadwatch.session import get_checkpoint_dir

MIN_LANGUAGE_SCORE = 0.5


def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, and those whose text is null or has no words."""
    graded_df = add_quality_grades(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return graded_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to one of the corpus languages.

    A null `lang` does not exclude a row. If every `lang` is null, there are no labels to train on
    and all rows are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs, Vocabulary.read())
    if not model.languages:
        return docs
    scored_df = identify_language(docs, model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Null ids are dropped."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, indexed by `copy`. Null is treated as its own source."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return repeat_documents(docs, build_standard_mix(docs))


STAGES = [
    ("quality_classifier", keep_well_written),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Their tables go under `spark.checkpoint.dir`."""
    output_dir = f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
