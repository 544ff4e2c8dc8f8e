"""Corpus table loading and the default settings used by the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.llm.mixing import sample_balanced_mix, compute_document_sizes
from loadwatch.llm.quality import fit_quality_model, score_quality
from loadwatch.operators.ordered import SlicedWindow
from loadwatch.sources import files

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

JUNK, RUDE, GOOD = 0, 1, 2

SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE, MAX_EPOCHS = 1.5, 2

# Spark's minimum Parquet split size and the target document volume per task, both in bytes.
_LEAST_SPLIT, _WORTH_A_TASK = 4 << 20, 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table.

    Documents are expensive to process relative to their size, so they are repartitioned when the
    corpus is too small for Spark to split into one task per core.
    """
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if (
        name != "documents"
        or (size_bytes := files.total_bytes(spark, path)) >= cores * _LEAST_SPLIT
    ):
        return df
    return df.repartition(min(cores, 1 + size_bytes // _WORTH_A_TASK), "doc_id")


def add_quality_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade documents as `JUNK`, `RUDE` (well written but toxic) or `GOOD`; flag non-junk as `kept`.

    Training labels are derived from `quality` and `toxic`; a null `toxic` is treated as 0.
    """
    non_junk_grade = F.when(F.col("toxic") == 1, RUDE).otherwise(GOOD)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, non_junk_grade
    )
    model = fit_quality_model(docs, labels.select("doc_id", grade.alias("grade")))
    return score_quality(docs, model, min_grade=RUDE)


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Sample a mix, assigning `SOURCE_WEIGHTS` round-robin to sources by code point, nulls last."""
    sizes = compute_document_sizes(docs)
    sources = sizes.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = SlicedWindow(sources, [], ["unnamed", "source"]).row_numbers(
        sources, "rank"
    )
    weight_idx = ((F.col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights = ranked.withColumn("weight", F.get(F.lit(SOURCE_WEIGHTS), weight_idx))
    return sample_balanced_mix(sizes, weights, MIX_SHARE, MAX_EPOCHS)
