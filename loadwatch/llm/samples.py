"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.llm.texts import sanitized_text


def uniform_hash(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the distinct (`text`, `label`) pairs for up to `max_examples` labelled ids.

    `labels` has `doc_id` and `label`; rows with a null in either are dropped. The ids are sampled
    first and then broadcast, so the corpus is scanned once and never shuffled.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sample_key = uniform_hash("doc_id")
    # Downsample to about twice the limit to keep the sort small regardless of the label count.
    candidates = valid_labels.filter(
        sample_key < 2 * max_examples / max(valid_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(sample_key, "label").limit(max_examples)
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )


def count_rows_per_language(docs: DataFrame, max_languages: int) -> dict[str, int]:
    """Count rows per non-null `lang`. Raise ValueError if it has more than `max_languages` values."""
    counts = docs.filter("lang IS NOT NULL").groupBy("lang").count()
    rows = counts.orderBy("lang").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"lang has more than max_languages={max_languages} values")
    return dict(rows)
