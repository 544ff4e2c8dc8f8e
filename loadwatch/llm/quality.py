"""Quality grading using ordinal regression on hashed text features.

The cumulative-link model (McCullagh, 1980) maps each text to a latent score with one weight vector,
and ordered thresholds divide the scores into grades: P(grade > k) = sigmoid(w @ x - threshold[k]).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.llm.optimize import minimize, sigmoid
from loadwatch.llm.samples import sample_labelled_texts
from loadwatch.llm.texts import Words, add_text_columns, hash_ngrams, hash_strings

# Each of the three feature groups has 2**_BUCKET_BITS hash buckets.
_BUCKET_BITS = 13
_NUM_FEATURES = 3 << _BUCKET_BITS
_FEATURE_SCHEMA = "buckets array<short>, values array<float>"
# Added to the word frequency denominator so that a single word cannot dominate a short text.
_SPELLING_PADDING = 100
# Word shapes keep punctuation and collapse each of these runs to one character: "Hello," -> "Aa,".
_SHAPE_RUNS = {r"[\p{Ll}\p{Lo}\pM]+": "a", r"\p{Lu}+": "A", r"\pN+": "0"}


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one per pair of adjacent grades
    grades: np.ndarray  # ascending


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = 6000, penalty: float = 0.05
) -> QualityModel:
    """Fit the model to `ratings` (`doc_id` and a numeric `grade`) by L2-penalised maximum likelihood.

    Up to `max_examples` rated documents are hashed on the executors, and only their feature vectors
    are collected to the driver. Null ids, null grades and texts without words are dropped. Examples
    are deduplicated on (text, grade), so a text with several grades contributes once per grade.
    """
    labels = ratings.select("doc_id", F.col("grade").cast("double").alias("label"))
    examples = sample_labelled_texts(docs, labels, max_examples)
    vectors = add_text_columns(examples, _extract_feature_arrays, _FEATURE_SCHEMA)
    sample = vectors.select(
        "label", F.xxhash64("text").alias("key"), "buckets", "values"
    ).toArrow()
    sample = sample.filter(pc.greater(pc.list_value_length(sample["buckets"]), 0))
    # Sort so that the floating-point sums, and therefore the model, are deterministic.
    return _fit_ordinal_regression(
        sample.sort_by([("key", "ascending"), ("label", "ascending")]), penalty
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept`.

    A document is kept if its tail probability is at least `min_probability`. Null texts and texts
    without words get a null expected grade and probability 0, so they fail any positive threshold.
    A model fitted on no ratings also gives null expected grades, and keeps every text with words.

    Each row is scored independently on its full text, regardless of id, length or duplicates. Empty
    input gives empty output. Existing columns with the output names are overwritten.
    """
    graded = add_text_columns(
        docs,
        partial(_predict_grades, model, min_grade),
        "expected_grade double, tail_probability double",
    )
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (text index, bucket, value) features for words, word shapes and shape bigrams.

    Values are square roots of relative frequencies, so scores do not scale with text length.
    """
    shapes = words.distinct
    for pattern, replacement in _SHAPE_RUNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.codes
    ]
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    has_prev = words.positions > 0
    # Give a word that repeats the previous word a separate shape hash.
    shape_hashes = np.where(
        has_prev & (word_hashes == np.roll(word_hashes, 1)), ~shape_hashes, shape_hashes
    )
    feature_groups = (
        word_hashes,
        shape_hashes,
        np.where(has_prev, hash_ngrams(shape_hashes, 2), shape_hashes),
    )
    flat_indices = [
        words.text * _NUM_FEATURES
        + (i << _BUCKET_BITS)
        + (hashes >> 64 - _BUCKET_BITS).astype(int)
        for i, hashes in enumerate(feature_groups)
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_idx, buckets = np.divmod(flat_indices, _NUM_FEATURES)
    smoothing = np.where(buckets >> _BUCKET_BITS == 0, _SPELLING_PADDING, 0)
    return (
        text_idx,
        buckets,
        np.sqrt(counts / (words.counts[text_idx] + smoothing)).astype(np.float32),
    )


def _extract_feature_arrays(texts: pa.Array) -> dict[str, pa.Array]:
    text_idx, buckets, values = _extract_features(Words.split(texts))
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return {
        "buckets": pa.ListArray.from_arrays(offsets, buckets.astype(np.int16)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }


def _fit_ordinal_regression(sample: pa.Table, penalty: float) -> QualityModel:
    grades, rank = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(_NUM_FEATURES), np.zeros(0), grades)
    text_idx = pc.list_parent_indices(sample["buckets"]).to_numpy()
    buckets = pc.list_flatten(sample["buckets"]).to_numpy()
    values = pc.list_flatten(sample["values"]).to_numpy()
    matvec = _make_sparse_matvec(text_idx, buckets, values, len(rank))
    transpose_matvec = _make_sparse_matvec(buckets, text_idx, values, _NUM_FEATURES)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and thresholds. Gaps are stored as logs to keep the thresholds ordered."""
        first_threshold = params[_NUM_FEATURES]
        log_gaps = params[_NUM_FEATURES + 1 :]
        return params[:_NUM_FEATURES], np.cumsum([first_threshold, *np.exp(log_gaps)])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        latent = matvec(weights)
        edges = np.array([-np.inf, *thresholds, np.inf])
        cdf_lo = sigmoid(edges[rank] - latent)
        cdf_hi = sigmoid(edges[rank + 1] - latent)
        likelihood = np.maximum(cdf_hi - cdf_lo, 1e-12)
        grad_lo = cdf_lo * (1 - cdf_lo) / likelihood
        grad_hi = -cdf_hi * (1 - cdf_hi) / likelihood
        grad_weights = transpose_matvec(-grad_lo - grad_hi)
        grad_edges = np.bincount(rank, grad_lo, len(edges)) + np.bincount(
            rank + 1, grad_hi, len(edges)
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1] * [1, *np.diff(thresholds)]
        loss = penalty / 2 * weights @ weights - np.log(likelihood).sum()
        return loss, np.concatenate([grad_weights + penalty * weights, grad_gaps])

    return QualityModel(
        *unpack(minimize(objective, np.zeros(_NUM_FEATURES + len(grades) - 1))), grades
    )


def _make_sparse_matvec(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a matrix-vector product function for a sparse COO matrix, optimised for repeated calls."""
    order = np.argsort(rows, kind="stable")
    nonempty_rows, starts = np.unique(rows[order], return_index=True)
    columns, values, terms = (
        columns[order].astype(np.intp),
        values[order],
        np.empty(len(order)),
    )

    def multiply(vector: np.ndarray) -> np.ndarray:
        product = np.zeros(n_rows)
        np.multiply(vector.take(columns, out=terms, mode="clip"), values, out=terms)
        product[nonempty_rows] = np.add.reduceat(terms, starts)
        return product

    return multiply


def _predict_grades(
    model: QualityModel, min_grade: float, texts: pa.Array
) -> dict[str, np.ndarray]:
    words = Words.split(texts)
    expected_grade, tail_prob = np.nan, 1.0
    if len(model.grades):
        text_idx, buckets, values = _extract_features(words)
        latent = np.bincount(text_idx, model.weights[buckets] * values, len(texts))
        grade_probs = np.diff(
            sigmoid(model.thresholds - latent[:, None]), prepend=0, append=1
        )
        expected_grade = grade_probs @ model.grades
        tail_prob = np.minimum(grade_probs @ (model.grades >= min_grade), 1)
    has_words = words.counts > 0
    return {
        "expected_grade": np.where(has_words, expected_grade, np.nan),
        "tail_probability": np.where(has_words, tail_prob, 0.0),
    }
