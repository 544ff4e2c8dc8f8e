"""Language identification using unigram models over a fixed vocabulary of word pieces.

Each language is modelled as a probability distribution over pieces. A word's likelihood is summed
over all its segmentations (the forward algorithm), so it does not depend on a single tokenization.
The probabilities are learned by expectation maximisation (EM); the vocabulary itself never changes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.llm.pieces import Lattice, Vocabulary
from loadwatch.llm.samples import count_rows_per_language, uniform_hash
from loadwatch.llm.texts import (
    Words,
    add_text_columns,
    split_into_blocks,
    break_long_words,
    contains_pattern,
    normalize_text,
    sanitized_text,
)
from loadwatch.session import materialize

UNDETERMINED = "und"

# Fraction of each language's probability mass that is spread uniformly to cover unseen pieces.
_SMOOTHING = 0.01
# Longer words are split and scored as several words, which bounds the lattice depth.
_MAX_WORD_LENGTH = 64
# Size budget for one lattice: word bytes times the number of models.
_LATTICE_CELLS = 2 << 20
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray  # shape: (n_pieces, n_languages)


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    examples_per_language: int = 2000,
    iterations: int = 3,
    max_languages: int = 250,
) -> LanguageModel:
    """Learn piece probabilities from the `text` of rows with a non-null `lang`.

    Each language is downsampled by text hash to about `examples_per_language` documents, which are
    then deduplicated. Word counting and the E-steps run in Spark, and only one count per piece and
    language is collected to the driver. Languages whose examples contain no letters are omitted.
    """
    row_counts = count_rows_per_language(docs, max_languages)
    languages = list(row_counts)
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    fractions = F.lit([examples_per_language / n for n in row_counts.values()]).cast(
        "array<double>"
    )
    examples = (
        docs.select(
            language_idx.cast("int").alias("language"), sanitized_text().alias("text")
        )
        .filter(uniform_hash("text") < F.get(fractions, "language"))
        .distinct()
    )
    partial_counts = examples.mapInArrow(
        _count_words, "language int, word string, n long"
    )
    word_counts = materialize(
        partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )

    counts = np.ones((len(vocabulary), len(languages)))
    for _ in range(iterations):
        e_step = partial(
            _compute_expected_piece_counts, vocabulary, _log_probabilities(counts)
        )
        expected_counts = word_counts.mapInArrow(
            e_step, "language int, piece long, n double"
        )
        # Decimal sums are order-independent, which keeps training deterministic.
        exact_sum = F.sum(F.col("n").cast("decimal(28, 9)")).cast("double").alias("n")
        totals = expected_counts.groupBy("language", "piece").agg(exact_sum).toArrow()
        counts = np.zeros_like(counts)
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals["n"]
    fitted_idx = np.flatnonzero(counts.any(axis=0))
    return LanguageModel(
        vocabulary,
        [languages[i] for i in fitted_idx],
        _log_probabilities(counts[:, fitted_idx]),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely of the model's languages for each text, and its `score`.

    The score is the posterior over the model's languages plus a uniform background model, so it is
    near 0 for text that resembles none of them. Ties go to the first language in code point order.
    Null texts, texts without letters, and all texts under an empty model get `und` with score 0.

    Rows are scored independently on their full text, regardless of id, length or duplicates. Empty
    input produces empty output. Existing columns with the output names are overwritten.
    """
    schema = "lang_pred string, score double"
    return add_text_columns(
        docs, partial(_predict_language, model), schema, block_bytes=_BLOCK_BYTES
    )


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and a mask of distinct words with a letter; the rest carry no signal."""
    words = Words.split(break_long_words(normalize_text(texts), _MAX_WORD_LENGTH))
    return words, contains_pattern(words.distinct, r"\pL")


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / len(counts))


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(batches):
        for block in split_into_blocks(batch["text"]):
            words, has_letter = _tokenize(batch["text"][block])
            word_counts = np.bincount(words.codes, minlength=len(has_letter))
            columns = [
                pa.repeat(language, len(word_counts)),
                words.distinct,
                word_counts,
            ]
            yield pa.record_batch(columns, ["language", "word", "n"]).filter(has_letter)


def _compute_expected_piece_counts(
    vocabulary: Vocabulary,
    log_probabilities: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(log_probabilities)
    for language, batch in _group_by_language(batches):
        lattice = Lattice(batch["word"], vocabulary)
        language_idx = language.as_py()
        counts[:, language_idx] += lattice.expected_counts(
            log_probabilities[:, language_idx], batch["n"].to_numpy()
        )
    piece, language = np.nonzero(counts)
    columns = [language.astype(np.int32), piece, counts[piece, language]]
    yield pa.record_batch(columns, ["language", "piece", "n"])


def _predict_language(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray]:
    if not model.languages:
        return {
            "lang_pred": np.full(len(texts), UNDETERMINED),
            "score": np.zeros(len(texts)),
        }
    n_pieces = len(model.vocabulary)
    candidates = np.column_stack(
        [model.log_probabilities, np.full(n_pieces, -np.log(n_pieces))]
    )
    words, has_letter = _tokenize(texts)
    word_scores = np.zeros((candidates.shape[1], len(words.distinct)), np.float32)
    for block in split_into_blocks(
        words.distinct, _LATTICE_CELLS // candidates.shape[1]
    ):
        lattice = Lattice(words.distinct[block], model.vocabulary)
        word_scores[:, block] = (
            lattice.log_likelihoods(candidates).T * has_letter[block]
        )
    text_scores = np.array(
        [words.sum_by_text(scores[words.codes]) for scores in word_scores]
    )
    posterior = np.exp(text_scores[:-1].max(axis=0) - np.logaddexp.reduce(text_scores))
    predictions = np.array(model.languages, object)[text_scores[:-1].argmax(axis=0)]
    is_scorable = words.sum_by_text(has_letter[words.codes]) > 0
    return {
        "lang_pred": np.where(is_scorable, predictions, UNDETERMINED),
        "score": posterior * is_scorable,
    }
