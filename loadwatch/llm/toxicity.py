"""Toxicity scoring using a sentence-level support vector machine (SVM) with a subsequence kernel.

The similarity of two sentences is the kernel summed over their pairs of distinct words. The kernel
is approximated with a few hundred landmark words (the Nystroem method), so a sentence's margin is a
sum over its words, and each distinct word is evaluated only once per block. Preprocessing strips
non-letters and joins spaced-out letters to undo obfuscation such as "i.d.i.o.t" and "i d i o t".

A label may apply to a single sentence or a longer text, so training uses multiple-instance learning
(Andrews et al., 2002): every sentence in a clean text is a negative example, and one high-scoring
sentence from each toxic text is selected as the positive example.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.llm.optimize import minimize, sigmoid
from loadwatch.llm.samples import sample_labelled_texts
from loadwatch.llm.string_kernel import Landmarks
from loadwatch.llm.texts import (
    Words,
    add_text_columns,
    split_into_blocks,
    break_long_words,
    contains_pattern,
    sanitized_text,
)
from loadwatch.session import materialize

# Longer words and sentences are scored in chunks of these sizes.
_MAX_WORD_LENGTH, _MAX_SENTENCE_WORDS = 40, 30
_BLOCK_BYTES = 8 << 20
# Sample weight of a perturbed training sentence, relative to the original.
_AUGMENTED_WEIGHT = 0.5
_CALIBRATION_FEATURES = ["peak", "excess", "log_sentences"]


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray  # one per landmark
    bias: float
    # Logistic regression coefficients for the calibration features, followed by the intercept.
    calibration: np.ndarray = field(
        default_factory=lambda: np.zeros(len(_CALIBRATION_FEATURES) + 1)
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    n_landmarks: int = 256,
    cost: float = 0.3,
    passes: int = 3,
) -> ToxicityModel:
    """Train on up to `max_examples` rows of `labels` (`doc_id`, and `toxic` as 0 or 1).

    Each pass uses Spark to find every example's most toxic sentence under the current model, then
    refits the SVM on those sentences. Null ids and labels are dropped, and examples are
    deduplicated on (text, label). If there are no toxic examples, every text scores 0.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean").alias("label"))
    examples = sample_labelled_texts(docs, labels, max_examples)
    examples = materialize(
        examples.withColumn("text", _join_spaced_letters(F.col("text")))
    )
    landmarks, log_ratios = _select_landmarks(examples, n_landmarks)
    model = ToxicityModel(landmarks, np.tanh(log_ratios / 5), bias=-1.0)
    clean = set()
    for pass_idx in range(passes):
        # After the first fit, take the first sentence classified as toxic. Always taking the
        # highest margin would only reinforce the insults the model already detects best.
        worst = _collect_worst_sentences(
            examples, model, enough=0.0 if pass_idx else np.inf
        )
        # Accumulate hard negatives across passes so that training does not oscillate.
        clean.update(worst.filter(~pc.field("label"))["worst_sentence"].to_pylist())
        toxic = worst.filter(pc.field("label"))["worst_sentence"].to_pylist()
        model = _fit_svm(model, toxic, sorted(clean), cost)
    return replace(
        model, calibration=_fit_calibration(_collect_worst_sentences(examples, model))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that the text is toxic), `margin` and `worst_sentence`.

    `worst_sentence` is the normalised form of the first sentence with the highest `margin`. Null
    texts and texts without words score 0 and get nulls in both of those columns.

    Each row is scored independently on its full text, regardless of id, length or duplicates. Empty
    input gives empty output. Existing columns with the output names are overwritten.
    """
    schema = "score double, margin double, worst_sentence string"
    text = _join_spaced_letters(sanitized_text())
    return add_text_columns(
        docs, partial(_score_texts, model), schema, text, _BLOCK_BYTES
    )


def _join_spaced_letters(text: Column) -> Column:
    return F.regexp_replace(text, r" (?=\p{L}(?!\p{L}))(?<=(?<!\p{L})\p{L} )", "")


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased, letters-only words and the index of each sentence's first word."""
    normalized = pc.replace_substring(pc.utf8_lower(texts), "\n", ". ")
    raw = Words.split(break_long_words(normalized, _MAX_WORD_LENGTH))
    letters = pc.replace_substring_regex(
        raw.distinct, r"[^\pL\pM]+", ""
    ).dictionary_encode()
    words = replace(
        raw, distinct=letters.dictionary, codes=letters.indices.to_numpy()[raw.codes]
    )
    word_idx = np.arange(len(raw.codes))
    is_start = np.roll(contains_pattern(raw.distinct, r"[.!?]$")[raw.codes], 1) | (
        raw.positions == 0
    )
    pos_in_sentence = word_idx - np.maximum.accumulate(word_idx * is_start)
    return words, np.flatnonzero(pos_in_sentence % _MAX_SENTENCE_WORDS == 0)


def _first_occurrence_mask(words: Words, starts: np.ndarray) -> np.ndarray:
    """Flag each word's first occurrence in its sentence, so repeated weak matches do not accumulate."""
    sentence = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(words.codes))
    )
    return ~pd.Index(sentence * len(words.distinct) + words.codes).duplicated()


def _score_texts(
    model: ToxicityModel, texts: pa.Array, enough: float = np.inf
) -> dict[str, np.ndarray]:
    """Return predictions and calibration features per text. Margins >= `enough` are ranked as ties."""
    words, starts = _tokenize(texts)
    word_scores = model.landmarks.compare(words.distinct, model.weights).astype(float)
    contributions = word_scores[words.codes] * _first_occurrence_mask(words, starts)
    margins = np.add.reduceat(contributions, starts) + model.bias
    has_letters = np.logical_or.reduceat(
        contains_pattern(words.distinct, ".")[words.codes], starts
    )
    ends = np.append(starts, len(words.codes))[1:]
    starts = starts[has_letters]
    ends = ends[has_letters]
    margins = margins[has_letters]

    text_idx = words.text[starts]
    nonempty_rows, text_offsets, n_sentences = np.unique(
        text_idx, return_index=True, return_counts=True
    )
    worst_idx = np.lexsort((-np.minimum(margins, enough), text_idx))[text_offsets]
    # Clean sentences have a margin of -1 or less; sum the squared excess above that for each text.
    # Saturate with tanh, or blatant insults would push the decision boundary above obfuscated ones.
    excess = np.add.reduceat(np.maximum(margins + 1, 0) ** 2, text_offsets)
    features = np.full((len(_CALIBRATION_FEATURES), len(texts)), np.nan)
    features[:2, nonempty_rows] = 2 * np.tanh(
        [margins[worst_idx] + 1, np.log1p(excess)]
    )
    features[2, nonempty_rows] = np.log(n_sentences)

    scores, worst_margins, sentences = (
        np.full(len(texts), default) for default in (0.0, np.nan, None)
    )
    worst_margins[nonempty_rows] = margins[worst_idx]
    scores[nonempty_rows] = sigmoid(
        model.calibration[:-1] @ features[:, nonempty_rows] + model.calibration[-1]
    )
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    for row, start, end in zip(nonempty_rows, starts[worst_idx], ends[worst_idx]):
        sentences[row] = " ".join(filter(None, vocabulary[words.codes[start:end]]))
    predictions = {
        "score": scores,
        "margin": worst_margins,
        "worst_sentence": sentences,
    }
    return predictions | dict(zip(_CALIBRATION_FEATURES, features))


def _collect_worst_sentences(
    examples: DataFrame, model: ToxicityModel, enough: float = np.inf
) -> pa.Table:
    """Collect the worst sentence and features of each example with words, in deterministic order."""
    schema = ", ".join(
        ["worst_sentence string", *(f"{name} double" for name in _CALIBRATION_FEATURES)]
    )
    score_fn = partial(_score_texts, model, enough=enough)
    scored = add_text_columns(examples, score_fn, schema, block_bytes=_BLOCK_BYTES)
    collected = scored.drop("text").toArrow().drop_null()
    return collected.sort_by([(name, "ascending") for name in collected.column_names])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in split_into_blocks(batch["text"]):
            words, _ = _tokenize(batch["text"][rows])
            vocab_size = len(words.distinct)
            pair_keys = np.sort(words.text * vocab_size + words.codes)
            text_idx, codes = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocab_size
            )
            is_toxic = batch["label"][rows].to_numpy(zero_copy_only=False)[text_idx]
            counts = [
                np.bincount(codes[mask], minlength=vocab_size)
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([words.distinct, *counts], ["word", "toxic", "clean"])


def _select_landmarks(
    examples: DataFrame, n_landmarks: int
) -> tuple[Landmarks, np.ndarray]:
    """Return the words most associated with toxic texts as landmarks, with their log-likelihood ratios.

    A third of the landmarks are reserved for frequent, similarly spelled clean words, with log ratio 0.
    """
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "word string, toxic long, clean long"
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = materialize(partial_counts.where("word != ''").groupBy("word").agg(*sums))
    toxic_total, clean_total = [total or 0 for total in counts.agg(*sums).first()]
    # Log-likelihood ratio of "occurs almost only in toxic texts" to "equally common in both classes".
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    alt_rate = 1 - (1 - base_rate) / 4
    toxic_weight = np.log(alt_rate / base_rate)
    clean_weight = np.log((1 - alt_rate) / (1 - base_rate))
    log_ratio = (
        F.col("toxic") * float(toxic_weight) + F.col("clean") * float(clean_weight)
    ).alias("leaning")
    ranked = (
        counts.where("toxic > 0")
        .select("word", log_ratio)
        .orderBy(F.desc("leaning"), "word")
    )
    top_toxic = ranked.limit(n_landmarks - n_landmarks // 3).toArrow().to_pydict()
    toxic_landmarks = Landmarks(top_toxic["word"])
    log_ratios = np.maximum(top_toxic["leaning"], 0.0)

    def compute_similarity(words: pa.Array) -> dict[str, np.ndarray]:
        return {"likeness": toxic_landmarks.compare(words, log_ratios)}

    clean_words = counts.where("clean > toxic").where(
        ~F.col("word").isin(top_toxic["word"])
    )
    scored = add_text_columns(
        clean_words, compute_similarity, "likeness float", F.col("word")
    )
    confusability = F.round(F.col("likeness") * F.pow("clean", 1 / 6), 2)
    top_clean = (
        scored.orderBy(confusability.desc(), "word")
        .limit(n_landmarks // 3)
        .toArrow()["word"]
    )
    return Landmarks(top_toxic["word"] + top_clean.to_pylist()), np.pad(
        log_ratios, (0, len(top_clean))
    )


def _perturb_sentence(sentence: str) -> str:
    """Insert a letter into each word, or for a third of sentences delete one. Seeded by the sentence."""
    seed = zlib.crc32(sentence.encode())
    inserted, n_deleted = ("x", 0) if seed % 3 else ("", 1)
    edits = [(word, 1 + seed // 3 % max(len(word) - 2, 1)) for word in sentence.split()]
    return " ".join(
        word[:pos] + inserted + word[pos + n_deleted :] for word, pos in edits
    )


def _fit_svm(
    model: ToxicityModel, toxic: list[str], clean: list[str], cost: float
) -> ToxicityModel:
    """Minimise the squared hinge loss on the sentences, augmented with a perturbed copy of each."""
    sentences = pa.array(
        [*toxic, *clean, *map(_perturb_sentence, toxic + clean)], pa.string()
    )
    targets = np.tile(np.repeat([1.0, -1.0], [len(toxic), len(clean)]), 2)
    costs = cost * np.repeat([1, _AUGMENTED_WEIGHT], len(toxic) + len(clean))
    projection = model.landmarks.nystroem_map()
    features = np.zeros((len(sentences), projection.shape[1]), np.float32)
    for rows in split_into_blocks(sentences, 128 << 10):
        words = Words.split(sentences[rows])
        word_features = model.landmarks.compare(words.distinct, projection)
        contributions = (
            word_features[words.codes]
            * _first_occurrence_mask(words, words.bounds[:-1])[:, None]
        )
        features[rows] = np.add.reduceat(contributions, words.bounds[:-1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        slack = np.maximum(
            1 - targets * (features @ weights.astype(np.float32) + bias), 0
        )
        grad_margins = -2 * costs * slack * targets
        gradient = np.append(
            weights + grad_margins.astype(np.float32) @ features, grad_margins.sum()
        )
        return weights @ weights / 2 + costs @ slack**2, gradient

    solution = minimize(objective, np.zeros(features.shape[1] + 1))
    return replace(model, weights=projection @ solution[:-1], bias=solution[-1])


def _fit_calibration(examples: pa.Table) -> np.ndarray:
    """Fit a logistic regression on the calibration features, using Platt's smoothed targets."""
    is_toxic = examples["label"].to_numpy()
    if not is_toxic.any():
        return np.append(np.zeros(len(_CALIBRATION_FEATURES)), -np.inf)
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack(
        [*(examples[name] for name in _CALIBRATION_FEATURES), np.ones(len(examples))]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        slopes = np.append(params[:-1], 0)
        loss = np.logaddexp(0, logits).sum() - targets @ logits + slopes @ slopes / 2
        return loss, (sigmoid(logits) - targets) @ features + slopes

    return minimize(objective, np.zeros(features.shape[1]))
