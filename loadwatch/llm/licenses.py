"""Licence notice detection using a positional inverted index of rare words.

The index stores each word's positions in each template. A document's rarest template words are
looked up, and each posting implies a candidate start offset for the template. Where several words
agree on an offset, the template's key phrases are verified and the rest of its text is scored.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so line
breaks and comment markers are ignored.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from loadwatch.llm.texts import (
    Words,
    add_text_columns,
    split_into_blocks,
    sanitized_text,
    replace_ascii_punctuation,
)

_MATCH_SCHEMA = "struct<template string, label string, first_word long, last_word long, score double>"


@dataclass(frozen=True)
class MatchRules:
    rare_words: int = 6  # number of a document's rarest words to look up per template
    max_drift: int = 4  # maximum shift, in words, between a notice and its template
    min_score: float = 0.7


def compute_license_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the inverse document frequency of each template word over all rows of `docs`."""
    vocabulary = _vocabulary(templates)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        partial(_count_document_frequencies, vocabulary), "word string, files long"
    )
    doc_freqs = dict(partial_counts.groupBy("word").sum("files").collect())
    n_docs = docs.count()
    return {
        word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary.to_pylist()
    }


def scan_licenses(
    docs: DataFrame,
    weights: Mapping[str, float],
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches ordered by position.

    Each match has the `template` name, its `label`, the zero-based positions of the `first_word`
    and `last_word` matched, and a `score`: the fraction of template words found near their expected
    positions, weighted by `compute_license_idf`. Matches may overlap; those with the same start are
    ordered by name. Every occurrence of a notice is listed. Null or empty texts have no matches.

    Rows are scanned independently on their full text, regardless of id, length or duplicates. Empty
    input produces empty output. Existing columns with the output names are overwritten.
    """
    index = _TemplateIndex(templates, weights, rules)
    return add_text_columns(
        docs, index.scan, f"n_words long, licenses array<{_MATCH_SCHEMA}>"
    )


def _tokenize(texts: pa.Array | list[str]) -> Words:
    return Words.split(
        replace_ascii_punctuation(pc.ascii_lower(pa.array(texts, pa.string())))
    )


def _vocabulary(templates: Sequence[LicenseTemplate]) -> pa.Array:
    return _tokenize([template.text for template in templates]).distinct


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its vocabulary index, or to `len(vocabulary)` if out of vocabulary."""
    word_ids = pc.index_in(words.distinct, vocabulary).fill_null(len(vocabulary))
    return word_ids.to_numpy()[words.codes]


def _build_presence_matrix(
    words: Words, word_ids: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    """Build a boolean document-term matrix over the vocabulary."""
    present = np.zeros((len(words.counts), len(vocabulary) + 1), bool)
    present[words.text, word_ids] = True
    return present[:, :-1]


def _count_document_frequencies(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for block in split_into_blocks(batch["text"]):
            words = _tokenize(batch["text"][block])
            doc_freqs += _build_presence_matrix(
                words, _encode_words(words, vocabulary), vocabulary
            ).sum(axis=0)
    yield pa.record_batch([vocabulary, doc_freqs], ["word", "files"])


class _TemplateIndex:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        weights: Mapping[str, float],
        rules: MatchRules,
    ) -> None:
        self._vocabulary = _vocabulary(templates)
        idf = np.array([weights[word] for word in self._vocabulary.to_pylist()])
        self._templates = [
            _Postings(t, self._vocabulary, idf, rules) for t in templates
        ]

    def scan(self, texts: pa.Array) -> dict[str, Sequence]:
        words = _tokenize(texts)
        word_ids = _encode_words(words, self._vocabulary)
        present = _build_presence_matrix(words, word_ids, self._vocabulary)
        matches_by_row = [[] for _ in range(len(texts))]
        for postings in self._templates:
            # Skip documents missing any key phrase word, since they cannot pass verification.
            for row in np.flatnonzero(present[:, postings.key_words].all(axis=1)):
                doc_words = word_ids[words.bounds[row] : words.bounds[row + 1]]
                matches_by_row[row] += postings.find(doc_words, present[row])
        sorted_matches = [
            sorted(matches, key=lambda m: (m["first_word"], m["template"]))
            for matches in matches_by_row
        ]
        return {"n_words": words.counts, "licenses": sorted_matches}


class _Postings:
    """Positional postings for one template, ordered rarest word first, and its key phrases."""

    def __init__(
        self,
        template: LicenseTemplate,
        vocabulary: pa.Array,
        idf: np.ndarray,
        rules: MatchRules,
    ) -> None:
        parts = _tokenize(re.split(r"[\[\]]", template.text))
        self._template, self._rules = template, rules
        self._words = _encode_words(parts, vocabulary)
        self._weights = idf[self._words]
        self._phrases = [
            slice(*span) for span in zip(parts.bounds[1::2], parts.bounds[2::2])
        ]
        if not self._phrases:
            raise ValueError(f"the template {template.name!r} has no key phrase")
        self.key_words = np.concatenate(
            [self._words[phrase] for phrase in self._phrases]
        )
        rarest_first = sorted(
            set(self._words.tolist()), key=lambda word: (-idf[word], word)
        )
        self._places = {
            word: np.flatnonzero(self._words == word) for word in rarest_first
        }

    def find(self, doc_words: np.ndarray, present: np.ndarray) -> list[dict]:
        """Return the best match for each occurrence of the first key phrase in the document."""
        best_matches = {}
        for start in self._origins(doc_words, present).tolist():
            phrase_pos, match = self._verify(doc_words, start)
            if match and (
                phrase_pos not in best_matches
                or match["score"] > best_matches[phrase_pos]["score"]
            ):
                best_matches[phrase_pos] = match
        return list(best_matches.values())

    def _origins(self, doc_words: np.ndarray, present: np.ndarray) -> np.ndarray:
        """Return candidate start offsets on which the postings of two rare words agree."""
        rare_words = [word for word in self._places if present[word]][
            : self._rules.rare_words
        ]
        votes = [
            np.unique(np.flatnonzero(doc_words == w)[:, None] - self._places[w])
            for w in rare_words
        ]
        starts = np.unique(np.concatenate(votes))
        drift = self._rules.max_drift
        support = sum(
            np.searchsorted(word_votes, starts + drift, "right")
            > np.searchsorted(word_votes, starts - drift)
            for word_votes in votes
        )
        return starts[support >= min(2, len(rare_words))]

    def _verify(self, doc_words: np.ndarray, start: int) -> tuple[int, dict | None]:
        # Compare each template word with the document at every allowed shift, smallest first.
        drift = self._rules.max_drift
        shifts = np.array(sorted(range(-drift, drift + 1), key=abs))
        positions = start + np.arange(len(self._words))[:, None] + shifts
        in_bounds = (positions >= 0) & (positions < len(doc_words))
        hits = in_bounds & (
            doc_words.take(positions, mode="clip") == self._words[:, None]
        )
        for phrase in self._phrases:
            hits[phrase] = hits[phrase].all(axis=0)
            if not hits[phrase].any():
                return start, None
        is_matched = hits.any(axis=1)
        match_positions = positions[np.arange(len(positions)), hits.argmax(axis=1)]
        score = self._weights[is_matched].sum() / self._weights.sum()
        if score < self._rules.min_score:
            return start, None
        return match_positions[self._phrases[0].start], {
            "template": self._template.name,
            "label": self._template.label,
            "first_word": match_positions[is_matched].min(),
            "last_word": match_positions[is_matched].max(),
            "score": score,
        }
