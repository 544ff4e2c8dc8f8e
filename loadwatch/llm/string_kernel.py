"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Two words are similar if they share character subsequences, which need not be contiguous. Each
skipped character only lowers a subsequence's weight, so "idiot" stays close to "idiiot" and "idxiot".
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SUBSEQUENCE_LENGTH = 3
GAP_DECAY = 0.7
# Subsequences with larger gaps have little weight. Ignoring them keeps the cost linear in word length.
MAX_SKIPPED = 2
# A power of the cosine similarity is still a valid kernel, and suppresses coincidental matches.
POWER = 3

_WORDS_PER_BATCH = 4096
_CACHED_ROWS = 512


class Landmarks:
    """A fixed list of reference words to evaluate the kernel against."""

    def __init__(self, words: list[str]) -> None:
        self.words = pa.array(words, pa.string())
        batches = list(_iter_subsequences(self.words))
        all_keys = np.concatenate(
            [np.zeros(0, int), *(keys.ravel() for _, keys, _ in batches)]
        )
        self._keys = pd.Index(np.unique(all_keys))
        # The last row stays 0 and is used for subsequences not found in any landmark.
        self._table = np.zeros((len(self._keys) + 1, len(words)), np.float32)
        for word_idx, keys, weights in batches:
            np.add.at(self._table, (self._rows(keys), word_idx[:, None]), weights)

    def compare(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the word-by-landmark kernel matrix times `coefficients` (a vector or matrix)."""
        result = np.zeros((len(words), *coefficients.shape[1:]), np.float32)
        coefficients = coefficients.astype(np.float32)
        for word_idx, keys, weights in _iter_subsequences(words):
            rows = self._rows(keys)
            chunk_size = max(_CACHED_ROWS // keys.shape[1], 1)
            cosines = np.empty((len(word_idx), 1, len(self.words)), np.float32)
            for start in range(0, len(word_idx), chunk_size):
                chunk = slice(start, start + chunk_size)
                np.matmul(
                    weights[chunk, None],
                    self._table.take(rows[chunk], 0),
                    out=cosines[chunk],
                )
            result[word_idx] = cosines[:, 0] ** POWER @ coefficients
        return result

    def nystroem_map(self) -> np.ndarray:
        """Return the projection from kernel values to features whose dot products approximate the kernel."""
        gram = self.compare(self.words, np.eye(len(self.words))).astype(float)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        return self._keys.get_indexer(keys.ravel()).reshape(keys.shape)


def _iter_subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (word indices, subsequence keys, L2-normalised weights) per batch of equal-length words."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        # Pad both ends with a space so that subsequences capture prefixes and suffixes.
        positions = _places(length + 2)
        weights = GAP_DECAY ** (
            positions[:, -1] - positions[:, 0] + 1 - SUBSEQUENCE_LENGTH
        )
        group_idx = np.flatnonzero(lengths == length)
        for word_idx in np.split(
            group_idx, range(_WORDS_PER_BATCH, len(group_idx), _WORDS_PER_BATCH)
        ):
            padded = (
                f" {'  '.join(words.take(word_idx).to_numpy(zero_copy_only=False))} "
            )
            code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(
                len(word_idx), -1
            )
            keys = np.zeros((len(word_idx), len(positions)), np.int64)
            for column in positions.T:
                keys = keys << 21 | code_points.take(column, axis=1)
            yield word_idx, keys, (
                weights / _compute_row_norms(keys, weights)[:, None]
            ).astype(np.float32)


def _places(length: int) -> np.ndarray:
    """Return the character positions of each subsequence in a string of the given length."""
    max_span = SUBSEQUENCE_LENGTH + MAX_SKIPPED
    return np.array(
        [
            (first, *rest)
            for first in range(length)
            for rest in itertools.combinations(
                range(first + 1, min(first + max_span, length)), SUBSEQUENCE_LENGTH - 1
            )
        ]
    )


def _compute_row_norms(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm after summing the weights of duplicate subsequences."""
    order = keys.argsort(axis=1)
    starts = np.flatnonzero(
        np.diff(np.take_along_axis(keys, order, 1), axis=1, prepend=-1)
    )
    sums = np.add.reduceat(weights[order].ravel(), starts)
    return np.sqrt(np.bincount(starts // keys.shape[1], sums**2))
