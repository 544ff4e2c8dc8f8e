"""A fixed word piece vocabulary, and a lattice for summing over all segmentations of a word."""

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


class Vocabulary:
    """A trie of byte-string pieces. Every single byte is included, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        # Node 0 is the root; every other node is keyed by its parent and its last byte.
        self.children = pd.Index(
            [-1, *(node_ids[p[:-1]] * 256 + p[-1] for p in prefixes[1:])]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a tiktoken rank file, by default the multilingual one in `TOKENIZER_DIR`."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in file.read_bytes().splitlines()
            ]
        )

    def __len__(self) -> int:
        return len(self.pieces)


class Lattice:
    """Segmentation lattice for a batch of words, with pieces as edges between byte offsets."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        # Prefix each word with a space, as in the vocabulary. A padding byte marks its end offset.
        lengths = pc.binary_length(words).to_numpy() + 1
        data = np.frombuffer(
            "".join(f" {word} " for word in words.to_pylist()).encode(), np.uint8
        )
        self._last = np.cumsum(lengths + 1) - 1
        self._first = self._last - lengths
        self._gaps = len(data)
        self._edges = list(self._find_edges(data, vocabulary))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, with one column per model."""
        return self._forward(log_probabilities)[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one model, weighted by `word_counts`."""
        forward = self._forward(log_probabilities)
        counts = np.zeros(len(log_probabilities))
        backward = np.full(self._gaps, -np.inf)
        backward[self._last] = np.log(word_counts) - forward[self._last]
        for start, length, piece in reversed(self._edges):
            suffix_scores = log_probabilities[piece] + backward[start + length]
            np.add.at(counts, piece, np.exp(forward[start] + suffix_scores))
            backward[start] = np.logaddexp(backward[start], suffix_scores)
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full((self._gaps, *log_probabilities.shape[1:]), -np.inf)
        forward[self._first] = 0
        for start, length, piece in self._edges:
            prefix_scores = forward.take(start, axis=0) + log_probabilities.take(
                piece, axis=0
            )
            forward[start + length] = np.logaddexp(
                forward.take(start + length, axis=0), prefix_scores
            )
        return forward

    def _find_edges(
        self, data: np.ndarray, vocabulary: Vocabulary
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (start offsets, length, pieces) left to right, at most one edge per word each."""
        offset, limit = self._first, self._last
        while len(offset):
            start = offset
            end = limit
            node = np.zeros(len(offset), int)
            length = 0
            while len(start):
                node = vocabulary.children.get_indexer(
                    node * 256 + data[start + length]
                )
                length += 1
                is_prefix = (node > 0) & (start + length <= end)
                start = start[is_prefix]
                end = end[is_prefix]
                node = node[is_prefix]
                piece = vocabulary.piece_at[node]
                if (is_piece := piece >= 0).any():
                    yield start[is_piece], length, piece[is_piece]
            has_next = offset + 1 < limit
            offset = offset[has_next] + 1
            limit = limit[has_next]
