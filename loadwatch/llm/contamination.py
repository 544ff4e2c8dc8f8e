"""Benchmark contamination detection using approximate string matching.

An item that allows k edits is split into k + 1 segments. Each edit affects at most one segment, so
every match contains an unchanged segment. Segments are looked up exactly, and only the words around
a hit are verified, using Myers's bit-parallel edit distance (1999). Edits are word-level; case,
punctuation and whitespace are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadwatch.llm.texts import (
    Words,
    split_into_blocks,
    hash_ngrams,
    normalize_text,
    sanitized_text,
)
from loadwatch.operators.joins import join_group_stats
from loadwatch.session import materialize

_MATCH_COLUMNS = [
    "doc_id",
    "item_id",
    "item_words",
    "distance",
    "first_word",
    "last_word",
]
_MATCHES_SCHEMA = pa.schema([(name, pa.int64()) for name in _MATCH_COLUMNS])


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    min_item_words: int = 5,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document row and matching `benchmark` item (`item_id`, `text`).

    A passage matches if its word-level edit distance is at most `max_edit_share` of the item's word
    count, rounded down. Each row reports the closest passage, with ties going to the earliest: its
    `distance` and zero-based `first_word` and `last_word`. Null texts are treated as empty. Items
    shorter than `min_item_words` are skipped because they would match by chance, and items are
    deduplicated. Texts are never truncated, null ids are preserved and extra columns are ignored.
    The result is empty if either input is empty.

    The benchmark is sent to tasks in blocks of about `index_bytes`, based on its measured size. Each
    block takes one full scan of the corpus. Documents are never shuffled.
    """
    if not 0 <= max_edit_share < 1:
        raise ValueError("max_edit_share must be at least 0 and below 1")
    text = sanitized_text().alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    items = benchmark.select(F.col("item_id").cast("long"), text).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / index_bytes)
    block_matches = []
    for block_id in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        index = _SegmentIndex(block_items.toArrow(), max_edit_share, min_item_words)
        matches = texts.mapInArrow(
            partial(_search_batches, index), from_arrow_schema(_MATCHES_SCHEMA)
        )
        block_matches.append(materialize(matches))
    return reduce(DataFrame.union, block_matches)


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `contaminated`, `n_items` and the closest match for each row of `docs`.

    Ties go to the smaller item id. Rows with the same id, including null, get the same result.
    """
    closest = F.min(F.struct("distance", "item_id", "first_word", "last_word")).alias(
        "closest"
    )
    per_doc = matches.distinct().groupBy(F.col("doc_id").alias("found_in"))
    per_doc = per_doc.agg(F.count("*").alias("n_items"), closest)
    joined = docs.select("doc_id").join(per_doc, F.expr("doc_id <=> found_in"), "left")
    return joined.select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.*",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose id appears in `matches`, using a null-safe comparison.

    Texts are shuffled only if the measured set of matched ids is too large to broadcast.
    """
    matched_ids = matches.select("doc_id", F.lit(True).alias("hit")).distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return (
        join_group_stats(rows, matched_ids, ["doc_id"], "left")
        .where("hit IS NULL")
        .select("row.*")
    )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end index of the earliest best match of `pattern` in `text`.

    Each column of the distance matrix is encoded as bit vectors of its +1 and -1 deltas. In the
    usual notation, `vp` and `vn` are the vertical deltas and `hp` and `hn` the horizontal ones.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, -1
    for end, symbol in enumerate(text):
        xv = symbol_masks.get(symbol, 0) | vn
        diagonal_zero = (((xv & vp) + vp) ^ vp | xv) & full_mask
        hp = vn | ~(diagonal_zero | vp) & full_mask
        hn = vp & diagonal_zero
        distance += (hp >> last_bit) - (hn >> last_bit)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & full_mask
        vn = diagonal_zero & hp << 1
        if distance < best[0]:
            best = distance, end
    return best


class _SegmentIndex:
    """Word hashes for a block of benchmark items, with an inverted index on their segment hashes."""

    def __init__(
        self, items: pa.Table, max_edit_share: float, min_item_words: int
    ) -> None:
        words = Words.split(normalize_text(items["text"].combine_chunks()))
        self.item_ids = items["item_id"].to_pylist()
        self.words = words.hashes()
        self.bounds = words.bounds
        self.lengths = words.counts
        self.budgets = np.floor(self.lengths * max_edit_share + 1e-9).astype(int)

        n_segments = np.where(
            self.lengths >= max(min_item_words, 1), self.budgets + 1, 0
        )
        item_idx = np.repeat(np.arange(len(items)), n_segments)
        ordinal = (
            np.arange(len(item_idx)) - (n_segments.cumsum() - n_segments)[item_idx]
        )
        start, end = (
            self.lengths[item_idx] * n // n_segments[item_idx]
            for n in (ordinal, ordinal + 1)
        )
        self.piece_lengths = np.unique(end - start).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for length in self.piece_lengths:
            mask = end - start == length
            hashes[mask] = hash_ngrams(self.words, length)[
                (self.bounds[item_idx] + end - 1)[mask]
            ]
        order = np.argsort(hashes)
        unique_hashes, offsets = np.unique(hashes[order], return_index=True)
        self.pieces = pd.Index(unique_hashes)
        self.postings = np.append(offsets, len(order))
        self.posting_item = item_idx[order]
        self.posting_end = end[order]

    def candidates(
        self, hashes: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[tuple[int, int, set]]:
        """Yield (row, item index, candidate starts) for each text and item that share a segment."""
        hits = defaultdict(list)
        for length in self.piece_lengths:
            segment_idx = self.pieces.get_indexer(hash_ngrams(hashes, length))
            for last in np.flatnonzero(segment_idx >= 0).tolist():
                hits[row_indices[last]].append((last, segment_idx[last]))
        for row, row_hits in hits.items():
            starts_by_item = defaultdict(set)
            for last, segment_idx in row_hits:
                for posting in range(
                    self.postings[segment_idx], self.postings[segment_idx + 1]
                ):
                    starts_by_item[self.posting_item[posting]].add(
                        last + 1 - self.posting_end[posting]
                    )
            yield from (
                (row, item_idx, starts) for item_idx, starts in starts_by_item.items()
            )

    def verify(
        self, item_idx: int, words: np.ndarray, candidate_starts: list[int]
    ) -> tuple[int, ...] | None:
        """Return (distance, first word, last word) of the best match near a candidate, or None."""
        pattern = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]].tolist()
        max_edits, windows = self.budgets[item_idx], []
        for candidate in candidate_starts:
            start, end = (
                max(candidate - max_edits, 0),
                candidate + len(pattern) + max_edits,
            )
            if windows and start <= windows[-1][1]:
                start = windows.pop()[0]
            windows.append((start, end))
        matches = [
            (start, find_best_match_end(pattern, words[start:end].tolist()))
            for start, end in windows
        ]
        distance, last = min(
            (distance, start + last) for start, (distance, last) in matches
        )
        if distance > max_edits:
            return None
        passage = words[max(last + 1 - len(pattern) - distance, 0) : last + 1].tolist()
        return (
            distance,
            last - find_best_match_end(pattern[::-1], passage[::-1])[1],
            last,
        )


def _search_batches(
    index: _SegmentIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in split_into_blocks(batch["text"]):
            doc_ids = batch["doc_id"][rows].to_pylist()
            matches = []
            words = Words.split(normalize_text(batch["text"][rows]))
            hashes = words.hashes()
            for row, item_idx, starts in index.candidates(hashes, words.text):
                offset, end = words.bounds[row : row + 2]
                match = index.verify(
                    item_idx, hashes[offset:end], sorted(s - offset for s in starts)
                )
                if match:
                    values = (
                        doc_ids[row],
                        index.item_ids[item_idx],
                        index.lengths[item_idx],
                        *match,
                    )
                    matches.append(dict(zip(_MATCH_COLUMNS, values)))
            yield pa.RecordBatch.from_pylist(matches, _MATCHES_SCHEMA)
