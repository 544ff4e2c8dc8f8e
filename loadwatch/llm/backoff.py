"""Stupid-backoff language-model scores (Brants et al., 2007) as a join against count tables.

    documents ─ explode ─► n-grams ─┬─ join on (order, hash shard) ─► sum per document
    corpus ──── explode ─► counts ──┘

Documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its n-grams
before the shuffle, so even the most frequent n-gram produces one entry per block. The number of
shards grows with the corpus while their size stays constant. No table is pruned, broadcast or
collected to the driver.

One row per n-gram would shuffle many times the corpus size. Instead, the n-grams of each (block,
shard) pair are packed into one row of 40-bit fingerprints, and their counts are returned in the
same order. A shard holds about a million n-grams, so about one lookup in a million collides.

With millions of blocks and shards, packed rows would degrade to one n-gram each, and the shard of a
frequent n-gram would receive a row from every block. Each block is therefore split into at most
`MAX_FANOUT` partitions. A group of as many blocks (the `team` column) aggregates each partition and
splits it again, until each partition is a single shard. Counts are returned along the reverse path.
Each group has at most `MAX_FANOUT` rows per side, totalling about one block's worth of n-grams.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loadwatch.llm.texts import Words, add_text_columns, hash_ngrams, normalize_text

BLOCK_BYTES = 8 << 20
# Keeps a few hundred n-grams in each packed row, and two split levels cover over 100 TB.
MAX_FANOUT = 4096

_FINGERPRINT_BITS = 40
# Counts are stored in one byte. This sentinel means the count is the next entry of `large_counts`.
_OVERFLOW_COUNT = 255
_GROUP_KEYS = ["n", "shard", "team"]
_COUNTS_SCHEMA = "n int, shard int, block int, counts binary, large_counts array<long>"
_NGRAMS_SCHEMA = f"{_COUNTS_SCHEMA}, team int, keys binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_full_order long, log_score double"
)


@dataclass(frozen=True)
class Sharding:
    """Hierarchical partitioning of the n-gram hash space: `cuts` levels with a fan-out of `fan`."""

    fan: int
    cuts: int

    @classmethod
    def for_blocks(cls, n_blocks: int, max_fan: int) -> "Sharding":
        """Allocate at least one shard per block, using as few levels as `max_fan` allows."""
        if max_fan < 2:
            raise ValueError("max_fan must be at least 2")
        levels = next(
            depth for depth in itertools.count(1) if max_fan**depth >= n_blocks
        )
        return cls(
            next(fanout for fanout in itertools.count(1) if fanout**levels >= n_blocks),
            levels,
        )

    def width(self, cut: int) -> int:
        """Return the number of hash values that a partition spans at split level `cut`."""
        return min(self.fan ** (self.cuts - cut) << _FINGERPRINT_BITS, 2**64 - 1)

    def key_bytes(self, cut: int) -> int:
        return math.ceil((self.width(cut) - 1).bit_length() / 8)


@dataclass(frozen=True)
class NgramCounts:
    """Count tables for orders 0 (total word count) to `order`. They can be stored as Parquet.

    A shard has up to `sharding.fan` rows; an n-gram's count is the sum over them.
    """

    table: DataFrame
    order: int
    sharding: Sharding


def count_ngrams(
    corpus: DataFrame,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    max_fan: int = MAX_FANOUT,
) -> NgramCounts:
    """Count the n-grams in every row's text after lowercasing and removing punctuation."""
    blocks, n_blocks = _partition_into_blocks(corpus, block_bytes)
    sharding = Sharding.for_blocks(n_blocks, max_fan)
    return NgramCounts(_explode_ngrams(blocks, order, sharding)[-1], order, sharding)


def compute_backoff_scores(
    docs: DataFrame,
    counts: NgramCounts,
    alpha: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `log_score`, `perplexity` and three word counts for each row of `docs`.

    A word's score is count(n-gram) / count(context) for the longest known n-gram ending at that
    word, multiplied by `alpha` for each backoff step. An out-of-vocabulary word backs off once more,
    to 1 / (total words + 1). Of the `n_words`, `n_unseen` are out of vocabulary and `n_full_order`
    end a known n-gram of the highest order. Null texts and texts without words score 0 with null
    perplexity. Texts are never truncated, and rows with null or duplicate ids are scored normally.
    Extra columns are ignored, and empty input produces empty output.

    If `docs` is larger than the counted corpus, the count tables are replicated for each group of
    blocks (`team`). The replicas are about as large in total as the n-grams being looked up.
    """
    blocks, n_blocks = _partition_into_blocks(docs, block_bytes)
    max_group_id = (n_blocks - 1) // counts.sharding.fan**counts.sharding.cuts
    replicas = counts.table.withColumn(
        "team", F.explode(F.sequence(F.lit(0), F.lit(max_group_id)))
    )
    ngrams = _explode_ngrams(blocks, counts.order, counts.sharding)
    return _score_documents(
        blocks, ngrams, replace(counts, table=replicas), alpha, leave_out=False
    )


def compute_leave_one_out_scores(
    docs: DataFrame,
    order: int = 3,
    alpha: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Score each row as in `compute_backoff_scores`, using the counts of all other rows.

    Duplicates of the row still count. If its own n-grams were included, no text would ever back off.
    """
    blocks, n_blocks = _partition_into_blocks(docs, block_bytes)
    sharding = Sharding.for_blocks(n_blocks, max_fan)
    # The same rows serve as both count table and lookup keys, so Spark shuffles them only once.
    ngrams = _explode_ngrams(blocks, order, sharding)
    return _score_documents(
        blocks, ngrams, NgramCounts(ngrams[-1], order, sharding), alpha, leave_out=True
    )


def _partition_into_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[GroupedData, int]:
    """Return the compressed texts grouped into blocks of about `block_bytes`, and the block count."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes, n_rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    min_blocks = math.ceil(((total_bytes or 0) + 16 * n_rows) / block_bytes)
    n_blocks = max(min_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    block_id = (
        F.pmod(F.xxhash64("doc_id", "packed"), F.lit(n_blocks))
        .cast("int")
        .alias("block")
    )
    packed = add_text_columns(texts, _compress_texts, "packed binary").select(
        block_id, "doc_id", "packed"
    )
    return packed.groupBy("block"), n_blocks


def _explode_ngrams(
    blocks: GroupedData, order: int, sharding: Sharding
) -> list[DataFrame]:
    """Return the packed n-grams at each split level. The last level is fully sharded."""

    def merge_and_split(ngrams: DataFrame, cut: int) -> DataFrame:
        grouped = ngrams.groupBy(*_GROUP_KEYS)
        return grouped.applyInArrow(
            lambda rows: _merge_group_counts(sharding, cut, rows), _NGRAMS_SCHEMA
        )

    first_level = blocks.applyInArrow(
        lambda block: _count_block_ngrams(order, sharding, block), _NGRAMS_SCHEMA
    )
    return list(
        itertools.accumulate(
            range(1, sharding.cuts), merge_and_split, initial=first_level
        )
    )


def _look_up_counts(
    ngrams: list[DataFrame], counts: NgramCounts, cut: int = 1
) -> DataFrame:
    """Return the counts for each packed n-gram row at split level `cut`, preserving key order."""
    lookup_groups = ngrams[cut - 1].groupBy(*_GROUP_KEYS)
    sharding = counts.sharding
    if cut == sharding.cuts:
        count_groups, join_fn = (
            counts.table.toDF(*counts.table.columns).groupBy(*_GROUP_KEYS),
            _join_shard,
        )
    else:
        parent_shard = F.expr(f"int(shard DIV {sharding.fan})")
        child_counts = _look_up_counts(ngrams, counts, cut + 1).withColumn(
            "whole", parent_shard
        )
        count_groups, join_fn = (
            child_counts.groupBy("n", "whole", "block"),
            _distribute_counts,
        )
    return lookup_groups.cogroup(count_groups).applyInArrow(
        lambda rows, found: join_fn(sharding, cut, rows, found), _COUNTS_SCHEMA
    )


def _score_documents(
    blocks: GroupedData,
    ngrams: list[DataFrame],
    counts: NgramCounts,
    alpha: float,
    leave_out: bool,
) -> DataFrame:
    order, sharding = counts.order, counts.sharding
    scores = blocks.cogroup(
        _look_up_counts(ngrams, counts).groupBy("block")
    ).applyInArrow(
        lambda block, found: _score_block(
            order, sharding, alpha, leave_out, block, found
        ),
        _SCORES_SCHEMA,
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _compress_texts(texts: pa.Array) -> dict[str, list[bytes]]:
    compressor = zstandard.ZstdCompressor(level=1)
    return {
        "packed": list(
            map(
                compressor.compress, normalize_text(texts).cast(pa.binary()).to_pylist()
            )
        )
    }


def _words(block: pa.Table) -> Words:
    texts = map(zstandard.ZstdDecompressor().decompress, block["packed"].to_pylist())
    return Words.split(pa.array(texts, pa.string()))


def _iter_ngram_keys(
    words: Words, order: int, sharding: Sharding
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams' end indices and keys (shard and fingerprint) for n = 0 to `order`."""
    hashes = words.hashes()
    positions = words.positions
    for n in range(order + 1):
        ends = np.flatnonzero(positions >= n - 1)
        yield ends, hash_ngrams(hashes, n)[ends] % sharding.width(0)


def _count_block_ngrams(order: int, sharding: Sharding, block: pa.Table) -> pa.Table:
    block_id = block["block"][0].as_py()
    return pa.concat_tables(
        _pack_ngrams(sharding, 1, n, block_id, *np.unique(keys, return_counts=True))
        for n, (_, keys) in enumerate(_iter_ngram_keys(_words(block), order, sharding))
    )


def _merge_group_counts(sharding: Sharding, cut: int, rows: pa.Table) -> pa.Table:
    """Aggregate and re-split one partition of a group, which becomes one block at the next level."""
    n, shard, group_id = (rows[name][0].as_py() for name in _GROUP_KEYS)
    keys, key_indices = np.unique(_keys(sharding, cut, rows), return_inverse=True)
    totals = np.bincount(key_indices, _unpack_counts(rows)).astype(np.int64)
    return _pack_ngrams(
        sharding, cut + 1, n, group_id, keys + shard * sharding.width(cut), totals
    )


def _join_shard(
    sharding: Sharding, cut: int, ngrams: pa.Table, table: pa.Table
) -> pa.Table:
    """Aggregate one shard of the count table and look up the exploded n-grams in it."""
    key_indices, unique_keys = pd.factorize(_keys(sharding, cut, table))
    # Unknown n-grams get index -1, which selects the extra trailing 0.
    totals = np.bincount(
        key_indices, _unpack_counts(table), len(unique_keys) + 1
    ).astype(np.int64)
    counts = totals[pd.Index(unique_keys).get_indexer(_keys(sharding, cut, ngrams))]
    return _build_lookup_result(sharding, cut, ngrams, counts)


def _distribute_counts(
    sharding: Sharding, cut: int, ngrams: pa.Table, found: pa.Table
) -> pa.Table:
    """Map a group's lookup results back to its individual blocks."""
    key_indices = np.unique(_keys(sharding, cut, ngrams), return_inverse=True)[1]
    return _build_lookup_result(
        sharding, cut, ngrams, _unpack_counts(found.sort_by("shard"))[key_indices]
    )


def _score_block(
    order: int,
    sharding: Sharding,
    alpha: float,
    leave_out: bool,
    block: pa.Table,
    found: pa.Table,
) -> pa.Table:
    words, hits_by_order = _words(block), []
    scores = np.zeros(len(words.codes))
    context_counts = np.zeros(len(words.codes))
    for n, (ends, keys) in enumerate(_iter_ngram_keys(words, order, sharding)):
        key_indices = np.unique(keys, return_inverse=True)[1]
        counts = _unpack_counts(found.filter(pc.field("n") == n).sort_by("shard"))[
            key_indices
        ]
        if leave_out:
            doc_ngram_ids = pd.factorize(key_indices * len(block) + words.text[ends])[0]
            counts -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        if n == 0:
            scores = -np.log(counts + 1.0)
        else:
            ratio = np.maximum(counts, 1) / np.maximum(
                context_counts[ends - (n > 1)], 1
            )
            scores[ends] = np.where(
                counts > 0, np.log(ratio), scores[ends] + math.log(alpha)
            )
        context_counts[ends] = counts
        hits_by_order.append(
            np.bincount(words.text[ends[counts > 0]], minlength=len(block))
        )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_unseen": words.counts - hits_by_order[1],
            "n_full_order": hits_by_order[order],
            "log_score": words.sum_by_text(scores).astype(float),
        }
    )


def _pack_ngrams(
    sharding: Sharding,
    cut: int,
    n: int,
    block_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack ascending `keys` into one row per partition, stored as offsets within that partition."""
    partition_ids, key_offsets = np.divmod(keys, sharding.width(cut))
    shards, sizes = np.unique(partition_ids.astype(np.int32), return_counts=True)
    row_offsets = np.append(0, sizes.cumsum())
    key_bytes = sharding.key_bytes(cut)
    packed_keys = (
        key_offsets.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :key_bytes]
    )
    metadata = {"n": n, "block": block_id, "team": block_id // sharding.fan}
    return pa.table(
        {
            name: np.full(len(shards), value, np.int32)
            for name, value in metadata.items()
        }
        | {
            "shard": shards,
            "keys": _to_binary_array(packed_keys, row_offsets * key_bytes),
        }
        | _pack_counts(counts, row_offsets)
    )


def _build_lookup_result(
    sharding: Sharding, cut: int, ngrams: pa.Table, counts: np.ndarray
) -> pa.Table:
    sizes = pc.binary_length(ngrams["keys"]).to_numpy() // sharding.key_bytes(cut)
    key_columns = {name: ngrams[name] for name in ("n", "shard", "block")}
    return pa.table(key_columns | _pack_counts(counts, np.append(0, sizes.cumsum())))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow = np.flatnonzero(counts >= _OVERFLOW_COUNT)
    return {
        "counts": _to_binary_array(
            np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8), offsets
        ),
        "large_counts": pa.ListArray.from_arrays(
            np.searchsorted(overflow, offsets), counts[overflow]
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = _concat_bytes(rows["counts"]).astype(np.int64)
    counts[counts == _OVERFLOW_COUNT] = pc.list_flatten(rows["large_counts"]).to_numpy()
    return counts


def _keys(sharding: Sharding, cut: int, rows: pa.Table) -> np.ndarray:
    packed = _concat_bytes(rows["keys"]).reshape(-1, sharding.key_bytes(cut))
    return np.pad(packed, [(0, 0), (0, 8 - packed.shape[1])]).view("<u8").ravel()
