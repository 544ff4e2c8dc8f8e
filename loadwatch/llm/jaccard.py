"""Jaccard similarity self-join of documents on word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into one node, so they cost no more than a single document.
2. Nodes are shuffled on their band hashes. Two nodes that share a bucket form a candidate pair.
3. Every node with a candidate is assigned to a block of bounded size, with its neighbours where
   possible. Its text is replicated to one cell for each block in which it has a candidate.
4. A cell covers at most two blocks and verifies its candidate pairs on their full n-gram sets.

Each candidate pair is compared in exactly one cell. Buckets are never capped, collected into a
single task or exploded into one row per pair: a large bucket only produces more cells.

Counting links requires every cell. Deduplication does not: a few cells per block show that most of
a large bucket is one connected component, and further comparisons within it can be skipped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loadwatch.functions.stats import null_as_false
from loadwatch.llm.components import connected_components
from loadwatch.llm.texts import Words, add_text_columns, hash_ngrams, sanitized_text
from loadwatch.operators.joins import skew_safe_join, null_safe_join
from loadwatch.operators.ordered import latest_row
from loadwatch.session import materialize

# Small enough that a block's hashes stay in the CPU cache across all MinHash permutations.
_SIGNING_BYTES = 1 << 20
_MATRIX_CELLS = 4 << 20


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity criteria and block sizes for near-duplicate detection.

    Texts are lower-cased and split on whitespace. A text with fewer than `shingle_words` words is
    treated as a single n-gram. A pair exactly at `threshold` is found with probability `recall`,
    and more similar pairs with higher probability. Block sizes are averages rather than hard
    limits, and never affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 512
    block_words: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) that meet `recall`, with the fewest false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id` and `n_links` for each document.

    Two documents are linked if their similarity is at least the threshold. `n_links` counts a
    document's links, including exact duplicates; `class_id` is the smallest id in its connected
    component. Texts that are null or have no words get no links. Rows with a null id are dropped,
    and rows that share an id are deduplicated, keeping the text with the largest digest. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    signatures, nodes = _hash_and_deduplicate_texts(docs, settings)
    edges = _compute_edges(_build_candidate_cells(docs, nodes, settings), settings)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    text_clusters = (
        nodes.join(link_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            F.coalesce("root", "node").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    return signatures.join(text_clusters, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def find_similar_pairs(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return similar pairs of distinct texts as `doc_id` < `other_id` with their `similarity`.

    Exact duplicates are represented by their smallest id. Edge cases are handled as in
    `cluster_near_duplicates`. Prefer that function when many texts are similar, since the number
    of pairs grows quadratically.
    """
    cells = _build_candidate_cells(
        docs, _hash_and_deduplicate_texts(docs, settings)[1], settings
    )
    schema = "doc_id long, other_id long, similarity double"
    return cells.applyInArrow(lambda cell: _find_cell_pairs(settings, cell), schema)


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see `cluster_near_duplicates`)."""
    signatures, nodes = _hash_and_deduplicate_texts(docs, settings)
    non_roots = connected_components(_find_spanning_edges(docs, nodes, settings))
    roots = nodes.join(non_roots, "node", "anti").select("node")
    ids_to_keep = signatures.filter("n_words = 0").select("doc_id").union(roots)
    rows = _add_text_digest(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    ).drop("text")
    return (
        latest_row(rows, ["doc_id"], ["digest"])
        .join(ids_to_keep, "doc_id")
        .select("row.*")
    )


def _add_text_digest(docs: DataFrame) -> DataFrame:
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": sanitized_text(),
        "digest": F.unhex(F.sha2(sanitized_text(), 256)),
    }
    return docs.filter("doc_id IS NOT NULL").withColumns(columns)


def _hash_and_deduplicate_texts(
    docs: DataFrame, settings: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's digest and band hashes, and a `node` per distinct text with words."""
    texts = _add_text_digest(docs.select("doc_id", "text"))
    compute_bands = partial(
        _compute_minhash_bands, settings.shingle_words, *settings.banding()
    )
    signatures = add_text_columns(
        texts,
        compute_bands,
        "n_words long, bands array<long>",
        block_bytes=_SIGNING_BYTES,
    )
    signatures = materialize(
        latest_row(signatures.drop("text"), ["doc_id"], ["digest"])
    )
    nodes = signatures.filter("n_words > 0").groupBy("digest", "n_words", "bands")
    nodes = nodes.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    return signatures, materialize(nodes)


def _find_bucket_collisions(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (`bucket`, `node`) rows of shared buckets, and those nodes with their `anchor`.

    A node's anchor is the smallest node id in any of its buckets, so neighbours tend to share one.
    """
    postings = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("lowest"), F.count("*").alias("n")
    )
    collisions = materialize(
        skew_safe_join(postings, buckets.filter("n > 1").drop("n"), "bucket")
    )
    anchors = collisions.groupBy("node").agg(F.min("lowest").alias("anchor"))
    return collisions, materialize(nodes.join(anchors, "node"))


def _build_candidate_cells(
    docs: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> GroupedData:
    collisions, candidates = _find_bucket_collisions(nodes)
    primary_blocks = _assign_primary_blocks(candidates, settings)
    return _cells(
        _join_texts(candidates, docs),
        _assign_candidate_blocks(collisions, primary_blocks),
    )


def _find_spanning_edges(
    docs: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Find enough edges to connect every cluster, at a cost linear in a dense cluster's size."""
    collisions, candidates = _find_bucket_collisions(nodes)
    texts = _join_texts(candidates, docs)
    primary_blocks = _assign_primary_blocks(candidates, settings)
    multi_block_groups = primary_blocks.filter("blocks > 1")
    if multi_block_groups.isEmpty():
        return _compute_edges(
            _cells(texts, _assign_candidate_blocks(collisions, primary_blocks)),
            settings,
        )

    texts = materialize(texts)
    probe_edges = _compute_edges(
        _cells(texts, _assign_probe_blocks(collisions, multi_block_groups)), settings
    )
    linked = candidates.join(
        connected_components(probe_edges), "node"
    ).withColumnRenamed("root", "crowd")
    large_components = (
        linked.groupBy("crowd")
        .agg(F.sum(_load(settings)).alias("load"))
        .filter("load > 0.5")
    )
    primary_blocks = _assign_primary_blocks(
        candidates, settings, skew_safe_join(linked, large_components, "crowd")
    )
    return probe_edges.union(
        _compute_edges(
            _cells(texts, _assign_candidate_blocks(collisions, primary_blocks)),
            settings,
        )
    )


def _assign_primary_blocks(
    candidates: DataFrame,
    settings: SimilaritySettings,
    components: DataFrame | None = None,
) -> DataFrame:
    """Hash-partition each group of nodes into the fewest blocks that fit it.

    Nodes are grouped by connected component (`crowd`) if known, and otherwise by anchor.
    """
    nodes = candidates.select(
        "node", "n_words", "anchor", F.lit(None).cast("long").alias("crowd")
    )
    if components is not None:
        nodes = nodes.drop("crowd").join(
            components.select("node", "crowd"), "node", "left"
        )
    grouped = nodes.withColumn(
        "group", F.xxhash64(F.nvl("crowd", "anchor"), F.isnull("crowd"))
    )
    block_counts = grouped.groupBy("group").agg(
        F.ceil(F.sum(_load(settings))).alias("blocks")
    )
    return materialize(
        skew_safe_join(grouped, block_counts, "group")
        .withColumn("slice", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("block", _make_block_id("slice"))
    )


def _load(settings: SimilaritySettings) -> Column:
    """Return the fraction of a block's capacity that a node uses."""
    return F.greatest(
        F.col("n_words") / settings.block_words, F.lit(1 / settings.block_texts)
    )


def _make_block_id(slice_col: str) -> Column:
    return F.xxhash64("group", slice_col)


def _assign_candidate_blocks(
    collisions: DataFrame, primary_blocks: DataFrame
) -> DataFrame:
    """Pair each node with every block where it has a candidate outside its own known component."""
    postings = collisions.join(primary_blocks.select("node", "block", "crowd"), "node")
    target_blocks = materialize(
        postings.selectExpr("bucket", "crowd AS host", "block AS visited").distinct()
    )
    components = target_blocks.selectExpr("bucket", "host AS crowd").distinct()
    routes = materialize(
        components.join(target_blocks, "bucket").filter(
            ~null_as_false(F.expr("crowd = host"))
        )
    )
    assignments = null_safe_join(postings, routes, ["bucket", "crowd"])
    return assignments.select("node", "block", "visited").distinct()


def _assign_probe_blocks(collisions: DataFrame, primary_blocks: DataFrame) -> DataFrame:
    """Pair each block with itself and its group's first block to detect large components cheaply.

    First blocks are also paired with each other, since a component may span several anchors.
    """
    other_slices = F.explode(
        F.expr("IF(slice = 0, sequence(1, blocks - 1), array(0, slice))")
    )
    within_groups = primary_blocks.withColumn("other", other_slices).select(
        "node", "block", _make_block_id("other")
    )
    return _assign_candidate_blocks(
        collisions, primary_blocks.filter("slice = 0")
    ).union(within_groups)


def _join_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    texts = _add_text_digest(docs.select("doc_id", "text")).withColumnRenamed(
        "doc_id", "node"
    )
    joined = candidates.join(texts, ["node", "digest"]).select(
        "node", "copies", "bands", "text"
    )
    return joined.dropDuplicates(["node"])


def _cells(texts: DataFrame, visits: DataFrame) -> GroupedData:
    members = texts.join(visits, "node").select(
        F.least("block", "visited").alias("low"),
        F.greatest("block", "visited").alias("high"),
        "block",
        *texts.columns,
    )
    return members.groupBy("low", "high")


def _compute_edges(cells: GroupedData, settings: SimilaritySettings) -> DataFrame:
    schema = "node long, other long, links long"
    return materialize(
        cells.applyInArrow(lambda cell: _find_cell_edges(settings, cell), schema)
    )


def _hash_shingles(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all 64-bit n-gram hashes, the text index of each, and the word count per text."""
    words = Words.split(pc.utf8_lower(texts))
    is_complete = words.positions >= np.minimum(words.counts, length)[words.text] - 1
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, length)
    for short_length in np.unique(
        words.counts[(words.counts > 0) & (words.counts < length)]
    ):
        ends = words.bounds[1:][words.counts == short_length] - 1
        shingles[ends] = hash_ngrams(hashes, short_length)[ends]
    return shingles[is_complete], words.text[is_complete], words.counts


def _compute_minhash_bands(
    length: int, bands: int, rows: int, texts: pa.Array
) -> dict[str, pa.Array]:
    shingles, text_idx, n_words = _hash_shingles(texts, length)
    non_empty = np.flatnonzero(n_words)
    starts = np.searchsorted(text_idx, non_empty)
    values = (shingles >> 32).astype(np.uint32)
    rng = np.random.RandomState(0)
    # Multiplying by an odd number permutes the 32-bit values.
    permutations = rng.randint(2**32, size=(bands, rows), dtype=np.uint32) | 1
    band_coeffs = rng.randint(2**64, size=(bands, rows), dtype=np.uint64) | 1
    hashes = np.zeros((len(texts), bands), np.uint64)
    permuted = np.empty_like(values)
    for band, row in np.ndindex(bands, rows):
        np.multiply(values, permutations[band, row], out=permuted)
        hashes[non_empty, band] += (
            np.minimum.reduceat(permuted, starts) * band_coeffs[band, row]
        )
    offsets = np.arange(len(texts) + 1) * bands
    return {
        "n_words": pa.array(n_words),
        "bands": pa.ListArray.from_arrays(offsets, hashes.view(np.int64).ravel()),
    }


def _verify(
    settings: SimilaritySettings, cell: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    """Return the cell's sorted, distinct nodes and their Jaccard matrix (0 for non-candidates)."""
    cell = cell.take(np.unique(cell["node"].to_numpy(), return_index=True)[1])
    block_ids = cell["block"].to_numpy()
    n_nodes = len(cell)
    is_candidate = np.zeros((n_nodes, n_nodes), bool)
    for band in pc.list_flatten(cell["bands"]).to_numpy().reshape(n_nodes, -1).T:
        is_candidate |= band[:, None] == band
    # Pairs within a block are only compared in the cell that pairs the block with itself.
    is_cross_block = cell["low"][0] != cell["high"][0]
    is_candidate &= (
        block_ids[:, None] != block_ids
        if is_cross_block
        else ~np.eye(n_nodes, dtype=bool)
    )
    intersections = _count_shared_shingles(
        cell["text"].combine_chunks(), settings.shingle_words
    )
    set_sizes = intersections.diagonal()
    return cell, is_candidate * (
        intersections / (set_sizes[:, None] + set_sizes - intersections)
    )


def _count_shared_shingles(texts: pa.Array, length: int) -> np.ndarray:
    """Count the distinct n-grams shared by each pair of texts."""
    n_texts = len(texts)
    shingles, text_idx, _ = _hash_shingles(texts, length)
    entries = np.sort(np.unique(shingles, return_inverse=True)[1] * n_texts + text_idx)
    shingle_idx, text_idx = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], n_texts
    )
    set_sizes = np.bincount(text_idx, minlength=n_texts)
    is_shared = np.bincount(shingle_idx) > 1
    mask = is_shared[shingle_idx]
    text_idx = text_idx[mask]
    col_idx = (is_shared.cumsum() - 1)[shingle_idx[mask]]
    intersections = np.zeros((n_texts, n_texts))
    n_cols = is_shared.sum()
    width = max(min(_MATRIX_CELLS // n_texts, n_cols), 1)
    for start in range(0, n_cols, width):
        chunk = slice(*np.searchsorted(col_idx, [start, start + width]))
        incidence = np.zeros((n_texts, width), np.float32)
        incidence[text_idx[chunk], col_idx[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections


def _find_cell_pairs(settings: SimilaritySettings, cell: pa.Table) -> pa.Table:
    cell, scores = _verify(settings, cell)
    left, right = np.nonzero(np.triu(scores >= settings.threshold))
    columns = [cell["node"].take(left), cell["node"].take(right), scores[left, right]]
    return pa.table(columns, ["doc_id", "other_id", "similarity"])


def _find_cell_edges(settings: SimilaritySettings, cell: pa.Table) -> pa.Table:
    """Return each linked node's smallest reachable node and linked document count in this cell."""
    cell, scores = _verify(settings, cell)
    adjacency = scores >= settings.threshold
    node_ids = cell["node"].to_numpy()
    labels, prev_labels = np.arange(len(cell)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        labels = labels[labels]
    link_counts = adjacency @ cell["copies"].to_numpy()
    return pa.table(
        {"node": node_ids, "other": node_ids[labels], "links": link_counts}
    ).filter(link_counts > 0)
