from itertools import combinations
from random import Random

import pytest

from loadwatch.llm import jaccard
from loadwatch.llm.components import connected_components
from loadwatch.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import make_df, collect_sorted_tuples, values


def build_corpus():
    """Build near and exact duplicates, an overlap chain, a shared passage and a Jaccard 0.8 pair."""
    rng = Random(3)
    base, chain, passage, long_doc = (
        generate_words(rng, n) for n in (110, 400, 60, 40_000)
    )
    near_duplicates = [
        [*base[:pos], f"edit{n}", *base[pos + 1 :]]
        for n in range(50)
        for pos in [n * 7 % 110]
    ]
    windows = [chain[start : start + 100] for start in range(0, 300, 8)]
    quoting = [generate_words(rng, 50) + passage for _ in range(15)]
    tokens = [f"w{n}" for n in range(30)]
    boundary_cases = [tokens[:12], tokens[:14], tokens[15:23], tokens[15:26]]
    texts = [
        " ".join(words)
        for words in (
            *near_duplicates,
            *windows,
            *quoting,
            *boundary_cases,
            long_doc,
            long_doc[50:],
        )
    ]
    return [
        *texts,
        *texts[:3] * 4,
        "two words",
        "Two\nWORDS",
        "words two",
        *EDGE_CASE_TEXTS * 2,
    ]


def get_shingles(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def all_links(texts):
    shingle_sets = [
        (doc_id, shingles)
        for doc_id, text in enumerate(texts)
        if (shingles := get_shingles(text))
    ]
    scores = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a & b
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


TEXTS = build_corpus()
SIMILAR_PAIRS = all_links(TEXTS)


@pytest.mark.parametrize("block_texts", [512, 7])
def test_clusters_and_edge_counts_match_brute_force(spark, block_texts):
    docs = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "digest", "node", "class_id", "bands"
    )
    roots = find_connected_components(range(len(TEXTS)), SIMILAR_PAIRS)
    expected = [
        (n, root, sum(n in pair for pair in SIMILAR_PAIRS)) for n, root in roots.items()
    ]
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(docs, SimilaritySettings(block_texts=block_texts))
        )
        == expected
    )


def test_similar_pairs_of_distinct_texts_are_listed_once(spark):
    first_ids = {TEXTS.index(text) for text in TEXTS}
    expected = sorted(
        (*pair, score)
        for pair, score in SIMILAR_PAIRS.items()
        if first_ids.issuperset(pair)
    )
    assert (
        collect_sorted_tuples(
            find_similar_pairs(
                make_documents_df(spark, TEXTS), SimilaritySettings(block_words=900)
            )
        )
        == expected
    )
    assert 0.8 in SIMILAR_PAIRS.values()


def test_skipping_intra_cluster_pairs_preserves_clusters(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, TEXTS), SimilaritySettings(block_texts=7)
    )
    roots = find_connected_components(range(len(TEXTS)), SIMILAR_PAIRS)
    assert values(deduplicated_df, "doc_id") == sorted(set(roots.values()))


def test_deduplicating_large_cluster_bounds_shuffle_volume(spark, monkeypatch):
    base = " ".join(generate_words(Random(1), 60))
    shuffled_counts = []
    make_cells = jaccard._cells

    def spy_cells(texts, assignments):
        shuffled_counts.append(assignments.count())
        return make_cells(texts, assignments)

    monkeypatch.setattr(jaccard, "_cells", spy_cells)
    cluster_df = make_documents_df(spark, [f"{base} {n}" for n in range(800)])
    assert values(
        drop_near_duplicates(cluster_df, SimilaritySettings(block_texts=20)), "doc_id"
    ) == [0]
    assert sum(shuffled_counts) < 5 * 800


def test_keeps_one_row_per_cluster(spark):
    texts = ["a b c", "A  B C", "a b c", "other", "other", "no id", None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[5, 4, 6, 7, 7, None, 8]),
        "row",
        "digest",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (4, "A  B C"),
        (7, "other"),
        (8, None),
    ]


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_selects_strictest_lsh_banding_that_meets_recall(threshold):
    bands, rows = SimilaritySettings(threshold=threshold, recall=0.999).banding()
    assert bands * rows <= 192
    assert (
        (1 - threshold**rows) ** bands <= 0.001 < (1 - threshold**rows) ** (bands - 1)
    )
    assert (1 - threshold ** (rows + 1)) ** (192 // (rows + 1)) > 0.001
    with pytest.raises(ValueError, match="cannot reach"):
        SimilaritySettings(threshold=threshold, max_hashes=2).banding()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(50, 60)),
        (70, 70),
    ]
    roots = find_connected_components(range(100), edges)
    actual = collect_sorted_tuples(
        connected_components(make_df(spark, "node bigint, other bigint", edges))
    )
    assert actual == [(node, root) for node, root in roots.items() if node != root]
