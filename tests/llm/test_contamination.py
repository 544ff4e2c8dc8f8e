from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwatch.llm.contamination import (
    find_benchmark_matches,
    find_best_match_end,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    as_prose,
    make_documents_df,
    prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support import make_df, collect_sorted_tuples, values

ITEM_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.integers(0, 3)


def find_reference_closest_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), -1)
    for end, symbol in enumerate(text):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=100))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match_end(pattern, text) == find_reference_closest_match(
        pattern, text
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = ["odd"] * rng.randint(
            len(words) == 1, 1
        )
    return words


@pytest.mark.parametrize("index_bytes", [8 << 20, 150])
def test_matches_agree_with_brute_force_search(spark, index_bytes):
    # A tiny alphabet causes spurious segment matches, including across document boundaries.
    rng, alphabet = Random(4), "abcdef"
    items = [rng.choices(alphabet, k=n) for n in (5, 6, 9, 10, 14, 25, 70)]
    docs = [
        rng.choices(alphabet, k=n % 3 * 9)
        + apply_random_edits(rng, items[n % 7], n % 9)
        + ["a"] * (n % 2)
        for n in range(120)
    ]
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, doc in enumerate(docs)
        for item_id, pattern in enumerate(items)
        if (best_match := find_reference_closest_match(pattern, doc))[0]
        <= len(pattern) // 5
    ]
    benchmark_df = make_df(
        spark, ITEM_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    docs_df = make_documents_df(spark, list(map(as_prose, docs)))
    matches_df = find_benchmark_matches(docs_df, benchmark_df, index_bytes=index_bytes)
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "item_id", "distance", "last_word")
        == expected
    )


def test_report_includes_closest_item_and_match_span(spark):
    item = generate_words(Random(9), 30, "ör")
    perturbed_text = (
        "\n".join(["odd", *item[1:12], *item[13:]]).upper().replace("\n", " — ", 3)
    )
    texts = [
        f"{prose(1, 50_000)} {as_prose(item)}",
        perturbed_text,
        prose(2),
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [0, None, *range(2, len(texts))]
    docs_df = make_documents_df(
        spark, [*texts, perturbed_text], doc_id=[*doc_ids, None]
    )
    docs_df = with_conflicting_columns(docs_df, "item_id", "distance", "n_items")
    benchmark_rows = [
        (8, " ".join(item)),
        *[(7, as_prose(item))] * 2,
        (1, "ka"),
        (2, None),
        (None, ""),
    ]
    matches_df = find_benchmark_matches(
        docs_df, make_df(spark, ITEM_SCHEMA, benchmark_rows)
    )
    report = collect_sorted_tuples(build_contamination_report(docs_df, matches_df))
    assert report[:3] == [
        *[(None, True, 2, 2, 7, 1, 28)] * 2,
        (0, True, 2, 0, 7, 50_000, 50_029),
    ]
    assert report[3:] == [(n, False, 0, None, None, None, None) for n in doc_ids[2:]]
    assert values(drop_contaminated(docs_df, matches_df), "doc_id") == doc_ids[2:]


def test_empty_inputs_produce_no_matches(spark):
    assert find_benchmark_matches(
        make_documents_df(spark, [prose(1)]), make_df(spark, ITEM_SCHEMA, [])
    ).isEmpty()
    assert find_benchmark_matches(
        make_documents_df(spark, []), make_df(spark, ITEM_SCHEMA, [(1, prose(1))])
    ).isEmpty()
