import math
from collections import Counter
from dataclasses import replace
from random import Random

import pytest
import regex

from loadwatch.llm.backoff import (
    Sharding,
    compute_backoff_scores,
    count_ngrams,
    compute_leave_one_out_scores,
)
from tests.llm.made_up import (
    LONG_WORD,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples, values

TEXTS = [
    *map(prose, range(25)),
    prose(0),
    "ka " * 700,
    prose(1, 20_000),
    "a",
    None,
    "?",
    LONG_WORD,
]
SCORE_COLUMNS = ["n_words", "n_unseen", "n_full_order", "log_score"]


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def ngrams_of(text, order):
    words = tokenize(text)
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def compute_reference_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tokenize(text)
    ngrams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    n_unseen = sum(not counts[ngram[-1:]] for ngram in ngrams)
    n_full_order = sum(len(ngram) == order and counts[ngram] > 0 for ngram in ngrams)
    return [
        len(words),
        n_unseen,
        n_full_order,
        sum(math.log(score_ngram(ngram)) for ngram in ngrams),
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 8 << 20), (4, 30_000), (1, 8 << 20)]
)
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "block", "packed", "n_words"
    )
    actual = collect_by_doc_id(
        compute_leave_one_out_scores(docs_df, order, block_bytes=block_bytes)
    )
    counts = sum((ngrams_of(text, order) for text in TEXTS), Counter())
    for doc_id, text in enumerate(TEXTS):
        expected = compute_reference_score(text, counts - ngrams_of(text, order), order)
        assert [actual[doc_id][name] for name in SCORE_COLUMNS] == pytest.approx(
            expected
        )
        perplexity = math.exp(-expected[3] / expected[0]) if expected[0] else None
        assert actual[doc_id]["perplexity"] == pytest.approx(perplexity)


def test_scores_new_documents_with_saved_counts(spark, tmp_path):
    counts = count_ngrams(make_documents_df(spark, TEXTS))
    counts.table.write.parquet(str(tmp_path / "counts"))
    saved_counts = replace(counts, table=spark.read.parquet(str(tmp_path / "counts")))
    texts = [
        prose(3),
        " ".join(Random(0).sample(prose(3).split(), 120)),
        prose(3, lang="ör"),
        "",
    ]
    actual = collect_by_doc_id(
        compute_backoff_scores(make_documents_df(spark, texts), saved_counts)
    )
    reference_counts = sum((ngrams_of(text, 3) for text in TEXTS), Counter())
    for doc_id, text in enumerate(texts):
        expected = compute_reference_score(text, reference_counts, 3)
        assert [actual[doc_id][name] for name in SCORE_COLUMNS] == pytest.approx(
            expected
        )
    assert actual[0]["perplexity"] < actual[1]["perplexity"] < actual[2]["perplexity"]


@pytest.mark.parametrize("max_fan", [2, 5])
def test_multi_stage_sharding_preserves_scores(spark, max_fan):
    docs_df = make_documents_df(spark, TEXTS)
    multi_stage_df = compute_leave_one_out_scores(
        docs_df, block_bytes=30_000, max_fan=max_fan
    )
    assert collect_by_doc_id(multi_stage_df) == collect_by_doc_id(
        compute_leave_one_out_scores(docs_df)
    )


def test_each_sharding_stage_is_computed_once(spark, capsys):
    scores_df = compute_leave_one_out_scores(
        make_documents_df(spark, TEXTS), block_bytes=2000, max_fan=50
    )
    scores_df.collect()
    final_plan = get_physical_plan(scores_df, capsys).split("== Initial Plan ==")[0]
    assert final_plan.count("FlatMapGroupsInArrow") == 2


def test_word_present_in_every_block_does_not_skew_shard(spark):
    docs_df = make_documents_df(spark, [f"ka {n}" for n in range(200)])
    counts = count_ngrams(docs_df, order=1, block_bytes=160, max_fan=3)
    assert max(values(counts.table.groupBy("n", "shard").count(), "count")) == 3


@pytest.mark.parametrize("max_fan", [3, 100])
def test_scores_large_corpus_against_small_replicated_counts(spark, max_fan):
    counts = count_ngrams(make_documents_df(spark, TEXTS[:5]), max_fan=max_fan)
    actual = collect_by_doc_id(
        compute_backoff_scores(
            make_documents_df(spark, TEXTS), counts, block_bytes=10_000
        )
    )
    reference_counts = sum((ngrams_of(text, 3) for text in TEXTS[:5]), Counter())
    for doc_id, text in enumerate(TEXTS):
        expected = compute_reference_score(text, reference_counts, 3)
        assert [actual[doc_id][name] for name in SCORE_COLUMNS] == pytest.approx(
            expected
        )


def test_two_sharding_stages_support_100_terabytes():
    sharding = Sharding.for_blocks(10**14 // (8 << 20), 4096)
    assert (sharding.cuts, sharding.key_bytes(1), sharding.key_bytes(2)) == (2, 7, 5)


def test_leave_one_out_includes_counts_from_duplicate_rows(spark):
    scores_df = compute_leave_one_out_scores(
        make_documents_df(spark, ["a b c"] * 2, doc_id=[None] * 2)
    )
    assert (
        collect_sorted_tuples(scores_df, "doc_id", "log_score")
        == [(None, pytest.approx(math.log(1 / 3)))] * 2
    )


def test_empty_input_produces_no_scores(spark):
    assert compute_leave_one_out_scores(make_documents_df(spark, [])).isEmpty()
