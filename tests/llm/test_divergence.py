import math
import re
from collections import Counter
from random import Random

import pytest

from loadwatch.llm.divergence import check_divergence, build_language_references
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

STAT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LANGS = ["ka", "ör"] * 20
CORPUS = [prose(seed, 200, lang) for seed, lang in enumerate(LANGS)]


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_reference_stats(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    ]


def compute_reference_js_distance(p_dist, q_dist):
    pairs = [*zip(p_dist, q_dist, strict=True), *zip(q_dist, p_dist, strict=True)]
    return math.sqrt(sum(p / 2 * math.log2(2 * p / (p + q)) for p, q in pairs if p))


@pytest.fixture(scope="module")
def references(spark):
    texts = [*CORPUS, None, " ", "unlabelled words"]
    langs = [*LANGS, "ka", "blank", None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, lang=langs), "word", "count"
    )
    return build_language_references(docs, common_words=5)


def test_references_contain_most_common_words_per_language(references):
    assert [reference.lang for reference in references] == ["ka", "ör"]
    counts = Counter(tokenize(" ".join(CORPUS[1::2]).lower()))
    assert references[1].word_shares == {
        w: n / counts.total() for w, n in counts.most_common(5)
    }
    assert sum(references[1].class_shares) == pytest.approx(1)


def test_text_stats_match_reference_implementation(spark, references):
    rng, parts = Random(1), ["a ", "b ", "a\n", "#\n"]
    repetitive_texts = [
        "".join(rng.choices(parts, [9, 2, 1, 1], k=n)) for n in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x\n\n \nx\n \nx\r\n",
        prose(1, 30_000) + " " + prose(1, 50),
    ]
    actual = collect_by_doc_id(
        check_divergence(make_documents_df(spark, texts), references)
    )
    for doc_id, text in enumerate(texts):
        expected = compute_reference_stats(text)
        assert [actual[doc_id][name] for name in STAT_COLUMNS] == expected, text
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert actual[doc_id]["base_failed"] == failed
        assert not (failed and actual[doc_id]["kept"])


def test_distances_match_jensen_shannon_formula(spark, references):
    text = "Der pfung, und 12 schör! (zu) $"
    (actual,) = collect_by_doc_id(
        check_divergence(make_documents_df(spark, [text]), references)
    ).values()
    class_shares = [count / len(text) for count in (17, 6, 1, 2, 1, 1, 2, 1)]
    ref_shares = references[1].word_shares
    word_shares = [tokenize(text.lower()).count(word) / 7 for word in ref_shares]
    word_dists = [*word_shares, 1 - sum(word_shares)], [
        *ref_shares.values(),
        1 - sum(ref_shares.values()),
    ]
    assert actual["reference_lang"] == "ör"
    assert actual["word_distance"] == pytest.approx(
        compute_reference_js_distance(*word_dists)
    )
    expected = compute_reference_js_distance(class_shares, references[1].class_shares)
    assert actual["class_distance"] == pytest.approx(expected)


def test_keeps_prose_and_rejects_sufficiently_long_junk(spark, references):
    clean = [prose(seed, n, "ör") for seed, n in enumerate([20, 60, 150, 2000], 100)]
    texts = [*clean, "A! " * 3 + " ".join("BCDEFGHIJKLMNOPQRS"), *map(junk, range(4))]
    checked_df = check_divergence(make_documents_df(spark, texts), references)
    assert [
        kept for _, kept in collect_sorted_tuples(checked_df, "doc_id", "kept")
    ] == [True] * 5 + [False] * 4


def test_only_base_rules_apply_without_references(spark):
    assert build_language_references(make_documents_df(spark, [])) == []
    assert check_divergence(make_documents_df(spark, []), []).isEmpty()
    duplicates_df = with_conflicting_columns(
        make_documents_df(spark, [junk(0)] * 2, doc_id=[None] * 2), "kept", "n_words"
    )
    actual = collect_sorted_tuples(
        check_divergence(duplicates_df, []), "n_words", "class_distance", "kept"
    )
    assert actual == [(120, None, True)] * 2


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="max_languages"):
        build_language_references(
            make_documents_df(spark, "abc", lang="abc"), max_languages=2
        )


def test_rules_run_in_one_pass_without_python_udfs(spark, references, capsys):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(check_divergence(docs, references).where("kept"), capsys)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all(text") <= 2
