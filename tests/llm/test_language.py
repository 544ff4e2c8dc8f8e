from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwatch.llm.language import fit_language_model, identify_language
from loadwatch.llm.pieces import Lattice, Vocabulary
from tests.llm.made_up import (
    LANGUAGES,
    LONG_WORD,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

SMALL_VOCABULARY = Vocabulary(
    [b" a", b"ab", b"aba", b"ba", b" ab", "é".encode(), "bé".encode(), b"a ", b"  "]
)
PIECE_PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(SMALL_VOCABULARY)))


def enumerate_segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in SMALL_VOCABULARY.pieces:
            for rest in enumerate_segmentations(data[end:]):
                yield [SMALL_VOCABULARY.pieces.index(data[:end]), *rest]


@settings(max_examples=30, deadline=None, database=None)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=4))
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(pa.array(words), SMALL_VOCABULARY)
    likelihoods = []
    counts = Counter()
    for frequency, word in enumerate(words, 1):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        likelihoods.append(
            sum(
                PIECE_PROBABILITIES[segmentation].prod()
                for segmentation in segmentations
            )
        )
        for segmentation in segmentations:
            for piece in segmentation:
                counts[piece] += (
                    frequency
                    * PIECE_PROBABILITIES[segmentation].prod()
                    / likelihoods[-1]
                )
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(PIECE_PROBABILITIES)), np.log(likelihoods)
    )
    lattice_counts = lattice.expected_counts(
        np.log(PIECE_PROBABILITIES), np.arange(len(words)) + 1
    )
    np.testing.assert_allclose(
        lattice_counts, [counts[piece] for piece in range(len(SMALL_VOCABULARY))]
    )


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    langs = list(LANGUAGES) * 30
    texts = [
        *(prose(seed, 60, lang) for seed, lang in enumerate(langs)),
        None,
        "1 2",
        prose(0),
    ]
    docs = make_documents_df(spark, texts, lang=[*langs, "ka", "digits", None])
    return fit_language_model(
        with_conflicting_columns(docs, "language", "word"), vocabulary, 20
    )


def collect_predictions(docs, model):
    predictions_df = identify_language(docs, model)
    return [
        row[1:]
        for row in collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    ]


def test_identifies_language_of_held_out_texts_of_any_length(spark, model):
    cases = [(lang, n) for lang in LANGUAGES for n in (3, 8, 40, 20_000)]
    predictions = collect_predictions(
        make_documents_df(spark, [prose(1000 + n, n, lang) for lang, n in cases]), model
    )
    assert [lang for lang, _ in predictions] == [lang for lang, _ in cases]
    assert all(0.9 < score <= 1 for _, score in predictions)
    assert model.languages == sorted(LANGUAGES)


def test_prediction_uses_full_text_not_prefix(spark, model):
    text = f"{prose(1, 2000, 'ör')} {prose(2, 9000, 'ka')}"
    assert collect_predictions(make_documents_df(spark, [text]), model) == [("ka", 1.0)]


def test_texts_without_letters_are_undetermined_and_unseen_languages_score_low(
    spark, model
):
    texts = [None, "", " \n", "12 + 34 😀", "ฉันกำลังเรียนภาษาไทยอยู่", LONG_WORD]
    *no_letters, unseen_language, long_word = collect_predictions(
        make_documents_df(spark, texts), model
    )
    assert no_letters == [("und", 0.0)] * 4
    assert all(
        lang in LANGUAGES and score < 0.01
        for lang, score in (unseen_language, long_word)
    )


def test_duplicate_rows_score_equally_and_conflicting_columns_are_replaced(
    spark, model
):
    docs = with_conflicting_columns(
        make_documents_df(spark, [prose(5)] * 2, doc_id=[None] * 2),
        "score",
        "lang_pred",
    )
    assert collect_predictions(docs, model) == [("ka", 1.0)] * 2
    assert collect_predictions(make_documents_df(spark, []), model) == []


def test_ties_resolve_to_first_language_in_sort_order(spark):
    duplicates_df = make_documents_df(spark, ["aba ab ba"] * 2, lang=["y", "x"])
    predictions = collect_predictions(
        duplicates_df, fit_language_model(duplicates_df, SMALL_VOCABULARY, iterations=1)
    )
    assert predictions == [("x", pytest.approx(0.5))] * 2


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(
        make_documents_df(spark, []), SMALL_VOCABULARY, iterations=1
    )
    assert collect_predictions(make_documents_df(spark, ["aba"]), model) == [
        ("und", 0.0)
    ]
