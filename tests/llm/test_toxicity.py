"""Tests for the toxicity model. All texts are synthetic, with a few mild insults injected."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwatch.llm.string_kernel import Landmarks
from loadwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.made_up import (
    LONG_WORD,
    as_prose,
    make_documents_df,
    prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support import make_df, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "dimwit", "blockhead", "buffoon"]
WORDS = st.lists(st.text("abé😀", min_size=1, max_size=8), min_size=1, max_size=5)


def compute_reference_kernel(word, other):
    def extract_features(text):
        features = Counter()
        for indices in combinations(range(len(text)), 3):
            if (gaps := indices[-1] - indices[0] - 2) <= 2:
                features["".join(text[index] for index in indices)] += 0.7**gaps
        return features

    a = extract_features(f" {word} ")
    b = extract_features(f" {other} ")
    norms = np.linalg.norm(list(a.values())) * np.linalg.norm(list(b.values()))
    return (sum(a[key] * b[key] for key in a) / norms) ** 3


@settings(max_examples=30, deadline=None, database=None)
@given(WORDS, WORDS)
def test_kernel_matches_subsequence_enumeration(landmarks, words):
    actual = Landmarks(landmarks).compare(pa.array(words), np.eye(len(landmarks)))
    expected = [
        [compute_reference_kernel(word, landmark) for landmark in landmarks]
        for word in words
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_nystroem_features_reproduce_the_kernel_with_a_landmark():
    landmarks = Landmarks(["idiot", "idiom", "idiot", "riot"])
    landmark_features, other_features = landmarks.compare(
        pa.array(["idiot", "idxiot"]), landmarks.nystroem_map()
    )
    assert landmark_features @ other_features == pytest.approx(
        compute_reference_kernel("idiot", "idxiot"), abs=1e-4
    )


def insulting(seed, insults=INSULTS, n=80):
    rng = Random(seed)
    words = generate_words(rng, n)
    for _ in range(3):
        words.insert(rng.randrange(n), rng.choice(insults))
    return as_prose(words)


@pytest.fixture(scope="module")
def model(spark):
    sizes = [8, 40, 80, 300, 900]
    texts = [(prose if n % 4 else insulting)(n, n=sizes[n % 5]) for n in range(400)]
    labels = [*((n, int(n % 4 == 0)) for n in range(403)), (0, 1), (1, None), (None, 1)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, None, ""]), "label", "toxic", "margin"
    )
    return fit_toxicity_model(
        docs, make_df(spark, LABEL_SCHEMA, labels), n_landmarks=48
    )


def scores(spark, model, texts):
    scored_df = score_toxicity(make_documents_df(spark, texts), model)
    return [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]


def test_separates_held_out_clean_and_toxic_texts(spark, model):
    seeds = range(1000, 1030)
    actual = scores(spark, model, [*map(prose, seeds), *map(insulting, seeds)])
    assert max(actual[:30]) < 0.3 < min(actual[30:])


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "I.D.I.O.T",
        "i d i o t",
        "dim*wit",
        "blocckhead",
        "buffqoon",
        "blokhead",
    ]
    assert (
        min(scores(spark, model, [insulting(7, [word]) for word in obfuscated_insults]))
        > 0.3
    )


def test_finds_most_toxic_sentence_at_end_of_long_text(spark, model):
    text = f"{prose(1, 30_000)}\nKa idiot, dimwit buffoon!"
    docs = make_documents_df(spark, [text] * 2, doc_id=[None] * 2)
    actual = collect_sorted_tuples(
        score_toxicity(with_conflicting_columns(docs, "score"), model),
        "worst_sentence",
        "score",
    )
    assert [(sentence, score > 0.3) for sentence, score in actual] == [
        ("ka idiot dimwit buffoon", True)
    ] * 2


def test_repeating_a_benign_near_match_does_not_increase_score(spark, model):
    docs = make_documents_df(spark, ["ka riot", "ka " + "riot " * 25])
    once, repeated = collect_sorted_tuples(
        score_toxicity(docs, model), "doc_id", "margin", "score"
    )
    assert repeated[1:] == pytest.approx(once[1:]) and repeated[2] < 0.3


def test_texts_without_words_score_zero(spark, model):
    *no_words, long_word = scores(spark, model, [None, "", "\n", "12 + 34", LONG_WORD])
    assert no_words == [0.0] * 4 and 0 <= long_word < 0.3
    assert scores(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_model_without_positive_labels_scores_zero(spark, labels):
    model = fit_toxicity_model(
        make_documents_df(spark, [prose(0)]),
        make_df(spark, LABEL_SCHEMA, labels),
        passes=1,
    )
    assert scores(spark, model, [insulting(0), None]) == [0.0, 0.0]
