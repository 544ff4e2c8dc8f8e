import numpy as np
import pytest

from loadwatch.llm.optimize import minimize
from loadwatch.llm.quality import fit_quality_model, score_quality
from loadwatch.llm.samples import sample_labelled_texts
from tests.llm.made_up import (
    LONG_WORD,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

RATING_SCHEMA = "doc_id bigint, grade int"
GRADES = [1, 2, 5]


def of_grade(seed):
    """Return junk, a half-junk mix or clean prose, depending on `seed % 3`."""
    return [junk(seed), f"{junk(seed, 60)} {prose(seed, 60)}", prose(seed)][seed % 3]


def collect_quality_grades(docs, model, min_grade=2):
    columns = ["doc_id", "expected_grade", "tail_probability", "kept"]
    return [
        row[1:]
        for row in collect_sorted_tuples(
            score_quality(docs, model, min_grade), *columns
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*map(of_grade, range(300)), None]), "grade", "label"
    )
    ratings = [*((n, GRADES[n % 3]) for n in range(302)), (0, 1), (1, None), (None, 5)]
    return fit_quality_model(docs, make_df(spark, RATING_SCHEMA, ratings))


def test_predicts_grades_of_held_out_texts(spark, model):
    docs = make_documents_df(spark, list(map(of_grade, range(900, 960))))
    results = collect_quality_grades(docs, model)
    strict_results = collect_quality_grades(docs, model, min_grade=5)
    np.testing.assert_allclose(
        [grade for grade, _, _ in results], GRADES * 20, atol=0.45
    )
    assert [kept for _, _, kept in results] == [False, True, True] * 20
    assert [kept for _, _, kept in strict_results] == [False, False, True] * 20
    for (grade, prob_above_one, _), (_, prob_above_two, _) in zip(
        results, strict_results, strict=True
    ):
        assert grade == pytest.approx(1 + prob_above_one + 3 * prob_above_two)
    assert model.thresholds[0] < model.thresholds[1]


def test_long_texts_are_graded_by_content_and_blank_texts_are_rejected(spark, model):
    texts = [None, "", " \n", prose(1, 40_000), junk(1, 40_000), LONG_WORD]
    *no_words, long_prose, long_junk, long_word = collect_quality_grades(
        make_documents_df(spark, texts), model
    )
    assert no_words == [(None, 0.0, False)] * 3
    assert long_prose[2] and not long_junk[2] and 1 <= long_word[0] <= 5
    assert collect_quality_grades(make_documents_df(spark, []), model) == []


def test_duplicate_rows_score_equally_and_conflicting_columns_are_replaced(
    spark, model
):
    docs = make_documents_df(spark, [prose(1)] * 2, doc_id=[None] * 2)
    first, second = collect_quality_grades(
        with_conflicting_columns(docs, "expected_grade", "kept"), model
    )
    assert first == second and first[2] is True


@pytest.mark.parametrize(
    ("ratings", "verdict"), [([], (None, 1.0, True)), ([(0, 1)], (1.0, 0.0, False))]
)
def test_fewer_than_two_grades_give_a_constant_model(spark, ratings, verdict):
    docs = make_documents_df(spark, [prose(1), junk(1)])
    assert (
        collect_quality_grades(
            docs, fit_quality_model(docs, make_df(spark, RATING_SCHEMA, ratings))
        )
        == [verdict] * 2
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS label"
    )
    sample = collect_sorted_tuples(sample_labelled_texts(docs, docs, 40))
    assert len(sample) == 40
    assert (
        collect_sorted_tuples(
            sample_labelled_texts(docs.repartition(3), docs.repartition(7), 40)
        )
        == sample
    )


def test_optimizer_solves_least_squares():
    inputs, targets = np.split(
        np.random.default_rng(0).normal(size=(30, 6)), [5], axis=1
    )

    def objective(weights):
        residuals = inputs @ weights - targets[:, 0]
        return residuals @ residuals, 2 * residuals @ inputs

    expected = np.linalg.lstsq(inputs, targets[:, 0])[0]
    np.testing.assert_allclose(minimize(objective, np.zeros(5)), expected, atol=1e-4)
