import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwatch.llm import cube
from loadwatch.llm.corpus import build_standard_mix
from loadwatch.llm.mixing import (
    sample_balanced_mix,
    repeat_documents,
    compute_source_targets,
)
from tests.llm.made_up import make_documents_df, with_conflicting_columns
from tests.support import make_df, group_rows, records, collect_sorted_tuples

SIZES = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight int"
UNITS = st.lists(
    st.tuples(st.integers(0, 10**6), st.floats(0, 1)), min_size=1, max_size=40
)


@settings(deadline=None, database=None)
@given(UNITS)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(units):
    sizes, inclusion_probs = np.array(sorted(units, reverse=True), float).T
    updated_probs = cube.run_flight_phase(
        inclusion_probs, sizes, np.random.default_rng(0)
    )
    assert ((updated_probs >= 0) & (updated_probs <= 1)).all() and len(
        cube.find_fractional_indices(updated_probs)
    ) <= 2
    assert updated_probs.sum() == pytest.approx(inclusion_probs.sum(), abs=1e-6)
    assert updated_probs @ sizes == pytest.approx(inclusion_probs @ sizes, abs=0.1)


def test_flight_phase_preserves_inclusion_probabilities():
    sizes = np.array([900.0, 50, 40, 40, 9, 3, 1, 0])
    inclusion_probs = np.linspace(0.15, 0.85, 8)
    trials = [
        cube.run_flight_phase(inclusion_probs, sizes, np.random.default_rng(seed))
        for seed in range(1000)
    ]
    np.testing.assert_allclose(np.mean(trials, axis=0), inclusion_probs, atol=0.05)


def compute_reference_targets(sizes, weights, budget):
    targets, active_weights = {}, dict(weights)
    while True:
        remaining = budget - sum(targets.values())
        shares = {
            source: remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del active_weights[source]


@pytest.mark.parametrize("share", [0.1, 1.5, 3])
def test_excess_is_redistributed_until_no_target_exceeds_cap(spark, share):
    sizes = {"a": 10, "b": 60, "c": 60, "d": 1000, "empty": 0, None: 300}
    weights = {"a": 3, "b": 1, "c": 1, "d": 2, "empty": 3, None: 1}
    sizes_df = make_df(
        spark, SIZES, [(0, *pair) for pair in (*sizes.items(), ("unweighted", 70))]
    )
    targets_df = compute_source_targets(
        sizes_df, make_df(spark, WEIGHTS, weights.items()), share, 2
    )
    expected = compute_reference_targets(sizes, weights, share * 1500) | {
        "unweighted": 0
    }
    assert dict(collect_sorted_tuples(targets_df, "source", "target")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("n_docs", "cell_docs"), [(900, 2048), (12_000, 100)])
def test_single_cell_and_multilevel_sampling_meet_source_targets(
    spark, n_docs, cell_docs
):
    lengths = np.random.default_rng(1).lognormal(5, 1, n_docs).astype(int).tolist()
    rows = [
        (n, ["hot", "hot", "b", None][n % 4], length)
        for n, length in enumerate(lengths)
    ]
    weights_df = make_df(spark, WEIGHTS, [("hot", 2), ("b", 3), (None, 1)])
    mix = sample_balanced_mix(
        make_df(spark, SIZES, rows), weights_df, 0.9, cell_docs=cell_docs
    )
    for source_rows in group_rows(records(mix), "source").values():
        epochs = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert {row["copies"] for row in source_rows} == {
            np.floor(epochs),
            np.ceil(epochs),
        }
        assert sum(row["copies"] for row in source_rows) == pytest.approx(
            epochs * len(source_rows), abs=2
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.005
        )
    shuffled_df = make_df(spark, SIZES, rows[::-1]).repartition(5)
    assert collect_sorted_tuples(
        sample_balanced_mix(shuffled_df, weights_df, 0.9, cell_docs=cell_docs)
    ) == collect_sorted_tuples(mix)


def test_target_error_is_at_most_half_the_size_of_an_oversized_document(spark):
    sizes = make_df(spark, SIZES, [(n, "a", 10 if n else 5000) for n in range(100)])
    mix = sample_balanced_mix(
        sizes, make_df(spark, WEIGHTS, [("a", 1)]), 0.7, cell_docs=16
    )
    assert sum(row["taken"] for row in records(mix)) == pytest.approx(
        0.7 * 5990, abs=2500
    )


def test_standard_mix_assigns_weights_in_code_point_order_with_nulls_last(spark):
    texts = [*["one\ttwo  three\n"] * 8, None, ""]
    sources = ["a", "a", "Z", "Z", "é", "é", None, None, "é", "é"]
    docs = make_documents_df(
        spark, texts, source=sources, doc_id=[0, 1, 2, 2, 4, 5, None, 7, 8, 9]
    )
    docs = with_conflicting_columns(docs, "size", "target", "copy", "row")
    mix = build_standard_mix(docs)
    assert dict(collect_sorted_tuples(mix, "source", "target")) == {
        "Z": 12,
        "a": 4,
        "é": 8,
        None: 12,
    }
    assert [size for _, size in collect_sorted_tuples(mix, "doc_id", "size")] == [
        3
    ] * 8 + [0, 0]
    repeated = collect_sorted_tuples(repeat_documents(docs, mix), "doc_id", "copy")
    assert len(repeated) == sum(row["copies"] for row in records(mix))
    assert [copy for doc_id, copy in repeated if doc_id in (None, 2)] == [
        1,
        2,
        1,
        2,
        3,
        4,
    ]


def test_empty_input_returns_empty_mix(spark):
    assert build_standard_mix(make_documents_df(spark, [])).isEmpty()
