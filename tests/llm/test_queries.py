"""Tests that run the predefined corpus queries against the sample tables."""

import zlib

import duckdb
import pytest

from loadwatch.llm import queries
from tests.llm.made_up import collect_by_doc_id
from tests.support import assert_same_table, read_input_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def known(sample_tables):
    """Return the sample documents left-joined with their labels."""
    labels = {row["doc_id"]: row for row in read_input_rows(sample_tables, "labels")}
    docs = read_input_rows(sample_tables, "documents")
    return [
        {"quality": None, "toxic": None} | labels.get(doc["doc_id"], {}) | doc
        for doc in docs
    ]


@pytest.fixture
def result_of(spark, sample_tables, known):
    def run_query(query):
        rows_by_id = collect_by_doc_id(query(spark, sample_tables))
        assert len(rows_by_id) == len(known)
        return [doc | rows_by_id[doc["doc_id"]] for doc in known]

    return run_query


def fraction_true(flags):
    return sum(flags) / len(flags)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.distribution_divergence, queries.TEXT_STATS_SQL),
        (queries.license_scan, queries.LICENSE_FAMILY_NAMES_SQL),
    ],
    ids=["text stats", "licence names"],
)
def test_base_columns_match_reference_sql(spark, sample_tables, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(
        query(spark, sample_tables).select(expected.column_names).toArrow(), expected
    )


def test_archive_round_trips_every_page(spark, sample_tables):
    pages = read_input_rows(sample_tables, "pages")
    expected = sorted((page["page_id"], len(page["html"].encode())) for page in pages)
    listing_df = queries.page_archive(spark, sample_tables)
    assert collect_sorted_tuples(listing_df, "page_id", "payload_bytes") == expected


def test_identifies_language_of_held_out_documents(result_of):
    rows = result_of(queries.language_id)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        fraction_true(
            [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
        )
        > 0.98
    )


def test_detects_held_out_toxic_documents(result_of):
    rows = [row for row in result_of(queries.toxicity_scores) if row["held_out"]]
    assert fraction_true([row["predicted"] for row in rows if row["toxic"] == 1]) > 0.6
    assert fraction_true([row["predicted"] for row in rows if row["toxic"] == 0]) < 0.05


def test_quality_predictions_match_labels(result_of):
    rows = [
        row for row in result_of(queries.quality_grades) if row["quality"] is not None
    ]
    assert fraction_true([row["kept"] == row["quality"] for row in rows]) > 0.99


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    result_of, sample_tables
):
    items = [item["text"] for item in read_input_rows(sample_tables, "benchmark")]
    rows = result_of(queries.benchmark_contamination)
    exact_match_ids = {
        row["doc_id"] for row in rows if any(item in row["text"] for item in items)
    }
    flagged_ids = {row["doc_id"] for row in rows if row["contaminated"]}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.jaccard_join, "class_id"), (queries.backoff_perplexity, "log_score")],
)
def test_duplicate_texts_get_identical_results(result_of, query, column):
    rows = result_of(query)
    assert len({(row["text"], row[column]) for row in rows}) == len(
        {row["text"] for row in rows}
    )


def test_mix_is_one_and_a_half_times_corpus_size(result_of):
    rows = result_of(queries.source_mix)
    expected_words = 1.5 * sum(len(row["text"].split()) for row in rows)
    assert sum(row["taken"] for row in rows) == pytest.approx(expected_words, rel=0.005)
