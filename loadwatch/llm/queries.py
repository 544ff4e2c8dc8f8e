"""Queries that run each corpus operator on the full tables in a data directory."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.functions.times import utc
from loadwatch.llm.archive import Archive, resolve_revisits
from loadwatch.llm.backoff import compute_leave_one_out_scores
from loadwatch.llm.contamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from loadwatch.llm.corpus import add_quality_grades, read_table, build_standard_mix
from loadwatch.llm.divergence import check_divergence, build_language_references
from loadwatch.llm.jaccard import cluster_near_duplicates
from loadwatch.llm.language import fit_language_model, identify_language
from loadwatch.llm.license_templates import FAMILY_NAMES
from loadwatch.llm.licenses import compute_license_idf, scan_licenses
from loadwatch.llm.pieces import Vocabulary
from loadwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from loadwatch.llm.warc import (
    read_warc,
    build_response_records,
    get_warc_field,
    write_warc,
)
from loadwatch.session import get_checkpoint_dir

# WARC records require a timestamp, but the pages table has none.
FETCHED_AT = utc(2024, 1, 1)
TOXICITY_THRESHOLD = 0.3


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages in a content-addressed archive, export it to WARC and list the records."""
    archive_dir = f"{get_checkpoint_dir(spark)}/page-archive-{uuid.uuid4().hex}"
    archive = Archive(spark, archive_dir)
    archive.store(
        build_response_records(read_table(spark, data_dir, "pages"), FETCHED_AT)
    )
    files = write_warc(archive.records_with_revisits(), f"{archive_dir}/warc")
    listing = resolve_revisits(read_warc(files), get_warc_field("Page-ID").cast("long"))
    return listing.withColumnRenamed("key", "page_id")


def distribution_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or too far from their language's distribution."""
    docs = read_table(spark, data_dir, "documents")
    checked = check_divergence(
        docs.select("doc_id", "text"), build_language_references(docs)
    )
    return checked.drop("text")


TEXT_STATS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
        FROM placed
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE len(eight) = 8
        QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT word) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_is_held_out()), Vocabulary.read())
    predicted = identify_language(docs, model)
    return predicted.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the size of the corpus."""
    return build_standard_mix(read_table(spark, data_dir, "documents"))


def backoff_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity using leave-one-out trigram counts."""
    return compute_leave_one_out_scores(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "margin"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents contain a benchmark item, allowing edits to up to 20% of its words."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return build_contamination_report(docs, matches)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and its probability of being graded above junk."""
    docs = add_quality_grades(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return docs.select("doc_id", "expected_grade", "tail_probability", "kept")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses each document names or quotes. Base columns cover family-name matches only."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_licenses(docs.select("doc_id", "text"), compute_license_idf(docs))
    family_names = [template.name for template in FAMILY_NAMES]
    base_matches = F.filter(
        "licenses", lambda match: match["template"].isin(family_names)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


LICENSE_FAMILY_NAMES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
    ), onward AS (
        SELECT doc_id, place, string_agg(word || ' ', '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four
        FROM placed
    ), families (phrase, label) AS (
        VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
            ('cc by ', 'cc-by'), ('mit license ', 'mit')
    ), found AS (
        SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
            string_agg(DISTINCT label, ',' ORDER BY label) AS labels
        FROM onward JOIN families ON starts_with(four, phrase) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
        coalesce(labels, '') AS base_labels
    FROM texts LEFT JOIN found USING (doc_id)
"""


def _is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 25% split held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")
