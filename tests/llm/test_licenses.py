"""Tests for license scanning. The text surrounding each notice is synthetic."""

import math
import re
from random import Random

import pytest

from loadwatch.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate
from loadwatch.llm.licenses import compute_license_idf, scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

REFLOWED_MIT = """
 * Permission is hereby granted, free of charge, to any natural person obtaining a
 * copy of this program and associated files (the "Software"), to deal in the
 * Software without restriction, including"""


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def run_license_scan(spark, texts, templates=TEMPLATES):
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "licenses", "n_words"
    )
    rows_by_id = collect_by_doc_id(
        scan_licenses(docs, compute_license_idf(docs, templates), templates)
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_each_license_name_occurrence_is_matched_exactly_once(spark):
    rng = Random(6)
    parts = [
        "MIT ",
        "License,",
        "apache-",
        "CC\n",
        "by_",
        "GNU General Public ",
        "é",
        "K ",
    ]
    texts = [*("".join(rng.choices(parts, k=n)) for n in range(150)), *EDGE_CASE_TEXTS]
    texts.append(f"{prose(1, 40_000)} cc by")
    for text, row in zip(
        texts, run_license_scan(spark, texts, FAMILY_NAMES), strict=True
    ):
        words = tokenize(text)
        expected = [
            (start, start + len(phrase) - 1, template.label, 1.0)
            for template in FAMILY_NAMES
            for phrase in [tokenize(template.text)]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        actual = [
            (m["first_word"], m["last_word"], m["label"], m["score"])
            for m in row["licenses"]
        ]
        assert (row["n_words"], actual) == (len(words), sorted(expected))


def test_every_template_is_matched_within_surrounding_text(spark):
    texts = [
        f"{prose(n)}\n# {template.text}\n{prose(n)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for template, row in zip(TEMPLATES, run_license_scan(spark, texts), strict=True):
        template_matches = [
            match for match in row["licenses"] if match["template"] == template.name
        ]
        assert [
            (match["first_word"], match["score"]) for match in template_matches
        ] == [(120, 1.0)]


def test_reworded_notice_matches_only_with_intact_key_phrases(spark):
    scattered = (
        f"Permission is hereby granted {prose(1)} free of charge, without restriction"
    )
    texts = [
        REFLOWED_MIT,
        REFLOWED_MIT.replace("free of charge", "of charge free"),
        scattered,
    ]
    reworded_row, *unmatched_rows = run_license_scan(spark, texts)
    (match,) = reworded_row["licenses"]
    assert match["label"] == "mit" and 0.7 < match["score"] < 1
    assert [row["licenses"] for row in unmatched_rows] == [[], []]


def test_weights_are_inverse_document_frequencies(spark):
    docs = make_documents_df(
        spark, ["MIT mit license", "license", "license", None], doc_id=[None] * 4
    )
    weights = compute_license_idf(docs)
    actual = [weights[word] for word in ("license", "mit", "gnu")]
    assert actual == pytest.approx([math.log(6 / 4), math.log(6 / 2), math.log(6 / 1)])
    assert collect_sorted_tuples(scan_licenses(docs, weights), "n_words") == [
        (0,),
        (1,),
        (1,),
        (3,),
    ]


def test_accepts_empty_input_and_rejects_template_without_key_phrase(spark):
    assert run_license_scan(spark, []) == []
    with pytest.raises(ValueError, match="no key phrase"):
        run_license_scan(spark, [], [LicenseTemplate("loose", "loose", "any words")])
