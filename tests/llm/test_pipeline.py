from pathlib import Path

import pytest

import corpus_pipeline
from loadwatch.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.made_up import make_documents_df, junk, prose, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples, values

BENCHMARK_ITEM = prose(500, 30)
CLEAN = [prose(n, 100) for n in range(60)]
JUNK = [junk(n) for n in range(100, 124)]
FOREIGN_LANGUAGE_TEXT = " ".join(
    f"Ψυχρό{n} ζέφυρος φθίνει βαθμιαία ξημερώνοντας ήσυχα." for n in "αβγδεζηθ"
)
# Pairs of (injected text, stage expected to drop it).
INJECTED_CASES = [
    (junk(200), "quality_classifier"),
    (None, "quality_classifier"),
    ("", "quality_classifier"),
    (FOREIGN_LANGUAGE_TEXT, "language_id"),
    (CLEAN[1], "jaccard_join"),
    (CLEAN[2] + " Nanoko.", "jaccard_join"),
    (f"{prose(201)} {BENCHMARK_ITEM}", "benchmark_decontamination"),
]
FIRST_INJECTED_ID = len(CLEAN) + len(JUNK)


@pytest.fixture(scope="module")
def data_folder(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    texts = [*CLEAN, *JUNK, *dict(INJECTED_CASES), CLEAN[3]]
    ids = [*range(len(texts) - 1), 3]
    langs = [
        None if text in (CLEAN[0], FOREIGN_LANGUAGE_TEXT) else "ka" for text in texts
    ]
    sources = [["a", "b", None][n % 3] for n in ids]
    docs = make_documents_df(spark, texts, doc_id=ids, lang=langs, source=sources)
    labels = [(n, int(n < len(CLEAN)), None) for n in range(10, FIRST_INJECTED_ID)]
    tables = {
        "documents": with_conflicting_columns(
            docs, "kept", "score", "class_id", "item_id", "copy"
        ),
        "labels": make_df(
            spark, "doc_id bigint, quality int, toxic int", [*labels, (0, None, 1)]
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (2, None)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, data_folder):
    mix = corpus_pipeline.run(spark, data_folder)
    output_dir = Path(mix.inputFiles()[0].removeprefix("file:")).parents[1]
    remaining = {
        FIRST_INJECTED_ID + n: stage for n, (_, stage) in enumerate(INJECTED_CASES)
    }
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(output_dir / name))
        remaining = {
            doc_id: stage for doc_id, stage in remaining.items() if stage != name
        }
        assert stage_df.columns == DOCUMENT_COLUMNS
        assert set(values(stage_df, "doc_id")) == {*range(len(CLEAN)), *remaining}, name
    assert stage_df.count() == len(CLEAN)
    # Weights of 3, 1 and 2 would give 45, 15 and 30 documents, but each source is capped at 40.
    counts = dict(collect_sorted_tuples(mix.groupBy("source").count()))
    assert counts == {"a": 40, "b": 17, None: 33}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, data_folder, name, stage):
    output = stage(spark, make_documents_df(spark, []), data_folder)
    assert output.isEmpty() and output.columns[:5] == DOCUMENT_COLUMNS, name
