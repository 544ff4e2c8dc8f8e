import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from loadwatch.session import materialize, get_checkpoint_dir
from loadwatch.sources.csv_reports import read_csv_report, write_csv_report
from loadwatch.sources.replay import Replay
from loadwatch.sources.tables import Storage, Table
from tests.support import (
    fail_next_partition_swap,
    make_df,
    collect_sorted_tuples,
    values,
)


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_append_once_is_idempotent_and_supports_schema_evolution(spark, storage):
    log = storage.table("log")
    log.append_once(make_df(spark, "id int", [(1,)]), "job", 0)
    initial_files = list_data_files(log)
    for _ in range(2):
        log.append_once(make_df(spark, "id int, note string", [(2, "")]), "job", 1)
    assert collect_sorted_tuples(log.read(spark)) == [(1, None), (2, "")]
    assert initial_files < list_data_files(log)


def test_failed_append_commits_no_rows_and_can_be_retried(spark, storage):
    log = storage.table("log")
    ids = spark.range(4, numPartitions=4)
    with pytest.raises((PySparkException, Py4JJavaError)):
        log.append_once(ids.filter("assert_true(id < 3) IS NULL"), "job")
    assert log.read_or_empty(spark, "id bigint").isEmpty()
    log.append_once(ids, "job")
    assert values(log.read(spark), "id") == [0, 1, 2, 3]


def test_merge_upserts_newer_versions_and_skips_unaffected_partitions(spark, storage):
    table = storage.table("keyed")
    schema = "key string, version int, text string, part int"

    def merge(*rows):
        table.merge(make_df(spark, schema, rows), ["key"], "part", "version")

    merge(("a", 1, "old", 1), ("b", 2, "old", None), (None, 1, "old", None))
    unaffected_files = {
        path for path in list_data_files(table) if path.parent.name == "part=1"
    }
    merge(("b", 2, "repeat", None), (None, 2, "new", None), ("c", 1, "new", 2))
    merge()
    stored = dict(collect_sorted_tuples(table.read(spark, schema), "key", "text"))
    assert stored == {"a": "old", "b": "old", None: "new", "c": "new"}
    assert unaffected_files and unaffected_files < list_data_files(table)


def test_merge_retry_after_failed_partition_swap_loses_no_data(
    spark, storage, monkeypatch
):
    table = storage.table("sums")
    schema = "key string, version int, total int, part int"

    def merge(*rows):
        updates = make_df(spark, schema, rows)
        table.merge(
            updates,
            ["key"],
            "part",
            "version",
            lambda a, b: {"total": a.total + b.total},
        )

    merge(("a", 1, 10, 1), ("b", 1, 20, 1))
    fail_next_partition_swap(monkeypatch)
    with pytest.raises(OSError):
        merge(("a", 2, 5, 1))
    assert table.read(spark, schema).isEmpty()
    merge(("a", 2, 5, 1))
    assert collect_sorted_tuples(table.read(spark), "key", "total") == [
        ("a", 15),
        ("b", 20),
    ]


def test_merge_stages_only_overwritten_partitions(spark, storage, monkeypatch):
    table = storage.table("sums")
    schema = "key string, version int, total int, part int"

    def merge(*rows):
        updates = make_df(spark, schema, rows)
        table.merge(
            updates,
            ["key"],
            "part",
            "version",
            lambda a, b: {"total": a.total + b.total},
        )

    merge(("a", 1, 10, 1), ("b", 1, 20, 1))
    second_batch = [("a", 2, 5, 1), ("c", 2, 30, 2), ("d", 2, 40, None)]
    fail_next_partition_swap(monkeypatch)
    with pytest.raises(OSError):
        merge(*second_batch)
    assert values(spark.read.parquet(f"{table.path}/_pending/rows"), "key") == [
        "a",
        "b",
    ]
    for _ in range(2):
        merge(*second_batch)
        stored = collect_sorted_tuples(table.read(spark, schema), "key", "total")
        assert stored == [("a", 15), ("b", 20), ("c", 30), ("d", 40)]


@pytest.mark.parametrize(
    "parts",
    [
        "NULL, 'a/b', 'x=1', '50%', '%2F', 'two words', '12:00'",
        "NULL, DATE '0001-01-01', DATE '1582-10-10', DATE '9999-12-31'",
    ],
)
def test_merge_preserves_rows_with_edge_case_partition_values(spark, storage, parts):
    table = storage.table("keyed")
    df = spark.sql(f"SELECT explode(array({parts})) AS part")
    first, second = (
        df.selectExpr(f"{n} AS key", f"{n} AS version", "part") for n in (1, 2)
    )
    for updates in (first, second):
        table.merge(updates, ["key"], "part", "version")
    stored = table.read(spark, first.schema)
    exprs = ("key", "string(part)")
    assert collect_sorted_tuples(stored.selectExpr(*exprs)) == collect_sorted_tuples(
        first.union(second).selectExpr(*exprs)
    )


def test_deleting_keys_rewrites_only_batches_containing_them(spark, tmp_path):
    table = Table(str(tmp_path / "some log"))
    table.put(make_df(spark, "id int", [(9,)]), "untouched")
    unaffected_files = list_data_files(table)
    table.put(
        make_df(spark, "id int, note string", [(1, "goes"), (2, "stays")]), "mixed"
    )
    table.put(make_df(spark, "id int", [(7,)]), "emptied")
    table.put(make_df(spark, "id int", [(None,)]), "emptied")
    table.withdraw(make_df(spark, "id int", [(1,), (None,), (5,)]))
    assert collect_sorted_tuples(table.read(spark)) == [(2, "stays"), (9, None)]
    assert unaffected_files < list_data_files(table)


def test_table_supports_orc_format(spark, tmp_path):
    table = Storage(str(tmp_path), "orc").table("log")
    table.append(spark.range(2))
    assert values(table.read(spark), "id") == [0, 1]


def test_missing_table_or_location_raises_descriptive_error(spark, storage):
    with pytest.raises(FileNotFoundError, match="start the job that writes it"):
        storage.table("absent").follow(spark, "id int")
    for cls in (Table, Storage):
        with pytest.raises(ValueError, match="storage location"):
            cls("")


def test_csv_report_round_trips_with_spark_and_stdlib_readers(spark, storage):
    texts = [
        'a "b", c',
        '"',
        '""',
        "\\",
        '\\"',
        " x ",
        "\t",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "😀",
    ]
    rows = [
        (text, str(i))
        for i, text in enumerate([*texts, "null", "\\N", "a\0b", "x" * 100_000])
    ]
    report = make_df(spark, "text string, id string", rows)
    path = storage.path("report")
    write_csv_report(report, path)
    assert collect_sorted_tuples(read_csv_report(spark, path, report.schema)) == sorted(
        rows
    )

    parsed = []
    for part_path in Path(path).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            parsed += [(row["text"], row["id"]) for row in csv.DictReader(csv_file)]
    assert sorted(parsed) == sorted(rows)


def test_replay_delivers_rows_exactly_once_in_order_and_cleans_up(spark):
    replay = Replay(
        make_df(spark, "n int", [(9,), (0,), (1,), (9,)]), "n", instalments=3
    )
    delivered = [values(replay.feed.read(spark, "n int"), "n") for _ in replay]
    assert delivered == [[0, 1], [0, 1], [0, 1, 9, 9]]
    assert not replay.feed.exists(spark)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/rdd-*"))
    materialized = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_paths
        and materialized.count() == 3
    )
    assert Path(Storage.scratch(spark, "trial").root).parent == checkpoint_dir


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
