"""Test helpers for building small DataFrames and streams and comparing results."""

import json
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwatch.functions.times import utc
from loadwatch.schemas import LOAD_TABLE, ROW_COUNT
from loadwatch.sources.catalog import INPUT_TABLES
from loadwatch.sources.tables import Table
from loadwatch.streaming.triggers import AVAILABLE_NOW

START_TIME = utc(2024, 3, 1)


def timestamp_at(minutes=0.0, **timedelta_kwargs):
    """Return the timestamp at the given offset from `START_TIME`."""
    return START_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(struct.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def load(
    row_id, count=100, status="success", table="orders", time=START_TIME, **fields
):
    """Build a row for the load table."""
    return {
        "row_id": row_id,
        "micro_batch_id": 0,
        "ingested_at": time,
        "batch_id": f"{row_id:06}",
        "table_name": table,
        "process_status": status,
        ROW_COUNT: count,
        **fields,
    }


def make_loads_df(spark, rows):
    return make_df(spark, LOAD_TABLE, rows)


def make_message(offset, payload, time=START_TIME, partition=0):
    """Build a topic message row. A dict payload is serialized as JSON."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    return (
        partition,
        offset,
        time,
        payload.encode() if isinstance(payload, str) else payload,
    )


def records(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df, column):
    return [value for (value,) in collect_sorted_tuples(df, column)]


def read_input_rows(data_dir, name):
    """Read an input table's rows without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring order and floating-point rounding error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _normalize_table(table):
    columns = {}
    for name in sorted(table.column_names):
        column = table[name]
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif name == "payload":
            column = pa.array(
                [json.dumps(json.loads(p)) for p in column.to_pylist()], pa.string()
            )
        columns[name] = column
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])


class StreamingJobHarness:
    """Test harness that feeds rows to a streaming job, restarting it for each input batch."""

    def __init__(self, spark, storage, schema, start):
        self._spark = spark
        self._schema = schema
        self._start = start
        self._feed = storage.table("feed")
        self.checkpoint = storage.checkpoint("trial")

    def deliver(self, rows):
        self._feed.append(make_df(self._spark, self._schema, rows).coalesce(1))
        self.restart()

    def restart(self):
        stream = self._feed.follow(self._spark, self._schema)
        queries = self._start(stream, checkpoint=self.checkpoint, trigger=AVAILABLE_NOW)
        for query in queries.values() if isinstance(queries, dict) else [queries]:
            query.awaitTermination()

    def repeat_last_trigger(self):
        delete_last_commit(self.checkpoint)
        self.restart()


def count_rows_written(action, root_dir):
    """Run `action` and count the rows in the Parquet files it adds under `root_dir`."""
    existing_files = set(Path(root_dir).rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(p).num_rows
        for p in set(Path(root_dir).rglob("*.parquet")) - existing_files
    )


def fail_next_partition_swap(monkeypatch):
    """Make the next partition swap fail between deleting the old data and writing the new data."""

    def delete_partitions_and_fail(table, df, partition, *_):
        monkeypatch.undo()
        for (value,) in df.selectExpr(f"string({partition})").distinct().collect():
            for path in Path(table.path, f"{partition}={value}").glob("*.parquet"):
                path.unlink()
        raise OSError("the application died")

    monkeypatch.setattr(Table, "replace_partitions", delete_partitions_and_fail)


def delete_last_commit(checkpoint):
    """Delete each query's last commit to simulate a crash between a trigger's writes and commit."""
    for commits_dir in Path(checkpoint).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
