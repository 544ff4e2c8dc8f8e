"""Decode, validate and encode load record messages, and derive their timestamps and keys."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwatch.functions import payloads
from loadwatch.functions.evaluation import prevent_pushdown
from loadwatch.functions.loads import (
    batch_id_counter,
    batch_id_time,
    has_content,
    make_batch_id,
    make_run_id,
)
from loadwatch.functions.stats import null_as_false
from loadwatch.functions.times import (
    format_wire_time,
    interval_index,
    interval_start,
    parse_wire_time,
    shift_time,
    utc_date,
    whole_seconds_between,
)
from loadwatch.operators.ordered import SlicedWindow
from loadwatch.schemas import BY_MICRO_BATCH, LOAD_RECORD, MESSAGE_KEY, ROW_COUNT

MICRO_BATCH_LENGTH = timedelta(seconds=30)

# Maps each wire-format timestamp field to its parsed timestamp column.
TIMESTAMP_COLUMN_MAP = {
    "table_timestamp": "table_time",
    "load_timestamp": "load_time",
    "batch_start_timestamp": "start_time",
    "batch_end_timestamp": "end_time",
}


def decode_json(
    messages: DataFrame, schema: StructType = LOAD_RECORD, payload_col: str = "payload"
) -> DataFrame:
    """Parse the JSON payload into a `record` struct column without dropping any messages.

    A field that cannot be converted to its schema type becomes null without affecting the others.
    A payload that is not a JSON object produces a record with all fields null.
    """
    parsed = _with_json_object(messages, payload_col, schema.names)
    return parsed.withColumn(
        "record", _record_struct(schema, payloads.lenient_value)
    ).drop("_object")


def flatten_payload(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten `record` into top-level columns and drop all message metadata except `keep`."""
    return decoded.select(*keep, "record.*")


def load_record_rules() -> dict[str, Column]:
    """Return the rejection rules for a correctly typed load record, in evaluation order."""
    return {
        "missing_id": F.coalesce("record.batch_id", F.lit("")) == "",
        "negative_count": F.col(f"record.{ROW_COUNT}") < 0,
    }


def validate_payload(
    messages: DataFrame,
    schema: StructType = LOAD_RECORD,
    rules: Mapping[str, Column] | None = None,
    payload_col: str = "payload",
    convert: payloads.Converter = payloads.strict_value,
) -> DataFrame:
    """Add `record` and `reject_reason`, which is null for valid messages.

    The reason is the first failed check: 'empty', 'malformed', 'wrong_type', then the keys of
    `rules`, which are rejection conditions on `record`. Missing and unknown fields are allowed.
    """
    json_object = F.col("_object")
    record = F.col("record")
    type_mismatches = [
        payloads.get_json_field(json_object, name).isNotNull() & record[name].isNull()
        for name in schema.names
    ]
    reason = (
        F.when(
            ~null_as_false(F.col(payload_col).cast("string").rlike(r"[^ \t\r\n]")),
            "empty",
        )
        .when(json_object.isNull(), "malformed")
        .when(reduce(or_, type_mismatches), "wrong_type")
    )
    for name, is_violated in (load_record_rules() if rules is None else rules).items():
        reason = reason.when(is_violated, name)
    return (
        _with_json_object(messages, payload_col, schema.names)
        .withColumn("record", _record_struct(schema, convert))
        .withColumn("reject_reason", reason)
        .drop("_object")
    )


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Revalidate rejected messages, coercing values that only have the wrong JSON type.

    The result follows `schemas.REPAIRS`. Messages that are still invalid have null record fields.
    """
    with_first_reason = quarantined.withColumnRenamed("reject_reason", "first_reason")
    revalidated = validate_payload(
        with_first_reason, convert=payloads.repaired_value
    ).select(
        *MESSAGE_KEY,
        F.col("first_reason").alias("reject_reason"),
        F.col("reject_reason").alias("remaining_reason"),
        F.when(F.isnull("reject_reason"), F.col("record")).alias("record"),
    )
    return flatten_payload(revalidated, revalidated.columns[:-1])


def daily_message_quality(messages: DataFrame) -> DataFrame:
    """Return message counts and shares per UTC day and `outcome` ('accepted' or a reject reason).

    Each row also includes the partition and offset of an example message for debugging.
    """
    outcome = F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")
    per_partition = (
        validate_payload(messages)
        .groupBy(
            utc_date("broker_time").alias("message_date"), outcome, "topic_partition"
        )
        .agg(F.count("*").alias("messages"), F.min("log_offset").alias("log_offset"))
    )
    outcomes = per_partition.groupBy("message_date", "outcome").agg(
        F.sum("messages").alias("messages"),
        F.min("topic_partition").alias("example_partition"),
        F.min_by("log_offset", "topic_partition").alias("example_offset"),
    )
    daily_total = F.sum("messages").over(Window.partitionBy("message_date"))
    return outcomes.withColumn("share", F.col("messages") / daily_total)


def explode_json_members(
    messages: DataFrame, payload_col: str = "payload", context: Sequence[str] = ()
) -> DataFrame:
    """Explode each JSON object payload into one row per top-level field.

    Adds `member_name`, `json_type` and the 0-based field position `place`. String fields named in
    `context` are repeated on every row. An empty object produces one row with a null `member_name`.
    """
    json_object = F.col("_object")
    parsed = _with_json_object(messages, payload_col, None)
    exploded = (
        parsed.withColumn(
            "_object", prevent_pushdown(payloads.deduplicate_keys(json_object))
        )
        .filter(json_object.isNotNull())
        .withColumns(
            {
                n: payloads.get_string_value(payloads.get_json_field(json_object, n))
                for n in context
            }
        )
        .select("*", F.posexplode_outer(json_object).alias("place", "_name", "_value"))
    )
    field_metadata = {
        "member_name": payloads.get_string_value(F.col("_name")),
        "json_type": payloads.json_type(F.col("_value")),
    }
    return exploded.withColumns(field_metadata).drop("_object", "_name", "_value")


def encode_json(records: DataFrame) -> DataFrame:
    """Serialise each row to a single-line JSON `payload`, including null fields."""
    return records.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("payload")
    )


def build_load_records(runs: DataFrame) -> DataFrame:
    """Convert finished load runs to load records with IDs and wire-format timestamps."""
    failed = null_as_false(F.col("has_failed"))
    start_time = format_wire_time("started_at")
    end_time = format_wire_time("ended_at")
    derived_cols = {
        "batch_id": make_batch_id("batch_index", "started_at"),
        "run_id": make_run_id("batch_index"),
        "table_timestamp": start_time,
        "load_timestamp": F.when(~failed, end_time),
        "process_status": F.when(failed, "failed").otherwise("success"),
        "error_message": F.when(failed, F.col("error_message")).otherwise(""),
        "batch_start_timestamp": start_time,
        "batch_end_timestamp": end_time,
    }
    return runs.withColumns(derived_cols).select(*LOAD_RECORD.names)


def assign_micro_batches(
    messages: DataFrame, length: timedelta = MICRO_BATCH_LENGTH
) -> DataFrame:
    """Add `micro_batch_id` and `ingested_at`: the index and end of the `broker_time` interval.

    Unlike streaming trigger IDs, these are deterministic across replays of the topic.
    """
    return messages.withColumns(
        {
            "micro_batch_id": interval_index("broker_time", length),
            "ingested_at": shift_time(interval_start("broker_time", length), length),
        }
    )


def assign_row_ids(ingested: DataFrame) -> DataFrame:
    """Add a sequential `row_id` in arrival order, the sort key for the per-table detectors."""
    arrival_window = SlicedWindow(ingested, [], [*BY_MICRO_BATCH, *MESSAGE_KEY])
    return arrival_window.row_numbers(ingested, "row_id")


def parse_wire_timestamps(
    df: DataFrame, column_map: Mapping[str, str] = TIMESTAMP_COLUMN_MAP
) -> DataFrame:
    """Add a timestamp column for each wire-format column. Unparseable values become null."""
    return df.withColumns(
        {target: parse_wire_time(source) for source, target in column_map.items()}
    )


def with_event_time(loads: DataFrame) -> DataFrame:
    """Parse `table_timestamp` into `event_time`, dropping loads where it is missing or invalid."""
    parsed = loads.withColumn(
        "event_time", prevent_pushdown(parse_wire_time("table_timestamp"))
    )
    return parsed.filter("event_time IS NOT NULL")


def to_typed_loads(loads: DataFrame) -> DataFrame:
    """Add parsed timestamps, a duration and a load date, dropping all-null records."""
    parse_failures = [
        (F.isnotnull(source) & F.isnull(target)).cast("int")
        for source, target in TIMESTAMP_COLUMN_MAP.items()
    ]
    derived_cols = {
        "unreadable_times": sum(parse_failures[1:], parse_failures[0]),
        "duration_seconds": whole_seconds_between("start_time", "end_time"),
        "load_date": utc_date("table_time"),
    }
    return parse_wire_timestamps(loads.filter(has_content())).withColumns(derived_cols)


def parse_batch_id(loads: DataFrame) -> DataFrame:
    """Split `batch_id` into `key_counter` and `key_time`, and check `run_id` against it."""
    counter = F.when(F.isnotnull("key_time"), batch_id_counter("batch_id"))
    return (
        loads.withColumn("key_time", batch_id_time("batch_id"))
        .withColumn("key_counter", counter)
        .withColumn("run_id_matches", F.col("run_id") == make_run_id("key_counter"))
    )


def with_batch_positions(
    loads: DataFrame, orderings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a row number within the micro-batch for each name and sort key in `orderings`."""
    numbered = loads
    for name, order in orderings.items():
        numbered = SlicedWindow(loads, BY_MICRO_BATCH, order).row_numbers(
            numbered, name
        )
    return numbered


def _with_json_object(
    messages: DataFrame, payload_col: str, names: Sequence[str] | None
) -> DataFrame:
    parsed = messages.withColumn("_object", payloads.parse_payload(payload_col, names))
    return parsed.withColumn("_object", payloads.get_payload_object(F.col("_object")))


def _record_struct(schema: StructType, convert: payloads.Converter) -> Column:
    values = [
        convert(
            payloads.get_json_field(F.col("_object"), field.name), field.dataType
        ).alias(field.name)
        for field in schema
    ]
    return F.struct(*values)
