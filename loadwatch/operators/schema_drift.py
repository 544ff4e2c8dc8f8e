"""Detect schema drift in raw JSON messages that decoding with a fixed schema would hide."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwatch.functions.payloads import expected_json_type
from loadwatch.operators.joins import join_group_stats, null_safe_join
from loadwatch.operators.periods import period_counts
from loadwatch.operators.records import explode_json_members
from loadwatch.schemas import LOAD_RECORD, MESSAGE_KEY
from loadwatch.session import materialize

OCCURRENCE_KEY = ("table_name", "member_name", "json_type")


def schema_changes(periods: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Return each top-level field's message count and JSON types per period, and its change kind.

    JSON null values carry no type information and are not counted.
    """
    type_counts = _member_counts(periods, payload_col).filter("json_type IS NOT NULL")
    field_stats = type_counts.groupBy("member_name").agg(
        F.sum("base_rows").alias("base_rows"),
        F.sum("cur_rows").alias("cur_rows"),
        _types_seen("base_rows").alias("base_types"),
        _types_seen("cur_rows").alias("cur_types"),
    )
    change_kind = (
        F.when(F.col("base_rows") == 0, "added")
        .when(F.col("cur_rows") == 0, "removed")
        .when(F.col("base_types") != F.col("cur_types"), "retyped")
        .otherwise("unchanged")
    )
    return field_stats.withColumn("change_kind", change_kind)


def member_presence(periods: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Return the percentage of JSON objects per period that contain each field, even if null."""
    counts = materialize(_member_counts(periods, payload_col))
    object_counts = counts.filter("opens_object").agg(
        F.sum("base_rows").alias("base_objects"), F.sum("cur_rows").alias("cur_objects")
    )
    field_counts = join_group_stats(
        counts.filter("member_name IS NOT NULL"), object_counts, by=[]
    )
    return field_counts.groupBy("member_name").agg(
        F.expr("try_divide(100 * sum(base_rows), max(base_objects))").alias("base_pct"),
        F.expr("try_divide(100 * sum(cur_rows), max(cur_objects))").alias("cur_pct"),
    )


def find_first_occurrences(
    messages: DataFrame, known: DataFrame, schema: StructType = LOAD_RECORD
) -> DataFrame:
    """Return the first message for each (table, field, JSON type) combination not in `known`.

    `verdict` compares the occurrence with `schema`: 'expected', 'wrong_type' or 'unknown_member'.
    """
    # First-seen timestamps need no sort, so find them first and rank only the matching messages.
    first_seen = _group_occurrences(messages).agg(
        F.min("broker_time").alias("broker_time")
    )
    first_seen_times = (
        null_safe_join(first_seen, known, OCCURRENCE_KEY, "anti")
        .select("broker_time")
        .distinct()
    )
    arrival_key = F.struct(F.col("broker_time").alias("first_seen"), *MESSAGE_KEY)
    candidates = _group_occurrences(
        join_group_stats(messages, first_seen_times, ["broker_time"])
    )
    earliest = candidates.agg(F.min(arrival_key).alias("arrival"))
    new_occurrences = null_safe_join(earliest, known, OCCURRENCE_KEY, "anti")
    schema_types = F.map_from_arrays(
        F.lit(schema.names),
        F.lit([expected_json_type(field.dataType) for field in schema]),
    )
    expected_type = F.try_element_at(schema_types, F.col("member_name"))
    verdict = (
        F.when(expected_type.isNull(), "unknown_member")
        .when(expected_type == F.col("json_type"), "expected")
        .otherwise("wrong_type")
    )
    return new_occurrences.select(
        *OCCURRENCE_KEY, "arrival.*", verdict.alias("verdict")
    )


def _group_occurrences(messages: DataFrame) -> GroupedData:
    fields = explode_json_members(messages, context=["table_name"])
    return fields.filter("json_type IS NOT NULL").groupBy(*OCCURRENCE_KEY)


def _member_counts(periods: DataFrame, payload_col: str) -> DataFrame:
    """Count messages per field and type. `opens_object` is true once per object, including `{}`."""
    fields = explode_json_members(
        periods.select("is_current", payload_col), payload_col
    )
    is_first_row = (F.zeroifnull("place") == 0).alias("opens_object")
    return fields.groupBy("member_name", "json_type", is_first_row).agg(
        *period_counts()
    )


def _types_seen(count_col: str) -> Column:
    observed_types = F.collect_set(F.when(F.col(count_col) > 0, F.col("json_type")))
    return F.array_join(F.sort_array(observed_types), ",")
