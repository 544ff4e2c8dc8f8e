"""Repair and replay quarantined messages."""

from pyspark.sql import SparkSession

from loadwatch.operators.records import encode_json, repair_messages
from loadwatch.schemas import LOAD_FIELDS, MESSAGE_KEY, QUARANTINE, REPAIRS
from loadwatch.session import materialize
from loadwatch.sources.tables import Table
from loadwatch.sources.topics import Topic


def replay_quarantine(
    spark: SparkSession, quarantine: Table, topic: Topic, repairs_table: Table
) -> None:
    """Publish messages that are valid after repair and log every outcome in `repairs_table`.

    The quarantine table is never modified, and logged messages are not retried. Only a crash
    between publishing and logging produces duplicates, which `start_load_dedup` then drops.
    """
    attempted = repairs_table.read_or_empty(spark, REPAIRS)
    pending = quarantine.read_or_empty(spark, QUARANTINE).join(
        attempted, list(MESSAGE_KEY), "anti"
    )
    repair_results = materialize(repair_messages(pending))
    repaired = repair_results.filter("remaining_reason IS NULL").select(*LOAD_FIELDS)
    if not repaired.isEmpty():
        topic.publish(encode_json(repaired))
    repairs_table.append(repair_results)
