"""Plans that ingest load records from the topic and publish them to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.functions.evaluation import prevent_pushdown
from loadwatch.functions.times import utc
from loadwatch.jobs.publishing import publish_loads
from loadwatch.jobs.quarantine import replay_quarantine
from loadwatch.operators import gaps, records
from loadwatch.plans.common import MESSAGES_CTE, RECORDS_CTE
from loadwatch.schemas import (
    INGESTED,
    LOAD_FIELDS,
    LOAD_RECORD,
    LOAD_TABLE,
    MESSAGE_KEY,
    QUARANTINE,
    REPAIRS,
    ROW_COUNT,
    TEXT,
)
from loadwatch.sources.catalog import read_input_stream, read_input
from loadwatch.sources.replay import Replay
from loadwatch.sources.tables import Storage
from loadwatch.sources.topics import FolderTopic
from loadwatch.streaming.ingest import start_ingest, start_validated_ingest
from loadwatch.streaming.triggers import AVAILABLE_NOW

FIRST_START = utc(2024, 1, 5)
STOPPED_AT = utc(2024, 1, 18)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire topic directly from its files and return the load table."""
    storage = Storage.scratch(spark, "ingest")
    sink = storage.table("loads")
    checkpoint = storage.checkpoint("ingest")
    messages = read_input_stream(spark, data_dir, "load_messages")
    start_ingest(messages, sink, checkpoint, AVAILABLE_NOW).awaitTermination()
    return sink.read_or_empty(spark, LOAD_RECORD)


INGEST_STREAM_SQL = f"WITH {RECORDS_CTE} SELECT {', '.join(LOAD_FIELDS)} FROM records"


def ingest_validated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with validation and return all messages, with a reject reason if quarantined."""
    storage = Storage.scratch(spark, "validated-ingest")
    load_table = storage.table("loads")
    quarantine_table = storage.table("quarantine")
    messages = read_input_stream(spark, data_dir, "load_messages")
    checkpoint = storage.checkpoint("ingest")
    query = start_validated_ingest(
        messages, load_table, quarantine_table, checkpoint, AVAILABLE_NOW
    )
    query.awaitTermination()
    rejected_df = quarantine_table.read_or_empty(spark, QUARANTINE)
    combined_df = load_table.read_or_empty(spark, INGESTED).unionByName(
        rejected_df, allowMissingColumns=True
    )
    return combined_df.select(
        *MESSAGE_KEY, "reject_reason", "batch_id", "table_name", ROW_COUNT
    )


_MISTYPED = " OR ".join(
    (
        f"json_type(document, '{field.name}') NOT IN ('NULL', 'VARCHAR')"
        if field.dataType == TEXT
        else f"(json_type(document, '{field.name}') <> 'NULL' AND {field.name} IS NULL)"
    )
    for field in LOAD_RECORD
)
INGEST_VALIDATED_STREAM_SQL = rf"""
WITH {RECORDS_CTE}
SELECT topic_partition, log_offset,
    CASE WHEN payload IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
         WHEN document IS NULL THEN 'malformed'
         WHEN {_MISTYPED} THEN 'wrong_type'
         WHEN coalesce(batch_id, '') = '' THEN 'missing_id'
         WHEN source_record_count < 0 THEN 'negative_count' END AS reject_reason,
    CASE WHEN reject_reason IS NULL THEN batch_id END AS batch_id,
    CASE WHEN reject_reason IS NULL THEN table_name END AS table_name,
    CASE WHEN reject_reason IS NULL THEN source_record_count END AS source_record_count
FROM records
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined messages, reporting each as repaired and republished or still rejected."""
    storage = Storage.scratch(spark, "quarantine-replay")
    quarantine_table = storage.table("quarantine")
    repairs_table = storage.table("repairs")
    validated_df = records.validate_payload(
        read_input(spark, data_dir, "load_messages")
    )
    no_pushdown_df = validated_df.withColumn(
        "reject_reason", prevent_pushdown(F.col("reject_reason"))
    )
    quarantine_table.append(
        no_pushdown_df.filter("reject_reason IS NOT NULL").select(*QUARANTINE.names)
    )
    replay_quarantine(
        spark, quarantine_table, FolderTopic(storage.path("topic")), repairs_table
    )
    return repairs_table.read(spark, REPAIRS)


_REPAIRED = ", ".join(
    (
        f"""CASE WHEN json_type(document, '{f.name}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        THEN document ->> '{f.name}' END AS {f.name}"""
        if f.dataType == TEXT
        else f"""CASE WHEN regexp_full_match(document ->> '{f.name}', '-?[0-9]+')
        THEN try_cast(document ->> '{f.name}' AS INTEGER) END AS {f.name}"""
    )
    for f in LOAD_RECORD
)
_BEYOND_REPAIR = " OR ".join(
    f"(json_type(document, '{name}') <> 'NULL' AND {name} IS NULL)"
    for name in LOAD_FIELDS
)
QUARANTINE_REPLAY_SQL = f"""
WITH verdicts AS ({INGEST_VALIDATED_STREAM_SQL}), {MESSAGES_CTE}, repaired AS (
    SELECT topic_partition, log_offset, reject_reason, document, {_REPAIRED}
    FROM messages JOIN verdicts USING (topic_partition, log_offset) WHERE reject_reason IS NOT NULL)
SELECT topic_partition, log_offset, reject_reason,
    CASE WHEN document IS NULL THEN reject_reason
         WHEN {_BEYOND_REPAIR} THEN 'wrong_type'
         WHEN coalesce(batch_id, '') = '' THEN 'missing_id'
         WHEN source_record_count < 0 THEN 'negative_count' END AS remaining_reason,
    {", ".join(f"if(remaining_reason IS NULL, {name}, NULL) AS {name}" for name in LOAD_FIELDS)}
FROM repaired
"""


def message_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily validation outcomes by reject reason, as a dry run before enforcing it."""
    return records.daily_message_quality(read_input(spark, data_dir, "load_messages"))


MESSAGE_QUALITY_DAILY_SQL = f"""
SELECT make_timestamp(epoch_us(broker_time))::DATE AS message_date,
    coalesce(reject_reason, 'accepted') AS outcome, count(*) AS messages,
    min(topic_partition) AS example_partition,
    first(log_offset ORDER BY topic_partition, log_offset) AS example_offset,
    count(*) / sum(count(*)) OVER (PARTITION BY message_date) AS share
FROM ({INGEST_VALIDATED_STREAM_SQL}) JOIN load_messages USING (topic_partition, log_offset)
GROUP BY message_date, outcome
"""


def ingest_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from the latest offsets, stop and resume, and return offset coverage per partition."""
    storage = Storage.scratch(spark, "late-ingest")
    sink = storage.table("loads")
    checkpoint = storage.checkpoint("ingest")
    history = read_input(spark, data_dir, "load_messages")
    replay = Replay(history, "broker_time", cuts=[FIRST_START, STOPPED_AT])
    for _ in replay:
        messages = FolderTopic(replay.feed.path).subscribe(spark, checkpoint, "latest")
        start_ingest(messages, sink, checkpoint, AVAILABLE_NOW).awaitTermination()
    return gaps.offset_coverage(sink.read_or_empty(spark, INGESTED))


INGEST_FROM_LATEST_SQL = f"""
WITH {MESSAGES_CTE}, stored AS (
    SELECT topic_partition, log_offset,
        max(log_offset) FILTER (broker_time < '{FIRST_START:%F %T}')
            OVER (PARTITION BY topic_partition) AS backlog_end
    FROM messages QUALIFY backlog_end IS NULL OR log_offset > backlog_end)
SELECT topic_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) AS stored_rows, last_offset - first_offset + 1 - stored_rows AS lost_offsets
FROM stored GROUP BY topic_partition
"""


def load_table_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the load table from the topic in one batch, assigning row IDs in arrival order."""
    batched_df = records.assign_micro_batches(
        read_input(spark, data_dir, "load_messages")
    )
    decoded_df = records.decode_json(records.assign_row_ids(batched_df))
    return records.flatten_payload(
        decoded_df, keep=["row_id", "micro_batch_id", "ingested_at"]
    )


LOAD_TABLE_FROM_MESSAGES_SQL = f"""
WITH {RECORDS_CTE}, stamped AS (
    SELECT *, floor(epoch(broker_time) / 30)::BIGINT AS micro_batch_id,
        make_timestamp((micro_batch_id + 1) * 30000000) AS ingested_at,
        row_number() OVER (ORDER BY micro_batch_id, topic_partition, log_offset) AS row_id
    FROM records)
SELECT {", ".join(LOAD_TABLE.names)} FROM stamped
"""


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic, which ingestion silently skips."""
    return gaps.find_offset_gaps(read_input(spark, data_dir, "load_messages"))


LOST_OFFSET_RANGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic_partition, lag(log_offset) OVER by_offset + 1 AS first_missing,
    log_offset - 1 AS last_missing, log_offset - first_missing AS missing_count,
    lag(broker_time) OVER by_offset AS time_before, broker_time AS time_after
FROM messages WINDOW by_offset AS (PARTITION BY topic_partition ORDER BY log_offset)
QUALIFY missing_count > 0
"""


def publish_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish finished loads to the topic, then read back and decode the messages."""
    topic = FolderTopic(Storage.scratch(spark, "publish").path("topic"))
    publish_loads(read_input(spark, data_dir, "load_runs"), topic)
    published_df = topic.messages(spark).select(F.col("payload").cast("string"))
    return records.flatten_payload(records.decode_json(published_df), keep=["payload"])


PUBLISH_LOAD_RECORDS_SQL = """
WITH runs AS (
    SELECT *, coalesce(has_failed, false) AS failed,
        strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d-%H:%M:%S') AS started,
        strftime(make_timestamp(epoch_us(ended_at)), '%Y-%m-%d-%H:%M:%S') AS ended
    FROM load_runs
), record AS (
    SELECT batch_index || translate(started, '-:', '') AS batch_id,
        ((batch_index % 5 + 5) % 5 + 1)::INTEGER AS run_id, table_id, table_name,
        started AS table_timestamp, if(failed, NULL, ended) AS load_timestamp, process_stage,
        if(failed, 'failed', 'success') AS process_status,
        if(failed, error_message, '') AS error_message, source_record_count,
        started AS batch_start_timestamp, ended AS batch_end_timestamp
    FROM runs)
SELECT to_json(record)::VARCHAR AS payload, * FROM record
"""
