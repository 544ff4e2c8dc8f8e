"""Schemas of the records and tables shared between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
DATE = DateType()


def layout(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema by concatenating `base_schemas` and appending `fields` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Load message fields, in wire order. Each message describes one load of one table.
LOAD_RECORD = layout(
    batch_id=TEXT,
    run_id=INT,
    table_id=INT,
    table_name=TEXT,
    table_timestamp=TEXT,
    load_timestamp=TEXT,
    process_stage=TEXT,
    process_status=TEXT,
    error_message=TEXT,
    source_record_count=INT,
    batch_start_timestamp=TEXT,
    batch_end_timestamp=TEXT,
)
LOAD_FIELDS = tuple(LOAD_RECORD.names)

# Decoded load records with their arrival position, micro-batch and commit time.
LOAD_TABLE = layout(
    layout(row_id=LONG, micro_batch_id=LONG, ingested_at=TIME), LOAD_RECORD
)

# Raw messages as stored in a topic.
MESSAGES = layout(
    topic_partition=LONG, log_offset=LONG, broker_time=TIME, payload=BinaryType()
)
MESSAGE_KEY = ("topic_partition", "log_offset")

# Ingestion outputs: records with source metadata, and quarantined messages with a reject reason.
ARRIVAL = layout(
    topic_partition=LONG, log_offset=LONG, micro_batch_id=LONG, ingested_at=TIME
)
INGESTED = layout(ARRIVAL, LOAD_RECORD)
QUARANTINE = layout(MESSAGES, reject_reason=TEXT)

# Repair result for each quarantined message: the repaired record, or why it is still rejected.
REPAIRS = layout(
    layout(
        topic_partition=LONG, log_offset=LONG, reject_reason=TEXT, remaining_reason=TEXT
    ),
    LOAD_RECORD,
)

# Completed loads waiting to be published.
LOAD_RUNS = layout(
    batch_index=LONG,
    table_id=INT,
    table_name=TEXT,
    process_stage=TEXT,
    has_failed=BooleanType(),
    error_message=TEXT,
    source_record_count=INT,
    started_at=TIME,
    ended_at=TIME,
)

# The anomaly log: one row per load and detector. These fields follow the load's key columns.
_ANOMALY_FIELDS = layout(
    micro_batch_id=LONG,
    ingested_at=TIME,
    batch_id=TEXT,
    process_status=TEXT,
    source_record_count=INT,
    table_name=TEXT,
    load_timestamp=TEXT,
    anomaly_type=TEXT,
    zscore=DOUBLE,
    iso_pred=INT,
)
ANOMALIES = layout(layout(row_id=LONG), _ANOMALY_FIELDS)
INGESTED_ANOMALIES = layout(
    layout(topic_partition=LONG, log_offset=LONG), _ANOMALY_FIELDS
)


def handover_schema(anomaly_schema: StructType) -> StructType:
    """Build the alerting outbox schema. Only a micro-batch's highest `judgement` applies."""
    return layout(anomaly_schema, judgement=LONG)


# The alert log: one row per micro-batch with anomalies, including throttled alerts.
ALERTS = layout(
    micro_batch_id=LONG,
    alert_time=TIME,
    anomaly_count=LONG,
    failed_count=LONG,
    isolated_count=LONG,
    zscore=DOUBLE,
    anomaly_types=TEXT,
    severity=TEXT,
    subject=TEXT,
    body=TEXT,
    sent=BooleanType(),
)

# The metric log, one row per reading.
METRICS = layout(metric_name=TEXT, metric_value=DOUBLE, recorded_at=TIME)

# One row per profiled load; `prediction` is 1 if a deployed model classified the load as bad.
MEASURES = ("record_count", "size_kb", "duration_seconds", "null_share", "retry_count")
CATEGORIES = ("process_stage", "source_format")
PROFILES = layout(
    profile_id=LONG,
    table_name=TEXT,
    observed_at=TIME,
    **dict.fromkeys(MEASURES, DOUBLE),
    **dict.fromkeys(CATEGORIES, TEXT),
    column_fill=ArrayType(DOUBLE),
    prediction=INT,
)

# Manual review labels for profiled loads.
VERDICTS = layout(profile_id=LONG, is_bad=INT, reviewed_at=TIME)

# Per-table overrides of the monitor settings; null means use the default.
TABLE_SETTINGS = layout(
    table_name=TEXT,
    window_n=INT,
    z_threshold=DOUBLE,
    enable_rules=TEXT,
    email_mode=TEXT,
    expected_every_minutes=INT,
)

ROW_COUNT = "source_record_count"
BY_TABLE = ("table_name",)
BY_MICRO_BATCH = ("micro_batch_id",)
