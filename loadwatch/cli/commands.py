"""Subcommand handlers. Their docstrings are used as the CLI help text."""

import os
from argparse import Namespace
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwatch import schemas
from loadwatch.cli.watches import BASELINE_BINS, BASELINE_FOREST, Watch
from loadwatch.functions.times import start_of_day
from loadwatch.jobs.alerting import AlertTables
from loadwatch.jobs.anomaly_log import backfill_anomalies
from loadwatch.jobs.audit import audit_loads
from loadwatch.jobs.baselines import write_baseline
from loadwatch.jobs.compaction import compact_partitions
from loadwatch.jobs.drift_monitor import run_drift_monitor
from loadwatch.jobs.metric_log import collect_load_metrics
from loadwatch.jobs.publishing import publish_loads
from loadwatch.jobs.quarantine import replay_quarantine
from loadwatch.plans.index import all_plans
from loadwatch.settings import DriftThresholds, ForestSettings, MonitorSettings
from loadwatch.sources.azure import service_principal_settings
from loadwatch.sources.tables import DELTA_SETTINGS, Storage, Table
from loadwatch.sources.topics import (
    HIDE_PEM_KEY,
    FolderTopic,
    KafkaTopic,
    Topic,
    mutual_tls_options,
    pem_tls_options,
)
from loadwatch.streaming.alerting import start_alerting
from loadwatch.streaming.chain import ANOMALY_LOG, HANDOVER, LOADS, AlertPipeline
from loadwatch.streaming.ingest import INGEST_TRIGGER, start_console_tail
from loadwatch.streaming.load_metrics import start_load_metrics
from loadwatch.streaming.monitor import start_monitor, start_record_monitor
from loadwatch.streaming.progress import supervise_jobs
from loadwatch.streaming.publishing import start_publishing
from loadwatch.streaming.triggers import AVAILABLE_NOW, DEFAULT_TRIGGER

# Secrets come from environment variables because CLI arguments are visible to other users on a host.
TRUSTSTORE_PASSWORD_ENV_VAR = "LOADWATCH_TRUSTSTORE_PASSWORD"
KEYSTORE_PASSWORD_ENV_VAR = "LOADWATCH_KEYSTORE_PASSWORD"
KEY_PASSWORD_ENV_VAR = "LOADWATCH_KEY_PASSWORD"
SERVICE_PRINCIPAL_ENV_VARS = (
    "AZURE_TENANT_ID",
    "AZURE_CLIENT_ID",
    "AZURE_CLIENT_SECRET",
)

LOAD_SCHEMAS = {
    "ingested": schemas.INGESTED,
    "numbered": schemas.LOAD_TABLE,
    "bare": schemas.LOAD_RECORD,
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish completed loads to the topic."""
    runs_table = Table(args.runs, args.format)
    topic = build_topic(args)
    if not args.follow:
        publish_loads(runs_table.read(spark, schemas.LOAD_RUNS), topic)
        return
    runs_stream = runs_table.follow(
        spark, schemas.LOAD_RUNS, **_get_trigger_size_options(args)
    )
    query = start_publishing(
        runs_stream, topic, args.follow, args.trigger or DEFAULT_TRIGGER
    )
    query.awaitTermination()


def tail(spark: SparkSession, args: Namespace) -> None:
    """Decode, validate and print incoming messages without storing them."""
    checkpoint = Storage.scratch(spark, "tail").checkpoint("tail")
    messages_stream = build_topic(args).subscribe(
        spark, checkpoint, args.starting_offsets
    )
    start_console_tail(
        messages_stream, checkpoint, args.trigger or INGEST_TRIGGER
    ).awaitTermination()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's messages to the load table."""
    query = _build_pipeline(args).start_ingest(spark, args.trigger or INGEST_TRIGGER)
    supervise_jobs(spark, {"ingest": query}, _get_progress_table(args))


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream the load table and log anomalies."""
    storage = _build_storage(args)
    loads_table = Table(args.loads, args.format) if args.loads else storage.table(LOADS)
    loads_stream = loads_table.follow(
        spark, LOAD_SCHEMAS[args.layout], **_get_trigger_size_options(args)
    )
    anomaly_log = storage.table(ANOMALY_LOG)
    handoff_table = storage.table(HANDOVER)
    handoff_table.initialise(spark, _get_handoff_schema(args))
    checkpoint = storage.checkpoint("monitor")
    trigger = args.trigger or DEFAULT_TRIGGER
    settings = build_monitor_settings(args)
    if args.layout == "bare":
        query = start_record_monitor(
            loads_stream, anomaly_log, checkpoint, trigger, settings, handoff_table
        )
    else:
        max_wait = timedelta(seconds=0 if args.complete else args.max_wait)
        query = start_monitor(
            loads_stream,
            loads_table,
            anomaly_log,
            checkpoint,
            trigger,
            settings,
            handoff_table,
            max_wait,
        )
    supervise_jobs(spark, {"monitor": query}, _get_progress_table(args))


def alert(spark: SparkSession, args: Namespace) -> None:
    """Stream the monitor's findings and write throttled alerts and their reports to the outbox."""
    storage = _build_storage(args)
    query = start_alerting(
        storage.table(HANDOVER).follow(spark, _get_handoff_schema(args)),
        AlertTables.within(storage),
        storage.checkpoint("alerting"),
        args.trigger or DEFAULT_TRIGGER,
        timedelta(minutes=args.min_gap),
    )
    supervise_jobs(spark, {"alerting": query}, _get_progress_table(args))


def run_chain(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, monitor and alerting together."""
    pipeline = replace(
        _build_pipeline(args),
        settings=build_monitor_settings(args),
        min_gap=timedelta(minutes=args.min_gap),
        max_wait=timedelta(seconds=args.max_wait),
        monitor_options=_get_trigger_size_options(args),
    )
    if args.trigger == AVAILABLE_NOW:
        pipeline.catch_up(spark, args.complete, _get_progress_table(args))
    else:
        supervise_jobs(
            spark,
            pipeline.start(spark, args.trigger, args.complete),
            _get_progress_table(args),
        )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run additional streaming checks on the tables in a storage directory."""
    queries = {}
    trigger = args.trigger or DEFAULT_TRIGGER
    for name in dict.fromkeys(args.jobs):
        queries |= Watch(
            spark, _build_storage(args), name, trigger, _get_trigger_size_options(args)
        ).start()
    supervise_jobs(spark, queries, _get_progress_table(args))


def baseline(spark: SparkSession, args: Namespace) -> None:
    """Save the baseline bins and isolation forest used to score incoming profiles."""
    storage = _build_storage(args)
    profiles_df = storage.table("load_features").read(spark, schemas.PROFILES)
    baseline_df = profiles_df.filter(
        F.col("observed_at") < start_of_day(args.split_date)
    )
    write_baseline(
        baseline_df, storage.table(BASELINE_BINS), storage.table(BASELINE_FOREST)
    )


def collect_metrics(spark: SparkSession, args: Namespace) -> None:
    """Write load latency and throughput to the metric log, in batch or streaming mode."""
    loads_table = Table(args.loads, args.format)
    metric_log = Table(args.metrics, args.format)
    interval = timedelta(seconds=args.interval)
    if not args.follow:
        collect_load_metrics(
            loads_table.read(spark, schemas.LOAD_RECORD), metric_log, interval
        )
        return
    loads_stream = loads_table.follow(
        spark, schemas.LOAD_RECORD, **_get_trigger_size_options(args)
    )
    query = start_load_metrics(
        loads_stream, metric_log, args.follow, args.trigger or DEFAULT_TRIGGER, interval
    )
    query.awaitTermination()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Repair and republish quarantined messages whose only errors are type mismatches."""
    quarantine_table = Table(args.quarantine, args.format)
    repairs_table = Table(args.repairs, args.format)
    replay_quarantine(spark, quarantine_table, build_topic(args), repairs_table)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Validate every stored load against the producer's format and score each upstream table."""
    loads_df = _read_table(spark, args.loads, args.format, schemas.LOAD_TABLE)
    audit_loads(
        loads_df, Table(args.violations, args.format), Table(args.scores, args.format)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a load table's closed daily partitions."""
    compacted_days = compact_partitions(
        spark, Table(args.loads, args.format), args.first_open_day, args.file_rows
    )
    print(f"compacted {len(compacted_days)} days")


def drift(spark: SparkSession, args: Namespace) -> None:
    """Check features, message schemas and metrics against the baseline, and store the findings."""
    run_drift_monitor(
        _read_table(spark, args.profiles, args.format, schemas.PROFILES),
        _read_table(spark, args.messages, args.format, schemas.MESSAGES),
        _read_table(spark, args.metrics, args.format, schemas.METRICS),
        Table(args.findings, args.format),
        args.split_date,
        DriftThresholds(
            args.psi,
            args.ks_coefficient,
            args.null_rise,
            args.mean_shift,
            args.metric_change,
        ),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rerun anomaly detection for past days and overwrite their entries in a daily anomaly log."""
    loads_df = _read_table(spark, args.loads, args.format)
    anomaly_log = Table(args.log, args.format)
    backfill_anomalies(
        loads_df,
        anomaly_log,
        build_monitor_settings(args),
        args.first_day,
        args.last_day,
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined analysis, then save the result or print its first rows."""
    result_df = all_plans()[args.plan](spark, args.data)
    if args.output:
        Table(args.output, args.format).create(result_df)
    else:
        result_df.show()


def build_spark_conf(args: Namespace) -> dict[str, str]:
    conf = dict(DELTA_SETTINGS) if vars(args).get("format") == "delta" else {}
    if args.azure_account:
        conf |= service_principal_settings(
            args.azure_account, *map(_get_secret, SERVICE_PRINCIPAL_ENV_VARS)
        )
    if vars(args).get("tls_pem"):
        conf |= HIDE_PEM_KEY
    return conf | dict(args.conf)


def build_topic(args: Namespace) -> Topic:
    options = dict(args.option)
    if args.topic_folder:
        return FolderTopic(args.topic_folder, _get_trigger_size_options(args) | options)
    if vars(args).get("trigger_messages"):
        options = {"maxOffsetsPerTrigger": str(args.trigger_messages)} | options
    if args.tls_pem:
        options = (
            pem_tls_options(*args.tls_pem, os.environ.get(KEY_PASSWORD_ENV_VAR))
            | options
        )
    if args.tls:
        truststore, keystore = args.tls
        tls_options = mutual_tls_options(
            truststore,
            _get_secret(TRUSTSTORE_PASSWORD_ENV_VAR),
            keystore,
            _get_secret(KEYSTORE_PASSWORD_ENV_VAR),
        )
        options = tls_options | options
    return KafkaTopic(args.servers, args.topic, options, args.topic_format)


def build_monitor_settings(args: Namespace) -> MonitorSettings:
    forest_settings = ForestSettings(
        trees=args.trees, contamination=args.contamination, seed=args.seed
    )
    return MonitorSettings(
        args.window, args.threshold, not args.no_rules, args.forest, forest_settings
    )


def _get_secret(variable: str) -> str:
    if variable not in os.environ:
        raise SystemExit(f"set the environment variable {variable}")
    return os.environ[variable]


def _build_pipeline(args: Namespace) -> AlertPipeline:
    topic = build_topic(args)
    storage = _build_storage(args)
    return AlertPipeline(
        topic,
        storage,
        args.starting_offsets,
        args.validate,
        add_row_ids=args.add_row_ids,
    )


def _build_storage(args: Namespace) -> Storage:
    return Storage(args.storage, args.format)


def _get_progress_table(args: Namespace) -> Table | None:
    return Table(args.metrics, args.format) if args.metrics else None


def _get_trigger_size_options(args: Namespace) -> dict[str, str]:
    max_bytes = vars(args).get("trigger_bytes")
    return {"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {}


def _get_handoff_schema(args: Namespace) -> StructType:
    has_offsets = args.layout == "ingested"
    return schemas.handover_schema(
        schemas.INGESTED_ANOMALIES if has_offsets else schemas.ANOMALIES
    )


def _read_table(
    spark: SparkSession, path: str, table_format: str, schema: StructType | None = None
) -> DataFrame:
    return Table(path, table_format).read(spark, schema)
