"""CLI tests that run against local directories. All host names and secrets are fake."""

import re
import shutil
from pathlib import Path

import pytest

from loadwatch.cli import main
from loadwatch.cli.arguments import build_parser
from loadwatch.cli.commands import build_monitor_settings, build_spark_conf, build_topic
from loadwatch.cli.watches import WATCH_JOBS
from loadwatch.jobs.compaction import append_by_day
from loadwatch.plans.index import all_plans
from loadwatch.schemas import LOAD_FIELDS, LOAD_RUNS, METRICS, QUARANTINE
from loadwatch.session import session_settings
from loadwatch.settings import MonitorSettings
from loadwatch.sources.catalog import INPUT_TABLES
from tests.support import (
    timestamp_at,
    make_df,
    load,
    make_loads_df,
    make_message,
    collect_sorted_tuples,
    values,
)

TIME_ZONE_KEY = "spark.sql.session.timeZone"
RUN_ONCE_ARGS = "--storage {0} --trigger available-now"


@pytest.fixture
def run(spark, storage):
    """Yield a CLI runner that uses the test session and replaces {0} with the storage root."""
    with session_settings(spark, {TIME_ZONE_KEY: spark.conf.get(TIME_ZONE_KEY)}):
        yield lambda line: main(line.format(storage.root).split())


@pytest.fixture
def stored_inputs(awkward_tables, storage):
    for name in INPUT_TABLES:
        Path(storage.path(name)).mkdir()
        shutil.copy(f"{awkward_tables}/{name}.parquet", storage.path(name))


@pytest.fixture
def published(spark, storage, run):
    runs = [
        {"batch_index": i, "started_at": timestamp_at(i), "has_failed": i == 1}
        for i in range(3)
    ]
    storage.table("runs").create(make_df(spark, LOAD_RUNS, runs))
    run("publish --runs {0}/runs --topic-folder {0}/topic")
    return "--topic-folder {0}/topic --starting-offsets earliest"


def test_ingest_monitor_and_alert_populate_outbox(spark, storage, run, published):
    run(f"ingest {published} {RUN_ONCE_ARGS} --metrics {{0}}/progress")
    run(f"monitor {RUN_ONCE_ARGS} --complete --trigger-bytes 1000000")
    run(f"alert {RUN_ONCE_ARGS}")
    assert values(storage.table("table_anomalies").read(spark), "batch_id") == [
        "120240301000100"
    ]
    assert values(storage.table("outbox").read(spark), "anomaly_count") == [1]
    progress = dict(
        collect_sorted_tuples(
            storage.table("progress").read(spark), "metric_name", "metric_value"
        )
    )
    assert progress["input_rows.ingest"] == 3


def test_watch_job_consumes_full_pipeline_output(spark, storage, run, published):
    run(f"run {published} {RUN_ONCE_ARGS} --validate --add-row-ids --complete")
    run(f"watch table_status {RUN_ONCE_ARGS}")
    assert values(storage.table("outbox").read(spark), "severity") == ["high"]
    status_df = storage.table("table_status").read(spark)
    assert collect_sorted_tuples(status_df, "load_count", "failed_count") == [(3, 1)]


def test_monitor_and_alert_support_bare_layout(spark, storage, run):
    records_df = make_loads_df(spark, [*map(load, range(9)), load(9, 999)]).select(
        *LOAD_FIELDS
    )
    storage.table("elsewhere").create(records_df)
    run(f"monitor {RUN_ONCE_ARGS} --layout bare --loads {{0}}/elsewhere")
    run(f"alert {RUN_ONCE_ARGS} --layout bare")
    assert collect_sorted_tuples(
        storage.table("outbox").read(spark), "anomaly_types"
    ) == [("zscore",)]


def test_publish_follow_sends_only_new_runs(spark, storage, run):
    for batch_index in range(2):
        finished_runs = [
            {"batch_index": batch_index, "started_at": timestamp_at(batch_index)}
        ]
        storage.table("runs").append(make_df(spark, LOAD_RUNS, finished_runs))
        run(
            "publish --runs {0}/runs --topic-folder {0}/out --follow {0}/c --trigger available-now"
        )
    assert storage.table("out").read(spark).count() == 2


def test_tail_prints_decoded_messages(run, published, capsys):
    run(f"tail {published} --trigger available-now")
    assert "220240301000200" in capsys.readouterr().out


@pytest.mark.usefixtures("stored_inputs")
def test_all_watch_jobs_run_concurrently(spark, storage, run):
    run("baseline --storage {0} --split-date 2024-01-16")
    run(f"watch {' '.join(WATCH_JOBS)} {RUN_ONCE_ARGS}")
    assert [
        name for name in WATCH_JOBS if storage.table(name).read(spark).isEmpty()
    ] == []


@pytest.mark.usefixtures("stored_inputs")
def test_drift_rerun_overwrites_previous_findings(spark, storage, run):
    line = """drift --profiles {0}/load_features --messages {0}/load_messages
        --metrics {0}/system_metrics --findings {0}/findings --split-date 2024-01-16"""
    for psi_threshold, expected_flagged in ((0.2, ["record_count"]), (99, [])):
        run(f"{line} --psi {psi_threshold}")
        psi_checks_df = (
            storage.table("findings").read(spark).filter("check_name = 'psi'")
        )
        assert psi_checks_df.count() == 5
        assert values(psi_checks_df.filter("flagged"), "subject") == expected_flagged


@pytest.mark.usefixtures("stored_inputs")
@pytest.mark.parametrize(
    "line",
    [
        "collect-metrics --metrics {0}/out --interval 60",
        "audit --violations {0}/violations --scores {0}/out",
        "backfill --log {0}/out --first-day 2024-01-04 --last-day 2024-01-05",
    ],
)
def test_batch_commands_write_output_tables(spark, storage, run, line):
    run(line + " --loads {0}/table_batches")
    assert not storage.table("out").read(spark).isEmpty()


def test_collect_metrics_follow_upserts_interval_and_preserves_other_metrics(
    spark, storage, run
):
    metrics_table = storage.table("log")
    line = "collect-metrics --loads {0}/loads --metrics {0}/log"
    metrics_table.append(
        make_df(spark, METRICS, [("consumer_lag", 4.0, timestamp_at(0))])
    )
    for batch_index in range(2):
        finished_load = load(batch_index, 45, batch_end_timestamp="2024-03-01-00:00:10")
        storage.table("loads").append(make_loads_df(spark, [finished_load]))
        run(line + " --follow {0}/checkpoint --trigger available-now")
    actual = collect_sorted_tuples(
        metrics_table.read(spark), "metric_name", "metric_value"
    )
    assert actual == [("consumer_lag", 4.0), ("throughput", 3.0)]


def test_maintenance_commands(spark, storage, run, capsys):
    quarantined_rows = [(*make_message(0, {"batch_id": 7}), "wrong_type")]
    storage.table("bad").append(make_df(spark, QUARANTINE, quarantined_rows))
    run(
        "replay-quarantine --quarantine {0}/bad --repairs {0}/repairs --topic-folder {0}/topic"
    )
    assert storage.table("topic").read(spark).count() == 1
    for batch_index in range(2):
        append_by_day(make_loads_df(spark, [load(batch_index)]), storage.table("loads"))
    run("compact --loads {0}/loads --first-open-day 2024-03-02")
    assert "compacted 1 days" in capsys.readouterr().out


def test_pem_files_and_trigger_size_map_to_kafka_options(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    for name in ("ca", "cert", "key"):
        Path(name).write_text(f"made-up {name}")
    line = "tail --servers broker.example:9093 --tls-pem ca cert key --trigger-messages 500"
    args = build_parser().parse_args(line.split())
    assert build_topic(args).options == {
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.type": "PEM",
        "kafka.ssl.truststore.certificates": "made-up ca",
        "kafka.ssl.keystore.type": "PEM",
        "kafka.ssl.keystore.certificate.chain": "made-up cert",
        "kafka.ssl.keystore.key": "made-up key",
        "maxOffsetsPerTrigger": "500",
    }
    redaction_regex = build_spark_conf(args)["spark.sql.redaction.options.regex"]
    assert re.search(redaction_regex, "kafka.ssl.keystore.key")


def test_report_writes_all_rows(spark, storage, run, awkward_tables):
    run(f"report overdue_tables --data {awkward_tables} --output {{0}}/out")
    assert storage.table("out").read(spark).count() == 7


@pytest.mark.parametrize("extra", [[], ["--storage", " "]])
def test_ingest_requires_storage_location(extra, capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "--servers", "broker.example:9092", *extra])
    assert "--storage" in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize(
    ("command", "choices"), [("report", all_plans()), ("watch", WATCH_JOBS)]
)
def test_help_describes_each_choice(command, choices, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {job.__doc__[:20]}" in help_text for name, job in choices.items()
    )


def test_detector_options_map_to_monitor_settings():
    parse = build_parser().parse_args
    assert (
        build_monitor_settings(parse("monitor --storage s".split()))
        == MonitorSettings()
    )
    custom_args = parse(
        "monitor --storage s --window 20 --threshold 3 --no-rules --forest".split()
    )
    assert build_monitor_settings(custom_args) == MonitorSettings(20, 3.0, False, True)


def test_secrets_are_read_from_environment(monkeypatch):
    line = "tail --servers broker.example:9093 --tls trust.jks key.p12 --azure-account lake"
    args = build_parser().parse_args(line.split())
    for name in ("TENANT_ID", "CLIENT_ID", "CLIENT_SECRET"):
        monkeypatch.setenv(f"AZURE_{name}", f"made-up-{name}")
    monkeypatch.setenv("LOADWATCH_TRUSTSTORE_PASSWORD", "made-up-1")
    monkeypatch.delenv("LOADWATCH_KEYSTORE_PASSWORD", raising=False)
    with pytest.raises(SystemExit, match="LOADWATCH_KEYSTORE_PASSWORD"):
        build_topic(args)
    monkeypatch.setenv("LOADWATCH_KEYSTORE_PASSWORD", "made-up-2")
    assert build_topic(args).options["kafka.ssl.key.password"] == "made-up-2"
    assert "made-up-CLIENT_SECRET" in build_spark_conf(args).values()
