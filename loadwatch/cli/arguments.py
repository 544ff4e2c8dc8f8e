"""Argument parser for the CLI subcommands."""

import inspect
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping
from datetime import date

from loadwatch.cli import commands
from loadwatch.cli.watches import WATCH_JOBS
from loadwatch.jobs.compaction import MAX_ROWS_PER_FILE
from loadwatch.plans.index import all_plans
from loadwatch.settings import DriftThresholds, MonitorSettings
from loadwatch.sources.topics import DEFAULT_TOPIC
from loadwatch.streaming.ingest import INGEST_TRIGGER
from loadwatch.streaming.monitor import DEFAULT_WAIT
from loadwatch.streaming.triggers import AVAILABLE_NOW, DEFAULT_TRIGGER


class _HelpFormatter(ArgumentDefaultsHelpFormatter, RawDescriptionHelpFormatter):
    """Help formatter that shows option defaults and preserves line breaks in lists."""


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed namespace exposes the subcommand's handler as `run`."""
    trigger_args = [_add_trigger_args, _add_trigger_size_args]
    streaming_args = [_add_storage_args, *trigger_args, _add_progress_args]
    ingest_args = [
        _add_topic_args,
        _add_subscription_args,
        _add_decoding_args,
        *streaming_args,
    ]
    subcommands = {
        "publish": (
            commands.publish,
            [_add_topic_args, _add_format_args, _add_publish_args, *trigger_args],
        ),
        "tail": (
            commands.tail,
            [_add_topic_args, _add_subscription_args, *trigger_args],
        ),
        "ingest": (commands.ingest, ingest_args),
        "monitor": (
            commands.monitor,
            [
                *streaming_args,
                _add_load_table_args,
                _add_load_schema_args,
                _add_alert_wait_args,
                _add_detector_args,
            ],
        ),
        "alert": (
            commands.alert,
            [
                _add_storage_args,
                _add_trigger_args,
                _add_progress_args,
                _add_load_schema_args,
                _add_throttle_args,
            ],
        ),
        "run": (
            commands.run_chain,
            [
                *ingest_args,
                _add_alert_wait_args,
                _add_detector_args,
                _add_throttle_args,
            ],
        ),
        "watch": (commands.watch, [*streaming_args, _add_watch_args]),
        "baseline": (commands.baseline, [_add_storage_args, _add_split_date_args]),
        "collect-metrics": (
            commands.collect_metrics,
            [_add_format_args, _add_metric_collection_args, *trigger_args],
        ),
        "replay-quarantine": (
            commands.replay,
            [_add_topic_args, _add_format_args, _add_replay_args],
        ),
        "audit": (commands.audit, [_add_format_args, _add_audit_args]),
        "compact": (commands.compact, [_add_format_args, _add_compaction_args]),
        "drift": (
            commands.drift,
            [_add_format_args, _add_split_date_args, _add_drift_args],
        ),
        "backfill": (
            commands.backfill,
            [_add_format_args, _add_backfill_args, _add_detector_args],
        ),
        "report": (commands.report, [_add_format_args, _add_report_args]),
    }
    parser = ArgumentParser(
        "loadwatch", description="Watch data loads for failures and drift."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_groups) in subcommands.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, formatter_class=_HelpFormatter
        )
        subparser.set_defaults(run=handler)
        for add_args in (*arg_groups, _add_session_args):
            add_args(subparser)
    return parser


def _add_session_args(parser: ArgumentParser) -> None:
    _add_key_value_option(parser, "--conf", "a Spark setting")
    env_vars = ", ".join(f"${name}" for name in commands.SERVICE_PRINCIPAL_ENV_VARS)
    parser.add_argument(
        "--azure-account", help=f"a storage account to sign in to with {env_vars}"
    )


def _add_topic_args(parser: ArgumentParser) -> None:
    transport_group = parser.add_mutually_exclusive_group(required=True)
    transport_group.add_argument(
        "--servers", type=_parse_path, help="Kafka bootstrap servers"
    )
    transport_group.add_argument(
        "--topic-folder", type=_parse_path, help="a folder that stands in for Kafka"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC, help="the Kafka topic")
    parser.add_argument(
        "--topic-format", default="kafka", help="the connector that reaches it"
    )
    tls_group = parser.add_mutually_exclusive_group()
    tls_group.add_argument(
        "--tls-pem",
        nargs=3,
        metavar=("CA", "CERTIFICATE", "KEY"),
        help=f"use mutual TLS from PEM files, with any key password in ${commands.KEY_PASSWORD_ENV_VAR}",
    )
    tls_group.add_argument(
        "--tls",
        nargs=2,
        metavar=("TRUSTSTORE", "KEYSTORE"),
        help=f"use mutual TLS, with the passwords in ${commands.TRUSTSTORE_PASSWORD_ENV_VAR} "
        f"and ${commands.KEYSTORE_PASSWORD_ENV_VAR}",
    )
    _add_key_value_option(
        parser, "--option", "an option of the Kafka connector or the file source"
    )


def _add_subscription_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--starting-offsets", default="latest", help="where a first start begins"
    )
    parser.add_argument(
        "--trigger-messages", type=int, help="most Kafka messages in one trigger"
    )


def _add_trigger_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trigger",
        help=f"an interval, or '{AVAILABLE_NOW}' to catch up and stop; if left out, "
        f"{INGEST_TRIGGER} for reading the topic and {DEFAULT_TRIGGER} for all else",
    )


def _add_trigger_size_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trigger-bytes",
        type=int,
        help="about how much of a table or folder one trigger reads",
    )


def _add_format_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--format", default="parquet", help="the tables' format, such as delta"
    )


def _add_storage_args(parser: ArgumentParser) -> None:
    _add_path_option(
        parser, "--storage", "the folder of the jobs' tables and checkpoints"
    )
    _add_format_args(parser)


def _add_progress_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--metrics", type=_parse_path, help="a metric log for the job's own progress"
    )


def _add_decoding_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--validate", action="store_true", help="quarantine bad messages"
    )
    parser.add_argument(
        "--add-row-ids",
        action="store_true",
        help="number the loads, as the watch jobs need",
    )


def _add_watch_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "jobs", nargs="+", choices=WATCH_JOBS, metavar="JOB", help="see below"
    )
    parser.epilog = _format_help_list("jobs", WATCH_JOBS)


def _add_split_date_args(parser: ArgumentParser) -> None:
    _add_date_option(parser, "--split-date", "the first day after the baseline")


def _add_load_table_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--loads", type=_parse_path, help="a load table outside the storage folder"
    )


def _add_load_schema_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--layout",
        choices=commands.LOAD_SCHEMAS,
        default="ingested",
        help="whether loads come with their topic offset, with a row_id, or as bare records",
    )


def _add_alert_wait_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--complete",
        action="store_true",
        help="micro-batches arrive whole, so the newest one's alert need not wait for more rows",
    )
    parser.add_argument(
        "--max-wait",
        type=float,
        default=DEFAULT_WAIT.total_seconds(),
        help="most seconds that an alert waits for a lagging or quiet partition",
    )


def _add_detector_args(parser: ArgumentParser) -> None:
    defaults = MonitorSettings()
    add = parser.add_argument_group("detectors").add_argument
    add(
        "--window",
        type=int,
        default=defaults.window_n,
        help="rows in the z-score window",
    )
    add(
        "--threshold",
        type=float,
        default=defaults.z_threshold,
        help="the z-score that fires",
    )
    add("--no-rules", action="store_true", help="skip the z-score and failure rules")
    add(
        "--forest",
        action="store_true",
        help="also fit an isolation forest per micro-batch",
    )
    add("--trees", type=int, default=defaults.forest.trees, help="trees per forest")
    add(
        "--contamination",
        type=float,
        default=defaults.forest.contamination,
        help="share to flag",
    )
    add("--seed", type=int, default=defaults.forest.seed, help="seed of the forests")


def _add_throttle_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--min-gap",
        type=float,
        default=60,
        help="least minutes between alerts; 0 sends them all",
    )


def _add_publish_args(parser: ArgumentParser) -> None:
    _add_path_option(parser, "--runs", "the table of finished loads")
    parser.add_argument(
        "--follow",
        type=_parse_path,
        metavar="CHECKPOINT",
        help="go on publishing as the table grows",
    )


def _add_metric_collection_args(parser: ArgumentParser) -> None:
    _add_path_option(parser, "--loads", "the load table")
    _add_path_option(parser, "--metrics", "the metric log to append to")
    parser.add_argument("--interval", type=int, default=30, help="seconds per reading")
    parser.add_argument(
        "--follow",
        type=_parse_path,
        metavar="CHECKPOINT",
        help="go on collecting as the table grows",
    )


def _add_replay_args(parser: ArgumentParser) -> None:
    _add_path_option(parser, "--quarantine", "the table of rejected messages")
    _add_path_option(parser, "--repairs", "the table that tells what became of each")


def _add_audit_args(parser: ArgumentParser) -> None:
    _add_path_option(parser, "--loads", "the load table, with row ids")
    _add_path_option(parser, "--violations", "the table for the offending rows")
    _add_path_option(parser, "--scores", "the table for each upstream table's scores")


def _add_compaction_args(parser: ArgumentParser) -> None:
    _add_path_option(parser, "--loads", "a load table that is laid out by ingest_date")
    _add_date_option(
        parser, "--first-open-day", "the first day that may still get rows"
    )
    parser.add_argument(
        "--file-rows", type=int, default=MAX_ROWS_PER_FILE, help="most rows in a file"
    )


def _add_drift_args(parser: ArgumentParser) -> None:
    _add_path_option(parser, "--profiles", "the table of load profiles")
    _add_path_option(parser, "--messages", "the table of raw messages")
    _add_path_option(parser, "--metrics", "the metric log")
    _add_path_option(parser, "--findings", "the table to store the findings in")
    defaults = DriftThresholds()
    add = parser.add_argument_group("limits").add_argument
    add("--psi", type=float, default=defaults.psi, help="population stability index")
    add(
        "--ks-coefficient",
        type=float,
        default=defaults.ks_coefficient,
        help="factor of the KS test",
    )
    add(
        "--null-rise",
        type=float,
        default=defaults.null_rise_points,
        help="percentage points",
    )
    add(
        "--mean-shift",
        type=float,
        default=defaults.mean_shift,
        help="baseline deviations",
    )
    add(
        "--metric-change",
        type=float,
        default=defaults.metric_change,
        help="share of the old mean",
    )


def _add_backfill_args(parser: ArgumentParser) -> None:
    _add_path_option(parser, "--loads", "the load table")
    _add_path_option(parser, "--log", "the anomaly log that is laid out by day")
    _add_date_option(parser, "--first-day", "the first day to judge again")
    _add_date_option(parser, "--last-day", "the last day to judge again")


def _add_report_args(parser: ArgumentParser) -> None:
    parser.add_argument("plan", choices=all_plans(), metavar="PLAN", help="see below")
    parser.epilog = _format_help_list("plans", all_plans())
    _add_path_option(parser, "--data", "the folder of input tables")
    parser.add_argument(
        "--output", type=_parse_path, help="a new table for the whole result"
    )


def _format_help_list(title: str, functions: Mapping[str, Callable]) -> str:
    lines = [
        f"  {name}\n    {inspect.getdoc(f).splitlines()[0]}"
        for name, f in functions.items()
    ]
    return "\n".join([f"{title}:", *lines])


def _add_path_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(flag, type=_parse_path, required=True, help=help_text)


def _add_date_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag, type=date.fromisoformat, required=True, help=f"{help_text}, in UTC"
    )


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_path(text: str) -> str:
    if not text.strip():
        raise ArgumentTypeError("must not be empty")
    return text


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise ArgumentTypeError("must have the form KEY=VALUE")
    return key, value
