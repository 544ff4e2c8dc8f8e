"""Check features, message schemas and metrics for drift in one run and store the findings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.stats import (
    exceeds_threshold,
    null_as_false,
    percentage_point_change,
    two_sample_scale,
)
from loadwatch.functions.times import start_of_day
from loadwatch.operators.drift import distribution_shift
from loadwatch.operators.metrics import metric_shift, worsening
from loadwatch.operators.periods import label_periods
from loadwatch.operators.readings import value_grid
from loadwatch.operators.schema_drift import member_presence
from loadwatch.schemas import MEASURES
from loadwatch.settings import DriftThresholds
from loadwatch.sources.tables import Table

FINDINGS_SCHEMA = "check_name string, subject string, statistic double, flagged boolean, split_date date"


def run_drift_monitor(
    profiles: DataFrame,
    messages: DataFrame,
    metrics: DataFrame,
    findings_table: Table,
    split_date: date,
    thresholds: DriftThresholds = DriftThresholds(),
) -> None:
    """Compare data from `split_date` onward with earlier data and overwrite that date's findings."""
    split_time = start_of_day(split_date)
    findings = (
        detect_feature_drift(
            label_periods(profiles, "observed_at", split_time), thresholds
        )
        .union(detect_schema_drift(label_periods(messages, "broker_time", split_time)))
        .union(
            detect_metric_drift(
                label_periods(metrics, "recorded_at", split_time), thresholds
            )
        )
    )
    dated_findings = findings.withColumn(
        "split_date", F.lit(split_date.isoformat()).cast("date")
    )
    findings_table.replace_partitions(dated_findings, "split_date")


def detect_feature_drift(profiles: DataFrame, thresholds: DriftThresholds) -> DataFrame:
    """Run PSI, KS, null rate and mean shift checks per measure, pooling all upstream tables."""
    drift_stats = (
        value_grid(profiles.sparkSession, feature=MEASURES)
        .join(distribution_shift(profiles, MEASURES), "feature", "left")
        .selectExpr(
            "*", "base_rows - base_n AS base_nulls", "cur_rows - cur_n AS cur_nulls"
        )
    )
    psi = F.col("psi")
    ks_distance = F.col("ks_distance")
    mean_shift = F.col("mean_shift")
    ks_critical_value = thresholds.ks_coefficient * two_sample_scale("base_n", "cur_n")
    null_rate_change = percentage_point_change(
        "base_nulls", "base_rows", "cur_nulls", "cur_rows"
    )
    checks = F.array(
        _build_finding("psi", "feature", psi, exceeds_threshold(psi, thresholds.psi)),
        _build_finding("ks", "feature", ks_distance, ks_distance > ks_critical_value),
        _build_finding(
            "null_rate",
            "feature",
            null_rate_change,
            null_rate_change > thresholds.null_rise_points,
        ),
        _build_finding(
            "mean_shift",
            "feature",
            mean_shift,
            exceeds_threshold(F.abs(mean_shift), thresholds.mean_shift),
        ),
    )
    return drift_stats.select(F.inline(checks))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return each JSON field's change in presence rate, flagging those seen in only one period."""
    change = F.expr("cur_pct - base_pct")
    added_or_removed = F.expr("base_pct * cur_pct = 0")
    check = _build_finding("schema", "member_name", change, added_or_removed)
    return member_presence(messages).select(F.inline(F.array(check)))


def detect_metric_drift(metrics: DataFrame, thresholds: DriftThresholds) -> DataFrame:
    """Return the change in each metric's mean, flagging degradation beyond the threshold."""
    change = F.col("change")
    degraded = exceeds_threshold(worsening(change), thresholds.metric_change)
    check = _build_finding("metric", "metric_name", change, degraded)
    return metric_shift(metrics).select(F.inline(F.array(check)))


def _build_finding(
    check_name: str, subject_col: str, statistic: Column, flagged: Column
) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        F.col(subject_col).alias("subject"),
        statistic.alias("statistic"),
        null_as_false(flagged).alias("flagged"),
    )
