"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest
from pyspark.util import PythonEvalType

from loadwatch.functions.times import utc
from loadwatch.jobs.drift_monitor import detect_feature_drift
from loadwatch.operators.periods import label_periods
from loadwatch.plans.index import all_plans
from loadwatch.session import session_settings
from loadwatch.settings import DriftThresholds
from loadwatch.sources.catalog import read_input
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, awkward_tables, capsys):
    return lambda name: get_physical_plan(
        all_plans()[name](spark, awkward_tables), capsys
    )


def count_plan_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def count_final_plan_scans(df, capsys):
    df.collect()
    plan = get_physical_plan(df, capsys)
    assert "_slice" in plan
    return plan.split("== Initial Plan ==")[0].count("Scan parquet")


def test_monitor_shuffles_once_and_prunes_error_message_column(plan_of):
    plan = plan_of("monitor_batch")
    assert count_plan_operators("Exchange", plan) == 1
    assert "EqualTo(process_status,failed)" in plan
    assert "row_number(), 10, Partial" in plan
    assert "error_message" not in plan


@pytest.mark.parametrize("name", ["message_quality_daily", "schema_changes"])
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize("name", ["zscore_iterative_clipping"])
def test_python_udfs_run_per_arrow_batch_not_per_group(plan_of, name):
    plan = plan_of(name)
    arrow_udf_pattern = rf"(?m)pythonUDF.*, {PythonEvalType.SQL_SCALAR_ARROW_UDF}$"
    assert count_plan_operators(r"\w*Python", plan) == len(
        re.findall(arrow_udf_pattern, plan)
    )


@pytest.mark.usefixtures("slicing")
def test_plan_embeds_slice_boundaries_at_most_once_per_scan(spark, plan_of):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        plan = plan_of("zscore_rolling")
    assert (
        0 < len(re.findall(r"\[\[-?\d{10}", plan)) <= count_plan_operators("Scan", plan)
    )


@pytest.mark.usefixtures("slicing")
def test_sliced_drift_checks_share_one_histogram(spark, awkward_tables, capsys):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        drift_df = all_plans()["psi_drift"](spark, awkward_tables)
    assert count_final_plan_scans(drift_df, capsys) == 1


@pytest.mark.usefixtures("slicing")
def test_drift_monitor_runs_all_feature_checks_in_one_scan(
    spark, awkward_tables, capsys
):
    profiles_df = read_input(spark, awkward_tables, "load_features")
    periods_df = label_periods(profiles_df, "observed_at", utc(2024, 1, 16))
    assert (
        count_final_plan_scans(
            detect_feature_drift(periods_df, DriftThresholds()), capsys
        )
        == 1
    )
