"""Streaming drift detection: feature distributions, message schemas and isolation forest scores."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwatch.functions.times import month_start, utc_date
from loadwatch.models.forest_parts import is_usable
from loadwatch.models.shared_forest import ForestModel
from loadwatch.operators.bins import bin_counts, psi_from_counts, with_bins
from loadwatch.operators.readings import unpivot_numeric_features
from loadwatch.operators.schema_drift import find_first_occurrences
from loadwatch.schemas import MEASURES
from loadwatch.sources.tables import Table
from loadwatch.streaming.triggers import (
    DEFAULT_TRIGGER,
    TriggerContext,
    append_stream,
    for_each_trigger,
    limit_state_partitions,
    upsert_stream,
)

DAILY_PSI = "observed_date date, feature string, day_rows bigint, psi double"
SCHEMA_NOTICES = """
    table_name string, member_name string, json_type string, first_seen timestamp,
    topic_partition bigint, log_offset bigint, verdict string
"""
PROFILE_SCORES = "profile_id bigint, score double, cutoff double, iso_pred int"


def start_psi_watch(
    profiles: DataFrame,
    baseline: Table,
    daily_psi: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain the daily population stability index (PSI) against a stored `baseline_profile`.

    The state is one row of bin counts per day and feature. That is small enough to need no
    watermark, so late profiles always count towards the day they were observed.
    """
    baseline_rows = baseline.read(profiles.sparkSession).collect()
    bin_edges = {row["feature"]: row["edges"] for row in baseline_rows}
    baseline_proportions = {row["feature"]: row["shares"] for row in baseline_rows}
    num_bins = len(baseline_rows[0]["shares"]) - 1
    with_date = profiles.withColumn("observed_date", utc_date("observed_at"))
    daily_stats = (
        with_bins(
            unpivot_numeric_features(with_date, list(bin_edges), ["observed_date"]),
            bin_edges,
        )
        .groupBy("observed_date", "feature")
        .agg(F.count("*").alias("day_rows"), bin_counts(num_bins).alias("counts"))
        .withColumn("psi", psi_from_counts("counts", "day_rows", baseline_proportions))
        .withColumn("month", month_start("observed_date"))
    )
    key = ["observed_date", "feature"]
    merge = partial(daily_psi.merge, key=key, partition="month", version="day_rows")
    with limit_state_partitions(profiles.sparkSession, at_most=2):
        return upsert_stream(daily_stats, merge, checkpoint, trigger)


def start_schema_watch(
    messages: DataFrame, notices: Table, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append a notice when a table's messages contain a new field, or a new type for a field.

    The `notices` table also serves as the state, tracking the fields and types already seen.
    """

    def report_schema_drift(batch: DataFrame, ctx: TriggerContext) -> None:
        existing_notices = notices.read_or_empty(ctx.spark, SCHEMA_NOTICES)
        new_notices = ctx.cache(find_first_occurrences(batch, existing_notices))
        if not new_notices.isEmpty():
            ctx.append(notices, new_notices)

    return for_each_trigger(messages, report_schema_drift, checkpoint, trigger)


def start_forest_scoring(
    profiles: DataFrame,
    model_table: Table,
    scores: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Score incoming profiles with a saved isolation forest, without refitting.

    The threshold is fixed, not the anomaly rate: stable periods flag few loads, drifting ones many.
    """
    model = ForestModel.load(profiles.sparkSession, model_table)
    valid_profiles = profiles.filter(is_usable(MEASURES))
    predictions = model.judge(
        model.score(valid_profiles, MEASURES).select("profile_id", "score")
    )
    return append_stream(predictions, scores, checkpoint, trigger)
