"""Track a deployed model's daily error rate from its predictions and later review verdicts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwatch.functions.stats import null_as_false
from loadwatch.functions.times import month_start, shift_time, utc_date
from loadwatch.operators.joins import join_group_stats, max_timestamps
from loadwatch.operators.verdicts import latest_verdict_times, latest_label
from loadwatch.schemas import INT, LONG, TIME, VERDICTS, layout
from loadwatch.session import materialize
from loadwatch.sources.tables import Table
from loadwatch.streaming.triggers import (
    DEFAULT_TRIGGER,
    KeyedState,
    TriggerContext,
    for_each_trigger,
)

DAILY_ERRORS = """
    observed_date date, predictions bigint, labelled bigint, false_alarms bigint, misses bigint,
    error_rate double
"""

_PREDICTION_COLUMNS = ("profile_id", "observed_at", "prediction")
_VERDICT_TIME_COLUMNS = ("called_bad_at", "called_good_at")
_REVIEWED_SCHEMA = layout(
    profile_id=LONG,
    observed_at=TIME,
    prediction=INT,
    **dict.fromkeys(_VERDICT_TIME_COLUMNS, TIME),
)
_COUNT_COLUMNS = ("predictions", "labelled", "false_alarms", "misses")


def start_error_tracking(
    profiles: DataFrame,
    verdicts: DataFrame,
    daily_errors: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    wait: timedelta = timedelta(hours=48),
) -> StreamingQuery:
    """Label each prediction with its latest verdict within `wait`, and count errors by day.

    Each stream must arrive in event-time order, but either may run ahead of the other. A prediction
    is counted immediately, and its day's counts are updated as verdicts arrive or change. The counts
    are running sums, so `daily_errors` must only be used with this checkpoint.
    """
    # Buffer predictions whose review window is still open, and verdicts that arrive before their prediction.
    prediction_state = KeyedState(
        checkpoint, "predictions", _REVIEWED_SCHEMA, ["profile_id"]
    )
    verdict_state = KeyedState(
        checkpoint, "early_verdicts", VERDICTS, ["profile_id"], DataFrame.distinct
    )
    deadline = shift_time("observed_at", wait)

    def process_batch(batch: DataFrame, ctx: TriggerContext) -> None:
        new_predictions = batch.filter("prediction IS NOT NULL").selectExpr(
            *_PREDICTION_COLUMNS, "true AS is_new"
        )
        new_verdicts = batch.filter("is_bad IS NOT NULL").select(*VERDICTS.names)
        stored_predictions = ctx.cache(prediction_state.recall(ctx, new_verdicts))
        predictions = new_predictions.unionByName(
            stored_predictions, allowMissingColumns=True
        )
        all_verdicts = new_verdicts.union(
            verdict_state.recall(ctx, new_predictions).select(*VERDICTS.names)
        )
        observed_times = predictions.select("profile_id", "observed_at")
        joined = materialize(
            join_group_stats(
                all_verdicts, observed_times, ["profile_id"], "left", stored=True
            )
        )
        on_time_verdicts = joined.filter(
            F.col("reviewed_at").between(F.col("observed_at"), deadline)
        )
        labelled = materialize(_apply_label_updates(predictions, on_time_verdicts))

        merge_columns = {
            "month": month_start("observed_date"),
            "trigger_number": F.lit(ctx.number),
        }
        deltas = _compute_daily_count_deltas(labelled).withColumns(merge_columns)
        daily_errors.merge(
            deltas, ["observed_date"], "month", "trigger_number", _merge_counts
        )

        last_reviewed, last_observed = max_timestamps(
            batch, "reviewed_at", "observed_at"
        )
        prediction_state.add(
            ctx, labelled, needed=~null_as_false(deadline < last_reviewed)
        )
        unmatched = joined.filter("observed_at IS NULL")
        verdict_state.add(
            ctx, unmatched, needed=~null_as_false(F.col("reviewed_at") < last_observed)
        )

    events = (
        profiles.filter("prediction IN (0, 1)")
        .select(*_PREDICTION_COLUMNS)
        .unionByName(verdicts.filter("is_bad IN (0, 1)"), allowMissingColumns=True)
    )
    return for_each_trigger(events, process_batch, checkpoint, trigger)


def _apply_label_updates(predictions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add each prediction's label before (`old_label`) and after (`label`) applying `verdicts`."""
    renames = {name: f"new_{name}" for name in _VERDICT_TIME_COLUMNS}
    updates = latest_verdict_times(verdicts).withColumnsRenamed(renames)
    return (
        predictions.withColumn("old_label", latest_label())
        .join(updates, "profile_id", "left")
        .withColumns(
            {name: F.greatest(name, f"new_{name}") for name in _VERDICT_TIME_COLUMNS}
        )
        .withColumn("label", latest_label())
    )


def _compute_daily_count_deltas(labelled: DataFrame) -> DataFrame:
    """Return the change in each day's counts caused by new predictions and updated labels."""

    def count_delta(condition: str) -> Column:
        current, previous = (
            F.expr(condition.format(name)) for name in ("label", "old_label")
        )
        return F.count_if(current) - F.count_if(previous)

    changed = labelled.filter("is_new OR NOT label <=> old_label")
    deltas = changed.groupBy(utc_date("observed_at").alias("observed_date")).agg(
        F.count_if("is_new").alias("predictions"),
        count_delta("{} IS NOT NULL").alias("labelled"),
        count_delta("prediction = 1 AND {} = 0").alias("false_alarms"),
        count_delta("prediction = 0 AND {} = 1").alias("misses"),
    )
    return deltas.withColumn(
        "error_rate", _error_rate({name: F.col(name) for name in _COUNT_COLUMNS})
    )


def _merge_counts(old: Column, new: Column) -> dict[str, Column]:
    sums = {name: old[name] + new[name] for name in _COUNT_COLUMNS}
    return {**sums, "error_rate": _error_rate(sums)}


def _error_rate(counts: dict[str, Column]) -> Column:
    return F.try_divide(counts["false_alarms"] + counts["misses"], counts["labelled"])
