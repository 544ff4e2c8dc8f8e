"""Rate limiting: an alert is sent only if a minimum gap has elapsed since the last sent alert.

Each decision depends on the previous one, so neither `lag` nor tumbling windows are sufficient.
Short histories are folded in one task. Long ones are processed in parallel by pointer doubling.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.times import HOUR, to_micros, seconds_between, shift_time
from loadwatch.operators.joins import join_group_stats, null_safe_join
from loadwatch.operators.ordered import as_of_join
from loadwatch.session import materialize

# Groups with up to this many alerts are folded in a single task, using about 60 MB of memory.
TASK_HISTORY_LIMIT = 1_500_000
# The fold copies its array of sent alerts on every append, so that array must stay small too.
_MAX_SENT_PER_FOLD = 10_000


def throttle_alerts(
    alerts: DataFrame,
    by: Sequence[str] = (),
    min_gap: timedelta = HOUR,
    tie_break: Sequence[str] = (),
    last_sent: DataFrame | None = None,
    task_limit: int = TASK_HISTORY_LIMIT,
) -> DataFrame:
    """Flag as `sent` each group's first alert and any at least `min_gap` after the last one sent.

    `by`, `alert_time` and `tie_break` uniquely identify an alert. Suppressed alerts stay in the
    result and do not reset the cooldown. Pass `last_sent`, with one `alert_time` per group, to
    resume from a previous run.
    """
    if min_gap <= timedelta(0):
        return alerts.withColumn("sent", F.lit(True))
    alerts = materialize(alerts)
    order = ["alert_time", *tie_break]
    queue = alerts.select(*by, *order, F.lit(True).alias("_is_new"))
    if last_sent is not None:
        previously_sent = last_sent.filter("alert_time IS NOT NULL").withColumn(
            "_is_new", F.lit(False)
        )
        queue = queue.unionByName(previously_sent, allowMissingColumns=True)
    throttle_fn = (
        _throttle_by_fold
        if _fits_one_task(alerts, by, min_gap, task_limit)
        else _throttle_by_pointer_doubling
    )
    sent_alerts = throttle_fn(queue, by, order, min_gap)
    joined = null_safe_join(
        alerts, sent_alerts.filter("_is_new"), [*by, *order], "left"
    )
    return joined.select(*alerts.columns, F.isnotnull("_is_new").alias("sent"))


def last_sent_times(alerts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's latest sent `alert_time`, for use as `last_sent` in the next run."""
    return (
        alerts.filter("sent").groupBy(*by).agg(F.max("alert_time").alias("alert_time"))
    )


def _fits_one_task(
    alerts: DataFrame, by: Sequence[str], min_gap: timedelta, limit: int
) -> bool:
    span_seconds = seconds_between(F.min("alert_time"), F.max("alert_time"))
    max_sent = F.least(F.count("*"), span_seconds / min_gap.total_seconds())
    exceeds_limit = (F.count("*") > limit) | (max_sent > _MAX_SENT_PER_FOLD)
    return (
        alerts.groupBy(*by)
        .agg(exceeds_limit.alias("too_long"))
        .filter("too_long")
        .isEmpty()
    )


def _throttle_by_fold(
    queue: DataFrame, by: Sequence[str], order: list[str], min_gap: timedelta
) -> DataFrame:
    """Fold over sorted time buckets of width `min_gap`, selecting at most one alert from each."""

    def append_first_eligible(sent_alerts: Column, bucket: Column) -> Column:
        cooldown_end = shift_time(F.element_at(sent_alerts, -1)["alert_time"], min_gap)
        eligible = F.filter(bucket, lambda alert: alert["alert_time"] >= cooldown_end)
        return F.concat(sent_alerts, F.slice(eligible, 1, 1))

    bucket_id = F.floor(F.unix_micros("alert_time") / to_micros(min_gap))
    histories = (
        queue.groupBy(*by, "_is_new", bucket_id)
        .agg(F.sort_array(F.collect_list(F.struct("_is_new", *order))).alias("stretch"))
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list("stretch")).alias("history"))
    )
    initial_sent = F.slice(F.get("history", 0), 1, 1)
    return histories.select(
        *by, F.inline(F.aggregate("history", initial_sent, append_first_eligible))
    )


def _throttle_by_pointer_doubling(
    queue: DataFrame, by: Sequence[str], order: list[str], min_gap: timedelta
) -> DataFrame:
    """Link each alert time to the next eligible one, then traverse the links by pointer doubling.

    With a stride of k, the first k sent times point to the next k. A year of hourly alerts
    takes 14 iterations.
    """
    time_key = [*by, "alert_time"]
    first_alert = F.min(F.struct("_is_new", *order)).alias("first")
    alert_times = materialize(queue.select(*time_key).distinct())
    cooldown_ends = alert_times.withColumn("_from", shift_time("alert_time", min_gap))
    targets = alert_times.selectExpr(*by, "alert_time AS _from", "alert_time AS _next")
    links = as_of_join(cooldown_ends, targets, by, "_from", forward=True).drop("_from")
    sent_times = materialize(
        queue.groupBy(*by).agg(first_alert).select(*by, "first.alert_time")
    )
    while True:
        links = materialize(links.filter("_next IS NOT NULL"))
        outgoing_links = join_group_stats(links, sent_times, time_key, stored=True)
        new_sent_times = materialize(
            outgoing_links.selectExpr(*by, "_next AS alert_time")
        )
        if new_sent_times.isEmpty():
            break
        sent_times = sent_times.union(new_sent_times)
        second_hop = links.selectExpr(*by, "alert_time AS _next", "_next AS _beyond")
        two_hop_links = join_group_stats(links, second_hop, [*by, "_next"], stored=True)
        links = two_hop_links.selectExpr(*time_key, "_beyond AS _next")
    candidates = join_group_stats(queue, sent_times, time_key, stored=True)
    return candidates.groupBy(*time_key).agg(first_alert).select(*by, "first.*")
