"""Plans that detect drift between the baseline and current periods."""

from pyspark.sql import DataFrame, SparkSession

from loadwatch.functions.times import utc_date
from loadwatch.jobs.drift_monitor import FINDINGS_SCHEMA, run_drift_monitor
from loadwatch.operators import bins, drift, schema_drift, sketches
from loadwatch.operators.periods import label_periods, split_at
from loadwatch.operators.records import with_event_time
from loadwatch.operators.verdicts import with_labels
from loadwatch.plans.common import (
    BASELINE_END,
    LABELS_CTE,
    LOADS_CTE,
    MEMBERS_CTE,
    METRIC_LOG_CTE,
    PROFILES_CTE,
    READINGS_CTE,
)
from loadwatch.schemas import BY_TABLE, CATEGORIES, LOAD_FIELDS, MEASURES, ROW_COUNT
from loadwatch.sources.catalog import read_input
from loadwatch.sources.replay import Replay
from loadwatch.sources.tables import Storage
from loadwatch.streaming.drift import (
    DAILY_PSI,
    SCHEMA_NOTICES,
    start_psi_watch,
    start_schema_watch,
)
from loadwatch.streaming.model_errors import DAILY_ERRORS, start_error_tracking
from loadwatch.streaming.triggers import AVAILABLE_NOW

_NULLABLE_FIELDS = [name for name in LOAD_FIELDS if name != "table_name"]

_PSI = "sum((greatest(c, 1e-6) - greatest(b, 1e-6)) * ln(greatest(c, 1e-6) / greatest(b, 1e-6)))"
_KS_COEFFICIENT = "sqrt(-ln(0.025) / 2)"


def _binned_sql(source: str, group_by: str) -> str:
    """Build SQL that assigns each value `v` in `source` to a baseline decile `bin`."""
    return f"""
    SELECT *, if(v IS NULL, -1, coalesce(len([e FOR e IN edges IF e < v]), 0)) AS bin
    FROM (SELECT *, row({group_by}) AS group_key FROM {source}) LEFT JOIN (
        SELECT group_key, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT row({group_by}) AS group_key, list(v ORDER BY v) AS sorted
              FROM {source} WHERE NOT is_current AND v IS NOT NULL GROUP BY ALL)
    ) USING (group_key)"""


def _shares_sql(source: str, group_by: str) -> str:
    """Build SQL for baseline (`b`) and current (`c`) bin proportions and row counts per group."""
    return f"""
    SELECT {group_by}, sum(base) OVER sides::BIGINT AS base_rows,
        sum(cur) OVER sides::BIGINT AS cur_rows,
        base, cur, base / nullif(base_rows, 0) AS b, cur / nullif(cur_rows, 0) AS c
    FROM (SELECT {group_by}, bin, count(*) FILTER (NOT is_current) AS base,
              count(*) FILTER (is_current) AS cur FROM ({source}) GROUP BY ALL)
    WINDOW sides AS (PARTITION BY {group_by})"""


def _ks_sql(source: str, group_by: str) -> str:
    """Build SQL for each group's baseline and current sample sizes and KS distance on `v`."""
    return f"""
    SELECT {group_by}, base_n, cur_n,
        max(abs(base / nullif(base_n, 0) - cur / nullif(cur_n, 0))) AS ks_distance
    FROM (SELECT {group_by},
              count(v) FILTER (NOT is_current) OVER sides AS base_n,
              count(v) FILTER (is_current) OVER sides AS cur_n,
              count(v) FILTER (NOT is_current) OVER (sides ORDER BY v) AS base,
              count(v) FILTER (is_current) OVER (sides ORDER BY v) AS cur
          FROM {source} WINDOW sides AS (PARTITION BY {group_by}))
    GROUP BY ALL"""


def _moments_sql(group_by: str) -> str:
    """Build SQL for period means, standard deviations and mean shift per group of `readings`."""
    return f"""
    SELECT {group_by}, avg(base) AS base_mean, avg(cur) AS cur_mean,
        if(min(base) = max(base), 0, stddev_pop(base)) AS base_deviation,
        if(min(cur) = max(cur), 0, stddev_pop(cur)) AS cur_deviation,
        (cur_mean - base_mean) / nullif(base_deviation, 0) AS mean_shift
    FROM (SELECT *, if(is_current, NULL, v) AS base, if(is_current, v, NULL) AS cur FROM readings)
    GROUP BY {group_by}"""


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) per upstream table and numeric feature."""
    return drift.psi_drift(_read_profile_periods(spark, data_dir), MEASURES, BY_TABLE)


PSI_DRIFT_SQL = f"""
WITH {READINGS_CTE}
SELECT table_name, feature, base_rows, cur_rows, if(base_rows * cur_rows > 0, {_PSI}, NULL) AS psi
FROM ({_shares_sql(_binned_sql("readings", "table_name, feature"), "table_name, feature")})
GROUP BY table_name, feature, base_rows, cur_rows
"""


def psi_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI for each table's stages and formats, and count added and removed categories."""
    return drift.psi_category_drift(
        _read_profile_periods(spark, data_dir), CATEGORIES, BY_TABLE
    )


_CATEGORY_BINS = f"""SELECT table_name, is_current, unnest({list(CATEGORIES)}) AS feature,
    unnest([{", ".join(CATEGORIES)}]) AS bin FROM profiles"""

PSI_CATEGORY_DRIFT_SQL = f"""
WITH {PROFILES_CTE}
SELECT table_name, feature, base_rows, cur_rows, if(base_rows * cur_rows > 0, {_PSI}, NULL) AS psi,
    count(*) FILTER (base = 0) AS new_categories, count(*) FILTER (cur = 0) AS vanished_categories
FROM ({_shares_sql(_CATEGORY_BINS, "table_name, feature")})
GROUP BY table_name, feature, base_rows, cur_rows
"""


def psi_bins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each numeric feature's PSI by bin, using approximate baseline deciles."""
    return bins.psi_by_bin(_read_profile_periods(spark, data_dir), MEASURES)


def psi_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PSI per numeric feature incrementally as post-baseline profiles arrive."""
    storage = Storage.scratch(spark, "daily-psi")
    baseline = storage.table("baseline")
    sink = storage.table("psi")
    checkpoint = storage.checkpoint("psi")
    baseline_df, current_df = split_at(
        read_input(spark, data_dir, "load_features"), "observed_at", BASELINE_END
    )
    baseline.create(bins.baseline_profile(baseline_df, MEASURES))
    for profiles in Replay(
        current_df.select("profile_id", "observed_at", *MEASURES), "profile_id"
    ):
        start_psi_watch(
            profiles, baseline, sink, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    return sink.read_or_empty(spark, DAILY_PSI)


PSI_DRIFT_STREAM_SQL = f"""
WITH {READINGS_CTE}, binned AS ({_binned_sql("readings", "feature")}), counts AS (
    SELECT if(is_current, observed_at::DATE, NULL) AS observed_date, feature,
        count(*) AS n, histogram(bin) AS per_bin
    FROM binned GROUP BY ALL
), shares AS (
    SELECT *, coalesce(per_bin[bin], 0) / n AS share
    FROM (SELECT *, unnest(range(-1, 10)) AS bin FROM counts))
SELECT observed_date, feature, n AS day_rows, if(count(b) > 0, {_PSI}, NULL) AS psi
FROM (SELECT *, share AS c FROM shares WHERE observed_date IS NOT NULL)
LEFT JOIN (SELECT feature, bin, share AS b FROM shares WHERE observed_date IS NULL)
    USING (feature, bin)
GROUP BY observed_date, feature, n
"""


def data_drift_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each table's row-count distribution that shifted from baseline."""
    drift_df = drift.data_drift_pct(
        _read_load_periods(spark, data_dir), [ROW_COUNT], BY_TABLE
    )
    return drift_df.drop("feature")


DATA_DRIFT_PCT_SQL = f"""
WITH {LOADS_CTE}, counts AS (SELECT table_name, is_current, source_record_count AS v FROM loads)
SELECT table_name, base_rows, cur_rows, 50 * sum(abs(c - b)) AS drift_pct
FROM ({_shares_sql(_binned_sql("counts", "table_name"), "table_name")}) GROUP BY ALL
"""


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov test per upstream table and numeric feature."""
    return drift.ks_drift(_read_profile_periods(spark, data_dir), MEASURES, BY_TABLE)


KS_DRIFT_SQL = f"""
WITH {READINGS_CTE}
SELECT *, {_KS_COEFFICIENT} * sqrt(1 / nullif(base_n, 0) + 1 / nullif(cur_n, 0)) AS critical_value,
    coalesce(ks_distance > critical_value, false) AS drifted
FROM ({_ks_sql("readings", "table_name, feature")})
"""


def ks_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a day-over-day KS test on each table's row counts to identify when drift started."""
    loads = with_event_time(read_input(spark, data_dir, "table_batches"))
    dated_df = loads.withColumn("load_date", utc_date("event_time"))
    return drift.ks_day_over_day(dated_df, ROW_COUNT, "load_date", BY_TABLE).drop(
        "critical_value"
    )


KS_DAY_OVER_DAY_SQL = f"""
WITH {LOADS_CTE}, roles AS (
    SELECT table_name, x AS v, table_time::DATE + unnest([0, 1]) AS load_date,
        unnest([true, false]) AS is_current
    FROM loads WHERE table_time IS NOT NULL)
SELECT table_name, load_date, base_n AS previous_n, cur_n AS day_n, ks_distance,
    ks_distance > {_KS_COEFFICIENT} * sqrt(1 / base_n + 1 / cur_n) AS drifted
FROM ({_ks_sql("roles", "table_name, load_date")}) WHERE base_n > 0 AND cur_n > 0
"""


def ks_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise KS distances between days for each numeric feature, to within 0.01."""
    profiles = read_input(spark, data_dir, "load_features")
    dated_df = profiles.withColumn("observed_date", utc_date("observed_at"))
    return sketches.ks_between_days(dated_df, MEASURES, "observed_date")


def null_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in null rate per upstream table and load record field."""
    return drift.null_rate_change(
        _read_load_periods(spark, data_dir), _NULLABLE_FIELDS, BY_TABLE
    )


NULL_RATE_CHANGE_SQL = f"""
WITH {LOADS_CTE}, cells AS (
    SELECT table_name, is_current, unnest({_NULLABLE_FIELDS}) AS column_name,
        unnest([{", ".join(f"{name} IS NULL" for name in _NULLABLE_FIELDS)}]) AS missing
    FROM loads)
SELECT table_name, column_name,
    count(*) FILTER (NOT is_current) AS base_rows, count(*) FILTER (is_current) AS cur_rows,
    100 * avg(missing::INTEGER) FILTER (NOT is_current) AS base_null_pct,
    100 * avg(missing::INTEGER) FILTER (is_current) AS cur_null_pct,
    cur_null_pct - base_null_pct AS change_points,
    coalesce(round(change_points, 11) > 5, false) AS flagged
FROM cells GROUP BY table_name, column_name
"""


def moment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shifts in mean and standard deviation per upstream table and numeric feature."""
    return drift.moment_drift(
        _read_profile_periods(spark, data_dir), MEASURES, BY_TABLE
    )


MOMENT_DRIFT_SQL = f"""
WITH {READINGS_CTE}
SELECT *, cur_deviation / nullif(base_deviation, 0) AS deviation_ratio,
    coalesce(round(abs(mean_shift), 9) > 0.5 OR round(deviation_ratio, 9) NOT BETWEEN 0.5 AND 2,
        false) AS drifted
FROM ({_moments_sql("table_name, feature")})
"""


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a significant increase in the deployed model's error rate per upstream table."""
    reviews = read_input(spark, data_dir, "load_reviews")
    labelled_df = with_labels(_read_profile_periods(spark, data_dir), reviews)
    return drift.concept_drift(labelled_df, by=BY_TABLE)


CONCEPT_DRIFT_SQL = f"""
WITH {PROFILES_CTE}, {LABELS_CTE}, judged AS (
    SELECT table_name, is_current, (prediction <> label)::INTEGER AS wrong
    FROM profiles JOIN labels USING (profile_id) WHERE prediction IN (0, 1))
SELECT table_name,
    count(*) FILTER (NOT is_current) AS base_n, count(*) FILTER (is_current) AS cur_n,
    avg(wrong) FILTER (NOT is_current) AS base_error, avg(wrong) FILTER (is_current) AS cur_error,
    (cur_error - base_error)
        / nullif(sqrt(avg(wrong) * (1 - avg(wrong)) * (1 / base_n + 1 / cur_n)), 0) AS z,
    coalesce(round(z, 9) > 3, false) AS drifted
FROM judged GROUP BY table_name
"""


def concept_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's daily error rate from the prediction and review streams."""
    storage = Storage.scratch(spark, "model-errors")
    sink = storage.table("daily_errors")
    checkpoint = storage.checkpoint("errors")
    predictions = read_input(spark, data_dir, "load_features")
    replays = (
        Replay(
            predictions.select("profile_id", "observed_at", "prediction"), "observed_at"
        ),
        Replay(read_input(spark, data_dir, "load_reviews"), "reviewed_at"),
    )
    for profiles, reviews in zip(*replays, strict=True):
        query = start_error_tracking(profiles, reviews, sink, checkpoint, AVAILABLE_NOW)
        query.awaitTermination()
    return sink.read_or_empty(spark, DAILY_ERRORS)


CONCEPT_DRIFT_STREAM_SQL = f"""
WITH {PROFILES_CTE}, judged AS (
    SELECT p.profile_id, observed_at, prediction, last(is_bad ORDER BY reviewed_at, is_bad) AS label
    FROM profiles p LEFT JOIN load_reviews r ON p.profile_id = r.profile_id AND is_bad IN (0, 1)
        AND make_timestamp(epoch_us(reviewed_at))
            BETWEEN observed_at AND observed_at + INTERVAL 48 HOUR
    WHERE prediction IN (0, 1) GROUP BY ALL)
SELECT observed_at::DATE AS observed_date, count(*) AS predictions, count(label) AS labelled,
    count(*) FILTER (prediction > label) AS false_alarms,
    count(*) FILTER (prediction < label) AS misses,
    (false_alarms + misses) / nullif(labelled, 0) AS error_rate
FROM judged GROUP BY observed_date
"""


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and type changes in the raw JSON messages."""
    messages = read_input(spark, data_dir, "load_messages")
    return schema_drift.schema_changes(
        label_periods(messages, "broker_time", BASELINE_END)
    )


SCHEMA_CHANGES_SQL = f"""
WITH {MEMBERS_CTE}, sides AS (
    SELECT member_name, if(is_current, NULL, member_type) AS base,
        if(is_current, member_type, NULL) AS cur
    FROM members WHERE member_type IS NOT NULL)
SELECT member_name, count(base) AS base_rows, count(cur) AS cur_rows,
    coalesce(string_agg(DISTINCT base, ',' ORDER BY base), '') AS base_types,
    coalesce(string_agg(DISTINCT cur, ',' ORDER BY cur), '') AS cur_types,
    CASE WHEN base_rows = 0 THEN 'added' WHEN cur_rows = 0 THEN 'removed'
         WHEN base_types <> cur_types THEN 'retyped' ELSE 'unchanged' END AS change_kind
FROM sides GROUP BY member_name
"""


def schema_watch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification the first time an upstream table sends a JSON field with a given type."""
    storage = Storage.scratch(spark, "schema-watch")
    sink = storage.table("notices")
    checkpoint = storage.checkpoint("schemas")
    for messages in Replay(read_input(spark, data_dir, "load_messages"), "broker_time"):
        start_schema_watch(messages, sink, checkpoint, AVAILABLE_NOW).awaitTermination()
    return sink.read_or_empty(spark, SCHEMA_NOTICES)


SCHEMA_WATCH_STREAM_SQL = f"""
WITH {MEMBERS_CTE}
SELECT if(json_type(document, 'table_name') = 'VARCHAR', document ->> 'table_name', NULL)
        AS table_name,
    member_name, member_type AS json_type, broker_time AS first_seen, topic_partition, log_offset,
    CASE WHEN member_name NOT IN {LOAD_FIELDS} THEN 'unknown_member'
         WHEN member_type = if(member_name IN ('run_id', 'table_id', 'source_record_count'),
                               'integer', 'string') THEN 'expected'
         ELSE 'wrong_type' END AS verdict
FROM members WHERE member_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, member_name, member_type
                           ORDER BY broker_time, topic_partition, log_offset) = 1
"""


def table_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check feature drift, schema changes and metric degradation, returning the stored findings."""
    findings_table = Storage.scratch(spark, "drift-monitor").table("findings")
    input_names = ("load_features", "load_messages", "system_metrics")
    inputs = [read_input(spark, data_dir, name) for name in input_names]
    run_drift_monitor(*inputs, findings_table, BASELINE_END.date())
    return findings_table.read(spark, FINDINGS_SCHEMA).drop("split_date")


TABLE_DRIFT_MONITOR_SQL = f"""
WITH {READINGS_CTE}, {MEMBERS_CTE}, {METRIC_LOG_CTE}, features AS (
    SELECT * FROM (SELECT unnest({list(MEASURES)}) AS feature)
    LEFT JOIN (SELECT feature, if(count(b * c) > 0, {_PSI}, NULL) AS psi
               FROM ({_shares_sql(_binned_sql("readings", "feature"), "feature")})
               GROUP BY feature) USING (feature)
    LEFT JOIN ({_ks_sql("readings", "feature")}) USING (feature)
    LEFT JOIN ({_moments_sql("feature")}) USING (feature)
    LEFT JOIN (SELECT feature, 100 * (avg((v IS NULL)::INTEGER) FILTER (is_current)
                   - avg((v IS NULL)::INTEGER) FILTER (NOT is_current)) AS null_rise
               FROM readings GROUP BY feature) USING (feature)
), presence AS (
    SELECT member_name,
        100 * count(*) FILTER (NOT is_current)
            / (SELECT nullif(count(document), 0) FROM messages WHERE NOT is_current) AS b,
        100 * count(*) FILTER (is_current)
            / (SELECT nullif(count(document), 0) FROM messages WHERE is_current) AS c
    FROM members GROUP BY member_name
), means AS (
    SELECT metric_name, avg(metric_value) FILTER (isfinite(metric_value) AND NOT is_current) AS b,
        avg(metric_value) FILTER (isfinite(metric_value) AND is_current) AS c,
        (c - b) / nullif(abs(b), 0) AS shift
    FROM metric_log GROUP BY metric_name
), findings(check_name, subject, statistic, beyond_limit) AS (
    SELECT 'psi', feature, psi, psi > 0.2 FROM features
    UNION ALL SELECT 'ks', feature, ks_distance,
        ks_distance > 1.3581 * sqrt(1 / base_n + 1 / cur_n) FROM features
    UNION ALL SELECT 'null_rate', feature, null_rise, round(null_rise, 11) > 5 FROM features
    UNION ALL SELECT 'mean_shift', feature, mean_shift,
        round(abs(mean_shift), 9) > 0.5 FROM features
    UNION ALL SELECT 'schema', member_name, c - b, b * c = 0 FROM presence
    UNION ALL SELECT 'metric', metric_name, shift,
        round(if(metric_name LIKE 'throughput%', -shift, shift), 9) > 0.2 FROM means)
SELECT check_name, subject, statistic, coalesce(beyond_limit, false) AS flagged FROM findings
"""


def _read_profile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_periods(
        read_input(spark, data_dir, "load_features"), "observed_at", BASELINE_END
    )


def _read_load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_periods(
        read_input(spark, data_dir, "table_batches"), "ingested_at", BASELINE_END
    )
