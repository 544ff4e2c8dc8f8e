"""Plans for outlier detection within each upstream table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.functions.stats import meets_threshold
from loadwatch.operators import outliers, zscores
from loadwatch.operators.clipping import zscore_clipping
from loadwatch.operators.readings import unpivot_numeric_features
from loadwatch.operators.records import parse_wire_timestamps, with_event_time
from loadwatch.plans.common import (
    LABELS_CTE,
    LOADS_CTE,
    READINGS_CTE,
    deviation_sql,
    zscore_sql,
)
from loadwatch.schemas import BY_TABLE, MEASURES, ROW_COUNT
from loadwatch.settings import MonitorSettings
from loadwatch.sources.catalog import read_input
from loadwatch.sources.replay import Replay
from loadwatch.sources.tables import Storage
from loadwatch.streaming.rolling import ZSCORE_HITS, start_rolling_zscore
from loadwatch.streaming.triggers import AVAILABLE_NOW

_COUNT_COLUMNS = ("row_id", "table_name", ROW_COUNT)

_FENCES = """quantile_cont({0}::DOUBLE, 0.25) OVER history AS q1,
    quantile_cont({0}::DOUBLE, 0.75) OVER history AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound"""


def window_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each table's latest load against the mean and stddev of its last ten row counts."""
    latest = zscores.window_moments(
        _read_row_counts(spark, data_dir), ROW_COUNT, BY_TABLE, ["row_id"]
    )
    return latest.select(
        "table_name",
        "window_rows",
        F.col("row_id").alias("latest_row_id"),
        F.col(ROW_COUNT).alias("latest_count"),
        F.col("mean").alias("mean_count"),
        "deviation",
        "zscore",
        meets_threshold(F.abs("zscore"), MonitorSettings().z_threshold).alias(
            "flagged"
        ),
    )


WINDOW_MOMENTS_SQL = f"""
WITH {LOADS_CTE}, latest AS (
    SELECT table_name, row_id, source_record_count, count(*) OVER recent AS n,
        count(x) OVER recent = n AS complete, avg(x) OVER recent AS mean,
        {deviation_sql("recent")} AS spread, {zscore_sql("recent")} AS z
    FROM loads WINDOW recent AS (PARTITION BY table_name ORDER BY row_id ROWS 9 PRECEDING)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY table_name))
SELECT table_name, n::INTEGER AS window_rows, row_id AS latest_row_id,
    source_record_count AS latest_count, if(complete, mean, NULL) AS mean_count,
    if(complete, if(spread = 0, 1, spread), NULL) AS deviation,
    if(complete, coalesce(z, 0), NULL) AS zscore,
    coalesce(round(abs(z), 9) >= 2.5, false) AS flagged
FROM latest
"""


def zscore_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect z-score outliers over a rolling ten-load window per table, ordered by event time."""
    loads = read_input(spark, data_dir, "table_batches")
    counts = with_event_time(loads).select(*_COUNT_COLUMNS, "event_time")
    unfiltered = parse_wire_timestamps(loads, {"table_timestamp": "event_time"})
    order_by = ["event_time", "row_id"]
    outliers_df = zscores.zscore_rolling(
        counts, ROW_COUNT, BY_TABLE, order_by, like=unfiltered
    )
    return outliers_df.drop("event_time").withColumnRenamed("mean", "mean_count")


ZSCORE_ROLLING_SQL = f"""
WITH {LOADS_CTE}
SELECT row_id, table_name, source_record_count, avg(x) OVER recent AS mean_count,
    {deviation_sql("recent")} AS deviation, {zscore_sql("recent")} AS zscore
FROM loads WHERE table_time IS NOT NULL
WINDOW recent AS (PARTITION BY table_name ORDER BY table_time, row_id ROWS 9 PRECEDING)
QUALIFY round(abs(zscore), 9) >= 2.5
"""


def zscore_rolling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect z-score outliers over each table's last ten loads as they arrive, across restarts."""
    storage = Storage.scratch(spark, "rolling-zscore")
    sink = storage.table("hits")
    checkpoint = storage.checkpoint("zscore")
    history = read_input(spark, data_dir, "table_batches").select(
        *_COUNT_COLUMNS, "batch_id"
    )
    for loads in Replay(history, "row_id"):
        start_rolling_zscore(loads, sink, checkpoint, AVAILABLE_NOW).awaitTermination()
    return sink.read_or_empty(spark, ZSCORE_HITS)


ZSCORE_ROLLING_STREAM_SQL = f"""
WITH {LOADS_CTE}
SELECT row_id, table_name, batch_id, source_record_count, {zscore_sql("recent")} AS zscore
FROM loads WINDOW recent AS (PARTITION BY table_name ORDER BY row_id ROWS 9 PRECEDING)
QUALIFY round(abs(zscore), 9) >= 2.5
"""


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect row count outliers by z-score over each table's full history."""
    outliers_df = zscores.zscore_outliers(
        _read_row_counts(spark, data_dir), ROW_COUNT, BY_TABLE
    )
    return outliers_df.withColumnRenamed("mean", "mean_count")


ZSCORE_OUTLIERS_SQL = f"""
WITH {LOADS_CTE}
SELECT row_id, table_name, source_record_count, avg(x) OVER history AS mean_count,
    {deviation_sql("history")} AS deviation, {zscore_sql("history")} AS zscore
FROM loads WHERE x IS NOT NULL WINDOW history AS (PARTITION BY table_name)
QUALIFY round(abs(zscore), 9) > 2.5
"""


def zscore_iterative_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by iterative sigma clipping, including those masked by larger outliers."""
    return zscore_clipping(_read_row_counts(spark, data_dir), ROW_COUNT, BY_TABLE)


ZSCORE_ITERATIVE_CLIPPING_SQL = f"""
WITH RECURSIVE {LOADS_CTE}, passes AS (
    SELECT row_id, table_name, x, 0 AS clip_round, 0::DOUBLE AS zscore
    FROM loads WHERE x IS NOT NULL
    UNION ALL
    SELECT row_id, table_name, x, clip_round + 1, {zscore_sql("remaining")}
    FROM passes WHERE round(abs(zscore), 9) <= 2.5 AND clip_round < 20
    WINDOW remaining AS (PARTITION BY table_name))
SELECT row_id, table_name, x::INTEGER AS source_record_count, clip_round, zscore
FROM passes WHERE round(abs(zscore), 9) > 2.5
"""


def moving_avg_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row count's deviation from the mean of its table's previous ten loads."""
    counts = _read_row_counts(spark, data_dir).dropna(subset=ROW_COUNT)
    return outliers.moving_avg_deviation(counts, ROW_COUNT, BY_TABLE, ["row_id"])


_MOVING_AVERAGES = f"""{LOADS_CTE}, moving AS (
    SELECT *, sum(x) OVER previous AS total, nullif(count(x) OVER previous, 0) AS n,
        coalesce(total <> 0 AND 2 * abs(n * x - total) > abs(total), false) AS flagged
    FROM loads WHERE x IS NOT NULL
    WINDOW previous AS (
        PARTITION BY table_name ORDER BY row_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))"""

MOVING_AVG_DEVIATION_SQL = f"""
WITH {_MOVING_AVERAGES}
SELECT row_id, table_name, source_record_count, total / n AS moving_avg,
    abs(n * x - total) / n AS abs_gap, abs_gap / nullif(abs(moving_avg), 0) AS rel_gap, flagged
FROM moving
"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads whose row count is outside their table's exact IQR fences."""
    return outliers.iqr_outliers(_read_row_counts(spark, data_dir), ROW_COUNT, BY_TABLE)


IQR_OUTLIERS_SQL = f"""
WITH {LOADS_CTE}
SELECT row_id, table_name, source_record_count, {_FENCES.format("x")},
    CASE WHEN x < lower_bound THEN 'low' WHEN x > upper_bound THEN 'high' END AS side
FROM loads WINDOW history AS (PARTITION BY table_name) QUALIFY side IS NOT NULL
"""


def iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate IQR fences per table and feature, with exact outlier counts."""
    profiles = read_input(spark, data_dir, "load_features")
    fences = outliers.approx_iqr_fences(profiles, MEASURES, BY_TABLE)
    feature_values = unpivot_numeric_features(profiles, MEASURES, BY_TABLE)
    return outliers.count_outliers(
        feature_values, "value", [*BY_TABLE, "feature"], fences
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads and failures by table and combination of z-score, IQR and moving-average flags."""
    loads = read_input(spark, data_dir, "table_batches")
    return outliers.detector_agreement(loads, ROW_COUNT, BY_TABLE, ["row_id"])


DETECTOR_AGREEMENT_SQL = f"""
WITH {_MOVING_AVERAGES}, judged AS (
    SELECT *, {zscore_sql("history")} AS z, {_FENCES.format("x")}
    FROM moving WINDOW history AS (PARTITION BY table_name))
SELECT table_name, coalesce(round(abs(z), 9) > 2.5, false) AS by_zscore,
    x < lower_bound OR x > upper_bound AS by_iqr, flagged AS by_moving_avg,
    count(*) AS load_count, count(*) FILTER (failed) AS failed_count
FROM judged GROUP BY ALL
"""


def detector_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the z-score and IQR detectors against manual review labels for each feature."""
    profiles = read_input(spark, data_dir, "load_features")
    labels = read_input(spark, data_dir, "load_reviews")
    return outliers.evaluate_detectors(profiles, labels, MEASURES, BY_TABLE)


DETECTOR_LABEL_EVALUATION_SQL = f"""
WITH {READINGS_CTE}, {LABELS_CTE}, limits AS (
    SELECT *, {_FENCES.format("v")}, min(v) OVER history < max(v) OVER history AS varies,
        abs(v - avg(v) OVER history) - 2.5 * stddev_pop(v) OVER history AS excess
    FROM readings WHERE v IS NOT NULL WINDOW history AS (PARTITION BY table_name, feature)
), judged AS (
    SELECT feature, label, unnest(['zscore', 'iqr']) AS detector,
        unnest([varies AND excess > 1e-9, greatest(lower_bound - v, v - upper_bound) > 1e-9]) AS hit
    FROM limits JOIN labels USING (profile_id)
), grid AS (
    SELECT *, unnest({list(MEASURES)}) AS feature
    FROM (SELECT unnest(['zscore', 'iqr']) AS detector))
SELECT detector, feature,
    count(*) FILTER (hit AND label = 1) AS true_pos,
    count(*) FILTER (hit AND label = 0) AS false_pos,
    count(*) FILTER (NOT hit AND label = 1) AS false_neg,
    count(*) FILTER (NOT hit AND label = 0) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM grid LEFT JOIN judged USING (detector, feature) GROUP BY detector, feature
"""


def _read_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "table_batches").select(*_COUNT_COLUMNS)
