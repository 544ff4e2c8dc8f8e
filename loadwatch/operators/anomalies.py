"""Anomaly detection for load records: run the detectors, then union and normalise their output.

Rows that share a `micro_batch_id` are evaluated together, across all upstream tables. Because the
grouping is a column, the same code handles a single streaming trigger and a historical backfill.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.loads import has_failed
from loadwatch.functions.times import utc_date
from loadwatch.models.forest import iforest_anomalies
from loadwatch.operators.zscores import zscore_latest
from loadwatch.schemas import BY_MICRO_BATCH, MESSAGE_KEY, ROW_COUNT
from loadwatch.settings import MonitorSettings

Detector = Callable[[DataFrame], DataFrame]

MONITORED_FIELDS = (
    "batch_id",
    "process_status",
    ROW_COUNT,
    "table_name",
    "load_timestamp",
)
# Sentinel written to the anomaly log when a detector produces no z-score.
NO_SCORE = -9999.0
# Fill values for null string columns in the anomaly log.
TEXT_FILL_VALUES = {
    "anomaly_type": "unknown",
    "process_status": "unknown",
    "table_name": "unknown",
    "load_timestamp": "",
}

_DETECTOR_COLUMNS = {"zscore": "double", "iso_pred": "int"}


def row_key(loads: DataFrame) -> Sequence[str]:
    """Return the key columns of a load: `row_id` if present, otherwise the message key."""
    return ("row_id",) if "row_id" in loads.columns else MESSAGE_KEY


def select_monitored_columns(loads: DataFrame) -> DataFrame:
    """Select only the columns the monitor needs, so long error messages are never read."""
    return loads.select(
        *row_key(loads), "micro_batch_id", "ingested_at", *MONITORED_FIELDS
    )


def failed_loads(loads: DataFrame) -> DataFrame:
    """Return rows whose status is exactly 'failed'."""
    return loads.filter(has_failed())


def tag_anomalies(df: DataFrame, anomaly_type: str) -> DataFrame:
    """Add `anomaly_type`, plus typed nulls for any score columns the detector does not produce."""
    missing = {
        name: dtype
        for name, dtype in _DETECTOR_COLUMNS.items()
        if name not in df.columns
    }
    nulls = {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    return df.withColumns({"anomaly_type": F.lit(anomaly_type), **nulls})


def union_anomalies(loads: DataFrame, detectors: Mapping[str, Detector]) -> DataFrame:
    """Return one row per load and triggered detector, with the same schema for all detectors."""
    tagged = [tag_anomalies(detect(loads), name) for name, detect in detectors.items()]
    columns = [*loads.columns, "anomaly_type", *_DETECTOR_COLUMNS]
    dfs = tagged or [tag_anomalies(loads.limit(0), "none")]
    return reduce(DataFrame.union, [df.select(*columns) for df in dfs])


def normalise_anomalies(anomalies: DataFrame) -> DataFrame:
    """Replace missing z-scores and null strings with the anomaly log's fill values."""
    score = F.nanvl(F.col("zscore").try_cast("double"), F.lit(None))
    fills = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(fill))
        for name, fill in TEXT_FILL_VALUES.items()
        if name in anomalies.columns
    }
    return anomalies.withColumns(
        {"zscore": F.coalesce(score, F.lit(NO_SCORE)), **fills}
    )


def build_detectors(
    settings: MonitorSettings, key: Sequence[str]
) -> dict[str, Detector]:
    """Build the detectors enabled in `settings`. `key` identifies a row and breaks ties.

    "Latest" is determined by lexicographic `batch_id` order, so counter 10 sorts before 9.
    """
    detectors: dict[str, Detector] = {}
    if settings.enable_rules:
        detectors["zscore"] = partial(
            zscore_latest,
            value=ROW_COUNT,
            by=BY_MICRO_BATCH,
            order=["batch_id", *key],
            n=settings.window_n,
            threshold=settings.z_threshold,
        )
        detectors["failed"] = failed_loads
    if settings.enable_forest:
        detectors["iso_forest"] = partial(
            iforest_anomalies,
            features=[ROW_COUNT],
            key=key,
            by=BY_MICRO_BATCH,
            settings=settings.forest,
        )
    return detectors


def detect_anomalies(
    loads: DataFrame, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Run the enabled detectors on `loads` and return the rows for the anomaly log."""
    detectors = build_detectors(settings, row_key(loads))
    return normalise_anomalies(
        union_anomalies(select_monitored_columns(loads), detectors)
    )


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Count anomalies per day, upstream table and detector, with per-table and daily totals."""
    counts = anomalies.groupBy(
        utc_date("ingested_at").alias("anomaly_date"), "table_name", "anomaly_type"
    ).agg(F.count("*").alias("anomaly_count"))
    per_table = counts.groupBy("anomaly_date", "table_name").agg(
        F.collect_list(F.struct("anomaly_type", "anomaly_count")).alias("per_detector"),
        F.sum("anomaly_count").alias("table_total"),
    )
    per_day = counts.groupBy("anomaly_date").agg(
        F.sum("anomaly_count").alias("day_total")
    )
    return per_table.join(per_day, "anomaly_date").select(
        "anomaly_date",
        "table_name",
        F.inline("per_detector"),
        "table_total",
        "day_total",
    )
