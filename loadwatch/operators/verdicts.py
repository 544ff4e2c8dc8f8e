"""Labels derived from manual reviews of profiled loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_verdict_times(verdicts: DataFrame) -> DataFrame:
    """Return each profile's latest bad and good verdict times. Both can be merged with `max`."""
    reviewed_at = F.col("reviewed_at")
    is_bad = F.col("is_bad")
    return verdicts.groupBy("profile_id").agg(
        F.max(F.when(is_bad == 1, reviewed_at)).alias("called_bad_at"),
        F.max(F.when(is_bad == 0, reviewed_at)).alias("called_good_at"),
    )


def latest_label() -> Column:
    """Return 1 if the latest verdict is bad, 0 if good, or null if none exists. Ties return 1."""
    is_latest_bad = F.col("called_bad_at") == F.greatest(
        "called_bad_at", "called_good_at"
    )
    return F.when(is_latest_bad, 1).when(F.isnotnull("called_good_at"), 0)


def with_labels(profiles: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add a `label` column with each profile's latest verdict, or null if it has none."""
    labels = latest_verdict_times(verdicts).select(
        "profile_id", latest_label().alias("label")
    )
    return profiles.join(labels, "profile_id", "left")
