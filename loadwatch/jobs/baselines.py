"""Store the baseline that streaming jobs compare incoming profiles against."""

from pyspark.sql import DataFrame

from loadwatch.models.shared_forest import fit_and_predict
from loadwatch.operators.bins import baseline_profile
from loadwatch.schemas import MEASURES
from loadwatch.settings import ForestSettings
from loadwatch.sources.tables import Table


def write_baseline(
    profiles: DataFrame,
    bins_table: Table,
    forest_table: Table,
    settings: ForestSettings = ForestSettings(),
) -> None:
    """Write the bins for each measure and a calibrated isolation forest to two new tables."""
    model, _ = fit_and_predict(profiles, MEASURES, ["profile_id"], settings)
    if not model.can_isolate:
        raise ValueError("a baseline needs at least two profiles with finite measures")
    bins_table.create(baseline_profile(profiles, MEASURES))
    model.save(profiles.sparkSession, forest_table)
