"""Feature binning with fixed edges, for drift checks that report or store per-bin results."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwatch.functions.stats import psi_term
from loadwatch.operators.periods import period_counts
from loadwatch.operators.quantiles import bin_edges
from loadwatch.operators.readings import unpivot_numeric_features, add_placeholder_rows

NULL_BIN = 0

# Ascending bin edges by feature name.
Edges = Mapping[str, Sequence[float]]


def with_bins(df: DataFrame, edges: Edges) -> DataFrame:
    """Add `bin_number`: 0 for null, else 1 plus the number of edges strictly below the value."""
    max_edges = max(map(len, edges.values()), default=0)
    # Unrolled because a higher-order function over the array would disable whole-stage codegen.
    terms = ["1", *[f"IF(get(_edges, {k}) < value, 1, 0)" for k in range(max_edges)]]
    bin_number = F.when(F.isnull("value"), NULL_BIN).otherwise(
        F.expr(" + ".join(terms))
    )
    with_edges = df.withColumn("_edges", _feature_array(edges)).filter(
        "_edges IS NOT NULL"
    )
    return with_edges.withColumn("bin_number", bin_number).drop("_edges")


def bin_counts(bins: int) -> Column:
    """Aggregate the row count of each bin into an array, with the null bin first."""
    return F.array(
        *[F.expr(f"count_if(bin_number = {index})") for index in range(bins + 1)]
    )


def baseline_profile(
    baseline: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Return one row per feature with its exact quantile `edges` and baseline bin `shares`."""
    unpivoted = unpivot_numeric_features(baseline, features)
    quantile_edges = dict(bin_edges(unpivoted, "value", ["feature"], bins).collect())
    edges = {feature: quantile_edges.get(feature, []) for feature in features}
    binned = add_placeholder_rows(with_bins(unpivoted, edges), feature=features)
    histograms = binned.groupBy("feature").agg(
        bin_counts(bins).alias("counts"), F.count("bin_number").alias("base_rows")
    )
    shares = F.transform("counts", lambda count: F.try_divide(count, "base_rows"))
    return histograms.select(
        "feature",
        "base_rows",
        _feature_array(edges).alias("edges"),
        shares.alias("shares"),
    )


def psi_from_counts(counts: str, total: str, base_shares: Edges) -> Column:
    """Compute the PSI of an array of bin `counts` against the feature's baseline shares."""
    terms = F.zip_with(
        _feature_array(base_shares),
        counts,
        lambda share, count: psi_term(share, count / F.col(total)),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def psi_by_bin(
    df: DataFrame, features: Sequence[str], bins: int = 10, rank_error: float = 0.0002
) -> DataFrame:
    """Return each bin's upper edge, exact row counts and PSI contribution, including empty bins.

    Edges are approximate baseline quantiles with a relative rank error of at most `rank_error`.
    Features with no baseline values are excluded.
    """
    probabilities = [k / bins for k in range(1, bins)]
    approx_edges = F.percentile_approx("value", probabilities, round(1 / rank_error))
    unpivoted = unpivot_numeric_features(df, features, ["is_current"])
    base_values = unpivot_numeric_features(
        df.filter("NOT is_current"), features
    ).dropna()
    edges = dict(base_values.groupBy("feature").agg(approx_edges).collect())

    binned = with_bins(unpivoted, edges)
    binned = add_placeholder_rows(binned, feature=edges, bin_number=range(bins + 1))
    bin_number = F.col("bin_number")
    feature_window = Window.partitionBy("feature")
    base_share, cur_share = (
        F.try_divide(name, F.sum(name).over(feature_window))
        for name in ("base_rows", "cur_rows")
    )
    counts = binned.groupBy("feature", bin_number).agg(*period_counts())
    return counts.select(
        "feature",
        bin_number,
        F.get(_feature_array(edges), bin_number - 1).alias("upper_edge"),
        "base_rows",
        "cur_rows",
        psi_term(base_share, cur_share).alias("psi_part"),
    )


def _feature_array(arrays_by_feature: Edges) -> Column:
    """Look up the array for the row's `feature` in a literal map."""
    lookup = F.from_json(
        F.lit(json.dumps(arrays_by_feature)), "map<string, array<double>>"
    )
    return F.try_element_at(lookup, F.col("feature"))
