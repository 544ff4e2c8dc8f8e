"""Mix sources to target weights using a sample balanced on word and document counts.

If a source's target is 1.3 times its size, every document is included once, and a second time with
probability 0.3. Independent draws would miss the target because a few long documents dominate the
variance; the cube method meets it while preserving the inclusion probabilities. Each source is
hash-partitioned into cells of bounded size, and the flight phase leaves at most two documents
undecided per cell. These are merged into fewer cells and the flight phase is repeated until a
single cell remains for the landing phase.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.llm import cube
from loadwatch.llm.text_stats import WORD_PATTERN
from loadwatch.operators.joins import join_group_stats, null_safe_join
from loadwatch.operators.ordered import SlicedWindow, latest_row
from loadwatch.session import materialize


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` (whitespace-delimited word count, 0 for null)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute `source_docs`, `source_size` and the `target` word count for each `source`.

    A budget of `total_share` times the total size is allocated by `weights` (one `source` and
    `weight` per row). Each target is capped at `max_epochs` times the source's size, and the excess
    is redistributed to the other sources by weight. Null is treated as a regular source. Sources
    without a positive weight get a target of 0.
    """
    totals = F.count("*").alias("source_docs"), F.sum("size").alias("source_size")
    weights = weights.select("source", F.col("weight").cast("double"))
    sources = null_safe_join(
        sizes.groupBy("source").agg(*totals), weights, ["source"], "left"
    )
    columns = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "cap": F.col("source_size") * max_epochs,
    }
    sources = materialize(sources.withColumns(columns))
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources reach their caps in order of cap / weight. Assuming all earlier sources
    # are capped gives a lower bound on the words per unit of weight; the largest bound is exact.
    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    window = SlicedWindow(active_sources, [], ["full_at", "source"])
    remaining_budget = budget - (F.col("cap_so_far") - F.col("cap"))
    bound = remaining_budget / F.expr("weight_total - weight_so_far + weight")
    level = (
        window.running_totals(active_sources, ["cap", "weight"])
        .agg(F.max(bound))
        .first()[0]
        or 0.0
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level).alias(
        "target"
    )
    return sources.select("source", "source_docs", "source_size", target)


def sample_balanced_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    cell_docs: int = 2048,
) -> DataFrame:
    """Return the sampled `copies` and words `taken` for each row of `compute_document_sizes`.

    Rows also include `source_size` and `target` from `compute_source_targets`. Each source deviates
    from its target by at most half a document, and from its expected number of copies by less than
    two. Documents are never truncated. Empty documents still count, and rows with a null or
    duplicate id are sampled separately. Size ties are broken by id, so results are deterministic
    under any partitioning. Other columns are ignored, and empty input produces empty output. Each
    flight phase cell holds about `cell_docs` documents.
    """
    if cell_docs < 2 * cube.NUM_CONSTRAINTS:
        raise ValueError("a cell must hold at least the leftovers of two others")
    targets = compute_source_targets(sizes, weights, total_share, max_epochs)
    max_cells = math.ceil(
        (targets.agg(F.max("source_docs")).first()[0] or 1) / cell_docs
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    cells_per_source = F.ceil(F.col("source_docs") / cell_docs)
    pending = join_group_stats(
        sizes.select("doc_id", "source", "size"), targets, ["source"], stored=True
    )
    pending = pending.withColumns(
        {
            "certain": F.floor(epochs),
            "chance": epochs - F.floor(epochs),
            "cell": F.pmod(F.xxhash64("doc_id", "size"), cells_per_source),
            "last_cell": cells_per_source - 1,
        }
    )
    decided_dfs = []
    fan_in = cell_docs // cube.NUM_CONSTRAINTS
    while True:
        pending = pending.withColumn(
            "seed", F.xxhash64(F.lit(seed), "source", "cell", "last_cell")
        )
        sampled = pending.groupBy("source", "cell").applyInArrow(
            _run_cell_flight_phase, pending.schema
        )
        if max_cells == 1:
            break
        sampled = materialize(sampled)
        is_undecided = ~F.col("chance").isin(0.0, 1.0)
        decided_dfs.append(sampled.filter(~is_undecided))
        merged_cells = {
            name: F.expr(f"{name} DIV {fan_in}") for name in ("cell", "last_cell")
        }
        pending = sampled.filter(is_undecided).withColumns(merged_cells)
        max_cells = math.ceil(max_cells / fan_in)
    copies = (F.col("certain") + F.col("chance")).cast("int")
    return reduce(DataFrame.union, decided_dfs, sampled).select(
        *["doc_id", "size", "source_size", "target"],
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document by its `copies` in `mix`, adding a one-based `copy` index.

    Rows that share an id, including null, are deduplicated to one row and their copies are summed.
    """
    # Wrapping the id in a struct makes the join null-safe and lets it reuse the window's shuffle.
    join_key = F.struct("doc_id").alias("id")
    tie_break = F.xxhash64("text", "source").alias("key")
    copies = (
        mix.groupBy(join_key).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    )
    rows = docs.select(join_key, tie_break, F.struct("*").alias("row"))
    selected = latest_row(rows, ["id"], ["key"]).join(copies, "id")
    repeated = selected.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return repeated.withColumn(
        "row", F.col("row").withField("copy", F.col("copy"))
    ).select("row.*")


def _run_cell_flight_phase(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by([("size", "descending"), ("doc_id", "ascending")])
    sizes = cell["size"].to_numpy().astype(float)
    rng = np.random.default_rng(cell["seed"][0].as_py() % 2**64)
    probabilities = cube.run_flight_phase(cell["chance"].to_numpy(), sizes, rng)
    if cell["last_cell"][0].as_py() == 0:
        probabilities = cube.run_landing_phase(probabilities, sizes)
    return cell.set_column(
        cell.column_names.index("chance"), "chance", pa.array(probabilities)
    )
