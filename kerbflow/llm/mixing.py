"""Mix sources to target weights, fitting each source's budget as a subset-sum problem.

Documents are counted by source and exact size. Per-size quotas are computed from that histogram
alone, then filled by ranking the documents in a seeded random order.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.llm.corpus import ROW_KEY_COLUMNS, WORD_PATTERN, group_key, select_texts
from kerbflow.llm.tables import (
    materialize_lookup,
    materialize,
    with_ranks,
    with_running_sums,
)

# The portion of each budget reserved for the knapsack solver. Its DP table is about twice as long.
KNAPSACK_BUDGET = 2**15

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    The total budget, ``share`` times the corpus size, is split across sources by ``weights``. Pass
    either a mapping by source name (unlisted sources get zero) or a list that is cycled over the
    sources in code point order, nulls last. Each source is capped at ``max_epochs`` times its size,
    and the excess is redistributed by weight. ``size`` is an expression over ``text`` and defaults
    to the word count.

    Each source is repeated for as many full epochs as its ``target`` allows. The remainder is met
    exactly if the knapsack solver finds a matching subset, and otherwise by the nearest sum found.

    Returns one row per input row, with ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken``. The result is independent of partitioning. Null is treated as a separate source. Rows
    without words use no budget and are included once per full epoch of their source. Duplicate
    rows and rows with null ids are treated like any other row.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    rows = select_texts(docs, "source").select(
        *ROW_KEY_COLUMNS,
        "source",
        group_key("source").alias("source_key"),
        zeroifnull(size).cast("long").alias("size"),
    )
    rows = materialize(rows)
    histogram = materialize(rows.groupBy("source", "source_key", "size").count())
    sources = histogram.groupBy("source", "source_key").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    targets = _with_targets(
        materialize(_with_weights(sources, weights)), share, max_epochs
    )
    targets = materialize_lookup(targets.select("source_key", "source_size", "target"))
    quotas = _with_quotas(histogram.drop("source").join(targets, "source_key"), seed)

    hashed = rows.withColumn("draw", xxhash64(lit(seed), *ROW_KEY_COLUMNS))
    ranked = with_ranks(
        hashed, ["draw", *ROW_KEY_COLUMNS], within=["source_key", "size"]
    )
    copies = col("epochs") + (col("rank") < col("quota")).cast("long")
    return ranked.join(materialize_lookup(quotas), ["source_key", "size"]).select(
        *ROW_KEY_COLUMNS,
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``, to fill ``budget``.

    ``sizes`` must be in descending order. Most of the budget is allocated proportionally across
    sizes to preserve the source's length distribution.
    """
    base_quotas = _allocate_proportionally(
        sizes, counts, max(0, budget - KNAPSACK_BUDGET)
    )
    return base_quotas + _nearest_subset_sum(
        sizes, counts - base_quotas, budget - int(sizes @ base_quotas), rng
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(value) for value in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("needs at least one weight, and none below zero")
    if is_mapping:
        matches = (
            when(col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        )
        return sources.withColumn("weight", coalesce(*matches, lit(0.0)))
    ranked = with_ranks(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
    )
    return ranked.withColumn("weight", lit(values)[col("rank") % len(values)])


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: each source's target is ``min(cap, scale * weight)``.

    Sources saturate in order of size per unit weight. For each source, capping all earlier sources
    and splitting the remaining budget by weight gives a lower bound on the scale. One of these
    bounds is exact, so the maximum is used.
    """
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = col("source_size") * max_epochs
    weighted = sources.filter("weight > 0").withColumn("full_at", cap / col("weight"))
    sum_columns = {"caps_before": cap, "weight_before": col("weight")}
    running_sums = with_running_sums(weighted, ["full_at", "source_key"], sum_columns)
    remaining_budget = share * (total_size or 0) - col("caps_before")
    scale = try_divide(remaining_budget, lit(total_weight) - col("weight_before"))
    scale = running_sums.agg(F.max(scale)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(cap.cast("double"), scale * col("weight"))
    )


def _with_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Add ``epochs`` (full passes over the source) and ``quota`` (extra documents of each size).

    Each group has one row per distinct size, so at most ``sqrt(2 * source_size)`` rows.
    """

    def compute_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending")])
        first_row = group.slice(0, 1).to_pylist()[0]
        epochs, budget = divmod(
            round(first_row["target"]), max(1, first_row["source_size"])
        )
        rng = np.random.default_rng([seed % 2**64, first_row["source_key"] % 2**64])
        quotas = fit_budget(
            group["size"].to_numpy(), group["count"].to_numpy(), budget, rng
        )
        group = group.append_column("epochs", pa.array(np.full(len(group), epochs)))
        return group.append_column("quota", pa.array(quotas))

    input_schema = (
        "source_key long, size long, count long, source_size long, target double"
    )
    return histogram.groupBy("source_key").applyInArrow(
        compute_quotas, f"{input_schema}, epochs long, quota long"
    )


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each count within ``budget``, carrying remainders forward."""
    quotas = np.zeros_like(counts)
    total_size = int(sizes @ counts)
    cumulative_size = 0
    allocated_size = 0
    for i in np.flatnonzero(sizes):
        size, count = int(sizes[i]), int(counts[i])
        cumulative_size += size * count
        quotas[i] = min(
            count, (budget * cumulative_size // total_size - allocated_size) // size
        )
        allocated_size += size * int(quotas[i])
    return quotas


def _nearest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack: pick up to ``counts`` of each size to sum nearest to ``budget``."""
    max_sum = budget + min(budget, int(sizes.max(initial=0)))
    # Track the bundle that first reached each sum. Sizes are shuffled by seed to avoid bias.
    backpointers = np.full(max_sum + 1, -1, np.int32)
    backpointers[0] = 0
    bundles = [
        (i, n_docs)
        for i in rng.permutation(np.flatnonzero(sizes))
        for n_docs in _binary_split(min(counts[i], max_sum // sizes[i]))
    ]
    for bundle_index, (i, n_docs) in enumerate(bundles):
        if backpointers[budget] >= 0:
            break
        weight = sizes[i] * n_docs
        backpointers[weight:][
            (backpointers[weight:] < 0) & (backpointers[:-weight] >= 0)
        ] = bundle_index

    reachable = np.flatnonzero(backpointers >= 0)
    total = reachable[np.abs(reachable - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        i, n_docs = bundles[backpointers[total]]
        quotas[i] += n_docs
        total -= sizes[i] * n_docs
    return quotas


def _binary_split(count: int) -> Iterator[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to ``count``."""
    power = 1
    while count > 0:
        yield min(power, count)
        count, power = count - power, power * 2
