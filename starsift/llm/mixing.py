"""Mix sources to target weights using pivotal dependent rounding.

All documents in a source share one fractional sampling rate. The pivotal method
(Deville and Tillé, 1998) rounds these fractions pairwise: it randomly moves probability between
two documents, preserving their expected word counts, until one reaches 0 or 1. The other is carried
up a tree of small groups, so a source of any size misses its target by at most half a document.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starsift.llm.frames import attach, word_count
from starsift.operators.joins import lookup_join
from starsift.operators.ordering import number_rows
from starsift.scratch import materialize


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = number_rows(sources, [asc_nulls_last("source")], "rank", start=0)
    weight = lit([float(w) for w in weights])[(col("rank") % len(weights)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` to rows with a `doc_id` and a `source`.

    Allocates `budget` times the total size across sources by `weights` (`source`, `weight`). Each
    source is capped at `max_copies` times its own size, and the excess is redistributed by weight.
    `size` defaults to the word count of `text`. The result depends on `seed`, but not on row order
    or partitioning.

    Null is a valid source or id, and a null size is treated as 0. A source with no positive weight
    or no words gets no copies. Rows with the same id, source and size are rounded together.
    Existing columns with the four output names are overwritten, and empty input returns no rows.
    A very long text is only counted, never split: it is sampled whole or not at all.

    Each source's final fraction is rounded to the nearest integer, which minimizes the error from
    its target but is biased: a single-document source with rate 0.4 is never sampled.
    """
    size = coalesce((word_count("text") if size is None else size).cast("long"), lit(0))
    keys = {"doc_id": col("doc_id"), "source": col("source"), "size": size}
    units = materialize(
        docs.groupBy(*(key.alias(name) for name, key in keys.items())).count()
    )
    mass = col("size") * col("count")
    sources = units.groupBy("source").agg(
        F.sum(mass).alias("source_size"), count("*").alias("n")
    )
    targets = _allocate_budget(sources, weights, budget, max_copies)

    def add_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("key", struct("source"))

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    leaves = lookup_join(
        add_join_key(units), add_join_key(targets).drop("source"), ["key"]
    ).select(
        *keys,
        "source_size",
        "target",
        floor(rate).alias("whole"),
        (rate - floor(rate)).alias("chance"),
        mass.alias("mass"),
        col("n").alias("width"),
    )
    rounded = _round_in_tree(leaves, seed, fan_in)
    copies = (col("whole") + F.round("chance")).cast("int").alias("copies")
    results = rounded.select(*keys, "source_size", "target", copies)
    return attach(
        docs.withColumn("size", size), results, {name: col(name) for name in keys}
    )


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Repeat each row of a plan `copies` times, adding a 1-based `copy` index."""
    sampled = plan.filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies")))


def _allocate_budget(
    sources: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until no excess remains."""
    by_source = weights.filter(col("weight") > 0).groupBy("source")
    source_weights = by_source.agg(F.sum(col("weight").cast("double")).alias("weight"))
    sources = attach(sources, source_weights, {"source": col("source")}).fillna(
        {"weight": 0.0}
    )
    sources = materialize(sources)
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _round_in_tree(units: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Round every `chance` to 0 or 1, leaving at most one fractional value per source.

    At each level a source has `width` nodes, each passing at most one unit to the next level.
    """
    resolved, level = units.limit(0), 0
    while True:
        unit_hash = xxhash64("doc_id", "size", lit(seed), lit(level))
        assigned = units.withColumn("width", ceil(col("width") / fan_in)).withColumns(
            {
                "node": pmod(unit_hash, "width"),
                "draw": xxhash64(unit_hash) / 2.0**64 + 0.5,
            }
        )
        by_node = assigned.groupBy("source", "node")
        rounded = by_node.applyInArrow(_round_node, assigned.schema.toNullable())
        units = materialize(rounded.drop("node", "draw"))
        is_pending = (col("chance") > 0) & (col("chance") < 1) & (col("width") > 1)
        resolved = resolved.union(units.filter(~is_pending))
        units = units.filter(is_pending)
        if units.isEmpty():
            return resolved
        level += 1


def _round_node(units: pa.Table) -> pa.Table:
    # Pair large documents first so that the remaining fractional one tends to be small.
    units = units.sort_by([("mass", "descending"), ("draw", "ascending")])
    probs = pivotal_round(
        *(units[name].to_pylist() for name in ("chance", "mass", "draw"))
    )
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probs)
    )


def pivotal_round(
    probs: Sequence[float], masses: Sequence[float], draws: Sequence[float]
) -> np.ndarray:
    """Round all but at most one of the probabilities to 0 or 1, given one uniform draw for each.

    Preserves the mass-weighted sum exactly, and each individual probability in expectation.
    """
    probs, pivot = list(probs), None
    for i, (mass, draw) in enumerate(zip(masses, draws)):
        if not mass:
            probs[i] = float(draw < probs[i])
        if not 0 < probs[i] < 1:
            continue
        if pivot is None:
            pivot = i
            continue
        pooled_mass = probs[pivot] * masses[pivot] + probs[i] * mass
        pivot_up = _allocate_pair_mass(pooled_mass, masses[pivot], mass)
        pivot_down = _allocate_pair_mass(pooled_mass, mass, masses[pivot])[::-1]
        increase_pivot = (
            draw * (pivot_up[0] - pivot_down[0]) < probs[pivot] - pivot_down[0]
        )
        probs[pivot], probs[i] = pivot_up if increase_pivot else pivot_down
        pivot = next((unit for unit in (pivot, i) if 0 < probs[unit] < 1), None)
    return np.array(probs, np.float64)


def _allocate_pair_mass(
    pooled_mass: float, mass_a: float, mass_b: float
) -> tuple[float, float]:
    """Return two units' probabilities after allocating as much mass as possible to the first."""
    return (
        (pooled_mass / mass_a, 0.0)
        if pooled_mass < mass_a
        else (1.0, min((pooled_mass - mass_a) / mass_b, 1.0))
    )
