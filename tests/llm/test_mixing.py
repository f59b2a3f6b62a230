"""Tests for source mixing: hand-computed targets and pivotal rounding invariants."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsift.llm import mixing

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def test_pivotal_round_preserves_total_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = np.array([0.3, 0.9, 0.5, 0, 1, 0.2, 0.5, 0.7])
    sizes = np.array([9, 1, 4, 3, 3, 0, 4, 20])
    trials = np.array(
        [mixing.pivotal_round(probs, sizes, rng.random(8)) for _ in range(20_000)]
    )
    assert trials @ sizes == pytest.approx(probs @ sizes)
    assert (trials % 1 > 0).sum(axis=1).max() == 1
    assert trials.mean(axis=0) == pytest.approx(probs, abs=0.015)


def test_plan_mix_redistributes_excess_from_capped_sources(spark):
    sizes = {"B": 10, "a": 400, "b": 0, "é": 180, None: 410}
    rows = [
        (n, source, "w " * size or None)
        for n, (source, size) in enumerate(sizes.items())
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "target", lit("replaced")
    )
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5
    )
    # Of 1,500 words, B is capped at 20, then é at 360. The two weight-1 sources split the rest.
    targets = {"B": 20, "a": 560, "b": 0, "é": 360, None: 560}
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(targets)
    mixed = mixing.repeat_rows(plan).collect()
    assert Counter(row.doc_id for row in mixed) == {0: 2, 1: 1, 3: 2, 4: 1}


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["cold", None, "unweighted"]
    rows = [(n, rng.choice(sources), "w " * rng.randrange(40)) for n in range(600)]
    rows += [rows[0], rows[0], (None, "hot", "w w"), (None, None, None)]
    weights = spark.createDataFrame(
        [("hot", 5), ("cold", 1), (None, 1)], ["source", "weight"]
    )

    def collect_plan(input_rows: list[tuple], n_partitions: int) -> list:
        docs = spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA).repartition(
            n_partitions
        )
        return mixing.plan_mix(docs, weights, fan_in=8).collect()

    plan, residuals = collect_plan(rows, 2), {}
    assert len(plan) == len(rows) and Counter(plan) == Counter(
        collect_plan(rows[::-1], 5)
    )
    for row in plan:
        residuals[row.source] = (
            residuals.get(row.source, row.target) - row.copies * row.size
        )
        assert 0 <= row.copies <= (0 if row.source == "unweighted" else 2)
    assert max(map(abs, residuals.values())) <= 20
