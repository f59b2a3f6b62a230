"""Tests comparing sketches and samples against exact results."""

import math
import random
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from starsift.operators import sketches
from starsift.operators.sentiment import sample_for_audit
from starsift.sources.snapshot import read_table
from tests.compare import assert_same_rows
from tests.helpers import group_rows

both_snapshots = pytest.mark.parametrize("snapshot", ["sample", "awkward"])


@both_snapshots
def test_distinct_counts_are_exact_within_sketch_capacity(
    rows_of, table_rows, snapshot
):
    raw = table_rows("raw_reviews", snapshot)
    scopes = [
        ("all", None, raw),
        *(("bank", *group) for group in group_rows(raw, "bank").items()),
    ]
    expected = [
        (scope, bank, len(rows), len({row.review_id for row in rows} - {None}))
        for scope, bank, rows in scopes
    ]
    assert_same_rows(rows_of("approx_distinct_reviews", snapshot), expected)


def test_large_estimates_are_accurate_and_independent_of_duplicates_and_batching(spark):
    def build_sketch(id_range):
        ids = spark.range(*id_range).selectExpr(
            "'Alder' AS bank", "string(id) AS review_id"
        )
        return sketches.id_summaries(ids)

    def estimate(*batches):
        summaries = reduce(DataFrame.union, map(build_sketch, batches))
        return {
            row.approx_ids
            for row in sketches.estimate_distinct_ids(summaries).collect()
        }

    [single_batch_estimate] = estimate((0, 300_000, 1, 1))
    assert single_batch_estimate == pytest.approx(300_000, rel=0.05)
    assert estimate((0, 200_000, 1, 3), (299_999, 50_000, -1, 7)) == {
        single_batch_estimate
    }


def assert_frequent_terms(rows: list, counts: Counter) -> None:
    total = counts.total()
    assert {row.total_occurrences for row in rows} == {total}
    assert {term for term, n in counts.items() if n >= 0.001 * total} <= {
        row.term for row in rows
    }
    for row in rows:
        assert counts[row.term] >= 0.0005 * total
        assert abs(row.approx_occurrences - counts[row.term]) <= 0.00025 * total


@both_snapshots
def test_frequent_terms(rows_of, snapshot):
    counts = Counter(
        term for row in rows_of("word_ngrams", snapshot) for term in row.terms
    )
    assert_frequent_terms(rows_of("approx_frequent_terms", snapshot), counts)


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    rng = random.Random(0)
    terms = [f"common{int(rng.paretovariate(0.4))}" for _ in range(100_000)]
    terms += [f"rare{n}" for n in range(400_000)]
    rng.shuffle(terms)
    corpus = spark.createDataFrame(
        [(terms[i::100],) for i in range(100)], "terms array<string>"
    )
    assert_frequent_terms(
        sketches.find_frequent_terms(corpus).collect(), Counter(terms)
    )


@both_snapshots
def test_quantiles_are_observed_scores_within_rank_tolerance(
    rows_of, table_rows, snapshot
):
    valid_rows = [
        row
        for row in table_rows("scored_reviews", snapshot)
        if None not in (row.bank, row.sentiment_label, row.sentiment_score)
        and math.isfinite(row.sentiment_score)
    ]
    groups = group_rows(valid_rows, "bank", "sentiment_label")
    rows = rows_of("approx_confidence_quantiles", snapshot)
    assert_same_rows([row[:2] for row in rows], list(groups))
    for row in rows:
        scores = sorted(member.sentiment_score for member in groups[row[:2]])
        n = len(scores)
        assert row.n_reviews == n
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert estimate in scores[max(min_rank - 1, 0) : max_rank]


@both_snapshots
def test_audit_sample_is_complete_unbiased_and_deterministic(
    spark, rows_of, snapshots, snapshot
):
    scored = read_table(spark, snapshots[snapshot], "scored_reviews")
    is_eligible = (
        "bank IS NOT NULL AND sentiment_label IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')"
    )
    strata = group_rows(
        sorted(scored.filter(is_eligible).collect()), "bank", "sentiment_label"
    )
    sample = rows_of("label_audit_sample", snapshot)
    sample_by_stratum = group_rows(sample, "bank", "sentiment_label")
    in_first_half = []
    assert sample_by_stratum.keys() == strata.keys()
    for stratum, members in strata.items():
        rows = sample_by_stratum[stratum]
        indices = {[member[:3] for member in members].index(row[4:]) for row in rows}
        assert len(indices) == min(10, len(members))
        assert sorted(row.draw_no for row in rows) == list(range(1, len(indices) + 1))
        assert {row.stratum_size for row in rows} == {len(members)}
        in_first_half += [
            index < len(members) / 2 for index in indices if len(members) >= 40
        ]
    assert abs(sum(in_first_half) / len(in_first_half) - 0.5) <= 0.02 + 2 / math.sqrt(
        len(in_first_half)
    )
    assert_same_rows(
        sample_for_audit(scored.repartition(5, length("review"))).collect(), sample
    )
    assert set(sample_for_audit(scored, seed=7).collect()) != set(sample)
