"""Tests for the Jaccard similarity join against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starsift.llm import jaccard, linking
from starsift.llm.arrays import list_values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    groups_of,
    random_text,
    tokenize,
)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, texts = random.Random(1), EDGE_CASE_TEXTS * 2
    for size in (5, 6, 8, 12, 20, 40, 90, 6000):
        base = random_text(rng, size)
        texts += [base, base.upper(), base + " x", "y z " + base]
        texts += [edited(rng, base, n_edits) for n_edits in (1, 3)]
    cluster_base = random_text(rng, 70)
    shared_prefix = random_text(rng, 60)
    texts += [edited(rng, cluster_base, rng.randrange(4)) for _ in range(120)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(25))}" for _ in range(30)
    ]
    texts += [numbered_words(start, start + 40) for start in range(0, 80, 4)]
    # The first pair's Jaccard similarity (6/8) equals the threshold; the second's (5/7) is just below.
    texts += [
        numbered_words(200, 211),
        numbered_words(201, 212),
        numbered_words(300, 310),
        numbered_words(301, 311),
    ]
    rng.shuffle(texts)
    id_edge_cases = [
        (None, cluster_base),
        (None, "all alone"),
        (-5, "twice over"),
        (-5, "twice over"),
    ]
    return [*enumerate(texts), *id_edge_cases, (-5, "something else")]


def reference_jaccard_join(
    rows: list[tuple], threshold: float = 0.75, shingle_size: int = 5
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [build_shingles(tokenize(text)) for _, text in rows]
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    degrees = Counter(row for link in links for row in link)
    component_doc_ids = (
        {rows[row][0] for row in component} - {None}
        for component in groups_of(len(rows), links)
    )
    return [
        (rows[i][0], len(shingle_sets[i]), min(ids, default=None), degrees[i])
        for i, ids in enumerate(component_doc_ids)
    ]


def run_jaccard_join(spark, rows, **options) -> Counter:
    result_df = jaccard.jaccard_join(
        documents(spark, rows).withColumn("twin", lit(1)), **options
    )
    columns = "doc_id", "n_shingles", "component_id", "n_links"
    return Counter(map(tuple, result_df.select(*columns).collect()))


@pytest.mark.parametrize("options", [{}, {"boundary": 62, "cell_items": 8}])
def test_join_matches_brute_force(spark, rows, options):
    assert run_jaccard_join(spark, rows, **options) == Counter(
        reference_jaccard_join(rows)
    )


def test_low_threshold_links_sets_sharing_one_element(spark):
    rng = random.Random(2)
    rows = [(n, random_text(rng, rng.randrange(7))) for n in range(150)]
    actual = run_jaccard_join(spark, rows, threshold=0.5, shingle_words=1, boundary=5)
    assert actual == Counter(reference_jaccard_join(rows, 0.5, 1))


def test_drop_near_duplicates_keeps_one_row_per_component(spark, rows):
    docs = documents(spark, rows).withColumns(
        {"row": lit(1), "component_id": lit("mine")}
    )
    deduped_df = jaccard.drop_near_duplicates(docs, cell_items=8)
    expected = Counter(
        row
        for row, result in zip(rows, reference_jaccard_join(rows))
        if result[0] == result[2]
    )
    expected[-5, "twice over"] = 1
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == expected
    # A window function would shuffle all duplicates of a row to one task, causing skew.
    assert "Window" not in deduped_df._jdf.queryExecution().optimizedPlan().toString()


def test_dense_cluster_dedup_is_linear_without_link_counts(spark, monkeypatch):
    tile_counts = []
    original_compare = linking._compare_tiles

    def compare_and_count(pairs, *args):
        tile_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(linking, "_compare_tiles", compare_and_count)
    rng = random.Random(3)
    base = numbered_words(0, 200)
    docs = documents(spark, [(n, edited(rng, base, 2)) for n in range(900)])
    deduped_df = jaccard.drop_near_duplicates(docs, cell_items=16)
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    # The cluster spans about 100 cells, so an all-pairs comparison would need about 5,000 tiles.
    assert sum(tile_counts) < 300


@pytest.mark.parametrize(("magnitude", "boundary"), [(1, 3), (9, 41)])
def test_frequent_elements_increase_size_boundary(spark, magnitude, boundary):
    sets = [
        (size, [(magnitude << 57) + n for n in range(size)]) for size in (2, 40, 400)
    ]
    items = spark.createDataFrame(sets, "size long, values array<long>")
    assert jaccard.choose_size_boundary(items, Fraction(3, 4)) == boundary


@pytest.mark.parametrize("entries_at_once", [3, 2**20])
def test_count_overlaps_matches_set_intersection(monkeypatch, entries_at_once):
    monkeypatch.setattr(jaccard, "_ENTRIES_AT_ONCE", entries_at_once)
    rng = random.Random(4)
    for _ in range(300):
        probabilities = [
            rng.choice([0.1, 0.5, 0.9, 1]) for _ in range(rng.randrange(12))
        ]
        sets = [
            [n for n, p in enumerate(probabilities) if rng.random() < p]
            for _ in range(12)
        ]
        left, right = sets[: rng.randint(1, 6)], sets[rng.randrange(12) :]
        sides = (
            list_values(pa.array(side, pa.list_(pa.int64()))) for side in (left, right)
        )
        expected = [
            [len({*left_set} & {*right_set}) for right_set in right]
            for left_set in left
        ]
        assert jaccard.count_overlaps(*sides).tolist() == expected
