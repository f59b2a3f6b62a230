"""Compare block-max WAND search to exhaustive scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsift.llm import search
from starsift.llm.arrays import Ragged, lengths_to_bounds
from starsift.llm.wand import Query, Shard
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text, tokenize


def reference_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)

    def bm25(terms: set[str], tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idfs = {
            t: math.log(
                1 + (len(term_freqs) - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5)
            )
            for t in terms
        }
        return round(
            sum(idfs[t] * tf[t] * 2.2 / (tf[t] + length_norm) for t in terms), 9
        )

    hits = []
    for query_id, text in queries:
        ranked = sorted(
            (-bm25(set(tokenize(text)), tf), doc_id) for doc_id, tf in term_freqs
        )[:k]
        hits += [
            (query_id, n, doc, -score)
            for n, (score, doc) in enumerate(ranked, 1)
            if score
        ]
    return hits


def test_sharded_search_returns_exact_top_k(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(80)) for _ in range(600)),
        random_text(rng, 30_000),
    ]
    texts += [texts[20]] * 40
    rng.shuffle(texts)
    rows = [*enumerate(texts), (3, texts[3]), (None, "left out")]
    short_queries = [random_text(rng, rng.randrange(1, 9)) for _ in range(20)]
    query_texts = [*EDGE_CASE_TEXTS, "left", *texts[:20], *short_queries]
    search.build_index(
        documents(spark, rows).withColumn("block", lit(1)), str(tmp_path)
    )
    queries = documents(
        spark, [*enumerate(query_texts), (3, query_texts[3]), (None, "ka")]
    )
    index = search.SearchIndex.load(spark, str(tmp_path))
    result = search.search(
        index, queries.toDF("query_id", "text"), k=7, batch_terms=200
    )
    assert_same_rows(
        result.collect(), reference_search(rows, list(enumerate(query_texts)), 7)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_index_returns_no_hits(spark, tmp_path, rows):
    index = search.build_index(documents(spark, rows), str(tmp_path))
    assert search.search(
        index, documents(spark, [(1, "ka")]).toDF("query_id", "text")
    ).isEmpty()


def test_empty_query_table_returns_no_hits(spark, tmp_path):
    index = search.build_index(documents(spark, [(1, "ka")]), str(tmp_path))
    assert search.search(index, documents(spark, []).toDF("query_id", "text")).isEmpty()


def make_shard(impacts: np.ndarray, doc_ids: np.ndarray) -> Shard:
    """Build a shard from a term-document impact matrix. Every term must occur at least once."""
    terms, docs = np.nonzero(impacts)
    return Shard(
        doc_ids,
        Ragged(docs, lengths_to_bounds(np.bincount(terms))),
        impacts[terms, docs],
    )


@pytest.mark.parametrize("n_terms", [8, 40, 200, 1000])
def test_search_skips_blocks_without_losing_hits(n_terms):
    rng, n_docs = np.random.default_rng(n_terms), 8000
    term_probs = np.minimum(0.9, 12 / np.arange(1, 2001))
    impacts = rng.uniform(1, 2.2, (2000, n_docs)) * (
        rng.random((2000, n_docs)) < term_probs[:, None]
    )
    shard = make_shard(impacts, np.arange(n_docs))
    n_postings = 0
    for _ in range(10):
        terms = np.sort(
            rng.choice(2000, n_terms, replace=False, p=term_probs / term_probs.sum())
        )
        query = Query(terms, -np.log(term_probs[terms]))
        scores = query.weights @ impacts[terms]
        hits = shard.search(query, 0, 3)
        assert [doc for _, doc in sorted(hits)] == np.argsort(scores)[-3:].tolist()
        n_postings += np.count_nonzero(impacts[terms])
    assert shard.effort.postings_read < 0.75 * n_postings
    assert shard.effort.pivots_skipped > 0.2 * shard.effort.pivots


@pytest.mark.parametrize("n_docs", [1, 7, 8, 9, 300])
def test_score_threshold_is_inclusive_and_ties_break_by_lowest_id(n_docs):
    rng = np.random.default_rng(n_docs)
    for _ in range(100):
        has_term = rng.random((12, n_docs)) < rng.random((12, 1))
        impacts = rng.integers(1, 3, has_term.shape) * has_term
        impacts[np.arange(12), rng.integers(n_docs, size=12)] = 1
        doc_ids = rng.permutation(n_docs)
        terms = np.flatnonzero(rng.random(12) < 0.5)
        query = Query(terms, rng.integers(1, 4, len(terms)) / 2)
        scores = query.weights @ impacts[terms]
        threshold, k = rng.choice([0, rng.choice(scores), scores.max()]), rng.integers(
            1, 12
        )
        ranked = sorted(zip(-scores, doc_ids))[:k]
        expected = [
            (-score, doc_id)
            for score, doc_id in ranked
            if score and -score >= threshold
        ]
        assert (
            make_shard(impacts.astype(float), doc_ids).search(query, threshold, k)
            == expected
        )
