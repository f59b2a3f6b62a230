"""Exact BM25 top-k in one shard of an inverted index, using block-max WAND (Ding and Suel, 2011).

Long posting lists whose maximum scores sum to less than the threshold cannot produce a hit on their
own. These lists are non-essential (their cursors lag), and the rest are essential. A document in
the essential lists is a pivot if adding the non-essential maxima could reach the threshold. The
maxima of the pivot's block are checked next, and the non-essential cursors seek to it only if that
bound also suffices. Each posting read replaces its block's maximum in the pivot's upper bound, and
the pivot is pruned as soon as the bound drops below the threshold.

Each step is vectorised over all pivots of a query. Queries of every length use the same code path.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import Ragged, concat_ranges, run_starts

# A block is a range of documents. A one-byte bitmap records which of them a posting list contains.
BLOCK_DOCS = 8

# Lists containing more than 1/N of the documents benefit from skipping, and are split into blocks.
_LONG_LIST_THRESHOLD = 32

# The non-essential lists' maxima sum to at most this fraction of the threshold. A higher value
# would skip more postings, but make almost every document a pivot.
_LAGGING_SHARE = 0.8

# A search without a threshold seeds one from its rarest terms, reading this many postings per hit.
_SEED_POSTINGS = 256
_CANDIDATES_PER_HIT = 3

# Pivots are rechecked against the threshold after this many cursor seeks.
_SEEK_BATCH_SIZE = 2**11
_SCORE_BATCH_SIZE = 2**18

# Scores are rounded so that ties do not depend on summation order. Maxima are stored in single
# precision, so they are inflated slightly to remain upper bounds.
_SCORE_DECIMALS = 9
_UPPER_BOUND_FACTOR = 1.000001


class Query(NamedTuple):
    """A query's posting list ids within a shard, in ascending order, and their weights."""

    lists: np.ndarray
    weights: np.ndarray

    def part(self, selector: np.ndarray | slice) -> "Query":
        return Query(self.lists[selector], self.weights[selector])


class _Pivots(NamedTuple):
    """Candidate documents, their partial scores, and upper bounds on their remaining scores."""

    docs: np.ndarray
    known: np.ndarray
    unread: np.ndarray

    def part(self, selector: np.ndarray) -> "_Pivots":
        return _Pivots(self.docs[selector], self.known[selector], self.unread[selector])

    def reaching(self, threshold: float) -> "_Pivots":
        return self.part(self.known + self.unread >= threshold)


@dataclass
class SearchStats:
    """Cumulative search cost counters for a shard. Each cursor seek counts as one posting read."""

    postings_read: int = 0
    pivots: int = 0
    pivots_skipped: int = 0


class _BlockMaxIndex:
    """Per-block maximum impact, first posting and document bitmap, with one row per long list."""

    def __init__(self, postings: Ragged, upper_bounds: np.ndarray, n_docs: int):
        lengths = postings.lengths
        long_lists = np.flatnonzero(lengths * _LONG_LIST_THRESHOLD > n_docs)
        self.row_of = np.full(len(lengths), -1)
        self.row_of[long_lists] = np.arange(len(long_lists))
        shape = (len(long_lists), n_docs // BLOCK_DOCS + 1)
        self.maxima = np.zeros(shape, np.float32)
        self._firsts = np.zeros(shape, np.int32)
        self._held = np.zeros(shape, np.uint8)

        offsets = concat_ranges(postings.bounds[long_lists], lengths[long_lists])
        blocks, bit_positions = np.divmod(postings.values[offsets], BLOCK_DOCS)
        flat_idx = (
            np.repeat(np.arange(len(long_lists)) * shape[1], lengths[long_lists])
            + blocks
        )
        starts = run_starts(flat_idx)
        self.maxima.put(
            flat_idx[starts], np.maximum.reduceat(upper_bounds[offsets], starts)
        )
        self._firsts.put(flat_idx[starts], offsets[starts])
        self._held.put(flat_idx[starts], np.add.reduceat(1 << bit_positions, starts))

    def seek(self, list_ids: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the match flag, posting offset and block maximum for each list and document."""
        flat_idx = (
            self.row_of[list_ids, None] * self.maxima.shape[1] + docs // BLOCK_DOCS
        )
        bitmaps = self._held.take(flat_idx)
        doc_bit = (1 << docs % BLOCK_DOCS).astype(np.uint8)
        offsets = self._firsts.take(flat_idx) + np.bitwise_count(
            bitmaps & (doc_bit - 1)
        )
        return bitmaps & doc_bit > 0, offsets, self.maxima.take(flat_idx)


class Shard:
    """Non-empty posting lists of (document number, impact), with per-list and per-block maxima."""

    def __init__(self, doc_ids: np.ndarray, postings: Ragged, impacts: np.ndarray):
        self.doc_ids, self.effort = doc_ids, SearchStats()
        self._postings = postings
        self._impacts = impacts
        self._lengths = postings.lengths
        # All lists share one sorted key array, so one search looks up a document in all of them.
        self._keys = postings.owners() * len(doc_ids) + postings.values
        upper_bounds = (impacts * _UPPER_BOUND_FACTOR).astype(np.float32)
        self._list_maxima = np.maximum.reduceat(upper_bounds, postings.bounds[:-1])
        self._blocks = _BlockMaxIndex(postings, upper_bounds, len(doc_ids))

    def search(self, query: Query, min_score: float, k: int) -> list[tuple[float, int]]:
        """Return the top k hits that score at least `min_score`, as (score, doc id) pairs."""
        if not len(query.lists):
            return []
        threshold = _relax_threshold(min_score or self._first_threshold(query, k))
        essential, non_essential, max_remaining = self._split(query, threshold)
        partial_scores = self._read(essential)
        docs = np.flatnonzero(partial_scores > max(threshold - max_remaining, 0))
        block_bounds = (
            non_essential.weights
            @ self._blocks.maxima[self._blocks.row_of[non_essential.lists]]
        )
        pivots = _Pivots(
            docs, partial_scores[docs], block_bounds[docs // BLOCK_DOCS]
        ).reaching(threshold)

        # Score the most promising pivots first to raise the threshold for the rest.
        if len(pivots.docs) > 2 * _CANDIDATES_PER_HIT * k:
            top_pivots = self._catch_up(
                non_essential,
                pivots.part(_select_top_candidates(pivots.known, k)),
                threshold,
            )
            threshold = max(
                threshold, _relax_threshold(_kth_largest_score(top_pivots.known, k))
            )
            pivots = pivots.reaching(threshold)
        self.effort.pivots += len(docs)
        self.effort.pivots_skipped += len(docs) - len(pivots.docs)

        scored = self._catch_up(non_essential, pivots, threshold)
        top_docs = scored.reaching(
            _relax_threshold(_kth_largest_score(scored.known, k))
        ).docs
        scores = self._scores(query, top_docs)
        doc_ids = self.doc_ids[top_docs]
        order = np.lexsort((doc_ids, -scores))[
            : min(k, np.count_nonzero(scores >= min_score))
        ]
        return list(zip(scores[order].tolist(), doc_ids[order].tolist()))

    def _first_threshold(self, query: Query, k: int) -> float:
        """Return the k-th best score among the rarest terms' top matches, or 0 if fewer than k."""
        lengths = self._lengths[query.lists]
        order = np.argsort(lengths)
        n_rare = np.searchsorted(np.cumsum(lengths[order]), _SEED_POSTINGS * k)
        partial_scores = self._read(query.part(order[: max(n_rare, 1)]))
        docs = np.flatnonzero(partial_scores)
        return _kth_largest_score(
            self._scores(query, docs[_select_top_candidates(partial_scores[docs], k)]),
            k,
        )

    def _split(self, query: Query, threshold: float) -> tuple[Query, Query, float]:
        """Return essential lists, non-essential lists (rarest first) and the latter's max score."""
        maxima = query.weights * self._list_maxima[query.lists]
        long_lists = np.flatnonzero(self._blocks.row_of[query.lists] >= 0)
        order = long_lists[
            np.argsort(maxima[long_lists] / self._lengths[query.lists[long_lists]])
        ]
        non_essential = order[maxima[order].cumsum() < _LAGGING_SHARE * threshold]
        is_essential = np.ones(len(maxima), bool)
        is_essential[non_essential] = False
        return (
            query.part(is_essential),
            query.part(non_essential[::-1]),
            maxima[non_essential].sum(),
        )

    def _read(self, query: Query) -> np.ndarray:
        """Scan the query's posting lists in full and sum their contributions per document."""
        lengths = self._lengths[query.lists]
        offsets = concat_ranges(self._postings.bounds[query.lists], lengths)
        self.effort.postings_read += len(offsets)
        term_scores = self._impacts.take(offsets) * query.weights.repeat(lengths)
        return np.bincount(self._postings.values.take(offsets), term_scores)

    def _catch_up(
        self, non_essential: Query, pivots: _Pivots, threshold: float
    ) -> _Pivots:
        """Finish scoring pivots against the non-essential lists, pruning any below `threshold`."""
        while len(non_essential.lists) and len(pivots.docs):
            step = _SEEK_BATCH_SIZE // len(pivots.docs) + 1
            batch = non_essential.part(np.s_[:step])
            non_essential = non_essential.part(np.s_[step:])
            has_posting, offsets, maxima = self._blocks.seek(batch.lists, pivots.docs)
            self.effort.postings_read += offsets.size
            partial_scores = pivots.known + batch.weights @ (
                self._impacts.take(offsets, mode="clip") * has_posting
            )
            max_remaining = pivots.unread - batch.weights @ maxima
            pivots = _Pivots(pivots.docs, partial_scores, max_remaining).reaching(
                threshold
            )
        return pivots

    def _scores(self, query: Query, docs: np.ndarray) -> np.ndarray:
        """Compute full scores, summing in term order so a text scores the same in every shard."""
        self.effort.postings_read += len(query.lists) * len(docs)
        scores = np.empty(len(docs))
        step = _SCORE_BATCH_SIZE // len(query.lists) + 1
        for start in range(0, len(docs), step):
            keys = query.lists[:, None] * len(self.doc_ids) + docs[start : start + step]
            offsets = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
            term_scores = (
                query.weights[:, None]
                * self._impacts[offsets]
                * (self._keys[offsets] == keys)
            )
            scores[start : start + step] = term_scores.cumsum(axis=0)[-1]
        return scores.round(_SCORE_DECIMALS)


def _select_top_candidates(scores: np.ndarray, k: int) -> np.ndarray:
    return np.sort(np.argsort(scores)[-_CANDIDATES_PER_HIT * k :])


def _kth_largest_score(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0.0


def _relax_threshold(score: float) -> float:
    return score * (1 - 1e-12) - 2 * 10.0**-_SCORE_DECIMALS
