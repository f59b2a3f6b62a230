"""A trigram trie whose levels are Elias-Fano sequences (Pibiri and Venturini, 2017).

Each level stores `words` and `pointers`, which delimit the children of each node one level up.
Word ids are offset by the last value of the previous context, so each level is monotonically
increasing and a lookup is a single successor search relative to that offset.
"""

from collections.abc import Callable, Mapping

import numpy as np

from starsift.llm.arrays import lengths_to_bounds, run_lengths, run_starts
from starsift.llm.elias_fano import EliasFano, encode

ABSENT = 255

# Lookup table from one-byte code to probability. Quantization is finest near 1.
_LOG_RANGE_NATS = 36
PROBABILITIES = np.append(
    np.exp(-_LOG_RANGE_NATS * np.linspace(0, 1, ABSENT) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    scaled = np.sqrt(np.clip(-np.log(probabilities) / _LOG_RANGE_NATS, 0, 1))
    return np.rint((ABSENT - 1) * scaled).astype(np.uint8)


def build_trie(
    trigrams: np.ndarray,
    counts: np.ndarray,
    get_word_counts: Callable[[np.ndarray], np.ndarray],
    get_bigram_counts: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    priors: tuple[float, float],
) -> dict[str, np.ndarray]:
    """Build the trie arrays from sorted, distinct trigrams given as three columns.

    An n-gram's probability is count / (context count + prior), and the remaining probability mass
    is the context's backoff weight. `get_word_counts(ids)` and `get_bigram_counts(first, second,
    shard_counts)` return corpus-wide context counts. A zero-count trigram adds only its leading
    bigram.
    """
    first, second, third = trigrams
    bigram_starts = run_starts(first, second)
    word_starts = run_starts(first[bigram_starts])
    totals = get_bigram_counts(
        first[bigram_starts],
        second[bigram_starts],
        np.add.reduceat(counts, bigram_starts),
    )
    parents = np.repeat(
        np.arange(len(bigram_starts)), run_lengths(bigram_starts, len(counts))
    )[counts > 0]
    return {
        **_encode_level(
            1, np.array([len(word_starts)]), first[bigram_starts[word_starts]]
        ),
        **_encode_level(
            2, run_lengths(word_starts, len(bigram_starts)), second[bigram_starts]
        ),
        **_encode_level(
            3, np.bincount(parents, minlength=len(bigram_starts)), third[counts > 0]
        ),
        "bigrams": _encode_probabilities(
            totals / (get_word_counts(first[bigram_starts]) + priors[0]), ABSENT
        ),
        "backoffs": _encode_probabilities(priors[1] / (totals + priors[1]), 0),
        "trigrams": _encode_probabilities(
            counts[counts > 0] / (totals[parents] + priors[1]), ABSENT
        ),
    }


def _encode_level(
    depth: int, n_children: np.ndarray, ids: np.ndarray
) -> dict[str, np.ndarray]:
    pointers = lengths_to_bounds(n_children)
    has_children = n_children > 0
    offsets = lengths_to_bounds(ids[pointers[1:][has_children] - 1] + 1)[:-1]
    words = np.append(0, np.repeat(offsets, n_children[has_children]) + ids + 1)
    return {f"pointers{depth}": encode(pointers), f"words{depth}": encode(words)}


def _encode_probabilities(probabilities: np.ndarray, missing_code: int) -> np.ndarray:
    """Quantise each node's probability and append a sentinel code for missing nodes (index -1)."""
    return np.append(quantise(probabilities), np.uint8(missing_code))


def look_up(trie: Mapping[str, np.ndarray], *trigrams: np.ndarray) -> list[np.ndarray]:
    """Return the leading bigram, backoff weight and trigram codes for each trigram."""
    nodes = [np.zeros(len(trigrams[0]), np.int64)]
    for depth, ids in enumerate(trigrams, 1):
        pointers = EliasFano(trie[f"pointers{depth}"])
        words = EliasFano(trie[f"words{depth}"])
        starts = run_starts(nodes[-1], ids)
        children = _find_children(pointers, words, nodes[-1][starts], ids[starts])
        nodes.append(np.repeat(children, run_lengths(starts, len(ids))))
    return [
        trie["bigrams"][nodes[2]],
        trie["backoffs"][nodes[2]],
        trie["trigrams"][nodes[3]],
    ]


def _find_children(
    pointers: EliasFano, words: EliasFano, parents: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the child node for each parent and word id, or -1 if absent or the parent is -1."""
    children = np.full(len(parents), -1)
    valid_idx = np.flatnonzero(parents >= 0)
    starts = run_starts(parents[valid_idx])
    contexts = parents[valid_idx[starts]]
    lengths = run_lengths(starts, len(valid_idx))
    offsets = words[pointers[contexts]]
    ends = pointers[contexts + 1]
    positions, is_match = words.successor(
        np.repeat(offsets, lengths) + ids[valid_idx] + 1
    )
    children[valid_idx] = np.where(
        is_match & (positions <= np.repeat(ends, lengths)), positions - 1, -1
    )
    return children
