"""Non-recursive, linear-time suffix array construction (GSACA; Baier, 2016).

Suffixes are kept in ordered groups with equal Lyndon prefixes, initially their first symbols.
Groups are processed in descending order. Each one extends the prefixes of the suffixes targeted by
its previous-smaller pointers, which splits their groups. A second pass then sorts each group.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from starsift.llm.arrays import run_lengths, run_starts

_UNSET = -2


def build_suffix_array(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the suffix array and the rank of each suffix. The last symbol must be the smallest."""
    group, prev_smaller = _build_lyndon_groups(symbols)
    order = [len(group) - 1] * len(group)
    rank = [_UNSET] * len(group)
    next_slot = list(range(len(group)))
    # Pointer chains end at position -1, which wraps around to the already placed last suffix.
    rank[-1] = 0
    for suffix in order:
        position = suffix - 1
        while rank[position] == _UNSET:
            rank[position] = slot = next_slot[group[position]]
            order[slot], next_slot[group[position]] = position, slot + 1
            position = prev_smaller[position]
    return order, rank


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the first slot of each suffix's final group, and its previous smaller suffix."""
    symbol_order = np.argsort(symbols, kind="stable")
    group_starts = run_starts(symbols[symbol_order])
    slots, groups, sizes = np.zeros((3, len(symbols)), np.int64)
    slots[symbol_order] = np.arange(len(symbols))
    sizes[group_starts] = run_lengths(group_starts, len(symbols))
    groups[symbol_order] = np.repeat(group_starts, sizes[group_starts])
    order, slot, group, size = (
        x.tolist() for x in (symbol_order, slots, groups, sizes)
    )
    prev_smaller = [_UNSET] * len(order)

    def split_groups(suffixes: Iterable[int]) -> None:
        """Move the suffixes to new groups, each immediately after its original group."""
        for suffix in suffixes:
            size[group[suffix]] -= 1
            dst = group[suffix] + size[group[suffix]]
            src = slot[suffix]
            other = order[dst]
            order[src], order[dst], slot[other], slot[suffix] = other, suffix, src, dst
        for suffix in suffixes:
            group[suffix] += size[group[suffix]]
        for suffix in suffixes:
            size[group[suffix]] += 1

    group_end = len(order) - 1
    while group_end > 0:
        group_start = group[order[group_end]]
        if group_start == group_end:
            prev = order[group_end] - 1
            while group[prev] >= group_start:
                prev = prev_smaller[prev]
            prev_smaller[order[group_end]] = prev
            split_groups((prev,))
        else:
            for suffixes in _set_prev_smaller_pointers(
                order[group_start : group_end + 1], group, prev_smaller
            ):
                split_groups(suffixes)
        group_end = group_start - 1
    return group, prev_smaller


def _set_prev_smaller_pointers(
    members: list[int], group: list[int], prev_smaller: list[int]
) -> list[list[int]]:
    """Set a group's pointers and return their targets, bucketed by descending reference count."""
    group_start = group[members[0]]
    ref_counts = defaultdict(int)
    for member in members:
        if prev_smaller[member] == _UNSET:
            chain, prev = [member], member - 1
            while group[prev] >= group_start:
                if prev_smaller[prev] == _UNSET:
                    chain.append(prev)
                    prev -= 1
                else:
                    prev = prev_smaller[prev]
            for suffix in chain:
                prev_smaller[suffix] = prev
            ref_counts[prev] += len(chain)
    buckets = [[] for _ in range(max(ref_counts.values()))]
    for target, count in ref_counts.items():
        buckets[-count].append(target)
    return buckets


def compute_longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the longest common prefix (LCP) with either suffix array neighbour (Kasai et al., 2001).
    """
    with_sentinel = np.append(symbols, symbols.min(initial=0) - 1)
    order, rank = build_suffix_array(with_sentinel)
    text = with_sentinel.tolist()
    lcp = [0] * (len(with_sentinel) + 1)
    length = 0
    for position, slot in enumerate(rank[:-1]):
        predecessor = order[slot - 1]
        while text[position + length] == text[predecessor + length]:
            length += 1
        lcp[slot] = length
        length -= length > 0
    lcp = np.array(lcp)
    slots = np.array(rank[:-1], np.int64)
    return np.maximum(lcp[slots], lcp[slots + 1])
