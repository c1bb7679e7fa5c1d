"""Jaccard similarity self-join of sorted sets using a prefix tree (trie)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tallywire.llm.arrays import sizes_to_offsets, offsets_to_group_ids, run_starts


def trie_join(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the pairs that meet the Jaccard threshold as three rows: both set indices and the intersection size.

    Each set is a sorted, non-empty array of tokens. A token unique to one set cannot contribute to an
    overlap, so it counts towards that set's size but is omitted from its trie path.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    _, ranks, set_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = set_counts[ranks] > 1
    paths = np.split(
        (np.cumsum(set_counts > 1) - 1)[ranks[is_shared]],
        sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)[1:-1]],
    )
    candidates = (
        i
        for i, path in enumerate(paths)
        if len(path) * threshold.denominator >= threshold.numerator * sizes[i]
    )
    order = np.array(sorted(candidates, key=lambda i: paths[i].astype(">u4").tobytes()))

    pairs = [np.empty((3, 0), np.int32)]
    if len(order) > 1:
        for leaf, probes, overlaps in SetTrie(
            [paths[i] for i in order], sizes[order]
        ).matches(threshold):
            pairs.append(
                np.array(
                    [np.full(len(probes), order[leaf]), order[probes], overlaps],
                    np.int32,
                )
            )
    return np.concatenate(pairs, axis=1)


class SetTrie:
    """A compressed trie over two or more paths, which must be in lexicographic order.

    A node is a range of paths with a common prefix. Its edge holds the tokens that extend its parent's
    prefix, and its range splits into children where adjacent paths diverge right after the prefix.
    """

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._paths, self._sizes = paths, sizes
        self._lengths = np.array([len(path) for path in paths])
        self._off_path = sizes - self._lengths
        self._agreed = np.array(
            [_common_prefix_length(left, right) for left, right in pairwise(paths)]
        )
        self._bounds = sizes_to_offsets(self._lengths)
        tokens = np.concatenate(paths)
        path_ids = offsets_to_group_ids(self._bounds)
        self._by_owner = path_ids << 32 | tokens
        self._bits = np.zeros(((tokens.max() >> 6) + 1, len(paths)), np.uint64)
        word_idx, masks = _to_sparse_bitset(self._by_owner)
        self._bits[word_idx & (1 << 26) - 1, word_idx >> 26] = masks

    def matches(
        self, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each visited leaf, the earlier sets that match it, and their intersection sizes.

        All sets traverse the trie together as probes, so overlap with an edge is computed once for the
        whole subtree. A probe is pruned when its similarity upper bound falls below the threshold. The bound
        uses the subtree's smallest set and longest remaining path, capped by the probe's remaining tokens.
        """
        n_paths, (numerator, denominator) = (
            len(self._paths),
            threshold.as_integer_ratio(),
        )
        stack = [
            (0, n_paths, 0, np.arange(n_paths - 1), np.zeros(n_paths - 1, np.int64))
        ]
        while stack:
            low, high, parent_depth, probes, overlaps = stack.pop()
            depth = self._agreed[low : high - 1].min(initial=self._lengths[low])
            prefix = self._paths[low][:depth]
            overlaps = overlaps + self._overlaps(probes, prefix[parent_depth:])

            max_gain = np.minimum(
                self._remaining(probes, prefix), self._lengths[low:high].max() - depth
            )
            min_size = np.maximum(
                self._sizes[low:high].min(),
                depth + max_gain + self._off_path[low:high].min(),
            )
            can_match = (overlaps + max_gain) * (
                numerator + denominator
            ) >= numerator * (self._sizes[probes] + min_size)
            probes = probes[can_match]
            overlaps = overlaps[can_match]
            if high - low == 1:
                yield low, probes, overlaps
            elif len(probes):
                split_points = (
                    low + 1 + np.flatnonzero(self._agreed[low : high - 1] == depth)
                )
                for start, stop in pairwise([low, *split_points.tolist(), high]):
                    if n_earlier := np.searchsorted(probes, stop - 1):
                        stack.append(
                            (
                                start,
                                stop,
                                depth,
                                probes[:n_earlier],
                                overlaps[:n_earlier],
                            )
                        )

    def _overlaps(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        word_idx, masks = _to_sparse_bitset(edge)
        return np.bitwise_count(
            self._bits[word_idx[:, None], probes] & masks[:, None]
        ).sum(axis=0, dtype=np.int64)

    def _remaining(self, probes: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        """Count each probe's tokens that sort after the last token of ``prefix``."""
        next_token = prefix[-1] + 1 if len(prefix) else 0
        return self._bounds[probes + 1] - np.searchsorted(
            self._by_owner, probes << 32 | next_token
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _to_sparse_bitset(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode sorted values as a sparse bitset, returning the indices and bitmasks of its non-zero 64-bit words."""
    word_starts = np.flatnonzero(run_starts(values >> 6))
    return values[word_starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (values & 63).astype(np.uint64), word_starts
    )
