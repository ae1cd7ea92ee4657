"""T-occurrence search in one shard of an inverted index, using DivideSkip.

The method is from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (ICDE 2008): a query's short posting lists are merged with a heap, and only candidates
that can still reach the threshold are looked up in the long lists by binary search.

Two optimizations keep it fast on near-duplicates, where most lists are long. Identical posting
lists are deduplicated and weighted by the number of query tokens that map to them. A list that
covers most of the shard is stored as its complement.
"""

from bisect import bisect_left
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from fleetpulse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

# Cost of a binary search relative to a heap operation, as measured in the paper.
_PROBE_COST = 0.0085


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], threshold: int
) -> dict[int, int]:
    """Merge sorted posting lists, returning the total weight of each id reaching ``threshold``."""
    heap = [
        (postings[0], list_id)
        for list_id, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    matches = {}
    while heap:
        # Pop lists until their total weight reaches the threshold. No id below the pivot can match.
        min_id, popped, weight = heap[0][0], [], 0
        pivot = min_id
        while heap and (weight < threshold or heap[0][0] == min_id):
            pivot, list_id = heappop(heap)
            popped.append(list_id)
            weight += weights[list_id]
        if weight < threshold:
            break
        if pivot == min_id:
            matches[pivot] = weight
            pivot += 1
        for list_id in popped:
            if (pos := bisect_left(posting_lists[list_id], pivot)) < len(
                posting_lists[list_id]
            ):
                heappush(heap, (posting_lists[list_id][pos], list_id))
    return matches


class ShardIndex:
    """An inverted index over token sets; set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self._size = len(offsets) - 1
        order = np.argsort(tokens, kind="stable")
        set_ids = segment_ids(offsets)[order]
        starts = np.flatnonzero(run_start_mask(tokens[order]))
        self._tokens = tokens[order[starts]]

        bounds = np.append(starts, len(set_ids))
        signatures = segment_sums(
            mix64(set_ids.astype(np.uint64) + GOLDEN_GAMMA), bounds
        )
        _, unique_idx, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._coverage = np.diff(bounds)[unique_idx]
        self._inverted = 2 * self._coverage > self._size

        # Store all posting lists in one sorted array, encoded as list_id * size + set_id.
        base_keys = np.arange(len(unique_idx)) * self._size
        posting_keys = set_ids[
            concat_ranges(starts[unique_idx], self._coverage)
        ] + base_keys.repeat(self._coverage)
        universe_keys = (
            base_keys[self._inverted, None] + np.arange(self._size)
        ).ravel()
        self._entries = np.setxor1d(posting_keys, universe_keys, assume_unique=True)
        self._lengths = np.where(
            self._inverted, self._size - self._coverage, self._coverage
        )
        self._starts = lengths_to_offsets(self._lengths)

    def search(
        self, query: np.ndarray, threshold: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find sets with ids below ``id_limit`` that contain at least ``threshold`` query tokens.

        Returns the set ids and their overlap counts. The threshold must be positive.
        """
        positions = self._tokens.searchsorted(query).clip(max=len(self._tokens) - 1)
        token_idx = positions[self._tokens[positions] == query]
        if len(token_idx) < threshold or not id_limit:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        list_ids, weights = np.unique(self._list_of[token_idx], return_counts=True)
        longest_first = np.argsort(-self._coverage[list_ids], kind="stable")
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]

        long_weight_limit = threshold / (
            _PROBE_COST * log2(self._coverage[list_ids[0]]) + 1
        )
        is_long = self._inverted[list_ids] | (weights.cumsum() < long_weight_limit)
        short_threshold = threshold - int(weights[is_long].sum())
        short_lists = self._members(list_ids[~is_long], id_limit)
        merged = merge_skip(
            short_lists, weights[~is_long].tolist(), max(short_threshold, 1)
        )

        candidates = (
            np.fromiter(merged, np.int64)
            if short_threshold > 0
            else np.arange(id_limit)
        )
        overlaps = self._probe(list_ids[is_long], weights[is_long], candidates)
        overlaps[candidates.searchsorted(list(merged))] += np.fromiter(
            merged.values(), np.int64
        )
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _members(self, list_ids: np.ndarray, id_limit: int) -> list[list[int]]:
        set_ids, lengths = self._stored(list_ids, id_limit)
        flat_ids = set_ids.tolist()
        offsets = lengths_to_offsets(lengths).tolist()
        return [
            flat_ids[start:end]
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]

    def _stored(
        self, list_ids: np.ndarray, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given lists' stored set ids below ``id_limit``, and the count per list."""
        base_keys = list_ids * self._size
        starts = self._starts[list_ids]
        lengths = self._entries.searchsorted(base_keys + id_limit) - starts
        return (
            self._entries[concat_ranges(starts, lengths)] - base_keys.repeat(lengths),
            lengths,
        )

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the lists containing each candidate, probing from the smaller side."""
        signed_weights = np.where(self._inverted[list_ids], -weights, weights)
        base_weight = weights[signed_weights < 0].sum()
        if len(list_ids) * len(candidates) <= self._lengths[list_ids].sum():
            probe_keys = list_ids[:, None] * self._size + candidates
            found_keys = self._entries.take(
                self._entries.searchsorted(probe_keys), mode="clip"
            )
            return base_weight + signed_weights @ (found_keys == probe_keys)
        set_ids, lengths = self._stored(list_ids, candidates[-1] + 1)
        positions = candidates.searchsorted(set_ids)
        hit_weights = signed_weights.repeat(lengths) * (
            candidates[positions] == set_ids
        )
        return base_weight + np.bincount(
            positions, hit_weights, len(candidates)
        ).astype(np.int64)
