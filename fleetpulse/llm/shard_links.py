"""Find similarity links in one Jaccard join task, reported as counts and a spanning forest."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

from fleetpulse.llm.batches import Batches
from fleetpulse.llm.divide_skip import ShardIndex

LINKS_SCHEMA = "set_id long, peer long, links long"

_RESULT_ROWS = 10_000


def find_links(batches: Batches, ratio: Fraction) -> Iterator[pa.RecordBatch]:
    """Build an index from each shard's ``indexed`` sets and probe it with the remaining sets.

    Input must be sorted by ``shard``, with ``indexed`` rows first. The output has one
    ``LINKS_SCHEMA`` row per shard and linked set, with the number of documents it matches in that
    shard and a peer in its cluster.
    """

    def iter_input_rows() -> Iterator[tuple]:
        for batch in batches:
            columns = (
                batch.select(["shard", "indexed", "set_id", "copies"])
                .to_pydict()
                .values()
            )
            yield from zip(
                *columns, batch["shingles"].to_numpy(zero_copy_only=False), strict=True
            )

    def iter_result_rows() -> Iterator[tuple]:
        for _, rows in groupby(iter_input_rows(), itemgetter(0)):
            for is_indexed, sets in groupby(rows, itemgetter(1)):
                if is_indexed:
                    shard = _Shard([row[2:] for row in sets], ratio)
                else:
                    for row in sets:
                        yield from shard.answer(*row[2:])
            yield from shard.rows()

    results = iter_result_rows()
    while rows := list(islice(results, _RESULT_ROWS)):
        yield pa.record_batch(
            list(np.array(rows, np.int64).T), ["set_id", "peer", "links"]
        )


class _Shard:
    """One shard's indexed sets, with their running link counts and connected components."""

    def __init__(self, members: list[tuple], ratio: Fraction) -> None:
        ids, copies, shingles = zip(*members, strict=True)
        self._ids = np.array(ids)
        self._copies = np.array(copies)
        self._ratio = ratio
        self._sizes = np.array([len(shingle_set) for shingle_set in shingles])
        self._index = ShardIndex(
            np.concatenate(shingles), np.append(0, self._sizes.cumsum())
        )
        self._roots = self._ids.copy()
        self._links = np.zeros(len(ids), np.int64)
        for i, (_, copies, query) in enumerate(members):
            matches = self._link(query, copies, below=i)
            self._links[i] += self._copies[matches].sum()
            self._unite(np.append(matches, i))

    def answer(self, set_id: int, copies: int, query: np.ndarray) -> list[tuple]:
        """Probe the index with a set from another shard and return its result row if it matches."""
        matches = self._link(query, copies, below=len(self._ids))
        return (
            [(set_id, self._unite(matches), self._copies[matches].sum())]
            if len(matches)
            else []
        )

    def rows(self) -> list[tuple]:
        """Return a result row for each indexed set with at least one link."""
        columns = (
            column[self._links > 0] for column in (self._ids, self._roots, self._links)
        )
        return list(zip(*columns, strict=True))

    def _link(self, query: np.ndarray, copies: int, below: int) -> np.ndarray:
        numer, denom = self._ratio.as_integer_ratio()
        candidates, overlaps = self._index.search(
            query, -(-len(query) * numer // denom), below
        )
        matches = candidates[
            denom * overlaps
            >= numer * (len(query) + self._sizes[candidates] - overlaps)
        ]
        self._links[matches] += copies
        return matches

    def _unite(self, indices: np.ndarray) -> int:
        roots = self._roots[indices]
        min_root = roots.min()
        if roots.max() > min_root:
            self._roots[np.isin(self._roots, roots[roots > min_root])] = min_root
        return min_root
