"""BM25 top-k search in one shard of an inverted index, with block-max WAND pruning.

The method is from Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR
2011), with blocks aligned by document as in Dimopoulos, Nepomnyachiy and Suel (WSDM 2013). Blocks
are visited in order, and each query keeps a threshold: its k-th best score so far. A block is
skipped unless its maxima, which are exact for short posting lists, add up to that threshold. In the
remaining blocks, a document is a pivot if its upper bound reaches the threshold. Exact scores are
computed only where there are pivots, and they raise the threshold for subsequent blocks.

Each step is vectorized over a whole block and a batch of queries instead of advancing cursors.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fleetpulse.llm.arrays import (
    HashIndex,
    distinct_per_segment,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from fleetpulse.llm.words import ALPHANUMERIC, TextBytes, split_words

BLOCK_DOCUMENTS = 128
SCORE_DECIMALS = 6

_MAX_LONG_LISTS = 4096
# Approximate cost of accumulating one posting, relative to one cell of a matrix product.
_POSTING_COST = 130
_QUERY_BATCH_SIZE = 256
# Gathering the active queries before the matrix product only pays off below this fraction.
_GATHERED_SHARE = 0.6
# Safety factor that exceeds the rounding error of a float32 sum over all long posting lists.
_PADDING = 1.001


class TermCounts(NamedTuple):
    """Term frequencies per text.

    Text ``i`` has ``lengths[i]`` words; its distinct terms are at ``offsets[i]:offsets[i + 1]``.
    """

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count the terms in each text. Terms are hashed, ASCII-lowercased alphanumeric tokens."""
    words = split_words(TextBytes(pc.ascii_lower(texts)), ALPHANUMERIC)
    terms, counts, offsets = distinct_per_segment(
        words.hashes.view(np.int64), words.offsets
    )
    return TermCounts(terms, counts.astype(np.int32), offsets, np.diff(words.offsets))


class Bm25(NamedTuple):
    """The term-frequency component of BM25. IDF is included in the query weights."""

    k1: float
    b: float
    mean_length: float

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each term's score contribution per unit of query weight."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return counts * (self.k1 + 1) / (counts + length_norm)


class QueryBatch(NamedTuple):
    """Weighted query terms, with a lower bound on each query's k-th best score in ``floors``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    floors: np.ndarray


class _PostingBlock(NamedTuple):
    """Dense impact matrix of the long posting ``lists`` in a document range, one row per document.

    ``rounded`` is a float32 copy of the matrix, which is precise enough for upper bounds.
    """

    documents: slice
    lists: np.ndarray
    impacts: np.ndarray
    rounded: np.ndarray

    def bounds(self, padded_weights: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Return an upper bound on the long-list score for each document and active query."""
        query_weights = padded_weights.take(self.lists, axis=0, mode="clip")
        if len(active) == query_weights.shape[1]:
            return self.rounded @ query_weights
        if len(active) < _GATHERED_SHARE * query_weights.shape[1]:
            return self.rounded @ query_weights.take(active, axis=1, mode="clip")
        return (self.rounded @ query_weights).take(active, axis=1, mode="clip")


class BlockMaxIndex:
    """An inverted index built from record batches of ``doc_id`` and ``text``.

    ``blocks_scored`` and ``blocks_skipped`` count (query, block) pairs.
    """

    def __init__(self, batches: Sequence[pa.RecordBatch], bm25: Bm25) -> None:
        self.blocks_scored = self.blocks_skipped = 0
        term_counts = [count_terms(batch["text"]) for batch in batches]
        lengths = np.concatenate([tc.lengths for tc in term_counts])
        sizes = np.concatenate([np.diff(tc.offsets) for tc in term_counts])
        impacts = np.concatenate(
            [
                bm25.impacts(tc.counts, tc.lengths[segment_ids(tc.offsets)])
                for tc in term_counts
            ]
        )
        # Clustering similar documents tightens the block maxima. Long documents share the most
        # terms with a query, so sort them first to raise its threshold early.
        order = np.lexsort(
            [-lengths, np.concatenate([top_term_hashes(tc) for tc in term_counts])]
        )
        list_ids, terms = pd.factorize(np.concatenate([tc.terms for tc in term_counts]))
        del term_counts
        self._doc_ids = np.concatenate([batch["doc_id"] for batch in batches])[order]
        self._terms = HashIndex(terms)
        is_short = self._block_long_lists(
            list_ids, impacts, lengths_to_offsets(sizes)[order], sizes[order]
        )
        list_ids = list_ids[is_short]
        impacts = impacts[is_short]
        self._lengths = np.bincount(list_ids, minlength=len(terms) + 1)
        # Pack each posting into an int64: document index in the low bits, quantized impact above.
        self._document_bits = len(order).bit_length()
        self._unit = 2.0 ** (
            int(impacts.max(initial=0)).bit_length() + self._document_bits - 62
        )
        postings = np.rint(impacts / self._unit).astype(np.int64) << self._document_bits
        doc_idx = np.argsort(order).repeat(sizes)[is_short]
        postings |= doc_idx
        # Sort each posting list by document so that accumulator access is sequential, not random.
        posting_order = np.argsort(list_ids << self._document_bits | doc_idx)
        del list_ids, impacts, doc_idx
        self._postings, self._starts = postings[posting_order], lengths_to_offsets(
            self._lengths
        )
        self._accumulators = np.empty((_QUERY_BATCH_SIZE, len(self._doc_ids)))

    def top_k(self, queries: QueryBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` scores and ids per query, by descending score, then ascending id.

        If fewer than ``k`` documents share a term with the query and reach its score floor, the
        row is padded with zero scores.
        """
        list_ids = self._terms.find(queries.terms)
        scores, ids = (
            np.zeros((len(queries.floors), k), dtype) for dtype in (float, np.int64)
        )
        for start in range(0, len(scores), _QUERY_BATCH_SIZE):
            query_slice = slice(start, start + _QUERY_BATCH_SIZE)
            offsets = queries.offsets[start:][: _QUERY_BATCH_SIZE + 1]
            term_slice = slice(offsets[0], offsets[-1])
            weights = queries.weights[term_slice]
            floors = queries.floors[query_slice]
            batch = QueryBatch(
                list_ids[term_slice], weights, offsets - term_slice.start, floors
            )
            self._traverse(batch, scores[query_slice], ids[query_slice])
        return scores, ids

    def _block_long_lists(
        self,
        list_ids: np.ndarray,
        impacts: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Build each block's dense matrix of long lists and return a mask of remaining postings.

        A posting list is long in a block if a dense column, which every query must process, is
        cheaper than accumulating its postings for only the queries that contain the term. A term's
        query frequency is estimated by its document frequency in the blocks where it occurs.
        """
        block_starts = range(0, len(sizes), BLOCK_DOCUMENTS)
        spans = [slice(start, start + BLOCK_DOCUMENTS) for start in block_starts]
        lengths = np.bincount(list_ids, minlength=len(self._terms) + 1)
        longest = np.argsort(-lengths[:-1], kind="stable")[:_MAX_LONG_LISTS]
        row_by_list = np.full(len(lengths), len(longest))
        row_by_list[longest] = np.arange(len(longest))
        block_rows = (
            row_by_list[list_ids[concat_ranges(starts[span], sizes[span])]]
            for span in spans
        )
        counts = np.array(
            [np.bincount(rows, minlength=len(longest) + 1) for rows in block_rows]
        )
        densities = counts[:, :-1] / BLOCK_DOCUMENTS
        query_freqs = densities.sum(axis=0) / np.count_nonzero(densities, axis=0)
        is_long = densities * query_freqs * _POSTING_COST > 1
        long_lists = longest[is_long.any(axis=0)]
        is_long = is_long[:, is_long.any(axis=0)]

        self._long_row = np.full(len(lengths), len(long_lists), np.int16)
        self._long_row[long_lists] = np.arange(len(long_lists))
        self._maxima, self._blocks = (
            np.zeros((len(spans), len(long_lists) + 1), np.float32),
            [],
        )
        is_short = np.ones(len(list_ids), bool)
        for span, long_mask, maxima in zip(spans, is_long, self._maxima, strict=True):
            positions, rows = concat_ranges(starts[span], sizes[span]), np.flatnonzero(
                long_mask
            )
            is_dense = np.append(long_mask, False)[self._long_row[list_ids[positions]]]
            doc_idx = segment_ids(lengths_to_offsets(sizes[span]))[is_dense]
            positions = positions[is_dense]
            matrix = np.zeros((len(sizes[span]), len(rows)))
            matrix[
                doc_idx, long_mask.cumsum()[self._long_row[list_ids[positions]]] - 1
            ] = impacts[positions]
            maxima[rows], is_short[positions] = matrix.max(axis=0), False
            self._blocks.append(
                _PostingBlock(span, rows, matrix, matrix.astype(np.float32))
            )
        return is_short

    def _traverse(
        self, queries: QueryBatch, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Fill ``scores`` and ``ids`` in place for queries whose ``terms`` are posting list ids."""
        query_idx = segment_ids(queries.offsets)
        long_row = self._long_row[queries.terms]
        weights = np.zeros((len(scores), self._maxima.shape[1]))
        weights[query_idx, long_row] = queries.weights
        padded_weights = np.zeros(weights.shape[::-1], np.float32)
        padded_weights[long_row, query_idx] = queries.weights * _PADDING
        short_scores, short_maxima = self._short_scores(queries)
        block_bounds = self._maxima @ padded_weights + short_maxima.T
        k, eps = scores.shape[1], 10.0**-SCORE_DECIMALS
        thresholds = np.maximum(queries.floors, eps)
        for block, bound, short_max in zip(
            self._blocks, block_bounds, short_maxima.T, strict=True
        ):
            active = np.flatnonzero(bound > thresholds - eps)
            self.blocks_scored += len(active)
            self.blocks_skipped += len(bound) - len(active)
            if not len(active):
                continue
            long_bounds = block.bounds(padded_weights, active)
            competitive = np.flatnonzero(
                long_bounds.max(axis=0) + short_max[active] > thresholds[active] - eps
            )
            active = active[competitive]
            partial_scores = short_scores[active, block.documents]
            pivots = (
                partial_scores + long_bounds.T[competitive]
                > thresholds[active, None] - eps
            )
            rows = np.flatnonzero(pivots.any(axis=1))
            columns = np.flatnonzero(pivots.any(axis=0))
            if not len(rows):
                continue
            active = active[rows]
            doc_ids = self._doc_ids[block.documents][columns]
            exact = (
                weights[active].take(block.lists, axis=1, mode="clip")
                @ block.impacts[columns].T
            )
            exact = (exact + partial_scores[rows][:, columns]).round(SCORE_DECIMALS)
            if len(doc_ids) > k:
                thresholds[active] = np.maximum(
                    thresholds[active], np.partition(exact, -k)[:, -k]
                )
            rows, columns = np.nonzero(exact >= thresholds[active, None])
            candidates = rows, exact[rows, columns], doc_ids[columns]
            scores[active], ids[active] = _merged(
                scores[active], ids[active], *candidates
            )
            thresholds[active] = np.maximum(thresholds[active], scores[active, -1])

    def _short_scores(self, queries: QueryBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's short-list score per document and its maximum per block."""
        scores = self._accumulators[: len(queries.floors)]
        short_idx = np.flatnonzero(self._lengths[queries.terms])
        list_ids = queries.terms[short_idx]
        weights = queries.weights[short_idx] * self._unit
        lengths = self._lengths[list_ids]
        offsets = short_idx.searchsorted(queries.offsets)
        # Shift each list from its offset among its query's postings to its offset in the index.
        list_offsets = lengths_to_offsets(lengths)
        shifts = (
            self._starts[list_ids]
            - list_offsets[:-1]
            + list_offsets[offsets[:-1]].repeat(np.diff(offsets))
        )
        base_positions = np.arange(np.diff(list_offsets[offsets]).max())
        block_starts = np.arange(0, len(self._doc_ids), BLOCK_DOCUMENTS)
        maxima = np.empty((len(scores), len(block_starts)))
        for row, row_maxima, span in zip(
            scores, maxima, map(slice, offsets, offsets[1:]), strict=True
        ):
            positions = shifts[span].repeat(lengths[span])
            positions += base_positions[: len(positions)]
            postings = self._postings.take(positions, mode="clip")
            doc_idx = np.bitwise_and(
                postings, (1 << self._document_bits) - 1, out=positions
            )
            postings >>= self._document_bits
            contributions = weights[span].repeat(lengths[span])
            contributions *= postings
            row.fill(0)
            np.add.at(row, doc_idx, contributions)
            np.maximum.reduceat(row, block_starts, out=row_maxima)
        return scores, maxima


def top_term_hashes(term_counts: TermCounts) -> np.ndarray:
    """Return a 32-bit hash of each text's most frequent term, a rough proxy for its language."""
    keys = term_counts.counts.astype(np.int64) << 32 | term_counts.terms & 0xFFFFFFFF
    return (
        np.maximum.reduceat(np.append(keys, 0), term_counts.offsets[:-1]) & 0xFFFFFFFF
    )


def _merged(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's top k. ``rows`` gives each candidate's query row."""
    n_queries, k = scores.shape
    rows = np.append(np.arange(n_queries).repeat(k), rows)
    scores = np.append(scores, new_scores)
    ids = np.append(ids, new_ids)
    order = np.lexsort([ids, -scores, rows])
    top_idx = order[lengths_to_offsets(np.bincount(rows))[:-1, None] + np.arange(k)]
    return scores[top_idx], ids[top_idx]
