"""Latent semantic analysis (LSA) of TF-IDF passages using a distributed randomized SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). The passage
matrix is never materialized: each pass multiplies its Gram matrix by a thin basis, summing the
partial products across partitions.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetpulse.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from fleetpulse.llm.batches import (
    Batches,
    sum_over_partitions,
    iter_text_shards,
    iter_text_slices,
)
from fleetpulse.llm.words import ALPHANUMERIC, TextBytes, Words, split_words

PASSAGE_WORDS = 16

_OVERSAMPLING = 16
_GRAM_TEXT_BYTES = 16 * 2**20
_GRAM_CELLS = 2**20
_OCCURRENCE_BATCH_SIZE = 2**12


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words."""
    return split_words(TextBytes(pc.utf8_lower(texts)), ALPHANUMERIC)


class Passages(NamedTuple):
    """Texts as rows of ``PASSAGE_WORDS`` terms; text ``i`` has rows ``offsets[i]:offsets[i + 1]``.

    Term ID 0 marks out-of-vocabulary words and pads the last row of each text.
    """

    terms: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """Maps distinct words to term IDs, starting at 1."""

    def __init__(self, words: np.ndarray) -> None:
        self._positions = HashIndex(words)
        self.size = len(words) + 1

    def terms(self, words: Words) -> np.ndarray:
        """Return each word's term ID, or 0 if it is out of vocabulary."""
        return self._positions.find(words.hashes) + 1

    def passages(self, texts: pa.Array) -> Passages:
        """Split each full text into consecutive fixed-length passages."""
        words = split_alphanumeric_words(texts)
        word_counts = np.diff(words.offsets)
        offsets = lengths_to_offsets(-(-word_counts // PASSAGE_WORDS))
        terms = np.zeros(offsets[-1] * PASSAGE_WORDS, np.int64)
        terms[concat_ranges(offsets[:-1] * PASSAGE_WORDS, word_counts)] = self.terms(
            words
        )
        return Passages(terms.reshape(-1, PASSAGE_WORDS), offsets)


def compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each term's smoothed IDF over all passages in the corpus. Term 0 gets an IDF of 0."""

    def count_passage_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(vocabulary.size + 1, np.int64)
        for batch in iter_text_slices(batches):
            terms = _deduplicate_terms(vocabulary.passages(batch["text"]).terms)
            counts += np.bincount(terms.ravel(), minlength=len(counts))
            counts[-1] += len(terms)
        return counts

    counts = sum_over_partitions(
        texts, count_passage_frequencies, (vocabulary.size + 1,)
    )
    return np.append(0, np.log((counts[-1] + 1) / (counts[1:-1] + 1)) + 1).astype(
        np.float32
    )


def embed(terms: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Embed each row of terms as the sum of its distinct terms' vectors."""
    vectors = np.zeros((len(terms), term_vectors.shape[1]), np.float32)
    for column in _deduplicate_terms(terms).T:
        vectors += term_vectors.take(column, axis=0)
    return vectors


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    return (
        vectors
        / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-12)[:, None]
    )


def right_singular_vectors(
    texts: DataFrame,
    vocabulary: Vocabulary,
    idf: np.ndarray,
    rank: int,
    *,
    seed: int = 0
) -> np.ndarray:
    """Return the top right singular vectors of the TF-IDF passage matrix, as columns.

    Each passage is L2-normalized and scaled by the square root of its text's ``weight``. The first
    pass approximates the matrix's range, and the second finds the singular vectors within it.
    """

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        compute_product = partial(
            _gram_product, vocabulary, idf, basis.astype(np.float32)
        )
        return sum_over_partitions(texts, compute_product, basis.shape)

    rng = np.random.default_rng(seed)
    random_projection = rng.standard_normal(
        (vocabulary.size, rank + _OVERSAMPLING), np.float32
    )
    basis = np.linalg.qr(multiply_by_gram(random_projection))[0]
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][:rank]
    return (basis @ eigenvectors[:, top_indices]).astype(np.float32)


def _deduplicate_terms(terms: np.ndarray) -> np.ndarray:
    """Sort each row and zero out duplicates (binary TF), so repeated words cannot dominate."""
    sorted_terms = np.sort(terms)
    return sorted_terms * (np.diff(sorted_terms, prepend=0) > 0)


def _gram_product(
    vocabulary: Vocabulary, idf: np.ndarray, basis: np.ndarray, batches: Batches
) -> np.ndarray:
    term_vectors = idf[:, None] * basis
    product = np.zeros(basis.shape, np.float32)
    for shard in iter_text_shards(batches, _GRAM_TEXT_BYTES):
        passage_batches = (_scaled_passages(vocabulary, idf, batch) for batch in shard)
        terms, weights = map(np.concatenate, zip(*passage_batches, strict=True))
        shard.clear()
        for row_slice, cooccurrences in _cooccurrences(terms, weights, vocabulary.size):
            product[row_slice] += cooccurrences @ term_vectors
    return idf[:, None] * product


def _scaled_passages(
    vocabulary: Vocabulary, idf: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct terms and weight (text weight / squared passage norm)."""
    terms, offsets = vocabulary.passages(batch["text"])
    terms = _deduplicate_terms(terms)
    squared_norms = (idf**2)[terms].sum(axis=1).clip(min=1e-12)
    weights = batch["weight"].to_numpy()[segment_ids(offsets)] / squared_norms
    return terms.astype(np.min_scalar_type(vocabulary.size)), weights


def _cooccurrences(
    terms: np.ndarray, weights: np.ndarray, vocab_size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the passage-weighted term co-occurrence matrix, one block of rows at a time.

    Each word costs one addition per word in its passage, regardless of the SVD rank.
    """
    rows_per_block = max(_GRAM_CELLS // vocab_size, 1)
    for first_row in range(1, vocab_size, rows_per_block):
        row_slice = slice(first_row, min(first_row + rows_per_block, vocab_size))
        sums = np.zeros((row_slice.stop - first_row) * vocab_size)
        positions = np.flatnonzero((terms >= first_row) & (terms < row_slice.stop))
        for start in range(0, len(positions), _OCCURRENCE_BATCH_SIZE):
            batch_positions = positions[start : start + _OCCURRENCE_BATCH_SIZE]
            rows = terms.take(batch_positions).astype(np.int64) - first_row
            passage_ids = batch_positions // PASSAGE_WORDS
            flat_indices = (rows * vocab_size).repeat(PASSAGE_WORDS)
            flat_indices += terms.take(passage_ids, axis=0).ravel()
            np.add.at(sums, flat_indices, weights[passage_ids].repeat(PASSAGE_WORDS))
        yield row_slice, sums.reshape(-1, vocab_size).astype(np.float32)
