"""Per-document sets of word shingles, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetpulse.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_segment,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from fleetpulse.llm.words import split_lowercase_words


class ShingleSets(NamedTuple):
    """Flattened shingle sets: set ``i`` holds the distinct ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes of each set."""
        hash_arrays = self.hashes, mix64(self.hashes)
        return tuple(
            segment_sums(hashes, self.offsets).view(np.int64) for hashes in hash_arrays
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash the distinct shingles of ``shingle_size`` lowercased words in each text.

    A text with fewer words produces a single shingle, and a blank text produces none.
    """
    words = split_lowercase_words(texts)
    word_counts = np.diff(words.offsets)
    starts = lengths_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift:][: len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], shingle_counts)])
    hashes, _, offsets = distinct_per_segment(
        shingles, lengths_to_offsets(shingle_counts)
    )
    return ShingleSets(hashes, offsets)
