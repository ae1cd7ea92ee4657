"""Simple-8b: a word-aligned encoding for NumPy arrays of unsigned integers.

Based on Anh and Moffat, "Index Compression Using 64-Bit Words" (2010). The top four bits of a word
select how many values are packed into its 60-bit payload. This variant reserves one selector as an
escape: its word holds the high bits of a value wider than 60 bits, and the next word the low bits.

Values are encoded in blocks, and no word crosses a block boundary. This allows vectorised packing
across blocks, and any block can be decoded from its offset alone.
"""

from typing import NamedTuple

import numpy as np

from fleetpulse.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024
_PACK_BATCH_SIZE = 512 * BLOCK_VALUES

# Values per word and bits per value, by selector. Selector 0 is a run of zeros; 1 is the escape.
_SELECTOR_COUNTS = np.array([240, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_BITS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64
)
_ESCAPE, _SINGLE = 1, 15
_PAYLOAD_BITS = np.uint64(60)
_PAYLOAD_MASK = np.uint64(2**60 - 1)


class PackedBlocks(NamedTuple):
    """Encoded ``words``; block ``i`` is ``words[block_offsets[i]:block_offsets[i + 1]]``."""

    words: np.ndarray
    block_offsets: np.ndarray

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
        start_block = start // BLOCK_VALUES
        stop_block = -(-stop // BLOCK_VALUES)
        values = unpack(
            self.words[self.block_offsets[start_block] : self.block_offsets[stop_block]]
        )
        return values[start - start_block * BLOCK_VALUES :][: stop - start]


def pack(values: np.ndarray) -> PackedBlocks:
    """Encode unsigned integers, greedily packing as many values as fit into each word."""
    split_points = range(_PACK_BATCH_SIZE, len(values), _PACK_BATCH_SIZE)
    words, offsets = zip(
        *map(_pack_blocks, np.split(values, split_points)), strict=True
    )
    return PackedBlocks(
        np.concatenate(words),
        lengths_to_offsets(np.concatenate([*map(np.diff, offsets)])),
    )


def _pack_blocks(values: np.ndarray) -> PackedBlocks:
    best_selectors = _best_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)[1:]) + 1:
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(_SELECTOR_COUNTS[selector]):
            payload |= values[offsets + slot] << _SELECTOR_BITS[selector] * np.uint64(
                slot
            )
        words[word_indices] |= payload & _PAYLOAD_MASK

    overflows = np.flatnonzero(values[starts] > _PAYLOAD_MASK)
    escapes = (
        np.uint64(_ESCAPE) << _PAYLOAD_BITS | values[starts[overflows]] >> _PAYLOAD_BITS
    )
    boundaries = starts.searchsorted(
        np.arange(0, len(values) + BLOCK_VALUES, BLOCK_VALUES)
    )
    return PackedBlocks(
        np.insert(words, overflows, escapes),
        boundaries + overflows.searchsorted(boundaries),
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode complete blocks, processing all words with the same selector at once."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(_SELECTOR_COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=16) * (_SELECTOR_BITS > 0)
    ):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        payload = words[word_indices]
        bits = _SELECTOR_BITS[selector]
        for slot in range(_SELECTOR_COUNTS[selector]):
            values[offsets + slot] = (
                payload >> bits * np.uint64(slot) & _PAYLOAD_MASK >> 60 - bits
            )
    escapes = np.flatnonzero(selectors == _ESCAPE)
    values[starts[escapes]] |= words[escapes] << _PAYLOAD_BITS
    return values


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    best_selectors = np.full(len(values), _SINGLE, np.uint8)
    remaining = np.resize(np.arange(BLOCK_VALUES, 0, -1, np.int16), len(values))
    window_max, span = values, 1
    for selector in (*range(_SINGLE - 1, _ESCAPE, -1), 0):
        while step := min(span, _SELECTOR_COUNTS[selector] - span):
            window_max = np.maximum(window_max[:-step], window_max[step:])
            span = span + int(step)
        fits = (window_max < 2 ** int(_SELECTOR_BITS[selector])) & (
            remaining[: len(window_max)] >= span
        )
        if not fits.any():
            break
        np.putmask(best_selectors[: len(fits)], fits, selector)
    return best_selectors


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + _SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES != 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
