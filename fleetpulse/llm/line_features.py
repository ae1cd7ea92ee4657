"""Extract language-independent features for each line of a text."""

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetpulse.llm.arrays import mix64, segment_ids, run_start_mask, segment_sums
from fleetpulse.llm.words import TextBytes, Words, split_words

# Character classes used for the ratio features. All other bytes fall into one extra class.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t\n\v\f\r",
    ".,",
    "!?",
    ":;'\"()-",
    "|/\\_",
    "#$%&*+=@^~`",
    "<>[]{}",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = list(b'.!?"')

NUM_LINE_FEATURES = len(_CHAR_CLASSES) + 9


class LineFeatures(NamedTuple):
    """Features of non-blank lines; text ``i`` has rows ``offsets[i]:offsets[i + 1]``.

    ``numbers`` are 1-based line numbers per text, counting blank lines. ``lengths`` are in bytes.
    """

    features: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    def shares(self) -> np.ndarray:
        """Return each line's length as a fraction of the total line length of its text."""
        return (
            self.lengths
            / segment_sums(self.lengths, self.offsets)[segment_ids(self.offsets)]
        )

    def in_context(self) -> np.ndarray:
        """Concatenate current, previous and next line features, zero-padded at text boundaries."""
        text_ids = segment_ids(self.offsets)
        same_text = (text_ids[1:] == text_ids[:-1])[:, None]
        prev_features = np.zeros_like(self.features)
        next_features = np.zeros_like(self.features)
        prev_features[1:], next_features[:-1] = (
            self.features[:-1] * same_text,
            self.features[1:] * same_text,
        )
        return np.hstack([self.features, prev_features, next_features])


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features for every line that contains at least one word."""
    text = TextBytes(texts)
    words = split_words(text)
    line_offsets = np.append(0, np.flatnonzero(text.data == 0x0A) + 1)
    word_offsets = words.starts.searchsorted(line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(word_offsets))
    word_offsets = np.append(word_offsets[nonblank_lines], len(words.starts))
    first_lines = line_offsets.searchsorted(text.offsets)
    offsets = nonblank_lines.searchsorted(first_lines)
    text_ids = segment_ids(offsets)

    word_counts = np.diff(word_offsets)
    last_words = word_offsets[1:] - 1
    line_ends = words.starts[last_words] + words.lengths[last_words]
    lengths = line_ends - words.starts[word_offsets[:-1]]
    fingerprints = segment_sums(words.hashes, word_offsets) + mix64(
        text_ids.astype(np.uint64)
    )
    _, fingerprint_ids, fingerprint_counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    features = np.column_stack(
        [
            np.ones(len(nonblank_lines)),
            np.sqrt(
                _char_class_ratios(
                    text,
                    line_offsets[nonblank_lines],
                    np.diff(line_offsets)[nonblank_lines],
                )
            ),
            np.log(word_counts) / 5,
            np.log(segment_sums(words.lengths, word_offsets) / word_counts) / 2,
            np.isin(text.data[line_ends - 1], _SENTENCE_ENDS),
            1 - 1 / fingerprint_counts[fingerprint_ids],
            *_repetition_ratios(words, word_offsets),
        ]
    )
    line_numbers = nonblank_lines - first_lines[text_ids] + 1
    return LineFeatures(features.astype(np.float32), lengths, line_numbers, offsets)


def _char_class_ratios(
    text: TextBytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each line's character class ratios. Blank lines are counted in a discarded row."""
    num_classes = len(_CHAR_CLASSES) + 1
    bounds = np.column_stack([starts, starts + lengths]).ravel()
    row_offsets = np.zeros(len(bounds) + 1, np.int64)
    row_offsets[1::2] = np.arange(1, len(starts) + 1) * num_classes
    flat_indices = row_offsets.repeat(np.diff(bounds, prepend=0, append=len(text.data)))
    flat_indices += text.mapped(_BYTE_TO_CHAR_CLASS)
    counts = np.bincount(
        flat_indices, minlength=(len(starts) + 1) * num_classes
    ).reshape(-1, num_classes)
    return counts[1:] / lengths[:, None]


def _repetition_ratios(words: Words, word_offsets: np.ndarray) -> list[np.ndarray]:
    """Return each line's ratios of consecutive repeats, duplicate words and duplicate bigrams."""
    line_ids = segment_ids(word_offsets).astype(np.uint64)
    word_counts = np.diff(word_offsets)
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[word_offsets[:-1]] = 0

    def ratio_per_line(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, word_offsets, np.int64) / word_counts

    def duplicate_ratio(hashes: np.ndarray) -> np.ndarray:
        shift = np.uint64(32)
        return ratio_per_line(
            ~run_start_mask(np.sort(line_ids << shift | hashes >> shift))
        )

    bigram_hashes = mix64(prev_hashes) + words.hashes
    return [
        ratio_per_line(words.hashes == prev_hashes),
        duplicate_ratio(words.hashes),
        duplicate_ratio(bigram_hashes),
    ]
