"""Vectorized word splitting and hashing for text columns, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetpulse.llm.arrays import GOLDEN_GAMMA, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables flagging word bytes: those matching WORD_PATTERN, or alphanumeric and non-ASCII.
NON_WHITESPACE = bytes(
    not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256)
)
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


class TextBytes:
    """A contiguous UTF-8 buffer of multiple texts, each terminated by a line feed."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, self.offsets = utf8_buffer(terminated)
        self._padded = data.tobytes() + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8, len(data))

    def mapped(self, table: bytes) -> np.ndarray:
        """Return the bytes translated through a lookup table."""
        return np.frombuffer(self._padded.translate(table), np.uint8, len(self.data))

    def packed(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack up to the first eight bytes of each span into a 64-bit integer."""
        uint64_view = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        hashes = mix64(
            self.packed(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self.packed(starts[pending] + offset, bytes_left)
            )
            pending = pending[bytes_left > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] :][: lengths[span]]
            )
        return hashes


class Words(NamedTuple):
    """Flattened words of multiple texts. Text ``i`` occupies ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and per-text offsets of a string array, which must have no nulls."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[texts.offset :][
        : len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(text: TextBytes, word_bytes: bytes = NON_WHITESPACE) -> Words:
    """Split text into words, defined as maximal runs of the bytes flagged in ``word_bytes``."""
    boundaries = np.flatnonzero(
        np.diff(text.mapped(word_bytes).view(bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    return Words(
        text.hashes(starts, lengths), starts, lengths, starts.searchsorted(text.offsets)
    )


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into words matching ``WORD_PATTERN``."""
    return split_words(TextBytes(pc.ascii_lower(texts)))
