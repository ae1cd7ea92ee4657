"""Binary shard format for the token IDs of consecutive documents.

A shard is a sequence of little-endian 64-bit words: the magic bytes ``S8BTOK01``, then three
sections holding the delta-encoded document IDs, the document lengths and the token IDs. Each
section contains its block offset count, its word count, the block offsets and the Simple-8b words.
The shard ends with a CRC-32 checksum of all preceding bytes.
"""

import zlib
from collections.abc import Iterator

import numpy as np

from fleetpulse.llm.arrays import lengths_to_offsets
from fleetpulse.llm.simple8b import BLOCK_VALUES, PackedBlocks, pack, unpack

_MAGIC_BYTES = b"S8BTOK01"
_WORD_DTYPE = np.dtype("<u8")


class ShardBuilder:
    """Builds a shard incrementally, packing token IDs on arrival and keeping them compressed."""

    def __init__(self) -> None:
        self.doc_ids = np.zeros(0, np.int64)
        self.tokens = 0
        self._lengths = np.zeros(0, np.uint64)
        self._blocks = []
        self._rest = np.zeros(0, np.uint32)

    def add(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents whose unsigned token IDs are concatenated in ``token_ids``."""
        self.doc_ids = np.append(self.doc_ids, doc_ids.astype(np.int64))
        self._lengths = np.append(self._lengths, lengths.astype(np.uint64))
        self.tokens += len(token_ids)
        pending_ids = np.append(self._rest, token_ids)
        aligned_length = len(pending_ids) - len(pending_ids) % BLOCK_VALUES
        self._blocks.append(pack(pending_ids[:aligned_length]))
        self._rest = pending_ids[aligned_length:].copy()

    def content(self) -> Iterator[bytes]:
        """Yield the serialized shard in chunks, ending with the checksum."""
        checksum = 0
        for chunk in self._body():
            checksum = zlib.crc32(chunk, checksum)
            yield chunk
        yield checksum.to_bytes(_WORD_DTYPE.itemsize, "little")

    def _body(self) -> Iterator[bytes]:
        yield _MAGIC_BYTES
        deltas = np.diff(self.doc_ids.view(np.uint64), prepend=np.uint64(0))
        for section in (
            [pack(deltas)],
            [pack(self._lengths)],
            [*self._blocks, pack(self._rest)],
        ):
            words, offsets = zip(*section, strict=True)
            block_offsets = lengths_to_offsets(np.concatenate([*map(np.diff, offsets)]))
            for part in (
                [len(block_offsets), block_offsets[-1]],
                block_offsets,
                *words,
            ):
                yield np.asarray(part).astype(_WORD_DTYPE, copy=False).tobytes()


def shard_bytes(
    doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize documents whose unsigned token IDs are concatenated in ``token_ids``."""
    builder = ShardBuilder()
    builder.add(doc_ids, lengths, token_ids)
    return b"".join(builder.content())


class TokenShard:
    """Reader for a serialized shard. Token IDs are decoded lazily."""

    def __init__(self, content: bytes) -> None:
        body = memoryview(content)[: -_WORD_DTYPE.itemsize]
        checksum = content[-_WORD_DTYPE.itemsize :]
        if body[: len(_MAGIC_BYTES)] != _MAGIC_BYTES or zlib.crc32(
            body
        ) != int.from_bytes(checksum, "little"):
            raise ValueError("not a token file, or a damaged one")
        words = np.frombuffer(body[len(_MAGIC_BYTES) :], _WORD_DTYPE)
        sections = []
        while len(words):
            block_offsets, packed, words = np.split(
                words[2:], words[:2].astype(int).cumsum()
            )
            sections.append(PackedBlocks(packed, block_offsets))
        deltas, lengths, self._tokens = sections
        self.doc_ids = unpack(deltas.words).cumsum().view(np.int64)
        self.offsets = lengths_to_offsets(unpack(lengths.words))

    def token_ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token IDs of the documents at positions ``[start, stop)``."""
        return self._tokens.read(self.offsets[start], self.offsets[stop])
