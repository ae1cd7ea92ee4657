"""Tokenize text with a ``tokenizers`` definition, encoding each distinct text piece only once."""

import json
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetpulse.llm.arrays import lengths_to_offsets, concat_ranges
from fleetpulse.llm.batches import slice_bounds
from fleetpulse.llm.words import utf8_buffer

_CALL_BYTES = 2**16
_REMEMBERED_BYTES = 24 * 2**20

_OTHER, _SPACE, _LINE_FEED, _SIGN, _STOP, _ALPHANUMERIC = range(6)


def _classify_char(character: str) -> int:
    if not "!" <= character <= "~":
        return {" ": _SPACE, "\n": _LINE_FEED}.get(character, _OTHER)
    return (
        _ALPHANUMERIC
        if character.isalnum()
        else _STOP if character in ".,;:!?" else _SIGN
    )


_BYTE_TO_CHAR_CLASS = bytes(_classify_char(chr(byte)) for byte in range(256))


class Encoder:
    """Caching encoder that matches the tokenizer's output on full texts, without special tokens.

    A byte-level tokenizer splits text with a fixed regex and encodes each part independently, so
    texts can be pre-split at guaranteed regex boundaries and the pieces deduplicated before
    encoding. Other tokenizers receive the texts unsplit. Pieces and their token IDs are kept in a
    size-limited cache, so a corpus can be encoded in small batches.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._may_cut = _supports_presplitting(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(
        self, columns: Sequence[pa.Array], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs, with ``end_id`` after each text, and per-text lengths."""
        splits = [self._pieces(texts.cast(pa.string())) for texts in columns]
        dict_encoded = pa.chunked_array(
            [pieces for pieces, _ in splits]
        ).dictionary_encode()
        cache_rows = self._remember(dict_encoded.chunk(0).dictionary)
        cached_ids = self._known_ids.values.to_numpy()
        offsets = self._known_ids.offsets.to_numpy()
        cached_offsets = offsets[cache_rows]
        cached_lengths = offsets[cache_rows + 1] - offsets[cache_rows]
        token_ids, lengths = [], []
        for chunk, (_, piece_offsets) in zip(dict_encoded.chunks, splits, strict=True):
            piece_indices = chunk.indices.to_numpy()
            token_counts = cached_lengths[piece_indices]
            token_offsets = lengths_to_offsets(token_counts)[piece_offsets]
            chunk_tokens = cached_ids[
                concat_ranges(cached_offsets[piece_indices], token_counts)
            ]
            token_ids.append(np.insert(chunk_tokens, token_offsets[1:], end_id))
            lengths.append(np.diff(token_offsets) + 1)
        return np.concatenate(token_ids), np.concatenate(lengths)

    def _forget(self) -> None:
        self._known_pieces = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _remember(self, pieces: pa.StringArray) -> np.ndarray:
        """Encode and cache any new ``pieces`` (must be distinct); return each piece's cache row."""
        if self._known_pieces.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        positions = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        cache_rows = np.full(len(pieces), -1)
        hits = np.flatnonzero(positions >= 0)
        cache_rows[positions[hits]] = hits
        if len(misses := np.flatnonzero(cache_rows < 0)):
            cache_rows[misses], uncached = len(positions) + np.arange(
                len(misses)
            ), pieces.take(misses)
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_distinct(uncached)]
            )
            self._known_pieces = pa.concat_arrays([self._known_pieces, uncached])
        return cache_rows

    def _pieces(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts; return the pieces plus a trailing empty one, and per-text piece offsets."""
        data, offsets = utf8_buffer(texts)
        is_start = (
            _safe_split_mask(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        # Discard splits before a text's last byte: the lookahead may have read into the next text.
        is_start[offsets[1:] - 1] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        byte_offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        pieces = pa.StringArray.from_buffers(
            len(starts), byte_offsets, pa.py_buffer(data)
        )
        return pieces, starts.searchsorted(offsets)

    def _encode_distinct(self, pieces: pa.StringArray) -> pa.ListArray:
        encoded = []
        for batch_slice in slice_bounds(np.diff(utf8_buffer(pieces)[1]), _CALL_BYTES):
            texts = pieces[batch_slice].to_numpy(zero_copy_only=False).tolist()
            results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            encoded.append(
                pa.array([result.ids for result in results], pa.list_(pa.uint32()))
            )
        return pa.concat_arrays(encoded)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte boundaries, ends included, of guaranteed byte-level regex splits.

    The regex always splits before a space adjacent to a visible character, between an alphanumeric
    character and one of ``.,;:!?``, and around a single line feed between visible characters.
    """
    classes = np.frombuffer(
        (bytes(2) + data.tobytes() + bytes(2)).translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    prev2, prev, current, lookahead = (
        classes[shift:][: len(data) + 1] for shift in range(4)
    )
    return (
        (current == _SPACE) & ((prev >= _SIGN) | (lookahead >= _SIGN))
        | (current == _STOP) & (prev == _ALPHANUMERIC)
        | (current == _LINE_FEED) & (prev >= _SIGN)
        | (prev == _LINE_FEED) & (prev2 >= _SIGN) & (current >= _SIGN)
    )


def _supports_presplitting(config: dict) -> bool:
    """Check that only the byte-level regex determines splits and no added token spans a split."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token.get("lstrip")
            or token.get("rstrip")
            or token.get("single_word")
            or {_SPACE, _LINE_FEED, _STOP} & set(map(_classify_char, token["content"]))
            for token in added_tokens
        )
    )
