"""Detect license notices using conditional compression.

A text block containing a notice compresses better with that notice as the dictionary. The templates
that reduce a block's compressed size the most are then aligned with it word by word, to distinguish
similar licenses and record differences in wording.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from fleetpulse.llm.batches import Batches
from fleetpulse.llm.license_templates import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    NEGATION_WORDS,
    SYNONYMS,
    TEMPLATES,
    LicenseTemplate,
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# Negative levels skip entropy coding of literals, whose tables vary by more than a notice saves.
_COMPRESSION_LEVEL = -1
_BLOCK_CACHE_SIZE = 10_000

_NOTICES_SCHEMA = (
    "array<struct<license: string, start: long, end: long, reduction: double, "
    "missing: array<string>, added: array<string>>>"
)
_NOTICE_FIELDS = {
    "license": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "reduction": pa.float64(),
    "missing": pa.list_(pa.string()),
    "added": pa.list_(pa.string()),
}


class LicenseNotice(NamedTuple):
    """A license notice at ``text[start:end]``, with its word-level diff against the template.

    ``reduction`` is the number of bytes the template dictionary saves on the block, divided by the
    number it saves on the template itself.
    """

    license: str
    start: int
    end: int
    reduction: float
    missing: list[str]
    added: list[str]


def scan_licenses(docs: DataFrame, **options) -> DataFrame:
    """Scan full documents (``doc_id``, ``text``) for license notices, without a shuffle.

    Returns one row per input row, including duplicates and rows with a null ID. A null or empty
    text has no notices, and empty input produces empty output. ``options`` are passed to
    :class:`NoticeFinder`.

    Returns:
        ``doc_id``, the distinct ``licenses`` in alphabetical order, and the ``notices`` in order
        of appearance, with the fields of :class:`LicenseNotice`.
    """

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(**options)
        for batch in batches:
            has_keyword = pc.match_substring_regex(
                batch["text"], finder.cue_pattern, ignore_case=True
            )
            notices = [[] for _ in range(len(batch))]
            for row in np.flatnonzero(has_keyword.fill_null(False)):
                notices[row] = finder.find(batch["text"][row].as_py())
            notices_array = pa.array(notices, pa.list_(pa.struct(_NOTICE_FIELDS)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "notices": notices_array})

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    scanned = texts.mapInArrow(
        scan_partition, f"doc_id long, notices {_NOTICES_SCHEMA}"
    )
    licenses = sort_array(array_distinct("notices.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "notices")


class _TemplateAlignment(NamedTuple):
    """An alignment of a template with ``words[first:stop]`` of a block."""

    first: int
    stop: int
    missing: list[str]
    added: list[str]

    def merit(self) -> int:
        """Return the alignment score: matched words minus added and missing words."""
        return self.stop - self.first - 2 * len(self.added) - len(self.missing)


class NoticeFinder:
    """Finds license notices in one text at a time.

    Args:
        templates: Notice templates to match. Ties are broken by the higher compression reduction.
        cues: Keyword substrings that mark the surrounding text as a candidate block.
        min_reduction: Minimum :attr:`LicenseNotice.reduction` for a template to be aligned.
        tolerance: Fraction of a template's words that may be missing or added. Version numbers,
            negations, and the names of licenses and their terms must always match.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        cues: Sequence[str] = LICENSE_KEYWORDS,
        min_reduction: float = 0.3,
        tolerance: float = 0.2,
    ) -> None:
        self.cue_pattern = "|".join(
            r"\W+".join(map(re.escape, keyword.split())) for keyword in cues
        )
        self._cues = re.compile(self.cue_pattern, re.IGNORECASE)
        self._templates = templates
        self._min_reduction = min_reduction
        self._tolerance = tolerance
        self._wordings = [
            _normalize_words(_WORD_PATTERN.findall(template.text))
            for template in templates
        ]
        self._longest = 2 * max(len(template.text) for template in templates)
        self._reach = 2 * max(
            len(part) for _, text in templates for part in self._cues.split(text)
        )

        dictionaries = [_encode_words(words) for words in self._wordings]
        self._plain = _build_compressor(b"\0" * 8)
        self._primed = [_build_compressor(dictionary) for dictionary in dictionaries]
        self._full_savings = np.array(
            [self._savings(dictionary)[i] for i, dictionary in enumerate(dictionaries)]
        )
        self._known_blocks: dict[str, list[LicenseNotice]] = {}

    def find(self, text: str) -> list[LicenseNotice]:
        """Return the non-overlapping license notices in ``text``."""
        candidates = []
        for start, end in self._blocks(text):
            if (block := text[start:end]) not in self._known_blocks:
                if len(self._known_blocks) >= _BLOCK_CACHE_SIZE:
                    self._known_blocks.clear()
                self._known_blocks[block] = list(self._notices(block))
            for notice in self._known_blocks[block]:
                candidates.append(
                    notice._replace(start=start + notice.start, end=start + notice.end)
                )
        non_overlapping = []
        for notice in sorted(
            candidates, key=lambda notice: (notice.start, -notice.end)
        ):
            if not non_overlapping or notice.start >= non_overlapping[-1].end:
                non_overlapping.append(notice)
        return non_overlapping

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans around keywords, splitting long ones with enough overlap to fit a notice."""
        spans = []
        for match in self._cues.finditer(text):
            start = max(match.start() - self._reach, 0)
            end = match.end() + self._reach
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end))
        for start, end in spans:
            for block_start in range(
                start, max(end - self._longest, start + 1), 2 * self._longest
            ):
                yield block_start, min(block_start + 3 * self._longest, end)

    def _notices(self, block: str) -> Iterator[LicenseNotice]:
        """Repeatedly yield the best-matching notice and mask its words, until none remain."""
        word_matches = list(_WORD_PATTERN.finditer(block))
        words = _normalize_words(match.group() for match in word_matches)
        while best := self._best_notice(words):
            template_idx, reduction, (first, stop, missing, added) = best
            span = word_matches[first].start(), word_matches[stop - 1].end()
            yield LicenseNotice(
                self._templates[template_idx].license, *span, reduction, missing, added
            )
            words[first:stop] = [""] * (stop - first)

    def _best_notice(
        self, words: list[str]
    ) -> tuple[int, float, _TemplateAlignment] | None:
        reductions = self._savings(_encode_words(words)) / self._full_savings.clip(
            min=1
        )
        ranked = np.argsort(-reductions, kind="stable")
        candidates = [
            (template_idx, float(reductions[template_idx]), alignment)
            for template_idx in ranked[reductions[ranked] >= self._min_reduction]
            if (
                alignment := _align_template(
                    self._wordings[template_idx], words, self._tolerance
                )
            )
        ]
        return max(candidates, key=lambda candidate: candidate[2].merit(), default=None)

    def _savings(self, content: bytes) -> np.ndarray:
        """Return the bytes saved by using each template as the compression dictionary."""
        sizes = [len(compressor.compress(content)) for compressor in self._primed]
        return len(self._plain.compress(content)) - np.array(sizes)


def _align_template(
    template_words: list[str], words: list[str], tolerance: float
) -> _TemplateAlignment | None:
    """Return the template's best alignment in ``words`` with only permitted edits, or None."""
    max_edits = int(tolerance * len(template_words))
    candidates = []
    if len(set(template_words) - set(words)) > max_edits:
        return None
    # Any match must contain one of the template's first max_edits + 1 words.
    prefix_words = set(template_words[: max_edits + 1])
    window_size = len(template_words) + max_edits
    for window_start in (i for i, word in enumerate(words) if word in prefix_words):
        window = words[window_start : window_start + window_size]
        if len(set(template_words) - set(window)) > max_edits:
            continue
        blocks = SequenceMatcher(
            None, template_words, window, autojunk=False
        ).get_matching_blocks()
        position_map = {
            a + offset: window_start + b + offset
            for a, b, size in blocks
            for offset in range(size)
        }
        matched = set(position_map.values())
        first, stop = min(matched), max(matched) + 1
        missing = [
            word for i, word in enumerate(template_words) if i not in position_map
        ]
        added = [words[i] for i in range(first, stop) if i not in matched]
        if (
            len(missing) + len(added) <= max_edits
            and not any(
                word in DISTINGUISHING_WORDS or word[0].isdigit() for word in missing
            )
            and not any(word in DISTINGUISHING_WORDS or not word for word in added)
            and NEGATION_WORDS.isdisjoint(words[max(first - 2, 0) : first])
        ):
            candidates.append(_TemplateAlignment(first, stop, missing, added))
            if not missing and not added:
                break
    return max(candidates, key=_TemplateAlignment.merit, default=None)


def _normalize_words(words: Iterable[str]) -> list[str]:
    """Lowercase words, canonicalize synonyms and strip a trailing ``.0`` from version numbers."""
    return [
        SYNONYMS.get(word, word).removesuffix(".0") for word in map(str.lower, words)
    ]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False
    )
