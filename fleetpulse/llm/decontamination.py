"""Detect benchmark contamination, including paraphrases, using latent semantic retrieval.

Each sliding window of each document is compared with the benchmark passages by cosine similarity,
in a latent space over the benchmark vocabulary. Candidates are then aligned with the full item by
word-level longest common subsequence (LCS). A weaker alignment also requires the item's answer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from fleetpulse.llm.alignment import lcs_length, batch_lcs_lengths
from fleetpulse.llm.arrays import segment_ids
from fleetpulse.llm.batches import map_slices, select_id_and_text
from fleetpulse.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    Vocabulary,
    embed,
    compute_idf,
    split_alphanumeric_words,
    right_singular_vectors,
    l2_normalize,
)
from fleetpulse.llm.storage import (
    scratch_tables,
    eager_shuffle_cleanup,
    materialize,
    anti_join_ids,
)
from fleetpulse.runtime import get_parallelism

_MATCH_SCHEMA = "doc_id long, item_id long, word_start long, lcs long, item_words long, answered long"
_CLOSING_WORDS = 3
# Matches the rest of an item if short enough, otherwise 4,000 characters extended to a word end.
_ITEM_CHUNK_PATTERN = r"(?s).{1,6000}\z|.{4000}\S{0,100}"
_WINDOW_BATCH_SIZE = 2048
# Each SVD task emits a full basis, so it needs enough input text to amortize that cost.
_SVD_TASK_BYTES = 48 * 2**20


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a document span to a benchmark item.

    Attributes:
        min_cosine: Minimum latent cosine similarity for a span to be a candidate for a passage of
            typical weight. Scaled down proportionally for lower-weight passages.
        copied_share: Fraction of the item's words that must match in order without the answer.
        reworded_share: Fraction that must match in order when the item's answer is also present.
        min_weight_share: Fraction of the item's IDF weight that must always be present, so that
            common words alone cannot produce a match.
        min_run: Minimum number of matching words. Shorter items must match in full.
        min_item_words: Minimum item length. Shorter items are indistinguishable from ordinary
            text and never match.
    """

    min_cosine: float = 0.38
    copied_share: float = 0.7
    reworded_share: float = 0.5
    min_weight_share: float = 0.4
    min_run: int = 8
    min_item_words: int = 5

    def accepts(self, lcs: int, item_words: int, has_answer: bool) -> bool:
        """Return whether an alignment qualifies as a match."""
        min_ratio = self.reworded_share if has_answer else self.copied_share
        return lcs >= min(
            item_words, max(self.min_run, math.ceil(min_ratio * item_words - 1e-9))
        )


DEFAULT_RULE = MatchRule()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    answer_column: str | None = None,
    rule: MatchRule = DEFAULT_RULE,
    rank: int = 256,
    block_bytes: int = 2**17,
) -> DataFrame:
    """Find the benchmark items contained in each document.

    Case and punctuation are ignored. Documents and items with null or empty text never match.
    Duplicate rows count once, rows with a null id are dropped, and the result is empty if either
    input is empty. Ties within a document resolve to the earliest position. Items longer than
    6,000 characters are split into chunks, and match if any chunk matches.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        answer_column: Benchmark column holding the answers. If an item has no answer, its last
            few words are used instead.
        rank: Dimension of the latent space. The space is fitted on all document passages and all
            item passages, with both sets given the same total weight.
        block_bytes: Bytes of item text to index at once. Each block takes four passes over the
            corpus, none of which shuffles it.

    Returns:
        One row per ``doc_id`` and ``item_id``, with ``word_start`` (the item's approximate word
        offset), ``lcs_share`` (the fraction of its words found in order) and ``answered`` (whether
        its answer appears nearby).
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    with scratch_tables(spark) as store, eager_shuffle_cleanup(spark):
        items = store(_assign_blocks(benchmark, answer_column, block_bytes))
        corpus_bytes = _total_text_bytes(texts)
        n_partitions = max(get_parallelism(spark), corpus_bytes // _SVD_TASK_BYTES)
        corpus = _with_balanced_weights(texts, corpus_bytes).coalesce(n_partitions)
        matches = spark.createDataFrame([], _MATCH_SCHEMA).limit(0)
        for (block,) in items.select("block").distinct().collect():
            block_items = items.filter(col("block") == block)
            index = _ItemIndex(block_items.toArrow().sort_by("text"), rule)
            idf = compute_idf(texts, index.vocabulary)
            passages = corpus.union(
                _with_balanced_weights(
                    block_items, _total_text_bytes(block_items)
                ).coalesce(1)
            )
            basis = right_singular_vectors(passages, index.vocabulary, idf, rank)
            index.embed_with(idf, basis)
            matches = matches.union(
                store(map_slices(texts, index.matches, _MATCH_SCHEMA))
            )

        lcs_share = (col("lcs") / col("item_words")).alias("lcs_share")
        match = struct(
            "word_start", lcs_share, col("answered").cast("boolean").alias("answered")
        )
        best_match = max_by(
            match, struct(lcs_share, -col("word_start"), "answered")
        ).alias("best")
        pairs = matches.groupBy("doc_id", "item_id").agg(best_match)
        return materialize(pairs.select("doc_id", "item_id", "best.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a benchmark item."""
    return anti_join_ids(docs, find_contamination(docs, benchmark, **kwargs))


def _assign_blocks(
    benchmark: DataFrame, answer_column: str | None, block_bytes: int
) -> DataFrame:
    answer = (col(answer_column) if answer_column else lit(None)).cast("string")
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.alias("answer")
    )
    items = items.dropna(subset=["item_id", "text"]).distinct()
    exploded = posexplode(
        regexp_extract_all("text", lit(_ITEM_CHUNK_PATTERN), 0)
    ).alias("piece", "text")
    chunks = items.select("item_id", "answer", exploded)
    join_keys = ["item_id", "piece"]
    chunk_bytes = F.sum(octet_length(concat_ws(" ", "text", "answer")) + 1)
    block = floor(
        (F.sum(chunk_bytes).over(Window.orderBy(*join_keys)) - chunk_bytes)
        / block_bytes
    )
    return chunks.join(chunks.groupBy(join_keys).agg(block.alias("block")), join_keys)


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]


def _with_balanced_weights(texts: DataFrame, text_bytes: int) -> DataFrame:
    """Select ``text`` with a ``weight`` normalized by table size, so tables contribute equally."""
    return texts.select("text", lit(1 / (text_bytes or 1)).alias("weight"))


class _ItemIndex:
    """An index over one block of benchmark items and their passage embeddings."""

    def __init__(self, items: pa.Table, rule: MatchRule) -> None:
        self._rule = rule
        self._item_ids = items["item_id"].to_numpy()
        tokenized = [
            split_alphanumeric_words(items[name].combine_chunks())
            for name in ("text", "answer")
        ]
        self.vocabulary = Vocabulary(
            np.unique(np.concatenate([words.hashes for words in tokenized]))
        )
        self._items, self._answers = (
            [
                terms.tolist()
                for terms in np.split(self.vocabulary.terms(words), words.offsets[1:-1])
            ]
            for words in tokenized
        )
        # An item's last passage overlaps the previous one so that it is also full length.
        self._origins = [
            (item_idx, max(min(start, len(terms) - PASSAGE_WORDS), 0))
            for item_idx, terms in enumerate(self._items)
            if len(terms) >= rule.min_item_words
            for start in range(0, len(terms), PASSAGE_WORDS)
        ]
        self._passages = np.zeros((len(self._origins), PASSAGE_WORDS), np.int64)
        for row, (item_idx, start) in zip(self._passages, self._origins, strict=True):
            terms = self._items[item_idx][start : start + PASSAGE_WORDS]
            row[: len(terms)] = terms
        self._min_lcs = np.count_nonzero(self._passages, axis=1) * rule.reworded_share

    def embed_with(self, idf: np.ndarray, basis: np.ndarray) -> None:
        """Embed the passages in the latent space spanned by ``basis``."""
        self._idf, self._term_vectors = idf, idf[:, None] * basis
        vectors = embed(self._passages, self._term_vectors)
        self._directions = l2_normalize(vectors).T.copy()
        # Lower the threshold for passages with few or common words, since surrounding text
        # dilutes their similarity more than that of a typical passage.
        squared_norms = (vectors**2).sum(axis=1)
        n_words = np.count_nonzero(self._passages)
        weights = np.sqrt(
            squared_norms * n_words / max(squared_norms.sum() * PASSAGE_WORDS, 1e-12)
        )
        self._min_cosines = (self._rule.min_cosine * weights.clip(max=1)).astype(
            np.float32
        )

    def matches(self, batch: pa.RecordBatch) -> dict:
        """Return the item alignments in a batch of documents that satisfy the match rule."""
        passages = self.vocabulary.passages(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        doc_by_window = segment_ids(passages.offsets)
        rows = []
        fully_matched = set()
        for window_idx, passage_idx in self._candidates(passages):
            doc_idx, (item_idx, passage_start) = (
                doc_by_window[window_idx],
                self._origins[passage_idx],
            )
            if (doc_idx, item_idx) in fully_matched:
                continue
            start, end = passages.offsets[doc_idx : doc_idx + 2]
            approx_start = (
                int(window_idx - start) * PASSAGE_WORDS
                + PASSAGE_WORDS // 2
                - passage_start
            )
            lcs, item_words, has_answer = self._align(
                item_idx, passages.terms[start:end].ravel(), approx_start
            )
            if self._rule.accepts(lcs, item_words, has_answer):
                pair = doc_ids[doc_idx], self._item_ids[item_idx]
                rows.append((*pair, max(approx_start, 0), lcs, item_words, has_answer))
            if lcs == item_words and has_answer:
                fully_matched.add((doc_idx, item_idx))
        columns = "doc_id", "item_id", "word_start", "lcs", "item_words", "answered"
        return dict(
            zip(
                columns,
                np.array(rows, np.int64).reshape(-1, len(columns)).T,
                strict=True,
            )
        )

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield (window, item passage) index pairs that meet the cosine and LCS thresholds.

        A window covers two consecutive passages, so every passage-length span fits in some window.
        """
        has_next = np.ones((len(passages.terms), 1), bool)
        has_next[passages.offsets[passages.offsets > 0] - 1] = False
        windows = np.hstack(
            [passages.terms, np.roll(passages.terms, -1, axis=0) * has_next]
        )
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            vectors = embed(
                passages.terms[start:][: _WINDOW_BATCH_SIZE + 1], self._term_vectors
            )
            vectors[:-1] += vectors[1:] * has_next[start:][: len(vectors) - 1]
            cosines = l2_normalize(vectors[:_WINDOW_BATCH_SIZE]) @ self._directions
            similar_idx = np.flatnonzero(cosines >= self._min_cosines)
            window_idx, passage_idx = np.divmod(similar_idx, max(cosines.shape[1], 1))
            lcs_lengths = batch_lcs_lengths(
                self._passages[passage_idx], windows[start + window_idx]
            )
            is_candidate = lcs_lengths >= self._min_lcs[passage_idx]
            yield from zip(
                start + window_idx[is_candidate], passage_idx[is_candidate], strict=True
            )

    def _align(
        self, item_idx: int, terms: np.ndarray, approx_start: int
    ) -> tuple[int, int, bool]:
        """Align an item near ``approx_start`` and return (LCS length, item length, has answer)."""
        item_terms = self._items[item_idx]
        answer = self._answers[item_idx] or item_terms[-_CLOSING_WORDS:]
        margin = PASSAGE_WORDS + len(item_terms) // 4
        region = terms[
            max(approx_start - margin, 0) : approx_start
            + len(item_terms)
            + len(answer)
            + margin
        ].tolist()
        weights = self._idf[item_terms]
        if (
            weights @ np.isin(item_terms, region)
            < self._rule.min_weight_share * weights.sum()
        ):
            return 0, len(item_terms), False
        answer_starts = (pos for pos, term in enumerate(region) if term == answer[0])
        has_answer = any(
            region[pos : pos + len(answer)] == answer for pos in answer_starts
        )
        return lcs_length(item_terms, region), len(item_terms), has_answer
