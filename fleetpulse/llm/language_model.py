"""Train a hashed maximum-entropy language model on a corpus and score texts with it."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from fleetpulse.llm.arrays import HashIndex, to_list_array, segment_sums
from fleetpulse.llm.batches import (
    Batches,
    block_sums,
    collect_block_sums,
    map_partitions,
    release_memory,
    iter_text_shards,
    iter_text_slices,
    select_id_and_text,
)
from fleetpulse.llm.maxent import (
    FEATURES_PER_TOKEN,
    SHARED_UNITS,
    UNITS,
    WEIGHTS_SHAPE,
    Network,
    tokenize,
)
from fleetpulse.llm.storage import (
    iter_parquet_batches,
    scratch_tables,
    shared_array,
    materialize,
    list_table_files,
)
from fleetpulse.runtime import get_parallelism

_COUNT_SHARD_BYTES = 16 * 2**20
_TOKENS_PER_GRADIENT = 4_000_000
_MAX_WEIGHT = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the exact unigram ``counts`` (``word``, ``count``) of its corpus."""

    network: Network
    counts: DataFrame
    tokens: int
    distinct: int
    smoothing: float

    def score(self, docs: DataFrame, *, broadcast_words: int = 2**19) -> DataFrame:
        """Score the full text of each document (``doc_id``, ``text``).

        Tokens are the words plus an end-of-text token, so a null or blank text has one token. Rows
        are scored independently, null IDs are dropped, and empty input produces empty output.

        Args:
            broadcast_words: Maximum number of frequent words whose counts are broadcast. Rarer
                words, which are not hot keys, use a shuffle join. Does not affect the result.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10
            probabilities: ``base_score`` from smoothed unigram counts and ``score`` from the model.
        """
        spark = docs.sparkSession
        smoothing = self.smoothing
        frequent_counts = (
            _most_frequent_words(self.counts, broadcast_words)
            .select("word", "count")
            .toArrow()
        )

        def unigram_log_prob(num_unseen_words: int) -> Column:
            log_total = math.log10(
                self.tokens + smoothing * (self.distinct + num_unseen_words)
            )
            return col("common") + zeroifnull("rest") - col("n_tokens") * log_total

        schema = (
            "doc_id long, n_tokens long, common double, gain double, rare array<long>"
        )
        with (
            scratch_tables(spark) as checkpoint,
            _distribute_network(spark, self.network) as fetch_network,
            shared_array(spark, np.array(frequent_counts.columns)) as fetch_counts,
        ):
            score_partition = partial(
                _score_texts, fetch_network, fetch_counts, smoothing
            )
            scored = map_partitions(select_id_and_text(docs), score_partition, schema)
            partial_scores = checkpoint(
                scored.withColumn("row", monotonically_increasing_id())
            )
            rare_words = partial_scores.select("row", explode("rare").alias("word"))
            rare_counts = rare_words.join(self.counts, "word", "left")
            rare_scores = rare_counts.groupBy("row").agg(
                F.sum(log10(zeroifnull("count") + smoothing)).alias("rest"),
                count_if(col("count").isNull()).alias("unknown"),
            )
            return materialize(
                partial_scores.join(rare_scores, "row", "left").select(
                    "doc_id",
                    "n_tokens",
                    (col("n_tokens") - zeroifnull("unknown")).alias("n_known"),
                    unigram_log_prob(1).alias("base_score"),
                    (unigram_log_prob(SHARED_UNITS) + col("gain")).alias("score"),
                )
            )


def fit_language_model(
    docs: DataFrame, *, smoothing: float = 0.1, updates: int = 6, penalty: float = 20.0
) -> LanguageModel:
    """Train on all of ``docs`` (``doc_id``, ``text``) without deduplicating rows.

    Documents are hashed by ID into ``updates`` batches. Each batch's gradient is summed across the
    cluster, and each weight's step is scaled by its accumulated curvature. The model is therefore
    independent of partitioning, up to floating-point rounding. With an empty corpus, all tokens are
    unseen and equally likely.

    Args:
        smoothing: Pseudocount added to every word, including unseen ones. The base score reserves
            one out-of-vocabulary word, and the model reserves one per shared unit.
        updates: Number of gradient steps in the single training epoch.
        penalty: Precision of the Gaussian prior on the weights, which regularizes rare features.
    """
    if updates < 1 or smoothing <= 0 or penalty <= 0:
        raise ValueError("updates, smoothing and penalty must be positive")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    partial_counts = map_partitions(
        texts, _count_words, "word long, unit long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "unit").agg(F.sum("count").alias("count"))
    )
    dedicated_words, unit_token_counts, unit_vocab_sizes = _build_output_units(counts)
    smoothed_counts = unit_token_counts + smoothing * unit_vocab_sizes
    smoothed_counts[:SHARED_UNITS] += smoothing
    network = Network(dedicated_words, smoothed_counts / smoothed_counts.sum())

    # Each task emits a full gradient, so it should process a full input split to amortize the cost.
    # A small corpus is spread over more cores only while each task still gets enough tokens.
    max_useful_tasks = (
        int(unit_token_counts.sum()) // (updates * _TOKENS_PER_GRADIENT) + 1
    )
    num_tasks = max(
        min(get_parallelism(spark), max_useful_tasks),
        texts.rdd.getNumPartitions() // updates,
    )
    curvature = np.full(WEIGHTS_SHAPE, penalty, np.float32)
    for step in range(updates):
        batch = texts.where(pmod(xxhash64("doc_id"), updates) == step).coalesce(
            num_tasks
        )
        _apply_gradient_step(network, curvature, batch)
        release_memory()
    return LanguageModel(
        network,
        counts,
        int(unit_token_counts.sum()),
        int(unit_vocab_sizes.sum()),
        smoothing,
    )


@contextmanager
def _distribute_network(
    spark: SparkSession, network: Network
) -> Iterator[Callable[[], Network]]:
    """Yield a function that loads the network in a task, reading weights from shared storage."""
    network_without_weights = network.with_weights(None)
    with shared_array(spark, network.weights) as fetch_weights:
        yield lambda: network_without_weights.with_weights(fetch_weights())


def _score_texts(
    fetch_network: Callable[[], Network],
    fetch_counts: Callable[[], np.ndarray],
    smoothing: float,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's summed ``common`` word log counts, model ``gain`` and ``rare`` words."""
    network, (words, counts) = fetch_network(), fetch_counts()
    frequent_word_index = HashIndex(words.view(np.uint64))
    log_counts = np.append(np.log10(counts + smoothing), 0)
    for batch in iter_text_slices(batches):
        tokens = tokenize(batch["text"])
        word_indices = frequent_word_index.find(tokens.words)
        rare_positions = np.flatnonzero(word_indices < 0)
        rare_words = tokens.words[rare_positions].view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "common": segment_sums(log_counts[word_indices], tokens.offsets),
                "gain": segment_sums(network.gains(tokens), tokens.offsets),
                "rare": to_list_array(
                    rare_words, rare_positions.searchsorted(tokens.offsets)
                ),
            }
        )


def _apply_gradient_step(
    network: Network, curvature: np.ndarray, batch: DataFrame
) -> None:
    """Update the weights and accumulated curvature in place from one batch's gradient."""
    spark = batch.sparkSession
    with (
        scratch_tables(spark) as checkpoint,
        _distribute_network(spark, network) as fetch_network,
    ):
        sums = checkpoint(block_sums(batch, partial(_count_features, fetch_network)))
        blocks = (
            row
            for record_batch in iter_parquet_batches(list_table_files(sums), 1)
            for row in record_batch.to_pylist()
        )
        observed, expected = collect_block_sums(blocks, (2, *WEIGHTS_SHAPE), np.float32)
    for row in np.ndindex(WEIGHTS_SHAPE[:-1]):
        # A token's features are updated together, so each gets only a fraction of a full step.
        max_counts = np.maximum(observed[row], expected[row])
        step = (observed[row] - expected[row]) / (
            curvature[row] + FEATURES_PER_TOKEN / 2 * max_counts
        )
        network.weights[row] = (network.weights[row] + step).clip(
            -_MAX_WEIGHT, _MAX_WEIGHT
        )
        curvature[row] += max_counts / 2


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard in iter_text_shards(batches, _COUNT_SHARD_BYTES):
        words, units = [], []
        for tokens in (tokenize(batch["text"]) for batch in shard):
            words.append(tokens.words.view(np.int64))
            units.append(tokens.shared_units().astype(np.int16))
        codes, unique_words = pd.factorize(np.concatenate(words))
        word_units = np.zeros(len(unique_words), np.int64)
        word_units[codes] = np.concatenate(units)
        yield pa.record_batch(
            {"word": unique_words, "unit": word_units, "count": np.bincount(codes)}
        )


def _count_features(
    fetch_network: Callable[[], Network], batches: Batches
) -> np.ndarray:
    network = fetch_network()
    counts = np.zeros((2, *WEIGHTS_SHAPE))
    for batch in iter_text_slices(batches):
        network.add_counts(tokenize(batch["text"]), *counts)
    return counts.astype(np.float32)


def _build_output_units(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words with dedicated units, plus each unit's token count and vocabulary size."""
    token_counts = np.zeros(UNITS, np.int64)
    vocab_sizes = np.zeros(UNITS, np.int64)
    for unit, token_count, vocab_size in (
        counts.groupBy("unit").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[unit], vocab_sizes[unit] = token_count, vocab_size
    top_words = (
        counts.orderBy(desc("count"), "word").limit(UNITS - SHARED_UNITS).collect()
    )
    for unit, (_, shared_unit, count) in enumerate(top_words, SHARED_UNITS):
        token_counts[[shared_unit, unit]] += [-count, count]
        vocab_sizes[[shared_unit, unit]] += [-1, 1]
    return (
        np.array([row.word for row in top_words], np.int64).view(np.uint64),
        token_counts,
        vocab_sizes,
    )


def _most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Filter by the lowest power-of-two count threshold that keeps at most ``limit`` words."""
    log2_count = floor(log2("count"))
    for bucket, num_words in sorted(
        counts.groupBy(log2_count).agg(F.count("*")).collect(), reverse=True
    ):
        if (limit := limit - num_words) < 0:
            return counts.where(log2_count > bucket)
    return counts
