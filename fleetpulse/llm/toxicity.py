"""A linear toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

The method is from Wang and Manning, "Baselines and Bigrams" (ACL 2012), with the logistic loss.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, try_divide, when, zeroifnull

from fleetpulse.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    distinct_per_segment,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from fleetpulse.llm.batches import (
    Batches,
    map_partitions,
    map_slices,
    make_text_udf,
    iter_text_shards,
)
from fleetpulse.llm.storage import eager_shuffle_cleanup
from fleetpulse.llm.training import (
    SampleLimit,
    bounded_sample,
    join_labels,
    minimize,
    sigmoid,
)
from fleetpulse.llm.words import TextBytes

NGRAM_LENGTHS = (4, 6, 8)
DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=20_000, text_bytes=64 * 2**20)

# Word delimiters. Other symbols stay part of the word because they are used to obfuscate abuse.
_SEPARATORS = b'\t\n\v\f\r.,;:!?"()|'
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

_COUNT_SHARD_BYTES = 8 * 2**20
_PREFILTER_SHIFT = np.uint64(44)


class ToxicityModel(NamedTuple):
    """Linear model on the presence of hashed ``grams``, with weights scaled by log-count ratios."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity probability. Null or empty text uses only the bias."""
        matcher = _NgramMatcher(self.grams)

        def score(texts: pa.Array) -> pa.Array:
            features, offsets = matcher.present(texts)
            return pa.array(
                sigmoid(self.bias + segment_sums(self.weights[features], offsets))
            )

        return make_text_udf(score, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_features: int = 4096,
    min_evidence: float = 10.0,
    penalty: float = 0.3,
    max_steps: int = 100,
    sample: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 = toxic).

    Log-count ratios are computed over all labelled documents, then the linear weights are fitted
    on a bounded sample. Null and conflicting labels are ignored, and documents are not
    deduplicated. With no labels every score is 0.5; with one class it is the smoothed class prior.

    Args:
        max_features: Maximum number of n-grams to keep, ranked by association with the label.
        min_evidence: Minimum G-test statistic. N-grams below it are dropped as noise.
        penalty: L2 regularization strength for the weights.
        max_steps: Maximum number of optimizer iterations.
        sample: Size limit for the training sample, which bounds memory use during fitting.
    """
    labelled_df = join_labels(docs, labels)
    with eager_shuffle_cleanup(docs.sparkSession):
        significant_df = _log_count_ratios(labelled_df).filter(
            col("evidence") >= min_evidence
        )
        top_ngrams = (
            significant_df.orderBy(desc("evidence"), "gram")
            .limit(max_features)
            .toArrow()
        )
    ngrams = top_ngrams["gram"].to_numpy().view(np.uint64)
    ratios = top_ngrams["ratio"].to_numpy()
    matcher = _NgramMatcher(ngrams)

    def extract_features(batch: pa.RecordBatch) -> dict:
        features = to_list_array(*matcher.present(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": features,
        }

    schema = "doc_id long, label int, features array<int>"
    examples = map_slices(bounded_sample(labelled_df, sample), extract_features, schema)
    params = _fit_logistic(
        examples.toArrow().sort_by("doc_id"), ratios, penalty, max_steps
    )
    return ToxicityModel(ngrams, params[:-1] * ratios, float(params[-1]))


def hash_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of the lowercased texts, and per-text offsets.

    An n-gram never spans multiple words, but may include the space on either side of a word.
    """
    lowercased = pc.utf8_lower(texts)
    max_length = max(NGRAM_LENGTHS)
    joined = (
        TextBytes(lowercased)
        .mapped(_SEPARATORS_TO_SPACES)
        .tobytes()
        .decode(errors="replace")
    )
    codepoints = np.frombuffer(
        f" {joined}{' ' * max_length}".encode("utf-32-le"), np.uint32
    )
    num_chars = len(joined)
    in_word = codepoints != 0x20
    hashes = np.empty((num_chars, len(NGRAM_LENGTHS)), np.uint64)
    is_valid = np.empty(hashes.shape, bool)
    rolling_hash = codepoints[:num_chars] * GOLDEN_GAMMA
    is_single_word = np.ones(num_chars, bool)
    for length in range(2, max_length + 1):
        rolling_hash ^= codepoints[length - 1 :][:num_chars]
        rolling_hash *= GOLDEN_GAMMA
        if length in NGRAM_LENGTHS:
            column = NGRAM_LENGTHS.index(length)
            hashes[:, column], is_valid[:, column] = rolling_hash, is_single_word
        is_single_word &= in_word[length - 1 :][:num_chars]
    valid_indices = np.flatnonzero(is_valid)
    offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1) * len(
        NGRAM_LENGTHS
    )
    return hashes.ravel()[valid_indices], valid_indices.searchsorted(offsets)


class _NgramMatcher:
    """Finds a model's n-grams in texts. A prefilter on the high hash bits avoids most lookups."""

    def __init__(self, ngrams: np.ndarray) -> None:
        self._positions = HashIndex(ngrams)
        self._sieve = np.zeros(2 ** (64 - int(_PREFILTER_SHIFT)), bool)
        self._sieve[ngrams >> _PREFILTER_SHIFT] = True

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ngrams, offsets = hash_char_ngrams(texts)
        candidates = np.flatnonzero(
            self._sieve.take((ngrams >> _PREFILTER_SHIFT).view(np.int64))
        )
        feature_ids = self._positions.find(ngrams[candidates]).astype(np.int32)
        offsets = candidates[feature_ids >= 0].searchsorted(offsets)
        features, _, offsets = distinct_per_segment(
            feature_ids[feature_ids >= 0], offsets
        )
        return features, offsets


def _count_document_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each shard's document frequencies (``documents``) by ``label`` and ``gram``."""
    for shard in iter_text_shards(batches, _COUNT_SHARD_BYTES):
        for label in (0, 1):
            text_arrays = (
                batch["text"].filter(pc.equal(batch["label"], label)) for batch in shard
            )
            doc_ngrams = [
                distinct_per_segment(*hash_char_ngrams(texts))[0]
                for texts in text_arrays
            ]
            ngrams, counts = np.unique(np.concatenate(doc_ngrams), return_counts=True)
            labels = np.full(len(ngrams), label, np.int32)
            yield pa.record_batch(
                {"label": labels, "gram": ngrams.view("i8"), "documents": counts}
            )


def _log_count_ratios(labelled_df: DataFrame) -> DataFrame:
    """Compute the log-count ``ratio`` and G-test statistic (``evidence``) for each ``gram``."""
    class_sizes = {0: 0, 1: 0} | dict(labelled_df.groupBy("label").count().collect())
    partial_counts = map_partitions(
        labelled_df, _count_document_frequencies, "label int, gram long, documents long"
    )
    present = {
        k: F.sum(when(col("label") == k, col("documents")).otherwise(0))
        for k in class_sizes
    }
    absent = {label: class_sizes[label] - present[label] for label in class_sizes}

    def g_test_term(counts: dict[int, Column], label: int) -> Column:
        expected = (counts[0] + counts[1]) * (
            class_sizes[label] / max(sum(class_sizes.values()), 1)
        )
        return zeroifnull(counts[label] * log(try_divide(counts[label], expected)))

    # Smooth both rates by the same amount so rare n-grams are not biased toward the minority class.
    clean_rate, toxic_rate = (
        present[k] / max(class_sizes[k], 1) + 1 / max(*class_sizes.values(), 1)
        for k in (0, 1)
    )
    g_statistic = 2 * sum(
        g_test_term(counts, label)
        for counts in (present, absent)
        for label in class_sizes
    )
    ratio = log(toxic_rate / clean_rate)
    return partial_counts.groupBy("gram").agg(
        ratio.alias("ratio"), g_statistic.alias("evidence")
    )


def _fit_logistic(
    examples: pa.Table, ratios: np.ndarray, penalty: float, max_steps: int
) -> np.ndarray:
    """Fit logistic regression on ratio-scaled features; return the weights followed by the bias."""
    labels = examples["label"].to_numpy()
    features = pc.list_flatten(examples["features"]).to_numpy()
    lengths = pc.list_value_length(examples["features"]).to_numpy()
    offsets = lengths_to_offsets(lengths)
    l2_strength = np.append(np.full(len(ratios), penalty), 0.1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[-1] + segment_sums((params[:-1] * ratios)[features], offsets)
        residuals = sigmoid(logits) - labels
        weight_gradient = (
            np.bincount(features, residuals.repeat(lengths), len(ratios)) * ratios
        )
        loss = (
            np.logaddexp(0, logits).sum()
            - logits @ labels
            + l2_strength @ params**2 / 2
        )
        return loss, np.append(weight_gradient, residuals.sum()) + l2_strength * params

    return minimize(objective, np.zeros(len(ratios) + 1), max_steps)
