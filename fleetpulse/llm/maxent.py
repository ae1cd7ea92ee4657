"""A maximum-entropy language model with hashed features and a class-factored softmax.

A token is predicted in three steps: its class, its unit within the class, and the word within the
unit. The first two are softmaxes over hashed n-gram and skip-gram features of the context (Goodman,
"Classes for Fast Maximum Entropy Training", 2001; Mikolov et al., ASRU 2011). Each frequent word
has a dedicated unit. Rarer words are bucketed into shared units by prefix and split the unit's
probability by count, so the model is normalised over any vocabulary size with fixed-size weights.
"""

from collections.abc import Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetpulse.llm.arrays import GOLDEN_GAMMA, HashIndex, mix64
from fleetpulse.llm.words import TextBytes, split_words

WIDTH = 32
UNITS = WIDTH * WIDTH
SHARED_UNITS = UNITS // 2
FEATURES_PER_TOKEN = 4
FEATURE_BITS = 13

# Indexed by softmax level, outcome and hashed feature. Each feature type has its own hash range, so
# that the many rare n-grams do not collide with the few common skip-grams.
WEIGHTS_SHAPE = (2, WIDTH, FEATURES_PER_TOKEN << FEATURE_BITS)
_FEATURE_OFFSETS = np.arange(FEATURES_PER_TOKEN)[:, None] << FEATURE_BITS

# Sentinel hashes for the end-of-text token and the start-of-text context padding.
END, _START = np.uint64(1), np.uint64(2)

_STEM_BYTES = 3
_BATCH_TOKENS = 2**15


class Tokens(NamedTuple):
    """Word and prefix hashes for a batch of texts, each text terminated by ``END``."""

    words: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray

    def shared_units(self) -> np.ndarray:
        """Return each token's shared unit, the fallback for words without a dedicated unit."""
        return (self.stems % np.uint64(SHARED_UNITS)).view(np.int64)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token within each text, padding with ``_START``."""
        lagged = np.roll(values, 1)
        lagged[self.offsets[:-1]] = _START
        return lagged


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    text = TextBytes(pc.ascii_lower(texts))
    words = split_words(text)
    stems = mix64(text.packed(words.starts, np.minimum(words.lengths, _STEM_BYTES)))
    terminated = (
        np.insert(values, words.offsets[1:], END) for values in (words.hashes, stems)
    )
    return Tokens(*terminated, words.offsets + np.arange(len(words.offsets)))


class _Softmax(NamedTuple):
    """The output of one softmax level for a batch of tokens, with one column per token."""

    level: int
    tokens: slice
    features: np.ndarray
    probabilities: np.ndarray
    outcomes: np.ndarray


class Network:
    """A two-level softmax over units. With zero weights, it reduces to their unigram model.

    Args:
        frequent_words: The words with dedicated units, numbered from ``SHARED_UNITS``.
        unit_probs: The unigram probability of each of the ``UNITS``.
    """

    def __init__(self, frequent_words: np.ndarray, unit_probs: np.ndarray) -> None:
        self.weights = np.zeros(WEIGHTS_SHAPE, np.float32)
        self._own_words = HashIndex(frequent_words)
        # Bin units of similar frequency into classes.
        order = np.argsort(-unit_probs, kind="stable")
        self._places = np.argsort(order)
        probs = unit_probs[order].reshape(WIDTH, WIDTH).clip(min=1e-30)
        self._class_logits = np.log(probs.sum(axis=1)).astype(np.float32)
        self._unit_logits = np.log(probs / probs.sum(axis=1)[:, None]).T.astype(
            np.float32
        )
        self._log_shares = np.log10(probs).ravel()

    def with_weights(self, weights: np.ndarray | None) -> "Network":
        """Return a shallow copy with the given weights, which may be ``None``."""
        network = copy(self)
        network.weights = weights
        return network

    def gains(self, tokens: Tokens) -> np.ndarray:
        """Return each token's log10 probability minus its unigram log10 probability."""
        ranks = self._places_of(tokens)
        gains = -self._log_shares[ranks]
        for softmax in self._predict(tokens, ranks):
            target_probs = softmax.probabilities[
                softmax.outcomes, np.arange(len(softmax.outcomes))
            ]
            gains[softmax.tokens] += np.log10(target_probs, dtype=np.float64)
        return gains

    def add_counts(
        self, tokens: Tokens, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate observed and expected feature-outcome counts in place.

        The log-likelihood gradient is ``observed - expected``.
        """
        for level, _, features, probabilities, outcomes in self._predict(
            tokens, self._places_of(tokens)
        ):
            for feature_ids in features:
                flat_indices = outcomes * WEIGHTS_SHAPE[-1] + feature_ids
                np.add.at(
                    observed[level].reshape(-1), flat_indices, observed.dtype.type(1)
                )
            for outcome in range(WIDTH):
                outcome_probs = probabilities[outcome].astype(expected.dtype)
                for feature_ids in features:
                    np.add.at(expected[level, outcome], feature_ids, outcome_probs)

    def _places_of(self, tokens: Tokens) -> np.ndarray:
        word_ids = self._own_words.find(tokens.words)
        return self._places[
            np.where(word_ids >= 0, word_ids + SHARED_UNITS, tokens.shared_units())
        ]

    def _predict(self, tokens: Tokens, ranks: np.ndarray) -> Iterator[_Softmax]:
        classes, units = np.divmod(ranks, WIDTH)
        contexts = context_features(tokens)
        for start in range(0, len(ranks), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            for level, outcomes in enumerate((classes[batch], units[batch])):
                hashes = (
                    contexts[:, batch]
                    + level * classes[batch].astype(np.uint64) * GOLDEN_GAMMA
                )
                features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(
                    np.int64
                ) + _FEATURE_OFFSETS
                if level:
                    logits = self._unit_logits.take(classes[batch], axis=1)
                else:
                    logits = self._class_logits[:, None].repeat(len(outcomes), axis=1)
                for outcome_logits, weights in zip(
                    logits, self.weights[level], strict=True
                ):
                    for feature_ids in features:
                        outcome_logits += weights.take(feature_ids, mode="clip")
                np.exp(logits, out=logits)
                logits /= logits.sum(axis=0)
                yield _Softmax(level, batch, features, logits, outcomes)


def context_features(tokens: Tokens) -> np.ndarray:
    """Return hashed features of each token's preceding context.

    The n-gram features are the previous word and the previous two words. The skip-gram features are
    the stems two and three positions back, hashed separately.
    """
    unigrams = tokens.before(tokens.words)
    skip_stems = tokens.before(tokens.before(tokens.stems))
    bigrams = unigrams + tokens.before(unigrams) * GOLDEN_GAMMA
    return mix64(np.stack([unigrams, bigrams, skip_stems, tokens.before(skip_stems)]))
