"""Forward-backward inference for binary linear-chain conditional random fields.

With labels -1 and 1, a chain scores ``sum(evidence[i] * y[i] + coupling * y[i] * y[i + 1]) / 2``.
Messages are log-odds for numerical stability at any chain length, and are vectorized across chains.
"""

from typing import NamedTuple

import numpy as np

from fleetpulse.llm.training import sigmoid


class Marginals(NamedTuple):
    """Per-position probabilities of label 1 and of having the same label as the next position."""

    positive: np.ndarray
    agreeing: np.ndarray


class Chains:
    """A batch of concatenated chains; chain ``i`` spans positions ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        self._firsts = offsets[longest_first]
        self._lasts = offsets[longest_first + 1] - 1
        steps = np.arange(1, lengths.max(initial=0))
        self._running = np.searchsorted(-lengths[longest_first], -steps).tolist()

    def marginals(self, evidence: np.ndarray, coupling: float) -> Marginals:
        """Compute exact marginals from unary log-odds and the pairwise label agreement weight."""
        forward = self._messages(evidence, coupling, self._firsts, 1)
        backward = self._messages(evidence, coupling, self._lasts, -1)
        left = evidence + forward
        right = np.roll(evidence + backward, -1)
        agree_probs = sigmoid(
            coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        agree_probs[self._lasts] = 0
        return Marginals(sigmoid(left + backward), agree_probs)

    def _messages(
        self, evidence: np.ndarray, coupling: float, indices: np.ndarray, direction: int
    ) -> np.ndarray:
        """Compute the forward (``direction=1``) or backward (``-1``) message into each position."""
        messages = np.zeros(len(evidence))
        for n_active in self._running:
            indices = indices[:n_active]
            belief = evidence[indices] + messages[indices]
            indices = indices + direction
            messages[indices] = np.logaddexp(belief + coupling, 0) - np.logaddexp(
                belief, coupling
            )
        return messages
