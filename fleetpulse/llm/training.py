"""Shared training utilities for document classifiers: label joins, sampling and optimization."""

import logging
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from fleetpulse.llm.batches import select_id_and_text
from fleetpulse.runtime import broadcast_if_small

_LBFGS_HISTORY_SIZE = 8
_LOG = logging.getLogger(__name__)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SampleLimit(NamedTuple):
    """Maximum row count and total text size of a classifier's training sample."""

    rows: int
    text_bytes: int


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents labelled 0 or 1.

    Null labels are ignored, repeated labels are deduplicated, and documents with conflicting
    labels are dropped.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    consistent_labels = label_ranges.filter("label = top").drop("top")
    return select_id_and_text(docs).join(
        broadcast_if_small(consistent_labels), "doc_id"
    )


def bounded_sample(labelled_df: DataFrame, limit: SampleLimit) -> DataFrame:
    """Sample whole documents in ``doc_id`` hash order, up to the row and byte limits."""
    doc_sizes = labelled_df.groupBy("doc_id").agg(
        count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
    )
    sort_key = xxhash64("doc_id")
    candidates = (
        doc_sizes.filter(col("bytes") <= limit.text_bytes)
        .orderBy(sort_key)
        .limit(limit.rows)
    )
    cum_rows, cum_bytes = (
        F.sum(name).over(Window.orderBy(sort_key)) for name in ("rows", "bytes")
    )
    flagged_df = candidates.withColumn(
        "fits", (cum_rows <= limit.rows) & (cum_bytes <= limit.text_bytes)
    )
    return labelled_df.join(
        broadcast(flagged_df.filter("fits").select("doc_id")), "doc_id"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Objective, initial_params: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimize an objective returning ``(loss, gradient)`` using L-BFGS with backtracking."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while True:
            if -(gradient @ step) <= 1e-7 * abs(loss):
                return params
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (grad_delta := next_gradient - gradient) > 0:
            history.append((step, grad_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    _LOG.warning(
        "the fit used up its %d steps; the loss is still falling at %g", max_steps, loss
    )
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1e-12)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
