"""Score document quality with a linear-chain conditional random field (CRF) over good/bad lines.

A document's quality is the length-weighted mean of its lines' marginal probabilities of being good.
Only documents are labelled, so the line labels are latent: the CRF is trained on the likelihood
of the document labels under that mean. The gradient is a finite difference of marginals under
perturbed unary potentials (Domke, "Implicit Differentiation by Perturbation", NIPS 2010).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from fleetpulse.llm.arrays import to_list_array, lengths_to_offsets, segment_sums
from fleetpulse.llm.batches import Batches, map_partitions, map_slices, make_text_udf
from fleetpulse.llm.chain_crf import Chains
from fleetpulse.llm.line_features import (
    NUM_LINE_FEATURES,
    LineFeatures,
    extract_line_features,
)
from fleetpulse.llm.storage import scratch_tables
from fleetpulse.llm.training import Objective, join_labels, minimize
from fleetpulse.runtime import get_parallelism, total_bytes

_PERTURBATION = 1e-3
_LABEL_NOISE = 1e-3
# Every training pass launches new tasks, so each needs enough data to amortise its startup cost.
_FIT_TASK_BYTES = 64 * 2**20
# Per-document losses and gradients are rounded to this unit to make their sums order-independent.
# Otherwise the optimiser would amplify rounding errors that depend on the partitioning.
_FIXED_POINT_UNIT = 2.0**-34


class QualityModel(NamedTuple):
    """Feature weights for a line and its neighbours, and the reward for equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    def score(self, text: Column | str) -> Column:
        """Return the expected fraction of the full text in good lines, or 0 if null or blank."""

        def score_batch(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            scores = segment_sums(self._good(lines) * lines.shares(), lines.offsets)
            return pa.array(scores.clip(0, 1).round(9))

        return make_text_udf(score_batch, "double")(text)

    def line_labels(self, text: Column | str) -> Column:
        """Return each non-blank line's 1-based number and probability of being ``good``."""

        def label_batch(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            labels = pa.record_batch({"line": lines.numbers, "good": self._good(lines)})
            return to_list_array(labels.to_struct_array(), lines.offsets)

        return make_text_udf(label_batch, "array<struct<line: long, good: double>>")(
            text
        )

    def _good(self, lines: LineFeatures) -> np.ndarray:
        unaries = lines.in_context() @ self.weights
        return Chains(lines.offsets).marginals(unaries, self.coupling).positive


def fit_quality(
    docs: DataFrame, labels: DataFrame, *, penalty: float = 0.02, max_steps: int = 60
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is good).

    Null or conflicting labels and texts without words are ignored. Duplicate documents each count.
    With no training examples, every text that has words scores 0.5.

    Training uses every labelled document. Line features are extracted once and materialized; for
    each objective evaluation, the executors sum the loss and gradient over all documents. The
    model does not depend on row order or partitioning.

    Args:
        penalty: The L2 regularisation strength.
        max_steps: The maximum number of optimiser steps.
    """
    spark = docs.sparkSession
    schema = "label int, lengths array<long>, features array<float>"
    with scratch_tables(spark) as write_scratch:
        featurized = map_slices(join_labels(docs, labels), _featurize_batch, schema)
        examples = write_scratch(featurized.filter("size(lengths) > 0"))
        size_bytes = examples.select(total_bytes(examples)).first()[0]
        examples = examples.coalesce(
            max(get_parallelism(spark), size_bytes // _FIT_TASK_BYTES)
        )
        params = minimize(
            _make_distributed_objective(examples, penalty),
            np.zeros(3 * NUM_LINE_FEATURES + 1),
            max_steps,
        )
    return QualityModel(params[:-1], float(params[-1]))


def make_cross_entropy_objective(
    lines: LineFeatures, labels: np.ndarray, penalty: float
) -> Objective:
    """Build the L2-regularised cross-entropy as a function of the weights and the coupling."""
    features = lines.in_context().T.astype(np.float64, order="C")
    line_weights = lines.shares()
    chains = Chains(lines.offsets)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # Avoid a matrix product, whose rounding depends on a line's position in the batch.
        unaries = sum(map(np.multiply, features, params[:-1]))
        delta = _PERTURBATION * line_weights
        plus, minus = (
            chains.marginals(unaries + step, params[-1]) for step in (delta, -delta)
        )
        quality = segment_sums(
            (plus.positive + minus.positive) / 2 * line_weights, lines.offsets
        )
        likelihood = np.where(labels, quality, 1 - quality) + _LABEL_NOISE
        grad_scale = np.where(labels, -1, 1) / likelihood / (2 * _PERTURBATION)

        def derivative(diff: np.ndarray) -> float:
            return _fixed_point_sum(grad_scale * segment_sums(diff, lines.offsets))

        node_diff = plus.positive - minus.positive
        edge_diff = plus.agreeing - minus.agreeing
        gradient = np.append(
            [derivative(row * node_diff) for row in features], derivative(edge_diff)
        )
        loss = _fixed_point_sum(-np.log(likelihood / (1 + _LABEL_NOISE)))
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return objective


def _fixed_point_sum(values: np.ndarray) -> float:
    return np.rint(values / _FIXED_POINT_UNIT).sum() * _FIXED_POINT_UNIT


def _make_distributed_objective(examples: DataFrame, penalty: float) -> Objective:
    """Build a distributed :func:`make_cross_entropy_objective` over featurized documents.

    Each task returns only its partial sums.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        partials = map_partitions(
            examples, partial(_partition_loss, params), "units array<long>"
        )
        units = np.array([row.units for row in partials.collect()], object)
        total = (
            units.reshape(-1, 1 + len(params)).sum(axis=0).astype(np.float64)
            * _FIXED_POINT_UNIT
        )
        return total[0] + penalty * params @ params / 2, total[1:] + penalty * params

    return objective


def _partition_loss(params: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the unregularised loss, then its gradient, in multiples of ``_FIXED_POINT_UNIT``."""
    units = np.zeros(1 + len(params), np.int64)
    for batch in batches:
        lengths = pc.list_flatten(batch["lengths"]).to_numpy()
        lines = LineFeatures(
            features=pc.list_flatten(batch["features"])
            .to_numpy()
            .reshape(-1, NUM_LINE_FEATURES),
            lengths=lengths,
            numbers=np.zeros_like(lengths),
            offsets=lengths_to_offsets(
                pc.list_value_length(batch["lengths"]).to_numpy()
            ),
        )
        sums = np.append(
            *make_cross_entropy_objective(lines, batch["label"].to_numpy(), penalty=0)(
                params
            )
        )
        units += (sums / _FIXED_POINT_UNIT).astype(np.int64)
    yield pa.record_batch({"units": [units]})


def _featurize_batch(batch: pa.RecordBatch) -> dict:
    lines = extract_line_features(batch["text"])
    return {
        "label": batch["label"],
        "lengths": to_list_array(lines.lengths, lines.offsets),
        "features": to_list_array(
            lines.features.ravel(), lines.offsets * NUM_LINE_FEATURES
        ),
    }
