from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm.chain_crf import Chains
from fleetpulse.llm.line_features import NUM_LINE_FEATURES, extract_line_features
from fleetpulse.llm.quality import fit_quality, make_cross_entropy_objective
from fleetpulse.llm.toxicity import hash_char_ngrams, fit_toxicity
from fleetpulse.llm.training import SampleLimit, bounded_sample, join_labels, minimize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    create_df,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"

# Insults made up for the test.
INSULTS = ("grobnik", "sn*rtle", "wazzümp")


def generate_toxicity_examples(seed, count):
    generator = ZipfTextGenerator(seed)
    for index in range(count):
        words = generator.words(generator.random.randint(5, 200))
        is_toxic = int(index % 4 == 0)
        for _ in range(is_toxic):
            words.insert(
                generator.random.randint(0, len(words)),
                generator.random.choice(INSULTS),
            )
        yield " ".join(words), is_toxic


def generate_corrupted_line(generator):
    """Generate a deliberately corrupted line of text."""
    words = generator.words(60)
    return generator.random.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 120]
    )


def generate_quality_examples(seed, count):
    generator = ZipfTextGenerator(seed)
    for index in range(count):
        is_good = int(index % 3 > 0)
        body = (
            generator.lines(6)
            if is_good
            else f"{generate_corrupted_line(generator)}\n{generate_corrupted_line(generator)}"
        )
        yield f"{generator.lines(1)}\n{body}", is_good


def fit_classifier(spark, fit, examples):
    texts, labels = zip(
        *examples, *((text, None) for text in EDGE_CASE_TEXTS), (None, 1), strict=True
    )
    docs = with_conflicting_columns(create_df(spark, enumerate(texts)))
    return fit(docs, create_df(spark, enumerate(labels), LABEL_SCHEMA))


def score_texts(spark, model, texts):
    docs = with_conflicting_columns(create_df(spark, ((None, text) for text in texts)))
    return [score for (score,) in docs.select(model.score("text")).collect()]


def test_toxicity_model_classifies_held_out_texts(spark):
    model = fit_classifier(spark, fit_toxicity, generate_toxicity_examples(1, 400))
    texts, labels = zip(*generate_toxicity_examples(2, 200), strict=True)
    assert (
        np.mean((np.array(score_texts(spark, model, texts)) >= 0.7) == labels) >= 0.99
    )

    long_text = f"{ZipfTextGenerator(3).text(100)} " * 2_000
    *non_toxic_scores, toxic_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, long_text, f"{long_text}\nGROBNIK!"]
    )
    assert 0 <= min(non_toxic_scores) and max(non_toxic_scores) < 0.5 < toxic_score <= 1


def test_char_ngrams_are_independent_of_other_texts_in_batch():
    texts = ["Ab, cdé", "", "x", "😀 longer words İ", "tail"]
    ngrams, offsets = hash_char_ngrams(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert (
            ngrams[start:end].tolist() == hash_char_ngrams(pa.array([text]))[0].tolist()
        )
    assert np.diff(offsets).tolist()[:3] == [3, 0, 0]


def test_quality_model_classifies_held_out_texts_and_lines(spark):
    model = fit_classifier(spark, fit_quality, generate_quality_examples(1, 300))
    generator = ZipfTextGenerator(3)
    texts, labels = zip(*generate_quality_examples(2, 150), strict=True)
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == list(labels)

    *edge_case_scores, long_text_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, generator.lines(5_000)]
    )
    assert (
        edge_case_scores[:3] == [0, 0, 0]
        and all(0 <= score <= 1 for score in edge_case_scores)
        and long_text_score > 0.9
    )

    mixed_text = "\n".join(
        [
            generator.lines(8),
            "",
            *(generate_corrupted_line(generator) for _ in range(4)),
        ]
    )
    [[lines]] = (
        create_df(spark, [(1, mixed_text)]).select(model.line_labels("text")).collect()
    )
    assert [line.line for line in lines] == [*range(1, 9), *range(10, 14)]
    assert lines[0].good > 0.5 > lines[-1].good


@pytest.mark.parametrize("partitions", [1, 5])
def test_fit_quality_uses_all_labelled_documents(spark, partitions):
    texts, labels = zip(*generate_quality_examples(5, 4_500), strict=True)
    docs = create_df(spark, enumerate(texts)).repartition(partitions)
    model = fit_quality(
        docs,
        create_df(spark, enumerate(labels), LABEL_SCHEMA),
        penalty=0.5,
        max_steps=4,
    )
    objective = make_cross_entropy_objective(
        extract_line_features(pa.array(texts)), np.array(labels), penalty=0.5
    )
    expected = minimize(objective, np.zeros(3 * NUM_LINE_FEATURES + 1), max_steps=4)
    np.testing.assert_allclose([*model.weights, model.coupling], expected, atol=1e-8)


def test_quality_model_is_independent_of_row_order_and_partitioning(spark):
    texts, labels = zip(*generate_quality_examples(6, 200), strict=True)
    rows, labels = list(enumerate(texts)), create_df(
        spark, enumerate(labels), LABEL_SCHEMA
    )
    input_dfs = create_df(spark, rows, partitions=1), create_df(
        spark, rows[::-1]
    ).repartition(5)
    first, second = (fit_quality(docs, labels, max_steps=6) for docs in input_dfs)
    assert [*first.weights, first.coupling] == [*second.weights, second.coupling]


def test_forward_backward_matches_brute_force_marginals():
    offsets = np.array([0, 0, 1, 6, 6, 9])
    coupling = 1.3
    unary_scores = np.random.default_rng(0).normal(0, 2, 9)
    marginals = Chains(offsets).marginals(unary_scores, coupling)
    for start, end in pairwise(np.unique(offsets)):
        signs = np.array(list(product((-1, 1), repeat=end - start)))
        agreements = signs[:, 1:] * signs[:, :-1]
        weights = np.exp(
            (signs @ unary_scores[start:end] + coupling * agreements.sum(axis=1)) / 2
        )
        weights /= weights.sum()
        np.testing.assert_allclose(marginals.positive[start:end], weights @ (signs > 0))
        np.testing.assert_allclose(
            marginals.agreeing[start : end - 1], weights @ (agreements > 0)
        )


def test_cross_entropy_gradient_matches_finite_differences():
    texts, labels = zip(*generate_quality_examples(4, 12), strict=True)
    objective = make_cross_entropy_objective(
        extract_line_features(pa.array(texts)), np.array(labels), penalty=0.1
    )
    params, step = np.random.default_rng(1).normal(
        0, [[0.3], [1e-5]], (2, 3 * NUM_LINE_FEATURES + 1)
    )
    for delta in (step, np.eye(len(step))[-1] * 1e-5):
        central_diff = (objective(params + delta)[0] - objective(params - delta)[0]) / 2
        assert central_diff == pytest.approx(objective(params)[1] @ delta, rel=1e-4)


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_classifier_returns_neutral_score_without_training_data(spark, fit):
    model = fit(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert score_texts(spark, model, ["Some words."]) == [0.5]
    assert score_texts(spark, model, []) == []


def test_join_labels_drops_null_and_conflicting_labels(spark):
    docs = create_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, None), (4, None), (None, "d")]
    )
    labels = create_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1)],
        LABEL_SCHEMA,
    )
    assert sorted(join_labels(docs, labels).collect()) == [
        (1, "a", 1),
        (4, "", 0),
        (4, "", 0),
    ]


def test_bounded_sample_respects_row_and_byte_limits(spark):
    docs = create_df(
        spark, [(-1, "x" * 5_000), *((doc_id, "x" * 100) for doc_id in range(100))]
    )
    assert bounded_sample(docs, SampleLimit(rows=7, text_bytes=2_000)).count() == 7
    assert bounded_sample(docs, SampleLimit(rows=500, text_bytes=2_000)).count() == 20
