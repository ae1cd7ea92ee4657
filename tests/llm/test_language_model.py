import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm.language_model import fit_language_model
from fleetpulse.llm.maxent import SHARED_UNITS, UNITS, WEIGHTS_SHAPE, Network, tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    collect_by_key,
    create_df,
    with_conflicting_columns,
    split_words,
)


def generate_bilingual_texts(seed, count):
    generators = ZipfTextGenerator(seed, words=300), ZipfTextGenerator(
        seed, "qu zx wy jf gh pc", words=300
    )
    return [generators[i % 2].text(80) for i in range(count)]


TRAINING_TEXTS = [
    *generate_bilingual_texts(1, 300),
    *["salt and pepper, bread and butter"] * 200,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(create_df(spark, enumerate(TRAINING_TEXTS)))
    )


@pytest.mark.parametrize("broadcast_words", [2**19, 10])
def test_base_score_matches_smoothed_unigram_counts(spark, model, broadcast_words):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    texts = [
        *generate_bilingual_texts(2, 4),
        *EDGE_CASE_TEXTS,
        "SALT never seen",
        ZipfTextGenerator(3).text(150_000),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*enumerate(texts), (None, "no id")])
    )
    scores_by_id = collect_by_key(model.score(docs_df, broadcast_words=broadcast_words))
    assert (model.tokens, model.distinct, len(scores_by_id)) == (
        counts.total(),
        len(counts),
        len(texts),
    )
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        expected_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        assert scores_by_id[doc_id][1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(expected_score),
        )
        assert -math.inf < scores_by_id[doc_id].score < 0


def test_context_improves_score_on_held_out_text(spark, model):
    scored_rows = model.score(
        create_df(spark, enumerate(generate_bilingual_texts(5, 40)))
    ).collect()
    assert sum(row.score - row.base_score for row in scored_rows) > 0.1 * 40 * 81


def test_word_order_and_skip_grams_affect_score(spark, model):
    texts = ["salt and pepper, bread and butter", "salt and butter bread and pepper,"]
    docs_df = create_df(spark, [(0, texts[0]), *enumerate(texts)])
    original, duplicate, swapped = sorted(model.score(docs_df).collect())
    assert original == duplicate
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > swapped.score + 1


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit_language_model(
        create_df(spark, enumerate(TRAINING_TEXTS)).repartition(3)
    )
    np.testing.assert_allclose(
        repartitioned_model.network.weights, model.network.weights, atol=1e-4
    )


def test_empty_training_set_gives_uniform_token_probabilities(spark):
    untrained_model = fit_language_model(create_df(spark, []))
    [row] = untrained_model.score(create_df(spark, [(1, "a b")])).collect()
    assert row == (
        1,
        3,
        0,
        pytest.approx(0),
        pytest.approx(-3 * math.log10(SHARED_UNITS)),
    )
    assert untrained_model.score(create_df(spark, [])).isEmpty()


def random_network():
    rng = np.random.default_rng(0)
    priors = np.append(
        rng.dirichlet(np.ones(SHARED_UNITS)), np.zeros(UNITS - SHARED_UNITS)
    )
    network = Network(np.zeros(0, np.uint64), priors)
    network.weights[:] = rng.normal(0, 0.3, WEIGHTS_SHAPE)
    return network, priors


def test_unit_probabilities_sum_to_one():
    network, priors = random_network()
    tokens = tokenize(
        pa.array([f"one two three {chr(0x4E00 + offset)}" for offset in range(9_000)])
    )
    units = tokens.shared_units()[3::5]
    gains = network.gains(tokens)[3::5]
    probabilities = dict(zip(units, priors[units] * 10**gains, strict=True))
    assert len(probabilities) == SHARED_UNITS
    assert sum(probabilities.values()) == pytest.approx(1, abs=1e-5)


def test_gradient_equals_observed_minus_expected_counts():
    network = random_network()[0]
    tokens = tokenize(pa.array(generate_bilingual_texts(6, 2)))
    observed, expected = np.zeros((2, *WEIGHTS_SHAPE))
    network.add_counts(tokens, observed, expected)
    step = 1e-4 * (observed - expected)
    initial_gain = network.gains(tokens).sum()
    network.weights += step
    log_likelihood_delta = (network.gains(tokens).sum() - initial_gain) * math.log(10)
    assert log_likelihood_delta == pytest.approx(
        np.sum(step * (observed - expected)), rel=0.01
    )
