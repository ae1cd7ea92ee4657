from collections import Counter

import pytest

from fleetpulse.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    collect_by_key,
    create_df,
    with_conflicting_columns,
    split_words,
)

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def make_source_documents(**word_counts):
    """Return enough ten-word documents for each source to reach its given word count."""
    sources = [
        source
        for source, word_count in word_counts.items()
        for _ in range(word_count // 10)
    ]
    return [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]


def collect_targets(plan_df):
    return {row.source: row.target for row in plan_df.collect()}


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    docs_df = create_df(
        spark, make_source_documents(a=100, b=300, c=1_600), SOURCED_DOCUMENT_SCHEMA
    )
    weights_df = create_df(spark, [("a", 6.0), ("b", 1.0), ("c", 3.0)], WEIGHT_SCHEMA)
    # Of the 3,000-word budget, a's share of 1,800 is capped at 200, then b's 700 is capped at 600.
    plan_df = plan_mix(docs_df, weights_df, budget=1.5, max_epochs=2)
    assert collect_targets(plan_df) == pytest.approx({"a": 200, "b": 600, "c": 2_200})
    source_counts = Counter(row.source for row in apply_mix(docs_df, plan_df).collect())
    assert source_counts == {"a": 20, "b": 60, "c": 220}


def test_budget_exceeding_all_caps_is_left_unused(spark):
    docs_df = create_df(
        spark,
        make_source_documents(a=100, unweighted=500, zero=100),
        SOURCED_DOCUMENT_SCHEMA,
    )
    weights_df = create_df(
        spark, [("a", 1.0), ("zero", 0.0), ("absent", 9.0), ("a", None)], WEIGHT_SCHEMA
    )
    plan_df = plan_mix(docs_df, weights_df, budget=3, max_epochs=2.5)
    assert collect_targets(plan_df) == {"a": 250, "unweighted": 0, "zero": 0}
    assert sum(row.copies for row in plan_df.collect()) == 25


def test_each_source_is_within_half_a_document_of_target(spark):
    generator = ZipfTextGenerator(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.text(20_000),
        *(generator.text(size % 90) for size in range(600)),
    ]
    sources = ["hot", "hot", "hot", None, "", "Z", "é"]
    rows = [(i, text, generator.random.choice(sources)) for i, text in enumerate(texts)]
    rows.append((999, None, "without words"))
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (None, "no id", "hot")], SOURCED_DOCUMENT_SCHEMA)
    )
    weights_df = cyclic_weights(docs_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {
        "": 5,
        "Z": 2,
        "hot": 1,
        "without words": 5,
        "é": 2,
        None: 1,
    }

    plan_df = plan_mix(docs_df, weights_df, budget=0.9, max_epochs=2)
    plan_by_id = collect_by_key(plan_df)
    assert {i: row.size for i, row in plan_by_id.items()} == {
        i: len(split_words(t)) for i, t, _ in rows
    }
    for source, target in collect_targets(plan_df).items():
        source_rows = [row for row in plan_by_id.values() if row.source == source]
        deviation = sum(row.size * row.copies for row in source_rows) - target
        assert abs(deviation) <= max(row.size for row in source_rows) / 2
        assert max(row.copies for row in source_rows) <= min(
            min(row.copies for row in source_rows) + 1, 2
        )
    assert apply_mix(docs_df, plan_df).columns == docs_df.columns
    assert (
        collect_by_key(
            plan_mix(docs_df.repartition(5), weights_df, budget=0.9, max_epochs=2)
        )
        == plan_by_id
    )
    assert (
        collect_by_key(plan_mix(docs_df, weights_df, budget=0.9, max_epochs=2, seed=1))
        != plan_by_id
    )


def test_duplicate_rows_are_counted_separately(spark):
    docs_df = create_df(spark, [(1, "a b", "s")] * 3, SOURCED_DOCUMENT_SCHEMA)
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, [1]), budget=2)
    assert [(row.source_size, row.copies) for row in plan_df.collect()] == [(6, 2)] * 3
    assert apply_mix(docs_df, plan_df).count() == 6


def test_empty_input_returns_empty_plan(spark):
    docs_df = create_df(spark, [], SOURCED_DOCUMENT_SCHEMA)
    assert plan_mix(docs_df, cyclic_weights(docs_df, [1])).isEmpty()
