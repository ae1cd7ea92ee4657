import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import decontamination
from fleetpulse.llm.alignment import lcs_length, batch_lcs_lengths
from fleetpulse.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from fleetpulse.llm.latent import (
    Vocabulary,
    embed,
    compute_idf,
    split_alphanumeric_words,
    right_singular_vectors,
    l2_normalize,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    create_df,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.integers(1, 5)


def collect_match_pairs(matches_df):
    return sorted((row.doc_id, row.item_id) for row in matches_df.collect())


def make_contaminated_corpus():
    """Return synthetic items and documents: docs 0-99 quote an item, 100-199 paraphrase one."""
    generator = ZipfTextGenerator(1)
    items = [generator.text(12 + i) for i in range(50)]
    quotes = [*items, *(item.upper().replace(" ", ",\n") for item in items)]
    quotes += [generator.edited(item, len(item.split()) // 5) for item in items * 2]
    padding = (
        generator.text(generator.random.choice([0, 3, 40, 77])) for _ in range(400)
    )
    texts = [f"{next(padding)} {quote} {next(padding)}" for quote in quotes]
    return list(enumerate(items)), list(
        enumerate([*texts, *(generator.text(300) for _ in range(200))])
    )


@given(
    st.lists(SYMBOLS, min_size=16, max_size=16),
    st.lists(SYMBOLS, min_size=1, max_size=40),
)
@settings(deadline=None, database=None)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    table = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        diagonal = table[i, j] + (pattern[i] == text[j])
        table[i + 1, j + 1] = max(diagonal, table[i, j + 1], table[i + 1, j])
    assert lcs_length(pattern, text) == lcs_length(text, pattern) == table[-1, -1]
    assert batch_lcs_lengths(np.array([pattern]), np.array([text])).tolist() == [
        table[-1, -1]
    ]


def test_randomized_svd_approximates_exact_svd(spark):
    texts = [ZipfTextGenerator(seed, words=150).text(90) for seed in range(60)]
    texts_df = create_df(
        spark, ((text, 1.0) for text in texts), "text string, weight double"
    )
    vocabulary = Vocabulary(np.unique(split_alphanumeric_words(pa.array(texts)).hashes))
    idf = compute_idf(texts_df, vocabulary)
    matrix = l2_normalize(
        embed(vocabulary.passages(pa.array(texts)).terms, np.diag(idf))
    )
    frequencies = np.count_nonzero(matrix[:, 1:], axis=0)
    np.testing.assert_allclose(
        idf[1:], np.log((len(matrix) + 1) / (frequencies + 1)) + 1, 1e-6
    )

    components = right_singular_vectors(texts_df, vocabulary, idf, rank=40)
    np.testing.assert_allclose(components.T @ components, np.eye(40), atol=1e-4)
    assert np.sum((matrix @ components) ** 2) > 0.9 * np.sum(
        np.linalg.svdvals(matrix)[:40] ** 2
    )


def test_svd_is_exact_for_few_weighted_passages_with_large_vocabulary(spark):
    texts = [ZipfTextGenerator(seed).text(16) for seed in range(30)]
    weights = np.arange(1.0, 31)
    texts_df = create_df(
        spark, zip(texts, weights, strict=True), "text string, weight double"
    )
    extra_words = " ".join(f"w{i}" for i in range(3_000))
    vocabulary = Vocabulary(
        np.unique(split_alphanumeric_words(pa.array([*texts, extra_words])).hashes)
    )
    idf = compute_idf(texts_df, vocabulary)
    matrix = l2_normalize(
        embed(vocabulary.passages(pa.array(texts)).terms, np.diag(idf))
    )
    matrix = matrix * np.sqrt(weights)[:, None]
    norms = np.linalg.norm(
        matrix @ right_singular_vectors(texts_df, vocabulary, idf, 30), axis=0
    )
    np.testing.assert_allclose(norms, np.linalg.svdvals(matrix), 1e-3)


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    fitted_texts = []

    def svd_spy(texts_df, *args):
        fitted_texts.extend(row.text for row in texts_df.collect())
        return right_singular_vectors(texts_df, *args)

    monkeypatch.setattr(decontamination, "right_singular_vectors", svd_spy)
    generator = ZipfTextGenerator(6)
    item = generator.text(30)
    texts = [item, *(generator.text(5) for _ in range(1_500)), "lengthy " * 300_000]
    matches_df = find_contamination(
        create_df(spark, enumerate(texts)), create_df(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert collect_match_pairs(matches_df) == [(0, 1)]
    assert len(fitted_texts) == len(texts) + 1 and set(fitted_texts) == set(texts)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 6_000, "rank": 64}], ids=str)
def test_matches_only_quoted_and_paraphrased_items(spark, options):
    items, docs = make_contaminated_corpus()
    docs += [
        (1_049, f"{ZipfTextGenerator(2).text(120_000)} {items[49][1]}"),
        *enumerate(EDGE_CASE_TEXTS, 2_000),
    ]
    edge_case_items = [
        items[0],
        (None, docs[300][1]),
        (70, "ta ne"),
        *enumerate(EDGE_CASE_TEXTS, 80),
    ]
    matches_df = find_contamination(
        with_conflicting_columns(
            create_df(spark, [*docs, docs[0], (None, items[0][1])])
        ),
        with_conflicting_columns(
            create_df(spark, [*items, *edge_case_items], ITEM_SCHEMA)
        ),
        **options,
    )
    assert collect_match_pairs(matches_df) == [
        (doc_id, doc_id % 50) for doc_id in [*range(200), 1_049]
    ]
    assert {row.lcs_share for row in matches_df.filter("doc_id < 100").collect()} == {1}


def test_retrieval_has_high_recall_against_exhaustive_comparison(spark):
    items, docs = make_contaminated_corpus()
    generator = ZipfTextGenerator(3)
    docs = create_df(
        spark,
        [(i, generator.edited(text, len(text.split()) // 6)) for i, text in docs[:220]],
    )
    exhaustive = collect_match_pairs(
        find_contamination(
            docs, create_df(spark, items, ITEM_SCHEMA), rule=MatchRule(-1)
        )
    )
    retrieved = collect_match_pairs(
        find_contamination(docs, create_df(spark, items, ITEM_SCHEMA))
    )
    assert (
        set(retrieved) <= set(exhaustive)
        and len(retrieved) >= 0.97 * len(exhaustive) > 100
    )


def test_finds_short_item_surrounded_by_repeated_word_from_another_item(spark):
    short_item = "what is the far side called"
    items = [
        *make_contaminated_corpus()[0],
        (50, short_item),
        (51, "name a zebra without stripes"),
    ]
    docs_df = create_df(
        spark,
        [(n, f"{'zebra ' * n}{short_item}{' zebra' * 40}") for n in range(16, 32)],
    )
    matches_df = find_contamination(docs_df, create_df(spark, items, ITEM_SCHEMA))
    assert collect_match_pairs(matches_df) == [(doc_id, 50) for doc_id in range(16, 32)]


def test_common_words_alone_do_not_match(spark):
    item = "the heron of the marsh and a vole in the reeds hunt snails nightly for all of that"
    common_text = "the cat of the house and a dog in the yard for all of that"
    docs_df = create_df(
        spark, [(0, item), *((doc_id, common_text) for doc_id in range(1, 200))]
    )
    assert collect_match_pairs(
        find_contamination(docs_df, create_df(spark, [(1, item)], ITEM_SCHEMA))
    ) == [(0, 1)]


def test_matches_excerpt_of_very_long_item(spark):
    generator = ZipfTextGenerator(5)
    item = generator.text(12_000)
    docs_df = create_df(
        spark, [(1, item[30_000:40_000]), (2, item), (3, generator.text(12_000))]
    )
    assert collect_match_pairs(
        find_contamination(docs_df, create_df(spark, [(7, item)], ITEM_SCHEMA))
    ) == [(1, 7), (2, 7)]


def test_loose_paraphrase_matches_only_with_nearby_answer(spark):
    generator = ZipfTextGenerator(4)
    question = " ".join(f"q{i}" for i in range(30))
    paraphrase = " ".join(f"q{i}" if i % 5 < 3 else "other" for i in range(30))
    items_df = create_df(
        spark, [(1, question, "Forty two")], f"{ITEM_SCHEMA}, solution string"
    )
    suffixes = {1: "forty two", 2: "two forty", 3: f"{generator.text(200)} forty two"}
    rows = [
        (doc_id, f"{generator.text(50)} {paraphrase} {suffix}")
        for doc_id, suffix in suffixes.items()
    ]
    docs_df = with_conflicting_columns(create_df(spark, [*rows, (4, "forty two")]))
    clean_df = drop_contaminated(docs_df, items_df, answer_column="solution")
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 4]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a b c d e f")]), ([(1, "a b")], []), ([(1, "a b")], [(1, "")])],
)
def test_empty_documents_or_items_return_no_matches(spark, docs, items):
    assert find_contamination(
        create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA)
    ).isEmpty()
