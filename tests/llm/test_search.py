import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm import block_max
from fleetpulse.llm.block_max import BlockMaxIndex, Bm25, QueryBatch, count_terms
from fleetpulse.llm.search import bm25_search
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    create_df,
    extract_terms,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

QUERY = "query_id long, text string"


def brute_force_bm25(docs, queries, k):
    term_freqs = [(doc_id, Counter(extract_terms(text))) for doc_id, text in docs]
    mean_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    for query_id, text in queries:
        query_tf, hits = Counter(extract_terms(text)), []
        for doc_id, tf in term_freqs:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            term_scores = [
                query_tf[t] * idf[t] * tf[t] * 2.2 / (tf[t] + length_norm)
                for t in query_tf & tf
            ]
            hits += [(-round(sum(term_scores), 6), doc_id)] * bool(term_scores)
        for rank, (score, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield query_id, rank, doc_id, -score


def make_corpus(size):
    generators = ZipfTextGenerator(1), ZipfTextGenerator(2, "qu zx wy jf gh pc")
    texts = [generators[i % 2].text(5 + i % 150) for i in range(size)]
    texts += [*[texts[40]] * 300, *EDGE_CASE_TEXTS, generators[0].text(100_000)]
    return list(
        zip(
            generators[0].random.sample(range(-9, 9_999), len(texts)),
            texts,
            strict=True,
        )
    )


@pytest.mark.parametrize("options", [{"k": 10}, {"k": 3, "shard_bytes": 1}], ids=str)
def test_search_results_match_brute_force_bm25(spark, options):
    docs = make_corpus(2_000)
    docs += docs[:3]
    queries = [
        *docs[:2_000:40],
        *docs[2_300:-3],
        (10_000, "unheard of"),
        (10_001, "X, x; TA!"),
    ]
    hits_df = bm25_search(
        with_conflicting_columns(create_df(spark, [*docs, (None, docs[0][1])])),
        with_conflicting_columns(
            create_df(spark, [*queries, queries[0], (None, "ta")], QUERY)
        ),
        **options,
    )
    assert_rows(hits_df, list(brute_force_bm25(docs, queries, options["k"])))


def test_skips_blocks_that_cannot_reach_threshold():
    ids, texts = zip(*make_corpus(4_000), strict=True)
    index = BlockMaxIndex(
        [pa.record_batch({"doc_id": ids, "text": texts})], Bm25(1.2, 0.75, 80)
    )
    terms, counts, offsets, _ = count_terms(pa.array(texts[:20]))
    scores, top_ids = index.top_k(
        QueryBatch(terms, counts * 1.0, offsets, np.zeros(20)), k=5
    )
    baseline_blocks_scored = index.blocks_scored
    assert index.blocks_skipped > 0.4 * (baseline_blocks_scored + index.blocks_skipped)

    _, warm_start_ids = index.top_k(
        QueryBatch(terms, counts * 1.0, offsets, scores[:, -1]), k=5
    )
    assert (
        warm_start_ids == top_ids
    ).all() and index.blocks_scored < 2 * baseline_blocks_scored


def test_top_k_merges_few_candidates_from_zero_initial_threshold(monkeypatch):
    generator = ZipfTextGenerator(1)
    candidate_counts = []
    original_merge = block_max._merged

    def merge_spy(scores, ids, rows, *args):
        candidate_counts.append(len(rows))
        return original_merge(scores, ids, rows, *args)

    monkeypatch.setattr(block_max, "_merged", merge_spy)
    texts = [f"{'the ' * (9 + i // 10)}{generator.text(i // 5)}" for i in range(3_000)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    terms, _, offsets, _ = count_terms(
        pa.array([generator.text(400) for _ in range(20)])
    )
    query_batch = QueryBatch(terms, np.ones(len(terms)), offsets, np.zeros(20))
    scores, _ = BlockMaxIndex([batch], Bm25(1.2, 0.75, 450)).top_k(query_batch, k=5)
    assert scores.all() and sum(candidate_counts) < 4 * scores.size


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "")], [(1, "a")])],
)
def test_empty_documents_or_queries_return_no_hits(spark, docs, queries):
    assert bm25_search(
        create_df(spark, docs), create_df(spark, queries, QUERY)
    ).isEmpty()
