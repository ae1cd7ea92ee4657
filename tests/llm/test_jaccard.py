from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import jaccard
from fleetpulse.llm.arrays import lengths_to_offsets
from fleetpulse.llm.divide_skip import ShardIndex, merge_skip
from fleetpulse.llm.jaccard import drop_near_duplicates, find_jaccard_clusters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows

SETS = st.sets(st.integers(0, 14), min_size=1)


def brute_force_clusters(rows, threshold=Fraction(4, 5), width=5):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        num_shingles = max(len(words) - width + 1, bool(words))
        shingles[doc_id] = {
            tuple(words[start : start + width]) for start in range(num_shingles)
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = Counter()
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if left and len(left & right) >= threshold * len(left | right):
            link_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]


def make_corpus():
    generator = ZipfTextGenerator(1)
    base = generator.text(120)
    boilerplate = generator.text(60)
    edit_chain = [generator.text(100)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    distinct_words = [f"w{i}" for i in range(15)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[base] * 30,
        base.upper().replace(" ", "\n\t"),
        *(generator.edited(base, generator.random.randint(1, 4)) for _ in range(80)),
        *(f"{boilerplate} {generator.text(length)}" for length in range(0, 60, 2)),
        # A Jaccard similarity of 8/10 shingles is exactly at the threshold; 8/11 is below it.
        *(" ".join(distinct_words[:length]) for length in (12, 14, 15)),
        *("a b c", "A  b C", "a b", "a b c d", "go " * 5, "go " * 50),
        *[generator.text(30_000)] * 2,
        *(generator.text(40) for _ in range(30)),
    ]
    texts.append(generator.edited(texts[-31], 300))
    ids = generator.random.sample(range(-500, 500), len(texts))
    return list(zip(ids, texts, strict=True))


@given(st.lists(st.tuples(SETS, st.integers(1, 3)), max_size=8), st.integers(1, 8))
@settings(deadline=None, database=None)
def test_merge_skip_finds_all_members_meeting_threshold(weighted_sets, threshold):
    totals = Counter(
        member for members, weight in weighted_sets for member in [*members] * weight
    )
    actual = merge_skip(
        [sorted(members) for members, _ in weighted_sets],
        [w for _, w in weighted_sets],
        threshold,
    )
    assert actual == {
        member: total for member, total in totals.items() if total >= threshold
    }


@given(
    st.lists(SETS, min_size=1, max_size=25),
    SETS,
    st.integers(1, 10),
    st.integers(0, 25),
)
@settings(deadline=None, database=None, max_examples=400)
def test_shard_search_matches_brute_force_overlap_counts(sets, query, threshold, stop):
    stop = min(stop, len(sets))
    index = ShardIndex(
        np.array([t for members in sets for t in members]),
        lengths_to_offsets([*map(len, sets)]),
    )
    actual = dict(zip(*index.search(np.array([*query]), threshold, stop), strict=True))
    overlaps = {
        set_id: len(members & query) for set_id, members in enumerate(sets[:stop])
    }
    assert actual == {
        set_id: size for set_id, size in overlaps.items() if size >= threshold
    }


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_shingles": 700}, {"threshold": Fraction(1, 2), "width": 2}],
    ids=str,
)
def test_clusters_and_link_counts_match_brute_force(spark, options):
    rows = make_corpus()
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, *rows[::7], (None, rows[30][1])])
    )
    similarity_options = {
        name: value for name, value in options.items() if name != "shard_shingles"
    }
    assert_rows(
        find_jaccard_clusters(docs_df, **options),
        brute_force_clusters(rows, **similarity_options),
    )


def test_disabling_link_counts_does_not_change_clusters(spark):
    clusters_df = find_jaccard_clusters(
        create_df(spark, make_corpus()), count_links=False, shard_shingles=300
    )
    assert_rows(clusters_df, [row[:3] for row in brute_force_clusters(make_corpus())])


def test_near_duplicates_probe_few_shards_when_link_counts_are_disabled(
    spark, monkeypatch
):
    generator = ZipfTextGenerator(3)
    probe_counts = []
    original_search = jaccard._search_shards
    base = generator.text(150)

    def search_spy(*args):
        probe_counts.append(args[-1].count())
        return original_search(*args)

    monkeypatch.setattr(jaccard, "_search_shards", search_spy)
    docs_df = create_df(
        spark, enumerate(generator.edited(base, 1) for _ in range(3_000))
    )
    clusters_df = find_jaccard_clusters(
        docs_df, count_links=False, shard_shingles=3_000
    )
    assert_rows(clusters_df.groupBy("component_id").count(), [(0, 3_000)])
    assert sum(probe_counts) < 2 * 3_000


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = ZipfTextGenerator(2).text(200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (7, None),
        (8, None),
        (None, "a"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8]


def test_empty_input_returns_no_clusters(spark):
    assert find_jaccard_clusters(create_df(spark, [])).isEmpty()
