"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search on a sharded index.

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Prune sets that have too many exclusive shingles to reach the minimum overlap T.
3. Index each remaining set in one shard, chosen to co-locate similar sets. The set also probes the
   shards of the sets that share one of its rarest shingles (prefix filtering).
4. Run DivideSkip on each shard's queries, returning link counts and a spanning forest.

No step produces false negatives or materializes all pairs in a cluster of similar documents, but
counting a cluster's links still requires an all-pairs comparison. If only cluster assignments are
needed, a cluster's shards are first connected along a tree, and subsequent probes are limited to
candidates in different clusters.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rank,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from fleetpulse.llm.arrays import to_list_array, segment_ids
from fleetpulse.llm.batches import map_partitions, map_slices, select_id_and_text
from fleetpulse.llm.shard_links import LINKS_SCHEMA, find_links
from fleetpulse.llm.shingles import build_shingle_sets
from fleetpulse.llm.storage import (
    Materializer,
    scratch_tables,
    materialize,
    semi_join_ids,
    anti_join_ids,
)
from fleetpulse.operators.components import connected_components
from fleetpulse.operators.groups import with_group_aggregates

# Exclusive shingles are counted on a sample of the hash range, sized as this multiple of the
# allowed exclusive fraction. The resulting lower bound prunes most sets with a smaller shuffle.
_SCREENED_MULTIPLE = Fraction(3, 2)


def find_jaccard_clusters(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = True,
    shard_shingles: int = 100_000,
) -> DataFrame:
    """Cluster documents by linking pairs with a shingle Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text with fewer than ``width`` words has one shingle. A null or blank text has no shingles and
    no links. The threshold is inclusive. Duplicate rows count once, rows with a null ID are
    dropped, and empty input produces empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        count_links: Whether to return ``n_links``. Disabling it yields the same clusters and makes
            the cost of a large near-duplicate cluster linear in its size.
        shard_shingles: Index shard size, in shingles. Bounds memory without affecting the result.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in
        its connected component) and ``n_links`` (the number of other documents linked to it).
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1] and the width positive")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs)
    with scratch_tables(docs.sparkSession) as checkpoint:
        fingerprints = checkpoint(_compute_fingerprints(texts, width))
        sets = checkpoint(
            _deduplicate_sets(
                fingerprints, _estimate_exclusive_shingles(texts, width, ratio)
            )
        )
        candidates = sets.filter(col("n_shingles") - col("own") >= _min_overlap(ratio))
        set_shingles = checkpoint(
            _compute_set_shingles(texts, candidates.filter("n_shingles > 0"), width)
        )
        sharded_sets = _assign_shards(
            checkpoint(_compute_prefixes(set_shingles, ratio)),
            shard_shingles,
            checkpoint,
        )
        search = partial(_search_shards, set_shingles, ratio)
        if count_links:
            return materialize(
                _assign_clusters(
                    fingerprints,
                    sets,
                    checkpoint(search(sharded_sets, _all_shard_probes(sharded_sets))),
                )
            )

        parent_probes = sharded_sets.select("set_id", "parent").filter(
            "parent != own_shard"
        )
        components = checkpoint(
            _find_components(checkpoint(search(sharded_sets, parent_probes)))
        )
        cross_probes = checkpoint(_cross_cluster_probes(sharded_sets, components))
        probed_sets = sharded_sets.join(
            cross_probes, col("own_shard") == col("shard"), "left_semi"
        )
        links = checkpoint(search(probed_sets, cross_probes)).union(
            components.withColumn("links", lit(0))
        )
        return materialize(_assign_clusters(fingerprints, sets, links).drop("n_links"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with the smallest ID, per cluster found by :func:`find_jaccard_clusters`."""
    clusters = find_jaccard_clusters(docs, count_links=False, **options)
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    canonical_docs = anti_join_ids(
        docs_with_id, clusters.filter("doc_id != component_id")
    )
    duplicate_ids = materialize(
        docs_with_id.groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    return anti_join_ids(canonical_docs, duplicate_ids).union(
        semi_join_ids(canonical_docs, duplicate_ids).dropDuplicates(["doc_id"])
    )


def _min_overlap(ratio: Fraction) -> Column:
    """Return T, the minimum number of shingles a set must share with another to be linked."""
    numerator, denominator = ratio.as_integer_ratio()
    return expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


def _compute_fingerprints(texts: DataFrame, width: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(batch["text"], width)
        key, checksum = sets.fingerprints()
        sizes = np.diff(sets.offsets)
        return {
            "doc_id": batch["doc_id"],
            "key": key,
            "check": checksum,
            "n_shingles": sizes,
        }

    schema = "doc_id long, key long, check long, n_shingles long"
    return map_slices(texts, fingerprint_batch, schema).distinct()


def _estimate_exclusive_shingles(
    texts: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Return a lower bound (``own``) on the number of shingles exclusive to each set ``key``."""
    hash_cutoff = np.uint64(min(_SCREENED_MULTIPLE * (1 - ratio), 1) * (2**64 - 1) // 1)

    def sample_postings(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(batch["text"], width)
        sampled = np.flatnonzero(sets.hashes <= hash_cutoff)
        keys = sets.fingerprints()[0][segment_ids(sets.offsets)[sampled]]
        return {"shingle": sets.hashes[sampled].view(np.int64), "key": keys}

    by_shingle = map_slices(texts, sample_postings, "shingle long, key long").groupBy(
        "shingle"
    )
    key_ranges = by_shingle.agg(
        F.min("key").alias("key"), F.max("key").alias("last_key")
    )
    return (
        key_ranges.filter("key = last_key").groupBy("key").agg(count("*").alias("own"))
    )


def _deduplicate_sets(
    fingerprints: DataFrame, exclusive_counts: DataFrame
) -> DataFrame:
    """Return one row per set, with its smallest doc ID (``set_id``) and doc count (``copies``)."""
    by_set = fingerprints.groupBy("key", "check", "n_shingles")
    sets = by_set.agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    return sets.join(exclusive_counts, "key", "left").fillna(0, ["own"])


def _compute_set_shingles(texts: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Compute the ``shingles`` array for each of the given sets."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = build_shingle_sets(batch["text"], width)
        return {
            "set_id": batch["doc_id"],
            "shingles": to_list_array(hashes.view(np.int64), offsets),
        }

    canonical_texts = semi_join_ids(texts, sets.select(col("set_id").alias("doc_id")))
    set_shingles = map_slices(
        canonical_texts, shingle_batch, "set_id long, shingles array<long>"
    )
    sizes = sets.select("set_id", "copies", "n_shingles")
    return set_shingles.join(sizes, "set_id").dropDuplicates(["set_id"])


def _compute_prefixes(set_shingles: DataFrame, ratio: Fraction) -> DataFrame:
    """Select enough of each set's rarest shingles that any two linked sets share at least one.

    Shingles exclusive to one set sort first and are omitted, so the prefix consists of the shared
    shingles minus the T - 1 most frequent.
    """
    postings = set_shingles.select(
        "set_id", "n_shingles", explode("shingles").alias("shingle")
    )
    shared = with_group_aggregates(
        postings, "shingle", count("*").alias("count")
    ).filter("count > 1")
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("count"), desc("shingle")
    )
    ranked = shared.withColumn("rank", rank().over(frequency_window))
    return ranked.filter(col("rank") >= _min_overlap(ratio)).drop("rank", "count")


def _assign_shards(
    prefixes: DataFrame, shard_shingles: int, checkpoint: Materializer
) -> DataFrame:
    """Return each set's ``prefix``, its index shard (``own_shard``) and that shard's ``parent``.

    Sets are grouped by ``home``, the smallest set ID they share a prefix shingle with. Oversized
    groups are split into multiple shards arranged as a binary tree.
    """
    home_candidates = with_group_aggregates(
        prefixes, "shingle", F.min("set_id").alias("home")
    )
    by_set = home_candidates.groupBy("set_id", "n_shingles")
    prefix = collect_list("shingle").alias("prefix")
    home_assignments = checkpoint(by_set.agg(F.min("home").alias("home"), prefix))
    num_shards = ceil(F.sum("n_shingles") / shard_shingles).alias("parts")
    salt = pmod(xxhash64("set_id"), "parts")
    own_shard = xxhash64("home", salt)
    parent = xxhash64("home", shiftright(salt, 1))
    shard_cols = own_shard.alias("own_shard"), parent.alias("parent")
    return checkpoint(
        with_group_aggregates(home_assignments, "home", num_shards).select(
            "set_id", "prefix", *shard_cols
        )
    )


def _all_shard_probes(sharded_sets: DataFrame) -> DataFrame:
    """List the other shards each set must probe. In each pair, the higher shard's set probes."""
    postings = sharded_sets.select(
        "set_id", "own_shard", explode("prefix").alias("shingle")
    )
    shard_lookup = postings.select(
        "shingle", col("own_shard").alias("shard")
    ).distinct()
    probes = postings.join(shard_lookup, "shingle").filter("shard < own_shard")
    return probes.select("set_id", "shard").distinct()


def _cross_cluster_probes(sharded_sets: DataFrame, components: DataFrame) -> DataFrame:
    """List the probes that could merge clusters. In each pair, the smaller cluster's set probes.

    Each shingle's largest cluster is filtered out before the join, so its size adds no join cost.
    """
    component = coalesce("component", "set_id")
    clustered = sharded_sets.join(components, "set_id", "left").withColumn(
        "component", component
    )
    postings = with_group_aggregates(
        clustered, "component", count("*").alias("count")
    ).select(
        "set_id",
        "own_shard",
        struct("count", "component").alias("standing"),
        explode("prefix").alias("shingle"),
    )
    by_shard = postings.groupBy("shingle", col("own_shard").alias("shard"))
    shard_lookup = by_shard.agg(F.max("standing").alias("top_in_shard"))
    probe_candidates = with_group_aggregates(
        postings, "shingle", F.max("standing").alias("top")
    )
    return (
        probe_candidates.filter("standing < top")
        .join(shard_lookup, "shingle")
        .filter("standing < top_in_shard AND shard != own_shard")
        .select("set_id", "shard")
        .distinct()
    )


def _search_shards(
    set_shingles: DataFrame, ratio: Fraction, sharded_sets: DataFrame, probes: DataFrame
) -> DataFrame:
    """Match each shard's indexed sets to each other and to its probes, as ``LINKS_SCHEMA`` rows."""
    indexed_sets = sharded_sets.selectExpr(
        "set_id", "own_shard AS shard", "true AS indexed"
    )
    shard_inputs = set_shingles.join(
        indexed_sets.union(probes.withColumn("indexed", lit(False))), "set_id"
    )
    sorted_inputs = shard_inputs.repartition("shard").sortWithinPartitions(
        "shard", desc("indexed")
    )
    return map_partitions(sorted_inputs, partial(find_links, ratio=ratio), LINKS_SCHEMA)


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.select(col("set_id").alias("node"), "peer")
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _assign_clusters(
    fingerprints: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    links_and_components = links.drop("peer").unionByName(
        _find_components(links), allowMissingColumns=True
    )
    link_summary = links_and_components.groupBy("set_id").agg(
        F.sum("links").alias("links"), F.min("component").alias("component")
    )
    clustered_sets = sets.filter("n_shingles > 0").join(link_summary, "set_id", "left")
    return fingerprints.join(
        clustered_sets, ["key", "check", "n_shingles"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "set_id", "doc_id").alias("component_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )
