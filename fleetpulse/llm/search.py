"""Exact BM25 top-k search using per-shard inverted indexes and global corpus statistics.

The corpus is never shuffled. Each task indexes its own documents and runs the queries against them,
in batches read from the shared directory. The IDF and mean document length come from the whole
corpus, so scores are directly comparable across shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    log1p,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from fleetpulse.llm.arrays import segment_ids
from fleetpulse.llm.batches import (
    Batches,
    map_partitions,
    map_slices,
    iter_text_shards,
    select_id_and_text,
)
from fleetpulse.llm.block_max import (
    BlockMaxIndex,
    Bm25,
    QueryBatch,
    top_term_hashes,
    count_terms,
)
from fleetpulse.llm.storage import (
    iter_parquet_batches,
    scratch_tables,
    materialize,
    list_table_files,
)
from fleetpulse.runtime import get_parallelism

_HITS_SCHEMA = "query_id long, doc_id long, score double"
_COUNT_SHARD_BYTES = 32 * 2**20
_SHARD_DOCUMENTS = 8192
_QUERY_BATCH_SIZE = 1024

# A 1-in-N pilot sample is searched first to set each query's score threshold for the remainder.
_PILOT_FOLDS = 8


def bm25_search(
    docs: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return the top ``k`` documents for each query, using the full text of both.

    Each occurrence of a term in the query has weight ``ln(1 + (N - df + 0.5) / (df + 0.5))``.
    Scores are rounded to six decimals, and ties go to the smaller ``doc_id``. Only documents that
    share a term with the query are hits, so null or empty texts never match, though such documents
    count towards ``N``. Duplicate documents are counted and returned separately; queries are
    deduplicated by id. Rows with a null id are dropped. If either input is empty, so is the result.

    Args:
        docs: ``doc_id`` and ``text``.
        queries: ``query_id`` and ``text``.
        shard_bytes: Bytes of text per index. Bounds memory use without affecting the result.

    Returns:
        ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    with scratch_tables(spark) as write_scratch:
        partial_counts = map_partitions(
            texts, _count_terms, "term long, df long, uses long"
        )
        totals = F.sum("df").alias("df"), F.sum("uses").alias("uses")
        term_stats = write_scratch(partial_counts.groupBy("term").agg(*totals))
        num_docs = texts.count()
        num_words = term_stats.agg(F.sum("uses")).first()[0]
        bm25 = Bm25(k1, b, num_words / num_docs if num_words else 1.0)
        query_weights = write_scratch(
            _compute_query_weights(
                select_id_and_text(queries, "query_id"), term_stats, num_docs
            )
        )

        def search(corpus: DataFrame, query_table: DataFrame) -> DataFrame:
            search_fn = partial(
                _search_partition, list_table_files(query_table), bm25, k, shard_bytes
            )
            return map_partitions(corpus, search_fn, _HITS_SCHEMA)

        is_pilot = pmod(xxhash64("doc_id"), _PILOT_FOLDS) == 0
        num_tasks = max(
            get_parallelism(spark), texts.rdd.getNumPartitions() // _PILOT_FOLDS
        )
        pilot_hits = write_scratch(
            _top_k_per_query(
                search(texts.filter(is_pilot).coalesce(num_tasks), query_weights), k
            )
        )
        thresholds = pilot_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        with_thresholds = (
            query_weights.drop("floor")
            .join(thresholds, "query_id", "left")
            .fillna(0.0, ["floor"])
        )
        remaining_hits = search(
            texts.filter(~is_pilot),
            write_scratch(with_thresholds.sortWithinPartitions("topic")),
        )
        return materialize(
            _top_k_per_query(pilot_hits.drop("rank").union(remaining_hits), k)
        )


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard in iter_text_shards(batches, _COUNT_SHARD_BYTES):
        parts = (count_terms(batch["text"]) for batch in shard)
        postings = [
            pa.record_batch({"term": part.terms, "n": part.counts}) for part in parts
        ]
        by_term = pa.Table.from_batches(postings).group_by("term", use_threads=False)
        totals = by_term.aggregate([("n", "count"), ("n", "sum")])
        yield from totals.rename_columns(
            {"n_count": "df", "n_sum": "uses"}
        ).to_batches()


def _compute_query_weights(
    queries: DataFrame, term_stats: DataFrame, num_docs: int
) -> DataFrame:
    """Compute each query's ``terms`` and ``weights``.

    Partitions are sorted by ``topic`` so that adjacent queries skip the same index blocks.
    """

    def build_postings(batch: pa.RecordBatch) -> dict:
        term_counts = count_terms(batch["text"])
        row_indices = segment_ids(term_counts.offsets)
        return {
            "query_id": batch["query_id"].to_numpy()[row_indices],
            "topic": top_term_hashes(term_counts)[row_indices],
            "term": term_counts.terms,
            "repeats": term_counts.counts,
        }

    schema = "query_id long, topic long, term long, repeats int"
    unique_queries = queries.groupBy("query_id").agg(F.min("text").alias("text"))
    query_terms = map_slices(unique_queries, build_postings, schema)
    weight = col("repeats") * log1p((num_docs - col("df") + 0.5) / (col("df") + 0.5))
    entries = sort_array(collect_list(struct("term", weight.alias("weight"))))
    grouped = query_terms.join(term_stats, "term").groupBy("query_id", "topic")
    columns = entries["term"].alias("terms"), entries["weight"].alias("weights")
    return (
        grouped.agg(*columns)
        .withColumn("floor", lit(0.0))
        .sortWithinPartitions("topic")
    )


def _search_partition(
    query_files: list[str], bm25: Bm25, k: int, shard_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for shard in iter_text_shards(batches, shard_bytes, _SHARD_DOCUMENTS):
        index = BlockMaxIndex(shard, bm25)
        for query_ids, queries in _iter_query_batches(query_files):
            scores, doc_ids = index.top_k(queries, k)
            hits = np.nonzero(scores)
            columns = query_ids[hits[0]], doc_ids[hits], scores[hits]
            yield pa.record_batch(list(columns), ["query_id", "doc_id", "score"])
        del index


def _iter_query_batches(
    query_files: list[str],
) -> Iterator[tuple[np.ndarray, QueryBatch]]:
    for batch in iter_parquet_batches(query_files, _QUERY_BATCH_SIZE):
        terms, weights = batch["terms"], batch["weights"]
        columns = terms.values, weights.values, terms.offsets, batch["floor"]
        yield batch["query_id"].to_numpy(), QueryBatch(*map(np.asarray, columns))


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "doc_id", "score")
    return ranked.filter(col("rank") <= k)
