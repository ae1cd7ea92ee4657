"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from fleetpulse.llm.decontamination import find_contamination
from fleetpulse.llm.jaccard import find_jaccard_clusters
from fleetpulse.llm.language_model import fit_language_model
from fleetpulse.llm.licenses import scan_licenses
from fleetpulse.llm.mixing import cyclic_weights, plan_mix
from fleetpulse.llm.quality import fit_quality
from fleetpulse.llm.search import bm25_search
from fleetpulse.llm.token_files import read_token_files, write_token_files
from fleetpulse.llm.toxicity import fit_toxicity
from fleetpulse.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from fleetpulse.runtime import WorkDir
from fleetpulse.sources.tables import get_table_path

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.8 over five-word shingles."""
    return find_jaccard_clusters(table(spark, data_dir, "documents"))


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, capped at two epochs per source."""
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_default_mix(table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to URL heuristics."""
    return filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    return _predict(docs, model.score("text"), MIN_TOXICITY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each document in good lines, holding out a third of the labels."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(docs, load_training_labels(spark, data_dir, "quality"))
    return _predict(docs, model.score("text"), MIN_QUALITY)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a model trained on 90% of the corpus."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _fold_id(10) == 0
    model = fit_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset, length and checksum."""
    return export_tokens(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 20th document."""
    docs = table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % 20 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return bm25_search(docs, queries, k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, returning one row per document and item."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares, with the position and text of each notice."""
    return scan_licenses(table(spark, data_dir, "documents"))


def export_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files to a new work directory and read them back for per-document metadata."""
    output_dir = WorkDir(docs.sparkSession) / "tokens"
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_path, end_id=END_ID)
    tokenized = read_token_files(docs.sparkSession, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_col`` (aliased to ``label``), excluding the held-out third."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_held_out() -> Column:
    return _fold_id(3) == 1


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
