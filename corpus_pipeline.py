"""Pipeline that converts a raw corpus into token files for training.

Each stage consumes the output of the previous stage. Intermediate results are written to shared
storage and read back, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm.decontamination import drop_contaminated
from fleetpulse.llm.jaccard import drop_near_duplicates
from fleetpulse.llm.mixing import apply_mix
from fleetpulse.llm.quality import fit_quality
from fleetpulse.llm.queries import (
    MIN_QUALITY,
    export_tokens,
    plan_default_mix,
    table,
    load_training_labels,
)
from fleetpulse.llm.storage import scratch_tables, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist mostly of low-quality lines."""
    model = fit_quality(docs, load_training_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their ID."""
    return apply_mix(docs, plan_default_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location within them."""
    return export_tokens(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory and return the final result."""
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        docs = table(spark, sf_dir, "documents")
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
