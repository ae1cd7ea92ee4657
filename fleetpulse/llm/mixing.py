"""Mix sources to target weights with capped water-filling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    isnan,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetpulse.llm.storage import scratch_tables, materialize
from fleetpulse.llm.words import WORD_PATTERN
from fleetpulse.operators.running import sum_of, with_running_totals
from fleetpulse.runtime import broadcast_if_small

# Documents are sampled in the order of a 62-bit hash, sorted in 4,096 separate ranges per source.
_SAMPLING_RANGE = 2**50


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in a weighted mix of sources.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each
    source is capped at ``max_epochs`` times its size; the excess is redistributed by weight, or
    left unused once all sources are capped. Every document is included once per full epoch of its
    source. The fractional epoch is sampled in a seeded random order, so a source misses its target
    by at most half a document. The plan does not depend on the partitioning.

    A null source is treated as a separate source. Sources with no words or no positive weight
    contribute nothing, and duplicate weights are summed. A null text has no words. Duplicate rows
    each count and are sampled together. Rows with a null id are dropped, and empty input returns
    an empty plan.

    Args:
        docs: ``doc_id``, ``text`` and ``source``.
        weights: ``source`` and ``weight``.

    Returns:
        Per row: ``doc_id``, ``source``, its ``size`` in words, the source's ``source_size`` and
        ``target``, and the number of ``copies`` to include.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    with scratch_tables(docs.sparkSession) as write_scratch:
        valid_docs = docs.filter(col("doc_id").isNotNull())
        doc_sizes = write_scratch(
            valid_docs.select(
                "doc_id", "source", _source_key(), word_count.alias("size")
            )
        )
        sources = write_scratch(_aggregate_sources(doc_sizes, weights))
        targets = _allocate_budget(sources, budget, max_epochs)

        sampling_key = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 2)
        running_totals = with_running_totals(
            doc_sizes.withColumn("draw", sampling_key),
            "draw",
            _SAMPLING_RANGE,
            {"drawn": sum_of("size")},
            keys=["key"],
        )
        full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
        remainder = col("target") - full_epochs * col("source_size")
        has_extra_copy = col("drawn") - col("size") / 2 < remainder
        copies = (full_epochs + has_extra_copy.cast("long")).alias("copies")
        plan = running_totals.join(broadcast_if_small(targets), "key")
        return materialize(
            plan.select("doc_id", "source", "size", "source_size", "target", copies)
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its ``copies`` from :func:`plan_mix`."""
    copy_counts = (
        plan.filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    repeats = explode(sequence(lit(1), "copies"))
    return (
        rows.join(broadcast_if_small(copy_counts), "doc_id")
        .select("row", repeats)
        .select("row.*")
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & ~isnan(weight)).select(
        _source_key(), weight
    )
    combined = doc_sizes.select("key", "size").unionByName(
        valid_weights, allowMissingColumns=True
    )
    return combined.groupBy("key").agg(
        zeroifnull(F.sum("size")).alias("source_size"),
        zeroifnull(F.sum("weight")).alias("weight"),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no new source hits its cap."""
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    level, prev_num_uncapped = 0.0, None
    while True:
        is_capped = weight * level >= capacity
        total_words, capped_words, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, weight)),
            count_if(~is_capped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return sources.withColumn("target", least(weight * level, capacity))
        level = max(level, (budget * total_words - capped_words) / uncapped_weight)
        prev_num_uncapped = num_uncapped
