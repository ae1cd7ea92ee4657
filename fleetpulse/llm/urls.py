"""Filter URLs with rules and character-level language models, using only DataFrame operations.

URLs that match a rule take its verdict and serve as training data for two Markov models, one for
allowed URLs and one for blocked URLs. Unmatched URLs are classified by the likelihood ratio.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    var_pop,
    when,
    xxhash64,
)

from fleetpulse.llm.storage import Materializer, scratch_tables, materialize
from fleetpulse.runtime import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
_VERDICTS = (ALLOW, BLOCK)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_SYMBOL_PROB = 1 / 256
_CALIBRATION_FOLDS = 5

# Number of most frequent n-grams (hot keys such as "https") to handle with a broadcast join.
# The remaining n-grams are too rare to skew the shuffle join.
FREQUENT_GRAMS = 100_000


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.org/es/``."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    max_order: int = 4,
    min_context_count: int = 3,
    block_above: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    The longest matching rule applies, with ties broken by rule order. The host runs from the first
    ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from there to
    ``?`` or ``#``. Null URLs are treated as empty; without ``://``, host and path are empty.

    One fifth of the rule-matched URLs is held out from training and used to calibrate the
    per-character log-likelihood ratio into a probability. If either class has no training
    examples, the probability is null and unmatched URLs are allowed. The output has one row per
    input row, including duplicates and rows with a null ``page_id``; empty input returns no rows.

    Args:
        pages: DataFrame with ``page_id`` and ``url`` columns.
        max_order: Maximum context length of the Markov models, in characters.
        min_context_count: Contexts with fewer occurrences back off to the next shorter context.
        block_above: Probability threshold above which an unmatched URL is blocked.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (null if unmatched), ``verdict``, ``log_ratio``
        (positive if the URL is more likely under the allow model) and ``block_probability``.
    """
    if any(rule.verdict not in _VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict must be one of {_VERDICTS}")
    with scratch_tables(pages.sparkSession) as store:
        urls = store(
            _apply_rules(pages, rules).withColumn("row", monotonically_increasing_id())
        )
        ratios = _log_ratios(urls, max_order, min_context_count, store)
        scored_df = materialize(urls.drop("url").join(ratios, "row"))
    probability = _block_probability(scored_df)
    verdict = coalesce("ruled", when(probability > block_above, BLOCK).otherwise(ALLOW))
    classified_df = scored_df.withColumns(
        {"verdict": verdict, "block_probability": probability}
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse URLs and add the matching ``rule``, its verdict (``ruled``) and a ``held_out`` flag."""
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    parsed_df = pages.select(
        "page_id",
        url.alias("url"),
        host.alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        (pmod(xxhash64(url), _CALIBRATION_FOLDS) == 0).alias("held_out"),
    )
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed_df.withColumns({"rule": best_match[0], "ruled": best_match[1]})


def _log_ratios(
    urls: DataFrame, max_order: int, min_count: int, store: Materializer
) -> DataFrame:
    """Compute ``log_ratio`` for each ``row``, averaged over the URL's characters and end marker."""
    padded_url = concat(lit(_START * max_order), "url", lit(_END))
    ngrams = regexp_extract_all(padded_url, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    train_label = when(~col("held_out"), col("ruled"))
    occurrences = urls.select(
        "row", train_label.alias("example"), explode(ngrams).alias("gram")
    )

    class_counts = (
        count_if(col("example") == verdict).alias(verdict) for verdict in _VERDICTS
    )
    ngram_counts = store(
        occurrences.groupBy("gram").agg(F.count("*").alias("uses"), *class_counts)
    )
    model = store(
        _ngram_log_ratios(
            ngram_counts, store(_witten_bell_terms(ngram_counts, min_count))
        )
    )

    frequent_df = model.orderBy(desc("uses"), "gram").limit(FREQUENT_GRAMS)
    frequent_df = broadcast(store(frequent_df))
    rare_occurrences = occurrences.join(frequent_df, "gram", "left_anti")
    scored_df = occurrences.join(frequent_df, "gram").unionByName(
        rare_occurrences.join(model, "gram")
    )
    # Aggregate as decimals so the result does not depend on summation order.
    mean_ratio = avg(col("ratio").cast("decimal(14, 10)")).cast("double")
    return scored_df.groupBy("row").agg(mean_ratio.alias("log_ratio"))


def _explode_suffixes() -> Column:
    """Explode ``gram`` into its suffixes, one row per context length."""
    starts = sequence(lit(1), length("gram"))
    return explode(transform(starts, lambda start: substr("gram", start))).alias(
        "suffix"
    )


def _witten_bell_terms(ngram_counts: DataFrame, min_count: int) -> DataFrame:
    """Compute the Witten-Bell smoothing terms ``own`` and ``escape`` per ``suffix`` and model.

    A character's probability is ``own`` plus ``escape`` times its probability given the next
    shorter context. Each window partition is one context, so it has at most one row per character.
    """
    by_suffix = ngram_counts.select(_explode_suffixes(), *_VERDICTS).groupBy("suffix")
    suffix_counts = by_suffix.agg(
        *(F.sum(verdict).alias(verdict) for verdict in _VERDICTS)
    )
    context_window = Window.partitionBy(left("suffix", length("suffix") - 1))

    def compute_terms(count: Column) -> Column:
        total = F.sum(count).over(context_window)
        num_distinct = count_if(count > 0).over(context_window)
        has_min_count = total >= max(min_count, 1)
        return struct(
            when(has_min_count, count / (total + num_distinct))
            .otherwise(0.0)
            .alias("own"),
            when(has_min_count, num_distinct / (total + num_distinct))
            .otherwise(1.0)
            .alias("escape"),
        )

    return suffix_counts.select(
        "suffix", *(compute_terms(col(name)).alias(name) for name in _VERDICTS)
    )


def _ngram_log_ratios(ngram_counts: DataFrame, smoothing_df: DataFrame) -> DataFrame:
    """Compute the allow-to-block log-likelihood ``ratio`` of each ``gram``'s last character."""
    suffix_terms = ngram_counts.select("gram", "uses", _explode_suffixes()).join(
        broadcast_if_small(smoothing_df), "suffix"
    )
    sorted_terms = sort_array(collect_list(struct(length("suffix"), *_VERDICTS)))
    backoff_chains = suffix_terms.groupBy("gram", "uses").agg(
        sorted_terms.alias("steps")
    )

    def log_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, terms: Column) -> Column:
            return terms[verdict]["own"] + terms[verdict]["escape"] * lower_order_prob

        return log(aggregate("steps", lit(_UNSEEN_SYMBOL_PROB), interpolate))

    ratio = log_probability(ALLOW) - log_probability(BLOCK)
    return backoff_chains.select("gram", "uses", ratio.alias("ratio"))


def _block_probability(scored_df: DataFrame) -> Column:
    """Calibrate the block probability by fitting two equal-variance Gaussians to held-out ratios.

    Falls back to the raw ratio as the logit if the holdout set is too small or does not separate
    the classes.
    """
    ratio = col("log_ratio")
    held_out_ratio = when(col("held_out"), ratio)
    summary = scored_df.groupBy("ruled").agg(
        count_if(~col("held_out")).alias("examples"),
        F.count(held_out_ratio).alias("n"),
        avg(held_out_ratio).alias("mean"),
        var_pop(held_out_ratio).alias("variance"),
    )
    stats_by_verdict = {row.ruled: row for row in summary.collect() if row.examples}
    if not all(verdict in stats_by_verdict for verdict in _VERDICTS):
        return lit(None).cast("double")
    allow = stats_by_verdict[ALLOW]
    block = stats_by_verdict[BLOCK]
    allow_logit = ratio
    if min(allow.n, block.n) >= 2 and allow.mean > block.mean:
        pooled_variance = (allow.n * allow.variance + block.n * block.variance) / (
            allow.n + block.n
        )
        slope = (allow.mean - block.mean) / max(pooled_variance, 1e-6)
        allow_logit = (ratio - (allow.mean + block.mean) / 2) * slope + math.log(
            allow.n / block.n
        )
    return F.round(1 / (1 + exp(allow_logit)), 9)
