import math
import random
from collections import Counter, defaultdict

import pytest

from fleetpulse.llm import urls
from fleetpulse.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.support import collect_by_key, create_df, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
DOMAIN_RULES = (UrlRule(ALLOW, "org"), UrlRule(BLOCK, "com"))


def generate_urls():
    """Return (url, verdict) pairs: educational URLs on .org, gambling on .com, both on .net."""
    rng = random.Random(4)
    topics = {
        ALLOW: ["library", "museum", "science"],
        BLOCK: ["bet-777", "jackpot", "xx-win"],
    }
    return [
        (
            f"https://{rng.choice(words)}.example.{tld}/{rng.choice(words)}/{page}",
            verdict,
        )
        for verdict, words in topics.items()
        for tld in ("org" if verdict == ALLOW else "com", "net")
        for page in range(60)
    ]


def log_likelihood(url, examples, order=4, min_count=3):
    def extract_ngrams(text):
        padded = f"{chr(2) * order}{text}\x03"
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for length in range(order + 1):
            counts_by_context[context[order - length :]][symbol] += 1
    total = 0
    for context, symbol in extract_ngrams(url):
        probability = 1 / 256
        for length in range(order + 1):
            if (
                counts := counts_by_context[context[order - length :]]
            ).total() >= min_count:
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    rules = (
        UrlRule(ALLOW, "org", "/"),
        UrlRule(BLOCK, "example.org", "/es/"),
        UrlRule(BLOCK, "org", "/"),
    )
    expected = {
        "https://WWW.Example.ORG/es/1?a=/b#c": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/"),
        "x://org/a://b": ("org", "/a://b", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://É😀\n.borg/": ("É😀\n.borg", "/", None),
        f"http://a.net/{'x' * 50_000}": ("a.net", f"/{'x' * 50_000}", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = with_conflicting_columns(
        create_df(spark, enumerate(expected), PAGE_SCHEMA)
    )
    results = collect_by_key(filter_urls(pages_df, rules), "page_id")
    assert [results[i][1:4] for i in range(len(expected))] == list(expected.values())
    assert [results[i].verdict for i in range(4)] == [BLOCK, ALLOW, ALLOW, ALLOW]
    assert {row.verdict for row in results.values()} == {ALLOW, BLOCK}


@pytest.mark.parametrize("frequent_grams", [urls.FREQUENT_GRAMS, 20])
def test_ngram_models_classify_urls_with_no_matching_rule(
    spark, monkeypatch, frequent_grams
):
    monkeypatch.setattr(urls, "FREQUENT_GRAMS", frequent_grams)
    cases = generate_urls()
    pages_df = create_df(spark, enumerate(url for url, _ in cases), PAGE_SCHEMA)
    results = collect_by_key(filter_urls(pages_df, DOMAIN_RULES), "page_id")
    assert [results[i].verdict for i in range(len(cases))] == [
        verdict for _, verdict in cases
    ]

    training_urls = [
        row.url for row in pages_df.filter("pmod(xxhash64(url), 5) != 0").collect()
    ]
    allowed_urls, blocked_urls = (
        [url for url in training_urls if tld in url] for tld in (".org/", ".com/")
    )
    for i, (url, _) in list(enumerate(cases))[::30]:
        expected = log_likelihood(url, allowed_urls) - log_likelihood(url, blocked_urls)
        assert results[i].log_ratio == pytest.approx(expected, abs=1e-8)


def test_allows_all_rows_without_training_examples_for_both_classes(spark):
    rows = [(1, "http://a.net/"), (1, "http://a.net/"), (None, "http://b.com/")]
    results = filter_urls(create_df(spark, rows, PAGE_SCHEMA), []).collect()
    assert [(row.verdict, row.block_probability) for row in results] == [
        (ALLOW, None)
    ] * 3


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(create_df(spark, [], PAGE_SCHEMA), DOMAIN_RULES).isEmpty()
