"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "count",
        "row",
        "score",
        "label",
        "size",
        "weight",
        "copies",
        "term",
        "word",
    ),
    *(
        "rank",
        "shard",
        "gram",
        "block",
        "part",
        "start",
        "bucket",
        "listed_id",
        "host",
        "rule",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00",
    "É é\u00a0ß\u2028 😀 İ",
    "a" * 5_000,
    "\n" * 99,
)


def split_words(text):
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def extract_terms(text):
    """Extract runs of ASCII alphanumeric or non-ASCII characters, lowercasing ASCII letters only."""
    return re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


class ZipfTextGenerator:
    """Seeded generator of synthetic text whose word frequencies follow Zipf's law."""

    def __init__(self, seed, syllables="ta ne ri so lu ma ki do ber van", words=3_000):
        self.random = random.Random(seed)
        vocab_rng = random.Random(syllables)
        syllable_list = syllables.split()
        self._words = [
            "".join(vocab_rng.choices(syllable_list, k=vocab_rng.randint(1, 4)))
            for _ in range(words)
        ]
        self._weights = [1 / rank for rank in range(1, words + 1)]

    def words(self, count):
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def lines(self, count):
        sentences = (self.text(self.random.randint(4, 25)) for _ in range(count))
        return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)

    def edited(self, text, num_edits):
        """Return the text with ``num_edits`` randomly chosen words replaced."""
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.random.randrange(10**9)}"
        return " ".join(words)


def create_df(spark, rows, layout=DOCUMENT_SCHEMA, partitions=2):
    """Create a DataFrame from rows, coalesced to at most ``partitions`` partitions."""
    schema = spark.createDataFrame([], layout).limit(0).toArrow().schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(
        partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))


def collect_by_key(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
