import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import batches
from fleetpulse.llm.arrays import distinct_per_segment, segment_sums
from fleetpulse.llm.words import split_lowercase_words
from tests.llm.support import split_words

TEXTS = st.lists(
    st.none() | st.text("aAbé \t\n\x0b\x00\x1c\u00a0😀", max_size=120), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_lowercase_words(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected, words.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes.tolist()))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (199 - position) for position in range(200)
    ]
    assert len(set(split_lowercase_words(pa.array(variants)).hashes.tolist())) == 200


def test_segment_aggregations_handle_empty_segments():
    values = np.array([3, 1, 3, 3, 2])
    offsets = np.array([0, 0, 3, 3, 5, 5])
    assert segment_sums(values, offsets).tolist() == [0, 7, 0, 5, 0]
    distinct = [part.tolist() for part in distinct_per_segment(values, offsets)]
    assert distinct == [[1, 3, 2, 3], [1, 2, 1, 1], [0, 0, 2, 2, 4, 4]]


def test_text_slices_are_size_bounded_and_preserve_all_rows():
    texts = ["a" * 100_000] * 12 + ["b" * 2_000_000, "", "c"]
    slices = list(batches.iter_text_slices([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(batch[:-1].nbytes <= batches.SLICE_BYTES for batch in slices)


def test_sum_over_partitions_with_multilevel_aggregation(spark, monkeypatch):
    monkeypatch.setattr(batches, "_SUM_FAN_IN", 2)

    def count_ids(record_batches):
        ids = np.concatenate([batch["id"] for batch in record_batches])
        return np.bincount(ids % 100_000, minlength=200_000).reshape(2, -1)

    total = batches.sum_over_partitions(
        spark.range(0, 300_000, 1, 5), count_ids, (2, 100_000)
    )
    assert (total == [[3], [0]]).all()
