import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetpulse.llm import tokenizing
from fleetpulse.llm.simple8b import BLOCK_VALUES, pack, unpack
from fleetpulse.llm.token_files import read_token_files, write_token_files
from fleetpulse.llm.token_shard import ShardBuilder, TokenShard, shard_bytes
from fleetpulse.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    create_df,
    with_conflicting_columns,
)

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)
FRAGMENTS = [
    *"aZ9 \n\t\r.,!'-é\u00a0\u2003\x1c\x85😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=6
)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(RUNS, st.randoms(use_true_random=True))
@settings(deadline=None, database=None)
def test_packing_round_trips_all_bit_widths(runs, rng):
    values = np.array(
        [rng.getrandbits(bits) for bits, n in runs for _ in range(n)], np.uint64
    )
    packed = pack(values)
    assert unpack(packed.words).tolist() == values.tolist()
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert packed.read(start, stop).tolist() == values[start:stop].tolist()


def test_pack_fills_words_greedily_and_escapes_large_values():
    words = pack(
        np.array([1] * 60 + [4_095] * 5 + [2**64 - 1] + [0] * 240, np.uint64)
    ).words
    max_payload = 2**60 - 1
    assert words.tolist() == [
        2 << 60 | max_payload,
        11 << 60 | max_payload,
        1 << 60 | 15,
        15 << 60 | max_payload,
        0,
    ]


def test_packed_words_do_not_cross_block_boundaries():
    packed = pack(np.full(2 * BLOCK_VALUES + 1, 50_000, np.uint32))
    assert packed.block_offsets.tolist() == [0, 342, 684, 685]


def test_reads_range_from_middle_of_large_packed_array():
    values = np.random.default_rng(0).zipf(1.2, 1_200_000).astype(np.uint64)
    assert (pack(values).read(500_000, 1_100_000) == values[500_000:1_100_000]).all()


def test_rejects_corrupted_shard():
    content = shard_bytes(np.array([4]), np.array([3]), np.array([7, 8, 9], np.uint32))
    assert TokenShard(content).token_ids(0, 1).tolist() == [7, 8, 9]
    for corrupted in (content[:-8], content[:40] + b"\xff" + content[41:], b""):
        with pytest.raises(ValueError, match="damaged"):
            TokenShard(corrupted)


@given(texts=TRICKY_TEXTS)
@settings(deadline=None, database=None, max_examples=500)
def test_piecewise_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, lengths = encoder.encode(
        [pa.array(texts), pa.array(["-", *texts])[1:]], end_id=2
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts * 2
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, lengths.cumsum()[:-1])
    ] == expected


def test_incrementally_built_shard_matches_one_shot_serialization():
    rng = np.random.default_rng(0)
    builder = ShardBuilder()
    doc_ids = np.arange(-3, 3)
    lengths = np.array([1, BLOCK_VALUES - 1, 5_000, 7, 1_024, 300])
    documents = [
        rng.integers(50_000, size=length, dtype=np.uint32) for length in lengths
    ]
    for i, token_ids in enumerate(documents):
        builder.add(doc_ids[[i]], lengths[[i]], token_ids)
    assert b"".join(builder.content()) == shard_bytes(
        doc_ids, lengths, np.concatenate(documents)
    )


@pytest.mark.parametrize("remembered_bytes", [0, 5_000, 2**20])
def test_token_ids_are_independent_of_cache_size(
    encoders, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered_bytes)
    (encoder, tokenizer), generator = encoders, ZipfTextGenerator(2)
    for text in [*(generator.lines(10) for _ in range(8)), "", ""]:
        token_ids, _ = encoder.encode([pa.array([text])], end_id=2)
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]


def test_token_files_round_trip_documents_in_id_order(spark, tmp_path):
    generator = ZipfTextGenerator(1)
    output_dir = str(tmp_path / "token files")
    texts = [
        *EDGE_CASE_TEXTS,
        *(generator.lines(60) for _ in range(60)),
        f"{generator.lines(50)}\n" * 300,
    ]
    doc_ids = [
        -(2**63),
        2**63 - 1,
        *generator.random.sample(range(-99, 999), len(texts) - 2),
    ]
    rows = [
        *zip(doc_ids, texts, strict=True),
        (doc_ids[20], texts[20]),
        (doc_ids[20], "another text"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, [*rows, (None, "no id")]))
    manifest_df = write_token_files(
        docs_df, output_dir, get_tokenizer_path(), end_id=2, file_text_bytes=2**18
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    offset = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    assert sorted(read_token_files(spark, output_dir).collect()) == expected

    files = sorted(Path(output_dir).glob("*.s8b"))
    assert [file.name for file in files] == [
        row.file for row in manifest_df.sort("start").collect()
    ]
    assert len(files) > 2 and sum(file.stat().st_size for file in files) < 2.7 * offset
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, get_tokenizer_path(), end_id=2)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(
        create_df(spark, []), output_dir, get_tokenizer_path(), end_id=2
    ).isEmpty()
    assert read_token_files(spark, output_dir).isEmpty()
