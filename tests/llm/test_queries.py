"""End-to-end tests of the queries and the pipeline against complete data directories."""

import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetpulse.llm import decontamination, queries
from fleetpulse.llm.__main__ import main
from fleetpulse.llm.storage import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def write_tables(spark, data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        df = with_conflicting_columns(create_df(spark, tables.get(name, []), schema))
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.near_duplicate_classes, "near_duplicate_classes.sql"),
        (queries.similar_documents, "similar_documents.sql"),
        (queries.language_model_scores, "unigram_scores.sql"),
    ],
)
def test_query_matches_reference_sql(spark, medium_corpus, query, definition):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_corpus}/documents.parquet").create_view("documents")
        conn.create_function("crc32", lambda id_: zlib.crc32(id_.encode()), [str], int)
        expected = conn.sql(Path(queries.__file__).with_name(definition).read_text())
        assert_rows(
            query(spark, medium_corpus).select(expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_classifier_predicts_held_out_labels(
    spark, medium_corpus, query, label, accuracy
):
    scores_pdf = query(spark, medium_corpus).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(read(medium_corpus, "documents").doc_id)
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(read(medium_corpus, "labels"))
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= accuracy


def test_reports_every_quoted_benchmark_item(spark, medium_corpus):
    docs_pdf = read(medium_corpus, "documents")
    items_pdf = read(medium_corpus, "benchmark")
    quoted_pairs = {
        (doc_id, item.item_id)
        for item in items_pdf.itertuples()
        for doc_id in docs_pdf.doc_id[
            docs_pdf.text.str.contains(item.text, regex=False)
        ]
    }
    matches = {
        row[:2]: row for row in queries.benchmark_leaks(spark, medium_corpus).collect()
    }
    assert quoted_pairs and quoted_pairs <= matches.keys()
    assert min(row.lcs_share for row in matches.values()) > 0.85


def test_reports_every_document_with_license_notice(spark, medium_corpus):
    docs_pdf = read(medium_corpus, "documents")
    expected_ids = docs_pdf.doc_id[
        docs_pdf.text.str.contains("(?i)license|all rights reserved")
    ]
    notices_df = queries.license_notices(spark, medium_corpus).where(
        "size(licenses) > 0"
    )
    assert_rows(notices_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids])


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    generator = ZipfTextGenerator(1)
    clean_texts = [generator.lines(12) for _ in range(60)]
    item = generator.text(40)
    low_quality_texts = [" | ".join(generator.words(100)) for _ in range(30)]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        f"{clean_texts[1]} Again.",
        f"{generator.lines(5)}\n{item}.",
    ]
    rows = [
        (i, text, ["a", "b", None][i % 3])
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS[:3]])
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[5], (None, generator.lines(9), "a")],
        labels=[(doc_id, int(doc_id < 60)) for doc_id in range(90)],
        benchmark=[(1, item)],
    )
    docs_df = source_df = queries.table(spark, data_dir, "documents")
    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
    assert id_counts_by_stage["quality"] == Counter([*range(60), 90, 91, 92, 5, None])
    assert id_counts_by_stage["near_duplicates"] == Counter([*range(60), 92])
    assert id_counts_by_stage["decontamination"] == Counter(range(60))
    assert {id_counts_by_stage["source_mix"][doc_id] for doc_id in range(60)} == {
        0,
        1,
        2,
    }

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected, offset = [], 0
    for doc_id in sorted(id_counts_by_stage["source_mix"].elements()):
        token_ids = [
            *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
            queries.END_ID,
        ]
        checksum = zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )
        expected.append((doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert_rows(docs_df, expected)


def test_pipeline_fits_latent_space_on_all_documents(spark, tmp_path, monkeypatch):
    fitted_row_counts = []
    original_svd = decontamination.right_singular_vectors

    def svd_spy(texts_df, *args):
        fitted_row_counts.append(texts_df.count())
        return original_svd(texts_df, *args)

    monkeypatch.setattr(decontamination, "right_singular_vectors", svd_spy)
    generator = ZipfTextGenerator(2)
    item = generator.text(30)
    docs_df = create_df(
        spark, enumerate([item, *(generator.text(5) for _ in range(1_499))])
    )
    stage = dict(corpus_pipeline.STAGES)["decontamination"]
    clean_df = stage(
        spark, docs_df, write_tables(spark, tmp_path, benchmark=[(1, item)])
    )
    assert_rows(clean_df.select("doc_id"), [(doc_id,) for doc_id in range(1, 1_500)])
    assert fitted_row_counts == [1_500 + 1]


def test_quality_stage_includes_very_long_documents_in_training(spark, tmp_path):
    generator = ZipfTextGenerator(3)
    # Synthetic low-quality text. Only the long version (over 9 MB) is labeled.
    low_quality = " | ".join(generator.words(100))
    texts = [
        *(generator.lines(12) for _ in range(10)),
        low_quality * (9 * 2**20 // len(low_quality) + 1),
        low_quality,
    ]
    data_dir = write_tables(
        spark, tmp_path, labels=[(i, int(i < 10)) for i in range(11)]
    )
    filtered_df = dict(corpus_pipeline.STAGES)["quality"](
        spark, create_df(spark, enumerate(texts)), data_dir
    )
    assert_rows(filtered_df.select("doc_id"), [(doc_id,) for doc_id in range(10)])


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()


def test_cli_help_lists_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "near_duplicate_classes" in capsys.readouterr().out
