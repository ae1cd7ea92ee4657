import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, substring_index, timestamp_millis

from fleetpulse import schemas
from fleetpulse.sources.archive import read_archive
from fleetpulse.sources.topic import from_kafka_rows, build_kafka_options
from fleetpulse.sources.uploads import UploadDir, write_bundles
from tests.support.compare import assert_rows
from tests.support.rows import create_df, write_upload
from tests.support.session import configured


def test_kafka_rows_are_converted_to_topic_records(spark):
    kafka_df = spark.range(1).select(
        lit(3).alias("partition"),
        lit(2**40).alias("offset"),
        timestamp_millis(lit(1234)).alias("timestamp"),
        lit("机组".encode()).alias("value"),
    )
    records_df = from_kafka_rows(kafka_df)
    assert (
        records_df.dtypes
        == schemas.create_empty_df(spark, schemas.TOPIC_RECORD_SCHEMA).dtypes
    )
    assert_rows(records_df, [(3, 2**40, 1234, "机组")])


def test_kafka_options_include_client_properties():
    options = build_kafka_options("broker:9092", {"group.id": "fleet"})
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "fleet",
    }


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    write_upload(tmp_path / "deep" / "big.txt", *range(1, 501))
    write_upload(tmp_path / "small.txt", "first\r", "")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_df = UploadDir(spark, str(tmp_path)).numbered_lines()
    assert_rows(
        lines_df.withColumn("file_name", substring_index("file_name", "/", -1)),
        [("small.txt", 1, "first"), ("small.txt", 2, "")]
        + [("big.txt", n, str(n)) for n in range(1, 501)],
    )


def test_bundle_round_trip_preserves_lines_and_positions(spark, tmp_path):
    uploads = {
        "a/b\t%+ 机\n": ["", "two\nlines", "x\r", "\ta\tb"],
        "": ["\ufeffmarked"],
    }
    uploads["separators"] = ["a\x1e\nb", "\x1e", "\x1e.", "\x1e\x1e\n"]
    rows = [
        (name, n, text) for name in uploads for n, text in enumerate(uploads[name], 1)
    ]
    bundles = write_bundles(
        create_df(spark, schemas.TEXT_LINE_SCHEMA, rows), str(tmp_path / "uploads")
    )
    assert_rows(bundles.numbered_lines(), rows)


def test_missing_archive_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path / "mistyped"))
