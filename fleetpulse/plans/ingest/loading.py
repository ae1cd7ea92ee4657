"""Raw input ingestion: per record for topics, and all-or-nothing per file for uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from fleetpulse import schemas
from fleetpulse.operators import decode
from fleetpulse.runtime import broadcast_if_small, materialize, materialize_as_table
from fleetpulse.sinks.outputs import Sink

LOADED_MESSAGE_SCHEMA = f"file_name string, line_no bigint, {schemas.MESSAGE_SCHEMA}"


def decode_records(records: DataFrame, quarantine: Sink, run_id: str) -> DataFrame:
    """Decode topic records and quarantine the invalid ones.

    Returns:
        Each record's position with its message fields or reject reason.
    """
    decoded = materialize_as_table(
        decode.clear_valid_payloads(decode.decode_json(records))
    )
    quarantine.append(decode.get_rejected_records(decoded), run_id)
    return decoded.drop("arrived_ms", "payload")


def decode_uploads(lines: DataFrame, quarantine: Sink, run_id: str) -> DataFrame:
    """Decode uploaded lines and quarantine the invalid ones.

    Returns:
        Each line's position with its message fields or reject reason.
    """
    decoded = decode.decode_lines(lines)
    quarantine.append(decode.get_rejected_records(decoded), run_id)
    return decoded.drop("line")


def build_file_report(decoded: DataFrame) -> DataFrame:
    """Report, per file, whether all lines are valid and the position of the first invalid one."""
    bad_line_count = count("reject_reason")
    is_accepted = bad_line_count == 0
    return decoded.groupBy("file_name").agg(
        count("*").alias("line_count"),
        bad_line_count.alias("bad_lines"),
        F.min(when(isnotnull("reject_reason"), col("line_no"))).alias("first_bad_line"),
        is_accepted.alias("accepted"),
        when(is_accepted, count("*")).otherwise(0).alias("loaded_messages"),
        when(is_accepted, F.min("t")).alias("min_t"),
        when(is_accepted, F.max("t")).alias("max_t"),
    )


def load_valid_files(
    lines: DataFrame, sink: Sink, run_id: str, fail_fast: bool = False
) -> DataFrame:
    """Append messages from fully valid files to ``sink`` as ``LOADED_MESSAGE_SCHEMA`` rows.

    With ``fail_fast``, an invalid line in any file fails the run before anything is written.

    Returns:
        The per-file report from :func:`build_file_report`.
    """
    decoded = decode.decode_lines(lines)
    if fail_fast:
        decode.require_all_valid(decoded)
    report = materialize(build_file_report(decoded))
    rejected_files = broadcast_if_small(
        report.filter("NOT accepted").select("file_name")
    )
    accepted_lines = lines.join(rejected_files, "file_name", "left_anti")
    sink.append(decode.get_valid_messages(decode.decode_lines(accepted_lines)), run_id)
    return report
