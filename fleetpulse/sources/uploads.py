"""Sources for the text files that devices upload after being offline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    url_decode,
    url_encode,
)
from pyspark.sql.streaming import DataStreamReader

from fleetpulse.operators.numbering import compute_partition_offsets, add_row_numbers
from fleetpulse.runtime import materialize, materialize_as_table

LINES_PER_BUNDLE = 1_000_000


@dataclass(frozen=True)
class UploadDir:
    """A directory of UTF-8 text files, read recursively and identified by their paths.

    Attributes:
        spark: The Spark session.
        path: The root directory.
        line_end: The line separator. Defaults to LF, CR or CRLF.
    """

    spark: SparkSession
    path: str
    line_end: str | None = None

    def lines(self) -> DataFrame:
        """Read each ``line`` and its ``file_name`` in a single pass; ``line_no`` may be null."""
        return self._labelled(self._open(self.spark.read))

    def numbered_lines(self) -> DataFrame:
        """Read each ``line`` with ``file_name`` and ``line_no``. Large files remain splittable."""
        positioned_df = materialize_as_table(
            self._open(self.spark.read).select(
                col("_metadata.file_path").alias("file_name"),
                col("_metadata.file_block_start").alias("part"),
                monotonically_increasing_id().alias("position"),
                col("value").alias("line"),
            )
        )
        offsets_df = materialize(
            compute_partition_offsets(positioned_df, ["file_name"])
        )
        numbered_df = add_row_numbers(
            positioned_df, offsets_df, ["file_name"], "line_no"
        )
        return numbered_df.select("file_name", "line_no", "line")

    def line_stream(self) -> DataFrame:
        """Stream the same rows as :meth:`lines`, picking up new files as they arrive."""
        # Uploads keep the modification time set by the device, which can be arbitrarily old.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return self._labelled(self._open(reader))

    def _open(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(self.path, lineSep=self.line_end, recursiveFileLookup=True)

    def _labelled(self, text_df: DataFrame) -> DataFrame:
        null_line_no = lit(None).cast("bigint")
        lines_df = text_df.select("_metadata.file_path", null_line_no, "value")
        return lines_df.toDF("file_name", "line_no", "line")


@dataclass(frozen=True)
class UploadBundles(UploadDir):
    """Small uploads compacted into large text files, with a file name and line number per line.

    Lines end with an ASCII record separator because they may contain line breaks. A record
    separator within a line is escaped with a trailing dot.
    """

    line_end: str = "\x1e\n"

    def add(self, lines_df: DataFrame) -> None:
        """Append rows of ``file_name``, ``line_no`` and ``line`` to the directory."""
        escaped_line = replace("line", lit("\x1e"), lit("\x1e."))
        text_df = lines_df.select(
            concat_ws("\t", url_encode("file_name"), "line_no", escaped_line)
        )
        writer = text_df.write.mode("append").option(
            "maxRecordsPerFile", LINES_PER_BUNDLE
        )
        writer.text(self.path, lineSep=self.line_end)

    def numbered_lines(self) -> DataFrame:
        """Read each ``line`` with its ``file_name`` and ``line_no``."""
        return self.lines()

    def _labelled(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(split("value", "\t", 3).alias("parts")).select(
            url_decode(get("parts", 0)).alias("file_name"),
            get("parts", 1).cast("bigint").alias("line_no"),
            replace(get("parts", 2), lit("\x1e."), lit("\x1e")).alias("line"),
        )


def write_bundles(lines_df: DataFrame, path: str) -> UploadBundles:
    """Write recorded lines back out as bundled text files."""
    bundles = UploadBundles(lines_df.sparkSession, path)
    bundles.add(lines_df)
    return bundles
