"""Read the message topic as ``topic_partition, msg_offset, arrived_ms, payload`` records."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from fleetpulse import files, schemas
from fleetpulse.runtime import get_parallelism, repartition_for_parsing


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``starting_offsets`` applies only to the first run; restarts resume from the checkpoint.
    The topic should use broker timestamps (``LogAppendTime``). High-volume topic partitions are
    split across multiple tasks. ``properties``, such as ``group.id``, are passed to the consumer.
    """
    reader = spark.readStream.format("kafka").options(
        **build_kafka_options(servers, properties)
    )
    return from_kafka_rows(
        reader.load(
            subscribe=topic,
            startingOffsets=starting_offsets,
            minPartitions=get_parallelism(spark),
        )
    )


def build_kafka_options(
    servers: str, properties: Mapping[str, str] | None
) -> dict[str, str]:
    """Build ``kafka.``-prefixed connector options from bootstrap servers and client properties."""
    client_config = {"bootstrap.servers": servers, **(properties or {})}
    return {f"kafka.{name}": value for name, value in client_config.items()}


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        unix_millis("timestamp").alias("arrived_ms"),
        col("value").cast("string").alias("payload"),
    )


def read_parquet_stream(
    spark: SparkSession, path: str, layout: str = schemas.TOPIC_RECORD_SCHEMA
) -> DataFrame:
    """Stream topic records from a directory where Parquet files land in arrival order."""
    return spark.readStream.schema(layout).parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True)
class Recording:
    """An unordered Parquet dataset of topic records or other rows with an arrival time."""

    spark: SparkSession
    path: str
    layout: str = schemas.TOPIC_RECORD_SCHEMA

    def size_in_bytes(self) -> int:
        """Return the total size of the recording's files."""
        return files.size_in_bytes(self.spark, self.path)

    def records(self) -> DataFrame:
        """Read all records as a batch DataFrame."""
        return self._spread(self.spark.read.schema(self.layout).parquet(self.path))

    def stream(self) -> DataFrame:
        """Read all records as a stream that delivers them in a single micro-batch."""
        parent, _, name = self.path.rstrip("/").rpartition("/")
        # The file stream source can read a single file only through a glob pattern.
        return self._spread(
            read_parquet_stream(self.spark, f"{parent or '.'}/{{{name}}}", self.layout)
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        if "payload" not in df.columns:
            return df
        return repartition_for_parsing(df, self.path, "topic_partition", "msg_offset")
