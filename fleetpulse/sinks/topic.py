"""Publish messages to a Kafka topic, for example to queue late messages for backfill."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct, to_json

from fleetpulse.schemas import JSON_KEYS, MESSAGE_FIELDS
from fleetpulse.sources.topic import build_kafka_options


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Serialize each message to a JSON ``value`` column in the device payload format."""
    field_key_pairs = zip(MESSAGE_FIELDS, JSON_KEYS, strict=True)
    payload = struct(
        *(col(field).cast("string").alias(key) for field, key in field_key_pairs)
    )
    return messages_df.select(to_json(payload).alias("value"))


@dataclass(frozen=True)
class KafkaSink:
    """A sink that writes to a Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once: a retried batch is resent, but recomputation tolerates duplicates.
    """

    servers: str
    topic: str
    properties: Mapping[str, str] | None = None

    def append(self, rows: DataFrame, batch: str) -> None:
        """Publish messages with the batch name in a record header."""
        header = struct(lit("batch").alias("key"), lit(batch.encode()).alias("value"))
        writer = (
            to_kafka_rows(rows)
            .withColumn("headers", array(header))
            .write.format("kafka")
        )
        writer.options(
            topic=self.topic, **build_kafka_options(self.servers, self.properties)
        ).save()
