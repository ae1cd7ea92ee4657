"""A file-backed fake topic for streaming tests."""

from itertools import count

from fleetpulse import schemas
from fleetpulse.sinks.outputs import payload_quarantine
from fleetpulse.sources.topic import read_parquet_stream
from fleetpulse.streaming.batches import StreamConfig
from fleetpulse.streaming.intake import StreamInput
from tests.support.rows import write_rows


class TopicFeed:
    """A source directory of topic records, with a checkpoint and quarantine table for its consumer."""

    def __init__(self, spark, base_dir, whole_instants=False):
        self.spark = spark
        self.folder = base_dir
        self.run = StreamConfig(
            self.path("checkpoint"), None, whole_instants, state_partitions=2
        )
        self.quarantine = payload_quarantine(spark, self.path("quarantine"))
        self._numbers = count()

    def path(self, name):
        return str(self.folder / name)

    def deliver(self, records):
        write_rows(
            self.path(f"inbox/{next(self._numbers)}.parquet"),
            schemas.TOPIC_RECORD_SCHEMA,
            records,
        )

    def send(self, *payloads):
        """Write payloads to partition 0 with increasing offsets and arrival times."""
        self.deliver(
            [
                (0, n, n, payload)
                for payload, n in zip(payloads, self._numbers, strict=False)
            ]
        )

    def records(self):
        return read_parquet_stream(self.spark, self.path("inbox"))

    def intake(self, max_ahead_ms=None):
        return StreamInput(self.records(), self.quarantine, max_ahead_ms)
