"""Replay input to a streaming job in chunks ordered by arrival time.

Each micro-batch is cached during processing, so a large recording or backlog must be split. Source
rate limits split by file or offset, which delivers topic partitions out of sync. Splitting by arrival
time instead does not affect the results of a job that evaluates each message by when it arrived.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import files
from fleetpulse.functions.times import LONG_MAX, LONG_MIN, floor_to
from fleetpulse.runtime import get_parallelism, total_bytes
from fleetpulse.settings import TimeRange
from fleetpulse.sources.topic import Recording, read_parquet_stream
from fleetpulse.sources.uploads import UploadBundles
from fleetpulse.streaming.batches import Batch, StreamConfig, start_batches

BATCH_BYTES_PER_CORE = 32 * 2**20
# A period spans few input splits of the recording. Small row groups let all cores decode it.
INBOX_ROW_GROUP_BYTES = 2 * 2**20

QueryStarter = Callable[[DataFrame, StreamConfig], StreamingQuery]


def batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes of recorded input."""
    return BATCH_BYTES_PER_CORE * get_parallelism(spark)


def replay_topic(
    recording: Recording,
    work_dir: str,
    start: QueryStarter,
    interval_ms: int | None = None,
) -> StreamConfig:
    """Run a job over a recording in arrival order, storing its state in a new ``work_dir``.

    Batches are sized to the cluster by default. If the result depends on batch boundaries, set
    ``interval_ms`` so that each arrival-time interval is one batch regardless of cluster size.
    """
    if interval_ms is None:
        periods = plan_batch_periods(recording)
    else:
        starts = (
            recording.records()
            .select(floor_to("arrived_ms", interval_ms))
            .dropna()
            .distinct()
        )
        periods = _ranges_from_boundaries(
            sorted(start_ms for (start_ms,) in starts.collect())[1:]
        )
    run = _create_stream_run(recording.spark, work_dir)
    if len(periods) == 1:
        start(recording.stream(), run).awaitTermination()
    else:
        with running_on(recording, work_dir, start) as process_period:
            for period in periods:
                process_period(period)
    return run


def plan_batch_periods(recording: Recording, at_least: int = 1) -> list[TimeRange]:
    """Split a recording into arrival-time ranges that each fit in one micro-batch."""
    num_chunks = max(
        -(-recording.size_in_bytes() // batch_bytes(recording.spark)), at_least
    )
    return _ranges_from_boundaries(
        _compute_arrival_boundaries(recording.records(), num_chunks)
        if num_chunks > 1
        else []
    )


@contextmanager
def running_on(
    recording: Recording, work_dir: str, start: QueryStarter
) -> Iterator[Callable[[TimeRange], None]]:
    """Start a job, yield a function that processes one period's records, and stop on exit."""
    spark = recording.spark
    records = recording.records()
    inbox = files.join(work_dir, "inbox")
    files.write_text_file(spark, files.join(inbox, "_open"), "")
    run = replace(_create_stream_run(spark, work_dir), trigger_seconds=0)
    query = start(read_parquet_stream(spark, inbox, recording.layout), run)

    def process_period(period: TimeRange) -> None:
        chunk_dir = files.join(inbox, str(period.start_ms))
        _publish_chunk(records.filter(period.holds("arrived_ms")), chunk_dir)
        query.processAllAvailable()

    try:
        yield process_period
    finally:
        query.stop()


def start_chunked_stream(
    records: DataFrame, run: StreamConfig, max_batch_records: int, start: QueryStarter
) -> StreamingQuery:
    """Run a streaming job with micro-batches limited to roughly ``max_batch_records`` records.

    An outer query reads all available source data and runs the job on it one chunk at a time.
    """
    spark = records.sparkSession
    inbox = run.state_path("inbox")
    plan_path = run.state_path("portion_plan")
    progress_path = run.state_path("portions_done")

    def process_chunk(chunk_id: str) -> None:
        start(
            read_parquet_stream(spark, inbox), replace(run, trigger_seconds=None)
        ).awaitTermination()
        files.write_text_file(spark, progress_path, chunk_id)

    def process_backlog(backlog: DataFrame, batch: Batch) -> None:
        with files.transient_folder(spark, run.state_path("backlog")) as staging_dir:
            backlog.sortWithinPartitions("arrived_ms").write.parquet(staging_dir)
            staged_df = spark.read.schema(backlog.schema).parquet(staging_dir)
            planned_batch, *boundaries = map(
                int, (files.read_text_file(spark, plan_path) or "-1").split()
            )
            if planned_batch != batch.number:
                boundaries = _compute_arrival_boundaries(
                    staged_df, -(-staged_df.count() // max_batch_records)
                )
                files.write_text_file(
                    spark, plan_path, " ".join(map(str, [batch.number, *boundaries]))
                )
            for index, period in enumerate(_ranges_from_boundaries(boundaries)):
                if (
                    chunk_id := f"{batch.number:012}-{index:06}-"
                ) <= files.read_text_file(spark, progress_path):
                    continue
                with files.transient_folder(spark, inbox, prefix=chunk_id) as chunk_dir:
                    if not files.list_names(spark, inbox, prefix=chunk_id):
                        _publish_chunk(
                            staged_df.filter(period.holds("arrived_ms")), chunk_dir
                        )
                    process_chunk(chunk_id)

    return start_batches(
        records, replace(run, checkpoint=run.state_path("source")), process_backlog
    )


def replay_uploads(
    lines: DataFrame, work_dir: str, start: QueryStarter
) -> StreamConfig:
    """Run a job over recorded uploads, storing the files and job state in a new ``work_dir``.

    All lines of an upload are processed in the same batch.
    """
    spark = lines.sparkSession
    run = _create_stream_run(spark, work_dir)
    inbox = UploadBundles(spark, files.join(work_dir, "inbox"))
    num_chunks = lines.select(total_bytes(lines)).first()[0] // batch_bytes(spark) + 1
    for chunk_index in range(num_chunks):
        inbox.add(
            lines.filter(pmod(xxhash64("file_name"), lit(num_chunks)) == chunk_index)
        )
        start(inbox.line_stream(), run).awaitTermination()
    return run


def _publish_chunk(records: DataFrame, chunk_dir: str) -> None:
    """Stage a chunk's files and move them into the inbox together so that they form one batch."""
    inbox, _, name = chunk_dir.rpartition("/")
    staging_dir = files.join(f"{inbox}-drafts", name)
    records.write.option("parquet.block.size", INBOX_ROW_GROUP_BYTES).parquet(
        staging_dir
    )
    files.move(records.sparkSession, staging_dir, chunk_dir)


def _compute_arrival_boundaries(records: DataFrame, num_chunks: int) -> list[int]:
    """Return the arrival times that split the records into chunks of roughly equal size."""
    if num_chunks <= 1:
        return []
    quantiles = [index / num_chunks for index in range(1, num_chunks)]
    last_arrivals = (
        records.select(percentile_approx("arrived_ms", quantiles)).first()[0] or []
    )
    return [last_ms + 1 for last_ms in last_arrivals]


def _ranges_from_boundaries(boundaries: list[int]) -> list[TimeRange]:
    """Return contiguous ranges that cover all timestamps, split at the given boundaries."""
    return [
        TimeRange(*bounds)
        for bounds in pairwise(sorted({LONG_MIN, *boundaries, LONG_MAX + 1}))
    ]


def _create_stream_run(spark: SparkSession, work_dir: str) -> StreamConfig:
    checkpoint = files.join(work_dir, "checkpoint")
    return StreamConfig(
        checkpoint, whole_instants=True, state_partitions=get_parallelism(spark)
    )
