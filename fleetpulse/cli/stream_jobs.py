"""CLI commands for streaming jobs."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.cli.options import (
    ARCHIVE_OPTION,
    BAD_RECORD_OPTIONS,
    SETTINGS_OPTIONS,
    STATS_OPTION,
    UPLOADS_OPTION,
    CommandGroup,
    require_existing_path,
    key_value_option,
    path_option,
    number,
    mutually_exclusive,
    option,
    get_line_quarantine_table,
    flag_option,
    combine_options,
)
from fleetpulse.sinks.outputs import Sink, archive_table, late_table, payload_quarantine
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.sinks.text import UNEXPORTABLE_SCHEMA
from fleetpulse.sinks.topic import KafkaSink
from fleetpulse.sources.archive import read_archive
from fleetpulse.sources.topic import read_parquet_stream, read_kafka_stream
from fleetpulse.sources.uploads import UploadDir
from fleetpulse.streaming import landing, watermarked
from fleetpulse.streaming.batches import StreamConfig, pin_setting
from fleetpulse.streaming.device_status import StatusTable, start_device_status
from fleetpulse.streaming.fault_readings import (
    PAIR_SCHEMA,
    start_fault_reading_join,
    start_watermarked_fault_reading_join,
)
from fleetpulse.streaming.intake import StreamInput
from fleetpulse.streaming.late_files import start_file_backfill
from fleetpulse.streaming.late_queue import LateQueueResources
from fleetpulse.streaming.live_stats import LiveSinks, repair_stats, start_live_stats
from fleetpulse.streaming.offline_alerts import ALERT_SCHEMA, start_offline_alerts
from fleetpulse.streaming.replay import start_chunked_stream
from fleetpulse.streaming.running_counts import start_running_counts, update_log
from fleetpulse.streaming.two_branch import (
    RATES_SCHEMA,
    BranchOutputs,
    start_two_branch_stats,
)

STREAM_COMMANDS = CommandGroup(
    "stream", "Jobs that follow the topic or the upload folder."
)

_CHECKPOINT_OPTION = path_option(
    "--checkpoint", "the job's progress and state; a restart resumes from it"
)
_TRIGGER_OPTION = number(
    "--trigger-seconds", "keep running at this pace, instead of catching up once"
)
_SOURCE_OPTIONS = combine_options(
    mutually_exclusive(
        path_option(
            "--source",
            "a folder in which Parquet files of records land",
            required=False,
        ),
        option("--topic", "a Kafka topic"),
    ),
    option("--kafka-servers", "the Kafka brokers", default="localhost:9092"),
    option(
        "--starting-offsets", "where a first start reads Kafka from", default="earliest"
    ),
    key_value_option(
        "--kafka-property", "a property of the Kafka clients, such as group.id"
    ),
    number(
        "--batch-size",
        "cut a backlog by arrival time into batches of about so many records",
    ),
    mutually_exclusive(
        flag_option(
            "--whole-instants", "the source never splits an arrival millisecond"
        ),
        flag_option(
            "--unfinished",
            "a catch-up may end within an arrival millisecond: hold that back",
        ),
        required=False,
    ),
    _CHECKPOINT_OPTION,
    _TRIGGER_OPTION,
)
_INGEST_OPTIONS = combine_options(
    _SOURCE_OPTIONS,
    BAD_RECORD_OPTIONS,
    number("--max-ahead-ms", "refuse messages dated this far after arrival"),
)
_LATE_OUTPUT_OPTIONS = mutually_exclusive(
    path_option(
        "--late",
        "the table of heartbeats that missed all their windows",
        required=False,
    ),
    option("--late-topic", "a Kafka topic that takes them instead"),
)
_LATE_FAULT_OPTIONS = mutually_exclusive(
    path_option(
        "--late-faults",
        "the table of late heartbeats that report a fault",
        required=False,
    ),
    option("--late-faults-topic", "a Kafka topic that takes them instead"),
)
_QUARANTINE_OPTION = path_option(
    "--quarantine", "the table that takes unusable and late records"
)
_MISSED_WINDOW_HELP = "the table of heartbeats that missed any window"
_OUTPUT_OPTION = path_option("--output", "the table to write")
_READING_OPTIONS = combine_options(
    option("--metric", "the metric of the readings", default="temp"),
    number("--reach-ms", "how far from a fault a reading may lie", default=30_000),
)


@STREAM_COMMANDS.command(
    "stats",
    _INGEST_OPTIONS,
    STATS_OPTION,
    _LATE_OUTPUT_OPTIONS,
    path_option(
        "--missed", f"{_MISSED_WINDOW_HELP}, for a later repair", required=False
    ),
    path_option(
        "--archive",
        "the archive of all usable messages, for a later repair",
        required=False,
    ),
    flag_option("--print", "also print each finished window"),
    SETTINGS_OPTIONS,
)
def live_stats(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish active and faulty device counts per window; route late heartbeats to a side output."""
    sinks = LiveSinks(
        stats=StatsTable(spark, args.stats),
        late=_build_late_output(spark, args, args.late, args.late_topic),
        missed=late_table(spark, args.missed) if args.missed else None,
        archive=archive_table(spark, args.archive) if args.archive else None,
        console=args.print,
    )
    return _start_decoded_stream(spark, args, start_live_stats, sinks, args.settings)


@STREAM_COMMANDS.command(
    "round-trip",
    _INGEST_OPTIONS,
    STATS_OPTION,
    ARCHIVE_OPTION,
    path_option("--queue", "the folder for the late heartbeats, as text files"),
    path_option("--fault-queue", "the folder for those of them that report a fault"),
    path_option(
        "--unqueueable", "the table of late heartbeats that a line cannot carry"
    ),
    SETTINGS_OPTIONS,
)
def round_trip(spark: SparkSession, args: Namespace) -> None:
    """Process the topic backlog, queue late heartbeats, and recompute the affected windows."""
    if args.trigger_seconds is not None:
        raise ValueError(
            "a round trip catches up once; schedule it instead of giving it a pace"
        )
    resources = LateQueueResources(
        stats=StatsTable(spark, args.stats),
        archive=archive_table(spark, args.archive),
        queue=args.queue,
        fault_queue=args.fault_queue,
        unqueueable=AppendTable(spark, args.unqueueable, UNEXPORTABLE_SCHEMA),
    )
    query = _start_decoded_stream(
        spark, args, start_live_stats, resources.live_outputs(), args.settings
    )
    query.awaitTermination()
    resources.recount_queued(args.settings)


@STREAM_COMMANDS.command(
    "repair",
    _CHECKPOINT_OPTION,
    STATS_OPTION,
    path_option("--missed", _MISSED_WINDOW_HELP),
    ARCHIVE_OPTION,
    SETTINGS_OPTIONS,
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Recompute the windows that a stopped statistics job left undercounted or unpublished."""
    sinks = LiveSinks(
        stats=StatsTable(spark, args.stats),
        missed=late_table(spark, require_existing_path(spark, args.missed)),
        archive=archive_table(spark, require_existing_path(spark, args.archive)),
    )
    repair_stats(
        sinks,
        StreamConfig(require_existing_path(spark, args.checkpoint)),
        args.settings,
    )


@STREAM_COMMANDS.command(
    "late", _INGEST_OPTIONS, _LATE_OUTPUT_OPTIONS, SETTINGS_OPTIONS
)
def late_capture(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write only the heartbeats that arrive after all their windows have closed."""
    sinks = LiveSinks(late=_build_late_output(spark, args, args.late, args.late_topic))
    return _start_decoded_stream(spark, args, start_live_stats, sinks, args.settings)


@STREAM_COMMANDS.command(
    "two-branch",
    _INGEST_OPTIONS,
    _OUTPUT_OPTION,
    _LATE_OUTPUT_OPTIONS,
    _LATE_FAULT_OPTIONS,
    flag_option(
        "--keep-fault-free", "also publish the windows without a faulty device"
    ),
    SETTINGS_OPTIONS,
)
def two_branch(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count active and faulty devices in two branches, each with a late-data sink, and join them."""
    sinks = BranchOutputs(
        rates=AppendTable(spark, args.output, RATES_SCHEMA),
        late_heartbeats=_build_late_output(spark, args, args.late, args.late_topic),
        late_faults=_build_late_output(
            spark, args, args.late_faults, args.late_faults_topic
        ),
    )
    job_args = args.settings, args.keep_fault_free
    return _start_decoded_stream(spark, args, start_two_branch_stats, sinks, *job_args)


@STREAM_COMMANDS.command(
    "watermarked",
    _SOURCE_OPTIONS,
    _QUARANTINE_OPTION,
    STATS_OPTION,
    flag_option("--joined", "count in two joined branches"),
    SETTINGS_OPTIONS,
)
def watermarked_stats(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish statistics using Spark's native watermark and quarantine late records."""
    count_fn = watermarked.joined_counts if args.joined else watermarked.chained_counts
    job_args = args.settings, count_fn, payload_quarantine(spark, args.quarantine)
    stats_table = StatsTable(spark, args.stats)
    return _start_stream(
        spark, args, watermarked.start_watermarked_stats, stats_table, *job_args
    )


@STREAM_COMMANDS.command("archive", _INGEST_OPTIONS, ARCHIVE_OPTION)
def archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write all valid messages to the archive, partitioned by event date."""
    table = archive_table(spark, args.archive)
    return _start_decoded_stream(spark, args, landing.start_archiving, table)


@STREAM_COMMANDS.command("dedup", _INGEST_OPTIONS, _OUTPUT_OPTION)
def deduplicate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write deduplicated messages, regardless of how late the duplicates arrive."""
    table = landing.distinct_message_table(spark, args.output)
    return _start_decoded_stream(spark, args, landing.start_deduplication, table)


@STREAM_COMMANDS.command(
    "running-counts", _INGEST_OPTIONS, _OUTPUT_OPTION, SETTINGS_OPTIONS
)
def running_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Log running counts for each window, with one update per newly seen device."""
    log_table = update_log(spark, args.output)
    return _start_decoded_stream(
        spark, args, start_running_counts, log_table, args.settings
    )


@STREAM_COMMANDS.command("status", _SOURCE_OPTIONS, _OUTPUT_OPTION, SETTINGS_OPTIONS)
def device_status(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of each device's latest heartbeat and fault."""
    table = StatusTable(spark, args.output)
    return _start_stream(spark, args, start_device_status, table, args.settings)


@STREAM_COMMANDS.command(
    "offline-alerts", _INGEST_OPTIONS, _OUTPUT_OPTION, SETTINGS_OPTIONS
)
def offline_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Emit an alert whenever a device has not reported for a full window duration."""
    alerts_table = AppendTable(spark, args.output, ALERT_SCHEMA)
    return _start_decoded_stream(
        spark, args, start_offline_alerts, alerts_table, args.settings
    )


@STREAM_COMMANDS.command(
    "fault-readings",
    _INGEST_OPTIONS,
    _OUTPUT_OPTION,
    _READING_OPTIONS,
    SETTINGS_OPTIONS,
)
def fault_readings(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join each fault to readings from the same device within a time tolerance."""
    pairs_table = AppendTable(spark, args.output, PAIR_SCHEMA)
    job_args = args.settings, args.metric, args.reach_ms
    return _start_decoded_stream(
        spark, args, start_fault_reading_join, pairs_table, *job_args
    )


@STREAM_COMMANDS.command(
    "watermarked-readings",
    _SOURCE_OPTIONS,
    _QUARANTINE_OPTION,
    _OUTPUT_OPTION,
    _READING_OPTIONS,
    SETTINGS_OPTIONS,
)
def watermarked_readings(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join faults to readings using Spark's native watermark and quarantine late records."""
    pairs_table = AppendTable(spark, args.output, PAIR_SCHEMA)
    job_args = (
        args.settings,
        args.metric,
        args.reach_ms,
        payload_quarantine(spark, args.quarantine),
    )
    return _start_stream(
        spark, args, start_watermarked_fault_reading_join, pairs_table, *job_args
    )


@STREAM_COMMANDS.command(
    "late-files",
    UPLOADS_OPTION,
    ARCHIVE_OPTION,
    STATS_OPTION,
    BAD_RECORD_OPTIONS,
    _CHECKPOINT_OPTION,
    _TRIGGER_OPTION,
    SETTINGS_OPTIONS,
)
def late_files(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Recompute the affected windows whenever a new file of late data arrives."""
    return start_file_backfill(
        UploadDir(spark, args.uploads).line_stream(),
        partial(read_archive, spark, args.archive),
        StatsTable(spark, args.stats),
        get_line_quarantine_table(spark, args),
        StreamConfig(args.checkpoint, args.trigger_seconds),
        args.settings,
    )


def _start_stream(
    spark: SparkSession,
    args: Namespace,
    job: Callable,
    sinks: object,
    *job_args: object,
) -> StreamingQuery:
    """Start ``job(records_df, sinks, config, *job_args)`` on the configured source."""

    def start_query(records_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        return job(records_df, sinks, config, *job_args)

    if args.topic:
        properties = dict(args.kafka_property or ())
        source_df = read_kafka_stream(
            spark, args.kafka_servers, args.topic, args.starting_offsets, properties
        )
    else:
        source_df = read_parquet_stream(spark, args.source)
    is_source_complete = args.trigger_seconds is None and not args.unfinished
    config = StreamConfig(
        args.checkpoint, args.trigger_seconds, args.whole_instants or is_source_complete
    )
    pin_setting(
        spark,
        config,
        "batching",
        "a batch size" if args.batch_size else "no batch size",
    )
    if args.batch_size:
        return start_chunked_stream(source_df, config, args.batch_size, start_query)
    return start_query(source_df, config)


def _start_decoded_stream(
    spark: SparkSession,
    args: Namespace,
    job: Callable,
    sinks: object,
    *job_args: object,
) -> StreamingQuery:
    """Like :func:`_start_stream`, but pass the job a :class:`StreamInput` instead of raw records."""
    quarantine_table = (
        payload_quarantine(spark, args.quarantine) if args.quarantine else None
    )

    def start_with_decoding(
        records_df: DataFrame, *remaining_args: object
    ) -> StreamingQuery:
        return job(
            StreamInput(records_df, quarantine_table, args.max_ahead_ms),
            *remaining_args,
        )

    return _start_stream(spark, args, start_with_decoding, sinks, *job_args)


def _build_late_output(
    spark: SparkSession, args: Namespace, table_path: str, topic: str | None
) -> Sink:
    if topic:
        return KafkaSink(args.kafka_servers, topic, dict(args.kafka_property or ()))
    return late_table(spark, table_path)
