"""Record schemas as Spark DDL strings. All timestamps are BIGINT epoch milliseconds in UTC."""

from pyspark.sql import DataFrame, SparkSession

MESSAGE_TEXT_FIELDS = ("dev_id", "s_id", "metric", "v", "unit")
MESSAGE_FIELDS = (*MESSAGE_TEXT_FIELDS, "t")

# JSON message keys, in the same order as MESSAGE_FIELDS.
JSON_KEYS = ("devId", "sId", "metric", "v", "unit", "t")

MESSAGE_SCHEMA = (
    "dev_id string, s_id string, metric string, v string, unit string, t bigint"
)
ARCHIVED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, arrived_ms bigint"
TOPIC_POSITION_SCHEMA = "topic_partition bigint, msg_offset bigint"
TOPIC_RECORD_SCHEMA = f"{TOPIC_POSITION_SCHEMA}, arrived_ms bigint, payload string"
TEXT_LINE_SCHEMA = "file_name string, line_no bigint, line string"
STATS_SCHEMA = (
    "window_start bigint, window_end bigint, open_count bigint, fail_count bigint, "
    "device_amount bigint, open_rate double, fail_rate double"
)
STATS_UPDATE_SCHEMA = f"write_seq bigint, {STATS_SCHEMA}"
REGISTERED_DEVICE_SCHEMA = (
    "dev_id string, site string, model string, firmware string, "
    "commissioned_ms bigint, retired_ms bigint"
)
BACKFILL_REQUEST_SCHEMA = "request_id bigint, start_text string, end_text string"


def column_names(layout: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [column.split()[0] for column in layout.split(",")]


STATS_COLUMNS = tuple(column_names(STATS_SCHEMA))


def create_empty_df(spark: SparkSession, layout: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer propagate the empty relation."""
    return spark.createDataFrame([], layout).limit(0)


def align_to_schema(df: DataFrame, layout: str) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with nulls."""
    padded_df = df.unionByName(
        create_empty_df(df.sparkSession, layout), allowMissingColumns=True
    )
    return padded_df.select(*column_names(layout))
