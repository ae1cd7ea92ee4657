"""Helpers for building small test tables from tuples."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetpulse import schemas
from fleetpulse.settings import parse_clock_text

T0 = parse_clock_text("2025-03-04 02:00:00")
MINUTE_MS = 60_000

TABLE_SCHEMAS = {
    "device_messages": schemas.ARCHIVED_MESSAGE_SCHEMA,
    "topic_messages": schemas.TOPIC_RECORD_SCHEMA,
    "late_lines": schemas.TEXT_LINE_SCHEMA,
    "window_stats": schemas.STATS_SCHEMA,
    "stats_updates": schemas.STATS_UPDATE_SCHEMA,
    "backfill_requests": schemas.BACKFILL_REQUEST_SCHEMA,
    "devices": schemas.REGISTERED_DEVICE_SCHEMA,
}
_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "double": "float64",
    "boolean": "bool",
}


def create_arrow_table(layout, rows):
    columns = [column.split() for column in layout.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, layout, rows):
    return spark.createDataFrame(create_arrow_table(layout, rows))


def write_rows(path, layout, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(layout, rows), path)
    return str(path)


def write_data_folder(data_dir, **tables):
    """Write the given tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def write_upload(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")


def make_message(dev_id, t, v="1", metric="alive", arrived_ms=None, unit="state"):
    """Build an archived message row, by default a healthy heartbeat with no arrival delay."""
    return (dev_id, "s0", metric, v, unit, t, t if arrived_ms is None else arrived_ms)


def archive(spark, messages):
    return create_df(spark, schemas.ARCHIVED_MESSAGE_SCHEMA, messages)


def make_payload(dev_id, t, v="1", metric="alive"):
    fields = (dev_id, "s0", metric, v, "state", str(t))
    return json.dumps(
        dict(zip(schemas.JSON_KEYS, fields, strict=True)), separators=(",", ":")
    )


def line(dev_id, t, v="1", metric="alive"):
    return f"{dev_id},s0,{metric},{v},state,{t}"


def make_stats_row(window_start, open_count, fail_count):
    return (
        window_start,
        window_start + 3 * MINUTE_MS,
        open_count,
        fail_count,
        2000,
        open_count / 2000,
        fail_count / open_count,
    )
