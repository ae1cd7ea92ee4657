"""Decode JSON payloads and comma-separated lines into the six message fields.

Both decoders preserve all input rows and columns, and add the message fields and ``reject_reason``.
Rejected rows have a non-null reason and null message fields. Streaming DataFrames are supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl,
    regexp_replace,
    sha2,
    split,
    struct,
    when,
)

from fleetpulse.functions.numbers import parse_strict_long
from fleetpulse.schemas import JSON_KEYS, MESSAGE_FIELDS

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# The format most devices send: six keys in order, no whitespace between tokens, and no escapes or
# commas in values.
_STRING_PATTERN = r'"([^",\\\x00-\x1f]*+)"'
_STRING_OR_NUMBER_PATTERN = f"(?:{_STRING_PATTERN}|({_NUMBER_PATTERN}))"
_FAST_PATH_PATTERN = (
    rf'\A\{{"devId":{_STRING_PATTERN},"sId":{_STRING_PATTERN},"metric":{_STRING_PATTERN},'
    rf'"v":{_STRING_OR_NUMBER_PATTERN},"unit":{_STRING_PATTERN},"t":{_STRING_OR_NUMBER_PATTERN}\}}\z'
)
_FAST_PATH_REPLACEMENT = "$1,$2,$3,$4$5,$6,$7$8"

# Matches an unquoted number after a key. A quote after a word character can only close a string.
_UNQUOTED_NUMBER_PATTERN = rf'("(?<=\w")\s*+:\s*+)({_NUMBER_PATTERN})(?=\s*+[,}}])'
_SENTINEL_KEY = "end_of_payload"
_ELEMENT_SCHEMA = ", ".join(f"{key} string" for key in (*JSON_KEYS, _SENTINEL_KEY))
_ENVELOPE_SCHEMA = f"elements array<struct<{_ELEMENT_SCHEMA}>>, damaged string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


class BadRecordError(ValueError):
    """Raised when a record cannot be decoded and the run does not allow bad records."""


def decode_json(records: DataFrame) -> DataFrame:
    """Decode ``payload``; reject reasons are ``bad_json``, ``bad_time`` and ``no_device``.

    A regex fast path extracts the values from payloads in the common format, halving the cost of
    decoding a topic. Other payloads fall back to the JSON parser. Unquoted numbers keep their
    original text.
    """
    needs_json_parser = col("plain") == col("payload")
    parsed = (
        records.withColumn(
            "plain",
            regexp_replace("payload", _FAST_PATH_PATTERN, _FAST_PATH_REPLACEMENT),
        )
        .withColumn(
            "frame", _parse_with_sentinel(when(needs_json_parser, col("payload")))
        )
        .withColumn("parts", when(isnull("frame"), split("plain", ",")))
    )
    message = get("frame.elements", 0)
    sentinel = get("frame.elements", 1)[_SENTINEL_KEY]
    sentinel_matches = sentinel.isNotNull() & (
        sentinel == _sentinel_value(col("payload"))
    )
    is_single_object = isnull("frame.damaged") & message.isNotNull() & sentinel_matches
    parse_error = when(isnull("parts") & ~is_single_object, "bad_json")
    fields = [
        nvl(get("parts", index), message[key]) for index, key in enumerate(JSON_KEYS)
    ]
    return _with_message_columns(parsed, records.columns, fields, parse_error)


def _parse_with_sentinel(payload: Column) -> Column:
    """Parse the payload as the first element of a JSON array, followed by a sentinel.

    Spark's parser ignores trailing content after the first value, so the sentinel is needed to
    verify that the payload is exactly one complete object. The parser also reformats numbers,
    so they are quoted before parsing.
    """
    quoted = regexp_replace(payload, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    suffix = lit(f',{{"{_SENTINEL_KEY}":"'), _sentinel_value(payload), lit('"}]}')
    return from_json(
        concat(lit('{"elements":['), quoted, *suffix),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def _sentinel_value(payload: Column) -> Column:
    """Return the payload's SHA-256 digest, a value the payload itself cannot contain."""
    return sha2(payload, 256)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode ``line``; reject reasons are ``too_few_fields`` and ``bad_time``.

    Quoting is not supported, whitespace is not trimmed, and fields after the sixth are ignored.
    """
    num_fields = len(MESSAGE_FIELDS)
    parsed = lines.withColumn("parts", split("line", ",", num_fields + 1))
    fields = [get("parts", index) for index in range(num_fields)]
    parse_error = when(fields[-1].isNull(), "too_few_fields")
    return _with_message_columns(parsed, lines.columns, fields, parse_error)


def _with_message_columns(
    parsed: DataFrame,
    input_cols: Sequence[str],
    fields: Sequence[Column],
    parse_error: Column,
) -> DataFrame:
    """Select ``input_cols``, the message fields built from six strings, and ``reject_reason``."""
    *string_fields, raw_time = fields
    reason = coalesce(
        parse_error,
        when(isnull("parsed_t"), "bad_time").when(
            string_fields[0].isNull(), "no_device"
        ),
    )
    validated = parsed.withColumn("parsed_t", parse_strict_long(raw_time)).withColumn(
        "reject_reason", reason
    )
    is_valid = isnull("reject_reason")
    values = zip(MESSAGE_FIELDS, (*string_fields, col("parsed_t")), strict=True)
    message = struct(
        *(when(is_valid, v).alias(name) for name, v in values), "reject_reason"
    )
    # The generator blocks predicate pushdown, so filtering on a field cannot repeat the parsing.
    return validated.select(*input_cols, inline(array(message)))


def get_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid messages without their raw text."""
    return decoded.filter("reject_reason IS NULL").drop(
        "reject_reason", "payload", "line"
    )


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the rejected records with their original columns and ``reject_reason``."""
    return decoded.filter("reject_reason IS NOT NULL").drop(*MESSAGE_FIELDS)


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``payload`` to null for valid records to reduce storage."""
    return decoded.withColumn(
        "payload", when(isnotnull("reject_reason"), col("payload"))
    )


def require_all_valid(decoded: DataFrame) -> None:
    """Raise :class:`BadRecordError` with a sample record if any record was rejected."""
    bad_record = get_rejected_records(decoded).drop("payload", "line").first()
    if bad_record is not None:
        raise BadRecordError(f"unusable record: {bad_record.asDict()}")
