"""Tests for payload and line decoding. Inputs are synthetic, and many are deliberately malformed."""

import json
import re
from random import Random

import pytest

from fleetpulse import schemas
from fleetpulse.functions.times import LONG_MAX, LONG_MIN
from fleetpulse.operators import decode
from fleetpulse.schemas import JSON_KEYS
from tests.support.compare import assert_rows
from tests.support.rows import create_df, make_payload

COMPACT_JSON_TEMPLATE = (
    '{"devId":"a","sId":"s0","metric":"alive","v":%s,"unit":"state","t":%s}'
)
SPACED_JSON_TEMPLATE = ' {"unit": "state", "devId": "a", "sId": "s0", "metric": "alive", "v" : %s, "t": %s }\n'
NULL_FIELDS = (None,) * 6


def decode_payloads(spark, payloads):
    return decode.decode_json(
        create_df(spark, "payload string", [(payload,) for payload in payloads])
    )


def reference_decode(payload):
    """Decode a payload with Python's JSON parser, preserving the original text of numbers."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        message = json.loads(
            payload, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        message = None
    if not isinstance(message, dict):
        return (*NULL_FIELDS, "bad_json")
    *text_fields, t = (message.get(key) for key in JSON_KEYS)
    if not (re.fullmatch("[+-]?[0-9]+", str(t)) and LONG_MIN <= int(t) <= LONG_MAX):
        return (*NULL_FIELDS, "bad_time")
    return (
        (*NULL_FIELDS, "no_device")
        if text_fields[0] is None
        else (*text_fields, int(t), None)
    )


@pytest.mark.parametrize("layout", [COMPACT_JSON_TEMPLATE, SPACED_JSON_TEMPLATE])
def test_unquoted_numbers_preserve_original_text(spark, layout):
    numbers = [
        "2",
        "2.0",
        "2.50",
        "-0",
        "1e2",
        "1E+2",
        "0.1000000000000000055",
        "9" * 30,
    ]
    decoded_df = decode_payloads(spark, [layout % (number, 5) for number in numbers])
    assert_rows(decoded_df.select("v", "t"), [(number, 5) for number in numbers])


@pytest.mark.parametrize("layout", [COMPACT_JSON_TEMPLATE, SPACED_JSON_TEMPLATE])
def test_timestamp_must_be_a_signed_64_bit_integer(spark, layout):
    valid_times = {
        '"+7"': 7,
        '"007"': 7,
        "-1": -1,
        str(LONG_MAX): LONG_MAX,
        f'"{LONG_MIN}"': LONG_MIN,
    }
    invalid_times = [
        '""',
        '" 7"',
        '"7\\n"',
        "7.0",
        "7e2",
        '"７"',
        "null",
        "true",
        "[7]",
        str(LONG_MAX + 1),
    ]
    decoded_df = decode_payloads(
        spark, [layout % (1, time) for time in (*valid_times, *invalid_times)]
    )
    assert_rows(
        decoded_df.select("t", "reject_reason"),
        [(t, None) for t in valid_times.values()]
        + [(None, "bad_time")] * len(invalid_times),
    )


def test_payload_must_be_exactly_one_valid_json_object(spark):
    valid = make_payload("a", 1)
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
    ]
    payloads += [
        valid + suffix
        for suffix in ("x", "}", "]", ",", valid, f",{valid}", f",{valid}]")
    ]
    payloads += [
        COMPACT_JSON_TEMPLATE % (value, 1)
        for value in ("NaN", "02", "2.", '"a\tb"', '"\\x"')
    ]
    decoded_df = decode_payloads(spark, payloads)
    assert_rows(
        decoded_df, [(payload, *NULL_FIELDS, "bad_json") for payload in payloads]
    )


def test_fuzzed_payloads_match_reference_decoder(spark):
    rng = Random(3)
    seed_payloads = [
        COMPACT_JSON_TEMPLATE % ("2.50", 17),
        SPACED_JSON_TEMPLATE % ("-1e3", '"17"'),
        make_payload("机组 {1}:", 5, v='say "v":1.50, twice\\'),
        '{"devId":7,"meta":{"t":1.0,"devId":"b"},"\\u0074":"12","v":":5,"}',
        '{"devId":"a","t":12,"":1.0,"\\u0076":2.50}',
    ]
    payloads = [
        *seed_payloads,
        make_payload("a", 1, v="long 😀" * 5000),
        COMPACT_JSON_TEMPLATE % (f'"{"y" * 50_000}"', 1),
    ]
    for payload in rng.choices(seed_payloads, k=4000):
        position = rng.randrange(len(payload))
        replacement = rng.choice(["", *'{}[]":,\\ \t\n0.e-+x😀'])
        payloads.append(
            payload[:position] + replacement + payload[position + rng.randrange(2) :]
        )
    expected = [(payload, *reference_decode(payload)) for payload in payloads]
    assert_rows(decode_payloads(spark, payloads), expected)


def test_lines_are_split_at_every_comma_and_never_trimmed(spark):
    cases = {
        "a,s0,alive,2,u,5": ("a", "s0", "alive", "2", "u", 5, None),
        ",,,,,-5,extra,": ("", "", "", "", "", -5, None),
        '"a, b", 2,v,u,+5': ('"a', ' b"', " 2", "v", "u", 5, None),
        "": (*NULL_FIELDS, "too_few_fields"),
        "a;s0;alive;2;u;5": (*NULL_FIELDS, "too_few_fields"),
        "a,s0,alive,2,u,": (*NULL_FIELDS, "bad_time"),
        "a,s0,alive,2,u,5 ": (*NULL_FIELDS, "bad_time"),
        "devId,sId,metric,v,unit,t": (*NULL_FIELDS, "bad_time"),
    }
    decoded_df = decode.decode_lines(
        create_df(spark, "line string", [(line,) for line in cases])
    )
    assert_rows(decoded_df, [(line, *fields) for line, fields in cases.items()])


def test_strict_validation_error_identifies_bad_record(spark):
    lines_df = create_df(
        spark, schemas.TEXT_LINE_SCHEMA, [("f", 1, "a,s,m,v,u,1"), ("f", 2, "a,s")]
    )
    decode.require_all_valid(decode.decode_lines(lines_df.filter("line_no = 1")))
    with pytest.raises(decode.BadRecordError, match="'line_no': 2.*too_few_fields"):
        decode.require_all_valid(decode.decode_lines(lines_df))


@pytest.mark.parametrize("mark", ["1", '""', "null"])
def test_payload_with_forged_end_marker_is_rejected(spark, mark):
    forged_payload = f'{{"devId":"a","t":"1"}},{{"end_of_payload":{mark}}}]}} junk'
    decoded_df = decode.decode_json(
        create_df(spark, "payload string", [(forged_payload,)])
    )
    assert decoded_df.first().reject_reason == "bad_json"
