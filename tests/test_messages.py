"""Tests for the message wire format. All payloads are synthetic; many are deliberately malformed."""

import json
import random
import re
from datetime import datetime

import hypothesis
import numpy as np
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_message,
    settings,
    to_sorted_tuples,
)
from tickloom import session
from tickloom.operators.messages import validate_messages, decode_messages, encode_bars
from tickloom.schemas import BAR_VALUES, PRICES
from tickloom.sources.tables import BAR_HISTORY, BAR_MESSAGES

WIRE_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-](0\d|1[0-7]):[0-5]\d"
VALID_PAYLOAD = (
    '{"timestamp": "2025-11-05 09:52:00-05:00", '
    '"open": 46.94, "high": 47, "low": -46.8, "close": 230.12, "volume": 1550}'
)
EDGE_CASE_VALUES = """
    null true "1.5" "5" "NaN" "Infinity" NaN Infinity -Infinity +Infinity +INF -INF nan 1e39 1e400
    1e2 5.0 -0 01 1. .5 +1 1d 0x1 2147483647 2147483648 -2147483648 99999999999999999999999 "" [1]
    {"volume":7} "\\"NaN\\"" "2025-11-05"
""".split()
EDGE_CASE_PAYLOADS = [
    *[
        "",
        " ",
        "{}",
        "[]",
        "null",
        "5",
        '"text"',
        f"[{VALID_PAYLOAD}]",
        f"\ufeff{VALID_PAYLOAD}",
        f" \n{VALID_PAYLOAD}\r\n",
    ],
    *[
        VALID_PAYLOAD + suffix
        for suffix in (
            " x",
            "}",
            "]",
            ",",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
            "]}",
            '],"x":[{}',
        )
    ],
    '{}],"items":[{},' + VALID_PAYLOAD,
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("close", "Close"),
    VALID_PAYLOAD.replace("close", "clos\\u0065"),
    VALID_PAYLOAD.replace('"close": 230.12', '"clos\\u0065" : "230.12"'),
    VALID_PAYLOAD.replace("}", ', "corrupt": "a\\": ", "note": "+INF"}'),
    VALID_PAYLOAD.replace("11-05", "02-30"),
    VALID_PAYLOAD.replace("-05:00", ""),
    VALID_PAYLOAD.replace("-05:00", "Z"),
    VALID_PAYLOAD.replace("-05:00", "-05:00\\n"),
    VALID_PAYLOAD.replace("05 09", "05T09"),
]


def decode_in_python(payload):
    try:
        fields = json.loads(payload.decode())
    except ValueError:
        fields = None
    decoded = {
        "is_object": isinstance(fields, dict),
        **dict.fromkeys(("ts", *BAR_VALUES)),
    }
    for name, value in fields.items() if decoded["is_object"] else ():
        if name in PRICES and type(value) in (int, float):
            with np.errstate(over="ignore"):
                decoded[name] = float(np.float32(value))
        elif name == "volume" and type(value) is int and -(2**31) <= value < 2**31:
            decoded[name] = value
        elif name == "timestamp":
            decoded["ts"] = parse_time_in_python(value)
    return decoded


def parse_time_in_python(value):
    try:
        return (
            datetime.fromisoformat(value)
            if re.fullmatch(WIRE_TIME_PATTERN, value)
            else None
        )
    except (TypeError, ValueError):
        return None


def make_messages_df(spark, payloads):
    rows = [
        make_message(i, 0) | {"payload": payload} for i, payload in enumerate(payloads)
    ]
    return make_df(spark, BAR_MESSAGES, rows).repartition(4)


def assert_decodes_like_python(spark, payloads):
    decoded_df = decode_messages(make_messages_df(spark, payloads))
    expected = [
        {"payload": payload, **decode_in_python(payload)} for payload in payloads
    ]
    assert_same_rows(
        decoded_df.select("payload", "is_object", "ts", *BAR_VALUES), expected
    )


def test_decoding_edge_case_payloads_matches_strict_json_parser(spark):
    texts = [VALID_PAYLOAD, *EDGE_CASE_PAYLOADS]
    for value in EDGE_CASE_VALUES:
        texts += [
            VALID_PAYLOAD.replace("230.12", value),
            VALID_PAYLOAD.replace("1550", value),
        ]
        for name in ("timestamp", "close", "volume"):
            texts += [
                f'{{"{name}": {value}, {VALID_PAYLOAD[1:]}',
                f'{VALID_PAYLOAD[:-1]}, "{name}": {value}}}',
            ]
    invalid_utf8 = VALID_PAYLOAD.encode().replace(b"}", b', "note": "\xff"}')
    assert_decodes_like_python(
        spark, [*[text.encode() for text in texts], invalid_utf8]
    )


def test_decoding_fuzzed_payloads_matches_strict_json_parser(spark):
    rng = random.Random(3)
    nested = VALID_PAYLOAD.replace("46.94", '[1, {"low": "x"}]').replace(
        "1550", '1550, "a": {"b": [2]}'
    )
    payloads = set()
    for _ in range(20_000):
        mutated = bytearray(rng.choice([VALID_PAYLOAD, nested]).encode())
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(mutated))
            replacement = rng.choices(
                b'{}[]",:.\\ \n\x00-+e07~\xc3', k=rng.randint(0, 2)
            )
            mutated[start : start + rng.randint(0, 2)] = replacement
        payloads.add(bytes(mutated))
    assert_decodes_like_python(spark, list(payloads))


def test_validation_reports_first_matching_rejection_reason(spark):
    cases = [
        (VALID_PAYLOAD, None),
        ("", "empty"),
        (" ", "not_object"),
        ("{}", "bad_timestamp"),
        (VALID_PAYLOAD.replace("230.12", "1e39").replace("1550", "5.0"), "bad_price"),
        (VALID_PAYLOAD.replace("1550", "3000000000"), "bad_volume"),
    ]
    validated_df = validate_messages(
        make_messages_df(spark, [text.encode() for text, _ in cases])
    )
    assert to_sorted_tuples(validated_df, "msg_id", "reason") == list(
        enumerate(reason for _, reason in cases)
    )


def test_default_symbol_is_configurable(spark):
    messages = make_df(
        spark,
        BAR_MESSAGES,
        [make_message(1, 0, symbol=None), make_message(2, 0, symbol="b ")],
    )
    with settings(spark, {session.DEFAULT_SYMBOL_CONF: "MAIN"}):
        assert to_sorted_tuples(decode_messages(messages), "symbol") == [
            ("MAIN",),
            ("b ",),
        ]


FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
BAR_STRATEGY = st.fixed_dictionaries(
    {
        "ts": st.integers(-2 * 10**15, 10**15).map(
            lambda micros: at(microseconds=micros)
        ),
        **dict.fromkeys(PRICES, FINITE_FLOATS),
        "volume": st.integers(-(2**63), 2**63 - 1),
    }
)


@hypothesis.settings(max_examples=10, deadline=None, database=None, derandomize=True)
@hypothesis.given(st.lists(BAR_STRATEGY, min_size=10, max_size=30))
def test_encoding_is_lossless_except_for_fractional_seconds(spark, bars):
    history = make_df(
        spark, BAR_HISTORY, [{"bar_id": i, **bar} for i, bar in enumerate(bars)]
    )
    for msg_id, payload in to_sorted_tuples(
        encode_bars(history, "bar_id", "ts"), "msg_id", "payload"
    ):
        bar = bars[msg_id]
        timestamp_field = ("timestamp", bar["ts"].strftime("%Y-%m-%d %H:%M:%S+00:00"))
        assert list(json.loads(payload).items()) == [
            timestamp_field,
            *[(n, bar[n]) for n in BAR_VALUES],
        ]
