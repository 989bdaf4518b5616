"""Small synthetic tables that cover edge cases and data quality problems.

The data is skewed: one symbol has about half of the rows, and one of its bars is heavily
duplicated. Timestamps cross UTC midnight and a DST transition. Values can be missing, infinite,
zero or constant, and some symbols differ only in case or whitespace. The corrupt payloads and chat
turns are also synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

from tests.support import INF, NAN, wire_time
from tickloom.schemas import PRICES

HOT_SYMBOL = "ZQX1"
BARS_PER_SYMBOL = {
    HOT_SYMBOL: 420,
    "B": 110,
    "b": 3,
    "B ": 1,
    "C.EA": 70,
    "FLAT": 60,
    "SAME": 70,
    "": 8,
}
SESSION_STARTS = [
    datetime(2023, 11, 20, 15, 0, tzinfo=UTC),
    datetime(2025, 10, 31, 23, 40, tzinfo=UTC),
    datetime(2025, 11, 2, 5, 45, tzinfo=UTC),
    datetime(2025, 11, 3, 14, 30, tzinfo=UTC),
]
OFFSETS = [timezone(timedelta(minutes=minutes)) for minutes in (0, -240, -300, 330)]
BAD_TIMES = [
    None,
    "",
    "NaT",
    "2025-02-30 10:00:00+00:00",
    "2025-11-03 10:00:00",
    "3/11/2025",
]
BAD_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b"[]",
    b'{"ping": 1}',
    b'{"timestamp": "2025-11',
    b"7",
]
QUESTIONS = [
    None,
    "",
    " ",
    "QUIT",
    "exit ",
    "What is the  highest close?",
    "what is the highest close?",
    "average volume per day",
    "ÜBER\tall",
]
TABLE_QUESTIONS = [
    " Show\feverything\v",
    "show everything",
    "show everything now",
    "show the top 7 bars by volume",
    "show the top 007 bars by volume",
    "show the top 0 bars by volume",
    "show the top 3 bars by predicted price",
    "show the top 1001 bars by low",
    f"show the top {10**30} bars by close",
    'how far is the "forecast" from volume for B',
    'how far is the "forecast" from close for zqx1',
    'how far is the "forecast" from high for low',
    "moving average close over 1 bars",
    "moving average close over 20 bars",
    "MOVING average close over 20 bars 📉",
    "moving average volume over 3 bars",
    "moving highest predicted price over 3 bars",
    "moving lowest open over 333 bars",
    f"moving highest high over {10**30} bars",
    "moving lowest open over 0 bars",
]
REPLIES = [
    None,
    "",
    "[]",
    "[{'$match': {'close': {'$gt': '$open'}}}, {'$match' : {'a': '$open'}}]",
    '```python\n[{"$out": "copy"}],\n```',
    "Sure:\n[{'$project': {'x': ['$quote.last', '$close']}}]",
    "[\"'$limit': 1\", 5]",
]


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    bars = [
        bar
        for symbol, n in BARS_PER_SYMBOL.items()
        for bar in _random_walk_bars(rng, symbol, n)
    ]
    return {
        "bar_history": _assign_ids(
            rng,
            "bar_id",
            [_make_history_row(rng, b) for b in _make_bar_versions(rng, bars)],
        ),
        "predictions": _assign_ids(
            rng,
            "pred_id",
            [_make_prediction_row(rng, b) for b in _make_bar_versions(rng, bars)],
        ),
        "bar_messages": _make_messages(rng, _make_bar_versions(rng, bars)),
        "ticks": _make_ticks(rng, bars),
        "vendor_polls": _make_polls(rng, bars),
        "saved_models": _make_models(rng, bars),
        "alert_rules": _rules(rng, bars),
        "chat_log": _make_chat_entries(rng),
    }


def _random_walk_bars(rng: random.Random, symbol: str, n_bars: int) -> list[dict]:
    bars, close = [], rng.uniform(4, 300)
    for i in range(n_bars):
        start = SESSION_STARTS[len(SESSION_STARTS) * i // n_bars]
        step = timedelta(minutes=rng.choice([1, 1, 1, 1, 1, 2, 5, 17]))
        ts = max(start, bars[-1]["ts"] + step) if bars else start
        open_price = round(close * rng.gauss(1, 0.0005), 2)
        close = 25.1 if symbol == "FLAT" else round(open_price * rng.gauss(1, 0.002), 2)
        high = round(max(open_price, close) + rng.random() / 10, 2)
        low = round(min(open_price, close) - rng.random() / 10, 2)
        prices = (
            [close] * 4
            if symbol in ("FLAT", "SAME")
            else [open_price, high, low, close]
        )
        volume = rng.choice([0, 500, 10_000, rng.randrange(10**6)])
        bars.append(
            {"symbol": symbol, "ts": ts, **dict(zip(PRICES, prices)), "volume": volume}
        )
    return bars


def _corrupt_bar(rng: random.Random, bar: dict) -> dict:
    if rng.random() < 0.9:
        return bar
    if bar["symbol"] in ("FLAT", "SAME"):
        return bar | {"close": rng.choice([None, NAN])}
    if rng.random() < 0.3:
        return bar | {"volume": rng.choice([None, -1, 2**31])}
    return bar | {
        rng.choice(PRICES): rng.choice([None, NAN, INF, -INF, 0.0, bar["close"] + 1])
    }


def _make_bar_versions(rng: random.Random, bars: list[dict]) -> list[dict]:
    copies = [
        bar for bar in bars for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3]))
    ]
    latest_hot_bar = bars[BARS_PER_SYMBOL[HOT_SYMBOL] - 1]
    return [
        _corrupt_bar(rng, bar) for bar in copies + [bars[200], latest_hot_bar] * 150
    ]


def _assign_ids(rng: random.Random, id_column: str, rows: list[dict]) -> list[dict]:
    ids = rng.sample(range(10**12), len(rows))
    return [{id_column: row_id, **row} for row_id, row in zip(ids, rows)]


def _make_history_row(rng: random.Random, bar: dict) -> dict:
    return (
        bar | {"ts": bar["ts"] + timedelta(seconds=20.5)}
        if rng.random() < 0.03
        else bar
    )


def _make_timestamp_text(rng: random.Random, bar: dict) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(BAD_TIMES)
    return wire_time(bar["ts"].astimezone(rng.choice(OFFSETS)))


def _make_prediction_row(rng: random.Random, bar: dict) -> dict:
    close = bar["close"] or 0.0
    candidates = [
        None,
        NAN,
        INF,
        close,
        *[close + rng.gauss(0, 0.2) for _ in range(12)],
    ]
    return bar | {
        "ts_text": _make_timestamp_text(rng, bar),
        "predicted_price": rng.choice(candidates),
    }


def _make_messages(rng: random.Random, bars: list[dict]) -> list[dict]:
    messages = []
    for bar in bars:
        fields = {
            "timestamp": _make_timestamp_text(rng, bar),
            **{n: bar[n] for n in (*PRICES, "volume")},
        }
        fields |= rng.choice(
            [{}] * 20 + [{"volume": 5.0}, {"low": "1.5"}, {"meta": {"close": 0}}]
        )
        payload = json.dumps(fields, sort_keys=rng.random() < 0.1).encode()
        messages.append(
            {
                "symbol": (
                    None
                    if bar["symbol"] == HOT_SYMBOL and rng.random() < 0.2
                    else bar["symbol"]
                ),
                "received_at": bar["ts"]
                + timedelta(seconds=rng.choice([-0.0005, 60, 60, 9000])),
                "payload": rng.choice(BAD_PAYLOADS) if rng.random() < 0.04 else payload,
            }
        )
    messages.sort(key=lambda message: message["received_at"])
    return [{"msg_id": 7 * i, **message} for i, message in enumerate(messages)]


def _make_ticks(rng: random.Random, bars: list[dict]) -> list[dict]:
    ticks = []
    for bar in bars * 2 + [bars[200]] * 700:
        ts = bar["ts"] + timedelta(
            seconds=rng.choice([0, 30, 59.999999, rng.uniform(0, 59)])
        )
        delay = timedelta(
            seconds=rng.choice([-120, 0, 1, 1, 1, 590, 600, 600.000001, 9000])
        )
        ticks.append(
            {
                "symbol": bar["symbol"],
                "ts": ts,
                "received_at": ts + delay,
                "price": rng.choice(
                    [None, NAN, INF, 0.0, -1.0, *[bar[n] for n in PRICES] * 12]
                ),
                "size": rng.choice([None, 0, -5, 2**32, *range(1, 40)]),
            }
        )
    ticks = _assign_ids(rng, "tick_id", ticks)
    return ticks + rng.choices(ticks, k=100)


def _make_polls(rng: random.Random, bars: list[dict]) -> list[dict]:
    polls = []
    for poll_id in range(150):
        last = rng.randrange(len(bars))
        response = [
            _make_history_row(rng, _corrupt_bar(rng, bar))
            for bar in bars[max(last - 9, 0) : last + 1]
        ]
        revised = [*response, response[-1] | {"volume": 7}]
        polls.append(
            {
                "poll_id": poll_id,
                "symbol": bars[last]["symbol"],
                "polled_at": bars[last]["ts"] + timedelta(seconds=30),
                "bars": rng.choice(
                    [None, [], [*response, None], revised, *[response] * 8]
                ),
            }
        )
    return polls


def _make_models(rng: random.Random, bars: list[dict]) -> list[dict]:
    models = [
        {
            "symbol": symbol,
            "saved_at": rng.choice(bars[150:300:30])["ts"],
            "intercept": rng.random(),
            **{f"w_{name}": rng.gauss(0.25, 0.002) for name in PRICES},
            "w_volume": rng.gauss(0, 1e-9),
            "n_train": 30,
        }
        for symbol in [HOT_SYMBOL] * 12 + ["B", "B", "FLAT", "SAME", "UNLISTED"]
    ]
    return _assign_ids(rng, "model_id", models)


def _rules(rng: random.Random, bars: list[dict]) -> list[dict]:
    rules = []
    for bar in rng.choices(bars, k=300):
        start = bar["ts"] - timedelta(minutes=rng.choice([0, 0.5, 7, 200, 5000]))
        duration = rng.choice([None, -5, 0, 7, 90, 3000])
        rules.append(
            {
                "symbol": bar["symbol"],
                "side": rng.choice(
                    ["above", "below"] * 4 + [" Above ", "BELOW", "cross", None]
                ),
                "threshold": rng.choice(
                    [None, NAN, -INF, *[bar[name] for name in PRICES] * 5]
                ),
                "valid_from": start,
                "valid_to": (
                    None if duration is None else start + timedelta(minutes=duration)
                ),
            }
        )
    return _assign_ids(rng, "rule_id", rules)


def _make_chat_entries(rng: random.Random) -> list[dict]:
    entries = []
    for entry_id in range(400):
        role = rng.choice(
            ["user", "user", "user", "llm", "llm", "llm", "error", "User"]
        )
        entries.append(
            {
                "entry_id": entry_id,
                "session_id": rng.choice([1, rng.randrange(2, 30)]),
                "agent": rng.choice(["web", "web", "terminal", "terminal", "batch"]),
                "logged_at": SESSION_STARTS[-1]
                + timedelta(seconds=entry_id + rng.uniform(-3, 3)),
                "role": role,
                "content": rng.choice(QUESTIONS if role == "user" else REPLIES),
            }
        )
    turn = {
        "session_id": 99,
        "agent": "web",
        "role": "user",
        "logged_at": SESSION_STARTS[-1],
    }
    questions = enumerate(TABLE_QUESTIONS, start=len(entries))
    return entries + [
        {"entry_id": entry_id, "content": text, **turn} for entry_id, text in questions
    ]
