"""Encode and decode bar messages: UTF-8 JSON objects with a timestamp and OHLCV values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    is_valid_utf8,
    lit,
    md5,
    regexp_replace,
    split,
    struct,
    to_json,
    when,
)

from tickloom.functions.numbers import is_finite, round_to_float32, int32_or_null
from tickloom.functions.times import format_wire_time, parse_wire_time
from tickloom.operators.skew import repartition_small_scan
from tickloom.schemas import BAR_VALUES, PRICES, STRING, VALUE_FIELDS, schema
from tickloom.session import default_symbol

PAYLOAD_SCHEMA = schema(timestamp=STRING, **VALUE_FIELDS)

_RAW_FIELDS_SCHEMA = schema(**dict.fromkeys(PAYLOAD_SCHEMA.names, STRING))
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+"
_PRODUCER_PAYLOAD_PATTERN = (
    r'\A\{"timestamp": ?+"[-+: 0-9]*+"'
    + "".join(f', ?+"{name}": ?+{_NUMBER_PATTERN}' for name in BAR_VALUES)
    + r"\}\z"
)


def encode_bars(
    bars: DataFrame, msg_id_col: str, sent_at_col: str, *extra_cols: str
) -> DataFrame:
    """Serialize complete bars as messages keyed by symbol, without losing precision."""
    record = struct(format_wire_time("ts").alias("timestamp"), *BAR_VALUES)
    return bars.select(
        col(msg_id_col).alias("msg_id"),
        "symbol",
        col(sent_at_col).alias("received_at"),
        to_json(record).cast("binary").alias("payload"),
        *extra_cols,
    )


def inspect_encoded_messages(messages: DataFrame) -> DataFrame:
    """Cast payloads from `encode_bars` to strings and add their fields at full precision."""
    return (
        messages.withColumn("payload", col("payload").cast("string"))
        .withColumn("ts_text", split("payload", '"', limit=5)[3])
        .withColumn("_values", from_json("payload", schema(**VALUE_FIELDS)))
        .select(*messages.columns, "ts_text", "_values.*")
    )


def is_live() -> Column:
    """Match live messages, whose IDs follow arrival order. Replayed history has negative IDs."""
    return col("msg_id") >= 0


def with_default_symbol(messages: DataFrame) -> DataFrame:
    """Fill null message keys with the session's default symbol."""
    return messages.fillna({"symbol": default_symbol(messages.sparkSession)})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode `payload` into `is_object`, `ts_text`, `ts` and the OHLCV values used for scoring.

    Each field is decoded independently and is null if missing or invalid. Prices are rounded to
    32-bit floats, the volume must be a 32-bit integer literal, and quoted numbers are invalid.
    A message without a key gets the default symbol. Malformed payloads never raise an error.
    """
    text = col("payload").cast("string")
    fields = when(col("_plain"), _split_fields()).otherwise(_parsed_fields())
    prices = [
        round_to_float32(f"try_cast(_fields.{name} AS DOUBLE)").alias(name)
        for name in PRICES
    ]
    decoded = struct(
        expr("_fields IS NOT NULL AS is_object"),
        expr("_fields.timestamp AS ts_text"),
        parse_wire_time("_fields.timestamp").alias("ts"),
        *prices,
        int32_or_null("_fields.volume").alias("volume"),
    )
    return (
        with_default_symbol(repartition_small_scan(messages, "msg_id"))
        .withColumn("_plain", text.rlike(_PRODUCER_PAYLOAD_PATTERN))
        .withColumn("_seal", when(~col("_plain") & is_valid_utf8(text), md5("payload")))
        .withColumn("_parsed", when(col("_seal").isNotNull(), _parse_json_strict(text)))
        .withColumn("_parts", when(col("_plain"), split(text, ",")))
        .withColumn("_fields", fields)
        # The generator blocks predicate pushdown, so each payload is decoded only once.
        .select(*messages.columns, inline(array(decoded)))
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add a rejection `reason`, which is null if the message can be scored."""
    reason = (
        when(expr("coalesce(length(payload), 0) = 0"), "empty")
        .when(expr("NOT is_object"), "not_object")
        .when(expr("ts IS NULL"), "bad_timestamp")
        .when(~is_finite(*PRICES), "bad_price")
        .when(expr("volume IS NULL"), "bad_volume")
    )
    return decode_messages(messages).withColumn("reason", reason)


def extract_valid_bars(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode messages and return the bars that can be scored, each with its `msg_id`."""
    valid = (
        decode_messages(messages)
        .filter("ts IS NOT NULL")
        .filter(is_finite(*BAR_VALUES))
    )
    return valid.select("msg_id", "symbol", "ts", *BAR_VALUES, *extra_cols)


def _split_fields() -> Column:
    """Extract raw fields without a JSON parser (fast path for the producer's exact layout)."""
    timestamp = (
        """substring_index(substring_index(_parts[0], '"', -2), '"', 1) AS timestamp"""
    )
    prices = [
        f"substring_index(_parts[{i}], ':', -1) AS {p}" for i, p in enumerate(PRICES, 1)
    ]
    volume = "substring_index(substring_index(_parts[5], ':', -1), '}', 1) AS volume"
    return expr(f"struct({timestamp}, {', '.join(prices)}, {volume})")


def _parse_json_strict(text: Column) -> Column:
    """Parse a payload in any other layout, working around three lenient `from_json` behaviors.

    - It ignores text after the first value. The payload is wrapped in an array between two
      sentinels holding its digest, which are both in position only if it is exactly one value.
    - It does not distinguish "1.5" from 1.5 in a string field, so string values get a '~' prefix.
    - It accepts extra spellings of infinity, so these are invalidated before parsing.
    """
    sanitized = regexp_replace(text, r"\+I|INF", "?")
    prefixed = regexp_replace(sanitized, r'\w"\s*:\s*"', "$0~")
    sentinel = concat(lit('{"timestamp":"'), col("_seal"), lit('"}'))
    wrapped = concat(
        lit('{"items":['), concat_ws(",", sentinel, prefixed, sentinel), lit("]}")
    )
    return from_json(
        wrapped,
        f"items ARRAY<{_RAW_FIELDS_SCHEMA.simpleString()}>, corrupt STRING",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"},
    )


def _parsed_fields() -> Column:
    """Return the raw fields from `_parse_json_strict`, or null unless the payload is one object."""
    # The parser returns bare NaN and Infinity wrapped in quotes.
    values = ", ".join(
        f"""btrim(get(_parsed.items, 1).{v}, '"') AS {v}""" for v in BAR_VALUES
    )
    return expr(f"""CASE WHEN _parsed.corrupt IS NULL
                  AND size(_parsed.items) = 3
                  AND get(_parsed.items, 0).timestamp = _seal
                  AND get(_parsed.items, 2).timestamp = _seal
                  AND get(_parsed.items, 1) IS NOT NULL
            THEN struct(
                nullif(regexp_extract(get(_parsed.items, 1).timestamp, '(?s)^~(.*)'), '')
                    AS timestamp,
                {values}
            ) END""")
