"""Column groups and data type aliases shared across table schemas."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

BAR_KEY = ("symbol", "ts")
# Feeds arrive roughly in time order, so sorting by timestamp first is cheaper.
BAR_KEY_BY_TIME = ("ts", "symbol")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")
WEIGHTS = tuple(f"w_{name}" for name in BAR_VALUES)
COEFFICIENTS = ("intercept", *WEIGHTS)

PRICE_FIELDS = dict.fromkeys(PRICES, DOUBLE)
VALUE_FIELDS = {**PRICE_FIELDS, "volume": LONG}
COEFFICIENT_FIELDS = dict.fromkeys(COEFFICIENTS, DOUBLE)


def schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(base_schema: StructType, **fields: DataType) -> StructType:
    """Return a new schema with `fields` appended to `base_schema`."""
    return StructType([*base_schema, *schema(**fields)])
