"""Explicit schemas at every storage boundary."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.TimestampNTZType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The text columns of one lake row, in the lake's positional CSV order (close first).
LAKE_TEXT_FIELDS = ("datetime_str", "close", "high", "low", "open", "volume", "symbol", "date_str")

DIM_DATE = _struct(
    ("date_key", I), ("full_date", T.DateType()), ("year", I), ("month", I), ("day", I),
    ("day_of_week", I), ("day_name", S), ("week_of_year", I), ("quarter", I),
    ("is_weekend", B), ("is_holiday", B),
)

DIM_INSTRUMENT = _struct(
    ("instrument_key", L), ("symbol", S), ("name", S), ("instrument_type", S), ("market", S),
    ("currency", S), ("exchange", S), ("effective_start_date", T.DateType()),
    ("effective_end_date", T.DateType()), ("is_current", B),
)

FACT_COLUMNS = ("date_key", "instrument_key", "datetime", "open", "high", "low", "close", "volume",
                "load_timestamp")
FACT_PARTITIONS = ("instrument_type", "year", "month", "day")

FACT_MARKET_DATA = _struct(
    ("date_key", I), ("instrument_key", L), ("datetime", TS), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", L), ("load_timestamp", TS),
    ("instrument_type", S), ("year", I), ("month", I), ("day", I),
)

# What a quote provider returns for one symbol: bars keyed by wall-clock start time.
PROVIDER_BARS = _struct(
    ("symbol", S), ("bar_time", TS), ("utc_offset_minutes", I), ("open", D), ("high", D),
    ("low", D), ("close", D), ("volume", L),
)
