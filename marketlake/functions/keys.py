"""Instrument surrogate keys and the per-class attribute rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import assets
from .parsing import ColumnOrName, _col

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def instrument_key(symbol: ColumnOrName) -> Column:
    """The 32-bit string hash used as the instrument key, as a signed value in a BIGINT.

    Start with h = 0 and, for each UTF-8 byte b read as signed, set
    h = (31h + b) mod 2^32; the key is h read as a signed 32-bit integer
    (``1301.T`` gives 1451406537).  Existing warehouses hold these keys, so the
    rule must not change; different symbols can share a key.  NULL gives 0.

    The bytes come from the hex text of the UTF-8 encoding, so multi-byte
    characters hash like any byte-oriented implementation.  Apply it after a
    ``distinct`` on the symbol so it runs once per symbol.
    """
    s = _col(symbol)
    hex_text = F.hex(F.encode(s, "UTF-8"))
    n_bytes = F.length(hex_text) / 2

    def step(acc: Column, i: Column) -> Column:
        unsigned = F.conv(F.substring(hex_text, i * 2 + 1, 2), 16, 10).cast("bigint")
        signed = F.when(unsigned >= 128, unsigned - 256).otherwise(unsigned)
        return F.pmod(acc * 31 + signed, F.lit(_TWO_32))

    folded = F.aggregate(F.sequence(F.lit(0), (n_bytes - 1).cast("int")), F.lit(0).cast("bigint"), step)
    unsigned_key = F.when(s.isNull() | (F.length(s) == 0), F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(unsigned_key >= _TWO_31, unsigned_key - _TWO_32).otherwise(unsigned_key).cast("bigint")


def stock_attributes(symbol: ColumnOrName) -> dict[str, Column]:
    s = _col(symbol)
    return {
        "instrument_type": F.lit("stock"),
        "market": F.when(s.endswith(assets.STOCK_SUFFIX), F.lit(assets.STOCK_MARKET_WITH_SUFFIX))
        .otherwise(F.lit(assets.STOCK_MARKET_OTHER)),
        "currency": F.lit(assets.STOCK_CURRENCY),
        "exchange": F.lit(assets.STOCK_EXCHANGE),
    }


def forex_attributes(symbol: ColumnOrName) -> dict[str, Column]:
    s = _col(symbol)
    currency = F.lit(None).cast("string")
    for code in reversed(assets.FOREX_CURRENCY_SUFFIXES):
        currency = F.when(s.endswith(f"{code}=X"), F.lit(code)).otherwise(currency)
    return {
        "instrument_type": F.lit("forex"),
        "market": F.lit("forex"),
        "currency": currency,
        "exchange": F.lit(assets.FOREX_EXCHANGE),
    }


def index_attributes(symbol: ColumnOrName) -> dict[str, Column]:
    s = _col(symbol)
    currency = F.lit(None).cast("string")
    exchange = F.lit(None).cast("string")
    for sym, (cur, exch) in assets.INDEX_ATTRIBUTES.items():
        currency = F.when(s == sym, F.lit(cur)).otherwise(currency)
        exchange = F.when(s == sym, F.lit(exch)).otherwise(exchange)
    return {
        "instrument_type": F.lit("index"),
        "market": F.lit("index"),
        "currency": currency,
        "exchange": exchange,
    }


ATTRIBUTE_RULES = {"stock": stock_attributes, "forex": forex_attributes, "index": index_attributes}


def instrument_columns(symbol: ColumnOrName, asset_class: str) -> list[Column]:
    """The ten instrument-dimension columns for symbols of one class, in table order.

    ``name`` and the history columns are typed NULLs: the dimension only inserts.
    """
    s = _col(symbol)
    attrs = ATTRIBUTE_RULES[asset_class](s)
    return [
        instrument_key(s).alias("instrument_key"),
        s.alias("symbol"),
        F.lit(None).cast("string").alias("name"),
        attrs["instrument_type"].alias("instrument_type"),
        attrs["market"].alias("market"),
        attrs["currency"].alias("currency"),
        attrs["exchange"].alias("exchange"),
        F.lit(None).cast("date").alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(None).cast("boolean").alias("is_current"),
    ]


def class_instrument_columns(symbol: ColumnOrName, asset_class: ColumnOrName) -> list[Column]:
    """Like :func:`instrument_columns` when the class is a column rather than a constant."""
    s = _col(symbol)
    c = _col(asset_class)
    per_class = {name: rule(s) for name, rule in ATTRIBUTE_RULES.items()}

    def pick(field: str) -> Column:
        out = F.lit(None).cast("string")
        for name, attrs in per_class.items():
            out = F.when(c == name, attrs[field]).otherwise(out)
        return out

    return [
        instrument_key(s).alias("instrument_key"),
        s.alias("symbol"),
        F.lit(None).cast("string").alias("name"),
        c.alias("instrument_type"),
        pick("market").alias("market"),
        pick("currency").alias("currency"),
        pick("exchange").alias("exchange"),
        F.lit(None).cast("date").alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(None).cast("boolean").alias("is_current"),
    ]
