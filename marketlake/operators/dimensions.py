"""Date and instrument dimension rows: upserts, rebuilds, audits and repair.

The dimensions only ever grow by insertion.  A "new" row is one whose key
(``date_key``, or the symbol for instruments) is not held yet, found with a
``left_anti`` join; an instrument symbol is matched across all types, so one
symbol keeps one row whatever class later lake rows suggest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import assets
from ..functions.calendar import date_dimension_columns, previous_week_dates
from ..functions.keys import class_instrument_columns, instrument_key
from ..functions.parsing import date_text_between
from .typed import typed_lake_bars


def class_rank(asset_class: str | Column = "asset_class"):
    """Position of a class in the stock, forex, index precedence."""
    ranks = F.create_map(*[x for i, c in enumerate(assets.CLASS_PRECEDENCE) for x in (F.lit(c), F.lit(i))])
    return ranks[F.col(asset_class) if isinstance(asset_class, str) else asset_class]


def class_of_rank(rank: str = "r"):
    """The class at a position of the precedence."""
    return F.array(*[F.lit(c) for c in assets.CLASS_PRECEDENCE])[F.col(rank)]


def present_symbol(symbol: str = "symbol"):
    """A symbol that can become an instrument: neither NULL nor empty (spaces are kept)."""
    return F.col(symbol).isNotNull() & (F.col(symbol) != "")


def window_rows(lake_rows: DataFrame, as_of: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed lake rows whose bar date lies in the Monday-to-Friday week before ``as_of``'s week."""
    monday, friday, _ = previous_week_dates(as_of)
    near = lake_rows.where(date_text_between(monday, friday))
    return typed_lake_bars(near, keep=keep).where(F.col("bar_date").between(F.lit(monday), F.lit(friday)))


def date_rows(bar_dates: DataFrame, column: str = "bar_date") -> DataFrame:
    """Date-dimension rows for the distinct non-NULL dates of a column."""
    d = bar_dates.select(F.col(column).alias("d")).where(F.col("d").isNotNull()).distinct()
    return d.select(*date_dimension_columns("d"))


def new_dates(window: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Date rows for the window's bar dates whose ``date_key`` is not held yet."""
    held = dim_date.select("date_key")
    return date_rows(window).join(held, "date_key", "left_anti")


def symbol_classes(rows: DataFrame) -> DataFrame:
    """(symbol, asset_class) per distinct present symbol, the class chosen by precedence."""
    ranked = rows.where(present_symbol()).select("symbol", class_rank().alias("r")).distinct()
    best = ranked.groupBy("symbol").agg(F.min("r").alias("r"))
    return best.select("symbol", class_of_rank("r").alias("asset_class"))


def instrument_rows(classes: DataFrame) -> DataFrame:
    """Instrument-dimension rows (hashed key and class attributes) for (symbol, asset_class) pairs."""
    return classes.select(*class_instrument_columns("symbol", "asset_class"))


def new_instruments(window: DataFrame, dim_instrument: DataFrame, asset_class: str | None = None) -> DataFrame:
    """Instrument rows for window symbols not held under any type.

    A symbol seen in several classes' datasets belongs to the first of stock,
    forex, index, so the result does not depend on the order of the upserts.
    """
    held = dim_instrument.select("symbol").where(F.col("symbol").isNotNull())
    candidates = symbol_classes(window).join(held, "symbol", "left_anti")
    if asset_class is not None:
        candidates = candidates.where(F.col("asset_class") == asset_class)
    return instrument_rows(candidates)


def rebuild_dim_date(lake_rows: DataFrame) -> DataFrame:
    """A date dimension holding every bar date found anywhere in the lake."""
    return date_rows(typed_lake_bars(lake_rows))


def rebuild_dim_instrument(lake_rows: DataFrame) -> DataFrame:
    """An instrument dimension with one row per present lake symbol."""
    rows = lake_rows.select("symbol", F.substring_index("dataset", "/", 1).alias("asset_class"))
    return instrument_rows(symbol_classes(rows))


def key_collisions(lake_rows: DataFrame, held_instruments: DataFrame) -> DataFrame:
    """Symbols whose hashed keys are shared with another distinct symbol.

    Keys are computed once per distinct symbol; the count per key is a window
    over the distinct symbols, which are few compared with the bars.
    """
    lake_syms = lake_rows.select("symbol").where(present_symbol()).distinct()
    held_syms = held_instruments.select("symbol").where(present_symbol()).distinct()
    held_flag = held_syms.withColumn("held", F.lit(True))
    syms = lake_syms.unionByName(held_syms).distinct()
    keyed = syms.select("symbol", instrument_key("symbol").alias("instrument_key"))
    counted = keyed.withColumn("n_symbols", F.count(F.lit(1)).over(Window.partitionBy("instrument_key")))
    clashes = counted.where(F.col("n_symbols") > 1)
    return clashes.join(held_flag, "symbol", "left").select(
        "instrument_key", "symbol", "n_symbols", F.coalesce(F.col("held"), F.lit(False)).alias("held"))


def dimension_conflicts(held_instruments: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Held instrument symbols that repeat, are NULL, or are held under a type the lake disagrees with.

    The per-symbol lists have at most three entries (the asset classes), so
    collecting them is bounded whatever the data size.
    """
    held = held_instruments.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("instrument_type")).alias("types"),
    )
    lake = (lake_rows.where(F.col("symbol").isNotNull())
            .select("symbol", F.substring_index("dataset", "/", 1).alias("c")).distinct()
            .groupBy("symbol").agg(F.sort_array(F.collect_set("c")).alias("lake_classes")))
    j = held.join(lake, "symbol", "left").withColumn(
        "lake_classes", F.coalesce(F.col("lake_classes"), F.array().cast("array<string>")))
    missing = F.exists("types", lambda t: ~F.array_contains(F.col("lake_classes"), t))
    out = j.select(
        "symbol", "n_rows", "types", "lake_classes",
        (F.col("n_rows") > 1).alias("repeated"),
        ((F.size("lake_classes") > 0) & missing).alias("type_mismatch"),
    )
    return out.where(F.col("repeated") | F.col("symbol").isNull() | F.col("type_mismatch"))


def repair_instruments(held_instruments: DataFrame) -> DataFrame:
    """One row per (symbol, type), dropping rows without a symbol; keys are kept as held.

    Among rows sharing both, the one with a name wins, then the smaller key,
    then the smaller market, currency and exchange (NULLs last).  The pick is a
    ``min`` over an ordering struct, a partially aggregated hash aggregate.
    """
    cols = held_instruments.columns
    order = F.struct(
        F.col("name").isNull().alias("o1"), F.col("instrument_key").alias("o2"),
        F.col("market").isNull().alias("o3"), F.col("market").alias("o4"),
        F.col("currency").isNull().alias("o5"), F.col("currency").alias("o6"),
        F.col("exchange").isNull().alias("o7"), F.col("exchange").alias("o8"),
        *[F.col(c).alias(f"v_{c}") for c in cols],
    )
    best = (held_instruments.where(present_symbol())
            .groupBy("symbol", "instrument_type").agg(F.min(order).alias("k")))
    return best.select(*[F.col(f"k.v_{c}").alias(c) for c in cols])


def apply_listing(history: DataFrame, listing: DataFrame) -> DataFrame:
    """The next state of an instrument history, given the exchange listing of one day.

    A stock whose listed market differs from that of its current version gets a new version from the listing's day on,
    and the old one ends the day before.  Missing names come from the listing.  The same listing, or an older one, changes
    nothing.  Rows without history are current versions.
    """
    labels = F.create_map(*[F.lit(x) for market, label in assets.MARKET_LABELS.items() for x in (label, market)])
    listed = listing.select(
        F.concat(F.col("code").cast("string"), F.lit(assets.STOCK_SUFFIX)).alias("symbol"), F.lit("stock").alias("instrument_type"),
        labels[F.col("segment")].alias("listed_market"), F.col("issue_name").alias("listed_name"), F.col("listing_date").alias("listed_on"))
    rows = history.join(listed, ["symbol", "instrument_type"], "left").withColumns(
        {"name": F.coalesce("name", "listed_name"), "is_current": F.coalesce("is_current", F.lit(True))})
    moved = F.coalesce(F.col("is_current") & F.col("listed_market").isNotNull() & ~F.col("listed_market").eqNullSafe(F.col("market"))
                       & (F.col("effective_start_date").isNull() | (F.col("effective_start_date") < F.col("listed_on"))), F.lit(False))

    def version(market, start, end, current) -> Column:
        return F.struct(market.alias("market"), start.alias("effective_start_date"), end.alias("effective_end_date"), current.alias("is_current"))

    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    versions = F.when(moved, F.array(
        version(F.col("market"), start, F.date_sub("listed_on", 1), F.lit(False)),
        version(F.col("listed_market"), F.col("listed_on"), F.lit(None).cast("date"), F.lit(True)),
    )).otherwise(F.array(version(F.col("market"), start, end, F.col("is_current"))))
    kept = ("instrument_key", "symbol", "name", "instrument_type", "currency", "exchange")
    return rows.select(*kept, F.explode(versions).alias("v")).select(*kept, "v.*").select(*history.columns)


def stale_instruments(held_instruments: DataFrame, lake_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Held (symbol, type) pairs with no lake bar of that class in last week's window."""
    monday, friday, _ = previous_week_dates(as_of)
    pairs = held_instruments.where(F.col("symbol").isNotNull()).select("symbol", "instrument_type").distinct()
    typed = typed_lake_bars(lake_rows).where(F.col("symbol").isNotNull()).select("symbol", "asset_class", "bar_date")
    in_w = F.col("bar_date").between(F.lit(monday), F.lit(friday))
    per_class = typed.groupBy("symbol", "asset_class").agg(
        F.max("bar_date").alias("last_bar_date"),
        F.count(F.when(in_w, 1)).alias("w_rows"),
    )
    any_class = per_class.groupBy("symbol").agg(F.sum("w_rows").alias("rows_in_window_any_class"))
    j = pairs.join(per_class.withColumnRenamed("asset_class", "instrument_type"),
                   ["symbol", "instrument_type"], "left")
    stale = j.where(F.coalesce(F.col("w_rows"), F.lit(0)) == 0)
    return stale.join(any_class, "symbol", "left").select(
        "symbol", "instrument_type", "last_bar_date",
        F.coalesce(F.col("rows_in_window_any_class"), F.lit(0)).cast("bigint").alias("rows_in_window_any_class"))
