"""Fact rows: resolving both dimension keys for typed lake rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def fact_rows(window: DataFrame, dim_instrument: DataFrame, dim_date: DataFrame,
              load_ts: dt.datetime | Column, classes: tuple[str, ...] = ("stock", "forex", "index"),
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows for typed lake rows of the given classes, as the load writes them.

    One row per (lake row, instrument row of the same symbol and type, date row
    of the bar date): unmatched rows drop out, repeated rows on either side
    multiply.  Both dimensions are small Parquet lookup tables: the planner
    sizes them from their files and broadcasts them while they stay under the
    broadcast threshold, so the lake rows are never shuffled for the join; a
    dimension that outgrows the threshold falls back to a shuffled join.
    The partition values ``year``/``month``/``day`` are the row's *directory*,
    while ``date_key`` is its own bar date; they differ for snapshot rows.
    """
    rows = window.where(F.col("asset_class").isin(list(classes)))
    instr = (dim_instrument.where(F.col("instrument_type").isin(list(classes)))
             .select("symbol", F.col("instrument_type").alias("asset_class"), "instrument_key"))
    dates = dim_date.select(F.col("full_date").alias("bar_date"), "date_key")
    joined = rows.join(instr, ["symbol", "asset_class"]).join(dates, "bar_date")
    return joined.select(
        F.col("date_key").cast("int").alias("date_key"),
        F.col("instrument_key").cast("bigint").alias("instrument_key"),
        F.col("bar_time").alias("datetime"),
        "open", "high", "low", "close", "volume",
        (load_ts if isinstance(load_ts, Column) else F.lit(load_ts)).cast("timestamp_ntz").alias("load_timestamp"),
        F.col("asset_class").alias("instrument_type"),
        F.col("year").try_cast("int").alias("year"),
        F.col("month").try_cast("int").alias("month"),
        F.col("day").try_cast("int").alias("day"),
        *keep,
    )


def resolve_fact_keys(window: DataFrame, dim_instrument: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per asset class: window rows, rows lacking an instrument or a date, and the fact rows a load writes.

    Dimension rows are first counted per key, so each lake row joins at most one
    count row per dimension and the multiplication is arithmetic, not a fan-out.
    """
    instr = (dim_instrument.groupBy("symbol", F.col("instrument_type").alias("asset_class"))
             .agg(F.count(F.lit(1)).alias("n_instr")))
    dates = (dim_date.groupBy(F.col("full_date").alias("bar_date"))
             .agg(F.count(F.lit(1)).alias("n_dates")))
    j = window.join(instr, ["symbol", "asset_class"], "left").join(dates, "bar_date", "left")
    has_i = F.col("n_instr").isNotNull()
    has_d = F.col("n_dates").isNotNull()
    return j.groupBy("asset_class").agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.count(F.when(~has_i, 1)).alias("no_instrument"),
        F.count(F.when(~has_d, 1)).alias("no_date"),
        F.count(F.when(has_i & has_d, 1)).alias("resolved"),
        F.coalesce(F.sum(F.when(has_i & has_d, F.col("n_instr") * F.col("n_dates"))), F.lit(0))
        .cast("bigint").alias("fact_rows"),
    )


def monthly_activity(facts: DataFrame, dim_date: DataFrame, dim_instrument: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Trading days, instruments, bars, volume and traded value per month, type, exchange and currency.

    Copies of a fact row count once, and rows outside the partition of their own date (snapshots) don't count.  The date
    dimension is joined on the partition columns too, so a filter on it (``since``) skips fact partitions at run time.
    Where symbols share a key, the smallest one gives exchange and currency, so that no fact row is multiplied.
    """
    dates = dim_date.where(F.col("full_date") >= F.lit(since)) if since else dim_date
    dates = dates.select("date_key", "year", "month", "day")
    rows = facts.join(dates, ["date_key", "year", "month", "day"]).select(facts.columns).distinct()
    daily = rows.groupBy("year", "month", "date_key", "instrument_type", "instrument_key").agg(
        F.count(F.lit(1)).alias("bars"), F.sum("volume").alias("volume"), F.sum(F.col("close") * F.col("volume")).alias("value"))
    first = dim_instrument.groupBy("instrument_key", "instrument_type").agg(
        F.min(F.struct("symbol", "exchange", "currency")).alias("first")).select("instrument_key", "instrument_type", "first.exchange", "first.currency")
    return daily.join(first, ["instrument_key", "instrument_type"]).groupBy("year", "month", "instrument_type", "exchange", "currency").agg(
        F.countDistinct("date_key").alias("trading_days"), F.countDistinct("instrument_key").alias("instruments"),
        F.sum("bars").alias("bars"), F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("traded_value"))
