"""Typed lake rows and clean bars: the layer every analytic starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P

TYPED_COLUMNS = ("dataset", "asset_class", "symbol", "bar_date", "bar_time", "open", "high", "low",
                 "close", "volume", "dir_date")


def typed_lake_bars(lake_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed bar per stored lake row, repeated rows kept.

    Prices become DOUBLE and volume a whole BIGINT, unparseable text NULL;
    ``bar_date`` comes from the row's own date text (never the directory),
    ``bar_time`` is the wall-clock time, and ``dir_date`` names the directory.
    ``keep`` carries extra stored columns through (``landed_at``, the raw text).
    """
    return lake_rows.select(
        "dataset",
        P.asset_class("dataset").alias("asset_class"),
        "symbol",
        P.bar_date().alias("bar_date"),
        P.bar_timestamp().alias("bar_time"),
        P.price("open").alias("open"),
        P.price("high").alias("high"),
        P.price("low").alias("low"),
        P.price("close").alias("close"),
        P.whole_number("volume").alias("volume"),
        P.dir_date().alias("dir_date"),
        *keep,
    )


def usable_bars(lake_rows: DataFrame, keep: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """Typed rows that can be trusted, copies and revisions included.

    A row is usable when it has a symbol, a bar time and a close, and its bar
    time's date agrees with both its own date text and its directory (this
    drops snapshot backfills and misplaced rows).
    """
    typed = typed_lake_bars(lake_rows, keep=keep)
    return typed.where(
        F.col("symbol").isNotNull() & F.col("bar_time").isNotNull() & F.col("close").isNotNull()
        & (F.to_date("bar_time") == F.col("bar_date")) & (F.col("bar_date") == F.col("dir_date"))
    )


def clean_bars(lake_rows: DataFrame) -> DataFrame:
    """One bar per (symbol, bar_time) from the usable rows.

    Copies and revisions of a bar
    collapse to the one with the latest ``landed_at``, then the greatest close,
    then the greatest volume, NULLs last.

    The choice is a ``max`` over a struct ordered by those fields.  Rows are dealt
    out by symbol and day, so a symbol holding a third of all rows is spread over
    tasks by its days, and rollups to a day or less need no further shuffle.
    """
    best = usable_bars(lake_rows).repartition("symbol", "bar_date").groupBy("symbol", "bar_date", "bar_time").agg(
        F.max(F.struct("landed_at", "close", "volume", "open", "high", "low", "asset_class",
                       "dataset")).alias("k")
    )
    return best.select(
        "symbol", "bar_time", "bar_date",
        F.col("k.asset_class").alias("asset_class"), F.col("k.dataset").alias("dataset"),
        F.col("k.open").alias("open"), F.col("k.high").alias("high"), F.col("k.low").alias("low"),
        F.col("k.close").alias("close"), F.col("k.volume").alias("volume"),
        F.col("k.landed_at").alias("landed_at"),
    )
