"""Bar rollups over clean bars: daily, weekly and hourly OHLCV, VWAP and volume shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..assets import CLASS_PRECEDENCE
from ..functions.calendar import week_start


def _ohlcv(order_col: str, open_col: str = "open", close_col: str = "close",
           high_col: str = "high", low_col: str = "low", volume_col: str = "volume") -> list:
    """Open of the earliest, close of the latest, extreme highs/lows, summed volume.

    ``min_by``/``max_by`` keep the value at the extreme order even when it is
    NULL (a NULL open of the earliest bar stays NULL).  Every buffer is a
    fixed-width number or time, so the rollup runs as a partially aggregated
    *hash* aggregate, with no sort.
    """
    return [
        F.min_by(open_col, order_col).alias("open"),
        F.max(high_col).alias("high"),
        F.min(low_col).alias("low"),
        F.max_by(close_col, order_col).alias("close"),
        F.sum(volume_col).cast("bigint").alias("volume"),
    ]


def _class_code(col: str = "asset_class"):
    """The asset class as its position in the stock, forex, index order (a number, so the
    aggregate buffer stays fixed-width)."""
    return F.array_position(F.array(*[F.lit(c) for c in CLASS_PRECEDENCE]), F.col(col))


def _class_name(code):
    return F.element_at(F.array(*[F.lit(c) for c in CLASS_PRECEDENCE]), code.cast("int"))


def daily_bars(clean: DataFrame) -> DataFrame:
    """One OHLCV bar per (symbol, bar_date); ``asset_class`` is carried for class filters."""
    return clean.groupBy("symbol", "bar_date").agg(
        F.min(_class_code()).alias("_class"),
        *_ohlcv("bar_time"),
        F.count(F.lit(1)).alias("bars"),
    ).select("symbol", "bar_date", _class_name(F.col("_class")).alias("asset_class"), "open", "high", "low",
             "close", "volume", "bars")


def weekly_bars(daily: DataFrame) -> DataFrame:
    """One bar per (symbol, Monday-starting week), rolled up from the daily bars.

    Rolling up the (small) daily rows rather than the raw bars avoids a second
    pass over the bars and a distinct count: ``days`` is just the daily row count.
    """
    return (
        daily.withColumn("week_start", week_start("bar_date"))
        .groupBy("symbol", "week_start")
        .agg(
            F.min(_class_code()).alias("_class"),
            *_ohlcv("bar_date"),
            F.count(F.lit(1)).alias("days"),
            F.sum("bars").cast("bigint").alias("bars"),
        )
        .withColumn("asset_class", _class_name(F.col("_class"))).drop("_class")
    )


def hourly_bars(clean: DataFrame) -> DataFrame:
    """One bar per (symbol, wall-clock hour); the hour is truncated on the stored clock.

    The hour is rebuilt from the wall-clock fields (``date_trunc`` would go through
    the session time zone and move hours inside a daylight-saving gap).
    """
    t = F.col("bar_time")
    hour_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return (
        clean.withColumn("hour_start", hour_start)
        .groupBy("symbol", "hour_start")
        .agg(*_ohlcv("bar_time"), F.count(F.lit(1)).alias("bars"))
    )


def daily_vwap(clean: DataFrame) -> DataFrame:
    """Volume-weighted typical price per (symbol, day) over bars with positive volume.

    Bars without high, low or volume, or with volume 0 (currency pairs), do not
    contribute; a day without contributors has a NULL ``vwap`` and volume 0.
    """
    contributes = (F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("volume").isNotNull()
                   & (F.col("volume") > 0))
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    vol = F.when(contributes, F.col("volume"))
    return clean.groupBy("symbol", "bar_date").agg(
        (F.sum(F.when(contributes, typical * F.col("volume"))) / F.sum(vol)).alias("vwap"),
        F.coalesce(F.sum(vol), F.lit(0)).cast("bigint").alias("volume"),
        F.count(vol).alias("bars"),
    )


def intraday_volume_profile(clean: DataFrame) -> DataFrame:
    """Volume and bars per (asset class, wall-clock minute), with each minute's share.

    The share's denominator is a window over the already aggregated rows (at most
    1,440 per class), so it adds no pass over the bars.
    """
    per_minute = (
        clean.withColumn("minute_of_day", (F.hour("bar_time") * 60 + F.minute("bar_time")).cast("int"))
        .groupBy("asset_class", "minute_of_day")
        .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
             F.count(F.lit(1)).alias("bars"))
    )
    total = F.sum("volume").over(Window.partitionBy("asset_class"))
    return per_minute.withColumn(
        "share", F.when(total != 0, F.col("volume") / total).cast("double")
    )


def latest_bar_per_symbol(clean: DataFrame) -> DataFrame:
    """The clean bar with the greatest bar time of every symbol (bar times are unique per symbol).

    Each column is a ``max_by`` over the bar time with a fixed-width buffer, so
    this is a hash aggregate combined map-side, whatever the symbol's size.
    """
    best = clean.groupBy("symbol").agg(
        F.max_by(_class_code(), "bar_time").alias("_class"),
        F.max("bar_time").alias("bar_time"),
        F.max_by("close", "bar_time").alias("close"),
        F.max_by("volume", "bar_time").alias("volume"),
        F.max_by("landed_at", "bar_time").alias("landed_at"),
    )
    return best.select("symbol", _class_name(F.col("_class")).alias("asset_class"), "bar_time", "close", "volume",
                       "landed_at")
