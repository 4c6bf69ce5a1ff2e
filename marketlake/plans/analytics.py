"""Read-side analytics over the lake: each job reads the input tables from a folder.

Every job takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame; the
caller decides when to run it.  They all start from :func:`clean_bars` or the
typed rows, so Spark reuses the same scan shape and pruning for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality, rollups, series
from ..operators.typed import clean_bars, typed_lake_bars, TYPED_COLUMNS
from ..sources.tables import read_table


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_bars(read_table(spark, tables_dir, "lake_rows"))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.daily_bars(_clean(spark, tables_dir))


def _returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_returns(_daily(spark, tables_dir))


def typed_lake_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lake row as a typed bar (asset class, bar date, wall-clock time, numbers)."""
    return typed_lake_bars(read_table(spark, tables_dir, "lake_rows")).select(*TYPED_COLUMNS)


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV bar per symbol and trading day from the clean intraday bars."""
    return _daily(spark, tables_dir)


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly OHLCV bar per symbol and Monday-starting week."""
    return rollups.weekly_bars(_daily(spark, tables_dir)).select(
        "symbol", "week_start", "open", "high", "low", "close", "volume", "days", "bars")


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV bar per symbol and wall-clock hour."""
    return rollups.hourly_bars(_clean(spark, tables_dir)).select(
        "symbol", "hour_start", "open", "high", "low", "close", "volume", "bars")


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average typical price per symbol and day."""
    return rollups.daily_vwap(_clean(spark, tables_dir)).select("symbol", "bar_date", "vwap", "volume", "bars")


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day simple and log returns of each symbol's daily close."""
    return _returns(spark, tables_dir).select("symbol", "bar_date", "close", "prev_close", "ret", "log_ret")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-day rolling volatility of daily log returns, and annualised."""
    return series.rolling_volatility(_returns(spark, tables_dir)).select(
        "symbol", "bar_date", "n", "vol20", "annualized")


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five- and twenty-day simple moving averages of the daily close."""
    return series.moving_averages(_daily(spark, tables_dir))


def top_movers_weekly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten biggest weekly gainers per asset class and week."""
    return series.top_movers(rollups.weekly_bars(_daily(spark, tables_dir)), k=k)


def volume_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, bars and symbols per listing segment."""
    return series.volume_by_segment(_clean(spark, tables_dir), read_table(spark, tables_dir, "listing"))


def usd_converted_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock daily closes converted to US dollars at the latest dollar-yen close."""
    return series.usd_converted_close(_daily(spark, tables_dir))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise correlation of index daily returns."""
    return series.return_correlation(_returns(spark, tables_dir))


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and bars per asset class and wall-clock minute, with the minute's share."""
    return rollups.intraday_volume_profile(_clean(spark, tables_dir)).select(
        "asset_class", "minute_of_day", "volume", "bars", "share")


def latest_bar_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent clean bar of every symbol."""
    return rollups.latest_bar_per_symbol(_clean(spark, tables_dir))


def overnight_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between each stock's previous close and next open."""
    return series.overnight_gaps(_daily(spark, tables_dir)).select(
        "symbol", "bar_date", "prev_close", "open", "gap", "gap_up", "gap_down")


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily advancers, decliners and unchanged stocks per listing segment."""
    return series.market_breadth(_returns(spark, tables_dir), read_table(spark, tables_dir, "listing")).select(
        "bar_date", "segment", "advancers", "decliners", "unchanged", "ad_ratio")


def sector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily equal-weight price index per industry sector."""
    return series.sector_index(_returns(spark, tables_dir), read_table(spark, tables_dir, "listing"))


def beta_to_benchmark(spark: SparkSession, tables_dir: str, benchmark: str = "^N225") -> DataFrame:
    """Each stock's beta and mean excess return against a benchmark index."""
    return series.beta_to_benchmark(_returns(spark, tables_dir), benchmark=benchmark)


def weekly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays, weekend days and bars per symbol and week, and whether the symbol is watched."""
    return quality.weekly_coverage(_daily(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))

