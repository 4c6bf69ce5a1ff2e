"""Audit and monitoring jobs over the lake, the request logs and the held dimensions.

Each takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.calendar import to_date_value
from ..operators import dimensions as dims
from ..operators import fetch, quality, sketches
from ..operators.typed import clean_bars
from ..sources.tables import read_table

DEFAULT_AS_OF = dt.date(2024, 8, 12)


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def fetch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the universe with an ok response per week and asset class, to see which weeks need a refetch."""
    return fetch.fetch_coverage(*[_t(spark, tables_dir, n) for n in ("listing", "watchlist", "fetch_requests", "provider_bars")])


def load_window_summary(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per asset class: bars, symbols, unparseable times and volume in last week's load window."""
    return quality.load_window_summary(_t(spark, tables_dir, "lake_rows"), to_date_value(as_of))


def instrument_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose hashed instrument keys collide across the lake and the held dimension."""
    return dims.key_collisions(_t(spark, tables_dir, "lake_rows"), _t(spark, tables_dir, "held_instruments"))


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held instruments that repeat, lack a symbol or disagree with the lake's class."""
    return dims.dimension_conflicts(_t(spark, tables_dir, "held_instruments"), _t(spark, tables_dir, "lake_rows"))


def snapshot_partition_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day directories holding rows of other bar dates (snapshot writes)."""
    return quality.snapshot_partition_mismatch(_t(spark, tables_dir, "lake_rows"))


def lake_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows stored more than once, with copy counts."""
    return quality.duplicate_rows(_t(spark, tables_dir, "lake_rows"))


def late_landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that landed after their week's load had run."""
    return quality.late_landed_bars(_t(spark, tables_dir, "lake_rows")).select(
        "dataset", "week_start", "late_rows", "symbols", "last_landed", "reload_as_of")


def ohlc_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose prices contradict each other or are not positive, or whose volume is negative."""
    return quality.ohlc_consistency(_t(spark, tables_dir, "lake_rows"))


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of each stock's one-minute bars per trading day."""
    return quality.session_gaps(clean_bars(_t(spark, tables_dir, "lake_rows")))


def stale_instruments(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Held instruments with no lake bars of their class in last week's window."""
    return dims.stale_instruments(_t(spark, tables_dir, "held_instruments"), _t(spark, tables_dir, "lake_rows"),
                                  to_date_value(as_of))


def fetch_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every symbol and requested week: ok, empty or error."""
    return fetch.fetch_status(_t(spark, tables_dir, "fetch_requests"), _t(spark, tables_dir, "provider_bars"))


def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider failures per week, class and kind of error."""
    return fetch.fetch_error_summary(_t(spark, tables_dir, "fetch_requests"))


def rerun_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars revised between an original request and its latest rerun."""
    return fetch.rerun_revisions(_t(spark, tables_dir, "fetch_requests"), _t(spark, tables_dir, "provider_bars"))


def provider_lake_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the provider returned against what the lake holds, per symbol and week."""
    return fetch.provider_lake_reconcile(_t(spark, tables_dir, "fetch_requests"),
                                         _t(spark, tables_dir, "provider_bars"),
                                         clean_bars(_t(spark, tables_dir, "lake_rows")))


def stock_universe(spark: SparkSession, tables_dir: str, market: str = "prime") -> DataFrame:
    """Provider symbols of one listing segment."""
    return fetch.stock_universe(_t(spark, tables_dir, "listing"), market)


def listing_segment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows per segment label and the market each label maps to."""
    return fetch.listing_segment_audit(_t(spark, tables_dir, "listing"))


def fetch_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch and load ranges of every listed run date."""
    return fetch.fetch_window(_t(spark, tables_dir, "load_runs"))


def approx_distinct_symbols_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct symbols per asset class and day."""
    return sketches.approx_distinct_symbols_daily(_t(spark, tables_dir, "lake_rows"))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate volume percentiles per stock symbol."""
    return sketches.approx_volume_quantiles(clean_bars(_t(spark, tables_dir, "lake_rows")))


def approx_heavy_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols holding at least 1% of the lake's rows."""
    return sketches.heavy_symbols(_t(spark, tables_dir, "lake_rows"))

