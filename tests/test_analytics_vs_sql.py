"""Each lake analytic against its expected-result SQL, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from marketlake.plans import analytics, analytics_sql
from compare import assert_same, duck

CASES = {
    "typed_lake_bars": (analytics.typed_lake_bars_job, analytics_sql.TYPED_LAKE_BARS),
    "daily_bars": (analytics.daily_bars, analytics_sql.DAILY_BARS),
    "weekly_bars": (analytics.weekly_bars, analytics_sql.WEEKLY_BARS),
    "hourly_bars": (analytics.hourly_bars, analytics_sql.HOURLY_BARS),
    "daily_vwap": (analytics.daily_vwap, analytics_sql.DAILY_VWAP),
    "daily_returns": (analytics.daily_returns, analytics_sql.DAILY_RETURNS),
    "rolling_volatility": (analytics.rolling_volatility, analytics_sql.ROLLING_VOLATILITY),
    "moving_averages": (analytics.moving_averages, analytics_sql.MOVING_AVERAGES),
    "top_movers_weekly": (analytics.top_movers_weekly, analytics_sql.TOP_MOVERS_WEEKLY),
    "volume_by_segment": (analytics.volume_by_segment, analytics_sql.VOLUME_BY_SEGMENT),
    "usd_converted_close": (analytics.usd_converted_close, analytics_sql.USD_CONVERTED_CLOSE),
    "return_correlation": (analytics.return_correlation, analytics_sql.RETURN_CORRELATION),
    "intraday_volume_profile": (analytics.intraday_volume_profile, analytics_sql.INTRADAY_VOLUME_PROFILE),
    "latest_bar_per_symbol": (analytics.latest_bar_per_symbol, analytics_sql.LATEST_BAR_PER_SYMBOL),
    "overnight_gaps": (analytics.overnight_gaps, analytics_sql.OVERNIGHT_GAPS),
    "weekly_coverage": (analytics.weekly_coverage, analytics_sql.WEEKLY_COVERAGE),
    "market_breadth": (analytics.market_breadth, analytics_sql.MARKET_BREADTH),
    "sector_index": (analytics.sector_index, analytics_sql.SECTOR_INDEX),
    "beta_to_benchmark": (analytics.beta_to_benchmark, analytics_sql.BETA_TO_BENCHMARK),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, sf_mid, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_mid), duck(sf_mid, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))
