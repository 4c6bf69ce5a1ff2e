"""Physical-plan checks: filters reach the scan, dimensions are broadcast, no Python in the loads."""

from __future__ import annotations

import datetime as dt
import re

from marketlake.operators.facts import fact_rows
from marketlake.operators import dimensions as dims
from marketlake.plans import analytics, audits
from marketlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(audits.stock_universe(spark, sf_small))
    assert "PushedFilters: [IsNotNull(segment), EqualTo(segment," in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(audits.fetch_error_summary(spark, sf_small))
    # Only the five columns the summary uses: no request_id, bar_interval or range_end.
    assert "ReadSchema: struct<symbol:string,asset_class:string,range_start:date,requested_at:timestamp_ntz" in plan


def test_fact_load_broadcasts_both_dimensions_without_python(spark, sf_small):
    window = dims.window_rows(read_table(spark, sf_small, "lake_rows"), dt.date(2024, 8, 12),
                              keep=("year", "month", "day"))
    rows = fact_rows(window, read_table(spark, sf_small, "held_instruments"),
                     read_table(spark, sf_small, "held_dates"), dt.datetime(2024, 8, 12, 14, 40))
    plan = _plan(rows)
    assert plan.count("BroadcastHashJoin") + plan.count("BroadcastExchange") >= 2
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_daily_bars_shuffle_once_by_symbol_and_day(spark, sf_small):
    exchanges = [line for line in _plan(analytics.daily_bars(spark, sf_small)).splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and re.search(r"hashpartitioning\(symbol#\d+, bar_date#\d+, \d+\)", exchanges[0])


def test_weekly_window_pushes_a_date_text_range_to_the_scan(spark, sf_small):
    window = dims.window_rows(read_table(spark, sf_small, "lake_rows"), dt.date(2024, 8, 12))
    plan = _plan(window)
    assert "GreaterThanOrEqual(date_str,2024-08-05)" in plan or "GreaterThanOrEqual(extra_field,2024-08-05)" in plan
