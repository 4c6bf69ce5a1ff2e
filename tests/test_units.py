"""Unit checks of the expressions, sinks and state behaviour on small rows built here.

The symbols, prices and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest

from marketlake.functions import calendar, keys, parsing
from marketlake.plans import warehouse_jobs
from marketlake.sinks import warehouse as W
from marketlake.sources.tables import read_table


def test_instrument_keys_match_the_stored_hash(spark):
    rows = [("1301.T", 1451406537), ("EURUSD=X", 551860031), ("^N225", 89184325),
            ("^125904-USD-STRD", -260692928), ("130P.T", 1451436328), ("1311.T", 1451436328), (None, 0)]
    df = spark.createDataFrame(rows, "s STRING, k BIGINT")
    got = df.select("k", keys.instrument_key("s").alias("h")).collect()
    assert all(r.k == r.h for r in got), got


def test_bar_time_keeps_the_wall_clock(spark):
    df = spark.createDataFrame([("2025-01-06 09:00:00+09:00",), ("2025-01-06",), ("2025-01-06T09:00:00",),
                                ("bad value",), ("2025-02-30 09:00:00",), (None,)], "s STRING")
    got = [r.t for r in df.select(parsing.bar_timestamp("s").alias("t")).collect()]
    assert got == [dt.datetime(2025, 1, 6, 9, 0), None, None, None, None, None]


def test_bar_time_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 02:30:00",)], "s STRING")
        got = df.select(parsing.bar_timestamp("s").cast("string").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "2025-03-09 02:30:00"


def test_bar_date_is_strict(spark):
    df = spark.createDataFrame([("1301.T", None), ("1301", None), ("Date", None), ("", None),
                                ("1301.T", "2024-07-05"), ("2024-07-05", None)], "d STRING, x STRING")
    got = [r.b for r in df.select(parsing.bar_date("x", "d").alias("b")).collect()]
    assert got == [None, None, None, None, dt.date(2024, 7, 5), dt.date(2024, 7, 5)]


def test_numbers_parse_or_give_null(spark):
    df = spark.createDataFrame([("1000.0", "101.5"), (None, ""), ("12.5", "x")], "v STRING, p STRING")
    got = [(r.v, r.p) for r in df.select(parsing.whole_number("v").alias("v"), parsing.price("p").alias("p")).collect()]
    assert got == [(1000, 101.5), (None, None), (None, None)]


def test_previous_week_from_a_sunday(spark):
    w = calendar.previous_week(dt.date(2025, 1, 12))
    r = spark.range(1).select(*[c.alias(k) for k, c in w.items()]).first()
    assert (r.week_start, r.load_end, r.fetch_end) == (dt.date(2024, 12, 30), dt.date(2025, 1, 3), dt.date(2025, 1, 5))
    assert calendar.previous_week_dates(dt.date(2025, 1, 15)) == (dt.date(2025, 1, 6), dt.date(2025, 1, 10),
                                                                  dt.date(2025, 1, 12))


def test_date_attributes_use_iso_weeks(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 1),), (dt.date(2025, 1, 12),)], "d DATE")
    got = df.select(*calendar.date_dimension_columns("d")).collect()
    assert (got[0].year, got[0].week_of_year, got[0].day_of_week, got[0].day_name) == (2024, 1, 1, "Monday")
    assert (got[1].year, got[1].week_of_year, got[1].day_of_week, got[1].day_name) == (2021, 53, 5, "Friday")
    assert (got[2].day_of_week, got[2].is_weekend, got[2].is_holiday, got[2].date_key) == (7, True, False, 20250112)


def test_class_attribute_rules(spark):
    df = spark.createDataFrame([("JPY=X", "forex"), ("CNY=X", "forex"), ("^TPX", "index"), ("^FTSE", "index"),
                                ("1301.T", "stock"), ("1301.S", "stock")], "s STRING, c STRING")
    got = {r.symbol: (r.market, r.currency, r.exchange)
           for r in df.select(*keys.class_instrument_columns("s", "c")).collect()}
    assert got["JPY=X"] == ("forex", "JPY", "FX") and got["CNY=X"] == ("forex", None, "FX")
    assert got["^TPX"] == ("index", "JPY", "TSE") and got["^FTSE"] == ("index", None, None)
    assert got["1301.T"] == ("prime", "JPY", "TSE") and got["1301.S"] == ("unknown", "JPY", "TSE")


def _bars(spark, rows):
    return spark.createDataFrame(rows, "datetime_str STRING, close DOUBLE, high DOUBLE, low DOUBLE, open DOUBLE, "
                                       "volume BIGINT, symbol STRING, date_str STRING, year STRING, month STRING, "
                                       "day STRING")


def test_fact_partition_overwrite_keeps_other_partitions(spark, sf_small):
    wh = warehouse_jobs.fresh_warehouse(spark, sf_small, "test-wh")
    lake = read_table(spark, sf_small, "lake_rows")
    warehouse_jobs.run_weekly_load(spark, lake, wh, dt.date(2024, 8, 12), dt.datetime(2024, 8, 12, 14, 40))
    warehouse_jobs.run_weekly_load(spark, lake, wh, dt.date(2024, 8, 19), dt.datetime(2024, 8, 19, 14, 40))
    first_rows = W.read_fact(spark, wh).count()
    n_dims = (W.read_dim_date(spark, wh).count(), W.read_dim_instrument(spark, wh).count())
    warehouse_jobs.run_weekly_load(spark, lake, wh, dt.date(2024, 8, 19), dt.datetime(2024, 8, 20, 9, 0))
    again = W.read_fact(spark, wh)
    assert (W.read_dim_date(spark, wh).count(), W.read_dim_instrument(spark, wh).count()) == n_dims
    assert again.count() == first_rows
    ts = {r.load_timestamp for r in again.select("load_timestamp").distinct().collect()}
    assert dt.datetime(2024, 8, 12, 14, 40) in ts and dt.datetime(2024, 8, 20, 9, 0) in ts
    assert dt.datetime(2024, 8, 19, 14, 40) not in ts


def test_one_pass_replay_equals_run_by_run(spark, sf_small):
    lake = read_table(spark, sf_small, "lake_rows")
    runs = [(r.as_of, r.load_ts) for r in
            read_table(spark, sf_small, "load_runs").orderBy("load_ts", "run_id").collect()]
    a = warehouse_jobs.fresh_warehouse(spark, sf_small, "bulk")
    b = warehouse_jobs.fresh_warehouse(spark, sf_small, "literal")
    warehouse_jobs.apply_load_runs(spark, lake, a, runs)
    warehouse_jobs.apply_load_runs_one_by_one(spark, lake, b, runs)
    for read in (W.read_fact, W.read_dim_date, W.read_dim_instrument):
        x, y = read(spark, a), read(spark, b)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_unknown_market_fails(spark, sf_small):
    from marketlake.plans import audits
    with pytest.raises(ValueError):
        audits.stock_universe(spark, sf_small, "mothers")
    assert audits.stock_universe(spark, sf_small, "eft").count() == audits.stock_universe(spark, sf_small, "etf").count()
