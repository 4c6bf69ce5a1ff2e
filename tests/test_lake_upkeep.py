"""Loads from lake files, the table of daily bars, lake history, gap refills, resumed cycles and instrument versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from marketlake import schemas
from marketlake.operators import dimensions as dims
from marketlake.operators.facts import monthly_activity
from marketlake.operators.history import fact_differences, lake_at, lake_history
from marketlake.plans import analytics_sql, daily_table, lake_recovery, warehouse_jobs, warehouse_sql, weekly_cycle
from marketlake.session import scratch_path
from marketlake.sinks import warehouse as W
from marketlake.sources.lake_files import refresh_file_dates, scan_bar_dates
from marketlake.sources.tables import read_table

CASES = {
    "daily_bars_table": (daily_table.daily_bars_table, analytics_sql.DAILY_BARS_TABLE),
    "instrument_history": (warehouse_jobs.instrument_history, warehouse_sql.INSTRUMENT_HISTORY),
    "warehouse_monthly_report": (warehouse_jobs.warehouse_monthly_report, warehouse_sql.WAREHOUSE_MONTHLY_REPORT),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_mid, odd_dir, name):
    job, sql = CASES[name]
    for tables in (sf_mid, odd_dir):
        assert_same(job(spark, tables), duck(tables, sql))


def local(path):
    return path.removeprefix("file:")


def files_below(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(local(path)) for f in names
            if f.startswith("part-")}


def land(path, day, header, *rows):
    """One made-up CSV file in a day directory."""
    folder = os.path.join(local(path), *(f"{k}={v}" for k, v in zip(("year", "month", "day"), day.split("-"))))
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"file-{len(os.listdir(folder))}.csv"), "w") as out:
        out.write("\n".join([header, *rows]) + "\n")


EIGHT, DAILY = "datetime,close,high,low,open,volume,symbol,date", "Date,Close,High,Low,Open,Volume,Symbol"


@pytest.fixture
def mixed_lake(spark):
    """A lake with all three layouts, and a snapshot whose bars are older than its directory."""
    root = scratch_path(spark, "test-lake")
    stock, forex = f"{root}/stock/price/jp_prime", f"{root}/forex/price/main"
    land(stock, "2024-07-30", EIGHT, "2024-07-30 09:00:00+09:00,1,1,1,1,5,1.T,2024-07-30")
    land(stock, "2024-07-30", EIGHT + ",extra", "2024-07-30 09:01:00+09:00,2,2,2,2,5,1.T,1.T,2024-07-30")
    land(stock, "2024-08-20", DAILY + ",Ticker", "2024-07-31,3,3,3,3,5,1.T,1.T", "2023-08-01,4,4,4,4,5,1.T,1.T")
    land(stock, "2024-08-21", EIGHT, "2024-08-21 09:00:00+09:00,9,9,9,9,5,1.T,2024-08-21")
    land(forex, "2024-08-20", DAILY, "2024-08-01,5,5,5,5,0,A=X")
    return root


def test_week_is_found_in_all_layouts(spark, mixed_lake):
    first, last = dt.date(2024, 7, 29), dt.date(2024, 8, 2)
    rows = scan_bar_dates(spark, mixed_lake, first, last)
    assert {(r["close"], r["extra_field"] or r["date_str"]) for r in rows.collect()} == {
        ("1", "2024-07-30"), ("2", "2024-07-30"), ("3", "2024-07-31"), ("4", "2023-08-01"), ("5", "2024-08-01")}
    read = "".join(rows.inputFiles())
    assert "day=20" in read and "day=30" in read and "day=21" not in read
    wh = W.Warehouse(scratch_path(spark, "test-wh"))
    facts = warehouse_jobs.weekly_load_from_lake(spark, mixed_lake, wh, dt.date(2024, 8, 5), dt.datetime(2024, 8, 5, 14, 40))
    assert Counter((r["close"], r["day"], r["datetime"] is None) for r in facts.collect()) == Counter(
        [(1.0, 30, False), (2.0, 30, False), (3.0, 20, True), (5.0, 20, True)])


def test_file_dates_follow_the_lake(spark, mixed_lake):
    before = refresh_file_dates(spark, mixed_lake).count()
    table = files_below(f"{mixed_lake}/_file_dates")
    refresh_file_dates(spark, mixed_lake)
    assert files_below(f"{mixed_lake}/_file_dates") == table
    land(f"{mixed_lake}/index/value/main", "2024-08-22", EIGHT, "bad value,1,1,1,1,1,^X,", "x,1,1,1,1,1,^X,2024-07-01")
    after = refresh_file_dates(spark, mixed_lake)
    assert after.count() == before + 1
    assert after.where("dataset LIKE 'index%'").first()["first_date"] == dt.date(2024, 7, 1)


def test_daily_bars_renew_only_touched_days(spark, sf_mid):
    lake = read_table(spark, sf_mid, "lake_rows")
    runs = [r["load_ts"] for r in read_table(spark, sf_mid, "load_runs").orderBy("load_ts").collect()]
    table = scratch_path(spark, "test-daily")
    daily_table.extend_daily_bars(spark, lake, table, runs[:8])
    old = files_below(table)
    days = daily_table.extend_daily_bars(spark, lake, table, runs)
    new = files_below(table)
    kept = {f: t for f, t in old.items() if not any(f"bar_date={day}" in f for day in days)}
    assert days and kept and kept.items() <= new.items() and not (old.keys() - kept.keys()) & new.keys()
    assert daily_table.extend_daily_bars(spark, lake, table, runs) == [] and files_below(table) == new
    assert_same(daily_table.read_daily_bars(spark, table).drop("loaded_at"),
                duck(sf_mid, analytics_sql.DAILY_BARS_TABLE).drop(columns="loaded_at"))


def test_runs_on_the_lake_as_it_stood(spark, sf_small):
    """One pass over the history leaves what single runs on the lake of their time leave."""
    history = lake_history(read_table(spark, sf_small, "lake_rows"), read_table(spark, sf_small, "lake_rewrites"))
    runs = [(r["as_of"], r["load_ts"]) for r in read_table(spark, sf_small, "load_runs").orderBy("load_ts").limit(9).collect()][4:]
    together, apart = (warehouse_jobs.fresh_warehouse(spark, sf_small, "test-history") for _ in range(2))
    warehouse_jobs.apply_load_runs(spark, history, together, runs, as_held=True)
    for as_of, load_ts in runs:
        warehouse_jobs.run_weekly_load(spark, lake_at(history, load_ts), apart, as_of, load_ts)
    rows = [Counter(tuple(r) for r in W.read_fact(spark, wh).collect()) for wh in (together, apart)]
    assert rows[0] and rows[0] == rows[1]


def test_history_spans(spark):
    schema = "dataset string, year string, month string, day string, close string, landed_at timestamp_ntz"
    at = lambda hour: dt.datetime(2024, 8, 5, hour)
    old = spark.createDataFrame([("d", "1", "1", "1", c, at(h)) for c, h in (("a", 1), ("a", 1), ("b", 3), ("c", 5), ("d", 9))], schema)
    new = spark.createDataFrame([("d", "1", "1", "1", c, at(h)) for c, h in (("x", 3), ("y", 7))], schema)
    history = lake_history(old, new)
    held = {h: sorted(r["close"] for r in lake_at(history, at(h)).collect()) for h in (0, 2, 3, 5, 8, 9)}
    assert held == {0: [], 2: ["a", "a"], 3: ["x"], 5: ["c", "x"], 8: ["y"], 9: ["d", "y"]}
    assert sorted(r["close"] for r in lake_at(history).collect()) == ["d", "y"]


def test_fact_differences_count_copies(spark):
    def frame(*rows):
        t = dt.datetime(2024, 8, 5, 9)
        return spark.createDataFrame([(20240805, key, t if timed else None, 1.0, 1.0, 1.0, close, 1, t, "stock", 2024, 8, day)
                                      for key, timed, close, day in rows], schemas.FACT_MARKET_DATA)

    loaded = frame((1, True, 5.0, 5), (1, True, 5.0, 5), (2, True, 5.0, 5), (3, False, 5.0, 5), (9, True, 1.0, 6))
    current = frame((1, True, 5.0, 5), (2, True, 6.0, 5), (3, False, 6.0, 5), (4, True, 7.0, 5), (9, True, None, 7))
    found = {r["day"]: tuple(r)[4:9] for r in fact_differences(loaded, current).collect()}
    assert found == {5: (4, 4, 3, 3, 1), 6: (1, 0, 0, 1, 0), 7: (0, 1, 1, 0, 0)}


def test_refill_adds_each_bar_once(spark, sf_small, mixed_lake):
    tables = [read_table(spark, sf_small, t) for t in ("listing", "fetch_requests", "provider_bars")]
    stored = files_below(mixed_lake)
    added = lake_recovery.refill_lake_gaps(spark, mixed_lake, *tables)
    assert added.count() > 0 and stored.items() <= files_below(mixed_lake).items()
    assert lake_recovery.refill_lake_gaps(spark, mixed_lake, *tables).count() == 0


AS_OF, LOAD_TS = dt.date(2024, 8, 12), dt.datetime(2024, 8, 12, 14, 40)


@pytest.fixture(scope="module")
def whole_cycle(spark, sf_small):
    """The facts of a run that nothing stopped."""
    wh = warehouse_jobs.fresh_warehouse(spark, sf_small, "test-cycle-wh")
    return Counter(map(tuple, weekly_cycle.run_weekly_cycle(spark, sf_small, scratch_path(spark, "test-cycle"), wh, AS_OF, LOAD_TS).collect()))


@pytest.mark.parametrize("stop", ["ingest prime", "ingest forex", "load"])
def test_stopped_cycle_resumes(spark, sf_small, monkeypatch, whole_cycle, stop):
    as_of, load_ts = AS_OF, LOAD_TS
    root, wh = scratch_path(spark, "test-cycle"), warehouse_jobs.fresh_warehouse(spark, sf_small, "test-cycle-wh")
    steps, done = weekly_cycle.cycle_steps, []

    def watched(*args, **kwargs):
        def run(name, step):
            done.append(name)
            step()
            if name == stop and done.count(name) == 1:
                raise OSError("made up: the run stops before the step is entered")
        return {name: (lambda n=name, s=step: run(n, s)) for name, step in steps(*args, **kwargs).items()}

    monkeypatch.setattr(weekly_cycle, "cycle_steps", watched)
    with pytest.raises(OSError):
        weekly_cycle.run_weekly_cycle(spark, sf_small, root, wh, as_of, load_ts)
    facts = Counter(map(tuple, weekly_cycle.run_weekly_cycle(spark, sf_small, root, wh, as_of, load_ts).collect()))
    assert done.count(stop) == 2 and len(done) == 8 and facts and facts == whole_cycle
    assert Counter(map(tuple, weekly_cycle.run_weekly_cycle(spark, sf_small, root, wh, as_of, load_ts).collect())) == facts and len(done) == 8
    status = weekly_cycle.cycle_status(spark, root, as_of)
    assert {"stock", "forex", "index"} == {r["asset_class"] for r in status.select("asset_class").distinct().collect()}


def test_listing_applied_again_changes_nothing(spark, odd_dir):
    listing = read_table(spark, odd_dir, "listing")
    once = dims.apply_listing(dims.repair_instruments(read_table(spark, odd_dir, "held_instruments")), listing)
    assert Counter(map(tuple, dims.apply_listing(once, listing).collect())) == Counter(map(tuple, once.collect()))


def test_report_skips_partitions_and_shared_keys(spark, sf_small):
    wh = W.Warehouse(scratch_path(spark, "test-report"))
    warehouse_jobs.warehouse_monthly_report(spark, sf_small, wh.root)
    facts, dates, instruments = W.read_fact(spark, wh), W.read_dim_date(spark, wh), W.read_dim_instrument(spark, wh)
    report = monthly_activity(facts, dates, instruments, since=dt.date(2024, 9, 1))
    assert {r["month"] for r in report.collect()} == {9}
    assert "dynamicpruning" in report._jdf.queryExecution().toString()
    other = instruments.where("instrument_type = 'stock'").withColumns({"symbol": F.lit("~"), "exchange": F.lit("other")})
    assert Counter(map(tuple, monthly_activity(facts, dates, instruments.unionByName(other)).collect())) == Counter(
        map(tuple, monthly_activity(facts, dates, instruments).collect()))
