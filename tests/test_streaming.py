"""Streaming jobs across restarts: files landing between runs, one checkpoint folder.

The responses and lake rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from marketlake.sinks import warehouse as W
from marketlake.streaming import jobs


def _land(spark, rows, schema, folder, name):
    """Write one file into a stream source folder, newer than the files already there."""
    tmp = tempfile.mkdtemp(prefix="land-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(tmp, part), target)
    stamp = time.time() + len(os.listdir(folder)) * 10
    os.utime(target, (stamp, stamp))


def _response(request_id, symbol, requested_at, bar_time, close, volume=100):
    return (request_id, symbol, "stock", "1m", requested_at, None, bar_time, 540, close, close, close, close, volume)


def test_latest_bar_state_survives_a_restart(spark):
    source = tempfile.mkdtemp(prefix="resp-src-")
    target = os.path.join(tempfile.mkdtemp(prefix="latest-"), "t")
    ckpt = tempfile.mkdtemp(prefix="latest-ckpt-")
    t0 = dt.datetime(2024, 7, 8, 12, 0)
    _land(spark, [_response(1, "AAA.T", t0, dt.datetime(2024, 7, 5, 15, 0), 10.0),
                  _response(1, "AAA.T", t0, dt.datetime(2024, 7, 5, 15, 1), 11.0)],
          jobs.RESPONSE_SCHEMA, source, "a")
    jobs.run_to_completion(jobs.stream_latest_bar(spark, source, target, ckpt))
    # A rerun revises the latest bar; an older request for an earlier bar arrives too.
    _land(spark, [_response(2, "AAA.T", t0 + dt.timedelta(days=1), dt.datetime(2024, 7, 5, 15, 1), 12.0),
                  _response(3, "BBB.T", t0, dt.datetime(2024, 7, 5, 9, 0), 5.0)],
          jobs.RESPONSE_SCHEMA, source, "b")
    jobs.run_to_completion(jobs.stream_latest_bar(spark, source, target, ckpt))
    got = {r.symbol: (r.bar_time, r.close, r.request_id) for r in spark.read.parquet(target).collect()}
    assert got == {"AAA.T": (dt.datetime(2024, 7, 5, 15, 1), 12.0, 2),
                   "BBB.T": (dt.datetime(2024, 7, 5, 9, 0), 5.0, 3)}


def test_keyed_upsert_never_takes_an_older_value(spark):
    source = tempfile.mkdtemp(prefix="keyed-src-")
    target = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")
    ckpt = tempfile.mkdtemp(prefix="keyed-ckpt-")
    t0 = dt.datetime(2024, 7, 8, 12, 0)
    bar = dt.datetime(2024, 7, 5, 15, 0)
    _land(spark, [_response(2, "AAA.T", t0 + dt.timedelta(days=1), bar, 20.0)], jobs.RESPONSE_SCHEMA, source, "a")
    jobs.run_to_completion(jobs.stream_provider_to_lake(spark, source, target, ckpt))
    # The original request arrives after its rerun: it must not replace the newer value.
    _land(spark, [_response(1, "AAA.T", t0, bar, 10.0)], jobs.RESPONSE_SCHEMA, source, "b")
    jobs.run_to_completion(jobs.stream_provider_to_lake(spark, source, target, ckpt))
    rows = jobs.read_keyed_bars(spark, target).collect()
    assert [(r.close, r.request_id) for r in rows] == [(20.0, 2)]


def _lake_row(dataset, symbol, day, minute, landed):
    d = f"2024-07-{day:02d}"
    return (dataset, "2024", "07", f"{day:02d}", f"{d} 09:{minute:02d}:00+09:00", "10.5", "11", "10", "10.2", "100",
            symbol, d, None, landed)


def test_lake_to_fact_restart_neither_skips_nor_repeats(spark):
    source = tempfile.mkdtemp(prefix="lake-src-")
    wh = W.Warehouse(tempfile.mkdtemp(prefix="stream-wh-"))
    ckpt = tempfile.mkdtemp(prefix="lake-ckpt-")
    landed = dt.datetime(2024, 7, 8, 13, 0)
    _land(spark, [_lake_row("stock/price/jp_prime", "AAA.T", 1, m, landed) for m in range(3)]
          + [_lake_row("stock/price/jp_prime", "AAA.T", 6, 0, landed)],  # a Saturday bar: not loaded
          jobs.LAKE_ROW_SCHEMA, source, "a")
    jobs.run_to_completion(jobs.stream_lake_to_fact(spark, source, wh, ckpt))
    # The same symbol lands later in the forex dataset: its first class (stock) holds.
    _land(spark, [_lake_row("forex/price/main", "AAA.T", 2, 0, landed + dt.timedelta(days=7)),
                  _lake_row("stock/price/jp_prime", "BBB.T", 2, 0, landed + dt.timedelta(days=7))],
          jobs.LAKE_ROW_SCHEMA, source, "b")
    jobs.run_to_completion(jobs.stream_lake_to_fact(spark, source, wh, ckpt))
    jobs.run_to_completion(jobs.stream_lake_to_fact(spark, source, wh, ckpt))
    fact = W.read_fact(spark, wh)
    assert fact.count() == 4
    assert {r.instrument_type for r in fact.select("instrument_type").distinct().collect()} == {"stock"}
    dims = W.read_dim_instrument(spark, wh).collect()
    assert sorted((r.symbol, r.instrument_type) for r in dims) == [("AAA.T", "stock"), ("BBB.T", "stock")]
    assert W.read_dim_date(spark, wh).count() == 2


def test_daily_counts_hold_all_rows_of_a_landing_that_spans_batches(spark):
    source = tempfile.mkdtemp(prefix="counts-src-")
    out, ckpt = tempfile.mkdtemp(prefix="counts-"), tempfile.mkdtemp(prefix="counts-ckpt-")
    landed = dt.datetime(2024, 7, 8, 13, 0)
    for name in ("a", "b", "c"):
        _land(spark, [_lake_row("stock/price/jp_prime", "AAA.T", 5, m, landed) for m in range(4)], jobs.LAKE_ROW_SCHEMA, source, name)
    for days in (31, 62):  # Rows without a bar date only let time pass.
        _land(spark, [(*[None] * 13, landed + dt.timedelta(days=days))], jobs.LAKE_ROW_SCHEMA, source, f"d{days}")
    for query in jobs.stream_daily_bar_counts(spark, source, out, ckpt):
        jobs.run_to_completion(query)
    rows = jobs.daily_bar_counts_result(spark, out).collect()
    assert [tuple(r) for r in rows] == [("stock/price/jp_prime", dt.date(2024, 7, 5), 12, 0)]
