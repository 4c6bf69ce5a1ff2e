"""A stream and the weekly loads that write one warehouse, batches delivered again and stopped batches included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.plans import warehouse_jobs as jobs
from marketlake.sinks import warehouse as W
from marketlake.sources.tables import read_table
from marketlake.streaming.jobs import lake_to_fact_batch

COLUMNS = ["date_key", "instrument_key", "datetime", "close", "volume", "instrument_type", "year", "month", "day"]
AS_OF, LOAD_TS = dt.date(2024, 8, 12), dt.datetime(2024, 8, 12, 14, 40)


def facts(spark, wh):
    return Counter(tuple(r) for r in W.read_fact(spark, wh).select(*COLUMNS).collect())


def test_stream_and_load_share_a_warehouse(spark, sf_small):
    wh = jobs.fresh_warehouse(spark, sf_small, "test-shared")
    lake = read_table(spark, sf_small, "lake_rows")
    early, late = (lake.where(F.expr(f"landed_at {side} TIMESTAMP_NTZ '2024-08-12 14:40:00'")) for side in ("<=", ">"))
    jobs.run_weekly_load(spark, early, wh, AS_OF, LOAD_TS)
    loaded = facts(spark, wh)
    lake_to_fact_batch(spark, wh, late, 0, "s")
    both = facts(spark, wh)
    assert loaded and both > loaded
    lake_to_fact_batch(spark, wh, late, 0, "s")
    assert facts(spark, wh) == both
    # The load replaces its partitions, streamed rows included, and a finished batch doesn't bring them back.
    jobs.run_weekly_load(spark, lake, wh, AS_OF, LOAD_TS)
    reloaded = facts(spark, wh)
    lake_to_fact_batch(spark, wh, late, 0, "s")
    assert facts(spark, wh) == reloaded


def test_stopped_batch_is_completed_once(spark, sf_small, monkeypatch):
    lake = read_table(spark, sf_small, "lake_rows")
    whole, stopped = (jobs.fresh_warehouse(spark, sf_small, "test-batch") for _ in range(2))
    lake_to_fact_batch(spark, whole, lake, 3, "s")
    create = type(spark).createDataFrame

    def fails_at_the_end(self, data, *args, **kwargs):
        if isinstance(data, list) and data and data[0][-1] is True:
            raise OSError("made up: the executor that enters the batch is lost")
        return create(self, data, *args, **kwargs)

    monkeypatch.setattr(type(spark), "createDataFrame", fails_at_the_end)
    with pytest.raises(OSError):
        lake_to_fact_batch(spark, stopped, lake, 3, "s")
    monkeypatch.undo()
    assert facts(spark, stopped) == facts(spark, whole)
    lake_to_fact_batch(spark, stopped, lake, 3, "s")
    assert facts(spark, stopped) == facts(spark, whole)
