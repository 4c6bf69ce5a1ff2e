"""Jobs on a lake or warehouse that already holds data."""

from __future__ import annotations

import pytest

from marketlake import schemas
from marketlake.functions import parsing
from marketlake.plans import warehouse_jobs
from marketlake.session import scratch_path
from marketlake.sinks import warehouse as W


def test_only_decimal_text_is_a_number(spark):
    texts = ["1", "-2.5", " 3.0 ", "1e3", ".5", "12d", "1f", "0x1p3", "NaN", "Infinity", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parsing.price("t").alias("p")).collect()
    assert [r["p"] for r in rows] == [1.0, -2.5, 3.0, 1000.0, 0.5] + [None] * 7


def test_replacing_a_table_leaves_no_old_partition_and_survives_a_failure(spark):
    path = scratch_path(spark, "replaced")
    schema = schemas.DIM_DATE
    row = spark.sql("select 20240101 date_key, date'2024-01-01' full_date, 2024 year, 1 month, 1 day, 1 day_of_week, "
                    "'Monday' day_name, 1 week_of_year, 1 quarter, false is_weekend, false is_holiday")
    W.replace_table(row, path, schema, ("year",))
    with pytest.raises(Exception):
        W.replace_table(row.selectExpr("* except (month)", "cast(raise_error('made up') as int) month"), path, schema, ("year",))
    assert spark.read.parquet(path).count() == 1
    W.replace_table(row.selectExpr("* except (year)", "2025 year"), path, schema, ("year",))
    assert [r["year"] for r in spark.read.parquet(path).collect()] == [2025]


def test_second_upsert_appends_nothing(spark, sf_small):
    wh = warehouse_jobs.fresh_warehouse(spark, sf_small, "twice")
    for upsert in (warehouse_jobs.upsert_dim_date, warehouse_jobs.upsert_dim_instrument_stock):
        assert upsert(spark, sf_small, warehouse=wh.root).count() > 0
        assert upsert(spark, sf_small, warehouse=wh.root).count() == 0


def test_second_week_returns_its_own_facts(spark, sf_small):
    wh = warehouse_jobs.fresh_warehouse(spark, sf_small, "weeks")
    for as_of, first, last in (("2024-08-12", 20240805, 20240809), ("2024-08-19", 20240812, 20240816)):
        keys = [r["date_key"] for r in warehouse_jobs.weekly_load(spark, sf_small, as_of, warehouse=wh.root).select("date_key").distinct().collect()]
        assert keys and all(first <= k <= last for k in keys)
