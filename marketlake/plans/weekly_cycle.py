"""The Monday run: collect last week's bars of all asset classes into the lake, then load the week into the warehouse.

A journal beside the warehouse names the finished steps of each run.  A run that stopped goes on with the first step that
isn't in it.  Every step replaces what it writes, so that a step that stopped halfway is simply done again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import assets
from ..sinks import warehouse as W
from . import ingest_jobs, warehouse_jobs

JOURNAL = "as_of DATE, load_ts TIMESTAMP_NTZ, step STRING"


def cycle_steps(spark: SparkSession, tables_dir: str, lake_root: str, wh: W.Warehouse, as_of: dt.date, load_ts: dt.datetime,
                database: str | None = None) -> dict[str, Callable[[], object]]:
    """The steps in their order, by name: an ingest per stock market, pairs, indices, and the load."""
    steps = {f"ingest {market}": lambda m=market: ingest_jobs.run_ingest_stock(spark, tables_dir, lake_root, as_of, m, database=database)
             for market in assets.STOCK_DATASETS}
    steps |= {f"ingest {kind}": lambda k=kind: ingest_jobs.run_ingest_watched(spark, tables_dir, lake_root, k, as_of, database=database)
              for kind in ("forex", "index")}
    return steps | {"load": lambda: warehouse_jobs.weekly_load_from_lake(spark, lake_root, wh, as_of, load_ts)}


def run_weekly_cycle(spark: SparkSession, tables_dir: str, lake_root: str, wh: W.Warehouse, as_of: dt.date, load_ts: dt.datetime,
                     database: str | None = None) -> DataFrame:
    """Do the steps that the journal lacks for this run date and load time; returns the fact rows of the week."""
    journal, done = f"{wh.root.rstrip('/')}/finished_steps", set()
    if W.table_exists(spark, journal):
        held = spark.read.schema(JOURNAL).parquet(journal)
        done = {r["step"] for r in held.where((F.col("as_of") == F.lit(as_of)) & (F.col("load_ts") == F.lit(load_ts).cast("timestamp_ntz"))).collect()}
    for name, step in cycle_steps(spark, tables_dir, lake_root, wh, as_of, load_ts, database).items():
        if name not in done:
            step()
            spark.createDataFrame([(as_of, load_ts, name)], JOURNAL).coalesce(1).write.mode("append").parquet(journal)
    return warehouse_jobs.week_facts(spark, wh, as_of)


def cycle_status(spark: SparkSession, lake_root: str, as_of: dt.date) -> DataFrame:
    """The outcome of every symbol that the run's ingests asked for, in the columns of the fetch status report."""
    datasets = [*assets.STOCK_DATASETS.values(), assets.FOREX_DATASET, assets.INDEX_DATASET]
    return reduce(DataFrame.unionByName, [spark.read.parquet(ingest_jobs.status_path(lake_root, d, as_of)) for d in datasets])
