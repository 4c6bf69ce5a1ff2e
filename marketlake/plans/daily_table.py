"""A day-partitioned table of daily bars that grows with the lake.

Return, volatility and breadth analytics need one bar per symbol and day.  This table keeps them, so that only the
days on which new rows landed are computed again; the partitions of all other days stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.rollups import daily_bars
from ..operators.typed import clean_bars, usable_bars
from ..session import scratch_path
from ..sinks.warehouse import table_exists
from ..sources.tables import read_table

DAILY_BARS = T.StructType([
    *(T.StructField(n, t) for n, t in (
        ("symbol", T.StringType()), ("asset_class", T.StringType()), ("open", T.DoubleType()), ("high", T.DoubleType()),
        ("low", T.DoubleType()), ("close", T.DoubleType()), ("volume", T.LongType()), ("bars", T.LongType()),
        ("loaded_at", T.TimestampNTZType()), ("bar_date", T.DateType()))),
])


def read_daily_bars(spark: SparkSession, table: str) -> DataFrame:
    """The table's bars in the columns of the daily rollup, plus the run that last renewed their day.

    Daily analytics take this frame in place of a rollup of the raw bars; a filter on ``bar_date`` skips partitions.
    """
    return spark.read.schema(DAILY_BARS).parquet(table).select(
        "symbol", "bar_date", "asset_class", "open", "high", "low", "close", "volume", "bars", "loaded_at")


def extend_daily_bars(spark: SparkSession, lake_rows: DataFrame, table: str, load_times: Iterable[dt.datetime]) -> list[dt.date]:
    """Take in the lake rows landed by each of the load times, in order, and return the renewed days.

    A run renews every day for which a usable row landed since the run before it.  Several runs are applied in one
    pass: a day is computed from all rows landed by the last of them, and stamped with the last run that renewed it.
    Runs up to the latest one that the table has seen are over, so that a repeated run changes nothing.
    """
    seen = None
    if table_exists(spark, table):
        seen = read_daily_bars(spark, table).agg(F.max("loaded_at")).first()[0]
    times = sorted(t for t in set(load_times) if seen is None or t > seen)
    if not times:
        return []
    moments = F.array(*[F.lit(t).cast("timestamp_ntz") for t in times])
    landed = lake_rows.where(F.col("landed_at") <= F.lit(times[-1]).cast("timestamp_ntz"))
    fresh = usable_bars(landed if seen is None else landed.where(F.col("landed_at") > F.lit(seen).cast("timestamp_ntz")))
    run = F.array_min(F.filter(moments, lambda t: t >= F.col("landed_at")))
    # One row per renewed day: the calendar bounds it.
    days = fresh.groupBy("bar_date").agg(F.max("landed_at").alias("landed_at")).select("bar_date", run.alias("loaded_at")).collect()
    if not days:
        return []
    renewed = spark.createDataFrame(days, "bar_date DATE, loaded_at TIMESTAMP_NTZ")
    # A usable row lies in the directory of its own day: literal days let the scan skip all others.
    parts = F.concat_ws("-", "year", "month", "day")
    rows = landed.where(parts.isin([d["bar_date"].isoformat() for d in days]))
    bars = daily_bars(clean_bars(rows)).join(F.broadcast(renewed), "bar_date")
    (bars.select(*DAILY_BARS.fieldNames()).hint("rebalance", "bar_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bar_date").parquet(table))
    return sorted(d["bar_date"] for d in days)


def daily_bars_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Build or extend the table by all listed load runs; returns its content."""
    table = table or scratch_path(spark, "daily-bars")
    runs = read_table(spark, tables_dir, "load_runs").select("load_ts").distinct().collect()
    extend_daily_bars(spark, read_table(spark, tables_dir, "lake_rows"), table, [r["load_ts"] for r in runs])
    return read_daily_bars(spark, table)
