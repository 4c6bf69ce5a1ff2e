"""The lake as it stood at a past time, and what a load of it missed.

Ingests add rows to the lake, and reruns replace whole day directories.  From the row log and the log of rewrites,
every row gets the span of time in which the lake held it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas

DIRECTORY = ("dataset", "year", "month", "day")


def lake_history(lake_rows: DataFrame, lake_rewrites: DataFrame) -> DataFrame:
    """All rows the lake ever held, with ``held_from`` and ``held_until`` (NULL: still held; never within the span).

    A rewrite replaces what its directory holds when it lands.  A row that lands with a rewrite counts as replaced.
    """
    columns = lake_rows.columns
    # One row per rewrite of a directory: few beside the rows of the directories.
    rewrites = lake_rewrites.select(*DIRECTORY, "landed_at").distinct()
    times = rewrites.groupBy(*DIRECTORY).agg(F.sort_array(F.collect_list("landed_at")).alias("rewritten"))
    old = lake_rows.join(times, list(DIRECTORY), "left").withColumn(
        "held_until", F.get(F.filter("rewritten", lambda t: t >= F.col("landed_at")), F.lit(0)))
    following = rewrites.withColumn("held_until", F.lead("landed_at").over(Window.partitionBy(*DIRECTORY).orderBy("landed_at")))
    new = lake_rewrites.select(*columns).join(following, [*DIRECTORY, "landed_at"])
    return old.select(*columns, "held_until").unionByName(new.select(*columns, "held_until")).withColumn("held_from", F.col("landed_at"))


def lake_at(history: DataFrame, moment: dt.datetime | None = None) -> DataFrame:
    """The rows that the lake held at ``moment``, or holds now."""
    if moment is None:
        return history.where(F.col("held_until").isNull())
    t = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("held_from") <= t) & (F.col("held_until").isNull() | (F.col("held_until") > t)))


def fact_differences(loaded: DataFrame, current: DataFrame) -> DataFrame:
    """Per fact partition, how the loaded rows differ from those that the lake would give now.

    Rows are equal when all columns but the load time are, and copies count: ``missing`` are copies that only the current
    side has, ``surplus`` those that only the loaded side has, and ``revised`` the missing ones whose instrument and time
    occur in a surplus row.  Both sides are counted in one aggregation, not joined.
    """
    values = [f.name for f in schemas.FACT_MARKET_DATA.fields if f.name != "load_timestamp"]
    part = list(schemas.FACT_PARTITIONS)
    both = loaded.select(*values, "load_timestamp", F.lit(1).alias("l"), F.lit(0).alias("c")).unionByName(
        current.select(*values, F.lit(None).cast("timestamp_ntz").alias("load_timestamp"), F.lit(0).alias("l"), F.lit(1).alias("c")))
    rows = both.groupBy(*values).agg(F.sum("l").alias("l"), F.sum("c").alias("c"), F.max("load_timestamp").alias("t"))
    bars = rows.groupBy(*part, "instrument_key", "datetime").agg(
        F.sum("l").alias("l"), F.sum("c").alias("c"), F.max("t").alias("t"),
        F.sum(F.greatest(F.col("c") - F.col("l"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("l") - F.col("c"), F.lit(0))).alias("surplus"))
    revised = F.when(F.col("datetime").isNotNull() & (F.col("surplus") > 0), F.col("missing")).otherwise(0)
    return bars.groupBy(*part).agg(
        F.sum("l").alias("loaded_rows"), F.sum("c").alias("current_rows"), F.sum("missing").alias("missing"),
        F.sum("surplus").alias("surplus"), F.sum(revised).alias("revised"), F.max("t").alias("loaded_at"))
