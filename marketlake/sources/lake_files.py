"""Reading only those lake files that can hold a range of bar dates, whatever their layout.

A day directory is named after the day of its bars, but a snapshot puts bars of many days into one directory, so
directory names can't say what a load may skip.  A small table beside the datasets does: one row per
file with the least and greatest bar date in it and whether its rows have a date field.  Refreshing it lists the lake
and reads only files that are new or have changed.

Three layouts occur.  Rows of eight fields end with the bar's date; nine-field rows have the ticker before the
date; older daily files have no date field at all (the header ends with the symbol or the ticker), and
there the bar's date is its time field.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import bar_date, strict_date
from ..sinks.warehouse import replace_table, table_exists
from .lake_csv import ALL_DATASETS, CSV_OPTIONS, SCAN_SCHEMA, dataset_path

FILE_DATES = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("path", T.StringType()), T.StructField("size", T.LongType()),
    T.StructField("modified", T.TimestampType()), T.StructField("has_date_field", T.BooleanType()),
    T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType()),
])

# The row log's columns, which typed parsing and the loads start from.
STORED_COLUMNS = ("dataset", "year", "month", "day", "datetime_str", "close", "high", "low", "open", "volume", "symbol",
                  "date_str", "extra_field")
_STORED = T.StructType([T.StructField(c, T.StringType()) for c in STORED_COLUMNS])


def _day_only() -> Column:
    """The date of a row whose file has no date field."""
    return strict_date("datetime_str")


def _listed(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame | None:
    """Path, size and time of each file of a dataset (the contents aren't read), or None if nothing has landed."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(dataset_path(lake_root, dataset))
    except AnalysisException:
        return None
    return files.select(F.lit(dataset).alias("dataset"), F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_modification_time").alias("modified"))


def _date_ranges(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Per file: whether its rows have a date field, and the least and greatest bar date."""
    fields = T.StructType([f for f in SCAN_SCHEMA.fields if f.name not in ("year", "month", "day")])
    rows = spark.read.schema(fields).options(**CSV_OPTIONS | {"header": "false"}).option("recursiveFileLookup", "true").csv(paths)
    header = (F.lower("close") == "close") & (F.lower("symbol") == "symbol")
    dated = bar_date("f9", "f8")
    found = rows.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        # The last name that the header has after the symbol; files without a header are read as dated.
        F.coalesce(~F.lower(F.max(F.when(header, F.coalesce("f9", "f8", F.lit(""))))).isin("", "ticker"), F.lit(True)).alias("has_date_field"),
        *[f(c).alias(f"{name}_{kind}") for c, kind in ((dated, "dated"), (_day_only(), "plain")) for f, name in ((F.min, "first"), (F.max, "last"))])
    return found.select("path", "has_date_field", *[
        F.when(F.col("has_date_field"), F.col(f"{name}_dated")).otherwise(F.col(f"{name}_plain")).alias(f"{name}_date") for name in ("first", "last")])


def refresh_file_dates(spark: SparkSession, lake_root: str, datasets: Iterable[str] = ALL_DATASETS) -> DataFrame:
    """Bring the table of file dates up to date with the lake, and return it.

    Files that are gone leave the table, and files of other datasets stay in it.  The first refresh reads the whole lake.
    """
    datasets, table = list(datasets), f"{lake_root.rstrip('/')}/_file_dates"
    frames = [files for d in datasets if (files := _listed(spark, lake_root, d)) is not None]
    if not frames:
        return spark.createDataFrame([], FILE_DATES)
    listed = reduce(DataFrame.unionByName, frames)
    key = ["dataset", "path", "size", "modified"]
    if not table_exists(spark, table):
        ranges = _date_ranges(spark, [dataset_path(lake_root, d) for d in datasets if _listed(spark, lake_root, d) is not None])
        replace_table(listed.join(ranges, "path"), table, FILE_DATES)
    else:
        held = spark.read.schema(FILE_DATES).parquet(table)
        # One path for each file landed since the last refresh.
        fresh = [r["path"] for r in listed.join(held, key, "left_anti").select("path").collect()]
        gone = held.where(F.col("dataset").isin(datasets)).join(listed, key, "left_anti")
        if fresh or not gone.isEmpty():
            kept = held.join(listed, key, "left_semi").unionByName(held.where(~F.col("dataset").isin(datasets)))
            if fresh:
                kept = kept.unionByName(listed.join(_date_ranges(spark, [unquote(p) for p in fresh]), "path").select(*kept.columns))
            replace_table(kept, table, FILE_DATES)
    return spark.read.schema(FILE_DATES).parquet(table)


def scan_bar_dates(spark: SparkSession, lake_root: str, first: dt.date, last: dt.date,
                   datasets: Iterable[str] = ALL_DATASETS) -> DataFrame:
    """The stored rows of all files that hold a bar dated ``first`` to ``last``, in the row log's columns.

    The files hold other days too; the caller's own date filter decides.  Rows of files without a date field get
    the date of their time field.
    """
    dates = refresh_file_dates(spark, lake_root, datasets)
    near = dates.where(F.col("dataset").isin(list(datasets)) & (F.col("last_date") >= F.lit(first)) & (F.col("first_date") <= F.lit(last)))
    groups: dict[tuple[str, bool], list[str]] = {}
    for row in near.select("dataset", "has_date_field", "path").collect():
        groups.setdefault((row["dataset"], row["has_date_field"]), []).append(unquote(row["path"]))
    out = spark.createDataFrame([], _STORED)
    for (dataset, has_date_field), paths in groups.items():
        rows = spark.read.schema(SCAN_SCHEMA).options(**CSV_OPTIONS).option("basePath", dataset_path(lake_root, dataset)).csv(paths)
        date, extra = (F.col("f8"), F.col("f9")) if has_date_field else (_day_only().cast("string"), F.lit(None).cast("string"))
        out = out.unionByName(rows.withColumns({"dataset": F.lit(dataset), "date_str": date, "extra_field": extra}).select(*STORED_COLUMNS))
    return out
