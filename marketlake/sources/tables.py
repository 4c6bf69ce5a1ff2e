"""Reading the project's input tables (one Parquet dataset each under a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listing", "watchlist", "fetch_requests", "provider_bars", "lake_rows",
          "held_instruments", "held_dates", "load_runs")



def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``.

    Nothing is selected here: each job names its columns, so Catalyst prunes the
    scan's ``ReadSchema`` and pushes filters down to the Parquet reader.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
