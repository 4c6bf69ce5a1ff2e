"""Restoring lake rows from the provider's responses: a lost lake as a whole, or the bars that a lake lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import assets, schemas
from ..operators.fetch import latest_requests
from ..operators.typed import usable_bars
from ..session import cut_lineage
from ..sinks.lake import DAY_PARTITIONS, dated_rows, lake_append
from ..sources.lake_csv import (ALL_DATASETS, CSV_OPTIONS, CSV_WRITE_OPTIONS, dataset_exists, dataset_path, register_raw_tables,
                                scan_stored)
from ..streaming.jobs import TARGET_KEYS, TARGET_ORDER, latest_per_key

DATASET_PARTITIONS = ("asset_class", "bar_interval")
_TYPED = ", ".join(f"{c} {'DOUBLE' if c in ('close', 'high', 'low', 'open') else 'BIGINT' if c == 'volume' else 'STRING'}"
                   for c in (*schemas.LAKE_TEXT_FIELDS, *DATASET_PARTITIONS, *DAY_PARTITIONS))


def rebuild_lake(spark: SparkSession, fetch_requests: DataFrame, provider_bars: DataFrame, lake_root: str, database: str | None = None) -> DataFrame:
    """Write the bars of every response to a new lake and return its rows.

    A response is the latest request of a symbol, class, interval and week, and gives nothing if it raised.  One write
    sends all rows to their datasets, ``asset_class=<class>/bar_interval=<interval>``, and day directories.  Bars without a
    time lie under the day of their request.
    """
    responses = latest_requests(fetch_requests).where(F.col("error_text").isNull())
    bars = responses.select("request_id", "requested_at", "symbol", *DATASET_PARTITIONS).join(provider_bars, "request_id")
    rows = dated_rows(bars, DATASET_PARTITIONS, run_date=F.to_date("requested_at"))
    (rows.hint("rebalance", *DATASET_PARTITIONS, *DAY_PARTITIONS).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
     .partitionBy(*DATASET_PARTITIONS, *DAY_PARTITIONS).csv(lake_root))
    if database:
        options = ", ".join(f"'{k}' '{v}'" for k, v in CSV_OPTIONS.items() if k != "mode").replace("'\\'", "'\\\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{lake_root.rstrip('/')}/_catalog'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.bars ({_TYPED}) USING csv OPTIONS ({options}) "
                  f"PARTITIONED BY ({', '.join([*DATASET_PARTITIONS, *DAY_PARTITIONS])}) LOCATION '{lake_root}'")
        spark.catalog.recoverPartitions(f"`{database}`.bars")
    return spark.read.schema(_TYPED).options(**CSV_OPTIONS).csv(lake_root).select(
        *DATASET_PARTITIONS, *schemas.LAKE_TEXT_FIELDS, *DAY_PARTITIONS)


def response_datasets(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Bars with the lake dataset that they belong to; stocks of no known market are left out."""
    markets = {assets.MARKET_LABELS[market]: dataset for market, dataset in assets.STOCK_DATASETS.items()}
    markets = F.create_map(*[F.lit(x) for pair in markets.items() for x in pair])
    listed = listing.select(F.concat(F.col("code").cast("string"), F.lit(assets.STOCK_SUFFIX)).alias("symbol"),
                            markets[F.col("segment")].alias("stock_dataset")).where("stock_dataset is not null")
    dataset = (F.when(F.col("asset_class") == "stock", F.col("stock_dataset")).when(F.col("asset_class") == "forex", assets.FOREX_DATASET)
               .when(F.col("asset_class") == "index", assets.INDEX_DATASET))
    return bars.join(listed, "symbol", "left").withColumn("dataset", dataset).where("dataset is not null").drop("stock_dataset")


def refill_lake_gaps(spark: SparkSession, lake_root: str, listing: DataFrame, fetch_requests: DataFrame, provider_bars: DataFrame,
                     database: str | None = None) -> DataFrame:
    """Append the one-minute bars that the provider returned and the lake lacks; returns the added rows.

    A bar is there if the lake has a usable row of its symbol and time, whatever the prices.  Stored rows stay as they
    are.  Added rows are usable themselves, so running it again, also after a stop halfway, adds only what is still missing.
    """
    asked = fetch_requests.where((F.col("bar_interval") == "1m") & F.col("error_text").isNull())
    returned = asked.join(provider_bars, "request_id")
    columns = [*TARGET_KEYS, *TARGET_ORDER, "asset_class", "utc_offset_minutes", "open", "high", "low", "close", "volume"]
    bars = latest_per_key(returned, TARGET_KEYS, TARGET_ORDER, columns).where("close is not null and bar_time is not null")
    present = [d for d in ALL_DATASETS if dataset_exists(spark, lake_root, d)]
    if present:
        held = usable_bars(scan_stored(spark, lake_root, present), keep=()).select("symbol", "bar_time")
        bars = bars.join(held, ["symbol", "bar_time"], "left_anti")
    added = cut_lineage(dated_rows(response_datasets(bars, listing), ("dataset",)))
    datasets = [r["dataset"] for r in added.select("dataset").distinct().collect()]
    for dataset in datasets:
        lake_append(added.where(F.col("dataset") == dataset), dataset_path(lake_root, dataset))
    if database and datasets:
        register_raw_tables(spark, lake_root, database, datasets)
    return added.select("dataset", *schemas.LAKE_TEXT_FIELDS, *DAY_PARTITIONS)
