"""The Parquet warehouse: table locations, creation, appends and partition overwrites.

Tables are addressed by path.  Writes that must replace only some partitions
use dynamic partition overwrite set *on the writer*, so the session's default
(static overwrite, which would wipe the table) never applies.  Spark's commit
protocol stages the output and moves it into place at job commit, so readers
never see a half-written partition, and a failed write leaves the old data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from .. import schemas
from ..session import cut_lineage, scratch_path


@dataclass(frozen=True)
class Warehouse:
    """Locations of the three warehouse tables and the ledger of stream batches under one root folder."""

    root: str

    @property
    def dim_date(self) -> str:
        return f"{self.root.rstrip('/')}/dim_date"

    @property
    def dim_instrument(self) -> str:
        return f"{self.root.rstrip('/')}/dim_instrument"

    @property
    def fact_market_data(self) -> str:
        return f"{self.root.rstrip('/')}/fact_market_data"

    @property
    def stream_batches(self) -> str:
        return f"{self.root.rstrip('/')}/stream_batches"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists (resolving a path lists it; no Spark job runs)."""
    try:
        spark.read.format("parquet").schema("x INT").load(path)
        return True
    except AnalysisException:
        return False


def create_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create any missing table as an empty, typed Parquet table (existing ones are untouched)."""
    for path, schema, parts in (
        (wh.dim_date, schemas.DIM_DATE, ()),
        (wh.dim_instrument, schemas.DIM_INSTRUMENT, ()),
        (wh.fact_market_data, schemas.FACT_MARKET_DATA, schemas.FACT_PARTITIONS),
    ):
        if table_exists(spark, path):
            continue
        writer = spark.createDataFrame([], schema).write.mode("ignore")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)


def read_dim_date(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(schemas.DIM_DATE).parquet(wh.dim_date)


def read_dim_instrument(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(schemas.DIM_INSTRUMENT).parquet(wh.dim_instrument)


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(schemas.FACT_MARKET_DATA).parquet(wh.fact_market_data)


def append_rows(rows: DataFrame, path: str, schema) -> None:
    """Append rows to an insert-only table; held rows are never rewritten."""
    rows.select(*[f.name for f in schema.fields]).write.mode("append").parquet(path)


def replace_table(rows: DataFrame, path: str, schema, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a whole table, partitions without new rows included.

    The rows are first written to the shared checkpoint folder, so a failure in computing them leaves
    the old table whole, and a table may be replaced by rows read from it.
    """
    spark = rows.sparkSession
    staged = scratch_path(spark, "replacement")
    rows.select(*[f.name for f in schema.fields]).write.parquet(staged)
    ready = spark.read.schema(schema).parquet(staged)
    if partition_by:
        ready = ready.hint("rebalance", *partition_by)
    writer = ready.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_fact_partitions(rows: DataFrame, wh: Warehouse) -> None:
    """Replace exactly the (instrument_type, year, month, day) partitions that receive rows.

    Other partitions survive, and an empty input changes nothing.  The
    ``rebalance`` hint adds one shuffle on the partition columns so each day
    directory gets few, well-sized files; adaptive execution splits a day that
    is too big for one task instead of sending it to a single writer.
    """
    cols = [f.name for f in schemas.FACT_MARKET_DATA.fields]
    (rows.select(*cols).hint("rebalance", *schemas.FACT_PARTITIONS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*schemas.FACT_PARTITIONS).parquet(wh.fact_market_data))


BATCHES = StructType([StructField("stream", StringType()), StructField("batch_id", LongType()),
                      StructField("load_timestamp", TimestampNTZType()), StructField("finished", BooleanType())])


def _batch_entries(spark: SparkSession, wh: Warehouse, stream: str, batch_id: int) -> list:
    if not table_exists(spark, wh.stream_batches):
        return []
    held = spark.read.schema(BATCHES).parquet(wh.stream_batches)
    return held.where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).collect()


def append_fact_batch(rows: DataFrame, wh: Warehouse, stream: str, batch_id: int) -> None:
    """Append one stream batch to its fact partitions, once, however often the batch is delivered.

    The warehouse keeps a ledger of batches.  A batch is entered with its load time before its rows are written, and
    entered as finished afterwards.  A finished batch adds nothing again, even if a load has replaced its partitions since.
    A batch that was entered but not finished may have left some of its files: its partitions are
    rewritten without the rows of its load time, which no other writer uses.  ``rows`` need no load time.
    """
    spark = rows.sparkSession
    entries = _batch_entries(spark, wh, stream, batch_id)
    if any(e["finished"] for e in entries):
        return

    def enter(stamp: dt.datetime, finished: bool) -> None:
        spark.createDataFrame([(stream, batch_id, stamp, finished)], BATCHES).coalesce(1).write.mode("append").parquet(wh.stream_batches)

    stamp = entries[0]["load_timestamp"] if entries else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cols = [f.name for f in schemas.FACT_MARKET_DATA.fields]
    stamped = rows.withColumn("load_timestamp", F.lit(stamp).cast("timestamp_ntz")).select(*cols)
    if entries:
        stamped = cut_lineage(stamped)
        touched = stamped.select(*schemas.FACT_PARTITIONS).distinct()
        others = read_fact(spark, wh).join(touched, list(schemas.FACT_PARTITIONS), "left_semi").where(
            ~F.col("load_timestamp").eqNullSafe(F.lit(stamp).cast("timestamp_ntz"))).select(*cols)
        overwrite_fact_partitions(cut_lineage(stamped.unionByName(others)), wh)
    else:
        enter(stamp, False)
        (stamped.hint("rebalance", *schemas.FACT_PARTITIONS).write.mode("append")
         .partitionBy(*schemas.FACT_PARTITIONS).parquet(wh.fact_market_data))
    enter(stamp, True)


def register_tables(spark: SparkSession, wh: Warehouse, database: str) -> None:
    """Declare the three tables in the session catalog over their paths and make
    every partition written so far visible (path writes bypass the catalog)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{wh.root.rstrip('/')}/_catalog'")
    ddl = {
        "dim_date": (wh.dim_date, schemas.DIM_DATE, ()),
        "dim_instrument": (wh.dim_instrument, schemas.DIM_INSTRUMENT, ()),
        "fact_market_data": (wh.fact_market_data, schemas.FACT_MARKET_DATA, schemas.FACT_PARTITIONS),
    }
    for name, (path, schema, parts) in ddl.items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING parquet{part} "
                  f"LOCATION '{path}'")
        if parts:
            spark.catalog.recoverPartitions(f"`{database}`.`{name}`")
