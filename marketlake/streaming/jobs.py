"""Structured Streaming jobs over landed lake files and provider responses.

Each job reads a folder of Parquet files as a stream (new files are picked up
in arrival order), keeps its progress in a checkpoint folder so a restart
neither skips nor repeats input, and writes through ``foreachBatch`` with
writes that are idempotent per batch, so a batch replayed after a failure
leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from .. import schemas
from ..functions.calendar import date_dimension_columns
from ..functions.keys import class_instrument_columns
from ..functions.parsing import bar_date as bar_date_expr
from ..functions.parsing import wall_seconds
from ..operators import dimensions as dims
from ..operators.facts import fact_rows
from ..operators.typed import typed_lake_bars
from ..session import cut_lineage
from ..sinks import warehouse as W

LAKE_ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in
     ("dataset", "year", "month", "day", "datetime_str", "close", "high", "low", "open", "volume", "symbol",
      "date_str", "extra_field")] + [T.StructField("landed_at", T.TimestampNTZType(), True)])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True), T.StructField("symbol", T.StringType(), True),
    T.StructField("asset_class", T.StringType(), True), T.StructField("bar_interval", T.StringType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True), T.StructField("error_text", T.StringType(), True),
    T.StructField("bar_time", T.TimestampNTZType(), True), T.StructField("utc_offset_minutes", T.IntegerType(), True),
    T.StructField("open", T.DoubleType(), True), T.StructField("high", T.DoubleType(), True),
    T.StructField("low", T.DoubleType(), True), T.StructField("close", T.DoubleType(), True),
    T.StructField("volume", T.LongType(), True),
])


def read_file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``source``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def run_to_completion(query) -> None:
    """Process everything available, then stop (for bounded replays and tests)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- lake -> fact

def lake_to_fact_batch(spark: SparkSession, wh: W.Warehouse, batch: DataFrame, batch_id: int, stream: str = "lake") -> None:
    """Load one micro-batch of landed lake rows into the warehouse.

    New symbols get one instrument row whose type is the class of their
    earliest-landed row (ties go to stock, then forex, then index); new bar
    dates of loadable rows get date rows.  Both are appended before the facts.
    The dimension appends anti-join against what is held, and the fact append
    keeps a ledger of batches, so a replay adds nothing twice.  Fact rows lie in
    the same partitions as those of the weekly loads, which may replace them.
    """
    rows = cut_lineage(batch)
    typed = typed_lake_bars(rows, keep=("year", "month", "day", "landed_at"))
    present = typed.where(dims.present_symbol())
    held = W.read_dim_instrument(spark, wh).select("symbol").where(F.col("symbol").isNotNull())
    first = (present.groupBy("symbol")
             .agg(F.min(F.struct("landed_at", dims.class_rank().alias("r"))).alias("k"))
             .select("symbol", dims.class_of_rank("k.r").alias("asset_class"))
             .join(held, "symbol", "left_anti"))
    W.append_rows(first.select(*class_instrument_columns("symbol", "asset_class")), wh.dim_instrument,
                  schemas.DIM_INSTRUMENT)
    loadable = present.where(F.weekday("bar_date") < 5)
    held_dates = W.read_dim_date(spark, wh).select("date_key")
    new_dates = (loadable.select(F.col("bar_date").alias("d")).distinct()
                 .select(*date_dimension_columns("d")).join(held_dates, "date_key", "left_anti"))
    W.append_rows(new_dates, wh.dim_date, schemas.DIM_DATE)
    facts = fact_rows(loadable, W.read_dim_instrument(spark, wh), W.read_dim_date(spark, wh), F.lit(None))
    W.append_fact_batch(facts, wh, stream, batch_id)


def stream_lake_to_fact(spark: SparkSession, source: str, wh: W.Warehouse, checkpoint: str,
                        files_per_batch: int = 1):
    """Start the continuous lake-to-warehouse load; returns the running query.

    The checkpoint folder names the stream in the warehouse's ledger: batch numbers start anew with a new checkpoint.
    """
    W.create_tables(spark, wh)
    stream = read_file_stream(spark, source, LAKE_ROW_SCHEMA, files_per_batch)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda b, i: lake_to_fact_batch(spark, wh, b, i, checkpoint)).start())


# ------------------------------------------------------ provider -> lake table

def latest_per_key(rows: DataFrame, keys: tuple[str, ...], order: tuple[str, ...], cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` values (a partially aggregated max over a struct)."""
    rest = [c for c in cols if c not in keys and c not in order]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("k"))
    return best.select(*keys, *[F.col(f"k.{c}").alias(c) for c in (*order, *rest)])


TARGET_KEYS = ("symbol", "bar_interval", "bar_time")
TARGET_ORDER = ("requested_at", "request_id")
TARGET_COLUMNS = ["symbol", "bar_interval", "bar_time", "requested_at", "request_id", "utc_offset_minutes", "open",
                  "high", "low", "close", "volume", "bar_date"]


def merge_responses_batch(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Upsert one micro-batch of provider responses into the keyed bar table.

    The table is partitioned by bar date; only the dates the batch touches are
    read, merged (the latest request per key wins) and replaced.  The merge is
    a max by (requested_at, request_id), so replaying a batch, or applying an
    older one again, never puts an older value over a newer one.
    """
    bars = (batch.where(F.col("error_text").isNull() & F.col("bar_time").isNotNull())
            .withColumn("bar_date", F.to_date("bar_time")))
    incoming = cut_lineage(latest_per_key(bars, TARGET_KEYS, TARGET_ORDER, TARGET_COLUMNS))
    if W.table_exists(spark, target):
        # Literal days, bounded by the calendar, let the scan skip all other partitions.
        days = [r.bar_date for r in incoming.select("bar_date").distinct().collect()]
        current = spark.read.schema(_target_schema()).parquet(target).where(F.col("bar_date").isin(days))
        merged = latest_per_key(incoming.unionByName(current.select(*incoming.columns)), TARGET_KEYS,
                                TARGET_ORDER, TARGET_COLUMNS)
    else:
        merged = incoming
    staged = cut_lineage(merged)
    (staged.select(*TARGET_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bar_date").parquet(target))


def _target_schema() -> T.StructType:
    fields = {f.name: f for f in RESPONSE_SCHEMA.fields}
    out = [fields[c] for c in TARGET_COLUMNS if c in fields]
    return T.StructType(out + [T.StructField("bar_date", T.DateType(), True)])


def stream_provider_to_lake(spark: SparkSession, source: str, target: str, checkpoint: str,
                            files_per_batch: int = 1):
    """Start the keyed upsert of provider responses into ``target``; returns the running query."""
    stream = read_file_stream(spark, source, RESPONSE_SCHEMA, files_per_batch)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda b, i: merge_responses_batch(spark, target, b)).start())


def read_keyed_bars(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_target_schema()).parquet(target).select(
        "symbol", "bar_interval", "bar_time", "utc_offset_minutes", "open", "high", "low", "close", "volume",
        "request_id", "bar_date")


# ------------------------------------------------------------ latest bar state

def stream_latest_bar(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1):
    """Keep the latest bar per symbol as streaming aggregation state.

    The state store holds one max-struct per symbol (greatest bar time, then
    the latest request for it), checkpointed with the query, so it survives
    restarts; each trigger rewrites the small per-symbol result table.
    """
    stream = read_file_stream(spark, source, RESPONSE_SCHEMA, files_per_batch)
    latest = (stream.where(F.col("error_text").isNull() & F.col("bar_time").isNotNull())
              .groupBy("symbol")
              .agg(F.max(F.struct("bar_time", "requested_at", "request_id", "asset_class", "bar_interval",
                                  "close", "volume")).alias("k")))

    def write(batch: DataFrame, _batch_id: int) -> None:
        (batch.select("symbol", "k.asset_class", "k.bar_interval", "k.bar_time", "k.close", "k.volume",
                      "k.request_id").write.mode("overwrite").parquet(target))

    return (latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(write).start())


# --------------------------------------------------- daily counts with lateness

COUNTS_STATE = "on_time LONG"
COUNTS_OUT = "dataset STRING, bar_date DATE, on_time LONG"


def _count_until_final(key, batches, state):
    """Per (dataset, bar date): add on-time rows until the watermark passes the
    lateness bound, then emit the final count once and drop the state.

    Rows without a bar date (idle-source heartbeats) reach the operator only so
    that the watermark moves; they form no group.
    """
    import pandas as pd

    dataset, day = key
    if state.hasTimedOut:
        (count,) = state.get
        state.remove()
        yield pd.DataFrame({"dataset": [dataset], "bar_date": [day], "on_time": [count]})
        return
    if day is None:
        return
    added = 0
    deadline_ms = None
    for pdf in batches:
        added += int(pdf["on_time"].sum())
        deadline_ms = int(pdf["deadline_ms"].iloc[0])
    if not state.exists and added == 0:
        return
    total = (state.get[0] if state.exists else 0) + added
    state.update((total,))
    state.setTimeoutTimestamp(max(deadline_ms, state.getCurrentWatermarkMs() + 1))


def stream_daily_bar_counts(spark: SparkSession, source: str, out_root: str, checkpoint_root: str,
                            lateness_days: int = 14, files_per_batch: int = 1):
    """Count landed bars per (dataset, bar date) as files arrive; returns the two running queries.

    A row is on time when it lands before midnight at the start of
    ``bar_date + lateness_days + 1``.  On-time rows are counted in per-group
    state keyed by (dataset, bar date); the event-time watermark follows
    ``landed_at``, and a group's count is emitted once, when the watermark
    passes its bound, so each emitted count is final.  Late rows never enter
    the count: a second query writes them to the late side table.
    """
    from ..session import ship_package

    ship_package(spark)
    stream = read_file_stream(spark, source, LAKE_ROW_SCHEMA, files_per_batch)
    bound_day = F.date_add("bar_date", lateness_days + 1)
    # Event time: the landing wall clock read as UTC, so the watermark and the
    # bounds compare without any session time zone.
    marked = (stream.withColumn("landed_ts", F.timestamp_seconds(wall_seconds("landed_at")))
              .withColumn("bar_date", bar_date_expr())
              .withColumn("on_time", F.coalesce(F.col("landed_at") < bound_day.cast("timestamp_ntz"), F.lit(False))))
    # Rows at the watermark count as too old: it stays behind the last landing, whose rows may span batches.
    counted = (marked.withWatermark("landed_ts", "1 millisecond")
               .withColumn("deadline_ms", F.unix_date(bound_day).cast("bigint") * 86400000)
               .select("dataset", "bar_date", "deadline_ms", F.col("on_time").cast("int").alias("on_time"),
                       "landed_ts")
               .groupBy("dataset", "bar_date")
               .applyInPandasWithState(_count_until_final, COUNTS_OUT, COUNTS_STATE, "append",
                                       GroupStateTimeout.EventTimeTimeout))
    finals = (counted.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint_root}/final")
              .format("parquet").option("path", f"{out_root}/final").start())
    late = (marked.where(F.col("bar_date").isNotNull() & ~F.col("on_time")).drop("on_time", "landed_ts")
            .writeStream.option("checkpointLocation", f"{checkpoint_root}/late")
            .format("parquet").option("path", f"{out_root}/late").start())
    return finals, late


def daily_bar_counts_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Final on-time counts joined with the late side table's counts per (dataset, bar date)."""
    finals = spark.read.schema(COUNTS_OUT).parquet(f"{out_root}/final")
    late_schema = T.StructType(LAKE_ROW_SCHEMA.fields + [T.StructField("bar_date", T.DateType(), True)])
    late = (spark.read.schema(late_schema).parquet(f"{out_root}/late")
            .groupBy("dataset", "bar_date").agg(F.count(F.lit(1)).alias("late")))
    j = finals.join(late, ["dataset", "bar_date"], "full_outer")
    return j.select("dataset", "bar_date", F.coalesce("on_time", F.lit(0)).cast("bigint").alias("on_time"),
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late"))


__all__ = ["stream_lake_to_fact", "stream_provider_to_lake", "read_keyed_bars",
           "stream_latest_bar", "stream_daily_bar_counts", "daily_bar_counts_result", "run_to_completion"]
