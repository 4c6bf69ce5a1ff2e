"""Warehouse jobs: the weekly load, its rerun and backfill forms, and full rebuilds.

``weekly_load`` is the job a data team schedules every Monday.  It is safe to
rerun for any week: dimension upserts anti-join against what is held, so a
restarted run inserts nothing twice, and fact partitions are replaced rather
than appended.  Dimensions are written before facts, and facts resolve keys
against the dimensions as re-read from storage.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from .. import schemas
from ..functions.calendar import previous_week_dates, to_date_value, to_timestamp_value, week_start
from ..functions.parsing import date_text_between
from ..operators import dimensions as dims
from ..operators import quality
from ..operators.facts import fact_rows, monthly_activity, resolve_fact_keys
from ..operators.history import fact_differences, lake_at, lake_history
from ..operators.typed import typed_lake_bars
from ..session import cut_lineage, scratch_path
from ..sinks import warehouse as W
from ..sources.lake_files import scan_bar_dates
from ..sources.tables import read_table
from ..streaming.jobs import lake_to_fact_batch

ALL_STEPS = ("dimensions", "stock", "forex", "index")

DEFAULT_AS_OF = dt.date(2024, 8, 12)
DEFAULT_LOAD_TS = dt.datetime(2024, 8, 12, 14, 40)


def seed_warehouse(spark: SparkSession, wh: W.Warehouse, held_dates: DataFrame | None = None,
                   held_instruments: DataFrame | None = None) -> None:
    """Create the warehouse tables and, for a new warehouse, load the dimensions an
    earlier system left (as they are: the dimensions are insert-only)."""
    if held_dates is not None:
        W.append_rows(held_dates, wh.dim_date, schemas.DIM_DATE)
    if held_instruments is not None:
        W.append_rows(held_instruments, wh.dim_instrument, schemas.DIM_INSTRUMENT)
    W.create_tables(spark, wh)


def run_weekly_load(spark: SparkSession, lake_rows: DataFrame, wh: W.Warehouse, as_of: dt.date,
                    load_ts: dt.datetime, steps: Iterable[str] = ALL_STEPS,
                    database: str | None = None) -> None:
    """Load last week's lake rows into the warehouse.

    Steps, in order: append new dates and new instruments, then replace the
    fact partitions of the asset classes named in ``steps``.  A run stopped
    after any step is repaired by running it again in full.
    """
    apply_load_runs(spark, lake_rows, wh, [(as_of, load_ts)], steps=steps, database=database)


def apply_load_runs(spark: SparkSession, lake_rows: DataFrame, wh: W.Warehouse,
                    runs: list[tuple[dt.date, dt.datetime]], steps: Iterable[str] = ALL_STEPS,
                    database: str | None = None, as_held: bool = False) -> None:
    """Apply a list of weekly load runs, in the given order, in one pass over the lake.

    With ``as_held``, ``lake_rows`` is a lake history, and each run sees the rows held at its load time.

    The warehouse ends exactly as if each run had been applied one after
    another, for these reasons:

    * The dimensions are insert-only.  A date or symbol is inserted by the first
      run whose window holds it, and a symbol's type is the precedence class of
      its rows in *that* run's window; later runs see it held.
    * A row in run ``r``'s window has its symbol and date in that window, so
      both were inserted by run ``r`` at the latest: joining run ``r``'s rows
      with the *final* dimensions gives the same fact rows as joining them with
      the dimensions as they stood after run ``r``'s upserts.
    * A fact partition holds the rows of the last run that wrote to it, so the
      rows of each partition are kept from its highest-numbered writing run,
      and only partitions that receive rows are replaced.

    Lake rows are tagged with the runs whose window holds them by an equi-join
    on the window's Monday against the run list (control data, one row per
    run).  The tagged rows are read three times, so they are persisted.
    """
    steps = tuple(steps)
    W.create_tables(spark, wh)
    if not runs:
        return
    run_df = spark.createDataFrame(
        [(i, previous_week_dates(a)[0], l) for i, (a, l) in enumerate(runs)],
        "run_no INT, week_start DATE, run_load_ts TIMESTAMP_NTZ")
    mondays = [previous_week_dates(a)[0] for a, _ in runs]
    near = lake_rows.where(date_text_between(min(mondays), max(mondays) + dt.timedelta(days=4)))
    held = ("held_from", "held_until") if as_held else ()
    typed = typed_lake_bars(near, keep=("year", "month", "day", *held))
    seen = (F.expr("held_from <= run_load_ts AND (held_until IS NULL OR held_until > run_load_ts)") if as_held else F.lit(True))
    tagged = (typed.where(F.weekday("bar_date") < 5).withColumn("week_start", week_start("bar_date"))
              .join(F.broadcast(run_df), "week_start").where(seen)
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if "dimensions" in steps:
            W.append_rows(dims.new_dates(tagged, W.read_dim_date(spark, wh)), wh.dim_date, schemas.DIM_DATE)
            W.append_rows(_first_run_instruments(tagged, W.read_dim_instrument(spark, wh)),
                          wh.dim_instrument, schemas.DIM_INSTRUMENT)
        classes = tuple(c for c in ("stock", "forex", "index") if c in steps)
        if classes:
            rows = fact_rows(tagged, W.read_dim_instrument(spark, wh), W.read_dim_date(spark, wh),
                             F.col("run_load_ts"), classes, keep=("run_no",))
            if len(runs) > 1:
                last = rows.groupBy(*schemas.FACT_PARTITIONS).agg(F.max("run_no").alias("last_run"))
                rows = rows.join(last, list(schemas.FACT_PARTITIONS)).where(F.col("run_no") == F.col("last_run"))
            W.overwrite_fact_partitions(rows, wh)
    finally:
        tagged.unpersist()
    if database:
        W.register_tables(spark, wh, database)


def _first_run_instruments(tagged: DataFrame, dim_instrument: DataFrame) -> DataFrame:
    """New instrument rows for symbols not held: the class is the precedence class of
    the symbol's rows in the first run whose window holds it."""
    first = (tagged.where(dims.present_symbol())
             .groupBy("symbol").agg(F.min(F.struct("run_no", dims.class_rank().alias("r"))).alias("k"))
             .select("symbol", F.col("k.r").alias("r")))
    classes = first.select("symbol", dims.class_of_rank("r").alias("asset_class"))
    held = dim_instrument.select("symbol").where(F.col("symbol").isNotNull())
    return dims.instrument_rows(classes.join(held, "symbol", "left_anti"))


def apply_load_runs_one_by_one(spark: SparkSession, lake_rows: DataFrame, wh: W.Warehouse,
                               runs: list[tuple[dt.date, dt.datetime]]) -> None:
    """The literal form of :func:`apply_load_runs`: one full weekly load per run, in order."""
    for as_of, load_ts in runs:
        run_weekly_load(spark, lake_rows, wh, as_of, load_ts)


def fresh_warehouse(spark: SparkSession, tables_dir: str, label: str) -> W.Warehouse:
    wh = W.Warehouse(scratch_path(spark, label))
    seed_warehouse(spark, wh, read_table(spark, tables_dir, "held_dates"),
                   read_table(spark, tables_dir, "held_instruments"))
    return wh


def weekly_load(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                load_ts: str | dt.datetime = DEFAULT_LOAD_TS, warehouse: str | None = None) -> DataFrame:
    """The weekly job on a warehouse seeded with the held dimensions; returns the fact rows it wrote.

    With ``warehouse`` unset, a new warehouse is made under the session's shared
    checkpoint folder.
    """
    wh = W.Warehouse(warehouse) if warehouse else fresh_warehouse(spark, tables_dir, "weekly-load")
    run_weekly_load(spark, read_table(spark, tables_dir, "lake_rows"), wh, to_date_value(as_of),
                    to_timestamp_value(load_ts), database=catalog_name(wh))
    # The warehouse may hold other weeks: the run wrote the facts of its own Monday to Friday.
    return week_facts(spark, wh, to_date_value(as_of))


def weekly_load_from_lake(spark: SparkSession, lake_root: str, wh: W.Warehouse, as_of: dt.date, load_ts: dt.datetime) -> DataFrame:
    """The weekly job on the CSV lake's files; returns the fact rows of its week.

    Only files with a bar of the week are read, snapshot directories of other days included.
    """
    monday, friday, _ = previous_week_dates(as_of)
    run_weekly_load(spark, scan_bar_dates(spark, lake_root, monday, friday), wh, as_of, load_ts, database=catalog_name(wh))
    return week_facts(spark, wh, as_of)


def week_facts(spark: SparkSession, wh: W.Warehouse, as_of: dt.date) -> DataFrame:
    """The fact rows of the week that a run at ``as_of`` loads."""
    monday, friday, _ = previous_week_dates(as_of)
    return W.read_fact(spark, wh).where(F.col("date_key").between(int(f"{monday:%Y%m%d}"), int(f"{friday:%Y%m%d}")))


def catalog_name(wh: W.Warehouse) -> str:
    """A catalog database name for a warehouse, derived from its folder name."""
    return re.sub(r"[^0-9A-Za-z_]", "_", wh.root.rstrip("/").rsplit("/", 1)[-1])


def backfill_weeks(spark: SparkSession, tables_dir: str, warehouse: str | None = None, one_by_one: bool = False) -> DataFrame:
    """Replay the listed load runs in order (load_ts, then run_id) against one warehouse
    seeded with the held dimensions and an empty fact table; returns the final fact table.

    The run list is control data (one row per scheduled run), so it is fetched
    to the driver; the runs are then applied in one distributed pass, or each by itself
    with ``one_by_one``, which ends in the same warehouse.
    """
    runs = (read_table(spark, tables_dir, "load_runs").select("as_of", "load_ts")
            .orderBy("load_ts", "run_id").collect())
    wh = W.Warehouse(warehouse) if warehouse else fresh_warehouse(spark, tables_dir, "backfill")
    apply = apply_load_runs_one_by_one if one_by_one else apply_load_runs
    apply(spark, read_table(spark, tables_dir, "lake_rows"), wh, [(r.as_of, r.load_ts) for r in runs])
    return W.read_fact(spark, wh)


def fact_lake_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the fact table that the listed runs left with the one they would give from today's lake.

    The loaded side replays every run on the lake as it stood at the run's load time; the current side on the lake as
    it is now, later landings and rewritten directories included.
    """
    runs = [(r.as_of, r.load_ts) for r in
            read_table(spark, tables_dir, "load_runs").select("as_of", "load_ts").orderBy("load_ts", "run_id").collect()]
    history = lake_history(read_table(spark, tables_dir, "lake_rows"), read_table(spark, tables_dir, "lake_rewrites"))
    loaded, current = (fresh_warehouse(spark, tables_dir, label) for label in ("loaded", "current"))
    apply_load_runs(spark, history, loaded, runs, as_held=True)
    apply_load_runs(spark, lake_at(history), current, runs)
    return fact_differences(W.read_fact(spark, loaded), W.read_fact(spark, current))


def late_bar_reload(spark: SparkSession, tables_dir: str,
                    load_ts: str | dt.datetime = dt.datetime(2024, 10, 7, 14, 40),
                    warehouse: str | None = None) -> DataFrame:
    """Reload every week that received bars after its weekly load ran.

    The late weeks come from the lake's landing times; their reload run dates
    are applied in ascending order, so later reloads see the dimension rows
    earlier ones added.  Returns the content of every partition written.
    """
    lake = read_table(spark, tables_dir, "lake_rows")
    late = quality.late_landed_bars(lake).select("reload_as_of").distinct().orderBy("reload_as_of").collect()
    wh = W.Warehouse(warehouse) if warehouse else fresh_warehouse(spark, tables_dir, "late-reload")
    apply_load_runs(spark, lake, wh, [(r.reload_as_of, to_timestamp_value(load_ts)) for r in late])
    # Partitions are replaced whole, so those written hold this load time only.
    return W.read_fact(spark, wh).where(F.col("load_timestamp") == F.lit(to_timestamp_value(load_ts)).cast("timestamp_ntz"))


def rebuild_fact_all(spark: SparkSession, tables_dir: str,
                     load_ts: str | dt.datetime = dt.datetime(2024, 10, 7, 14, 40),
                     warehouse: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse from the full lake history, ignoring the held dimensions.

    Both dimensions are rebuilt and written as new tables; every weekday bar
    whose symbol's rebuilt type equals its dataset class is loaded, and the
    fact table is replaced in one write.
    """
    lake = read_table(spark, tables_dir, "lake_rows")
    wh = W.Warehouse(warehouse or scratch_path(spark, "rebuild"))
    W.replace_table(dims.rebuild_dim_date(lake), wh.dim_date, schemas.DIM_DATE)
    W.replace_table(dims.rebuild_dim_instrument(lake), wh.dim_instrument, schemas.DIM_INSTRUMENT)
    rows = typed_lake_bars(lake, keep=("year", "month", "day")).where(F.weekday("bar_date") < 5)
    facts = fact_rows(rows, W.read_dim_instrument(spark, wh), W.read_dim_date(spark, wh),
                      to_timestamp_value(load_ts))
    W.replace_table(facts, wh.fact_market_data, schemas.FACT_MARKET_DATA, schemas.FACT_PARTITIONS)
    return W.read_fact(spark, wh)


def rebuild_dim_date(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write a new date dimension from every bar date in the lake and return it."""
    path = W.Warehouse(warehouse or scratch_path(spark, "dim-date")).dim_date
    W.replace_table(dims.rebuild_dim_date(read_table(spark, tables_dir, "lake_rows")), path, schemas.DIM_DATE)
    return spark.read.schema(schemas.DIM_DATE).parquet(path)


def rebuild_dim_instrument(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write a new instrument dimension from every lake symbol and return it."""
    path = W.Warehouse(warehouse or scratch_path(spark, "dim-instrument")).dim_instrument
    W.replace_table(dims.rebuild_dim_instrument(read_table(spark, tables_dir, "lake_rows")), path,
                    schemas.DIM_INSTRUMENT)
    return spark.read.schema(schemas.DIM_INSTRUMENT).parquet(path)


def instrument_dim_repair(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Repair the instrument dimension (no NULL symbols, one row per symbol and type)
    and replace it in one write; keys are kept as held."""
    repaired = dims.repair_instruments(read_table(spark, tables_dir, "held_instruments"))
    path = W.Warehouse(warehouse or scratch_path(spark, "dim-repair")).dim_instrument
    W.replace_table(repaired, path, schemas.DIM_INSTRUMENT)
    return spark.read.schema(schemas.DIM_INSTRUMENT).parquet(path)


def shared_warehouse_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replay the listed load runs on a warehouse that a stream of landed lake rows writes as well.

    Before each run, the stream appends what has landed since the run before; the run then replaces the partitions of its
    week with all rows landed by its load time.  Returns the final fact table.
    """
    lake = read_table(spark, tables_dir, "lake_rows")
    runs = read_table(spark, tables_dir, "load_runs").select("as_of", "load_ts").orderBy("load_ts", "run_id").collect()
    wh = W.Warehouse(warehouse) if warehouse else fresh_warehouse(spark, tables_dir, "shared")
    landed, since = F.col("landed_at"), None
    for batch, run in enumerate([*runs, None]):
        until = F.lit(run["load_ts"]).cast("timestamp_ntz") if run else None
        fresh = (F.lit(True) if since is None else landed > since) & (F.lit(True) if until is None else landed <= until)
        lake_to_fact_batch(spark, wh, lake.where(fresh), batch, "landings")
        if run:
            run_weekly_load(spark, lake.where(landed <= until), wh, run["as_of"], run["load_ts"])
            since = until
    return W.read_fact(spark, wh)


def instrument_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Apply the exchange listing to the table of instrument versions, which starts from the repaired dimension.

    The dimension itself stays as it is: fact loads join it by symbol and need one row for each.
    """
    table = table or scratch_path(spark, "instrument-history")
    if W.table_exists(spark, table):
        history = spark.read.schema(schemas.DIM_INSTRUMENT).parquet(table)
    else:
        history = dims.repair_instruments(read_table(spark, tables_dir, "held_instruments"))
    W.replace_table(dims.apply_listing(history, read_table(spark, tables_dir, "listing")), table, schemas.DIM_INSTRUMENT)
    return spark.read.schema(schemas.DIM_INSTRUMENT).parquet(table)


def warehouse_monthly_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None, since: dt.date | None = None) -> DataFrame:
    """Trading activity per month, exchange and currency from a rebuilt warehouse."""
    wh = W.Warehouse(warehouse or scratch_path(spark, "report"))
    rebuild_fact_all(spark, tables_dir, warehouse=wh.root)
    return monthly_activity(W.read_fact(spark, wh), W.read_dim_date(spark, wh), W.read_dim_instrument(spark, wh), since)


# ---- single steps of the weekly load ----

def upsert_dim_date(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                    warehouse: str | None = None) -> DataFrame:
    """Append the dates of the run's week that the dimension lacks; returns the appended rows.

    With ``warehouse`` unset, a new warehouse seeded with the held dimensions is used.
    """
    wh = W.Warehouse(warehouse) if warehouse else fresh_warehouse(spark, tables_dir, "upsert")
    window = dims.window_rows(read_table(spark, tables_dir, "lake_rows"), to_date_value(as_of))
    new = cut_lineage(dims.new_dates(window, W.read_dim_date(spark, wh)))
    W.append_rows(new, wh.dim_date, schemas.DIM_DATE)
    return new


def _upsert_instruments(spark, tables_dir, as_of, asset_class, warehouse):
    wh = W.Warehouse(warehouse) if warehouse else fresh_warehouse(spark, tables_dir, "upsert")
    window = dims.window_rows(read_table(spark, tables_dir, "lake_rows"), to_date_value(as_of))
    new = cut_lineage(dims.new_instruments(window, W.read_dim_instrument(spark, wh), asset_class))
    W.append_rows(new, wh.dim_instrument, schemas.DIM_INSTRUMENT)
    return new


def upsert_dim_instrument_stock(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                                warehouse: str | None = None) -> DataFrame:
    """Append the week's stocks that the dimension lacks; returns the appended rows."""
    return _upsert_instruments(spark, tables_dir, as_of, "stock", warehouse)


def upsert_dim_instrument_forex(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                                warehouse: str | None = None) -> DataFrame:
    """Append the week's currency pairs that the dimension lacks; returns the appended rows."""
    return _upsert_instruments(spark, tables_dir, as_of, "forex", warehouse)


def upsert_dim_instrument_index(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                                warehouse: str | None = None) -> DataFrame:
    """Append the week's indices that the dimension lacks; returns the appended rows."""
    return _upsert_instruments(spark, tables_dir, as_of, "index", warehouse)


def load_fact_class(spark: SparkSession, tables_dir: str, asset_class: str,
                    as_of: str | dt.date = DEFAULT_AS_OF, load_ts: str | dt.datetime = DEFAULT_LOAD_TS,
                    warehouse: str | None = None) -> DataFrame:
    """Load one class's window rows into the fact table of a warehouse seeded with the
    held dimensions, replacing only the partitions written; returns the rows written."""
    wh = W.Warehouse(warehouse) if warehouse else fresh_warehouse(spark, tables_dir, f"fact-{asset_class}")
    run_weekly_load(spark, read_table(spark, tables_dir, "lake_rows"), wh, to_date_value(as_of),
                    to_timestamp_value(load_ts), steps=(asset_class,))
    return W.read_fact(spark, wh).where(F.col("instrument_type") == asset_class)


def load_fact_stock(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                    load_ts: str | dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load last week's stock rows into the fact table."""
    return load_fact_class(spark, tables_dir, "stock", as_of, load_ts)


def load_fact_forex(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                    load_ts: str | dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load last week's currency-pair rows into the fact table."""
    return load_fact_class(spark, tables_dir, "forex", as_of, load_ts)


def load_fact_index(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                    load_ts: str | dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load last week's index rows into the fact table."""
    return load_fact_class(spark, tables_dir, "index", as_of, load_ts)


def resolve_fact_keys_job(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per asset class, how last week's rows resolve against the held dimensions."""
    window = dims.window_rows(read_table(spark, tables_dir, "lake_rows"), to_date_value(as_of))
    return resolve_fact_keys(window, read_table(spark, tables_dir, "held_instruments"),
                             read_table(spark, tables_dir, "held_dates"))

