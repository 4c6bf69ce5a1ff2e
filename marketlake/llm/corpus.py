"""Shared helpers of the corpus operators: input tables, durable intermediates, text columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from marketlake.session import scratch_path, ship_package

#: Upper and lower ASCII letters; other letters keep their case.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` and make this package importable by Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Rows that go to a Python worker at once: texts can be long.
BATCH_ROWS = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send at most ``BATCH_ROWS`` rows at once to Python workers in the jobs run here."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and gives the planner the table's real size.
    Python workers can import this package from here on.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = scratch_path(spark, label)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: Column | str = "text") -> Column:
    """The text as string, NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def folded(text: Column | str = "text") -> Column:
    """The whole text with A-Z lower-cased and nothing else changed."""
    return F.translate(whole_text(text), UPPER, LOWER)


def held_out(key: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """True for rows of the evaluation fold: crc32 of the key as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def kept_columns(keep: tuple[str, ...], *results: str) -> list[str]:
    """The columns to carry through an operator; those named like one of its results give way to it."""
    return [c for c in keep if c not in results]


def with_results(rows: DataFrame, inputs: int, **results: DataType) -> StructType:
    """The schema of ``rows`` with its last ``inputs`` columns replaced by results."""
    carried = rows.schema.fields[:len(rows.schema.fields) - inputs]
    return StructType([*carried, *(StructField(name, kind) for name, kind in results.items())])
