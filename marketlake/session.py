"""Session helpers: a sensible local session and the shared scratch folder.

Jobs that must write intermediate tables (a warehouse built for one run, a
checkpoint that cuts a long lineage) put them under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by all executors, so
a lost executor never takes written data with it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "marketlake", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and benchmarks.

    Adaptive execution is on so that shuffle partitions coalesce and skewed
    joins split at run time; the session time zone is pinned to UTC so that
    nothing depends on the machine's zone (all bar times are wall-clock
    ``TIMESTAMP_NTZ`` anyway).  ``checkpoint_dir`` is used only when the
    session does not already name a checkpoint folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when none is set.

    Without a ``fallback``, a session whose only executor is the driver's own process (a ``local``
    master) gets a temporary folder; on a cluster the folder must be named, as it has to be shared.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not target and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        target = tempfile.mkdtemp(prefix="marketlake-checkpoint-")
    if not target:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's tables."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/marketlake-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it with a short lineage.

    Used before overwriting a path the frame was read from, and between the
    runs of a replay loop so that plans do not grow run after run.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Python code that runs inside tasks (``mapInPandas``) unpickles functions of
    this package, so the workers must be able to import it.  A cluster job
    normally ships it at submit time (``--py-files``); when it did not, the
    package is zipped once per application on the driver and handed to
    ``addPyFile``, which distributes it with the job like any other dependency.
    """
    app = spark.sparkContext.applicationId
    submitted = spark.conf.get("spark.submit.pyFiles", "") or ""
    if app in _SHIPPED or "marketlake" in submitted:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="marketlake-pkg-"), "marketlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("marketlake", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
