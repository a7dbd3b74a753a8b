"""Session construction and shared storage locations.

Jobs that write tables or checkpoints put them under one shared folder: the
cluster's ``spark.checkpoint.dir`` when it is set, else the SQL warehouse.
Both are cluster-visible on a real deployment, unlike a machine-local temp
folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings a job at scale wants: adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes, and splits skewed join
# partitions; UTC keeps timestamps and hour boundaries engine-independent.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "quarry", conf: dict | None = None,
                  hive: bool = False) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for tables and checkpoints written by jobs.

    This is ``spark.checkpoint.dir``, with its scheme (``hdfs://``, ``s3a://``,
    ``file:``). Only a session on one machine may leave it unset; its SQL
    warehouse serves instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared root, e.g. ``shared_path(spark, 'flights', 'orc')``."""
    return "/".join([shared_root(spark), "quarry", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared root, for one run of a job."""
    return shared_path(spark, *parts, uuid.uuid4().hex[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared root (set once)."""
    path = shared_path(spark, "rdd-checkpoints")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the workers' Python path, once per application.

    Functions run by ``mapInArrow`` or ``applyInPandas`` are pickled by
    reference, so workers must import ``quarry``. A cluster would normally
    install the package or pass ``--py-files``; this does the same from a
    running session. Spark itself carries the zip from the driver to executors.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="quarry-")) / "quarry.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package.rglob("*.py")):
            archive.write(path, path.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(app)
