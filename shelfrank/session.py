"""Spark session construction and the shared work folder.

Jobs that cut lineage, write intermediate tables or keep streaming progress
need a folder every executor can reach. On a cluster that folder is the one
named by ``spark.checkpoint.dir``, or else one in the session's warehouse.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "shelfrank",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at run time, its skew
    handling splits hot join keys, and the session time zone is UTC so that
    date arithmetic does not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When that is unset, a folder in the
    session's warehouse, which executors share as well, is used and recorded in
    the setting.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.conf.set(CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique path under the shared folder for one job's output."""
    base = shared_dir(spark)
    return f"{base}/shelfrank/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a setting of the session at ``value``, and restore it afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage by writing it as a Parquet table.

    The table lands under the shared folder, so a lost executor's partitions
    are re-read rather than recomputed from the sources, and later reads get
    Parquet's column pruning.
    """
    spark = df.sparkSession
    path = new_work_path(spark, "table")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    table = spark.read.parquet(path)
    _WORK_TABLES[id(table)] = (table, path)
    return table


#: Tables that this process wrote and has not discarded, by the frame's identity.
_WORK_TABLES: dict[int, tuple[DataFrame, str]] = {}


def discard(*tables: DataFrame) -> None:
    """Delete tables made by ``materialize`` that no later step reads.

    Only frames that ``materialize`` returned in this process are known here;
    any other frame is an error.
    """
    for table in tables:
        _, path = _WORK_TABLES.pop(id(table))
        spark = table.sparkSession
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run pandas code inside tasks need the package there; it is
    zipped once per application and distributed with ``addPyFile``. A
    deployment that installs the package on its executors pays nothing more
    than the one small upload.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shelfrank-pkg-"), "shelfrank.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
