"""Session settings and storage locations shared by all jobs.

Jobs never hard-code a storage folder. Tables they produce live under the *lake
root*: the value of ``spark.quayline.lake.dir`` when set, otherwise a ``quayline``
folder inside the cluster's checkpoint folder (``spark.checkpoint.dir``). On a local
session with neither setting, a fresh private folder is created for the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.quayline.lake.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: day boundaries and ISO output are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Largest generated method, in bytecode bytes, that whole-stage code generation
# may produce. HotSpot does not JIT-compile methods above 8,000 bytes, and compiled
# tree ensembles easily exceed that in one stage; above the limit Spark generates
# code per expression instead, which it splits into small, compiled methods.
HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
HUGE_METHOD_LIMIT = "8000"


def configure_session(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC days, and generated code small
    enough to be JIT-compiled (kept when the user has set a limit)."""
    use_utc(spark)
    if spark.conf.get(HUGE_METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_CONF, HUGE_METHOD_LIMIT)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; only a local session without one gets a private folder.
    """
    configured = _conf(spark, CHECKPOINT_CONF)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="quayline-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def lake_root(spark: SparkSession) -> str:
    """Root folder of the tables written by the jobs."""
    configured = _conf(spark, LAKE_CONF)
    if configured:
        return configured.rstrip("/")
    # The folder as configured: Spark adds one of its own for each session below it.
    root = (_conf(spark, CHECKPOINT_CONF) or checkpoint_dir(spark)).rstrip("/") + "/quayline"
    spark.conf.set(LAKE_CONF, root)
    return root


def lake_for(spark: SparkSession, tables_dir: str) -> str:
    """Lake folder for the pipeline fed from one folder of source tables."""
    source = os.path.normpath(tables_dir)
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(source))
    return f"{lake_root(spark)}/{name}-{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    The rows are cached while the checkpoint is written, so the plan runs once (a
    plain reliable checkpoint computes its input twice: for the action and for the
    files). Non-deterministic columns (generated ids, row tags) are therefore the
    same in the checkpoint as in the run that produced them.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
