"""Which version of its source files a stored answer rests on.

A stream remembers the files it has read by path, and skips them when their contents are
replaced. So everything that a stream stores belongs to a *version* of its sources. A
version lasts while the files it has seen stay as they were, even if new ones join them.
Once a file was replaced or removed, a new version starts from nothing, in folders of its
own. Earlier versions stay on disk until someone removes them.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

LEDGER_SCHEMA = "path string, length long, modified timestamp, may_grow boolean, version string"


def list_files(spark: SparkSession, paths: list[str], may_grow: bool) -> DataFrame:
    """Path, size and time of every file; the contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", F.col("modificationTime").alias("modified"), F.lit(may_grow).alias("may_grow"))


def _known_files(spark: SparkSession, ledger: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def source_version(spark: SparkSession, ledger: str, growing: list[str], fixed: list[str] | None = None) -> str:
    """The version that the files at these paths belong to, as a folder name.

    Files of ``growing`` paths may be joined by others; those of ``fixed`` paths may not. The
    files seen are kept in a table at ``ledger``. If that table is lost, a new version starts,
    which costs a full run but never gives wrong rows.
    """
    files = list_files(spark, growing, may_grow=True)
    if fixed:
        files = files.unionByName(list_files(spark, fixed, may_grow=False))
    known = _known_files(spark, ledger)
    version, joined = None, True
    if known is not None:
        file = ["path", "length", "modified", "may_grow"]
        both = known.join(files.withColumn("here", F.lit(True)), file, "full")
        is_new = F.col("version").isNull()
        seen = both.agg(
            F.max("version").alias("version"),
            F.count_if(F.col("here").isNull()).alias("gone"),
            F.count_if(is_new).alias("joined"),
            F.count_if(is_new & ~F.col("may_grow")).alias("unexpected"),
        ).first()
        if not seen["gone"] and not seen["unexpected"]:
            version, joined = seen["version"], seen["joined"] > 0
    if version is None:
        version, joined = f"version-{uuid.uuid4().hex}", True
        log.info("new version of %s: %s", ", ".join(growing), version)
    if joined:
        files.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(ledger)
    return version
