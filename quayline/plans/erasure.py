"""Removing one tenant from a lake for good, as when a customer leaves."""

from __future__ import annotations

import logging
import string
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.plans.cleaning import ingest_bronze
from quayline.plans.lake import Lake, open_lake
from quayline.plans.refresh import refresh_lake, row_counts
from quayline.plans.serving import read_prediction_log
from quayline.schemas import BRONZE_SCHEMA, PREDICTION_LOG_SCHEMA
from quayline.sources.erasures import erased_tenants, name_after, read_if_stored, remember_erasure, small_letters, without_tenants
from quayline.sources.tables import overwrite_table, read_table
from quayline.sources.topic import TopicSource
from quayline.sources.versions import list_files

log = logging.getLogger(__name__)


def busiest_tenant(events: DataFrame) -> str | None:
    """The tenant with the most events, the smallest id among equals; None without any."""
    counts = events.where("tenant_id is not null").groupBy(small_letters(F.col("tenant_id")).alias("tenant_id")).count()
    first = counts.orderBy(F.desc("count"), "tenant_id").first()
    return first.tenant_id if first else None


def _bronze_tables(spark: SparkSession, lake: Lake, name: str) -> list[str]:
    """Every version of a bronze table that a stream has written in this lake."""
    try:
        files = list_files(spark, [lake.table(f"stream/{name}/*/table")], may_grow=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    versions = files.select(F.regexp_extract("path", r"/(version-[0-9a-f]+)/table/", 1).alias("version")).distinct().collect()
    return [lake.table(f"stream/{name}/{row.version}/table") for row in versions]


def erase_tenant(spark: SparkSession, tables_dir: str, lake: Lake, tenant_id: str) -> dict[str, DataFrame]:
    """Remove a tenant from every table of a lake and from its prediction log; returns them by name.

    Bronze is read anew from the topic without the tenant, and everything above is rebuilt
    from it, so events that had lost to one of the tenant's as duplicates come back. Earlier
    bronze tables and logs are emptied. The erasure is remembered in the lake: later
    refreshes leave the tenant out, and erasing it again changes nothing. A run that stopped
    halfway is finished by running it again; run one erasure of a lake at a time.

    The topic itself is not changed. A table format that keeps history, such as Delta, holds
    the removed rows until its history is vacuumed.
    """
    tenant_id = tenant_id.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    erased = erased_tenants(spark, lake.erasures)
    if tenant_id not in erased:
        earlier = read_if_stored(spark, lake.log_after(len(erased)), PREDICTION_LOG_SCHEMA)
        if earlier is not None:
            overwrite_table(without_tenants(earlier, [tenant_id]), lake.log_after(len(erased) + 1), name="prediction_log")
        remember_erasure(spark, lake.erasures, tenant_id)
        erased.append(tenant_id)

    tables = refresh_lake(spark, tables_dir, lake)
    if read_if_stored(spark, lake.bronze, BRONZE_SCHEMA) is not None:
        ingest_bronze(spark, TopicSource.from_tables(tables_dir), lake)
    for erasures in range(len(erased)):
        for path in _bronze_tables(spark, lake, name_after("bronze", erasures)):
            overwrite_table(spark.createDataFrame([], BRONZE_SCHEMA), path)
        if read_if_stored(spark, lake.log_after(erasures), PREDICTION_LOG_SCHEMA) is not None:
            overwrite_table(spark.createDataFrame([], PREDICTION_LOG_SCHEMA), lake.log_after(erasures))
    log.info("tenant %s erased from %s", tenant_id, lake.root)
    kept_log = read_if_stored(spark, lake.log_after(len(erased)), PREDICTION_LOG_SCHEMA)
    return tables if kept_log is None else tables | {"prediction_log": kept_log}


def run_tenant_erasure(spark: SparkSession, tables_dir: str, tenant_id: str | None = None) -> DataFrame:
    """Build a lake of its own, remove a tenant from it, and report every table's rows before and after.

    Without a tenant id, the tenant with the most events goes.
    """
    lake = Lake(open_lake(spark, tables_dir).table(f"erasure/{uuid.uuid4().hex}"))
    tables = refresh_lake(spark, tables_dir, lake)
    overwrite_table(read_prediction_log(spark, tables_dir), lake.prediction_log, name="prediction_log")
    tables["prediction_log"] = read_table(spark, lake.prediction_log, PREDICTION_LOG_SCHEMA)
    before = row_counts(tables).collect()
    tenant_id = tenant_id or busiest_tenant(tables["bronze"])
    if tenant_id is not None:
        tables = erase_tenant(spark, tables_dir, lake, tenant_id)
    counted = spark.createDataFrame(before, "table_name string, rows_before long")
    return counted.join(row_counts(tables).withColumnRenamed("row_count", "rows_after"), "table_name")
