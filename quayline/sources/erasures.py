"""Tenants removed for good, and the tables that hold a lake's data without them.

The list only grows. Tables that gain rows over time start anew with each erasure, under a
name that counts the erasures before it, so a run that stops halfway leaves either the old
table or the whole new one.
"""

from __future__ import annotations

import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.sources.tables import append_table, read_table


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str | None = None) -> DataFrame | None:
    """A stored table, or None if it was never written."""
    try:
        return read_table(spark, path, schema, fmt)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def erased_tenants(spark: SparkSession, erasures: str) -> list[str]:
    """Ids of the erased tenants, in small letters; there are never more than tenants that left."""
    stored = read_if_stored(spark, erasures, "tenant_id string", fmt="parquet")
    return [] if stored is None else [row.tenant_id for row in stored.distinct().collect()]


def remember_erasure(spark: SparkSession, erasures: str, tenant_id: str) -> None:
    append_table(spark.createDataFrame([(tenant_id,)], "tenant_id string").coalesce(1), erasures, fmt="parquet")


def small_letters(tenant_id: Column) -> Column:
    """Tenant ids are the same whatever the case of A-Z."""
    return F.translate(tenant_id, string.ascii_uppercase, string.ascii_lowercase)


def without_tenants(rows: DataFrame, tenants: list[str]) -> DataFrame:
    """Rows of other tenants, and those without a tenant."""
    if not tenants:
        return rows
    return rows.where(F.col("tenant_id").isNull() | ~small_letters(F.col("tenant_id")).isin(tenants))


def name_after(table: str, erasures: int) -> str:
    """Name of a growing table after so many erasures."""
    return f"{table}-{erasures}" if erasures else table
