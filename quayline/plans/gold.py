"""Gold jobs: the four aggregate tables from silver, and their Parquet exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayline.operators.marts import (
    daily_supplier_activity,
    daily_supplier_delay,
    daily_tenant_summary,
    normalize_export,
    ordered_daily_summary,
    supplier_spend_summary,
    top_supplier_delays,
)
from quayline.plans.cleaning import build_silver, read_silver
from quayline.plans.lake import Lake, silver_from_tables
from quayline.plans.sql_fragments import with_cleaning
from quayline.schemas import SUMMARY_EXPORT_SCHEMA
from quayline.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

GOLD_TABLES = (
    "daily_tenant_summary",
    "supplier_spend_summary",
    "daily_supplier_activity",
    "daily_supplier_delay",
)


def refresh_gold(spark: SparkSession, silver: DataFrame, lake: Lake) -> dict[str, int]:
    """Replace the four gold tables; returns rows written per table."""
    builders = {
        "daily_tenant_summary": daily_tenant_summary,
        "supplier_spend_summary": supplier_spend_summary,
        "daily_supplier_activity": daily_supplier_activity,
        "daily_supplier_delay": daily_supplier_delay,
    }
    written = {name: overwrite_table(build(silver), lake.gold(name), name=name) for name, build in builders.items()}
    for name, rows in written.items():
        log.info("gold %s: %d rows written", name, rows)
    for row in top_supplier_delays(read_table(spark, lake.gold("daily_supplier_delay"))).collect():
        log.info("top delay: %s", row.asDict())
    return written


def export_table(df: DataFrame, path: str, date_col: str | None = None,
                 amount_cols: list[str] | None = None) -> int:
    """Write a gold table as plain Parquet with widened types; returns rows written."""
    return overwrite_table(normalize_export(df, date_col, amount_cols), path, fmt="parquet", name="export")


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back against its declared schema."""
    return spark.read.schema(schema).parquet(path)


def build_gold(spark: SparkSession, tables_dir: str) -> Lake:
    """Silver then gold for a source folder."""
    lake, _ = build_silver(spark, tables_dir)
    refresh_gold(spark, read_silver(spark, lake), lake)
    return lake


def export_daily_summary(spark: SparkSession, lake: Lake) -> int:
    rows = export_table(
        read_table(spark, lake.gold("daily_tenant_summary")),
        lake.export("daily_tenant_summary"),
        date_col="event_date",
        amount_cols=["total_amount_usd"],
    )
    log.info("export daily_tenant_summary: %d rows", rows)
    return rows


def summary_export_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported daily tenant summary computed without writes (feature view source)."""
    summary = daily_tenant_summary(silver_from_tables(spark, tables_dir))
    return normalize_export(summary, "event_date", ["total_amount_usd"]).select(
        *[f.name for f in SUMMARY_EXPORT_SCHEMA.fields]
    )


# ---- queries over a source folder ------------------------------------------------


def run_gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate job; returns the daily tenant summary in date and type order."""
    lake = build_gold(spark, tables_dir)
    return ordered_daily_summary(read_table(spark, lake.gold("daily_tenant_summary")))


def run_gold_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the daily tenant summary and the order table as plain Parquet."""
    from quayline.plans.orders import build_order_level, export_order_level

    lake = build_gold(spark, tables_dir)
    export_daily_summary(spark, lake)
    build_order_level(spark, lake)
    export_order_level(spark, lake)
    return read_export(spark, lake.export("daily_tenant_summary"), SUMMARY_EXPORT_SCHEMA)


def run_supplier_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_spend_summary(silver_from_tables(spark, tables_dir))


def run_daily_supplier_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_supplier_activity(silver_from_tables(spark, tables_dir))


def run_daily_supplier_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_supplier_delay(silver_from_tables(spark, tables_dir))


def run_top_supplier_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_supplier_delays(daily_supplier_delay(silver_from_tables(spark, tables_dir)))


def run_daily_tenant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_tenant_summary(silver_from_tables(spark, tables_dir))


# ---- reference SQL (DuckDB) for the test-suite ------------------------------------

GOLD_REFRESH_SQL = with_cleaning(
    "SELECT * FROM daily_tenant_summary ORDER BY event_date, event_type, tenant_id"
)

SUPPLIER_SPEND_SUMMARY_SQL = with_cleaning(
    """
SELECT tenant_id, count(*)::BIGINT AS order_count,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(22, 2)) AS total_spend_usd,
       CAST(round(avg(amount_usd::DECIMAL(38, 10)), 6) AS DECIMAL(16, 6)) AS avg_order_value_usd
FROM silver WHERE event_type = 'purchase_order_created' GROUP BY tenant_id
"""
)

DAILY_SUPPLIER_ACTIVITY_SQL = with_cleaning(
    """
SELECT tenant_id, CAST(event_time AS DATE) AS event_date, supplier,
       count(*)::BIGINT AS order_count,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(22, 2)) AS order_value_usd
FROM silver WHERE event_type = 'purchase_order_created' AND supplier IS NOT NULL GROUP BY ALL
"""
)

DAILY_SUPPLIER_DELAY_SQL = with_cleaning("SELECT * FROM daily_supplier_delay")

TOP_SUPPLIER_DELAYS_SQL = with_cleaning(
    """
SELECT * FROM daily_supplier_delay
ORDER BY supplier_delay_days DESC, tenant_id, event_date, supplier LIMIT 10
"""
)

GOLD_EXPORT_SQL = with_cleaning(
    """
SELECT tenant_id, CAST(event_date AS TIMESTAMP) AS event_date, event_type, event_count,
       total_amount_usd::DOUBLE AS total_amount_usd, total_delay_days, avg_quantity_remaining
FROM daily_tenant_summary
"""
)
