"""Order-level job: label every purchase order with its shipment delays."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.operators.events import decode_events, silver_events
from quayline.operators.marts import (
    delay_rate_by_supplier,
    matched_orders,
    order_level,
    overall_delay_rate,
    purchase_orders,
    shipment_delays,
)
from quayline.plans.cleaning import read_silver
from quayline.plans.gold import export_table, read_export
from quayline.plans.lake import Lake, open_lake, silver_from_tables
from quayline.plans.sql_fragments import CLEANING_CTES, with_cleaning
from quayline.schemas import ORDER_EXPORT_SCHEMA, ORDER_LEVEL_SCHEMA
from quayline.sources.tables import overwrite_table, read_table
from quayline.sources.topic import TopicSource, read_messages

log = logging.getLogger(__name__)

def order_level_from_silver(silver: DataFrame, same_tenant: bool = False) -> DataFrame:
    return order_level(purchase_orders(silver), shipment_delays(silver), same_tenant=same_tenant)


def matched_from_silver(silver: DataFrame) -> DataFrame:
    return matched_orders(purchase_orders(silver), shipment_delays(silver))


def build_order_level(spark: SparkSession, lake: Lake) -> int:
    """Replace the order_level table from stored silver and report delay rates."""
    rows = overwrite_table(order_level_from_silver(read_silver(spark, lake)), lake.gold("order_level"), name="order_level")
    stored = read_table(spark, lake.gold("order_level"), ORDER_LEVEL_SCHEMA)
    overall = overall_delay_rate(stored).first()
    rate = overall["delay_rate"]
    log.info("order_level: %d rows, overall delay rate %s", rows, "n/a" if rate is None else f"{rate:.2%}")
    report = lake.gold("delay_rate_by_supplier")
    suppliers = overwrite_table(delay_rate_by_supplier(stored), report, name="delay_rate_by_supplier")
    log.info("delay rates of %d suppliers: %s", suppliers, report)
    return rows


def export_order_level(spark: SparkSession, lake: Lake) -> int:
    rows = export_table(
        read_table(spark, lake.gold("order_level"), ORDER_LEVEL_SCHEMA),
        lake.export("order_level"),
        date_col="order_date",
        amount_cols=["amount_usd"],
    )
    log.info("export order_level: %d rows", rows)
    return rows


def order_level_from_tables(spark: SparkSession, tables_dir: str, same_tenant: bool = False) -> DataFrame:
    return order_level_from_silver(silver_from_tables(spark, tables_dir), same_tenant=same_tenant)


def order_export_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows as the export holds them, computed without writes."""
    from quayline.operators.marts import normalize_export

    return normalize_export(order_level_from_tables(spark, tables_dir), "order_date", ["amount_usd"])


def late_relabel(messages: DataFrame, cutoff) -> DataFrame:
    """Orders whose label differs between messages before ``cutoff`` and all messages.

    Per (tenant_id, po_entity_id) the largest was_delayed of each build is
    compared null-safely; absent versus present counts as a change.
    """
    def labels(msgs: DataFrame, name: str) -> DataFrame:
        rows = matched_from_silver(silver_events(decode_events(msgs)))
        return rows.groupBy("tenant_id", "po_entity_id").agg(F.max("was_delayed").alias(name))

    before = labels(messages.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp")), "was_delayed_before")
    after = labels(messages, "was_delayed_after")
    joined = before.join(after, on=["tenant_id", "po_entity_id"], how="full")
    return joined.where(~F.col("was_delayed_before").eqNullSafe(F.col("was_delayed_after"))).select(
        "tenant_id",
        "po_entity_id",
        F.col("was_delayed_before").cast("int"),
        F.col("was_delayed_after").cast("int"),
    )


# ---- queries over a source folder ------------------------------------------------


def run_order_level_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-level job: replace order_level, report rates, return the table."""
    from quayline.plans.cleaning import build_silver

    lake, _ = build_silver(spark, tables_dir)
    build_order_level(spark, lake)
    return read_table(spark, lake.gold("order_level"), ORDER_LEVEL_SCHEMA)


def run_order_level_same_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_level_from_tables(spark, tables_dir, same_tenant=True)


def run_overall_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overall_delay_rate(matched_from_silver(silver_from_tables(spark, tables_dir)))


def run_delay_rate_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which suppliers deliver late most often, from raw messages to answer."""
    return delay_rate_by_supplier(matched_from_silver(silver_from_tables(spark, tables_dir)))


def run_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_orders(silver_from_tables(spark, tables_dir))


def run_shipment_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipment_delays(silver_from_tables(spark, tables_dir))


def run_training_rows_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the order table as plain Parquet and read it back with its schema."""
    lake = open_lake(spark, tables_dir)
    rows = overwrite_table(order_level_from_tables(spark, tables_dir), lake.gold("order_level"), name="order_level")
    log.info("order_level: %d rows", rows)
    export_order_level(spark, lake)
    return read_export(spark, lake.export("order_level"), ORDER_EXPORT_SCHEMA)


def run_late_relabel_report(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Labels changed by messages that reached the broker at or after ``cutoff``.

    Without a cutoff, the report looks at the last 30 days of broker time.
    """
    open_lake(spark, tables_dir)
    messages = read_messages(spark, TopicSource.from_tables(tables_dir))
    if cutoff is None:
        latest = messages.agg(F.max("timestamp").alias("t")).first()["t"]
        cutoff = None if latest is None else latest - dt.timedelta(days=30)
    return late_relabel(messages, cutoff)


# ---- reference SQL (DuckDB) for the test-suite ------------------------------------

ORDER_LEVEL_REFRESH_SQL = with_cleaning("SELECT * FROM order_level")

ORDER_LEVEL_SAME_TENANT_SQL = with_cleaning(
    """
SELECT o.tenant_id, o.po_entity_id, o.supplier, o.amount_usd, o.order_date,
       CAST(d.delay_days IS NOT NULL AS INTEGER) AS was_delayed,
       CAST(coalesce(d.delay_days, 0) AS INTEGER) AS delay_days
FROM purchase_orders o
LEFT JOIN shipment_delays d ON o.po_entity_id = d.po_entity_id AND o.tenant_id = d.tenant_id
"""
)

OVERALL_DELAY_RATE_SQL = with_cleaning(
    "SELECT count(*)::BIGINT AS order_rows, avg(was_delayed)::DOUBLE AS delay_rate FROM order_level"
)

DELAY_RATE_BY_SUPPLIER_SQL = with_cleaning(
    """
SELECT supplier, count(po_entity_id)::BIGINT AS order_rows, avg(was_delayed)::DOUBLE AS delay_rate
FROM order_level GROUP BY supplier
"""
)

PURCHASE_ORDERS_SQL = with_cleaning("SELECT * FROM purchase_orders")

SHIPMENT_DELAYS_SQL = with_cleaning("SELECT * FROM shipment_delays")

TRAINING_ROWS_EXPORT_SQL = with_cleaning(
    """
SELECT tenant_id, po_entity_id, supplier, amount_usd::DOUBLE AS amount_usd,
       CAST(order_date AS TIMESTAMP) AS order_date, was_delayed, delay_days
FROM order_level
"""
)

# Labels before and after a cutoff 30 days before the newest broker time: the
# cleaning chain runs once over the messages before the cutoff and once over all.
def _labels_sql(messages_filter: str, name: str) -> str:
    chain = CLEANING_CTES.replace("FROM erp_messages)", f"FROM erp_messages WHERE {messages_filter})")
    return (
        "(WITH " + chain + f"SELECT tenant_id, po_entity_id, max(was_delayed) AS {name} "
        "FROM order_level GROUP BY tenant_id, po_entity_id)"
    )


LATE_RELABEL_REPORT_SQL = (
    "SELECT coalesce(b.tenant_id, a.tenant_id) AS tenant_id, coalesce(b.po_entity_id, a.po_entity_id) AS po_entity_id, "
    "b.was_delayed_before, a.was_delayed_after FROM "
    + _labels_sql(
        "\"timestamp\" < (SELECT max(\"timestamp\") - INTERVAL 30 DAYS FROM erp_messages)", "was_delayed_before"
    )
    + " b FULL OUTER JOIN "
    + _labels_sql("TRUE", "was_delayed_after")
    + " a ON b.tenant_id = a.tenant_id AND b.po_entity_id = a.po_entity_id "
    "WHERE b.was_delayed_before IS DISTINCT FROM a.was_delayed_after"
)
