"""Gold tables: order slices, the labelled order table and daily aggregates.

Day boundaries are UTC calendar days of ``event_time`` (sessions are pinned to
UTC by the jobs). Sums count a null as 0; means skip nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.schemas import PURCHASE_ORDER, SHIPMENT_DELAY


def purchase_orders(silver: DataFrame) -> DataFrame:
    """Purchase orders keyed by their entity id, with supplier, amount and date."""
    return silver.where(F.col("event_type") == PURCHASE_ORDER).select(
        "tenant_id",
        F.col("entity_id").alias("po_entity_id"),
        "supplier",
        "amount_usd",
        F.to_date("event_time").alias("order_date"),
    )


def shipment_delays(silver: DataFrame) -> DataFrame:
    """Shipment delays keyed by the order id in their payload."""
    return silver.where(F.col("event_type") == SHIPMENT_DELAY).select(
        "tenant_id",
        "po_entity_id",
        "supplier",
        "delay_days",
        F.to_date("event_time").alias("event_date"),
    )


def matched_orders(orders: DataFrame, delays: DataFrame, same_tenant: bool = False) -> DataFrame:
    """The rows of :func:`order_level`, equal ones once, with their number as ``copies``.

    Delays are first counted per (key, delay_days): the join then carries at most
    one row per distinct delay value of an order, so an order id shared by many
    delays does not make a hot join key on the delay side.
    """
    keys = ["tenant_id", "po_entity_id"] if same_tenant else ["po_entity_id"]
    matches = (
        delays.where(F.col("po_entity_id").isNotNull())
        .groupBy(*keys, "delay_days")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    return orders.join(matches, on=keys, how="left").select(
        "tenant_id",
        "po_entity_id",
        "supplier",
        "amount_usd",
        "order_date",
        F.col("delay_days").isNotNull().cast("int").alias("was_delayed"),
        F.coalesce(F.col("delay_days"), F.lit(0)).cast("int").alias("delay_days"),
        F.coalesce(F.col("matches"), F.lit(1)).alias("copies"),
    )


def order_level(orders: DataFrame, delays: DataFrame, same_tenant: bool = False) -> DataFrame:
    """Every order joined to each matching delay, with a 0/1 label.

    A delay matches on po_entity_id alone (any tenant, any time), or also on
    tenant_id with ``same_tenant``. k matches give k rows; none gives one row.
    ``was_delayed`` is 1 when the matched delay_days is not null; delay_days is the
    matched value or 0. Repeated rows are generated after the join.
    """
    matched = matched_orders(orders, delays, same_tenant)
    return matched.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies", "copy")


def daily_tenant_summary(silver: DataFrame) -> DataFrame:
    """Per tenant, UTC day and event type: count, totals and mean stock left."""
    return (
        silver.withColumn("event_date", F.to_date("event_time"))
        .groupBy("tenant_id", "event_date", "event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(22,2)").alias("total_amount_usd"),
            F.coalesce(F.sum("delay_days"), F.lit(0)).cast("bigint").alias("total_delay_days"),
            F.avg("quantity_remaining").alias("avg_quantity_remaining"),
        )
    )


def ordered_daily_summary(summary: DataFrame) -> DataFrame:
    """The daily summary by date, then type, then tenant."""
    return summary.orderBy("event_date", "event_type", "tenant_id")


def supplier_spend_summary(silver: DataFrame) -> DataFrame:
    """Order count, total spend and mean order value per tenant.

    Despite its name the grain is the tenant. The mean skips missing amounts, so
    it is not total divided by count.
    """
    return (
        silver.where(F.col("event_type") == PURCHASE_ORDER)
        .groupBy("tenant_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(22,2)").alias("total_spend_usd"),
            F.avg("amount_usd").cast("decimal(16,6)").alias("avg_order_value_usd"),
        )
    )


def daily_supplier_activity(silver: DataFrame) -> DataFrame:
    """Order count and value per tenant, UTC day and exact supplier text."""
    return (
        silver.where((F.col("event_type") == PURCHASE_ORDER) & F.col("supplier").isNotNull())
        .withColumn("event_date", F.to_date("event_time"))
        .groupBy("tenant_id", "event_date", "supplier")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(22,2)").alias("order_value_usd"),
        )
    )


def daily_supplier_delay(silver: DataFrame) -> DataFrame:
    """Delay events and days per tenant, UTC day and supplier, as the delays report them."""
    return (
        silver.where((F.col("event_type") == SHIPMENT_DELAY) & F.col("supplier").isNotNull())
        .withColumn("event_date", F.to_date("event_time"))
        .groupBy("tenant_id", "event_date", "supplier")
        .agg(
            F.count(F.lit(1)).alias("delay_event_count"),
            F.coalesce(F.sum("delay_days"), F.lit(0)).cast("bigint").alias("supplier_delay_days"),
        )
    )


def top_supplier_delays(delays_by_day: DataFrame, k: int = 10) -> DataFrame:
    """The k tenant-day-supplier rows with the most delay days, ties by grain."""
    return delays_by_day.orderBy(
        F.desc("supplier_delay_days"), "tenant_id", "event_date", "supplier"
    ).limit(k)


def _delay_rate(order_rows: DataFrame) -> tuple[Column, Column]:
    """How often each row counts (``copies`` times, where given), and the delay rate."""
    copies = F.col("copies") if "copies" in order_rows.columns else F.lit(1)
    return copies, (F.sum(F.col("was_delayed") * copies) / F.sum(copies)).cast("double").alias("delay_rate")


def overall_delay_rate(order_rows: DataFrame) -> DataFrame:
    """One row: order-level rows and the share labelled delayed (null when empty).
    Takes rows of :func:`order_level` or :func:`matched_orders`."""
    copies, rate = _delay_rate(order_rows)
    return order_rows.agg(F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("order_rows"), rate)


def delay_rate_by_supplier(order_rows: DataFrame) -> DataFrame:
    """Delay rate and order rows per exact supplier text; null is its own group.
    Takes rows of :func:`order_level` or :func:`matched_orders`."""
    copies, rate = _delay_rate(order_rows)
    with_id = F.when(F.col("po_entity_id").isNotNull(), copies).otherwise(0)
    return order_rows.groupBy("supplier").agg(F.sum(with_id).cast("bigint").alias("order_rows"), rate)


def normalize_export(df: DataFrame, date_col: str | None = None, amount_cols: list[str] | None = None) -> DataFrame:
    """Widen types for plain-Parquet consumers: a date becomes midnight UTC as a
    timestamp, decimals become doubles. Columns that are absent are skipped."""
    changes: dict[str, Column] = {}
    if date_col and date_col in df.columns:
        changes[date_col] = F.to_timestamp(F.col(date_col))
    for name in amount_cols or []:
        if name in df.columns:
            changes[name] = F.col(name).cast("double")
    return df.withColumns(changes) if changes else df


def scope_to_tenant(df: DataFrame, tenant_id: str | None) -> DataFrame:
    """Rows of one tenant; a null tenant matches nothing."""
    return df.where(F.col("tenant_id") == F.lit(tenant_id))
