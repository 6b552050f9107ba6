"""Each job's result equals its reference SQL run in DuckDB over the same tables."""

import pytest

from quayline.plans import cleaning, gold, orders
from tests.compare import assert_same_rows
from tests.conftest import tables

CASES = [
    ("cleaning_run_counts", cleaning.run_cleaning_run_counts, cleaning.CLEANING_RUN_COUNTS_SQL, False),
    ("event_type_breakdown", cleaning.run_event_type_breakdown, cleaning.EVENT_TYPE_BREAKDOWN_SQL, False),
    ("dead_letter_reason_counts", cleaning.run_dead_letter_reason_counts, cleaning.DEAD_LETTER_REASON_COUNTS_SQL, False),
    ("gold_refresh", gold.run_gold_refresh, gold.GOLD_REFRESH_SQL, True),
    ("supplier_spend_summary", gold.run_supplier_spend_summary, gold.SUPPLIER_SPEND_SUMMARY_SQL, False),
    ("daily_supplier_activity", gold.run_daily_supplier_activity, gold.DAILY_SUPPLIER_ACTIVITY_SQL, False),
    ("daily_supplier_delay", gold.run_daily_supplier_delay, gold.DAILY_SUPPLIER_DELAY_SQL, False),
    ("top_supplier_delays", gold.run_top_supplier_delays, gold.TOP_SUPPLIER_DELAYS_SQL, True),
    ("gold_export", gold.run_gold_export, gold.GOLD_EXPORT_SQL, False),
    ("order_level_refresh", orders.run_order_level_refresh, orders.ORDER_LEVEL_REFRESH_SQL, False),
    ("order_level_same_tenant", orders.run_order_level_same_tenant, orders.ORDER_LEVEL_SAME_TENANT_SQL, False),
    ("overall_delay_rate", orders.run_overall_delay_rate, orders.OVERALL_DELAY_RATE_SQL, False),
    ("delay_rate_by_supplier", orders.run_delay_rate_by_supplier, orders.DELAY_RATE_BY_SUPPLIER_SQL, False),
    ("purchase_orders", orders.run_purchase_orders, orders.PURCHASE_ORDERS_SQL, False),
    ("shipment_delays", orders.run_shipment_delays, orders.SHIPMENT_DELAYS_SQL, False),
    ("training_rows_export", orders.run_training_rows_export, orders.TRAINING_ROWS_EXPORT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, ordered):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), sql, folder, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_relabel_report(spark, scale):
    folder = tables(scale)
    assert_same_rows(orders.run_late_relabel_report(spark, folder), orders.LATE_RELABEL_REPORT_SQL, folder)
