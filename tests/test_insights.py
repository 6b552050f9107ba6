"""Reports against reference SQL, and against plain Python where SQL can't state them."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from quayline.operators import forecast
from quayline.operators.events import lost_events, validate_events
from quayline.plans import orders, serving
from quayline.plans.lake import bronze_from_tables, silver_from_tables
from quayline.streaming.scoring import run_tenant_prediction_digest, update_prediction_log
from tests.conftest import tables


ORDERS = "tenant_id string, po_entity_id string, supplier string, amount_usd decimal(12,2), order_date date"


def test_forecast_beats_four_weeks_ago_and_knows_no_later_orders(spark):
    daily = orders.run_purchase_orders(spark, tables("sf0.01")).select("tenant_id", "order_date").cache()
    last = daily.agg(F.max("order_date")).first()[0]
    known = last - dt.timedelta(days=28)
    counts = {tuple(row)[:2]: row["count"] for row in daily.groupBy("tenant_id", "order_date").count().collect()}
    rows = forecast.order_volume_forecast(daily).collect()
    tenants = {tenant for tenant, day in counts if day <= known}
    days = [known + dt.timedelta(days=k) for k in range(1, 57)]
    assert {(row.tenant_id, row.order_date) for row in rows} == {(tenant, day) for tenant in tenants for day in days} and len(rows) == 56 * len(tenants)
    assert all(math.isfinite(row.forecast_orders) and row.forecast_orders >= 0 for row in rows)
    held_out = [row for row in rows if row.order_date <= last]
    assert all(row.period == "holdout" and row.actual_orders == counts.get((row.tenant_id, row.order_date), 0) for row in held_out)
    assert all(row.period == "future" and row.actual_orders is None for row in rows if row.order_date > last)
    error = sum((row.forecast_orders - row.actual_orders) ** 2 for row in held_out)
    naive = sum((counts.get((row.tenant_id, row.order_date - dt.timedelta(days=28)), 0) - row.actual_orders) ** 2 for row in held_out)
    assert error < naive
    # Other orders after the cut, with the same last day and tenants, change no holdout forecast.
    busiest = max(tenants)
    others = daily.where(F.col("order_date") <= F.lit(known)).unionByName(spark.createDataFrame([(busiest, last)] * 500, daily.schema))
    again = forecast.order_volume_forecast(others).where("period = 'holdout'").collect()
    assert {(row.tenant_id, row.order_date): round(row.forecast_orders, 12) for row in again} == {
        (row.tenant_id, row.order_date): round(row.forecast_orders, 12) for row in held_out}
    assert forecast.order_volume_forecast(daily.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orders_are_scored_like_requests(spark, scale):
    folder = tables(scale)
    found = serving.run_order_risk_scoring(spark, folder).collect()
    expected = sorted(map(repr, (tuple(row) for row in orders.run_purchase_orders(spark, folder).collect())))
    assert sorted(repr(tuple(row)[:5]) for row in found) == expected
    late = {(row.tenant_id, row.po_entity_id) for row in orders.run_shipment_delays(spark, folder).where("delay_days is not null").collect()}
    assert all(row.was_delayed == ((row.tenant_id, row.po_entity_id) in late) for row in found)
    # The same suppliers and amounts, sent as requests.
    requests = spark.createDataFrame(
        [(str(k), "t", "u", row.supplier, None if row.amount_usd is None else float(row.amount_usd), None) for k, row in enumerate(found)],
        "request_id string, tenant_id string, user_id string, supplier string, amount_usd double, requested_at timestamp")
    model = serving.Registry.from_tables(spark, folder).load()
    explained = serving.score_and_explain(requests, model)
    scores = {int(row.request_id): (row.delay_probability, row.is_high_risk) for row in explained.collect()}
    sentences = {int(row.request_id): row.explanation_summary for row in serving.summarize_explanation(explained).collect()}
    rejections = {int(row.request_id): row.rejection for row in serving.validate_requests(requests).collect()}
    for k, row in enumerate(found):
        assert row.rejection == rejections[k]
        assert (row.delay_probability, row.is_high_risk) == scores.get(k, (None, None))
        assert row.explanation_summary == sentences.get(k)


def test_digest_covers_old_and_new_predictions(spark):
    folder = tables("odd")
    digest = {tuple(row) for row in run_tenant_prediction_digest(spark, folder).collect()}
    log = update_prediction_log(spark, folder)  # a second run, without new requests
    assert {tuple(row) for row in run_tenant_prediction_digest(spark, folder).collect()} == digest
    requests = serving.read_requests(spark, folder)
    accepted, refused = serving.split_requests(requests)
    rows = log.rows(spark).collect()
    old = {row.id for row in serving.read_prediction_log(spark, folder).collect()}
    assert len(rows) == len(old) + accepted.count() and old <= {row.id for row in rows}
    tenants = {}
    for row in rows:
        tenants.setdefault(row.tenant_id, []).append(row)
    assert {row[:3] + row[4:] for row in digest} == {
        (tenant, len(found), sum(row.is_high_risk for row in found), len({row.user_id for row in found})) for tenant, found in tenants.items()}
    assert all(math.isclose(row[3], sum(r.prediction_value for r in tenants[row[0]]) / row[1]) for row in digest)
    summaries = spark.read.parquet(log.summaries).collect()
    assert sorted(row.prediction_id for row in summaries) == sorted(row.id for row in rows if row.id not in old)
    assert spark.read.parquet(log.rejected).groupBy("rejection").count().collect() == refused.groupBy("rejection").count().collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lost_events_complete_silver(spark, scale):
    bronze = bronze_from_tables(spark, tables(scale))
    good = {repr(row[:4] + (sorted((row.payload or {}).items(), key=str) if row.payload is not None else None, row.event_time)): row.event_id
            for row in validate_events(bronze).where("validation_error is null").collect()}
    silver, lost = silver_from_tables(spark, tables(scale)).collect(), lost_events(bronze).collect()
    ids = [row.event_id for row in silver + lost if row.event_id is not None]
    assert sorted(ids) == sorted({event_id for event_id in good.values() if event_id is not None})
    nameless = [row for row in silver + lost if row.event_id is None]
    assert len(nameless) == sum(event_id is None for event_id in good.values())
    assert all(repr(row[:4] + (sorted((row.payload or {}).items(), key=str) if row.payload is not None else None, row.event_time)) in good for row in lost)
