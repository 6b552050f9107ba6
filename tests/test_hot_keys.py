"""Inputs where one key holds a third of all rows give exact results."""

from collections import Counter

from pyspark.sql import functions as F

from quayline.operators.events import dedupe_events
from quayline.operators.marts import order_level
from quayline.operators.scoring import prediction_history_all_tenants
from quayline.schemas import BRONZE_SCHEMA


def test_dedupe_with_a_hot_event_id(spark):
    # Made-up events: 3,000 rows, 1,000 of them copies of one id with different times.
    rows = [(f"id{i}", "t", "shipment_delayed", "E", {"k": str(i)}, None) for i in range(2000)]
    rows += [("hot", "t", "shipment_delayed", "E", {"k": str(i)}, None) for i in range(1000)]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA).withColumn(
        "event_time", F.timestamp_seconds(F.lit(1_700_000_000) - F.get(F.array(F.col("payload")["k"].cast("long")), 0))
    )
    out = dedupe_events(df.repartition(16))
    assert out.count() == 2001
    hot = out.where("event_id = 'hot'").first()
    assert hot.payload == {"k": "999"}  # the earliest event_time


def test_order_fan_out_with_a_hot_order_id(spark):
    orders = [("t1", "PO-1", "S", None, None)] * 300 + [(f"t{i}", f"PO-{i}", "S", None, None) for i in range(2, 602)]
    delays = [("t1", "PO-1", "S", d % 3, None) for d in range(300)] + [("t2", "PO-2", "S", None, None)]
    o = spark.createDataFrame(orders, "tenant_id string, po_entity_id string, supplier string, amount_usd decimal(12,2), order_date date")
    d = spark.createDataFrame(delays, "tenant_id string, po_entity_id string, supplier string, delay_days int, event_date date")
    out = order_level(o.repartition(8), d.repartition(8)).collect()
    # brute force: each order row meets every delay row with its id
    by_id = Counter(r[1] for r in delays)
    expected_rows = sum(max(1, by_id[r[1]]) for r in orders)
    assert len(out) == expected_rows == 300 * 300 + 600
    labels = Counter((r.po_entity_id, r.was_delayed, r.delay_days) for r in out)
    assert labels[("PO-1", 1, 0)] == 300 * 100 and labels[("PO-1", 1, 2)] == 300 * 100
    assert labels[("PO-2", 0, 0)] == 1


def test_history_with_a_hot_tenant(spark):
    import datetime as dt

    # Made-up log rows: one tenant holds a third of them.
    base = dt.datetime(2026, 1, 1)
    rows = [(f"h{i:05d}", "hot" if i % 3 == 0 else f"t{i % 7}", "u", "m", ("S", 1.0), 0.5, True, {"a": 0.1}, base + dt.timedelta(seconds=i // 2))
            for i in range(3000)]
    from quayline.schemas import PREDICTION_LOG_SCHEMA

    log = spark.createDataFrame(rows, PREDICTION_LOG_SCHEMA).repartition(8)
    out = prediction_history_all_tenants(log, 50).where("tenant_id = 'hot'").orderBy("history_rank").collect()
    expected = sorted((r for r in rows if r[1] == "hot"), key=lambda r: (-r[8].timestamp(), r[0]))[:50]
    assert [r.id for r in out] == [r[0] for r in expected]
