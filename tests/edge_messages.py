"""A hand-sized topic dump that exercises every cleaning rule.

All events below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from quayline.schemas import MESSAGE_SCHEMA

T0 = "2026-01-01T10:00:00Z"


def _event(event_id, tenant, event_type, entity, payload, time=T0):
    body = {"event_id": event_id, "tenant_id": tenant, "event_type": event_type, "entity_id": entity,
            "payload": payload, "event_time": time}
    return json.dumps(body)


VALUES = [
    _event("e1", "a", "purchase_order_created", "P1", {"supplier": "X", "amount_usd": 100.005}),
    _event("e1", "a", "purchase_order_created", "P1", {"supplier": "X", "amount_usd": 100.005}),
    _event("e2", "a", "purchase_order_created", "P2", {"supplier": "X", "amount_usd": "n/a"}),
    _event("e3", "a", "purchase_order_created", "P3", {"amount_usd": 50}, "2026-01-01T23:30:00-05:00"),
    _event("e4", "a", "shipment_delayed", "H1", {"supplier": "X", "po_entity_id": "P1", "delay_days": 3.7}),
    _event("e5", "b", "shipment_delayed", "H2", {"supplier": "Y", "po_entity_id": "P1", "delay_days": 0}),
    _event("e6", "a", "shipment_delayed", "H3", {"supplier": "X", "po_entity_id": "P2"}),
    _event("e7", "a", "shipment_delayed", "H4", {"supplier": "X", "po_entity_id": "P9", "delay_days": 5}),
    _event(None, "a", "inventory_low_stock", "K1", {"quantity_remaining": 4}),
    _event("e8", "a", "supplier_price_change", "X", {}),
    _event("e9", None, "refund", "Z", {}),
    _event("e10", None, "purchase_order_created", None, {}),
    _event("e11", "a", "purchase_order_created", None, {}),
    _event("e12", "a", "purchase_order_created", "P4", {}, "nope"),
    "{oops",
]


def write_edge_tables(spark, folder: str) -> str:
    """Write the dump as ``erp_messages.parquet`` inside ``folder``; returns the folder."""
    base = dt.datetime(2026, 1, 2)
    rows = [
        (None, v.encode("utf-8"), "raw.erp.events", 0, i, base + dt.timedelta(minutes=i), 0)
        for i, v in enumerate(VALUES)
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "erp_messages.parquet"))
    return folder
