"""Total orders used to pick one survivor among copies of an event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_order(payload: Column) -> Column:
    """Orderable form of a string map: its entries sorted by key.

    Arrays compare entry by entry with a prefix first; inside an entry the key
    decides, then the value, with a null value after any text.
    """
    entries = F.transform(
        F.map_entries(payload),
        lambda e: F.struct(
            e["key"].alias("k"), e["value"].isNull().alias("v_null"), e["value"].alias("v")
        ),
    )
    return F.array_sort(entries)


def survivor_order() -> Column:
    """Sort key of an event copy: earliest event_time first (null last), then
    tenant_id, event_type, entity_id (byte order, null last), then the payload."""
    parts = []
    for name in ("event_time", "tenant_id", "event_type", "entity_id"):
        parts.append(F.col(name).isNull().alias(f"{name}_null"))
        parts.append(F.col(name).alias(name))
    parts.append(F.col("payload").isNull().alias("payload_null"))
    parts.append(payload_order(F.col("payload")).alias("payload"))
    return F.struct(*parts)


def payload_of(order: Column) -> Column:
    """The payload map inside a sort key. Where a JSON object repeats a key, its
    smallest value stays, since Spark builds no map with repeated keys."""
    entries = order["payload"]
    once = F.filter(entries, lambda e, at: (at == 0) | (F.get(entries, at - 1)["k"] != e["k"]))
    return F.map_from_entries(F.transform(once, lambda e: F.struct(e["k"], e["v"])))
