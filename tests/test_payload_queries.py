"""Payload-carrying queries against DuckDB: every column, with the payload compared
by its keys (the two engines spell JSON numbers differently inside the map)."""

import pytest
from pyspark.sql import functions as F

from quayline.plans import cleaning
from quayline.plans.sql_fragments import with_cleaning
from tests.compare import assert_same_rows
from tests.conftest import tables

BRONZE = "event_id, tenant_id, event_type, entity_id, list_sort(json_keys(payload)) AS payload_keys, event_time"

CASES = [
    ("decode_events", cleaning.run_decode_events, f"SELECT {BRONZE} FROM bronze"),
    ("dedupe_events", cleaning.run_dedupe_events, f"SELECT {BRONZE} FROM deduped"),
    ("validate_events", cleaning.run_validate_events, f"SELECT {BRONZE}, validation_error FROM validated"),
    ("dead_letter_events", cleaning.run_dead_letter_events,
     f"SELECT {BRONZE}, validation_error FROM validated WHERE validation_error IS NOT NULL"),
    ("silver_refresh", cleaning.run_silver_refresh,
     f"SELECT {BRONZE}, amount_usd, delay_days, quantity_remaining, supplier, po_entity_id FROM silver"),
]


def keyed(df):
    columns = [F.array_sort(F.map_keys("payload")).alias("payload_keys") if c == "payload" else F.col(c) for c in df.columns]
    return df.select(*columns)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,select", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_by_payload_keys(spark, scale, name, job, select):
    folder = tables(scale)
    assert_same_rows(keyed(job(spark, folder)), with_cleaning(select), folder)


CONFORM_SQL = with_cleaning(
    """
SELECT event_id, tenant_id, event_type, entity_id, list_sort(json_keys(payload)) AS payload_keys,
       event_time IS NULL AS time_defaulted,
       CASE
         WHEN event_type IS NULL OR event_type NOT IN ('purchase_order_created', 'shipment_delayed',
              'inventory_low_stock', 'supplier_price_change') THEN 'unknown_event_type'
         WHEN tenant_id IS NULL THEN 'missing_tenant_id'
         WHEN entity_id IS NULL THEN 'missing_entity_id'
         WHEN payload IS NULL THEN 'missing_payload'
       END AS conform_error
FROM bronze WHERE event_id IS NOT NULL
"""
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_events_matches_duckdb(spark, scale):
    folder = tables(scale)
    from quayline.operators.events import conform_events
    from quayline.plans.lake import bronze_from_tables

    bronze = bronze_from_tables(spark, folder).withColumn("_had_id", F.col("event_id").isNotNull()).withColumn(
        "_had_time", F.col("event_time").isNotNull()
    )
    run_start = F.to_timestamp(F.lit("2030-01-01 00:00:00"))
    conformed = conform_events(bronze.drop("_had_id", "_had_time"), run_start)
    assert conformed.where(F.col("event_id").isNull() | F.col("event_time").isNull()).count() == 0
    missing = bronze.where(~F.col("_had_id")).drop("_had_id", "_had_time")
    generated = conform_events(missing, run_start).select("event_id").distinct().count()
    assert generated == missing.count()
    kept = conform_events(bronze.where("_had_id").drop("_had_id", "_had_time"), run_start).select(
        "event_id", "tenant_id", "event_type", "entity_id", "payload",
        (F.col("event_time") == run_start).alias("time_defaulted"), "conform_error",
    )
    assert_same_rows(keyed(kept), CONFORM_SQL, folder)
