"""Cleaning rules on hand-made messages, and the laws of the cleaning run."""

import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from quayline.operators.events import decode_events, dedupe_events, encode_events
from quayline.plans import cleaning, gold, orders
from quayline.plans.lake import bronze_from_tables, silver_from_tables
from tests.conftest import tables
from tests.edge_messages import write_edge_tables


@pytest.fixture(scope="module")
def edge(spark):
    return write_edge_tables(spark, tempfile.mkdtemp(prefix="quayline-edge-"))


def test_counts(spark, edge):
    row = cleaning.run_cleaning_run_counts(spark, edge).first()
    assert (row.rows_read, row.duplicates_removed, row.valid_rows, row.rejected_rows) == (15, 2, 9, 4)


def test_one_dead_letter_per_reason(spark, edge):
    reasons = {r.validation_error: r.row_count for r in cleaning.run_dead_letter_reason_counts(spark, edge).collect()}
    assert reasons == {"unknown_event_type": 1, "missing_tenant_id": 1, "missing_entity_id": 1, "missing_event_time": 1}


def test_lenient_payload_types(spark, edge):
    silver = {r.event_id: r for r in cleaning.run_silver_refresh(spark, edge).collect()}
    assert silver["e1"].amount_usd == decimal.Decimal("100.01")
    assert silver["e2"].amount_usd is None
    assert silver["e4"].delay_days == 3
    assert silver["e5"].delay_days == 0
    assert silver[None].quantity_remaining == 4


def test_daily_summary_uses_utc_days(spark, edge):
    rows = gold.run_gold_refresh(spark, edge).collect()
    assert len(rows) == 6
    a_orders = [r for r in rows if r.tenant_id == "a" and r.event_type == "purchase_order_created"]
    by_day = {str(r.event_date): r for r in a_orders}
    assert by_day["2026-01-01"].event_count == 2
    assert by_day["2026-01-01"].total_amount_usd == decimal.Decimal("100.01")
    assert by_day["2026-01-02"].event_count == 1  # 23:30 at -05:00 is the next UTC day
    delays = [r for r in rows if r.tenant_id == "a" and r.event_type == "shipment_delayed"][0]
    assert (delays.event_count, delays.total_delay_days) == (3, 8)


def test_spend_mean_skips_missing_amounts(spark, edge):
    row = gold.run_supplier_spend_summary(spark, edge).where("tenant_id = 'a'").first()
    assert (row.order_count, row.total_spend_usd, row.avg_order_value_usd) == (
        3, decimal.Decimal("150.01"), decimal.Decimal("75.005000"))


def test_order_level_fans_out_across_tenants(spark, edge):
    rows = sorted((r.po_entity_id, r.was_delayed, r.delay_days) for r in orders.run_order_level_refresh(spark, edge).collect())
    assert rows == [("P1", 1, 0), ("P1", 1, 3), ("P2", 0, 0), ("P3", 0, 0)]
    same = sorted((r.po_entity_id, r.was_delayed, r.delay_days) for r in orders.run_order_level_same_tenant(spark, edge).collect())
    assert same == [("P1", 1, 3), ("P2", 0, 0), ("P3", 0, 0)]


def test_dead_letters_are_replaced_even_when_empty(spark, edge):
    assert cleaning.run_dead_letter_events(spark, edge).count() == 4
    # Only valid messages this time: the stored dead letters must become empty.
    bronze = bronze_from_tables(spark, edge).where("event_id IN ('e1', 'e2')")
    lake = cleaning.open_lake(spark, edge)
    cleaning.refresh_silver(spark, bronze, lake)
    assert cleaning.read_dead_letters(spark, lake).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_laws(spark, scale):
    folder = tables(scale)
    counts = cleaning.run_cleaning_run_counts(spark, folder).first()
    assert counts.rows_read == counts.duplicates_removed + counts.valid_rows + counts.rejected_rows
    breakdown = cleaning.run_event_type_breakdown(spark, folder).agg(F.sum("row_count")).first()[0]
    assert breakdown == counts.valid_rows
    reasons = cleaning.run_dead_letter_reason_counts(spark, folder).agg(F.sum("row_count")).first()[0]
    assert reasons == counts.rejected_rows
    summary = gold.run_daily_tenant_summary(spark, folder).agg(F.sum("event_count")).first()[0]
    assert summary == counts.valid_rows


def test_dedupe_is_idempotent_and_ignores_partitioning(spark):
    bronze = bronze_from_tables(spark, tables("odd"))
    once = dedupe_events(bronze)
    twice = dedupe_events(once)
    shuffled = dedupe_events(bronze.repartition(7, "tenant_id").sortWithinPartitions(F.rand(3)))

    def as_text(df):
        return df.select(*[F.to_json(F.struct(*df.columns)).alias("r")])

    assert as_text(once).exceptAll(as_text(twice)).count() == 0
    assert as_text(twice).exceptAll(as_text(once)).count() == 0
    assert as_text(once).exceptAll(as_text(shuffled)).count() == 0
    assert once.count() == once.select("event_id").distinct().count() + 0


def test_encoded_events_decode_back(spark):
    silver = silver_from_tables(spark, tables("odd")).select("event_id", "tenant_id", "event_type", "entity_id", "payload", "event_time")
    encoded = encode_events(silver)
    assert encoded.where(F.col("key") != F.col("key")).count() == 0
    decoded = decode_events(encoded.select(F.col("value").cast("binary").alias("value")))

    def as_text(df):
        return df.select(F.to_json(F.struct(*df.columns)).alias("r"))

    assert as_text(decoded).exceptAll(as_text(silver)).count() == 0
    assert as_text(silver).exceptAll(as_text(decoded)).count() == 0


def test_conform_fills_defaults_and_flags(spark, edge):
    rows = cleaning.run_conform_events(spark, edge).collect()
    assert len(rows) == 15
    assert all(r.event_id is not None and r.event_time is not None for r in rows)
    ids = [r.event_id for r in rows]
    generated = [r for r in rows if r.event_id not in {"e1", "e2", "e3", "e4", "e5", "e6", "e7", "e8", "e9", "e10", "e11", "e12"}]
    assert len(generated) == 2 and len(set(r.event_id for r in generated)) == 2
    errors = {r.event_id: r.conform_error for r in rows}
    assert errors["e9"] == "unknown_event_type" and errors["e10"] == "missing_tenant_id"
    assert errors["e11"] == "missing_entity_id" and errors["e1"] is None
    assert len(ids) == 15


def test_malformed_envelopes_give_nulls(spark):
    # Deliberately damaged messages, made up for the test.
    good = '{"event_id": "e1", "payload": {"supplier": "A"}}'
    bad = [good + " x", good + good, good + "," + good, good + "}", good.replace('"', "'"), '{"event_id": NaN}', "", "[" + good + "]"]
    messages = spark.createDataFrame([(bytearray(v.encode()),) for v in [good, *bad]], "value binary")
    rows = decode_events(messages).collect()
    assert rows[0]["event_id"] == "e1"
    assert [set(row) for row in rows[1:]] == [{None}] * len(bad)
