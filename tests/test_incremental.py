"""Merging slices of messages gives exactly the full rebuild, whatever the slices."""

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from quayline.operators.events import dead_letters, silver_events
from quayline.plans import incremental
from quayline.plans.lake import bronze_from_tables
from quayline.schemas import MESSAGE_SCHEMA
from quayline.sources.topic import TopicSource, read_messages
from tests.conftest import tables


def _as_text(df):
    return df.select(F.to_json(F.struct(*df.columns)).alias("r"))


def _same(a, b):
    a, b = _as_text(a), _as_text(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def messages(spark):
    return read_messages(spark, TopicSource.from_tables(tables("odd")))


@pytest.mark.parametrize("slices", [1, 3, 6])
def test_merge_equals_rebuild(spark, messages, slices):
    path = tempfile.mkdtemp(prefix="quayline-merge-") + "/validated"
    incremental.merge_in_slices(spark, messages, path, incremental.slice_bounds(messages, slices))
    bronze = bronze_from_tables(spark, tables("odd"))
    assert _same(incremental.silver_view(spark, path), silver_events(bronze))
    assert _same(incremental.dead_letter_view(spark, path), dead_letters(bronze))


def test_rerunning_a_slice_changes_nothing(spark, messages):
    path = tempfile.mkdtemp(prefix="quayline-merge-") + "/validated"
    bounds = incremental.slice_bounds(messages, 2)
    incremental.merge_in_slices(spark, messages, path, bounds)
    before = incremental.silver_view(spark, path).cache()
    before.count()
    first_slice = messages.where(F.col("timestamp") < F.lit(bounds[0]))
    assert incremental.merge_slice(spark, first_slice, path) == 0
    assert _same(incremental.silver_view(spark, path), before)


def test_rows_written_grow_with_the_slice(spark, messages):
    path = tempfile.mkdtemp(prefix="quayline-merge-") + "/validated"
    last = messages.agg(F.max("timestamp")).first()[0]
    newest = F.col("timestamp") == F.lit(last)
    stored = incremental.merge_slice(spark, messages.where(~newest), path)
    written = incremental.merge_slice(spark, messages.where(newest), path)
    assert written <= messages.where(newest).count() < stored
    assert spark.read.parquet(path).count() == stored + written


def test_small_slices_read_few_buckets(spark, messages, capsys):
    path = tempfile.mkdtemp(prefix="quayline-merge-") + "/validated"
    incremental.merge_slice(spark, messages, path)
    incremental.stored_survivors(spark, path, [3, 7]).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert scans and all(re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ IN \(3,7\)", scan) for scan in scans)


def test_compaction_leaves_out_replaced_rows(spark, messages):
    path = tempfile.mkdtemp(prefix="quayline-merge-")
    old, new = f"{path}/validated", f"{path}/compacted"
    later = messages.where("offset % 2 = 1")
    incremental.merge_in_slices(spark, messages.where("offset % 2 = 0"), old, [])
    current = incremental.silver_view(spark, old).count() + incremental.dead_letter_view(spark, old).count()
    assert incremental.compact(spark, old, new) == current == spark.read.parquet(new).count()
    incremental.merge_slice(spark, later, new)
    incremental.merge_slice(spark, later, old)
    assert _same(incremental.silver_view(spark, new), incremental.silver_view(spark, old))
    assert _same(incremental.silver_view(spark, new), silver_events(bronze_from_tables(spark, tables("odd"))))


def test_event_replaced_twice_is_stored_once_per_view(spark):
    # Made-up messages: each later copy of the order has an earlier event time.
    body = '{"event_id":%s,"tenant_id":"a","event_type":"purchase_order_created","entity_id":"P1","payload":{},"event_time":"2026-01-0%dT00:00:00Z"}'
    rows = [
        (None, (body % (event_id, 9 - k)).encode(), "t", 0, k, dt.datetime(2026, 1, 10 + k), 0)
        for k in range(4) for event_id in ('"z1"', "null")
    ]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    path = tempfile.mkdtemp(prefix="quayline-merge-") + "/validated"
    for k in range(4):
        assert incremental.merge_slice(spark, msgs.where(F.col("offset") == k), path) == 2
    views = (incremental.silver_view(spark, path), incremental.dead_letter_view(spark, path))
    assert sorted((str(r.event_id), r.event_time.day) for view in views for r in view.collect()) == [("None", 6), ("z1", 6)]


def test_late_copy_with_earlier_time_moves_event_to_dead_letters(spark):
    # Made-up messages: a valid order, then a later-arriving copy with an earlier
    # event time and no tenant, which wins deduplication and is rejected.
    first = '{"event_id":"z1","tenant_id":"a","event_type":"purchase_order_created","entity_id":"P1","payload":{},"event_time":"2026-01-02T00:00:00Z"}'
    late = '{"event_id":"z1","tenant_id":null,"event_type":"purchase_order_created","entity_id":"P1","payload":{},"event_time":"2026-01-01T00:00:00Z"}'
    rows = [(None, first.encode(), "t", 0, 0, dt.datetime(2026, 1, 2), 0), (None, late.encode(), "t", 0, 1, dt.datetime(2026, 1, 9), 0)]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    path = tempfile.mkdtemp(prefix="quayline-merge-") + "/validated"
    incremental.merge_slice(spark, msgs.where("offset = 0"), path)
    assert incremental.silver_view(spark, path).count() == 1
    incremental.merge_slice(spark, msgs.where("offset = 1"), path)
    assert incremental.silver_view(spark, path).count() == 0
    assert [r.validation_error for r in incremental.dead_letter_view(spark, path).collect()] == ["missing_tenant_id"]
