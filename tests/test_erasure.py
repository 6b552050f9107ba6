"""An erased tenant leaves every table, stays away, and gives back what it had displaced."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from quayline.operators.events import decode_events
from quayline.plans import erasure, refresh
from quayline.plans.lake import Lake, open_lake
from quayline.plans.serving import read_prediction_log
from quayline.sources.tables import overwrite_table
from quayline.sources.topic import TopicSource, read_messages
from tests.conftest import tables


def rows_of(found):
    return {name: sorted(row.r for row in table.select(F.to_json(F.struct("*")).alias("r")).collect()) for name, table in found.items()}


def tenant_of(column="tenant_id"):
    return F.lower(column)  # the ids of the test tables are UUIDs


@pytest.fixture(scope="module")
def tenant(spark):
    events = decode_events(read_messages(spark, TopicSource.from_tables(tables("odd"))))
    return erasure.busiest_tenant(events)


@pytest.fixture(scope="module")
def erased(spark, tenant):
    source = tables("odd")
    lake = Lake(open_lake(spark, source).table(uuid.uuid4().hex))
    refresh.refresh_lake(spark, source, lake)
    overwrite_table(read_prediction_log(spark, source), lake.prediction_log)
    return lake, rows_of(erasure.erase_tenant(spark, source, lake, tenant.upper()))


def test_tables_are_as_if_the_tenant_had_never_been(spark, tmp_path, tenant, erased):
    _, found = erased
    messages = read_messages(spark, TopicSource.from_tables(tables("odd"))).collect()
    decoded = decode_events(spark.createDataFrame(messages, read_messages(spark, TopicSource.from_tables(tables("odd"))).schema))
    senders = [row.tenant_id for row in decoded.select("tenant_id").collect()]
    others = [m for m, sender in zip(messages, senders, strict=True) if sender is None or sender.lower() != tenant]
    assert 0 < len(others) < len(messages)
    spark.createDataFrame(others, read_messages(spark, TopicSource.from_tables(tables("odd"))).schema).write.parquet(f"{tmp_path}/erp_messages.parquet")
    expected = rows_of(refresh.refresh_lake(spark, str(tmp_path), open_lake(spark, str(tmp_path))))
    log = read_prediction_log(spark, tables("odd")).where(tenant_of() != tenant)
    assert found == expected | rows_of({"prediction_log": log})


def test_no_stored_file_holds_the_tenant(spark, tenant, erased):
    lake, _ = erased
    folders = {folder for folder, _, files in os.walk(lake.root) if any(name.endswith(".parquet") for name in files)}
    checked = 0
    for folder in folders:
        files = [os.path.join(folder, name) for name in os.listdir(folder) if name.endswith(".parquet")]
        table = spark.read.parquet(*files)
        if "tenant_id" in table.columns and not folder.endswith("_erasures"):
            checked += 1
            assert table.where(tenant_of() == tenant).count() == 0, folder
    assert checked >= 10


def test_the_tenant_stays_away(spark, tenant, erased):
    lake, found = erased
    log = found["prediction_log"]
    assert rows_of(refresh.refresh_lake(spark, tables("odd"), lake)) | {"prediction_log": log} == found
    assert rows_of(erasure.erase_tenant(spark, tables("odd"), lake, tenant)) == found


def test_report_covers_every_table(spark, tenant):
    report = {row.table_name: (row.rows_before, row.rows_after) for row in erasure.run_tenant_erasure(spark, tables("odd")).collect()}
    assert len(report) == 11
    log = read_prediction_log(spark, tables("odd"))
    assert report["prediction_log"] == (log.count(), log.where(tenant_of() != tenant).count())
    assert report["bronze"][0] > report["bronze"][1] > 0
