"""Stored answers follow their source: they grow with it, and start afresh when it is replaced."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from quayline.operators.events import decode_events
from quayline.plans import cleaning, gold, orders, refresh
from quayline.schemas import MESSAGE_SCHEMA
from quayline.sources.topic import TopicSource, read_messages
from quayline.streaming.bronze import run_bronze_ingest
from quayline.streaming.scoring import run_streaming_delay_scoring
from tests.conftest import tables


@pytest.fixture(scope="module")
def messages(spark):
    return read_messages(spark, TopicSource.from_tables(tables("odd")))


def as_rows(df):
    return sorted(row.r for row in df.select(F.to_json(F.struct("*")).alias("r")).collect())


def new_folder():
    return tempfile.mkdtemp(prefix="quayline-source-")


def counts(spark, folder):
    return {row.table_name: row.row_count for row in refresh.run_lake_refresh(spark, folder).collect()}


def test_bronze_follows_its_dump(spark, messages):
    folder = new_folder()
    dump = f"{folder}/erp_messages.parquet"
    first, second = messages.where("offset % 2 = 0"), messages.where("offset % 2 = 1")
    first.write.parquet(dump)
    assert as_rows(run_bronze_ingest(spark, folder)) == as_rows(decode_events(first))
    second.write.mode("append").parquet(dump)  # the dump grows
    grown = run_bronze_ingest(spark, folder)
    assert as_rows(grown) == as_rows(decode_events(messages))
    assert run_bronze_ingest(spark, folder).inputFiles() == grown.inputFiles()
    second.write.mode("overwrite").parquet(dump)  # another dump takes its place
    assert as_rows(run_bronze_ingest(spark, folder)) == as_rows(decode_events(second))


def test_refresh_counts_every_table(spark, messages):
    folder = new_folder()
    dump = f"{folder}/erp_messages.parquet"
    messages.where("offset % 3 = 0").write.parquet(dump)
    counts(spark, folder)
    messages.where("offset % 3 > 0").write.mode("append").parquet(dump)
    found = counts(spark, folder)
    source = tables("odd")
    jobs = {
        "bronze": cleaning.run_decode_events, "silver": cleaning.run_silver_refresh, "dead_letter": cleaning.run_dead_letter_events,
        "daily_tenant_summary": gold.run_gold_refresh, "supplier_spend_summary": gold.run_supplier_spend_summary,
        "daily_supplier_activity": gold.run_daily_supplier_activity, "daily_supplier_delay": gold.run_daily_supplier_delay,
        "order_level": orders.run_order_level_refresh, "daily_tenant_summary_export": gold.run_gold_export,
        "order_level_export": orders.run_training_rows_export,
    }
    assert found == {name: job(spark, source).count() for name, job in jobs.items()}
    assert counts(spark, folder) == found


def test_refresh_without_messages(spark):
    folder = new_folder()
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{folder}/erp_messages.parquet")
    assert set(counts(spark, folder).values()) == {0}


def test_no_gold_after_a_failed_silver_stage(spark, messages, monkeypatch):
    folder = new_folder()
    messages.write.parquet(f"{folder}/erp_messages.parquet")

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(refresh, "refresh_silver", fail)
    with pytest.raises(RuntimeError):
        refresh.run_lake_refresh(spark, folder)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(refresh.open_lake(spark, folder).gold("daily_tenant_summary"))
