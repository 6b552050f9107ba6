"""Continuous ingest of the ERP topic into the bronze table.

The query is stateless: decode each record against the declared envelope and
append. The checkpoint records which offsets (or files) were committed, so a
stopped query resumes where it left off without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayline.operators.events import decode_events
from quayline.plans.lake import Lake, open_lake
from quayline.schemas import BRONZE_SCHEMA
from quayline.sources.erasures import erased_tenants, name_after, without_tenants
from quayline.sources.tables import read_table, stream_source_path, table_format
from quayline.sources.topic import TopicSource, read_message_stream


def start_bronze_ingest(spark: SparkSession, source: TopicSource, bronze_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        fmt: str | None = None, erased: list[str] | None = None) -> StreamingQuery:
    """Start appending decoded messages to bronze from the earliest offset, without those of
    erased tenants."""
    decoded = without_tenants(decode_events(read_message_stream(spark, source, max_files_per_trigger)), erased or [])
    writer = (
        decoded.writeStream.format(fmt or table_format(spark))
        .outputMode("append")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_new_messages(spark: SparkSession, tables_dir: str, lake: Lake) -> str:
    """Append the messages that the topic dump gained since the last run to the stored
    bronze table, in this session or an earlier one; returns the table's path.

    A dump that was replaced starts a new table, and so does the erasure of a tenant.
    """
    dump = stream_source_path(tables_dir, "erp_messages")
    erased = erased_tenants(spark, lake.erasures)
    streamed = lake.streamed(spark, name_after("bronze", len(erased)), growing=[dump])
    start_bronze_ingest(spark, TopicSource(path=dump), streamed.table, streamed.checkpoint, erased=erased).awaitTermination()
    return streamed.table


def run_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the source folder's topic dump as a stream until caught up; return bronze."""
    return read_table(spark, ingest_new_messages(spark, tables_dir, open_lake(spark, tables_dir)), BRONZE_SCHEMA)
