"""Incremental cleaning: merge slices of new messages into silver by event_id.

Instead of rebuilding from all history, each slice is decoded, reduced to one
survivor per event_id and compared with the stored survivors of the same ids. The
survivor rule (earliest event_time, then the tie-breaks of deduplication) is
associative, so merging slices in any grouping gives exactly the full rebuild.

Storage: one append-only table in buckets by event id, which holds valid and rejected
events. A merge reads only the buckets that its slice has events for, and of those only the
columns that decide between copies. It appends the events that are new or win against the
stored copy, and each winner names the merge whose row it replaces; readers leave replaced
rows out. What a merge writes therefore grows with its slice, not with the table, and since
it is a single append, an event never shows up in silver and the dead letters at once.
``compact`` copies the current rows to a new table once many have been replaced.
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.functions.ordering import survivor_order
from quayline.operators.events import decode_events, dedupe_events, extract_payload, validate_events
from quayline.plans.lake import open_lake
from quayline.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from quayline.sources.topic import TopicSource, read_messages

log = logging.getLogger(__name__)

TABLE_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields
    + [
        T.StructField("validation_error", T.StringType()),
        T.StructField("replaces", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("merge", T.StringType()),
    ]
)


# Buckets of a table. More of them let small slices read less, but give more files per merge.
BUCKETS = 32


def bucket_of(event_id: Column) -> Column:
    return F.pmod(F.xxhash64(event_id), F.lit(BUCKETS)).cast("int")


def _current(spark: SparkSession, table_path: str, buckets: list[int] | None = None) -> DataFrame:
    """Stored rows, of some buckets or all, that no later merge has replaced."""
    stored = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
    if buckets is not None:
        stored = stored.where(F.col("bucket").isin(buckets))
    replaced = stored.where(F.col("replaces").isNotNull()).select(
        F.col("event_id").alias("replaced_id"), F.col("replaces").alias("replaced_merge")
    )
    same_row = F.col("event_id").eqNullSafe(F.col("replaced_id")) & (F.col("merge") == F.col("replaced_merge"))
    return stored.join(replaced, same_row, "left_anti")


def stored_survivors(spark: SparkSession, table_path: str, buckets: list[int]) -> DataFrame | None:
    """Id, merge and sort key of the events stored in some buckets, or None before the first merge."""
    try:
        current = _current(spark, table_path, buckets)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return current.select(
        F.col("event_id").alias("stored_id"), F.col("merge").alias("replaces"), survivor_order().alias("stored_order")
    )


def merge_slice(spark: SparkSession, slice_messages: DataFrame, table_path: str) -> int:
    """Upsert one slice of broker records into the validated-events table.

    Returns the number of rows written. Rerunning a slice writes none.
    """
    incoming = dedupe_events(decode_events(slice_messages)).withColumn("bucket", bucket_of(F.col("event_id")))
    incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [row["bucket"] for row in incoming.select("bucket").distinct().collect()]
        stored = stored_survivors(spark, table_path, touched)
        if stored is None:
            winners = incoming.withColumn("replaces", F.lit(None).cast("string"))
        else:
            wins = F.col("replaces").isNull() | (survivor_order() < F.col("stored_order"))
            winners = incoming.join(stored, F.col("event_id").eqNullSafe(F.col("stored_id")), "left").where(wins)
        rows = extract_payload(validate_events(winners)).withColumn("merge", F.lit(f"merge-{uuid.uuid4().hex}"))
        return _append(rows.select(TABLE_SCHEMA.names), table_path)
    finally:
        incoming.unpersist()


def _append(rows: DataFrame, table_path: str) -> int:
    written = Observation("merged")
    counted = rows.repartition("bucket").observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("append").partitionBy("bucket", "merge").parquet(table_path)
    return int(written.get.get("rows", 0))


def compact(spark: SparkSession, table_path: str, new_path: str) -> int:
    """Write the current rows to a new table, without those that later merges replaced.

    Merges go on at ``new_path``; the old table stays as it is. Returns the rows written.
    """
    current = _current(spark, table_path).withColumns({"replaces": F.lit(None).cast("string"), "merge": F.lit(f"merge-{uuid.uuid4().hex}")})
    return _append(current.select(TABLE_SCHEMA.names), new_path)


def silver_view(spark: SparkSession, table_path: str) -> DataFrame:
    return _current(spark, table_path).where("validation_error is null").select(*SILVER_COLUMNS)


def dead_letter_view(spark: SparkSession, table_path: str) -> DataFrame:
    return _current(spark, table_path).where("validation_error is not null").select(*BRONZE_COLUMNS, "validation_error")


def slice_bounds(messages: DataFrame, slices: int) -> list:
    """Broker-time boundaries that cut the messages into about equal slices."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    row = messages.agg(F.percentile_approx("timestamp", probs, 1000).alias("b")).first()
    return sorted(set(b for b in (row["b"] or []) if b is not None))


def merge_in_slices(spark: SparkSession, messages: DataFrame, table_path: str, bounds: list) -> None:
    """Merge messages slice by slice, in broker-time order."""
    edges = [None] + list(bounds) + [None]
    for low, high in zip(edges[:-1], edges[1:]):
        condition = F.lit(True)
        if low is not None:
            condition = condition & (F.col("timestamp") >= F.lit(low))
        if high is not None:
            condition = condition & (F.col("timestamp") < F.lit(high))
        written = merge_slice(spark, messages.where(condition), table_path)
        log.info("slice [%s, %s): %d rows written", low, high, written)


def run_incremental_silver_merge(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    """Build silver by merging the topic dump in broker-time slices; returns silver."""
    lake = open_lake(spark, tables_dir)
    messages = read_messages(spark, TopicSource.from_tables(tables_dir))
    # A table of its own for each run: what another topic dump left can't mix in.
    table_path = lake.table(f"incremental/{uuid.uuid4().hex}/validated_events")
    merge_in_slices(spark, messages, table_path, slice_bounds(messages, slices))
    return silver_view(spark, table_path)
