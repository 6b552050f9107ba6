"""Bronze and silver jobs: decode the topic, deduplicate, validate, type.

The silver job rebuilds from all of bronze on every run, so late messages are
never lost. It writes silver and the dead-letter table (always replacing the
latter, even with no rejected rows) and reports its counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.operators.events import (
    cleaning_counts,
    conform_events,
    decode_events,
    dedupe_events,
    encode_events,
    event_type_breakdown,
    extract_payload,
    lost_events,
    reason_counts,
    split_valid,
    validate_events,
)
from quayline.plans.lake import Lake, bronze_from_tables, open_lake
from quayline.plans.sql_fragments import with_cleaning
from quayline.schemas import BRONZE_SCHEMA, DEAD_LETTER_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from quayline.sources.erasures import erased_tenants, without_tenants
from quayline.sources.tables import overwrite_table, read_table
from quayline.sources.topic import TopicSource, read_messages

log = logging.getLogger(__name__)


@dataclass
class SilverRun:
    rows_read: int
    duplicates_removed: int
    valid_rows: int
    rejected_rows: int
    silver_written: int
    dead_letters_written: int


def ingest_bronze(spark: SparkSession, source: TopicSource, lake: Lake) -> int:
    """Batch form of the bronze stream: decode every message and replace bronze."""
    events = without_tenants(decode_events(read_messages(spark, source)), erased_tenants(spark, lake.erasures))
    written = overwrite_table(events, lake.bronze, name="bronze")
    log.info("bronze: %d rows written", written)
    return written


def refresh_silver(spark: SparkSession, bronze: DataFrame, lake: Lake) -> SilverRun:
    """Rebuild silver and the dead-letter table from a bronze snapshot."""
    validated = validate_events(dedupe_events(bronze, with_copies=True)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        counts = cleaning_counts(validated).first()
        valid, rejected = split_valid(validated)
        silver_written = overwrite_table(
            extract_payload(valid.drop("copies")).select(*SILVER_COLUMNS), lake.silver, name="silver"
        )
        dead_written = overwrite_table(rejected.drop("copies"), lake.dead_letter, name="dead_letter")
    finally:
        validated.unpersist()
    run = SilverRun(
        rows_read=counts["rows_read"],
        duplicates_removed=counts["duplicates_removed"],
        valid_rows=counts["valid_rows"],
        rejected_rows=counts["rejected_rows"],
        silver_written=silver_written,
        dead_letters_written=dead_written,
    )
    log.info("silver run: %s", run)
    for row in event_type_breakdown(read_silver(spark, lake)).collect():
        log.info("silver %s: %d rows", row["event_type"], row["row_count"])
    return run


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.bronze, BRONZE_SCHEMA)


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.silver, SILVER_SCHEMA)


def read_dead_letters(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.dead_letter, DEAD_LETTER_SCHEMA)


def build_silver(spark: SparkSession, tables_dir: str) -> tuple[Lake, SilverRun]:
    """Bronze then silver for a source folder; returns the lake and the run counts."""
    lake = open_lake(spark, tables_dir)
    ingest_bronze(spark, TopicSource.from_tables(tables_dir), lake)
    run = refresh_silver(spark, read_bronze(spark, lake), lake)
    return lake, run


# ---- queries over a source folder ------------------------------------------------


def run_decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: decode every message into the bronze table and return it."""
    lake = open_lake(spark, tables_dir)
    ingest_bronze(spark, TopicSource.from_tables(tables_dir), lake)
    return read_bronze(spark, lake)


def run_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded event per event_id."""
    return dedupe_events(bronze_from_tables(spark, tables_dir))


def run_validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated events with their first failed envelope rule."""
    return validate_events(dedupe_events(bronze_from_tables(spark, tables_dir)))


def run_dead_letter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job's dead-letter table, replaced on this run."""
    lake, _ = build_silver(spark, tables_dir)
    return read_dead_letters(spark, lake)


def run_silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job: bronze, then silver and dead letters; returns silver."""
    lake, _ = build_silver(spark, tables_dir)
    return read_silver(spark, lake)


def run_cleaning_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read, duplicates removed, valid and rejected in one cleaning pass."""
    bronze = bronze_from_tables(spark, tables_dir)
    return cleaning_counts(validate_events(dedupe_events(bronze, with_copies=True)))


def run_event_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per event type."""
    valid, _ = split_valid(validate_events(dedupe_events(bronze_from_tables(spark, tables_dir))))
    return event_type_breakdown(valid)


def run_dead_letter_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter rows per rejection reason."""
    _, rejected = split_valid(validate_events(dedupe_events(bronze_from_tables(spark, tables_dir))))
    return reason_counts(rejected)


def run_recover_lost_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good events that cleaning took for duplicates."""
    return lost_events(bronze_from_tables(spark, tables_dir))


def run_conform_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events under the producer's contract, with defaults filled."""
    return conform_events(bronze_from_tables(spark, tables_dir))


def publish_events(events: DataFrame, sink: str, fmt: str = "json", topic: str | None = None,
                   partitions: int = 3, options: dict[str, str] | None = None) -> None:
    """Publish encoded events keyed by entity_id.

    To Kafka the key decides the partition through the producer's partitioner. A
    file sink (JSON lines by default, one ``{"key", "value"}`` object per message)
    stores the messages split into ``partitions`` folders by a hash of the key, so
    one entity's messages always share a folder.
    """
    messages = encode_events(events)
    if fmt == "kafka":
        writer = messages.write.format("kafka").options(**(options or {}))
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    (
        messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
        .write.mode("overwrite")
        .partitionBy("partition")
        .format(fmt)
        .save(sink)
    )


def run_encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver envelopes re-encoded as keyed JSON messages, published to a file sink."""
    lake, _ = build_silver(spark, tables_dir)
    silver = read_silver(spark, lake)
    sink = lake.table("outbox/erp_events")
    publish_events(silver, sink)
    return spark.read.schema("key string, value string").json(sink).select("key", "value")


# ---- reference SQL (DuckDB) for the test-suite ------------------------------------


CLEANING_RUN_COUNTS_SQL = with_cleaning(
    """
SELECT sum(copies)::BIGINT AS rows_read, sum(copies - 1)::BIGINT AS duplicates_removed,
       count(*) FILTER (WHERE validation_error IS NULL)::BIGINT AS valid_rows,
       count(*) FILTER (WHERE validation_error IS NOT NULL)::BIGINT AS rejected_rows
FROM validated
"""
)

EVENT_TYPE_BREAKDOWN_SQL = with_cleaning(
    "SELECT event_type, count(*)::BIGINT AS row_count FROM silver GROUP BY event_type"
)

DEAD_LETTER_REASON_COUNTS_SQL = with_cleaning(
    """
SELECT validation_error, count(*)::BIGINT AS row_count
FROM validated WHERE validation_error IS NOT NULL GROUP BY validation_error
"""
)
