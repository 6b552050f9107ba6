"""From broker records to clean, typed events.

decode -> dedupe -> validate -> split -> extract is the cleaning path from the
topic to silver. Every step is a projection or one keyed aggregation, so the
whole path runs as one shuffle on ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.functions.ordering import payload_of, survivor_order
from quayline.functions.parsing import (
    UTC_MICROS_FORMAT,
    has_long_number,
    money,
    numbers_as_text,
    truncated_int,
    unmarked,
    zoned_timestamp,
)
from quayline.schemas import (
    BRONZE_COLUMNS,
    ENVELOPE_SCHEMA,
    SILVER_COLUMNS,
    conform_rules,
    first_failure,
    validation_rules,
)


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode broker records into bronze envelope rows, one per record.

    Only ``value`` is used. It is parsed against the declared envelope; a null,
    malformed or non-object value gives a row of nulls, a payload that is not an
    object gives a null payload, and an event_time that is not a zoned ISO-8601
    instant gives null. Nothing raises.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    messages = messages.select("value", F.coalesce(has_long_number(F.col("value").cast("string")), F.lit(False)).alias("exact"))
    text = F.col("value").cast("string")
    # The value stands in an array before an element that names its hash. Unless both are
    # found, and nothing else, the value isn't one JSON object.
    end = F.xxhash64("value").cast("string")
    wrapped = F.concat(F.lit("["), F.when(F.col("exact"), numbers_as_text(text)).otherwise(text), F.lit(',{"event_id":"'), end, F.lit('"}]'))
    found = messages.select(F.from_json(wrapped, T.ArrayType(ENVELOPE_SCHEMA), strict).alias("found"), end.alias("end"), "exact")
    whole = (F.size("found") == 2) & (F.get("found", F.lit(1))["event_id"] == F.col("end"))
    envelopes = found.select(F.when(whole, F.get("found", F.lit(0))).alias("e"), "exact")

    def restored(name: str) -> Column:
        return F.when(F.col("exact"), unmarked(F.col(f"e.{name}"))).otherwise(F.col(f"e.{name}"))

    payload = F.when(F.col("exact"), F.transform_values("e.payload", lambda _, value: unmarked(value))).otherwise(F.col("e.payload"))
    return envelopes.select(
        *[restored(name).alias(name) for name in ("event_id", "tenant_id", "event_type", "entity_id")],
        payload.alias("payload"),
        zoned_timestamp(F.col("e.event_time")).alias("event_time"),
    )


def conform_events(bronze: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Apply the producer's contract: default ids and times, flag refusals.

    A null event_id gets a fresh UUID and a null event_time the run's start time;
    ``conform_error`` names the first rule the event breaks. Rows are never dropped.
    """
    start = run_time if run_time is not None else F.current_timestamp()
    return bronze.select(
        F.coalesce(F.col("event_id"), F.expr("uuid()")).alias("event_id"),
        "tenant_id",
        "event_type",
        "entity_id",
        "payload",
        F.coalesce(F.col("event_time"), start).alias("event_time"),
        first_failure(conform_rules()).alias("conform_error"),
    )


def dedupe_events(bronze: DataFrame, with_copies: bool = False) -> DataFrame:
    """One event per event_id over the whole history, tenant ignored.

    All null ids form one group. The survivor is the copy with the earliest
    event_time (null last), then the smallest tenant_id, event_type, entity_id and
    payload. It is the minimum of the sort keys, so copies are reduced on the map
    side before the shuffle and a hot event_id never lands whole in one task. The
    sort key holds every column, and the row is rebuilt from it.
    ``with_copies`` adds the group size as ``copies``.
    """
    aggs = [F.min(survivor_order()).alias("survivor")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    return bronze.groupBy("event_id").agg(*aggs).select(*_rebuilt(), *(["copies"] if with_copies else []))


def _rebuilt() -> list[Column]:
    """Event columns from an ``event_id`` and the sort key of its ``survivor``."""
    rebuilt = {"event_id": F.col("event_id"), "payload": payload_of(F.col("survivor"))}
    return [rebuilt.get(c, F.col(f"survivor.{c}")).alias(c) for c in BRONZE_COLUMNS]


def validate_events(events: DataFrame) -> DataFrame:
    """Attach ``validation_error``: the first envelope rule broken, or null."""
    return events.withColumn("validation_error", first_failure(validation_rules()))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows without the reason column, and rejected rows with it."""
    valid = validated.where(F.col("validation_error").isNull()).drop("validation_error")
    rejected = validated.where(F.col("validation_error").isNotNull())
    return valid, rejected


def extract_payload(valid: DataFrame) -> DataFrame:
    """Lift the five typed payload fields next to the map, for every event type.

    A missing or unparsable value is null and the row stays. Other input
    columns are kept.
    """
    def field(key: str) -> Column:
        return F.try_element_at(F.col("payload"), F.lit(key))

    return valid.select(
        "*",
        money(field("amount_usd")).alias("amount_usd"),
        truncated_int(field("delay_days")).alias("delay_days"),
        truncated_int(field("quantity_remaining")).alias("quantity_remaining"),
        field("supplier").alias("supplier"),
        field("po_entity_id").alias("po_entity_id"),
    )


def silver_events(bronze: DataFrame) -> DataFrame:
    """Bronze to silver in one plan: dedupe, keep valid events, type the payload."""
    valid, _ = split_valid(validate_events(dedupe_events(bronze)))
    return extract_payload(valid).select(*SILVER_COLUMNS)


def dead_letters(bronze: DataFrame) -> DataFrame:
    """Deduplicated events that fail validation, with the reason."""
    _, rejected = split_valid(validate_events(dedupe_events(bronze)))
    return rejected


def lost_events(bronze: DataFrame) -> DataFrame:
    """Good events that deduplication keeps out of silver, typed like silver.

    An event is lost when its surviving copy breaks an envelope rule but another copy breaks
    none; the copy that would survive among the good ones stands for it. All events without an
    id share one survivor, so every other good one is lost; equal ones count once.
    """
    order = survivor_order()
    is_good = first_failure(validation_rules()).isNull()
    named = bronze.where("event_id is not null").groupBy("event_id").agg(
        F.min(order).alias("kept"), F.min(F.when(is_good, order)).alias("survivor")).where("survivor is not null and survivor <> kept")
    nameless = bronze.where("event_id is null")
    kept = nameless.agg(F.min(order).alias("kept"))
    others = nameless.where(is_good).select("event_id", order.alias("survivor")).distinct().join(kept, F.col("survivor") == F.col("kept"), "left_anti")
    return extract_payload(named.drop("kept").unionByName(others).select(*_rebuilt())).select(*SILVER_COLUMNS)


def cleaning_counts(validated_with_copies: DataFrame) -> DataFrame:
    """One row: messages read, duplicates removed, valid and rejected events.

    Input is the validated, deduplicated frame with ``copies``; one aggregation
    gives all four numbers and read = duplicates + valid + rejected holds.
    """
    rejected = F.col("validation_error").isNotNull()
    return validated_with_copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.count_if(~rejected).cast("bigint").alias("valid_rows"),
        F.count_if(rejected).cast("bigint").alias("rejected_rows"),
    )


def pipeline_counts(bronze: DataFrame) -> DataFrame:
    """One row of cleaning counts straight from bronze (see :func:`cleaning_counts`)."""
    return cleaning_counts(validate_events(dedupe_events(bronze, with_copies=True)))


def event_type_breakdown(silver: DataFrame) -> DataFrame:
    """Silver rows per event type."""
    return silver.groupBy("event_type").agg(F.count(F.lit(1)).alias("row_count"))


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Dead-letter rows per rejection reason."""
    return rejected.groupBy("validation_error").agg(F.count(F.lit(1)).alias("row_count"))


def encode_events(events: DataFrame) -> DataFrame:
    """Serialise events to keyed JSON messages.

    ``key`` is the entity_id, so a keyed producer keeps one entity on one topic
    partition; ``value`` holds the six envelope fields with event_time in UTC and
    microseconds, which decode back to the same row.
    """
    body = F.struct(
        "event_id",
        "tenant_id",
        "event_type",
        "entity_id",
        "payload",
        F.date_format(F.col("event_time"), UTC_MICROS_FORMAT).alias("event_time"),
    )
    return events.select(
        F.col("entity_id").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )
