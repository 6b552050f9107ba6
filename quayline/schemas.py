"""Declared schemas, event types and validation rules.

Inputs are always read against these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four event types the ERP producers emit, exactly as spelled on the wire.
EVENT_TYPES = (
    "purchase_order_created",
    "shipment_delayed",
    "inventory_low_stock",
    "supplier_price_change",
)
PURCHASE_ORDER = "purchase_order_created"
SHIPMENT_DELAY = "shipment_delayed"
PRICE_CHANGE = "supplier_price_change"
LOW_STOCK = "inventory_low_stock"

# Raw broker records of the ERP topic (Kafka's record layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# JSON envelope as decoded. event_time stays text here so that only strictly zoned
# ISO-8601 values are turned into instants (see functions.parsing).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("payload", T.MapType(T.StringType(), T.StringType())),
        T.StructField("event_time", T.StringType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("payload", T.MapType(T.StringType(), T.StringType())),
        T.StructField("event_time", T.TimestampType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SILVER_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [
        T.StructField("amount_usd", T.DecimalType(12, 2)),
        T.StructField("delay_days", T.IntegerType()),
        T.StructField("quantity_remaining", T.IntegerType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("po_entity_id", T.StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

DEAD_LETTER_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField("validation_error", T.StringType())]
)

# Envelope rules in priority order: the first failing rule names the rejection.
# Empty strings are present values; a null event_id is not an error.
def validation_rules() -> list[tuple[str, Column]]:
    return [
        ("unknown_event_type", _unknown_type()),
        ("missing_tenant_id", F.col("tenant_id").isNull()),
        ("missing_entity_id", F.col("entity_id").isNull()),
        ("missing_event_time", F.col("event_time").isNull()),
    ]


# The producer's contract: same type rule, then tenant, entity and payload.
def conform_rules() -> list[tuple[str, Column]]:
    return [
        ("unknown_event_type", _unknown_type()),
        ("missing_tenant_id", F.col("tenant_id").isNull()),
        ("missing_entity_id", F.col("entity_id").isNull()),
        ("missing_payload", F.col("payload").isNull()),
    ]


def _unknown_type() -> Column:
    return F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES)


ORDER_LEVEL_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("po_entity_id", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("amount_usd", T.DecimalType(12, 2)),
        T.StructField("order_date", T.DateType()),
        T.StructField("was_delayed", T.IntegerType()),
        T.StructField("delay_days", T.IntegerType()),
    ]
)

# Plain-Parquet export of the order table: the input of model training.
ORDER_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("po_entity_id", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("was_delayed", T.IntegerType()),
        T.StructField("delay_days", T.IntegerType()),
    ]
)
ORDER_EXPORT_COLUMNS = [f.name for f in ORDER_EXPORT_SCHEMA.fields]

# Plain-Parquet export of the daily tenant summary: the feature view's source.
SUMMARY_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("event_date", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("total_amount_usd", T.DoubleType()),
        T.StructField("total_delay_days", T.LongType()),
        T.StructField("avg_quantity_remaining", T.DoubleType()),
    ]
)
FEATURE_COLUMNS = [
    "event_count",
    "total_amount_usd",
    "total_delay_days",
    "avg_quantity_remaining",
]

# Model features, in the order the trees index them.
MODEL_FEATURES = ("supplier_risk_score", "amount_usd")

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

INPUT_PAYLOAD_TYPE = T.StructType(
    [T.StructField("supplier", T.StringType()), T.StructField("amount_usd", T.DoubleType())]
)
PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("input_payload", INPUT_PAYLOAD_TYPE),
        T.StructField("prediction_value", T.DoubleType()),
        T.StructField("is_high_risk", T.BooleanType()),
        T.StructField("explanation", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)
PREDICTION_LOG_COLUMNS = [f.name for f in PREDICTION_LOG_SCHEMA.fields]

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
    ]
)

# Model registry tables: one row per version, tree nodes, stored supplier scores.
MODEL_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("base_log_odds", T.DoubleType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("tree_count", T.IntegerType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
    ]
)
MODEL_NODE_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.LongType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)
MODEL_RISK_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.LongType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("supplier_risk_score", T.DoubleType()),
    ]
)


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, or null."""
    result = None
    for name, condition in rules:
        result = F.when(condition, F.lit(name)) if result is None else result.when(condition, F.lit(name))
    return result
