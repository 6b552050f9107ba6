"""Feature view over the daily tenant summary: online snapshots and as-of lookups.

The view is keyed by tenant with ``event_date`` as its time column and a 365-day
time-to-live. Its source holds one row per tenant, day and event type, so a
"latest row per tenant" is resolved by taking the smallest event type on the
newest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.schemas import FEATURE_COLUMNS, SUMMARY_EXPORT_SCHEMA

VIEW_COLUMNS = [f.name for f in SUMMARY_EXPORT_SCHEMA.fields]
TTL_DAYS = 365


def feature_view(export: DataFrame) -> DataFrame:
    """The exported summary as typed feature rows."""
    return export.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_EXPORT_SCHEMA.fields])


def latest_features(view: DataFrame, keys: tuple[str, ...] = ("tenant_id",)) -> DataFrame:
    """Newest row per key; on the newest date the smallest event_type wins.

    ``keys`` is ``("tenant_id",)`` (the view's entity) or
    ``("tenant_id", "event_type")``, where the newest row is unique. One ``min_by``
    per key: rows are reduced on the map side before the shuffle, so a busy tenant
    costs no more than a quiet one.
    """
    newest_first = F.struct(
        F.col("event_date").isNull().alias("undated"),
        (-F.unix_micros(F.col("event_date"))).alias("age"),
        F.col("event_type").isNull().alias("untyped"),
        F.col("event_type").alias("type"),
    )
    row = F.struct(*[F.col(c) for c in VIEW_COLUMNS])
    columns = list(keys) + [c for c in VIEW_COLUMNS if c not in keys]
    return view.groupBy(*keys).agg(F.min_by(row, newest_first).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in columns]
    )


def latest_features_by_type(view: DataFrame) -> DataFrame:
    """Newest row per (tenant, event type)."""
    return latest_features(view, ("tenant_id", "event_type"))


def point_in_time_features(probes: DataFrame, view: DataFrame, ttl_days: int = TTL_DAYS,
                           keys: tuple[str, ...] = ("tenant_id",)) -> DataFrame:
    """For each probe, the latest feature row of its key at or before the probe time
    and no older than ``ttl_days``; null features when there is none.

    ``keys`` is ``("tenant_id",)`` (on one date the smallest event_type wins) or
    ``("tenant_id", "event_type")`` (probes then carry an event_type too).

    Each key's daily rows are spread over the days they answer for (until the next
    row or the time-to-live, whichever is first), so probes meet them in an
    equi-join on (key, day) instead of a range join. The spread table has at most
    one row per key and calendar day.
    """
    value_columns = [c for c in ["event_type", *FEATURE_COLUMNS] if c not in keys]
    daily = (
        view.groupBy(*keys, "event_date")
        .agg(F.min_by(F.struct(*value_columns), F.col("event_type")).alias("r"))
        .select(*keys, F.col("event_date").alias("feature_date"), "r.*")
    )
    following = Window.partitionBy(*keys).orderBy("feature_date")
    first_day = F.to_date("feature_date")
    last_day = F.least(
        F.date_add(first_day, ttl_days),
        F.date_sub(F.to_date(F.lead("feature_date").over(following)), 1),
    )
    spread = daily.withColumn("last_day", F.coalesce(last_day, F.date_add(first_day, ttl_days))).withColumn(
        "day", F.explode(F.sequence(first_day, F.col("last_day")))
    ).drop("last_day")
    probe_day = F.to_date(probes["event_timestamp"])
    condition = (probe_day == spread["day"]) & (spread["feature_date"] <= probes["event_timestamp"]) & (
        spread["feature_date"] >= probes["event_timestamp"] - F.expr(f"INTERVAL {ttl_days} DAYS")
    )
    for key in keys:
        condition = condition & (probes[key] == spread[key])
    joined = probes.join(spread, condition, "left")
    probe_columns = [probes[c] for c in probes.columns]
    return joined.select(
        *probe_columns,
        spread["feature_date"],
        *[spread[c] for c in ["event_type", *FEATURE_COLUMNS] if c not in keys],
    )
