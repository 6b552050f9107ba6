"""Feature-store jobs: online snapshots and point-in-time training features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.operators.features import (
    feature_view,
    latest_features,
    latest_features_by_type,
    point_in_time_features,
)
from quayline.plans.gold import summary_export_from_tables
from quayline.plans.lake import open_lake
from quayline.plans.sql_fragments import with_cleaning
from quayline.schemas import PROBE_SCHEMA
from quayline.sources.tables import read_source


def view_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    open_lake(spark, tables_dir)
    return feature_view(summary_export_from_tables(spark, tables_dir))


def run_latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_features(view_from_tables(spark, tables_dir))


def run_latest_features_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_features_by_type(view_from_tables(spark, tables_dir))


def run_point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    probes = read_source(spark, tables_dir, "feature_probes", PROBE_SCHEMA)
    return point_in_time_features(probes, view_from_tables(spark, tables_dir))


# ---- reference SQL (DuckDB) for the test-suite ------------------------------------

_VIEW_CTES = """,
feature_rows AS (
  SELECT tenant_id, CAST(event_date AS TIMESTAMP) AS event_date, event_type, event_count,
         total_amount_usd::DOUBLE AS total_amount_usd, total_delay_days, avg_quantity_remaining
  FROM daily_tenant_summary
)
"""

LATEST_FEATURES_SQL = with_cleaning(
    _VIEW_CTES
    + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY event_date DESC, event_type) AS rn
  FROM feature_rows
) WHERE rn = 1
"""
)

LATEST_FEATURES_BY_TYPE_SQL = with_cleaning(
    _VIEW_CTES
    + """
SELECT tenant_id, event_type, event_date, event_count, total_amount_usd, total_delay_days, avg_quantity_remaining
FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, event_type ORDER BY event_date DESC) AS rn
  FROM feature_rows
) WHERE rn = 1
"""
)

# As-of join: the newest feature date at or before the probe, then the 365-day limit.
POINT_IN_TIME_FEATURES_SQL = with_cleaning(
    _VIEW_CTES
    + """,
per_day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, event_date ORDER BY event_type) AS rn FROM feature_rows
  ) WHERE rn = 1
),
probes AS (SELECT probe_id, tenant_id, timezone('UTC', event_timestamp) AS ts FROM feature_probes),
matched AS (
  SELECT p.probe_id, p.tenant_id, p.ts, f.event_date, f.event_type, f.event_count, f.total_amount_usd,
         f.total_delay_days, f.avg_quantity_remaining,
         f.event_date >= p.ts - INTERVAL 365 DAYS AS fresh
  FROM probes p ASOF LEFT JOIN per_day f ON p.tenant_id = f.tenant_id AND p.ts >= f.event_date
)
SELECT probe_id, tenant_id, ts AS event_timestamp,
       CASE WHEN fresh THEN event_date END AS feature_date,
       CASE WHEN fresh THEN event_type END AS event_type,
       CASE WHEN fresh THEN event_count END AS event_count,
       CASE WHEN fresh THEN total_amount_usd END AS total_amount_usd,
       CASE WHEN fresh THEN total_delay_days END AS total_delay_days,
       CASE WHEN fresh THEN avg_quantity_remaining END AS avg_quantity_remaining
FROM matched
"""
)
