"""One refresh of the whole lake, each layer built from the stored layer below it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.plans.cleaning import read_silver, refresh_silver
from quayline.plans.gold import GOLD_TABLES, export_daily_summary, refresh_gold
from quayline.plans.lake import Lake, open_lake
from quayline.plans.orders import build_order_level, export_order_level
from quayline.schemas import BRONZE_SCHEMA
from quayline.sources.tables import read_table
from quayline.streaming.bronze import ingest_new_messages


def refresh_lake(spark: SparkSession, tables_dir: str, lake: Lake) -> dict[str, DataFrame]:
    """Bring every table of a lake up to date with a source folder; returns them by name.

    New messages are appended to bronze. Silver, dead letters, gold tables and exports are
    rebuilt and replaced, so a run without new messages changes nothing. A stage that fails
    ends the run before the stages that build on it.
    """
    bronze = ingest_new_messages(spark, tables_dir, lake)
    refresh_silver(spark, read_table(spark, bronze, BRONZE_SCHEMA), lake)
    refresh_gold(spark, read_silver(spark, lake), lake)
    build_order_level(spark, lake)
    export_daily_summary(spark, lake)
    export_order_level(spark, lake)

    tables = {"bronze": read_table(spark, bronze, BRONZE_SCHEMA), "silver": read_silver(spark, lake), "dead_letter": read_table(spark, lake.dead_letter)}
    tables |= {name: read_table(spark, lake.gold(name)) for name in (*GOLD_TABLES, "order_level")}
    return tables | {f"{name}_export": spark.read.parquet(lake.export(name)) for name in ("daily_tenant_summary", "order_level")}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` of every table."""
    counts = [table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def run_lake_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring every table of the lake up to date; returns how many rows each one holds."""
    return row_counts(refresh_lake(spark, tables_dir, open_lake(spark, tables_dir)))
