"""Stored tables: read with declared schemas, overwrite, append and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT_CONF = "spark.quayline.table.format"


def table_format(spark: SparkSession) -> str:
    """Format of the bronze, silver, gold and log tables: Parquet unless the session
    setting ``spark.quayline.table.format`` names another, such as ``delta``."""
    return spark.conf.get(FORMAT_CONF, None) or "parquet"


def source_path(tables_dir: str, name: str) -> str:
    """Path of a source table stored as ``<name>.parquet`` in a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source_path(tables_dir: str, name: str) -> str:
    """Glob matching a source table for a file stream source.

    A stream source watches a folder or a glob; the glob matches the table's file
    (or folder of files) and any later file written next to it under the same name.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def read_source(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a source table against its declared schema."""
    return spark.read.schema(schema).parquet(source_path(tables_dir, name))


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str | None = None
) -> DataFrame:
    """Current snapshot of a stored layer."""
    fmt = fmt or table_format(spark)
    reader = spark.read.format(fmt)
    if schema is not None and fmt != "delta":  # Delta tables bring their own schema
        reader = reader.schema(schema)
    return reader.load(path)


def overwrite_table(df: DataFrame, path: str, fmt: str | None = None, name: str = "rows") -> int:
    """Replace a table's rows and schema; returns the rows written.

    The count is taken with an observation on the write itself, so the data is
    computed once. Writing zero rows still replaces the table.
    """
    fmt = fmt or table_format(df.sparkSession)
    observation = Observation(name)
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.format(fmt).save(path)
    return int(observation.get.get("rows", 0))


def append_table(df: DataFrame, path: str, fmt: str | None = None, name: str = "rows") -> int:
    """Append rows to a table; returns the rows written."""
    observation = Observation(name)
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").format(fmt or table_format(df.sparkSession)).save(path)
    return int(observation.get.get("rows", 0))
