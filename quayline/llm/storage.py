"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quayline.config import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name not used before, inside the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    The plan runs once, later readers scan only the columns they need, and a lost
    executor costs no more than rereading files. Shuffle files of the plan are removed as
    soon as the table is written, since nothing reads them again.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
