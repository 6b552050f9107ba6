"""Exact running totals and row positions without a single-partition window.

A global running sum ordered by some columns is usually written as a window with
no partition, which moves every row into one task. Here rows are range-partitioned
on the order columns instead: each range partition sums its own rows, the few
partition totals (one per partition, a bound we choose) give each partition its
starting offset, and a window inside each partition finishes the job.
The range-partitioned rows are checkpointed so partition ids stay fixed between
the totals and the final pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.config import materialize


def exclusive_running_sums(df: DataFrame, order: list[Column], values: dict[str, Column],
                           partitions: int | None = None) -> DataFrame:
    """Add, for each ``values`` entry, the sum of that value over all rows that sort
    strictly before the row (ties in ``order`` must not occur, or are summed in an
    arbitrary but fixed order)."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    value_cols = [v.alias(f"_v_{name}") for name, v in values.items()]
    ranged = materialize(
        df.select("*", *value_cols)
        .repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    totals = ranged.groupBy("_part").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values]
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    located = ranged.join(F.broadcast(offsets), on="_part", how="left")
    return located.select(
        *df.columns,
        *[
            (F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0))).alias(n)
            for n in values
        ],
    )


def positional_index(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """0-based position of each row in ``order``; fully identical rows are told
    apart by a row tag, so every row gets a distinct position."""
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    indexed = exclusive_running_sums(tagged, order + [F.col("_tie").asc()], {name: F.lit(1).cast("long")}, partitions)
    return indexed.drop("_tie")
