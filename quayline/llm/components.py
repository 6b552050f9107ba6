"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    smallest = smallest.select("high", F.least("high", "least").alias("least"))
    return (
        both.join(smallest, "high")
        .where("low > high")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    Alternates two star operations until nothing changes, which takes a number of steps
    logarithmic in the component size. Nodes are reduced with partial aggregates and
    joins, never gathered into one task, and each step is a table in the shared folder.
    Links with a null end and links of a node to itself are ignored. A node that is the
    smallest of its component is listed with itself.
    """
    links = links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    links = stored(links.where("high > low").distinct(), "links")
    seen = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (
        links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
    )
