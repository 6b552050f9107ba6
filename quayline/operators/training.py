"""Training-set preparation: chronological split and supplier target encoding."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.positions import exclusive_running_sums, positional_index
from quayline.schemas import MODEL_FEATURES

# Sort order of the split: date, then the remaining columns, nulls first in each.
SPLIT_ORDER = ("order_date", "po_entity_id", "tenant_id", "supplier", "amount_usd", "was_delayed", "delay_days")


def chronological_split(rows: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Label rows 'train' or 'test' by position in date order.

    With n rows, the first floor(fraction * n) in SPLIT_ORDER train. Rows are
    counted per day first (a table no larger than the calendar); every day before
    the day holding the cut trains and every day after it tests, so only the rows
    of that one day need exact positions.
    """
    order_date = F.col("order_date")
    days = rows.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.orderBy(order_date.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = days.withColumn("upto", F.sum("n").over(up_to)).withColumn("total", F.sum("n").over(Window.partitionBy()))
    cut_rows = int(math.floor(train_fraction * (running.agg(F.max("total")).first()[0] or 0)))
    cut = running.where((F.col("upto") - F.col("n") < F.lit(cut_rows)) & (F.col("upto") >= F.lit(cut_rows))).orderBy(
        order_date.asc_nulls_first()
    ).first() if cut_rows > 0 else None
    if cut is None:
        return rows.withColumn("split", F.lit("test"))
    cut_date, before = cut["order_date"], int(cut["upto"] - cut["n"])
    on_cut_day = order_date.eqNullSafe(F.lit(cut_date))
    if cut_date is None:
        earlier = F.lit(False)
    else:
        earlier = order_date.isNull() | (order_date < F.lit(cut_date))
    others = rows.where(~on_cut_day).withColumn(
        "split", F.when(earlier, F.lit("train")).otherwise(F.lit("test"))
    )
    order = [F.col(c).asc_nulls_first() for c in SPLIT_ORDER]
    day = positional_index(rows.where(on_cut_day), order[1:], name="_pos")
    day = day.withColumn(
        "split", F.when(F.col("_pos") < F.lit(cut_rows - before), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_pos")
    return others.unionByName(day)


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Rows and positive-label rate of each side of the split."""
    return split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("was_delayed").cast("double").alias("positive_rate")
    )


def fit_supplier_risk(split_rows: DataFrame) -> DataFrame:
    """Unsmoothed mean delay label per exact supplier text, over train rows only."""
    return (
        split_rows.where((F.col("split") == "train") & F.col("supplier").isNotNull())
        .groupBy("supplier")
        .agg(F.avg("was_delayed").cast("double").alias("supplier_risk_score"), F.count(F.lit(1)).alias("train_rows"))
    )


def rank_supplier_risk(risk: DataFrame) -> DataFrame:
    """Suppliers by descending score (ties by supplier), ranked from 1.

    Supplier text is free-form, so the table is not assumed small: ranks come
    from range-partitioned positions rather than one window over every row.
    """
    order = [F.col("supplier_risk_score").desc_nulls_last(), F.col("supplier").asc_nulls_last()]
    ranked = positional_index(risk, order, name="_pos")
    return ranked.select(
        (F.col("_pos") + 1).cast("int").alias("rank"), "supplier", "supplier_risk_score", "train_rows"
    ).orderBy("rank")


def training_rate(split_rows: DataFrame) -> float | None:
    """Mean label over all train rows, null suppliers included."""
    return split_rows.where(F.col("split") == "train").agg(F.avg("was_delayed")).first()[0]


def training_mean_amount(split_rows: DataFrame) -> float | None:
    return split_rows.where(F.col("split") == "train").agg(F.avg("amount_usd")).first()[0]


def apply_supplier_risk(split_rows: DataFrame, risk: DataFrame, fallback: float | None) -> DataFrame:
    """Attach the fitted score of the exact supplier text.

    Train rows keep a null for a null supplier; test rows whose supplier is null or
    unseen get ``fallback`` (the overall training rate).
    """

    joined = split_rows.join(risk.select("supplier", "supplier_risk_score"), on="supplier", how="left")
    score = F.when(
        (F.col("split") == "test") & F.col("supplier_risk_score").isNull(), F.lit(fallback).cast("double")
    ).otherwise(F.col("supplier_risk_score"))
    return joined.withColumn("supplier_risk_score", score).select(*split_rows.columns, "supplier_risk_score")


def assemble_features(applied: DataFrame, fallback_score: float | None, fallback_amount: float | None) -> DataFrame:
    """Two-feature matrix [supplier_risk_score, amount_usd] and the label; nulls
    take the training rate and the training mean amount."""
    features = F.array(
        F.coalesce(F.col("supplier_risk_score"), F.lit(fallback_score).cast("double")),
        F.coalesce(F.col("amount_usd").cast("double"), F.lit(fallback_amount).cast("double")),
    )
    return applied.select("split", "po_entity_id", features.alias("features"), F.col("was_delayed").cast("int").alias("label"))


def in_equal_shares(rows: DataFrame) -> DataFrame:
    """The same rows, dealt out evenly over tasks.

    Split rows lie together by day, and by supplier after a join, so one task may hold
    nearly all test rows. Scoring with many trees costs far more than moving a row.
    """
    return rows.hint("rebalance")


def as_vectors(assembled: DataFrame) -> DataFrame:
    """MLlib input: a dense vector column and a double label."""
    return assembled.withColumns(
        {"feature_vector": array_to_vector("features"), "label_value": F.col("label").cast("double")}
    )


def typical_values(values: DataFrame, count: int) -> list[float]:
    """At most ``count`` values, ascending, with equally many rows between them; all distinct
    values if there are no more. ``values`` has one column, ``value``."""
    rows = values.where(F.abs("value") < F.lit(float("inf"))).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    few = [r["value"] for r in rows.select("value").limit(count + 1).collect()]
    if len(few) <= count:
        return sorted(few)
    placed = exclusive_running_sums(rows, [F.col("value").asc()], {"before": F.col("rows")})
    total = placed.agg(F.sum("rows")).first()[0]
    before, up_to = (F.ceil(place * F.lit(count) / F.lit(total) - 0.5) for place in (F.col("before"), F.col("before") + F.col("rows")))
    return sorted(r["value"] for r in placed.where(up_to > before).select("value").collect())


def nearest(value: Column, among: list[float]) -> Column:
    """The nearest of some ascending numbers, the lower one if two are equally near."""
    place = F.when(value.isNotNull(), F.lit(1))
    for low, high in zip(among, among[1:]):
        place = place + (value > F.lit((low + high) / 2)).cast("int")
    return F.element_at(F.array(*[F.lit(one) for one in among]), place)


def training_cells(train: DataFrame, bins: int) -> DataFrame:
    """All training rows as ``features, label, weight``, with at most ``bins`` values a feature.

    Trees with so many bins only ask on which side of a split point a value lies, halfway
    between neighbouring bin values. Each value becomes the nearest bin value, which lies on
    the same side of every split point. So the trees of the counted cells are those of the
    rows, and each round of boosting costs the same for any number of rows.
    """
    width = len(MODEL_FEATURES)
    among = [typical_values(train.select(F.col("features")[k].alias("value")), bins) or [0.0] for k in range(width)]
    features = F.array(*[nearest(F.col("features")[k], among[k]) for k in range(width)])
    return train.groupBy(features.alias("features"), "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
