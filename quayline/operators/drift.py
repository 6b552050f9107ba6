"""How far the orders that users ask about differ from those a model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.positions import exclusive_running_sums
from quayline.operators.insights import with_serving_version

WEEK = ["model_version", "week_start"]


def learned_orders(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """``model_version, supplier, amount`` of the orders placed before the day of each training.

    An order counts for every later version. The training days come to the driver: there is one
    for each registered version, however many orders there are.
    """
    days = versions.select("model_version", F.to_date("trained_at").alias("until")).collect()
    known = F.array(*[F.struct(F.lit(row.model_version), F.lit(row.until)) for row in days])
    known = known.cast("array<struct<model_version: bigint, until: date>>")
    later = F.filter(known, lambda version: version["until"] > F.col("order_date"))
    return orders.select("supplier", F.col("amount_usd").cast("double").alias("amount"), F.inline(later)).drop("until")


def supplier_drift(asked: DataFrame, learned: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per version and week, the share of predictions that would have to name another supplier
    to match the learned orders: one less what both sides have in common."""
    weekly = asked.groupBy(*WEEK, "supplier").agg(F.count(F.lit(1)).alias("asked"))
    known = learned.groupBy(F.col("model_version").alias("version"), F.col("supplier").alias("name")).agg(F.count(F.lit(1)).alias("learned"))
    same = (F.col("model_version") == F.col("version")) & F.col("supplier").eqNullSafe(F.col("name"))
    common = F.least(F.col("asked") / F.col("asked_suppliers"), F.coalesce("learned", F.lit(0)) / F.col("learned_suppliers"))
    return weekly.join(known, same, "left").join(sizes, WEEK).groupBy(*WEEK).agg(F.greatest(F.lit(0.0), 1 - F.sum(common)).alias("supplier_drift"))


def _totals_below(counts: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group and amount, the total of ``value`` over the group's smaller amounts (``below``)."""
    order = [F.col(name) for name in (*group, "amount")]
    running = exclusive_running_sums(counts, order, {"running": F.col(value)})
    earlier_groups = running.groupBy(*group).agg(F.min("running").alias("start"))
    return running.join(earlier_groups, group).withColumn("below", F.col("running") - F.col("start")).drop("running", "start")


def amount_drift(asked: DataFrame, learned: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per version and week, the largest gap between both shares of amounts up to any limit.

    Between two amounts of a week its own share stands still while the learned one only rises.
    So the largest gap lies at one of the week's amounts or just below it, and nothing has to
    be compared at the learned amounts between them.
    """
    weekly = asked.where("amount is not null").groupBy(*WEEK, "amount").agg(F.count(F.lit(1)).alias("asked"))
    marks = learned.where("amount is not null").select("model_version", "amount", F.lit(1).alias("rows"))
    marks = marks.unionByName(weekly.select("model_version", "amount", F.lit(0).alias("rows")))
    known = _totals_below(marks.groupBy("model_version", "amount").agg(F.sum("rows").alias("learned")), ["model_version"], "learned")
    both = _totals_below(weekly, WEEK, "asked").withColumnRenamed("below", "asked_below").join(known, ["model_version", "amount"]).join(sizes, WEEK)

    def gap(asked_rows, learned_rows):
        return F.abs(asked_rows / F.col("asked_amounts") - learned_rows / F.col("learned_amounts"))

    just_below = gap(F.col("asked_below"), F.col("below"))
    up_to = gap(F.col("asked_below") + F.col("asked"), F.col("below") + F.col("learned"))
    return both.groupBy(*WEEK).agg(F.max(F.greatest(just_below, up_to)).alias("amount_drift"))


def model_input_drift(log: DataFrame, versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per model version and week, how far suppliers and amounts differ from the learned ones.

    ``drift`` runs from 0, the same shares, to 1, nothing in common, and is null where one side
    has no values. Missing amounts are left out, a missing supplier is a value of its own.
    Predictions that no registered version can have made are left out.
    """
    amount = F.col("input_payload.amount_usd")
    asked = with_serving_version(log, versions).where("model_version is not null").select(
        *WEEK, "input_payload.supplier", F.when(~F.isnan(amount), amount).alias("amount"))
    learned = learned_orders(orders, versions)
    weeks = asked.groupBy(*WEEK).agg(F.count(F.lit(1)).alias("asked_suppliers"), F.count("amount").alias("asked_amounts"))
    known = learned.groupBy("model_version").agg(F.count(F.lit(1)).alias("learned_suppliers"), F.count("amount").alias("learned_amounts"))
    sizes = weeks.join(known, "model_version", "left").fillna(0, ["learned_suppliers", "learned_amounts"])
    suppliers = supplier_drift(asked, learned, sizes.where("learned_suppliers > 0"))
    amounts = amount_drift(asked, learned, sizes.where("learned_amounts > 0"))
    inputs = F.array(
        F.struct(F.lit("supplier").alias("input_name"), F.col("asked_suppliers").alias("prediction_count"),
                 F.col("learned_suppliers").alias("learned_count"), F.col("supplier_drift").alias("drift")),
        F.struct(F.lit("amount_usd").alias("input_name"), F.col("asked_amounts").alias("prediction_count"),
                 F.col("learned_amounts").alias("learned_count"), F.col("amount_drift").alias("drift")))
    return sizes.join(suppliers, WEEK, "left").join(amounts, WEEK, "left").select(*WEEK, F.inline(inputs))
