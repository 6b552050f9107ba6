"""Forecast of daily order counts per tenant.

A tenant's forecast is its recent daily rate times a weekday profile. The rate is a mean in
which a day's weight halves every so many days. Several half-lives are tried on the four
weeks before the forecast, and each tenant gets the one that did best. Days without orders
count as 0 throughout; they are accounted for in sums, not stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 28
HALF_LIVES = (14, 28, 56, 112, 224)
PROFILE_ORDERS = 200  # orders of the profile of all tenants added to a tenant's own


def _weekday(day: Column) -> Column:
    return F.weekday(day)


def _rates(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``tenant_id, rates, profile`` from orders up to ``last_day``: the daily rate for each
    half-life, and seven weekday factors with mean 1."""
    past = daily.where(F.col("order_date") <= F.lit(last_day))
    by_weekday = [F.coalesce(F.sum(F.when(_weekday(F.col("order_date")) == k, F.col("orders"))), F.lit(0)) for k in range(7)]
    everyone = past.agg(F.array(*by_weekday)).first()[0]
    age = F.datediff(F.lit(last_day), F.col("order_date"))
    span = (last_day - first_day).days + 1
    rates = []
    for half_life in HALF_LIVES:
        decay = 0.5 ** (1 / half_life)
        rates.append(F.sum(F.col("orders") * F.pow(F.lit(decay), age)) * (1 - decay) / (1 - decay**span))
    shares = [F.lit(PROFILE_ORDERS * n / max(sum(everyone), 1)) for n in everyone]
    profile = [7 * (own + share) / (F.sum("orders") + PROFILE_ORDERS) for own, share in zip(by_weekday, shares)]
    return past.groupBy("tenant_id").agg(F.array(*rates).alias("rates"), F.array(*profile).alias("profile"))


def _ahead(rates: DataFrame, last_day: dt.date) -> DataFrame:
    """Every tenant's days after ``last_day`` with a forecast for each half-life."""
    first, last = last_day + dt.timedelta(days=1), last_day + dt.timedelta(days=HORIZON)
    days = rates.withColumn("order_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    factor = F.get("profile", _weekday(F.col("order_date")))
    return days.select("tenant_id", "order_date", F.transform("rates", lambda rate: rate * factor).alias("forecasts"))


def forecast_orders(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``tenant_id, order_date, forecast_orders`` for the four weeks after ``last_day``, for
    every tenant with orders by then, from nothing but those orders."""
    tried_from = last_day - dt.timedelta(days=HORIZON)
    tried = _ahead(_rates(daily, first_day, tried_from), tried_from).join(daily, ["tenant_id", "order_date"], "left")
    actual = F.coalesce("orders", F.lit(0))
    errors = [F.sum(F.pow(F.get("forecasts", F.lit(k)) - actual, F.lit(2))) for k in range(len(HALF_LIVES))]
    # Of equally good half-lives the longest, which follows chance the least.
    ranked = F.array(*[F.struct(error.alias("error"), F.lit(-k).alias("minus_index")) for k, error in enumerate(errors)])
    best = tried.groupBy("tenant_id").agg((-F.array_min(ranked)["minus_index"]).alias("best"))
    chosen = F.get("forecasts", F.coalesce("best", F.lit(len(HALF_LIVES) - 1)))
    return _ahead(_rates(daily, first_day, last_day), last_day).join(best, "tenant_id", "left").select(
        "tenant_id", "order_date", chosen.alias("forecast_orders"))


def order_volume_forecast(orders: DataFrame) -> DataFrame:
    """Daily orders per tenant: a forecast of the last four weeks, made without them, beside
    what came, and one of the next four weeks.

    ``orders`` is read several times. Tenants without orders before the last four weeks are
    left out. Without orders there are no rows.
    """
    daily = orders.groupBy("tenant_id", "order_date").agg(F.count(F.lit(1)).alias("orders"))
    days = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).first()
    last = days["last"] or dt.date(1970, 1, 1)
    known = last - dt.timedelta(days=HORIZON)
    first = min(days["first"] or last, known)
    seen = forecast_orders(daily, first, known)
    held_out = seen.join(daily, ["tenant_id", "order_date"], "left").select(
        "tenant_id", "order_date", F.lit("holdout").alias("period"), F.coalesce("orders", F.lit(0)).alias("actual_orders"), "forecast_orders")
    ahead = forecast_orders(daily, first, last).join(seen.select("tenant_id").distinct(), "tenant_id", "left_semi")
    return held_out.unionByName(ahead.select(
        "tenant_id", "order_date", F.lit("future").alias("period"), F.lit(None).cast("long").alias("actual_orders"), "forecast_orders"))
