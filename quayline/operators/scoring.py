"""Delay-risk scoring of requests: validate, look up, score, explain, log, history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.trees import (
    TreeEnsemble,
    expected_value,
    feature_sql,
    log_odds,
    shapley_from_subsets,
    subset_values,
)
from quayline.operators.marts import scope_to_tenant
from quayline.schemas import PREDICTION_LOG_COLUMNS, first_failure

# Serving threshold: a request is high risk when its unrounded probability is at
# least this value.
HIGH_RISK_THRESHOLD = 0.35


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``rejection``: missing_supplier, else invalid_amount (null, NaN or not
    above 0), else null. Blank and unknown suppliers pass."""
    amount = F.col("amount_usd")
    rules = [
        ("missing_supplier", F.col("supplier").isNull()),
        ("invalid_amount", amount.isNull() | F.isnan(amount) | (amount <= F.lit(0.0))),
    ]
    return requests.withColumn("rejection", first_failure(rules))


def lookup_supplier_risk(valid: DataFrame, supplier_risk: DataFrame) -> DataFrame:
    """Attach the stored score of the exact supplier text; unknown suppliers get
    the unweighted mean of all stored scores."""
    mean = supplier_risk.agg(F.avg("supplier_risk_score").alias("m")).first()["m"]
    joined = valid.join(supplier_risk.select("supplier", "supplier_risk_score"), on="supplier", how="left")
    return joined.withColumn(
        "supplier_risk_score", F.coalesce(F.col("supplier_risk_score"), F.lit(mean).cast("double"))
    )


def _features(model: TreeEnsemble) -> dict[str, str]:
    return feature_sql(model.feature_names or ("supplier_risk_score", "amount_usd"))


def score_delay_risk(looked_up: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Delay probability (4 places, half away from zero) and the high-risk flag."""
    odds = log_odds(model, _features(model))
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
    return looked_up.withColumn("_p", probability).withColumns(
        {
            "delay_probability": F.round(F.col("_p"), 4),
            "is_high_risk": F.col("_p") >= F.lit(HIGH_RISK_THRESHOLD),
        }
    ).drop("_p")


def score_and_attribute(looked_up: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Score and explain in one pass.

    The three conditional ensemble values are computed once per row in their own
    projection; probability, flag and both attributions are then simple
    arithmetic on them (the log-odds is the base plus the both-observed value).
    """
    features = _features(model)
    names = list(features)
    values = subset_values(model, features)
    v0 = expected_value(model)
    staged = looked_up.withColumns({f"_{k}": v for k, v in values.items()})
    phi_a, phi_b = shapley_from_subsets(v0, F.col("_v_a"), F.col("_v_b"), F.col("_v_ab"))
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(model.base_log_odds) + F.col("_v_ab"))))
    return staged.withColumns(
        {
            "delay_probability": F.round(probability, 4),
            "is_high_risk": probability >= F.lit(HIGH_RISK_THRESHOLD),
            f"shap_{names[0]}": F.round(phi_a, 4),
            f"shap_{names[1]}": F.round(phi_b, 4),
            "expected_log_odds": F.lit(model.base_log_odds + v0),
        }
    ).drop("_v_a", "_v_b", "_v_ab")


def explain_predictions(scored: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Per-feature contributions in log-odds, rounded to 4 places, plus the
    expected log-odds (base plus each tree's cover-weighted mean)."""
    features = _features(model)
    names = list(features)
    values = subset_values(model, features)
    v0 = expected_value(model)
    staged = scored.withColumns({f"_{k}": v for k, v in values.items()})
    phi_a, phi_b = shapley_from_subsets(v0, F.col("_v_a"), F.col("_v_b"), F.col("_v_ab"))
    return staged.withColumns(
        {
            f"shap_{names[0]}": F.round(phi_a, 4),
            f"shap_{names[1]}": F.round(phi_b, 4),
            "expected_log_odds": F.lit(model.base_log_odds + v0),
        }
    ).drop("_v_a", "_v_b", "_v_ab")


def summarize_explanation(explained: DataFrame, features: tuple[str, str] = ("supplier_risk_score", "amount_usd"),
                          key: str = "request_id") -> DataFrame:
    """One sentence per prediction naming the feature that moved risk most.

    The larger absolute rounded contribution wins; a tie goes to the first
    feature. A contribution above zero "increases" risk, otherwise "decreases".
    """
    first, second = features
    a, b = F.col(f"shap_{first}"), F.col(f"shap_{second}")
    top_is_first = F.abs(a) >= F.abs(b)
    top_feature = F.when(top_is_first, F.lit(first)).otherwise(F.lit(second))
    value = F.when(top_is_first, a).otherwise(b) + F.lit(0.0)
    direction = F.when(value > 0, F.lit("increases")).otherwise(F.lit("decreases"))
    sentence = F.format_string(
        "%s %s delay risk the most for this prediction (contribution: %+.4f).",
        F.translate(top_feature, "_", " "),
        direction,
        value,
    )
    return explained.select(
        key,
        top_feature.alias("top_feature"),
        direction.alias("direction"),
        sentence.alias("explanation_summary"),
    )


def prediction_log_rows(explained: DataFrame, model_name: str, created_at: Column | None = None) -> DataFrame:
    """Audit rows of the prediction log, one per explained request."""
    when = created_at if created_at is not None else F.current_timestamp()
    return explained.select(
        F.expr("uuid()").alias("id"),
        "tenant_id",
        "user_id",
        F.lit(model_name).alias("model_name"),
        F.struct(F.col("supplier"), F.col("amount_usd").cast("double").alias("amount_usd")).alias("input_payload"),
        F.col("delay_probability").alias("prediction_value"),
        "is_high_risk",
        F.create_map(
            F.lit("supplier_risk_score"), F.col("shap_supplier_risk_score"),
            F.lit("amount_usd"), F.col("shap_amount_usd"),
        ).alias("explanation"),
        when.alias("created_at"),
    ).select(*PREDICTION_LOG_COLUMNS)


def prediction_digest(log: DataFrame) -> DataFrame:
    """Predictions, high risks, mean delay probability and users per tenant."""
    return log.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("prediction_count"),
        F.count_if("is_high_risk").alias("high_risk_count"),
        F.avg("prediction_value").alias("mean_delay_probability"),
        F.count_distinct("user_id").alias("user_count"),
    )


HISTORY_COLUMNS = [c for c in PREDICTION_LOG_COLUMNS if c not in ("tenant_id", "user_id")]


def prediction_history(log: DataFrame, tenant_id: str | None, limit: int = 50) -> DataFrame:
    """A tenant's newest predictions, newest first (ties by id), without ids of
    tenant and user. A null tenant matches nothing."""
    return (
        scope_to_tenant(log, tenant_id)
        .orderBy(F.desc("created_at"), F.asc("id"))
        .limit(limit)
        .select(*HISTORY_COLUMNS)
    )


def prediction_history_all_tenants(log: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` predictions of every tenant, ranked from 1.

    The rank filter lets Spark keep only each tenant's top rows in every task
    before the shuffle, so a busy tenant does not ship its whole log.
    """
    ranking = Window.partitionBy("tenant_id").orderBy(F.desc("created_at"), F.asc("id"))
    return (
        log.withColumn("history_rank", F.row_number().over(ranking))
        .where(F.col("history_rank") <= limit)
        .select("tenant_id", "history_rank", *HISTORY_COLUMNS)
    )
