"""Serving jobs: score, explain and log delay-risk requests; read prediction history."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.config import configure_session, materialize
from quayline.operators.marts import purchase_orders, shipment_delays
from quayline.operators.scoring import (
    score_and_attribute,
    lookup_supplier_risk,
    prediction_history,
    prediction_history_all_tenants,
    prediction_log_rows,
    score_delay_risk,
    summarize_explanation,
    validate_requests,
)
from quayline.plans.lake import open_lake, silver_from_tables
from quayline.plans.registry import LoadedModel, Registry
from quayline.plans.sql_fragments import tree_walk_ctes
from quayline.schemas import PREDICTION_LOG_SCHEMA, REQUEST_SCHEMA
from quayline.sources.erasures import erased_tenants
from quayline.sources.tables import append_table, read_source, read_table

log = logging.getLogger(__name__)

REQUEST_COLUMNS = [f.name for f in REQUEST_SCHEMA.fields]


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "scoring_requests", REQUEST_SCHEMA)


def read_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "prediction_log", PREDICTION_LOG_SCHEMA)


def accepted_requests(requests: DataFrame) -> DataFrame:
    return validate_requests(requests).where(F.col("rejection").isNull()).drop("rejection")


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid requests (without the reason column) and rejected ones (with it)."""
    flagged = validate_requests(requests)
    return flagged.where(F.col("rejection").isNull()).drop("rejection"), flagged.where(F.col("rejection").isNotNull())


def log_predictions(explained: DataFrame, model_name: str, log_path: str,
                    created_at: dt.datetime | None = None) -> DataFrame:
    """Append one audit row per explained request to the prediction log at
    ``log_path``; returns the appended rows (ids as stored)."""
    when = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = materialize(prediction_log_rows(explained, model_name, F.lit(when).cast("timestamp")))
    append_table(rows, log_path, name="prediction_log")
    return rows


def score_and_explain(requests: DataFrame, model: LoadedModel) -> DataFrame:
    """Valid requests looked up, scored and explained with one loaded model."""
    looked_up = lookup_supplier_risk(accepted_requests(requests), model.supplier_risk)
    return score_and_attribute(looked_up, model.ensemble)


def summarize_log(logged: DataFrame) -> DataFrame:
    """One sentence per logged prediction, keyed by its ``prediction_id``."""
    contributions = [F.col("explanation")[name].alias(f"shap_{name}") for name in ("supplier_risk_score", "amount_usd")]
    return summarize_explanation(logged.select(F.col("id").alias("prediction_id"), *contributions), key="prediction_id")


def logged_history(spark: SparkSession, log_path: str, tenant_id: str | None, limit: int = 50) -> DataFrame:
    """A tenant's newest predictions from a log that the scoring job or stream wrote."""
    return prediction_history(read_table(spark, log_path, PREDICTION_LOG_SCHEMA), tenant_id, limit)


def score_orders(orders: DataFrame, delays: DataFrame, model: LoadedModel) -> DataFrame:
    """Every purchase order scored like a request, beside the outcome known so far.

    An order was delayed if its tenant reported a delay in days for it. An order that
    validation rejects has no score. Scoring is a projection of the order; its only join is
    with the model's supplier scores, and outcomes are reduced to one row per order id first.
    """
    late = delays.where("delay_days is not null").select("tenant_id", "po_entity_id").distinct().withColumn("is_late", F.lit(1))
    known = orders.join(late, ["tenant_id", "po_entity_id"], "left").select(
        F.struct(*orders.columns, F.coalesce("is_late", F.lit(0)).alias("was_delayed")).alias("order"),
        "supplier", F.col("amount_usd").cast("double").alias("amount_usd"))
    scored = score_and_attribute(lookup_supplier_risk(validate_requests(known), model.supplier_risk), model.ensemble)
    result = F.struct("order", "rejection", "delay_probability", "is_high_risk").alias("result")
    explained = summarize_explanation(scored.select(result, "shap_supplier_risk_score", "shap_amount_usd"), key="result")
    accepted = F.col("result.rejection").isNull()
    scores = [F.when(accepted, F.col(source)).alias(name) for name, source in (
        ("delay_probability", "result.delay_probability"), ("is_high_risk", "result.is_high_risk"), ("explanation_summary", "explanation_summary"))]
    return explained.select("result.order.*", "result.rejection", *scores)


@dataclass
class ScoringRun:
    logged: DataFrame
    rejected: DataFrame
    summaries: DataFrame  # one sentence per logged prediction
    rows_logged: int


def run_scoring(spark: SparkSession, requests: DataFrame, registry: Registry, log_path: str,
                run_time: dt.datetime | None = None) -> ScoringRun:
    """The scoring job: validate, score, explain and append one audit row per
    accepted request (repeats included) to the prediction log.

    The latest model is loaded once. New rows are checkpointed before they are
    appended, so the ids returned are exactly the ids stored.
    """
    configure_session(spark)
    model = registry.load()
    started = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _, rejected = split_requests(requests)
    for row in rejected.groupBy("rejection").count().collect():
        log.info("rejected %d requests: %s", row["count"], row["rejection"])
    explained = score_and_explain(requests, model)
    rows = log_predictions(explained, model.name, log_path, started)
    written = rows.count()
    log.info("logged %d predictions with model %s v%d", written, model.name, model.version)
    return ScoringRun(logged=rows, rejected=rejected, summaries=summarize_log(rows), rows_logged=written)


def busiest_tenant(log_df: DataFrame) -> str | None:
    """The tenant with the most logged predictions (ties: smallest id)."""
    row = (
        log_df.where(F.col("tenant_id").isNotNull())
        .groupBy("tenant_id")
        .count()
        .orderBy(F.desc("count"), "tenant_id")
        .first()
    )
    return None if row is None else row["tenant_id"]


# ---- queries over a source folder ------------------------------------------------


def run_validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_requests(read_requests(spark, tables_dir))


def run_lookup_supplier_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    open_lake(spark, tables_dir)
    model = Registry.from_tables(spark, tables_dir).load()
    return lookup_supplier_risk(accepted_requests(read_requests(spark, tables_dir)), model.supplier_risk).select(
        *REQUEST_COLUMNS, "supplier_risk_score"
    )


def run_score_delay_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    open_lake(spark, tables_dir)
    model = Registry.from_tables(spark, tables_dir).load()
    looked_up = lookup_supplier_risk(accepted_requests(read_requests(spark, tables_dir)), model.supplier_risk)
    return score_delay_risk(looked_up, model.ensemble).select(
        "request_id", "tenant_id", "user_id", "supplier", "amount_usd",
        "supplier_risk_score", "delay_probability", "is_high_risk",
    )


def run_explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    open_lake(spark, tables_dir)
    model = Registry.from_tables(spark, tables_dir).load()
    return score_and_explain(read_requests(spark, tables_dir), model).select(
        "request_id", "supplier", "amount_usd", "shap_supplier_risk_score", "shap_amount_usd", "expected_log_odds",
    )


def run_summarize_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    open_lake(spark, tables_dir)
    model = Registry.from_tables(spark, tables_dir).load()
    return summarize_explanation(score_and_explain(read_requests(spark, tables_dir), model))


def run_order_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All purchase orders on the topic with their delay risk, its reason and the outcome."""
    silver = silver_from_tables(spark, tables_dir)
    return score_orders(purchase_orders(silver), shipment_delays(silver), Registry.from_tables(spark, tables_dir).load())


def run_delay_scoring_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every request of the source folder and return the rows appended to the log."""
    lake = open_lake(spark, tables_dir)
    run = run_scoring(spark, read_requests(spark, tables_dir), Registry.from_tables(spark, tables_dir), lake.log_after(len(erased_tenants(spark, lake.erasures))))
    return run.logged


BUSIEST = object()  # stands for the tenant with the most predictions


def run_prediction_history(spark: SparkSession, tables_dir: str, tenant_id: str | None | object = BUSIEST) -> DataFrame:
    """A tenant's 50 newest predictions; by default the busiest tenant's. A null tenant has none."""
    open_lake(spark, tables_dir)
    log_df = read_prediction_log(spark, tables_dir)
    if tenant_id is BUSIEST:
        tenant_id = busiest_tenant(log_df)
    return prediction_history(log_df, tenant_id, 50)


def run_prediction_history_all_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    open_lake(spark, tables_dir)
    return prediction_history_all_tenants(read_prediction_log(spark, tables_dir), 50)


# ---- reference SQL (DuckDB) for the test-suite ------------------------------------

VALIDATE_REQUESTS_SQL = """
SELECT *, CASE
    WHEN supplier IS NULL THEN 'missing_supplier'
    WHEN amount_usd IS NULL OR isnan(amount_usd) OR amount_usd <= 0 THEN 'invalid_amount'
  END AS rejection
FROM scoring_requests
"""

# Latest version, its nodes and scores; valid requests with their looked-up score.
_LOOKUP_CTES = """
latest AS (SELECT max(model_version) AS v FROM model_versions),
risk AS (
  SELECT DISTINCT supplier, supplier_risk_score FROM model_supplier_risk
  WHERE model_version = (SELECT v FROM latest)
),
valid AS (
  SELECT * FROM scoring_requests
  WHERE supplier IS NOT NULL AND amount_usd IS NOT NULL AND NOT isnan(amount_usd) AND amount_usd > 0
),
looked_up AS (
  SELECT v.request_id, v.tenant_id, v.user_id, v.supplier, v.amount_usd, v.requested_at,
         coalesce(r.supplier_risk_score, (SELECT avg(supplier_risk_score) FROM risk)) AS supplier_risk_score
  FROM valid v LEFT JOIN risk r ON v.supplier = r.supplier
)
"""

LOOKUP_SUPPLIER_RISK_SQL = "WITH " + _LOOKUP_CTES + "SELECT * FROM looked_up"

# Tree walk: every (request, tree) starts at node 0 and steps left when the
# node's feature is at most its threshold, until a leaf.
SCORE_DELAY_RISK_SQL = "WITH RECURSIVE " + _LOOKUP_CTES + """,
nodes AS (SELECT DISTINCT * FROM model_nodes WHERE model_version = (SELECT v FROM latest)),
numbered AS (SELECT *, row_number() OVER () AS rid FROM looked_up),
walk AS (
  SELECT n.rid, t.tree_id, 0 AS node_id
  FROM numbered n, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN (CASE nd.feature WHEN 'supplier_risk_score' THEN r.supplier_risk_score ELSE r.amount_usd END)
                   <= nd.threshold THEN nd.left_child ELSE nd.right_child END
  FROM walk w
  JOIN nodes nd ON nd.tree_id = w.tree_id AND nd.node_id = w.node_id
  JOIN numbered r ON r.rid = w.rid
  WHERE nd.feature IS NOT NULL
),
leaf_sums AS (
  SELECT w.rid, sum(nd.leaf_value) AS leaves
  FROM walk w JOIN nodes nd ON nd.tree_id = w.tree_id AND nd.node_id = w.node_id
  WHERE nd.feature IS NULL GROUP BY w.rid
),
probs AS (
  SELECT n.*, 1.0 / (1.0 + exp(-((SELECT base_log_odds FROM model_versions
                                  WHERE model_version = (SELECT v FROM latest)) + coalesce(l.leaves, 0)))) AS p
  FROM numbered n LEFT JOIN leaf_sums l ON n.rid = l.rid
)
SELECT request_id, tenant_id, user_id, supplier, amount_usd, supplier_risk_score,
       round(p, 4) AS delay_probability, p >= 0.35 AS is_high_risk
FROM probs
"""

# History of the busiest tenant (most rows, ties by smallest id).
PREDICTION_HISTORY_SQL = """
WITH busiest AS (
  SELECT tenant_id FROM prediction_log WHERE tenant_id IS NOT NULL
  GROUP BY tenant_id ORDER BY count(*) DESC, tenant_id LIMIT 1
)
SELECT id, model_name, input_payload, prediction_value, is_high_risk, explanation, created_at
FROM prediction_log WHERE tenant_id = (SELECT tenant_id FROM busiest)
ORDER BY created_at DESC, id LIMIT 50
"""

PREDICTION_HISTORY_ALL_TENANTS_SQL = """
SELECT * FROM (
  SELECT tenant_id,
         CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, id) AS INTEGER) AS history_rank,
         id, model_name, input_payload, prediction_value, is_high_risk, explanation, created_at
  FROM prediction_log
) WHERE history_rank <= 50
"""

_EXPLAINED_CTES = (
    "WITH RECURSIVE "
    + _LOOKUP_CTES
    + ", numbered AS (SELECT *, row_number() OVER () AS rid FROM looked_up),"
    + tree_walk_ctes("numbered", "supplier_risk_score", "amount_usd")
    + """,
explained AS (
  SELECT n.request_id, n.supplier, n.amount_usd,
         round(((a.v_score - a.v0) + (a.v_both - a.v_amount)) / 2, 4) AS shap_supplier_risk_score,
         round(((a.v_amount - a.v0) + (a.v_both - a.v_score)) / 2, 4) AS shap_amount_usd,
         (SELECT base_log_odds FROM version_row) + a.v0 AS expected_log_odds
  FROM numbered n JOIN attributions a ON n.rid = a.rid
)
"""
)

EXPLAIN_PREDICTIONS_SQL = _EXPLAINED_CTES + "SELECT * FROM explained"

SUMMARIZE_EXPLANATION_SQL = _EXPLAINED_CTES + """,
top AS (
  SELECT request_id,
         CASE WHEN abs(shap_supplier_risk_score) >= abs(shap_amount_usd) THEN 'supplier_risk_score' ELSE 'amount_usd' END AS top_feature,
         CASE WHEN abs(shap_supplier_risk_score) >= abs(shap_amount_usd) THEN shap_supplier_risk_score ELSE shap_amount_usd END + 0.0 AS value
  FROM explained
)
SELECT request_id, top_feature,
       CASE WHEN value > 0 THEN 'increases' ELSE 'decreases' END AS direction,
       printf('%s %s delay risk the most for this prediction (contribution: %+.4f).',
              replace(top_feature, '_', ' '), CASE WHEN value > 0 THEN 'increases' ELSE 'decreases' END, value)
         AS explanation_summary
FROM top
"""
