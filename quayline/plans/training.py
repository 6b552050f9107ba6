"""Training job: split the order export, encode suppliers, fit boosted trees,
evaluate on the holdout and register the model as a new version.

The fitted MLlib model is stored twice: as MLlib's own model folder, and as rows
of the registry's node table (the layout scoring reads), so every version scores
the same way whoever trained it. MLlib's classifier outputs
``sigmoid(2 * sum(weight_t * tree_t))``; a node-table leaf therefore holds
``2 * weight_t * prediction`` in log-odds and the base is 0.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.config import checkpoint_dir, materialize
from quayline.functions.trees import feature_sql, probability
from quayline.operators.metrics import approx_roc_auc, classification_metrics, roc_auc
from quayline.operators.scoring import lookup_supplier_risk
from quayline.operators.training import (
    apply_supplier_risk,
    as_vectors,
    assemble_features,
    chronological_split,
    fit_supplier_risk,
    in_equal_shares,
    rank_supplier_risk,
    split_summary,
    training_cells,
    training_mean_amount,
    training_rate,
)
from quayline.plans.gold import export_table, read_export
from quayline.plans.lake import Lake, open_lake
from quayline.plans.orders import order_level_from_tables
from quayline.plans.registry import LoadedModel, Registry
from quayline.plans.sql_fragments import CLEANING_CTES, tree_walk_ctes, with_cleaning
from quayline.schemas import MODEL_FEATURES, ORDER_EXPORT_SCHEMA

log = logging.getLogger(__name__)

MODEL_NAME = "delay_risk_gbt"


@dataclass(frozen=True)
class BoostingParams:
    """Boosted trees: rounds, depth, step size, logistic loss, fixed seed."""

    rounds: int = 150
    max_depth: int = 4
    step_size: float = 0.1
    seed: int = 42
    max_bins: int = 32

    def as_dict(self) -> dict:
        return {"rounds": self.rounds, "max_depth": self.max_depth, "step_size": self.step_size,
                "seed": self.seed, "max_bins": self.max_bins, "loss": "logistic"}


@dataclass
class PreparedData:
    split_rows: DataFrame
    risk: DataFrame
    train_rate: float | None
    mean_amount: float | None
    applied: DataFrame
    assembled: DataFrame


@dataclass
class TrainingRun:
    prepared: PreparedData
    model: GBTClassificationModel
    holdout: DataFrame  # po_entity_id, label, delay_probability
    record: dict = field(default_factory=dict)
    version: int | None = None


def export_order_rows(spark: SparkSession, tables_dir: str) -> tuple[Lake, DataFrame]:
    """Write the order-level export and read it back with its declared schema."""
    lake = open_lake(spark, tables_dir)
    export_table(order_level_from_tables(spark, tables_dir), lake.export("order_level"),
                 date_col="order_date", amount_cols=["amount_usd"])
    return lake, read_export(spark, lake.export("order_level"), ORDER_EXPORT_SCHEMA)


def prepare(export_rows: DataFrame, train_fraction: float = 0.8) -> PreparedData:
    """Split, fit the supplier encoding on train rows, apply it and assemble."""
    # The split is materialised in the checkpoint folder: later steps read fixed
    # labels, and nothing stays cached in executor memory after the job.
    split_rows = materialize(chronological_split(export_rows, train_fraction))
    risk = fit_supplier_risk(split_rows)
    rate = training_rate(split_rows)
    mean_amount = training_mean_amount(split_rows)
    applied = apply_supplier_risk(split_rows, risk, rate)
    assembled = assemble_features(applied, rate, mean_amount)
    return PreparedData(split_rows, risk, rate, mean_amount, applied, assembled)


def holdout_vectors(assembled: DataFrame) -> DataFrame:
    """Test rows as MLlib input, in equal shares."""
    return as_vectors(in_equal_shares(assembled.where(F.col("split") == "test")))


def fit_delay_model(assembled: DataFrame, params: BoostingParams = BoostingParams()) -> tuple[GBTClassificationModel, DataFrame]:
    """Fit one classifier for all tenants on train rows; score the test rows."""
    checkpoint_dir(assembled.sparkSession)
    train = assembled.where(F.col("split") == "train").select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cells = materialize(training_cells(train, params.max_bins))
    finally:
        train.unpersist()
    # Ordered by content: equal rows give equal trees, however they arrive.
    train = as_vectors(cells.coalesce(1).sortWithinPartitions("features", "label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classifier = GBTClassifier(
            featuresCol="feature_vector",
            labelCol="label_value",
            weightCol="weight",
            maxIter=params.rounds,
            maxDepth=params.max_depth,
            stepSize=params.step_size,
            lossType="logistic",
            seed=params.seed,
            maxBins=params.max_bins,
            cacheNodeIds=False,
            checkpointInterval=10,
        )
        model = classifier.fit(train)
    finally:
        train.unpersist()
    holdout = model.transform(holdout_vectors(assembled)).select(
        "po_entity_id",
        "label",
        vector_to_array("probability")[1].alias("delay_probability"),
    )
    return model, holdout


def feature_importances(model: GBTClassificationModel, spark: SparkSession) -> DataFrame:
    """Importance per model feature (non-negative, summing to 1)."""
    values = model.featureImportances.toArray().tolist()
    rows = [(name, float(values[i]) if i < len(values) else 0.0) for i, name in enumerate(MODEL_FEATURES)]
    return spark.createDataFrame(rows, "feature string, importance double")


def node_table(spark: SparkSession, model: GBTClassificationModel, model_path: str, version: int) -> DataFrame:
    """The fitted trees as registry node rows, read from MLlib's saved model data."""
    data = spark.read.parquet(f"{model_path}/data")
    weights = spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(model.treeWeights)], "treeID int, weight double"
    )
    node = F.col("nodeData")
    is_split = node["leftChild"] >= 0
    names = F.array(*[F.lit(n) for n in MODEL_FEATURES])
    return data.join(F.broadcast(weights), on="treeID").select(
        F.lit(version).cast("long").alias("model_version"),
        F.col("treeID").cast("int").alias("tree_id"),
        node["id"].cast("int").alias("node_id"),
        F.when(is_split, F.element_at(names, node["split"]["featureIndex"] + 1)).alias("feature"),
        F.when(is_split, node["split"]["leftCategoriesOrThreshold"][0]).cast("double").alias("threshold"),
        F.when(is_split, node["leftChild"]).cast("int").alias("left_child"),
        F.when(is_split, node["rightChild"]).cast("int").alias("right_child"),
        F.when(~is_split, F.lit(2.0) * F.col("weight") * node["prediction"]).cast("double").alias("leaf_value"),
        node["impurityStats"][0].alias("cover"),  # training rows, each cell by its weight
    )


def register_model(spark: SparkSession, registry_path: str, run: TrainingRun) -> int:
    """Store a new version: MLlib model, node rows, supplier scores and run record."""
    try:
        existing = Registry.at(spark, registry_path).latest_version()
    except AnalysisException:
        existing = None  # an empty registry: this is version 1
    version = int(existing or 0) + 1
    model_path = f"{registry_path}/mllib/v{version}"
    run.model.write().overwrite().save(model_path)
    nodes = node_table(spark, run.model, model_path, version)
    # Each version has its own folders, and its version row comes last: a retry after an
    # interruption replaces what was left behind.
    nodes.drop("model_version").write.mode("overwrite").parquet(f"{registry_path}/model_nodes/model_version={version}")
    scores = f"{registry_path}/model_supplier_risk/model_version={version}"
    run.prepared.risk.select("supplier", "supplier_risk_score").write.mode("overwrite").parquet(scores)
    log.info("supplier risk scores: %s", scores)
    trained_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version_row = spark.createDataFrame(
        [(version, MODEL_NAME, trained_at, 0.0, int(run.record.get("train_rows", 0)), len(run.model.trees), list(MODEL_FEATURES))],
        "model_version long, model_name string, trained_at timestamp, base_log_odds double, "
        "train_rows long, tree_count int, feature_names array<string>",
    )
    version_row.write.mode("append").parquet(f"{registry_path}/model_versions")
    record = spark.createDataFrame(
        [(version, json.dumps(run.record, sort_keys=True, default=str))], "model_version long, run_record string"
    )
    record.write.mode("append").parquet(f"{registry_path}/runs")
    log.info("registered %s version %d", MODEL_NAME, version)
    return version


def save_model(spark: SparkSession, run: TrainingRun, root: str) -> int:
    """Store a trained run as the next version of the registry at ``root``."""
    return register_model(spark, root, run)


def train_and_evaluate(export_rows: DataFrame, params: BoostingParams = BoostingParams()) -> TrainingRun:
    prepared = prepare(export_rows)
    model, holdout = fit_delay_model(prepared.assembled, params)
    holdout = holdout.persist(StorageLevel.MEMORY_AND_DISK)
    sides = {r["split"]: r for r in split_summary(prepared.split_rows).collect()}
    metrics = classification_metrics(holdout).first()
    auc = roc_auc(holdout).first()["roc_auc"]
    record = {
        "train_rows": int(sides["train"]["row_count"]) if "train" in sides else 0,
        "test_rows": int(sides["test"]["row_count"]) if "test" in sides else 0,
        "train_positive_rate": sides["train"]["positive_rate"] if "train" in sides else None,
        "test_positive_rate": sides["test"]["positive_rate"] if "test" in sides else None,
        "accuracy": metrics["accuracy"],
        "precision": metrics["precision"],
        "recall": metrics["recall"],
        "roc_auc": auc,
        "params": params.as_dict(),
        "features": list(MODEL_FEATURES),
    }
    for name, value in zip(MODEL_FEATURES, model.featureImportances.toArray().tolist()):
        log.info("feature importance %s: %.4f", name, value)
    return TrainingRun(prepared=prepared, model=model, holdout=holdout, record=record)


RUN_RECORD_COLUMNS = ["train_rows", "test_rows", "train_positive_rate", "test_positive_rate",
                      "accuracy", "precision", "recall", "roc_auc"]

_TRAINED: dict[tuple, TrainingRun] = {}


def export_fingerprint(export_rows: DataFrame) -> tuple[int, int]:
    """Row count and a sum of row hashes: equal for equal exports (as multisets)."""
    row = export_rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*export_rows.columns).cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def _training_key(spark: SparkSession, export_rows: DataFrame, params: BoostingParams, registry: str) -> tuple:
    return (spark.sparkContext.applicationId, registry, export_fingerprint(export_rows), params)


def trained_for(spark: SparkSession, tables_dir: str, params: BoostingParams = BoostingParams()) -> TrainingRun:
    """The delay model for a source folder, trained and registered once per session
    for the same export contents and parameters (boosting with a fixed seed is
    deterministic, so a second fit would give the same trees)."""
    lake, export_rows = export_order_rows(spark, tables_dir)
    key = _training_key(spark, export_rows, params, lake.registry)
    if key not in _TRAINED:
        run = train_and_evaluate(export_rows, params)
        run.version = register_model(spark, lake.registry, run)
        _TRAINED[key] = run
    return _TRAINED[key]


def score_holdout(split_rows: DataFrame, model: LoadedModel) -> DataFrame:
    """Test rows scored by a registered model: ``po_entity_id, label, delay_probability``.

    The model brings its own supplier scores, as in serving. A missing amount becomes the
    mean amount of the training rows.
    """
    mean_amount = F.lit(training_mean_amount(split_rows)).cast("double")
    test = split_rows.where(F.col("split") == "test").withColumn("amount_usd", F.coalesce("amount_usd", mean_amount))
    return in_equal_shares(lookup_supplier_risk(test, model.supplier_risk)).select(
        "po_entity_id", F.col("was_delayed").alias("label"), probability(model.ensemble, feature_sql(MODEL_FEATURES)).alias("delay_probability"))


# ---- queries over a source folder ------------------------------------------------


def _prepared(spark: SparkSession, tables_dir: str) -> PreparedData:
    _, export_rows = export_order_rows(spark, tables_dir)
    return prepare(export_rows)


def run_chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).split_rows


def run_split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_summary(_prepared(spark, tables_dir).split_rows)


def run_fit_supplier_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).risk


def run_rank_supplier_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_supplier_risk(_prepared(spark, tables_dir).risk)


def run_apply_supplier_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).applied


def run_assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).assembled


def run_train_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_for(spark, tables_dir).holdout


def run_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_importances(trained_for(spark, tables_dir).model, spark)


def run_delay_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole training job: always fits and registers a new version; returns the
    run record as one row."""
    lake, export_rows = export_order_rows(spark, tables_dir)
    params = BoostingParams()
    run = train_and_evaluate(export_rows, params)
    run.version = register_model(spark, lake.registry, run)
    _TRAINED[_training_key(spark, export_rows, params, lake.registry)] = run
    values = [run.record[c] for c in RUN_RECORD_COLUMNS]
    return spark.createDataFrame(
        [tuple(values)],
        "train_rows long, test_rows long, train_positive_rate double, test_positive_rate double, "
        "accuracy double, precision double, recall double, roc_auc double",
    )


def run_model_registry_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the trained model as a version, load the latest back and check that it
    scores the holdout as the fitted model does, row by row."""
    lake = open_lake(spark, tables_dir)
    run = trained_for(spark, tables_dir)
    registry = Registry.at(spark, lake.registry)
    loaded = registry.load()
    features = {name: f"features[{i}]" for i, name in enumerate(MODEL_FEATURES)}
    both = run.model.transform(holdout_vectors(run.prepared.assembled)).select(
        vector_to_array("probability")[1].alias("fitted"),
        probability(loaded.ensemble, features).alias("reloaded"),
    )
    diff = both.agg(
        F.count(F.lit(1)).alias("compared_rows"),
        F.max(F.abs(F.col("reloaded") - F.col("fitted"))).alias("max_abs_probability_diff"),
    )
    return diff.select(
        F.lit(loaded.version).cast("long").alias("model_version"),
        F.lit(loaded.name).alias("model_name"),
        F.lit(len(loaded.ensemble.trees)).alias("tree_count"),
        "compared_rows",
        "max_abs_probability_diff",
    )


def _registered_model_on_holdout(spark: SparkSession, tables_dir: str) -> tuple[int, DataFrame]:
    """Version of the source folder's latest model, and the stored scores of our holdout rows."""
    _, export_rows = export_order_rows(spark, tables_dir)
    model = Registry.from_tables(spark, tables_dir).load()
    return model.version, materialize(score_holdout(materialize(chronological_split(export_rows)), model))


def run_evaluate_registered_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest registered model of the source folder, evaluated on our holdout rows."""
    version, scored = _registered_model_on_holdout(spark, tables_dir)
    auc = roc_auc(scored).first()["roc_auc"]
    return classification_metrics(scored).select(
        F.lit(version).cast("long").alias("model_version"),
        "test_rows", "accuracy", "precision", "recall",
        F.lit(auc).cast("double").alias("roc_auc"),
    )


def run_approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same model's AUC over at most 1,000 groups of nearby scores."""
    return approx_roc_auc(_registered_model_on_holdout(spark, tables_dir)[1])


# ---- reference SQL (DuckDB) for the test-suite ------------------------------------

# Export rows, positioned in split order (nulls first), labelled train or test.
_SPLIT_CTES = """,
export_rows AS (
  SELECT tenant_id, po_entity_id, supplier, amount_usd::DOUBLE AS amount_usd,
         CAST(order_date AS TIMESTAMP) AS order_date, was_delayed, delay_days
  FROM order_level
),
positioned AS (
  SELECT *, row_number() OVER (
      ORDER BY order_date NULLS FIRST, po_entity_id NULLS FIRST, tenant_id NULLS FIRST,
               supplier NULLS FIRST, amount_usd NULLS FIRST, was_delayed NULLS FIRST, delay_days NULLS FIRST
    ) AS pos, count(*) OVER () AS n
  FROM export_rows
),
split_rows AS (
  SELECT tenant_id, po_entity_id, supplier, amount_usd, order_date, was_delayed, delay_days,
         CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
  FROM positioned
),
supplier_risk AS (
  SELECT supplier, avg(was_delayed)::DOUBLE AS supplier_risk_score, count(*)::BIGINT AS train_rows
  FROM split_rows WHERE split = 'train' AND supplier IS NOT NULL GROUP BY supplier
),
applied AS (
  SELECT s.*, CASE WHEN s.split = 'test' AND r.supplier_risk_score IS NULL
                   THEN (SELECT avg(was_delayed)::DOUBLE FROM split_rows WHERE split = 'train')
                   ELSE r.supplier_risk_score END AS supplier_risk_score
  FROM split_rows s LEFT JOIN supplier_risk r ON s.supplier = r.supplier
)
"""

CHRONOLOGICAL_SPLIT_SQL = with_cleaning(_SPLIT_CTES + "SELECT * FROM split_rows")

SPLIT_SUMMARY_SQL = with_cleaning(
    _SPLIT_CTES
    + "SELECT split, count(*)::BIGINT AS row_count, avg(was_delayed)::DOUBLE AS positive_rate FROM split_rows GROUP BY split"
)

FIT_SUPPLIER_RISK_SQL = with_cleaning(_SPLIT_CTES + "SELECT * FROM supplier_risk")

RANK_SUPPLIER_RISK_SQL = with_cleaning(
    _SPLIT_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY supplier_risk_score DESC, supplier) AS INTEGER) AS rank,
       supplier, supplier_risk_score, train_rows
FROM supplier_risk ORDER BY rank
"""
)

APPLY_SUPPLIER_RISK_SQL = with_cleaning(_SPLIT_CTES + "SELECT * FROM applied")

ASSEMBLE_FEATURES_SQL = with_cleaning(
    _SPLIT_CTES
    + """
SELECT split, po_entity_id,
       [coalesce(supplier_risk_score, (SELECT avg(was_delayed)::DOUBLE FROM split_rows WHERE split = 'train')),
        coalesce(amount_usd, (SELECT avg(amount_usd) FROM split_rows WHERE split = 'train'))] AS features,
       was_delayed::INTEGER AS label
FROM applied
"""
)

# Holdout rows of the assembled matrix, scored by the latest registered version.
_EVALUATED_CTES = (
    "WITH RECURSIVE "
    + CLEANING_CTES
    + _SPLIT_CTES
    + """,
stored_risk AS (
  SELECT DISTINCT supplier, supplier_risk_score FROM model_supplier_risk
  WHERE model_version = (SELECT max(model_version) FROM model_versions)
),
holdout AS (
  SELECT row_number() OVER () AS rid, was_delayed AS label,
         coalesce(m.supplier_risk_score, (SELECT avg(supplier_risk_score) FROM stored_risk)) AS score_feature,
         coalesce(amount_usd, (SELECT avg(amount_usd) FROM split_rows WHERE split = 'train')) AS amount_feature
  FROM split_rows s LEFT JOIN stored_risk m ON s.supplier = m.supplier WHERE split = 'test'
),"""
    + tree_walk_ctes("holdout", "score_feature", "amount_feature")
    + """,
scored AS (
  SELECT h.label, 1.0 / (1.0 + exp(-((SELECT base_log_odds FROM version_row) + a.v_both))) AS p
  FROM holdout h JOIN attributions a ON h.rid = a.rid
),
score_groups AS (
  SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM scored GROUP BY p
),
auc AS (
  SELECT sum(pos * (neg_below + 0.5 * neg)) / nullif(sum(pos)::DOUBLE * sum(neg)::DOUBLE, 0) AS roc_auc,
         count(*)::INTEGER AS groups
  FROM (SELECT *, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
        FROM score_groups)
)
"""
)

EVALUATE_REGISTERED_MODEL_SQL = _EVALUATED_CTES + """
SELECT (SELECT model_version FROM version_row) AS model_version,
       count(*)::BIGINT AS test_rows,
       coalesce(count(*) FILTER (WHERE (p > 0.5) = (label = 1))::DOUBLE / nullif(count(*), 0), 0) AS accuracy,
       coalesce(count(*) FILTER (WHERE p > 0.5 AND label = 1)::DOUBLE / nullif(count(*) FILTER (WHERE p > 0.5), 0), 0) AS precision,
       coalesce(count(*) FILTER (WHERE p > 0.5 AND label = 1)::DOUBLE / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS recall,
       (SELECT roc_auc FROM auc) AS roc_auc
FROM scored
"""

# With at most 1,000 distinct probabilities the binned AUC is the exact one.
APPROX_ROC_AUC_SQL = _EVALUATED_CTES + "SELECT roc_auc AS roc_auc_approx, groups AS bins_used FROM auc"
