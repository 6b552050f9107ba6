"""Model registry: versions, tree nodes and supplier risk scores as three tables.

A registry is either the source folder's ``model_versions``, ``model_nodes`` and
``model_supplier_risk`` tables, or a folder written by training with the same
three tables. The latest version is the greatest ``model_version``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.trees import TreeEnsemble
from quayline.schemas import MODEL_NODE_SCHEMA, MODEL_RISK_SCHEMA, MODEL_VERSION_SCHEMA
from quayline.sources.tables import read_source

log = logging.getLogger(__name__)


@dataclass
class LoadedModel:
    """One version ready for scoring: compiled trees and its supplier scores."""

    ensemble: TreeEnsemble
    supplier_risk: DataFrame  # supplier, supplier_risk_score (one row per supplier)

    @property
    def version(self) -> int:
        return self.ensemble.version

    @property
    def name(self) -> str:
        return self.ensemble.name


@dataclass
class Registry:
    versions: DataFrame
    nodes: DataFrame
    risk: DataFrame

    @staticmethod
    def from_tables(spark: SparkSession, tables_dir: str) -> "Registry":
        return Registry(
            versions=read_source(spark, tables_dir, "model_versions", MODEL_VERSION_SCHEMA),
            nodes=read_source(spark, tables_dir, "model_nodes", MODEL_NODE_SCHEMA),
            risk=read_source(spark, tables_dir, "model_supplier_risk", MODEL_RISK_SCHEMA),
        )

    @staticmethod
    def at(spark: SparkSession, path: str) -> "Registry":
        return Registry(
            versions=spark.read.schema(MODEL_VERSION_SCHEMA).parquet(f"{path}/model_versions"),
            nodes=spark.read.schema(MODEL_NODE_SCHEMA).parquet(f"{path}/model_nodes"),
            risk=spark.read.schema(MODEL_RISK_SCHEMA).parquet(f"{path}/model_supplier_risk"),
        )

    def latest_version(self) -> int | None:
        row = self.versions.agg(F.max("model_version").alias("v")).first()
        return None if row is None else row["v"]

    def load(self, version: int | None = None) -> LoadedModel:
        """Read one version (the latest by default) once, for a whole run."""
        if version is None:
            version = self.latest_version()
        if version is None:
            raise ValueError("the registry holds no model version")
        version_row = self.versions.where(F.col("model_version") == F.lit(version)).first()
        node_rows = self.nodes.where(F.col("model_version") == F.lit(version)).collect()
        ensemble = TreeEnsemble.from_rows(version_row, node_rows)
        risk = (
            self.risk.where(F.col("model_version") == F.lit(version))
            .groupBy("supplier")
            .agg(F.first("supplier_risk_score").alias("supplier_risk_score"))
        )
        log.info("loaded model %s version %d with %d trees", ensemble.name, ensemble.version, len(ensemble.trees))
        return LoadedModel(ensemble=ensemble, supplier_risk=risk)


def load_model(spark: SparkSession, root: str, version: int | None = None) -> LoadedModel:
    """Load one version (the latest by default) of the registry stored at ``root``."""
    return Registry.at(spark, root).load(version)
