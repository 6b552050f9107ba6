"""Training-set preparation equals its reference SQL in DuckDB."""

import pytest

from quayline.plans import training
from tests.compare import assert_same_rows
from tests.conftest import tables

CASES = [
    ("chronological_split", training.run_chronological_split, training.CHRONOLOGICAL_SPLIT_SQL, False),
    ("split_summary", training.run_split_summary, training.SPLIT_SUMMARY_SQL, False),
    ("fit_supplier_risk", training.run_fit_supplier_risk, training.FIT_SUPPLIER_RISK_SQL, False),
    ("rank_supplier_risk", training.run_rank_supplier_risk, training.RANK_SUPPLIER_RISK_SQL, True),
    ("apply_supplier_risk", training.run_apply_supplier_risk, training.APPLY_SUPPLIER_RISK_SQL, False),
    ("assemble_features", training.run_assemble_features, training.ASSEMBLE_FEATURES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, ordered):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), sql, folder, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (training.run_evaluate_registered_model, training.EVALUATE_REGISTERED_MODEL_SQL),
    (training.run_approx_roc_auc, training.APPROX_ROC_AUC_SQL),
], ids=["evaluate_registered_model", "approx_roc_auc"])
def test_registered_model_metrics(spark, scale, job, sql):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), sql, folder, tol=1e-9)
