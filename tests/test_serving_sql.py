"""Serving queries equal their reference SQL in DuckDB."""

import pytest

from quayline.plans import serving
from tests.compare import assert_same_rows
from tests.conftest import tables

CASES = [
    ("validate_requests", serving.run_validate_requests, serving.VALIDATE_REQUESTS_SQL, False),
    ("lookup_supplier_risk", serving.run_lookup_supplier_risk, serving.LOOKUP_SUPPLIER_RISK_SQL, False),
    ("score_delay_risk", serving.run_score_delay_risk, serving.SCORE_DELAY_RISK_SQL, False),
    ("prediction_history", serving.run_prediction_history, serving.PREDICTION_HISTORY_SQL, True),
    ("prediction_history_all_tenants", serving.run_prediction_history_all_tenants,
     serving.PREDICTION_HISTORY_ALL_TENANTS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, ordered):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), sql, folder, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_attributions_match_path_walk(spark, scale):
    folder = tables(scale)
    assert_same_rows(serving.run_explain_predictions(spark, folder), serving.EXPLAIN_PREDICTIONS_SQL, folder, tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summaries_match_path_walk(spark, scale):
    folder = tables(scale)
    assert_same_rows(serving.run_summarize_explanation(spark, folder), serving.SUMMARIZE_EXPLANATION_SQL, folder)
