"""Physical-plan properties: no Python in the data path, pruned scans."""

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from quayline.functions.trees import feature_sql, log_odds, shapley_two_features
from quayline.plans import cleaning, features, gold, orders, serving
from quayline.plans.registry import Registry
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    cleaning.run_dedupe_events,
    cleaning.run_validate_events,
    cleaning.run_cleaning_run_counts,
    gold.run_daily_supplier_activity,
    orders.run_delay_rate_by_supplier,
    orders.run_order_level_same_tenant,
    features.run_point_in_time_features,
    serving.run_score_delay_risk,
    serving.run_explain_predictions,
    serving.run_summarize_explanation,
    serving.run_prediction_history_all_tenants,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, tables("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text[:2000]


def test_cleaning_reads_only_the_message_body(spark):
    text = plan_text(orders.run_delay_rate_by_supplier(spark, tables("sf0.001")))
    schemas = [line.strip() for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all(s == "ReadSchema: struct<value:binary>" for s in schemas), schemas


def test_history_limits_rows_before_the_shuffle(spark):
    text = plan_text(serving.run_prediction_history_all_tenants(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in text


def test_attributions_add_up_on_the_registered_model(spark):
    folder = tables("sf0.01")
    model = Registry.from_tables(spark, folder).load()
    requests = serving.accepted_requests(serving.read_requests(spark, folder)).withColumn(
        "supplier_risk_score", F.lit(0.3) + F.rand(1) * 0.5
    )
    feats = feature_sql(["supplier_risk_score", "amount_usd"])
    phi_a, phi_b, expected = shapley_two_features(model.ensemble, feats)
    rows = requests.select((phi_a + phi_b + expected).alias("total"), log_odds(model.ensemble, feats).alias("odds")).collect()
    assert rows and all(math.isclose(r.total, r.odds, abs_tol=1e-9) for r in rows)
