"""Compiled tree scoring and attributions on a hand-checked tree."""

import math

import pytest
from pyspark.sql import Row

from quayline.functions.trees import TreeEnsemble, feature_sql, log_odds, shapley_two_features
from quayline.operators.scoring import explain_predictions, score_delay_risk, summarize_explanation

# One tree in log-odds: split on score at 0.5, then on amount at 1000.
NODES = [
    Row(model_version=1, tree_id=0, node_id=0, feature="supplier_risk_score", threshold=0.5, left_child=1, right_child=2, leaf_value=None, cover=100.0),
    Row(model_version=1, tree_id=0, node_id=1, feature=None, threshold=None, left_child=None, right_child=None, leaf_value=-1.0, cover=60.0),
    Row(model_version=1, tree_id=0, node_id=2, feature="amount_usd", threshold=1000.0, left_child=3, right_child=4, leaf_value=None, cover=40.0),
    Row(model_version=1, tree_id=0, node_id=3, feature=None, threshold=None, left_child=None, right_child=None, leaf_value=0.0, cover=10.0),
    Row(model_version=1, tree_id=0, node_id=4, feature=None, threshold=None, left_child=None, right_child=None, leaf_value=2.0, cover=30.0),
]
VERSION = Row(model_version=1, model_name="fixed", base_log_odds=0.0, feature_names=["supplier_risk_score", "amount_usd"])


@pytest.fixture
def model():
    return TreeEnsemble.from_rows(VERSION, NODES + NODES[:1])  # a repeated node row is a copy


@pytest.fixture
def requests(spark):
    return spark.createDataFrame(
        [("r1", 0.7, 5000.0), ("r2", 0.7, 500.0), ("r3", 0.2, 500.0)],
        "request_id string, supplier_risk_score double, amount_usd double",
    )


def test_probability_and_flag(requests, model):
    rows = {r.request_id: r for r in score_delay_risk(requests, model).collect()}
    assert rows["r1"].delay_probability == pytest.approx(0.8808)
    assert rows["r2"].delay_probability == pytest.approx(0.5)
    assert rows["r3"].delay_probability == pytest.approx(0.2689)
    assert [rows[k].is_high_risk for k in ("r1", "r2", "r3")] == [True, True, False]


def test_shapley_values_by_hand(requests, model):
    explained = explain_predictions(score_delay_risk(requests, model), model)
    rows = {r.request_id: r for r in explained.collect()}
    expected = {"r1": (1.65, 0.35), "r2": (1.05, -1.05), "r3": (-0.70, -0.30)}
    for key, (score_part, amount_part) in expected.items():
        assert rows[key].shap_supplier_risk_score == pytest.approx(score_part)
        assert rows[key].shap_amount_usd == pytest.approx(amount_part)
        assert rows[key].expected_log_odds == pytest.approx(0.0)


def test_summary_sentence_and_tie(requests, model):
    explained = explain_predictions(score_delay_risk(requests, model), model)
    rows = {r.request_id: r for r in summarize_explanation(explained).collect()}
    assert rows["r2"].top_feature == "supplier_risk_score"
    assert rows["r2"].explanation_summary == (
        "supplier risk score increases delay risk the most for this prediction (contribution: +1.0500)."
    )
    assert rows["r3"].direction == "decreases"


def test_attributions_add_up_to_log_odds(spark, requests):
    # Two trees with a shared structure and shifted leaves, so the expected value
    # is not zero; additivity must hold exactly.
    nodes = NODES + [r.asDict() | {"tree_id": 1, "leaf_value": None if r.leaf_value is None else r.leaf_value / 2 + 0.7} for r in NODES]
    nodes = [Row(**(n if isinstance(n, dict) else n.asDict())) for n in nodes]
    model = TreeEnsemble.from_rows(VERSION.asDict() | {"base_log_odds": -0.3}, nodes)
    features = feature_sql(["supplier_risk_score", "amount_usd"])
    phi_a, phi_b, expected = shapley_two_features(model, features)
    out = requests.select((phi_a + phi_b + expected).alias("total"), log_odds(model, features).alias("odds")).collect()
    for row in out:
        assert math.isclose(row.total, row.odds, abs_tol=1e-12)


def test_damaged_nodes_do_not_fail(spark, requests):
    damaged = [NODES[0], NODES[1], Row(**(NODES[2].asDict() | {"right_child": None}))]
    model = TreeEnsemble.from_rows(VERSION, damaged)
    rows = {r.request_id: r for r in score_delay_risk(requests, model).collect()}
    assert rows["r1"].delay_probability == pytest.approx(0.5)  # missing child counts as 0


def test_expected_value_is_cover_weighted_mean(spark, requests):
    shifted = [Row(**(r.asDict() | {"leaf_value": None if r.leaf_value is None else r.leaf_value + 1.0})) for r in NODES]
    model = TreeEnsemble.from_rows(VERSION.asDict() | {"base_log_odds": 0.25}, shifted)
    explained = explain_predictions(score_delay_risk(requests, model), model).collect()
    # v({}) = 0.6 * 0 + 0.4 * (0.25 * 1 + 0.75 * 3) = 1.0, plus the base 0.25
    assert all(r.expected_log_odds == pytest.approx(1.25) for r in explained)
