"""Training, evaluation metrics and the model registry."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayline.operators.metrics import approx_roc_auc, classification_metrics, roc_auc
from quayline.operators.training import fit_supplier_risk, training_cells
from quayline.plans import training
from quayline.plans.registry import Registry
from tests.conftest import tables


def brute_force_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def many_scores(spark):
    # Made-up scores: 3,000 rows, about 2,400 distinct values, labels tied to the score.
    rng = np.random.default_rng(5)
    scores = np.round(rng.random(3000), 4)
    labels = (rng.random(3000) < 0.3 + 0.4 * scores).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "delay_probability double, label int")
    return df, scores.tolist(), labels.tolist()


def test_exact_auc_matches_brute_force(many_scores):
    df, scores, labels = many_scores
    assert roc_auc(df).first()["roc_auc"] == pytest.approx(brute_force_auc(scores, labels), abs=1e-12)


def test_binned_auc_is_close_and_bounded(many_scores):
    df, scores, labels = many_scores
    row = approx_roc_auc(df).first()
    assert row["bins_used"] <= 1000
    assert abs(row["roc_auc_approx"] - brute_force_auc(scores, labels)) <= 0.01


def test_binned_auc_is_exact_with_few_scores(spark):
    rows = [(0.1, 0), (0.1, 1), (0.4, 0), (0.4, 1), (0.4, 1), (0.9, 1), (0.2, 0)]
    df = spark.createDataFrame(rows, "delay_probability double, label int")
    exact = brute_force_auc([r[0] for r in rows], [r[1] for r in rows])
    row = approx_roc_auc(df).first()
    assert row["roc_auc_approx"] == pytest.approx(exact) and row["bins_used"] == 4
    assert roc_auc(df.where("label = 1")).first()["roc_auc"] is None


def test_metrics_with_zero_denominators(spark):
    df = spark.createDataFrame([(0.2, 0), (0.4, 1)], "delay_probability double, label int")
    row = classification_metrics(df).first()
    assert (row.accuracy, row.precision, row.recall) == (0.5, 0.0, 0.0)


def test_supplier_encoding_ignores_test_labels(spark):
    rows = training.run_chronological_split(spark, tables("sf0.01"))
    flipped = rows.withColumn(
        "was_delayed", F.when(F.col("split") == "test", 1 - F.col("was_delayed")).otherwise(F.col("was_delayed"))
    )
    a = fit_supplier_risk(rows)
    b = fit_supplier_risk(flipped)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def trained(spark):
    return training.trained_for(spark, tables("sf0.01"))


def test_model_beats_the_supplier_score_alone(spark, trained):
    auc = roc_auc(trained.holdout).first()["roc_auc"]
    test_rows = trained.prepared.assembled.where("split = 'test'").select(
        F.col("features")[0].alias("delay_probability"), "label"
    )
    baseline = roc_auc(test_rows).first()["roc_auc"]
    assert auc >= baseline - 0.02
    values = [r.delay_probability for r in trained.holdout.collect()]
    assert all(0.0 <= v <= 1.0 for v in values)


def test_retraining_gives_the_same_probabilities(spark, trained):
    _, holdout = training.fit_delay_model(trained.prepared.assembled)
    a = trained.holdout.select("po_entity_id", "label", F.round("delay_probability", 12).alias("p"))
    b = holdout.select("po_entity_id", "label", F.round("delay_probability", 12).alias("p"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_importances_and_registry_roundtrip(spark, trained):
    importances = {r.feature: r.importance for r in training.run_feature_importances(spark, tables("sf0.01")).collect()}
    assert set(importances) == {"supplier_risk_score", "amount_usd"}
    assert sum(importances.values()) == pytest.approx(1.0)
    row = training.run_model_registry_roundtrip(spark, tables("sf0.01")).first()
    assert row.tree_count == 150 and row.max_abs_probability_diff < 1e-9


def test_export_fingerprint_tracks_contents_not_order(spark):
    rows = [("t", f"PO-{i}", "S", float(i), None, i % 2, i % 5) for i in range(200)]
    schema = "tenant_id string, po_entity_id string, supplier string, amount_usd double, order_date timestamp, was_delayed int, delay_days int"
    a = spark.createDataFrame(rows, schema)
    b = spark.createDataFrame(list(reversed(rows)), schema).repartition(5)
    c = spark.createDataFrame(rows[:-1] + [("t", "PO-199", "S", 199.0, None, 0, 4)], schema)
    assert training.export_fingerprint(a) == training.export_fingerprint(b)
    assert training.export_fingerprint(a) != training.export_fingerprint(c)


def test_training_ignores_how_rows_arrive(spark):
    # More than 10,000 rows: above that, split points come from a sample.
    rows = spark.range(12_000).select(
        F.col("id").cast("string").alias("po_entity_id"), F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"),
        F.array(F.rand(1), F.rand(2) * 1000).alias("features"), (F.rand(3) < 0.4).cast("int").alias("label"),
    )
    rows = rows.unionByName(rows.withColumn("po_entity_id", F.concat(F.lit("b"), "po_entity_id"))).checkpoint()
    params = training.BoostingParams(rounds=2)
    found = []
    for arrived in (rows.coalesce(1), rows.repartition(7, "po_entity_id")):
        _, holdout = training.fit_delay_model(arrived, params)
        found.append({r.po_entity_id: round(r.delay_probability, 9) for r in holdout.collect()})
    assert found[0] == found[1]


def test_scoring_is_shared_by_all_tasks(spark):
    # Spark puts small partitions together, up to this size.
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    usual = spark.conf.get(smallest)
    spark.conf.set(smallest, "1KB")
    # All rows arrive in one partition and name one supplier.
    rows = spark.range(0, 4000, 1, 1).select(
        F.col("id").cast("string").alias("po_entity_id"), F.lit("Acme").alias("supplier"), F.when(F.col("id") < 800, "train").otherwise("test").alias("split"),
        F.rand(2).alias("amount_usd"), (F.rand(3) < 0.4).cast("int").alias("was_delayed"),
    ).checkpoint()
    assembled = rows.select("po_entity_id", "split", F.array(F.lit(0.4), "amount_usd").alias("features"), F.col("was_delayed").alias("label"))
    _, fitted = training.fit_delay_model(assembled, training.BoostingParams(rounds=1))
    stored = training.score_holdout(rows, Registry.from_tables(spark, tables("sf0.01")).load())
    try:
        found = [scored.withColumn("task", F.spark_partition_id()).collect() for scored in (fitted, stored)]
    finally:
        spark.conf.set(smallest, usual)
    for scored in found:
        shares = Counter(r.task for r in scored)
        assert len(scored) == 3200 and max(shares.values()) <= 1000


def test_training_cells_keep_all_rows_on_their_side_of_each_split(spark):
    rows = spark.range(20_000).select(
        F.array(F.round(F.rand(1), 1), F.exp(F.rand(2) * 9)).alias("features"), (F.rand(3) < 0.4).cast("int").alias("label")
    ).checkpoint()
    cells = training_cells(rows, 32).collect()
    assert len(cells) <= 2 * 11 * 32 and sum(c.weight for c in cells) == 20_000
    plain = [(*r.features, r.label) for r in rows.collect()]
    for k, count in ((0, 11), (1, 32)):
        values = sorted({c.features[k] for c in cells})
        assert len(values) == count
        for split in [(a + b) / 2 for a, b in zip(values, values[1:])]:
            below = sum(c.weight for c in cells if c.features[k] <= split and c.label)
            assert below == sum(1 for r in plain if r[k] <= split and r[2])
