"""Holdout metrics: confusion-count rates and ROC AUC, computed in Spark."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.positions import exclusive_running_sums


def classification_metrics(scored: DataFrame, label: str = "label", probability: str = "delay_probability",
                           threshold: float = 0.5) -> DataFrame:
    """One row: rows, accuracy, precision and recall for class 1, predicting 1
    strictly above ``threshold``. A zero denominator gives 0."""
    predicted = F.col(probability) > F.lit(threshold)
    positive = F.col(label) == F.lit(1)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(predicted & positive).alias("tp"),
        F.count_if(predicted & ~positive).alias("fp"),
        F.count_if(~predicted & positive).alias("fn"),
        F.count_if(~predicted & ~positive).alias("tn"),
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    return counts.select(
        F.col("n").alias("test_rows"),
        ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def _auc_from_groups(groups: DataFrame, order_col: str) -> DataFrame:
    """AUC from (score group, positives, negatives): each positive earns one for
    every negative in a lower group and one half for each in its own group."""
    with_below = exclusive_running_sums(groups, [F.col(order_col).asc()], {"neg_below": F.col("neg")})
    return with_below.agg(
        (
            F.try_divide(
                F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))),
                F.sum("pos").cast("double") * F.sum("neg").cast("double"),
            )
        ).alias("roc_auc"),
        F.count(F.lit(1)).cast("int").alias("groups"),
    )


def _label_counts(scored: DataFrame, label: str, key) -> DataFrame:
    return scored.groupBy(key.alias("g")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    )


def roc_auc(scored: DataFrame, label: str = "label", probability: str = "delay_probability") -> DataFrame:
    """Exact ROC AUC with ties given half credit; null when one class is absent.

    Rows are reduced to one row per distinct score before any ordering, and the
    running count of negatives is range-partitioned, not gathered in one task.
    """
    groups = _label_counts(scored.where(F.col(probability).isNotNull()), label, F.col(probability))
    return _auc_from_groups(groups, "g").select("roc_auc")


def approx_roc_auc(scored: DataFrame, label: str = "label", probability: str = "delay_probability",
                   max_bins: int = 1000) -> DataFrame:
    """ROC AUC over at most ``max_bins`` groups of nearby scores.

    With at most ``max_bins`` distinct scores every score is its own group and the
    result is exact. Otherwise the groups are approximate quantile ranges, so each
    holds about the same number of rows and only pairs inside one range lose their
    order (they get half credit).
    """
    scored = scored.where(F.col(probability).isNotNull())
    distinct_scores = _label_counts(scored, label, F.col(probability))
    if distinct_scores.count() <= max_bins:
        groups = distinct_scores
    else:
        probs = [i / max_bins for i in range(1, max_bins)]
        edges = sorted(set(scored.approxQuantile(probability, probs, 0.1 / max_bins)))
        splits = [float("-inf")] + [e for e in edges] + [float("inf")]
        binned = Bucketizer(splits=splits, inputCol=probability, outputCol="_bin", handleInvalid="keep").transform(scored)
        groups = _label_counts(binned, label, F.col("_bin"))
    result = _auc_from_groups(groups, "g")
    return result.select(F.col("roc_auc").alias("roc_auc_approx"), F.col("groups").alias("bins_used"))
