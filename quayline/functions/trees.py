"""Boosted-tree ensembles stored as node tables, compiled into column expressions.

A model version is a small, bounded artifact (tree count x nodes per tree). Its
node rows are read once on the driver and turned into one SQL expression of nested
CASE branches per ensemble, so scoring and attribution run inside Spark's generated
code on every executor with no Python in the data path.

Conventions: a row goes to the left child when its feature value is at most the
threshold; leaves hold log-odds; the model's output is ``base_log_odds`` plus the
sum of the leaves reached; probability is the logistic of that.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


Tree = dict[int, Node]
Value = Union[float, str]


@dataclass(frozen=True)
class TreeEnsemble:
    """One registered model version."""

    version: int
    name: str
    base_log_odds: float
    feature_names: tuple[str, ...]
    trees: tuple[Tree, ...] = field(repr=False)

    @staticmethod
    def from_rows(version_row, node_rows) -> "TreeEnsemble":
        """Build from one model_versions row and that version's model_nodes rows.

        Repeated node rows are copies and collapse to one.
        """
        by_tree: dict[int, Tree] = {}
        for r in node_rows:
            by_tree.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
                feature=r["feature"],
                threshold=None if r["threshold"] is None else float(r["threshold"]),
                left=None if r["left_child"] is None else int(r["left_child"]),
                right=None if r["right_child"] is None else int(r["right_child"]),
                leaf_value=None if r["leaf_value"] is None else float(r["leaf_value"]),
                cover=float(r["cover"]),
            )
        trees = tuple(by_tree[t] for t in sorted(by_tree))
        return TreeEnsemble(
            version=int(version_row["model_version"]),
            name=version_row["model_name"],
            base_log_odds=float(version_row["base_log_odds"] or 0.0),
            feature_names=tuple(version_row["feature_names"] or ()),
            trees=trees,
        )


def sql_number(x: float | None) -> str:
    """Exact SQL text of a double: Python's shortest round-trip form, typed as double."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{float(x)!r}D"


def _text(v: Value) -> str:
    return sql_number(v) if isinstance(v, float) else v


def conditional_value(tree: Tree, features: dict[str, str], known: frozenset[str], node_id: int | None = 0) -> Value:
    """Tree output when only the features in ``known`` are observed, as a float
    when it depends on no observed feature, else as SQL text.

    ``features`` maps each model feature to the SQL expression that reads it.
    Splits on known features follow the row; splits on the others take the
    cover-weighted mean of both children.

    Damaged trees score without errors: a missing child or a null leaf value
    counts as 0, a node without a feature is a leaf, and a null threshold or a
    feature the model does not list sends the row right.
    """
    node = tree.get(node_id) if node_id is not None else None
    if node is None:
        return 0.0
    if node.is_leaf:
        return float(node.leaf_value or 0.0)
    left = conditional_value(tree, features, known, node.left)
    right = conditional_value(tree, features, known, node.right)
    if node.feature in known or node.feature not in features:
        value = features.get(node.feature, "CAST(NULL AS DOUBLE)")
        return f"(CASE WHEN {value} <= {sql_number(node.threshold)} THEN {_text(left)} ELSE {_text(right)} END)"
    wl, wr = _cover(tree, node.left), _cover(tree, node.right)
    total = wl + wr
    if isinstance(left, float) and isinstance(right, float):
        return (wl * left + wr * right) / total if total else (left + right) / 2.0
    if not total:
        return f"(({_text(left)} + {_text(right)}) / 2.0D)"
    return f"(({sql_number(wl)} * {_text(left)} + {sql_number(wr)} * {_text(right)}) / {sql_number(total)})"


def _cover(tree: Tree, node_id: int | None) -> float:
    node = tree.get(node_id) if node_id is not None else None
    return 0.0 if node is None else node.cover


def ensemble_sum(model: TreeEnsemble, features: dict[str, str], known: frozenset[str]) -> Value:
    """Sum over trees of :func:`conditional_value`: a float when no observed
    feature is involved, else SQL text."""
    constant = 0.0
    terms: list[str] = []
    for tree in model.trees:
        value = conditional_value(tree, features, known)
        if isinstance(value, float):
            constant += value
        else:
            terms.append(value)
    if not terms:
        return constant
    return "(" + " + ".join([sql_number(constant)] + terms) + ")"


def ensemble_value(model: TreeEnsemble, features: dict[str, str], known: frozenset[str]) -> Column:
    """Sum over trees of :func:`conditional_value` (without the base), as a column.

    The whole ensemble is handed to Spark as one SQL expression, parsed once on
    the driver; Spark compiles it into generated code like any projection.
    """
    value = ensemble_sum(model, features, known)
    return F.lit(value) if isinstance(value, float) else F.expr(value)


def log_odds(model: TreeEnsemble, features: dict[str, str]) -> Column:
    """Model output in log-odds: base plus the leaves each row reaches."""
    return F.lit(model.base_log_odds) + ensemble_value(model, features, frozenset(features))


def probability(model: TreeEnsemble, features: dict[str, str]) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds(model, features)))


def subset_values(model: TreeEnsemble, features: dict[str, str]) -> dict[str, Column]:
    """The ensemble's conditional values for a two-feature model, one column each:
    ``v_a`` and ``v_b`` (one feature observed) and ``v_ab`` (both, i.e. the leaves
    reached). ``v({})`` is a constant and is folded into the attribution formula."""
    a, b = list(features)
    return {
        "v_a": ensemble_value(model, features, frozenset([a])),
        "v_b": ensemble_value(model, features, frozenset([b])),
        "v_ab": ensemble_value(model, features, frozenset([a, b])),
    }


def expected_value(model: TreeEnsemble) -> float:
    """Sum over trees of the cover-weighted mean output, v({})."""
    names = model.feature_names or ("supplier_risk_score", "amount_usd")
    value = ensemble_sum(model, {name: "CAST(NULL AS DOUBLE)" for name in names}, frozenset())
    if not isinstance(value, float):
        raise ValueError("a split names a feature the model does not list")
    return value


def shapley_from_subsets(v0: float, v_a: Column, v_b: Column, v_ab: Column) -> tuple[Column, Column]:
    """Exact Shapley values of two features from the subset values:
    phi_a = ((v_a - v0) + (v_ab - v_b)) / 2 and phi_b = ((v_b - v0) + (v_ab - v_a)) / 2."""
    phi_a = ((v_a - F.lit(v0)) + (v_ab - v_b)) / F.lit(2.0)
    phi_b = ((v_b - F.lit(v0)) + (v_ab - v_a)) / F.lit(2.0)
    return phi_a, phi_b


def shapley_two_features(model: TreeEnsemble, features: dict[str, str]) -> tuple[Column, Column, Column]:
    """Exact path-dependent Shapley values for a two-feature ensemble.

    Returns (phi_a, phi_b, expected_log_odds) where expected_log_odds is the base
    plus v({}); expected plus both values equals the row's log-odds
    (Lundberg, Erion and Lee, 2018, for the path-dependent conditional values).
    """
    values = subset_values(model, features)
    v0 = expected_value(model)
    phi_a, phi_b = shapley_from_subsets(v0, values["v_a"], values["v_b"], values["v_ab"])
    return phi_a, phi_b, F.lit(model.base_log_odds + v0)


def feature_sql(names: tuple[str, ...] | list[str]) -> dict[str, str]:
    """SQL that reads each feature from the column of the same name, as a double."""
    return {name: f"CAST(`{name}` AS DOUBLE)" for name in names}
