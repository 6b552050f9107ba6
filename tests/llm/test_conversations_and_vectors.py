"""Conversation repair, whitening and vector search against brute force.

All conversations and vectors are made up for the tests.
"""

import hashlib
import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayline.llm import conversation_repair
from quayline.llm.conversation_repair import conversation_digests, repair_conversations
from quayline.llm.eigen import leading_pairs
from quayline.llm.vector_search import top_inner_products
from quayline.llm.vectors import quantised
from quayline.llm.whitening import whitened_components

TURNS = "conv_id long, turn long, role string, text string, digest int, row string"  # two names used inside
NEXT = {"": ("u", "u"), "s": ("u", "u"), "u": ("a", "a"), "a": ("u", "u")}
NAMES = {"u": "user", "a": "assistant"}


def cheapest_repair(turns):
    """Search all edits from the cheapest on; the first way to the end wins."""
    seen, faults = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return faults, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        role, following = NEXT[state]
        heapq.heappush(heap, (cost + 5, audit + "I", at, following, (*lines, NAMES[role] + ":")))
        if at == len(turns):
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, lines))
        if faults[at] in ("", "truncated"):
            cost += 5 * (faults[at] == "truncated")
            own, text = turns[at]
            heapq.heappush(heap, (cost + 1, audit + "R", at + 1, following, (*lines, f"{NAMES[role]}:{text}")))
            if own[:1] == role or (own[:1], state) == ("s", ""):
                heapq.heappush(heap, (cost, audit + "K", at + 1, own[:1], (*lines, f"{own}:{text}")))


def made_up_turns():
    pick = random.Random(5)
    rows = [(conv_id, turn, pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             pick.choice(["Yes.", "No!", "cut off", " \t", "", None, f"Number {turn}? \n", "Well, …"]))
            for conv_id in range(60) for turn in range(pick.randrange(1, 9))]
    rows += [(100, turn, "user" if pick.random() < 0.6 else "assistant", f"Line {turn % 2900}" + pick.choice([".", ".", ""])) for turn in range(3000)]
    rows += [(101, None, "user", "No number."), (101, None, None, None), (101, 7, "assistant", "x" * 50_000 + "."), (101, 3, "user", "Hm."), (101, 3, "user", "Hm.")]
    return rows + [(102, None, "assistant", "Alone."), (103, 5, "system", "Only this.")]


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "LEAST_BLOCK_BITS", 2)  # many checkpoints in the long conversation
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, 1, "x") for row in [*rows, (None, 1, "user", "Whose?")]], TURNS).repartition(5)
    repaired, report = repair_conversations(turns)
    digests = dict(conversation_digests(repaired).collect())
    found = {row.conv_id: row for row in report.collect()}
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert found.keys() == conversations.keys()
    for conv_id, lines in conversations.items():
        lines.sort(key=lambda line: (line[0] is not None, line[0] or 0, line[1:]))
        faults, cost, audit, digest = cheapest_repair([line[1:] for line in lines])
        numbers = {line[0] for line in lines} - {None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(lines, lines[1:]))
        expected = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit)
        assert tuple(found[conv_id])[1:] == expected, conv_id
        assert digests.get(conv_id, hashlib.sha256().hexdigest()) == digest


def test_no_conversations(spark):
    repaired, report = repair_conversations(spark.createDataFrame([], TURNS))
    assert repaired.count() == report.count() == conversation_digests(repaired).count() == 0


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3, 3, 1, 1, 0]), np.eye(30) + 1e-9, np.ones((5, 5)), np.array([[2.0]]),
    np.cov(np.random.default_rng(3).standard_normal((40, 90)))])
def test_leading_eigenvectors(matrix):
    values, vectors = leading_pairs(matrix, 32)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


VECTORS = "vec_id long, embedding array<float>, id string, entries int"  # two names used inside
NAN, INFINITE = float("nan"), float("inf")


def made_up_vectors():
    random_numbers = np.random.default_rng(2)
    rows = [(k, (random_numbers.standard_normal(12) * np.linspace(0.1, 0.6, 12)).tolist()) for k in range(200)]
    rows += [(k, rows[3][1]) for k in range(200, 280)]  # many copies of one vector: equal scores
    odd = [(300, None), (350, [None] + [0.1] * 11), (301, [NAN] * 12), (302, [INFINITE] + [0.1] * 11), (303, []), (400, [0.5] * 7)]
    return rows, odd


def test_whitened_vectors(spark):
    rows, odd = made_up_vectors()
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows + odd], VECTORS).repartition(7)
    stored_as = quantised(F.col("embedding"), 64, 1_000_000)
    found = whitened_components(vectors.withColumn("embedding", stored_as), "vec_id", "embedding", 32).toPandas()
    x = np.floor(64 * np.array([row[1] for row in rows], dtype=np.float32).astype(float)).astype(np.int64) + 1_000_000
    apart = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    expected = apart / len(x) @ axes[:, ::-1] / np.sqrt(values[::-1])
    wide = found.pivot(index="vec_id", columns="component", values="whitened").loc[range(len(rows))].to_numpy()
    assert len(found) == 12 * len(rows) and set(found.n) == {len(rows)}
    assert np.allclose(wide * np.sign((wide * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found.groupby("component").explained.first(), values[::-1] / values.sum())
    assert (found.groupby("vec_id").deviation.first().loc[range(len(rows))] == (apart**2).sum(axis=1)).all()
    assert found.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6]), (3, None)], "vec_id long, embedding array<long>")
    assert whitened_components(same, "vec_id", "embedding", 32).count() == 0
    assert whitened_components(same.limit(0), "vec_id", "embedding", 32).count() == 0


def test_search_equals_all_products(spark):
    rows, odd = made_up_vectors()
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows + odd], VECTORS).repartition(7)
    found = top_inner_products(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5, 256)
    x = np.floor(256 * np.array([row[1] for row in rows], dtype=np.float32).astype(float)).astype(np.int64)
    expected = []
    for query in range(0, len(rows), 50):
        scores = x @ x[query]
        best = [k for k in np.lexsort((np.arange(len(rows)), -scores)) if k != query][:5]
        expected += [(query, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_search_among_few(spark):
    few = spark.createDataFrame([(50, [1.0, 0.0]), (51, [-1.0, 0.5]), (None, [9.0, 9.0])], "vec_id long, embedding array<double>")
    is_query = F.col("vec_id") == 50
    assert top_inner_products(few, "vec_id", "embedding", is_query, 5, 2).collect() == [(50, 1, 51, -4)]
    assert top_inner_products(few.limit(0), "vec_id", "embedding", is_query, 5, 2).count() == 0
    assert top_inner_products(few, "vec_id", "embedding", F.lit(False), 5, 2).count() == 0
