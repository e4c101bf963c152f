"""Whitening and hard negatives against plain loops over all vectors."""

from fractions import Fraction

import numpy as np
import pytest

from encore.llm import hard_negatives, whitening
from encore.llm.vectors import met

ODD = [None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("-inf")] * 8, [1.0], [1e30] * 8]
COLUMNS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in groups, with copies, zeros and opposite ones."""
    rng = np.random.default_rng(7)
    found = rng.normal(size=(4, 8))[rng.integers(0, 4, 400)] + rng.normal(size=(400, 8)) * np.linspace(0.1, 0.6, 8)
    found[50:90] = found[50]
    found[100:103] = 0
    found[110] = -found[50]
    return found.astype(np.float32)


def mined_by_loops(rows, anchors, rule):
    whole = {i: [int(x) for x in np.floor(np.array(v, np.float64) * 256)] for i, v, _ in rows}
    out = []
    for a, _, label in anchors:
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[i], strict=True)), i, lab) for i, _, lab in rows if i != a)
        for p, positive, _ in [r for r in scored if r[2] == label][: rule.positives]:
            near = [(s, i) for s, i, lab in scored if lab != label and rule.least * -p <= 100 * -s <= rule.most * -p]
            out += [(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(near[: rule.negatives], 1)]
    return sorted(out)


def test_blocks_that_meet_are_not_broadcast(spark):
    rows = spark.range(40).selectExpr("id AS vec_id", "array(1.0D, 2.0D) AS embedding")
    queries = spark.range(7).selectExpr("id AS anchor_id", "array(3.0D) AS anchor")
    blocks = met(rows, queries, 10, 3)
    assert sum(len(r["vec_id"]) * len(r["anchor_id"]) for r in blocks.collect()) == 40 * 7
    assert "Broadcast" not in blocks._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rule", [hard_negatives.Rule(), hard_negatives.Rule(positives=2, negatives=40, least=10, most=100)])
def test_hard_negatives_equal_a_search_of_all_rows(spark, vectors, rule, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 30)
    rows = [(i * 3, v.tolist(), int(i * i % 5)) for i, v in enumerate(vectors)]
    odd = [(5000 + i, v, 1) for i, v in enumerate(ODD)] + [(None, [1.0] * 8, 1), (6000, [1.0] * 8, None)]
    table = spark.createDataFrame(rows + odd, COLUMNS)
    anchors = table.where("vec_id % 5 = 0")
    found = hard_negatives.mine(table, anchors.union(anchors.limit(3)), rule)
    assert sorted(map(tuple, found.collect())) == mined_by_loops(rows, [r for r in rows if r[0] % 5 == 0], rule)


def test_hard_negatives_of_few_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.5, 9.0], 2)], COLUMNS)
    assert [tuple(r) for r in hard_negatives.mine(rows, rows.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 65536, 32768)]
    for some in (rows.where("vec_id = 9"), rows.where("vec_id = 3")):
        assert hard_negatives.mine(some, some).collect() == []


def test_large_scores_stay_exact():
    rows = np.array([[2.0**26 - 1, 2.0**26 - 3], [1.0, 5.0]])
    assert hard_negatives._scores(rows, rows)[0, 0] == (2**26 - 1) ** 2 + (2**26 - 3) ** 2


def test_whitened_components_are_uncorrelated_over_distinct_vectors(spark, vectors):
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900 + i, v, 1) for i, v in enumerate(ODD)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    found = whitening.whiten(table, 5).collect()
    assert len(found) == 5 * len(vectors) and {r.vec_id for r in found} == set(range(len(vectors)))
    whole = np.floor(vectors.astype(np.float64) * 64).astype(int) + 1_000_000
    distinct = sorted({tuple(map(int, x)) for x in whole})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(v, sums, strict=True)] for v in distinct])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    place = {v: i for i, v in enumerate(distinct)}
    signs = {}
    for r in found:
        own = tuple(map(int, whole[r.vec_id]))
        assert (r.n, r.deviation) == (n, sum((n * x - s) ** 2 for x, s in zip(own, sums, strict=True)))
        want = expected[place[own], r.component - 1]
        sign = signs.setdefault(r.component, np.sign(want * r.whitened)) if abs(want) > 0.1 else signs.get(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(one).collect() == whitening.whiten(one.where("vec_id > 2")).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


@pytest.mark.parametrize("apart", [1e-3, 1e-7, 1e-11, 0.0])
def test_close_eigenvalues_are_separated(apart):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (1.5 * np.eye(40) - 0.5 * turn.T @ turn)  # orthogonal beyond double precision
    known = np.sort(np.concatenate([1 + apart * np.arange(6), 0.5 + apart * np.arange(4), rng.uniform(0, 0.4, 30)]))[::-1]
    values, axes = whitening.eigenvectors((turn * known.astype(np.longdouble)) @ turn.T)
    assert np.allclose(values, known, atol=1e-15)
    assert np.allclose(axes.T @ axes, np.eye(40), atol=1e-14)
    left = ((turn * known) @ turn.T) @ axes - axes * values
    assert np.abs(left).max() < 1e-15
    if apart:
        order = np.argsort(-np.concatenate([known]), kind="stable")
        assert np.abs(np.abs((turn[:, order].T @ axes)) - np.eye(40)).max() < 1e-6
