"""Nearest neighbours against a full comparison."""

import numpy as np

from encore.llm import neighbours


def test_recall_scores_and_order(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    vectors[40:80] = vectors[40]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [None] + [1.0] * 23), (2003, [float("nan")] * 24), (2004, [1.0]), (None, [1.0] * 24)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.search(rows, rows.where("vec_id % 20 = 0")).collect()
    assert len(found) == 75 * 20
    hits, exact = 0, vectors.astype(np.float64)
    for query in range(0, 1500, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        scores = exact @ exact[query]
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]], rtol=1e-12)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        scores[query] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(1500), -scores))[:20].tolist()))
    assert hits >= 0.9 * 75 * 20


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in neighbours.search(rows, rows.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 2), (0, 1)]
    assert neighbours.search(rows.where("vec_id > 9"), rows).collect() == []
