"""Vector operators against brute force, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sluice.llm.similar_vectors import similar_vector_groups
from sluice.llm.vector_search import top_by_inner_product

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 0.0]]


def vectors():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 16))
    rows = [base[i % 12] + rng.normal(size=16) * (0.0 if i % 5 == 0 else 0.25) for i in range(400)]
    return np.array(rows, np.float32)


def test_similar_vectors_equal_comparing_all_pairs(spark):
    x, label = vectors(), np.arange(400) % 3
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    rows += [(400 + i, v, 1) for i, v in enumerate(ODD)] + [(500, x[0].tolist(), None)]
    wide = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (wide @ wide.T >= 0.93) & (label[:, None] == label)
    group = np.arange(400)
    for _ in range(400):
        group = np.array([group[row].min() for row in linked])
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert linked.sum() > 2000
    assert {i: got[i] for i in range(400)} == {i: (linked[i].sum() - 1, group[i]) for i in range(400)}
    assert all(got[i] == (0, i) for i in got if i >= 400)
    assert similar_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_equals_sorting_all_scores(spark):
    x = np.floor(vectors() * 8).astype("int64")
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (None, x[0].tolist())], "vec_id long, vector array<long>")
    want = set()
    for q in range(0, 400, 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in top_by_inner_product(df, F.col("vec_id") % 20 == 0).collect()} == want
    assert top_by_inner_product(df.limit(0), F.lit(True)).count() == 0
