"""Mine hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products with anchors. Anchors of a neighbourhood form a spanning tree
of short edges. What a row scores at a parent anchor bounds its score at the child: the
two differ by at most the edge's length times the row's own length. Only rows whose
bounds overlap the window of scores wanted at the child are scored again.

Anchors and rows are dealt into blocks of fixed size, and one task compares one block of
each, so no group grows with the tables. The first pass finds the positives of every
anchor, the second the negatives within each positive's window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored

#: Positives per anchor, negatives per positive, and the negatives' least share of the positive's score in percent.
POSITIVES, NEGATIVES, LEAST_PERCENT = 5, 5, 80
#: Most anchors whose neighbourhoods gather the others, anchors in a tree, and rows that a task compares with a tree.
CENTRES, TREE, BLOCK = 64, 256, 8192
#: Share of a block from which scoring all of it costs less than picking rows.
MOST = 0.25
#: Squared length from which a vector takes no part, as its scores might not fit a long integer.
TOO_LONG = 2.0**62


def _tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Each point after its parent in a minimum spanning tree, with the edge's length. The first is its own parent."""
    squares = (points**2).sum(axis=1)
    best, parent = np.full(len(points), np.inf), np.zeros(len(points), int)
    at, length = 0, 0.0
    for _ in range(len(points)):
        yield at, parent[at], length
        d = np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0)
        nearer = d < best
        best[nearer], parent[nearer] = d[nearer], at
        best[at], squares[at] = np.inf, np.inf
        at = int(np.argmin(best))
        length = float(np.sqrt(best[at]))


def _scores(anchors: np.ndarray, rows: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the rows that may be wanted, and their exact scores.

    ``wanted(anchor, low, high)`` tells by the bounds of all rows' scores which may be.
    """
    a, x = anchors.astype(float), rows.astype(float)
    norms, lengths = np.sqrt((x**2).sum(axis=1)), np.sqrt((a**2).sum(axis=1))
    exact = x if lengths.max() * norms.max() < 2**52 else rows  # whole numbers up to there are exact as floats
    points = a if exact is x else anchors
    middle, spread = np.zeros((len(a), len(x))), np.zeros((len(a), len(x)))
    for child, parent, edge in _tree(a.copy()):
        slack = 1e-9 * lengths[child] * norms + 1
        if child == parent:
            low, high = -lengths[child] * norms - slack, lengths[child] * norms + slack
        else:
            far = spread[parent] + edge * (1 + 1e-6) * norms + slack
            low, high = middle[parent] - far, middle[parent] + far
        picked = np.flatnonzero(wanted(child, low, high))
        if child == parent or len(picked) > MOST * len(x):
            scores = exact @ points[child]
            middle[child], spread[child] = scores, slack
            scores = scores[picked]
        else:
            scores = exact[picked] @ points[child]
            middle[child], spread[child] = (low + high) / 2, (high - low) / 2
            middle[child][picked], spread[child][picked] = scores, slack[picked]
        yield child, picked, scores.astype("int64")


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores; of equal scores the smaller ids."""
    if len(scores) > 4 * n:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return near[np.lexsort((ids[near], -scores[near]))][:n]
    return np.lexsort((ids, -scores))[:n]


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype("int64")


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """The best rows of a block with each anchor's label."""
    found: list[tuple] = []
    if len(anchors) and len(rows):
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (labels == own_labels[at]) & (ids != own_ids[at])
            floor = low[same]
            return same & (high >= np.partition(floor, len(floor) - n)[len(floor) - n]) if len(floor) > n else same

        for at, picked, scores in _scores(np.stack(anchors["vector"]), np.stack(rows["vector"]), wanted):
            best = _first(scores, ids[picked], n)
            found += [(own_ids[at], i, s) for i, s in zip(ids[picked][best], scores[best], strict=True)]
    return _frame(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, n: int, percent: int) -> pd.DataFrame:
    """The best rows of a block with another label in the window of each anchor's positives."""
    found: list[tuple] = []
    if len(anchors) and len(rows):
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        # A negative's score lies from ``percent`` of the positive's, rounded up, to the positive's own.
        windows = [[(p["id"], p["score"], -(-percent * int(p["score"]) // 100)) for p in ps if p["score"] >= 0] for ps in anchors["positives"]]

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            if not windows[at]:
                return np.zeros(len(ids), bool)
            least, most = min(w[2] for w in windows[at]), max(w[1] for w in windows[at])
            return (labels != own_labels[at]) & (high >= least) & (low <= most)

        for at, picked, scores in _scores(np.stack(anchors["vector"]), np.stack(rows["vector"]), wanted):
            for positive, most, least in windows[at]:
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                best = inside[_first(scores[inside], ids[picked][inside], n)]
                found += [(own_ids[at], positive, most, i, s) for i, s in zip(ids[picked][best], scores[best], strict=True)]
    return _frame(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _in_trees(anchors: DataFrame) -> DataFrame:
    """Deal anchors into trees of near ones: adds ``centre`` and ``tree``."""
    few = min(CENTRES, -(-anchors.count() // TREE))
    sample = [r[0] for r in anchors.orderBy(F.xxhash64("vec_id")).limit(few).select("vector").collect()]
    centres = {n: np.array([v for v in sample if len(v) == n], float) for n in {len(v) for v in sample}}

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        def one(v: np.ndarray) -> int:
            c = centres.get(len(v))
            return -1 if c is None else int(((c - v) ** 2).sum(axis=1).argmin())

        return pd.Series([one(v) for v in vectors], dtype="int32")

    near = anchors.withColumn("centre", nearest("vector"))
    trees = near.groupBy("dim", "centre").agg(F.ceil(F.count("*") / TREE).cast("int").alias("trees"))
    return near.join(trees, ["dim", "centre"]).withColumn("tree", F.pmod(F.xxhash64("vec_id"), "trees").cast("int")).drop("trees")


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For every anchor and each of its positives, the best-scoring rows of other labels.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector``, an array of integers; ``is_anchor``
    tells the anchors by these columns. An anchor's positives are the rows of its label with
    the highest inner products. A positive's negatives are the best rows of other labels that
    score from ``least_percent`` of its score up to its score. Ties go to the smaller
    ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component take no part, nor do empty vectors and
    those whose scores might not fit a long integer. Of rows that repeat an id, the one with
    the smallest label and vector counts. Vectors meet only others of their length. Further
    columns are ignored.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    fit = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & (square < TOO_LONG))
    rows = fit.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("dim"))
    rows = stored(rows, "negative-rows")
    blocks = max(1, -(-rows.count() // BLOCK))
    anchors = stored(_in_trees(rows.where(is_anchor)), "negative-anchors")
    trees = stored(anchors.select("dim", "centre", "tree").distinct(), "negative-trees")
    key = ["dim", "centre", "tree", "block"]
    dealt = rows.join(trees, "dim").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy(key)

    def met(anchors: DataFrame, compare: Callable, fields: str) -> DataFrame:
        """Compare every tree of anchors with every block of rows."""
        everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return everywhere.groupBy(key).cogroup(dealt).applyInPandas(compare, fields)

    def best(found: DataFrame, per: list[str], score: str, ident: str, n: int) -> DataFrame:
        order = Window.partitionBy(*per).orderBy(F.desc(score), ident)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = met(anchors, lambda a, r: _positives(a, r, positives), "anchor_id long, positive_id long, positive_score long")
    near = best(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    paired = stored(anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "negative-positives")
    fields = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = met(paired, lambda a, r: _negatives(a, r, negatives, least_percent), fields)
    found = best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
