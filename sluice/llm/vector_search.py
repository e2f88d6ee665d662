"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, so the index
is a set of rings around pivots. By the triangle inequality, a query's own
distance to a pivot bounds how near any vector of a ring can be. A query first
searches its nearest rings; the scores found there rule out all rings whose
bound is lower, and the rest are searched in a second pass.

Inner products become distances by one added component that gives all indexed
vectors the same length: the nearest vector is then the one with the highest
score. Pivots are taken from a sample; every vector is indexed and the result is
exact for any choice of pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import read_table, stored
from sluice.llm.vectors import usable

#: Results per query.
TOP = 10
#: Pivots, taken from so many sampled vectors; rings around each pivot.
PIVOTS, SAMPLE, RINGS = 32, 2000, 16
#: Vectors of a ring that one task searches.
CHUNK = 20_000
#: Query values scored at a time.
BATCH = 1 << 22


class Pivots:
    """Pivots per vector length, and the common length ``reach`` of the extended vectors."""

    def __init__(self, sample: list[list[int]], reach: float):
        self.reach = reach
        self.points: dict[int, np.ndarray] = {}
        for dim in {len(v) for v in sample}:
            distinct = np.unique(np.array([v for v in sample if len(v) == dim], float), axis=0)
            chosen = np.random.default_rng(dim).permutation(len(distinct))[:PIVOTS]
            self.points[dim] = self.extend(distinct[chosen])

    def extend(self, x: np.ndarray) -> np.ndarray:
        """Vectors with the component that brings them to the common length."""
        return np.hstack([x, np.sqrt(np.maximum(self.reach**2 - (x**2).sum(axis=1), 0))[:, None]])

    def distances(self, x: np.ndarray, dim: int) -> np.ndarray:
        """Distance of extended vectors to every pivot of their length; one far pivot stands in where none was sampled."""
        p = self.points.get(dim)
        if p is None:
            return np.zeros((len(x), 1))
        return np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (p**2).sum(axis=1) - 2 * x @ p.T, 0))


def _key(frames: Iterator[pd.DataFrame], pivots: Pivots) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for dim, rows in frame.groupby(frame["vector"].str.len()):
            d = pivots.distances(pivots.extend(np.stack(rows["vector"].to_numpy()).astype(float)), dim)
            nearest = d.argmin(axis=1)
            far = d[np.arange(len(d)), nearest]
            ring = np.minimum(far / (2 * pivots.reach + 1) * RINGS * 2, 2 * RINGS - 1).astype("int32")
            yield rows.assign(dim=dim, pivot=nearest.astype("int32"), ring=ring, distance=far)


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, top: int, exact: bool) -> pd.DataFrame:
    """The best vectors of one part of a ring for each query that came to it."""
    kind = float if exact else object
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    ids = vectors["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, v = ids[order], np.stack(vectors["vector"].to_numpy()[order]).astype(kind)
    found = []
    step = max(1, BATCH // max(1, len(ids)))
    for at in range(0, len(queries), step):
        part = queries.iloc[at : at + step]
        scores = np.stack(part["vector"].to_numpy()).astype(kind) @ v.T
        for query, s in zip(part["vec_id"], scores, strict=True):
            own = ids == query
            s, others = s[~own], ids[~own]
            if not len(s):
                continue
            if len(s) > top:  # ties with the last place stay until the sort by id
                keep = np.flatnonzero(s >= np.partition(s, len(s) - top)[len(s) - top])
                s, others = s[keep], others[keep]
            first = np.argsort(-s, kind="stable")[:top]
            found.append(pd.DataFrame({"query_id": query, "vec_id": others[first], "score": s[first].astype("int64")}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def top_by_inner_product(vectors: DataFrame, is_query: Column, *, top: int = TOP) -> DataFrame:
    """For every query row, the ``top`` other rows with the highest integer inner product.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of integers. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Rows without an id or a vector take no part, and vectors are compared
    with those of equal length only. Rows that repeat an id are not results of that id.
    """
    vectors = stored(vectors.where("vec_id is not null and size(vector) > 0").select("vec_id", "vector"), "search-vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    reach = float(np.sqrt(vectors.agg(F.max(norm)).first()[0] or 0.0))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()
    pivots = Pivots([r[0] for r in sample], reach)
    fields = "vec_id long, vector array<long>, dim int, pivot int, ring int, distance double"
    indexed = stored(vectors.mapInPandas(lambda f: _key(f, pivots), fields), "search-index")
    # At most PIVOTS * 2 * RINGS rings per vector length.
    rings = indexed.groupBy("dim", "pivot", "ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("*").alias("n")).toPandas()
    rings = rings.sort_values(["dim", "pivot", "ring"]).reset_index(drop=True)
    rings["chunks"] = -(-rings["n"] // CHUNK)
    by_dim = dict(list(rings.groupby("dim")))

    def visit(frames: Iterator[pd.DataFrame], second: bool) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, queries in frame.groupby(frame["vector"].str.len()):
                cells = by_dim[dim]
                q = np.stack(queries["vector"].to_numpy()).astype(float)
                d = pivots.distances(np.hstack([q, np.zeros((len(q), 1))]), dim)[:, cells["pivot"]]
                gap = np.maximum(np.maximum(d - cells["high"].to_numpy(), cells["low"].to_numpy() - d), 0)
                if dim not in pivots.points:
                    gap[:] = 0
                order = np.argsort(gap, axis=1, kind="stable")
                before = np.cumsum(cells["n"].to_numpy()[order], axis=1) - cells["n"].to_numpy()[order]
                near = np.zeros(gap.shape, bool)
                np.put_along_axis(near, order, before <= top, axis=1)  # the query itself may be among them
                if second:
                    bound = ((q**2).sum(axis=1)[:, None] + reach**2 - np.maximum(gap - 1e-6 * reach, 0) ** 2) / 2
                    near = ~near & (bound * (1 + 1e-9) + 1 >= queries["worst"].to_numpy()[:, None])
                who, where = np.nonzero(near)
                chunks = cells["chunks"].to_numpy()[where]
                who, where = np.repeat(who, chunks), np.repeat(where, chunks)
                part = np.arange(len(who)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
                for at in range(0, len(who), 20_000):
                    w, c = who[at : at + 20_000], cells.iloc[where[at : at + 20_000]]
                    yield pd.DataFrame(
                        {"dim": dim, "pivot": c["pivot"].to_numpy(), "ring": c["ring"].to_numpy(), "chunk": part[at : at + 20_000], "vec_id": queries["vec_id"].to_numpy()[w], "vector": queries["vector"].to_numpy()[w]}
                    )

    cell = ["dim", "pivot", "ring"]
    spark = vectors.sparkSession
    chunks = spark.createDataFrame([tuple(map(int, r)) for r in rings[[*cell, "chunks"]].to_numpy()], "dim int, pivot int, ring int, chunks int")
    dealt = indexed.join(F.broadcast(chunks), cell).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
    key = [*cell, "chunk"]
    exact = reach**2 < 2**52

    def search(queries: DataFrame, second: bool) -> DataFrame:
        visits = queries.mapInPandas(lambda f: visit(f, second), "dim int, pivot int, ring int, chunk int, vec_id long, vector array<long>")
        pairs = visits.groupBy(key).cogroup(dealt.select(*key, "vec_id", "vector").groupBy(key))
        found = pairs.applyInPandas(lambda q, v: _best(q, v, top, exact), "query_id long, vec_id long, score long")
        return stored(found, "search-found")

    queries = vectors.where(is_query).dropDuplicates(["vec_id", "vector"])
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = search(queries, False)
    worst = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == top).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("worst"))
    rest = queries.join(worst, "vec_id", "left").fillna(float("-inf"), ["worst"])
    found = found.unionByName(search(rest, True))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    embeddings = read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    scaled = embeddings.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))
    return top_by_inner_product(scaled, F.col("vec_id") % 100 == 0)
