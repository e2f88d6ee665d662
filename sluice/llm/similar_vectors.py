"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors are alike if their squared distance is small. Rotate all
vectors the same way and split them into blocks of few dimensions: the squared
distances of the blocks add up to the whole, so in at least one block a pair
stays within that block's even share. Each block is joined on its own by range,
over slices of its first coordinate, and every pair found in any block is
verified on the whole vectors.

A pair is counted in the first block that finds it. Tasks return link counts and
one edge per vector, never the pairs themselves, and slices that hold many
vectors are dealt out in pairs of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.tables import read_table, stored
from sluice.llm.vectors import usable

#: Cosine from which two vectors are linked.
COSINE = 0.93
#: Blocks that a vector is split into.
BLOCKS = 8
#: Vectors of a slice that one task compares with as many others.
CHUNK = 2048
#: Pairs verified at a time.
BATCH = 1 << 16


def rotation(dim: int) -> np.ndarray:
    """A fixed random rotation, which spreads the distance of any pair over the blocks."""
    q, r = np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def _bounds(dim: int) -> np.ndarray:
    return np.linspace(0, dim, min(BLOCKS, dim) + 1).astype(int)


def _place(frames: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Each vector in the slice where it is at home and, as a visitor, in the slice before, for every block."""
    for frame in frames:
        for dim, rows in frame.groupby(frame["embedding"].str.len()):
            x = np.stack(rows["embedding"].to_numpy()).astype(float)
            turned = x / np.linalg.norm(x, axis=1, keepdims=True) @ rotation(dim)
            bounds = _bounds(dim)
            width = np.sqrt((2 - 2 * cosine) / (len(bounds) - 1)) * (1 + 1e-6)
            packed = [v.astype("<f8").tobytes() for v in x]
            for block, at in enumerate(bounds[:-1]):
                part = np.floor(turned[:, at] / width).astype("int64")
                for back in (0, 1):
                    yield pd.DataFrame(
                        {"label": rows["label"], "dim": dim, "block": block, "part": part - back, "home": back == 0, "node": rows["node"], "n": rows["n"], "vector": packed}
                    )


def _merged(i: np.ndarray, j: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Smallest position reachable over the links ``i``-``j``, starting from ``labels``."""
    while True:
        least = np.minimum(labels[i], labels[j])
        after = labels.copy()
        for ends in (i, j, labels[i], labels[j]):
            np.minimum.at(after, ends, least)
        after = after[after]
        if (after == labels).all():
            return labels
        labels = after


def _compare(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within a chunk, or between two: per node its links here and the smallest node it reaches."""
    cell = cell.sort_values("node", kind="stable").reset_index(drop=True)
    dim, block = int(cell["dim"][0]), int(cell["block"][0])
    same = cell["first"][0] == cell["second"][0]
    x = np.frombuffer(b"".join(cell["vector"]), "<f8").reshape(-1, dim)
    norms = np.linalg.norm(x, axis=1)
    turned = x / norms[:, None] @ rotation(dim)
    bounds = _bounds(dim)
    share = (2 - 2 * cosine) / (len(bounds) - 1) * (1 + 1e-9)
    home, chunk, n = cell["home"].to_numpy(), cell["chunk"].to_numpy(), cell["n"].to_numpy()
    low = np.flatnonzero(chunk == cell["first"][0])
    high = low if same else np.flatnonzero(chunk == cell["second"][0])
    sub = turned[:, bounds[block] : bounds[block + 1]]
    squares = (sub**2).sum(axis=1)
    links, labels = np.zeros(len(cell), "int64"), np.arange(len(cell))
    strip = max(1, BATCH * 16 // max(1, len(high)))
    for at in range(0, len(low), strip):
        rows = low[at : at + strip]
        near = squares[rows][:, None] + squares[high] - 2 * sub[rows] @ sub[high].T <= share + 1e-6
        near &= home[rows][:, None] | home[high]
        if same:
            near &= rows[:, None] < high
        found_i, found_j = np.nonzero(near)
        for k in range(0, len(found_i), BATCH):
            i, j = rows[found_i[k : k + BATCH]], high[found_j[k : k + BATCH]]
            alike = np.einsum("ij,ij->i", x[i], x[j]) / (norms[i] * norms[j]) >= cosine
            i, j = i[alike], j[alike]
            # The difference is taken from the smaller node, so all blocks see the same numbers.
            apart = np.add.reduceat((turned[np.minimum(i, j)] - turned[np.maximum(i, j)]) ** 2, bounds[:-1], axis=1) <= share
            first = np.argmax(apart, axis=1) == block
            i, j = i[first & apart.any(axis=1)], j[first & apart.any(axis=1)]
            np.add.at(links, i, n[j])
            np.add.at(links, j, n[i])
            labels = _merged(i, j, labels)
    node = cell["node"].to_numpy()
    out = links > 0
    return pd.DataFrame({"node": node[out], "links": links[out], "to": node[labels[out]]})


def similar_vector_groups(embeddings: DataFrame, *, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label with at least this cosine, and group them by their links.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked to
    it), ``component_id`` (the smallest ``vec_id`` reachable over links) and ``kept``.
    A vector that is null, zero or empty, or holds a null or non-finite component,
    links with nothing, as does one without a label; so do vectors of different
    length. Equal vectors are compared once and counted as often as they occur.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows = stored(
        embeddings.select("vec_id", "label", "embedding")
        .withColumn("usable", usable(F.col("embedding")) & F.col("label").isNotNull())
        .withColumn("usable", F.col("usable") & F.when(F.col("usable"), norm > 0))
        .withColumn("row", F.monotonically_increasing_id()),
        "vectors",
    )
    valid = rows.where("usable")
    nodes = stored(valid.groupBy("label", "embedding").agg(F.min("row").alias("node"), F.count("*").alias("n"), F.min("vec_id").alias("first_id")), "vector-nodes")
    label = dict(embeddings.dtypes)["label"]
    placed = stored(
        nodes.select("label", "embedding", "node", "n").mapInPandas(
            lambda frames: _place(frames, cosine), f"label {label}, dim int, block int, part long, home boolean, node long, n long, vector binary"
        ),
        "vector-slices",
    )
    cell = ["label", "dim", "block", "part"]
    sizes = placed.groupBy(cell).agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"), F.max("home").alias("any_home")).where("any_home").drop("any_home")
    dealt = placed.join(sizes, cell).withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "*", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second")
    )
    found = stored(
        dealt.drop("chunks", "other")
        .groupBy(*cell, "first", "second")
        .applyInPandas(lambda frame: _compare(frame, cosine), "node long, links long, to long"),
        "vector-links",
    )
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    named = (
        nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(parts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = valid.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id").unionByName(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_similar_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings of equal label by their cosine."""
    return similar_vector_groups(read_table(spark, tables_dir, "embeddings"))
