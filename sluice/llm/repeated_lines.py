"""Drop lines that many documents share, such as notices, menus and license text.

Two Bloom filters tell which lines may repeat: one holds the lines seen once, the
other those seen at least twice. Every task fills its own pair, and pairs are merged
in a tree: a line is in two documents if both pairs have seen it. Only lines that the
second filter holds are shuffled. There they are counted exactly, and the first
document that holds each is found. Documents then drop the lines found too often.

The filters grow with the number of lines up to a fixed size, so they always fit in
memory. Beyond that size they fill up and let more single lines pass to the count,
which costs time and never changes the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read_table, stored

#: Documents that must hold a line before it is dropped, and the shortest line that counts, in characters.
MIN_DOCS, MIN_LENGTH = 10, 1
#: Filter bits per line, and the most bits of a filter (32 MB).
BITS_PER_LINE, MOST_BITS = 16, 1 << 28
#: Bits of a filter's segment, which is merged on its own, and pairs of filters merged by one task.
SEGMENT, FAN = 1 << 20, 32
#: Hashes that a task holds before it counts them together.
HELD = 1 << 22
#: Tasks that share the documents of one line, as a third of all may hold it.
SHARES = 16

_BLANKS = " \t\n\v\f\r"


def line_key(line: str) -> bytes:
    """What makes two lines the same: the text without blanks at its ends, A-Z lower-cased."""
    return line.strip(_BLANKS).encode("utf-8", "surrogatepass").lower()


def _digest(line: str) -> bytes:
    return xxhash.xxh3_128_digest(line_key(line))


def _digests(text: str | None, min_length: int) -> set[bytes]:
    """128-bit digests of a text's distinct lines of at least ``min_length`` characters."""
    return {_digest(line) for line in (text or "").split("\n") if len(line.strip(_BLANKS)) >= min_length}


def _places(digests: np.ndarray, bits: int) -> np.ndarray:
    """The bits that stand for each digest, one column per hash function."""
    return (digests % np.uint64(bits)).astype("int64")


class _Seen:
    """Digests that one task has met, with the number of documents up to two."""

    def __init__(self):
        self.digests, self.often, self.fresh, self.held = np.zeros((0, 2), np.uint64), np.zeros(0, bool), [], 0

    def add(self, digests: set[bytes]) -> None:
        self.fresh.append(b"".join(digests))
        self.held += len(digests)
        if self.held > HELD:
            self.settle()

    def settle(self) -> None:
        new = np.frombuffer(b"".join(self.fresh), np.uint64).reshape(-1, 2)
        both = np.concatenate([self.digests, new])
        often = np.concatenate([self.often, np.zeros(len(new), bool)])
        order = np.lexsort((both[:, 1], both[:, 0]))
        both, often = both[order], often[order]
        first = np.flatnonzero(np.concatenate([[True], (both[1:] != both[:-1]).any(axis=1)])[: len(both)])
        counts = np.diff(np.append(first, len(both)))
        self.digests = both[first]
        self.often = (np.logical_or.reduceat(often, first) | (counts > 1)) if len(first) else often
        self.fresh, self.held = [], 0


def _packed(places: np.ndarray) -> bytes:
    held = np.zeros(SEGMENT, bool)
    held[places] = True
    return zlib.compress(np.packbits(held).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    """One pair of filters from several: what two of them have seen once was seen twice."""
    once, twice = np.zeros(SEGMENT // 8, np.uint8), np.zeros(SEGMENT // 8, np.uint8)
    for a, b in zip(parts["once"], parts["twice"], strict=True):
        a = _unpacked(a)
        twice |= _unpacked(b) | (once & a)
        once |= a
    first = parts.iloc[0]
    row = {"segment": first["segment"], "part": first["part"] // FAN, "once": zlib.compress(once.tobytes(), 1), "twice": zlib.compress(twice.tobytes(), 1)}
    return pd.DataFrame([row])


def seen_twice(docs: DataFrame, min_length: int = MIN_LENGTH) -> np.ndarray:
    """The second Bloom filter: the bits of all lines that two documents hold, as packed bytes."""
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    bits = SEGMENT
    while bits < min(lines * BITS_PER_LINE, MOST_BITS):
        bits *= 2

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = _Seen()
        for frame in frames:
            for text in frame["text"]:
                seen.add(_digests(text, min_length))
        seen.settle()
        places = _places(seen.digests, bits)
        segments, often = places // SEGMENT, np.repeat(seen.often, 2)
        order = np.argsort(segments, axis=None, kind="stable")
        segments, inside, often = segments.ravel()[order], places.ravel()[order] % SEGMENT, often[order]
        for segment in np.unique(segments):
            a, b = np.searchsorted(segments, [segment, segment + 1])
            yield pd.DataFrame({"segment": [segment], "once": [_packed(inside[a:b])], "twice": [_packed(inside[a:b][often[a:b]])]})

    parts = docs.select("text").mapInPandas(fill, "segment int, once binary, twice binary")
    parts = stored(parts.select("segment", F.spark_partition_id().alias("part"), "once", "twice"), "line-filters")
    left = (parts.agg(F.max("part")).first()[0] or 0) + 1
    while left > 1:
        left = -(-left // FAN)
        parts = parts.groupBy("segment", F.floor(F.col("part") / FAN)).applyInPandas(_merge, parts.schema)
    merged = np.zeros(bits // 8, np.uint8)
    for segment, twice in parts.select("segment", "twice").collect():  # at most MOST_BITS / SEGMENT rows
        merged[segment * SEGMENT // 8 : (segment + 1) * SEGMENT // 8] = _unpacked(twice)
    return merged


def repeated_lines(docs: DataFrame, *, min_docs: int = MIN_DOCS, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every line found in at least ``min_docs`` documents, once per document that holds it.

    Returns ``doc_id``, ``line`` (the digest of its key) and ``first_doc``, the smallest
    ``doc_id`` that holds the line. Documents are told apart by ``doc_id``, so rows that
    repeat an id count once, and so do all rows without an id.
    """
    filter_bytes = seen_twice(docs, min_length)
    shared = docs.sparkSession.sparkContext.broadcast(filter_bytes)

    def suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice = shared.value
        for frame in frames:
            found = [_digests(t, min_length) for t in frame["text"]]
            flat = [d for ds in found for d in ds]
            places = _places(np.frombuffer(b"".join(flat), np.uint64).reshape(-1, 2), len(twice) * 8)
            again = ((twice[places // 8] >> (7 - places % 8).astype(np.uint8)) & 1).all(axis=1)
            owners = frame["doc_id"].repeat([len(ds) for ds in found])
            yield pd.DataFrame({"doc_id": owners[again], "line": pd.Series(flat, owners.index, dtype=object)[again]})

    held = docs.select("doc_id", "text").mapInPandas(suspects, "doc_id long, line binary").distinct()
    held = stored(held, "line-suspects")
    often = held.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc")).where(F.col("n") >= min_docs)
    often = often.select("line", "first_doc", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    return held.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int")).join(often, ["line", "share"]).drop("share")


def without_repeated_lines(docs: DataFrame, *, min_docs: int = MIN_DOCS, min_length: int = MIN_LENGTH, keep_first: bool = False) -> DataFrame:
    """The documents without the lines that at least ``min_docs`` of them share.

    ``docs`` holds ``doc_id``, ``text`` and any other columns. ``text`` loses its shared
    lines; ``n_lines`` and ``n_dropped`` are added, or take the place of columns of these
    names. With ``keep_first`` the document with the smallest ``doc_id`` keeps each line
    where it first stands. A null text stays null and counts as one empty line. Empty
    lines are never shared. Rows that repeat a ``doc_id`` count as one document and each
    lose their shared lines.
    """
    lines = repeated_lines(docs, min_docs=min_docs, min_length=min_length)
    mine = F.coalesce(F.col("first_doc") == F.col("doc_id"), F.lit(False)) if keep_first else F.lit(False)
    drops = lines.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("line", mine.alias("first"))).alias("lines"))

    @F.pandas_udf("text string, n_dropped long")
    def shorten(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, drops, strict=True):
            if text is None or found is None:
                out.append((None, 0))
                continue
            spare = {bytes(d["line"]): d["first"] for d in found}
            kept, n = [], 0
            for line in text.split("\n"):
                n += 1
                first = spare.get(_digest(line))
                if first is None or first:
                    kept.append(line)
                    if first:
                        spare[_digest(line)] = False
            out.append(("\n".join(kept), n - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_dropped"])

    # The documents travel as one column, so none of their own names can clash.
    packed = docs.select(F.struct("*").alias("doc"))
    joined = packed.join(drops, F.col("doc.doc_id").eqNullSafe(F.col("of")), "left")
    text = F.col("doc.text")
    joined = joined.select("doc", F.col("lines").isNotNull().alias("changed"), shorten(F.when(F.col("lines").isNotNull(), text), "lines").alias("short"))
    breaks = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0))
    added = {"n_lines": (breaks + 1).cast("long"), "n_dropped": F.col("short.n_dropped")}
    shorter = F.when(F.col("changed"), F.col("short.text")).otherwise(text)
    own = [shorter.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return joined.select(*own, *[value.alias(name) for name, value in added.items()])


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them ten documents share, and a digest of the rest."""
    short = without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return short.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
