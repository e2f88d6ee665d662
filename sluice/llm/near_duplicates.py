"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

A document is the set of its word shingles. One hash function orders all
shingles, and a document's sketch is the start of its set in that order. Where
two sets are alike, the start of their union is almost all shared, so both
sketches hold a stretch of the same neighbouring values. Inverted lists keyed by
such stretches yield the documents whose sketches overlap; the sketch of a pair's
union then estimates its similarity, and pairs that may reach the threshold are
compared on their full sets.

Sets that are equal are one node from the start. Within a list, nodes are first
compared with one leader only, and lists shrink as groups of copies merge. When leaders
link few more, any two groups that meet in a long list are compared by their
closest pair, so that a text which is like many of a large group joins it by one
link. Then the remaining pairs of different groups are compared, so the groups are
those that comparing all pairs would give.

A pair of large sets of exactly the threshold similarity 0.8 is missed with a chance
of about 1.1 in a million: 0.8 that it shares no stretch of 3 among the first 40
values of its union, 0.3 that too many of its bits differ, and under 0.01 that its
estimate is too low. The chance falls quickly with more similarity; sets of up to 40
shingles can't miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.tables import matched, read_table, settled, stored

#: Words in a shingle, and the similarity in percent from which documents are linked.
SHINGLE_WORDS, PERCENT = 5, 80
#: Values in a sketch, and neighbouring values in a list's key.
SKETCH, STRETCH = 40, 3
#: Bits that tell a set's smallest value in each of as many hash ranges, and how many of them two linked sets may differ in.
#: At the threshold they differ in 13 on average, with a standard deviation of 3.4.
BITS, MOST_DIFFERENT = 128, 32
#: A round that links fewer than one in so many nodes is the last in which lists are compared with leaders.
WORTHWHILE = 20
#: Nodes in a list from which its pairs are told apart by more bits, and nodes of a list that meet as many others in one task.
LONG_LIST, CHUNK = 48, 2048
#: Hash ranges for which a set notes whether it has an odd number of values there, in integers of 64 bits.
ODD = 16
#: Integers that these bits are folded into for lists that aren't long.
FOLDED = 4
#: Sets passed on together.
SETS = 256
#: Estimated similarity below which a pair isn't compared: six standard errors under the threshold.
ESTIMATE_FROM = 0.4
#: Most ids sent to every executor; more are joined by a shuffle.
FEW_IDS = 2_000_000

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_POWERS = np.cumprod(np.full(1 << 10, _A, np.uint64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _B
    h = (h ^ (h >> np.uint64(27))) * _C
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of so many words.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words is one shingle; one without words, or null, has none.
    """
    raw = np.frombuffer(b" " + (text or "").encode("utf-8", "replace").lower(), np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(raw)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(raw)]])))
    values = np.where(space, np.uint64(0), (raw.astype(np.uint64) + np.uint64(1)) * _POWERS[place % len(_POWERS)])
    if place.max() >= len(_POWERS):  # each further block of a long word has its own odd factor
        block = (place // len(_POWERS)).astype(np.uint64)
        values *= np.where(block > 0, _mix(block) | np.uint64(1), np.uint64(1))
    word = _mix(np.add.reduceat(values, starts))
    n = min(words, len(word))
    h = word[: len(word) - n + 1]
    for k in range(1, n):
        h = h * _A + word[k : len(word) - n + 1 + k]
    return np.unique(_mix(h + np.uint64(n)))


def stretch_keys(values: np.ndarray) -> np.ndarray:
    """Keys of the lists that a set belongs to, from its sorted hashes."""
    s = values[:SKETCH]
    keys = [_stretches(s, STRETCH)]
    if len(values) in (4, 5):  # one shingle more or less leaves only two neighbours
        keys.append(_stretches(s, 2))
    return np.concatenate(keys)


def _stretches(s: np.ndarray, n: int) -> np.ndarray:
    if len(s) < n:
        return np.zeros(0, np.uint64)
    h = s[: len(s) - n + 1]
    for k in range(1, n):
        h = h * _A + s[k : len(s) - n + 1 + k]
    return _mix(h + np.uint64(n))


def range_bits(values: np.ndarray) -> tuple[int, int]:
    """One bit of the smallest value in each of ``BITS`` hash ranges, from sorted hashes, as two integers."""
    ranges = (values >> np.uint64(57)).astype(int)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    bits = np.zeros(BITS, np.uint8)
    bits[ranges[first]] = values[first] & np.uint64(1)
    low, high = np.packbits(bits).view("<i8")
    return int(low), int(high)


def odd_ranges(values: np.ndarray) -> np.ndarray:
    """One bit for each of ``64 * ODD`` hash ranges that holds an odd number of the hashes, as ``ODD`` integers."""
    ranges = (values >> np.uint64(64 - (64 * ODD - 1).bit_length())).astype(int)
    return np.packbits((np.bincount(ranges, minlength=64 * ODD) & 1).astype(np.uint8)).view("<i8")


def estimate(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets estimated from the sketch of their union."""
    union = np.union1d(a[:SKETCH], b[:SKETCH])[:SKETCH]
    shared = np.intersect1d(a[:SKETCH], b[:SKETCH], assume_unique=True)
    return float(np.count_nonzero(shared <= union[-1])) / len(union) if len(union) else 0.0


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, two hashes that name the set, its sketch and a row number."""

    @F.pandas_udf("n_shingles long, set_a long, set_b long, low_bits long, high_bits long, sketch binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        signs = []
        for text in texts:  # whole sets are held one at a time
            s = shingles(text, words)
            sums = np.array([s.sum(dtype=np.uint64), _mix(s).sum(dtype=np.uint64)], np.uint64).view("int64")
            signs.append((len(s), *sums.tolist(), *range_bits(s), s[:SKETCH].tobytes()))
        return pd.DataFrame(signs, columns=["n_shingles", "set_a", "set_b", "low_bits", "high_bits", "sketch"])

    signed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("s"))
    return stored(signed.select("doc_id", "text_hash", "s.*").withColumn("row", F.monotonically_increasing_id()), "near-signatures")


def _postings(nodes: DataFrame) -> DataFrame:
    """Entries ``key``, ``row`` of the inverted lists that hold more than one node."""

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [np.frombuffer(s, np.uint64) for s in frame["sketch"]]
            each = [stretch_keys(s) if n > SKETCH else stretch_keys(s[:n]) for s, n in zip(sets, frame["n_shingles"], strict=True)]
            if each:
                yield pd.DataFrame({"key": np.concatenate(each).view("int64"), "row": np.repeat(frame["row"].to_numpy(), [len(e) for e in each])})

    entries = nodes.where("n_shingles > 3").select("row", "n_shingles", "sketch").mapInPandas(keys, "key long, row long")
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return stored(entries.join(shared, "key"), "near-postings")


def _promising(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose sketches leave room for the threshold."""
    sketches = _of_pairs(nodes.select("row", "sketch"), pairs)

    def sift(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            near = [estimate(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) >= ESTIMATE_FROM for x, y in zip(frame["x"], frame["y"], strict=True)]
            yield frame.loc[near, ["a", "b"]]

    both = pairs.join(sketches.select(F.col("row").alias("a"), F.col("sketch").alias("x")), "a").join(
        sketches.select(F.col("row").alias("b"), F.col("sketch").alias("y")), "b"
    )
    return stored(both.select("a", "b", "x", "y").mapInPandas(sift, "a long, b long"), "near-pairs")


def _full_sets(docs: DataFrame, nodes: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """The whole shingle sets of some nodes, computed from their texts again: ``row``, ``shingles`` and their odd ranges."""
    wanted = stored(nodes.join(rows, "row", "left_semi").select("row", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "near-wanted")
    n_wanted, same_id = wanted.count(), F.col("doc_id").eqNullSafe(F.col("_id"))
    if n_wanted <= FEW_IDS:  # looked up by the hash alone, as a table with one integer for a key takes the least memory
        wanted, same_id = F.broadcast(wanted), F.coalesce(F.col("doc_id") == F.col("_id"), F.col("doc_id").isNull() & F.col("_id").isNull())
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash_of"))
    texts = keyed.join(wanted, (F.col("_hash_of") == F.col("_hash")) & same_id).select("row", "text")
    odd = [f"odd_{i}" for i in range(ODD)]

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), SETS):
                part = frame.iloc[at : at + SETS]
                sets = [shingles(t, words) for t in part["text"]]
                bits = pd.DataFrame([odd_ranges(s) for s in sets], columns=odd)
                yield bits.assign(row=part["row"].to_numpy(), shingles=[s.tobytes() for s in sets])

    sets = stored(texts.mapInPandas(whole, f"row long, shingles binary, {', '.join(f'{c} long' for c in odd)}"), "near-sets")
    return sets if sets.count() == n_wanted else stored(sets.dropDuplicates(["row"]), "near-sets")  # rows may repeat a document


def _of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows that occur in the pairs, so that others need not be shuffled; all rows if the pairs hold too many."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    return rows.join(F.broadcast(wanted), "row", "left_semi") if wanted.count() <= FEW_IDS else rows


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # sets are read where they lie, without a copy of all pairs' sets
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                s, t = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(s, t, assume_unique=True))
                linked.append(100 * both >= percent * (len(s) + len(t) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    sets = _of_pairs(sets.select("row", "shingles"), pairs)
    both = pairs.join(sets.select(F.col("row").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("row").alias("b"), F.col("shingles").alias("y")), "b"
    )
    return stored(both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"), "near-links")


def _signs(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """What tells most pairs apart: a set's size, the bits of its smallest values and its folded odd ranges."""
    # a folded bit tells whether the ranges that share it hold an odd number of values together
    folded = [reduce(Column.bitwiseXOR, [F.col(f"odd_{i}") for i in range(k, ODD, FOLDED)]).alias(f"folded_{k}") for k in range(FOLDED)]
    return stored(nodes.select("row", "n_shingles", "low_bits", "high_bits").join(sets.select("row", *folded), "row"), "near-signs")


def _candidates(entries: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes in one list but not one group, whose sizes and bits leave room for the threshold."""
    x, y = entries.alias("x"), others.alias("y")
    sizes = (100 * F.col("x.n_shingles") >= percent * F.col("y.n_shingles")) & (100 * F.col("y.n_shingles") >= percent * F.col("x.n_shingles"))
    differ = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in ("low_bits", "high_bits"))
    odd = sum(F.bit_count(F.col(f"x.folded_{k}").bitwiseXOR(F.col(f"y.folded_{k}"))) for k in range(FOLDED))
    # as in long lists: so many shingles may differ, and so many ranges after some of them met
    apart, half = (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles")) / (100 + percent), 32 * FOLDED
    most = F.least(apart, half * (1 - F.exp(-apart / half)) + 6 * (half / 2) ** 0.5)
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group")) & sizes & (differ <= MOST_DIFFERENT) & (odd <= most)
    return x.join(y, near).select(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b"))


def _closest(pairs: pd.DataFrame) -> pd.DataFrame:
    """Of the pairs between the same two groups the one with the smallest ``excess``."""
    return pairs.sort_values(["excess", "a", "b"]).drop_duplicates(["low", "high"])


def _long_list_candidates(entries: DataFrame, sets: DataFrame, percent: int, *, closest: bool = False) -> DataFrame:
    """Like :func:`_candidates` for all pairs of long lists, whose length ``n`` stands beside each entry.

    Such lists hold texts that share a common passage and little else, or families of near
    copies. Their sets are told apart by odd ranges, so few pairs are left that don't link.
    A list's nodes are dealt into chunks, and one task compares two chunks at a time.
    With ``closest`` it gives one pair at most for any two groups, the one that differs least.
    """
    odd, half = [f"odd_{i}" for i in range(ODD)], 32 * ODD
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    dealt = entries.drop(*[f"folded_{k}" for k in range(FOLDED)]).join(sets.drop("shingles"), "row").withColumn("chunk", F.pmod(F.xxhash64("row"), chunks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    dealt = dealt.withColumn("first", F.least("chunk", "other")).withColumn("second", F.greatest("chunk", "other")).drop("n", "other")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["chunk"] == block["first"]], block[block["chunk"] == block["second"]]
        right_bits, sizes, found = right[odd].to_numpy(), right["n_shingles"].to_numpy(), []
        for at in range(0, len(left), 64):
            part = left.iloc[at : at + 64]
            own = part["n_shingles"].to_numpy()[:, None]
            # linked sets differ in so many shingles at most, and each of these changes one range
            apart = (100 - percent) * (own + sizes) / (100 + percent)
            # shingles that meet in a range cancel out; the count's standard deviation is below the root of half / 2
            most = np.minimum(apart, half * (1 - np.exp(-apart / half)) + 6 * (half / 2) ** 0.5)
            differ = np.zeros(apart.shape, np.int16)
            for k, bits in enumerate(part[odd].to_numpy().T):
                differ += np.bitwise_count((bits[:, None] ^ right_bits[:, k]).view(np.uint64))
            near = (differ <= most) & (100 * own >= percent * sizes) & (100 * sizes >= percent * own)
            near &= part["group"].to_numpy()[:, None] != right["group"].to_numpy()
            i, j = np.nonzero(near)
            x, y = part.iloc[i], right.iloc[j]
            few = sum(np.bitwise_count((x[c].to_numpy() ^ y[c].to_numpy()).view(np.uint64)).astype(int) for c in ("low_bits", "high_bits")) <= MOST_DIFFERENT
            rows = np.sort(np.stack([x["row"].to_numpy()[few], y["row"].to_numpy()[few]], axis=1), axis=1)
            pairs = pd.DataFrame(rows, columns=["a", "b"])
            if closest:
                groups = np.sort(np.stack([x["group"].to_numpy()[few], y["group"].to_numpy()[few]], axis=1), axis=1)
                pairs = _closest(pairs.assign(low=groups[:, 0], high=groups[:, 1], excess=(differ - most)[i, j][few]))
            found.append(pairs)
        if not found:
            return pd.DataFrame(np.zeros((0, 2), np.int64), columns=["a", "b"])
        pairs = pd.concat(found)
        return (_closest(pairs) if closest else pairs.drop_duplicates())[["a", "b"]]

    return dealt.groupBy("key", "first", "second").applyInPandas(compare, "a long, b long")


def _pairs_to_test(postings: DataFrame, group: DataFrame, signs: DataFrame, sets: DataFrame, percent: int, step: str, seed: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that share a list and not a group: with one leader per list, the closest of two groups, or all."""
    placed = postings.join(group, "row")
    mixed = placed.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b").select("key")
    entries = stored(placed.join(mixed, "key").join(signs, "row"), "near-entries")
    if step == "leaders":  # one per list, another one every round
        leader = F.min_by(F.struct(*entries.columns), F.xxhash64("row", F.lit(seed)))
        return _candidates(entries, entries.groupBy("key").agg(leader.alias("l")).select("l.*"), percent).distinct()
    long_lists = stored(entries.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= LONG_LIST), "near-long")
    pairs = _long_list_candidates(entries.join(long_lists, "key"), sets, percent, closest=step == "closest")
    if step == "all":
        short = entries.join(long_lists, "key", "left_anti")
        pairs = pairs.unionByName(_candidates(short, short, percent))
    return pairs.distinct()


def _regrouped(group: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes with their ``group`` after all links so far."""
    parts = connected_components(links).withColumnRenamed("node", "row")
    return group.select("row").join(parts, "row", "left").select("row", F.coalesce("component", "row").alias("group"))


def near_duplicate_groups(docs: DataFrame, *, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``
    (``doc_id`` is that one). Documents without words, or null, link with nothing.
    ``percent`` must be at least 80. Rows that repeat a document are all returned; null
    ids take part but never name a group that has another id.
    """
    if percent < PERCENT:
        raise ValueError("the lists find pairs from a similarity of 80 percent")
    signatures = _signatures(docs, words)
    classes = stored(signatures.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "near-classes")
    nodes = stored(signatures.join(classes.select(F.col("node").alias("row")), "row", "left_semi"), "near-nodes")
    postings = _postings(nodes)
    group = stored(postings.select("row").distinct().withColumn("group", F.col("row")), "near-groups")
    n_nodes = group.count()
    sets = _full_sets(docs, nodes, group.select("row"), words)
    signs = _signs(nodes, sets)
    links = tested = None
    linked, step = n_nodes, "leaders"
    while True:
        pairs = settled("near-candidates", _pairs_to_test, postings, group, signs, sets, percent, step, linked)
        fresh = pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")
        found = _links(_promising(fresh, nodes), sets, percent)
        linked = found.count()
        if linked:
            links = found if links is None else links.unionByName(found)
            group = settled("near-groups", _regrouped, group, links)
        if step == "all":
            break
        tested = pairs if tested is None else tested.unionByName(pairs)
        if step == "closest":
            step = "all"
        elif linked * WORTHWHILE <= n_nodes:
            step = "closest"
    named = classes.join(group.withColumnRenamed("row", "node"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    names = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "group").select("set_a", "set_b", "component_id")
    found = signatures.join(named, ["set_a", "set_b"], "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    )
    return found.select("doc_id", "text_hash", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, *, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents with one of every near-duplicate group, with all their columns.

    The one with the smallest ``doc_id`` stays. Of rows that repeat it one stays, the first
    by its other columns. Columns may have any names. Documents without words all stay,
    but for repeated rows. Rows that share an id and not a text are told apart by their text.
    """

    def mark() -> DataFrame:
        groups = near_duplicate_groups(docs, words=words, percent=percent)
        rows = groups.groupBy("doc_id", "text_hash").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n"))
        return rows.where("not kept or n > 1")

    marked = settled("near-marked", mark)
    found = matched(docs, marked)
    once = found.where("found is null").select("doc")
    if not marked.where("kept").isEmpty():
        repeated = found.where("found.kept").groupBy("doc.doc_id", "text_hash").agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
        once = once.unionByName(repeated.select("doc"))
    return once.select("doc.*")


def run_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by the similarity of their pairs of neighbouring words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=2).drop("text_hash")
