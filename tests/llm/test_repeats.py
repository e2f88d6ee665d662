"""Repeated lines, periodic runs and hard negatives against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from sluice.llm.hard_negatives import hard_negatives
from sluice.llm.periodic_runs import strongest_run, with_periodic_runs
from sluice.llm.repeated_lines import without_repeated_lines

#: Names that the operators use inside, and some that they add.
CLASHES = ["lines", "line", "of", "doc", "changed", "short", "found", "first_doc", "n", "segment", "best"]


def with_clashes(df):
    return df.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHES])


def key_of(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def shortened(texts, min_docs, keep_first=False):
    """The plain way: count every line's documents, then drop."""
    docs = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            if key_of(line):
                docs[key_of(line)].add(i)
    out = []
    for i, t in texts:
        kept, seen = [], set()
        for line in (t or "").split("\n"):
            k = key_of(line)
            mine = keep_first and k not in seen and None not in docs[k] and min(docs[k], default=i) == i
            seen.add(k)
            if len(docs[k]) < min_docs or mine:
                kept.append(line)
        out.append((i, None if t is None else "\n".join(kept), len((t or "").split("\n")), len((t or "").split("\n")) - len(kept)))
    return sorted(out, key=str)


def test_shared_lines_go_from_every_document(spark):
    rng = random.Random(3)
    pool = ["Menu", " menu\t", "All rights reserved.", "É", "é", "", " ", "x" * 70_000, *[f"line {i}" for i in range(60)]]
    texts = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 9)))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, "\n\n"), (5, texts[5][1]), (5, "menu\nline 1")]
    docs = with_clashes(spark.createDataFrame(texts, "doc_id long, text string").repartition(7))
    for n, first in ((10, False), (25, False), (2, True)):
        got = without_repeated_lines(docs, min_docs=n, keep_first=first)
        assert got.columns == ["doc_id", "text", *CLASHES, "n_lines", "n_dropped"]
        assert sorted([tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()], key=str) == shortened(texts, n, first)
        assert got.where("line <> 'own line' or first_doc <> 'own first_doc'").isEmpty()


def test_documents_without_an_id_count_as_one(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (1, "b")], "doc_id long, text string")
    assert sorted(r["text"] for r in without_repeated_lines(docs, min_docs=2).collect()) == ["", "a", "a"]
    assert without_repeated_lines(docs.limit(0)).isEmpty()


def runs_by_trying_all(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_all_periods(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "no no no no no no no", "x y " * 9, "word " * 30_000, "b" * 50_000]
    for _ in range(300):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(3)):
            at, p = rng.randrange(len(words) + 1), rng.randrange(1, 9)
            for i in range(at + p, min(len(words), at + p * 6)):
                words[i] = words[i - p]
        texts.append(" ".join(words))
    docs = with_clashes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = with_periodic_runs(docs).withColumn("strongest", strongest_run(F.col("runs")))
    assert got.columns == ["doc_id", "text", *CLASHES, "runs", "collapsed_text", "strongest"]
    for r in got.collect():
        words = (r["text"] or "").encode().split()
        if len(words) < 1000:
            want = runs_by_trying_all(words)
        else:
            want = [(0, len(words), 1)]
        assert [tuple(x) for x in r["runs"]] == want
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert r["collapsed_text"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        best = sorted(want, key=lambda x: (-x[1] / x[2], x[0], x[2]))
        assert r["strongest"] == (best[0] if best else None)
    assert with_periodic_runs(docs.limit(0)).isEmpty()


def negatives_by_sorting(rows, is_anchor):
    out = set()
    for a, la, va in rows:
        if not is_anchor(a):
            continue
        scored = [(-int(va @ v), i, k) for i, k, v in rows if len(v) == len(va)]
        for s, p in sorted((s, i) for s, i, k in scored if k == la and i != a)[:5]:
            window = sorted((t, i) for t, i, k in scored if k != la and 80 * -s <= 100 * -t <= 100 * -s)
            out |= {(a, p, rank + 1, i, -s, -t) for rank, (t, i) in enumerate(window[:5])}
    return out


def test_hard_negatives_equal_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.hard_negatives.BLOCK", 150)
    monkeypatch.setattr("sluice.llm.hard_negatives.TREE", 20)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(9, 6)) * 40
    for scale in (1, 10**7):  # scores beyond the whole numbers that floats can hold
        rows = [(i, int(rng.integers(4)), np.floor(base[i % 9] + rng.normal(size=6) * 6).astype("int64") * scale + i % 3) for i in range(500)]
        rows += [(500 + i, 1, rows[7][2]) for i in range(5)] + [(510, 2, np.zeros(6, "int64")), (520, 1, np.array([3, 4])), (521, 2, np.array([3, 4])), (522, 1, np.array([5, 5]))]
        odd = [(900, None, [1] * 6), (None, 1, [1] * 6), (901, 1, None), (902, 1, []), (903, 1, [1, None, 1, 1, 1, 1]), (904, 1, [2**62] * 6)]
        table = [(i, k, v.tolist()) for i, k, v in rows]
        df = with_clashes(spark.createDataFrame(table + table[:9] + odd, "vec_id long, label int, vector array<long>"))
        want = negatives_by_sorting(rows, lambda i: i % 20 == 0)
        got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 20 == 0).collect()]
        assert len(want) > 100 and len(got) == len(set(got)) and set(got) == want
    assert hard_negatives(df.limit(0), F.lit(True)).isEmpty()
