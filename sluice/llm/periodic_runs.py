"""Find and collapse stretches of text that repeat themselves, such as looping phrases.

A run is a stretch of words with a period: words that far apart are the same. Runs are
found by recompression. Blocks of one symbol and pairs of neighbouring symbols are
replaced by new symbols, round after round, until every text is a single symbol. The levels form a
grammar in which equal stretches have equal symbols but for their ends. How far two
places of a text agree is read from it in a number of steps that grows with the
logarithm of the text's length.

A run of period p holds at least four periods, so a grid of places one and a half periods
apart hits its first half. From every place of a grid whose next three words recur one
period later, the grammar tells how far the period reaches on either side. The grids of
all periods have about 2 n log(n) / 3 places together. Texts without such a place have no
run and need no grammar.

Texts are handled in slices of many texts, so numpy works on long arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Periods that a run must span, and its least length in words.
PERIODS, SHORTEST = 4, 6
#: Words handled together; a longer text is a slice of its own. Grid places looked at together.
SLICE, PLACES = 200_000, 1 << 21
#: Words that recur from the first grid place of any run on.
AHEAD = 3

RUN_FIELDS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _number(keys: np.ndarray) -> np.ndarray:
    """Small numbers from 0 that are equal where the keys are."""
    return pd.factorize(keys)[0].astype("int64")


class Grammar:
    """Levels of a sequence under recompression, in arrays that hold all levels one after another.

    Negative symbols separate texts: each occurs once and is never merged.
    """

    def __init__(self, symbols: np.ndarray):
        levels, sizes = [symbols], [np.ones(len(symbols), "int64")]
        parents = []  # per level: the place in the next level of every symbol's parent
        while True:
            s = levels[-1]
            inner = (s[:-1] >= 0) & (s[1:] >= 0)
            if not inner.any():
                break
            heads = np.concatenate([[True], s[1:] != s[:-1]])
            counts = np.diff(np.append(np.flatnonzero(heads), len(s)))
            single = np.zeros(len(s), bool)
            single[heads] = counts == 1
            inner &= single[:-1] & single[1:]
            side = ((s * 0x9E3779B1 + len(parents) * 0x85EBCA77) >> 13) & 1 == 1
            up, down = inner & side[:-1] & ~side[1:], inner & ~side[:-1] & side[1:]
            pairs = up if np.count_nonzero(up) >= np.count_nonzero(down) else down
            more = np.zeros(len(s), "int64")  # a pair's second symbol, or how long a block is
            more[heads] = -counts
            more[:-1][pairs] = s[1:][pairs]
            heads[1:] &= ~pairs
            more = more[heads]
            keys = s[heads] * (more.max() - more.min() + 1) + more - more.min()
            parent = np.cumsum(heads) - 1
            named = _number(keys)
            fixed = s[heads] < 0
            named[fixed] = s[heads][fixed]
            sizes.append(np.add.reduceat(sizes[-1], np.flatnonzero(heads)))
            levels.append(named)
            parents.append(parent)
        self._link(levels, sizes, parents)

    def _link(self, levels: list, sizes: list, parents: list) -> None:
        offsets = np.cumsum([0, *map(len, levels)])
        self.symbol, self.size, self.ground = np.concatenate(levels), np.concatenate(sizes), len(levels[0])
        total = offsets[-1]
        self.up = {d: np.full(total, -1) for d in (1, -1)}
        self.down = {d: np.full(total, -1) for d in (1, -1)}
        self.same = {d: np.ones(total, "int64") for d in (1, -1)}
        for k, s in enumerate(levels):
            at = np.arange(len(s))
            heads = np.concatenate([[True], s[1:] != s[:-1]])
            block = np.cumsum(heads) - 1
            first = np.flatnonzero(heads)
            last = np.append(first[1:], len(s)) - 1
            self.same[1][offsets[k] : offsets[k + 1]] = last[block] - at + 1
            self.same[-1][offsets[k] : offsets[k + 1]] = at - first[block] + 1
            if k == len(parents):
                break
            heads = np.concatenate([[True], parents[k][1:] != parents[k][:-1]])
            for d, edge in ((1, np.flatnonzero(heads)), (-1, np.append(np.flatnonzero(heads)[1:], len(s)) - 1)):
                self.up[d][offsets[k] + edge] = offsets[k + 1] + np.arange(len(edge))
                self.down[d][offsets[k + 1] : offsets[k + 2]] = offsets[k] + edge

    def agree(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are the same, forwards (1) or backwards (-1)."""
        found = np.zeros(len(a), "int64")
        who, a, b = np.arange(len(a)), a.copy(), b.copy()
        symbol, up, down, same = self.symbol, self.up[way], self.down[way], self.same[way]
        while len(who):
            equal = symbol[a] == symbol[b]
            done = ~equal & (a < self.ground)
            pa, pb = up[a], up[b]
            rise = equal & (pa >= 0) & (pb >= 0) & (symbol[pa] == symbol[pb])
            step = equal & ~rise
            n = np.where(step, np.minimum(same[a], same[b]), 0)
            found[who] += n * self.size[a]
            a, b = np.where(rise, pa, np.where(step, a + way * n, down[a])), np.where(rise, pb, np.where(step, b + way * n, down[b]))
            left = ~done
            who, a, b = who[left], a[left], b[left]
        return found


def _grids(sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at: for each text and period a grid that every run hits."""
    most = sizes // PERIODS
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    span = np.maximum(SHORTEST, PERIODS * period) - period
    fits = span + period <= sizes[text]
    text, period, span = text[fits], period[fits], span[fits]
    span = (span + 1) // 2
    counts = -(-(sizes[text] - period) // span)
    ends = np.cumsum(counts)
    at = 0
    while at < len(counts):
        before = ends[at] - counts[at]
        to = max(at + 1, int(np.searchsorted(ends, before + PLACES)))
        n = counts[at:to]
        step = np.arange(n.sum()) - np.repeat(ends[at:to] - n - before, n)
        yield np.repeat(starts[text[at:to]], n) + step * np.repeat(span[at:to], n), np.repeat(period[at:to], n)
        at = to


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given as word numbers: rows of start, length and smallest period, in that order."""
    sizes = np.array([len(t) for t in texts], "int64")
    starts = np.cumsum(sizes + 1) - sizes
    symbols = np.full(sizes.sum() + len(texts) + 1 + AHEAD, -1, "int64")
    for start, text in zip(starts, texts, strict=True):
        symbols[start : start + len(text)] = text
    gaps = symbols < 0
    symbols[gaps] = -1 - np.arange(np.count_nonzero(gaps))
    hits = [np.zeros((0, 2), "int64")]
    for place, period in _grids(sizes, starts):
        for k in range(AHEAD):
            near = symbols[place + k] == symbols[place + period + k]
            place, period = place[near], period[near]
        hits.append(np.stack([place, period], axis=1))
    place, period = np.concatenate(hits).T
    if not len(place):
        return [np.zeros((0, 3), "int64") for _ in texts]
    used = np.zeros(len(texts), bool)
    used[np.searchsorted(starts, place, side="right") - 1] = True
    kept = np.concatenate([[True], np.repeat(used, sizes + 1), np.zeros(AHEAD, bool)])
    moved = np.cumsum(kept) - 1
    grammar, at = Grammar(symbols[kept]), moved[place]
    behind = grammar.agree(at - 1, at + period - 1, -1)
    length = grammar.agree(at, at + period, 1) + behind + period
    long = length >= np.maximum(SHORTEST, PERIODS * period)
    found = np.stack([place - behind, length, period], axis=1)[long]
    runs = np.unique(found, axis=0)
    # One stretch is found once for every multiple of its smallest period, which comes first.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [s, 0, 0] for a, b, s in zip(cuts, np.append(cuts[1:], len(runs)), starts, strict=True)]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words outside of repeats, joined by blanks; the first period of a run stays."""
    if len(runs):
        edges = np.zeros(len(words) + 1, "int64")
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "replace")


def with_periodic_runs(docs: DataFrame, runs: str = "runs", collapsed: str = "collapsed_text") -> DataFrame:
    """Add each whole text's runs, and the text without their repeats.

    Words are split at ASCII white space and numbered from 0. ``runs`` is an array of
    ``start``, ``length`` and smallest ``period``, sorted by start, then period; each run is
    as long as its period reaches and spans at least four periods and six words.
    ``collapsed`` holds the words that no run repeats, joined by one blank. Null, empty and
    blank texts have no runs and an empty collapsed text. Columns of these two names are
    replaced; all others pass through, as do repeated rows.
    """

    @F.pandas_udf(f"runs {RUN_FIELDS}, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for a, b in _slices_of(texts):
            words = [(t or "").encode("utf-8", "replace").split() for t in texts.iloc[a:b]]
            flat = np.empty(sum(map(len, words)), object)
            flat[:] = [w for ws in words for w in ws]
            numbers = np.split(_number(flat), np.cumsum([len(w) for w in words])[:-1])
            for w, r in zip(words, runs_of(numbers), strict=True):
                out.append(([{"start": s, "length": n, "period": p} for s, n, p in r.tolist()], _collapsed(w, r)))
        return pd.DataFrame(out, columns=["runs", "collapsed"])

    others = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in (runs.lower(), collapsed.lower())]
    found = docs.select(F.struct("*").alias("doc"), find("text").alias("found"))
    return found.select(*others, F.col("found.runs").alias(runs), F.col("found.collapsed").alias(collapsed))


def _slices_of(texts: pd.Series) -> Iterator[tuple[int, int]]:
    """Stretches of texts that hold about ``SLICE`` words together, taking six characters for a word."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "") // 6
        if held and held + size > SLICE:
            yield first, i
            first, held = i, 0
        held += size
    if len(texts):
        yield first, len(texts)


def strongest_run(runs: Column) -> Column:
    """The run that holds its period most often; of equals the one that comes first. Null if there is none."""
    first = F.try_element_at(runs, F.lit(1))
    return F.aggregate(runs, first, lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
