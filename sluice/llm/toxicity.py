"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelled insult shares most
of its vectors with the spelling seen in training. A passage of consecutive
words is the average of its words, and a linear softmax over that average gives
the chance that the passage is toxic. Embeddings and softmax are trained
together in numpy. A document is as toxic as its most toxic passage, so one
insult counts the same in a note and in a long article.

Because the softmax is linear, a trained model collapses to one weight per
n-gram bucket. That table has a fixed size, whatever the corpus, and is all
that the scoring tasks need.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import tee

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import fold_of, read_table

#: Hash buckets of the n-gram embeddings.
BUCKETS = 1 << 18
#: Lengths in bytes of the n-grams of a word with a boundary mark on either side.
NGRAMS = (4, 5, 6)
#: Words in a passage.
PASSAGE = 5
#: Labelled documents to train on; more labels are sampled down to this many.
TRAIN_DOCS = 5000
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7
#: Characters handled at a time, which bounds a task's memory for any text length.
CHUNK = 1 << 20
#: Words or passages that training works on at a time.
BLOCK = 1 << 15

#: Added to an n-gram's share of the training text, so that a rare one learns slowly.
RARE = 0.1
#: What the one passage of a toxic document counts, beside the many that a clean document teaches with.
TOXIC_WEIGHT = 4.0

_MULTIPLIER = np.uint32(0x9E3779B1)
_EDGE = 32
_TABLE = np.zeros(256, np.uint8)
for _b in range(256):
    _c = chr(_b)
    _TABLE[_b] = _b if _b >= 128 or (_c.isascii() and _c.isalnum()) else _EDGE
#: A word of a lower-cased text, as the table above tells it: all but ASCII marks and lone surrogates.
_WORDS = re.compile("[0-9a-z\x80-\ud7ff\ue000-\U0010ffff]+")


def ngram_buckets(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Bucket and word number of every n-gram of a text, and the number of words."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    b = _TABLE[raw]
    edge = b == _EDGE
    starts = edge[:-1] & ~edge[1:]
    word = np.cumsum(np.concatenate([[False], starts]))
    edges = np.concatenate([[0], np.cumsum(edge)])
    buckets, words = [], []
    h = b.astype(np.uint32)
    rolled = h
    for n in range(2, max(NGRAMS) + 1):
        if len(h) < n:
            break
        rolled = rolled[:-1] * _MULTIPLIER + h[n - 1 :]
        if n in NGRAMS:
            inner = edges[n - 1 : len(h)] - edges[1 : len(h) - n + 2]
            at = np.flatnonzero(inner == 0)
            mixed = rolled[at] * _MULTIPLIER
            buckets.append(((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int32))
            words.append(word[at + 1] - 1)
    if not buckets:
        return np.zeros(0, np.int32), np.zeros(0, np.int64), int(starts.sum())
    return np.concatenate(buckets), np.concatenate(words), int(starts.sum())


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces that end between words."""
    at = 0
    while len(text) - at > CHUNK:
        cut = text.rfind(" ", at, at + CHUNK)
        cut = cut if cut > at else at + CHUNK
        yield text[at:cut]
        at = cut
    yield text[at:]


@dataclass
class ToxicityModel:
    """One weight per n-gram bucket and a bias, in log odds."""

    weights: np.ndarray
    bias: float

    def passages(self, text: str) -> np.ndarray:
        """Log odds of every passage of a text."""
        buckets, words, n = ngram_buckets(text)
        if n == 0:
            return np.full(1, self.bias)
        sums = np.bincount(words, self.weights[buckets], n)
        counts = np.bincount(words, minlength=n)
        per_word = sums / np.maximum(counts, 1)
        at = np.arange(0, n, PASSAGE)
        return np.add.reduceat(per_word, at) / np.minimum(PASSAGE, n - at) + self.bias

    def score(self, text: str | None) -> float:
        """Chance that the text's most toxic passage is toxic; an empty text gets the base rate."""
        best = max(float(self.passages(p).max()) for p in _pieces(text or ""))
        return 1.0 / (1.0 + float(np.exp(-best)))


def train(texts: Iterable[str | None], toxic: Iterable[int], *, dim: int = 8, epochs: int = 80, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax on labelled texts.

    A label belongs to a document, not to a passage. The first half of the epochs
    gives every passage its document's label; after that a toxic document teaches
    with its most toxic passage only, a clean one with all. Without texts, or with
    one class only, the model returns the (smoothed) base rate.

    Texts are read once and held as word numbers, n-grams once per distinct word. Passages
    and n-grams are worked through in blocks, so memory follows the number of words.
    """
    vocabulary: dict[str, int] = {}
    passages, labels, starts = [], [], []  # word numbers, -1 where a text's last passage is short
    total = 0
    for text, label in zip(texts, toxic, strict=True):
        fresh = True
        for piece in _pieces(text or ""):
            found = [vocabulary.setdefault(w, len(vocabulary)) for w in _WORDS.findall(piece.lower())]
            if not found:
                continue
            if fresh:
                starts.append(total)
                fresh = False
            passages.append(np.array(found + [-1] * (-len(found) % PASSAGE), np.int32).reshape(-1, PASSAGE))
            labels.append(np.full(len(passages[-1]), float(label), np.float32))
            total += len(passages[-1])
    y = np.concatenate(labels) if labels else np.zeros(0, np.float32)
    base = (y.sum() + 0.5) / (len(y) + 1.0)
    bias = float(np.log(base / (1 - base)))
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(BUCKETS), bias)
    numbers, first = np.concatenate(passages), np.array(starts)
    size = (numbers >= 0).sum(axis=1)
    del passages, labels
    words = list(vocabulary)
    n_words = len(words)
    del vocabulary
    ngrams, per_word_ngrams, frequent = [], np.ones(n_words + 1), np.zeros(BUCKETS, np.int64)
    for at in range(0, n_words, BLOCK):  # a word's number within its block fits 16 bits
        bucket, word, n = ngram_buckets(" ".join(words[at : at + BLOCK]))
        ngrams.append((at, bucket, word.astype(np.uint16)))
        per_word_ngrams[at : at + n] = np.maximum(np.bincount(word, minlength=n), 1)
        frequent += np.bincount(bucket, minlength=BUCKETS)
    del words
    used = np.flatnonzero(frequent)
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    ngrams = [(at, place[bucket], word) for at, bucket, word in ngrams]
    blocks = [slice(at, at + BLOCK) for at in range(0, total, BLOCK)]

    def per_passage(per_ngram: np.ndarray) -> np.ndarray:
        """The mean over a passage's words of the mean over their n-grams."""
        per_word = np.zeros(n_words + 1)  # the last one stands for missing words
        for at, bucket, word in ngrams:
            sums = np.bincount(word, per_ngram[bucket])
            per_word[at : at + len(sums)] = sums
        per_word /= per_word_ngrams
        return np.concatenate([per_word[numbers[b]].sum(axis=1) for b in blocks]) / size

    def per_ngram(values: np.ndarray) -> np.ndarray:
        """What the passages' values add up to at each n-gram."""
        per_word, out = np.zeros(n_words + 1), np.zeros(len(used))
        for b in blocks:
            per_word += np.bincount(numbers[b].ravel() % (n_words + 1), np.repeat(values[b] / size[b], PASSAGE), n_words + 1)
        per_word /= per_word_ngrams
        for at, bucket, word in ngrams:
            out += np.bincount(bucket, per_word[at:][word], len(used))
        return out

    rng = np.random.default_rng(seed)
    e = np.zeros((len(used), dim))
    u = rng.normal(0, 1, (2, dim))
    b = np.array([0.0, bias])
    # A step divided by the n-gram's total share can't overshoot; the constant slows rare n-grams.
    damped = per_ngram(np.ones(total)) / 4 + RARE
    velocity = np.zeros_like(e)
    weight = np.ones(total)
    lengths = np.diff(np.append(first, total))
    for epoch in range(epochs):
        direction = u[1] - u[0]  # with two classes only the difference of the softmax rows acts
        logit = per_passage(e @ direction) + b[1] - b[0]
        if epoch >= epochs // 2:
            best = logit == np.repeat(np.maximum.reduceat(logit, first), lengths)
            weight = np.where(y == 0, 1.0, best * TOXIC_WEIGHT)
        error = weight * (1.0 / (1.0 + np.exp(-np.clip(logit, -50, 50))) - y)
        pull = per_ngram(error)
        velocity *= 0.8
        velocity -= np.outer(pull / damped, direction / (direction @ direction))
        step = pull @ e / (total * (1.0 + np.abs(e).max() ** 2))
        e += velocity
        u += np.outer([1.0, -1.0], step)
        b += np.array([1.0, -1.0]) * error.sum() / weight.sum()
    weights = np.zeros(BUCKETS)
    weights[used] = e @ (u[1] - u[0])
    return ToxicityModel(weights, float(b[1] - b[0]))


def train_on_labels(docs: DataFrame, labels: DataFrame, *, max_docs: int = TRAIN_DOCS) -> ToxicityModel:
    """Train on the labelled documents outside the held-out fold.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either
    are skipped and a document labelled twice counts as toxic if either label does.
    At most ``max_docs`` documents are used, chosen by a hash of their id.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_docs)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    rows = rows.select("id", "text", "label").distinct().orderBy("id", "text")
    texts, toxic = tee(rows.toLocalIterator())  # one part at a time, so the texts are never held together
    return train((r["text"] for r in texts), (r["label"] for r in toxic))


def held_out(doc_id):
    """True for the third of the documents whose labels are kept for measuring."""
    return fold_of(doc_id, 3) == 1


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add each document's toxicity, from 0 to 1, read from its whole ``text``.

    Null and empty texts get the model's base rate. All other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        local = ToxicityModel(*shared.value)
        return pd.Series([local.score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, score(F.col("text")))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return with_toxicity(docs, model, "score").select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
