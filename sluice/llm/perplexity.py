"""Text quality from the perplexity of a character n-gram model.

The model is interpolated modified Kneser-Ney over characters, trained on texts
that a caller trusts. Text unlike them, such as word lists, markup or symbol
noise, has a high perplexity. What counts as high differs by language, so limits
come from quantiles of each language's trusted texts that the model did not see.

All counts are kept as sharded tables keyed by n-gram. Every n-gram that occurs
in the corpus gets its log probability by joins with those tables. Documents are
dealt into blocks; a block asks for the n-grams it holds, each once, and gets
their log probabilities back. So no task needs the whole model, and what is
shuffled follows the distinct n-grams of the blocks rather than their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import fold_of, matched, read_table, settled, stored

#: Characters in the longest n-gram.
ORDER = 4
#: Marks before and after a text.
START, END = "\x02", "\x03"
#: Characters whose perplexity is taken as typical, which steadies short texts.
PRIOR_CHARS = 200
#: A text is rejected above the upper quartile plus this many interquartile ranges.
FENCE = 6.0
#: One fold in so many of the trusted texts sets the limits instead of training the model.
HOLD_OUT = 5
#: N-grams that a task counts before it passes them on.
MOST_HELD = 500_000
#: Most characters, on average, of the texts that a task scores together.
BLOCK_CHARS = 1 << 25
#: Trusted texts a language needs for limits of its own; others use those of all languages.
ENOUGH = 30
#: Most ids sent to every executor; more are joined by a shuffle.
FEW_IDS = 2_000_000
#: Characters handled at a time, which bounds a task's memory for any text length.
CHUNK = 1 << 20


def _grams(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct n-grams of runs of texts: strings, the gram at each position, and each text's first position.

    A text longer than a run is cut with ``ORDER - 1`` characters of overlap and reported as further
    texts under an equal start, so every position is reported once.
    """
    run, size = [], 0
    for i, text in enumerate(texts):
        padded = START * (ORDER - 1) + (text or "") + END
        for at in range(0, len(padded) - ORDER + 1, CHUNK):
            piece = padded[at : at + CHUNK + ORDER - 1]
            run.append((i, piece))
            size += len(piece)
            if size >= CHUNK:
                yield _distinct(run)
                run, size = [], 0
    if run:
        yield _distinct(run)


def _distinct(run: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(p for _, p in run).encode("utf-32-le", "surrogatepass"), "<u4")
    h = codes.astype(np.uint64)
    mixed = h[: len(h) - ORDER + 1].copy()
    for k in range(1, ORDER):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - ORDER + 1 + k]
    lengths = np.array([len(p) for _, p in run])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    inside = np.ones(len(codes), bool)
    for back in range(1, ORDER):  # grams that would reach into the next piece
        inside[starts + lengths - back] = False
    at = np.flatnonzero(inside[: len(mixed)])
    place, _ = pd.factorize(mixed[at])
    first = np.zeros(place.max() + 1, np.int64)
    first[place[::-1]] = at[::-1]
    letters = np.lib.stride_tricks.sliding_window_view(codes, ORDER)[first]
    strings = np.ascontiguousarray(letters).view(f"<U{ORDER}").ravel()
    owner = np.repeat(np.array([i for i, _ in run]), lengths - ORDER + 1)
    return strings, place, owner


def _gram_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregated counts of the n-grams of a task's texts."""
    held: dict[str, int] = {}
    for frame in frames:
        for strings, place, _ in _grams(frame["text"]):
            for gram, n in zip(strings.tolist(), np.bincount(place, minlength=len(strings)).tolist(), strict=True):
                held[gram] = held.get(gram, 0) + n
            if len(held) > MOST_HELD:
                yield from _as_rows(held)
                held = {}
    yield from _as_rows(held)


def _as_rows(counts: dict[str, int]) -> Iterator[pd.DataFrame]:
    grams = list(counts)
    for at in range(0, len(grams), 50_000):
        part = grams[at : at + 50_000]
        yield pd.DataFrame({"gram": part, "n": [counts[g] for g in part]})


def count_grams(docs: DataFrame) -> DataFrame:
    """Every character n-gram of the texts with its number of occurrences: ``gram``, ``n``."""
    return docs.select("text").mapInPandas(_gram_counts, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Tables of an interpolated modified Kneser-Ney model, one pair per n-gram length.

    ``seen[k]`` holds ``gram`` and its probability ``p``; ``contexts[k]`` holds the
    characters before the last, ``context``, with ``gamma``, the share left to
    shorter n-grams.
    """

    def __init__(self, trusted: DataFrame):
        counts = {ORDER: stored(count_grams(trusted).select("gram", F.col("n").alias("a")), "lm-counts")}
        for k in range(ORDER - 1, 0, -1):  # shorter n-grams count the characters seen before them
            shorter = counts[k + 1].groupBy(F.substring("gram", 2, k).alias("gram")).agg(F.count("*").alias("a"))
            counts[k] = stored(shorter, "lm-counts")
        letters = counts[1].count() + 1
        self.seen: dict[int, DataFrame] = {}
        self.contexts: dict[int, DataFrame] = {}
        self.unseen_letter = 1.0 / letters
        for k in range(1, ORDER + 1):
            d = _discounts(counts[k])
            off = F.when(F.col("a") == 1, d[0]).when(F.col("a") == 2, d[1]).otherwise(d[2])
            context = F.substring("gram", 1, k - 1)
            rows = counts[k].withColumn("context", context).withColumn("off", off)
            totals = stored(rows.groupBy("context").agg(F.sum("a").alias("all"), (F.sum("off") / F.sum("a")).alias("gamma")), "lm-contexts")
            self.contexts[k] = totals.select("context", "gamma")
            rows = rows.join(totals, "context").withColumn("shorter", F.substring("gram", 2, k - 1))
            if k == 1:
                rows = rows.withColumn("q", F.lit(self.unseen_letter))
                first = totals.first()
                self.unseen_letter *= first["gamma"] if first else 1.0
            else:
                rows = rows.join(self.seen[k - 1].select(F.col("gram").alias("shorter"), F.col("p").alias("q")), "shorter")
            p = (F.col("a") - F.col("off")) / F.col("all") + F.col("gamma") * F.col("q")
            self.seen[k] = stored(rows.select("gram", p.alias("p")), "lm-seen")

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """Log probability of the last character of every ``gram`` after those before it."""
        found = grams.select("gram")
        p: Column = F.lit(self.unseen_letter)
        for k in range(1, ORDER + 1):
            tail = F.substring("gram", ORDER - k + 1, k)
            seen = self.seen[k].select(F.col("gram").alias("_tail"), F.col("p").alias(f"p{k}"))
            found = found.withColumn("_tail", tail).join(seen, "_tail", "left").drop("_tail")
            if k > 1:
                contexts = self.contexts[k].select(F.col("context").alias("_context"), F.col("gamma").alias(f"g{k}"))
                found = found.withColumn("_context", F.substring("gram", ORDER - k + 1, k - 1)).join(contexts, "_context", "left").drop("_context")
                p = F.coalesce(F.col(f"p{k}"), F.coalesce(F.col(f"g{k}"), F.lit(1.0)) * p)
            else:
                p = F.coalesce(F.col("p1"), p)
        return found.select("gram", F.ln(p).cast("float").alias("log_p"))


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """The three discounts of modified Kneser-Ney, from how many n-grams occur one to four times."""
    n = counts.agg(*[F.count(F.when(F.col("a") == i, 1)) for i in range(1, 5)]).first()
    if not all(n):
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i) for i in (1, 2, 3))


def with_log_loss(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``lang``, ``n_chars`` and ``log_loss``, the sum over the text.

    Null and empty texts are scored as an immediate end.
    """
    spark = docs.sparkSession
    occurring = docs.select("text").mapInPandas(_gram_counts, "gram string, n long").select("gram").distinct()
    known = stored(model.log_probabilities(occurring), "lm-log-p")
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-letters // BLOCK_CHARS))
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block"), F.col("doc_id").cast("string"), "lang", F.xxhash64("text").alias("text_hash"), "text"
    ).repartition(blocks, "block")

    def wanted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, set[str]] = {}
        for frame in frames:
            for block, texts in frame.groupby("block")["text"]:
                for strings, _, _ in _grams(texts):
                    held.setdefault(block, set()).update(strings.tolist())
        for block, grams in held.items():
            yield pd.DataFrame({"block": block, "gram": list(grams)})

    def score(texts: pd.DataFrame, grams: pd.DataFrame) -> pd.DataFrame:
        log_p = dict(zip(grams["gram"], grams["log_p"], strict=True))
        loss = np.zeros(len(texts))
        for strings, place, owner in _grams(texts["text"]):
            each = np.array([log_p[g] for g in strings.tolist()])
            loss -= np.bincount(owner, each[place], len(texts))
        n = texts["text"].str.len().fillna(0).astype("int64")
        return texts[["doc_id", "text_hash", "lang"]].assign(n_chars=n, log_loss=loss)

    asked = dealt.mapInPandas(wanted, "block long, gram string")
    answers = asked.join(known, "gram")
    return (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(score, "doc_id string, text_hash long, lang string, n_chars long, log_loss double")
        .withColumn("doc_id", F.col("doc_id").cast("long"))  # as text on the way, since pandas turns integers with nulls to floats
    )


def judge(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Perplexity of every document and whether its language's limit accepts it.

    ``trusted_ids`` names by ``doc_id`` the documents whose text is trusted. One
    fold of them sets the limits, the others train the model. Returns ``doc_id``,
    ``text_hash``, ``lang``, ``perplexity``, ``max_perplexity`` and ``accepted``, one row
    per input row. Without trusted texts every document is accepted.
    """
    trusted_ids = trusted_ids.where("doc_id is not null").select("doc_id").distinct()
    fit = trusted_ids.where(fold_of(F.col("doc_id"), HOLD_OUT) != 0)
    if fit.count() <= FEW_IDS:
        fit = F.broadcast(fit)

    def score() -> DataFrame:
        return with_log_loss(docs, KneserNey(docs.select("doc_id", "text").join(fit, "doc_id", "left_semi")))

    scored = settled("lm-scores", score)
    held = scored.join(trusted_ids.where(fold_of(F.col("doc_id"), HOLD_OUT) == 0), "doc_id", "left_semi")
    typical = (held.agg(F.sum("log_loss") / F.sum(F.col("n_chars") + 1)).first() or [None])[0] or 0.0
    steady = (F.col("log_loss") + PRIOR_CHARS * typical) / (F.col("n_chars") + 1 + PRIOR_CHARS)
    quartiles = F.percentile_approx(steady, [0.25, 0.75], 10_000)
    limit = F.col("q")[1] + FENCE * (F.col("q")[1] - F.col("q")[0])
    by_lang = held.groupBy(F.col("lang").alias("of")).agg(quartiles.alias("q"), F.count("*").alias("n")).where(F.col("n") >= ENOUGH)
    overall = held.agg(quartiles.alias("q")).select(limit).first()[0]
    return (
        scored.join(by_lang.select("of", limit.alias("own")), scored.lang.eqNullSafe(F.col("of")), "left")
        .withColumn("limit", F.coalesce("own", F.lit(overall).cast("double")))
        .select(
            "doc_id",
            "text_hash",
            "lang",
            F.exp(steady).alias("perplexity"),
            F.exp("limit").alias("max_perplexity"),
            F.coalesce(steady <= F.col("limit"), F.lit(True)).alias("accepted"),
        )
    )


def trusted_by_label(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good text."""
    return labels.where("quality = 1").select("doc_id")


def accepted_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The documents that the quality limits accept, with all their columns.

    Columns may have any names. Repeated rows stay or go together. Null and empty texts
    are judged as an immediate end, and without trusted texts all documents stay.
    """
    rejected = judge(docs, trusted_ids).where("not accepted").select("doc_id", "text_hash", "accepted").distinct()
    return matched(docs, rejected).where("found is null").select("doc.*")


def run_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document, judged by the quantiles of its language."""
    labels = read_table(spark, tables_dir, "labels")
    return judge(read_table(spark, tables_dir, "documents"), trusted_by_label(labels)).drop("text_hash")
