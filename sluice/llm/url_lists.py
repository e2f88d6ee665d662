"""Filter captured URLs by block lists as they stood when each page was fetched.

A list is a log of dated entries that add or remove a domain or a path. Every
addition is in force until the next entry for the same target, so the log becomes
a table of validity intervals. Each capture is then joined with the intervals of
its URL's domains and paths that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored


def list_intervals(entries: DataFrame) -> DataFrame:
    """Turn entries ``target``, ``action`` (``add``, ``remove``) and ``listed_at`` into ``target``, ``since``, ``until``.

    The start belongs to the interval, the end doesn't; an open end is null. Repeated
    additions continue each other. Of entries at one moment, removals come first.
    Entries with a null, or another action, are skipped. Targets ignore case and a trailing slash.
    """
    valid = entries.where(F.col("target").isNotNull() & F.col("listed_at").isNotNull() & F.col("action").isin("add", "remove"))
    clean = valid.select(F.regexp_replace(F.lower("target"), "/+$", "").alias("target"), "action", "listed_at").distinct()
    order = Window.partitionBy("target").orderBy("listed_at", F.desc("action"))
    changes = clean.withColumn("before", F.lag("action").over(order)).where(F.col("before").isNull() | (F.col("before") != F.col("action")))
    spans = changes.withColumn("until", F.lead("listed_at").over(order)).where("action = 'add'")
    return spans.select("target", F.col("listed_at").alias("since"), "until").where("until is null or until > since")


def url_targets(url: Column) -> Column:
    """The list targets that cover a URL: its host, every parent domain, and every path prefix of the host."""
    plain = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#@]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.substring_index(plain, "/", 1), r":\d+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_replace(plain, "^[^/]*", ""), "/"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.concat_ws("/", host, F.slice(steps, 1, n)))
    return F.array_distinct(F.concat(domains, paths))


def with_list_verdict(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``blocked_by``, the most specific target in force at ``fetched_at``, to every capture.

    A capture without a URL or a fetch time is never blocked. Captures are returned
    once each, repeated rows included. Only targets and times are shuffled, with one
    row per distinct pair of URL and fetch time.
    """
    keyed = captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).where("_url is not null and _at is not null").distinct()
    asked = keyed.withColumn("target", F.explode(url_targets(F.col("_url"))))
    spans = stored(list_intervals(entries), "list-intervals")
    in_force = (F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    hits = asked.join(spans, "target").where(in_force).groupBy("_url", "_at").agg(F.max_by("target", F.struct(F.length("target"), "target")).alias("blocked_by"))
    # The captures travel as one column, so none of their own names can clash.
    packed = captures.select(F.struct("*").alias("capture"))
    joined = packed.join(hits, (F.col("capture.url") == F.col("_url")) & (F.col("capture.fetched_at") == F.col("_at")), "left")
    names = [F.col("capture")[c].alias(c) for c in captures.columns if c.lower() not in ("blocked", "blocked_by")]
    return joined.select(*names, F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by")
