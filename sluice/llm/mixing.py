"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and 2: how often the mix should hold it.
Among all rates that give each source its target number of words, entropy
balancing takes those nearest to holding every document once. They have the
form ``rate / (2 - rate) = exp(tilt * size)`` with one tilt per source, the
source's dual variable. Newton's method finds the tilts; each iteration is one
grouped sum over the sizes that occur in a source. Rates are then rounded to
whole copies so that the words taken meet the target.

All steps are DataFrame operations on document ids, sources and sizes; texts are
read once, to count their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import matched, read_table, settled, stored, WORD

#: Weights given to the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words in the mix as a share of all words, and the most copies of a document.
SHARE, MOST = 1.5, 2
#: Slices of the rounding order up to 2, and in every doubling after that; only the slice in which a target is met is sorted.
SLICES, FAR_SLICES = 4096, 256
#: Stands for a rate's fraction of 0, so that such documents come last in the order.
LEAST_PART = 1e-300


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Words that each source should give, by weight, at most twice what it has.

    What a source can't give goes to the others by weight. So every source's
    target is its weight times one common level, or its limit if that is less;
    the level is found from running sums over the sources in order of
    limit per weight. One row per source, a null source counting as one.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (rank % len(WEIGHTS) + 1).cast("int"))
    limit = (F.col("source_size") * MOST).cast("double")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * SHARE - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", left / weights_left)
        .withColumn("fits", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
        .withColumn("level", F.first("fits", ignorenulls=True).over(whole))
    )
    return levels.select(
        "source", "source_size", "n_docs", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")
    )


def _rate(tilt: Column, size: Column, unit: Column) -> Column:
    return MOST / (1 + F.exp(-tilt * size / unit))


def balance(sized: DataFrame, targets: DataFrame, *, tolerance: float = 1e-6) -> DataFrame:
    """Add each source's dual variable ``tilt`` to its targets, by safeguarded Newton steps.

    Sources at their limit, or without words, have no finite tilt and get null.
    """
    sizes = stored(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mix-sizes")
    state = stored(
        targets.withColumn("unit", F.col("source_size") / F.greatest("n_docs", F.lit(1)))
        .withColumn("open", (F.col("target") > 0) & (F.col("target") < F.col("source_size") * MOST * (1 - tolerance)))
        .withColumn("tilt", F.when(F.col("open"), F.lit(0.0)))
        .withColumn("low", F.lit(-1e6))
        .withColumn("high", F.lit(1e6)),
        "mix-tilts",
    )
    while not state.where("open").isEmpty():
        s, z = state.alias("s"), sizes.alias("z")
        rate, words = _rate(F.col("tilt"), F.col("size"), F.col("unit")), F.col("n") * F.col("size")
        sums = (
            s.where("open")
            .join(z, F.col("s.source").eqNullSafe(F.col("z.source")))
            .groupBy(F.col("s.source").alias("of"))
            .agg(F.sum(words * rate).alias("taken"), F.sum(words * rate * (1 - rate / MOST) * F.col("size") / F.col("unit")).alias("slope"))
        )
        over = F.col("taken") - F.col("target")
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.when(F.col("slope") > 0, over / F.col("slope"))
        moved = (
            state.join(sums, state.source.eqNullSafe(sums.of), "left")
            .withColumn("low", F.when(F.col("open"), low).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("open"), high).otherwise(F.col("high")))
            .withColumn("near", F.abs(over) <= F.col("target") * tolerance)
            # Steps that leave the bracket, or have no slope to follow, halve the bracket instead.
            .withColumn("step", F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2))
        )
        state = stored(
            moved.withColumn("still", F.col("open") & ~F.col("near") & (F.col("high") - F.col("low") > 1e-12))
            .withColumn("tilt", F.when(F.col("still"), F.col("step")).otherwise(F.col("tilt")))
            .withColumn("open", F.coalesce("still", F.lit(False)))
            .select(state.columns),
            "mix-tilts",
        )
    return state.select("source", "source_size", "target", "unit", "tilt")


def mix(docs: DataFrame) -> DataFrame:
    """Copies of every document that give each source its target number of words.

    Returns ``doc_id``, ``text_hash``, ``size``, ``source_size``, ``target`` and
    ``copies`` (0, 1 or 2), one row per input row. Null texts have no words and keep
    one copy, as have other texts without words; null sources form one source. Reruns
    give the same copies: ties are settled by hashes of id and text.
    """
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "mix-documents",
    )
    tilts = settled("mix-balanced", balance, sized, source_targets(sized)).withColumnRenamed("source", "of")
    full = F.col("target") >= F.col("source_size") * MOST * (1 - 1e-6)
    rate = F.when(F.col("size") == 0, 1.0).when(full, float(MOST)).otherwise(F.coalesce(_rate(F.col("tilt"), F.col("size"), F.col("unit")), F.lit(0.0)))
    chance = (F.xxhash64("doc_id", "text_hash", F.lit("mix")).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / F.lit(float(1 << 52))
    rated = (
        sized.join(tilts, sized.source.eqNullSafe(tilts.of))
        .withColumn("rate", rate)
        .withColumn("copies", F.floor("rate").cast("long"))
        .withColumn("part", F.greatest(F.col("rate") - F.col("copies"), F.lit(LEAST_PART)))
        .withColumn("chance", chance)
        .drop("unit", "tilt", "rate", "of")
    )
    rated = stored(rated, "mix-rates")
    more = _more_copies(rated).groupBy("row").agg(F.sum("extra").alias("more"))
    return (
        rated.join(more, "row", "left")
        .withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0)))
        .select("doc_id", "text_hash", "size", "source_size", "target", "copies")
    )


def _more_copies(rated: DataFrame) -> DataFrame:
    """Rows to copy once more, so that no document with room for a copy still fits its source's target: ``row``, ``extra``.

    Documents get a copy in the order of their chance by the rate's fraction, until one
    doesn't fit. What is left of the target goes to those that fit it, in the same order,
    and so on.
    """
    gaps = rated.groupBy(F.col("source").alias("of")).agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    spare = rated.select("row", "source", "size", "text_hash", "copies", "part", "chance")
    names, more = spare.columns, None
    while True:
        gaps = stored(gaps, "mix-gaps")
        fitting = spare.join(gaps, spare.source.eqNullSafe(gaps.of)).where((F.col("copies") < MOST) & (F.col("size") > 0) & (F.col("size") <= F.col("gap")))
        spare = stored(_first_that_fit(fitting).select(*names, "extra"), "mix-copies")
        taken = spare.where("extra > 0").select("row", "extra")
        more = taken if more is None else more.unionByName(taken)
        if spare.isEmpty():
            return more
        given = spare.groupBy(F.col("source").alias("by")).agg(F.sum(F.col("extra") * F.col("size")).alias("given"))
        gaps = gaps.join(given, gaps.of.eqNullSafe(given.by)).select("of", (F.col("gap") - F.col("given")).alias("gap"))
        spare = spare.withColumn("copies", F.col("copies") + F.col("extra")).withColumn("chance", F.col("chance") + F.col("extra")).drop("extra")


def _first_that_fit(fitting: DataFrame) -> DataFrame:
    """Add ``extra``: 1 for the documents of a source that come first and fit its ``gap`` together, else 0."""
    order = F.col("chance") / F.col("part")
    number = F.when(order < 2, order * (SLICES // 2)).otherwise(SLICES + F.log2(order / 2) * FAR_SLICES)
    placed = fitting.withColumn("order", order).withColumn("slice", F.floor(number).cast("int"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.max("gap").alias("gap"))
    slices = slices.select(
        F.col("source").alias("in_source"),
        F.col("slice").alias("in_slice"),
        (F.col("gap") - F.coalesce(F.sum("words").over(before), F.lit(0))).alias("room"),
        "words",
    )
    placed = placed.join(slices, placed.source.eqNullSafe(slices.in_source) & (placed.slice == slices.in_slice))
    split = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    taken_so_far = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("order", "text_hash", "row"))
    cut = placed.where(split).withColumn("extra", (taken_so_far <= F.col("room")).cast("long"))
    return placed.where(~split).withColumn("extra", (F.col("room") >= F.col("words")).cast("long")).unionByName(cut)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each row as often as it has copies, with its own columns.

    Columns may have any names. Rows that repeat a document share its copies: the first
    ones get one more where they don't come out even. Texts without words, or null, stay.
    """

    def counted() -> DataFrame:
        return mix(docs).groupBy("doc_id", "text_hash").agg(F.sum("copies").alias("copies"), F.count("*").alias("n"))

    copies = settled("mix-found", counted)
    found = matched(docs, copies)
    taken = found.where("found.n = 1").select("doc", F.col("found.copies").alias("copies"))
    if not copies.where("n > 1").isEmpty():
        place = F.row_number().over(Window.partitionBy("doc.doc_id", "text_hash").orderBy(F.to_json("doc")))
        repeated = found.where("found.n > 1").withColumn("place", place)
        share = F.floor(F.col("found.copies") / F.col("found.n")) + (F.col("place") <= F.col("found.copies") % F.col("found.n")).cast("long")
        taken = taken.unionByName(repeated.select("doc", share.alias("copies")))
    return taken.where("copies > 0").select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
