"""Text operators against plain versions of themselves, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.mixing import mix, mixed_documents
from sluice.llm import components, near_duplicates
from sluice.llm.near_duplicates import estimate, near_duplicate_groups, shingles, without_near_duplicates
from sluice.llm.page_text import article_text, read_page, with_main_text
from sluice.llm.perplexity import accepted_documents, judge
from sluice.llm.pieces import PieceModel, piece_model_file, with_decoded_text, with_piece_ids
from sluice.llm.token_files import read_token_files, write_token_files
from sluice.llm.tables import stored
from sluice.llm.toxicity import train, with_toxicity
from sluice.llm.url_lists import with_list_verdict
from sluice.workspace import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Odd texts: none, empty, blank, runs of white space, marks of the vocabularies, several scripts, one very long word.
ODD = [None, "", " ", "  two  blanks ", "tab\tline\n\nend \n x", "▁ <|endoftext|> <s>", "naïve 日本語 🙂 é", "x" * 5000, "a", "A, b. c's 12,5"]


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, 0) for i, t in enumerate(texts)], SCHEMA)


def words(rng, n):
    return " ".join(rng.choice("the of and river stone light walk green house paper cloud seven music table".split()) + rng.choice(["", "", "s"]) for _ in range(n))


def test_pieces_decode_to_the_same_text(spark):
    model = piece_model_file()
    coded = with_decoded_text(with_piece_ids(documents(spark, ODD), model), model, column="decoded")
    assert all(r["decoded"] == (r["text"] or "") for r in coded.collect())
    assert with_piece_ids(documents(spark, []), model).count() == 0


def test_pieces_are_those_of_the_vocabularys_own_encoder():
    import sentencepiece

    model = PieceModel(piece_model_file())
    own = sentencepiece.SentencePieceProcessor(model_file=piece_model_file())
    rng = random.Random(4)
    texts = [t for t in ODD if t and own.decode(own.encode(t)) == t and "▁" not in t] + ["hello world", "aaaaaaaaaaaaa", "日本 語x", "e" * 3000]
    texts += ["".join(rng.choice("aeiourstnlhd  .,é'日") for _ in range(400)).strip() for _ in range(200)]
    texts = [" ".join(t.split()) for t in texts]  # the vocabulary's normalizer would do the same
    assert all(model.encode(t).tolist() == own.encode(t) for t in texts)


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, start = Tokenizer.from_file(file), 0
    got = {r["doc_id"]: r for r in read_token_files(write_token_files(documents(spark, ODD), scratch, file), scratch).collect()}
    for i, text in enumerate(ODD):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(documents(spark, []), scratch, file), scratch).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_comparing_all_pairs(spark, size):
    rng = random.Random(size)
    texts = [*ODD, "one two", "one two three four five", "one two three four five six"]
    for _ in range(6):
        base = words(rng, 60).split()
        for _ in range(30):  # copies with some words changed
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = f"w{rng.randrange(9)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").split(" ") if "\n" not in (t or "") else t.split()
        w = [x.lower() for x in " ".join(w).split()]
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    docs = documents(spark, texts)
    got = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_duplicate_groups(docs, words=size).collect()}
    assert got == {i: (g, len(s)) for i, (g, s) in enumerate(zip(group, sets, strict=True))}
    if size == 5:
        assert sorted(r[0] for r in without_near_duplicates(docs).select("doc_id").collect()) == sorted(set(group))


def test_texts_with_a_common_passage_are_not_all_compared(spark):
    passage = " ".join(f"common{i}" for i in range(12))
    texts = [f"{passage} " + " ".join(f"own{n}x{i}" for i in range(30)) for n in range(120)]
    texts.append(texts[7] + " more")
    signed = near_duplicates._signatures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    row = {r["doc_id"]: r["row"] for r in signed.collect()}
    listed = signed.select(F.lit(1).alias("key"), "row", F.col("row").alias("group"), "n_shingles", "low_bits", "high_bits", F.lit(len(texts)).alias("n"))
    odd = [(row[n], *near_duplicates.odd_ranges(shingles(t, 2)).tolist()) for n, t in enumerate(texts)]
    sets = spark.createDataFrame(odd, ["row", *[f"odd_{i}" for i in range(near_duplicates.ODD)]])
    found = near_duplicates._long_list_candidates(listed, sets, 80).collect()
    assert [tuple(r) for r in found] == [tuple(sorted((row[7], row[120])))]


def test_a_large_family_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    # Most of these made-up texts are like some of the family only, so thousands of pairs come near the threshold.
    rng, texts = random.Random(8), []
    for n in range(500):
        copy = [f"word{i}" for i in range(150)]
        for k in rng.sample(range(150), rng.randrange(2, 8)):
            copy[k] = f"own{n}x{k}"
        texts.append(" ".join(copy))
    compared, links = [], near_duplicates._links

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return links(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    groups = near_duplicate_groups(documents(spark, texts), words=2)
    sets = [set(shingles(t, 2).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, s in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(s & sets[j]) >= 80 * len(s | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r["doc_id"]: r["component_id"] for r in groups.collect()} == dict(enumerate(group))
    assert sum(compared) < 10 * len(texts), compared


def test_near_duplicates_with_a_low_estimate_are_linked(spark):
    # The second text lacks the 20 words that come first in the sketch, so only half of the sketches is shared.
    every = sorted((f"word{i}" for i in range(200)), key=lambda w: shingles(w, 1)[0])
    texts = [" ".join(every), " ".join(every[20:])]
    assert estimate(*(shingles(t, 1) for t in texts)) == 0.5
    assert {r["component_id"] for r in near_duplicate_groups(documents(spark, texts), words=1).collect()} == {0}


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randrange(1, 80)), "en", rng.choice(["a", "b", "c", "c", "c", None]), 0) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None, "a", 0), (401, "", "en", "d", 0)], SCHEMA)
    by_source = {}
    for r in mix(docs).collect():
        assert 0 <= r["copies"] <= 2
        taken = by_source.setdefault((r["source_size"], r["target"]), [0])
        taken[0] += r["copies"] * r["size"]
    assert len(by_source) == 5
    assert all(abs(taken - target) <= 2 for (_, target), (taken,) in by_source.items())
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(s for s, _ in by_source))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == mix(docs).agg(F.sum("copies")).first()[0]
    assert mix(docs.limit(0)).count() == 0


def test_long_jobs_leave_only_their_results_on_disk(spark):
    rng = random.Random(8)
    texts = [words(rng, 60) for _ in range(30)]
    docs = documents(spark, texts + [t + " end" for t in texts])
    folder = f"{shared_dir(spark)}/sluice"
    os.makedirs(folder, exist_ok=True)
    before = set(os.listdir(folder))
    assert without_near_duplicates(docs).count() == 30
    assert mixed_documents(docs).count() > 60
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert left == {"near-marked", "mix-found"}


def test_few_edges_are_grouped_without_a_shuffle(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40) if i % 10 != 9] + [(5, 5), (None, 3)], "a long, b long")
    expected = {i: i // 10 * 10 for i in range(41) if i % 10}
    written = []

    def plan_of(df, label):
        written.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(components, "stored", plan_of)
    assert {r["node"]: r["component"] for r in components.connected_components(edges).collect()} == expected
    assert not any("hashpartitioning" in plan for plan in written[1:])
    monkeypatch.setattr(components, "FEW_ROWS", 0)
    assert {r["node"]: r["component"] for r in components.connected_components(edges).collect()} == expected


def test_small_documents_fill_what_long_ones_leave(spark):
    # Three sources with a few very long documents each; the lengths are made up for the test.
    sizes = [(source, n) for source, longest in (("a", 9000), ("b", 5000), ("c", 2500)) for n in [longest] * 3 + [20 + i % 7 for i in range(300)]]
    docs = spark.createDataFrame([(i, "w " * n, "en", source, 0) for i, (source, n) in enumerate(sizes)], SCHEMA)
    left, smallest = {}, {}
    for r in mix(docs).collect():
        source = r["source_size"]
        left[source] = left.get(source, r["target"]) - r["copies"] * r["size"]
        if r["copies"] < 2:
            smallest[source] = min(smallest.get(source, r["size"]), r["size"])
    assert len(left) == 3 and all(-1 <= left[s] < smallest.get(s, 1) for s in left)


def test_toxic_words_are_found_in_unseen_spellings(spark):
    # Insults made up for the test.
    rng = random.Random(5)
    clean = [words(rng, 80) for _ in range(150)]
    toxic = [words(rng, 40) + f" {rng.choice(['grobnak', 'slimfoot'])} " + words(rng, 40) for _ in range(60)]
    model = train(clean + toxic, [0] * 150 + [1] * 60)
    tests = [words(rng, 300), words(rng, 200) + " grobnakk " + words(rng, 100), words(rng, 10) + " slimfoots " + words(rng, 5)]
    got = [r["toxicity"] for r in with_toxicity(documents(spark, [*tests, *ODD]), model).orderBy("doc_id").collect()]
    assert got[0] < 0.01 and got[1] > 0.5 and got[2] > 0.5 and all(0 <= s < 0.7 for s in got[3:])
    assert train([], []).score(None) == 0.5


def test_perplexity_rejects_noise_and_keeps_text(spark):
    rng = random.Random(7)
    good = [words(rng, 60) for _ in range(300)]
    noise = ["".join(chr(rng.randrange(33, 90)) for _ in range(400)) for _ in range(10)]
    docs = documents(spark, good + noise + ODD[:3])
    trusted = docs.where("doc_id < 200").select("doc_id")
    accepted = {r["doc_id"]: r["accepted"] for r in judge(docs, trusted).collect()}
    assert all(accepted[i] for i in range(300)) and not any(accepted[i] for i in range(300, 310))
    assert all(accepted[i] for i in range(310, 313))
    kept = accepted_documents(docs.withColumn("block", F.lit(1)), trusted)
    assert kept.columns == [*docs.columns, "block"] and kept.count() == 303


def test_page_text_is_the_article_alone(spark):
    # Pages made up for the test.
    def page(i):
        return f"""<html><head><title>t</title><style>p{{}}</style></head><body class="has-sidebar"><header><a href=/>Home</a></header>
        <div class="cookie-notice">We use cookies</div><nav><ul><li>Menu</ul></nav><div id=x><article><h1>Title {i}</h1><script>var a = "</p>"</script>
        <p>First &amp; <b>bo</b>ld<br>line<!-- no --><div class="ad">Buy</div><p>Second\n  part &lt;b&gt;</p></article></div>
        <section class="comments"><p>Nice post</p></section><form><p>Sign up</form><aside>Links</aside><footer>&copy; me</footer>"""

    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(6)] + [(6, None, None), (7, "x", ""), (8, "https://b.example", "plain <text")]
    got = {r["page_id"]: r["text"] for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\nFirst & bold line\nSecond part <b>" for i in range(6))
    assert (got[6], got[7], got[8]) == ("", "", "plain <text")


def test_wrappers_named_like_sidebars_keep_their_article(spark):
    # Pages made up for the test.
    article = "<article><h1>Title</h1><p>A long enough text.</article>"
    pages = [
        f'<body><nav>Menu</nav><div class="content-sidebar-wrap">{article}<aside>Links</aside></div>',
        f'<body><div class="site has-sidebar"><main>{article}<div class="related"><article>More</article></div></main></div>',
        f"<body><form><nav>Menu</nav>{article}<footer>Me</footer></form>",
        '<body><main><article class="post has-sidebar"><h1>Title</h1><p>A long enough text.</article></main>',
        f'<body>{article}<section class="comments"><article class="comment">A comment longer than the text itself.</article></section>',
    ]
    rows = [(i, f"https://{i}.example/{k}", page) for i, page in enumerate(pages) for k in range(3)]
    got = with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows) and {(r["page_id"], r["text"]) for r in got} == {(i, "Title\nA long enough text.") for i in range(len(pages))}


def test_text_of_the_template_is_left_out(spark):
    # Pages made up for the test; those of c are copies of one page.
    rng = random.Random(11)
    texts = [words(rng, 25) for _ in range(12)]
    legal = "All rights in these pages are reserved by their owners. " * 3
    pages = [("a", f"<body><article><p>{t}</article><div class=legal>{legal}</div>", t) for t in texts[:6]]
    pages += [("b", f"<body><div class=post><p>{t}</div><div class=end>Read on</div>", t) for t in texts[6:]]
    pages += [("c", f"<body><div class=post><p>{texts[0]}<p>{texts[1]}</div>", f"{texts[0]}\n{texts[1]}")] * 3
    rows = [(i, f"https://{host}.example/{i}", page) for i, (host, page, _) in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(pages)}


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    entries = [("Bad.example", "add", "2025-01-10"), ("bad.example", "remove", "2025-02-01"), ("ok.example/ads/", "add", "2025-01-01"), (None, "add", "2025-01-01")]
    entries = spark.createDataFrame(entries, "target string, action string, listed_at string").withColumn("listed_at", F.to_date("listed_at"))
    rows = [("http://www.bad.example/a?b", "2025-01-09", False), ("http://www.bad.example/a?b", "2025-01-10", True), ("http://BAD.example:80", "2025-02-01", False)]
    rows += [("https://ok.example/ads/1", "2025-03-01", True), ("https://ok.example/adsense", "2025-03-01", False), (None, "2025-03-01", False), ("http://notbad.example", "2025-01-15", False)]
    captures = spark.createDataFrame(rows, "url string, day string, want boolean").withColumn("fetched_at", F.to_date("day"))
    got = with_list_verdict(captures.unionAll(captures), entries).collect()
    assert len(got) == 2 * len(rows) and all(r["blocked"] == r["want"] for r in got)


#: Names that the operators use for columns of their own.
CLASHES = ["_id", "_hash", "_copies", "_copy", "_url", "_at", "_host", "_of", "_slot", "_repeated", "_toxicity", "doc", "found", "n", "kept", "copies", "text_hash", "row", "chars", "site", "page", "slot"]


def with_clashes(df):
    return df.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHES])


def untouched(df):
    return df.where(" or ".join(f"{c} is null or {c} <> 'own {c}'" for c in CLASHES)).isEmpty()


def test_stages_pass_columns_of_any_name_and_handle_repeated_rows(spark):
    rng = random.Random(8)
    texts = [words(rng, 40 + i % 7) for i in range(60)]
    docs = [(i, t, "en", "ab"[i % 2], 0) for i, t in enumerate([*texts, texts[0], None, ""])]
    docs = with_clashes(spark.createDataFrame(docs + docs[:3] + docs[:1], SCHEMA))
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    judged = accepted_documents(docs, labels)
    single = without_near_duplicates(docs)
    mixed = mixed_documents(docs)
    scored = with_toxicity(docs, train(["good text"], [0]))
    coded = with_piece_ids(docs, piece_model_file())
    for df in (judged, single, mixed, scored, coded):
        assert df.columns[: len(docs.columns)] == docs.columns and untouched(df)
    assert sorted(r["doc_id"] for r in single.select("doc_id").collect()) == [*range(60), 61, 62]
    assert scored.count() == coded.count() == docs.count() == 67
    # Repeated rows share their copies, so the mix has as many words as it was given.
    given = mix(docs).groupBy().agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
    assert sum(len((r["text"] or "").split()) for r in mixed.select("text").collect()) == given


def test_captures_and_pages_keep_columns_of_any_name(spark):
    pages = with_clashes(spark.createDataFrame([("http://a.b/c", "<p>some text</p>"), (None, None)], "url string, html string"))
    pages = pages.withColumn("fetched_at", F.lit("2025-01-05").cast("date"))
    entries = spark.createDataFrame([("a.b", "add", "2025-01-01")], "target string, action string, listed_at string").withColumn("listed_at", F.col("listed_at").cast("date"))
    text, judged = with_main_text(pages), with_list_verdict(pages, entries)
    assert untouched(text) and untouched(judged)
    assert sorted(map(tuple, text.select("url", "text").collect()), key=str) == [("http://a.b/c", "some text"), (None, "")]
    assert judged.where("blocked").count() == 1


def test_long_words_with_swapped_parts_differ():
    assert shingles("a" * 1024 + "b" * 1024, 5) != shingles("b" * 1024 + "a" * 1024, 5)
    assert shingles("a" * 5000 + "b" * 1024, 5) != shingles("a" * 3976 + "b" * 1024 + "a" * 1024, 5)


def test_articles_keep_parts_named_like_adverts_and_recurring_headings(spark):
    named = '<h2 id="share-price">Price</h2><p class="search-cost">Cost</p><section id="related-work"><p>Work</p></section><blockquote class="notice">Quote</blockquote><math><mi>x</mi></math>'
    assert article_text(f'<body><article>{named}<div class="share-buttons">Share</div></article></body>', None, None) == "Price\nCost\nWork\nQuote\nx"
    rng = random.Random(9)
    own = [(words(rng, 30), words(rng, 30)) for _ in range(12)]
    html = "<body><article><h2>Ingredients</h2><p>{}</p><h2>Method</h2><p>{}</p><div class='legal'><p>All rights reserved.</p></div></article></body>"
    pages = spark.createDataFrame([(f"http://cook.example/{i}", html.format(*o)) for i, o in enumerate(own)], "url string, html string")
    got = {r["text"] for r in with_main_text(pages).select("text").collect()}
    assert got == {f"Ingredients\n{' '.join(a.split())}\nMethod\n{' '.join(b.split())}" for a, b in own}


def test_broken_markup_takes_linear_time():
    # Pages made up for the test, with tags, quotes, comments and scripts that never end.
    start = time.monotonic()
    for page in ("<a " * 350_000, '<a "' * 250_000, "<div>" * 100_000 + "</span>" * 50_000):
        read_page(page)
    assert time.monotonic() - start < 10
    for tail in ("<!-- x", "<!-- x <b> y", "<script> x", "<script> a > b"):
        assert [t for _, t in read_page("<p>kept</p>" + tail)[1]] == ["kept"]
    assert [t for _, t in read_page("<p>kept</p> 1 < 2")[1]] == ["kept", "1 < 2"]
