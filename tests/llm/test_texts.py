"""Search, scoring, mixing, packing, page extraction and chat formatting on small made-up rows."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stockwise.llm import chat, language, mixing, packing, pages, quality, search


def test_search_matches_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(rng.choices(words, weights=range(1, 121), k=rng.randint(1, 60))) for _ in range(150)]
    texts += [texts[0], texts[0].upper(), None, "", "!!!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("x"))
    asked = docs.filter("doc_id % 10 = 0").withColumnRenamed("doc_id", "query_id")
    found: dict = {}
    for r in search.top_documents(docs, asked, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.doc_id, round(r.score, 6)))
    counts = [Counter(search.words_of(t)) for t in texts]
    mean = sum(c.total() for c in counts) / len(counts)
    for query in range(0, len(texts), 10):
        scores = []
        for i, c in enumerate(counts):
            total = 0.0
            for term in counts[query]:
                df = sum(term in d for d in counts)
                weight = math.log(1 + (len(texts) - df + 0.5) / (df + 0.5))
                total += weight * c[term] * 2.2 / (c[term] + 1.2 * (0.25 + 0.75 * c.total() / mean)) if c[term] else 0
            if total:
                scores.append((i, round(total, 6)))
        assert found.get(query, []) == sorted(scores, key=lambda s: (-s[1], s[0]))[:5]
    assert search.top_documents(docs, asked.limit(0)).count() == 0


def test_search_reads_documents_equally_often_for_one_pass_and_for_many(spark, monkeypatch):
    texts = [f"w{i % 7} w{i % 11} w{i % 13}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = rows.filter("doc_id % 5 = 0").withColumnRenamed("doc_id", "query_id")
    reads, results = [], []
    for terms in (1000, 9):
        monkeypatch.setattr(search, "PASS_TERMS", terms)
        read = spark.sparkContext.accumulator(0)

        def count(batches, read=read):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        found = search.top_documents(rows.mapInArrow(count, rows.schema), asked, k=3)
        results.append(sorted(map(tuple, found.collect())))
        reads.append(read.value)
    assert results[0] == results[1]
    assert reads[0] == reads[1]


def test_search_holds_little_at_once_and_splits_each_query_once(spark, monkeypatch):
    rows = spark.createDataFrame([(i, f"all w{i % 50} u{i}") for i in range(2600)], "doc_id long, text string").coalesce(1)
    plans, tables, store = {}, {}, search.stored

    def kept(df, name, *options):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        tables[name] = store(df, name, *options)
        return tables[name]

    monkeypatch.setattr(search, "stored", kept)
    asked = rows.filter("doc_id % 100 = 7").withColumnRenamed("doc_id", "query_id")
    found: dict = {}
    for r in search.top_documents(rows, asked, k=4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.doc_id)
    assert found == {q: [q, *[i for i in range(7, 2600, 50) if i != q][:3]] for q in range(7, 2600, 100)}
    sizes = [len(r.docs) for r in tables["index"].select("docs").collect()]
    assert sum(sizes) == 2600
    assert max(sizes) <= 1024
    assert plans["queries"].count("ArrowEvalPython") == 1


def test_quality_is_learned_from_half_and_right_on_the_rest(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["tea", "house", "green", "walks", "over"], k=60)) + "." for _ in range(150)]
    bad = [" ".join(rng.choices(["BUY!!", "$$$", "NOW!!", "&&&"], k=60)) for _ in range(150)]  # made up for the test
    rows = [(i, t, int(t.endswith("."))) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([(*r, "x") for r in rows] + [(900, None, None, "x"), (901, "", None, "x")], "doc_id long, text string, quality int, score string")
    model = quality.fit_quality(docs.drop("quality"), docs.filter("doc_id % 2 = 0"))
    scored = docs.select("doc_id", "quality", quality.quality_score("text", model).alias("p")).collect()
    assert all((r.p >= 0.5) == bool(r.quality) for r in scored if r.quality is not None)
    assert all(0 <= r.p <= 1 for r in scored)
    nothing = quality.fit_quality(docs, docs.limit(0))
    assert nothing.score(np.zeros((1, len(quality.FEATURES)))).tolist() == [0.5]


def test_language_is_learned_from_half_and_right_on_the_rest(spark):
    rng = random.Random(6)
    kinds = {"aa": ["tho", "ning", "the"], "bb": ["über", "sch", "keit"], "cc": ["ción", "que", "los"]}  # made up for the test
    rows = [(i, " ".join(rng.choices(kinds[k], k=15)), k) for i, k in enumerate(sorted(kinds) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 - 7", None), (902, "", "aa"), (903, "² ½ ① Ⅷ", "aa")], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.filter("doc_id % 2 = 0"))
    found = docs.select("doc_id", "lang", language.predicted_language("text", model).alias("p")).collect()
    assert all(r.p.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in found)
    assert language.fit_languages(docs.limit(0)) is None


def test_mix_reaches_targets_and_is_repeatable(spark):
    rows = [(i, "word " * (20 + i % 7) + ("license" if i % 5 == 0 else ""), "ab"[i % 3 == 0], ["en", "de", None][i % 4 % 3]) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9000, None, None, "en"), (9001, "", "a", "en")], "doc_id long, text string, source string, lang string")
    rows = mixing.described(docs)
    cells = rows.groupBy(*(F.col(f"mix_{d}").alias(d) for d in mixing.DIMENSIONS)).agg(F.sum("mix_tokens").alias("tokens"))
    targets = {
        "source": spark.createDataFrame([("a", 1.0), ("b", 1.0)], "value string, target double"),
        "lang": mixing.tempered_targets(cells, "lang"),
    }
    raked = mixing.rake(cells, targets, keep=0.3)
    total = {r.source: r.w for r in raked.groupBy("source").agg(F.sum("wanted").alias("w")).collect()}
    assert abs(total["a"] / total["b"] - 1) < 0.02
    first, second = ({r.doc_id for r in mixing.mixed_documents(docs).collect()} for _ in range(2))
    assert first == second and 0 < len(first) < docs.count()
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_what_a_full_value_cannot_give_goes_to_the_others(spark):
    cells = spark.createDataFrame([(s, t, n) for s, n in (("small", 50), ("mid", 400), ("large", 1550)) for t in "ab"], "source string, lang string, tokens long")
    even = {"source": ["small", "mid", "large"], "lang": ["a", "b"]}
    targets = {d: spark.createDataFrame([(v, 1.0) for v in values], "value string, target double") for d, values in even.items()}
    kept = {r.source: r.n for r in mixing.rake(cells, targets, 0.5).groupBy("source").agg(F.sum("wanted").alias("n")).collect()}
    assert {s: round(n) for s, n in kept.items()} == {"small": 100, "mid": 800, "large": 1100}


def test_bins_hold_every_piece_once(spark):
    rng = random.Random(8)
    lengths = [(i, int(rng.paretovariate(0.7) * 50)) for i in range(800)] + [(9000, None), (9001, 0), (9001, 0)]
    pieces = packing.packed(spark.createDataFrame(lengths, "doc_id long, length long"), (64, 256, 1024)).toPandas()
    whole = pieces.groupby("doc_id")["length"].sum()
    assert all(whole[i] == (n or 0) for i, n in lengths)
    for _, b in pieces.sort_values(["bin_offset", "length"]).groupby("bin_id"):
        assert b["bin_offset"].tolist() == [0, *b["length"].cumsum()[:-1]]
        assert b["bin_size"].nunique() == 1 and b["length"].sum() <= b["bin_size"].iloc[0]
        assert b["bin_size"].iloc[0] == min(s for s in (64, 256, 1024) if s >= b["length"].sum())


def test_main_text_leaves_out_page_furniture(spark):
    chrome = '<nav><a href="/">Home</a></nav><div class="cookie-notice">Cookies</div>'
    article = "<h1>T &amp; {0}</h1><p>One<br>two  <i>t</i>hree {0}<ul><li>a{0}<li>b</ul><table><tr><td>1<td>{0}</table>"
    page = f"<html><body><header>Site</header>{chrome}<div>Reading room, open daily</div><div>{article}</div><script>var p='</p>'</script><footer>End"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(80)]
    rows += [(90, None, None), (91, "http://x.example", "plain &eacute;"), (92, "u", "<<p>a</b><!-- <p>no")]
    found = {r.page_id: r for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(80):
        assert found[i].text == f"T & {i}\nOne two three {i}\na{i}\nb\n1 {i}"
    assert (found[90].text, found[90].n_chars, found[91].text) == ("", 0, "plain é")
    assert len(found) == len(rows)


def test_names_of_layout_and_sections_hide_no_text():
    def text(page: str) -> str:
        return pages.main_text(pages.parse(page), set())

    article = '<article><header class="entry-header"><h1>Title</h1></header><section id="related-work"><h2 id="search">Search</h2><p>Body</section><div class="share">Share</div></article>'
    assert text(f'<div class="has-sidebar">{article}<div class="sidebar"><article>Teaser</article></div></div>') == "Title\nSearch\nBody"
    story = "A long story. " * 40
    assert text(f'<div class="has-sidebar"><p>{story}</p><div class="sidebar">Links</div></div>') == story.strip()
    assert text('<div class="has-sidebar"><p>Short</div>') == "Short"


def test_attributes_tags_and_signs_take_no_text_away():
    def text(body: str) -> str:
        return pages.main_text(pages.parse(f"<article>{body}</article><footer>End</footer>"), set())

    assert text('<section title="The hidden cost"><p>One</section><div class="card hidden md:block">Two</div>') == "One\nTwo"
    assert text('<p>Seen<p hidden>No<p style="color:red; display : none">No<div HIDDEN="">No</div>') == "Seen"
    assert text("<title-bar>One</title-bar><select-menu>Two</select-menu><p>Three") == "One\nTwo\nThree"
    assert text("<p>if x <y then stop</p><p>a < b, c<d and <3") == "if x <y then stop\na < b, c<d and <3"
    assert text("<p a='>' b=\">\">In</p><br/>quotes") == "In\nquotes"


def test_comments_and_notices_go_whatever_their_length():
    said = "I read this twice and still disagree. " * 40  # made up for the test
    page = f'''<div class="cookie-notice"><p>{said}</div><div class="has-sidebar"><article><h1>Title</h1><p>Body
        <section class="comments"><article class="comment"><p>{said}</article></section></article>
        <ol class="comment-list"><li><article><p>{said}</article></ol></div>'''
    assert pages.main_text(pages.parse(page), set()) == "Title\nBody"
    plain = f'<div class="widget content"><h1>Title</h1><p>Body</div><div id="comments">{said}</div>'
    assert pages.main_text(pages.parse(plain), set()) == "Title\nBody"


def test_long_and_broken_pages_take_seconds(spark):
    start = time.monotonic()
    parts = ["<y ", "</y ", "<script ", "<a 'x", '<a b="', "<!", "x <b", "<div><p>a</p>", "<p>a<i>b</i>"]
    rows = [(i, "http://long.example/", part * (10_000_000 // len(part) // 5)) for i, part in enumerate(parts)]
    rows.append((99, "http://long.example/", "<div>" * 100_000 + "deep" + "<y " * 3_000_000))
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = {r.page_id: r.n_chars for r in pages.extract_pages(table).collect()}
    assert found[0] == len(rows[0][2].strip()) and found[99] > 8_000_000 and found[7] > 100_000
    assert time.monotonic() - start < 240
    assert pages.extract_pages(table.limit(0)).count() == 0


def test_every_page_of_a_host_loses_its_template(spark):
    story = "<div><p>Story {0} about the town of {0}, its river and its bridges.</div>"
    page = f"<div><p>Reading room, open daily</div>{story}<div><p>Printed in town</div>"
    rows = [(i, "http://h.example/", page.format(i)) for i in range(49)]
    rows += [(100 + i, "http://h.example/", f"<p>Error {i}") for i in range(5)] + [(200, "http://h.example/", "")]
    for parts in (1, 7):
        table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
        found = {r.page_id: r.text for r in pages.extract_pages(table).collect()}
        assert [found[i] for i in range(49)] == [f"Story {i} about the town of {i}, its river and its bridges." for i in range(49)]
        assert (found[100], found[200]) == ("Error 0", "")


def test_template_longer_than_the_article_is_removed():
    notice = f"<div><p>{'The reading room is open daily. ' * 30}</div>"
    trees = [pages.parse(f"{notice}<div><p>Short story {i}</div>") for i in range(6)]
    wrapper = pages.learn_wrapper(trees)
    assert [pages.wrapped_text(tree, wrapper) for tree in trees] == [f"Short story {i}" for i in range(6)]
    assert pages.learn_wrapper([trees[0]] * 6) is None


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", r"<\|user|> <\\|", None, "", "é😀" * 50, "<|assistant|>\nhi</s>\n", "<s", "a\\"]
    rows = [(c, t, ["user", "assistant"][t % 2], texts[(c + t) % len(texts)]) for c in range(9) for t in range(6)]
    rows += [(None, 0, None, "x"), (None, 0, None, "x"), (3, None, "assistant", "y")]  # made-up turns throughout
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read: dict = {}
    for r in chat.format_conversations(turns).orderBy("part").collect():
        data = r.text.encode()
        said, trained = read.setdefault(r.conv_id, ([], []))
        said += [(chat.unescape(a), chat.unescape(b)) for a, b in chat.TURN.findall(r.text)]
        trained += [chat.unescape(data[s.start : s.end].decode()) for s in r.loss]
    for conv, (said, trained) in read.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (-1 if r[1] is None else r[1], r[2] or ""))
        assert said == [(r[2] or "", r[3] or "") for r in own]
        assert trained == [r[3] or "" for r in own if r[2] == "assistant"]
    assert chat.conversation_digests(turns).count() == 10
    assert chat.conversation_digests(turns.limit(0)).count() == 0
