"""Page extraction and vector search on small made-up tables."""

import math
import random
import time

from orderloom.llm.page_text import extract_page_text, page_blocks, tokens_of
from orderloom.llm.vector_search import search_vectors


def page(i, body, more=""):
    return (f'<!DOCTYPE html><html><head><title>T{i}</title><script>var a="</p>";</script></head><body><nav><a href="/">Home {i}</a></nav>'
            f'<div class="top-banner ad">Buy {i}</div>{body}{more}<footer>&copy; {i}</footer></body></html>')


def test_main_text_of_pages(spark):
    article = "<article><h1>Title {0}</h1><p>One &amp;  two\n{0}<br>three<p><b>Bold</b>er <i>{0}</i></p>{1}</article>"
    inner = '<aside>side</aside><div class="comments"><div>me too</div></div><form>mail <input></form><p>End'
    pages = [(i, f"https://a.org/{i}", page(i, article.format(i, inner))) for i in range(20)]
    expected = {i: f"Title {i}\nOne & two {i} three\nBolder {i}\nEnd" for i in range(20)}
    # A host without article tags: what all its pages say is template, the rest is text.
    pages += [(50 + i, "http://b.org/x", page(i, f"<h2>Daily</h2><div id=story>News {i}<p>More {i}</div>")) for i in range(5)]
    expected |= {50 + i: f"News {i}\nMore {i}" for i in range(5)}
    pages += [(90, None, None), (91, "not a url", ""), (92, "https://c.org", "just text &lt;b&gt; 1 < 2"), (93, "https://c.org", "<p>cut <scr")]
    expected |= {90: "", 91: "", 92: "just text <b> 1 < 2", 93: "cut <scr"}
    # Copies of one page on one host keep their article.
    pages += [(100 + i, "https://d.org/", page(0, article.format(0, ""))) for i in range(30)]
    expected |= {100 + i: "Title 0\nOne & two 0 three\nBolder 0" for i in range(30)}
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, text string")
    found = {r["page_id"]: r for r in extract_page_text(table).collect()}
    assert {i: r["text"] for i, r in found.items()} == expected
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert extract_page_text(table.where("false")).count() == 0


def texts_of(spark, pages, partitions=3):
    """Main texts of pages of one host."""
    rows = [(i, f"https://a.org/{i}", p) for i, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
    return [r.text for r in extract_page_text(table).orderBy("page_id").collect()]


def test_pages_without_tags_leave_the_template(spark):
    pages = [page(i, f"<h2>Daily</h2><div id=story>News {i}</div>") for i in range(5)]
    odd = ["", "Error 500", "<p>Gone</p>"]
    assert texts_of(spark, pages + odd) == [f"News {i}" for i in range(5)] + ["", "Error 500", "Gone"]


def test_article_with_a_tag_of_its_own_is_whole(spark):
    pages = [page(i, f"<p>Before</p><article id=post-{i}><p>A{i}<p>B{i}<h2>S{i}</h2><p>C{i}</article><p>After</p>") for i in range(5)]
    assert texts_of(spark, pages) == [f"A{i}\nB{i}\nS{i}\nC{i}" for i in range(5)]


def test_names_do_not_cost_text(spark):
    kept = {
        '<html class="no-sidebar"><body class="post no-sidebar"><article>Text</article></body></html>': "Text",
        '<div class="content sidebar"><article>Text</article><aside>x</aside></div>': "Text",
        '<div class="content with-sidebar"><p>One<p>Two</div>': "One\nTwo",
        '<div class="main banner"><p>A long text of the page</div><div class="ad">Buy</div>': "A long text of the page",
        '<h2 class="section-header">Part</h2><p>Text': "Part\nText",
        '<p>Please <span class="share">share</span> this': "Please share this",
        '<form><article>Text<form>mail</form></article></form>': "Text",
        '<article><p>Text<div class="ad">Buy<p>now</article><div class="comments">A much longer comment than the text</div>': "Text",
        '<p>Text</p><div class="comments">A much longer comment than the text</div>': "Text",
    }
    for i, (html, text) in enumerate(kept.items()):
        assert texts_of(spark, [html], 1) == [text], i


def test_repeated_parts_of_lists_are_template(spark):
    items = "".join(f"<section><div class=teaser>Teaser {{0}}{n}</div><div class=more>Read on</div></section>" for n in range(3))
    pages = [f"<h1>Title {i}</h1><div class=story>Story {i}</div><ul>{items.format(i)}</ul><div class=legal>All rights reserved" for i in range(6)]
    found = {parts: texts_of(spark, pages, parts) for parts in (1, 20)}
    assert found[1] == found[20]
    assert found[1][0].split("\n")[:2] == ["Title 0", "Story 0"]
    assert "Read on" not in found[1][0] and "All rights reserved" not in found[1][0]


def test_broken_pages_take_little_time():
    for broken in ("<a ", "<script ", "<!", "<a \"", "<div class='ad'>", "</p ", "<p>x</div>"):
        start = time.monotonic()
        page_blocks(broken * (1_000_000 // len(broken)), set(), set())
        assert time.monotonic() - start < 5, broken
    assert tokens_of("<p>cut <scr")[-1][2] == "cut <scr"


def test_search_matches_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.0004, 1.0]) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.25] * 6) for i in range(300, 420)]  # many ties
    rows += rows[:30]  # repeated rows
    odd = [(900, None), (901, []), (902, [1.0, None, 1, 1, 1, 1]), (903, [math.nan] * 6), (904, [math.inf] * 6), (None, [1.0] * 6), (1000, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v], 0) for i, v in rows + odd],
                                  "vec_id long, embedding array<float>, score int").repartition(5)
    import numpy as np

    whole = {i: np.floor(np.float32(v).astype(float) * 1024).astype(int) for i, v in rows}
    expected = {}
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    found = search_vectors(table, table.where("vec_id % 100 = 0")).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == expected
    assert search_vectors(table.where("false"), table).count() == 0
