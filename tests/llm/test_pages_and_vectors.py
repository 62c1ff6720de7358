"""Web archives, main text of pages and binary code search on small tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyfold.llm import binary_search, main_text, warc


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_round_trip(spark, tmp_path, compression):
    text = "<p>" + "é" * 60
    pages = [(3, "http://a/3", text), (1, "http://a/1", text), (1, "http://a/1", text), (2, None, None), (4, "http://b/4", "short"), (5, "http://b/5", "short"), (None, "x\ny", text)]
    path = str(tmp_path / "archive")
    warc.write_warc(warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")), path, compression)
    found = warc.read_warc(spark, path)
    rows = sorted((r.record_id, r.record_type, r.refers_to or "", bytes(r.payload or b"").decode()) for r in found.collect())
    one = "<urn:page:1>"
    assert rows == [
        ("<urn:page:1>", "response", "", text),
        ("<urn:page:1>", "response", "", text),
        ("<urn:page:2>", "response", "", ""),
        ("<urn:page:3>", "revisit", one, ""),
        ("<urn:page:4>", "response", "", "short"),
        ("<urn:page:5>", "response", "", "short"),
        ("<urn:page:>", "revisit", one, ""),
    ]
    assert found.where("record_type = 'revisit' and target_uri like 'http://a%'").count() == 1
    assert found.where("record_type = 'none'").count() == 0


def test_archives_without_rows(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_warc(warc.page_records(spark.createDataFrame([], "page_id long, url string, html string")), path)
    assert warc.read_warc(spark, path).count() == 0


ARTICLE = """<html><head><title>T</title><script>x = "</p>"</script></head><body><header>Top</header><nav><a>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One <b>two</b>thr<i>ee</i><p>Four<br>five<!-- no --> six
<div class="ad">Buy</div><form>Mail <input></form><ul><li>a<li>b</ul><p>5 < 6</article><section id="comments"><article class="comment">Me!</article></section>
<footer>&copy;</footer>"""


def test_main_text(spark):
    rows = [(1, "http://h/1", ARTICLE), (2, "http://h/2", None), (3, None, ""), (4, "http://h/4", "plain &lt;text"), (5, "u", "<p>a<script>never closed")]
    found = {r.page_id: r.text for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B One twothree Four five six a b 5 < 6", 2: "", 3: "", 4: "plain <text", 5: "a"}


@pytest.mark.parametrize(
    "html",
    [
        '<div class="layout has-sidebar"><article>The whole story</article><div class="sidebar">Links</div></div>',
        '<div class="no-comments"><main><p>The whole story</p></main></div><div class="comments"><article>Me!</article></div>',
        '<main><div class="has-sidebar"><article>The whole story</article></div><div class="ad">Buy</div></main>',
        '<article class="post no-comments">The whole story</article>',
        '<body class="has-header"><div id="with-ads"><p>The whole <span class="ad">Buy</span>story</p></div>',
    ],
)
def test_a_telling_name_around_the_article_does_not_drop_it(html):
    assert " ".join(text for _, text, _ in main_text.blocks(html)[0]) == "The whole story"


def test_branches_shared_by_a_host_are_removed(spark):
    rows = [(k, f"http://h/{k}", f"<body><div class='top'><p>Same words everywhere</p></div><div class='story'><p>Story number {k}</p></div></body>") for k in range(30)]
    found = main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"Story number {k}" for k in range(30)}


def test_articles_are_judged_by_the_other_pages_of_a_host(spark):
    notice = "<p>Read this notice on every page</p>"
    story = "This is the long and only story with the number"
    layouts = {
        "a": "<main><div>{notice}</div><p>{story} {k}</p></main>",
        "b": "<main>{notice}<p>{story} {k}</p></main>",
        "c": "<article>Teaser {k}</article><div><p>{story} {k}</p></div>",
        "d": "<main><p>{story}</p></main>",
    }
    rows = [(k, f"http://{h}/{k}", html.format(notice=notice, story=story, k=k) + f"<!-- {k} -->") for h, html in layouts.items() for k in range(20)]
    found = main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    wanted = {"a": "{story} {k}", "b": "{story} {k}", "c": "Teaser {k} {story} {k}", "d": "{story}"}
    assert {r.url: r.text for r in found} == {f"http://{h}/{k}": text.format(story=story, k=k) for h, text in wanted.items() for k in range(20)}


def test_nearest_codes_match_a_full_search(spark):
    rng = random.Random(3)  # made-up vectors, a third of them equal
    rows = [(k, [rng.gauss(0, 1) for _ in range(40)] if k % 3 else [1.0, -1.0] * 20) for k in range(300)]
    odd = [(300, None), (301, []), (None, [1.0] * 40), (5, rows[5][1])]
    codes = binary_search.sign_codes(spark.createDataFrame([*rows, *odd], "v long, e array<double>"), "v", "e")
    found = binary_search.nearest_codes(codes, codes.where("id % 7 = 0"), 6).toPandas()
    bits = np.array([r[1] for r in rows]) > 0
    assert found["query_id"].nunique() == 43
    for query, near in found.groupby("query_id"):
        far = (bits != bits[query]).sum(1)
        order = [k for k in np.lexsort((np.arange(300), far)) if k != query][:6]
        near = near.sort_values("rank")
        assert near["neighbour_id"].tolist() == order and near["distance"].tolist() == far[order].tolist()
