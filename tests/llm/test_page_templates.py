"""Main text of made-up web pages in several layouts."""

import random

from sensorflow.llm.page_templates import Page, page_texts

PAGES = "page_id long, url string, html string, host string, regions string"


def prose(seed, n=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


def extracted(spark, rows):
    found = page_texts(spark.createDataFrame([(i, url, html, "x", "y") for i, url, html in rows], PAGES)).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


FULL = """<!DOCTYPE html><html><head><title>T &amp; more</title><style>p{{}}</style><script>var a="</p><article>";</script></head>
<body class="with-sidebar"><header><h1>Site name</h1></header><nav role=navigation><ul><li><a href="/">Home</a><li>News</ul></nav>
<div id="cookie-notice">We use cookies</div><!-- <p>old</p> --><main><article class="post-12"><header><h1>Title {k}</h1></header>
<p>{a}&nbsp;caf&eacute;<br>next <b>bold</b>
 word<p>5 &lt; 6 &amp;amp; so on<ul><li>one<li>two</ul><hr>loose text<form>Your name <input></form><div class="adBox ad">Buy</div>
<aside>Read also</aside></article></main><section id="comments"><article><p>Nice post {k}</p></article></section>
<div class="right sidebar"><p>{b}</p></div><footer>&copy; 2020</footer></body></html>"""


def test_article_without_what_stands_around_it(spark):
    rows = [(k, f"http://one.org/{k}", FULL.format(k=k, a=prose(k), b=prose(99))) for k in range(3)]
    rows.append((7, "http://alone.org/", FULL.format(k=7, a=prose(7), b=prose(98))))
    expected = {k: f"Title {k}\n{prose(k)} café next bold word\n5 < 6 &amp; so on\none\ntwo\nloose text" for k in (0, 1, 2, 7)}
    assert extracted(spark, rows) == expected


def test_layout_without_telling_names(spark):
    """The region and its constant line follow from comparing the pages of the host."""
    page = """<body><div class=k><a href=/>Home</a> <a href=/b>About</a></div><div class=l><h1>{t}</h1><div class=m>Send this text to a friend</div>
    <div class=n><p>{a}</p><p>{b}</p></div></div><div class=o>Made with care</div>"""
    rows = [(k, f"http://two.org/{k}", page.format(t=f"title {k}", a=prose(k), b=prose(1))) for k in range(12)]
    assert extracted(spark, rows) == {k: f"title {k}\n{prose(k)}\n{prose(1)}" for k in range(12)}


def test_passages_and_pages_that_repeat_stay(spark):
    page = "<html><body><article><h1>{t}</h1><p>{a}</p></article></body></html>"
    copies = [(k, "http://copies.org/", page.format(t="same", a=prose(5))) for k in range(15)]
    common = [(20 + k, "http://common.org/", page.format(t=k, a=prose(5 if k % 3 else k))) for k in range(15)]
    expected = {k: f"same\n{prose(5)}" for k, *_ in copies} | {20 + k: f"{k}\n{prose(5 if k % 3 else k)}" for k in range(15)}
    assert extracted(spark, copies + common) == expected


def test_odd_pages(spark):
    long = "word " * 200_000
    rows = [
        (1, None, None), (2, "no host", ""), (3, "http://a.org", "just text &amp; more"), (4, "http://b.org", "<article><p>cut off <b>he"), (None, "http://c.org", "<p>x</p>"),
        (6, "http://d.org", f"<article><p>{long}</p></article>"), (7, "http://e.org", "<script>never closed <p>x"), (8, "http://f.org", "<p>a < b <a \"unclosed <p>c</p>"),
        (9, "http://g.org", "<nav>only a menu</nav>"), (10, "http://h.org", "</div></p><article></article>"),
    ]
    found = extracted(spark, rows)
    assert found == {1: "", 2: "", 3: "just text & more", 4: "cut off he", None: "x", 6: long.strip(), 7: "", 8: found[8], 9: "", 10: ""} and found[8].startswith("a < b")
    assert extracted(spark, []) == {}


def test_unclosed_markup_takes_linear_time():
    for part in ('<a "', "<a '", "<!--", "<script ", "<!", "<style>", "</", "<a b"):
        assert Page("start" + part * 50_000).blocks[0][1] == "start"
    deep = Page("<article>" + "<div>" * 20_000 + "inside" + "</div>" * 20_000 + "after</article>")
    assert [(path.count("/") > 1, text) for path, text, *_ in deep.blocks] == [(True, "inside"), (False, "after")]
