"""Main text of made-up pages with and without an article element."""

import time

import pytest

from quarry.llm.page_text import extract_main_text, main_text


def test_article_without_its_surroundings():
    html = """<!DOCTYPE html><head><title>T</title><script>var a="</p>";</script></head><body><nav>menu</nav>
    <div class="cookie-notice">cookies</div><article><h1>Title &amp; more</h1><p><b>One
    two<br>three<p>four &lt;b&gt; <!-- no --> five<div class="ad">buy</div><form>mail</form>
    <section id=comments><p>first!</p></section><ul><li>x<li>y</ul></article><footer>f</footer>"""
    assert main_text(html) == "Title & more\nOne two three\nfour <b> five\nx\ny"


def test_sections_of_an_article_may_have_any_name():
    html = """<article><h2 id="social-impact">Social impact</h2><p id="notice">Much.</p><section id="related-work"><h2>Related work</h2>
    <p>Others did so too.</p></section><section id="comments"><h3>Comments</h3><p>On the method.</p></section>
    <div class="related-posts"><a href="/1">One</a> <a href="/2">Two</a></div></article>"""
    assert main_text(html) == "Social impact\nMuch.\nRelated work\nOthers did so too.\nComments\nOn the method."


@pytest.mark.parametrize("wrapper", [
    '<div class="page has-sidebar"><article>%s</article></div>', '<div class="no-sidebar"><main>%s</main></div>',
    '<article class="post share-enabled">%s</article>', '<form action="/"><div><article>%s</article></div></form>',
    '<div id="menu-open" class="share"><article>%s</article></div>', '<div class="layout has-sidebar">%s</div>',
    '<form id="aspnetForm"><div>%s</div></form><div class="sidebar">x</div>'])
def test_an_article_stays_whatever_is_around_it(wrapper):
    assert main_text(f"<body>{wrapper % '<h1>Title</h1><p>Text of it.</p>'}</body>") == "Title\nText of it."


@pytest.mark.parametrize("name", ["comment", "user-comments", "comment-list", "commentList", "ad-slot", "cookie-notice",
                                  "newsletter-signup", "sidebar", "social share"])
def test_boxes_within_an_article_go(name):
    assert main_text(f'<article><p>One</p><div class="{name}"><p>Other words.</p></div><p>Two</p></article>') == "One\nTwo"
    assert main_text(f'<article><p>One</p><section id="comments"><h2>Comments</h2><div class="comment">Hm.</div></section></article>') == "One"


@pytest.mark.parametrize("source", ["<div>" * 40_000, "<div class=related>x" * 40_000, "<b>" * 40_000 + "</i><h2>" * 40_000,
                                    "<article><section id=related>x" * 20_000])
def test_time_grows_with_the_page_only(source):
    began = time.process_time()
    main_text(source)
    assert time.process_time() - began < 10


def test_odd_pages():
    for html, text in [("", ""), ("plain", "plain"), ("a < b > c", "a < b > c"), ("</p></div>x", "x"),
                       ("<article></article>", ""), ("<p>a<p>b", "a\nb"), ("<script>never closed", "")]:
        assert main_text(html) == text


def test_recurring_subtrees_are_removed(spark):
    page = lambda i, host: (i, f"http://{host}/p{i}", f"<body><div>Welcome to us</div><div><p>Story {i} of {host}</p></div></body>")
    rows = [page(i, "a.example") for i in range(12)] + [page(20, "b.example")]
    rows += [(30 + i, "http://c.example/", "<body><div><p>One copied page</p></div></body>") for i in range(12)]
    rows += [(50, None, None), (51, "not a url", "<div>kept</div>")]
    pages = spark.createDataFrame(rows, "page_id INT, url STRING, html STRING")
    text = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert text[3] == ("Story 3 of a.example", 20)
    assert text[20][0] == "Welcome to us\nStory 20 of b.example"
    assert text[35][0] == "One copied page"
    assert text[50] == ("", 0) and text[51][0] == "kept"
    assert extract_main_text(pages.limit(0)).count() == 0


def test_a_box_on_few_pages_of_a_large_site_is_removed(spark):
    box = "<div>Section box</div>"
    rows = [(i, "http://a.example/", f"<body>{box if i < 8 else ''}<div><p>Story {i}</p></div></body>") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id INT, url STRING, html STRING")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {i: f"Story {i}" for i in range(200)}
