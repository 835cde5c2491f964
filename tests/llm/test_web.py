"""Archive records and page text, on records and pages made up for the tests."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from msgstream.llm.html_text import common_lines, extract_text, page_lines
from msgstream.llm.revisits import canonical_url, resolve_revisits

CAPTURES = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>, body string, outcome string"
START = datetime(2026, 3, 2)


def test_canonical_url(spark):
    same = ["http://www.Example.com", "https://example.com:443/#top", "HTTP://user@EXAMPLE.com:80/", " http://example.com/ "]
    other = ["http://example.com/a?b=2&a=1", "https://www2.example.com/a?a=1&b=2#x"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in same + other + [None]], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["example.com/"] * 4 + ["example.com/a?a=1&b=2"] * 2 + [None]


def test_headers_and_outcomes(spark):
    def row(i, hours, status, headers, body=None, url="http://a.example/x"):
        return (i, url, None if hours is None else START + timedelta(hours=hours), status, None if headers is None else list(headers.items()), body, "own")

    stored = {"ETag": '"v1"', "Content-Type": "text/html", "X-Cache": "old", "Date": "1"}
    rows = [
        row(1, 0, 200, stored, "first"),
        row(2, 1, 304, {"etag": 'W/"v1"', "date": "2", "Content-Type": "text/plain", "Connection": "X-Hop", "x-hop": "1"}),
        row(3, 60, 304, {"ETag": '"v2"'}),
        row(4, 70, 200, {"Last-Modified": "Mon"}, "second"),
        row(5, 70, 304, {"Last-Modified": "Mon"}, url="https://www.a.example/x#part"),
        row(6, 200, 304, None),
        row(7, -5, 304, {"ETag": '"v1"'}),
        row(8, 1, 304, {}, url=None), row(9, None, 304, {}), row(10, 3, 404, {}, "gone"),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, CAPTURES)).collect()}
    assert {i: (r.outcome, r.source_id, r.body) for i, r in got.items()} == {
        2: ("resolved", 1, "first"), 3: ("changed", 1, None), 5: ("resolved", 4, "second"), 6: ("unvalidated", 4, "second"),
        7: ("missing", None, None), 8: ("missing", None, None), 9: ("missing", None, None),
    }
    assert dict(map(tuple, got[2].headers)) == {"Content-Type": "text/html", "X-Cache": "old", "etag": 'W/"v1"', "date": "2"}
    assert resolve_revisits(spark.createDataFrame([], CAPTURES)).collect() == []


def test_latest_earlier_response_by_force(spark):
    rng = random.Random(2)
    rows = [(i, f"http://h.example/{rng.randrange(4)}", START + timedelta(hours=rng.randrange(200)), rng.choice([200, 304]), [], str(i), "") for i in range(400)]
    got = {r.record_id: r.source_id for r in resolve_revisits(spark.createDataFrame(rows, CAPTURES)).collect()}
    for i, url, at, status, *_ in rows:
        if status == 304:
            earlier = [(t, j) for j, u, t, s, *_ in rows if s == 200 and u == url and t <= at]
            assert got[i] == (max(earlier)[1] if earlier else None)


def page(body):
    return f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body>{body}</body></html>"


def test_page_text(spark):
    site = "<div>Example Site</div><p>Home</p>{}<p>All rights reserved</p>"
    pages = [
        (1, "http://a.example/1", page(site.format("<p>One &amp; only<br>text&nbsp;here</p><p>Home</p>"))),
        (2, "http://a.example/2?x", page(site.format("<div class='main'>Two <b>bo</b>ld</div>"))),
        (3, "http://b.example/1", page("<nav>Menu</nav><article><h1>T</h1><p>Home<p>body<div class='ad'>buy</div></article><footer>f</footer><section id='comments'>hm</section>")),
        (4, "http://b.example/2", page("<header>x</header><main>Home</main><form>f</form>")),
        (5, "http://lonely.example/", page("<p>Home</p> alone")),
        (6, None, None), (7, "", ""), (8, "no address", "<p>unclosed <i>text"), (9, "http://a.example/9", page("<p>long</p>" * 30_000)),
    ]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string").coalesce(1)
    got = {r.page_id: r.text for r in extract_text(frame).collect()}
    assert got.pop(9) == " ".join(["long"] * 30_000)
    assert got == {1: "One & only text here Home", 2: "Two bold", 3: "T Home body", 4: "Home", 5: "Home alone", 6: "", 7: "", 8: "unclosed text"}
    assert extract_text(frame.filter("false")).collect() == []


def test_elements_without_end_tags():
    def text(body):
        return " ".join(line for line, _ in page_lines(page(body)))

    for start, item, end in [("<select>", "<option>x", "</select>"), ("<nav><ul>", "<li>x", "</ul></nav>"), ("<nav>", "<i>x", "</nav>")]:
        assert text(start + item * 300 + end + "<article>Text</article>") == "Text"
    for item in ("<p>x", "<td>x", "<tr><td>x", "<b>x"):
        assert text(f"<article>{item * 300}</article><p>later").replace(" ", "") == "x" * 300
    assert text("<article><ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td><p>e<td>f</table>g</article>h") == "a b c d e f g"
    assert text("<b>x<article>one</b> two</article>") == "one two"


def test_class_names_leave_articles_in():
    def text(body):
        return " ".join(line for line, _ in page_lines(page(body)))

    article = "<article>Text <span class='ad'>buy</span>here</article>"
    for name in ("content-sidebar-wrap", "has-sidebar", "comments-open", "sidebar", "widget comments"):
        assert text(f"<div class='{name}'><p>x</p><div id='{name}'>{article}</div></div>") == "Text here"
        assert text(f"<main class='{name}'>Text</main>") == text(f"<article id='{name}'>Text</article>") == "Text"
    assert text("<div class='has-sidebar'>Text<div class='Sidebar left'>no</div></div>") == "Text"
    assert text(f"<main>{article}<div id='comments'><article class='comment'>no</article></div></main>") == "Text here"


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for trial in range(600):
        a, b = ([rng.choice("abcdefghij"[: 1 + trial % 10]) for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = [a[i] for i in sorted(common_lines(a, b, rng.choice([5, 2**20])))]
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(x in rest for x in shared)


def test_what_is_around_an_article_does_not_matter():
    def text(body):
        return " ".join(line for line, _ in page_lines(page(body)))

    article = "<article><h2 class='header'>Title</h2>Text</article>"
    for around in ("form", "aside", "header", "dialog"):
        assert text(f"<{around}><p>x</p>{article}</{around}>") == "Title Text"
    for teaser in ("<div class='sidebar'><article>Teaser</article></div>", "<aside><article>Teaser</article></aside>", "<div class='ad'><main>Buy</main></div>"):
        assert text(f"<form>{article}{teaser}</form>") == text(teaser + article) == "Title Text"
    assert text("<form><p>All in a form</p><input></form>") == "All in a form"
    assert text("<p>Text</p><form>Search</form>") == "Text"
    assert text("a<big>bc</big>d<img src=x>e<ruby>f<rt>g</rt></ruby>h<br>i") == "abcdefgh i"


def test_partitions_make_no_difference(spark):
    """Pages made up for the test: two to a host, one of them alone, with a template around text of their own."""
    pages = [(i, f"http://h{i // 2}.example/{i % 2}", page(f"<p>Site {i // 2}</p><p>Menu</p><p>Own {i}</p><p>Menu</p><p>End</p>")) for i in range(41)]
    want = {i: f"Own {i}" for i in range(40)} | {40: "Site 20 Menu Own 40 Menu End"}
    for n in (1, 8, 40):
        frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(n)
        assert {r.page_id: r.text for r in extract_text(frame).collect()} == want


def test_articles_are_compared_with_the_neighbouring_page(spark):
    """Pages made up for the test: an offer that the site repeats is an article too, and two articles share a passage."""
    offer = "<article><h2>Offer</h2><p>Buy now</p></article>"
    pages = [(i, f"http://a.example/{i}", page(f"<p>Site</p>{offer}<article><p>Own {i}</p><p>Shared passage</p></article>{offer}")) for i in range(5)]
    pages += [(i, "http://b.example/", page("<article>Same</article><p>End</p>")) for i in (5, 6, 6)] + [(7, "http://c.example/", page(offer + "<main>Text</main>"))]
    pages += [(None, "http://d.example/1", page("<p>Site</p><p>One</p>")), (None, "http://d.example/2", page("<p>Site</p><p>Two</p>"))] * 2
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    want = [(i, f"Own {i} Shared passage") for i in range(5)] + [(5, "Same"), (6, "Same"), (6, "Same"), (7, "Offer Buy now Text")]
    assert sorted((r.page_id, r.text) for r in got if r.page_id is not None) == want
    assert sorted(r.text for r in got if r.page_id is None) == ["One", "One", "Two", "Two"]
