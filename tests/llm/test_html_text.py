"""Main text of web pages, on pages made up for the tests."""

import time

import pytest

from tidewater.llm.html_text import extract_text, main_text


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("plain  text", "plain text"),
    ("<p>a<b>b</b>c<p>d\n e<br>f</p>", "abc d e f"),
    ("<title>t</title><nav>n</nav><article><h1>A &amp; B</h1><p>c &lt; d</p></article><footer>f</footer>", "A & B c < d"),
    ("<body><div class='x ad-box'>buy<div>more</div></div><div class=lead>story</div><aside>s</aside>", "story"),
    ("<article><p>a</p><div id='comments'><p>first!</p></div><p>b</p></article>", "a b"),
    ("<script>var t = '<p>no</p>';</script><style>p{}</style><!-- <p>no</p> --><p>yes</p>", "yes"),
    ("<main><p>m</p></main><p>outside</p>", "m"),
    ("<article> </article><p>only this</p>", "only this"),
    ("1 < 2 and 3 > 2 <a title='>'>x</a> &amp", "1 < 2 and 3 > 2 x &"),
    ("<article><form>f<input></form></p>rest", "rest"),
    ("<script>never closed <p>x</p>", ""),
    ("a <i c '>' <u", "a ' <u"),
    ("<nav>n<ul><li>m</ul></nav><p>a</nav>b</p></div>c", "a b c"),
])
def test_one_page(page, text):
    assert main_text(page)[0] == text


def test_template_of_a_host_is_deleted(spark):
    template = "<div><span>Follow</span> this site</div>"
    rows = [(i, f"https://Site.example/{i}", f"<p>story {i}</p>{template}", "x") for i in range(8)]
    rows += [(20, "https://other.example/", f"<p>alone</p>{template}", "x"), (21, None, template, "x"),
             (22, "not a url", None, "x"), (23, "https://site.example/", "", "x"), (None, "https://site.example/9", template, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    for most in (0, 100):
        got = {r.page_id: r.text for r in extract_text(pages, most_broadcast=most).collect()}
        assert got == {i: f"story {i}" for i in range(8)} | {
            20: "alone Follow this site", 21: "Follow this site", 22: "", 23: "", None: ""}
    assert extract_text(pages.limit(0)).count() == 0


def test_nested_templates_are_deleted(spark):
    links = "<ul><li>A</li></ul>"
    template = f"<div>Follow us{links}</div>"
    rows = [(i, f"https://site.example/{i}", f"<p>story {i}</p>{template}<div>own {i}{links}</div>") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {i: f"story {i} own {i}" for i in range(8)}


def test_menu_and_footer_without_telling_names(spark):
    def page(i):
        return (f"<div class=x1><a href=/>Home</a><a href=/{i}>News</a></div><div class=x2><h1>Story {i}</h1><p>Text {i}</p></div>"
                f"<div class=x3>Imprint<div>Made up {i % 9}</div><div>Contact</div></div>")

    rows = [(i % 7, f"https://site.example/{i}", page(i), "a", "b", "c", "d") for i in range(30)]
    rows += [(50 + i, f"https://copies.example/?utm={i}", page(1), "a", "b", "c", "d") for i in range(20)]
    rows += rows[:3]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, salt string, recurring string, _host string")
    for most in (0, 100):
        found = extract_text(pages, most_broadcast=most)
        assert found.columns == [*pages.columns, "text"]
        got = found.collect()
        assert sorted((r.url, r.text) for r in got) == sorted(
            (url, f"Story {i} Text {i} Imprint Made up {i % 9}") if "site." in url else
            (url, "HomeNews Story 1 Text 1 Imprint Made up 1 Contact")
            for _, url, *_ in rows for i in [int(url.split("/")[-1]) if "site." in url else 1])
        assert {(r.host, r.salt, r.recurring, r._host) for r in got} == {("a", "b", "c", "d")}


@pytest.mark.parametrize("page", ["<div>x" * 20_000, "<a " * 20_000 + "<a '>' ", "<div>" * 20_000 + "</p>" * 20_000,
                                  "<!" * 30_000, "<script>" + "</script " * 20_000, "<ul><li>x" * 20_000 + "</ul>" * 20_000])
def test_time_is_linear(page):
    start = time.perf_counter()
    main_text(page)
    assert time.perf_counter() - start < 2
