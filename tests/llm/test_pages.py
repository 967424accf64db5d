"""Page text and web archives, on pages made up for these tests."""

import gzip
import hashlib
import io
import os

import pytest

from tidemark.llm import html, warc

SCHEMA = "page_id long, url string, html string, text string"


def text_of(page):
    return html.parse(page).text()


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav>Menu</nav><article><h1>A  title</h1><p>One<b>two</b><p>three<br>four</article><footer>&copy; x</footer>", "A title Onetwo three four"),
        ("<body><div class='cookie-notice'>ok?</div><div id=main><p>Text<ul><li>a<li>b</ul></div><div class=comments><p>First!</div>", "Text a b"),
        ("<header>Site</header><main><header><h1>T</h1></header><aside>more</aside><p>x</main>", "T x"),
        ("<p>a<script>if (a<b) '</p>'</script>b<!-- c > --><style>p{}</style>c<form>d<input></form>", "abc"),
        ("<p>open <b>never closed", "open never closed"),
        ("<!-- never closed <p>x", ""),
        ("</p></div>stray", "stray"),
        ("<div class='content has-sidebar'><p>Text</div>", "Text"),
        ("<article class='post no-comments'><p>Text</article>", "Text"),
        ("<div id='search-results-page'><p>Text</div><div class='cookie-notice top'>ok?</div>", "Text"),
        ("<form id=aspnet><div class=menu>Home</div><article><p>Text</article></form>", "Text"),
        ("<form><p>Text</p><div class=site-footer>x</div></form>", "Text"),
        ("<div>Text</div><form>Your name</form><div class=comments><article>First!</article></div>", "Text"),
        ("<p>Text <span class='ad'><span>buy</span> cheap <span>p<span>il</span>ls</span></span> goes on", "Text goes on"),
        ("<a" * 20_000 + "<p title='" * 20_000, "<a" * 20_000 + "<p title='" * 20_000),
    ],
)
def test_text_of_a_page(page, text):
    assert text_of(page) == text


def test_repeated_subtrees_of_a_site_are_removed(spark):
    page = lambda i, box: f"<body><div><div class=top>Welcome to our site</div><p>Story number {i} is about {'word ' * 20}{i}</p><div>{box}</div></body>"
    pages = [(i, "http://a.example/x", page(i, "Read our other stories"), "clash") for i in range(20)]
    # One site shows its box once only; copies of one page do not make a template of their text.
    pages += [(100, "http://b.example/", page(100, "Read our other stories"), None)]
    pages += [(200 + i, f"http://c.example/{i}", page(7, f"box {i}"), None) for i in range(20)]
    pages += [(None, None, None, None)]
    df = spark.createDataFrame(pages, SCHEMA).drop("text")
    got = {r.page_id: r.text for r in html.extract(df).collect()}
    assert got[3].startswith("Story number 3") and "Read our" not in got[3] and "Welcome" not in got[3]
    assert got[100].startswith("Welcome") and got[100].endswith("Read our other stories")
    assert "Story number 7" in got[205] and got[None] == ""
    assert html.extract(df.limit(0)).count() == 0


def test_a_repeated_paragraph_inside_main_is_removed(spark):
    story = lambda i: f"<h2>Summary</h2><p>Story number {i} is about {'word ' * 20}{i}</p><p>It ends well.</p><p>Yes.</p>"
    page = lambda i, text: f"<body><div>Side {i}</div><main>{text}<p>Our letter comes every week.</p></main></body>"
    pages = [(i, "http://a.example/x", page(i, story(i).replace("well", f"after {i} days"))) for i in range(20)]
    pages += [(100 + i, "http://copies.example/x", page(i, story(7))) for i in range(20)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3].startswith("Summary Story number 3") and got[3].endswith("It ends after 3 days. Yes.")
    assert "Story number 7" in got[105] and "It ends well." in got[105]


@pytest.mark.parametrize("size", [12, 60])
def test_sentences_shared_by_articles_stay_and_a_notice_on_every_page_goes(spark, size):
    shared = "<p>Released under the terms of a free licence.</p>"
    notice = "<p>Our letter comes every week, for free.</p>"
    page = lambda i: f"<main><p>Story number {i} is about {'word ' * 20}{i}</p>{shared if i % 2 else ''}{notice}</main>"
    pages = [(i, f"http://a.example/news/{i}", page(i)) for i in range(size)]
    pages += [(1000 + i, f"http://a.example/{i}", page(i).replace(notice, "")) for i in range(size)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all("letter" not in text and ("free licence" in text) == (i % 2 == 1) for i, text in got.items())


def test_more_pages_of_a_host_bring_no_template_back(spark):
    page = lambda i: f"<p>Story number {i} is about {'word ' * 20}{i}</p>" + ("<div>Section menu</div>" if i < 10 else "")
    pages = [(i, "http://a.example/x", page(i)) for i in range(200)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all("menu" not in text and f"number {i} " in text for i, text in got.items())


def test_a_notice_longer_than_short_pages_is_removed(spark):
    notice = "This site is run by volunteers. " * 8
    pages = [(i, "http://a.example/x", f"<p>Note {i} is short.</p><div>{notice}</div>") for i in range(20)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Note {i} is short." for i in range(20)}


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>" + "é" * 200 + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>"
    pages = [(5, "http://a/1", long), (3, "http://a/2", long), (9, None, long), (3, "http://a/2", long), (None, "x y\n", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_streams(df, str(tmp_path / "streams"))
    index = warc.normalise(spark, str(tmp_path / "streams"), str(tmp_path / "records"))
    got = sorted((tuple(r) for r in warc.read_records(index).collect()), key=repr)
    want = []
    for page_id, _, body in pages:
        raw = (body or "").encode()
        refers = 3 if body == long and page_id != 3 else None
        want.append((page_id, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if refers else "response", refers))
    assert got == sorted(want, key=repr)
    # Each member can be read alone, and the sidecar says where it is.
    for name in os.listdir(tmp_path / "records"):
        if name.endswith(".gz"):
            whole = (tmp_path / "records" / name).read_bytes()
            for line in (tmp_path / "records" / (name + warc.INDEX_SUFFIX)).read_text().splitlines():
                record, offset, size = line.split()
                assert record.encode() in gzip.decompress(whole[int(offset) : int(offset) + int(size)])
    warc.write_streams(df.limit(0), str(tmp_path / "none"))
    assert warc.read_records(warc.normalise(spark, str(tmp_path / "none"), str(tmp_path / "none-records"))).count() == 0


def test_a_cut_archive_is_an_error():
    with pytest.raises(EOFError):
        list(warc.records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")))
