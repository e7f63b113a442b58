"""Archives, text extraction and URL filters on small made-up pages."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from logwarden.llm.main_text import extract_main_text, main_text
from logwarden.llm.url_trust import RULES, UrlRule, judge_urls
from logwarden.llm.warc import archive_records, read_warc, write_warc
from logwarden.session import run_dir

SCHEMA = "page_id long, url string, html string, host string"
# All pages below are made up for these tests.
ARTICLE = ("<html><head><title>T</title><script>var a='</p><nav>';</script></head><body><header>Site</header>"
           "<nav><a href='/a'>Menu</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1>"
           "<p>First <b>bold<br> line.<p>Second\n  one.<aside>Related</aside><form>Mail<input></form>"
           "<div class='comments'><p>Nice!</p></div></article><div id='sidebar'>More</div><footer>&copy;</footer>")


def test_declared_frame_is_left_out():
    assert main_text(ARTICLE) == "A & B\nFirst bold line.\nSecond one."
    assert main_text("") == "" and main_text("plain &lt;text") == "plain <text"
    assert main_text("<p>open 'quote <a title=\"x>y\">link</a>") == "open 'quote link"


def test_repeated_branches_of_a_site_are_cut(spark):
    page = "<body><div class=top>Welcome to our site</div><div class=story><p>Story {0} is {0}.</p></div></body>"
    rows = [(i, f"http://h.test/{i}", page.format(i * 7919), "x") for i in range(20)]
    rows += [(100, "http://alone.test/", page.format(1), "x"), (101, None, None, None), (102, "http://h.test/", "", None)]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].text == f"Story {i * 7919} is {i * 7919}." for i in range(20))
    assert found[100].text == "Welcome to our site\nStory 1 is 1."
    assert (found[101].text, found[101].n_chars, found[102].text) == ("", 0, "")


def test_repeated_notice_in_articles_is_cut(spark):
    page = ("<article><h1>Tale {0}</h1><div>Join our readers today</div><h2>Background</h2><p>Story {0} is {0}.</p>"
            "<div>Part {0}</div></article>")
    rows = [(i, f"http://h.test/{i}", page.format(i * 7919), None) for i in range(20)]
    for row in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect():
        n = row.page_id * 7919
        assert row.text == f"Tale {n}\nBackground\nStory {n} is {n}.\nPart {n}"


def test_changing_menus_beside_articles_are_cut(spark):
    """Menus that differ on every page, without any telling tag or name, on a site of 150 pages."""
    rng = random.Random(4)
    menu = lambda: " ".join(rng.sample(["cars", "news", "sport", "food", "music", "film", "books", "travel", "home", "work"], 5))
    page = "<div class=x>{}</div><div class=y>Before {}: w{} is new</div><article><ul><li>{}</ul><p>Story {}</article><div><p>{}</div>"
    rows = [(i, f"http://h.test/{i}", page.format(menu(), i, i * 7, "salt" if i % 2 else f"oil {i % 40}", i, menu()), None)
            for i in range(150)]
    for row in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect():
        i = row.page_id
        assert row.text.split("\n")[0] == f"Before {i}: w{i * 7} is new" and row.text.split("\n")[-1] == f"Story {i}"


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "with-comments", "search-results", "search"])
def test_wrappers_of_articles_stay(name):
    assert main_text(f"<div class='{name}'><article><p>Story</p></article><nav>Menu</nav></div>") == "Story"
    assert main_text(f"<div class='{name}'><p>A long story</p></div><p>End</p>") == "A long story\nEnd"


def test_long_menus_and_comments_are_left_out():
    menu = "<nav>" + "".join(f"<li><a href='/{i}'>Section number {i}</a>" for i in range(30)) + "</nav>"
    comments = "<div id='comments'>" + "<article class='comment'><p>A long remark of a reader.</p></article>" * 9 + "</div>"
    for story in ("<article><p>Short story</p></article>", "<main><p>Short story</p></main>"):
        assert main_text(menu + story + comments) == "Short story"
        assert main_text(f"<form action='/'>{menu}{story}{comments}</form>") == "Short story"
        assert main_text(f"{menu}<article><p>Short story</p>{comments}</article>") == "Short story"


def test_sections_named_by_their_titles_stay():
    page = "<article><p>A</p><h2 id=search>B</h2><section id='related-work'><p>C</p></section><div class=ad>D</div></article>"
    assert main_text(page) == "A\nB\nC"


def test_text_around_and_in_several_articles_stays():
    page = "<div class=post><p>The story</p></div><article>Teaser</article><article><p>Part two</p></article>"
    assert main_text(page) == "The story\nTeaser\nPart two"


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, compression):
    rows = [(3, "http://a/\r\nX: y", "same", None), (1, "http://b/", "same", None), (2, None, None, None),
            (5, "http://c/", "", None), (4, "http://d/", "é\r\n\r\nWARC/1.1\r\n", None), (None, "http://e/", "same", None)]
    path = run_dir(spark, "warc-test")
    write_warc(archive_records(spark.createDataFrame(rows, SCHEMA)), path, compression)
    found = {r.record_id: r for r in read_warc(spark, path).collect()}
    assert len(found) == len(rows)
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    first, copy = found["<urn:page:1>"], found["<urn:page:3>"]
    assert (first.record_type, bytes(first.payload), first.payload_digest) == ("response", b"same", digest)
    assert (copy.record_type, copy.payload, copy.refers_to, copy.payload_length) == ("revisit", None, "<urn:page:1>", 4)
    assert copy.target_uri == "http://a/%0D%0AX: y" and copy.payload_digest == digest
    assert bytes(found["<urn:page:4>"].payload) == "é\r\n\r\nWARC/1.1\r\n".encode()
    assert found["<urn:page:5>"].refers_to == "<urn:page:2>" and found["<urn:page:2>"].target_uri is None
    revisits = read_warc(spark, path, payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 2
    assert "Filter" not in revisits._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")


def test_longest_rule_decides(spark):
    urls = {"https://WWW.Example.com/en/x?q": ("www.example.com/en/", "allow"), "http://example.com/en/": ("example.com/en/", "block"),
            "http://a.com": (None, "allow"), "http://a.com/x": ("com/", "allow"), "http://b.net/es/1#f": ("net/es/", "block"),
            "http://xcom/": (None, "allow"), "no host": (None, "allow"), None: (None, "allow")}
    rows = [(i, u, None, "x") for i, u in enumerate(urls)]
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert found == dict(enumerate(urls.values()))


def test_distrust_runs_against_links(spark):
    link = "<a class=x href='{}'>l</a>".format
    rows = [(1, "http://spam.test/", "", None), (2, "http://friend.test/", link("http://spam.test/buy"), None),
            (3, "http://good.test/", link("//news.test/") + link("/own"), None), (4, "http://news.test/", None, None)]
    rules = [UrlRule("block", "spam.test/"), UrlRule("allow", "good.test/")]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_distrust_reaches_every_linking_host(spark):
    link = "<a href='http://{}/'>l</a>".format
    urls = [(f"http://bad{i}.spam.test/", "") for i in range(40)]
    urls += [(f"http://farm{i}.test/", link("bad0.spam.test")) for i in range(30)]
    urls += [("http://good.test/", link("bad1.spam.test") + link("news.test")), ("http://news.test/", link("good.test")),
             ("http://reader.test/", link("good.test"))]
    rows = [(i, url, page, None) for i, (url, page) in enumerate(urls)]
    rules = [UrlRule("block", "spam.test/"), UrlRule("allow", "good.test/")]
    found = {r.host: r.verdict for r in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()}
    assert {h for h, v in found.items() if v == "allow"} == {"good.test", "news.test", "reader.test"}
