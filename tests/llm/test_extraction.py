"""Main text of made-up pages and of a table."""

from __future__ import annotations

import html
import random
import re
import time

from corpus import read

from tessella.llm import extraction, jobs
from tessella.llm.html_tree import Page, align

PAGES = "page_id long, url string, html string"


def test_articles_of_a_table(spark, mid_dir):
    got = {r.page_id: (r.text, r.n_chars) for r in jobs.page_text(spark, mid_dir).collect()}
    for r in read(spark, mid_dir, "pages").itertuples():
        article = re.sub("</?b>", "", re.search("<article>(.*)</article>", r.html, re.S)[1])
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert got[r.page_id] == (text, len(text))


def test_template_is_learned_without_an_article_element(spark):
    """Text that stays the same on a host's pages goes, even where nothing marks it; copies of one page teach nothing."""
    page = "<html><body><div class=top><p>Welcome to our site</p></div><div class=text><h2>Title {0}</h2><p>Story {0} of <i>the</i> day</p><p>More {0}</p></div><div class=end><p>Made by us</p></div></body></html>"
    rows = [(i, "http://site.example/a", page.format(i * 7)) for i in range(8)]
    rows += [(100 + i, "http://copies.example/a", page.format(1)) for i in range(8)] + [(200, None, page.format(2)), (201, "http://one.example", page.format(3))]
    got = {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == f"Title {i * 7} Story {i * 7} of the day More {i * 7}" for i in range(8))
    whole = "Welcome to our site Title {0} Story {0} of the day More {0} Made by us"
    assert all(got[100 + i] == whole.format(1) for i in range(8)) and got[200] == whole.format(2) and got[201] == whole.format(3)


def test_odd_pages(spark):
    cases = {
        None: "", "": "", "plain &amp; text": "plain & text", "<article>a<br>b<p>c&nbsp;d<p>e</article>": "a b c d e", "<main>x<aside>no</aside>y</main>z": "x y",
        "<div id='main-menu'>no</div><p>yes": "yes", "<article><header><h1>T</h1></header>b<footer>no</footer></article>": "T b", "<header>no</header><p>1 < 2": "1 < 2",
        "<script>if (a<b) '</p>'</script><p title='a>b'>t</p>": "t", "<!-- <p>no</p> --><p>in<b>li</b>ne</p>": "inline", "<article>x<div class='comments'><p>no</p></div></article>": "x",
        "<p>" + "<b>" * 3000 + "deep" + "<!": "deep", "<td>a<td>b<tr>c": "a b c", "<article><p>" + "long text " * 50_000: ("long text " * 50_000).strip(),
        "<style>p{}": "", "<p>a<span class=ad>no</span>b": "ab", "<p hidden>no</p>a": "a", "<article>&lt;b&gt;</article>": "<b>",
    }
    rows = [(i, f"http://h{i}.example/", h) for i, h in enumerate(cases)]
    got = {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(rows + rows[:3], PAGES)).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert extraction.main_text(spark.createDataFrame([], PAGES)).collect() == []


def test_names_that_describe_a_page_hide_nothing():
    cases = {
        "<body class='has-sidebar sticky-header'><p>a</p><div class=sidebar>no</div>": "a", "<article class='post no-comments'>a<div id=comments><article>no</article></div></article>": "a",
        "<div class='sidebar-right'><main class=search>a</main>no</div>": "a", "<div class='with-sidebar'>a</div><div class='left-sidebar'>no</div>": "a", "<nav><article>no</article></nav>a": "a",
    }
    assert [" ".join(t for _, t in Page(h).blocks) for h in cases] == list(cases.values())


def test_template_longer_than_the_articles(spark):
    page = "<body><div class=top><p>{0}</p></div><div class=text><p>Story {1}</p></div></body>"
    rows = [(i, "http://site.example/a", page.format("Welcome to our site. " * 20, i)) for i in range(8)]
    assert {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(rows, PAGES)).collect()} == {i: f"Story {i}" for i in range(8)}


def texts(spark, pages: list[str]) -> list[str]:
    """The article of each page of one host."""
    rows = [(i, f"http://site.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in extraction.main_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_a_teaser_is_not_the_article(spark):
    assert texts(spark, ["<div>A long story that fills the page</div><article>Read on</article>"]) == ["A long story that fills the page Read on"]


def test_a_quotation_on_all_pages_stays_in_the_article(spark):
    page = "<p>Welcome</p><article><p>Story {0} of the day</p><blockquote>Know thyself</blockquote></article>"
    assert texts(spark, [page.format(i) for i in range(8)]) == [f"Story {i} of the day Know thyself" for i in range(8)]


def test_templates_of_large_pages_and_of_two_layouts(spark):
    large = ["<div class=top>Welcome</div>" + "".join(f"<h2>{i} {k}</h2><p>text {k * i}</p>" for k in range(1, 400 + i)) + "<div class=end>Made by us</div>" for i in range(1, 7)]
    assert texts(spark, large) == [" ".join(f"{i} {k} text {k * i}" for k in range(1, 400 + i)) for i in range(1, 7)]
    one, other = "<div class=top>Welcome</div><div class=text>Story {0}</div>", "<div class=shop>Buy now</div><div class=item>Chair {0}</div><div class=law>No returns</div>"
    assert texts(spark, [(other if i % 3 else one).format(i) for i in range(36)]) == [f"{'Chair' if i % 3 else 'Story'} {i}" for i in range(36)]


def test_long_broken_pages_take_linear_time():
    """Made-up pages of about a megabyte: open quotes, tags without an end, stray end tags, deep elements."""
    cases = ["<p a='b " * 120_000, "<p a='b>x" * 120_001, "<b><i>" * 80_000 + "</b><p>x</p>" * 50_000, "<div>" * 100_000 + "</p></ul>" * 60_000, "<a " * 300_000, "<a " * 300_000 + ">"]
    begin = time.process_time()
    pages = [Page(c) for c in cases]
    assert time.process_time() - begin < 20
    deep = pages[3]
    assert len(align(deep.parents, deep.labels, deep.parents, deep.labels)) == len(deep.labels)


def brute_size(one: Page, other: Page, a: int = 0, b: int = 0) -> int:
    """The size of the largest mapping, by trying every pair of siblings."""
    x, y = ([n for n, p in enumerate(t.parents) if p == at] for t, at in ((one, a), (other, b)))

    def row(i: int, j: int) -> int:
        if i == len(x) or j == len(y):
            return 0
        both = brute_size(one, other, x[i], y[j]) + row(i + 1, j + 1) if one.labels[x[i]] == other.labels[y[j]] else 0
        return max(both, row(i + 1, j), row(i, j + 1))

    return 1 + row(0, 0)


def test_alignment_is_the_largest():
    rng = random.Random(4)

    def tree(depth: int) -> str:
        return "".join(f"<{(n := rng.choice(['div', 'ul', 'table']))}>{tree(depth - 1)}</{n}>" for _ in range(rng.randint(0, 4))) if depth else ""

    for _ in range(150):
        one, other = Page(tree(3)), Page(tree(3))
        found = align(one.parents, one.labels, other.parents, other.labels)
        assert len(found) == len(set(found.values())) == brute_size(one, other)
        assert all(one.labels[a] == other.labels[b] and (not a or found[one.parents[a]] == other.parents[b]) for a, b in found.items())
        assert all((a < c) == (found[a] < found[c]) for a in found for c in found if one.parents[a] == one.parents[c])


def test_alignment_keeps_order():
    one, other = Page("<div><h1>a</h1><p>b</p><ul><li>c</ul></div>"), Page("<div><p>x</p><table><tr><td>y</table><ul><li>z</ul></div>")
    place = {one.labels[a]: other.labels[b] for a, b in align(one.parents, one.labels, other.parents, other.labels).items()}
    assert place == {"": "", "div.": "div.", "p.": "p.", "ul.": "ul.", "li.": "li."}
