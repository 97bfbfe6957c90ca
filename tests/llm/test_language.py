"""Language of pages: held-out accuracy, and how evidence combines."""

from __future__ import annotations

from corpus import read

from tessella.llm import language

PAGES = "page_id long, url string, html string"


def test_pages_without_a_declaration(spark, mid_dir):
    """A third of the pages lose their declaration, a few get a wrong one; the text and the host make up for it."""
    pages = read(spark, mid_dir, "pages").sort_values("page_id")
    truth = {r.page_id: r.html.split('lang="')[1][:2] for r in pages.itertuples()}
    rows = []
    for n, r in enumerate(pages.itertuples()):
        declared = "" if n % 3 == 0 else ' lang="en"' if n % 17 == 0 else f' lang="{truth[r.page_id]}"'
        rows.append((r.page_id, r.url, r.html.replace(f' lang="{truth[r.page_id]}"', declared, 1)))
    got = language.identify_languages(spark.createDataFrame(rows, PAGES)).toPandas()
    assert len(got) == len(rows) and got.probability.between(0.25, 1).all()
    assert (got.language == got.page_id.map(truth)).mean() >= 0.97


def test_odd_pages(spark):
    german = "<html lang='de-AT'><p>der die das und nicht eine schöne zeit</p>"
    rows = [(i, "http://a.example.de/", german) for i in range(20)] + [(30, "http://a.example.de/", None), (31, None, ""), (32, "nonsense", "<html lang='xx'>"), (33, "http://b.example.de/", "")]
    rows += [(40 + i, "http://c.example.fr/", "<html lang='fr'><p>le la les et une belle journée</p>") for i in range(20)]
    got = {r.page_id: r for r in language.identify_languages(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(got) == len(rows) and got[0].language == got[30].language == got[33].language == "de"
    assert got[32].declared is None and got[30].probability > got[33].probability > 0.25
    assert language.identify_languages(spark.createDataFrame([], PAGES)).collect() == []


def test_languages_come_from_the_declarations(spark):
    """Made-up pages of five languages; one code stands on two pages only."""
    words = {"it": "gli della questo sono anche perché molto bello", "fr": "les des cette sont aussi parce très belle", "nl": "het een niet zijn ook omdat heel mooi", "sv": "och att det som inte också mycket vacker", "de": "der die und nicht auch weil sehr schön"}
    rows = [(100 * n + i, f"http://{x}{i % 3}.example.org/", f"<html lang='{x}'><p>{text} {text}</p>") for n, (x, text) in enumerate(words.items()) for i in range(12)]
    rows += [(1000 + n, f"http://new{n}.example.org/", f"<html><p>{text}</p>") for n, text in enumerate(words.values())]
    rows += [(2000 + i, "http://odd.example.org/", f"<html lang='qq'><p>{words['it']}</p>") for i in range(2)]
    got = {r.page_id: r for r in language.identify_languages(spark.createDataFrame(rows, PAGES)).collect()}
    for n, x in enumerate(words):
        assert {got[100 * n + i].language for i in range(12)} == {got[1000 + n].language} == {x}
    assert got[2000].language == "it" and got[2000].declared is None
    alone = language.identify_languages(spark.createDataFrame(rows[60:65], PAGES)).collect()
    assert {(r.language, r.probability) for r in alone} == {("und", 1.0)}


def test_a_page_is_no_evidence_for_itself(spark):
    """A made-up page alone on its host is left with the shares of all pages, half and half."""
    page = "<html lang='{}'><p>{}</p>"
    rows = [(i, f"http://h{i % 5}.example.com/", page.format("en", "the and of this with")) for i in range(30)] + [(50 + i, "http://g.example.com/", page.format("de", "der die das und nicht")) for i in range(30)]
    rows += [(100, "http://single.example.com/", None)]
    got = {r.page_id: r for r in language.identify_languages(spark.createDataFrame(rows, PAGES)).collect()}
    assert 0.5 < got[100].probability < 0.52
