import pytest

from weft.llm.html_text import main_text, page_texts

# a made-up page
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="menu-open">
<header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/b>About us and many other things</a></ul></nav>
<div class="cookie notice">We use cookies to do a great many things for you.</div>
<article><header><h1>A &amp; B</h1></header><p>The <b>fi</b>rst long&nbsp;paragraph
 of the article, with enough text.<br>More of it.<p>Short.</p><script>var a = "<p>no</p>";</script>
<form><label>Name</label><input></form><table><tr><td>cell</td></tr></table></article>
<aside>Related pages that nobody reads</aside><section id="comments"><p>First! A long comment by a reader.</p></section>
<footer>&copy; someone</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == "A & B The first long paragraph of the article, with enough text. More of it. Short. cell"


def test_page_without_article_element():
    text = "A sentence that is long enough to be content. " * 3
    page = f"<body><div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div><div><h2>Title</h2><p>{text}</p><p>End.</p></div></body>"
    assert main_text(page) == f"Title {text.strip()} End."


def test_short_parts_of_a_long_article():
    paragraphs = [f"Paragraph {i} has a good many words, " + "and goes on for quite some time " * 20 + "." for i in range(8)]
    cells, notes = [f"cell {i}" for i in range(20)], [f"Note {i}." for i in range(12)]
    table = "<table>" + "".join(f"<tr><td>{c}</td></tr>" for c in cells) + "</table>"
    section = "<section>" + "".join(f"<div>{n}</div>" for n in notes) + "</section>"
    wanted = " ".join(paragraphs[:4] + cells + paragraphs[4:] + notes)
    inner = "".join(f"<p>{p}</p>" for p in paragraphs[:4]) + table + "".join(f"<p>{p}</p>" for p in paragraphs[4:]) + section
    links = "<div>" + "<a href=/>Link</a> " * 9 + "</div>"
    for element in ("article", "main"):
        page = f"<body>{links * 5}<{element}>{inner}<nav>{links}</nav></{element}>{links * 5}</body>"
        assert main_text(page) == wanted


LONG = "A sentence that is long enough to be content. " * 4
END = "The last words of a long article, with something to say."


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        # made-up pages that leave out end tags, as HTML allows
        (f"<html><head><title>T</title><body><article><p>{LONG}<p>{END}</article>", f"{LONG}{END}"),
        (f"<title>T</title><meta charset=utf-8><article><p>{LONG}</article>", LONG.strip()),
        (f"<head><title>T</title><p>{LONG}<p>{END}", f"{LONG}{END}"),
        (f"<article><p>{LONG}<p class='share'>Share this<p>{END}</article>", f"{LONG}{END}"),
        (f"<article><p>{LONG}<p class=share>Share this<h2>More</h2><p>{END}</article>", f"{LONG}More {END}"),
        (f"<article><ul><li class=ad>Buy it<li>{LONG}<li>{END}</ul></article>", f"{LONG}{END}"),
        (f"<article><table><tr><td class=promo>Buy it<td>{LONG}<tr><th>Total<td>{END}</table></article>", f"{LONG}Total {END}"),
        (f"<article><dl><dt class=ad>Buy<dd>{LONG}<dt>Word<dd>{END}</dl></article>", f"{LONG}Word {END}"),
        (f"<article><ul><li class=menu><ul><li>One<li>Two</ul><li>{LONG}</ul><p>{END}</article>", f"{LONG}{END}"),
        # an article in a main element is the content, cards of other articles are not all of it
        (f"<main><section><h2>Latest headlines</h2><p>Something else happened.</section><article><h1>Title</h1><p>{LONG}</article></main>", f"Title {LONG.strip()}"),
        (f"<main><h1>Title</h1><p>{LONG}<p>{LONG}<p>{END}<div><article>x</article></div></main>", f"Title {LONG}{LONG}{END}"),
    ],
)
def test_hand_written_pages(page, wanted):
    assert main_text(page) == wanted


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p>") == main_text("<!-- x -->") == ""
    assert main_text("only text") == "only text"
    assert main_text("</div></p>text<b") in ("text", "text<b")
    assert main_text("<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "</article>") == "deep"


def test_query(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    rows = page_texts(spark, odd).collect()
    assert len(rows) == pages.count()
    assert all(r.n_chars == len(r.text) for r in rows)
    assert sum(r.n_chars > 0 for r in rows) > len(rows) / 2
