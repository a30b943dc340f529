"""Main text of web pages. All pages here are made up for the tests."""

import pytest

from tastelake.llm.maintext import main_text, main_text_report, with_main_text

LONG = ["The river rose for three days before anyone in the village thought of moving the boats to higher ground.",
        "By the fourth morning the lower street was under water, and the baker sold his bread from a window upstairs.",
        "Nobody was hurt, but the bridge that joined both halves of the village was gone when the water fell again."]


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Flood</title><style>p {{ margin: 0 }}</style></head><body>{body}</body></html>"


PARAGRAPHS = "".join(f"<p>{x}</p>" for x in LONG)
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>Weather and traffic</a></li></ul>"


@pytest.mark.parametrize("body", [
    f"<header>Daily News</header><nav>{MENU}</nav><article><h1>Flood</h1>{PARAGRAPHS}<p>Short.</p></article><footer>&copy; 2020</footer>",
    # Blocks without telling elements or names.
    f"<div>{MENU}</div><div><h1>Flood</h1>{PARAGRAPHS}<p>Short.</p></div><div><a href='/i'>Imprint</a> <a href='/p'>Privacy</a></div>",
    # Names instead of elements, one wrapper around everything, and sections within the article.
    f"<div class='page has-sidebar'><div class='topMenu'>{MENU}</div><div id='content'><h1>Flood</h1><section>{PARAGRAPHS}</section>"
    "<section><p>Short.</p></section></div><div class='sidebar'><p>A long story about something else that nobody reads.</p></div></div>",
    # What stands within the article but is not part of it.
    f"<main><article><header><h1>Flood</h1></header><div class='ad-slot'>Buy a boat today and pay for it next year!</div>{PARAGRAPHS}"
    "<form><p>Your address</p><input name='q'></form><script>var x = '<p>no</p>';</script><p>Short.</p>"
    f"<section id='comments'><article><p>{LONG[0]} I was there, and it was worse than that.</p></article></section></article></main>",
    f"<div class='cookie-notice'>We use cookies to make this page better for you and for us.</div><article><h1>Flood</h1>{PARAGRAPHS}"
    "<p>Short.</p></article><aside>More stories</aside>",
    # Left-out end tags, and a page that is cut off.
    f"<article><h1>Flood</h1><p><b>{LONG[0]}<br><p>{LONG[1]}<p>{LONG[2]}<p>Short.",
])
def test_the_article_stays_whole_and_alone(body):
    assert main_text(page(body)).split("\n") == ["Flood", *LONG, "Short."]


def test_references_and_white_space():
    text = main_text("<article><p>Fish &amp; chips\n\t &lt;hot&gt; &#233;t&eacute;</p>\n<p> <i>one</i>two </p><p> </p><ul><li>a<li>b</ul></article>")
    assert text == "Fish & chips <hot> été\nonetwo\na\nb"


def test_pages_without_main_text():
    assert [main_text(x) for x in (None, "", " ", "<nav><a href='/'>Home</a></nav>", "<!-- nothing -->", "<", "<p></p>")] == [
        "", "", "", "", "", "<", ""]
    assert main_text("no markup at all") == "no markup at all"


def test_a_long_page_keeps_every_block():
    blocks = [f"Block {i} has some words of its own." if i % 7 else f"{i}" for i in range(20_000)]
    assert main_text("<article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article>") == "\n".join(blocks)


def test_report_has_a_row_for_each_row(spark):
    rows = [(1, "u", page(f"<article>{PARAGRAPHS}</article>"), "x"), (1, "u", page(f"<article>{PARAGRAPHS}</article>"), "x"),
            (2, None, None, "x"), (None, "v", "<article><p>😀 é</p></article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [tuple(r) for r in main_text_report(pages).collect()]
    text = "\n".join(LONG)
    assert sorted(found, key=str) == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", "😀 é", 3)], key=str)
    assert with_main_text(pages).columns == ["page_id", "url", "html", "text"]
    assert main_text_report(pages.limit(0)).count() == 0
