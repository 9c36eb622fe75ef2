"""Main text of small pages that are made up for these tests."""

import pytest

from roomscope.llm.main_text import extract_main_text, main_text

LONG = "The river rose in the night, and by morning the lower fields, the road and the mill stood in water."
NEXT = "Nobody was hurt, but the bridge stays closed until the end of the week."
BODY = f"<p>{LONG}</p><p>{NEXT}</p>"

PAGES = {
    "": "",
    "   <!-- nothing -->": "",
    "plain text": "plain text",
    f"<nav><a href=/>Home</a></nav><article><h1>Flood</h1>{BODY}</article><footer>&copy; Paper</footer>": f"Flood\n{LONG}\n{NEXT}",
    # Without any element that names the article.
    f"<div id=menu><a href=/a>News</a> <a href=/b>Sport</a></div><div><h1>Flood</h1>{BODY}<p>Short.</p></div>"
    f"<div class='side-bar sidebar'><p>{LONG}</p></div>": f"Flood\n{LONG}\n{NEXT}\nShort.",
    f"<table><tr><td><a href=/a>News, sport, weather, and more</a><td>{BODY}</table>": f"{LONG}\n{NEXT}",
    # Siblings of the best container.
    f"<body><h1>Flood</h1><div>{BODY}{BODY}</div><div>{BODY}</div><div><a href=/x>{LONG}</a></div><div>Menu</div>":
        f"Flood\n{LONG}\n{NEXT}\n{LONG}\n{NEXT}\n{LONG}\n{NEXT}",
    # Notices, adverts, forms and comments beside and in the article.
    f"<div class=cookie-notice><p>{LONG}{LONG}</p></div><main><article><header><h1>Flood</h1></header>{BODY}"
    f"<div class=adBox>Buy, buy, buy</div><form><label>Mail</label><input><button>Send</button></form>"
    f"<aside>{LONG}</aside></article><section id=comments><article><p>{LONG}{LONG}{LONG}</p></article></section></main>":
        f"Flood\n{LONG}\n{NEXT}",
    f"<header class='top'><h1>The Paper</h1></header><article>{BODY}<ul class=comment-list><li>{LONG}</ul></article>": f"{LONG}\n{NEXT}",
    # Words that only say what else a page has, and a form around the whole page.
    f"<body class='has-sidebar'><form id=f><div class='with-comments'><article>{BODY}</article></div></form>": f"{LONG}\n{NEXT}",
    # Character references, white space, scripts with tags, open elements and broken markup.
    "<article><p>A &amp;amp; B\n\t&nbsp; C &lt;b&gt;<br>D<script>var t='</p><p>no</p>';</script></article>": "A &amp; B C <b> D",
    "<article><p><b>One<p>Two</b> three<ul><li>Four<li>Five</ul><img alt='>'>six</article": "One\nTwo three\nFour\nFive\nsix",
    "<article>1 < 2 </ > <p title='a>b'>x</p><!-- open": "1 < 2\nx",
    "<article><p hidden>no</p><p style='display: none'>no</p><span aria-hidden=true>no</span>yes</article>": "yes",
}


@pytest.mark.parametrize("html", PAGES)
def test_article_is_kept_and_the_rest_goes(html):
    assert main_text(html) == PAGES[html]


def test_deep_and_long_pages_end():
    assert main_text("<div>" * 20000 + "deep" + "</div>" * 30000) == "deep"
    assert main_text('<a b="' * 20000) == ""
    assert len(main_text("<article>" + BODY * 20000).split("\n")) == 40000


def test_every_row_gives_one(spark):
    rows = [(1, "u", BODY, 7), (1, "u", BODY, 7), (None, None, None, None), (2, "é", "<p>é😀</p>", 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    text = f"{LONG}\n{NEXT}"
    assert found == sorted([(1, "u", text, len(text))] * 2 + [(None, None, "", 0), (2, "é", "é😀", 2)], key=str)
    assert extract_main_text(pages.limit(0)).collect() == []
