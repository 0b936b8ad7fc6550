"""Main text of pages written for the test, each with known furniture around a known text."""

from __future__ import annotations

import pytest

from salesmart.llm import main_text

BODY = ["A first paragraph with enough words to look like the text of an article.", "Short.",
        "A second paragraph & more, over\n   two lines.", "The end of it comes here, after a few more words."]
PARAGRAPHS = "".join(f"<p>{p.replace('&', '&amp;')}</p>" for p in BODY)
TEXT = "\n".join(" ".join(p.split()) for p in BODY)
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"

LONG = "We and our partners would like to tell you a great many things that have nothing to do with this page. " * 5

PAGES = {
    "article": f"<html><head><title>T</title><script>var a='</p><p>x';</script></head><body>{MENU}<div class=ad>Buy this "
               f"now, it is cheap and good</div><article>{PARAGRAPHS}</article><footer>&copy; someone</footer></body></html>",
    "no article": f"<body><div id='menu'>Home | News</div><div class='content'>{PARAGRAPHS}</div>"
                  f"<div class='sidebar'>Other things to read on this site today</div>"
                  f"<div id=comments><p>I like this text a lot, thank you for it</p></div></body>",
    "unclosed": f"<header class='site-header'>Site name</header><main><p>{'<p>'.join(BODY).replace('&', '&amp;')}"
                f"<form><input name=q><button>Go</button></form></main><aside>More of it</aside>",
    "hidden": f"<article>{PARAGRAPHS}<div style='display: none'>secret</div><!-- <p>old</p> --><style>p{{}}</style></article>",
    "wrapper named after a sidebar": f"<body>{MENU}<div class='layout has-sidebar'><article>{PARAGRAPHS}</article><div "
                                     f"class='sidebar'>Other things to read on this site</div></div></body>",
    "page in a form": f"<form id=f>{MENU}<div>{PARAGRAPHS}</div><div class=ad>Buy this now</div></form>",
    "teasers below": f"<div>{PARAGRAPHS}</div>" + "<article><h3>More</h3><p>Read on</p></article>" * 3,
    "far end": f"<article>{PARAGRAPHS.replace('<p>The end', '<div></div>' * 9 + '<p>The end')}</article>",
    "long notice and comments outside": f"<body><div class='cookie-notice'>{LONG}</div><article>{PARAGRAPHS}</article>"
                                        f"<section id=comments>{f'<p>{LONG}</p>' * 4}</section></body>",
    "long notice and comments inside": f"<article><div class=notice><p>{LONG}</p></div>{PARAGRAPHS}<div class='ad'>{LONG}</div>"
                                       f"<ol class='comment-list'>{f'<li>{LONG}</li>' * 4}</ol></article>",
    "short text beside a long advert": f"<div class='ad'>{LONG}</div><article>{PARAGRAPHS}</article>",
    "inline": "<article>" + PARAGRAPHS.replace("first", "<b>fi</b>rst").replace("words", "<a title='a > b'>words</a>") + "</article>",
}


@pytest.mark.parametrize("name", PAGES)
def test_text_without_furniture(name):
    assert main_text.main_text(PAGES[name]) == TEXT


def test_odd_rows(spark):
    long_page = "<article>" + "<p>one more line of text</p>" * 20_000 + "</article>"
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<nav>only a menu</nav>"), (4, "u", "plain &eacute; text"),
             (4, "u", "plain &eacute; text"), (5, "u", "<" * 3000 + "a"), (None, "u", long_page), (6, "u", "<p>a<br>b &#x1F600;")]
    rows = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, text int")
    got = sorted(((r.page_id, r.url, r.text[:20], r.n_chars) for r in main_text.main_texts(rows).collect()), key=str)
    assert got == sorted([(1, "u", "", 0), (2, None, "", 0), (3, "u", "", 0), (4, "u", "plain é text", 12),
                          (4, "u", "plain é text", 12), (5, "u", "<" * 20, 3001), (None, "u", "one more line of tex", 439_999),
                          (6, "u", "a b 😀", 5)], key=str)
    assert main_text.main_texts(rows.limit(0)).collect() == []
