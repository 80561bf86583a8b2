"""Main text of web pages. All pages here are made up for the tests."""

import pytest

from lakeforge.llm.pages import block_tree, decide, main_text, with_main_text

STORY = "<p>" + "The river rose again on Monday and closed the lower road. " * 6

PAGES = {
    "": "",
    "   ": "",
    "<!-- only a comment": "",
    "<article><h1>A&amp;B</h1><p>one<br>two&nbsp;three  <b>fo</b>ur<p>x &lt; y &am</article>": "A&B\none two three four\nx < y &am",
    "<nav><a href='/'>Home</a></nav><article><p>Yes.</p></article><footer>&copy; all rights</footer>": "Yes.",
    '<main><script>var t="</p>";</script><style>p{}</style><p>Text.</p><form>Name <input></form></main>': "Text.",
    "<article><p>Body.</p><div class='comment-list'><p>I disagree with all of this.</p></div></article>": "Body.",
    "<article><p>Body.</p></article><div id=cookieNotice>We use cookies.</div><aside>Weather</aside>": "Body.",
    "<article><p>Cut off in a tag <a href='/some": "Cut off in a tag",
    "<article><div><p>Unclosed<div>boxes</article><div class=ad>Buy</div>": "Unclosed\nboxes",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert main_text(html) == PAGES[html]


def test_unmarked_page_keeps_its_paragraphs_only():
    menu = "<ul>" + "<li><a href='/x'>Local news</a></li>" * 6 + "</ul>"
    page = f"<body><div>{menu}</div><div>{STORY}{STORY}{STORY}</div><div>{menu}</div></body>"
    assert main_text(page).split("\n") == [STORY[3:].strip()] * 3


def test_article_text_stays_and_what_surrounds_it_goes():
    tree = block_tree()
    for words in (1, 4, 15, 60, 400):
        for before in ([0, 0], [5, 1], [30, 0.1]):
            assert decide(tree, [1, *before, words, 0.1, 20, 0]) == 1
            assert decide(tree, [-1, *before, words, 0.1, 20, 0]) == 0


def test_long_pages_and_unclosed_tags_take_linear_time():
    assert len(main_text("<article>" + "<p>word" * 100_000).split("\n")) == 100_000
    assert main_text("<div>" * 100_000 + "</b></i>" * 100_000 + '<a href="' * 100_000) == ""


def test_pages_table(spark):
    rows = [(1, None, "x"), (1, "<article>Hi</article>", None), (1, "<article>Hi</article>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in with_main_text(pages).collect()) == [(1, ""), (1, "Hi"), (1, "Hi")]
    assert with_main_text(pages.limit(0)).count() == 0
