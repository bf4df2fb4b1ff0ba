"""Main text of made-up pages, and the minimum cut against all labellings."""

import random
import time
from itertools import product

import pytest

from streamlens.llm.main_text import content_side, extract_main_text, main_text

LONG = "This paragraph tells the story at some length, with clauses, commas and a proper end."

PAGES = {
    # An article among menus, adverts and a footer; character references and white space.
    f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>code</p>";</script></head><body>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="ad">Buy this now.</div>
    <article><h1>A &amp; B</h1><p>{LONG}<br>Next\n\t line &lt;b&gt; &#233;</p><p>Yes.</p></article>
    <footer>&copy; someone</footer></body></html>""": f"A & B\n{LONG} Next line <b> é\nYes.",
    # No article element: only length, links and names tell.
    f"""<div id="topMenu"><a href=1>One</a> <a href=2>Two</a></div><div class=wrap><h2>Head</h2><p>{LONG}<p>{LONG}
    <p>Short.</div><div><a href=1>More</a> | <a href=2>of</a> | <a href=3>these</a></div>
    <div class="cookie-notice"><p>{LONG}</p></div>""": f"Head\n{LONG}\n{LONG}\nShort.",
    # Reader comments, a form and a sidebar stand inside or beside the article; a form wraps the whole page.
    f"""<form action=x><header><h1>Site</h1></header><main><header><h1>Title</h1></header><p>{LONG}</p>
    <ul><li>first<li>second</ul><table><tr><td>1<td>2</table><section id="comments"><article><p>{LONG}</p></article></section>
    <form><label>Your name</label><input value=a></form></main><aside><p>{LONG}</p></aside></form>""":
    f"Title\n{LONG}\nfirst\nsecond\n1\n2",
    "just text": "just text", "": "", None: "", "<p": "", "<!-- only --><br>": "", " \n<p> </p>": "",
    "<article>a<p hidden>b</p><div style='x'>c</article>": "a\nc",
}


def test_made_up_pages(spark):
    rows = [(i, "u", html, "a column of the same name") for i, html in enumerate(PAGES)] * 2
    found = extract_main_text(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, text STRING"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    want = [(i, "u", text, len(text)) for i, text in enumerate(PAGES.values())]
    assert sorted(map(tuple, found.collect())) == sorted(want * 2)


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id LONG, url STRING, html STRING")).count() == 0


@pytest.mark.parametrize("seed", range(60))
def test_cut_is_minimal(seed):
    draw = random.Random(seed)
    count = draw.randrange(1, 10)
    evidence = [draw.randrange(-9, 10) for _ in range(count)]
    ties = [(a, b, draw.randrange(6)) for b in range(count) for a in range(b) if draw.random() < 0.5]
    cost = lambda content: (sum(abs(e) for e, c in zip(evidence, content) if (e > 0) != c and e) +
                            sum(tie for a, b, tie in ties if content[a] != content[b]))
    assert cost(content_side(evidence, ties)) == min(map(cost, product([False, True], repeat=count)))


def test_long_pages_take_time_in_proportion():
    def seconds(blocks):
        page = "".join(f"<p>{LONG}</p>" if i % 7 else f"<div class=ad>{i}</div>" for i in range(blocks))
        start = time.process_time()
        assert main_text(page).count("\n") == blocks - blocks // 7 - 1
        return time.process_time() - start

    seconds(700)
    assert seconds(70_000) < 40 * seconds(7_000)
