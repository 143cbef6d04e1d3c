"""Deep, unclosed and numbered markup of made-up pages."""

import json

import pytest

from lakeshore.llm import html_text

SCHEMA = "page_id long, url string, html string"
PARTS = "<script>var leak=1;</script><nav>menu <div>more menu</div></nav>one <b>bold</b> word<div>two</div>three"


def texts(spark, pages):
    rows = [(i, f"https://site.invalid/{i}", html) for i, html in enumerate(pages)]
    return {row.page_id: row.text for row in html_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize("before, after", [("<div>" * n, "</div>" * n) for n in (3, 62, 190, 205, 3000)] +
                         [("<font>" * 60, ""), ("<font>" * 5000, ""), ("<b><div>" * 300, "</b>" * 300)])
def test_depth_neither_hides_nor_leaks_text(before, after):
    assert html_text.main_text(f"<body>{before}{PARTS}{after}</body>", None, frozenset()) == "one bold word\ntwo\nthree"


def test_deep_blocks_end_where_they_close():
    deep = "<div>" * 250
    assert html_text.main_text(f"{deep}a<div>b</div>c<p>d<p>e<span>f</span></p>g", None, frozenset()) == "a\nb\nc\nd\nef\ng"


def test_numbered_names_share_one_slot(spark):
    def page(i):
        return (f"<body><nav>Home</nav><article id='post-{i}' class='p{i} post'><h1>Title {i}</h1><p>Text number {i} of many.</p></article>"
                f"<div class=legal>All pages say this.</div></body>")

    assert set(texts(spark, [page(i) for i in range(40)]).items()) == {(i, f"Title {i}\nText number {i} of many.") for i in range(40)}
    sizes = []
    for n in (50, 800):
        whole = html_text.slots(html_text.parse(page(0)))
        for i in range(1, n):
            whole = html_text.merge(whole, html_text.slots(html_text.parse(page(i))))
        sizes.append(len(json.dumps(whole)))
    assert sizes[1] < sizes[0] + 50
