"""Tests for article extraction on synthetic sites, including ones without semantic tags or class names."""

from html import escape
from random import Random

import pytest

from rankshelf.llm.extraction import infer_templates, extract_main_text
from rankshelf.llm.markup import Page
from rankshelf.llm.queries import page_texts
from rankshelf.llm.templates import Template, extract_article
from rankshelf.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, with_conflicting_columns, write_corpus

MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)
NOTICE = "We use small files to remember you, and by reading on you agree to all of our terms."
LAYOUTS = {
    "semantic": """<header><h1>Daily Made-Up</h1></header><nav><ul>{menu}</ul></nav><main><article><header>
        <h1>{title}</h1><p>By {aside}</p></header>{first}<div class="ad-slot">{advert}</div>{rest}
        <footer>{notice}</footer></article><section id="comments">{comments}</section></main><aside>{aside}</aside>""",
    "nameless": """<div class="a"><ul>{menu}</ul></div><div class="b">{notice}</div><div class="c"><div class="d">
        <h1>{title}</h1>{first}<div class="e">Tell your friends about us!</div>{rest}<div class="f">{menu}</div></div>
        <div class="g"><h3>Readers say</h3>{comments}</div></div><div class="h">{advert}</div>""",
    "numbered": """<div class="c1">{menu}</div><div class="c2">{advert}</div><div class="c3"><h1>{title}</h1></div>
        <div class="c4" id="post-{number}">{first}{rest}</div><div class="c5">{comments}</div>
        <div class="c6">{notice}""",
    "table": """<table><tr><td class="top" colspan=2>{notice}<tr><td class="l">{menu}<p>{aside}<td class="r">
        <h1>{title}</h1>{first}{rest}</table><center>{advert}</center>""",
    "wrapped": """<form id="page"><div class="menu">{menu}</div><div class="layout with-sidebar"><div class="story">
        <h1>{title}</h1>{first}<form><label>Mail</label><button>Go</button></form>{rest}</div>
        <div class="sidebar">{aside}</div></div></form>""",
    "inset": """<div class="k">{menu}</div><div class="m"><h1>{title}</h1>{first}{rest}{discussion}</div>""",
    "bare": """<div><ul>{menu}</ul></div><div>{advert}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div><h3>Readers say</h3>{comments}</div><div>{notice}</div>""",
}


def generate_page(rng: Random, layout: str, page_index: int) -> tuple[str, str]:
    """Return a page's HTML and article text. Most articles share two lines that must not be treated as boilerplate."""
    title, blocks = prose(rng, 6), [
        prose(rng, rng.randint(15, 60)) + " <&>" for _ in range(rng.randint(2, 6))
    ]
    blocks += ["A much quoted line.", "And its sequel."] * (page_index % 4 > 0)
    first, *rest = [
        f"<p>\n  {escape(block).replace(' ', '  <i> </i>', 1)}</p>" for block in blocks
    ]
    comments = "".join(
        f'<div class="z"><b>Reader</b><p>{prose(rng, 30)}</p></div>'
        for _ in range(rng.randrange(9))
    )
    parts = {
        "menu": MENU,
        "notice": NOTICE,
        "aside": prose(rng, 12),
        "advert": prose(rng, 10),
        "comments": comments,
    }
    parts["discussion"] = f'<div class="n"><h3>Have your say</h3>{comments}</div>' * (
        page_index % 3 > 0
    )
    body = LAYOUTS[layout].format(
        title=title, first=first, rest="".join(rest), number=page_index, **parts
    )
    head = f"<!DOCTYPE html><html><head><title>{title}</title><script>var a = '</p><p>x';</script></head>"
    return f"{head}<body>{body}</body></html>", "\n".join([title, *blocks])


@pytest.fixture(scope="module")
def extracted(spark, tmp_path_factory):
    rng = Random(0)
    samples = [
        (layout, *generate_page(rng, layout, i))
        for layout in LAYOUTS
        for i in range(20)
    ]
    pages = [
        (i, f"https://{layout}.example/{i}", html)
        for i, (layout, html, _) in enumerate(samples)
    ]
    rows = page_texts(
        spark, write_corpus(tmp_path_factory.mktemp("pages"), pages=pages)
    ).collect()
    assert len(rows) == len(samples) and all(
        row.n_chars == len(row.text) for row in rows
    )
    return [
        (samples[row.page_id][0], row.text, samples[row.page_id][2]) for row in rows
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extracted, layout):
    for _, text, article in (row for row in extracted if row[0] == layout):
        assert text == article


@pytest.mark.parametrize(
    "shares",
    [{"semantic": 40, "nameless": 3}, dict.fromkeys(LAYOUTS, 20)],
    ids=["second layout", "no majority"],
)
def test_infers_one_template_per_host_layout(spark, shares):
    rng = Random(0)
    samples = [
        generate_page(rng, layout, i)
        for layout, count in shares.items()
        for i in range(count)
    ]
    rows = [(f"https://mixed.example/{i}", *page) for i, page in enumerate(samples)]
    pages_df = create_local_df(spark, rows, "url string, html string, wanted string")
    templates_df = infer_templates(pages_df)
    assert_same_rows(
        extract_main_text(pages_df, templates_df).select("url", "text"),
        pages_df.select("url", "wanted").collect(),
    )
    assert templates_df.count() == len(shares)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        (
            "<P>a<B>b</B> c<br>d<p>&lt;p&gt; &amp;amp; &#x1F600; &eacute",
            "ab c\nd\n<p> &amp; 😀 é",
        ),
        (
            '<p title="a > b">x<!-- <p>no</p> -->y</p><p>&nbsp;</p><style>p{}</style>',
            "xy",
        ),
        ("<p>cut off<script>never closed <p>no", "cut off"),
        ("<p>cut off<a href='x", "cut off"),
        (
            "</div></p><p>a <a href='/'>link</a> inside <span hidden>secret</span>text",
            "a link inside text",
        ),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>",
            "one\ntwo\na\nb",
        ),
        (
            "<header><h1>Site</h1></header><main><header><h1>Title</h1>by me</header><p>Story</main>",
            "Title\nStory",
        ),
        (
            "<h1>A</h1><p>b<div><h2>Comments (2)</h2><p>c</div><div><h3>Comments on d</h3></div>",
            "A\nb\nComments on d",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_without_template(html, text):
    assert extract_article(Page(html), Template()) == text


def test_handles_duplicates_missing_hosts_and_long_pages(spark):
    html, article = generate_page(Random(1), "semantic", 1)
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [("https://copies.example/", html, article)] * 5 + [
        (None, html, article),
        ("", "<p>x", "x"),
    ]
    rows += [("https://empty.example/", None, "")] * 4 + [
        ("no url", long_text.replace("\n", "<p>"), long_text)
    ]
    pages_df = create_local_df(spark, rows, "url string, html string, wanted string")
    pages_df = with_conflicting_columns(pages_df, "text", "host", "template")
    result_df = extract_main_text(pages_df, infer_templates(pages_df))
    assert_same_rows(
        result_df.selectExpr("text = wanted", "host", "template"),
        [(True, "host", "template")] * len(rows),
    )
