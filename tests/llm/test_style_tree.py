"""Tests for main text extraction: HTML parsing, site template learning and edge cases."""

import html
import math
import re

import pytest
from forgepulse.llm.html_blocks import PageTree
from forgepulse.llm.style_tree import extract_main_text, build_site_style_trees
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def flat(text: str) -> str:
    return " ".join(text.split())


def site(spark, html_pages, host="a.example"):
    return make_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"https://{host}/{i}", page) for i, page in enumerate(html_pages)],
    )


def collect_texts(df) -> list[str]:
    return [row.text for row in df.orderBy("page_id").collect()]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a<b>b</b> c<br>d<p>e", ["ab c", "d", "e"]),
        ('<script>x="</p><p>no"</script><STYLE>p{}</style>yes<!-- <p>no -->', ["yes"]),
        ("<p>1 < 2 &amp;&#x20;3 &gt; 2 &amp;lt; &am</p>", ["1 < 2 & 3 > 2 &lt; &am"]),
        ("<p title='a>b' class=\"c>d\">\n a \t b </p></div></p>c", ["a b", "c"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        ("<title>no</title>yes<svg/>!<script>never closed", ["yes!"]),
        (
            "a <video><source src=x>No player</video>b <canvas>No chart</canvas>",
            ["a b"],
        ),
        ("text<p class='cut", ["text"]),
        ("&#" + "1" * 5000 + ";", ["�"]),
    ],
)
def test_parses_blocks_from_valid_and_malformed_html(markup, blocks):
    assert [text for _, text in PageTree(markup).blocks] == blocks


def test_learns_template_per_host_without_markup_hints(spark):
    def make_page(page_id: int) -> str:
        return (
            f"<div>{generate_text(900, 12)}</div><div><h2>Title {page_id}</h2><p>{generate_text(page_id)}</p>"
            f"<p>Every article has this line.</p></div>"
            f"<div><div>{generate_text(901, 80)}</div><div>{page_id} visitors</div></div>"
        )

    other_host_df = make_df(
        spark, PAGES_SCHEMA, [(99, "https://other.example/", make_page(99))]
    )
    texts = collect_texts(
        extract_main_text(
            site(spark, map(make_page, range(8))).union(other_host_df),
            trust_markup=False,
        )
    )
    assert texts[:8] == [
        flat(f"Title {n} {generate_text(n)} Every article has this line.")
        for n in range(8)
    ]
    assert flat(generate_text(901, 80)) in texts[8]


def test_computes_content_and_presentation_entropy_of_merged_nodes(spark):
    pages = [f"<div>{'<p></p>' * (n % 2)}same</div><i>{n}</i>" for n in range(8)]
    nodes = sorted(
        build_site_style_trees(site(spark, pages * 2)).collect(),
        key=lambda node: node.key,
    )
    root, div_node = nodes
    assert (root.n_pages, root.content, root.presentation) == (8, 1, pytest.approx(0))
    assert div_node.content == pytest.approx(0)
    assert div_node.presentation == pytest.approx(math.log(2, 8) * (1 - 0.9**2))


def test_removes_page_specific_boilerplate_using_markup_hints(spark):
    semantic_page = (
        "<header><h1>Site</h1></header><div>Teaser</div>"
        "<main><article><header><h1>Title</h1></header>"
        f"<p>{generate_text(1)}<span class='ad'>Buy</span></p><ul><li><a href=x>Source</a></ul>"
        "<form><label>Mail</label></form><footer>Tags</footer></article>"
        f"<section id='readerComments'><article>{generate_text(2, 300)}</article></section></main>"
    )
    form_wrapped_page = (
        f"<form><div class='has-sidebar'><div><h1>Title</h1><p>{generate_text(3)}</div><aside>More</aside>"
        "<ul><li><a href=/>Home</a></ul><p hidden>No</p><p class='cookie-notice'>Agree</div></form>"
    )
    assert collect_texts(
        extract_main_text(site(spark, [semantic_page, form_wrapped_page]))
    ) == [
        flat(f"Title {generate_text(1)} Source"),
        flat(f"Title {generate_text(3)}"),
    ]


# Each template renders the title, then parts a, b and c. The class names carry no semantic hints.
TEMPLATES = {
    "boxed": "{ad}<div class=p><h1>{title}</h1><p>{a}<p>{b}<p>{c}</div>{talk}",
    "flat": "{ad}<h1 class=t>{title}</h1><div class=p><p>{a}<p>{b}<p>{c}</div>{talk}",
    "bare": "<div>{ad}</div><div><h1>{title}</h1><p>{a}<p>{b}<p>{c}</div><div>{talk}</div>",
    "cells": "<table><tr><td>{ad}<td><h2>{title}</h2><p>{a}<p>{b}<p>{c}<td>{talk}</table>",
    "main": "<main><div class=p><h1>{title}</h1><p>{a}<p>{b}<p>{c}</div>{talk}{ad}</main>",
    "beside": "<main><article><h1>{title}</h1><p>{a}<p>{b}<p>{c}</article>{talk}</main>",
    "nested": "<article><h1>{title}</h1><p>{a}<p>{b}<p>{c}<div><article>{ad}</article></div>",
    "declared": "<article><h1>{title}</h1><div class=p>{a} {b}</div><div class=e>{c}</div>",
    "paragraphs": "{ad}<div class=p><h1>{title}</h1><div>{a}</div><div>{b}</div><div>{c}</div>",
    "sections": "<section><h1>{title}</h1>{a} {b}</section><section>{c}</section>{talk}",
    "quoted": "<h1>{title}</h1><p class=p>{a}<p class=q>{b}<p class=p>{c}</p>{talk}",
    "listed": "<h1>{title}</h1><p class=p>{a}<p class=q>{b}</p><ul><li>{c}</ul>{talk}",
    "blocks": "<h1>{title}</h1><div class='b p'>{a} {b}</div><div class='b q'>{c}</div>{talk}",
    "ending": "<div><h1>{title}</h1><div class=p>{a} {b}</div><div class=e>{c}</div>{talk}</div>",
    "split": (
        "<div class=s><h1>Site</h1></div>{ad}<div class=h><h2>{title}</h2></div>"
        "<div class=w><div class=p>{a}</div><div class=e>{b} {c}</div></div>{talk}"
    ),
}


def test_excludes_ads_and_comments_without_markup_hints(spark):
    rows = []
    for host, template in TEMPLATES.items():
        for n in range(10):
            sizes = {"title": 6, "a": 5 if n == 3 else 150, "b": 60, "c": 30}
            parts = {
                name: generate_text(1000 * size + n, size)
                for name, size in sizes.items()
            }
            comments = (
                f"<div class=k><b>R{k}</b><p>{generate_text(9 * n + k)}</div>"
                for k in range(n % 5)
            )
            boilerplate = {
                "ad": f"<div class=z>{generate_text(500 + n, 15)}</div>",
                "talk": f"<div class=y><h3>{n} voices</h3>{''.join(comments)}</div>",
            }
            markup = template.format(**parts, **boilerplate)
            rows.append(
                (len(rows), f"//{host}/{n}", markup, flat(" ".join(parts.values())))
            )
    result_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    )
    assert dict(result_df.select("url", "text").collect()) == {
        url: text for _, url, _, text in rows
    }


# Same title and part order as TEMPLATES, but in markup that is also used for boilerplate.
HEADED_TEMPLATES = {
    "lower": "<article><header><h2>{title}</h2></header><p>{a}<p>{b}<p>{c}</article>",
    "named": "<div><div class=entry-header><h1>{title}</h1></div><div class=p>{a} {b} {c}</div>",
    "boxed": "<div class=post><header><h2>{title}</h2></header><div class=p>{a} {b} {c}</div>",
    "among": "<div><header><h1>{title}</h1></header><p>{a}<h2 class=sub-header>{b}</h2><p>{c}",
    "parts": "<article><h1>{title}</h1><p>{a}<section><header><h2>{b}</h2></header>{c}</section>",
    "table": "<article><h1>{title}</h1><p>{a}<table><tr class=header><th>{b}<tr><td>{c}</table>",
    "anchors": (
        "<article><h1 id=cookie-recipes>{title}</h1><p>{a}<h2 id=related-work>{b}</h2><p>{c}"
        "<p style='Visibility: hidden'>No<h2 id=comments>Comments</h2></article>"
    ),
}


@pytest.mark.parametrize("n_pages", [1, 10])
def test_keeps_article_headers_and_removes_site_header(spark, n_pages):
    rows = []
    for host, template in HEADED_TEMPLATES.items():
        for n in range(n_pages):
            sizes = {"title": 6, "a": 150, "b": 4, "c": 30}
            parts = {
                name: generate_text(1000 * size + n, size)
                for name, size in sizes.items()
            }
            markup = (
                f"<div id=page><header><h1>Site</h1></header>{template.format(**parts)}"
            )
            rows.append(
                (len(rows), f"//{host}/{n}", markup, flat(" ".join(parts.values())))
            )
    result_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    )
    assert dict(result_df.select("url", "text").collect()) == {
        url: text for _, url, _, text in rows
    }


def test_keeps_article_repeated_across_pages_of_a_host(spark):
    pages = [
        f"<div class=ad>{n}</div><article><h1>Same</h1>story</article>"
        for n in range(9)
    ]
    assert collect_texts(extract_main_text(site(spark, pages))) == ["Same story"] * 9


def test_handles_edge_case_pages(spark):
    long_text = flat(generate_text(1, 50_000))
    rows = [
        (1, None, None, ""),
        (2, "", "", ""),
        (3, "not an address", "just 😀 text", "just 😀 text"),
        (None, None, "<div>" * 3000 + "deep", "deep"),
        (5, "http://a.example", f"<p>{long_text}", long_text),
        *[(6, "http://b.example", "<div>again</div>", "again")] * 4,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    )
    assert_rows(
        extract_main_text(pages_df),
        [(i, url, text, len(text)) for i, url, _, text in rows],
    )
    assert_rows(extract_main_text(make_df(spark, PAGES_SCHEMA, [])), [])
