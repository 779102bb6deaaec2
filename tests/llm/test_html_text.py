import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwake.llm.html_text import (
    TextDensityConfig,
    find_dense_regions,
    extract_main_text,
    with_main_text,
)
from tests.llm.corpus import pages, generate_text, to_sorted_tuples
from tests.support import get_physical_plan

ONE = generate_text(1, 40)
TWO = generate_text(2, 60)
OTHER = generate_text(3, 70)
LINKS = "".join(f'<li><a href="/{i}">Section number {i}</a>' for i in range(30))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}</p>"


@pytest.mark.parametrize(
    "html",
    [
        f"<title>x</title><header>{OTHER}</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside>"
        f"<div>{OTHER}</div><section id=comments><article>{OTHER}</article></section><footer>{OTHER}",
        f'<body class="sidebar"><div class="has-sidebar"><div class="cookie-bar">{OTHER}</div><div>{ARTICLE_HTML}'
        f'<form>{OTHER}</form><p class=ad>{OTHER}<div style="display: none">{OTHER}</div></div></div>',
        f"<div><div><div>Welcome to our site</div></div></div><div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div></div>"
        f"<div><ul>{LINKS}</ul></div><div><div>All rights reserved. {generate_text(4, 14)}</div></div>",
        f"<article><header><h1>Title</h1></header><div><div>{ONE}</div></div><div class=advert>{OTHER}</div>"
        f"<script>x = '</p>{OTHER}'</script><!-- {OTHER} --><div><div><a href=x>Yes.</a></div></div>{TWO}</article>",
    ],
    ids=["elements", "classes", "no hints", "interrupted"],
)
def test_extracts_only_article_text(html):
    assert extract_main_text(html) == f"Title\n\n{ONE}\n\nYes.\n\n{TWO}"


def test_decodes_entities_once_and_collapses_whitespace():
    html = '<p title="a > b"> caf&eacute;&nbsp;&#x1F600;\n &amp;lt; <b>bo</b>ld<br>1 < 2 &lt;p&gt;</p>'
    assert extract_main_text(html) == "café 😀 &lt; bold 1 < 2 <p>"


def test_dense_regions_span_from_density_rise_to_drop():
    lengths = np.array([9, 0, 0, 4, 90, 0, 30, 0, 0, 20, 0, 0, 62, 62, 0, 0, 25])
    assert find_dense_regions(lengths, TextDensityConfig(window=2, surge=25)) == [
        slice(3, 7),
        slice(12, 14),
    ]
    assert find_dense_regions(np.array([0, 3, 0]), TextDensityConfig()) == [slice(1, 2)]


FRAGMENTS = [
    *"<>/&#;\"'= x![-?",
    "<p>",
    "</div>",
    "<div ",
    "<![",
    "<!--",
    "<script>",
    "9" * 5000,
]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_returns_trimmed_text(fragments):
    text = extract_main_text("".join(fragments))
    assert text == text.strip() and "  " not in text


def test_with_main_text_handles_edge_cases_without_shuffle(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(3000)]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>x</nav>"),
        (None, "u", "plain"),
        (None, "u", "plain"),
    ]
    rows.append((4, "u", "<div>" * 5000 + "<p>".join(paragraphs)))
    result_df = with_main_text(pages(spark, rows).withColumnRenamed("row", "text"))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "plain"),
        (None, "plain"),
        (4, "\n\n".join(paragraphs)),
    ]
    assert to_sorted_tuples(
        result_df.select("page_id", "text").collect()
    ) == to_sorted_tuples(expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and with_main_text(pages(spark, [])).isEmpty()
    )
