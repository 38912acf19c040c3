"""Test min-cut against brute force, and text extraction on a range of synthetic page layouts."""

from __future__ import annotations

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    train_block_classifier,
)
from playtally.llm.min_cut import find_source_side
from playtally.llm.plans import page_texts, read_table
from tests.llm.helpers import generate_text, collect_sorted_rows, with_clashing_columns

ONE, TWO, ASIDE = (generate_text(seed, 45) + "." for seed in range(3))
BODY = f"""<p>{ONE}</p><h2>Next</h2><p>Fish &amp; <a href=/c>chips</a>,
    to<b>go</b>.</p><p>{TWO}</p>"""
ARTICLE = f"Title\n\n{ONE}\n\nNext\n\nFish & chips, togo.\n\n{TWO}"
MENU = "<ul>" + "<li><a href='/a>b'>Section</a>" * 6 + "</ul>"
COMMENTS = f"<article><div class=content><p>{ASIDE}</p></div></article>" * 9

STYLES = {
    "semantic": f"""<!DOCTYPE html><title>Tab</title><script>"<p>"</script><header><h1>Site</h1>
        <nav>{MENU}</nav></header><main><article><header><h1>Title</h1></header>{BODY}
        <footer>Filed under news</footer></article><section id=comments>{COMMENTS}</section></main>
        <aside><p>{ASIDE}</p></aside><footer>&copy; Site</footer>""",
    "named_divs": f"""<div class="page has-sidebar"><div id=topNav>{MENU}</div>
        <div class=cookie-banner><p>{ASIDE}</p></div><div class=post><h1>Title</h1>
        <div class=ad>Buy now!</div><div class=entry-content>{BODY}</div></div>
        <div class=sidebar><p>{ASIDE}</p></div><div class=commentList>{COMMENTS}</div></div>""",
    "nameless_divs": f"""<div class=x1>{MENU}</div>
        <div class=x2><div><h1>Title</h1>{BODY}</div></div>
        <div class=x3><div>More from us</div>{MENU}</div><div>© 2020 All rights reserved.</div>""",
    "nameless_comments": f"""<div>{MENU}</div><div><h1>Title</h1>{BODY}<div><h3>12 Comments</h3>
        {f"<div><a href=/u>Kit</a><p>{ASIDE}</p></div>" * 12}</div></div>
        <div><h3>About us</h3>{f"<p>{ASIDE}</p>" * 3}</div>""",
    "title_in_h2": f"""<title>Title|Us</title><div><h1>Us</h1>{MENU}<div><h2>Title</h2>
        <div>{BODY.replace("<h2>", "</div><div><h2>")}</div></div><div><p>{ASIDE}</div></div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<tr><td>Imprint</table>",
    "wrapped_in_a_form": f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "hidden_parts": f"""<article><h1>Title</h1><p hidden>no</p><!-- <p>no</p> -->
        <style>p{{}}</style>
        <div style="display: none"><p>no</div><form><label>Mail<input></label></form>{BODY}
        <button>Like</button><svg><text>no</text></svg><noscript>no</noscript></article>""",
    "unlabelled_neighbour": f"<article><h1>Title</h1>{BODY}</article><div><p>{ASIDE * 9}</p></div>",
    "deep_and_unclosed": "<div>" * 20_000 + f"<h1>Title</h1></span>{BODY}",
}


def extract_texts(spark, pages, *args):
    df = spark.createDataFrame(list(pages.items()), "name string, html string")
    return dict(extract_main_text(df, *args).collect())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6))),
)
def test_min_cut_finds_minimum_cost_labelling(terminals, edges):
    def cost(sides):
        unary_cost = sum(abs(t) for t, side in zip(terminals, sides) if side != (t > 0))
        return unary_cost + sum(c for a, b, c in edges if sides[a] != sides[b]), sum(
            sides
        )

    assert cost(find_source_side(terminals, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("is_trained", [False, True])
def test_extracts_same_article_from_every_layout(spark, small_dir, is_trained):
    pages = read_table(spark, small_dir, "pages")
    weights = train_block_classifier(pages) if is_trained else PRIOR_WEIGHTS
    assert (weights != PRIOR_WEIGHTS) == is_trained
    assert extract_texts(spark, STYLES, weights) == dict.fromkeys(STYLES, ARTICLE)


def test_smoothness_keeps_ambiguous_block_between_content_blocks(spark):
    page = {
        "page": f"<div><p>{ONE}</p><p><a href=/r>The report</a></p><p>{TWO}</p></div>"
    }
    assert extract_texts(spark, page, PRIOR_WEIGHTS, 0.0) == {"page": f"{ONE}\n\n{TWO}"}
    assert extract_texts(spark, page) == {"page": f"{ONE}\n\nThe report\n\n{TWO}"}


def test_handles_edge_case_html(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "<script>never closed <p>text": "",
        "just 1 < 2 &lt;b&gt; &#233;<br>words": "just 1 < 2 <b> é words",
        "<p>cut off<a href='": "cut off",
        "<p>&#" + "9" * 5000 + ";": "�",
        "<article>" + "<p>A line." * 50_000: "\n\n".join(["A line."] * 50_000),
    }
    pages = {str(index): page for index, page in enumerate(expected)}
    assert extract_texts(spark, pages) == dict(zip(pages, expected.values()))


def test_preserves_other_columns_and_duplicates_and_handles_empty_input(spark):
    rows = [(None, "old", "<p>New.")] * 2
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "id long, text string, html string")
    )
    result = extract_main_text(pages)
    assert collect_sorted_rows(result.drop("text")) == collect_sorted_rows(
        pages.drop("text", "html")
    )
    assert collect_sorted_rows(result.select("text")) == [("New.",)] * 2
    assert train_block_classifier(pages.limit(0)) == PRIOR_WEIGHTS
    assert collect_sorted_rows(extract_main_text(pages.limit(0))) == []


def test_page_texts_match_article_elements(spark, large_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    expected = {
        p.page_id: extract_article(p.html)
        for p in read_table(spark, large_dir, "pages").collect()
    }
    result = page_texts(spark, large_dir).collect()
    assert {page.page_id: page.text for page in result} == expected
    assert all(page.n_chars == len(page.text) for page in result)
