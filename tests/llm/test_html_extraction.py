"""Tests for HTML main-content extraction. The pages in this file are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from tests.llm.corpus import make_df, generate_text, with_conflicting_columns
from tillcast.llm import queries
from tillcast.llm.html_blocks import Page
from tillcast.llm.html_extraction import (
    main_blocks,
    pair_marginals,
    train_extractor,
    viterbi,
)
from tillcast.llm.html_labels import build_labelled_pages

HEAD, ONE, TWO, THREE = "Rain and coffee", *(
    generate_text(n, 30 + n) + "." for n in range(3)
)
STORY = [HEAD, ONE, TWO, THREE]
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
BOILERPLATE_PARAGRAPH = f"<p>{generate_text(7, 45)}.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header><h1>{HEAD}</h1></header>{BODY}"
    f'<footer>Filed under weather</footer></article><section id="comments"><article>{BOILERPLATE_PARAGRAPH}</article>'
    f"</section></main><aside>{BOILERPLATE_PARAGRAPH}</aside><footer>&copy; 2026</footer>",
    "named": f'<div class="cookie-bar">{BOILERPLATE_PARAGRAPH}</div><div id="topNav">{MENU}</div><div class="wrap has-sidebar">'
    f'<div class="post"><h1>{HEAD}</h1><div class="entry-content">{BODY}</div></div>'
    f'<div class="sidebar">{BOILERPLATE_PARAGRAPH}</div></div>'
    f'<div class="comment-list"><div class="comment"><div class="content">{BOILERPLATE_PARAGRAPH * 4}</div></div></div>',
    "unmarked": f'<div class="a1">{MENU}</div><div class="b2"><h1>{HEAD}</h1>{BODY}</div>'
    f'<div class="c3"><h3>More</h3>{MENU}</div><div class="d4">&copy; 2026 Example</div>',
    "unmarked with comments": f"<div>{MENU}</div><div><div><h1>{HEAD}</h1>{BODY}</div><div><h3>Comments</h3>"
    f"{f'<div><span>Ann says</span>{BOILERPLATE_PARAGRAPH}</div>' * 5}</div></div><div><h3>About</h3>{BOILERPLATE_PARAGRAPH}{MENU}</div>",
    "sections": f"<div>{MENU}</div><div><h1>{HEAD}</h1><div><p>{ONE}<p>{TWO}</div><div><p>{THREE}</div></div>"
    "<div><p>All rights reserved.</p></div>",
    "table": f"<table><tr><td>{MENU}<td><h1>{HEAD}</h1>{BODY}<tr><td>&copy; 2026</table>",
    "interrupted": f'<form><nav>{MENU}</nav><article><h1>{HEAD}</h1><p>{ONE}<div class="ad">{BOILERPLATE_PARAGRAPH}</div><p>{TWO}'
    f"<aside>{BOILERPLATE_PARAGRAPH}</aside><div hidden>Gone</div><p>{THREE}</article></form>",
}


@pytest.fixture(scope="module")
def model(spark, small_data):
    return train_extractor(
        build_labelled_pages(queries.read_corpus_table(spark, small_data, "pages"))
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#233;&nbsp;f", ["ab c d", "e &lt; é f"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no</p> -->1 < 2<div title="a>b">c</div>',
            ["1 < 2", "c"],
        ),
        ("</div><UL><li>a<li>b</ul>c<p class='cut", ["a", "b", "c"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "&#" + "9" * 5000, ["deep�"]),
    ],
    ids=["inline", "not text", "broken", "deep"],
)
def test_parses_html_into_text_blocks(page, texts):
    assert [block.text for block in Page(page).blocks] == texts


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    relations = np.array([0, 1, 4, 2, 0, 3, 1])
    for _ in range(20):
        scores = rng.normal(size=7)
        transitions = rng.normal(size=(5, 2, 2)) * (np.arange(5) > 0)[:, None, None]
        paths = np.array(list(itertools.product((0, 1), repeat=7)))
        weights = np.exp(
            paths @ scores
            + transitions[relations, np.roll(paths, 1, axis=1), paths].sum(axis=1)
        )
        log_partition, marginals = pair_marginals(scores, transitions, relations)
        assert viterbi(scores.tolist(), transitions[relations].tolist()) == list(
            paths[weights.argmax()]
        )
        assert log_partition == pytest.approx(np.log(weights.sum()))
        assert marginals[:, :, 1].sum(axis=1) == pytest.approx(
            weights @ paths / weights.sum()
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_content_from_unseen_layouts(model, layout):
    assert model.main_blocks(f"<html><body>{LAYOUTS[layout]}</body></html>") == STORY


def test_handles_edge_case_rows(spark, model):
    long_page = f"<nav>{MENU}</nav><article>{BODY * 3000}</article>"
    rows = [(None,), ("",), (f"<nav>{MENU}</nav>",), (long_page,), (long_page,)]
    pages = with_conflicting_columns(make_df(spark, rows, "html string"))
    assert [
        row[0] for row in pages.select(size(main_blocks(col("html"), model))).collect()
    ] == [0, 0, 0, 9000, 9000]
    assert build_labelled_pages(pages, layouts=3).count() == 5


def test_model_trained_on_empty_input_extracts_no_blocks(spark):
    assert (
        train_extractor(
            build_labelled_pages(make_df(spark, [], "html string"))
        ).main_blocks(BODY)
        == []
    )


def test_query_returns_article_text(spark, medium_data):
    pages = queries.read_corpus_table(spark, medium_data, "pages")
    rows = queries.page_texts(spark, medium_data).join(pages, "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
