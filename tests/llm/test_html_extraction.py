import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.html_extraction import (
    find_cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, read_sample_rows

TEXT_BLOCKS = [
    "A headline",
    "Short.",
    generate_text(90, 1),
    "Yes.",
    "No.",
    generate_text(400, 2),
    generate_text(40, 3),
    "The end.",
]
PARAGRAPHS_HTML = "".join(f"<p>{block}</p>" for block in TEXT_BLOCKS[1:])
ARTICLE_HTML = f"<h1>{TEXT_BLOCKS[0]}</h1>{PARAGRAPHS_HTML}"
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in generate_text(8).split()
    )
    + "</ul>"
)
ASIDE_TEXT = generate_text(25, 4)
# Synthetic reader comments that contain more text than the article.
COMMENTS_HTML = "".join(
    f"<div><span>Reader {i}</span><p>{generate_text(120, i)}</p></div>"
    for i in range(10, 16)
)
FRAGMENTS = [
    *'< > </ <! <![ <? ]]> --> &# ; = " p div main article td svg a br h1 9 <p> </div> <main>'.split(),
    " ",
]

LAYOUTS = {
    "semantic": f"<header>{ASIDE_TEXT}</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article><aside>{ASIDE_TEXT}</aside>",
    "named": f'<div id="topMenu">{MENU_HTML}</div><div class="cookie-notice">{ASIDE_TEXT}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div id="comments">{COMMENTS_HTML}</div>',
    "unnamed": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><p>{ASIDE_TEXT}</p>{MENU_HTML}</div></div><div>{COMMENTS_HTML}</div>",
    "outweighed": f"<main><div>{ARTICLE_HTML}</div><div><p>{generate_text(500, 5)}<p>{generate_text(500, 6)}</div></main>",
    "comments as articles": f"<article>{ARTICLE_HTML}<article><p>{ASIDE_TEXT}</p></article></article>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{ASIDE_TEXT}<tr><td>Imprint</table>",
    "flat": f"{MENU_HTML}<div><b>Buy</b> <i>now</i></div>{ARTICLE_HTML}<div><span>©</span> <b>Us</b></div>{MENU_HTML}",
    "divs as paragraphs": f"{MENU_HTML}<div>{''.join(f'<div>{block}</div>' for block in TEXT_BLOCKS)}</div><div>{ASIDE_TEXT}</div>",
    "line breaks": f"{MENU_HTML}<div>{'<br> <br>'.join(TEXT_BLOCKS)}</div><div>Imprint</div>",
    "headline apart": f'{MENU_HTML}<div><h1>{TEXT_BLOCKS[0]}</h1><div class="text with-ads">{PARAGRAPHS_HTML}</div></div>',
    "all in a form": f'<form><div class="nav-layout"><div>{ARTICLE_HTML}</div><div class="sidebar">{ASIDE_TEXT}</div></form>',
    "labelled article": f'{MENU_HTML}<article class="post category-social tag-ads comments-open">{ARTICLE_HTML}</article>'
    f'<div id="comments">{COMMENTS_HTML}</div>',
    "unclosed menu": f"<nav>{MENU_HTML}<main><article>{ARTICLE_HTML}</article></main><footer>{ASIDE_TEXT}",
    "unclosed header": f"<div><header>{MENU_HTML}<div>{ARTICLE_HTML}</div></div><aside>{ASIDE_TEXT}",
    "inline furniture": f'<article>{ARTICLE_HTML}<span class="share">Share</span><ins class="adsbygoogle">Buy</ins></article>',
    "custom elements": f"<nav-layout><site-header>{ASIDE_TEXT}</site-header><div>{ARTICLE_HTML}<cookie-bar>{ASIDE_TEXT}</cookie-bar>",
    "labelled advert": f'<article>{ARTICLE_HTML}<div aria-label="Advertisement">{ASIDE_TEXT}</div></article>',
    "lead apart": f'{MENU_HTML}<div><h1>{TEXT_BLOCKS[0]}</h1><div class="lead"><p>{TEXT_BLOCKS[1]}<p>{TEXT_BLOCKS[2]}</div>'
    f'<div class="text"><p>{"<p>".join(TEXT_BLOCKS[3:])}</div></div>',
    "comments under a heading": f"{MENU_HTML}<div>{ARTICLE_HTML}<h3>6 Comments</h3>{COMMENTS_HTML}</div>",
    "interrupted": f"<article><header><h1>{TEXT_BLOCKS[0]}</h1><p>Posted today</p></header>"
    + f'<div class="ad2">{ASIDE_TEXT}</div><form><label>Mail</label></form><p hidden>{ASIDE_TEXT}</p>'.join(
        f"<section><p>{block}</section>" for block in TEXT_BLOCKS[1:]
    )
    + f'<section class="comments">{COMMENTS_HTML}</section></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f'<html><head><title>Title</title><script>x = "<p>no</p>"</script></head><body>{LAYOUTS[layout]}'
    assert extract_page_text(page).split("\n\n") == TEXT_BLOCKS


@pytest.mark.parametrize("wrapper", ["<form>", '<div class="content-sidebar-wrap">'])
def test_wrapper_is_not_boilerplate_on_page_without_headline(wrapper):
    page = f'{MENU_HTML}{wrapper}<div>{PARAGRAPHS_HTML}</div><div class="sidebar">{ASIDE_TEXT}</div>'
    assert extract_page_text(page).split("\n\n") == TEXT_BLOCKS[1:]


def test_article_about_comments_is_not_treated_as_comment_section():
    page = '<article><h2><span id="Comments">Comments</span></h2><p>Like so:<pre>x <span class="comment"># y</span>'
    assert extract_page_text(page) == "Comments\n\nLike so:\n\nx # y"


def test_empty_article_does_not_fall_back_to_boilerplate():
    assert (
        extract_page_text(
            f'<nav>{MENU_HTML}</nav><article></article><form>{ASIDE_TEXT}</form><div id="comments">{COMMENTS_HTML}'
        )
        == ""
    )


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", "</a ", "<?"])
def test_unterminated_markup_is_dropped_in_one_pass(unfinished):
    assert extract_page_text(f"<p>Text{unfinished * 100_000}") == "Text"


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<p> a&amp;amp;b\n\t&lt;i&gt; <b>c</b>d<br>e&#x1F642;&#0000000065; <!-- f --></p><p> </p><![if x]><p>g"
    assert extract_page_text(page) == "a&amp;b <i> cd e🙂A\n\ng"


def test_smoothing_and_clustering_keep_short_inner_line_and_drop_margins():
    smoothed = gaussian_smooth(np.array([0, 0, 1, 0, 0, 5, 5, 1, 5, 5, 0, 0]), 1.0)
    assert np.flatnonzero(smoothed >= find_cluster_threshold(smoothed)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(200, seed) for seed in range(2000)]
    expected_by_html = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain": "plain",
        "<div>" * 20_000 + "deep": "deep",
    }
    expected_by_html |= {
        f"&#{'9' * 5000};": "\ufffd",
        "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    rows = [(None, page, "in the way", -1) for page in [*expected_by_html, "plain"]]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, html string, text string, n_chars int"
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [
            (None, expected_by_html[page], len(expected_by_html[page]))
            for _, page, *_ in rows
        ],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
