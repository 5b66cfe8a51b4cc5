from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkeep.llm import main_text, queries
from starkeep.llm.mincut import min_cut_source_mask
from tests.support import assert_rows, get_data_folder, table

# All pages and sentences in this file are synthetic test data.
FIRST_PARAGRAPH = "The river rose all night, and by morning the lower town stood knee deep in brown water."
SECOND_PARAGRAPH = "Nobody was hurt, although the old bridge will stay closed until engineers have seen it."
COMMENT_TEXT = "I have lived here for forty years and have never seen anything like this, believe me."
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "About")
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p>"
BODY_BLOCKS = [FIRST_PARAGRAPH, "Why?", SECOND_PARAGRAPH]
STORY = f"<h1>Flood</h1>{BODY}"
STORY_BLOCKS = ["Flood", *BODY_BLOCKS]
TEASER_HTML = f"<article><h3><a href=/x>Drought</a></h3><p>{COMMENT_TEXT}</p></article>"

EXTRACTION_CASES = {
    "semantic markup": (
        f"<header><h1>The Daily</h1><p>{COMMENT_TEXT}</p></header><nav><ul>{MENU_HTML}</ul></nav>"
        f"<main><article>{STORY}</article><section id=comments><article><p>{COMMENT_TEXT * 9}</p>"
        f"</article></section></main><aside><p>{COMMENT_TEXT}</p></aside><footer>{COMMENT_TEXT}</footer>",
        STORY_BLOCKS,
    ),
    "class names": (
        f"<div class=cookie-bar>{COMMENT_TEXT}</div><div class='page has-sidebar'><div id=x>{STORY}</div>"
        f"<div class=sideBar_widget><p>{COMMENT_TEXT * 5}</div><div class=userComments><p>{COMMENT_TEXT}</div>",
        STORY_BLOCKS,
    ),
    "no hints": (
        f"<div><ul>{MENU_HTML}</ul></div><div>We use cookies to improve this site.</div>"
        f"<div><div>{STORY}</div><div><h3>Most read</h3><ul>{MENU_HTML}</ul></div></div>"
        f"<div><div><b>Ann</b><p>{COMMENT_TEXT}</p></div><div><b>Bo</b><p>{COMMENT_TEXT}</p></div></div>"
        "<div>&copy; 1999 The Daily. All rights reserved.</div>",
        STORY_BLOCKS,
    ),
    "long unmarked comments and sidebar": (
        f"<div class=a><h1><a href=/>The Daily</a></h1><ul>{MENU_HTML}</ul></div><div class=b>"
        f"<div class=c>{STORY}</div><div class=d><h3>About us</h3><p>{COMMENT_TEXT * 4}</div></div>"
        f"<div class=e>{f'<div class=f><b>Ann</b><p>{COMMENT_TEXT * 3}</div>' * 3}</div>",
        STORY_BLOCKS,
    ),
    "comments under a heading": (
        f"<div>{STORY}<h2>12 Comments</h2>{f'<div><p>{COMMENT_TEXT * 5}</div>' * 12}</div>",
        STORY_BLOCKS,
    ),
    "a text in several parts": (
        f"<ul>{MENU_HTML}</ul><div><div class=t><h1>Flood</h1></div><div class=l><p>{COMMENT_TEXT}</div>"
        f"<div class=s>{f'<p>{FIRST_PARAGRAPH}' * 6}</div><div class=s><p>{SECOND_PARAGRAPH}</div></div>",
        ["Flood", COMMENT_TEXT, *[FIRST_PARAGRAPH] * 6, SECOND_PARAGRAPH],
    ),
    "paragraphs as divisions": (
        f"<div><a href=/>Home</a> | <a href=/a>About</a></div><div><div>{FIRST_PARAGRAPH}</div>"
        f"<div>Why?</div><div>{SECOND_PARAGRAPH}</div><div>{COMMENT_TEXT}</div></div><div>Imprint</div>",
        [FIRST_PARAGRAPH, "Why?", SECOND_PARAGRAPH, COMMENT_TEXT],
    ),
    "a layout table": (
        f"<table><tr><td><ul>{MENU_HTML}</ul><td>{STORY}<tr><td><a href=/>Imprint</a></table>",
        STORY_BLOCKS,
    ),
    "a form around everything": (
        f"<form><ul>{MENU_HTML}</ul><div>{STORY}</div></form>",
        STORY_BLOCKS,
    ),
    "boilerplate within the article": (
        f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class=ad>{COMMENT_TEXT}</div><p>Why?"
        f"<form><label>{COMMENT_TEXT}</label><button>Go</button></form><p hidden>{COMMENT_TEXT}<p>{SECOND_PARAGRAPH}"
        f"<ul>{MENU_HTML}</ul><footer>{COMMENT_TEXT}</footer></article>",
        STORY_BLOCKS,
    ),
    "lists, quotes and tables": (
        f"<article><p>{FIRST_PARAGRAPH}<ul><li>sand<li>boats</ul><blockquote>{SECOND_PARAGRAPH}</blockquote>"
        "<table><tr><th>Day<td>3 m</table></article>",
        [FIRST_PARAGRAPH, "sand", "boats", SECOND_PARAGRAPH, "Day", "3 m"],
    ),
    "references, inline markup and scripts": (
        "<title>T</title><script>let a = '</p><p>no';</script><style>p{}</style><article>"
        "<P title='a > b'> Fi<b>sh</b> &amp;\n\tchips<br>for&nbsp;&#8364;3 <!-- <p>no --> &lt;b&gt;"
        " at <a href=/x>Sam&apos;s</a>, 1 < 2.<svg><text>no</text></svg>",
        ["Fish & chips for €3 <b> at Sam's, 1 < 2."],
    ),
    "a state in the article's class": (
        f"<article class='post comments-enabled'>{STORY}</article><div id=comments>{COMMENT_TEXT * 8}",
        STORY_BLOCKS,
    ),
    "a frame named after its sidebar": (
        f"<div class=content-sidebar-wrap><div class=content>{BODY}</div>"
        f"<div class=sidebar><p>{COMMENT_TEXT * 5}</div></div>",
        BODY_BLOCKS,
    ),
    "a post inside a widget": (
        f"<div class='widget Blog'><div class=post><h3 class=post-title>Flood</h3>"
        f"<div class=post-body>{BODY}</div></div></div><div class=widget><p>{COMMENT_TEXT}</div>",
        STORY_BLOCKS,
    ),
    "a page built of widgets": (
        f"<nav>{MENU_HTML}</nav><div class=widget><h1>Flood</h1></div>"
        f"<div class='widget widget-post-content'>{BODY}</div><div class=widget>{COMMENT_TEXT}</div>",
        STORY_BLOCKS,
    ),
    "a teaser inside a widget": (
        f"<div class=widget><div class=post-body><p>{COMMENT_TEXT * 4}</div></div><div>{STORY}</div>",
        STORY_BLOCKS,
    ),
    "an empty article beside a widget": (
        f"<article></article><div class=widget><div class=content><p>{COMMENT_TEXT}</div></div>",
        [],
    ),
    "only comments": (
        f"<div class=comments><div class=post-body><p>{COMMENT_TEXT}</div></div>",
        [],
    ),
    "only a form": ("<form><p>Name <input><p><a href=/help>Forgot it?</a></form>", []),
    "a form around a text without headline": (
        f"<form><ul>{MENU_HTML}</ul><div>{BODY}</div></form>",
        BODY_BLOCKS,
    ),
    "teasers and comments marked as articles": (
        f"<main><article>{STORY}</article><div>{TEASER_HTML * 3}</div><section><h2>Have your say</h2>"
        f"{f'<article><p>{COMMENT_TEXT * 3}</article>' * 2}</section></main>",
        STORY_BLOCKS,
    ),
    "several articles of equal rank": (
        f"<main>{f'<article><h2>Flood</h2>{BODY}</article>' * 2}</main>",
        STORY_BLOCKS * 2,
    ),
    "anchors that sound like boilerplate": (
        f"<article>{STORY}<h2 id=legal-questions>Legal questions</h2><p>{FIRST_PARAGRAPH}"
        f"<section id=social-impact><h2>Social impact</h2><p>{SECOND_PARAGRAPH}</section>"
        f"<section id=newsletter><h2>Newsletter</h2><p>{COMMENT_TEXT}</section></article>",
        [
            *STORY_BLOCKS,
            "Legal questions",
            FIRST_PARAGRAPH,
            "Social impact",
            SECOND_PARAGRAPH,
        ],
    ),
    "coloured code": (
        f"<article><p>{FIRST_PARAGRAPH}<pre><span class=code-comment># level</span></pre><p>{SECOND_PARAGRAPH}</article>",
        [FIRST_PARAGRAPH, "# level", SECOND_PARAGRAPH],
    ),
    "glued and foreign names": (
        f"<div>{STORY}<div class=adbox>{COMMENT_TEXT}</div><div id=cookiebar>{COMMENT_TEXT}</div>"
        f"<div class=werbung>{COMMENT_TEXT}</div><div class=commentaires>{COMMENT_TEXT}</div>"
        f"<div class=sitefooter>{COMMENT_TEXT}</div></div>",
        STORY_BLOCKS,
    ),
    "labels of adverts and comments": (
        f"<article><h1>Flood</h1><div>- Advertisement -</div>{BODY}"
        f"<section aria-label=Comments><p>{COMMENT_TEXT}</section></article>",
        STORY_BLOCKS,
    ),
    "a menu that is never closed": (
        f"<nav><ul>{MENU_HTML}</ul><article>{STORY}</article><footer>{COMMENT_TEXT}",
        STORY_BLOCKS,
    ),
    "a named body beside longer chatter": (
        f"<div class=entry-content>{BODY}</div><div class=x>{f'<p>{COMMENT_TEXT}' * 9}</div>",
        BODY_BLOCKS,
    ),
    "bare text": (
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        [f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"],
    ),
    "only boilerplate": (f"<nav>{MENU_HTML}</nav><footer>{COMMENT_TEXT}</footer>", []),
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def weights(request, spark):
    if request.param == "prior":
        return np.array(list(main_text.PRIOR_WEIGHTS.values()))
    return main_text.train_classifier(
        spark.read.parquet(f"{get_data_folder('sf0.01')}/pages.parquet")
    )


@given(st.data(), st.lists(st.integers(-9, 9), min_size=2, max_size=7))
def test_min_cut_minimizes_labelling_cost(data, terminal_weights):
    node_strategy = st.integers(0, len(terminal_weights) - 1)
    edges = data.draw(
        st.lists(st.tuples(node_strategy, node_strategy, st.integers(0, 9)))
    )

    def compute_cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if label != (weight > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    min_cost = min(
        map(compute_cost, product((False, True), repeat=len(terminal_weights)))
    )
    assert compute_cost(min_cut_source_mask(terminal_weights, edges)) == min_cost


@pytest.mark.parametrize("name", EXTRACTION_CASES)
def test_extracts_article_without_boilerplate(weights, name):
    page_html, expected_blocks = EXTRACTION_CASES[name]
    assert main_text.extract_page_text(page_html, weights) == "\n\n".join(
        expected_blocks
    )


def test_ambiguous_block_is_kept_between_content_blocks():
    weights = np.zeros(len(main_text.PRIOR_WEIGHTS))
    weights[:2] = -3.0, 2.0
    assert main_text.extract_page_text("<p>Why?", weights) == ""
    assert "Why?" in main_text.extract_page_text(
        f"<p>{FIRST_PARAGRAPH}<p>Why?<p>{SECOND_PARAGRAPH}", weights
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>x", "</p>", "<a ", "<!--", "<p a='", "<![x", "&#99999", "<li>a"],
)
def test_large_malformed_pages_parse_in_linear_time(weights, piece):
    assert FIRST_PARAGRAPH in main_text.extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}</p>{piece * 30_000}", weights
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;'\"= a9", "<p", "<li", "</div", "<h1>", "<main>", "<!"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(weights, fragments):
    text = main_text.extract_page_text("".join(fragments), weights)
    assert text == text.strip() and "  " not in text


def test_edge_case_pages_each_produce_one_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, FIRST_PARAGRAPH),
        (3, STORY),
        (3, STORY),
        (4, "&#" + "9" * 5000),
    ]
    pages_df = table(spark, "page_id long, html string", rows).withColumn(
        "text", F.lit(0)
    )
    story_text = "\n\n".join(STORY_BLOCKS)
    expected = [
        (1, ""),
        (2, ""),
        (None, FIRST_PARAGRAPH),
        (3, story_text),
        (3, story_text),
        (4, "�"),
    ]
    assert_rows(main_text.extract_main_text(pages_df), expected)
    assert_rows(main_text.extract_main_text(pages_df.limit(0)), [])


def test_query_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.S)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    data_dir = get_data_folder("sf0.1")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    expected = [(page.page_id, page.url, extract_article(page.html)) for page in pages]
    assert_rows(
        queries.page_texts(spark, data_dir), ((*row, len(row[2])) for row in expected)
    )
