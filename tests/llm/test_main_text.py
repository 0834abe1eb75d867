"""Test main content extraction on synthetic HTML pages with different layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, values
from ticketgrid.llm.main_text import ContentModel, find_max_subarray, label_by_markup

LABELLED_PAGES_SCHEMA = "html string, content_start int, content_end int"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
ASIDE = generate_text(3, 90)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."
SEMANTIC_PAGE = (
    "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x='</p><p>no'</script>"
    f'</head><body class="has-sidebar"><nav>{MENU}</nav>'
    f'<!-- <p>old</p> --><div class="ad">{ASIDE}</div>'
    f"<article>{BODY}</article><footer>{ASIDE}</footer></body></html>"
)

PAGES = {
    SEMANTIC_PAGE: EXPECTED_TEXT,
    f"<main><div>{ASIDE}</div><ARTICLE class='tag-social'>{BODY}</ARTICLE><p>{ASIDE}</main>": EXPECTED_TEXT,
    f"{MENU}<div><div>{BODY}</div></div><div>{MENU}</div><div>All rights reserved</div>": EXPECTED_TEXT,
    f"<header>{ASIDE}</header><div>{BODY}</div><div id=comments><p>{ASIDE}</p></div>": EXPECTED_TEXT,
    f"<form><main>{BODY}<form><p>{ASIDE}</form></main></form>": EXPECTED_TEXT,
    f"<article><header><h1>Title</h1></header><p class=promo>{ASIDE}<p>{FIRST}"
    f"<aside>{ASIDE}</aside><p>{SECOND}<p>End."
    f"<section class=comments><article>{ASIDE}</article></section></article>": EXPECTED_TEXT,
    "<article><p>a<b>b</b> <a href='x>y'>c</a>\n\t d&nbsp;&amp;lt; &#x41;&eacute; 1 < 2<br>e": (
        "ab c d &lt; Aé 1 < 2\ne"
    ),
    "<article><p>Do:</p><ul><li>one</li><li><a href=x>two</a></li></ul></article>": "Do:\none\ntwo",
    f"<article><p>&#{'9' * 5000}; cut off <a href=\"": "� cut off",
    f"<nav>{MENU}</nav>": "",
    "Just text": "Just text",
    "<article>"
    + "<p><b>again and again" * 30_000: "\n".join(["again and again"] * 30_000),
    "": "",
    None: "",
}


@settings(max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    subarrays = [
        scores[start:end] for end in range(len(scores) + 1) for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(map(sum, subarrays))


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize(
    "training", [[], [SEMANTIC_PAGE] * 50 + [None, "<p>no article", "<article>open"]]
)
def test_extracts_article_with_default_and_learned_weights(spark, training):
    model = ContentModel.fit(
        label_by_markup(table(spark, zip(training), "html string"))
    )
    assert values(spark, PAGES, model.main_text("text")) == list(PAGES.values())
    malformed_pages = [*EDGE_CASE_TEXTS, "<" * 50_000, "<a " * 50_000]
    assert len(values(spark, malformed_pages, model.main_text("text"))) == len(
        malformed_pages
    )
    assert values(spark, [], model.main_text("text")) == []


def test_learns_content_boundary_tags_from_labelled_pages(spark):
    content = f"<p>{FIRST}</p>"
    page = f"{content}<h6>Read these five stories next</h6>"
    untrained_model = ContentModel.fit(
        table(spark, [(None, 0, 1), (page, None, 1)], LABELLED_PAGES_SCHEMA)
    )
    trained_model = ContentModel.fit(
        table(spark, [(page, 0, len(content))] * 4000, LABELLED_PAGES_SCHEMA)
    )
    assert values(spark, [page], untrained_model.main_text("text")) != [FIRST]
    assert values(spark, [page], trained_model.main_text("text")) == [FIRST]
