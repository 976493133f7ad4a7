"""Tests for main text extraction across page layouts. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm.html_tokens import tokenize
from moodwire.llm.main_text import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    learn_weights,
    main_text,
)
from tests.comparison import rows
from tests.frames import make_df
from tests.llm import corpora

PAGES_SCHEMA = "page_id long, html string"
MENU = "<ul>" + '<li><a href="/x">Some link</a></li>' * 6 + "</ul>"
LAYOUTS = {
    "marked": "<nav>{menu}</nav><div>{short}</div><article>{story}</article><div>{menu}</div>",
    "commented": (
        "<header><h1>Site</h1></header><main><article>{story}"
        '<section id="comments"><article><p>{long}</p></article></section></article>'
        "<article><p>{long}</p></article></main><aside><p>{long}</p></aside><footer>{long}"
    ),
    "wrapped": '<form><div class="has-sidebar"><article>{story}</article><p>{long}</p></div>',
    "named": (
        '<div class="cookieNotice">{long}</div><div class="post">{story}</div>'
        '<div class="comment-list"><p>{long}</p></div>'
    ),
    "qualified": (
        '<div class="page has-sidebar"><div class="post tag-social">{story}</div>'
        '<div class="sidebar no-print"><p>{long}</p></div></div>'
    ),
    "bare": "<div>{menu}</div><div><div>{story}</div></div><div>{menu}</div><div>{short}</div>",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return a generated HTML page and its expected main text."""
    title, *paragraphs = (
        " ".join(corpora.generate_text(n, seed + n).split()) for n in (4, 60, 1, 35, 2)
    )
    story = f"<h1>{title}</h1>" + "".join(f"\n<p>{text}</p>" for text in paragraphs)
    parts = {
        "short": corpora.generate_text(6),
        "long": corpora.generate_text(70),
        "menu": MENU,
        "story": story,
    }
    head = '<html><head><title>Title</title><script>var a = "<p>no</p>";</script></head><body>'
    return head + LAYOUTS[layout].format(**parts), "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def weights(spark):
    return learn_weights(
        make_df(spark, PAGES_SCHEMA, [(n, page("marked", n)[0]) for n in range(100)])
    )


@given(st.lists(st.integers(-9, 9), max_size=25))
def test_max_sum_subarray_matches_brute_force(scores):
    spans = [(a, b) for a in range(len(scores) + 1) for b in range(a, len(scores) + 1)]
    assert sum(scores[slice(*max_sum_subarray(scores))]) == max(
        sum(scores[a:b]) for a, b in spans
    )


def test_learned_weights_favour_words_and_adjust_tag_penalties(weights):
    tokens = tokenize(page("bare", 0)[0])
    assert all(weights.score(token) > 0 for token in tokens if token.words)
    assert all(weights.score(token) < 0 for token in tokens if token.text is None)
    tags = {token.kind: token for token in tokens if token.text is None}
    untrained = TokenWeights({})
    assert weights.score(tags["li"]) < untrained.score(tags["li"])
    assert weights.score(tags["p"]) > untrained.score(tags["p"])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_held_out_pages_with_seen_and_unseen_layouts(weights, layout):
    for html, expected in (page(layout, seed) for seed in range(1000, 1010)):
        assert main_text(html, weights) == main_text(html, TokenWeights({})) == expected


@pytest.mark.parametrize(
    "story, expected",
    [
        ("<p> a&amp;b \n &#233;&lt;i&gt;&nbsp;c</p>", "a&b é<i> c"),
        ("<p>un<b>bro</b>ken<br>line<p><b>next", "unbroken line\n\nnext"),
        ('<p>a</p><div class="ad">Buy</div><form>Join</form><p>b</p>', "a\n\nb"),
        ("<p>a<!-- <p>no --></p><style>p {}</style><p hidden>no</p>", "a"),
        ("<p>a<ul><li>b<li>c</ul>", "a\n\nb\n\nc"),
        (
            '<header><h1>Title</h1></header><p>See <a href="/">this</a></p>',
            "Title\n\nSee this",
        ),
        ('<p>a</p><h2 class="section-header">b</h2><p>c</p>', "a\n\nb\n\nc"),
        ('<table><tr class="header"><th>a<tr><td>b</table>', "a\n\nb"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ("<table><tr><td>a<td>b<tr><td>c</table></span>", "a\n\nb\n\nc"),
    ],
)
def test_converts_article_markup_to_text(weights, story, expected):
    assert (
        main_text(f"<article>{story}</article><footer>End</footer>", weights)
        == expected
    )


def make_paragraphs(*lengths: int) -> list[str]:
    return [
        " ".join(corpora.generate_text(num_words, seed).split())
        for seed, num_words in enumerate(lengths)
    ]


@pytest.mark.parametrize("holder", ["main", "div"])
def test_teaser_article_does_not_replace_main_content(weights, holder):
    title, teaser, *paragraphs = make_paragraphs(4, 5, *[100] * 10)
    story = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
    html = f"<{holder}>{story}<article><p>{teaser}</p></article></{holder}>"
    assert main_text(html, weights).removesuffix(f"\n\n{teaser}") == "\n\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("lengths", [(40, 90, 30), (200, 30, 20), (6, 3, 8, 2, 5)])
@pytest.mark.parametrize(
    "start", ["<main><h1>Title</h1><article>", "<article><h1>Title</h1>"]
)
def test_extracts_content_spanning_multiple_articles(weights, start, lengths):
    paragraphs = make_paragraphs(*lengths)
    html = (
        start
        + "<article>".join(f"<p>{text}</p></article>" for text in paragraphs)
        + MENU
    )
    assert main_text(html, weights) == "\n\n".join(["Title", *paragraphs])


@pytest.mark.parametrize("place", range(3))
def test_removes_unlabelled_menu_inside_article(weights, place):
    paragraphs = make_paragraphs(5, 60)
    parts = [f"<p>{text}</p>" for text in paragraphs]
    parts.insert(place, MENU)
    assert main_text(f"<article>{''.join(parts)}</article>", weights) == "\n\n".join(
        paragraphs
    )


def test_token_scores_can_override_article_tags(weights):
    lead, body, teaser = make_paragraphs(30, 1000, 4)
    article = f"<article><h1>Title</h1><p>{lead}</p></article>"
    expected = f"Title\n\n{lead}"
    assert main_text(f"{article}<p>{body}</p>", weights) == f"{expected}\n\n{body}"
    assert (
        main_text(f"{article}<article><p>{teaser}</p></article>", weights) == expected
    )


def test_long_deeply_nested_pages_are_not_truncated(weights):
    html = "<article>" + "<div><b>word" * 50_000 + "</i>" * 50_000
    assert main_text(html, weights) == "\n\n".join(["word"] * 50_000)


@given(
    st.lists(
        st.sampled_from("< > </ <p> </p> <li> <td> <![ <!-- <nav> <h1> &# ; x".split())
    )
)
def test_parser_handles_malformed_markup(parts):
    assert isinstance(main_text("".join(parts), TokenWeights({})), str)


def test_returns_text_for_every_edge_case_row(spark, weights):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "just text"),
        (3, "just text"),
        (None, "<nav>menu</nav>"),
    ]
    result_df = extract_main_text(
        corpora.with_clashing_columns(make_df(spark, PAGES_SCHEMA, input_rows)), weights
    )
    expected = [(None, ""), (1, ""), (2, ""), (3, "just text"), (3, "just text")]
    assert rows(result_df, "page_id", "text") == expected
    corpora.assert_clashing_columns_intact(result_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, PAGES_SCHEMA, [])
    assert extract_main_text(empty_df, learn_weights(empty_df)).isEmpty()
