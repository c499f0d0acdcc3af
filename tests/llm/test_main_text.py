"""Tests for main text extraction. The pages in this file are synthetic."""

import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citygrain.llm import jobs
from citygrain.llm.main_text import (
    ANYWHERE,
    TokenWeights,
    extract_article_text,
    max_subarray,
    extract_main_text,
    learn_weights,
)
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import data_dir, make_df

PAGE_SCHEMA = "page_id bigint, html string, text string"


def make_page_without_hints(rng: random.Random, container_tag: str) -> tuple[str, str]:
    """Return the HTML and article text of a page with no tag or class hints for boilerplate."""

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(prose(rng, rng.randint(min_words, max_words)))

    def make_links() -> str:
        return "".join(
            f"<li><a href='/x'>{make_text(1, 5)}</a></li>"
            for _ in range(rng.randint(3, 9))
        )

    title = make_text(3, 9)
    paragraphs = [
        make_text(20, 90),
        *(make_text(1, 90) for _ in range(rng.randrange(6))),
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    comments = "".join(
        f"<div><p>{make_text(9, 90)}</p></div>" for _ in range(rng.randrange(4))
    )
    html = (
        f"<html><body><div class='c1'><ul>{make_links()}</ul></div><div><div>{make_text(5, 18)}</div></div>"
        f"<{container_tag}><h1>{title}</h1>{body}</{container_tag}>"
        f"<div>{comments}</div><div class='c2'><ul>{make_links()}</ul><div>{make_text(5, 18)}</div></div>"
    )
    return html, " ".join([title, *paragraphs])


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[i] for i in max_subarray(scores)) == max(sums)


def test_learned_weights_generalise_to_unlabelled_pages(spark):
    rng = random.Random(17)
    labelled = [
        (page_id, *make_page_without_hints(rng, "article")) for page_id in range(200)
    ]
    weights = learn_weights(make_df(spark, labelled, PAGE_SCHEMA), max_pages=150)
    token_weights = [
        weights.weight(token, ANYWHERE) for token in ("<li", "<p", "a", "div", "p")
    ]
    assert (
        token_weights == sorted(token_weights)
        and token_weights[1] < 0 < token_weights[2]
    )
    held_out = [make_page_without_hints(rng, "div") for _ in range(200)]
    learned_matches, default_matches = (
        sum(extract_article_text(html, model) == text for html, text in held_out)
        for model in (weights, TokenWeights())
    )
    assert learned_matches >= 196 and learned_matches > default_matches


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#x1F600;&eacute;\n\t c</p><P>d<br>e</P>",
            "a&b <p> 😀é c d e",
        ),
        (
            "<p><a href='x>y'>Li</a>nk <b>fir</b>st, 1 < 2 <!-- <p>no</p> -->ok",
            "Link first, 1 < 2 ok",
        ),
        (
            "<title>no</title><script>t='</p><p>no'</script><style>p{}</style>just text",
            "just text",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>one"
            "<div class='inline-ad'><p>buy this now</p></div><aside>see also</aside><p>two</p>"
            "<form><p>sign up</p></form><p hidden>no</p><footer>tags</footer></article>"
            "<section id='comments'><article><p>"
            + "reply " * 99
            + "</p></article></section>",
            "Title one two",
        ),
        (
            "<div id='cookieNotice'>We use cookies</div><div class='wrap has-sidebar'>"
            "<div class='post'>first<br><br>second</div><div class='sidebar'>about us</div></div>",
            "first second",
        ),
        (
            "<form><nav>menu</nav><article><p>inside a form</p></article></form>",
            "inside a form",
        ),
        ("<nav><a>never closed<main><p>still found</main>", "still found"),
        ("<nav><a href='/'>only a menu</a></nav><footer>and a footer</footer>", ""),
        ("<p>cut off <a href='", "cut off"),
        pytest.param("a&#" + "9" * 5_000 + ";b", "a\ufffdb", id="outsize reference"),
        ("<article><h1>Title</h1>one</article><article>" + "teaser " * 40, "Title one"),
        (
            "<main><p>a<ul><li><a>x</a><li><a>y</a></ul><p>b<p><a>source</a><p>c",
            "a x y b source c",
        ),
        (
            "<table><tr><td><a>home</a><td><h1>Title</h1><div>one two three</div>"
            "<div>four five six</div></td><td>a word from us</td></table>",
            "Title one two three four five six",
        ),
    ],
)
def test_strips_markup_and_boilerplate(html, text):
    assert extract_article_text(html, TokenWeights()) == text


ARTICLE_HTML = "<h1>Title</h1><p>the first lines</p>"


@pytest.mark.parametrize(
    "html, ending",
    [
        (f"<article class='post comments-open'>{ARTICLE_HTML}</article>", ""),
        (
            f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article>"
            "<div class='sidebar'>about us</div></div>",
            "",
        ),
        (
            f"<article>{ARTICLE_HTML}<section id='social-housing'><p>rents</p></section>",
            " rents",
        ),
        (
            f"<article>{ARTICLE_HTML}<h2 id='binary-search'>Search</h2><p>halve",
            " Search halve",
        ),
        (
            f"<article>{ARTICLE_HTML}<pre>x = 1 <span class='comment'># one</span></pre>",
            " x = 1 # one",
        ),
        (
            f"<article>{ARTICLE_HTML}<ul><li><a>source</a></li><li><a>other</a></li></ul>",
            " source other",
        ),
        (
            f"<article><section>{ARTICLE_HTML}</section><section><p>end</p></section></article>",
            " end",
        ),
    ],
)
def test_preserves_article_content_with_boilerplate_like_markup(html, ending):
    for fragment in (html, html.replace("article", "div")):
        page = f"<body><nav>menu</nav>{fragment}"
        assert (
            extract_article_text(page, TokenWeights())
            == f"Title the first lines{ending}"
        )


def test_learns_boilerplate_css_class(spark):
    template = "<body><{0}><p>some words of the story</p></{0}><p class='kasten'>buy this</p></body>"
    weights = learn_weights(
        make_df(
            spark,
            [(page_id, template.format("main")) for page_id in range(300)],
            PAGE_SCHEMA,
        )
    )
    assert extract_article_text(template.format("span"), TokenWeights()).endswith(
        "buy this"
    )
    assert (
        extract_article_text(template.format("span"), weights)
        == "some words of the story"
    )


def test_extracts_held_out_pages_without_article_tag(spark):
    pages_df = jobs.table(spark, data_dir("sf0.1"), "pages")
    weights = learn_weights(pages_df.filter("page_id % 2 = 0"))
    for (html,) in pages_df.filter("page_id % 2 = 1").select("html").collect():
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        expected = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (
            extract_article_text(html.replace("article>", "div>"), weights) == expected
        )


def test_job_returns_full_text_of_each_article_element(spark):
    input_dir = data_dir("sf0.01")
    html_by_page_id = dict(
        jobs.table(spark, input_dir, "pages").select("page_id", "html").collect()
    )
    rows = jobs.page_articles(spark, input_dir).collect()
    assert len(rows) == len(html_by_page_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_page_id[row.page_id], re.DOTALL
        )[1]
        assert row.text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert row.n_chars == len(row.text)


def test_handles_edge_case_rows(spark):
    nested_html = "<article>" + "<div><b>word </i>" * 40_000
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, nested_html, "x"),
        *[(None, "<p>same", "x")] * 2,
    ]
    pages_df = with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA))
    extracted = (
        extract_main_text(pages_df, learn_weights(pages_df))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in extracted] == [
        "same",
        "same",
        "",
        "",
        " ".join(["word"] * 40_000),
    ]
    empty_df = make_df(spark, [], PAGE_SCHEMA)
    assert extract_main_text(empty_df, learn_weights(empty_df)).collect() == []
