"""Tests for min-cut optimality and for extracting the full article, without boilerplate, across page layouts."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from escrutinio.llm.html_blocks import Page
from escrutinio.llm.html_extraction import extract_main_text, fit_weights, main_text
from escrutinio.llm.jobs import page_texts
from escrutinio.llm.min_cut import min_cut_labels
from tests.compare import assert_rows_equal
from tests.llm.corpus import create_dataframe, prose, read_sample_rows

TAGS = "a b p h1 li td nav div main article svg".split()
ARTICLE_PARAGRAPHS = [prose(30, 1), "Yes.", prose(25, 2), prose(35, 3), prose(12, 4)]
HTML_FRAGMENTS = {
    "title": "<h1>A made-up headline</h1>",
    "story": "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS),
    "opening": "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS[:3]),
    "ending": "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS[3:]),
    "wrapped": "".join(
        f"<div class=k><div><p>{text}</p></div></div>" for text in ARTICLE_PARAGRAPHS
    ),
    "divs": "".join(f"<div>{text}</div>" for text in ARTICLE_PARAGRAPHS),
    "lines": "<br> <br>".join(ARTICLE_PARAGRAPHS),
    "menu": "<ul><li><a href=/>Home</a><li><a href=/n>All the news</a></ul>",
    "blurb": f"<p>{prose(28, 5)}</p>",
    "readers": "".join(
        f"<div><b>Reader {n}</b><p>{prose(36, n)}</p></div>" for n in range(10, 18)
    ),
}
LAYOUTS = {
    "semantic tags": """<header><h1>Site</h1>{blurb}</header><nav>{menu}</nav><main><article><header>{title}</header>
        {opening}<aside>{blurb}</aside>{ending}<footer>{blurb}</footer></article><section>{readers}</section></main>""",
    "class names": """<body class=has-sidebar><div id=cookieBar>{blurb}</div><div class=with-sidebar>
        <div class=post>{title}{opening}<div class="box ad-slot">{blurb}</div>{ending}
        <div id=comments>{readers}</div></div><div class=sidebar>{blurb}{blurb}</div></div>""",
    "no hints": """<div>{menu}</div><div>{blurb}</div>
        <div><div>{title}{story}</div><div>{readers}</div></div><div>{blurb}</div>""",
    "headline apart": """<div>{menu}</div>
        <div><div>{title}</div><div>{story}</div><div>{readers}</div></div><div>{blurb}</div>""",
    "story in parts": """<div>{menu}</div>
        <div>{title}<div>{opening}</div><div>{menu}</div><div>{ending}</div></div>{menu}""",
    "wrapped paragraphs": "<div>{menu}</div><div>{title}{wrapped}</div><div>{blurb}</div>",
    "divs as paragraphs": "<div>{menu}</div><div>{title}{divs}</div><div>{readers}</div><div>© Nobody</div>",
    "table": "<table><tr><td>{menu}<td>{title}{story}<td>{blurb}<tr><td colspan=3>© Nobody</table>",
    "form around all": "<form id=page><div>{menu}</div><div>{title}{story}<form>{blurb}<input></form></div></form>",
    "comments as articles": "<div>{title}{story}</div><div class=comments><article>{blurb}{blurb}</article></div>",
    "teasers as articles": "<div>{title}{story}</div><div><article><h2><a href=/a>More</a></h2>{blurb}</article></div>",
    "misleading classes": """<div class=header><h1>Site</h1></div><div class=sidebar-wrap>
        <div class="post comments-open tag-social">{title}{story}</div></div><div class=footer>{blurb}</div>""",
    "form without h1": "<form><div>{menu}</div><div><h2>A made-up headline</h2>{story}</div></form>",
    "line breaks": "<div>{menu}</div><div>{title}{lines}</div><div>© Nobody</div>",
    "long unmarked sidebar": "<div><div>{title}{story}</div><div>"
    + "{blurb}" * 20
    + "</div></div>",
    "unclosed menu": "<nav>{menu}<article>{title}{story}</article><footer>Nobody</footer>",
    "headed comments": "<article>{title}{story}<section><h2>8 Comments</h2>{readers}</section></article>",
    "one headed comment": "<article>{title}{story}<div><h3>Comments (1)</h3>{blurb}</div></article>",
    "nested articles": """<article>{title}{story}
        <section><article>{blurb}</article><article>{blurb}</article></section></article>""",
    "headed links": "<article>{title}{story}<div><h3>Related articles</h3>{menu}</div></article>",
    "labelled advert": "<article>{title}{opening}<div><span>Advertisement</span>{blurb}</div>{ending}</article>",
    "advert label above the story": "<div>{title}<div><div>Advertisement</div>{story}</div></div>",
    "inline adverts": """<article>{title}{opening}<span class="x ad-slot">Buy this now.</span>{ending}
        <ins class=adsbygoogle>Buy that now.</ins></article>""",
    "Spanish classes": """<div>{title}{opening}<div class=publicidad>{blurb}</div>{ending}
        <div id=comentarios>{blurb}</div></div>""",
    "compound class": "<div>{title}{story}<ol class=commentlist><li>{blurb}</ol></div>",
    "headline in a header": "<div>{menu}</div><div><header>{title}</header>{story}</div><footer>Nobody</footer>",
    "boxed notice": "<article>{title}{story}<div><p>This site uses cookies.</p><button>OK</button></div></article>",
    "bare": "{menu}{title}{story}<p>© Nobody. All rights reserved.</p>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout].format(**HTML_FRAGMENTS)).split("\n\n") == [
        "A made-up headline",
        *ARTICLE_PARAGRAPHS,
    ]


@pytest.mark.parametrize(
    "story",
    [
        "<section><h2>Strings</h2>{opening}</section><section><h2>Comments</h2>{ending}</section>",
        "{opening}<h2>Comments</h2>{ending}",
        "{opening}<section><h2>Comments on the plan</h2>{ending}</section>",
        "{opening}<pre>x = 1 <span class=comment># one</span></pre><p><b class=address>Here</b>.</p>{ending}",
        "{opening}<p>The bakery uses cookies as currency.</p>{ending}",
        "{opening}<article>{ending}</article>",
        "<article>{opening}</article><article>{ending}</article>",
        "{blurb}<article><h2>Morning</h2>{opening}</article><article><h2>Evening</h2>{ending}</article>",
    ],
)
def test_keeps_article_content_resembling_boilerplate(story):
    source = f"<article>{{title}}{story}</article>".format(**HTML_FRAGMENTS)
    assert main_text(source).split("\n\n") == [
        block.text for block in Page(source).blocks
    ]


def test_smoothing_keeps_block_that_classifier_alone_would_drop():
    page = "<div>{title}{opening}<p><a href=/s>The study</a>.</p>{ending}</div>".format(
        **HTML_FRAGMENTS
    )
    assert "The study." in main_text(page) and "The study." not in main_text(
        page, smoothness=0
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P>a<B>b</b>\n c<br>d&nbsp;&amp;&#x41;&lt;p&gt;<p><b>e<p>f",
            ["ab c d &A<p>", "e", "f"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><!-- <p>y --><style>p{}</style>1 < 2",
            ["1 < 2"],
        ),
        ("<p title='a>b'>x</p></div></b>y<hr>z<!-- cut off", ["x", "y", "z"]),
        (
            "<div hidden><p>x</div><p>y<span style='display: none'>z</span><svg/>!<select><option>o</select>",
            ["y!"],
        ),
        ("<b><p>one</b> block</p><p>cut <a href='", ["one block", "cut"]),
    ],
)
def test_parses_malformed_html_into_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*'<>"= x', *(f"<{slash}{tag}>" for slash in ("", "/") for tag in TAGS)]
        )
    )
)
def test_arbitrary_markup_yields_subset_of_parsed_blocks(parts):
    assert set(main_text("".join(parts)).split("\n\n")) <= {
        "",
        *(block.text for block in Page("".join(parts)).blocks),
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_matches_brute_force_optimum(gains, edges):
    def score_labels(labels) -> int:
        cut_cost = sum(
            weight for left, right, weight in edges if labels[left] != labels[right]
        )
        return sum(gain * label for gain, label in zip(gains, labels)) - cut_cost

    assert score_labels(min_cut_labels(gains, edges)) == max(
        map(score_labels, product([False, True], repeat=7))
    )


def test_fitted_weights_generalize_to_unseen_pages_from_same_site(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        first, advert, second = (prose(20, seed + offset) for offset in (0, 100, 200))
        return (
            f"<div><p>{first}</p><div>{advert}</div><p>{second}</p></div>",
            f"{first}\n\n{second}",
        )

    weights = fit_weights(
        create_dataframe(
            spark,
            [*map(make_labeled_page, range(30)), (None, ""), ("x", None)],
            "html string, text string",
        )
    )
    source, expected = make_labeled_page(99)
    assert main_text(source) != expected and main_text(source, weights) == expected


def test_handles_null_deeply_nested_and_long_pages(spark):
    paragraphs = [f"Paragraph number {n} is here." for n in range(20_000)]
    nested_page = "<div>" * 20_000 + ARTICLE_PARAGRAPHS[0]
    long_page = "<p>".join(["<article>", *paragraphs])
    pages = [None, "", "<nav>menu</nav>", nested_page, long_page, "<a " * 50_000]
    expected_texts = ["", "", "", ARTICLE_PARAGRAPHS[0], "\n\n".join(paragraphs), ""]
    assert_rows_equal(
        extract_main_text(create_dataframe(spark, zip(pages), "html string")),
        zip(pages, expected_texts),
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, source in read_sample_rows(
        sample, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, str(sample)), expected)
