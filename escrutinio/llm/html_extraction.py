"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A linear classifier gives each block the log odds of being content, which set the capacity of its edge
to the source or sink. Adjacent blocks and siblings in the element tree are connected by smoothness
edges, weighted by how close their elements are. The minimum cut is the labelling that best agrees
with both, so a short line inside the article is kept and an isolated sentence among menus is dropped.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise, takewhile
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.llm.html_blocks import Element, Page
from escrutinio.llm.min_cut import min_cut_labels
from escrutinio.llm.rows import apply_batched, with_batched_columns
from escrutinio.operators.batches import as_matrix, sum_over_batches

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
# The last line has compounds, and the Spanish, French and German words for ads and comments.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr login masthead menu modal
    nav navbar navigation newsletter notice overlay pager pagination popup promo recommended related replies reply
    respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    adsbygoogle adsense commentlist publicidad comentarios publicite commentaires werbung kommentare""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure prose, as opposed to page layout containers.
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre table tbody td th thead tr ul".split()
)
_PAGE_TAGS = ("", "html", "body")
_POST_TAGS = frozenset("article div li section".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-comments` or `tag-social` do not identify an element's role.
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|(?:uses?|accept) cookies|our newsletter|^(?:advertisement|sponsored)"
)
# Full-match patterns for ad labels, and for headings above comments or links to other pages.
_AD_LABEL_PATTERN = re.compile(
    r"(?:advertisement|sponsored(?: content| links)?):?", re.IGNORECASE
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""(?:(?:\d+\ |readers?\ )?comments|\d+\ (?:comment|replies|responses)|leave\ a\ (?:comment|reply)
      | related\ (?:articles|posts|stories)|you\ m(?:ay|ight)\ also\ like|most\ read|share\ this)(?:\ \(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)
_SENTENCE_ENDINGS = '.!?…。"”»'
# Length limits for notices and bylines, and the maximum number of blocks by which a headline may precede its article.
_NOTICE_CHARS = 300
_BYLINE_CHARS = 60
_HEADLINE_REACH = 3

# Log odds are scaled by this factor and rounded to integer capacities.
_SCALE = 100
# Edge weights for adjacent blocks, indexed by the distance from their sections to a common ancestor.
_ADJACENCY_WEIGHTS = (1.0, 0.5, 0.25)
_SIBLING_WEIGHT = 0.5


class Features(NamedTuple):
    """A block's feature vector, or the classifier's weight for each feature."""

    constant: float
    log_length: float
    link_share: float
    ends_sentence: float
    is_prose: float
    is_notice: float
    in_furniture: float
    in_post: float
    in_body: float
    in_article: float


# Hand-tuned, site-independent defaults; `fit_weights` fine-tunes them on labelled pages.
WEIGHTS = Features(
    constant=-5.5,
    log_length=0.5,
    link_share=-5.0,
    ends_sentence=0.5,
    is_prose=0.75,
    is_notice=-4.5,
    in_furniture=-14.0,
    in_post=-6.0,
    in_body=5.0,
    in_article=1.0,
)


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or not {"main", "articleBody"}.isdisjoint(
        element.names.split()
    )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_landmark_containers(page: Page) -> set[Element]:
    """Return the `h1` and `main` elements, or the first `article` if there are none, along with their ancestors."""
    landmarks = [element for element in page.elements if element.tag in ("h1", "main")]
    containers = set()
    for landmark in (
        landmarks
        or [element for element in page.elements if element.tag == "article"][:1]
    ):
        containers.update(
            takewhile(
                lambda element: element not in containers, _self_and_ancestors(landmark)
            )
        )
    return containers


class _Layout:
    """The structural roles of a page's elements. A block's *section* is its nearest layout container."""

    def __init__(self, page: Page):
        self._blocks = page.blocks
        self._prose = [
            0,
            *accumulate(len(block.text) - block.link_chars for block in page.blocks),
        ]
        self._around_landmark = _find_landmark_containers(page)
        self.furniture, self.in_article, self.in_post, section_by_element = (
            set(),
            set(),
            self._find_posts(page),
            {},
        )
        boilerplate_containers = self._find_boxes(page)
        for element in page.elements:
            parent = element.parent
            section_by_element[element] = element
            if element.tag in _PROSE_TAGS:
                # A cell that contains block elements is part of a layout table, so it counts as a section.
                section_by_element[element] = (
                    parent if parent.tag == "td" else section_by_element[parent]
                )
            if (
                parent in self.furniture
                or element in boilerplate_containers
                or self._is_furniture(element)
            ):
                self.furniture.add(element)
            elif parent in self.in_article or _is_article(element):
                self.in_article.add(element)
            if parent in self.in_post:
                self.in_post.add(element)
        self.sections = [section_by_element[block.element] for block in page.blocks]

        candidate_indices = [
            index
            for index, block in enumerate(page.blocks)
            if block.element not in self.furniture
        ]
        sizes = self._section_sizes(
            index
            for index in candidate_indices
            if page.blocks[index].element not in self.in_post
        )
        if sizes.total() < _BYLINE_CHARS:
            # There is almost no text outside the posts, as on a forum, so treat them as content.
            self.in_post, sizes = set(), self._section_sizes(candidate_indices)
        headlines = [
            i
            for i in candidate_indices
            if page.blocks[i].element.tag == "h1" and not page.blocks[i].link_chars
        ]
        self.headline = min(
            headlines,
            key=lambda i: page.blocks[i].element not in self.in_article,
            default=None,
        )
        self.body = self._find_body(sizes) if sizes else page.elements[0]
        self.body_has_paragraphs = 2 * sizes[self.body] > self._size(self.body)

    def _size(self, element: Element) -> int:
        return self._prose[element.stop] - self._prose[element.first]

    def _section_sizes(self, block_indices: Iterable[int]) -> Counter:
        sizes = Counter()
        for index in block_indices:
            if self._blocks[index].element.tag not in _HEADING_TAGS:
                sizes[self.sections[index]] += (
                    self._prose[index + 1] - self._prose[index]
                )
        return +sizes

    def _is_furniture(self, element: Element) -> bool:
        """A mark says nothing on what wraps the story: a page-wide form, a `sidebar-wrap`, an unclosed menu."""
        has_boilerplate_tag = element.tag in _BOILERPLATE_TAGS
        if not (element.names or has_boilerplate_tag) or element.tag in _PAGE_TAGS:
            return False
        text_ratio = self._size(element) / max(self._prose[-1], 1)
        has_landmark = element in self._around_landmark
        if (
            text_ratio > 0.9
            and self._size(element) > _NOTICE_CHARS
            and (has_landmark or element.tag == "form")
        ):
            return False
        words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_PATTERN.sub("", element.names)
            )
        }
        has_article_marker = _is_article(element) or not words.isdisjoint(
            _ARTICLE_WORDS
        )
        if (
            has_landmark
            and (has_article_marker or text_ratio > 0.5)
            and (not has_boilerplate_tag or element.tag == "form")
        ):
            return False
        if element.tag == "header" or "header" in words and not has_boilerplate_tag:
            return (
                element.parent not in self.in_article
                and not has_article_marker
                and not self._heads_story(element)
            )
        return has_boilerplate_tag or not words.isdisjoint(_BOILERPLATE_WORDS)

    def _heads_story(self, header: Element) -> bool:
        """Return whether a header contains only a headline and is directly followed by a sibling paragraph."""
        if (
            header.parent.tag in _PAGE_TAGS
            or header.stop != header.first + 1
            or header.stop == len(self._blocks)
        ):
            return False
        (_, link_chars, heading), (_, _, next_element) = self._blocks[
            header.first : header.stop + 1
        ]
        return (
            heading.tag == "h1"
            and not link_chars
            and next_element.tag == "p"
            and next_element.parent is header.parent
        )

    def _find_boxes(self, page: Page) -> set[Element]:
        """Find containers whose first block labels them as ads, comments or links to other pages.

        A section titled `Comments` is treated as article content if same-tag siblings have regular headings.
        """
        ad_containers = set()
        heading_candidates = {}
        content_groups = set()
        for element in page.elements:
            if element.tag in ("div", "section") and element.stop > element.first:
                text, _, first_element = self._blocks[element.first]
                if element in self._around_landmark or element not in (
                    first_element,
                    first_element.parent,
                ):
                    continue
                sibling_key = (element.parent, element.tag)
                if (
                    _AD_LABEL_PATTERN.fullmatch(text)
                    and self._size(element) < _NOTICE_CHARS
                ):
                    ad_containers.add(element)
                elif (
                    first_element.tag in _HEADING_TAGS
                    and _BOILERPLATE_HEADING_PATTERN.fullmatch(text)
                ):
                    heading_candidates[element] = sibling_key
                elif first_element.tag in _HEADING_TAGS:
                    content_groups.add(sibling_key)
        return ad_containers | {
            element
            for element, sibling_key in heading_candidates.items()
            if sibling_key not in content_groups
        }

    def _find_posts(self, page: Page) -> set[Element]:
        """Find unmarked comments and teasers: same-tag siblings that each start with a byline or a link.

        Articles without a heading nested in the main article also count, as that is the HTML convention for comments.
        """
        sibling_groups = defaultdict(list)
        main_article_elements = set()
        for element in page.elements:
            if (
                element.parent in main_article_elements
                or element.tag == "article"
                and element in self._around_landmark
            ):
                main_article_elements.add(element)
            if (
                element.stop > element.first
                and element not in self._around_landmark
                and element.tag in _POST_TAGS
            ):
                text, link_chars, first_element = self._blocks[element.first]
                is_byline = (
                    len(text) < _BYLINE_CHARS
                    and text[-1] not in _SENTENCE_ENDINGS
                    and first_element.tag not in _HEADING_TAGS
                )
                is_nested = (
                    element.tag == "article"
                    and element in main_article_elements
                    and first_element.tag not in _HEADING_TAGS
                )
                if (
                    is_nested
                    or element.stop - element.first > 1
                    and (is_byline or link_chars == len(text))
                ):
                    sibling_groups[element.parent, element.tag].append(element)
        return {
            element
            for siblings in sibling_groups.values()
            if len(siblings) > 1
            for element in siblings
        }

    def _find_body(self, sizes: Counter) -> Element:
        """Find the main content container: its `article`, or else the element nearest the headline with enough text."""
        anchor = None if self.headline is None else self.sections[self.headline]
        article_sizes = Counter(
            {
                section: size
                for section, size in sizes.items()
                if section in self.in_article
            }
        )
        if article_sizes and (
            anchor is None
            or anchor in self.in_article
            or article_sizes.total() > sizes[anchor]
        ):
            sizes, anchor = article_sizes, anchor if anchor in self.in_article else None
        largest = max(sizes, key=sizes.get)
        if article := next(
            (
                element
                for element in _self_and_ancestors(anchor or largest)
                if element.tag == "article"
            ),
            None,
        ):
            return article
        if anchor is None and 2 * sizes[largest] > sizes.total():
            return largest
        anchor_blocks = (
            block
            for block, section in zip(self._blocks, self.sections)
            if section is anchor
        )
        if (
            sum(
                block.element.tag == "p" and block.text[-1] in _SENTENCE_ENDINGS
                for block in anchor_blocks
            )
            > 1
        ):
            return anchor
        # The article may span several sections, so walk up the tree until an ancestor contains enough of the text.
        min_chars = (
            sizes.total() / 2
            if anchor is None
            else min(sizes[largest], sizes.total() / 3)
        )
        headline_chars = 0 if anchor is None else len(self._blocks[self.headline].text)
        return next(
            element
            for element in _self_and_ancestors(anchor or largest)
            if self._size(element) - headline_chars >= min_chars
        )


def _extract_features(page: Page, layout: _Layout) -> Iterator[Features]:
    for index, (text, link_chars, element) in enumerate(page.blocks):
        headline_margin = _HEADLINE_REACH if index == layout.headline else 0
        in_body = layout.body.first - headline_margin <= index < layout.body.stop
        # Notice keywords alone do not penalise a paragraph that the markup places in the main content.
        in_other_section = (
            layout.body_has_paragraphs
            and layout.sections[index] is not layout.body
            and not headline_margin
        )
        is_main_content = (
            in_body
            and not in_other_section
            and element.tag in _PROSE_TAGS
            and layout.body.tag not in _PAGE_TAGS
        )
        yield Features(
            constant=1,
            log_length=math.log(len(text)),
            link_share=link_chars / len(text),
            ends_sentence=text[-1] in _SENTENCE_ENDINGS,
            is_prose=element.tag in _PROSE_TAGS,
            is_notice=not is_main_content
            and len(text) < _NOTICE_CHARS
            and _NOTICE_PATTERN.search(text.lower()) is not None,
            in_furniture=element in layout.furniture,
            in_post=element in layout.in_post,
            in_body=in_body,
            in_article=in_body and element in layout.in_article,
        )


def _smoothness_edges(page: Page, layout: _Layout) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between adjacent blocks, and between similar siblings even if other blocks separate them."""
    for index, (left, right) in enumerate(pairwise(layout.sections)):
        is_nested = left.parent is right or right.parent is left
        yield index, index + 1, _ADJACENCY_WEIGHTS[
            0 if left is right else 1 if is_nested else 2
        ]
    last_index_by_key = {}
    for index, block in enumerate(page.blocks):
        sibling_key = (block.element.parent, block.element.tag, block.element.names)
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], index, _SIBLING_WEIGHT
        last_index_by_key[sibling_key] = index


def main_text(html: str, weights: Features = WEIGHTS, smoothness: float = 1.0) -> str:
    """Return the content blocks of a single page, separated by blank lines."""
    page = Page(html)
    layout = _Layout(page)
    scores = [
        round(_SCALE * sum(map(mul, weights, features)))
        for features in _extract_features(page, layout)
    ]
    edges = (
        (left, right, round(_SCALE * smoothness * weight))
        for left, right, weight in _smoothness_edges(page, layout)
    )
    return "\n\n".join(
        block.text
        for block, is_content in zip(page.blocks, min_cut_labels(scores, edges))
        if is_content
    )


def _extract_main_texts(
    pages: pa.Array, weights: Features, smoothness: float
) -> list[list[str]]:
    return [[main_text(html, weights, smoothness) for html in pages.to_pylist()]]


def extract_main_text(
    pages: DataFrame, weights: Features = WEIGHTS, smoothness: float = 1.0
) -> DataFrame:
    """Add a `text` column with the main content extracted from each page's full `html`.

    Menus, headers, footers, sidebars, notices, ads, forms, reader comments, scripts and markup are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined by two newlines. `smoothness` scales the edge weights; at 0 only the classifier is used.
    Null, empty and content-free pages produce an empty string. Rows are processed independently.
    """
    return with_batched_columns(
        pages,
        partial(_extract_main_texts, weights=weights, smoothness=smoothness),
        "text string",
        "html",
    )


def _labelled_blocks(pages: pa.Array, texts: pa.Array) -> list[list]:
    examples = []
    for html, text in zip(pages.to_pylist(), texts.to_pylist()):
        page, content = Page(html), set(text.split("\n\n"))
        vectors = (
            list(map(float, features))
            for features in _extract_features(page, _Layout(page))
        )
        examples.append(
            list(zip(vectors, (block.text in content for block in page.blocks)))
        )
    return [examples]


def _derivatives(blocks: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gradient stacked on a Hessian bound that guarantees monotonic improvement."""
    features = as_matrix(blocks["features"])
    is_content = blocks["is_content"].to_numpy(zero_copy_only=False)
    half_logits = features @ weights / 2
    magnitude = np.maximum(np.abs(half_logits), 1e-6)
    gradient = (is_content - (1 + np.tanh(half_logits)) / 2) @ features
    return np.vstack(
        [gradient, features.T * (np.tanh(magnitude) / (4 * magnitude)) @ features]
    )


def fit_weights(
    pages: DataFrame,
    prior: Features = WEIGHTS,
    prior_strength: float = 0.1,
    steps: int = 10,
) -> Features:
    """Fit the classifier weights on pages with `html` and ground-truth `text`, skipping rows with a null text.

    Runs logistic regression with `steps` iterations of bound optimisation (Jaakkola and Jordan, 2000),
    regularised towards `prior`. Returns the prior if there are no training examples.
    """
    schema = "blocks array<struct<features: array<double>, is_content: boolean>>"
    blocks = F.inline(apply_batched(_labelled_blocks, schema, "html", "text")["blocks"])
    blocks = staged(pages.filter("text IS NOT NULL").select(blocks))
    weights = np.array(prior)
    for _ in range(steps):
        sums = sum_over_batches(
            blocks, partial(_derivatives, weights=weights), (len(prior) + 1, len(prior))
        )
        gradient = sums[0] - prior_strength * (weights - prior)
        curvature = sums[1:]
        weights = weights + np.linalg.solve(
            curvature + prior_strength * np.eye(len(prior)), gradient
        )
    return Features(*weights.tolist())
