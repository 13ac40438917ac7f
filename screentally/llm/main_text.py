"""Extract the main text of a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Each
container's score is discounted by its link density. The article consists of the highest-scoring
container and any siblings that continue it.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from screentally.llm.html_tree import (
    ADVERT_WORDS,
    HEADING_TAGS,
    Container,
    Page,
    parse_page,
)
from screentally.llm.rows import limit_arrow_batch_size, text_of

# Tags, and keywords in an element's class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | _BOILERPLATE_TAGS
    | frozenset(
        "advertising alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments "
        "complementary consent contentinfo cookie cookies copyright disclaimer discussion foot "
        "masthead modal navbar navigation newsletter notice pager pagination popup promo recommended "
        "related replies reply responses share sharing side sidebar signup social subscribe toolbar "
        "topbar widget".split()
    )
)
# Keywords that indicate an article or its wrapper.
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Tags that are part of the body text, and tags that only act as containers for it.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figure header li ol p pre ul".split()
)
_CONTENT_CONTAINER_TAGS = frozenset("article body main section td".split())
_COMMAS = ",،、，"

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_ARTICLE_SCORE = 25
_HEADLINE_FACTOR = 2
_NAME_FACTOR = 1.25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_LINK_LIST_DENSITY = 0.5


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main text, computed per row without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, and blocks are joined in document order with
    whitespace collapsed to single spaces. A null or empty page, or one without an article, yields
    an empty string. Pages are parsed in full regardless of length or nesting depth.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py()) for html in html_batch], pa.string()
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("text", extract(text_of(html_col)))


def extract_main_text(html: str) -> str:
    """Return the main text of one page."""
    page = _remove_boilerplate(parse_page(html))
    article_nodes = _ScoredPage(page).article()
    return " ".join(
        text for container, text, _ in page.paragraphs if container in article_nodes
    )


def _remove_boilerplate(page: Page) -> Page:
    """Remove containers whose tag, class, id or role marks them as boilerplate.

    A container holding the main element, or the headline and further paragraphs, is kept as a
    wrapper regardless of its name. So is a form that contains most of the page's paragraphs.
    """
    prose_counts = Counter()
    h1_counts = Counter()
    main_counts = Counter()
    for container, text, link_chars in page.paragraphs:
        h1_counts[container] += container.tag == "h1"
        prose_counts[container] += (
            container.tag not in HEADING_TAGS
            and len(text) - link_chars >= _FULL_PARAGRAPH_CHARS
        )
    for container in reversed(page.containers[1:]):
        is_article_with_h1 = container.tag == "article" and h1_counts[container] > 0
        main_counts[container] += container.tag == "main" or is_article_with_h1
        for counts in (prose_counts, h1_counts, main_counts):
            counts[container.parent] += counts[container]

    root = page.containers[0]
    in_article = {root: False}
    for container in page.containers[1:]:
        if container.parent not in in_article:
            continue
        has_all_headlines = 0 < h1_counts[container] == h1_counts[root]
        is_page_form = (
            container.tag == "form" and 2 * prose_counts[container] > prose_counts[root]
        )
        has_article = (has_all_headlines or is_page_form) and prose_counts[
            container
        ] > 1
        can_be_wrapper = (
            not main_counts[root] and container.tag not in _BOILERPLATE_TAGS
        )
        is_header = "header" in (container.tag, *container.words)
        is_title = is_header and in_article[container.parent] and h1_counts[container]
        must_keep = (
            main_counts[container] or (has_article and can_be_wrapper) or is_title
        )
        if must_keep or not _is_boilerplate(container):
            in_article[container] = in_article[container.parent] or _is_article(
                container
            )
    paragraphs = [
        paragraph for paragraph in page.paragraphs if paragraph.container in in_article
    ]
    return Page(list(in_article), paragraphs)


def _is_boilerplate(container: Container) -> bool:
    if container.tag in _BOILERPLATE_TAGS or container.tag == "form":
        return True
    # Exempt headings, since a heading's id usually just repeats its text.
    return (
        bool(container.words & _BOILERPLATE_WORDS) and container.tag not in HEADING_TAGS
    )


def _is_article(container: Container) -> bool:
    return container.tag in ("article", "main")


def _container_signature(container: Container) -> tuple:
    """Return a key that groups siblings with the same tag and CSS class."""
    return container.parent, container.tag, container.style_class


def _score_paragraph(text: str) -> float:
    """Score a paragraph as 1, plus 1 per comma and up to 3 for length, scaled down if short."""
    score = 1 + sum(map(text.count, _COMMAS)) + min(len(text) // 100, 3)
    return score * min(len(text) / _FULL_PARAGRAPH_CHARS, 1) ** 2


class _ScoredPage:
    """A page with the text length, link text length and content score of each container."""

    def __init__(self, page: Page) -> None:
        self.containers = page.containers
        self.articles = sum(container.tag == "article" for container in page.containers)
        self.chars = Counter()
        self.linked = Counter()
        self.parts = Counter()
        for container, text, link_chars in page.paragraphs:
            self.chars[container] += len(text)
            self.linked[container] += link_chars
            self.parts[container] += 1
        direct_counts = self.parts.copy()
        for container in reversed(page.containers[1:]):
            for counts in (self.chars, self.linked, self.parts):
                counts[container.parent] += counts[container]

        # Assign each score to the nearest container that is not itself a paragraph or a list.
        # Other elements count as paragraphs if they and a matching sibling each hold exactly one.
        paragraph_nodes = {
            node
            for node, count in direct_counts.items()
            if count == self.parts[node] == 1
        }
        signature_counts = Counter(map(_container_signature, paragraph_nodes))
        score_targets = {}
        for container in page.containers:
            is_paragraph = (
                container in paragraph_nodes
                and signature_counts[_container_signature(container)] > 1
            )
            is_prose = container.tag in _PROSE_TAGS or is_paragraph
            use_parent = is_prose and container.tag not in _CONTENT_CONTAINER_TAGS
            score_targets[container] = (
                score_targets[container.parent] if use_parent else container
            )

        self.points = Counter()
        self.own_points = Counter()
        self.headed = set()
        for container, text, link_chars in page.paragraphs:
            self.own_points[score_targets[container]] += _score_paragraph(text) * (
                1 - link_chars / len(text)
            )
            if container.tag == "h1" and not link_chars:
                self.headed.add(score_targets[container])
        for node, score in self.own_points.items():
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                if node is not None:
                    self.points[node] += score * weight
                    node = node.parent

    def link_density(self, container: Container) -> float:
        """Return the fraction of a container's characters that are inside links."""
        return self.linked[container] / max(self.chars[container], 1)

    def score(self, container: Container) -> float:
        """Return a container's score, boosted by article markup and discounted by link density."""
        score = self.points[container] * (
            _NAME_FACTOR if container.words & _ARTICLE_WORDS else 1
        )
        if container in self.headed:
            score += self.own_points[container] * _HEADLINE_FACTOR
        # Teasers and comments often use <article> too, but such pages have several of them.
        if container.tag == "article" and (
            self.articles == 1 or container in self.headed
        ):
            score += _ARTICLE_SCORE
        return score * (1 - self.link_density(container))

    def article(self) -> set[Container]:
        """Return the article's containers, excluding nested link lists."""
        best = max(self.points, key=self.score, default=None)
        if best is None or self.score(best) <= 0:
            return set()
        root = self._widened(best)
        selected = (
            {root} if _is_article(root) else self._with_siblings(root, self.score(best))
        )
        for container in self.containers[1:]:
            if container.parent in selected and not self._is_link_list(container):
                selected.add(container)
        return selected

    def _widened(self, best: Container) -> Container:
        """Return the enclosing ``<article>``, or else walk up through wrappers that add no text."""
        ancestor = best
        while ancestor is not None and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor is not None:
            return ancestor
        while not _is_article(best) and self.chars[best.parent] == self.chars[best]:
            best = best.parent
        return best

    def _with_siblings(self, best: Container, best_score: float) -> set[Container]:
        """Return ``best``, siblings that continue it, the prose between them, and its headings."""
        siblings = [
            node
            for node in self.containers
            if node.parent is best.parent and self.chars[node]
            if node is best or self.link_density(node) <= _LINK_LIST_DENSITY
        ]
        selected = {
            node
            for node in siblings
            if node is best or self._continues(node, best, best_score)
        }
        indices = [
            i for i, node in enumerate(siblings) if node in selected or node.tag == "h1"
        ]
        first, last = indices[0], max(i for i in indices if siblings[i] in selected)
        while first and siblings[first - 1].tag in HEADING_TAGS:
            first -= 1
        return selected | {
            node for node in siblings[first:last] if node.tag in _PROSE_TAGS
        }

    def _continues(
        self, sibling: Container, best: Container, best_score: float
    ) -> bool:
        if sibling.tag in _PROSE_TAGS:
            return self.chars[sibling] >= _LONG_PARAGRAPH_CHARS
        score = self.own_points[sibling] * (1 - self.link_density(sibling))
        if _container_signature(sibling) != _container_signature(best):
            return score >= max(_SIBLING_SCORE_RATIO * best_score, _MIN_SIBLING_SCORE)
        are_paragraphs = self.parts[sibling] == self.parts[best] == 1
        is_repeated_block = (
            bool(best.style_class) or best.tag == "section" or are_paragraphs
        )
        return is_repeated_block or score >= _SIBLING_SCORE_RATIO * best_score

    def _is_link_list(self, container: Container) -> bool:
        is_text_element = container.tag in HEADING_TAGS or container.tag in (
            "p",
            "li",
            "tr",
            "td",
            "th",
        )
        return not is_text_element and self.link_density(container) > _LINK_LIST_DENSITY
