"""Extract the main text of web pages using the text-to-tag ratio of each line.

Article text has a high ratio and navigation a low one. The ratios are smoothed with a Gaussian kernel, and
two-means clustering finds a per-page threshold between the two kinds of line. The dense lines locate the
content region, which is extracted whole to preserve headings and short paragraphs. Text marked up as a menu,
advert or comment is boilerplate and scores zero. Dense text in `<article>` and `<main>` is weighted higher, and a
region selected inside an article is bounded by it. Pages are processed independently, so there is no shuffle.

See Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010).
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import dropwhile, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollbook.llm.corpus import readable
from rollbook.llm.html_lines import HEADINGS, TEXT_BLOCKS, Element, Line, LineReader
from rollbook.llm.tasks import ship_package

# Weight multiplier for the text after the headline, so that a long comment does not outweigh a short article.
_LEAD_WEIGHT = 4

# Weight multiplier for dense text inside the semantic content tags `<main>` and `<article>`.
_DECLARED_WEIGHT = 2

_ROOT_TAGS = ("", "html", "body")

# CSS classes that distinguish an article header from the page header.
_ARTICLE_HEADER = re.compile(r"(article|entry|post|story)[-_]*header", re.IGNORECASE)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace the `html` column of `pages` with `text`: the article's blocks in order, joined by newlines.

    Character references are decoded and whitespace within a block is collapsed. `sigma` is the smoothing
    width, in lines. Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed
    on a best-effort basis, and pages are never truncated. Ties between equally dense regions go to the first.
    Other columns (including nulls) and duplicate rows pass through, except that an existing `text` column
    is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), sigma) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    ship_package(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf(readable("html"))).drop("html")


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    page = LineReader().read(html)
    boilerplate = _find_boilerplate(page)
    char_counts = np.array(
        [
            0 if line.element in boilerplate else len(line.text) - line.link_chars
            for line in page.lines
        ]
    )
    if not (char_counts > 0).any():
        return ""
    ratios = np.log1p(
        char_counts.clip(0) / np.maximum([line.tags for line in page.lines], 1)
    )
    smoothed = smooth(ratios, sigma)
    # Smoothing boosts short lines among long ones. Take the maximum so it cannot drop a lone paragraph between menus.
    is_dense = (np.maximum(ratios, smoothed) >= two_means_threshold(smoothed)) & (
        char_counts > 0
    )
    lines = _extract_content_region(
        page, np.flatnonzero(is_dense).tolist(), boilerplate
    )
    return "\n".join(line.text for line in lines if line.element not in boilerplate)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the two-means cluster boundary, with one centroid fixed at zero so that a text-only page is not split."""
    threshold = 0.0
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _find_descendants_or_self(
    page: LineReader, predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match `predicate` and all their descendants."""
    matches = set()
    for element in page.elements:
        if element.parent in matches or predicate(element):
            matches.add(element)
    return matches


def _find_ancestors_or_self(page: LineReader, elements: set[Element]) -> set[Element]:
    """Return `elements` and all their ancestors."""
    matches = set(elements)
    for element in reversed(page.elements):
        if element in matches and element.parent:
            matches.add(element.parent)
    return matches


def _walk_to_root(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_boilerplate(page: LineReader) -> set[Element]:
    """Return the elements marked up as boilerplate, excluding two common false positives."""
    # Exempt wrappers (a page-wide form, a "with-sidebar" layout) that hold `<main>`, or an h1 and most of the text.
    wrappers = set(
        _walk_to_root(
            next((element for element in page.elements if element.tag == "main"), None)
        )
    )
    char_counts, h1_ancestors = Counter(), set()
    for line in page.lines:
        char_counts[line.element] += len(line.text) - line.link_chars
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
    wrappers |= {
        node
        for node in h1_ancestors
        if node and node.tag != "header" and 2 * char_counts[node] > char_counts[None]
    }
    wrappers |= {node for node in h1_ancestors if node and node.tag == "article"}

    # Exempt the headings in an article's own header, since it contains the headline.
    article_elements = _find_descendants_or_self(
        page, lambda element: element.tag == "article"
    )
    headers = {
        element
        for element in article_elements
        if element.tag == "header" or "header" in element.classes
    }
    headers |= {
        element
        for element in h1_ancestors
        if element and _ARTICLE_HEADER.search(element.classes)
    }
    boilerplate = _find_descendants_or_self(
        page,
        lambda element: element.is_furniture
        and element not in wrappers
        and element not in headers,
    )
    header_elements = (
        _find_descendants_or_self(
            page, lambda element: element in headers and element not in wrappers
        )
        if headers
        else ()
    )
    return boilerplate | {
        element for element in header_elements if element.block.tag not in HEADINGS
    }


def _find_main_container(
    page: LineReader, dense_indices: list[int], boilerplate: set[Element]
) -> Element:
    """Return the container that directly holds the most dense text, after weighting."""
    lines, weights = page.lines, Counter()
    for i in dense_indices:
        weights[lines[i].element.container] += len(lines[i].text) - lines[i].link_chars
    h1_indices = (i for i, line in enumerate(lines) if line.element.block.tag == "h1")
    headline_index = next(
        (i for i in h1_indices if lines[i].element not in boilerplate), len(lines)
    )
    after_headline = (lines[i].element for i in dense_indices if i > headline_index)
    if lead := next(
        (element for element in after_headline if element.block.tag not in HEADINGS),
        None,
    ):
        weights[lead.container] *= _LEAD_WEIGHT
    # Articles that do not contain the headline may be teasers or comments, so they get no extra weight.
    candidates = (
        _walk_to_root(lines[headline_index].element)
        if headline_index < len(lines)
        else page.elements
    )
    articles = {element for element in candidates if element.tag == "article"}
    semantic_containers = (
        _find_descendants_or_self(
            page, lambda element: element.tag == "main" or element in articles
        )
        & weights.keys()
    )
    for container in semantic_containers:
        weights[container] *= _DECLARED_WEIGHT
    # Discard a single dense line outside the semantic containers as a notice, unless it is the lead or a text block.
    other_elements = [
        lines[i].element
        for i in dense_indices
        if lines[i].element.container not in semantic_containers
    ]
    if (
        semantic_containers
        and len(other_elements) == 1
        and other_elements[0] is not lead
        and other_elements[0].block.tag not in TEXT_BLOCKS
    ):
        del weights[other_elements[0].container]
    return max(weights, key=weights.__getitem__)


def _extract_article_region(
    page: LineReader,
    dense_indices: list[int],
    articles: list[Element],
    boilerplate: set[Element],
) -> list[Line]:
    """Return the lines of the article enclosing the main container, and of similar articles that continue it.

    `articles` lists the enclosing articles, innermost first. The region runs from the first to the last line
    that is a text block or shares its container with a dense line.
    """
    lines = [
        line
        for line in page.lines
        if line.element not in boilerplate and not _is_link_list(line)
    ]
    dense_containers = {page.lines[i].element.container for i in dense_indices}
    h1_ancestors = _find_ancestors_or_self(
        page, {line.element for line in lines if line.element.block.tag == "h1"}
    )
    article = next(
        (element for element in articles if element in h1_ancestors), articles[0]
    )
    # Merge the entries of a live blog, but not an article that has the headline with a teaser that has none.
    candidates = (
        element
        for element in _find_ancestors_or_self(page, dense_containers)
        if (element in h1_ancestors) == (article in h1_ancestors)
    )
    sections = {
        element for element in candidates if _are_similar_containers(element, article)
    }
    region = _find_descendants_or_self(page, sections.__contains__)
    lines = [line for line in lines if line.element in region]
    text_indices = np.flatnonzero(
        [
            line.element.container in dense_containers
            or line.element.block.tag in TEXT_BLOCKS
            for line in lines
        ]
    )
    if not len(text_indices):
        return []
    body = lines[text_indices[0] : text_indices[-1] + 1]
    if len(sections) == 1 or article in h1_ancestors:
        return body
    preceding_lines = takewhile(lambda line: line is not body[0], page.lines)
    intro_lines = (
        line
        for line in preceding_lines
        if line.element.container is article.parent.container
        and not _is_link_list(line)
    )
    return [*dropwhile(lambda line: line.element.block.tag != "h1", intro_lines), *body]


def _extract_content_region(
    page: LineReader, dense_indices: list[int], boilerplate: set[Element]
) -> list[Line]:
    """Return the lines of the main container, and of enclosing and sibling containers that continue its text."""
    lines, main_container = page.lines, _find_main_container(
        page, dense_indices, boilerplate
    )
    if articles := [
        element for element in _walk_to_root(main_container) if element.tag == "article"
    ]:
        return _extract_article_region(page, dense_indices, articles, boilerplate)

    dense_containers = {lines[i].element.container for i in dense_indices}
    paragraph_containers = {
        lines[i].element.container
        for i in dense_indices
        if lines[i].element.block.tag == "p"
    }
    while (
        main_container.parent
        and (outer := main_container.parent.container) in paragraph_containers
        and outer.tag not in _ROOT_TAGS
    ):
        main_container = outer

    sections = {main_container} | {
        element
        for element in dense_containers
        if _are_similar_containers(element, main_container)
    }
    if len(sections) > 1 and main_container.classes:
        sections |= {
            element
            for element in page.elements
            if element.parent is main_container.parent
            and _are_similar_containers(element, main_container)
        }
    region = _find_descendants_or_self(page, sections.__contains__)
    region_indices = [i for i, line in enumerate(lines) if line.element in region]
    if main_container.tag in _ROOT_TAGS:
        region_indices = [
            i for i in dense_indices if lines[i].element.container is main_container
        ]
    first, last = region_indices[0], region_indices[-1]
    if len(sections) > 1:
        text_elements = (
            line.element
            for line in lines[first:last]
            if line.element.block.tag in TEXT_BLOCKS
        )
        region |= {
            element
            for element in text_elements
            if element.container is main_container.parent.container
        }

    def is_content_line(line: Line, block_tags: frozenset[str]) -> bool:
        return line.element.block.tag in block_tags and 2 * line.link_chars <= len(
            line.text
        )

    while (
        first
        and lines[first - 1].element.container is main_container
        and is_content_line(lines[first - 1], TEXT_BLOCKS)
    ):
        first -= 1
    while (
        last + 1 < len(lines)
        and lines[last + 1].element.container is main_container
        and is_content_line(lines[last + 1], TEXT_BLOCKS)
    ):
        last += 1
    previous_line = next(
        (
            line
            for line in reversed(lines[:first])
            if not _is_byline(line, main_container, boilerplate)
        ),
        None,
    )
    has_headline = (
        previous_line
        and lines[first].element.block.tag != "h1"
        and is_content_line(previous_line, HEADINGS)
    )
    body = [
        line
        for line in lines[first : last + 1]
        if line.element in region and not _is_link_list(line)
    ]
    return [previous_line, *body] if has_headline else body


def _are_similar_containers(left: Element, right: Element) -> bool:
    """Return whether two containers share a tag and classes, and are siblings or children of matching siblings.

    The latter case requires non-empty classes. Table cells never match, because they are separate columns.
    """
    if (left.tag, left.classes) != (right.tag, right.classes) or left.tag == "td":
        return False
    if left.parent is right.parent:
        return True
    left_parent_key, right_parent_key = (
        (node.parent.parent, node.parent.tag, node.parent.classes)
        for node in (left, right)
    )
    return (
        bool(left.classes and left.parent.classes)
        and left_parent_key == right_parent_key
    )


def _is_byline(line: Line, main_container: Element, boilerplate: set[Element]) -> bool:
    """Return whether a line is boilerplate in the main container's wrapper, where it may separate headline and body."""
    has_wrapper = (
        main_container.parent is not None
        and main_container.parent.tag not in _ROOT_TAGS
    )
    return (
        has_wrapper
        and line.element in boilerplate
        and main_container.parent in _walk_to_root(line.element)
    )


def _is_link_list(line: Line) -> bool:
    """Return whether a line is mostly links. Paragraphs and headings are exempt, as they may still be article text."""
    return line.link_chars > 0.8 * len(
        line.text
    ) and line.element.block.tag not in HEADINGS | {"p"}
