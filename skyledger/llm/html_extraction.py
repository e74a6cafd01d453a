"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel and clustered into a low and a high group. The
high-ratio (dense) lines determine the content region. The region is then expanded to its containing element,
so that an article's headings and short paragraphs are retained along with its long paragraphs.
"""

import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line, parse_page

SMOOTHING_SIGMA = 1.0

_MAX_LINK_DENSITY = 0.6
# Score multiplier for dense text in an article element or in the same container as the headline.
_ARTICLE_WEIGHT = 4
_TABLE_TAGS = frozenset(["table", "thead", "tbody", "tfoot", "tr"])
_LAYOUT_NAME_PATTERN = re.compile("content|layout|main|page", re.IGNORECASE)
# Matches comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments?|replies|responses|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame, html_column: str = "html", sigma: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Replace the HTML column with the extracted ``text`` and its ``n_chars``, overwriting those columns if present.

    Each row is processed independently and without truncation, so there is no shuffle and duplicate rows are
    preserved. Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis; as in a browser, an unterminated tag or comment extends to the end of the page.
    """
    extracted = pages.withColumn(
        "text", _main_text_column(text_or_empty(html_column).cast("binary"), sigma)
    )
    return extracted.drop(*{html_column} - {"text"}).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_page_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Extract a page's main text as blocks separated by blank lines, collapsing whitespace within each block."""
    lines, elements = parse_page(html)
    is_eligible = _eligible_line_mask(lines, elements)
    if not is_eligible.any():
        return ""
    char_counts = is_eligible * np.array(
        [max(len(line.text) - line.link_chars, 1) for line in lines]
    )
    # Ratios span orders of magnitude; on a linear scale, one long paragraph would form its own cluster.
    log_ratios = np.log1p(char_counts / np.array([max(line.tags, 1) for line in lines]))
    smoothed = is_eligible * gaussian_smooth(log_ratios, sigma)
    is_dense = is_eligible & (smoothed >= find_cluster_threshold(smoothed))
    region = _find_content_region(lines, elements, char_counts * is_dense)
    return "\n\n".join(
        lines[index].text for index in np.flatnonzero(region & is_eligible)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def find_cluster_threshold(values: np.ndarray) -> float:
    """Split ``values`` into two k-means clusters and return the minimum of the upper cluster.

    The lower centroid is fixed at 0, the ratio of markup with no text, so a text-only page is not split in two.
    """
    descending = np.sort(values)[::-1]
    explained_sum_of_squares = np.cumsum(descending) ** 2 / np.arange(
        1, len(values) + 1
    )
    return descending[explained_sum_of_squares.argmax()]


def _main_text_column(html: Column, sigma: float) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_page_text(page.as_py().decode(errors="replace"), sigma)
                for page in pages
            ),
            pa.string(),
        )

    return extract(html)


def _eligible_line_mask(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a mask of the lines that are neither inside boilerplate elements nor mostly link text."""
    offsets = [0, *accumulate(len(line.text) for line in lines)]
    wrappers = _find_content_ancestors(elements) or _find_layout_wrappers(elements)
    in_boilerplate = {None: False}
    in_article_header = {None: False}
    in_article = {None: False}
    for element in elements:
        parent = element.parent
        # A form that wraps the whole page, or a wrapper named "sidebar-layout", is not boilerplate.
        wraps_page = (
            element in wrappers
            and 2 * (offsets[element.end] - offsets[element.first]) > offsets[-1]
        )
        # By HTML convention, a nested article represents a user comment.
        is_suspect = element.suspect or (
            element.tag == "article" and in_article[parent]
        )
        is_boilerplate = element.furniture or (is_suspect and not wraps_page)
        is_article_header = in_article[parent] and (
            element.tag == "header" or "header" in element.names
        )
        in_boilerplate[element] = in_boilerplate[parent] or (
            is_boilerplate and not is_article_header
        )
        in_article_header[element] = in_article_header[parent] or is_article_header
        in_article[element] = in_article[parent] or element.tag == "article"

    def is_eligible(line: Line) -> bool:
        element = line.element
        if in_boilerplate[element] or (
            in_article_header[element] and element.tag not in HEADING_TAGS
        ):
            return False
        is_article_prose = in_article[element] and (
            element.tag == "p" or element.tag in HEADING_TAGS
        )
        return is_article_prose or line.link_chars <= _MAX_LINK_DENSITY * len(line.text)

    return np.fromiter(
        map(is_eligible, lines), bool, len(lines)
    ) & ~_comment_section_mask(lines)


def _comment_section_mask(lines: list[Line]) -> np.ndarray:
    """Mask lines from a heading such as "3 comments" to the end of its parent, unless sibling prose follows it."""
    mask = np.zeros(len(lines), bool)
    for index, (line, next_line) in enumerate(pairwise(lines)):
        heading = line.element
        next_elem = next_line.element
        if (
            heading.tag in HEADING_TAGS
            and heading.tag != "h1"
            and _COMMENTS_HEADING_PATTERN.fullmatch(line.text)
        ):
            mask[index : heading.parent.end] |= (
                next_elem.tag not in PROSE_TAGS
                or next_elem.parent is not heading.parent
            )
    return mask


def _find_content_ancestors(elements: list[Element]) -> set[Element]:
    """Return the page's ``h1`` and ``main`` elements and all of their ancestors."""
    ancestors = set()
    for element in reversed(elements):
        if element in ancestors or element.tag in ("h1", "main"):
            ancestors.update((element, element.parent))
    return ancestors


def _find_layout_wrappers(elements: list[Element]) -> set[Element]:
    """Return top-level forms and layout containers with a boilerplate child, if the page has no ``article``."""
    if any(element.tag == "article" for element in elements):
        return set()
    boilerplate_parents = {
        element.parent for element in elements if element.furniture or element.suspect
    }
    forms = {
        element
        for element in elements
        if element.tag == "form" and element.parent is elements[0]
    }
    return forms | {
        element
        for element in boilerplate_parents
        if _LAYOUT_NAME_PATTERN.search(element.names)
    }


def _find_content_region(
    lines: list[Line], elements: list[Element], dense_chars: np.ndarray
) -> np.ndarray:
    """Return a line mask for the container with the most dense text, its matching siblings and the preceding intro."""
    containers = _find_containers(elements)
    content_ancestors = _find_content_ancestors(elements)
    scores: Counter[Element] = Counter()
    for index in np.flatnonzero(dense_chars):
        container = containers[lines[index].element]
        is_boosted = container.parent and (
            container in content_ancestors or container.tag == "article"
        )
        scores[container] += dense_chars[index] * (_ARTICLE_WEIGHT if is_boosted else 1)

    region = np.zeros(len(lines), bool)
    [(container, _)] = scores.most_common(1)
    if container.parent is None or container.tag == "main":
        region[_find_dense_span(lines, container, dense_chars)] = True
    else:
        signature = (container.parent, container.tag, container.names)
        for element in elements:
            is_matching_sibling = (
                element.parent,
                element.tag,
                element.names,
            ) == signature
            is_continuation = is_matching_sibling and (
                container.names or container.tag == "section"
            )
            if element is container or (
                is_continuation and dense_chars[element.first : element.end].any()
            ):
                region[element.first : element.end] = True
        if container.tag != "article":
            region[_find_article_intro(lines, container, region.argmax())] = True
    return region


def _find_article_intro(lines: list[Line], container: Element, end: int) -> slice:
    """Return the intro before line ``end``: the prose from a sibling ``h1`` onward, or else the headings just above."""
    for index in reversed(range(container.parent.first, end)):
        element = lines[index].element
        if element.tag not in PROSE_TAGS:
            break
        if (
            element.tag == "h1"
            and element.parent is container.parent
            and container.parent.parent
        ):
            return slice(index, end)
    start = end
    while start and lines[start - 1].element.tag in HEADING_TAGS:
        start -= 1
    return slice(start, end)


def _find_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its enclosing ``article``, or else to the nearest multi-line layout element."""
    root, *descendants = elements
    containers = {root: root}
    for element in descendants:
        parent_container = containers[element.parent]
        is_text = (
            element.tag in PROSE_TAGS
            or element.tag in _TABLE_TAGS
            or element.end - element.first == 1
        )
        inherits_container = parent_container.tag == "article" or (
            is_text and element.tag not in ("article", "main")
        )
        containers[element] = parent_container if inherits_container else element
    return containers


def _find_dense_span(
    lines: list[Line], container: Element, dense_chars: np.ndarray
) -> slice:
    """Return the span from the first to the last dense line, extended to include adjacent prose.

    Used when no element delimits the article.
    """
    dense_indices = container.first + np.flatnonzero(
        dense_chars[container.first : container.end]
    )
    start = dense_indices[0]
    end = dense_indices[-1] + 1
    longest = lines[dense_indices[dense_chars[dense_indices].argmax()]].element

    def is_content_line(line: Line) -> bool:
        return line.element.tag in PROSE_TAGS or (
            line.element.tag,
            line.element.names,
        ) == (longest.tag, longest.names)

    while start > container.first and is_content_line(lines[start - 1]):
        start -= 1
    while end < container.end and is_content_line(lines[end]):
        end += 1
    return slice(start, end)
