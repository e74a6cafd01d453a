"""Parse a web page into text lines with tag counts, using the standard library's streaming HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain body text, as opposed to layout elements.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "html body main article section div center header footer nav aside menu form fieldset legend details summary "
    "dialog hgroup table thead tbody tfoot tr td th hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video select textarea button".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu banner contentinfo complementary search dialog alertdialog alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead topbar footer foot "
    "copyright sidebar side aside widget related recommended share sharing social notice notices cookie cookies "
    "consent gdpr banner popup modal newsletter subscribe signup login ad ads advert adverts advertisement "
    "advertising adsbygoogle sponsor sponsored promo comment comments reply replies discussion disqus".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# False positives: modifiers such as "has-sidebar", which refer to another element, and hashes such as "x3ad9".
_MISLEADING_NAME_PATTERN = re.compile(
    r"\b(?:has|with|without|no)[-_]\w+|(?<![a-zA-Z0-9])[a-zA-Z]*[0-9]+[a-zA-Z][a-zA-Z0-9]*"
)
# Content management systems add an article's topics and status to its class list.
_ARTICLE_LABEL_PATTERN = re.compile(
    r"\b(?:category|tag|topic)-\S+|\bcomments-(?:open|closed)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{8,})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines ``first`` (inclusive) to ``end`` (exclusive).

    ``furniture`` flags definite boilerplate, identified by tag or role. ``suspect`` flags possible boilerplate: a
    form, an element matched only by name, or an unclosed boilerplate element, which may contain the article.
    """

    tag: str
    names: str
    parent: Element | None
    first: int
    end: int = 0
    furniture: bool = False
    suspect: bool = False
    unseen: bool = False


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with the number of tags since the previous line."""

    text: str
    tags: int
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements, both in document order. The first element is the page root."""
    parser = _LineParser()
    # Truncate long character references: Python rejects integers with thousands of digits, and any eight-digit
    # value is already outside the Unicode range.
    parser.feed(
        _LONG_CHARREF_PATTERN.sub(
            lambda match: "&#0" + match[1].lstrip("0")[:8], html.removeprefix("\ufeff")
        )
    )
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("page", "", None, 0)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in _BLOCK_TAGS and not self._current.unseen) or (
            tag == "br" and self._after_break
        ):
            self._end_line()
        if tag in _BLOCK_TAGS and self._current.tag == "p":
            self._leave()
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._leave()
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag not in _VOID_TAGS and tag not in ("html", "body"):
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._current.tag != tag:
                self._leave_unclosed()
            self._leave()
            self._in_link = self._in_link and tag not in _BLOCK_TAGS
        elif tag == "p" and not self._current.unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Drop an unterminated tag or comment, as browsers do. The base class would rescan the rest at each "<" in it.
        if self.rawdata.startswith("<") and len(self.rawdata) > 1:
            self.rawdata = ""
        super().close()
        while self._current.parent:
            self._leave_unclosed()
        self._end_line()
        self._current.end = len(self.lines)

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        is_hidden = self._current.unseen or _is_hidden(tag, attrs)
        flagged_by_name = _has_boilerplate_name(tag, attrs)
        if tag not in _BLOCK_TAGS and not is_hidden:
            # In a code block, a class such as "comment" is only used for syntax highlighting.
            if not flagged_by_name or self._open["pre"]:
                return
            if "-" in tag:
                self._end_line()
            else:
                is_hidden = True
        element = Element(
            tag,
            attrs.get("class", ""),
            self._current,
            len(self.lines),
            unseen=is_hidden,
        )
        element.furniture = (
            tag in _BOILERPLATE_TAGS
            or attrs.get("role", "").lower() in _BOILERPLATE_ROLES
        )
        element.suspect = tag == "form" or flagged_by_name
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _leave(self) -> None:
        element = self._current
        if not element.unseen:
            self._end_line()
        element.end, self._current = len(self.lines), element.parent
        self._open[element.tag] -= 1

    def _leave_unclosed(self) -> None:
        element = self._current
        element.suspect, element.furniture = element.suspect or element.furniture, False
        self._leave()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._tags, min(self._link_chars, len(text)), self._current)
            )
            self._tags = 0
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    if tag in _IGNORED_TAGS or "hidden" in attrs:
        return True
    return bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))


def _has_boilerplate_name(tag: str, attrs: dict[str, str]) -> bool:
    """Whether the classes, the id, a label of one word or the name of a custom element speak of furniture."""
    if not attrs and "-" not in tag:
        return False
    classes = attrs.get("class", "")
    label = attrs.get("aria-label", "")
    names = [
        (
            _ARTICLE_LABEL_PATTERN.sub(" ", classes)
            if tag == "article" or "post" in classes.split()
            else classes
        ),
        # Ignore the ids of headings and inline anchors, which only repeat the element's text.
        attrs.get("id", "") if tag in _BLOCK_TAGS and tag not in HEADING_TAGS else "",
        label if label.isalpha() else "",
        tag if "-" in tag else "",
    ]
    words = _NAME_WORD_PATTERN.findall(
        _MISLEADING_NAME_PATTERN.sub(" ", " ".join(names))
    )
    return not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
