"""Split an HTML page into lines of text with the standard library's streaming parser.

A line is the text between two block boundaries, so it does not depend on how the source is wrapped. Only
the elements enclosing the lines are stored, not a full DOM tree.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Standard HTML tags and ARIA roles, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "html body main article section div center td header footer nav aside form fieldset menu dialog details".split()
)
TEXT_BLOCKS = HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption hgroup "
    "summary legend".split()
)
BLOCKS = CONTAINERS | TEXT_BLOCKS
BREAKS = frozenset("br hr".split())
VOID = BREAKS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video select datalist textarea button".split()
)
BOILERPLATE_TAGS = frozenset("header footer nav aside form menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    "banner contentinfo navigation complementary form search menu menubar dialog alertdialog alert".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Keywords in `class` and `id` attributes that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `is_furniture` is true if its own markup identifies it as boilerplate.

    `block` and `container` are the nearest ancestor-or-self of each kind, falling back to the page root.
    """

    tag: str
    classes: str
    parent: "Element | None"
    is_furniture: bool
    block: "Element | None" = None
    container: "Element | None" = None


@dataclass(slots=True)
class Line:
    """A line of text. `tags` counts tags since the previous line, and `element` holds its longest text fragment."""

    text: str
    link_chars: int
    tags: int
    element: Element


@lru_cache(maxsize=4096)
def _has_boilerplate_keyword(names: str) -> bool:
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)
    )


class LineReader(HTMLParser):
    """HTML parser whose `read` populates `lines` and `elements` (parents first). Tags may be unclosed or misnested."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("", "", None, False)
        root.block = root.container = root
        self.lines: list[Line] = []
        self.elements = [root]
        self._open, self._open_tags = [root], Counter()
        self._hidden_by: Element | None = None
        self._pieces: list[str] = []
        self._link_chars = self._tags = self._longest = 0
        self._holder = root

    def read(self, html: str) -> "LineReader":
        self.feed(html)
        self.close()
        self._end_line()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(open_tag)
        if (tag in BLOCKS or tag in BREAKS) and not self._hidden_by:
            self._end_line()
        self._tags += 1
        if tag not in VOID:
            self._begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br") and not self._hidden_by:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._hidden_by:
            self._pieces.append(data)
            length = len(data.strip())
            self._link_chars += length if self._open_tags["a"] else 0
            if length > self._longest:
                self._longest, self._holder = length, self._open[-1]

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        classes = attributes.get("class", "")
        is_boilerplate = (
            tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES
        )
        if attributes and tag not in ("html", "body", "main") and not is_boilerplate:
            # Ignore heading ids: they are generated from the heading text, so they can contain any keyword.
            is_boilerplate = _has_boilerplate_keyword(
                classes if tag in HEADINGS else f"{classes} {attributes.get('id', '')}"
            )
        element = Element(tag, classes, parent, is_boilerplate)
        element.block = element if tag in BLOCKS else parent.block
        element.container = element if tag in CONTAINERS else parent.container
        if (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            self._hidden_by = self._hidden_by or element
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, and any elements still open inside it."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCKS and not self._hidden_by:
                self._end_line()
            if element is self._hidden_by:
                self._hidden_by = None
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._longest:
            text = " ".join("".join(self._pieces).split())
            self.lines.append(Line(text, self._link_chars, self._tags, self._holder))
            self._link_chars = self._tags = self._longest = 0
        self._pieces.clear()
