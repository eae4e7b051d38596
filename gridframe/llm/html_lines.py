"""Parse an HTML page into lines of text, one per block, using the standard library's event-based parser."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser
from itertools import accumulate

# HTML tag names, grouped by their role in a page.
ROOT_TAGS = frozenset(["", "html", "body"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SECTION_TAGS = frozenset(
    "article body center details div fieldset hr html main section".split()
)
_LAYOUT_TAGS = _SECTION_TAGS | _BOILERPLATE_TAGS | {"td"}
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | _LAYOUT_TAGS
_NAME_CHECKED_TAGS = BLOCK_TAGS - ROOT_TAGS - HEADING_TAGS - {"main"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Optional end tags. Maps a start tag to (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# A class, id or ARIA role indicates boilerplate if it has a boilerplate word and no words outside these two sets.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons col column container form global inline inner item left legal
    links list main outer page panel posts primary privacy reader right secondary section site slot sticky stories text
    thread top unit user wrap wrapper""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element with its line range and its nearest ``block`` and ``article`` ancestors, including itself."""

    tag: str
    parent: "Element | None"
    first: int
    end: int = 0
    classes: str = ""
    marked: bool = False
    furniture: bool | None = None
    invisible: bool = False
    link: bool = False
    in_main: bool = False
    block: "Element | None" = None
    article: "Element | None" = None

    @property
    def size(self) -> int:
        """The number of lines the element spans."""
        return self.end - self.first

    @property
    def make(self) -> tuple[str, str]:
        """The tag and classes, which are shared by elements rendered from the same part of a template."""
        return self.tag, self.classes

    @cached_property
    def group(self) -> "Element":
        """The nearest list, table or other multi-line ancestor, including this element."""
        return self._nearest(
            lambda element: element.size > 1
            and element.tag not in TABLE_TAGS - {"table", "td"}
        )

    @cached_property
    def container(self) -> "Element":
        """The nearest article or multi-line layout ancestor, including this element."""
        return self._nearest(
            lambda element: element.tag == "article"
            or element.size > 1
            and element.tag in _LAYOUT_TAGS
        )

    def _nearest(self, predicate: Callable[["Element"], bool]) -> "Element":
        element = self
        while element.parent and not predicate(element):
            element = element.parent
        return element


@dataclass(eq=False)
class Line:
    """A block's text, with its link character count and tag count (including the block's start and end tags)."""

    text: str
    link_chars: int
    tags: int
    block: Element

    @property
    def chars(self) -> int:
        """The number of non-link characters, with a minimum of one."""
        return max(len(self.text) - self.link_chars, 1)

    @property
    def is_link(self) -> bool:
        """Whether link density is at least 50%, or 80% for a paragraph."""
        return self.link_chars >= len(self.text) * (
            0.8 if self.block.tag == "p" else 0.5
        )


def parse_visible_lines(html: str) -> list[Line]:
    """Return the visible lines of a page, with the boilerplate flag (``furniture``) resolved for their blocks.

    Boilerplate markers are ignored on wrappers around the main element, the titled article or all of the page's prose.
    """
    lines = _LineParser().read(html)
    cumulative_chars = list(
        accumulate((len(line.text) - line.link_chars for line in lines), initial=0)
    )
    for line in lines:
        unresolved, element = [], line.block
        while element.furniture is None:
            unresolved.append(element)
            element = element.parent
        for element in reversed(unresolved):
            contains_all_text = (
                element.size > 1
                and cumulative_chars[element.end] - cumulative_chars[element.first]
                == cumulative_chars[-1]
            )
            is_page_wrapper = contains_all_text and element.tag in ("div", "form")
            element.furniture = (
                element.parent.furniture or element.marked and not is_page_wrapper
            )
    return lines


def _has_boilerplate_name(attrs: dict[str, str | None]) -> bool:
    names = " ".join(
        attrs.get(attribute) or "" for attribute in ("class", "id", "role")
    ).split()
    word_sets = (
        {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)} - _LAYOUT_WORDS
        for name in names
    )
    return any(words and words <= _BOILERPLATE_WORDS for words in word_sets)


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    hidden_style_match = _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(hidden_style_match)
    )


class _LineParser(HTMLParser):
    """Convert parser events into lines, handling missing end tags the way browsers do."""

    def __init__(self):
        super().__init__()
        self._open = Element("", None, 0, furniture=False)
        self._open.block = self._open
        self._open_tags: Counter[str] = Counter()
        self._lines: list[Line] = []
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._after_break = self._found_core = False

    def read(self, html: str) -> list[Line]:
        # HTMLParser fails on unknown marked sections, whereas browsers treat all marked sections as comments.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
        self.close()
        while self._open.parent:
            self._pop()
        self._end_line()
        self._open.end = len(self._lines)
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open.invisible:
            self._end_implied(tag)
            self._end_line()
        elif tag == "a":
            self.handle_endtag("a")
        self._tags += tag not in BLOCK_TAGS and not self._open.invisible
        if tag == "br" and not self._open.invisible:
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._tags += tag not in BLOCK_TAGS and not self._open.invisible
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open.invisible:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open.link:
                self._link_chars += len(" ".join(data.split()))

    def _push(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._open
        element = Element(
            tag, parent, len(self._lines), classes=attrs.get("class") or ""
        )
        has_boilerplate_name = (
            bool(attrs) and tag in _NAME_CHECKED_TAGS and _has_boilerplate_name(attrs)
        )
        is_content_header = tag == "header" and (parent.article or parent.in_main)
        element.marked = not is_content_header and (
            tag in _BOILERPLATE_TAGS or has_boilerplate_name
        )
        element.invisible = (
            parent.invisible or tag in _INVISIBLE_TAGS or _is_hidden(attrs)
        )
        is_heading_anchor = parent.block.tag in HEADING_TAGS and (
            attrs.get("href") or ""
        ).startswith("#")
        element.link = (
            parent.link or tag == "a" and "href" in attrs and not is_heading_anchor
        )
        element.block = (
            element if tag in BLOCK_TAGS and not element.invisible else parent.block
        )
        element.article = element if tag == "article" else parent.article
        element.in_main = parent.in_main or tag == "main" or attrs.get("role") == "main"
        self._open = element
        self._open_tags[tag] += 1
        if not self._found_core and (tag == "main" or tag == "h1" and element.article):
            self._unmark_wrappers()

    def _unmark_wrappers(self) -> None:
        self._found_core, element = True, self._open.article or self._open
        while element:
            element.marked &= element.tag not in ("article", "div", "form")
            element = element.parent

    def _pop(self) -> str:
        element = self._open
        if element.block is element:
            self._end_line()
        element.end, self._open = len(self._lines), element.parent
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_implied(self, tag: str) -> None:
        if self._open.block.tag == "p":
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            element = (
                self._open
                if any(self._open_tags[name] for name in tags_to_close)
                else None
            )
            while element and element.tag not in scope_tags | tags_to_close:
                element = element.parent
            if element and element.tag in tags_to_close:
                self.handle_endtag(element.tag)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._lines.append(
                Line(text, self._link_chars, self._tags + 2, self._open.block)
            )
        self._parts.clear()
        self._tags, self._link_chars, self._after_break = 0, 0, False
