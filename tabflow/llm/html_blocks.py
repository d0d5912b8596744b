"""Parse an HTML page into visible text blocks and their markup features."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags: void elements, inline elements, and elements with non-prose content.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CLOSED_BY_SIBLING_TAGS = {"dd", "dt", "li", "td", "th"}
# Tags and class, id or role keywords that commonly mark the boilerplate around an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright disclaimer "
    "discussion disqus foot footer gdpr login masthead menu meta modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing signup social sponsor sponsored subscribe tags toolbar topbar trending widget".split()
)
# These keywords can mark either a sidebar or a layout wrapper that contains one.
_SIDEBAR_WORDS = {"side", "sidebar"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MAIN_WORDS = {"content", "main"}
_STATE_CLASS = re.compile(r"\b(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Role(Enum):
    """An element's layout role, inferred from its tag and attributes."""

    NONE = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    SIDE = auto()
    FRAME = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A node in the DOM tree. The last four fields summarize its subtree."""

    tag: str
    parent: "Element | None"
    depth: int = 0
    role: Role = Role.NONE
    unseen: bool = False
    is_leaf: bool = True
    plain_chars: int = 0
    holds_title: bool = False
    holds_main: bool = False


class Block(NamedTuple):
    """A contiguous run of text. ``steps`` is the DOM tree distance from the previous block."""

    number: int
    text: str
    link_share: float
    element: Element
    steps: int

    @property
    def ends_sentence(self) -> bool:
        """Whether the text ends with sentence-ending punctuation."""
        return self.text[-1] in ".!?。"


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks and block-level elements in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html.lstrip("\ufeff"))
    )
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.is_leaf = False
        element.parent.plain_chars += element.plain_chars
        element.parent.holds_title |= element.holds_title or element.tag == "h1"
        element.parent.holds_main |= element.holds_main or element.tag == "main"
    return parser.blocks, parser.elements


def _infer_role(tag: str, attributes: dict[str, str | None]) -> Role:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_STATE_CLASS.sub("", attribute_text))
    }
    if tag in ("html", "body"):
        return Role.NONE
    if tag != "main" and (tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS):
        return Role.FRAME
    if tag not in ("article", "main") and words & _SIDEBAR_WORDS:
        return Role.SIDE
    if tag == "header" or "header" in words:
        return Role.HEADER
    if tag == "article" or words & _ARTICLE_WORDS:
        return Role.ARTICLE
    return Role.MAIN if tag == "main" or words & _MAIN_WORDS else Role.NONE


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None)]
        # Stack of open (tag, element) pairs. Plain inline tags reuse their parent's element.
        self._stack = [("", self.elements[0])]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._last_depth = self._least_depth = 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        attributes = dict(attrs)
        in_code = self._open["pre"] or self._open["code"]
        role = Role.NONE if in_code else _infer_role(tag, attributes)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        is_ignored = tag in _IGNORED_TAGS or bool(is_hidden)
        element = self._stack[-1][1]
        if is_ignored:
            element = Element(tag, element, element.depth, unseen=True)
        elif not element.unseen and (tag not in _INLINE_TAGS or role is Role.FRAME):
            self.end_block()
            ends_paragraph = element.tag == "p" and tag not in _INLINE_TAGS
            if ends_paragraph or {element.tag, tag} <= _CLOSED_BY_SIBLING_TAGS:
                self.handle_endtag(element.tag)
            parent = self._stack[-1][1]
            element = Element(tag, parent, parent.depth + 1, role)
            self.elements.append(element)
        self._stack.append((tag, element))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            self._pieces.append(" " if tag in ("br", "p") else "")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, element = self._stack[-1]
            if element is not self._stack[-2][1] and not element.unseen:
                self.end_block()
                self._least_depth = min(self._least_depth, element.depth - 1)
            self._stack.pop()
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1][1].unseen:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._open["a"] else 0

    def end_block(self) -> None:
        """Flush the text buffer, emitting a block unless it is blank."""
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1][1]
            link_chars = min(self._linked_chars, len(text))
            while element.unseen:
                element = element.parent
            element.plain_chars += len(text) - link_chars
            tree_distance = self._last_depth + element.depth - 2 * self._least_depth
            self.blocks.append(
                Block(
                    len(self.blocks),
                    text,
                    link_chars / len(text),
                    element,
                    tree_distance,
                )
            )
            self._last_depth = self._least_depth = element.depth
        self._pieces, self._linked_chars = [], 0
