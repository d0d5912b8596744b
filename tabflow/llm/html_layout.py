"""Layout-based scoring of text blocks as content or boilerplate.

Uses semantic tags and class names where available and falls back to the DOM structure: the article
is the element with the highest text density, and comments and teasers are groups of similar siblings.
"""

from collections import defaultdict
from dataclasses import dataclass

from tabflow.llm.html_blocks import HEADING_TAGS, Block, Element, Role

# Log-odds by page region. The thread penalty is added to the log-odds of the enclosing region.
_IN_FRAME = -8.0
_IN_THREAD = -6.0
BESIDE_ARTICLE = -3.5
_UNMARKED = -2.75
_IN_MAIN, _IN_DENSEST, IN_ARTICLE = 1.0, 2.5, 4.0

# Weight of a multi-block child in its parent's density, and score multipliers for headings.
_NESTED_SHARE = 0.8
_FOR_TITLE, _FOR_OPENING_HEADING = 3.0, 1.5
_MAX_LABEL_CHARS = 60
_MAJOR_HEADINGS = {"h1", "h2", "h3"}
_ITEM_TAGS = {"dd", "dt", "li", "td", "th"}


@dataclass(slots=True)
class _ContentStats:
    """The first and last block of an element, and aggregate statistics over all its blocks."""

    first: Block
    last: Block
    blocks: int = 0
    clutter: int = 0
    prose: float = 0.0
    density: float = 0.0
    has_title: bool = False


def layout_log_odds(blocks: list[Block], elements: list[Element]) -> list[float]:
    """Return each block's log-odds of being content, based on its position in the DOM tree."""
    # If no article is marked outside a "sidebar" with most of the text, treat it as a layout wrapper.
    for allow_sidebar_wrappers in False, True:
        boilerplate = _find_boilerplate_elements(elements, allow_sidebar_wrappers)
        candidate_blocks = [
            block for block in blocks if block.element not in boilerplate
        ]
        in_thread = _find_thread_elements(
            _compute_content_stats(candidate_blocks, elements, set()), elements
        )
        content_stats = _compute_content_stats(candidate_blocks, elements, in_thread)
        marked_article = _find_marked_article(content_stats, elements[0])
        if marked_article or not any(
            _may_be_layout_wrapper(element, elements[0]) for element in boilerplate
        ):
            break
    candidates = _with_descendants({marked_article or elements[0]}, elements)
    scores = {
        e: _article_score(stats)
        for e, stats in content_stats.items()
        if e in candidates
    }
    densest = max(scores, key=scores.get, default=None)
    lacks_title = densest is not None and not content_stats[densest].has_title

    log_odds = {None: BESIDE_ARTICLE if marked_article else _UNMARKED}
    for element in elements:
        log_odds[element] = log_odds[element.parent]
        if element is marked_article:
            log_odds[element] = IN_ARTICLE if element.role is Role.ARTICLE else _IN_MAIN
        is_sibling_title = (
            lacks_title and element.tag == "h1" and element.parent is densest.parent
        )
        if element is densest or is_sibling_title:
            log_odds[element] = max(log_odds[element], _IN_DENSEST)
    return [
        (
            _IN_FRAME
            if element in boilerplate
            else log_odds[element] + _IN_THREAD * (element in in_thread)
        )
        for element in (block.element for block in blocks)
    ]


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _may_be_layout_wrapper(element: Element, root: Element) -> bool:
    return element.role is Role.SIDE and 2 * element.plain_chars > root.plain_chars


def _find_boilerplate_elements(
    elements: list[Element], allow_sidebar_wrappers: bool
) -> set[Element]:
    """Return the elements in menus, footers and similar, excluding wrappers of the whole article."""
    root = elements[0]
    boilerplate = set()
    in_content = set()
    in_article = set()
    for element in elements[1:]:
        parent = element.parent
        is_boilerplate = (
            element.role in (Role.FRAME, Role.SIDE)
            or (element.role is Role.HEADER and parent not in in_content)
            or (element.tag == "article" and parent in in_article)
        )
        is_wrapper = (
            element.holds_main
            or (element.holds_title and 2 * element.plain_chars > root.plain_chars)
            or (allow_sidebar_wrappers and _may_be_layout_wrapper(element, root))
        )
        if parent in boilerplate or (
            is_boilerplate and not (is_wrapper and element.role is not Role.HEADER)
        ):
            boilerplate.add(element)
        if parent in in_content or element.role in (Role.MAIN, Role.ARTICLE):
            in_content.add(element)
        if parent in in_article or element.tag == "article":
            in_article.add(element)
    return boilerplate


def _compute_content_stats(
    blocks: list[Block], elements: list[Element], in_thread: set[Element]
) -> dict[Element, _ContentStats]:
    """Return stats per non-empty element, children first. Links and threads count as clutter."""
    content_stats: dict[Element, _ContentStats] = {}

    def accumulate(element: Element, stats: _ContentStats) -> None:
        total = content_stats.setdefault(
            element, _ContentStats(stats.first, stats.last)
        )
        total.first = min(total.first, stats.first, key=lambda block: block.number)
        total.last = max(total.last, stats.last, key=lambda block: block.number)
        total.blocks += stats.blocks
        total.clutter += stats.clutter
        total.prose += stats.prose
        total.density += stats.density * (_NESTED_SHARE if stats.blocks > 1 else 1)
        total.has_title |= stats.has_title

    for block in blocks:
        is_clutter = block.link_share > 0.5 or block.element in in_thread
        prose_chars = (
            0
            if block.element in in_thread
            else len(block.text) * (1 - block.link_share)
        )
        is_title = block.element.tag == "h1"
        accumulate(
            block.element,
            _ContentStats(
                block, block, 1, is_clutter, prose_chars, prose_chars, is_title
            ),
        )
    for element in reversed(elements[1:]):
        if element in content_stats:
            accumulate(element.parent, content_stats[element])
    return {
        element: content_stats[element]
        for element in reversed(elements)
        if element in content_stats
    }


def _is_label(block: Block) -> bool:
    """Return whether a block looks like a name, date or button rather than body text."""
    tag = block.element.tag
    is_short = len(block.text) <= _MAX_LABEL_CHARS and not block.ends_sentence
    is_section_heading = tag in _MAJOR_HEADINGS and block.link_share <= 0.5
    return is_short and tag not in _ITEM_TAGS and not is_section_heading


def _entry_signature(
    element: Element, content_stats: dict[Element, _ContentStats]
) -> tuple | None:
    """Return the signature used to group thread entries, or None if the element cannot be an entry.

    An entry has a label before or after its text. If the label only comes after, entries must also
    have the same block count. Unlabelled single blocks qualify only if each has its own wrapper and
    they follow a minor heading.
    """
    stats = content_stats[element]
    tags = element.tag, stats.first.element.tag, stats.last.element.tag
    if stats.has_title:
        return None
    if stats.blocks == 1:
        first_element = content_stats[element.parent].first.element
        follows_heading = (
            first_element.parent is element.parent
            and first_element.tag in HEADING_TAGS - {"h1", "h2"}
        )
        return tags if follows_heading and not element.is_leaf else None
    if _is_label(stats.first):
        return *tags, _is_label(stats.last)
    return (*tags, stats.blocks) if _is_label(stats.last) else None


def _find_thread_elements(
    content_stats: dict[Element, _ContentStats], elements: list[Element]
) -> set[Element]:
    """Return the elements in comments and teasers: similar siblings that fill most of their parent.

    Inside a marked article, such siblings count as article sections unless each starts with a link.
    """
    in_article = _with_descendants(
        {e for e in elements if e.role is Role.ARTICLE}, elements
    )
    sibling_groups = defaultdict(list)
    for element, stats in content_stats.items():
        is_section = element in in_article and not (
            stats.blocks > 1 and stats.first.link_share
        )
        if (
            element.parent
            and not is_section
            and (signature := _entry_signature(element, content_stats))
        ):
            sibling_groups[element.parent, signature].append(element)
    entries = {
        entry
        for (parent, _), group in sibling_groups.items()
        if len(group) > 1
        and 2 * sum(content_stats[e].blocks for e in group)
        > content_stats[parent].blocks
        for entry in group
    }
    return _with_descendants(entries, elements)


def _find_marked_article(
    content_stats: dict[Element, _ContentStats], root: Element
) -> Element | None:
    """Return the best article candidate according to tags and class names, if any."""

    def is_marked(element: Element) -> bool:
        # Trust a class name alone only if the element has over a quarter of the page's prose.
        prose_threshold = (
            0 if element.tag in ("article", "main") else content_stats[root].prose / 4
        )
        return (
            element.role in (Role.MAIN, Role.ARTICLE)
            and content_stats[element].prose > prose_threshold
        )

    def rank(element: Element) -> tuple[bool, bool, bool, float]:
        is_article = element.role is Role.ARTICLE
        return (
            is_article,
            element.holds_title,
            element.tag == "article",
            content_stats[element].prose,
        )

    return max(filter(is_marked, reversed(content_stats)), key=rank, default=None)


def _article_score(stats: _ContentStats) -> float:
    """Score an article candidate by text density, penalizing clutter and boosting for a title."""
    starts_with_heading = stats.first.element.tag in HEADING_TAGS
    title_boost = (
        _FOR_TITLE
        if stats.has_title
        else _FOR_OPENING_HEADING if starts_with_heading else 1
    )
    return stats.density * (1 - stats.clutter / stats.blocks) ** 2 * title_boost
