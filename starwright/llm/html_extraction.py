"""Main text extraction from web pages by scoring DOM elements.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with
decreasing weights. An element's score is discounted by its link density. The highest-scoring container
is kept, together with any siblings that score well or look like prose. If the page has main content
landmarks that contain prose, the search for the best container is restricted to them.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from starwright.llm.batches import Columns, map_column

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CHARACTERS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_POINTS = 5
MIN_LANDMARK_POINTS = 10
MAX_LINK_DENSITY = 0.5

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_SUBHEADING_TAGS = _HEADING_TAGS - {"h1"}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_PROSE_GROUP_TAGS = set("blockquote dl figure hgroup ol ul".split())
_TABLE_TAGS = set("table tbody tfoot thead tr".split())
_CONTAINER_TAGS = set("article body center details div html main section td th".split())
_BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _PROSE_GROUP_TAGS
    | _TABLE_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | {"hr"}
)
_EMBEDDED_TAGS = set("audio canvas iframe object svg video".split())
_HIDDEN_TAGS = _EMBEDDED_TAGS | set(
    "button noscript script select style template textarea title".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in an element's class, id or role that mark it as boilerplate or as main content.
_BOILERPLATE_NAMES = set(
    """ad ads adslot advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookiebar cookies copyright dialog
    disclaimer disqus foot footer gdpr header login mainmenu masthead menu modal nav navbar navigation newsletter
    notice notices pager pagination paywall popup promo recommended related replies reply respond share sharing
    sidebar sidenav signup social sponsor sponsored subnav subscribe toolbar topbar topnav trending widget""".split()
)
_CONTENT_NAMES = set("article content entry main post story".split())
_WRAPPER_NAMES = set("container layout wrap wrapper".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Modifiers that describe an element's contents or topic rather than its role, e.g. "has-sidebar", "tag-cookies".
_QUALIFIER = re.compile(
    r"(?<![^\s_-])(?:has|no|with|without)[_A-Z-]\S*|(?<!\S)(?:(?:category|tag|topic)-\S*|comments-(?:open|closed))"
)

# Comment section headings in English, German, French and Spanish. A bare keyword may also be an article subheading.
_COMMENTS = "(?:comments?|responses|replies|kommentare?|commentaires?|comentarios?)"
_COMMENTS_TITLE = re.compile(
    rf"(?P<bare>{_COMMENTS}):?|(?:[0-9]+|readers?'?|user) {_COMMENTS}(?: \([0-9]+\))?:?|{_COMMENTS} \([0-9]+\):?"
    "|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# Used to truncate numeric references: eight digits already exceed Unicode, and Python raises on thousands of digits.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` with ``text``: the page's main content, without boilerplate, comments or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with blank
    lines in document order. Null, empty or boilerplate-only pages yield an empty string, and malformed HTML is
    parsed on a best-effort basis. Rows are processed independently; an existing ``text`` column is overwritten.
    """

    def extract(sources: pa.Array) -> Columns:
        return [[extract_article_text(source or "") for source in sources.to_pylist()]]

    return map_column(pages, html_col, extract, "text string")


def extract_article_text(source: str) -> str:
    """Extract the article text from a single HTML page."""
    page = _Page()
    page.feed(_LONG_REFERENCE.sub(r"&#\1", source))
    page.close()
    _mark_boilerplate(page)
    blocks = [block for block in page.blocks if not block.element.furniture]
    if not blocks:
        return ""
    _score_elements(page.elements, blocks)
    article_elements = _select_article_elements(page.elements)
    return "\n\n".join(
        block.text for block in blocks if block.element in article_elements
    )


@dataclass(eq=False)
class _Element:
    """A block-level element. Character counts include its descendants, and ``furniture`` flags boilerplate."""

    tag: str
    parent: "_Element | None"
    names: set[str]
    furniture: bool = False
    characters: int = 0
    link_characters: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_characters / max(self.characters, 1)

    @property
    def score(self) -> float:
        is_content = self.tag in _CONTENT_NAMES or not _CONTENT_NAMES.isdisjoint(
            self.names
        )
        return self.points and (self.points + CONTENT_BONUS * is_content) * (
            1 - self.link_density
        )


@dataclass
class _Block:
    element: _Element
    text: str
    link_characters: int


@dataclass
class _OpenTag:
    tag: str
    block: _Element
    unseen: bool


class _Page(HTMLParser):
    """A parser that collects block-level elements, parents first, and visible text blocks in document order."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("html", None, set())]
        self.blocks: list[_Block] = []
        self._open = [_OpenTag("", self.elements[0], False)]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._link_characters = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS and not any(
            self._open_counts[name] for name in ("button", "noscript", "template")
        ):
            self._end_block()
            while (
                block_tag := self._open[-1].block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        if tag in _HEADING_TAGS and self._open[-1].block.tag in _HEADING_TAGS:
            tag = self._open[-1].block.tag
        while self._open_counts[tag]:
            closed = self._open[-1]
            if closed.block is not self._open[-2].block:
                self._end_block()
            self._open_counts[self._open.pop().tag] -= 1
            if closed.tag == tag:
                break

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open_counts["a"]:
                self._link_characters += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        labels = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        # Skip headings: their ids repeat their text and do not indicate a role.
        words = (
            _NAME_WORD.findall(_QUALIFIER.sub("", labels))
            if attributes and tag not in _HEADING_TAGS
            else ()
        )
        names = {word.lower() for word in words}
        hidden_by_attr = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        is_hidden = bool(parent.unseen or hidden_by_attr or tag in _HIDDEN_TAGS)
        block = parent.block
        if tag in _BLOCK_TAGS and not is_hidden:
            block = _Element(tag, parent.block, names)
            self.elements.append(block)
        elif not (self._open_counts["pre"] or self._open_counts["code"]):
            is_hidden |= not _BOILERPLATE_NAMES.isdisjoint(names)
        self._open.append(_OpenTag(tag, block, is_hidden))
        self._open_counts[tag] += 1

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of the block."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = not self._open[-1].unseen

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _Block(self._open[-1].block, text, self._link_characters)
            )
        self._pieces, self._link_characters = [], 0


def _mark_boilerplate(page: _Page) -> None:
    """Flag boilerplate subtrees such as menus and ads, excluding page wrappers and the article's title."""
    text_lengths = Counter()
    main_ancestors = set()
    article_ancestors = set()
    for block in page.blocks:
        text_lengths[block.element] += len(block.text)
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag in ("main", "h1") or element in main_ancestors:
            main_ancestors.add(element.parent)
        if element.tag == "article" or element in article_ancestors:
            article_ancestors.add(element.parent)

    article_elements = set()
    header_elements = set()
    comment_headings = _find_comment_headings(page.blocks)
    for element in page.elements[1:]:
        parent = element.parent
        signals = (element.names & _BOILERPLATE_NAMES) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        if (heading := comment_headings.get(element)) and not (
            heading["bare"] and parent in article_elements
        ):
            signals.add("comments")
        wraps_content = element in main_ancestors or (
            element in article_ancestors and _is_layout_wrapper(element, signals)
        )
        is_wrapper = (
            wraps_content
            and "header" not in signals
            and 2 * text_lengths[element] > text_lengths[None]
        )
        if element.tag == "article" or parent in article_elements:
            article_elements.add(element)
        if parent in header_elements or (
            signals == {"header"}
            and parent in article_elements
            and not parent.furniture
        ):
            header_elements.add(element)
            element.furniture = element.tag not in _HEADING_TAGS
        elif element.tag not in ("html", "body", "main"):
            element.furniture = parent.furniture or bool(signals and not is_wrapper)


def _find_comment_headings(blocks: list[_Block]) -> dict[_Element, re.Match]:
    """Map each container that starts with a subheading such as "12 comments" to that heading's regex match."""
    headings, visited = {}, set()
    for block in blocks:
        element = block.element
        container = block.element.parent
        if (
            element.tag in _SUBHEADING_TAGS
            and container not in visited
            and container.tag in ("div", "section")
        ):
            if visited and (heading := _COMMENTS_TITLE.fullmatch(block.text)):
                headings[container] = heading
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return headings


def _is_layout_wrapper(element: _Element, signals: set[str]) -> bool:
    """Check whether an element may be a page-wide form or a layout wrapper such as "content-sidebar-wrap"."""
    is_sidebar_wrapper = (
        signals == {"sidebar"}
        and element.names & _CONTENT_NAMES
        and element.names & _WRAPPER_NAMES
    )
    return signals == {"form"} or bool(is_sidebar_wrapper)


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    for block in blocks:
        block.element.characters += len(block.text)
        block.element.link_characters += block.link_characters
        comma_count = sum(map(block.text.count, ",，、،"))
        points = (
            1
            + comma_count
            + min(len(block.text) / CHARACTERS_PER_POINT, MAX_LENGTH_POINTS)
        )
        ancestor = (
            block.element.parent
            if block.element.tag in _PARAGRAPH_TAGS
            else block.element
        )
        for weight in ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.points += weight * points
                ancestor = ancestor.parent
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.link_characters += element.link_characters


def _select_article_elements(elements: list[_Element]) -> set[_Element]:
    """Select the best container, its qualifying siblings and their descendants, excluding link lists."""
    top_candidate = max(
        _find_landmark_elements(elements) or elements, key=lambda element: element.score
    )
    if not top_candidate.score:
        return set()
    root = _find_article_root(top_candidate)
    threshold = max(MIN_SIBLING_POINTS, SIBLING_SCORE_RATIO * top_candidate.points)
    selected = {root}
    for element in elements[1:]:
        is_prose = element.link_density <= MAX_LINK_DENSITY
        if element.parent in selected:
            include = (
                is_prose
                or element.tag in _PARAGRAPH_TAGS
                or element.parent.tag in _TABLE_TAGS
            )
        elif element.parent is not root.parent or not is_prose:
            include = False
        elif root.tag in ("article", "main"):
            include = element.tag == root.tag and element.points >= threshold
        else:
            matches_root = (element.tag, element.names) == (root.tag, root.names) and (
                root.names or root.tag == "section"
            )
            include = (
                matches_root
                or element.score >= threshold
                or element.tag in _PARAGRAPH_TAGS
                or element.tag in _PROSE_GROUP_TAGS
            )
        if include:
            selected.add(element)
    return selected


def _find_landmark_elements(elements: list[_Element]) -> list[_Element]:
    """Return the landmarks (``main``, or ``article`` with an ``h1``) that contain prose, and their descendants."""
    h1_ancestors, landmark_elements = set(), {}
    for element in reversed(elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
    for element in elements:
        is_landmark = element.tag == "main" or (
            element.tag == "article" and element in h1_ancestors
        )
        has_prose = (
            is_landmark
            and element.points >= MIN_LANDMARK_POINTS
            and element.link_density <= MAX_LINK_DENSITY
        )
        if has_prose or element.parent in landmark_elements:
            landmark_elements[element] = None
    return list(landmark_elements)


def _find_article_root(element: _Element) -> _Element:
    """Walk up from part of an article, such as a long list or a section, to the article's root element."""
    ancestor = element
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while element.parent and element.tag != "main":
        if (
            element.tag in _CONTAINER_TAGS
            and element.parent.characters > element.characters
        ):
            break
        element = element.parent
    return element
