"""Extract the main text of web pages by scoring each page's element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is penalized by its link density. The top-scoring container
is kept, along with any siblings that appear to be part of the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from orderflow.llm.frames import map_texts, with_struct_fields


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _name_set(
    "address caption dd dt figcaption li p pre summary"
)
_PROSE_TAGS = _PARAGRAPH_TAGS | _name_set("blockquote dl figure ol table ul")
_BLOCK_TAGS = _PROSE_TAGS | _name_set(
    "article aside body center details dialog div fieldset footer form header hgroup hr html main"
    " menu nav section tbody td tfoot th thead tr"
)
_ROOT_TAGS = frozenset({"", "html", "body"})
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _name_set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select"
    " style svg template textarea title video"
)
#: Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Marker words in an element's class, id or role. They also appear on page-level wrappers, such as
# "sidebar-left" or "comments-open", so a matching element is kept if it contains the main content.
_ADVERT_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored"
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _name_set(
    "alert alertdialog breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies dialog discussion disqus gdpr modal newsletter notice notices pagination popup"
    " recommended related replies reply share sharing signup social subscribe"
)
_HEADER_WORDS = _name_set("banner header masthead topbar")
_LAYOUT_WORDS = _HEADER_WORDS | _name_set(
    "aside foot footer form menu nav navbar navigation search side sidebar toolbar widget"
)
_MARKER_WORDS = _BOILERPLATE_WORDS | _LAYOUT_WORDS
_CONTENT_WORDS = _name_set("article content entry main post story")
_INVISIBLE_CLASSES = _name_set("hidden screen-reader-text sr-only visually-hidden")

_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Compound names with no separator, such as "mainnav" or "cookiebar".
_COMPOUND = re.compile(
    f"(?:global|left|main|page|right|site|top|user)?({'|'.join(sorted(_MARKER_WORDS))})"
    "(?:area|banner|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)?"
)
#: Classes such as "has-comments" or "tag-social", which do not describe the element's purpose.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
#: Headings that identify a boilerplate container even when it has no marker words.
_BOILERPLATE_HEADING = re.compile(
    r"\W*\d*\s*(?:(?:reader )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement)[\W\d]*",
    re.IGNORECASE,
)
#: Headings that mark the rest of their container as reader comments.
_CLOSING_HEADING = re.compile(
    r"\W*(?:\d+ (?:comments?|replies)|comments \(\d+|reader comments|leave a (?:comment|reply))\W*",
    re.IGNORECASE,
)
#: Phrases found in cookie consent and copyright notices.
_LEGAL_NOTICE = re.compile(
    r"\buses? cookies\b|\ball rights reserved\b|©", re.IGNORECASE
)
#: Eight significant digits are enough to tell that a reference is outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

#: The fraction of a paragraph's score added to each ancestor, starting with its container.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 10
_SIBLING_SCORE_RATIO = 0.2
_MAX_SIBLING_LINK_DENSITY = 0.33
#: An element inside the article is treated as a menu if it exceeds this link density.
_MAX_INNER_LINK_DENSITY = {"div": 0.5, "ul": 0.9}
_MAX_LEGAL_NOTICE_CHARACTERS = 300
#: Minimum length for keeping a top-level paragraph that follows a self-contained article.
_MIN_LOOSE_CHARACTERS = 80


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line, in document order.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are removed. Character references are decoded, and whitespace within a block collapses
    to one space. A single ``<br>`` counts as whitespace; two in a row end the block.

    Rows are processed independently, without a shuffle, so duplicates are preserved. Null or empty
    HTML yields an empty string. Malformed, truncated and very long HTML is parsed to the end. Score
    ties go to the first container. An existing ``text`` column is replaced.
    """
    extracted = map_texts(
        lambda batch: [(extract_article(html),) for html in batch.to_pylist()],
        "text string",
        html_column,
    )
    return with_struct_fields(pages, extracted)


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = _Page(html)
    _preserve_content_wrappers(page.elements, page.blocks)
    _drop_by_text_patterns(page.elements, page.remaining_blocks())
    _drop_other_articles(page.elements, page.remaining_blocks())
    blocks = page.remaining_blocks()
    if not blocks:
        return ""
    _score_elements(page.elements, blocks)
    selected = _select_article_elements(page.elements)
    for element in page.elements:
        is_menu = element.link_density() > _MAX_INNER_LINK_DENSITY.get(element.tag, 1)
        if element.parent in selected and (element.has_title or not is_menu):
            selected.add(element)
    return "\n".join(text for owner, text, _ in blocks if owner in selected)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    #: The nearest enclosing ``<article>``, which may be this element itself.
    article: _Element | None = None
    #: The number of text blocks that precede this element.
    first_block: int = 0
    #: The tag name and the words in the class, id and role attributes.
    words: frozenset[str] = frozenset()
    #: Inside a content header, the element that the header's headings are reparented to.
    headed: _Element | None = None
    is_content: bool = False
    is_dropped: bool = False
    #: Whether a heading has marked the rest of this element as reader comments.
    is_finished: bool = False
    holds_content: bool = False
    has_title: bool = False
    has_children: bool = False
    #: The tag enclosing this element's first text block.
    opening: str = ""
    blocks: int = 0
    points: float = 0.0
    characters: int = 0
    linked: int = 0

    def container(self) -> _Element:
        return self.parent if self.tag in _PARAGRAPH_TAGS else self

    def is_story(self) -> bool:
        """Return whether this has a leading ``<h1>``, further text and no content-marked parent."""
        is_enclosed = (
            self.parent is None or self.parent.is_content or self.parent.article
        )
        return self.opening == "h1" and self.blocks > 1 and not is_enclosed

    def link_density(self) -> float:
        return min(self.linked / max(self.characters, 1), 1.0)

    def score(self) -> float:
        return (self.points + _CONTENT_BONUS * self.is_content) * (
            1 - self.link_density()
        )


#: A text block: (owning element, text, number of characters inside links).
_Block = tuple[_Element, str, int]


def _subtree_totals(
    elements: list[_Element], values: Iterable[tuple[_Element, int]]
) -> Counter[_Element]:
    """Sum ``values`` over each element and its descendants."""
    totals: Counter[_Element] = Counter()
    for owner, value in values:
        totals[owner] += value
    for element in reversed(elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _preserve_content_wrappers(elements: list[_Element], blocks: list[_Block]) -> None:
    """Restore dropped elements that contain most of the text and all titles and articles.

    If the page has no title, the element must have multiple child containers, and no paragraph may
    remain outside it.
    """
    root = elements[0]
    sizes = _subtree_totals(elements, ((owner, len(text)) for owner, text, _ in blocks))
    candidates = [
        element
        for element in elements
        if element.is_dropped and 2 * sizes[element] > sizes[root]
    ]
    if not candidates:
        return
    in_header = set()
    in_dropped = set()
    container_counts = Counter()
    for element in elements:
        if (
            element.parent in in_header
            or element.words & _HEADER_WORDS
            and element.is_dropped
        ):
            in_header.add(element)
        if element.parent in in_dropped or element.is_dropped:
            in_dropped.add(element)
        container_counts[element.parent] += (
            element.tag not in _PROSE_TAGS and element in sizes
        )
    owners = [owner for owner, _, _ in blocks if owner not in in_header]
    title_counts = _subtree_totals(
        elements, ((owner, 1) for owner in owners if owner.tag == "h1")
    )
    article_blocks = _subtree_totals(
        elements, ((owner, 1) for owner in owners if owner.article)
    )
    all_paragraphs_dropped = all(
        owner in in_dropped for owner in owners if owner.tag == "p"
    )
    for element in candidates:
        is_wrapper = (
            all_paragraphs_dropped
            and container_counts[element] > 1
            and element.words.isdisjoint(_BOILERPLATE_WORDS)
        )
        has_all_content = (
            title_counts[element] == title_counts[root]
            and article_blocks[element] == article_blocks[root]
        )
        has_main = (
            element.holds_content
            or not root.holds_content
            or article_blocks[element] > 0
        )
        if (
            has_all_content
            and has_main
            and (title_counts[root] or is_wrapper)
            and element not in in_header
        ):
            element.is_dropped = False


def _drop_by_text_patterns(elements: list[_Element], blocks: list[_Block]) -> None:
    """Drop comments with a "Reply" link and short legal notices, if the page has a title."""
    title_counts = _subtree_totals(
        elements, ((owner, 1) for owner, _, _ in blocks if owner.tag == "h1")
    )
    sizes = _subtree_totals(elements, ((owner, len(text)) for owner, text, _ in blocks))
    for owner, text, link_chars in blocks if title_counts else []:
        container = owner.container()
        if container in title_counts or container.is_content or container.holds_content:
            continue
        if link_chars and text.lower() == "reply":
            container.is_dropped = True
        elif container.parent.tag in _ROOT_TAGS and sizes[container] < 2 * len(text):
            is_short = len(text) <= _MAX_LEGAL_NOTICE_CHARACTERS
            container.is_dropped |= is_short and bool(_LEGAL_NOTICE.search(text))


def _drop_other_articles(elements: list[_Element], blocks: list[_Block]) -> None:
    """Drop ``<article>`` elements that are likely comments or teasers.

    If any articles have a title and body text, only they, their ancestors and siblings are kept.
    """
    with_title = {owner.article for owner, _, _ in blocks if owner.tag == "h1"}
    with_body = {owner.article for owner, _, _ in blocks if owner.tag == "p"}
    if main_articles := (with_title & with_body) - {None}:
        ancestors: set[_Element] = set()
        for ancestor in main_articles:
            while ancestor and ancestor not in ancestors:
                ancestors.add(ancestor)
                ancestor = ancestor.parent
        parents = {article.parent for article in main_articles}
        for element in elements:
            if element.tag == "article" and element not in ancestors:
                element.is_dropped |= element.parent not in parents


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    for owner, text, link_chars in blocks:
        node = owner
        while node and not node.opening:
            node.opening, node = owner.tag, node.parent
        owner.blocks += 1
        owner.characters += len(text)
        owner.linked += link_chars
        owner.has_title = owner.tag == "h1"
        comma_count = text.count(",") + text.count("\N{FULLWIDTH COMMA}")
        block_score = min(len(text) / 25, 1) + min(len(text) / 100, 3) + comma_count
        ancestor = owner.container()
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            ancestor.points += block_score * weight
            if not (ancestor := ancestor.parent):
                break
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.characters += element.characters
        element.parent.linked += element.linked
        element.parent.has_title |= element.has_title
        element.parent.has_children |= element.characters > 0


def _select_article_elements(elements: list[_Element]) -> set[_Element]:
    """Select the top-scoring container, its enclosing article and any qualifying siblings."""
    top = max((element for element in elements if element.points), key=_Element.score)
    # A few sibling paragraphs are enough for a short article's parent to outscore it.
    child_articles = (
        element
        for element in elements
        if element.parent is top and element.is_story() and element.points
    )
    top = next(
        (
            article
            for article in child_articles
            if 2 * article.characters > top.characters
        ),
        top,
    )
    min_score = _SIBLING_SCORE_RATIO * top.score()
    best = top.article or top
    while best.parent and best.tag not in ("article", "main"):
        is_fragment = best.tag in _PROSE_TAGS or (
            best.parent.tag == "section" and not best.has_title
        )
        if not is_fragment and best.parent.characters > best.characters:
            break
        best = best.parent
        min_score = min(min_score, _SIBLING_SCORE_RATIO * best.score()) or min_score

    def has_similar_structure(sibling: _Element) -> bool:
        """Match sections, same-class elements and ``<div>`` paragraphs, regardless of length."""
        if sibling.words != best.words or best.parent.tag in _ROOT_TAGS:
            return False
        if best.blocks == sibling.blocks == 1 and best.opening == sibling.opening:
            return True
        is_named = len(best.words) > 1 or best.tag == "section"
        return (is_named and not best.has_title) or not (
            best.has_children or sibling.has_children
        )

    def should_include(sibling: _Element) -> bool:
        if sibling.link_density() > _MAX_SIBLING_LINK_DENSITY:
            return False
        if (
            sibling.has_title
            and not best.has_title
            and best.parent.tag not in _ROOT_TAGS
        ):
            return best.tag != "main"
        if best.tag in ("article", "main"):
            return sibling.is_content and sibling.points >= min_score
        if sibling.headed:
            return not best.has_title
        if best.is_story():
            # Exclude anything before the title, and treat a div with a minor heading as an aside.
            is_aside = sibling.words != best.words and sibling.opening in (
                "h3",
                "h4",
                "h5",
                "h6",
            )
            if (
                sibling.first_block < best.first_block
                or is_aside
                and sibling.tag == "div"
            ):
                return False
            if best.parent.tag in _ROOT_TAGS and sibling.tag in _PROSE_TAGS:
                return sibling.characters >= _MIN_LOOSE_CHARACTERS
        return (
            sibling.tag in _PROSE_TAGS
            or sibling.score() >= min_score
            or has_similar_structure(sibling)
        )

    siblings = (other for other in elements[1:] if other.parent is best.parent)
    return {top, best, *filter(should_include, siblings)}


@dataclass
class _OpenTag:
    tag: str
    block: _Element
    is_hidden: bool = False
    is_link: bool = False


class _Page(HTMLParser):
    """Parse a page into block-level ``elements`` (parents first) and text ``blocks``."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element("")]
        self.blocks: list[_Block] = []
        self._open = [_OpenTag("", self.elements[0])]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False
        self._amid_text = False
        self._has_prose = False
        # Truncate long character references: Python refuses to convert thousands of digits to int.
        html = _LONG_CHAR_REFERENCE.sub(r"&#\1", html)
        # The parser rejects unknown marked sections, which browsers treat as comments. It also
        # buffers a truncated final tag (left unparsed) and text that may end in a reference.
        self.feed(html.replace("<![", "<! [") + ("" if html.endswith("<") else " "))
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()

    def remaining_blocks(self) -> list[_Block]:
        """Propagate ``is_dropped`` to descendants and return the blocks that remain."""
        for element in self.elements[1:]:
            element.is_dropped |= element.parent.is_dropped
        return [block for block in self.blocks if not block[0].is_dropped]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if not self._open[-1].is_hidden and tag in ("br", "hr"):
                self._break(ends_block=tag == "hr" or self._after_break)
            return
        while tag in _BLOCK_TAGS and self._open[-1].block.tag in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self._close_innermost()
        parent = self._open[-1]
        words, is_invisible = _extract_markers(tag, attrs)
        is_hidden = parent.is_hidden or is_invisible or tag in _NON_CONTENT_TAGS
        block = parent.block
        if tag in _BLOCK_TAGS:
            if not parent.is_hidden:
                self._end_block()
            block = self._new_element(tag, words, block, is_hidden)
        elif markers := words & _MARKER_WORDS:
            # Mid-sentence, a class such as "share-price" or "search-term" is only inline styling.
            is_inline_style = (
                self._amid_text
                and words - markers - {tag}
                and not markers & _ADVERT_WORDS
            )
            is_hidden |= not is_inline_style
        is_link = parent.is_link or (
            tag == "a" and any(name == "href" for name, _ in attrs)
        )
        self._open.append(_OpenTag(tag, block, is_hidden, is_link))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        # An inline element's end tag does not close a block that was opened inside it.
        can_close_blocks = tag in _BLOCK_TAGS or self._open[-1].is_hidden
        while can_close_blocks or self._open[-1].tag not in _BLOCK_TAGS:
            if self._close_innermost() == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) * self._open[-1].is_link
            self._after_break &= data.isspace()
            self._amid_text |= not data.isspace()

    def _new_element(
        self, tag: str, words: frozenset[str], parent: _Element, is_hidden: bool
    ) -> _Element:
        heading_parent = parent.headed
        if tag in _HEADING_TAGS and heading_parent:
            parent = heading_parent
        element = _Element(tag, parent, parent.article, len(self.blocks), words)
        if tag == "article":
            element.article = element
        markers = words & _MARKER_WORDS
        is_content_header = markers == {"header"} and (
            parent.article or parent.is_content
        )
        if is_content_header and (tag in _HEADING_TAGS or tag in ("th", "thead", "tr")):
            markers = words = frozenset()
        if not markers:
            element.headed = heading_parent
        elif is_content_header:
            element.headed = heading_parent or parent
        element.is_dropped = bool(markers) or parent.is_finished
        element.is_content = not (
            is_hidden or markers or words.isdisjoint(_CONTENT_WORDS)
        )
        element.holds_content = element.is_content and not words.isdisjoint(
            ("article", "main")
        )
        self.elements.append(element)
        return element

    def _break(self, ends_block: bool) -> None:
        self._pieces.append(" ")
        self._after_break = True
        if ends_block:
            self._end_block()

    def _close_innermost(self) -> str:
        innermost = self._open[-1]
        if innermost.tag in _BLOCK_TAGS and not innermost.is_hidden:
            self._end_block()
            block = innermost.block
            is_boilerplate = block.parent.is_finished or not block.words.isdisjoint(
                _BOILERPLATE_WORDS
            )
            if block.holds_content and not is_boilerplate:
                block.is_dropped = False
                block.parent.holds_content = True
        self._open_counts[self._open.pop().tag] -= 1
        return innermost.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            owner = self._open[-1].block
            if owner.tag in _HEADING_TAGS and _BOILERPLATE_HEADING.fullmatch(text):
                opens_container = owner.parent.first_block == len(self.blocks) > 0
                owner.parent.is_dropped |= (
                    opens_container and not owner.parent.is_content
                )
            self._has_prose |= owner.tag == "p" and not owner.parent.is_dropped
            if (
                owner.tag in _HEADING_TAGS
                and self._has_prose
                and _CLOSING_HEADING.fullmatch(text)
            ):
                owner.is_dropped = owner.parent.is_finished = True
            self.blocks.append((owner, text, self._linked))
        self._pieces, self._linked, self._amid_text = [], 0, False


def _extract_markers(
    tag: str, attrs: list[tuple[str, str | None]]
) -> tuple[frozenset[str], bool]:
    """Return the words that describe an element's purpose, and whether it is invisible."""
    words, is_invisible = {tag}, False
    for name, value in [] if tag in ("html", "body") else attrs:
        # Ignore heading ids, which are generated from the heading text.
        is_marker_attr = (
            name in ("class", "itemprop", "role")
            or name == "id"
            and tag not in _HEADING_TAGS
        )
        if (
            is_marker_attr
            or name == "aria-label"
            and _BOILERPLATE_HEADING.fullmatch(value or "")
        ):
            words.update(
                map(
                    _normalize_word,
                    _ATTRIBUTE_WORD.findall(_STATE_CLASS.sub("", value or "")),
                )
            )
        is_invisible |= _is_hidden_attribute(name, value or "")
    return frozenset(words), is_invisible


def _normalize_word(word: str) -> str:
    """Lowercase an attribute word, reducing a compound name to its marker word."""
    word = word.lower()
    compound = word not in _MARKER_WORDS and _COMPOUND.fullmatch(word)
    return compound[1] if compound else word


def _is_hidden_attribute(attribute: str, value: str) -> bool:
    if attribute == "class":
        # A responsive class such as "md:block" makes the element visible at some screen sizes.
        return ":" not in value and not _INVISIBLE_CLASSES.isdisjoint(value.split())
    if attribute == "style":
        return bool(_INVISIBLE.search(value))
    return attribute == "hidden" or (attribute, value) == ("aria-hidden", "true")
