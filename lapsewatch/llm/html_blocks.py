"""Parse an HTML page into leaf text blocks, with features derived from their text and ancestors."""

import re
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard: void, not rendered as text, and inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords commonly used in tags, classes, ids and roles, grouped by category.
NAMES_BY_CATEGORY = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tags toolbar",
    "frame": "banner bottom colophon contentinfo copyright foot footer header legal masthead top topbar",
    "side": "aside complementary popular rail recommended related share sharing side sidebar social trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads advert advertisement adverts promo promotion sponsor sponsored",
    "form": "button form label login newsletter search signup subscribe",
    "comment": "comment comments discussion feedback replies reply respond responses",
}
_CATEGORY_BY_NAME = {
    name: category
    for category, names in NAMES_BY_CATEGORY.items()
    for name in names.split()
}

_NON_BLOCK_TAGS = INLINE_TAGS | HIDDEN_TAGS

_NAME_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """A block-level element, with the tokens of its class, id and role attributes in ``names``.

    ``chars`` is the total text length of its subtree, and ``prose`` is the non-link text length of the
    blocks whose ``container`` it is. ``features`` are inherited by every block in its subtree.
    """

    tag: str
    parent: "Element | None"
    names: list[str]
    shown: bool = True
    children: int = 0
    chars: int = 0
    prose: int = 0
    has_headline: bool = False
    in_article: bool = False
    features: tuple[str, ...] = ()


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``linked`` is the number of characters inside links."""

    text: str
    element: Element
    linked: int

    @property
    def container(self) -> Element:
        """The element that contains this block and its sibling blocks."""
        return (
            self.element
            if self.element.children
            else self.element.parent or self.element
        )


def extract_leaf_blocks(
    html: str,
    feature_filter: Container[str] | None = None,
    max_blocks: int | None = None,
) -> tuple[list[str], list[list[str]]]:
    """Return the text and features of each block with visible text, in document order.

    Entities are decoded, and whitespace and single ``<br>`` tags collapse to one space; two consecutive
    ``<br>`` tags end a block. Hidden elements are skipped. Unclosed and unmatched tags are tolerated.

    A block inherits the features of all its ancestors, at any depth. Pass ``feature_filter`` to keep only
    the inherited features you need, which reduces the cost of deeply nested pages. ``max_blocks`` limits
    the result to that many blocks, taken from the start and end of the page.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    for block in parser.blocks:
        block.element.chars += len(block.text)
        block.container.prose += max(0, len(block.text) - block.linked)
    max_prose = max(element.prose for element in parser.elements) or 1
    _assign_element_features(max_prose, *parser.elements)
    title = " ".join("".join(parser.title).split())
    blocks = parser.blocks
    if max_blocks is not None:
        del blocks[max_blocks // 2 : -max_blocks // 2]
    inherited = _inherited_features(
        {id(block.element) for block in blocks}, feature_filter, *parser.elements
    )
    features = [
        _block_features(block, max_prose, title, inherited[id(block.element)])
        for block in blocks
    ]
    return [block.text for block in blocks], features


def _assign_element_features(max_prose: int, root: Element, *elements: Element) -> None:
    """Set the features of each element in place.

    An element that wraps the headline and most of the text is never marked as boilerplate, regardless of its name.
    """
    for element in reversed(elements):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline or element.tag == "h1"
    headline_parent_ids = {
        id(element.parent) for element in elements if element.tag == "h1"
    }
    for element in elements:
        element.in_article = element.tag == "article" or element.parent.in_article
        features = [f"in={element.tag}", *(f"name={name}" for name in element.names)]
        categories = list(
            filter(None, map(_CATEGORY_BY_NAME.get, (element.tag, *element.names)))
        )
        wraps_article = element.has_headline and (
            2 * element.chars > root.chars or element.parent.in_article
        )
        if wraps_article and set(categories) - {"content"}:
            features = features[:1] * (element.tag in ("article", "main"))
            categories = ["content"] * ("content" in categories)
        for category in categories:
            features[:0] = [f"kind={category}", f"furniture={category != 'content'}"]
        if element.prose == max_prose:
            features.append("holds=prose")
        if id(element) in headline_parent_ids and 4 * element.chars > max_prose:
            features.append("holds=headline")
        element.features = tuple(features)


def _inherited_features(
    element_ids: set[int],
    feature_filter: Container[str] | None,
    root: Element,
    *elements: Element,
) -> dict[int, tuple[str, ...]]:
    """Map each id in ``element_ids`` to the distinct features of that element and its ancestors.

    If ``feature_filter`` is given, only the features it contains are included.
    """
    path_features = {}
    path_lengths = {id(root): 0}
    inherited = {id(root): ()}
    for element in elements:
        # Elements are in document order, so the parent's features are still a prefix of the current path.
        for _ in range(len(path_features) - path_lengths[id(element.parent)]):
            path_features.popitem()
        for feature in element.features:
            if feature_filter is None or feature in feature_filter:
                path_features[feature] = None
        path_lengths[id(element)] = len(path_features)
        if id(element) in element_ids:
            inherited[id(element)] = tuple(path_features)
    return inherited


def _block_features(
    block: Block, max_prose: int, title: str, inherited: tuple[str, ...]
) -> list[str]:
    text, container = block.text, block.container
    features = [
        "any",
        f"tag={block.element.tag}",
        f"container={container.tag}",
        f"length={min(10, len(text).bit_length())}",
        f"links={min(4, -(-4 * block.linked // len(text)))}",
        f"prose={4 * container.prose // max_prose}",
        f"sentence={text[-1] in '.!?'}",
        *inherited,
    ]
    return (
        features
        + ["copyright"] * ("©" in text)
        + ["title"] * (2 * len(text) >= len(title) and text in title)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()
    )


def _is_bookmark(attributes: dict[str, str | None]) -> bool:
    """Return whether an ``<a>`` is a named anchor rather than a link. Named anchors are often left unclosed."""
    return "href" not in attributes and ("name" in attributes or "id" in attributes)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._element = Element("body", None, [])
        self._open = {}
        self.blocks, self.title, self.elements = [], [], [self._element]
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag == "br" and not self._element.shown:
            return
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
        elif tag in INLINE_TAGS and self._element.shown and not _is_hidden(attributes):
            self._in_link |= tag == "a" and not _is_bookmark(attributes)
        elif tag not in ("html", "head", "body"):
            if tag not in _NON_BLOCK_TAGS:
                while (
                    self._element.tag == "p"
                    or self._element.tag in IMPLIED_END_TAGS.get(tag, ())
                ):
                    self._close()
                if self._element.shown:
                    self.end_block()
            if tag not in VOID_TAGS:
                self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._open.get(tag):
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if self._element.shown:
            self._parts.append(data)
            self._linked += len(data) * self._in_link
            self._after_break &= data.isspace()
        elif self._element.tag == "title":
            self.title.append(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._element, self._linked))
            self._parts, self._linked, self._after_break = [], 0, False

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent, tokens, is_visible = self._element, [], tag not in HIDDEN_TAGS
        if attributes:
            tokens = _NAME_PATTERN.findall(
                " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            )
            is_visible &= not _is_hidden(attributes)
        parent.children += is_visible
        self._element = Element(
            tag,
            parent,
            [token.lower() for token in tokens],
            is_visible and parent.shown,
        )
        self.elements.append(self._element)
        self._open[tag] = self._open.get(tag, 0) + 1

    def _close(self) -> str:
        if self._element.shown:
            self.end_block()
        tag, self._element = self._element.tag, self._element.parent
        self._open[tag] -= 1
        return tag
