"""A lenient HTML parser and element tree. No recursion is used, so nesting depth is unlimited."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a block of text. All others are treated as inline.
BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul
    """.split())

# Open blocks implicitly closed by each start tag. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_FORMATTING_TAGS = frozenset("b big em font i small span strong u".split())
# These all map to the root. That is safe because the children of <head> are invisible or empty.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# As in a browser, unterminated markup extends to the end of the page. Matches are never retried,
# which avoids the standard library parser's quadratic runtime on malformed markup.
_MARKUP_PATTERN = re.compile(
    r"""
    <!(?=--).*?(?:-->|\Z)
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*+(?:"[^"]*"?|'[^']*'?)|[^>])*+)>?
    | <[!?/][^>]*>?
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+("[^"]*"?|'[^']*'?|\S*))?""")
# End-tag patterns for elements whose content is raw text rather than markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{20,};?")


class Element:
    """An HTML element with its child elements and unescaped text nodes in document order."""

    __slots__ = ("tag", "attributes", "parent", "children")

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []

    def elements(self) -> list["Element"]:
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if isinstance(child, Element)]

    def subtree(self) -> Iterator["Element"]:
        """Yield this element and its descendants in pre-order. Children may be modified meanwhile."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack += reversed(element.elements())

    def path(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the root."""
        element = self
        while element:
            yield element
            element = element.parent

    def blocks(self) -> Iterator[str]:
        """Yield non-empty text blocks with whitespace collapsed. A double <br> ends a block."""
        stack: list[Element | str | None] = [None, self]
        fragments, after_break = [], False
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
                after_break = after_break and node.isspace()
            elif node is None or (node.tag == "br" and after_break):
                if block := " ".join("".join(fragments).split()):
                    yield block
                fragments, after_break = [], False
            elif node.tag == "br":
                fragments.append(" ")
                after_break = True
            elif node.tag in BLOCK_TAGS:
                stack += (None, *reversed(node.children), None)
            else:
                stack += reversed(node.children)


@dataclass(slots=True)
class SubtreeStats:
    """Text and link statistics for a subtree. Tags without text are not counted, except <br>."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    has_title: bool = False
    has_main: bool = False

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return self.chars - self.link_chars


def parse(html: str) -> Element:
    """Parse HTML into a body element, auto-closing unclosed tags and ignoring unmatched end tags."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position, tag, raw_attrs = (
            markup.end(),
            (markup["tag"] or "").lower(),
            markup["rest"],
        )
        if markup["end"]:
            builder.close(tag)
        elif tag and tag not in _DOCUMENT_TAGS:
            builder.open(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
                },
            )
            if raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
                builder.close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    return builder.body


def compute_subtree_stats(body: Element) -> dict[Element, SubtreeStats]:
    """Return subtree statistics for every element, in document order."""
    stats_by_element = {element: SubtreeStats() for element in body.subtree()}
    for element, stats in reversed(stats_by_element.items()):
        stats.chars += sum(
            len(text.strip()) for text in element.children if isinstance(text, str)
        )
        stats.has_title |= element.tag == "h1"
        stats.has_main |= element.tag == "main"
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link:
            stats.link_chars = stats.chars
        if element.parent and (stats.chars or element.tag == "br"):
            parent_stats = stats_by_element[element.parent]
            parent_stats.chars += stats.chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_chars += stats.link_chars
            parent_stats.links += stats.links + is_link
            parent_stats.has_title |= stats.has_title
            parent_stats.has_main |= stats.has_main
    return stats_by_element


class _TreeBuilder:
    def __init__(self):
        self.body = self._current = Element("body", {}, None)
        self._open: Counter[str] = Counter()
        self._open_blocks = ["body"]

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            while self._open_blocks[-1] == "p" or self._open_blocks[
                -1
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._open_blocks[-1])
        elif tag == "a":
            self.close(tag)
        element = Element(tag, attributes, self._current)
        self._current.children.append(element)
        if tag not in VOID_TAGS:
            self._current = element
            self._open[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(tag)

    def close(self, tag: str) -> None:
        # A formatting tag opened before a block and closed inside it must not close the block.
        if tag in _FORMATTING_TAGS and self._current.tag in BLOCK_TAGS:
            return
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS:
                self._open_blocks.pop()
            if closed.tag == tag:
                return

    def add_text(self, raw: str) -> None:
        if raw:
            self._current.children.append(
                unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", raw))
            )
