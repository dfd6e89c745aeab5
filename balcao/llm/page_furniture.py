"""Clear HTML elements whose markup identifies them as boilerplate or non-text content."""

import re

from balcao.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, SubtreeStats

# Elements whose text is never part of the readable page content.
_NON_TEXT_TAGS = frozenset("""
    audio button canvas datalist iframe noscript object script select style svg template textarea
    title video
    """.split())
# Tags, and keywords in a class, id or role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget
    """.split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as `has-sidebar` and `tag-social` are modifiers and do not indicate boilerplate.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments|replies)[\d ():]*", re.IGNORECASE
)

_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_DENSITY = 0.8


def clear_non_text_elements(body: Element) -> None:
    """Clear the contents of scripts, styles, controls and hidden elements."""
    for element in body.subtree():
        attributes = element.attributes
        if (
            element.tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            element.children = []


def clear_boilerplate_elements(
    body: Element, subtree_stats: dict[Element, SubtreeStats]
) -> None:
    """Clear menus, notices, comments and other boilerplate, unless they wrap the main content."""
    stack = [(body, frozenset())]
    while stack:
        element, ancestor_tags = stack.pop()
        stats = subtree_stats[element]
        is_content_wrapper = stats.has_main or (
            stats.has_title and 2 * stats.prose > subtree_stats[body].prose
        )
        if not is_content_wrapper and _is_boilerplate(
            element, subtree_stats, ancestor_tags
        ):
            element.children = []
        # In code blocks, class names such as `comment` are only used for syntax highlighting.
        elif element.tag not in ("code", "pre"):
            ancestor_tags |= {element.tag} & {"article", "main"}
            stack += ((child, ancestor_tags) for child in element.elements())


def _is_boilerplate(
    element: Element,
    subtree_stats: dict[Element, SubtreeStats],
    ancestor_tags: frozenset[str],
) -> bool:
    name_tokens = _extract_name_tokens(element)
    return (
        element.tag in _BOILERPLATE_TAGS
        or not name_tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        or ("header" in (element.tag, *name_tokens) and not ancestor_tags)
        # Treat a nested article as a comment on the enclosing article.
        or (element.tag == "article" and "article" in ancestor_tags)
        or _is_menu(element, subtree_stats[element])
        or _is_comment_or_teaser_list(element)
        or _has_comments_heading(element, subtree_stats)
    )


def _extract_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    # Ignore heading ids, which are usually slugs of the heading text.
    keys = ("class", "role") if element.tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(element.attributes.get(key, "") for key in keys)
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _DESCRIPTIVE_NAME_PATTERN.sub("", names)
        )
    }


def _is_menu(element: Element, stats: SubtreeStats) -> bool:
    return (
        element.tag in ("div", "ol", "section", "ul")
        and stats.links >= _MIN_MENU_LINKS
        and stats.link_chars >= _MIN_MENU_LINK_DENSITY * stats.chars
        and not any(
            child.tag in ("article", "div", "p") for child in element.elements()
        )
    )


def _is_comment_or_teaser_list(element: Element) -> bool:
    """Return whether all items look like comments or teasers: a link followed by a block element."""
    items = [
        child for child in element.elements() if child.tag not in HEADING_TAGS - {"h1"}
    ]
    child_tags_per_item = ([child.tag for child in item.elements()] for item in items)
    return len(items) >= _MIN_MENU_LINKS and all(
        tags[:1] == ["a"] and not BLOCK_TAGS.isdisjoint(tags)
        for tags in child_tags_per_item
    )


def _has_comments_heading(
    element: Element, subtree_stats: dict[Element, SubtreeStats]
) -> bool:
    return element.tag in ("div", "section") and any(
        _COMMENTS_HEADING_PATTERN.fullmatch(" ".join(first_child.blocks()))
        for first_child in element.elements()[:1]
        if first_child.tag in HEADING_TAGS - {"h1"}
        and subtree_stats[first_child].chars
        and subtree_stats[first_child].tags <= 2
    )
