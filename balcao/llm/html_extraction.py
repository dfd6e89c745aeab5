"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised for links. The element with the highest
sum of child densities is taken as the main content. The minimum density on the path from that
element to the body is the threshold that any additional content region must meet.

Density alone cannot distinguish an article from a long comment or notice, and it undervalues titles
and short sections. Elements marked up as boilerplate are therefore removed first, and the densest
region is then adjusted to the boundaries of its enclosing article.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from balcao.llm.columns import sanitized_text
from balcao.llm.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    SubtreeStats,
    compute_subtree_stats,
    parse,
)
from balcao.llm.page_furniture import (
    clear_boilerplate_elements,
    clear_non_text_elements,
)
from balcao.llm.tasks import make_arrow_udf

# Elements that form part of an article and never count as a content region on their own.
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# An additional region must exceed this fraction of the main region's density sum.
_MIN_EXTRA_REGION_RATIO = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main content of `html` into a `text` column, with blank lines between blocks.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    textless pages yield an empty string. Pages of any length or depth are parsed in full, even if
    malformed. Density ties go to the first region. Duplicate rows are each processed.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html) for html in batch.to_pylist()], pa.string()
        )

    extract_udf = make_arrow_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn("text", extract_udf(sanitized_text("html")))


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    body = parse(html)
    clear_non_text_elements(body)
    stats = compute_subtree_stats(body)
    clear_boilerplate_elements(body, stats)
    regions = _PageDensities(
        body, stats[body].link_chars / max(stats[body].chars, 1)
    ).content()
    return "\n\n".join(block for region in regions for block in region.blocks())


def composite_density(stats: SubtreeStats, page_link_ratio: float) -> float:
    """Compute characters per tag with a logarithmic link penalty. Zero divisors are treated as 1."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    links = max(stats.links, 1)
    link_chars = max(stats.link_chars, 1)
    link_penalty = stats.chars * link_chars / max(stats.prose, 1)
    base = math.log(link_penalty + page_link_ratio * stats.chars + math.e)
    return (
        stats.chars
        / tags
        * math.log(max(stats.chars / link_chars * tags / links, 1), base)
    )


class _PageDensities:
    """Text densities for all elements of a page, and density sums for its candidate regions."""

    def __init__(self, body: Element, link_ratio: float):
        self._body = body
        self._sizes = compute_subtree_stats(body)
        self._density = {
            e: composite_density(stats, link_ratio) for e, stats in self._sizes.items()
        }
        self._sums: dict[Element, float] = {}
        self._best_below: dict[Element, Element] = {}
        for element in reversed(self._sizes):
            children = self._with_text(element)
            self._sums[element] = 0.0
            if element.tag not in _TEXT_BLOCK_TAGS and _contains_blocks(element):
                text_stats = (
                    SubtreeStats(len(node.strip()))
                    for node in element.children
                    if isinstance(node, str)
                )
                direct_text_density = sum(
                    composite_density(node, link_ratio) for node in text_stats
                )
                self._sums[element] = direct_text_density + sum(
                    map(self._density.get, children)
                )
            candidates = (element, *map(self._best_below.get, children))
            self._best_below[element] = max(candidates, key=self._sums.get)

    def content(self) -> list[Element]:
        """Return the non-overlapping elements containing the main text, in document order."""
        main = self._best_below[self._body]
        if article := self._declared_article(main):
            return [article]
        main = self._titled_core(main)
        selected = {main, *self._continuations(main), *self._further_regions(main)}
        regions, covered = [], set()
        for element in self._sizes:
            if element in selected and element.parent not in covered:
                regions.append(element)
            if element in selected or element.parent in covered:
                covered.add(element)
        return regions

    def _further_regions(self, main: Element) -> Iterator[Element]:
        """Yield the best additional region in each branch that meets the density threshold."""
        path = set(main.path())
        threshold = min(map(self._density.get, path))
        stack = [self._body]
        while stack:
            element = stack.pop()
            region = self._best_below[element]
            is_large = self._sums[region] > _MIN_EXTRA_REGION_RATIO * self._sums[main]
            if is_large and self._density[element] >= threshold:
                stack += element.elements()
                if region not in path and self._holds_paragraphs(region):
                    yield region

    def _declared_article(self, region: Element) -> Element | None:
        """Return the enclosing <article>, or else the page's only qualifying one, or else None."""
        enclosing = [element for element in region.path() if element.tag == "article"]
        candidates = [
            element
            for element, stats in self._sizes.items()
            if element.tag == "article"
            and stats.prose > stats.link_chars
            and (stats.has_title or 2 * stats.chars > self._sizes[region].chars)
        ]
        return (
            (enclosing or candidates)[0] if enclosing or len(candidates) == 1 else None
        )

    def _titled_core(self, region: Element) -> Element:
        """Descend through wrappers to the child containing <main>, or the largest one if titled."""
        while (children := self._with_text(region)) and not self._holds_paragraphs(
            region
        ):
            best_child = max(
                children, key=lambda e: (self._sizes[e].has_main, self._sizes[e].prose)
            )
            stats = self._sizes[best_child]
            if not (
                stats.has_main
                or (stats.has_title and self._holds_paragraphs(best_child))
            ):
                break
            region = best_child
        return region

    def _continuations(self, region: Element) -> Iterator[Element]:
        """Yield an untitled region's similar sibling sections and the content back to its title."""
        for node in region.path():
            if self._sizes[node].has_title or node.tag == "main" or not node.parent:
                return
            siblings = self._with_text(node.parent)
            similar_indices = [
                i for i, e in enumerate(siblings) if e is node or self._alike(e, node)
            ]
            first = similar_indices[0]
            last = similar_indices[-1]
            for index in reversed(range(first)):
                if (
                    siblings[index].tag in HEADING_TAGS
                    or self._sizes[siblings[index]].has_title
                ):
                    first = index
                elif siblings[
                    index
                ].tag not in _TEXT_BLOCK_TAGS and self._leading_heading(node):
                    break
            while (
                first < last < len(siblings) - 1
                and siblings[last + 1].tag in _TEXT_BLOCK_TAGS
            ):
                last += 1
            yield from siblings[first : last + 1]
            if last - first < len(siblings) - 1:
                return

    def _alike(self, node: Element, other: Element) -> bool:
        def get_signature(element: Element) -> tuple:
            is_section = element.tag == "section"
            return (
                is_section,
                element.attributes.get("class"),
                self._leading_heading(element),
            )

        is_prose = self._sizes[node].prose > self._sizes[node].link_chars
        return (
            is_prose
            and node.tag == other.tag
            and get_signature(node) == get_signature(other)
            and any(get_signature(node))
        )

    def _leading_heading(self, element: Element) -> str | None:
        first_child = next(
            (child for child in element.children if isinstance(child, Element)), None
        )
        return (
            first_child.tag if first_child and first_child.tag in HEADING_TAGS else None
        )

    def _holds_paragraphs(self, element: Element) -> bool:
        return any(child.tag == "p" for child in self._with_text(element))

    def _with_text(self, element: Element) -> list[Element]:
        return [child for child in element.elements() if self._sizes[child].chars]


def _contains_blocks(element: Element) -> bool:
    tags = [child.tag for child in element.elements()]
    return not BLOCK_TAGS.isdisjoint(tags) or (
        element.tag in BLOCK_TAGS and tags.count("br") > 1
    )
