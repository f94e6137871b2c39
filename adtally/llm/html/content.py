"""Classify a page's text slots as article content or boilerplate.

The wrapper provides host-level statistics for each slot: whether it holds template text, links or prose, and its
average length. A page with a very short article is therefore handled like other pages from its host. Markup hints
resolve the remaining cases, since ads and comments vary between pages just as articles do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from adtally.llm.html.tokens import (
    COMMENTS,
    HEADER,
    HEADINGS,
    MAIN,
    TEXT_ELEMENTS,
    Page,
)
from adtally.llm.html.wrappers import GROUP, TEXT, Node, match_parts

# Template text must be identical on at least this many distinct pages, and on at least half of the similar pages.
_MIN_TEMPLATE_PAGES = 3
_MAX_LINK_DENSITY = 0.7
# A child with more than this fraction of the prose replaces its parent as the article region.
_DOMINANT_SHARE = 0.75
# A lower threshold applies to article elements, and to elements with the headline and a paragraph's worth of prose.
_MIN_ARTICLE_SHARE, _PARAGRAPH_CHARS = 0.2, 250
# Repeated containers are mostly lists of teasers or comments, so their prose is down-weighted.
_RECORD_DISCOUNT = 0.25
_LANDMARKS = frozenset(["main", "article", "h1"])
# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?i)[\d\s]*(reader )?(comments?|replies|kommentare|commentaires|comentarios)[\d\W]*"
)


def main_text(page: Page, wrapper: Node) -> str:
    """Return the article's blocks in order, one per line. Slots missing from the wrapper use page-level statistics."""
    layout = _ScoredLayout(page, wrapper)
    region = layout.article_region()
    slots = list(layout.slots(region, with_headers=region.label.tag == "article"))
    content_indices, heading_indices = set(), []
    for tag, slot in slots:
        if slot in layout.prose or (tag == "h1" and slot not in layout.template):
            content_indices.update(slot.blocks)
        if tag in HEADINGS:
            heading_indices += slot.blocks
    start = min(content_indices, default=0)
    comment_starts = [
        idx
        for idx in heading_indices
        if idx > start and _COMMENTS_HEADING.fullmatch(page.blocks[idx])
    ]
    content_indices.difference_update(
        range(min(comment_starts, default=len(page.blocks)), len(page.blocks))
    )
    # Keep a template or link heading if the block that follows it is kept.
    for idx in sorted(heading_indices, reverse=True):
        if idx + 1 in content_indices:
            content_indices.add(idx)
    if content_indices and all(tag != "h1" for tag, _ in slots):
        content_indices.update(layout.headline_before(min(content_indices)))
    return "\n".join([page.blocks[idx] for idx in sorted(content_indices)])


class _ScoredLayout:
    """A page's layout tree, scored using the host-level statistics of each slot."""

    def __init__(self, page: Page, wrapper: Node) -> None:
        self._root = page.root
        nodes = list(page.root.walk())
        wrapper_nodes = {
            page_node: wrapper_node
            for wrapper_node, page_node in match_parts(wrapper, page.root)
        }
        self._usual = {
            node: wrapper_nodes.get(node, node).evidence
            for node in nodes
            if node.evidence
        }
        self._repeated = {
            node
            for node in nodes
            if node.repeated or wrapper_nodes.get(node, node).repeated
        }
        variable_slot_counts = [
            (stats.chars, stats.pages)
            for stats in self._usual.values()
            if stats.text is None
        ]
        _, n_similar_pages = max(variable_slot_counts, default=(0, 0))
        min_pages = max(_MIN_TEMPLATE_PAGES, n_similar_pages / 2)
        self.template = {
            slot
            for slot, stats in self._usual.items()
            if stats.text == slot.evidence.text
            and stats.story is None
            and stats.pages >= min_pages
        }
        link_slots = {
            slot
            for slot, stats in self._usual.items()
            if stats.link_chars > _MAX_LINK_DENSITY * stats.chars
        }
        self.prose = self._usual.keys() - self.template - link_slots

        self._landmarks: dict[Node, frozenset[str]] = {}
        for node in reversed(nodes):
            self._landmarks[node] = (_LANDMARKS & {node.label.tag}).union(
                *map(self._landmarks.get, node.parts)
            )

        self._apart: set[Node] = set()
        self._weigh(nodes)
        self._apart = {
            node
            for node in nodes
            if node.label.hint not in ("", MAIN) and not self._frames_page(node)
        }
        self._weigh(nodes)

    def _weigh(self, nodes: list[Node]) -> None:
        self._weight: dict[Node, float] = {}
        for node in reversed(nodes):
            if node in self.prose:
                stats = self._usual[node]
                weight = (stats.chars - stats.link_chars) / stats.pages
            else:
                weight = (
                    0
                    if node in self._apart
                    else sum(self._weight[part] for part in node.parts)
                )
            is_record = (
                node in self._repeated
                and _is_container(node)
                and any(part.parts for part in node.parts)
            )
            self._weight[node] = weight * _RECORD_DISCOUNT if is_record else weight

    def _frames_page(self, node: Node) -> bool:
        """Check if a node wraps the content despite its hint: a page-wide form or a layout named after its sidebar."""
        if 2 * self._weight[node] <= self._weight[self._root] or node.label.tag in (
            "header",
            "nav",
            "aside",
            "footer",
        ):
            return False
        return self._has(node, "main", "h1") or (
            node.label.hint != COMMENTS and self._has(node, "article")
        )

    def article_region(self) -> Node:
        """Return the best plausible article element, falling back to the smallest element with nearly all the prose."""
        region = next(
            (node for node in self._visible(self._root) if node.label.hint == MAIN),
            self._root,
        )
        min_weight = _MIN_ARTICLE_SHARE * self._weight[region]
        articles = [
            node for node in self._visible(region) if node.label.tag == "article"
        ]
        if candidates := [
            node
            for node in articles
            if self._weight[node] >= min_weight or self._has(node, "h1")
        ]:
            return max(candidates, key=self._weight.get)
        while containers := [
            part
            for part in region.parts
            if _is_container(part) and part not in self._repeated
        ]:
            min_weight = max(
                _MIN_ARTICLE_SHARE * self._weight[region], _PARAGRAPH_CHARS
            )
            with_headline = [
                part
                for part in containers
                if self._weight[part] >= min_weight and self._has(part, "h1")
            ]
            best = max(with_headline or containers, key=self._weight.get)
            # Paragraphs in unclosed tags parse as nested identical elements, each with its text before the next.
            own_tags = ("p", TEXT.tag) if best.label == region.label else ("p",)
            has_own_text = any(
                part.label.tag in own_tags and self._weight[part]
                for part in region.parts
            )
            if not with_headline and (
                has_own_text
                or self._weight[best] <= _DOMINANT_SHARE * self._weight[region]
            ):
                break
            region = best
        return region

    def slots(self, node: Node, with_headers: bool) -> Iterator[tuple[str, Node]]:
        """Yield the parent tag and slot for each text slot under a node, skipping subtrees hinted as boilerplate."""
        stack = [(node.label.tag, part) for part in reversed(node.parts)]
        while stack:
            tag, part = stack.pop()
            if part.label == TEXT:
                yield tag, part
            elif part not in self._apart or (
                with_headers and part.label.hint == HEADER
            ):
                stack += [(part.label.tag, child) for child in reversed(part.parts)]

    def headline_before(self, block_idx: int) -> list[int]:
        """Find the index of the nearest ``h1`` before a block, or of any heading immediately before it.

        A heading in the page header qualifies only if it is known to vary between pages.
        """
        body_slots = {slot for _, slot in self.slots(self._root, with_headers=False)}
        heading_indices = [
            idx
            for tag, slot in self.slots(self._root, with_headers=True)
            if tag in HEADINGS
            and (
                self._usual[slot].text is None
                or (slot in body_slots and slot in self.prose)
            )
            for idx in slot.blocks
            if idx == block_idx - 1 or (idx < block_idx and tag == "h1")
        ]
        return sorted(heading_indices)[-1:]

    def _visible(self, node: Node) -> Iterator[Node]:
        stack = [node]
        while stack:
            if (part := stack.pop()) not in self._apart:
                yield part
                stack += reversed(part.parts)

    def _has(self, node: Node, *landmarks: str) -> bool:
        return not self._landmarks[node].isdisjoint(landmarks)


def _is_container(node: Node) -> bool:
    return node.label.tag not in TEXT_ELEMENTS and node.label.tag not in (
        TEXT.tag,
        GROUP,
    )
