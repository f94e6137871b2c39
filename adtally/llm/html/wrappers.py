"""Wrapper induction: infer union-free regular expressions over page tokens by alignment.

Based on Crescenzi, Mecca and Merialdo (2001). Each page starts as an expression that matches only itself. Aligning it
with another page of the same template generalises it at each mismatch: differing text becomes a slot, consecutive
identical tags become a repeated group, and tags present on only one side become optional.

All tree traversals are iterative because unclosed tags can nest arbitrarily deep.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Maximum number of consecutive tags in a repeated group.
_MAX_GROUP_SIZE = 4


class Label(NamedTuple):
    """The alignment key of a token: its tag, class or id, and semantic hint."""

    tag: str
    name: str = ""
    hint: str = ""


TEXT = Label("#text")
GROUP = "#group"
_GAP = Label("#gap")


class SlotStats(NamedTuple):
    """Statistics for one text slot, aggregated over the pages seen so far."""

    pages: int
    chars: int
    link_chars: int
    # Hash of the slot's text if it is identical on all pages, otherwise None.
    text: int | None
    # Hash of the page's headings and longest block, merged the same way. Used to detect duplicate pages.
    story: int | None

    def __add__(self, other: SlotStats) -> SlotStats:
        return SlotStats(
            self.pages + other.pages,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.text if self.text == other.text else None,
            self.story if self.story == other.story else None,
        )


@dataclass(slots=True, eq=False)
class Node:
    """An expression tree node: a text slot, a group, or an element with child nodes."""

    label: Label
    parts: list[Node] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    evidence: SlotStats | None = None
    # In a single page's expression, the indices of the text blocks in this slot.
    blocks: list[int] = field(default_factory=list)

    def walk(self) -> Iterator[Node]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.parts)

    def __str__(self) -> str:
        """The expression, such as ``<ul><li>#text</li>+</ul><p>#text</p>?``."""
        fragments, stack = [], [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                fragments.append(node)
                continue
            tag = node.label.tag
            quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
            if node.label == TEXT:
                fragments.append(tag + quantifier)
            else:
                start, end = (
                    "()"
                    if tag == GROUP
                    else (f"<{' '.join(filter(None, node.label))}>", f"</{tag}>")
                )
                fragments.append(start)
                stack += [end + quantifier, *reversed(node.parts)]
        return "".join(fragments)

    def to_json(self) -> str:
        """Serialize the tree as a flat list of nodes with child counts, to avoid JSON nesting limits."""

        def serialize_node(node: Node) -> list:
            return [
                node.label,
                len(node.parts),
                int(node.optional),
                int(node.repeated),
                node.evidence,
            ]

        return json.dumps(
            [serialize_node(node) for node in self.walk()], separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> Node:
        stack = []
        for label, n_children, optional, repeated, stats in reversed(json.loads(text)):
            children = [stack.pop() for _ in range(n_children)]
            stack.append(
                cls(
                    Label(*label),
                    children,
                    bool(optional),
                    bool(repeated),
                    stats and SlotStats(*stats),
                )
            )
        return stack.pop()


def generalise(wrapper: Node, sample: Node) -> Node:
    """Generalise a wrapper in place to also match a sample with the same label. The sample must not be reused."""
    stack = [(wrapper, sample)]
    while stack:
        wrapper_node, sample_node = stack.pop()
        wrapper_node.optional |= sample_node.optional
        wrapper_node.repeated |= sample_node.repeated
        wrapper_node.blocks += sample_node.blocks
        if sample_node.evidence:
            wrapper_node.evidence += sample_node.evidence
        children = []
        for left, right in _align_parts(wrapper_node.parts, sample_node.parts):
            children.append(left or right)
            if left and right:
                stack.append((left, right))
            else:
                children[-1].optional = True
        wrapper_node.parts = children
    return wrapper


def collapse_repeats(root: Node) -> None:
    """Collapse consecutive repeats of a tag or short tag sequence into one repeated node, bottom-up."""
    for node in reversed([node for node in root.walk() if len(node.parts) > 1]):
        _collapse_sibling_repeats(node)


def match_parts(wrapper: Node, page: Node) -> Iterator[tuple[Node, Node]]:
    """Yield the aligned pairs of wrapper node and page node."""
    stack = [(wrapper, page)]
    while stack:
        node, match = stack.pop()
        yield node, match
        stack += reversed(
            [
                (left, right)
                for left, right in _align_parts(node.parts, match.parts)
                if left and right
            ]
        )


def hash_label_paths(root: Node) -> dict[Node, int]:
    """Hash each node's label path from the root, ignoring groups. Only nodes with equal paths can align."""
    path_hashes = {root: 0}
    for node in root.walk():
        for child in node.parts:
            path_hash = (
                xxh3_64_intdigest(
                    " ".join(child.label).encode(), seed=path_hashes[node]
                )
                >> 1
            )
            path_hashes[child] = (
                path_hashes[node] if child.label.tag == GROUP else path_hash
            )
    return path_hashes


def replace_with_gaps(root: Node, path_hashes: Collection[int]) -> Node:
    """Replace nodes with the given ``hash_label_paths`` values, and their parent groups, with empty gap nodes."""
    if path_hashes:
        excluded_hashes, gaps = set(path_hashes), set()
        for node, path_hash in reversed(hash_label_paths(root).items()):
            if path_hash in excluded_hashes or (
                node.label.tag == GROUP and not gaps.isdisjoint(node.parts)
            ):
                gaps.add(node)
            node.parts = [
                Node(_GAP) if child in gaps else child for child in node.parts
            ]
    return root


def _collapse_sibling_repeats(node: Node) -> None:
    for size in range(1, min(_MAX_GROUP_SIZE, len(node.parts) // 2) + 1):
        labels, collapsed, start = _labels(node.parts), [], 0
        while start < len(labels):
            end = start + size
            while labels[end : end + size] == labels[start : start + size]:
                end += size
            if end == start + size:
                collapsed.append(node.parts[start])
                start += 1
                continue
            first, *repeats = (
                _group_parts(node.parts[i : i + size]) for i in range(start, end, size)
            )
            for repeat in repeats:
                generalise(first, repeat)
            first.repeated = True
            collapsed.append(first)
            start = end
        node.parts = collapsed


def _labels(nodes: list[Node]) -> list[Label]:
    return [node.label for node in nodes]


def _group_parts(nodes: list[Node]) -> Node:
    name = " ".join(".".join(node.label) for node in nodes)
    return nodes[0] if len(nodes) == 1 else Node(Label(GROUP, name), nodes)


def _align_parts(
    left: list[Node], right: list[Node]
) -> Iterator[tuple[Node | None, Node | None]]:
    """Align two node lists by label and yield pairs in order, pairing unmatched nodes with None."""
    if _labels(left) == _labels(right):
        yield from zip(left, right)
        return
    left, right = _apply_known_groups(left, right), _apply_known_groups(right, left)
    # Disable autojunk, which would ignore frequent labels in long sequences.
    matcher = SequenceMatcher(None, _labels(left), _labels(right), autojunk=False)
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        if opcode == "equal":
            yield from zip(left[left_start:left_end], right[right_start:right_end])
        else:
            yield from ((node, None) for node in left[left_start:left_end])
            yield from ((None, node) for node in right[right_start:right_end])


def _apply_known_groups(nodes: list[Node], other_nodes: list[Node]) -> list[Node]:
    """Group node sequences that match a repeated group in ``other_nodes``, even if they occur only once."""
    group_sizes = {
        other.label: len(other.parts)
        for other in other_nodes
        if other.label.tag == GROUP
    }
    for size in sorted(set(group_sizes.values())):
        grouped, start = [], 0
        while start < len(nodes):
            candidate = _group_parts(nodes[start : start + size])
            is_known = candidate.label in group_sizes
            grouped.append(candidate if is_known else nodes[start])
            start += size if is_known else 1
        nodes = grouped
    return nodes
