"""Parse possibly malformed HTML into a balanced stream of block-level tags and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh32_intdigest

from adtally.llm.html.wrappers import TEXT, SlotStats, Label, Node, collapse_repeats

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text elements and container elements. Both kinds mark text block boundaries.
TEXT_ELEMENTS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption summary".split()
)
_BLOCK_ELEMENTS = TEXT_ELEMENTS | frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
_BREAK_ELEMENTS = frozenset(["br", "hr"])
_VOID_ELEMENTS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Inline elements whose text is a control label or fallback rather than page content.
_IGNORED_ELEMENTS = frozenset(
    "audio button canvas datalist object select svg video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADINGS], HEADINGS),
}

# Semantic hints inferred from an element's tag, role, or class and id keywords. The first match takes precedence.
HIDDEN = "hidden"
MAIN = "main"
COMMENTS = "comments"
ADVERT = "advert"
FURNITURE = "furniture"
HEADER = "header"
_HINT_WORDS = {
    COMMENTS: "comment comments commentlist discussion disqus replies reply respond responses",
    ADVERT: "ad ads adsbygoogle adslot advert adverts advertisement advertising promo promoted sponsor sponsored",
    FURNITURE: (
        "alert alertdialog aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
        "copyright dialog foot footer form gdpr login menu menubar modal nav navbar navigation newsletter notice "
        "pager pagination popup recommended related search share sharing side sidebar signup social subscribe "
        "toolbar widget"
    ),
    HEADER: "header masthead topbar",
}
_HINTS = {hint: frozenset(words.split()) for hint, words in _HINT_WORDS.items()}

_MAX_NAME_CHARS = 40

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as has-sidebar or tag-cookies describe the page, and generated ones such as x4ad9 mean nothing.
_MISLEADING_NAME = re.compile(
    r"^(?:has|no|with|without|tag|category)[-_]|\d[A-Za-z]{2}"
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python raises when parsing an integer with thousands of digits. Valid code points have at most seven.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    """A page's ordered text ``blocks`` and its expression tree, whose slots hold their indices and statistics."""

    root: Node
    blocks: list[str]


def read_page(html: str) -> Page:
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if position < markup.start():
            parser.text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._open: list[tuple[str, Node]] = [("", Node(Label("html")))]
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[str] = []
        self._headings: list[str] = []
        self._link_chars: list[int] = []
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._link_depth = 0
        # State of the inline element being ignored: its tag, that tag's nesting count, and its starting depth.
        self._muted = ""
        self._muted_count = 0
        self._muted_depth = 0

    def text(self, raw_text: str) -> None:
        if not self._muted_count:
            fragment = (
                unescape(_OVERLONG_REFERENCE.sub("�", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(fragment)
            self._linked += len(fragment.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_ELEMENTS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            node = Node(_label(tag, attributes))
            self._open[-1][1].parts.append(node)
            self._open.append((tag, node))
            self._open_tags[tag] += 1
        elif tag in _BREAK_ELEMENTS:
            self._end_block()
        elif self._muted_count:
            self._muted_count += tag == self._muted
        elif _is_ignored_element(tag, attributes):
            self._muted, self._muted_count, self._muted_depth = tag, 1, len(self._open)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._link_depth = len(self._open)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_ELEMENTS:
            if self._open_tags[tag] or tag == "p":
                self._end_block()
            while self._open_tags[tag] and self._close() != tag:
                pass
        elif self._muted_count:
            self._muted_count -= tag == self._muted
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Page:
        self._end_block()
        root, blocks = self._open[0][1], self._blocks
        self._name_by_opening(root)
        collapse_repeats(root)
        page_hash = xxh32_intdigest(
            "\n".join([*self._headings, max(blocks, key=len, default="")]).encode()
        )
        for slot in root.walk():
            if slot.blocks:
                text = "\n".join([blocks[index] for index in slot.blocks])
                link_chars = sum(
                    self._link_chars[index] + 1
                    for index in slot.blocks
                    if self._link_chars[index]
                )
                slot.evidence = SlotStats(
                    1,
                    len(text) + 1,
                    link_chars,
                    xxh32_intdigest(text.encode()),
                    page_hash,
                )
        return Page(root, blocks)

    def _name_by_opening(self, root: Node) -> None:
        """Name each unnamed container after its first child, so a menu is not treated as a repeat of an article."""
        _, *descendants = root.walk()
        for node in reversed(descendants):
            if (
                node.parts
                and not node.label.name
                and node.label.tag not in TEXT_ELEMENTS
            ):
                child = node.parts[0]
                is_link = child.blocks and 2 * self._link_chars[child.blocks[0]] > len(
                    self._blocks[child.blocks[0]]
                )
                child_name = "a" if is_link else child.label.tag + child.label.name
                node.label = node.label._replace(
                    name=f"/{child_name}"[:_MAX_NAME_CHARS]
                )

    def _close(self) -> str:
        """Close the innermost element and any unclosed inline elements inside it."""
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._muted_depth:
            self._muted_count = 0
        if len(self._open) < self._link_depth:
            self._in_link = False
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag, node = self._open[-1]
            node.parts.append(Node(TEXT, blocks=[len(self._blocks)]))
            self._blocks.append(text)
            self._link_chars.append(min(self._linked, len(text)))
            if tag in HEADINGS:
                self._headings.append(text)
        self._pieces, self._linked = [], 0


def _is_ignored_element(tag: str, attributes: str) -> bool:
    if tag in _VOID_ELEMENTS or tag in ("html", "body") or attributes.endswith("/"):
        return False
    return tag in _IGNORED_ELEMENTS or _label(tag, attributes).hint in (ADVERT, HIDDEN)


@lru_cache(maxsize=4096)
def _label(tag: str, attributes: str) -> Label:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    semantic_names = " ".join(
        name for name in names if not _MISLEADING_NAME.search(name)
    )
    words = {
        tag,
        attrs.get("role"),
        *map(str.lower, _NAME_WORD.findall(semantic_names)),
    }
    if "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")):
        hint = HIDDEN
    elif "main" in (tag, attrs.get("role")):
        hint = MAIN
    else:
        hint = next((hint for hint, keywords in _HINTS.items() if keywords & words), "")
    # Strip numeric suffixes, as in post-1234, because they vary between pages of the same template.
    return Label(tag, re.sub(r"[-_]\d+", "", names[0]) if names else "", hint)
