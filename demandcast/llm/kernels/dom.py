"""Parse a web page into a tree of block elements and a list of text blocks, preserving all visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by structural role.
CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
_PARAGRAPH_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_LIST_ITEM_TAGS = frozenset("dd dt li".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address aside caption details dialog dl fieldset figcaption figure footer header hgroup menu nav ol summary "
    "tfoot th thead ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _PARAGRAPH_TAGS | _LIST_ITEM_TAGS | _OTHER_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# ARIA roles mapped to their equivalent HTML elements.
_ARIA_ROLE_TO_TAG = {
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "dialog",
    "alertdialog": "dialog",
    "main": "main",
    "menu": "menu",
    "navigation": "nav",
    "search": "form",
}

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False, slots=True)
class Node:
    """A block element, or a run of similar paragraphs or list items whose count may vary between pages.

    ``name`` is derived from the element's class or id, and is only used to align nodes across pages.
    """

    tag: str
    name: str = ""
    parent: Node | None = None
    depth: int = 0
    children: list[Node] = field(default_factory=list)


class Block(NamedTuple):
    """Features of the text between two block boundaries, used to compare pages."""

    node: Node
    digest: int
    size: int
    link_chars: int
    is_title: bool


class Page(NamedTuple):
    """A parsed page: its nodes (parents before children), its blocks and their ``texts``."""

    nodes: list[Node]
    blocks: list[Block]
    texts: list[str]


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    # Stack index of the innermost block element.
    block: int
    unseen: bool = False
    in_link: bool = False


def parse_page(html: str) -> Page:
    """Parse any string as HTML, recovering from common cases of unclosed and unmatched tags as browsers do.

    An unterminated tag or comment at the end of the page is treated as markup, not text.
    """
    builder = _PageBuilder()
    builder.feed(
        _LONG_CHAR_REFERENCE.sub(
            r"&#\1", html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
    )
    builder.close()
    return builder.page


class _PageBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page([Node("")], [], [])
        self._stack = [_OpenElement("", self.page.nodes[0], 0)]
        # Stack indices of the open elements, keyed by tag.
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._stack[self._stack[-1].block].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(self._stack[-1].block)
        _, node, block_index, is_hidden, in_link = self._stack[-1]
        semantic_tag = (
            tag
            if tag == "article"
            else _ARIA_ROLE_TO_TAG.get(attributes.get("role"), tag)
        )
        # Some pages hide all content until their scripts have run.
        is_hidden = is_hidden or (
            semantic_tag not in ("body", "html", "main") and _is_hidden(tag, attributes)
        )
        if tag in _BLOCK_TAGS:
            block_index = len(self._stack)
            if not is_hidden:
                node = self._child(
                    node,
                    semantic_tag,
                    attributes.get("class") or attributes.get("id", ""),
                )
        self._stack.append(
            _OpenElement(
                tag,
                node,
                block_index,
                is_hidden,
                in_link or (tag == "a" and "href" in attributes),
            )
        )
        self._places[tag].append(len(self._stack) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if open_indices := self._places[tag]:
            # A misnested inline end tag, such as </b>, does not close a paragraph opened inside that element.
            scope_index = (
                0
                if tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS or tag == "a"
                else self._stack[-1].block
            )
            if open_indices[-1] > scope_index:
                self._close_from(open_indices[-1])

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(i, report)

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Return the end position of a comment using browser rules, or -1 if it is unterminated."""
        comment = _COMMENT.match(self.rawdata, i)
        return comment.end() if comment else -1

    def close(self) -> None:
        # The base class may treat unterminated markup as text, and rescan to the end from every "<" in it.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _child(self, parent: Node, tag: str, name: str) -> Node:
        tag = "p" if tag in _PARAGRAPH_TAGS else tag
        name = " ".join(_NAME_WORD.findall(name))
        last_child = parent.children[-1] if parent.children else None
        if (
            last_child
            and (tag == "p" or tag in _LIST_ITEM_TAGS)
            and (last_child.tag, last_child.name) == (tag, name)
        ):
            return last_child
        node = Node(tag, name, parent, parent.depth + 1)
        parent.children.append(node)
        self.page.nodes.append(node)
        return node

    def _close_from(self, stack_index: int) -> None:
        if stack_index <= self._stack[-1].block:
            self._end_block()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            innermost = self._stack[-1]
            is_title = self._stack[innermost.block].tag == "h1"
            self.page.blocks.append(
                Block(innermost.node, hash(text), len(text), self._link_chars, is_title)
            )
            self.page.texts.append(text)
        self._text, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
