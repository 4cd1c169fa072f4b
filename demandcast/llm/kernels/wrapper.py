"""Wrapper induction: infer the template shared by a site's pages and use it to locate their article content.

Pages are aligned into a single tree of slots. Each slot is then classified using its content across all pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable

from demandcast.llm.kernels.dom import CONTAINER_TAGS, Block, Node, Page
from demandcast.llm.kernels.tree_matching import match_trees

# Minimum fraction of a page's nodes that must align with a template for the page to match it.
_MIN_ALIGNED_SHARE = 0.5
# A text is boilerplate if it appears in its slot on at least this fraction of the pages that fill the slot,
_CONSTANT_SHARE = 0.9
# on at least this fraction of all pages,
_MIN_SUPPORT = 0.25
# and on at least this many pages if the rest of the slot varies, so two near-duplicates alone are not enough.
_MIN_PAGES_FOR_PART = 5
# A slot other than the largest holds rotating notices or ads if it has at least this many pages per distinct text.
_PAGES_PER_ROTATING_TEXT = 3
_MENU_LINK_SHARE = 0.7
# The article search descends into an element that holds this fraction of its parent's variable text,
_DOMINANT_SHARE = 0.6
# or this fraction if it also contains the page title.
_TITLED_SHARE = 0.3
# HTML elements that are peripheral to the main content, and elements that can have their own header.
_LANDMARK_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SECTION_TAGS = frozenset("article main section".split())


class PageTemplate:
    """The merged DOM tree of pages that share a layout. Its nodes are slots, which each page fills with its own nodes."""

    def __init__(self):
        self._root = Node("")
        self._pages: list[Page] = []
        self._slot: dict[Node, Node] = {}
        self._slots_by_shape: dict[tuple, list[Node]] = {}

    def admit(self, page: Page) -> bool:
        """Merge a page into the template, adding slots for unmatched nodes. Return False if its layout differs."""
        shape = tuple((node.tag, node.name, node.depth) for node in page.nodes)
        if shape not in self._slots_by_shape:
            slot_by_node = {
                node: slot for slot, node in match_trees(self._root, page.nodes[0])[1]
            }
            if self._pages and len(slot_by_node) < _MIN_ALIGNED_SHARE * len(page.nodes):
                return False
            for node in page.nodes:
                _add_missing_children(node, slot_by_node)
            self._slots_by_shape[shape] = [slot_by_node[node] for node in page.nodes]
        self._slot.update(zip(page.nodes, self._slots_by_shape[shape]))
        self._pages.append(page)
        return True

    def articles(self) -> dict[Node, set[Block]]:
        """Return the article blocks of each merged page, keyed by the page's root node."""
        slot_by_node = self._slot
        unique_pages = self._voters()
        boilerplate = self._template(unique_pages)
        menu_slots = self._menus()
        variable_blocks = [
            [
                b
                for b in page.blocks
                if (slot_by_node[b.node], b.digest) not in boilerplate
            ]
            for page in self._pages
        ]
        prose_blocks = [
            [
                block
                for block in blocks
                if block.is_title or slot_by_node[block.node] not in menu_slots
            ]
            for blocks in variable_blocks
        ]
        peripheral_slots = self._margins(
            self._slot_sizes(prose_blocks),
            self._slot_sizes(map(_get_title_blocks, variable_blocks)),
            len(unique_pages),
        )
        for blocks in (*variable_blocks, *prose_blocks):
            blocks[:] = [
                block
                for block in blocks
                if slot_by_node[block.node] not in peripheral_slots
            ]

        articles_by_root = {}
        slot_sizes = self._slot_sizes(prose_blocks)
        for page, blocks_with_links, blocks in zip(
            self._pages, variable_blocks, prose_blocks
        ):
            content_nodes = [
                node
                for node in page.nodes
                if slot_by_node[node] not in peripheral_slots
            ]
            region = self._narrow(
                _find_semantic_region(page, blocks_with_links, content_nodes),
                page,
                blocks,
                slot_sizes,
            )
            # A single page is not enough to tell whether links inside its article are a menu.
            candidate_blocks = (
                blocks_with_links
                if region.tag == "article" and len(unique_pages) == 1
                else blocks
            )
            articles_by_root[page.nodes[0]] = set(
                _filter_blocks_in_regions(page, candidate_blocks, {region})
            )
        return articles_by_root

    def _voters(self) -> Collection[Page]:
        """Deduplicate pages that differ only in their links and peripheral content."""

        def get_content_fingerprint(page: Page) -> tuple[int, ...]:
            landmarks = {
                node
                for node in page.nodes
                if node.tag in _LANDMARK_TAGS and node.tag != "form"
            }
            peripheral_blocks = set(
                _filter_blocks_in_regions(page, page.blocks, landmarks)
            )
            blocks = _filter_blocks_in_regions(
                page,
                page.blocks,
                {_find_semantic_region(page, page.blocks, page.nodes)},
            )
            return tuple(
                block.digest
                for block in blocks
                if block not in peripheral_blocks and _excess_link_chars(block) <= 0
            )

        return {get_content_fingerprint(page): page for page in self._pages}.values()

    def _template(self, unique_pages: Collection[Page]) -> set[tuple[Node, int]]:
        """Return the (slot, text digest) pairs of constant or rotating boilerplate."""
        digest_sets_by_slot = defaultdict(list)
        sizes = Counter()
        for page in unique_pages:
            digests_by_slot = defaultdict(set)
            for block in page.blocks:
                digests_by_slot[self._slot[block.node]].add(block.digest)
                sizes[self._slot[block.node]] += block.size
            for slot, digests in digests_by_slot.items():
                digest_sets_by_slot[slot].append(digests)

        boilerplate = set()
        max_size = max(sizes.values(), default=0)
        for slot, digest_sets in digest_sets_by_slot.items():
            page_counts = Counter(
                digest for digests in digest_sets for digest in digests
            )
            min_pages = (
                2
                if all(digests == digest_sets[0] for digests in digest_sets)
                else _MIN_PAGES_FOR_PART
            )
            threshold = max(
                min_pages,
                _CONSTANT_SHARE * len(digest_sets),
                _MIN_SUPPORT * len(unique_pages),
            )
            if sizes[slot] < max_size and len(digest_sets) >= max(
                threshold, _PAGES_PER_ROTATING_TEXT * len(page_counts)
            ):
                threshold = 1
            boilerplate.update(
                (slot, digest)
                for digest, count in page_counts.items()
                if count >= threshold
            )
        return boilerplate

    def _menus(self) -> set[Node]:
        """Return the slots that contain mostly link text."""
        excess_by_slot: Counter[Node] = Counter()
        for page in self._pages:
            for block in page.blocks:
                excess_by_slot[self._slot[block.node]] += _excess_link_chars(block)
        return set(+excess_by_slot)

    def _margins(
        self,
        prose_sizes: Counter[Node],
        title_sizes: Counter[Node],
        num_unique_pages: int,
    ) -> set[Node]:
        """Return the peripheral slots: subtrees of landmarks and nested articles, unless they hold the main article.

        Some sites wrap the whole page in a form. A header is part of the article if its title varies between pages,
        or if it is inside a section.
        """
        peripheral_slots = set()
        queue = [(self._root, frozenset())]
        for slot, ancestor_sections in queue:
            may_wrap = (
                slot.tag == "form" or 0 < title_sizes[slot] < prose_sizes[slot] / 2
            )
            wraps_article = may_wrap and 2 * prose_sizes[slot] > prose_sizes[self._root]
            is_article_header = slot.tag == "header" and (
                ancestor_sections or (title_sizes[slot] and num_unique_pages > 1)
            )
            has_peripheral_tag = slot.tag in _LANDMARK_TAGS or (
                slot.tag == "article" and "article" in ancestor_sections
            )
            if slot.parent in peripheral_slots or (
                has_peripheral_tag and not (wraps_article or is_article_header)
            ):
                peripheral_slots.add(slot)
            queue += [
                (child, ancestor_sections | {slot.tag} & _SECTION_TAGS)
                for child in slot.children
            ]
        return peripheral_slots

    def _slot_sizes(self, blocks_by_page: Iterable[list[Block]]) -> Counter[Node]:
        """Count the characters in each slot's subtree, summed over all pages."""
        sizes: Counter[Node] = Counter()
        for page, blocks in zip(self._pages, blocks_by_page):
            sizes.update(
                {self._slot[node]: size for node, size in _sizes(page, blocks).items()}
            )
        return sizes

    def _narrow(
        self, region: Node, page: Page, blocks: list[Block], slot_sizes: Counter[Node]
    ) -> Node:
        """Descend to the element whose slot holds most of the site's variable text, without excluding the page title."""
        text_sizes = _sizes(page, blocks)
        title_sizes = _sizes(page, _get_title_blocks(blocks))
        while region.tag != "article":
            node_sizes, min_share = (
                (title_sizes, _TITLED_SHARE)
                if title_sizes[region]
                else (text_sizes, _DOMINANT_SHARE)
            )
            child_sizes = {
                child: slot_sizes[self._slot[child]]
                for child in region.children
                if node_sizes[child]
            }
            largest = max(child_sizes, key=child_sizes.get, default=None)
            if (
                not largest
                or largest.tag not in CONTAINER_TAGS
                or child_sizes[largest] < min_share * slot_sizes[self._slot[region]]
            ):
                break
            region = largest
        return region


def locate_articles(pages: list[Page]) -> list[list[bool]]:
    """Return a mask of each page's article blocks, inferring one template per layout. Block text is not required."""
    templates: list[PageTemplate] = []
    for page in sorted(pages, key=lambda page: -len(page.nodes)):
        if not any(template.admit(page) for template in templates):
            templates.append(PageTemplate())
            templates[-1].admit(page)
    articles_by_root = {
        root: blocks
        for template in templates
        for root, blocks in template.articles().items()
    }
    return [
        [block in articles_by_root[page.nodes[0]] for block in page.blocks]
        for page in pages
    ]


def _add_missing_children(node: Node, slot_by_node: dict[Node, Node]) -> None:
    """Create a slot for each unaligned child, inserted after the slot of its closest preceding aligned sibling."""
    parent = slot_by_node[node]
    anchor = None
    new_slots = defaultdict(list)
    for child in node.children:
        if child in slot_by_node:
            anchor = slot_by_node[child]
        else:
            slot_by_node[child] = Node(child.tag, child.name, parent, child.depth)
            new_slots[anchor].append(slot_by_node[child])
    parent.children = new_slots[None] + [
        slot for child in parent.children for slot in (child, *new_slots.get(child, ()))
    ]


def _get_title_blocks(blocks: list[Block]) -> list[Block]:
    return [block for block in blocks if block.is_title]


def _excess_link_chars(block: Block) -> float:
    return block.link_chars - _MENU_LINK_SHARE * block.size


def _sizes(page: Page, blocks: list[Block]) -> Counter[Node]:
    """Count the characters of ``blocks`` in each node's subtree."""
    sizes: Counter[Node] = Counter()
    for block in blocks:
        sizes[block.node] += block.size
    for node in reversed(page.nodes[1:]):
        sizes[node.parent] += sizes[node]
    return sizes


def _find_semantic_region(
    page: Page, blocks: list[Block], candidates: list[Node]
) -> Node:
    """Return the page's ``article`` element, falling back to its ``main`` element and then to the root.

    If there are several, prefer one with a title, then the longest. An element that lacks the page's title and has
    less than half of the text is skipped as a teaser or comment.
    """
    sizes = _sizes(page, blocks)
    title_sizes = _sizes(page, _get_title_blocks(blocks))
    root = page.nodes[0]
    for tag in ("article", "main"):
        matching_nodes = [node for node in candidates if node.tag == tag]
        best = max(
            matching_nodes,
            key=lambda node: (title_sizes[node] > 0, sizes[node]),
            default=None,
        )
        if best and (
            title_sizes[best] or not title_sizes[root] or 2 * sizes[best] >= sizes[root]
        ):
            return best
    return root


def _filter_blocks_in_regions(
    page: Page, blocks: list[Block], regions: set[Node]
) -> list[Block]:
    region_nodes = set(regions)
    for node in page.nodes:
        if node.parent in region_nodes:
            region_nodes.add(node)
    return [block for block in blocks if block.node in region_nodes]
