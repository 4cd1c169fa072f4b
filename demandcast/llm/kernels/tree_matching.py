"""Align two DOM trees of arbitrary depth and width."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, product, takewhile
from operator import eq

import numpy as np

from demandcast.llm.kernels.dom import Node

# Larger dynamic programming (DP) tables are processed in bands of rows. This does not affect the result.
_MAX_TABLE_CELLS = 1 << 18

# A subtree's (name ID, body ID). The body consists of its tag and the shapes of its children.
_Shape = tuple[int, int]


def match_trees(left: Node, right: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Return the score and node pairs of the best simple tree matching (Yang, 1991), preserving parents and sibling order.

    Only nodes with the same tag can be paired. A pair scores 1, or 2 if the nodes also have the same name.
    """
    if left.tag != right.tag:
        return 0, []
    pairs = list(_TreeMatcher(left, right).pairs(left, right))
    return (
        sum(1 + (left_node.name == right_node.name) for left_node, right_node in pairs),
        pairs,
    )


class _TreeMatcher:
    """Aligns the sibling sequences of two trees. Scores are memoized across subtrees of the same shape."""

    def __init__(self, left: Node, right: Node):
        trees = [left], [right]
        for nodes in trees:
            for node in nodes:
                nodes.extend(node.children)
        shared_names = {node.name for node in trees[0]} & {
            node.name for node in trees[1]
        }
        name_ids = {name: name_id for name_id, name in enumerate(shared_names)}
        body_ids = {}
        self._shape: dict[Node, _Shape] = {}
        # Names missing from the other tree never match, so they can share one sentinel ID per tree.
        for sentinel_id, nodes in zip((-1, -2), trees):
            for node in reversed(nodes):
                body = node.tag, tuple(self._shape[child] for child in node.children)
                self._shape[node] = name_ids.get(
                    node.name, sentinel_id
                ), body_ids.setdefault(body, len(body_ids))
        self._bodies = list(body_ids)
        self._scores: dict[tuple[int, int], int] = {}

    def pairs(self, left: Node, right: Node) -> Iterator[tuple[Node, Node]]:
        """Yield the given pair, which must share a tag, followed by its best descendant pairs in document order."""
        stack = [(left, right)]
        while stack:
            yield (pair := stack.pop())
            left_shapes, right_shapes = (
                [self._shape[child] for child in node.children] for node in pair
            )
            # Pairing a common prefix of identical shapes is always optimal.
            prefix_len = sum(takewhile(bool, map(eq, left_shapes, right_shapes)))
            suffix_pairs = [
                (prefix_len + i, prefix_len + j)
                for i, j in self._align(
                    left_shapes[prefix_len:], right_shapes[prefix_len:]
                )
            ]
            index_pairs = [(idx, idx) for idx in range(prefix_len)] + suffix_pairs
            stack += [
                (pair[0].children[i], pair[1].children[j])
                for i, j in reversed(index_pairs)
            ]

    def _align(
        self, left_shapes: Sequence[_Shape], right_shapes: Sequence[_Shape]
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of the best alignment. Large DP tables are recomputed band by band from checkpoint rows."""
        if not (left_shapes and right_shapes):
            return
        band_height = max(
            math.isqrt(len(left_shapes)), _MAX_TABLE_CELLS // len(right_shapes)
        )
        band_starts = range(0, len(left_shapes), band_height)
        checkpoints = [np.zeros(len(right_shapes) + 1, np.int32)]
        j = 0
        for start in reversed(band_starts[1:]):
            *_, (_, checkpoint, _) = self._table(
                left_shapes[start : start + band_height], right_shapes, checkpoints[-1]
            )
            checkpoints.append(checkpoint)
        for start in band_starts:
            band = list(
                self._table(
                    left_shapes[start : start + band_height],
                    right_shapes,
                    checkpoints.pop(),
                )
            )
            for i, (match_scores, row, next_row) in enumerate(reversed(band), start):
                while row[j]:
                    if match_scores[j] and row[j] == next_row[j + 1] + match_scores[j]:
                        yield i, j
                        j += 1
                        break
                    if row[j] == next_row[j]:
                        break
                    j += 1

    def _table(
        self,
        left_shapes: Sequence[_Shape],
        right_shapes: Sequence[_Shape],
        next_row: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each left shape in reverse, yield its scores against the right shapes, its DP row and the next DP row.

        A cell holds the best total for the rest of both sequences. ``next_row`` is the row that follows ``left_shapes``.
        """
        distinct_bodies: dict[int, int] = {}
        names, body_idx = np.array(
            [
                (name, distinct_bodies.setdefault(body, len(distinct_bodies)))
                for name, body in right_shapes
            ]
        ).T
        for (name, body), run in groupby(reversed(left_shapes)):
            match_scores = np.array(
                [self._score(body, right_body) for right_body in distinct_bodies],
                np.int32,
            )[body_idx]
            match_scores += (match_scores > 0) & (names == name)
            for _ in run:
                row = next_row.copy()
                np.maximum(next_row[:-1], next_row[1:] + match_scores, out=row[:-1])
                np.maximum.accumulate(row[::-1], out=row[::-1])
                yield match_scores, row, next_row
                next_row = row

    def _score(self, left: int, right: int) -> int:
        """Return the best score for two bodies, excluding their own name bonus. Descendant pairs are scored first."""
        if not self._has_pairs_below(left, right):
            return int(self._bodies[left][0] == self._bodies[right][0])
        stack = [(left, right)]
        while (left, right) not in self._scores:
            if stack[-1] in self._scores:
                stack.pop()
                continue
            left_shapes, right_shapes = (self._bodies[body][1] for body in stack[-1])
            child_pairs = product(
                {body for _, body in left_shapes}, {body for _, body in right_shapes}
            )
            if unscored := [
                pair
                for pair in child_pairs
                if pair not in self._scores and self._has_pairs_below(*pair)
            ]:
                stack += unscored
            else:
                for _, row, _ in self._table(
                    left_shapes, right_shapes, np.zeros(len(right_shapes) + 1, np.int32)
                ):
                    self._scores[stack[-1]] = 1 + int(row[0])
        return self._scores[left, right]

    def _has_pairs_below(self, left: int, right: int) -> bool:
        (left_tag, left_shapes), (right_tag, right_shapes) = (
            self._bodies[left],
            self._bodies[right],
        )
        return left_tag == right_tag and bool(left_shapes and right_shapes)
