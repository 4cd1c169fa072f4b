"""Find shortest paths through a batch of small automata, breaking ties by the lexicographically smallest label sequence.

A node is a (position, state) pair. Dynamic programming finds the arcs that lie on shortest paths. Prefix doubling then
ranks each node by the smallest sequence of 1, 2, 4, ... labels along those arcs, without materializing any strings.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from demandcast.llm.kernels.arrays import lengths_to_offsets, ranges

STOP = -1


class Arcs(NamedTuple):
    """The arc types available at every position. A non-advancing arc stays at its position and must have a positive cost."""

    source: np.ndarray
    target: np.ndarray
    advances: np.ndarray


class Trellis(NamedTuple):
    """Groups of consecutive positions. No arc advances from a group's last position, where paths end in its ``exits``."""

    arcs: Arcs
    # Shape (positions, arcs). An infinite cost disables an arc. Labels are positive.
    cost: np.ndarray
    label: np.ndarray
    offsets: np.ndarray
    # Shape (groups, states).
    exits: np.ndarray


class PathRanking(NamedTuple):
    """The best path from each (position, state): its cost, its lexicographic rank by labels, and its first arc or ``STOP``."""

    cost: np.ndarray
    rank: np.ndarray
    arc: np.ndarray


def rank_paths(trellis: Trellis) -> PathRanking:
    """Find and rank the best path from every node. Ties on both cost and labels are broken by the lowest arc index."""
    arcs = trellis.arcs
    cost_to_go = _compute_costs_to_go(trellis)
    num_positions, num_states = cost_to_go.shape
    positions = np.arange(num_positions)[:, None]
    next_positions = np.minimum(positions + arcs.advances, num_positions - 1)
    cost_via_arc = trellis.cost + cost_to_go[next_positions, arcs.target]
    is_optimal = np.isfinite(cost_via_arc) & (
        cost_via_arc == cost_to_go[:, arcs.source]
    )

    # Arcs with equal labels advance equally, so a node's smallest labels lead to a set of states at a single position.
    rank = np.zeros((num_positions, num_states), np.int64)
    frontier_pos = np.repeat(positions, num_states, axis=1)
    frontier = np.tile(np.eye(num_states, dtype=bool), (num_positions, 1, 1))
    has_min_label = np.zeros_like(is_optimal)
    for state in range(num_states):
        out_arcs = np.flatnonzero(arcs.source == state)
        active = np.flatnonzero(is_optimal[:, out_arcs].any(axis=1))
        labels = np.where(
            is_optimal[:, out_arcs], trellis.label[:, out_arcs], np.iinfo(np.int64).max
        )[active]
        rank[active, state] = labels.min(axis=1)
        has_min_label[active[:, None], out_arcs] = tied = (
            labels == rank[active, state, None]
        )
        frontier_pos[active, state] += arcs.advances[out_arcs[labels.argmin(axis=1)]]
        frontier[active, state] = (
            tied @ np.eye(num_states, dtype=bool)[arcs.target[out_arcs]]
        )
    is_terminal = rank == 0
    rank = _rank_by_prefix_doubling(rank, frontier_pos, frontier, is_terminal)

    target_rank = np.where(
        has_min_label, rank[next_positions, arcs.target], np.iinfo(np.int64).max
    )
    arcs_by_state = [
        np.flatnonzero(arcs.source == state) for state in range(num_states)
    ]
    best_arc = np.column_stack(
        [
            out_arcs[target_rank[:, out_arcs].argmin(axis=1)]
            for out_arcs in arcs_by_state
        ]
    )
    return PathRanking(cost_to_go, rank, np.where(is_terminal, STOP, best_arc))


def follow(
    trellis: Trellis, ranking: PathRanking, entry_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and arcs of each group's best path from its entry state, concatenated in group order.

    Uses pointer jumping: once the first ``n`` nodes of a path are known, pointers that skip ``n`` arcs give the next ``n``.
    """
    arcs = trellis.arcs
    num_states = ranking.arc.shape[1]
    best_arc = ranking.arc.ravel()
    nodes = np.arange(len(best_arc))
    jump = np.where(
        best_arc == STOP,
        nodes,
        (nodes // num_states + arcs.advances[best_arc]) * num_states
        + arcs.target[best_arc],
    )
    path = trellis.offsets[:-1] * num_states + entry_states
    path = path[best_arc[path] != STOP]
    depth, stride = np.zeros(len(path), np.int64), 1
    while (active := best_arc[jump[path]] != STOP).any():
        path = np.append(path, jump[path[active]])
        depth = np.append(depth, depth[active] + stride)
        jump, stride = jump[jump], 2 * stride
    path = path[np.lexsort((depth, path // num_states))]
    return path // num_states, best_arc[path]


def compute_transitions(trellis: Trellis) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each group into one position of a coarser trellis, returning costs and labels for :func:`build_transition_arcs`.

    Each label is the rank of the best path between two states, so coarse paths sort like the paths they represent.
    """
    num_groups, num_states = trellis.exits.shape
    sizes = np.repeat(np.diff(trellis.offsets), num_states)
    rows = ranges(np.repeat(trellis.offsets[:-1], num_states), sizes)
    one_hot_exits = np.tile(np.eye(num_states, dtype=bool), (num_groups, 1))
    replicated = Trellis(
        trellis.arcs,
        trellis.cost[rows],
        trellis.label[rows],
        lengths_to_offsets(sizes),
        one_hot_exits,
    )
    ranking = rank_paths(replicated)
    starts = replicated.offsets[:-1]
    return (
        ranking.cost[starts].reshape(num_groups, -1),
        ranking.rank[starts].reshape(num_groups, -1) + 1,
    )


def build_transition_arcs(num_states: int) -> Arcs:
    """Build an advancing arc for every ordered pair of states."""
    target, source = np.divmod(np.arange(num_states * num_states), num_states)
    return Arcs(source, target, np.ones(num_states * num_states, np.int64))


def _compute_costs_to_go(trellis: Trellis) -> np.ndarray:
    """Compute the minimum cost from each node to an exit, iterating backward through all groups in lockstep."""
    arcs = trellis.arcs
    sizes = np.diff(trellis.offsets)
    num_states = trellis.exits.shape[1]
    cost_to_go = np.full((len(trellis.cost), num_states), np.inf)
    ends = trellis.offsets[1:] - 1
    cost_to_go[ends] = np.where(trellis.exits, 0.0, np.inf)
    # Additive mask that keeps each arc's cost finite only in the row of its source state.
    source_mask = np.where(arcs.source == np.arange(num_states)[:, None], 0.0, np.inf)
    for step in range(sizes.max(initial=0)):
        positions = ends[sizes > step] - step
        next_positions = positions[:, None] + arcs.advances * (step > 0)
        cost = trellis.cost[positions]
        while True:
            candidate_costs = (
                (cost + cost_to_go[next_positions, arcs.target])[:, None, :]
                + source_mask
            ).min(axis=2)
            if not (candidate_costs < cost_to_go[positions]).any():
                break
            cost_to_go[positions] = np.minimum(cost_to_go[positions], candidate_costs)
    return cost_to_go


def _rank_by_prefix_doubling(
    rank: np.ndarray,
    frontier_pos: np.ndarray,
    frontier: np.ndarray,
    is_terminal: np.ndarray,
) -> np.ndarray:
    """Refine first-label ranks into ranks by full label sequence. A path that has ended sorts before any that continues."""
    rank = np.unique(rank, return_inverse=True)[1].reshape(rank.shape)
    while (frontier & ~is_terminal[frontier_pos]).any():
        frontier_ranks = np.where(frontier, rank[frontier_pos], rank.size)
        suffix_rank = frontier_ranks.min(axis=2)
        frontier = (
            (frontier_ranks == suffix_rank[:, :, None])[:, :, :, None]
            & frontier[frontier_pos]
        ).any(axis=2)
        frontier_pos = frontier_pos[frontier_pos, frontier_ranks.argmin(axis=2)]
        rank = np.unique(rank * rank.size + suffix_rank, return_inverse=True)[
            1
        ].reshape(rank.shape)
    return rank
