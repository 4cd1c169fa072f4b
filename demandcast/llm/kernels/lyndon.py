"""Find runs (maximal repetitions) in a batch of symbol sequences using Lyndon arrays.

Every run has a period that is the longest Lyndon word at its position under one of two opposite symbol orderings
(Bannai et al., 2017). The first phase of Baier's suffix sorting algorithm (2016) finds these words without sorting suffixes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from demandcast.llm.kernels.arrays import lengths_to_offsets, ranges, positions_to_rows

_MIN_LOOKAHEAD = 4
# Up to this many symbols, both orderings are grouped in one pass. Larger inputs use one pass per ordering to save memory.
_SYMBOLS_IN_BOTH_ORDERS = 1 << 20
_ROOTS_AT_ONCE = 1 << 16


class PeriodicRuns(NamedTuple):
    """Maximal repetitions and their smallest periods, sorted by start and then period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_repeats: int, min_length: int
) -> PeriodicRuns:
    """Find runs of at least ``min_repeats`` periods and ``min_length`` symbols in the sequences delimited by ``offsets``.

    ``min_repeats`` must be at least 3, so that each run contains two consecutive copies of its Lyndon root. Only the
    first of the consecutive copies is extended, which bounds the total number of comparisons by ``n log n``.
    """
    orderings = np.stack([symbols, symbols.max(initial=0) - symbols])
    batches = np.split(orderings, 1 if len(symbols) <= _SYMBOLS_IN_BOTH_ORDERS else 2)
    first_roots = np.hstack([_find_lyndon_roots(batch, offsets) for batch in batches])
    runs = []
    for roots, period in np.array_split(
        first_roots, first_roots.shape[1] // _ROOTS_AT_ONCE + 1, axis=1
    ):
        row = positions_to_rows(offsets, roots)
        reversed_roots = len(symbols) - roots
        right = longest_common_extension(
            symbols, roots, roots + period, offsets[row + 1] - roots - period
        )
        left = longest_common_extension(
            symbols[::-1], reversed_roots, reversed_roots - period, roots - offsets[row]
        )
        length = left + period + right
        long_enough = length >= np.maximum(min_length, min_repeats * period)
        runs.append(np.column_stack([roots - left, period, length])[long_enough])
    # Deduplicate: a run that reaches the end of its sequence is found under both orderings.
    start, period, length = np.unique(np.vstack(runs), axis=0).T
    return PeriodicRuns(start, length, period)


def _find_lyndon_roots(orderings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the position and length of the first copy of each consecutively repeated Lyndon word, for all ``orderings``."""
    num_orderings, num_symbols = orderings.shape
    lengths, groups = compute_lyndon_groups(
        orderings.ravel(), lengths_to_offsets(np.tile(np.diff(offsets), num_orderings))
    )
    next_positions = np.arange(orderings.size, dtype=np.int32) + lengths
    is_first = groups == np.append(groups, np.int32(-1))[next_positions]
    is_first[next_positions[is_first]] = False
    return np.stack([np.flatnonzero(is_first) % max(num_symbols, 1), lengths[is_first]])


def longest_common_extension(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the match length for each pair of positions, capped at ``limit``. The comparison window doubles each pass."""
    matched, width = np.zeros(len(left), np.int64), 1
    active = np.flatnonzero(limit > 0)
    while len(active):
        sizes = np.minimum(limit[active] - matched[active], width)
        steps = ranges(matched[active], sizes)
        pair_idx = np.repeat(active, sizes)
        ends = matched[active] + sizes
        mismatch = symbols[left[pair_idx] + steps] != symbols[right[pair_idx] + steps]
        matched[active] = np.minimum.reduceat(
            np.where(mismatch, steps, np.repeat(ends, sizes)),
            lengths_to_offsets(sizes)[:-1],
        )
        active = active[(matched[active] == ends) & (ends < limit[active])]
        width = 2 * width
    return matched


def compute_lyndon_groups(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word at each position, and a group ID shared by equal words in a sequence."""
    grouping = _LyndonGrouping(symbols, offsets)
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    high = offsets[1:][non_empty]
    lookahead = np.full(len(high), _MIN_LOOKAHEAD)
    while len(high):
        low = grouping.lowest_independent(np.maximum(high - lookahead, starts), high)
        num_links = grouping.chain_links(low, high, np.minimum(low - starts, lookahead))
        if (chained := num_links > 1).any():
            low[chained] = grouping.finish_chains(
                low[chained], high[chained], num_links[chained]
            )
        if not chained.all():
            grouping.finish(
                grouping.order[ranges(low, np.where(chained, 0, high - low))]
            )
        active = low > starts
        starts, high, lookahead = (
            starts[active],
            low[active],
            (lookahead // 2 + high - low + _MIN_LOOKAHEAD)[active],
        )
    return grouping.length[:-1], grouping.group[:-1]


class _LyndonGrouping:
    """Groups positions by context: the longest Lyndon word found so far at each position.

    A group occupies consecutive slots of ``order``, uses its first slot as its ID, and sorts after all groups in its
    sequence that have a smaller context. Contexts start as single symbols. Those in the highest unfinished group are
    final, so they are appended to the preceding contexts, whose positions then move up into new groups.

    A sentinel position, in a group lower than all others, precedes every sequence.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        num_symbols = len(symbols)
        sizes = np.diff(offsets)
        keys = np.repeat(np.arange(len(sizes)) << 32, sizes) + symbols
        self.order = np.argsort(keys).astype(np.int32)
        group_offsets = _run_offsets(keys[self.order])
        self.slot = np.empty(num_symbols, np.int32)
        self.group = np.full(num_symbols + 1, -1, np.int32)
        self.slot[self.order] = np.arange(num_symbols)
        self.group[self.order] = np.repeat(group_offsets[:-1], np.diff(group_offsets))
        self.size = np.zeros(num_symbols + 1, np.int32)
        self.size[group_offsets[:-1]] = np.diff(group_offsets)
        self.length = np.ones(num_symbols + 1, np.int32)
        # Predecessor of each unfinished position: the unfinished position whose context ends immediately before it.
        self.before = np.arange(-1, num_symbols, dtype=np.int32)
        self.before[offsets] = -1

    def lowest_independent(self, reach: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each sequence's lowest slot, aiming for ``reach``, whose groups up to ``high`` can be finished as one batch.

        Groups are independent if none of their contexts are adjacent. The highest group on its own always qualifies.
        """
        highest_group = self.group[self.order[high - 1]]
        reach_group = self.group[self.order[reach]]
        low = np.minimum(
            highest_group,
            np.where(reach_group == reach, reach, reach_group + self.size[reach_group]),
        )
        positions = self.order[ranges(low, high - low)]
        groups = self.group[positions]
        prev_groups = self.group[self.before[positions]]
        conflicts = np.where(groups == prev_groups, -1, np.minimum(groups, prev_groups))
        blocked_group = np.maximum.reduceat(
            conflicts, lengths_to_offsets(high - low)[:-1]
        )
        return np.maximum(low, blocked_group + self.size[blocked_group])

    def finish(self, places: np.ndarray) -> None:
        """Append the contexts at ``places`` to their predecessors. Consecutive equal contexts are appended in one step."""
        places = np.sort(places)
        predecessors = self.before[places]
        run_starts = np.flatnonzero(np.append(True, predecessors[1:] != places[:-1]))
        parents = predecessors[run_starts]
        children = places[run_starts]
        added_length = np.diff(run_starts, append=len(places)) * self.length[children]
        self._link(parents, children + added_length)
        has_parent = parents >= 0
        if has_parent.any():
            parents = parents[has_parent]
            children = children[has_parent]
            added_length = added_length[has_parent]
            self.length[parents] += added_length
            # A repeat count never exceeds its group's size, so this sum sorts by group and then by repeat count.
            self._raise(
                parents,
                self.group[children] + added_length // self.length[children] - 1,
            )

    def chain_links(
        self, low: np.ndarray, high: np.ndarray, max_positions: np.ndarray
    ) -> np.ndarray:
        """Count, per sequence, the consecutive contexts of the next lower group that precede every context from ``low`` up."""
        lower_group = self.group[self.order[low - 1]]
        num_slots = high - low
        num_links = np.minimum(self.size[lower_group], max_positions) // num_slots
        num_links[self.group[self.before[self.order[low]]] != lower_group] = 0
        if len(candidates := np.flatnonzero(num_links > 1)):
            row, link, _, positions = self._chains(
                low[candidates], high[candidates], num_links[candidates]
            )
            in_group = (
                self.group[np.maximum(positions, -1)] == lower_group[candidates][row]
            )
            num_links[candidates] = np.minimum.reduceat(
                np.where(in_group, num_links[candidates][row], link - 1),
                _run_offsets(row)[:-1],
            )
        return num_links

    def finish_chains(
        self, low: np.ndarray, high: np.ndarray, num_links: np.ndarray
    ) -> np.ndarray:
        """Finish a long run's chains in bulk instead of one :meth:`finish` per link, and return the new upper bounds."""
        row, link, ends, positions = self._chains(low, high, num_links)
        successors = ends + self.length[ends]
        is_first = link == num_links[row]
        self.length[positions] = successors - positions
        self._link(positions[is_first], successors[is_first])
        self._raise(positions, self.group[ends] - link * (high - low)[row])
        return low - (num_links - 1) * (high - low)

    def _chains(
        self, low: np.ndarray, high: np.ndarray, num_links: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each chain link's sequence index, distance in links from the chain end, chain end and position."""
        num_slots = high - low
        row = np.repeat(np.arange(len(low)), num_links * num_slots)
        link_idx, chain_idx = np.divmod(
            ranges(np.zeros_like(low), num_links * num_slots), num_slots[row]
        )
        ends = self.order[low[row] + chain_idx]
        return (
            row,
            link_idx + 1,
            ends,
            ends - (link_idx + 1) * self.length[self.order[low - 1]][row],
        )

    def _link(self, places: np.ndarray, successors: np.ndarray) -> None:
        self.before[successors] = np.where(self.before[successors] < 0, -1, places)

    def _raise(self, places: np.ndarray, subkeys: np.ndarray) -> None:
        """Move ``places`` to the highest slots of their groups, forming one new group per subkey in ascending order."""
        keys = (self.group[places].astype(np.int64) << 32) + subkeys
        sort_idx = np.argsort(keys)
        places, keys = places[sort_idx], keys[sort_idx]
        old_offsets = _run_offsets(keys >> 32)
        new_offsets = _run_offsets(keys)
        groups = keys[old_offsets[:-1]] >> 32
        num_moved = np.diff(old_offsets)
        self.size[groups] -= num_moved
        group_ends = groups + self.size[groups]
        slots = ranges(group_ends, num_moved)
        boundary = np.repeat(group_ends, num_moved)

        # Positions that stay in their group but occupy a target slot are swapped into the vacated slots.
        vacated = self.slot[places]
        self.order[vacated] = -1
        displaced = self.order[slots]
        displaced = displaced[displaced >= 0]
        vacated = vacated[vacated < boundary]
        self.order[vacated], self.slot[displaced] = displaced, vacated
        self.order[slots], self.slot[places] = places, slots
        self.group[places] = np.repeat(slots[new_offsets[:-1]], np.diff(new_offsets))
        self.size[slots[new_offsets[:-1]]] = np.diff(new_offsets)


def _run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total number of keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)
