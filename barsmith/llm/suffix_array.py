"""Non-recursive suffix array construction by grouping (GSACA; Baier, "Linear-time suffix sorting", 2016).

Phase 1 sorts suffixes into groups with the same Lyndon prefix. It processes the groups in descending order and
appends each group's prefix to the prefixes of its members' previous smaller suffixes. Phase 2 scans the array in
ascending order and emits each group's members by following the same pointers.

Both phases are sequential within a text, so the work is vectorised across many small texts: each NumPy operation
advances all of them by one group or one suffix.
"""

import numpy as np

from barsmith.llm.arrays import concat_ranges, find_runs

TERMINATOR = 0


def build_suffix_arrays(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts `symbols[offsets[t]:offsets[t + 1]]`, as `symbols` indices.

    A text is one or more strings of positive symbols, each followed by `TERMINATOR`. Equal suffixes are ordered
    with the earlier string first.
    """
    groups = _SuffixGroups(symbols, offsets)
    is_end = symbols == TERMINATOR
    previous_smaller = _group_by_lyndon_prefix(groups, is_end, offsets)
    return _emit_in_order(groups, previous_smaller, is_end, offsets)


class _SuffixGroups:
    """An ordered partition of the suffixes, initially grouped by first symbol.

    Each group is a range of slots in `order`, identified by its first slot.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        keys = (
            np.repeat(
                np.arange(len(offsets) - 1) * (int(symbols.max()) + 1), np.diff(offsets)
            )
            + symbols
        )
        positions = np.arange(len(symbols))
        keys, self.order = np.divmod(
            np.sort(keys * len(symbols) + positions), len(symbols)
        )
        run_starts, run_lengths = find_runs(keys)
        self.slot, self.group, self.size = np.zeros((3, len(symbols)), np.intp)
        self.slot[self.order] = positions
        self.group[self.order] = np.repeat(run_starts, run_lengths)
        self.size[run_starts] = run_lengths

    def promote(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Move suffixes into new groups directly after their current ones, one per level in ascending level order."""
        sort_order = np.argsort(
            self.group[suffixes] * len(self.order) + levels, kind="stable"
        )
        suffixes = suffixes[sort_order]
        levels = levels[sort_order]
        old_groups = self.group[suffixes]
        run_starts, move_counts = find_runs(old_groups)
        self.size[old_groups[run_starts]] -= move_counts
        group_ends = old_groups + self.size[old_groups]
        sources = self.slot[suffixes]
        targets = concat_ranges(group_ends[run_starts], move_counts)

        self.slot[suffixes] = -1
        target_suffixes = self.order[targets]
        displaced = target_suffixes[self.slot[target_suffixes] >= 0]
        free_slots = sources[sources < group_ends]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[suffixes] = suffixes, targets

        run_starts, run_lengths = find_runs(old_groups, levels)
        self.group[suffixes] = np.repeat(targets[run_starts], run_lengths)
        self.size[targets[run_starts]] = run_lengths


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, is_end: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Phase 1: group suffixes by Lyndon prefix and return each suffix's previous smaller suffix."""
    group_ids = groups.group
    previous_smaller = np.full(len(is_end), -1)
    # Doubly linked list of the unprocessed suffixes, in text order.
    left = np.arange(len(is_end)) - 1
    right = np.arange(len(is_end)) + 1
    stops = offsets[1:]
    lower_bounds = offsets[:-1] + groups.size[offsets[:-1]]
    while (is_active := stops > lower_bounds).any():
        stops = stops[is_active]
        lower_bounds = lower_bounds[is_active]
        starts = group_ids[groups.order[stops - 1]]
        members = groups.order[concat_ranges(starts, stops - starts)]
        member_groups = np.repeat(starts, stops - starts)
        stops = starts

        # Members that are consecutive in the text share a parent, whose prefix is extended once per member.
        parents = left[members]
        first_child_idx = np.flatnonzero(group_ids[parents] != member_groups)
        members = members[first_child_idx]
        parents = parents[first_child_idx]
        member_groups = member_groups[first_child_idx]
        previous_smaller[members] = parents
        successors = right[members]
        child_counts = np.ones(len(members), np.intp)
        pending_idx = np.flatnonzero(group_ids[successors] == member_groups)
        while len(pending_idx):
            previous_smaller[successors[pending_idx]] = parents[pending_idx]
            child_counts[pending_idx] += 1
            successors[pending_idx] = right[successors[pending_idx]]
            pending_idx = pending_idx[
                group_ids[successors[pending_idx]] == member_groups[pending_idx]
            ]
        right[parents], left[successors] = successors, parents

        promote_idx = np.flatnonzero(~is_end[parents])
        groups.promote(parents[promote_idx], child_counts[promote_idx])
    return previous_smaller


def _emit_in_order(
    groups: _SuffixGroups,
    previous_smaller: np.ndarray,
    is_end: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Phase 2: place each suffix in its group's next free slot when the suffix after its Lyndon prefix is scanned."""
    order = groups.order
    next_free = np.arange(len(is_end))
    is_placed = is_end.copy()
    cursors, last_slots = offsets[:-1] - 1, offsets[1:] - 1
    suffixes = last_slots
    while len(cursors):
        should_advance = is_placed[suffixes]
        cursors = cursors + should_advance
        if (cursors > last_slots).any():
            cursors, last_slots, suffixes, should_advance = (
                array[cursors <= last_slots]
                for array in (cursors, last_slots, suffixes, should_advance)
            )
        suffixes = np.where(should_advance, order[cursors] - 1, suffixes)
        pending_idx = np.flatnonzero(~is_placed[suffixes])
        emitted = suffixes[pending_idx]
        group_ids = groups.group[emitted]
        slots = next_free[group_ids]
        order[slots], next_free[group_ids], is_placed[emitted] = (
            emitted,
            slots + 1,
            True,
        )
        suffixes[pending_idx] = previous_smaller[emitted]
    return order
