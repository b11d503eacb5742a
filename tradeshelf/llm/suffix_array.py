"""Non-recursive, linear-time suffix array construction (Baier, "Linear-time suffix sorting", CPM 2016).

The first phase groups suffixes by their longest Lyndon prefix, processing the groups in descending order. The second
phase induces the order within each group from the order of the smaller suffixes that follow those prefixes.
"""

import numpy as np

from tradeshelf.llm.arrays import find_segment_bounds


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``symbols`` must be non-negative integers."""
    group_ids, previous_smaller = _group_by_lyndon_prefix(
        np.append(symbols.astype(np.int64), -1)
    )
    return np.array(_order_within_groups(group_ids, previous_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id (the group's first rank) and the position of its previous smaller suffix.

    The last symbol is a unique minimum sentinel, so index -1 (no previous smaller suffix) maps to the lowest group.
    """
    length = len(symbols)
    sorted_positions = np.argsort(symbols, kind="stable")
    bounds = find_segment_bounds(symbols[sorted_positions])
    first_ranks = np.empty(length, np.int64)
    first_ranks[sorted_positions] = np.repeat(bounds[:-1], np.diff(bounds))
    group_ids = first_ranks.tolist()
    previous_smaller = [-1] * length
    # Member lists are in text order and may contain stale entries; group sizes are always up to date.
    group_members: list[list[int] | None] = [None] * length
    group_sizes = [0] * length
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        group_members[start], group_sizes[start] = (
            sorted_positions[start:end].tolist(),
            end - start,
        )

    for rank in range(length - 1, 0, -1):
        members = group_members.pop()
        if members is None:
            continue
        child_counts: dict[int, int] = {}
        for suffix in members:
            if group_ids[suffix] == rank:
                parent = suffix - 1
                while group_ids[parent] >= rank:
                    parent = previous_smaller[parent]
                previous_smaller[suffix] = parent
                child_counts[parent] = child_counts.get(parent, 0) + 1
        child_counts.pop(-1, None)
        # A parent's prefix is extended by this group's prefix once per child. That moves the parent into a new
        # subgroup at the top of its current group, and parents with more children rank higher.
        subgroups: dict[int, list[int]] = {}
        for parent, child_count in child_counts.items():
            subgroups.setdefault(child_count * length + group_ids[parent], []).append(
                parent
            )
        for key in sorted(subgroups, reverse=True) if len(subgroups) > 1 else subgroups:
            parents, old_group = subgroups[key], key % length
            group_sizes[old_group] -= len(parents)
            new_group = old_group + group_sizes[old_group]
            group_members[new_group], group_sizes[new_group] = parents, len(parents)
            for parent in parents:
                group_ids[parent] = new_group
    return group_ids, previous_smaller


def _order_within_groups(
    group_ids: list[int], previous_smaller: list[int]
) -> list[int]:
    """Scan the suffixes in ascending order, using each to rank the suffixes whose Lyndon prefix ends just before it."""
    length = len(group_ids)
    order = [length - 1] * length
    next_rank = list(range(length))
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while group_id := group_ids[suffix]:
            order[next_rank[group_id]] = suffix
            next_rank[group_id] += 1
            group_ids[suffix] = 0
            suffix = previous_smaller[suffix]
    return order
