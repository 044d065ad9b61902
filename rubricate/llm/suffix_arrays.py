"""Suffix array construction for bounded-size shards within a Spark task."""

import numpy as np

from rubricate.llm.arrays import changes, ranges, runs


def sort_by_lyndon_groups(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the suffix arrays of the byte strings concatenated in ``data``, as offsets into it.

    Implements the non-recursive grouping algorithm of Baier (2016). The first phase processes
    suffix groups in descending order and refines the lower ones using previous-smaller pointers,
    until the suffixes in each group share the same longest Lyndon prefix. The second phase runs in
    ascending order and sorts each group by the suffixes that follow that prefix.

    All strings are processed in lockstep, one group each per step, so NumPy operates on long arrays
    even though most groups are tiny. The number of steps depends on the longest string.
    """
    string_idx = np.arange(len(sizes)).repeat(sizes + 1)
    # End each string with a sentinel below all bytes, which also left-bounds the next string.
    symbols = np.insert(data.astype(np.int64) + 1, sizes.cumsum(), 0)
    groups = _LyndonGroups(string_idx * 257 + symbols)
    max_rank = (sizes + 1).cumsum() - 1
    min_rank = max_rank - sizes
    rank = np.empty(len(symbols), np.int64)
    rank[max_rank] = min_rank

    steps = []
    while (is_active := max_rank > min_rank).any():
        max_rank = max_rank[is_active]
        min_rank = min_rank[is_active]
        current_groups = groups.ending_at[max_rank]
        steps.append(groups.finish(current_groups))
        max_rank = current_groups - 1

    for members, repeats, next_suffix in reversed(steps):
        # Each member is its group's prefix ``repeats`` times, then a suffix from a lower group.
        group = groups.group[members]
        order = np.argsort((group + repeats) * len(rank) + rank[next_suffix])
        starts, counts = runs(changes(group))
        rank[members[order]] = ranges(group[starts], counts)

    suffixes = np.empty_like(rank)
    suffixes[rank] = np.arange(len(rank))
    return (suffixes - string_idx)[symbols[suffixes] > 0]


class _LyndonGroups:
    """Suffixes grouped by a shared Lyndon prefix. A group's id is its lowest rank.

    The prefixes of the unprocessed suffixes partition the text, and ``before`` and ``after`` form a
    doubly linked list of those suffixes in text order. A group's slice of ``listed`` may contain
    stale entries for members that have moved to another group.
    """

    def __init__(self, first_symbols: np.ndarray):
        count = len(first_symbols)
        self.before = np.arange(-1, count - 1) % count
        self.after = np.arange(1, count + 1)
        self.group, self.size, self.ending_at, self.list_start, self.list_size = (
            np.empty((5, count), np.int64)
        )
        self.listed = np.empty(2 * count, np.int64)
        self.list_end = 0
        order = np.argsort(first_symbols, kind="stable")
        starts, sizes = runs(changes(first_symbols[order]))
        self._create(starts, order, starts, sizes)

    def finish(
        self, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Finalize each string's highest remaining group, appending its prefix to preceding ones.

        Returns the members, the number of consecutive repeats of the prefix starting at each, and
        the suffix that follows those repeats.
        """
        list_sizes = self.list_size[group_ids]
        members = self.listed[ranges(self.list_start[group_ids], list_sizes)]
        members = members[self.group[members] == group_ids.repeat(list_sizes)]
        previous = self.before[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = previous[1:] != members[:-1]
        starts, lengths = runs(is_run_start)
        ends = starts + lengths
        previous_smaller = previous[starts]
        next_smaller = self.after[members[ends - 1]]
        self.after[previous_smaller], self.before[next_smaller] = (
            next_smaller,
            previous_smaller,
        )
        self._promote(previous_smaller, lengths)
        return (
            members,
            ends.repeat(lengths) - np.arange(len(members)),
            next_smaller.repeat(lengths),
        )

    def _promote(self, suffixes: np.ndarray, n_appended: np.ndarray) -> None:
        """Move suffixes into new groups at the top of their old ones, ordered by ``n_appended``."""
        old_ids = self.group[suffixes]
        sort_key = old_ids * len(self.group) + n_appended
        order = sort_key.argsort(kind="stable")
        old_ids = old_ids[order]
        starts, n_moved = runs(changes(old_ids))
        old_ids = old_ids[starts]
        n_remaining = self.size[old_ids] - n_moved
        self.size[old_ids] = n_remaining
        self.ending_at[old_ids + np.maximum(n_remaining - 1, 0)] = old_ids
        new_starts, new_sizes = runs(changes(sort_key[order]))
        new_ids = ranges(old_ids + n_remaining, n_moved)[new_starts]
        self._create(new_ids, suffixes[order], new_starts, new_sizes)

    def _create(
        self,
        group_ids: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.group[members] = group_ids.repeat(sizes)
        self.size[group_ids] = self.list_size[group_ids] = sizes
        self.ending_at[group_ids + sizes - 1] = group_ids
        self.list_start[group_ids] = self.list_end + starts
        self.listed[self.list_end : self.list_end + len(members)] = members
        self.list_end += len(members)


def sort_to_depth(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a token stream by their first ``depth`` tokens, using prefix doubling.

    Returns the suffix array and a mask of the entries whose common prefix with the previous entry
    is shorter than ``depth``. Unlike Lyndon grouping, this is suited to a single long stream.
    """
    order = np.argsort(tokens)
    is_group_start = changes(tokens[order])
    rank = np.zeros(len(tokens) + depth, np.int64)
    sorted_depth = 1
    while sorted_depth < depth:
        rank[order] = is_group_start.cumsum()
        step = min(sorted_depth, depth - sorted_depth)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        suffixes = order[tied]
        sort_key = rank[suffixes] * len(rank) + rank[suffixes + step]
        key_order = np.argsort(sort_key)
        order[tied], is_group_start[tied] = suffixes[key_order], changes(
            sort_key[key_order]
        )
        sorted_depth += step
    return order, is_group_start
