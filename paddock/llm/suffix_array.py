"""Suffix arrays of many short strings at once, by grouping suffixes that start with the same Lyndon word.

A suffix's longest prefix that is a Lyndon word ends where the next smaller suffix begins. Groups of
suffixes with the same such prefix are found from the largest prefix to the smallest: each suffix of a
finished group extends the prefix of the nearest smaller suffix before it. The groups then stand in
their final order, and one pass from the smallest suffix on puts the members of each group in order,
since every suffix comes after the smaller one that follows its prefix. Nothing is renamed or sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> list[int]:
    """The start of every suffix in ascending order.

    text: symbols above 0; a 0 stands before each string and after the last one. Suffixes end at
    the next 0; equal ones come in any order.
    """
    n = len(text)
    by_symbol = np.argsort(text, kind="stable")
    firsts = np.flatnonzero(np.diff(text[by_symbol], prepend=-1))
    members = np.diff(np.append(firsts, n))
    groups, places, sizes = np.empty(n, np.int64), np.empty(n, np.int64), np.zeros(n, np.int64)
    groups[by_symbol], places[by_symbol], sizes[firsts] = np.repeat(firsts, members), np.arange(n), members
    # order[place[i]] == i; group[i] is the first place of suffix i's group, for which size and length (of the prefix) hold.
    order, group, place, size, length = by_symbol.tolist(), groups.tolist(), places.tolist(), sizes.tolist(), [1] * n
    smaller = _group(order, group, place, size, length, ends=int(members[0]))
    return _emit(order, group, length, smaller)


def _group(order: list[int], group: list[int], place: list[int], size: list[int], length: list[int], ends: int) -> list[int]:
    """Split the groups by their Lyndon prefixes; returns for each suffix the nearest smaller one before it."""
    n = len(order)
    smaller, done = list(range(-1, n - 1)), bytearray(n)

    def split(prefixed: list[int], old: int, more: int) -> None:
        """Move suffixes of the group `old`, whose prefix grows by `more`, to a group right after the others."""
        left = size[old] - len(prefixed)
        if not left:
            length[old] += more
            return
        new = old + left
        for at, i in enumerate(prefixed, new):
            there, other = place[i], order[at]
            order[there], place[other], order[at], place[i] = other, there, i, at
        for i in prefixed:
            group[i] = new
        size[old], size[new], length[new] = left, len(prefixed), length[old] + more

    top = n
    while top > ends:  # the lowest group holds the ends of the strings
        now = group[order[top - 1]]
        own = length[now]
        if now == top - 1:
            i = order[now]
            done[i] = 1
            before = smaller[i]
            while done[before]:
                before = smaller[before]
            smaller[i] = before
            if group[before]:
                split([before], group[before], own)
        else:
            finished = order[now:top]
            for i in finished:
                done[i] = 1
            times: dict[int, int] = {}  # how often the prefix follows each smaller suffix's own
            for i in finished:
                before = smaller[i]
                while done[before]:
                    before = smaller[before]
                smaller[i] = before
                times[before] = times.get(before, 0) + 1
            extended: dict[tuple[int, int], list[int]] = {}
            for before, n_times in times.items():
                if group[before]:
                    extended.setdefault((-n_times, group[before]), []).append(before)
            for (n_times, old), prefixed in sorted(extended.items()) if len(extended) > 1 else extended.items():
                split(prefixed, old, -n_times * own)
        top = now
    return smaller


def _emit(order: list[int], group: list[int], length: list[int], smaller: list[int]) -> list[int]:
    """Order each group by the suffixes that follow its prefix."""
    free = list(range(len(order)))
    for i in order:  # grows into its final order ahead of this loop
        before = i - 1
        while before >= 0:
            own = group[before]
            if not own or before + length[own] != i:
                break
            order[free[own]] = before
            free[own] += 1
            before = smaller[before]
    return order
