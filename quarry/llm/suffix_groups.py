"""Suffix sorting in linear time by grouping suffixes after their longest Lyndon prefix.

A suffix's Lyndon prefix runs up to the next smaller suffix. Groups start as the suffixes of
one symbol and are taken in descending order. By then a group is final, and each member's word
is added to the prefix of the suffix that its previous-smaller pointer names, which moves that
suffix to a new group just above its old one. A second sweep emits the order: a suffix comes
after the others of its group whose next smaller suffix was emitted earlier. Ranks are never
renamed, and no recursion is needed.
"""

from __future__ import annotations

import numpy as np


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """Previous smaller suffix, Lyndon prefix length and group of every position, and the groups in ascending order.

    Positions with symbol 0 are separators: they are smaller than everything and stay in group 0.
    """
    n = len(symbols)
    values, first = np.unique(symbols, return_inverse=True)
    group = first.tolist()
    by_group = np.argsort(first, kind="stable")
    members = [part.tolist() for part in np.split(by_group, np.cumsum(np.bincount(first))[:-1])]
    alive = [len(m) for m in members]
    lower = list(range(-1, len(values) - 1))
    upper = [*range(1, len(values)), -1]
    previous = list(range(-1, n - 1))
    length = [1] * n
    final = [False] * n
    current = len(values) - 1
    while current > 0:
        if alive[current]:
            own = [i for i in members[current] if group[i] == current]
            members[current] = ()
            for i in own:
                final[i] = True
            word = length[own[0]]
            copies: dict[int, int] = {}
            own.sort()
            for i in own:
                parent = previous[i]
                while final[parent]:
                    parent = previous[parent]
                previous[i] = parent
                if group[parent]:
                    copies[parent] = copies.get(parent, 0) + 1
            if len(copies) > 1 and max(copies.values()) > 1:
                copies = dict(sorted(copies.items(), key=lambda item: item[1]))
            above: dict[int, tuple[int, int]] = {}
            for parent, count in copies.items():
                old = group[parent]
                length[parent] += word * count
                place = above.get(old)
                if place is None and alive[old] == 1:
                    continue  # the only one left of its group keeps the group's place
                if place is None or place[0] != count:
                    below = old if place is None else place[1]
                    new = len(members)
                    members.append([])
                    alive.append(0)
                    over = upper[below]
                    lower.append(below)
                    upper.append(over)
                    upper[below] = new
                    if over >= 0:
                        lower[over] = new
                    above[old] = place = (count, new)
                group[parent] = place[1]
                members[place[1]].append(parent)
                alive[place[1]] += 1
                alive[old] -= 1
        current = lower[current]
    ascending, current = [], 0
    while current >= 0:
        ascending.append(current)
        current = upper[current]
    return previous, length, group, ascending


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` in the order of their suffixes.

    ``symbols`` are non-negative integers and start with a 0. Each 0 ends the text before it:
    it is smaller than all other symbols, and suffixes that agree up to a 0 come in no fixed order.
    """
    previous, length, group, ascending = _lyndon_groups(symbols)
    sizes = np.bincount(group, minlength=len(ascending))[ascending]
    starts = np.zeros(len(ascending), np.int64)
    starts[ascending] = np.cumsum(sizes) - sizes
    free = starts.tolist()
    order = [0] * len(symbols)
    separators = np.flatnonzero(symbols == 0)
    order[:len(separators)] = separators.tolist()

    def place(end: int) -> None:
        """Put the suffixes whose Lyndon prefix ends at ``end`` next in their groups."""
        i = end - 1
        while i >= 0 and group[i] and i + length[i] == end:
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = previous[i]

    place(len(symbols))
    for rank in range(len(symbols)):
        place(order[rank])
    return np.array(order, np.int64)
