"""Suffix arrays in linear time by grouping, without recursion or renaming."""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of all suffixes of a sequence in lexicographic order; the end sorts before every symbol.

    First, suffixes are grouped by the Lyndon word that they begin with.  Groups are
    taken from the highest down.  Each suffix of the group extends the word of the
    closest earlier suffix in a lower group, its previous smaller one, which moves up
    within its own group.  Then the suffixes are emitted in order: each one brings the
    suffixes whose word ends where it starts to the front of their groups.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, size, length = [0] * n, [0] * n, [0] * n, [1] * n
    first = 0
    for i, s in enumerate(order):
        if i and symbols[s] != symbols[order[i - 1]]:
            first = i
        place[s], group[s] = i, first
        size[first] += 1

    smaller = [-1] * n
    top = n
    while top:
        own = group[order[top - 1]]
        extended: dict[int, int] = {}
        members = sorted(order[own:top])
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= own:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        word = length[members[0]]
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in extended.items():
            moved.setdefault((group[p], times), []).append(p)
        for old, times in sorted(moved, reverse=True):  # the more repeats follow, the higher the suffix
            rising = moved[old, times]
            end = old + size[old]
            new = end - len(rising)
            for p in rising:
                end -= 1
                other, at = order[end], place[p]
                order[at], place[other] = other, at
                order[end], place[p] = p, end
                length[p] += times * word
            size[old] -= len(rising)
            size[new] = len(rising)
            for p in rising:
                group[p] = new
        top = own

    ending: list[list[int] | None] = [None] * (n + 1)
    for s in range(n):
        end = s + length[s]
        if ending[end] is None:
            ending[end] = [s]
        else:
            ending[end].append(s)
    front = group  # of each group, kept at the group's first place
    next_place = list(range(n))
    out = [0] * n
    for i in range(-1, n):
        for s in ending[n if i < 0 else out[i]] or ():
            own = front[s]
            out[next_place[own]] = s
            next_place[own] += 1
    return out
