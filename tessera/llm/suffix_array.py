"""Suffix arrays by linear grouping.

Suffixes are grouped by their longest Lyndon prefix, and the groups then fill
the array from the front.  No ranks are computed and renamed recursively.
"""

from __future__ import annotations


def _lyndon_groups(text: str) -> list[int]:
    """Rank of each suffix's longest Lyndon prefix among all of them.

    Groups start as first letters and are handled from the highest down.  Each
    suffix of a group points to the nearest earlier suffix of a lower group.
    The suffixes pointed to have longer prefixes than their group showed: they
    leave it for new groups just above, ordered by how many pointers they got.
    """
    n = len(text)
    letters = sorted(set(text))
    number = {c: g for g, c in enumerate(letters)}
    group = [number[c] for c in text]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    count = len(letters)
    below = [g - 1 for g in range(count)]
    above = [g + 1 for g in range(count)]
    above[-1] = -1
    smaller = [-1] * n
    handled = [False] * count
    order = []
    g = count - 1
    while g >= 0:
        handled[g] = True
        own = sorted(i for i in members[g] if group[i] == g)
        pointed: dict[int, int] = {}
        for i in own:
            p = i - 1
            while p >= 0 and handled[group[p]]:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        if own:
            order.append(g)
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in pointed.items():
            moved.setdefault((-times, group[p]), []).append(p)
        for key in sorted(moved):
            old, new = key[1], len(members)
            members.append(moved[key])
            handled.append(False)
            for p in moved[key]:
                group[p] = new
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher >= 0:
                below[higher] = new
        g = below[g]
    rank = {g: r for r, g in enumerate(reversed(order))}
    return [rank[g] for g in group]


def suffix_array(text: str) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order.

    A suffix is its Lyndon prefix followed by the next smaller suffix, so
    suffixes of one group stand in the order of those that follow them.
    """
    n = len(text)
    if not n:
        return []
    group = _lyndon_groups(text)
    follower = [n] * (n + 1)
    first, sibling = [-1] * (n + 1), [-1] * n
    free = [0] * (max(group) + 2)
    for i in range(n - 1, -1, -1):
        k = i + 1
        while k < n and group[k] > group[i]:
            k = follower[k]
        follower[i] = k
        sibling[i], first[k] = first[k], i
        free[group[i] + 1] += 1
    for g in range(1, len(free)):
        free[g] += free[g - 1]
    out = [0] * n
    for at in range(-1, n):
        i = first[n if at < 0 else out[at]]
        while i >= 0:
            out[free[group[i]]] = i
            free[group[i]] += 1
            i = sibling[i]
    return out
