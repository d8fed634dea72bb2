"""Suffix sorting in linear time by grouping.

Suffixes are first grouped by their longest Lyndon prefix (the part before the
next smaller suffix), highest group first; each group's previous smaller
suffixes then move up into groups of their own.  With every group final, the
order inside groups follows in one pass from the smallest suffix upwards, over
the same pointers.  No text is renamed and nothing recurses.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Start places of all suffixes of ``text`` in ascending order.

    The last symbol must be smaller than all others and occur nowhere else.
    """
    n = len(text)
    if n < 2:
        return list(range(n))
    # Groups of suffixes by first symbol; a group is known by where it starts in the final order.
    size: dict[int, int] = {}
    for symbol in text:
        size[symbol] = size.get(symbol, 0) + 1
    first, at = {}, 0
    for symbol in sorted(size):
        first[symbol] = at
        at += size[symbol]
    group = [first[symbol] for symbol in text]      # of each suffix: where its group starts
    count = [0] * n                                 # of each group: its members
    filled = dict(first)
    order, place = [0] * n, [0] * n
    for i, symbol in enumerate(text):
        order[filled[symbol]] = i
        place[i] = filled[symbol]
        filled[symbol] += 1
        count[first[symbol]] += 1

    before = [-1] * n                               # previous smaller suffix, once the suffix's group is done
    done = [False] * n
    top = n
    while top > 1:
        start = group[order[top - 1]]
        if top - start == 1:
            # A group of one moves one suffix to the end of its group, where it becomes a group of its own.
            i = order[start]
            top = start
            p = i - 1
            while p >= 0 and done[p]:
                p = before[p]
            before[i] = p
            done[i] = True
            if p >= 0:
                g = group[p]
                count[g] = k = count[g] - 1
                if k:
                    last, q = g + k, place[p]
                    other = order[last]
                    order[q], order[last] = other, p
                    place[other], place[p] = q, last
                    group[p] = last
                    count[last] = 1
                else:
                    count[g] = 1
            continue
        # How many of this group's suffixes follow each lower one: so often their prefix repeats after it.
        reached: dict[int, int] = {}
        for i in sorted(order[start:top]):
            p = i - 1
            while p >= 0 and done[p]:
                p = before[p]
            before[i] = p
            done[i] = True
            if p >= 0:
                reached[p] = reached.get(p, 0) + 1
        top = start
        by_repeats: dict[int, list[int]] = {}
        for p, repeats in reached.items():
            by_repeats.setdefault(repeats, []).append(p)
        # More repeats first: each batch moves to the end of its group and becomes a group above the rest.
        for repeats in sorted(by_repeats, reverse=True):
            moved: dict[int, int] = {}
            for p in by_repeats[repeats]:
                g = group[p]
                count[g] = k = count[g] - 1
                last, q = g + k, place[p]
                other = order[last]
                order[q], order[last] = other, p
                place[other], place[p] = q, last
                moved[g] = moved.get(g, 0) + 1
            for g, k in moved.items():
                fresh = g + count[g]
                for q in range(fresh, fresh + k):
                    group[order[q]] = fresh
                count[fresh] = k
    return _order_groups(text, group, before)


def _order_groups(text: list[int], group: list[int], before: list[int]) -> list[int]:
    """Final order: going upwards, each suffix places the suffixes before it that are still open."""
    n = len(text)
    free = list(range(n))                           # next free place of each group
    ranked = [-1] * n
    placed = [False] * n
    ranked[0] = n - 1
    placed[n - 1] = True
    for r in range(n):
        p = ranked[r] - 1
        while p >= 0 and not placed[p]:
            g = group[p]
            ranked[free[g]] = p
            free[g] += 1
            placed[p] = True
            p = before[p]
    return ranked
