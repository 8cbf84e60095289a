"""Suffix arrays by linear grouping, for many short strings at once.

The longest Lyndon prefix of a suffix ends where the next smaller suffix starts.
Suffixes are grouped by that prefix in two phases.

1. Start with groups by first byte and take groups in descending order. The suffixes
   of the current group have their whole prefix; it is appended to the prefix of each
   one's previous smaller suffix, which moves up within its group.
2. Go through the suffixes in ascending order and give each suffix whose prefix ends at
   the current one the next place of its group. No group is sorted by itself, and no
   names are sorted again.

Suffixes end with their string. Equal suffixes of different strings stand together.
"""

from __future__ import annotations

import numpy as np


def lyndon_lengths(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon prefix of each suffix; `ends` is each one's string end."""
    n = len(symbols)
    length = np.ones(n, np.int32)
    start = np.arange(n, dtype=np.int32)
    # `at` runs ahead of `back`, the place it is compared with; all suffixes step together.
    back, at = start.copy(), start + 1
    while True:
        alive = at < ends[start]
        dead = start[~alive]
        length[dead] = (at - back)[~alive]
        start, back, at = start[alive], back[alive], at[alive]
        if not len(start):
            return length
        a, b = symbols[back], symbols[at]
        over = b < a
        length[start[over]] = (at - back)[over]
        going = ~over
        start, same = start[going], (a == b)[going]
        back, at = np.where(same, back[going] + 1, start), at[going] + 1


def previous_smaller(length: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The nearest earlier suffix of the same string that is smaller, or -1."""
    n = len(length)
    previous = np.full(n, -1, np.int32)
    following = np.arange(n, dtype=np.int32) + length
    sizes = np.diff(np.append(starts, n))
    rows = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[rows], -sizes[rows]
    for column in range(1, -int(sizes[0]) if len(sizes) else 0):
        here = (starts[: np.searchsorted(sizes, -column, "left")] + column).astype(np.int32)
        found = here - 1
        open_ = np.arange(len(here))
        while len(open_):
            passed = (found[open_] >= 0) & (following[found[open_]] <= here[open_])
            open_ = open_[passed]
            found[open_] = previous[found[open_]]
        previous[here] = found
    return previous


def suffix_array(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes of the strings laid end to end, and the strings' starts."""
    symbols = np.frombuffer(b"".join(strings), np.uint8)
    n = len(symbols)
    sizes = np.array([len(s) for s in strings], np.int64)
    starts = np.cumsum(sizes) - sizes
    ends = np.repeat(starts + sizes, sizes)
    length = lyndon_lengths(symbols, ends)
    previous = previous_smaller(length, starts[sizes > 0])
    following = np.arange(n) + length

    # Phase 1. A group is known by its first place; `end` has the place after its last,
    # and `first` the group that ends at a place. Members that have moved on stay listed.
    # A suffix that is alone in its group needs no list.
    order = np.argsort(symbols, kind="stable")
    cuts = [0, *(np.flatnonzero(np.diff(symbols[order])) + 1).tolist(), n] if n else [0]
    members: list = [None] * (n + 1)
    end, first = [0] * (n + 1), [0] * (n + 1)
    group = np.zeros(n, np.int64)
    for a, b in zip(cuts, cuts[1:]):
        members[a], end[a], first[b] = order[a:b].tolist(), b, a
        group[order[a:b]] = a
    group, parent = group.tolist(), previous.tolist()
    top = n
    while top:
        current = first[top]
        if top - current == 1:
            listed = members[current]
            suffix = listed if type(listed) is int else next(s for s in listed if group[s] == current)
            smaller = parent[suffix]
            if smaller >= 0:
                old = group[smaller]
                last = end[old]
                if last - old > 1:
                    new = last - 1
                    first[last] = end[old] = new
                    first[new] = old
                    end[new] = last
                    members[new] = smaller
                    group[smaller] = new
            top = current
            continue
        times: dict[int, int] = {}
        for suffix in members[current]:
            if group[suffix] == current and (smaller := parent[suffix]) >= 0:
                times[smaller] = times.get(smaller, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for smaller, count in times.items():
            moves.setdefault((group[smaller], count), []).append(smaller)
        # A prefix followed twice by the same word is greater than one followed once.
        for old, count in sorted(moves, reverse=True):
            moved = moves[old, count]
            last = end[old]
            new = last - len(moved)
            if new > old:
                first[last], first[new], end[old], end[new] = new, old, new, last
                members[new] = moved
                for suffix in moved:
                    group[suffix] = new
        top = current

    # Phase 2. `free` is the next free place of each group.
    result = [0] * n
    free = list(range(n))
    last = following == ends
    for suffix in np.flatnonzero(last).tolist():
        own = group[suffix]
        result[free[own]] = suffix
        free[own] += 1
    after = np.where(last, -1, following).tolist()
    for place in range(n):
        here = result[place]
        suffix = here - 1
        while suffix >= 0 and after[suffix] == here:
            own = group[suffix]
            result[free[own]] = suffix
            free[own] += 1
            suffix = parent[suffix]
    return np.array(result, np.int64), starts
