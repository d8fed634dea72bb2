"""A suffix automaton over passages of words, and the statistics of a passage matched against it."""

from __future__ import annotations


class SuffixAutomaton:
    """Recognises every sequence of words that occurs in one of the passages added so far."""

    def __init__(self) -> None:
        self.follow: list[dict] = [{}]
        self.shorter = [-1]
        self.length = [0]

    def add(self, passage: list) -> None:
        """Adds a passage; its sequences never join with those of another one."""
        follow, shorter, length = self.follow, self.shorter, self.length
        last = 0
        for word in passage:
            if word in follow[last]:
                last = self._owned(last, word)
                continue
            new = len(follow)
            follow.append({})
            length.append(length[last] + 1)
            shorter.append(0)
            at = last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = shorter[at]
            if at >= 0:
                shorter[new] = self._owned(at, word)
            last = new

    def _owned(self, at: int, word) -> int:
        """The state after ``word`` that holds no longer sequences than those through ``at``; it is split off if need be."""
        follow, shorter, length = self.follow, self.shorter, self.length
        target = follow[at][word]
        if length[target] == length[at] + 1:
            return target
        copy = len(follow)
        follow.append(follow[target].copy())
        length.append(length[at] + 1)
        shorter.append(shorter[target])
        shorter[target] = copy
        while at >= 0 and follow[at].get(word) == target:
            follow[at][word] = copy
            at = shorter[at]
        return copy

    def spans(self, passage: list, least: int) -> list[tuple[int, int]]:
        """Maximal spans of ``passage`` covered by known sequences of at least ``least`` words.

        For every word, the longest known sequence that ends there is followed.
        """
        follow, shorter, length = self.follow, self.shorter, self.length
        found: list[tuple[int, int]] = []
        at = matched = 0
        for i, word in enumerate(passage, 1):
            while at and word not in follow[at]:
                at = shorter[at]
                matched = length[at]
            if word in follow[at]:
                at = follow[at][word]
                matched += 1
            if matched >= least:
                if found and i - matched <= found[-1][1]:
                    found[-1] = min(found[-1][0], i - matched), i
                else:
                    found.append((i - matched, i))
        return found
