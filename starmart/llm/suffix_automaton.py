"""A word-level generalised suffix automaton built from multiple test items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from starmart.llm.words import Span

ROOT, NO_STATE = 0, -1


class Matches(NamedTuple):
    """A text's overlap with the items: longest match length, window spans and matched item IDs."""

    longest: int
    windows: list[Span]
    items: set[str]


class SuffixAutomaton:
    """Recognises every word n-gram that occurs in an item, using at most two states per word.

    A *window* is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    Scanning a text finds all occurrences of all windows in linear time.
    """

    def __init__(
        self, items: Iterable[tuple[str | None, Sequence[bytes]]], window_size: int
    ):
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [NO_STATE]
        self._length = [0]
        self._window = window_size
        items = list(items)
        for _, words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        self._owners: dict[int, set[str]] = defaultdict(set)
        for item_id, words in items:
            self._mark_windows(item_id, words)
        self._nearest_window = [ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            inherited = self._nearest_window[self._link[state]]
            self._nearest_window[state] = state if state in self._owners else inherited

    def match(self, words: Sequence[bytes]) -> Matches:
        """Scan the words for item windows, tracking the longest match ending at each position."""
        edges = self._edges
        link = self._link
        length = self._length
        nearest = self._nearest_window
        state, match_length, longest = ROOT, 0, 0
        windows, matched_states = [], set()
        for end, word in enumerate(words, 1):
            while word not in edges[state]:
                if state == ROOT:
                    break
                state = link[state]
                match_length = length[state]
            else:
                state = edges[state][word]
                match_length += 1
                if match_length > longest:
                    longest = match_length
                window_state = nearest[state]
                while window_state != ROOT:
                    size = min(length[window_state], self._window)
                    if size <= match_length:
                        windows.append((end - size, end))
                        matched_states.add(window_state)
                    window_state = nearest[link[window_state]]
        return Matches(
            longest, windows, set().union(*(self._owners[s] for s in matched_states))
        )

    def _extend(self, last: int, word: bytes) -> int:
        """Extend the prefix at state ``last`` with ``word`` and return the resulting state."""
        if word in self._edges[last]:
            return self._solid_target(last, word)
        new_state = self._add_state({}, ROOT, self._length[last] + 1)
        while last != NO_STATE and word not in self._edges[last]:
            self._edges[last][word] = new_state
            last = self._link[last]
        if last != NO_STATE:
            self._link[new_state] = self._solid_target(last, word)
        return new_state

    def _solid_target(self, state: int, word: bytes) -> int:
        """Follow a transition, first cloning its target if that also represents longer n-grams."""
        target = self._edges[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(dict(self._edges[target]), self._link[target], length)
        self._link[target] = clone
        while state != NO_STATE and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, length: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._length.append(length)
        return len(self._link) - 1

    def _mark_windows(self, item_id: str | None, words: Sequence[bytes]) -> None:
        size, state = min(len(words), self._window), ROOT
        for end, word in enumerate(words, 1):
            state = self._edges[state][word]
            while self._length[self._link[state]] >= size:
                state = self._link[state]
            if end >= size:
                self._owners[state].update([] if item_id is None else [item_id])
