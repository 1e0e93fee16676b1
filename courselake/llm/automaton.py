"""A suffix automaton over words (Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text", 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

# (document id, word index within the document)
DocPosition = tuple[int, int]


class SuffixAutomaton:
    """Index of all contiguous word sequences in the added passages, with the end position of each first occurrence."""

    def __init__(self) -> None:
        self._edges: list[dict] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._first_end: list[DocPosition | None] = [None]
        self._last = 0

    def add(self, words: Sequence[Hashable], doc_id: int, start: int) -> None:
        """Append a passage, followed by a ``None`` separator so that matches cannot span passages."""
        edges = self._edges
        link = self._link
        longest = self._longest
        first_end = self._first_end
        last = self._last
        for position, word in enumerate((*words, None), start):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            longest.append(longest[state] + 1)
            first_end.append((doc_id, position))
            while (
                state >= 0
                and (next_state := edges[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if longest[next_state] == longest[state] + 1:
                link[last] = next_state
                continue
            clone = len(edges)
            edges.append(edges[next_state].copy())
            link.append(link[next_state])
            longest.append(longest[state] + 1)
            first_end.append(first_end[next_state])
            link[next_state] = link[last] = clone
            while state >= 0 and edges[state][word] == next_state:
                edges[state][word] = clone
                state = link[state]
        self._last = last

    def matching_statistics(
        self, words: Iterable[Hashable], limit: int
    ) -> list[tuple[int, DocPosition | None]]:
        """Return the longest match ending at each word, up to ``limit`` words, as (length, end of first occurrence)."""
        edges = self._edges
        link = self._link
        longest = self._longest
        first_end = self._first_end
        state = length = 0
        statistics = []
        for word in words:
            while state and word not in edges[state]:
                state = link[state]
                length = longest[state]
            state = edges[state].get(word, 0)
            if length < limit:
                length += state > 0
            elif longest[link[state]] >= limit:
                state = link[state]
            statistics.append((length, first_end[state]))
        return statistics
