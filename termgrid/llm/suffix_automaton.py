"""Word-level suffix automaton that tracks the first document in which each word sequence occurs."""

import marshal
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import Self

# Terminates each passage so that matches cannot cross passage boundaries. Words are never empty, so it cannot collide.
SEPARATOR = b""


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in the reference passages (Blumer et al., 1985).

    Each state represents the word sequences that share the same end positions. For each state, ``max_len`` is
    the length of its longest sequence, ``suffix_link`` points to the state of the next shorter suffix, and
    ``min_doc_id`` is the smallest id of a document that contains its sequences.
    """

    def __init__(
        self,
        transitions: list[dict[bytes, int]],
        suffix_link: list[int],
        max_len: list[int],
        min_doc_id: list[int],
    ):
        self._tables = transitions, suffix_link, max_len, min_doc_id

    @classmethod
    def build(cls, passages: Iterable[tuple[int, bytes]]) -> Self:
        """Build an automaton from (document id, text) pairs, in time and space linear in the number of words."""
        transitions = [{}]
        suffix_link = [-1]
        max_len = [0]
        min_doc_id = [0]
        last = 0
        for doc_id, text in sorted(passages):
            for word in (*text.split(), SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                suffix_link.append(0)
                max_len.append(max_len[state] + 1)
                min_doc_id.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = suffix_link[state]
                if state < 0:
                    continue
                next_state = transitions[state][word]
                if max_len[next_state] == max_len[state] + 1:
                    suffix_link[last] = next_state
                    continue
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                suffix_link.append(suffix_link[next_state])
                max_len.append(max_len[state] + 1)
                min_doc_id.append(min_doc_id[next_state])
                suffix_link[next_state] = suffix_link[last] = clone
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = clone
                    state = suffix_link[state]
        return cls(transitions, suffix_link, max_len, min_doc_id)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(*marshal.loads(zlib.decompress(data)))

    def to_bytes(self) -> bytes:
        return zlib.compress(marshal.dumps(self._tables), 1)

    def matching_statistics(self, words: Iterable[bytes], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with an id below ``doc_id``."""
        transitions, suffix_link, max_len, min_doc_id = self._tables
        state = length = 0
        for word in words:
            while True:
                next_state = transitions[state].get(word)
                if next_state and min_doc_id[next_state] < doc_id:
                    state, length = next_state, length + 1
                    break
                if not state:
                    break
                state = suffix_link[state]
                length = max_len[state]
            yield length

    def runs(
        self, words: Iterable[bytes], doc_id: int, window: int
    ) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(start, end, is_duplicate)`` for each maximal run of all-duplicate or all-unmatched windows.

        Each run covers the words [start, end).
        """
        start = 0
        match_lengths = islice(
            self.matching_statistics(words, doc_id), window - 1, None
        )
        for is_duplicate, run in groupby(length >= window for length in match_lengths):
            num_windows = len(list(run))
            yield start, start + num_windows + window - 1, is_duplicate
            start += num_windows
