"""A generalised suffix automaton that accepts every substring of a set of token sequences.

The construction follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a
Text" (1985), restarting at the root for each sequence.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

ROOT = 0


class SuffixAutomaton:
    """Substring index with one state per set of end positions, and at most two states per token."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            reduce(self._extend, sequence, ROOT)

    def __len__(self) -> int:
        return len(self._moves)

    def matching_statistics(
        self, tokens: Iterable[int], min_length: int = 1
    ) -> list[tuple[int, int, int]]:
        """Return (position, length, state) for the longest match ending at each position.

        Matches shorter than ``min_length`` are omitted. Runs in a single pass, in amortized
        constant time per token.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state, length, matches = ROOT, 0, []
        for position, token in enumerate(tokens):
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, ROOT)
            if state != ROOT:
                length += 1
                if length >= min_length:
                    matches.append((position, length, state))
        return matches

    def suffix_states(self, state: int, min_length: int = 1) -> Iterator[int]:
        """Yield ``state`` and its suffix-link ancestors, down to ``min_length`` tokens."""
        while self._longest[state] >= min_length:
            yield state
            state = self._link[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state({}, ROOT, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, token)
        return new_state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the transition target, cloning it unless its max length is the source's plus 1."""
        target = self._moves[source][token]
        length = self._longest[source] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(token) == target:
            self._moves[source][token] = clone
            source = self._link[source]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
