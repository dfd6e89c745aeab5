"""A generalized suffix automaton: a compact DFA that recognizes all substrings of many sequences.

It has fewer than two states and three transitions per input symbol (Blumer et al., 1987).
"""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0
_NO_STATE = -1


class SuffixAutomaton:
    """An automaton in which each state represents the substrings with the same end positions.

    `lengths` holds the length of each state's longest substring, and `links` holds its suffix link.
    A state covers the suffixes of that substring that are longer than the linked state's longest.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.lengths = [0]
        self.links = [_NO_STATE]
        self._moves: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each position."""
        transitions = self._moves
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length += 1
            yield state, length

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state(self.lengths[state] + 1, ROOT, {})
        while state != _NO_STATE and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self.links[state]
        if state != _NO_STATE:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor on `symbol` with length `lengths[state] + 1`, cloning if needed."""
        target = self._moves[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self._moves[target]))
        self.links[target] = clone
        while state != _NO_STATE and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self._moves.append(transitions)
        return len(self.lengths) - 1
