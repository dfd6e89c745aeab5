"""Byte-pair encoding (BPE) of a single word using dynamic programming over its prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding their concatenated text yields the same two tokens. Each prefix of a word therefore has
exactly one possible last token: the vocabulary entry that ends at that position and is compatible
with the last token of the preceding prefix (van Antwerpen and Neubeck, 2024).
"""

from collections.abc import Iterable, Mapping, Sequence

import ahocorasick

# Word-final characters are distinct symbols, shifted by this offset into the Unicode private use area.
_WORD_FINAL_OFFSET = 0xE000
_LETTER_RANK = -1


class PrefixEncoder:
    """BPE encoder that finds the tokens ending at each position with an Aho-Corasick automaton."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        self._marks_word_ends = bool(end_of_word_suffix)
        self._size = max(vocabulary.values()) + 1
        self._ranks = [_LETTER_RANK] * self._size
        self._heads = [0] * self._size
        self._tails = [0] * self._size
        self._pair_ranks: dict[int, int] = {}

        token_texts = {}
        for text, token in vocabulary.items():
            if len(text) == 1:
                token_texts[token] = text
            elif end_of_word_suffix and text[1:] == end_of_word_suffix:
                token_texts[token] = _mark_word_final(text[0])
        forward_references = set()
        for rank, (head_text, tail_text) in enumerate(merges):
            head, tail = vocabulary[head_text], vocabulary[tail_text]
            token = vocabulary[head_text + tail_text]
            # A merge never applies if either input is unreachable or an earlier merge takes priority.
            if head not in token_texts or tail not in token_texts:
                forward_references.update(
                    part for part in (head, tail) if part not in token_texts
                )
            elif self.compatible(head, tail):
                if token in forward_references:
                    raise ValueError(
                        f"Merge {rank} makes a token that an earlier merge uses."
                    )
                self._pair_ranks[head * self._size + tail] = self._ranks[token] = rank
                self._heads[token], self._tails[token] = head, tail
                token_texts[token] = token_texts[head] + token_texts[tail]

        self._suffixes = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._suffixes.add_word(token_text, (token, len(token_text)))
        self._suffixes.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids in linear time.

        The word must be non-empty, and all of its characters must be in the vocabulary.
        """
        if self._marks_word_ends:
            word = word[:-1] + _mark_word_final(word[-1])
        last_tokens: list[tuple[int, int]] = []
        prefix_end = -1
        for end, match in self._suffixes.iter(word):
            if end > prefix_end:
                token, length = match
                if length > end or self.compatible(last_tokens[end - length][0], token):
                    last_tokens.append(match)
                    prefix_end = end
        token_ids = []
        while prefix_end >= 0:
            token, length = last_tokens[prefix_end]
            token_ids.append(token)
            prefix_end -= length
        token_ids.reverse()
        return token_ids

    def compatible(self, left: int, right: int) -> bool:
        """Return whether no merge would cross the boundary between two tokens.

        The tokens' merges are undone in reverse rank order. At each step, the pair at the boundary
        must not have a merge that takes priority over the one just undone. Ties resolve leftmost
        first.
        """
        ranks = self._ranks
        pair_ranks = self._pair_ranks
        vocab_size = self._size
        if left * vocab_size + right in pair_ranks:
            return False
        while True:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], self._tails[left]
            elif ranks[right] != _LETTER_RANK:
                rank_limit = ranks[right] + 1
                right = self._heads[right]
            else:
                return True
            if pair_ranks.get(left * vocab_size + right, rank_limit) < rank_limit:
                return False


def _mark_word_final(char: str) -> str:
    return chr(_WORD_FINAL_OFFSET + ord(char))
