"""Vectorized splitting and hashing of text batches, with words encoded as integer arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from balcao.llm.arrays import from_binary, lengths_to_offsets, to_binary

WHITESPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters. Everything else is treated as a word character.
PUNCTUATION_AND_SPACE = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()
# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: `codes` index a per-batch `vocabulary`; `offsets` delimit texts."""

    codes: np.ndarray
    vocabulary: pa.BinaryArray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> EncodedWords:
    """Split non-null texts on runs of the given ASCII separators and lowercase ASCII letters."""
    data, text_offsets = from_binary(texts)
    content = data.tobytes()
    starts, stops = word_bounds(content, text_offsets, separators)
    word_bytes = np.frombuffer(
        content.translate(_LOWERCASE_TABLE, separators), np.uint8
    )
    encoded = to_binary(
        word_bytes, lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    return EncodedWords(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, text_offsets),
    )


def word_bounds(
    content: bytes, text_offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of each word in concatenated texts."""
    is_word_byte = bytes(code not in separators for code in range(256))
    return find_runs(np.frombuffer(content.translate(is_word_byte), bool), text_offsets)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit integers."""
    mixed = first * _HASH_MULTIPLIER + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Hash the n-gram of `order` words ending at each word, truncated at the start of a text."""
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    hashes = word_hashes
    for _ in range(order - 1):
        context_hashes = np.roll(hashes, 1)
        context_hashes[text_starts] = 0
        hashes = combine_hashes(context_hashes, word_hashes)
    return hashes
