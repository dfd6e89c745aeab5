"""Shared tokenization helpers: tokenizer loading and a cache that avoids re-encoding words."""

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from balcao.llm.arrays import from_binary, from_lists, to_binary, to_lists
from balcao.llm.words import WHITESPACE

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_LIST_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 8192
_PROBE_TEXT = (
    "It's a  test,\n\n of 12 words\u00a0  or so.\nÉ só \t isso? Yes: it is; really! "
)

_BYTES = np.arange(256)
_PUNCTUATION = b".,;:!?"
_IS_PUNCTUATION = np.isin(_BYTES, list(_PUNCTUATION))
_IS_WHITESPACE = np.isin(_BYTES, list(WHITESPACE))
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_VISIBLE = (_BYTES > ord(" ")) & (_BYTES <= ord("~"))
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_MAY_BE_WHITESPACE = _IS_WHITESPACE | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON file, defaulting to `DEFAULT_TOKENIZER` in $TOKENIZER_DIR.

    Only the driver needs the file. Its size is proportional to the vocabulary.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def pack_ids(id_lists: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    ids, offsets = from_lists(id_lists)
    return to_binary(ids.to_numpy().astype("<u4"), offsets)


class ChunkCache:
    """Encodes texts in roughly word-sized chunks, keeping their token ids in a bounded cache.

    Texts are split only at boundaries that no token of a whitespace or byte-level tokenizer can
    span, so the ids match those of the full text. A tokenizer that violates this on the probe
    texts is rejected.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], pa.ListArray],
        special_tokens: Iterable[str],
    ):
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)
        probes = [_PROBE_TEXT, *special_tokens]
        if not self.encode(pa.array(probes)).equals(encode_chunks(probes)):
            raise ValueError(
                "The tokenizer must treat a word alike wherever it stands in a text."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The batch must not contain nulls."""
        data, text_offsets = from_binary(texts)
        boundaries = _find_chunk_boundaries(data, text_offsets)
        chunks = to_binary(data, boundaries).dictionary_encode()
        ids, offsets = from_lists(self._look_up(chunks.dictionary).take(chunks.indices))
        return to_lists(ids, offsets[np.searchsorted(boundaries, text_offsets)])

    def _look_up(self, distinct_chunks: pa.Array) -> pa.ListArray:
        while self._chunks.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )
        uncached_texts = cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False)
        encoded = (
            self._encode_chunks(
                uncached_texts[start : start + _CHUNKS_PER_CALL].tolist()
            )
            for start in range(0, len(uncached_texts), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        return self._ids.take(cache_indices)


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries in concatenated texts."""
    candidates = np.flatnonzero(data <= max(_PUNCTUATION))
    prev, curr, next_ = (
        data.take(candidates + shift, mode="clip") for shift in (-1, 0, 1)
    )
    ends_word = (
        _IS_WHITESPACE[curr] & _IS_VISIBLE[prev]
        | _IS_PUNCTUATION[curr] & _IS_LETTER[prev]
    )
    starts_word = (curr == ord(" ")) & ~_MAY_BE_WHITESPACE[next_]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[ends_word | starts_word]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
