"""Order MinHash sketches of word shingles (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats a text as a set of shingles. Order MinHash captures repetition by labelling
each shingle with its occurrence index, and captures order by keeping several minima per hash
function in text order. Two sketches are therefore likely to match only if the edit distance between
the texts is small.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from balcao.llm.arrays import (
    lengths_to_offsets,
    positions_in_rows,
    row_indices,
    row_sums,
)
from balcao.llm.words import combine_hashes, ngram_hashes, split_words

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHasher:
    """Compute shingles and LSH buckets for a given set of Order MinHash parameters.

    Texts with similarity s collide in a band with probability of about
    `s ** (minima * hashes_per_band)`. With the defaults, the false negative rate at similarity 0.8
    is five pairs per million.
    """

    shingle_words: int = 5
    minima: int = 3
    hashes_per_band: int = 2
    bands: int = 40

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and offsets for the lower-cased texts.

        A text that has words but is shorter than `shingle_words` produces a single shingle.
        """
        words = split_words(pc.utf8_lower(texts))
        hashes = ngram_hashes(
            words.vocabulary_hashes()[words.codes], words.offsets, self.shingle_words
        )
        lengths = np.diff(words.offsets)
        first_shingle_end = np.repeat(
            np.minimum(lengths, self.shingle_words) - 1, lengths
        )
        is_complete = positions_in_rows(words.offsets) >= first_shingle_end
        return hashes[is_complete], lengths_to_offsets(
            row_sums(is_complete, words.offsets)
        )

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return one LSH bucket hash per band for each text, or an empty list if it has no words."""
        shingles, offsets = self.shingles(texts)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        occurrence_hashes = _hash_occurrences(shingles, offsets).astype(
            np.uint32
        ) | np.uint32(1)
        # Pack the rank into the high 32 bits and the position into the low, so one min gives both.
        packed_ranks = np.arange(len(shingles), dtype="<u8")
        ranks = packed_ranks.view("<u4")[1::2]

        seeds = np.arange(1, self.bands * self.hashes_per_band + 1, dtype=np.uint64)
        multipliers = combine_hashes(seeds, seeds).astype(np.uint32) | np.uint32(1)
        band_hashes = np.tile(
            np.arange(self.bands, dtype=np.uint64)[:, None], len(starts)
        )
        for hash_index, multiplier in enumerate(multipliers):
            np.multiply(occurrence_hashes, multiplier, out=ranks)
            band = hash_index // self.hashes_per_band
            for positions in np.sort(
                _find_min_rank_positions(packed_ranks, starts, self.minima), axis=0
            ):
                band_hashes[band] = combine_hashes(
                    band_hashes[band], shingles[positions]
                )
        values = pa.array(band_hashes.T.ravel().view(np.int64))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_words * self.bands), values
        )


def _hash_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence index within its text."""
    keys = combine_hashes(row_indices(offsets).astype(np.uint64), shingles)
    sort_indices = np.argsort(keys, kind="stable")
    run_boundaries = np.flatnonzero(np.diff(keys[sort_indices])) + 1
    occurrences = np.empty(len(keys), np.uint64)
    occurrences[sort_indices] = positions_in_rows(
        np.concatenate(([0], run_boundaries, [len(keys)]))
    )
    return combine_hashes(occurrences, shingles)


def _find_min_rank_positions(
    packed_ranks: np.ndarray, starts: np.ndarray, n_minima: int
) -> np.ndarray:
    """Return the positions of each text's `n_minima` lowest-ranked shingles.

    Texts with fewer shingles are padded with the position of their first shingle.
    """
    positions = np.empty((n_minima, len(starts)), np.int64)
    for min_positions in positions:
        min_positions[:] = np.minimum.reduceat(packed_ranks, starts) & _LOW_32_BITS_MASK
        packed_ranks[min_positions] |= ~_LOW_32_BITS_MASK
    return positions
