"""Banded alignment of shingle sequences, and clustering of a bounded set of sequences.

The similarity of two sequences is the length of their longest common subsequence (LCS), divided by
their combined length minus the LCS length. It equals the Jaccard similarity of the
occurrence-labelled shingles unless passages have been reordered, in which case it is lower.
"""

from collections import defaultdict

import numpy as np

from balcao.llm.arrays import row_indices

_ROWS_PER_STRIP = 1024
_PARITY_BITS_PER_SHINGLE = 8


def min_required_matches(
    total_length: int | np.ndarray, threshold: float
) -> np.ndarray:
    """Return the matches needed for two sequences of this combined length to meet `threshold`."""
    return np.ceil(total_length * threshold / (1 + threshold) - 1e-9).astype(np.int64)


def aligns(first: np.ndarray, second: np.ndarray, threshold: float) -> bool:
    """Return whether two non-empty sequences have a similarity of at least `threshold`."""
    required = int(min_required_matches(len(first) + len(second), threshold))
    # Shingles absent from the other sequence never match; common prefixes and suffixes always do.
    first, second = first[_isin(first, second)], second[_isin(second, first)]
    if min(len(first), len(second)) < required:
        return False
    for _ in ("start", "end"):
        min_length = min(len(first), len(second))
        common = int(
            np.append(first[:min_length] != second[:min_length], True).argmax()
        )
        first = first[common:][::-1]
        second = second[common:][::-1]
        required = required - common
    return required <= 0 or _count_banded_matches(first, second, required) >= required


def merge_clusters(
    shingles: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge clusters linked by similar pairs and return each sequence's lowest connected label.

    Only pairs in different clusters are compared. Candidates are pruned with an exact bound, and
    the rest are aligned in order of increasing signature distance.
    """
    labels, lengths = labels.copy(), np.diff(offsets)
    sequences = np.split(shingles, offsets[1:-1])
    signatures = _compute_parity_signatures(shingles, offsets)
    for i in range(1, len(lengths)):
        others = np.flatnonzero(labels[:i] != labels[i])
        total_lengths = lengths[others] + lengths[i]
        distances = np.bitwise_count(signatures[others] ^ signatures[i]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = total_lengths - distances >= 2 * min_required_matches(
            total_lengths, threshold
        )
        candidates = others[is_candidate][
            np.argsort(distances[is_candidate], kind="stable")
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if aligns(sequences[i], sequences[j], threshold):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
                candidates = candidates[labels[candidates] != labels[i]]
    return labels


def _compute_parity_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a bit signature per sequence, where each shingle flips the bit it hashes to.

    Matched shingles cancel out, so Hamming distance is a lower bound on the unmatched count.
    """
    n_sequences = len(offsets) - 1
    width = _PARITY_BITS_PER_SHINGLE * len(shingles) // (64 * n_sequences) + 1
    columns = ((shingles >> np.uint64(6)) % np.uint64(width)).astype(np.int64)
    signatures = np.zeros(n_sequences * width, np.uint64)
    bits = np.uint64(1) << (shingles & np.uint64(63))
    np.bitwise_xor.at(signatures, row_indices(offsets) * width + columns, bits)
    return signatures.reshape(n_sequences, width)


def _count_banded_matches(
    rows: np.ndarray, columns: np.ndarray, min_matches: int
) -> int:
    """Return the LCS length if it is at least `min_matches`, or else some value below that.

    A qualifying alignment cannot deviate from the diagonal by more than the number of shingles it
    may skip, so only that band of the DP table is computed. Each row is an integer bit vector whose
    set bits mark the columns where the match count does not increase (Hyyrö, 2004). The band
    advances once per strip of rows.
    """
    prefix_matches = left = right = row_bits = 0
    for top in range(0, len(rows), _ROWS_PER_STRIP):
        strip = rows[top : top + _ROWS_PER_STRIP]
        n_dropped = max(top - (len(rows) - min_matches), 0) - left
        n_added = (
            min(top + len(strip) + len(columns) - min_matches, len(columns)) - right
        )
        prefix_matches += n_dropped - (row_bits & _low_bits_mask(n_dropped)).bit_count()
        row_bits = (row_bits | _low_bits_mask(n_added) << right - left) >> n_dropped
        left, right = left + n_dropped, right + n_added

        band = columns[left:right]
        band_mask = _low_bits_mask(right - left)
        positions = np.flatnonzero(_isin(band, strip))
        match_masks: dict[int, int] = defaultdict(int)
        for position, shingle in zip(positions.tolist(), band[positions].tolist()):
            match_masks[shingle] |= 1 << position
        for shingle in strip.tolist():
            match_bits = row_bits & match_masks[shingle]
            row_bits = (row_bits + match_bits | row_bits - match_bits) & band_mask
    return prefix_matches + right - left - row_bits.bit_count()


def _isin(shingles: np.ndarray, others: np.ndarray) -> np.ndarray:
    sorted_others = np.sort(others)
    return (
        sorted_others.take(sorted_others.searchsorted(shingles), mode="clip")
        == shingles
    )


def _low_bits_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1
