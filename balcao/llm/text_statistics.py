"""Document-level text statistics used as features by the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from balcao.llm.arrays import from_binary, lengths_to_offsets, row_indices, row_sums
from balcao.llm.columns import sanitized_text
from balcao.llm.tasks import make_arrow_udf
from balcao.llm.words import ngram_hashes, split_words

# ASCII character classes. Each defines a statistic: the fraction of a text's bytes in that class.
_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+<=>@\\^_`{|}~",
}

STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "word_concentration",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    *_CHARACTER_CLASSES,
)


def text_statistics(spark: SparkSession) -> Column:
    """Return a struct of `STATISTICS` for the `text` column. All are 0 for null or empty text."""
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return make_arrow_udf(spark, measure, f"struct<{fields}>")(sanitized_text())


def measure(texts: pa.Array) -> pa.Array:
    """Compute the statistics for a batch of non-null texts."""
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    word_bytes = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    distinct_words, equal_pairs = _count_distinct_and_equal_pairs(
        words.codes, words.offsets
    )
    trigrams = ngram_hashes(words.codes.astype(np.uint64) + 1, words.offsets, 3)
    distinct_trigrams, _ = _count_distinct_and_equal_pairs(
        np.unique(trigrams, return_inverse=True)[1], words.offsets
    )
    distinct_lines, _ = _count_distinct_and_equal_pairs(lines.codes, lines.offsets)
    statistics = {
        "n_words": n_words.astype(float),
        "mean_word_bytes": _safe_ratio(row_sums(word_bytes, words.offsets), n_words),
        "short_word_share": _safe_ratio(
            row_sums(word_bytes <= 3, words.offsets), n_words
        ),
        "distinct_word_share": _safe_ratio(distinct_words, n_words),
        "word_concentration": _safe_ratio(equal_pairs, n_words * (n_words - 1)),
        "repeated_trigram_share": _safe_ratio(n_words - distinct_trigrams, n_words),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "repeated_line_share": _safe_ratio(n_lines - distinct_lines, n_lines),
    }
    data, offsets = from_binary(texts)
    raw_bytes = data.tobytes()
    for name, characters in _CHARACTER_CLASSES.items():
        lookup_table = bytes(chr(code) in characters for code in range(256))
        positions = np.flatnonzero(
            np.frombuffer(raw_bytes.translate(lookup_table), bool)
        )
        statistics[name] = _safe_ratio(
            np.diff(np.searchsorted(positions, offsets)), np.diff(offsets)
        )
    return pa.record_batch(statistics).to_struct_array()


def _count_distinct_and_equal_pairs(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct codes and the ordered pairs of equal codes in each row."""
    keys, counts = np.unique(row_indices(offsets) << 32 | codes, return_counts=True)
    n_distinct = np.bincount(keys >> 32, minlength=len(offsets) - 1)
    return n_distinct, row_sums(counts * (counts - 1), lengths_to_offsets(n_distinct))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
