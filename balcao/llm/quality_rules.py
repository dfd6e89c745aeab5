"""Rejecting documents that are short, repetitive, or unlike others of their language and source.

Everything here is built-in functions. The texts are read once, into a narrow table of counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from balcao.llm.columns import let, sanitized_text
from balcao.llm.robust_covariance import chi_square_quantile, compute_robust_distances
from balcao.sources.scratch import stash

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Each variable is a statistic made roughly normal, with the least spread that is assumed of it.
_FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.04),
    "non_letters": ("sqrt(n_non_letters / word_chars)", 0.04),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
}
# Shares in a short text are noisy: one of this many words must stray twice as far, in squares.
_NOISY_WORDS = 40
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_document_quality(
    docs: DataFrame, quantile: float = 0.9999, support: float = 0.6
) -> DataFrame:
    """For each row: `doc_id`, five counts, `base_failed`, `kept` and `distance`.

    Words lie between ASCII white space. The counts are `n_words`, `word_chars`, `n_symbols` (of
    `#*$%&|<>`), `n_dup_lines` (lines with a word that equal an earlier line) and `n_repeat_words`
    (words in a five-word window that occurs twice). `base_failed` marks texts of under ten words,
    or with over 20% of them repeated. The others get the Mahalanobis `distance` of their statistics
    from the robust estimate of their `lang` and `source`, and are `kept` unless a normal
    distribution would put more than `quantile` of its rows closer.

    A null or empty text has no words and fails. A null language or source is a value like any
    other. Small groups are judged leniently, and a document alone in its group is kept. Repeated
    rows all count, and get the same verdict. A text of n words takes time n log n at most.
    """
    group = xxhash64("lang", isnull("lang"), "source").alias("group")
    counts = stash(
        _compute_quality_counts(
            docs.select("doc_id", group, sanitized_text().alias("text"))
        )
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    passes = (col("n_words") >= MIN_WORDS) & ~too_repetitive
    variables = {
        name: when(passes, expr(value)) for name, (value, _) in _FEATURES.items()
    }
    floors = {name: floor for name, (_, floor) in _FEATURES.items()}
    measured = compute_robust_distances(
        counts.withColumns({"fit": passes} | variables), floors, support
    )

    squared = col("squared_distance") * col("n_words") / (col("n_words") + _NOISY_WORDS)
    is_outlier = coalesce(
        squared > chi_square_quantile(quantile, len(floors)), lit(False)
    )
    return measured.select(
        "doc_id",
        *_COUNT_COLUMNS,
        (~passes).alias("base_failed"),
        (passes & ~is_outlier).alias("kept"),
        sqrt(F.abs(squared)).alias("distance"),
    )


def _compute_quality_counts(texts: DataFrame) -> DataFrame:
    def occurrences(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    parts = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(r"\S+"), 0),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": occurrences("[#*$%&|<>]"),
        "n_capitals": occurrences(r"\p{Lu}"),
        "n_non_letters": occurrences(r"[!-@\[-`{-~]"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    named = (count.cast("long").alias(name) for name, count in counts.items())
    return parts.select("doc_id", "group", *named)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Windows are compared by 64-bit hashes."""

    def count(hashes: Column) -> Column:
        numbered = transform(
            hashes, lambda own, at: struct(own.alias("hash"), at.alias("at"))
        )
        covered = let(
            let(sort_array(numbered), _find_repeat_starts), _count_words_in_windows
        )
        return when(size(array_distinct(hashes)) < size(hashes), covered).otherwise(0)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashes = transform(
        starts,
        lambda at: xxhash64(*(words[at + step] for step in range(REPEAT_WINDOW))),
    )
    return when(size(words) > REPEAT_WINDOW, let(hashes, count)).otherwise(0)


def _find_repeat_starts(by_hash: Column) -> Column:
    def has_twin(window: Column, rank: Column) -> Column:
        return window["hash"].isin(
            *(get(by_hash, rank + step)["hash"] for step in (-1, 1))
        )

    return sort_array(F.filter(by_hash, has_twin)["at"])


def _count_words_in_windows(starts: Column) -> Column:
    new_words = transform(
        starts, lambda at, rank: least(at - get(starts, rank - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_words, lit(0), lambda total, words: total + words)
