"""Bloom filter pruning, to shuffle less when only a few keys of a large table are affected.

The relevant keys are added to a size-bounded Bloom filter, which is broadcast. Rows that the filter
rules out skip the shuffle. All others go through the exact, shuffled operation, so the filter
affects only shuffle volume: as it saturates, that volume approaches the whole table.

Inputs are scanned more than once, so they should be stored tables or cheap views of them. The keys
used to build the filter should be mostly distinct.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from balcao.operators.dedupe import dedupe_by_key, repeated_keys
from balcao.operators.joins import lookup, matching, not_matching, union_all
from balcao.operators.layout import drop_source_file
from balcao.operators.sizes import is_broadcastable
from balcao.sources.scratch import stash

# A 16-word block holds 64 keys at 16 bits per key, for a false positive rate of about 0.5%.
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 64
# Caps the filter at 32 MB.
MAX_BLOCKS = 1 << 18

# A key's fingerprint is a bucket and a 32-bit hash. Equal keys share both, and collisions are rare.
_FINGERPRINT = ("_bucket", "_code")
_ROWS_PER_BUCKET = 1 << 14
_MAX_BUCKETS = 1 << 20
_MAX_LIST_LENGTH = 2 * _ROWS_PER_BUCKET


def dedupe_rare_repeats(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Like `dedupe_by_key`, but shuffles only about four bytes for each row with a unique key."""
    if is_broadcastable(rows):
        return dedupe_by_key(drop_source_file(rows), keys, precedence)
    num_buckets = min(rows.count() // _ROWS_PER_BUCKET + 1, _MAX_BUCKETS)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    fingerprinted = rows.withColumns({"_bucket": bucket, "_code": F.hash(*keys)})
    duplicate_fingerprints = stash(
        _repeated_fingerprints(fingerprinted.select(*_FINGERPRINT))
    )
    splits = _split_by_bloom_filter(
        fingerprinted, _FINGERPRINT, _hash_keys(duplicate_fingerprints, _FINGERPRINT)
    )
    candidates, unique_rows = (split.drop(*_FINGERPRINT) for split in splits)
    return union_all(
        [unique_rows, dedupe_by_key(drop_source_file(candidates), keys, precedence)]
    )


def bloom_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like a left `lookup`, but shuffles only the fact rows that pass the Bloom filter."""
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), list(keys), "left")
    candidates, unmatched = _split_by_bloom_filter(
        facts, keys, _hash_keys(dimension, keys)
    )
    return union_all([unmatched, lookup(drop_source_file(candidates), dimension, keys)])


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key occurs in `other`, plus false positives, without shuffling `rows`."""
    return (
        rows
        if is_broadcastable(rows)
        else _split_by_bloom_filter(rows, keys, _hash_keys(other, keys))[0]
    )


def bloom_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `matching`, but shuffles only the matching rows and false positives."""
    return matching(bloom_prefilter(rows, other, keys), other, keys)


def bloom_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `not_matching`, but shuffles only the dropped rows and false positives."""
    if is_broadcastable(rows):
        return not_matching(rows, other, keys)
    candidates, unmatched = _split_by_bloom_filter(rows, keys, _hash_keys(other, keys))
    return unmatched.unionByName(not_matching(candidates, other, keys))


def _repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the duplicate fingerprints. Each task shuffles one list of hashes per bucket.

    Buckets too large for a list, such as those with a heavily duplicated key, use a grouped count.
    """
    oversized_buckets = broadcast(
        fingerprints.groupBy("_bucket").count().filter(col("count") > _MAX_LIST_LENGTH)
    )
    duplicates_from_counts = repeated_keys(
        fingerprints.join(oversized_buckets, "_bucket", "left_semi"), _FINGERPRINT
    )
    duplicate_codes_sql = (
        "array_distinct(filter(_codes, (code, n) -> code = get(_codes, n - 1)))"
    )
    duplicates_from_lists = (
        fingerprints.join(oversized_buckets, "_bucket", "left_anti")
        .groupBy("_bucket")
        .agg(sort_array(collect_list("_code")).alias("_codes"))
        .selectExpr("_bucket", f"explode({duplicate_codes_sql}) AS _code")
    )
    return duplicates_from_lists.unionByName(
        duplicates_from_counts.select(*_FINGERPRINT)
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    columns = ", ".join(f"`{name}`" for name in keys)
    return f"xxhash64({columns})"


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"{_key_hash_sql(keys)} AS _hash")


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches by a Bloom filter of `hashes`."""
    num_blocks = min(hashes.count() // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    block, word, mask = _bloom_position_sql("_hash", num_blocks)
    words_sql = ", ".join(
        f"bit_or(if(_word = {n}, _bits, 0))" for n in range(_WORDS_PER_BLOCK)
    )
    # Shuffle the hashes before aggregating, as they are far smaller than partially filled blocks.
    bloom_filter = stash(
        hashes.selectExpr("_hash", f"{block} AS _block")
        .repartition("_block")
        .selectExpr("_block", f"{word} AS _word", f"{mask} AS _bits")
        .groupBy("_block")
        .agg(expr(f"array({words_sql}) AS _words"))
    )

    block, word, mask = _bloom_position_sql(_key_hash_sql(keys), num_blocks)
    probed = rows.join(broadcast(bloom_filter), expr(f"{block} = _block"), "left")
    might_match = expr(f"(_words[{word}] & {mask}) <=> {mask}")
    candidates = probed.filter(might_match)
    unmatched = probed.filter(~might_match)
    return candidates.drop(*bloom_filter.columns), unmatched.drop(*bloom_filter.columns)


def _bloom_position_sql(hash_sql: str, num_blocks: int) -> tuple[str, str, str]:
    """Return SQL for a hash's block index, its word index and the mask of its four bits."""

    def extract_index(shift: int, modulus: int) -> str:
        return f"int(shiftrightunsigned({hash_sql}, {shift}) % {modulus})"

    mask = " | ".join(
        f"shiftleft(1L, {extract_index(shift, 64)})" for shift in (0, 6, 12, 18)
    )
    return (
        extract_index(28, num_blocks),
        extract_index(24, _WORDS_PER_BLOCK),
        f"({mask})",
    )
