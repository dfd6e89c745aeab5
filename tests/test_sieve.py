"""Tests that Bloom filter operators match the standard ones, even with a saturated filter."""

import pytest

from balcao.operators import sieve
from balcao.operators.dedupe import dedupe_by_key
from balcao.operators.joins import matching, not_matching
from tests.compare import assert_tables_equal

KEYS = ["shop", "code"]


@pytest.fixture(params=[sieve.MAX_BLOCKS, 1])
def rows(spark, as_if_large, monkeypatch, request):
    """Return rows whose keys are duplicated, contain nulls, or differ only in null position."""
    monkeypatch.setattr(sieve, "MAX_BLOCKS", request.param)
    base_df = spark.range(3000).selectExpr("id AS version", "id % 2400 AS n")
    return base_df.selectExpr(
        "if(n % 4 < 2, string(n div 4), NULL) AS shop",
        "if(n % 2 = 0, string(n div 4), NULL) AS code",
        "version",
    )


def test_dedupe_rare_repeats_matches_dedupe_by_key(rows):
    args = (rows.union(rows.filter("version = 1000")), KEYS, ["version"])
    assert_tables_equal(sieve.dedupe_rare_repeats(*args), dedupe_by_key(*args))


def test_dedupe_rare_repeats_handles_hot_key(spark, rows):
    hot_key_df = spark.range(50_000).selectExpr(
        "NULL AS shop", "'7' AS code", "id AS version"
    )
    args = (rows.unionByName(hot_key_df), KEYS, ["version"])
    assert_tables_equal(sieve.dedupe_rare_repeats(*args), dedupe_by_key(*args))


@pytest.mark.parametrize("wanted", ["version % 5 = 0", "false"])
def test_bloom_semi_and_anti_joins_match_standard_joins(rows, wanted):
    args = (rows, rows.filter(wanted), KEYS)
    assert_tables_equal(sieve.bloom_semi_join(*args), matching(*args))
    assert_tables_equal(sieve.bloom_anti_join(*args), not_matching(*args))
