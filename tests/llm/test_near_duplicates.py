"""Test near-duplicate clusters against brute-force pairwise alignment at different cell sizes."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_set, lit

from balcao.llm import alignment, near_duplicates
from balcao.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from balcao.llm.order_minhash import OrderMinHasher
from balcao.session import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose


def similarity(left, right):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for col, other in enumerate(right):
            row.append(
                prev_row[col] + 1 if item == other else max(prev_row[col + 1], row[-1])
            )
    return row[-1] / max(len(left) + len(right) - row[-1], 1)


def clusters_by_brute_force(texts):
    tokenized = [(text or "").lower().encode().split() for text in texts]
    shingles = [
        [tuple(doc[n : n + 5]) for n in range(max(len(doc) - 4, bool(doc)))]
        for doc in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        is_candidate = cluster_ids[a] != cluster_ids[b] and set(shingles[a]) & set(
            shingles[b]
        )
        is_similar = is_candidate and similarity(shingles[a], shingles[b]) >= 0.8
        if is_similar or (texts[a] or "") == (texts[b] or ""):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster == max_id else cluster for cluster in cluster_ids
            ]
    return cluster_ids


@pytest.fixture(scope="module")
def texts():
    base_doc = prose(1, 90)
    edit_chain = [prose(2, 90)]
    long_doc = prose(3, 200)
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 1))
    word_lists = [
        *(apply_random_edits(base_doc, seed, seed % 7) for seed in range(45)),
        *edit_chain,
        *(long_doc, long_doc[100:] + long_doc[:100]),
        *(["la"] * length for length in (50, 56, 100)),
        *(base_doc[:length] for length in (7, 8, 9)),
        *(prose(seed, seed) + long_doc[:60] for seed in range(2, 30, 2)),
    ]
    return [
        *EDGE_CASE_TEXTS,
        "WORD ",
        *map(" ".join, word_lists),
        "\n".join(base_doc).upper(),
    ]


@pytest.mark.parametrize("strip", [3, 1024])
def test_banded_alignment_matches_full_alignment(monkeypatch, strip):
    monkeypatch.setattr(alignment, "_ROWS_PER_STRIP", strip)
    rng = random.Random(0)
    for _ in range(400):
        pair = [
            rng.choices(range(rng.randint(1, 5)), k=rng.randint(1, 30)) for _ in "ab"
        ]
        exact_similarity = similarity(*pair)
        arrays = [np.array(seq, np.uint64) for seq in pair]
        assert alignment.aligns(*arrays, exact_similarity)
        assert not alignment.aligns(*arrays, exact_similarity + 1e-4)


def test_minhash_collision_rates_reflect_order_and_repetition():
    words = [f"w{n}" for n in range(1004)]
    variants = [
        words,
        words[:900] + prose(1, 104),
        words[500:] + words[:500],
        words * 2,
        [],
    ]
    batch = pa.array([" ".join(variant) for variant in variants])
    original, *others, empty = (
        OrderMinHasher(hashes_per_band=1, bands=1000).buckets(batch).to_pylist()
    )
    collision_rates = [np.mean(np.equal(original, other)) for other in others]
    # Swapping halves preserves the order of the three min-hashes only if all are in the same half.
    assert collision_rates == pytest.approx(
        [(896 / 1104) ** 3, 1 / 4, (1 / 2) ** 3], abs=0.05
    )
    assert empty == []


def test_minhash_buckets_are_independent_of_batching(texts):
    batch = pa.array([text or "" for text in texts])
    expected = [
        OrderMinHasher().buckets(batch[n : n + 1]).to_pylist()[0]
        for n in range(len(batch))
    ]
    assert OrderMinHasher().buckets(batch).to_pylist() == expected


@pytest.mark.parametrize("cell_bytes", [1 << 22, 5000])
def test_clusters_match_brute_force(spark, texts, as_if_large, cell_bytes):
    expected = clusters_by_brute_force(texts)
    actual = cluster_near_duplicates(documents(spark, texts), cell_bytes=cell_bytes)
    assert sorted(actual.collect()) == [
        (n, c, expected.count(c)) for n, c in enumerate(expected)
    ]


@pytest.fixture
def texts_sent(monkeypatch):
    """Record the input row count of each comparison pass: within cells, then across cells."""
    counts = []
    original_links = near_duplicates._links

    def count_and_link(df, cell_keys, link_fn):
        counts.append(df.count())
        return original_links(df, cell_keys, link_fn)

    monkeypatch.setattr(near_duplicates, "_links", count_and_link)
    return counts


def test_templated_pages_avoid_all_pairs_cell_comparison(spark, texts_sent):
    pages = [prose(1, 89) + [f"p{page}w{n}" for n in range(15)] for page in range(1000)]
    pages.append([*pages[0], "again"])
    docs = documents(spark, list(map(" ".join, pages)))
    actual = cluster_near_duplicates(docs, cell_bytes=25_000).collect()
    assert {row.doc_id: row.class_id for row in actual} == {
        n: n % 1000 for n in range(1001)
    }
    within_cells, across_cells = texts_sent
    assert across_cells < 2 * within_cells


def test_cross_cluster_pairs_are_compared_unless_both_exceed_unique_ratio(spark):
    specs = [
        (cluster, ratio) for cluster in "aaabc" for ratio in (0.0, 1 / 9, 0.12, 0.2)
    ]
    rows = [(7, n, 100, cluster, "", ratio) for n, (cluster, ratio) in enumerate(specs)]
    schema = "circle long, member long, size long, known string, text string, own_share double"
    tiles = near_duplicates._pair_unmatched_cells(
        literal_table(spark, rows, schema), 0.8, cell_bytes=200
    )
    by_tile = tiles.groupBy("pairing", "cell", "stray_cell").agg(collect_set("member"))
    pairs = {
        pair
        for *_, members in by_tile.collect()
        for pair in combinations(sorted(members), 2)
    }
    assert pairs >= {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(specs), 2)
        if left[0] != right[0] and min(left[1], right[1]) <= 1 / 9
    }


def test_keeps_one_row_per_cluster_regardless_of_id_length_and_columns(spark):
    long_doc = prose(1, 100_000)
    same_prefix_doc = long_doc[:60_000] + prose(2, 40_000)
    rows = [
        (7, long_doc),
        (3, apply_random_edits(long_doc, 1, 300)),
        (9, same_prefix_doc),
    ]
    rows = [(n, " ".join(words)) for n, words in rows]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (5, "other"),
        (None, "other"),
        (None, "nameless"),
    ]
    extra_cols = {name: lit(1) for name in ("row_key", "row", "node", "_version")}
    docs = (
        literal_table(spark, rows, "doc_id long, text string")
        .coalesce(2)
        .withColumns(extra_cols)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        [*rows[1:4], rows[5], rows[7]], key=repr
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
