"""Cluster exact and near-duplicate documents using Order MinHash and banded alignment.

1. Exact duplicates are collapsed to one text, so they add no cost to later stages.
2. Texts whose sketches match in a band share an LSH bucket. A bucket's leader is its minimum
   member, and buckets with the same leader form a *candidate group* (the `circle` column), so a
   text is shuffled once per group rather than once per band. Texts that share no bucket are skipped.
3. Each group is partitioned into size-bounded *cells*, with the leader and a few sampled bridge
   texts replicated to every cell. A task processes one cell and emits at most one edge per text.
   The connected components of these edges are the clusters.
4. This resolves single-cell groups, and very large groups of true near duplicates, in linear time.
   Counting each text's unique shingles does the same for pages that only share a template: a high
   unique-shingle ratio rules out any match, and two moderately high ratios rule out that pair. The
   remaining texts outside a group's largest cluster are compared with every cell that could match.

No pair that shares a bucket is missed, and every edge is verified against the full texts.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from balcao.llm.alignment import merge_clusters
from balcao.llm.arrays import to_lists
from balcao.llm.columns import sanitized_text
from balcao.llm.order_minhash import OrderMinHasher
from balcao.llm.tasks import BATCH_BYTES, make_arrow_udf
from balcao.operators.dedupe import dedupe_by_key
from balcao.operators.graph import connected_components, relabel
from balcao.operators.joins import lookup, annotate_hot_keys
from balcao.sources.scratch import checkpoint_and_free_shuffle, stash

# Per-row overhead added to each text's size, which caps the rows in a cell even for tiny texts.
_ROW_BYTES = 512
# About one in this many texts in a cell is a bridge, replicated to all cells of its group.
_BRIDGE_SAMPLE_MODULUS = 32
_ROUNDING_TOLERANCE = 1e-6

Linker = Callable[[pa.Table], pa.Table]


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: OrderMinHasher = OrderMinHasher(),
    cell_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` with its cluster's `class_id` (minimum id) and `class_size` (rows).

    Two texts match if they are equal, or if their lower-cased word shingle sequences have a
    similarity (see `alignment`) of at least `threshold`. Clusters are the connected components of
    these matches.

    Null text is treated as empty. A text with no words matches only exact duplicates, and a text
    shorter than one shingle matches only texts with the same words. Rows are matched by text rather
    than id, so duplicate and null ids are safe; a cluster with only null ids has a null `class_id`.
    `cell_bytes` limits how much text a task holds at once and does not affect the result.
    """
    clusters = _assign_clusters(docs, threshold, hasher, cell_bytes)
    return clusters.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: OrderMinHasher = OrderMinHasher(),
    cell_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Keep one row with the minimum `doc_id` from each cluster, preserving all columns."""
    clusters = _assign_clusters(docs, threshold, hasher, cell_bytes)
    canonical_keys = clusters.filter("row_key = keeper").select("row_key").distinct()
    keyed_docs = docs.select(
        _row_key(_fingerprint()).alias("row_key"), struct("*").alias("row")
    )
    deduped_docs = dedupe_by_key(keyed_docs, ["row_key"], ["row_key"])
    return deduped_docs.join(
        checkpoint_and_free_shuffle(canonical_keys), "row_key", "left_semi"
    ).select("row.*")


def _assign_clusters(
    docs: DataFrame, threshold: float, hasher: OrderMinHasher, cell_bytes: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0, and at most 1.")
    texts = docs.select(
        "doc_id", sanitized_text().alias("text"), _fingerprint().alias("node")
    )
    texts = texts.withColumn("row_key", _row_key(col("node")))
    buckets_udf = make_arrow_udf(docs.sparkSession, hasher.buckets, "array<long>")
    size = (octet_length("text").cast("long") + _ROW_BYTES).alias("size")
    rows = stash(
        texts.select(
            "doc_id", "node", "row_key", size, buckets_udf("text").alias("buckets")
        )
    )

    labelled = rows.select("doc_id", "row_key", col("node").alias("label"))
    members = _join_texts(_build_candidate_groups(rows, cell_bytes), texts)
    for merges in _iter_cluster_merges(members, threshold, hasher, cell_bytes):
        labelled = stash(
            relabel(annotate_hot_keys(labelled, ["label"]), "label", merges)
        )
    labelled = annotate_hot_keys(labelled, ["label"])
    clusters = labelled.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        count("*").alias("class_size"),
        F.min(struct(isnull("doc_id"), "doc_id", "row_key"))["row_key"].alias("keeper"),
    )
    return lookup(labelled, clusters, "label", "inner")


def _fingerprint() -> Column:
    return md5(sanitized_text())


def _row_key(fingerprint: Column) -> Column:
    """Build a key from both text and id, so a heavily duplicated text does not become a hot key."""
    return concat_ws(":", fingerprint, "doc_id")


def _build_candidate_groups(rows: DataFrame, cell_bytes: int) -> DataFrame:
    """Return each `member` of each candidate group, with its `size` and the group's `n_cells`.

    `member` is the hashed key of one row with that text. The group id, `circle`, is the `member`
    value of the group's leader.
    """
    deduped_rows = dedupe_by_key(rows, ["node"], ["row_key"])
    bucket_members = deduped_rows.select(
        xxhash64("row_key").alias("member"), "size", explode("buckets").alias("bucket")
    )
    leaders = (
        bucket_members.groupBy("bucket")
        .agg(F.min("member").alias("circle"), count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    joined = lookup(
        annotate_hot_keys(bucket_members, ["bucket"]), leaders, "bucket", "inner"
    )
    members = checkpoint_and_free_shuffle(
        joined.select("circle", "member", "size").distinct()
    )
    cell_counts = members.groupBy("circle").agg(
        _required_cell_count(col("size"), cell_bytes).alias("n_cells")
    )
    return lookup(
        annotate_hot_keys(members, ["circle"]), cell_counts, "circle", "inner"
    )


def _required_cell_count(size: Column, cell_bytes: int) -> Column:
    """Return an aggregate expression for the number of cells needed by texts with a non-null size."""
    return least(ceil(F.sum(size) / cell_bytes), count(size))


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    member_texts = texts.select(xxhash64("row_key").alias("member"), "node", "text")
    return checkpoint_and_free_shuffle(
        members.join(dedupe_by_key(member_texts, ["member"], ["node"]), "member")
    )


def _iter_cluster_merges(
    members: DataFrame, threshold: float, hasher: OrderMinHasher, cell_bytes: int
) -> Iterator[DataFrame]:
    """Yield the text-to-cluster mapping found within cells, then any cluster merges across cells."""
    link = partial(_link_clusters_in_cell, hasher, threshold)
    members = members.withColumnRenamed("node", "known")
    cells = members.withColumn("cell", explode(_assign_cells()))
    intra_cell_merges = stash(
        connected_components(_links(cells, ["circle", "cell"], link))
    )
    yield intra_cell_merges

    multi_cell_members = members.filter("n_cells > 1")
    if not multi_cell_members.isEmpty():
        with_ratios = lookup(
            multi_cell_members,
            _compute_unique_shingle_ratios(multi_cell_members, hasher),
            "member",
        ).fillna(0, ["own_share"])
        candidates = with_ratios.filter(
            col("own_share") <= 1 - threshold + _ROUNDING_TOLERANCE
        )
        cell_pairs = _pair_unmatched_cells(
            stash(relabel(candidates, "known", intra_cell_merges)),
            threshold,
            cell_bytes,
        )
        yield connected_components(
            _links(cell_pairs, ["circle", "pairing", "cell", "stray_cell"], link)
        )


def _compute_unique_shingle_ratios(
    members: DataFrame, hasher: OrderMinHasher
) -> DataFrame:
    """Compute `own_share`, the fraction of each member's shingles found in no other member.

    Members with no unique shingles are omitted.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = hasher.shingles(texts)
        return to_lists(hashes.view(np.int64), offsets)

    shingles = make_arrow_udf(members.sparkSession, hash_shingles, "array<long>")(
        "text"
    )
    return (
        dedupe_by_key(members, ["member"], ["circle"])
        .select("member", shingles.alias("shingles"))
        .selectExpr("member", "try_divide(1, size(shingles)) AS share", "shingles")
        .selectExpr("member", "share", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(
            *map(expr, ("min(member) member", "max(member) other", "sum(share) share"))
        )
        .filter("member = other")
        .groupBy("member")
        .agg(F.sum("share").alias("own_share"))
    )


def _primary_cell(n_cells_col: str) -> Column:
    return array(pmod("member", col(n_cells_col)))


def _all_cells(n_cells_col: str) -> Column:
    return sequence(lit(0), col(n_cells_col) - 1)


def _assign_cells() -> Column:
    """Assign members to cells, replicating the leader and hash-sampled bridge texts to every cell.

    Bridge texts are needed because the leader may not match any other text.
    """
    is_leader = col("member") == col("circle")
    is_bridge = pmod(xxhash64("member"), col("n_cells") * _BRIDGE_SAMPLE_MODULUS) == 0
    return when(is_leader | is_bridge, _all_cells("n_cells")).otherwise(
        _primary_cell("n_cells")
    )


def _pair_unmatched_cells(
    members: DataFrame, threshold: float, cell_bytes: int
) -> DataFrame:
    """Pair cells of unmatched texts (outside a group's largest `known` cluster) with candidate cells.

    Unique shingles never match, so in any similar pair at least one text has *low uniqueness*: its
    unique-shingle ratio is within the pair's mismatch tolerance. Two pairings therefore suffice:
    all unmatched texts with the low-uniqueness texts, and the low-uniqueness unmatched texts with
    the rest of the largest cluster.
    """
    cluster_sizes = members.groupBy("circle", "known").agg(F.sum("size").alias("size"))
    largest_clusters = cluster_sizes.groupBy("circle").agg(
        F.max(struct("size", "known")).alias("largest")
    )
    is_unmatched = col("known") != col("largest.known")
    has_low_uniqueness = (
        col("own_share") <= (1 - threshold) / (1 + threshold) + _ROUNDING_TOLERANCE
    )
    pairings = (
        (is_unmatched, has_low_uniqueness),
        (is_unmatched & has_low_uniqueness, ~is_unmatched & ~has_low_uniqueness),
    )
    side_exprs = [
        when(
            condition,
            struct(lit(pairing_id).alias("pairing"), lit(is_probe).alias("visits")),
        )
        for pairing_id, side_conditions in enumerate(pairings)
        for is_probe, condition in zip((True, False), side_conditions)
    ]
    pairing_members = lookup(
        members, stash(largest_clusters), "circle", "inner"
    ).select(
        "circle",
        "member",
        "size",
        "known",
        "text",
        inline(array_compact(array(*side_exprs))),
    )

    is_probe = col("visits")
    size = col("size")
    join_keys = ["circle", "pairing"]
    cell_counts = pairing_members.groupBy(*join_keys).agg(
        _required_cell_count(when(~is_probe, size), cell_bytes).alias("n_cells"),
        _required_cell_count(when(is_probe, size), cell_bytes).alias("n_stray_cells"),
    )
    cell_counts = stash(cell_counts.filter("n_cells > 0 AND n_stray_cells > 0"))
    candidate_cells = when(is_probe, _all_cells("n_cells")).otherwise(
        _primary_cell("n_cells")
    )
    probe_cells = when(is_probe, _primary_cell("n_stray_cells")).otherwise(
        _all_cells("n_stray_cells")
    )
    return (
        lookup(pairing_members, cell_counts, join_keys, "inner", salt_by="member")
        .withColumn("cell", explode(candidate_cells))
        .withColumn("stray_cell", explode(probe_cells))
    )


def _links(rows: DataFrame, group_keys: list[str], link: Linker) -> DataFrame:
    cells = rows.select(*group_keys, "known", "text").groupBy(*group_keys)
    return checkpoint_and_free_shuffle(
        cells.applyInArrow(lambda cell: link(cell), "node string, neighbour string")
    )


def _link_clusters_in_cell(
    hasher: OrderMinHasher, threshold: float, cell: pa.Table
) -> pa.Table:
    """Return an edge from each merged `known` cluster to the minimum label in its component."""
    cluster_ids = pc.unique(cell["known"]).sort()
    initial_labels = pc.index_in(cell["known"], cluster_ids).to_numpy()
    merged_labels = merge_clusters(
        *hasher.shingles(cell["text"].combine_chunks()), initial_labels, threshold
    )
    edges = np.unique(
        np.stack((initial_labels, merged_labels))[:, initial_labels != merged_labels],
        axis=1,
    )
    return pa.table(
        [cluster_ids.take(endpoints) for endpoints in edges], ["node", "neighbour"]
    )
