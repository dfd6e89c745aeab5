"""Compute corpus-wide n-gram counts and join them back to every occurrence.

A join with one row per token would shuffle many times the corpus size. Instead, documents are
stored in blocks of a few megabytes. Each block pre-aggregates its n-grams and sends them as packed
requests to shards partitioned by hash. Each shard sums the counts and responds with the totals in
request order, so the hashes need not be shuffled back. Even a very frequent n-gram takes only one
entry per block, and the shard count scales with the token count, so shard size stays constant.

N-grams are identified by 64-bit hashes. Nothing is pruned, capped or broadcast.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    length,
    lit,
    monotonically_increasing_id,
)

from balcao.llm.arrays import from_binary, lengths_to_offsets, to_binary, to_lists
from balcao.llm.tasks import prepare
from balcao.llm.words import ngram_hashes, split_words
from balcao.operators.joins import union_all
from balcao.sources.scratch import checkpoint_rows, checkpoint_and_free_shuffle

_NGRAMS_PER_SHARD = 1 << 20
# Words are never empty, so the empty string's hash is safe to use for the end-of-document token.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b"")
# Counts are packed as one byte each. This sentinel means the count is in the overflow list.
_OVERFLOW_MARKER = 255

_PACKED_COUNTS_SCHEMA = "struct<small: binary, large: binary>"
_BLOCK_SCHEMA = "part int, doc_ids array<long>, offsets array<long>, vocabulary binary, codes binary"
_COUNT_REQUEST_SCHEMA = (
    f"shard int, block long, part int, hashes binary, counts {_PACKED_COUNTS_SCHEMA}"
)
_COUNT_RESPONSE_SCHEMA = f"shard int, block long, trained {_PACKED_COUNTS_SCHEMA}, kept {_PACKED_COUNTS_SCHEMA}, n_trained long, n_kept long"


class DatasetSplit(IntEnum):
    """The split a document belongs to. Training documents are `KEPT` or `DELETED` (held out)."""

    KEPT = 0
    DELETED = 1
    UNSEEN = 2


@dataclass(frozen=True)
class CorpusTotals:
    """Document and token counts for a corpus, including one end token per document."""

    documents: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class CountedBlock:
    """A document block. Row n - 1 of `counts` holds the count of the n-gram ending at each token."""

    part: DatasetSplit
    doc_ids: pa.Array
    offsets: np.ndarray
    counts: np.ndarray


class CountedCorpus:
    """N-gram counts for a DataFrame of `doc_id`, `text` and `part`.

    Counts are computed eagerly and checkpointed to the cluster's shared directory. `trained` holds
    the totals for all training documents, and `kept` the totals excluding held-out documents.
    """

    def __init__(self, docs: DataFrame, order: int):
        spark = docs.sparkSession
        prepare(spark)
        blocks = docs.mapInArrow(_make_blocks, _BLOCK_SCHEMA)
        self._blocks = checkpoint_rows(
            blocks.withColumn("block", monotonically_increasing_id())
        )
        self._order = order

        split_sizes = np.zeros((len(DatasetSplit), 2), np.int64)
        doc_count = F.sum(F.size("doc_ids"))
        token_count = F.sum(array_max("offsets"))
        for split, *size in (
            self._blocks.groupBy("part").agg(doc_count, token_count).collect()
        ):
            split_sizes[split] = size
        min_shards = math.ceil(split_sizes[:, 1].sum() / _NGRAMS_PER_SHARD)
        n_shards = max(min_shards, spark.sparkContext.defaultParallelism)

        # Process orders sequentially so that only one order's requests are on disk at a time.
        responses = [self._exchange(n, n_shards) for n in range(1, order + 1)]
        self._answers = union_all(responses)
        n_trained, n_kept = (
            responses[0].agg(F.sum("n_trained"), F.sum("n_kept")).first()
        )
        self.kept = CorpusTotals(*split_sizes[DatasetSplit.KEPT].tolist(), n_kept or 0)
        self.trained = CorpusTotals(
            *(
                split_sizes[DatasetSplit.KEPT] + split_sizes[DatasetSplit.DELETED]
            ).tolist(),
            n_trained or 0,
        )

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to every block, using counts from all training documents."""
        return self._map(lit(True), "trained", func, schema)

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to the held-out blocks, using counts from the `KEPT` split."""
        return self._map(
            col("part") == DatasetSplit.DELETED.value, "kept", func, schema
        )

    def _exchange(self, order: int, n_shards: int) -> DataFrame:
        requests = self._blocks.mapInArrow(
            partial(_build_count_requests, order, n_shards), _COUNT_REQUEST_SCHEMA
        )
        responses = requests.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA
        )
        return checkpoint_and_free_shuffle(responses).withColumn("order", lit(order))

    def _map(
        self, block_filter: Column, counts_col: str, func: Callable, schema: str
    ) -> DataFrame:
        orders = range(1, self._order + 1)

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block = _Block(blocks, 0)
            counts_by_order = [
                block.spread(n, responses.filter(pc.field("order") == n))
                for n in orders
            ]
            return func(
                CountedBlock(
                    block.part, block.doc_ids, block.offsets, np.stack(counts_by_order)
                )
            )

        responses = self._answers.select(
            "block", "order", "shard", col(counts_col).alias("counts")
        )
        grouped_responses = responses.filter(length("counts.small") > 0).groupBy(
            "block"
        )
        blocks = self._blocks.filter(block_filter).groupBy("block")
        return blocks.cogroup(grouped_responses).applyInArrow(process_block, schema)


class _Block:
    """A deserialised block of tokenised documents."""

    def __init__(self, blocks: pa.Table | pa.RecordBatch, row: int):
        self.number = blocks["block"][row].as_py()
        self.part = DatasetSplit(blocks["part"][row].as_py())
        self.doc_ids = blocks["doc_ids"][row].values
        self.offsets = blocks["offsets"][row].values.to_numpy()
        vocabulary = np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64)
        self._tokens = vocabulary[_decompress(blocks["codes"][row].as_py())]

    def ngrams(self, order: int) -> np.ndarray:
        return ngram_hashes(self._tokens, self.offsets, order)

    def spread(self, order: int, responses: pa.Table) -> np.ndarray:
        """Return each token's n-gram count, given responses for the sorted distinct n-grams."""
        _, inverse_indices = np.unique(self.ngrams(order), return_inverse=True)
        return _unpack_counts(responses.sort_by("shard")["counts"])[inverse_indices]


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in pc.unique(batch["part"]):
            docs = batch.filter(pc.equal(batch["part"], split))
            words = split_words(docs["text"])
            vocabulary = np.append(
                words.vocabulary_hashes(), np.uint64(_END_TOKEN_HASH)
            )
            codes = np.insert(words.codes, words.offsets[1:], len(vocabulary) - 1)
            offsets = words.offsets + np.arange(len(words.offsets))
            yield pa.record_batch(
                {
                    "part": pa.array([split]),
                    "doc_ids": to_lists(docs["doc_id"], [0, len(docs)]),
                    "offsets": to_lists(offsets, [0, len(offsets)]),
                    "vocabulary": [vocabulary.tobytes()],
                    "codes": [_compress(codes)],
                }
            )


def _build_count_requests(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each block's sorted distinct n-grams into one request row per target shard."""
    for block in (_Block(batch, row) for batch in batches for row in range(len(batch))):
        hashes, counts = np.unique(block.ngrams(order), return_counts=True)
        shard_ids = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        offsets = np.append(starts, len(hashes))
        yield pa.record_batch(
            {
                "shard": shard_ids[starts],
                "block": np.full(len(starts), block.number),
                "part": np.full(len(starts), block.part, np.int32),
                "hashes": to_binary(hashes, offsets),
                "counts": _pack_counts(counts, offsets),
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts. Only the first response row carries its distinct n-gram totals."""
    hashes, offsets = from_binary(requests["hashes"].combine_chunks(), np.uint64)
    counts = _unpack_counts(requests["counts"])
    request_splits = requests["part"].to_numpy()
    lengths = np.diff(offsets)
    ngram_splits = np.repeat(request_splits.astype(np.int8), lengths)
    _, inverse_indices = np.unique(hashes, return_inverse=True)
    train_counts = np.bincount(
        inverse_indices, counts * (ngram_splits != DatasetSplit.UNSEEN)
    ).astype(np.int64)
    kept_counts = np.bincount(
        inverse_indices, counts * (ngram_splits == DatasetSplit.KEPT)
    ).astype(np.int64)
    holdout_offsets = lengths_to_offsets(
        lengths * (request_splits == DatasetSplit.DELETED)
    )
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "trained": _pack_counts(train_counts[inverse_indices], offsets),
            "kept": _pack_counts(
                kept_counts[inverse_indices[ngram_splits == DatasetSplit.DELETED]],
                holdout_offsets,
            ),
            "n_trained": is_first * np.count_nonzero(train_counts),
            "n_kept": is_first * np.count_nonzero(kept_counts),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    columns = [
        to_binary(np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets),
        to_binary(counts[overflow_indices], np.searchsorted(overflow_indices, offsets)),
    ]
    return pa.StructArray.from_arrays(columns, ["small", "large"])


def _unpack_counts(packed_counts: pa.ChunkedArray) -> np.ndarray:
    inline_counts, overflow_counts = packed_counts.combine_chunks().flatten()
    counts = from_binary(inline_counts)[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = from_binary(overflow_counts, np.int64)[0]
    return counts


def _compress(codes: np.ndarray) -> bytes:
    """Split 32-bit codes into byte planes (byte shuffle) and compress them with Zstandard."""
    return zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), level=1)


def _decompress(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.column_stack(byte_planes).view(np.int32).ravel()
