"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform estimate and the maximum-likelihood estimates of
each order (Jelinek and Mercer, 1980). Mixture weights are bucketed by the token's longest context
seen in training and by that context's count, rounded down to a power of two. To fit the weights, a
subset of the training documents is held out from the counts (the `DELETED` split), and
expectation-maximisation (EM) maximises its likelihood. Scoring uses the fitted weights with the
counts from all training documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, when

from balcao.llm.arrays import row_sums
from balcao.llm.columns import sanitized_text
from balcao.llm.ngram_counts import (
    CountedBlock,
    CountedCorpus,
    DatasetSplit,
    CorpusTotals,
)

MAX_ORDER = 5

_BUCKETS_PER_ORDER = 64
# Held-out tokens are counted by bucket and by their estimates, quantised to this many steps per
# factor of two. The histogram covers every token but grows only logarithmically with corpus size.
_STEPS_PER_HALVING = 2
_ZERO_PROBABILITY_CODE = 255
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5

_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame, train: Column, order: int = 3, holdout_modulus: int = 10
) -> DataFrame:
    """Train on the documents where `train` is true and return one row of scores per input document.

    Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. To
    score one corpus against another, union them and select the training corpus with `train`. The
    output columns are `doc_id` and:

    * `trained`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`;
    * `score`: the log10 probability of the whole text, and `perplexity` per token;
    * `base_score`: the log10 probability under a baseline unigram model with add-one smoothing.

    All out-of-vocabulary words are treated as a single unknown token. A null or empty text contains
    only the end token, a null `train` is treated as false, and null ids are preserved. Duplicate
    rows are all counted, and identical texts are held out together. With no training documents,
    every token is unknown and every score is 0.
    """
    if not 1 <= order <= MAX_ORDER or holdout_modulus < 2:
        raise ValueError(
            f"The order must be 1 to {MAX_ORDER}, and some documents must be kept."
        )
    text = sanitized_text()
    is_held_out = crc32(text.cast("binary")) % holdout_modulus == 0
    training_split = when(is_held_out, DatasetSplit.DELETED.value).otherwise(
        DatasetSplit.KEPT.value
    )
    split = when(train, training_split).otherwise(DatasetSplit.UNSEEN.value)
    docs_with_split = docs.select(
        col("doc_id").cast("long"), text.alias("text"), split.alias("part")
    )

    corpus = CountedCorpus(docs_with_split, order)
    block_histograms = corpus.map_deleted(
        partial(_count_tokens_by_cell, corpus.kept), "cell long, tokens long"
    )
    histogram = (
        block_histograms.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("cell")
    )
    buckets, estimates = _decode_cells(histogram["cell"].to_numpy(), order)
    weights = fit_mixture_weights(buckets, estimates, histogram["tokens"].to_numpy())
    return corpus.map_all(
        partial(_score_block, corpus.trained, weights), _SCORES_SCHEMA
    ).withColumns(
        {
            "train_tokens": lit(corpus.trained.tokens).cast("long"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )


def fit_mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights per order and bucket, using EM to maximise held-out likelihood.

    `estimates` has one row per order, starting at 0, and one column per histogram entry.
    `token_counts` holds each entry's frequency. Each valid order gets a pseudocount of one to
    prevent zero weights. An empty bucket inherits the weights of the previous bucket.
    """
    orders = np.arange(len(estimates))
    valid_mask = orders[:, None] <= np.repeat(orders, _BUCKETS_PER_ORDER)
    n_buckets = valid_mask.shape[1]
    weights = valid_mask / valid_mask.sum(axis=0)
    for _ in range(_MAX_ITERATIONS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= token_counts / responsibilities.sum(axis=0)
        expected_counts = valid_mask + np.stack(
            [np.bincount(buckets, row, n_buckets) for row in responsibilities]
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum(axis=0)
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    for bucket in np.setdiff1d(np.arange(n_buckets), buckets):
        if bucket % _BUCKETS_PER_ORDER:
            weights[:, bucket] = weights[:, bucket - 1]
    return weights


def _estimate_probabilities(
    totals: CorpusTotals, block: CountedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability estimate for each order, starting at 0."""
    order, n_tokens = block.counts.shape
    estimates = np.zeros((order + 1, n_tokens))
    estimates[0] = 1 / (totals.distinct_tokens + 1)
    buckets = np.zeros(n_tokens, np.int64)
    context_counts = np.full(n_tokens, totals.tokens)
    for n, counts in enumerate(block.counts, 1):
        context_seen = context_counts > 0
        np.divide(counts, context_counts, out=estimates[n], where=context_seen)
        np.copyto(
            buckets,
            n * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1] - 1,
            where=context_seen,
        )
        # Every word is followed by a token, so a context's count equals its n-gram count.
        context_counts = np.roll(counts, 1)
        context_counts[block.offsets[:-1]] = totals.documents
    return buckets, estimates


def _count_tokens_by_cell(totals: CorpusTotals, block: CountedBlock) -> pa.Table:
    """Count tokens by cell, an integer key packing the bucket and one byte per quantised estimate."""
    cells, estimates = _estimate_probabilities(totals, block)
    for row in estimates:
        with np.errstate(divide="ignore"):
            codes = np.clip(
                np.rint(-_STEPS_PER_HALVING * np.log2(row)), 0, _ZERO_PROBABILITY_CODE
            )
        cells = cells << 8 | codes.astype(np.int64)
    return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "tokens"])


def _decode_cells(cells: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    codes = cells >> 8 * np.arange(order, -1, -1)[:, None] & 0xFF
    estimates = np.where(
        codes == _ZERO_PROBABILITY_CODE, 0.0, np.exp2(-codes / _STEPS_PER_HALVING)
    )
    return cells >> 8 * (order + 1), estimates


def _score_block(
    totals: CorpusTotals, weights: np.ndarray, block: CountedBlock
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(totals, block)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    baseline_probs = (block.counts[0] + 1) / (
        totals.tokens + totals.distinct_tokens + 1
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trained": np.full(len(block.doc_ids), block.part != DatasetSplit.UNSEEN),
            "n_tokens": np.diff(block.offsets),
            "n_known": row_sums(block.counts[0] > 0, block.offsets),
            "base_score": row_sums(np.log10(baseline_probs), block.offsets),
            "score": row_sums(np.log10(interpolated_probs), block.offsets),
        }
    )
