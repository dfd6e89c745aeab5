"""Test distributed n-gram counts and scores against an in-memory reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from balcao.llm.arrays import to_lists
from balcao.llm.language_model import fit_mixture_weights, score_documents
from balcao.llm.ngram_counts import CountedCorpus, DatasetSplit, CorpusTotals
from balcao.session import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), "end"]


def extract_ngrams(text, order):
    padded = ["start"] * (order - 1) + tokenize_text(text)
    return [tuple(padded[n : n + order]) for n in range(len(padded) - order + 1)]


def generate_markov_text(seed, length):
    """Generate text from a first-order Markov chain, so context helps predict the next word."""
    rng, words = random.Random(seed), [0]
    for _ in range(length):
        words.append(
            (words[-1] * 7 + 1) % 60 if rng.random() < 0.7 else rng.randrange(60)
        )
    return " ".join(f"W{word}" for word in words)


class ReferenceModel:
    def __init__(self, texts):
        self.ngrams = Counter(
            g for text in texts for n in (1, 2, 3) for g in extract_ngrams(text, n)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())
        self.distinct = sum(len(ngram) == 1 for ngram in self.ngrams)

    def events(self, texts):
        """Return each token's bucket and its probability estimates, one row per n-gram order."""
        buckets, estimates = [], []
        for trigram in (ngram for text in texts for ngram in extract_ngrams(text, 3)):
            suffixes = [trigram[n:] for n in (2, 1, 0) if self.contexts[trigram[n:-1]]]
            probs = [
                self.ngrams[ngram] / self.contexts[ngram[:-1]] for ngram in suffixes
            ]
            buckets.append(
                64 * len(suffixes) + self.contexts[suffixes[-1][:-1]].bit_length() - 1
            )
            estimates.append([1 / (self.distinct + 1), *probs, 0, 0][:4])
        return np.array(buckets), np.array(estimates).T


TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_markov_text(n, n) for n in range(150)),
    generate_markov_text(0, 20_000),
]


def test_per_token_ngram_counts_match_reference(spark, as_if_large):
    def get_trigram_counts(block):
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "counts": to_lists(block.counts[2], block.offsets),
            }
        )

    texts = [text or "" for text in TEXTS]
    docs = documents(spark, texts).selectExpr(
        "doc_id", "text", "int(doc_id % 3) AS part"
    )
    corpus = CountedCorpus(docs, order=3)
    for map_fn, totals, splits, output_slice in (
        (
            corpus.map_all,
            corpus.trained,
            (DatasetSplit.KEPT, DatasetSplit.DELETED),
            slice(None),
        ),
        (
            corpus.map_deleted,
            corpus.kept,
            (DatasetSplit.KEPT,),
            slice(DatasetSplit.DELETED, None, 3),
        ),
    ):
        train_texts = [text for n, text in enumerate(texts) if n % 3 in splits]
        model = ReferenceModel(train_texts)
        assert totals == CorpusTotals(
            len(train_texts), model.contexts[()], model.distinct
        )
        assert dict(
            map_fn(get_trigram_counts, "doc_id long, counts array<long>").collect()
        ) == {
            n: [model.ngrams[ngram] for ngram in extract_ngrams(texts[n], 3)]
            for n in range(len(texts))[output_slice]
        }


def test_scores_match_reference_and_beat_unigram_baseline_on_unseen_texts(spark):
    train_texts = [text or "" for n, text in enumerate(TEXTS) if n % 5]
    is_held_out = {text: zlib.crc32(text.encode()) % 10 == 0 for text in train_texts}
    tuning_model = ReferenceModel(
        [text for text in train_texts if not is_held_out[text]]
    )
    buckets, estimates = tuning_model.events(
        [text for text in train_texts if is_held_out[text]]
    )
    weights = fit_mixture_weights(buckets, estimates, np.ones(len(buckets)))
    model = ReferenceModel(train_texts)
    total = model.contexts[()]

    docs = documents(spark, TEXTS).withColumns({"part": lit("?"), "score": lit("?")})
    actual = sorted(score_documents(docs, col("doc_id") % 5 != 0).collect())
    assert len(actual) == len(TEXTS)
    for row, text in zip(actual, TEXTS):
        counts = [model.ngrams[(token,)] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 1) / (total + model.distinct + 1)) for count in counts
        )
        buckets, estimates = model.events([text])
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert (row.trained, row.train_tokens) == (row.doc_id % 5 != 0, total)
        assert row.base_score == pytest.approx(base_score)
        # score_documents fits its weights on rounded estimates, so allow a small tolerance.
        score = np.log10((weights[:, buckets] * estimates).sum(axis=0)).sum()
        assert row.score == pytest.approx(score, abs=0.05 * row.n_tokens**0.5, rel=0.02)
    unseen_rows = [row for row in actual if not row.trained and row.n_tokens > 30]
    assert all(row.score > row.base_score for row in unseen_rows)


def test_expectation_maximization_recovers_known_mixture():
    # Three token types, each with nonzero probability under only one order, in two bigram buckets.
    buckets = np.repeat([128, 131], 3)
    estimates = np.tile(np.eye(3), 2)
    weights = fit_mixture_weights(
        buckets, estimates, np.array([1, 3, 6, 5, 4, 1]) * 10_000
    )
    assert weights[:, 128] == pytest.approx([0.1, 0.3, 0.6], abs=1e-3)
    assert weights[:, 130] == pytest.approx(weights[:, 128])
    assert weights[:, 131] == pytest.approx([0.5, 0.4, 0.1], abs=1e-3)
    assert weights[:, 64].tolist() == [0.5, 0.5, 0]
    assert weights.sum(axis=0) == pytest.approx(1)


def test_handles_empty_training_set_null_ids_and_empty_input(spark):
    docs = literal_table(
        spark, [(None, "a b"), (None, "a b")], "doc_id long, text string"
    )
    actual = score_documents(docs, col("doc_id") > 0, order=2).collect()
    assert [row[:6] for row in actual] == [(None, False, 3, 0, 0, 0)] * 2
    assert score_documents(docs.limit(0), lit(True)).collect() == []
