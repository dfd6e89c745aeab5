"""Test rule ensemble fitting, compilation to Spark expressions and accuracy on unseen text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, struct

from balcao.llm.quality_classifier import fit_quality_model, score_quality
from balcao.llm.rule_ensemble import fit_rule_ensemble
from balcao.llm.text_statistics import STATISTICS, measure
from balcao.session import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    junk,
    paragraphs,
)


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_text_statistics_match_hand_computed_values():
    empty_stats, actual = measure(
        pa.array(["", "Ab 12 #!\nAb 12 #!\nlong, ab"])
    ).to_pylist()
    assert empty_stats == dict.fromkeys(STATISTICS, 0)
    word_and_line_stats = [8, 19 / 8, 7 / 8, 4 / 8, 10 / 56, 1 / 8, 8 / 3, 1 / 3]
    char_stats = [count / 26 for count in (2, 4, 1, 2, 2)]
    assert list(actual.values()) == pytest.approx(word_and_line_stats + char_stats)


def test_learns_conjunction_from_noisy_labels_and_compiles_to_spark(spark):
    rng = np.random.default_rng(0)
    train_data, test_data = (
        {name: rng.random(3000) for name in "abcd"} for _ in range(2)
    )

    def get_true_labels(features):
        return (features["a"] > 0.3) & (features["b"] < 0.6)

    noisy_labels = get_true_labels(train_data) ^ (rng.random(3000) < 0.05)
    model = fit_rule_ensemble(train_data, noisy_labels.astype(float), penalty=0.3)
    assert 0 < len(model.weights) < 20
    assert "a > 0.3" in str(model) or "a > 0.29" in str(model)

    df = spark.createDataFrame(pa.table(test_data))
    scores = df.select(model.probability(struct(*"abcd"))).toArrow()[0].to_numpy()
    log_odds = model.intercept + sum(
        weight * np.all([condition.holds(test_data) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores > 0.5) == get_true_labels(test_data)) > 0.98


def test_classifies_unlabeled_documents_and_scores_edge_cases(spark):
    quality = [int(n % 4 > 0) for n in range(400)]
    texts = [
        (paragraphs if label else junk)(n, 30 + n % 200)
        for n, label in enumerate(quality)
    ]
    docs = documents(spark, [*texts, paragraphs(0, 100_000), *EDGE_CASE_TEXTS])
    docs = docs.withColumns(
        {"quality": lit(0), "score": lit("?"), "_statistics": lit(7)}
    )
    label_rows = [
        *enumerate(quality[:200]),
        (1, 1),
        (2, None),
        (3, 5),
        (None, 0),
        (9999, 0),
    ]

    actual = sorted(
        score_quality(
            docs, fit_quality_model(docs, labels(spark, label_rows))
        ).collect()
    )
    assert [row.predicted for row in actual[200:401]] == [*quality[200:], 1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    assert actual[401].score == actual[402].score
    assert actual[0]["_statistics"] == 7


@pytest.mark.parametrize(
    ("known", "bound", "score"),
    [
        ([], 9, 1 / 2),
        ([(0, 1), (1, 1), (2, 1)], 9, 4 / 5),
        ([(0, 1), (1, 1), (2, 1)], 2, 3 / 4),
        ([(0, 1), (0, 0)], 9, 1 / 3),
    ],
)
def test_falls_back_to_smoothed_prior_without_both_classes(spark, known, bound, score):
    docs = documents(spark, ["a", "b c", None])
    model = fit_quality_model(docs, labels(spark, known), max_examples=bound)
    assert collect_ordered(score_quality(docs, model), "score") == pytest.approx(
        [score] * 3
    )


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        score_quality(docs, fit_quality_model(docs, labels(spark, [(0, 1)]))).collect()
        == []
    )
