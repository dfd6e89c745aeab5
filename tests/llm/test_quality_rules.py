"""Test that base quality counts are exact and outlier detection is robust to masking."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from balcao.llm.quality_rules import evaluate_document_quality
from balcao.llm.robust_covariance import chi_square_quantile, compute_robust_distances
from balcao.session import literal_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    paragraphs,
)


def counts_by_brute_force(text):
    content = (text or "").encode()
    words = [word.decode() for word in content.split()]
    lines = [line for line in content.split(b"\n") if line.split()]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + i for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(content.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * np.log(2))


def test_distances_are_robust_to_one_third_outliers(spark, as_if_large):
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = np.random.default_rng(0).multivariate_normal([0, 0, 0], covariance, 6000)
    # The outliers overlap the inliers on each feature but violate their correlation structure.
    points = np.vstack([inliers, inliers[:3000] + [2.5, -2.5, 0]])
    table = pa.table([np.arange(len(points)), *points.T], ["id", "a", "b", "c"])
    df = spark.createDataFrame(table).withColumns({"group": lit(1), "fit": lit(True)})

    actual = (
        compute_robust_distances(df, dict.fromkeys("abc", 1e-3)).toArrow().sort_by("id")
    )
    distances = actual["squared_distance"].to_numpy()
    expected = np.einsum("ni,ij,nj->n", points, np.linalg.inv(covariance), points)
    assert distances == pytest.approx(expected, rel=0.2, abs=0.3)
    assert distances[6000:].min() > chi_square_quantile(0.9999, 3)


def test_counts_are_exact_and_outliers_are_detected_per_group(spark, capsys):
    def make_repetitive_text(length):
        return " ".join([*"abcde", *(f"w{n}" for n in range(length - 10)), *"abcde"])

    edge_cases = [
        *EDGE_CASE_TEXTS,
        make_repetitive_text(50),
        make_repetitive_text(49),
        "a a a a a",
        "a a a a a a",
        "x\n \nx\r\n \nx",
    ]
    groups = {
        ("pt", "news"): [paragraphs(n, 60 + 5 * n) for n in range(60)]
        + [paragraphs(0, 50_000)],
        ("pt", "shop"): [junk(3 * n, 100) for n in range(40)],
        (None, "news"): [junk(0, 100)],
        (None, None): edge_cases,
    }
    rows = [(text, *group) for group, texts in groups.items() for text in texts]
    rows += [(junk(n, 100), "pt", "news") for n in range(15)]
    docs = literal_table(
        spark, [(n, *row, None) for n, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )
    quality_df = evaluate_document_quality(
        docs.withColumns({name: lit("?") for name in ("kept", "group", "words")})
    )
    actual = sorted(quality_df.collect())

    assert [row[1:7] for row in actual] == [
        counts_by_brute_force(text) for text, *_ in rows
    ]
    assert all(row.kept for row in actual[:102])
    assert not any(row.kept or row.base_failed for row in actual[-15:])
    assert all(
        (row.kept, row.distance) == (False, None) for row in actual if row.base_failed
    )
    quality_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(documents(spark, [])).collect() == []
