"""Tests that models outperform simple baselines on holdout data and handle edge case feeds."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from balcao.models import (
    anomalies,
    categories,
    forecast,
    queries,
    recommendations,
    repurchase,
)
from balcao.silver.layer import SilverViews
from balcao.silver.products import PRODUCTS
from tests.compare import assert_tables_equal, expected, sorted_rows
from tests.samples import at, make_feed_df, product, quote

# Maps each model query to the output column that must never be null.
OUTPUTS = {
    queries.customer_clusters: "cluster_id",
    queries.repurchase_prediction: "probability",
    queries.revenue_forecast: "forecast_revenue",
    queries.category_prediction: "predicted_category",
    queries.product_recommendations: "score",
    queries.quote_anomaly_scores: "anomaly_score",
}


@pytest.fixture(scope="module")
def silver(spark, medium_feeds):
    return SilverViews.of_export(spark, medium_feeds)


@pytest.fixture(scope="module")
def last_day(silver):
    return silver.valid_sales.agg(F.max("sale_date")).first()[0]


@pytest.mark.parametrize("query", OUTPUTS, ids=lambda query: query.__name__)
def test_models_handle_edge_case_tiny_and_empty_feeds(
    spark, awkward_feeds, tidy_feeds, empty_feeds, query
):
    folders = (awkward_feeds, tidy_feeds, empty_feeds)
    edge_case_result, tiny_result, empty_result = (
        query(spark, folder).toArrow() for folder in folders
    )
    assert edge_case_result.num_rows > 0
    assert empty_result.num_rows == 0
    assert (
        edge_case_result.schema.types
        == tiny_result.schema.types
        == empty_result.schema.types
    )
    assert all(
        result[OUTPUTS[query]].to_pandas().notna().all()
        for result in (edge_case_result, tiny_result)
    )


def test_clusters_converge_with_lower_inertia_than_revenue_quintiles(
    spark, medium_feeds
):
    result = queries.customer_clusters(spark, medium_feeds).toArrow()
    rfm_columns = ["customer_id", "recency_days", "purchase_days", "revenue"]
    expected_rfm = expected(medium_feeds, "customer_rfm_scores")
    assert_tables_equal(result.select(rfm_columns), expected_rfm.select(rfm_columns))

    customers = result.to_pandas().sort_values(["revenue", "customer_id"])
    log_features = np.log(customers[rfm_columns[1:]].to_numpy(float) + [1, 0, 0])
    features = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    clusters = customers.cluster_id.to_numpy()
    indices = np.arange(len(features))
    quintiles = indices * 5 // len(features)
    assert set(clusters) == set(range(5))
    assert (squared_distances(clusters).argmin(axis=1) == clusters).mean() >= 0.95
    assert (
        squared_distances(clusters)[indices, clusters].sum()
        < squared_distances(quintiles)[indices, quintiles].sum()
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_repurchase_model_outperforms_recency_and_constant_baselines(
    spark, medium_feeds, last_day
):
    result = queries.repurchase_prediction(spark, medium_feeds).toArrow()
    cutoff = f"DATE '{last_day}' - 60"
    expected_sql = f"""
        SELECT customer_id, ({cutoff} - max(sale_date) FILTER (sale_date <= {cutoff}))::INTEGER
            AS recency_days, max(sale_date) > {cutoff} AS bought_again
        FROM result GROUP BY customer_id HAVING recency_days IS NOT NULL
    """
    assert_tables_equal(
        result.drop_columns("probability"),
        expected(medium_feeds, "valid_sales", expected_sql),
    )

    predictions = result.to_pandas()
    y_prob = predictions.probability
    y_true = predictions.bought_again
    assert y_prob.between(0, 1).all()
    assert area_under_curve(y_prob, y_true) > area_under_curve(
        -predictions.recency_days, y_true
    )
    assert ((y_prob - y_true) ** 2).mean() < y_true.var(ddof=0)


@pytest.mark.parametrize(
    ("first", "last"),
    [
        ("2025-10-10", "2026-12-31"),
        ("2025-02-01", "2025-05-25"),
        ("2025-02-01", "2025-06-10"),
        ("2025-01-01", "2026-12-31"),
    ],
)
def test_repurchase_model_outperforms_baselines_across_history_lengths(
    spark, large_feeds, first, last
):
    sales_df = SilverViews.of_export(spark, large_feeds).valid_sales
    period_sales_df = sales_df.where(f"sale_date BETWEEN '{first}' AND '{last}'")
    predictions = (
        repurchase.repurchase_prediction(period_sales_df).toArrow().to_pandas()
    )
    y_prob = predictions.probability
    y_true = predictions.bought_again
    assert area_under_curve(y_prob, y_true) > area_under_curve(
        -predictions.recency_days, y_true
    )
    assert ((y_prob - y_true) ** 2).mean() < y_true.var(ddof=0)


def test_repurchase_model_has_no_holdout_leakage(silver, last_day):
    sales_df = silver.valid_sales
    sale_date = col("sale_date")
    filtered_df = sales_df.where(
        (sale_date <= last_day - timedelta(60)) | (sale_date == last_day)
    )
    original_probs, filtered_probs = (
        dict(
            sorted_rows(
                repurchase.repurchase_prediction(df).select(
                    "customer_id", "probability"
                )
            )
        )
        for df in (sales_df, filtered_df)
    )
    assert filtered_probs == pytest.approx(original_probs, abs=1e-6)


def test_forecast_outperforms_trailing_mean_baseline(spark, large_feeds):
    result = queries.revenue_forecast(spark, large_feeds).toArrow()
    expected_sql = """
        SELECT category, sale_date, revenue AS actual_revenue,
            (sum(revenue) FILTER (age BETWEEN 28 AND 55) OVER own)::DOUBLE / 28 AS baseline_revenue
        FROM (SELECT *, max(sale_date) OVER () - sale_date AS age FROM result)
        WINDOW own AS (PARTITION BY category)
        QUALIFY age < 28 AND sum(revenue) FILTER (age >= 28) OVER own > 0
    """
    expected_table = expected(large_feeds, "revenue_trend", expected_sql)
    assert_tables_equal(result.drop_columns("forecast_revenue"), expected_table)

    daily_revenue = result.to_pandas()
    predictions = daily_revenue[["forecast_revenue", "baseline_revenue"]]
    errors = (
        predictions.sub(daily_revenue.actual_revenue.astype(float), axis="index")
        .abs()
        .sum()
    )
    assert (daily_revenue.forecast_revenue >= 0).all()
    assert errors.forecast_revenue < errors.baseline_revenue


def test_forecast_learns_weekly_seasonality_from_training_period_only(spark):
    dates_df = spark.range(7 * 14).selectExpr(
        "date'2025-01-06' + int(id) AS sale_date", "id"
    )
    sales_df = dates_df.selectExpr(
        "sale_date",
        "'P1' AS product_id",
        "1 AS quantity",
        "decimal(if(id >= 70, 9999, if(dayofweek(sale_date) = 7, 400, 100))) AS revenue",
    )
    products_df = PRODUCTS.build(make_feed_df(spark, "raw_products", [product()]))
    results = forecast.revenue_forecast(sales_df, products_df).collect()
    assert len(results) == 28
    for row in results:
        assert row.forecast_revenue == pytest.approx(
            400 if row.sale_date.weekday() == 5 else 100
        )


def test_category_prediction_meets_accuracy_threshold_on_new_products(
    spark, medium_feeds
):
    result = queries.category_prediction(spark, medium_feeds).toArrow()
    expected_sql = """
        SELECT product_id, category FROM result
        WHERE product_id IS NOT NULL
            AND (category IS NOT NULL AND created_at < '2025-02-01') IS NOT TRUE
    """
    expected_table = expected(medium_feeds, "silver_products", expected_sql)
    assert_tables_equal(result.drop_columns("predicted_category"), expected_table)
    labelled = result.to_pandas().dropna(subset="category")
    assert (labelled.category == labelled.predicted_category).mean() >= 0.7


def test_category_prediction_ignores_case_and_existing_category(spark):
    new_product_fields = {
        "created_at": at("2025-06-01"),
        "category": "Casa",
        "brand": None,
    }
    raw_products = [
        *(product(f"M{n}", product_name="Mesa Grande") for n in range(3)),
        *(
            product(f"V{n}", product_name="Vaso Grande", category="Jardim ")
            for n in range(2)
        ),
        product("upper", product_name="VASO", **new_product_fields),
        product("long", product_name="xyz " * 3000 + "vaso", **new_product_fields),
        product("nameless", product_name=None, **new_product_fields),
    ]
    products_df = PRODUCTS.build(make_feed_df(spark, "raw_products", raw_products))

    def predict(training_cutoff):
        predictions_df = categories.predict_categories(products_df, training_cutoff)
        return dict(sorted_rows(predictions_df.drop("category")))

    expected_categories = {"upper": "Jardim ", "long": "Jardim ", "nameless": "Casa"}
    assert predict(date(2025, 1, 1)) == expected_categories
    assert set(predict(date(2000, 1, 1)).values()) == {None}


def test_recommendations_outperform_popularity_baseline_on_holdout(silver, last_day):
    is_train = col("sale_date") <= last_day - timedelta(60)
    train_df = silver.valid_sales.where(is_train)
    holdout_df = silver.valid_sales.where(~is_train)
    train_pairs, holdout_pairs = (
        set(sorted_rows(df.select("customer_id", "product_id")))
        for df in (train_df, holdout_df)
    )
    result_df = recommendations.product_recommendations(
        train_df, silver.products, silver.customers
    )
    recommended_pairs = set(sorted_rows(result_df.select("customer_id", "product_id")))

    customers = [
        customer for (customer,) in sorted_rows(silver.customers.select("customer_id"))
    ]
    assert Counter(customer for customer, _ in recommended_pairs) == dict.fromkeys(
        customers, 10
    )
    assert not recommended_pairs & train_pairs

    popularity_ranking = [
        product
        for product, _ in Counter(p for _, p in sorted(train_pairs)).most_common()
    ]
    baseline_pairs = {
        pair
        for c in customers
        for pair in [(c, p) for p in popularity_ranking if (c, p) not in train_pairs][
            :10
        ]
    }
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_recommendations_match_brute_force_scoring(spark, small_feeds):
    silver = SilverViews.of_export(spark, small_feeds)
    category_by_item = dict(
        sorted_rows(silver.products.select("product_id", "category"))
    )
    purchases = defaultdict(set)
    item_buyers = Counter()
    category_buyers = Counter()
    for customer, item in set(
        sorted_rows(silver.valid_sales.select("customer_id", "product_id"))
    ):
        purchases[customer].add(item)
        if item in category_by_item:
            item_buyers[item] += 1
            category_buyers[category_by_item[item]] += 1

    def score(customer, item):
        same_category_count = sum(
            category_by_item[p] == category_by_item[item]
            for p in purchases[customer] & category_by_item.keys()
        )
        return (
            same_category_count
            * (item_buyers[item] / max(category_buyers[category_by_item[item]], 1))
            + item_buyers[item] / item_buyers.total() * recommendations.PRIOR_PURCHASES
        )

    scores_by_customer = defaultdict(dict)
    for row in queries.product_recommendations(spark, small_feeds).collect():
        assert row.score == pytest.approx(score(row.customer_id, row.product_id))
        scores_by_customer[row.customer_id][row.recommendation_rank] = row.score
    assert len(scores_by_customer) == silver.customers.count()
    for customer, scores in scores_by_customer.items():
        expected_scores = sorted(
            (score(customer, p) for p in category_by_item.keys() - purchases[customer]),
            reverse=True,
        )
        assert scores == pytest.approx(dict(enumerate(expected_scores[:10], start=1)))


def test_detects_injected_high_and_low_quote_anomalies(spark):
    # Synthetic quotes from a high-priced and a low-priced competitor, some scaled to be anomalies.
    rng = random.Random(3)
    markups = {"dear": 1.3, "cheap": 0.65}
    verdict_by_factor = {
        0.1: "TOO_LOW",
        0.7: "TOO_LOW",
        1.5: "TOO_HIGH",
        10: "TOO_HIGH",
    }
    prices = {f"P{i}": rng.uniform(20, 900) for i in range(100)}
    raw_quotes, expected_verdicts = [], {}
    for i, (item, price) in enumerate(prices.items()):
        for day, competitor in enumerate([*markups] * 4, start=1):
            factor = [*verdict_by_factor][i % 4] if day == 1 and i < 40 else 1
            quoted_price = (
                price * markups[competitor] * factor * rng.uniform(0.96, 1.04)
            )
            collected_at = f"2025-06-0{day}"
            raw_quotes.append(
                quote(
                    item,
                    competitor=competitor,
                    competitor_price=quoted_price,
                    collected_at=collected_at,
                )
            )
            expected_verdicts[item, at(collected_at)] = verdict_by_factor.get(
                factor, "PLAUSIBLE"
            )
    raw_products = [
        product(item, current_price=price)
        for item, price in prices.items()
        if item != "P3"
    ]

    products_df = PRODUCTS.build(make_feed_df(spark, "raw_products", raw_products))
    results = anomalies.score_quote_anomalies(
        make_feed_df(spark, "raw_quotes", raw_quotes * 2), products_df
    ).collect()
    assert len(results) == len(raw_quotes)
    assert {
        (row.product_id, row.collected_at): row.verdict for row in results
    } == expected_verdicts
