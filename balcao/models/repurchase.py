"""Repurchase prediction, with the most recent period held out for evaluation.

Uses the modified BG/NBD model (Batislam, Denizel and Filiztekin, 2007). Each customer has an
individual visit rate and a probability of churning after any visit. Across customers, visit rates
are gamma-distributed and churn probabilities are beta-distributed. The four model parameters are
fitted to the full history before the cutoff, however short, and require no labelled data.
"""

from collections.abc import Callable
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    date_add,
    date_diff,
    element_at,
    log2,
    rint,
    size,
)

from balcao.analytics.customers import aggregate_customer_activity

HORIZON_DAYS = 60

# Weakly informative prior: one visit per 30 days, and 1:10 odds of churning after each visit.
_PRIOR = np.log([1.0, 30.0, 1.0, 10.0])
# Features are binned on a log scale with this many bins per doubling, which keeps the histogram
# small regardless of the number of customers or the length of the history.
_STEPS_PER_DOUBLING = 6


def repurchase_prediction(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's probability of purchasing within the horizon after a cutoff.

    Only customers with a purchase on or before the cutoff are scored. The cutoff is one horizon
    before the latest sale, so the `bought_again` label is known.
    """
    customers = _features_and_labels_at_cutoff(
        aggregate_customer_activity(sales), horizon_days
    )
    gamma_shape, gamma_rate, beta_a, beta_b = _fit(customers)

    shape = gamma_shape + col("repeats")
    rate = gamma_rate + col("age_days")
    recency_factor = F.pow(rate / (rate - col("recency_days")), shape)
    p_alive = 1 / (1 + beta_a / (beta_b + col("repeats")) * recency_factor)
    p_visit_if_alive = 1 - F.pow(rate / (rate + horizon_days), shape)
    probability = (p_alive * p_visit_if_alive).alias("probability")
    return customers.select("customer_id", "recency_days", "bought_again", probability)


def _features_and_labels_at_cutoff(
    customers: DataFrame, horizon_days: int
) -> DataFrame:
    """Build customer features as of one horizon before the latest sale, with repurchase labels."""
    cutoff = date_add(element_at("visits", -1), col("recency_days") - horizon_days)
    history = customers.withColumn("cutoff", cutoff).withColumn(
        "past", F.filter("visits", lambda visit: visit <= col("cutoff"))
    )
    return history.filter("size(past) > 0").select(
        "customer_id",
        (size("past") - 1).alias("repeats"),
        date_diff("cutoff", array_min("past")).alias("age_days"),
        date_diff("cutoff", array_max("past")).alias("recency_days"),
        (size("past") < size("visits")).alias("bought_again"),
    )


def _fit(customers: DataFrame) -> list[float]:
    """Return MAP estimates of the gamma shape and rate, and of both beta shape parameters."""

    def log_bin(value: Column) -> Column:
        exponent = rint(log2(value + 1) * _STEPS_PER_DOUBLING) / _STEPS_PER_DOUBLING
        return rint(F.pow(2, exponent) - 1).cast("int")

    features = (
        col("repeats"),
        col("age_days") - col("recency_days"),
        col("recency_days"),
    )
    histogram = customers.groupBy(*map(log_bin, features)).count().toArrow()
    repeats, active_days, recency_days, weights = (
        column.to_numpy() for column in histogram.columns
    )
    offsets = np.arange(repeats.max(initial=0) + 1)

    def log_rising_factorial(start: float) -> np.ndarray:
        return np.concatenate(([0.0], np.cumsum(np.log(start + offsets))))

    def log_posterior(log_params: np.ndarray) -> float:
        gamma_shape, gamma_rate, beta_a, beta_b = np.exp(log_params)
        shape = gamma_shape + repeats
        log_alive = np.log(beta_b + repeats) - shape * np.log(
            gamma_rate + active_days + recency_days
        )
        log_churned = np.log(beta_a) - shape * np.log(gamma_rate + active_days)
        log_common = (
            log_rising_factorial(gamma_shape)[repeats]
            + log_rising_factorial(beta_b)[repeats]
            + gamma_shape * np.log(gamma_rate)
        )
        log_likelihoods = (
            log_common
            - log_rising_factorial(beta_a + beta_b)[repeats + 1]
            + np.logaddexp(log_alive, log_churned)
        )
        return weights @ log_likelihoods - np.sum((log_params - _PRIOR) ** 2) / 2

    return np.exp(_maximize(log_posterior, _PRIOR)).tolist()


def _maximize(
    objective: Callable[[np.ndarray], float], point: np.ndarray
) -> np.ndarray:
    """Maximize by pattern search along one or two axes, halving the step when no move improves."""
    directions = [
        np.array(direction) for direction in product((0, -1, 1), repeat=len(point))
    ]
    directions, step = [
        direction for direction in directions if np.count_nonzero(direction) <= 2
    ], 1.0
    while step > 1e-3:
        best = max(
            directions, key=lambda direction: objective(point + step * direction)
        )
        point, step = point + step * best, step if best.any() else step / 2
    return point
