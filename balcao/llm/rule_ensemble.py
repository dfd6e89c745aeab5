"""A RuleFit classifier: a sparse ensemble of weighted rules (Friedman and Popescu, 2008).

Shallow boosted trees are used only to generate candidate rules, one per root-to-node path. An
L1-regularized (lasso) logistic regression then weights the rules and drops most of them. The final
model is plain arithmetic on comparisons, which Spark compiles like any other expression.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

Examples = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.3
_MIN_LEAF_SHARE = 0.002
_LASSO_STEPS = 30
_LASSO_SWEEPS = 20
_LASSO_TOLERANCE = 1e-3


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Column) -> np.ndarray | Column:
        """Evaluate the condition on a mapping of feature arrays or on a struct column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds for label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Build an expression for the probability of label 1 from a struct column of features."""
        terms = [lit(self.intercept)] + [
            _evaluate_rule(rule, features).cast("double") * weight
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: Examples,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.02,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. Deterministic for the same samples in the same order.

    The L1 regularization strength is `penalty / sqrt(n_samples)`. Unless both classes are present,
    the model has no rules and its intercept is the log odds with add-one smoothing.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    rules = _generate_candidate_rules(features, labels, intercept, n_trees, max_depth)
    if not rules:
        return RuleEnsemble(intercept, {})
    design_matrix = np.column_stack(
        [np.ones(len(labels), bool), *(_evaluate_rule(r, features) for r in rules)]
    )
    intercept, *weights = _fit_logistic_lasso(
        design_matrix, labels, penalty / np.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _evaluate_rule(rule: Rule, features: Examples | Column) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _generate_candidate_rules(
    features: Examples,
    labels: np.ndarray,
    intercept: float,
    n_trees: int,
    max_depth: int,
) -> list[Rule]:
    """Fit boosted trees with 50% row and feature subsampling, and return their distinct paths."""
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), intercept)
    rules_by_mask: dict[bytes, Rule] = {}
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        sample_mask = rng.random(len(labels)) < 0.5
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        tree = _grow_tree(
            features,
            {name: sort_indices[name] for name in sampled_features},
            residuals,
            sample_mask,
            max_depth,
            (),
        )
        for rule, is_leaf in tree:
            rule_mask = _evaluate_rule(rule, features)
            rules_by_mask.setdefault(
                np.packbits(rule_mask).tobytes(), tuple(sorted(rule))
            )
            if is_leaf:
                leaf_mask = rule_mask & sample_mask
                hessian = 1 + (probs * (1 - probs))[leaf_mask].sum()
                log_odds[rule_mask] += (
                    _LEARNING_RATE * residuals[leaf_mask].sum() / hessian
                )
    return list(rules_by_mask.values())


def _grow_tree(
    features: Examples,
    sort_indices: Examples,
    residuals: np.ndarray,
    row_mask: np.ndarray,
    max_depth: int,
    path: Rule,
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree and yield `(path, is_leaf)` for every non-root node."""
    split = (
        _find_best_split(features, sort_indices, residuals, row_mask)
        if max_depth
        else None
    )
    if path:
        yield path, split is None
    if split:
        feature, threshold = split
        for condition in (
            Condition(feature, above, threshold) for above in (False, True)
        ):
            child_mask = row_mask & condition.holds(features)
            yield from _grow_tree(
                features,
                sort_indices,
                residuals,
                child_mask,
                max_depth - 1,
                (*path, condition),
            )


def _find_best_split(
    features: Examples,
    sort_indices: Examples,
    residuals: np.ndarray,
    row_mask: np.ndarray,
) -> tuple[str, float] | None:
    """Return the feature and threshold that most reduce the node's squared error, or None."""
    min_leaf_size = _MIN_LEAF_SHARE * len(row_mask)
    best_split, best_gain = None, 1e-9
    for name, indices in sort_indices.items() if row_mask.sum() > 1 else ():
        node_indices = indices[row_mask[indices]]
        values = features[name][node_indices]
        n_left = np.arange(1, len(node_indices))
        n_right = len(node_indices) - n_left
        left_sums = np.cumsum(residuals[node_indices] - residuals[node_indices].mean())[
            :-1
        ]
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(n_left, n_right) >= min_leaf_size
        )
        gains = is_valid * left_sums**2 * (1 / n_left + 1 / n_right)
        index = gains.argmax()
        if gains[index] > best_gain:
            best_split = (name, float(values[index] + values[index + 1]) / 2)
            best_gain = gains[index]
    return best_split


def _fit_logistic_lasso(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize mean log loss plus an L1 penalty on all weights except the first (the intercept).

    Each Newton step solves a penalized quadratic by coordinate descent, then uses a backtracking
    line search with step halving. Samples that match the same rules are merged into a weighted row.
    """
    _, first_indices, group_ids = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    unique_rows = design_matrix[first_indices].astype(float)
    row_freqs, positive_freqs = (
        np.bincount(group_ids.ravel(), sample_weights) / len(labels)
        for sample_weights in (None, labels)
    )
    penalties = np.where(np.arange(design_matrix.shape[1]) > 0, penalty, 0.0)

    def loss(weights: np.ndarray) -> float:
        log_odds = unique_rows @ weights
        return (
            row_freqs @ np.logaddexp(0, log_odds)
            - positive_freqs @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_LASSO_STEPS):
        probs = _sigmoid(unique_rows @ weights)
        gradient = unique_rows.T @ (row_freqs * probs - positive_freqs)
        hessian = (
            unique_rows.T * (row_freqs * (probs * (1 - probs) + 1e-6))
        ) @ unique_rows
        step = _run_coordinate_descent(weights, gradient, hessian, penalties) - weights
        while (
            loss(weights + step) > loss(weights)
            and np.abs(step).max() >= _LASSO_TOLERANCE
        ):
            step /= 2
        weights += step
        if np.abs(step).max() < _LASSO_TOLERANCE:
            break
    return weights


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    for _ in range(_LASSO_SWEEPS):
        for index, (row, penalty) in enumerate(zip(hessian, penalties)):
            numerator = row[index] * weights[index] - gradient[index]
            new_weight = (
                np.sign(numerator) * max(abs(numerator) - penalty, 0.0) / row[index]
            )
            if new_weight != weights[index]:
                gradient = gradient + row * (new_weight - weights[index])
                weights[index] = new_weight
    return weights
