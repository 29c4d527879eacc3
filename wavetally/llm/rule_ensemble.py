"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Gradient-boosted trees generate candidate rules: each root-to-node path is a conjunction of threshold conditions. Lasso
logistic regression then selects a small subset. The result is an interpretable Spark column expression.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_N_BINS = 64
_MIN_LEAF_EXAMPLES = 5
_LEARNING_RATE = 0.2
_TOLERANCE = 1e-5


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test on one feature: ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a dict of feature arrays."""
        values = features[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that adds ``weight`` to the log-odds when it matches."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the rule on a struct column or a dict of feature arrays."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic regression model over rules, sorted by descending absolute weight."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over a struct of features."""
        terms = [
            F.when(rule.holds(features), rule.weight).otherwise(0.0)
            for rule in self.rules
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def to_json(self) -> str:
        """Serialise the model to JSON so that it can be stored and applied to other corpora."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        """Load a model from the output of ``to_json``."""
        model = json.loads(text)
        rules = (
            Rule(
                tuple(Condition(**condition) for condition in rule["conditions"]),
                rule["weight"],
            )
            for rule in model["rules"]
        )
        return cls(model["intercept"], tuple(rules))

    def __str__(self) -> str:
        return "\n".join([f"{self.intercept:+.3f}", *map(str, self.rules)])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 3e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. ``penalty`` is the L1 regularisation strength relative to the mean log-loss.

    If either class is missing, the model has no rules and predicts the smoothed positive rate.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior)
    paths = _BoostedTrees(features, labels, prior, seed).paths(n_trees, max_depth)
    # Deduplicate rules that match the same examples, keeping the shortest.
    candidates = sorted(dict.fromkeys(paths), key=lambda rule: -len(rule.conditions))
    rules = list(
        {
            np.packbits(rule.holds(features)).tobytes(): rule for rule in candidates
        }.values()
    )

    indicators = np.column_stack(
        [labels.astype(bool), *(rule.holds(features) for rule in rules)]
    )
    unique_rows, counts = np.unique(
        np.packbits(indicators, axis=1), axis=0, return_counts=True
    )
    unique_rows = np.unpackbits(unique_rows, axis=1, count=indicators.shape[1])
    intercept, *weights = fit_lasso_logistic(
        unique_rows[:, 1:], unique_rows[:, 0], counts, penalty
    ).tolist()
    selected = [
        Rule(rule.conditions, weight)
        for rule, weight in zip(rules, weights, strict=True)
        if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(selected, key=lambda rule: -abs(rule.weight)))
    )


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimise the mean log-loss plus ``penalty`` times the weights' L1 norm.

    Features are added to a working set until none violates the KKT optimality conditions.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    design = np.column_stack([np.ones(len(labels), np.uint8), features]).T.copy()
    sample_weights = counts / counts.sum()
    penalties = np.append(0.0, np.full(features.shape[1], penalty))
    weights = np.zeros(len(design))
    while True:
        active = np.flatnonzero(weights)
        residuals = sample_weights * (
            _sigmoid(weights[active] @ design[active]) - labels
        )
        violations = _kkt_violations(
            np.array([row @ residuals for row in design]), weights, penalties
        )
        if violations.max() <= 2 * _TOLERANCE:
            return weights
        working_set = np.union1d(
            np.append(active, 0), np.argsort(-violations, kind="stable")[:10]
        )
        # Many examples are identical on the small working set, so deduplicate them and sum their sample weights.
        rows = np.ascontiguousarray(
            np.packbits(np.vstack([labels, design[working_set]]).astype(bool), axis=0).T
        )
        _, first_idx, inverse = np.unique(
            rows.view(f"S{rows.shape[1]}")[:, 0], return_index=True, return_inverse=True
        )
        weights[working_set] = _descend(
            design[working_set][:, first_idx].T.astype(float),
            labels[first_idx],
            np.bincount(inverse, sample_weights),
            penalties[working_set],
            weights[working_set],
        )


def _descend(
    design: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with restarts (Beck & Teboulle, 2009; O'Donoghue & Candes, 2015)."""

    def gradient(point: np.ndarray) -> np.ndarray:
        return (sample_weights * (_sigmoid(design @ point) - labels)) @ design

    step_size = 4 / np.linalg.eigvalsh((design.T * sample_weights) @ design)[-1]
    lookahead, momentum_steps = weights, 0
    while _kkt_violations(gradient(weights), weights, penalties).max() > _TOLERANCE:
        updated = lookahead - step_size * gradient(lookahead)
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalties, 0
        )
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        lookahead = updated + momentum_steps / (momentum_steps + 3) * (
            updated - weights
        )
        weights = updated
    return weights


def _kkt_violations(
    gradient: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    return np.where(
        weights != 0,
        np.abs(gradient + penalties * np.sign(weights)),
        np.abs(gradient) - penalties,
    )


class _BoostedTrees:
    """Histogram-based gradient boosting. Each tree subsamples half of the examples and half of the features."""

    def __init__(
        self,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        prior: float,
        seed: int,
    ) -> None:
        self._statistics, self._labels = features, labels
        self._thresholds = {
            name: _thresholds(values, labels) for name, values in features.items()
        }
        self._bins = {
            name: np.searchsorted(self._thresholds[name], values)
            for name, values in features.items()
        }
        self._log_odds = np.full(len(labels), prior)
        self._random = np.random.default_rng(seed)

    def paths(self, n_trees: int, max_depth: int) -> Iterator[Rule]:
        """Grow the trees and yield each root-to-node path as a rule."""
        for _ in range(n_trees):
            predicted = _sigmoid(self._log_odds)
            is_sampled = self._random.random(len(self._labels)) < 0.5
            # Per example: the sample indicator, and the gradient and negative Hessian of the log-likelihood.
            grad_stats = is_sampled * np.array(
                [is_sampled, self._labels - predicted, predicted * (1 - predicted)]
            )
            names = self._random.choice(
                sorted(self._bins), (len(self._bins) + 1) // 2, replace=False
            ).tolist()
            nodes = [((), np.arange(len(self._labels)))]
            while nodes:
                path, rows = nodes.pop()
                split = (
                    self._best_split(names, rows, grad_stats[:, rows])
                    if len(path) < max_depth
                    else None
                )
                if split is None:
                    _, gradient, hessian = grad_stats[:, rows].sum(axis=1)
                    self._log_odds[rows] += _LEARNING_RATE * gradient / (hessian + 1)
                    continue
                for above in (False, True):
                    condition = Condition(split[0], above, split[1])
                    nodes.append(
                        (
                            (*path, condition),
                            rows[condition.holds(self._statistics)[rows]],
                        )
                    )
                    # Keep only the last condition per feature and direction, since it has the tightest threshold.
                    yield Rule(
                        tuple(
                            sorted(
                                {
                                    (c.statistic, c.above): c
                                    for c in (*path, condition)
                                }.values()
                            )
                        )
                    )

    def _best_split(
        self, names: Sequence[str], rows: np.ndarray, grad_stats: np.ndarray
    ) -> tuple[str, float] | None:
        total = grad_stats.sum(axis=1, keepdims=True)
        best = None
        best_gain = 1e-6 + total[1, 0] ** 2 / (total[2, 0] + 1)
        for name in names:
            thresholds, bins = self._thresholds[name], self._bins[name][rows]
            below = np.cumsum(
                [np.bincount(bins, stat, len(thresholds) + 1) for stat in grad_stats],
                axis=1,
            )
            above = total - below
            gains = below[1] ** 2 / (below[2] + 1) + above[1] ** 2 / (above[2] + 1)
            gains[np.minimum(below[0], above[0]) < _MIN_LEAF_EXAMPLES] = 0
            if gains.max() > best_gain:
                tied_bins = np.flatnonzero(gains == gains.max())
                best = (name, float(thresholds[tied_bins[len(tied_bins) // 2]]))
                best_gain = gains.max()
        return best


def _thresholds(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, at per-class quantiles so the minority class gets enough bins."""
    distinct = np.unique(values)
    levels = np.linspace(0, 1, _N_BINS + 1)
    quantiles = np.concatenate(
        [
            np.quantile(values[labels == label], levels, method="lower")
            for label in (0, 1)
        ]
    )
    lower = np.unique(np.searchsorted(distinct, quantiles))
    lower = lower[lower + 1 < len(distinct)]
    return (distinct[lower] + distinct[lower + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )
