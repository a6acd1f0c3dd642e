"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

MIN_PRECISION = 0.8
MIN_SUPPORT = 2

# Every third example of each class is held out for pruning.
_HOLDOUT_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, value):
        """Compare a column, or an array of values, with the threshold."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its support and precision on the examples not covered by earlier rules."""

    conditions: tuple[Condition, ...]
    support: int = 0
    precision: float = 1.0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression over the feature columns that returns the first matching rule's text, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            reduce(
                and_,
                (
                    condition.holds(col(condition.feature))
                    for condition in rule.conditions
                ),
            ),
            str(rule),
        )
    return case_expr


def learn_rules(
    examples: np.ndarray,
    is_target: np.ndarray,
    min_precision: float = MIN_PRECISION,
    min_support: int = MIN_SUPPORT,
) -> list[Rule]:
    """Learn rules that identify the target class in ``examples``, a shuffled record array of features.

    Each rule is grown on two thirds of the examples not covered by earlier rules, and pruned on the held-out
    third. Learning stops at the first rule with too little support, too low precision, or at most 50% holdout precision.
    """
    rules = []
    while is_target.any():
        rank_in_class = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target))
        is_holdout = rank_in_class % _HOLDOUT_STRIDE == 0
        unpruned = _grow_rule(examples[~is_holdout], is_target[~is_holdout])
        if not unpruned:
            break
        conditions = _prune_rule(unpruned, examples[is_holdout], is_target[is_holdout])
        covered = _coverage_mask(conditions, examples)
        covered_labels = is_target[covered]
        holdout_labels = is_target[covered & is_holdout]
        if (
            covered_labels.sum() < min_support
            or covered_labels.mean() < min_precision
            or 2 * holdout_labels.sum() <= len(holdout_labels)
        ):
            break
        rules.append(
            Rule(conditions, len(covered_labels), float(covered_labels.mean()))
        )
        examples = examples[~covered]
        is_target = is_target[~covered]
    return rules


def _coverage_mask(conditions: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    return reduce(
        and_, (condition.holds(examples[condition.feature]) for condition in conditions)
    )


def _grow_rule(examples: np.ndarray, is_target: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the best condition until only targets are covered or no split has positive gain."""
    conditions = ()
    while not is_target.all():
        splits = [
            split
            for feature in examples.dtype.names
            for split in _find_best_splits(feature, examples[feature], is_target)
        ]
        if not splits:
            break
        _, best_condition = max(splits, key=lambda split: split[0])
        conditions += (best_condition,)
        covered = _coverage_mask([best_condition], examples)
        examples, is_target = examples[covered], is_target[covered]
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best condition on a feature in each direction, with its FOIL gain.

    The gain is weighted by up to 2x for a threshold with a wide margin, which new examples are unlikely to cross.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.cumsum(np.bincount(value_indices))[:-1]
    n_targets_below = np.cumsum(np.bincount(value_indices, is_target))[:-1]
    counts_by_direction = {
        False: (n_below, n_targets_below),
        True: (len(values) - n_below, is_target.sum() - n_targets_below),
    }
    margin_weights = 1 + np.minimum(np.diff(unique_values) / values.std(), 1)
    splits = []
    for above, (n_covered, n_targets) in counts_by_direction.items():
        gains = (
            margin_weights
            * n_targets
            * np.log(np.maximum(n_targets, 1) / n_covered / is_target.mean())
        )
        best_idx = gains.argmax()
        if gains[best_idx] > 0:
            splits.append(
                (
                    gains[best_idx],
                    Condition(
                        feature,
                        above,
                        float(unique_values[best_idx] + unique_values[best_idx + 1])
                        / 2,
                    ),
                )
            )
    return splits


def _prune_rule(
    conditions: tuple[Condition, ...], examples: np.ndarray, is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``conditions`` that minimizes errors on the holdout examples."""

    def score_prefix(prefix: tuple[Condition, ...]) -> int:
        covered_labels = is_target[_coverage_mask(prefix, examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (conditions[: end + 1] for end in range(len(conditions))), key=score_prefix
    )
