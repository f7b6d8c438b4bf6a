"""Learn an ordered list of threshold rules by sequential covering.

See Cohen, "Fast Effective Rule Induction" (ICML 1995). Each rule is grown on two thirds of the examples not covered by
an earlier rule and pruned on the remaining third. The examples it covers are removed before the next rule is learned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A rule can be rejected because of an unlucky grow/prune split, so stop only after several consecutive failures.
_PATIENCE = 4
_MIN_COVERAGE = 0.002

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def simplified(self) -> Rule:
        """Return an equivalent rule with only the strictest threshold for each feature and direction."""
        strictest: dict[tuple[str, bool], float] = {}
        for condition in self.conditions:
            key, pick_stricter = (condition.feature, condition.above), (
                max if condition.above else min
            )
            strictest[key] = pick_stricter(
                condition.threshold, strictest.get(key, condition.threshold)
            )
        return Rule(
            tuple(Condition(*key, threshold) for key, threshold in strictest.items())
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a single CASE expression that returns the first matching rule as a string, or null if none matches."""
    empty_case = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, empty_case
    )


def learn_rules(
    examples: Examples,
    is_positive: np.ndarray,
    *,
    min_precision: float = 0.8,
    max_rules: int = 16,
    max_conditions: int = 4,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules for the positive class, each reaching at least `min_precision` on its held-out pruning set."""
    rng = np.random.default_rng(seed)
    rules, failures = [], 0
    remaining = np.ones(len(is_positive), bool)
    while (
        len(rules) < max_rules
        and failures < _PATIENCE
        and (is_positive & remaining).any()
    ):
        prune_mask = np.zeros(len(is_positive), bool)
        for class_mask in (is_positive, ~is_positive):
            prune_mask[
                rng.permutation(np.flatnonzero(class_mask & remaining))[1::3]
            ] = True
        conditions = _grow_rule(
            examples, is_positive, remaining & ~prune_mask, max_conditions
        )
        prefixes = [
            Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
        ]
        rule = max(
            prefixes,
            key=lambda rule: _smoothed_precision(
                is_positive[rule.holds(examples) & prune_mask]
            ),
            default=None,
        )

        covered = remaining & (rule.holds(examples) if rule else False)
        holdout_labels = is_positive[covered & prune_mask]
        has_min_coverage = np.count_nonzero(
            covered & is_positive
        ) >= _MIN_COVERAGE * len(is_positive)
        if (
            has_min_coverage
            and len(holdout_labels)
            and holdout_labels.mean() >= min_precision
        ):
            rules = [*rules, rule.simplified()]
            remaining = remaining & ~covered
            failures = 0
        else:
            failures += 1
    return rules


def _smoothed_precision(is_positive: np.ndarray) -> float:
    return (np.count_nonzero(is_positive) + 1) / (len(is_positive) + 2)


def _grow_rule(
    examples: Examples,
    is_positive: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until no negative example is covered."""
    conditions: tuple[Condition, ...] = ()
    while len(conditions) < max_conditions and (covered & ~is_positive).any():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(
                name, examples[name][covered], is_positive[covered]
            )
        ]
        if not splits:
            break
        best_condition = max(splits, key=lambda split: split[0])[1]
        conditions, covered = (
            *conditions,
            best_condition,
        ), covered & best_condition.holds(examples)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> Iterator[tuple[float, Condition]]:
    """Yield the gain and condition of the best split in each direction.

    A wide margin boosts a split's gain by up to 2x. Otherwise the threshold would move close to the negative examples
    to cover a few more positives, causing false positives on unseen data.
    """
    unique_values, bin_ids = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    margin_weight = 1 + np.minimum(np.diff(unique_values) / values.std(), 1)
    n_left = np.bincount(bin_ids).cumsum()[:-1]
    pos_left = np.bincount(bin_ids, is_positive).cumsum()[:-1]
    for above, n_covered, true_pos in (
        (False, n_left, pos_left),
        (True, len(values) - n_left, is_positive.sum() - pos_left),
    ):
        gains = (
            margin_weight
            * true_pos
            * np.log2(np.maximum(true_pos, 1) / n_covered / is_positive.mean())
        )
        if gains.max() > 0:
            yield gains.max(), Condition(
                feature,
                above,
                _choose_threshold(*unique_values[gains.argmax() :][:2].tolist()),
            )


def _choose_threshold(low: float, high: float) -> float:
    """Return a threshold with few significant digits from the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )
