"""Readable quality rules, learned from labelled documents by sequential covering (Cohen, ICML 1995).

A rule is a conjunction of thresholds on the quality signals. It is grown on two thirds of the examples until it is
pure, and pruned back on the other third. The examples that it covers are set aside, and the next rule is learned
from the rest, for whichever verdict is rarer there. The list becomes one ``CASE WHEN`` expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.batches import with_temp_column
from bookwright.llm.sampling import bounded_sample
from bookwright.llm.text_statistics import quality_signals, text_statistics
from bookwright.sources.scratch import materialize

MAX_EXAMPLES = 200_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# A rule must be right this many times more often than it is wrong, so that stray labels do not become rules.
_MIN_RULE_MARGIN = 3

Values = TypeVar("Values", Column, np.ndarray)


@dataclass(frozen=True)
class Condition:
    """A signal is above a threshold, or is not."""

    signal: str
    above: bool
    threshold: float

    def holds(self, signals: Mapping[str, Values]) -> Values:
        """Test columns or arrays of signals."""
        return (
            signals[self.signal] > self.threshold
            if self.above
            else signals[self.signal] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.signal} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """If all conditions hold, ``keep`` the document or do not."""

    conditions: tuple[Condition, ...]
    keep: bool

    def covers(self, signals: Mapping[str, Values]) -> Values:
        """Test columns or arrays of signals."""
        return reduce(and_, (condition.holds(signals) for condition in self.conditions))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules of which the first that applies decides, and the verdict if none does."""

    rules: tuple[Rule, ...]
    keep_otherwise: bool

    def verdict(self, statistics: Column) -> Column:
        """``kept`` and the ``reason`` for it, given `text_statistics`. The base check comes before all rules."""

        def outcome(keep: bool, reason: str) -> Column:
            return F.struct(F.lit(keep).alias("kept"), F.lit(reason).alias("reason"))

        signals = quality_signals(statistics)
        cases = F.when(fails_base_check(statistics), outcome(False, "base check"))
        for rule in self.rules:
            cases = cases.when(rule.covers(signals), outcome(rule.keep, str(rule)))
        return cases.otherwise(outcome(self.keep_otherwise, "no rule applies"))


def fails_base_check(statistics: Column) -> Column:
    """Whether a text is too short or too repetitive to be kept, whatever the labels say."""
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def fit_rules(
    measured: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn from documents' ``doc_id`` and ``statistics``, and labels' ``doc_id`` and ``is_good``.

    The examples are the labelled documents that pass the base check, or a sample of at most ``max_examples`` of them.
    Null ids and labels are ignored. Without examples there are no rules, and the base check alone decides.
    """
    signals = quality_signals(F.col("statistics"))
    passing = measured.select("doc_id", "statistics").filter(
        ~fails_base_check(F.col("statistics"))
    )
    labelled = passing.join(labels.select("doc_id", "is_good").dropna(), "doc_id")
    examples = materialize(
        labelled.select(
            "is_good", *(value.alias(name) for name, value in signals.items())
        )
    )
    sample = bounded_sample(examples, max_examples).toArrow()
    return learn_rules(
        {name: sample[name].to_numpy() for name in signals},
        sample["is_good"].to_numpy(),
    )


def apply_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``kept`` and its ``reason``. Null and empty texts fail the base check."""
    measured, name = with_temp_column(documents, text_statistics())
    verdict = rules.verdict(F.col(name))
    return measured.withColumns(
        {"kept": verdict["kept"], "reason": verdict["reason"]}
    ).drop(name)


def learn_rules(signals: dict[str, np.ndarray], is_good: np.ndarray) -> DecisionList:
    """Cover examples, which must be in no particular order, with rules until no rule does better than guessing."""
    rules = []
    while True:
        usual = bool(2 * is_good.sum() >= len(is_good))
        wanted = is_good != usual
        for_growing = np.arange(len(is_good)) % 3 != 2
        grown = _grow_rule(_subset(signals, for_growing), wanted[for_growing])
        if not grown:
            break
        rule = Rule(
            _prune_rule(grown, _subset(signals, ~for_growing), wanted[~for_growing]),
            not usual,
        )
        covered = rule.covers(signals)
        if (
            _rule_margin(wanted[covered]) < _MIN_RULE_MARGIN
            or _rule_margin(wanted[covered & ~for_growing]) < 0
        ):
            break
        rules.append(rule)
        signals = _subset(signals, ~covered)
        is_good = is_good[~covered]
    return DecisionList(tuple(rules), usual)


def _grow_rule(
    signals: dict[str, np.ndarray], wanted: np.ndarray
) -> tuple[Condition, ...]:
    conditions = []
    while wanted.any() and not wanted.all():
        offers = [
            offer
            for name, values in signals.items()
            for offer in _best_thresholds(name, values, wanted)
        ]
        gain, condition = max(offers, key=lambda offer: offer[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(signals)
        signals, wanted = _subset(signals, covered), wanted[covered]
    return tuple(conditions)


def _best_thresholds(
    signal: str, values: np.ndarray, wanted: np.ndarray
) -> list[tuple[float, Condition]]:
    """The upper and the lower limit on a signal that gain most information about the wanted examples, as in FOIL."""
    distinct, numbers = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    hits = np.cumsum(np.bincount(numbers, wanted))[:-1]
    sizes = np.cumsum(np.bincount(numbers))[:-1]
    offers = []
    for above, n_hits, n_covered in [
        (False, hits, sizes),
        (True, wanted.sum() - hits, len(wanted) - sizes),
    ]:
        gains = n_hits * np.log(np.maximum(n_hits, 1) / n_covered / wanted.mean())
        best = gains.argmax()
        offers.append(
            (
                gains[best],
                Condition(
                    signal, above, _round_threshold(*distinct[best : best + 2].tolist())
                ),
            )
        )
    return offers


def _round_threshold(low: float, high: float) -> float:
    """A number with few digits near the middle of a gap."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            number
            for number in rounded
            if abs(number - middle) <= (high - low) / 4 and number < high
        ),
        low,
    )


def _prune_rule(
    grown: tuple[Condition, ...], signals: dict[str, np.ndarray], wanted: np.ndarray
) -> tuple[Condition, ...]:
    """The shortest start of a rule that decides unseen examples best."""
    coverage = accumulate((condition.holds(signals) for condition in grown), and_)
    return grown[
        : np.argmax([_rule_margin(wanted[covered]) for covered in coverage]) + 1
    ]


def _rule_margin(right: np.ndarray) -> int:
    return 2 * int(right.sum()) - len(right)


def _subset(
    signals: dict[str, np.ndarray], chosen: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[chosen] for name, values in signals.items()}
