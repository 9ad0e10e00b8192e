"""Learn ordered threshold rules that tell bad rows from good ones.

Sequential covering: grow a conjunction of thresholds that singles out bad
rows, prune it on rows it was not grown on, keep it if it is precise enough,
set aside what it covers, and start again.  Spark counts the labelled rows in a
grid of threshold cells first; learning then works on these counts, whose
number is bounded by the grid and not by the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where thresholds are tried: at these quantiles of the bad and of the good rows.
QUANTILES = [0.05, 0.5, 0.95]


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold``."""

    feature: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Cell = tuple[tuple[float, ...], float, float]  # lower edge per feature, bad rows, good rows


def learn_rules(rows: DataFrame, features: list[str], bad: str, split_by: str,
                min_precision: float = 0.9) -> list[Rule]:
    """Ordered rules for rows where the boolean column ``bad`` is true.

    Rows whose ``bad`` or features are NULL are left out.  ``split_by`` is any
    column that spreads rows; a third of its hashes prunes, the rest grows.  A
    rule must hold ``min_precision`` on both parts; rules are added as long as one
    does, each for bad rows that the ones before it leave.  Without bad or without good
    rows the list is empty.
    """
    rows = rows.where(F.col(bad).isNotNull()).dropna(subset=features)
    cuts = _thresholds(rows, features, bad)
    cells = [F.coalesce(*[F.when(F.col(f) >= c, F.lit(c)) for c in reversed(cuts[f])],
                        F.lit(-math.inf)).alias(f) for f in features]
    part = (F.pmod(F.xxhash64(split_by), F.lit(3)) == 0).alias("prunes")
    counted = rows.select(*cells, part, F.col(bad).cast("long").alias("bad")).groupBy(
        *features, "prunes").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect()
    grow, prune = ([(tuple(r[f] for f in features), r["bad"], r["n"] - r["bad"])
                    for r in counted if r["prunes"] is held] for held in (False, True))
    options = [Condition(f, c, above) for f in features for c in cuts[f] for above in (True, False)]
    rules: list[Rule] = []
    while True:
        rule = _prune(_grow(grow, features, options), prune, features)
        if not rule or any(_precision(_covered(part, features, rule)) < min_precision
                           for part in (grow, prune)):
            break
        rules.append(rule)
        grow, prune = ([c for c in part if not _fits(c, features, rule)] for part in (grow, prune))
    return rules


def first_match(rules: list[Rule]) -> Column:
    """The text of the first rule that fits a row, or NULL: one conditional expression."""
    if not rules:
        return F.lit(None).cast("string")
    tests = [(reduce(Column.__and__, [c.column() for c in rule]), " and ".join(map(str, rule)))
             for rule in rules]
    chosen = F.when(*tests[0])
    for test, name in tests[1:]:
        chosen = chosen.when(test, name)
    return chosen


def _thresholds(rows: DataFrame, features: list[str], bad: str) -> dict[str, list[float]]:
    found = [rows.where(F.col(bad) == side).approxQuantile(features, QUANTILES, 0.001)
             for side in (True, False)]
    return {f: sorted({v for side in found for v in side[k]} if all(s[k] for s in found) else [])
            for k, f in enumerate(features)}


def _fits(cell: Cell, features: list[str], rule: Rule) -> bool:
    return all((cell[0][features.index(c.feature)] >= c.threshold) == c.above for c in rule)


def _covered(cells: list[Cell], features: list[str], rule: Rule) -> tuple[float, float]:
    inside = [c for c in cells if _fits(c, features, rule)]
    return sum(c[1] for c in inside), sum(c[2] for c in inside)


def _precision(counts: tuple[float, float]) -> float:
    """Share of bad rows; a single one proves nothing."""
    bad, good = counts
    return bad / (bad + good) if bad > 1 else 0.0


def _grow(cells: list[Cell], features: list[str], options: list[Condition]) -> Rule:
    """Add the condition with the largest information gain until no good row is left or none gains."""
    rule: Rule = ()
    counts = _covered(cells, features, rule)
    while counts[0] and counts[1]:
        def gain(option: Condition, before: tuple[float, float] = counts, cells: list[Cell] = cells) -> float:
            bad, good = _covered(cells, features, (option,))
            return bad * (math.log2(bad / (bad + good)) - math.log2(before[0] / sum(before))) if bad else 0.0
        gains = [(gain(o), -n) for n, o in enumerate(options)]
        best, number = max(gains, default=(0.0, 0))
        if best <= 1e-9:
            break
        rule += (options[-number],)
        cells = [c for c in cells if _fits(c, features, rule[-1:])]
        counts = _covered(cells, features, ())
    return rule


def _prune(rule: Rule, cells: list[Cell], features: list[str]) -> Rule:
    """Drop last conditions as long as the rest separates the held-back rows no worse."""
    def worth(size: int) -> float:
        bad, good = _covered(cells, features, rule[:size])
        return (bad - good) / (bad + good) if bad + good else -1.0
    return rule[:max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size), default=0)]
