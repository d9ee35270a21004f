"""Gradient-boosted trees over yes/no features, fitted on counts and scored as a DataFrame expression.

Rows with the same features are one pattern, so a corpus of any size gives at
most ``2 ** len(features)`` of them, and training on their counts is
training on all rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Pattern:
    """How many rows have these features, and how many of them are positive; counts may be weighted."""

    features: tuple[bool, ...]
    rows: float
    positive: float


#: A tree of two levels: feature at the top, then for no and yes a feature and its two values.
Tree = tuple[int, tuple[tuple[int, float, float], tuple[int, float, float]]]


def _best(stats: list[tuple[tuple[bool, ...], float, float]], n: int) -> tuple[float, int, float, float]:
    """The split with the most gain over rows (features, gradient, curvature), and its two values."""
    best = (-1.0, 0, 0.0, 0.0)
    for k in range(n):
        sums = [[0.0, 1.0], [0.0, 1.0]]
        for x, g, h in stats:
            sums[x[k]][0] += g
            sums[x[k]][1] += h
        gain = sum(g * g / h for g, h in sums)
        if gain > best[0]:
            best = (gain, k, sums[0][0] / sums[0][1], sums[1][0] / sums[1][1])
    return best


def fit(patterns: list[Pattern], trees: int = 30, rate: float = 0.3) -> tuple[float, list[Tree]]:
    """The starting score and the trees that follow the log-loss gradient."""
    rows, positive = sum(p.rows for p in patterns), sum(p.positive for p in patterns)
    start = log((positive + 0.5) / (rows - positive + 0.5))
    model: list[Tree] = []
    if not patterns:
        return start, model
    scores, n = [start] * len(patterns), len(patterns[0].features)
    for _ in range(trees):
        stats = []
        for p, score in zip(patterns, scores):
            chance = 1 / (1 + exp(-score))
            stats.append((p.features, p.positive - p.rows * chance, p.rows * chance * (1 - chance)))
        sides = lambda k: [[s for s in stats if s[0][k] == side] for side in (False, True)]
        top = max(range(n), key=lambda k: sum(_best(s, n)[0] for s in sides(k)))
        tree = (top, tuple((k, rate * no, rate * yes) for _, k, no, yes in (_best(s, n) for s in sides(top))))
        model.append(tree)
        scores = [s + tree_value(tree, p.features) for p, s in zip(patterns, scores)]
    return start, model


def tree_value(tree: Tree, features: tuple[bool, ...]) -> float:
    k, no, yes = tree[1][features[tree[0]]]
    return yes if features[k] else no


def model_score(start: float, model: list[Tree], features: tuple[bool, ...]) -> float:
    """Added up tree by tree, as ``score_column`` does, so that equal rows reach a threshold in both."""
    for tree in model:
        start += tree_value(tree, features)
    return start


def score_column(start: float, model: list[Tree], features: list[Column]) -> Column:
    """The same score for every row."""
    out = F.lit(start)
    for top, (no, yes) in model:
        leaf = lambda side: F.when(features[side[0]], F.lit(side[2])).otherwise(F.lit(side[1]))
        out = out + F.when(features[top], leaf(yes)).otherwise(leaf(no))
    return out


def calibrated_threshold(scored: list[tuple[float, float, float]], precision: float) -> float:
    """The lowest score from which rows (score, rows, positive) reach ``precision``, halfway to the next score below."""
    scores = sorted({score for score, _, _ in scored}, reverse=True)
    rows = positive = 0.0
    out = float("inf")
    for score, below in zip(scores, [*scores[1:], None]):
        rows += sum(n for s, n, _ in scored if s == score)
        positive += sum(p for s, _, p in scored if s == score)
        if positive >= precision * rows:
            out = score if below is None else (score + below) / 2
    return out
