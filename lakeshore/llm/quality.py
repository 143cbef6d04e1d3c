"""Text quality from a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts; every path from a root is a rule,
a conjunction of at most three thresholds.  A logistic regression with a lasso penalty
weighs all rules at once and leaves most at zero.  What remains is a sum of ``CASE``
expressions over Spark columns, so scoring runs inside Spark like any other projection.

Defined results: a null text counts as empty; shares of an empty text are 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.labels import labelled_sample

STATISTICS = ("words", "word_length", "distinct_words", "capitals", "symbols", "doubled_symbols", "digits", "line_words")


def statistics(text: str = "text") -> list[Column]:
    """The columns that rules read, for a text column."""
    own = F.coalesce(F.col(text), F.lit(""))
    chars = F.greatest(F.length(own), F.lit(1))
    listed = F.split(own, r"[ \t-\r]+")
    words = F.size(listed)
    values = {
        "words": words, "word_length": F.length(own) / words,
        "distinct_words": F.size(F.array_distinct(listed)) / words,
        "capitals": F.regexp_count(own, F.lit(r"\p{Lu}")) / chars,
        "symbols": F.regexp_count(own, F.lit(r"[^\p{L}\p{N}\s]")) / chars,
        "doubled_symbols": F.regexp_count(own, F.lit(r"([^\p{L}\p{N}\s])\1")) / words,
        "digits": F.regexp_count(own, F.lit(r"[0-9]")) / chars,
        "line_words": words / (F.length(own) - F.length(F.translate(own, "\n", "")) + 1),
    }
    return [values[name].cast("double").alias(name) for name in STATISTICS]


#: One threshold: statistic number, value, and whether it must be above the value.
Condition = tuple[int, float, bool]


def _grow(x: np.ndarray, slopes: np.ndarray, rows: np.ndarray, depth: int, path: tuple[Condition, ...],
          leaves: list[tuple[tuple[Condition, ...], float]], rules: set[tuple[Condition, ...]]) -> None:
    """One regression tree on ``slopes``; adds every path to ``rules``."""
    if path:
        rules.add(tuple(sorted(path)))
    best = (1e-9, 0, 0.0)
    total, n = slopes[rows].sum(), len(rows)
    if depth and n >= 10:
        for j in range(x.shape[1]):
            order = np.argsort(x[rows, j], kind="stable")
            value, run = x[rows[order], j], np.cumsum(slopes[rows[order]])[:-1]
            left = np.arange(1, n)
            gain = run ** 2 / left + (total - run) ** 2 / (n - left) - total ** 2 / n
            gain[(value[1:] <= value[:-1]) | (left < 5) | (n - left < 5)] = 0
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (float(gain[at]), j, float((value[at] + value[at + 1]) / 2))
    if best[0] <= 1e-9:
        leaves.append((path, total / max(n, 1)))
        return
    _, j, cut = best
    above = x[rows, j] > cut
    for side in (False, True):
        _grow(x, slopes, rows[above == side], depth - 1, (*path, (j, cut, side)), leaves, rules)


def _holds(x: np.ndarray, rule: tuple[Condition, ...]) -> np.ndarray:
    return np.logical_and.reduce([(x[:, j] > cut) == above for j, cut, above in rule])


@dataclass
class RuleModel:
    bias: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 2e-3, seed: int = 5) -> RuleModel:
        """Boosted trees on random halves give the rules; proximal gradient steps fit
        their weights to the logistic loss with a lasso penalty."""
        draw, rules = np.random.default_rng(seed), set()
        margin = np.zeros(len(y))
        for _ in range(trees if len(set(y.tolist())) == 2 else 0):
            slopes = y - 1 / (1 + np.exp(-margin))
            leaves: list[tuple[tuple[Condition, ...], float]] = []
            half = np.sort(draw.choice(len(y), (len(y) + 1) // 2, replace=False))
            _grow(x, slopes, half, depth, (), leaves, rules)
            for path, mean in leaves:
                margin[_holds(x, path) if path else slice(None)] += 2 * mean
        ordered = sorted(rules)
        share = (y.sum() + 1) / (len(y) + 2)
        bias = float(np.log(share / (1 - share)))
        if not ordered:
            return cls(bias, [])
        held = np.stack([_holds(x, r) for r in ordered], axis=1).astype(np.float32)
        weights, ahead, speed = np.zeros(len(ordered)), np.zeros(len(ordered)), 1.0
        step = 4 / np.linalg.norm(held / np.sqrt(len(y)), 2) ** 2
        for _ in range(400):
            error = 1 / (1 + np.exp(-(held @ ahead + bias))) - y
            moved = ahead - step * (held.T @ error) / len(y)
            new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
            bias -= float(error.mean())
            faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
            ahead, weights, speed = new + (speed - 1) / faster * (new - weights), new, faster
        return cls(bias, [(float(w), r) for w, r in zip(weights, ordered) if abs(w) > 1e-6])

    def column(self) -> Column:
        """The probability of label 1 as an expression over the statistics."""
        margin = F.lit(self.bias)
        for weight, rule in self.rules:
            conditions = [F.col(STATISTICS[j]) > cut if above else F.col(STATISTICS[j]) <= cut for j, cut, above in rule]
            whole = conditions[0]
            for condition in conditions[1:]:
                whole = whole & condition
            margin = margin + F.when(whole, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-margin))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> RuleModel:
    """Fits on at most ``per_class`` documents of each label, outside the held-out third."""
    rows = np.array(labelled_sample(docs, labels, "quality", per_class).select("label", *statistics()).collect(), float)
    rows = rows.reshape(-1, 1 + len(STATISTICS))
    rows = rows[np.lexsort(rows.T)]
    return RuleModel.fit(rows[:, 1:], rows[:, 0])


def score_quality(docs: DataFrame, model: RuleModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``)."""
    return docs.select("doc_id", *statistics()).select("doc_id", model.column().alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
