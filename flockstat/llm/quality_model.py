"""A quality classifier made of readable rules.

Small decision trees are grown on statistics of labelled texts.  Each path
from a root is a rule, a conjunction of comparisons such as "few symbols and
little repetition".  A logistic regression with an absolute-value penalty
weighs the rules and drops most.  What is left is one Spark column
expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from flockstat.llm.bytewords import NON_BLANK, hash_spans, spans
from flockstat.llm.labels import fold, labelled_sample
from flockstat.llm.quality_rules import FIRST_BYTE, SYMBOL, covered_words
from flockstat.llm.texts import measure_texts, totals

#: Labelled documents that the rules are learned from, at most.
SAMPLE_ROWS = 8000
TREES, DEPTH, LEAST_LEAF = 24, 3, 20
PENALTY = 0.002

STATISTICS = ["log_words", "word_length", "symbols", "capitals", "digits", "marks", "repeated", "distinct", "lines"]
FIELDS = [StructField(c, DoubleType()) for c in STATISTICS]


def _class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


CAPITAL, DIGIT, NEWLINE = _class((0x41, 0x5A)), _class((0x30, 0x39)), _class((0x0A, 0x0A))
MARK = _class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)) & ~SYMBOL


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Shares per word or character of each text; all are 0 for a text without words."""
    starts, ends, first = spans(data, offsets, NON_BLANK)
    words = np.diff(first)
    per_word, per_char = np.maximum(words, 1), np.maximum(totals(FIRST_BYTE[data], offsets), 1)
    hashes = hash_spans(data, starts, ends, lower=True)
    again = totals(covered_words(hashes, first, 1), first)
    share = lambda table: totals(table[data], offsets)
    return [np.log1p(words), (per_char * (words > 0)) / per_word, share(SYMBOL) / per_word, share(CAPITAL) / per_char,
            share(DIGIT) / per_char, share(MARK) / per_word, totals(covered_words(hashes, first, 3), first) / per_word,
            1 - again / per_word, share(NEWLINE) / per_word]


@dataclass(frozen=True)
class Rule:
    """Comparisons ``(statistic, is above, threshold)`` that all must hold, and the weight of the rule."""
    terms: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def holds(self, values: np.ndarray) -> np.ndarray:
        found = np.ones(len(values), dtype=bool)
        for statistic, above, threshold in self.terms:
            found &= (values[:, statistic] > threshold) == above
        return found

    def column(self) -> Column:
        found = F.lit(True)
        for statistic, above, threshold in self.terms:
            value = F.col(STATISTICS[statistic])
            found = found & (value > threshold if above else value <= threshold)
        return F.when(found, F.lit(self.weight)).otherwise(F.lit(0.0))


def tree_rules(values: np.ndarray, labels: np.ndarray, rng: np.random.Generator, depth: int = DEPTH,
               terms: tuple = ()) -> list[Rule]:
    """All paths of a tree grown on some of the statistics by the drop in Gini impurity."""
    if depth == 0 or len(labels) < 2 * LEAST_LEAF or labels.min() == labels.max():
        return []
    best = (1e-9, 0, 0.0)
    for statistic in rng.choice(values.shape[1], size=min(4, values.shape[1]), replace=False).tolist():
        order = np.argsort(values[:, statistic], kind="stable")
        column, sums = values[order, statistic], np.cumsum(labels[order])
        left = np.arange(1, len(labels))
        right = len(labels) - left
        gain = sums[:-1] ** 2 / left + (sums[-1] - sums[:-1]) ** 2 / right - sums[-1] ** 2 / len(labels)
        gain[(column[1:] == column[:-1]) | (np.minimum(left, right) < LEAST_LEAF)] = 0
        at = int(np.argmax(gain))
        if gain[at] > best[0]:
            best = (gain[at], statistic, float((column[at] + column[at + 1]) / 2))
    gain, statistic, threshold = best
    if gain <= 1e-9:
        return []
    found = []
    for above in (False, True):
        side = (values[:, statistic] > threshold) == above
        path = (*terms, (statistic, above, threshold))
        found += [Rule(path), *tree_rules(values[side], labels[side], rng, depth - 1, path)]
    return found


def fit_rules(values: np.ndarray, labels: np.ndarray, penalty: float = PENALTY) -> tuple[float, list[Rule]]:
    """The intercept and the rules that keep a weight.

    Without examples of both labels there is no rule and the score is the share of label 1, or one half.
    """
    if not len(labels) or labels.min() == labels.max():
        return (4.0 * (2 * float(labels[0]) - 1) if len(labels) else 0.0), []
    rng, rules = np.random.default_rng(7), {}
    for _ in range(TREES):
        rows = rng.integers(0, len(labels), len(labels))
        rules |= {rule.terms: rule for rule in tree_rules(values[rows], labels[rows].astype(float), rng)}
    rules = list(rules.values())
    design = np.stack([rule.holds(values) for rule in rules], axis=1).astype(float)
    step = 4 / (np.linalg.norm(design, 2) ** 2 / len(labels) + 1)
    weights, ahead, bias, bias_ahead, t = np.zeros(len(rules)), np.zeros(len(rules)), 0.0, 0.0, 1.0
    for _ in range(600):
        error = 1 / (1 + np.exp(-(design @ ahead + bias_ahead))) - labels
        moved = ahead - step * (design.T @ error) / len(labels)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_bias = bias_ahead - step * error.mean()
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, bias_ahead = new + (last - 1) / t * (new - weights), new_bias + (last - 1) / t * (new_bias - bias)
        weights, bias = new, new_bias
    return float(bias), [Rule(r.terms, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6]


def rule_score(bias: float, rules: list[Rule]) -> Column:
    """The rules as one column expression with values from 0 to 1."""
    total = F.lit(bias)
    for rule in rules:
        total = total + rule.column()
    return 1 / (1 + F.exp(-total))


def learn_quality(sample: DataFrame) -> tuple[float, list[Rule]]:
    """Fit the rules on a bounded table of ``text`` and ``label`` (0 or 1)."""
    found = measure_texts(sample, "text", FIELDS, measure, ["label"]).toPandas()
    return fit_rules(found[STATISTICS].to_numpy(), found["label"].to_numpy())


def score_quality(docs: DataFrame, bias: float, rules: list[Rule], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row; null, empty and blank texts are scored as a text without words."""
    return measure_texts(docs, text, FIELDS, measure, [doc_id]).select(doc_id, rule_score(bias, rules).alias("score"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document's text is, by rules learned from two thirds of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = learn_quality(labelled_sample(docs, labels, "quality", SAMPLE_ROWS, fold("doc_id", 3) != 1))
    return score_quality(docs, *model).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
