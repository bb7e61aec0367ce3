"""A sparse rule ensemble that scores the quality of texts.

Shallow trees are grown over statistics of labelled texts.  Every path from a
root becomes a rule, a conjunction of comparisons; a logistic regression with a
lasso penalty keeps the few rules that matter.  The result is a column
expression over the statistics, so scoring a corpus is one scan without Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

STATISTICS = ("chars", "capitals", "symbols", "digits", "word_chars", "distinct_words", "distinct_lines")
_TEST = re.compile(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: Column) -> Column:
    """The statistics of a text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    n = F.greatest(F.char_length(text), F.lit(1))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")

    def share(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, "")) / n

    def variety(items: Column) -> Column:
        return F.log1p(F.size(F.array_distinct(items))) / F.log1p(F.size(items))

    return F.struct(
        F.log1p(F.char_length(text)).alias("chars"), share("[^A-Z]+").alias("capitals"),
        share(r"[\p{L}\p{N}\s]+").alias("symbols"), share("[^0-9]+").alias("digits"),
        (F.char_length(text) / F.size(words)).alias("word_chars"), variety(words).alias("distinct_words"),
        variety(lines).alias("distinct_lines"))


# A comparison: statistic, whether it must be above the threshold, and the threshold.
Test = tuple[int, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; each is a tuple of comparisons that must all hold."""

    intercept: float
    weights: dict[tuple[Test, ...], float]

    def score(self, stats: Column) -> Column:
        """Probability of good quality from a column of :func:`statistics`."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule, stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Test, ...], stats: Column) -> Column:
    out = F.lit(True)
    for feature, above, threshold in rule:
        value = stats.getField(STATISTICS[feature])
        out = out & (value > threshold if above else value <= threshold)
    return out


def tree_rules(description: str) -> set[tuple[Test, ...]]:
    """The rules of all paths from the root in a tree's printed form."""
    rules, path = set(), []
    for indent, _, feature, sign, threshold in _TEST.findall(description):
        depth = len(indent)
        path = [step for step in path if step[0] < depth]
        path.append((depth, (int(feature), sign == ">", float(threshold))))
        rules.add(tuple(sorted({test for _, test in path})))
    return rules


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
          max_texts: int = 10_000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit the ensemble on about ``max_texts`` labelled texts, picked by their hash.

    Rows with a null label teach nothing.  With labels of one kind only, or
    none, there are no rules and the score is that kind (or 0.5).
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    share = min(1 << 20, (max_texts << 20) // max(rows.count(), 1) + 1)
    picked = rows.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) < share)
    sample = stored(picked.select("label", statistics(F.col("text")).alias("s")), "quality-sample")
    kinds = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return RuleEnsemble({0.0: -20.0, 1.0: 20.0}[kinds[0]] if kinds else 0.0, {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        sample.select("label", "s.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="all",
                                    subsamplingRate=0.7).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        good = sample.agg(F.avg("label")).first()[0]
        return RuleEnsemble(math.log(good / (1 - good)), {})
    fired = sample.select("label", *[holds(rule, F.col("s")).cast("double").alias(f"r{k}")
                                     for k, rule in enumerate(rules)])
    columns = [f"r{k}" for k in range(len(rules))]
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        VectorAssembler(inputCols=columns, outputCol="features").transform(fired))
    return RuleEnsemble(float(fit.intercept), {
        rule: float(w) for rule, w in zip(rules, fit.coefficients) if abs(w) > 1e-6})


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text",
                  name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text."""
    stats = docs.withColumn("_statistics", statistics(F.col(text_col)))
    return stats.withColumn(name, ensemble.score(F.col("_statistics"))).drop("_statistics")
