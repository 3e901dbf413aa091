"""Text quality by a sparse ensemble of rules, applied as plain Spark column expressions.

Small trees propose rules such as "few signs and many different words"; a logistic
model with an L1 penalty keeps few of them and weighs them. The result is readable,
and scoring a corpus needs no model library and no Python on the executors.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusledger.operators.keys import unused_prefix
from campusledger.session import stored

#: Labelled documents that a model is fitted on, at most.
MOST_LABELLED = 20_000

_CAPITALS, _DIGITS, _SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!#$%&*+/<=>@[\\]^_`{|}~"


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text, whatever its language. Null counts as empty; no number is ever null."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, " "), F.split(text, "\n")
    share = lambda letters: (F.length(text) - F.length(F.translate(text, letters, ""))) / chars
    return {
        "log_chars": F.log1p(F.length(text)),
        "capitals": share(_CAPITALS),
        "digits": share(_DIGITS),
        "signs": share(_SIGNS),
        "stops": share(".,;:?"),
        "word_length": chars / F.size(words),
        "different_words": F.size(F.array_distinct(words)) / F.size(words),
        "line_length": F.log1p(chars / F.size(lines)),
        "different_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


class Condition(NamedTuple):
    """``statistic <= limit``, or ``>`` where ``above`` is set."""

    statistic: str
    above: bool
    limit: float


class RuleModel(NamedTuple):
    """Weights of conjunctions of conditions; their sum and ``bias`` are the log-odds of good quality."""

    bias: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self) -> Column:
        """Probability of good quality, over columns named as in :func:`text_statistics`."""
        met = lambda c: F.col(c.statistic) > c.limit if c.above else F.col(c.statistic) <= c.limit
        terms = [F.when(reduce(and_, map(met, rule)), weight).otherwise(0.0) for weight, rule in self.rules]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.bias))))


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The way from the root to every node, from the text in which Spark describes a forest."""
    rules, way = set(), []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            way = []
        elif m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            way = [c for c in way if c[0] < len(m[1])] + [(len(m[1]), Condition(names[int(m[2])], m[3] == ">", float(m[4])))]
            rules.add(tuple(sorted({c for _, c in way})))
    return rules


def lasso_weights(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with an L1 penalty on the weights, by accelerated proximal gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    rate = 4 * len(x) / np.linalg.norm(x.T @ x, 2)
    shrink = np.append(np.full(x.shape[1] - 1, rate * penalty), 0)
    weights = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        at = ahead - rate * x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(x)
        new = np.sign(at) * np.maximum(np.abs(at) - shrink, 0)
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights[:-1], float(weights[-1])


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    most_labelled: int = MOST_LABELLED,
    penalty: float = 0.001,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleModel:
    """Fit a model on documents that ``labels`` marks 1 (good) or 0.

    Of more than ``most_labelled`` labels, those with the smallest hash of the id
    are taken. Rows without a label don't count. With labels of one kind only, or
    none, every text gets the same score, the share of good ones with one of each
    kind added.
    """
    chosen = (
        labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("double").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_labelled)
    )
    found = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "doc_id")
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    sample = stored(found.select("label", *(c.alias(n) for n, c in statistics.items())), "labelled")
    values = sample.toPandas()  # at most most_labelled rows of numbers
    good = values["label"].sum()
    if good in (0, len(values)):
        return RuleModel(math.log((good + 1) / (len(values) - good + 1)), [])
    forest = RandomForestClassifier(numTrees=20, maxDepth=3, maxBins=64, featureSubsetStrategy="onethird", seed=7)
    trees = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(sample.coalesce(1)))
    rules = sorted(tree_rules(trees.toDebugString, names))
    met = lambda c: (values[c.statistic] > c.limit) == c.above
    weights, bias = lasso_weights(
        np.column_stack([reduce(and_, map(met, rule)) for rule in rules]).astype(float), values["label"].to_numpy(), penalty
    )
    return RuleModel(bias, [(float(w), rule) for w, rule in zip(weights, rules) if w])


def score_quality(docs: DataFrame, model: RuleModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1 and higher for better texts, to every row. An earlier column of that name is replaced.

    The statistics pass through a generator of one row. Spark would otherwise move a filter on the score below them,
    and compute each statistic anew for every condition that uses it.
    """
    own = unused_prefix(docs)
    statistics = {f"{own}{n}": c for n, c in text_statistics(F.col(text_column)).items()}
    renamed = RuleModel(model.bias, [(w, tuple(c._replace(statistic=f"{own}{c.statistic}") for c in r)) for w, r in model.rules])
    measured = docs.withColumns(statistics).withColumn(f"{own}measured", F.explode(F.array(F.struct(*statistics)))).drop(*statistics)
    return measured.select(*docs.columns, f"{own}measured.*").withColumn("score", renamed.score()).drop(*statistics)
