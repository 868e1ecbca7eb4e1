"""Quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.quality_rules import text_measures

CONDITION = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")

Condition = tuple[str, str, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules. Each is a set of conditions (statistic, sign, threshold) that must all hold."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality as a Spark expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(holds(conditions), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(conditions: tuple[Condition, ...]) -> Column:
    every = F.lit(True)
    for name, sign, threshold in conditions:
        every = every & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return every


def text_statistics(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, list[str]]:
    """``id`` and the statistics of every whole text, with the names of the statistics.
    All but the number of words are rates, so long and short texts compare."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = {
        "digits": F.length(text) - F.length(F.translate(text, "0123456789", "")),
        "stops": F.length(text) - F.length(F.translate(text, ".,;:!?", "")),
        "breaks": F.length(text) - F.length(F.translate(text, "\n", "")),
    }
    rows = text_measures(docs, text_col, {"id": F.col(id_col), **counted})
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    rates = {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbol_rate": F.col("n_symbols") / words,
        "repeated_line_rate": F.col("n_dup_lines") / (F.col("breaks") + 1),
        "repeated_word_rate": F.col("n_repeat_words") / words,
        "digit_rate": F.col("digits") / chars,
        "stop_rate": F.col("stops") / words,
        "line_rate": F.col("breaks") / words,
    }
    return rows.select("id", *(value.alias(name) for name, value in rates.items())), list(rates)


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The paths from the root to every node of the trees that Spark describes."""
    rules, path = [], []
    for line in description.splitlines():
        if found := CONDITION.match(line):
            indent, _, feature, sign, threshold = found.groups()
            path = [step for step in path if step[0] < len(indent)]
            path.append((len(indent), (names[int(feature)], sign, float(threshold))))
            rules.append(tuple(sorted({condition for _, condition in path})))
        elif line.lstrip().startswith("Tree"):
            path = []
    return sorted(set(rules))


def fit_rules(labelled: DataFrame, names: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """A model from rows with the statistics ``names`` and a 0/1 column ``label``.

    The paths of a random forest become rules. A logistic regression with an absolute
    penalty then weighs them and drops most. With one label only, the model
    is that label's share, a little inside 0 and 1; without rows it is 0.5.
    """
    share = labelled.agg(F.avg("label").alias("good"), F.count("label").alias("n")).first()
    if not share["n"] or share["good"] in (0.0, 1.0):
        return RuleModel((), 0.0 if not share["n"] else 4.0 * (2 * share["good"] - 1))
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth, seed=7).fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return RuleModel((), 0.0)
    held = labelled.select("label", F.array(*(holds(rule).cast("double") for rule in rules)).alias("held"))
    held = held.select("label", array_to_vector("held").alias("features"))
    fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False).fit(held)
    weights = zip(rules, fitted.coefficients.toArray().tolist())
    return RuleModel(tuple((rule, weight) for rule, weight in weights if weight), float(fitted.intercept))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_rows: int = 100_000,
) -> DataFrame:
    """For every row: its id and ``score``, the probability that its text is labelled good.

    ``labels`` holds ids and labels to learn from. Where it has more than ``most_rows`` rows, about that
    many are drawn by a hash of their id. Rows without a label are passed over. Scores depend
    on the text alone: null counts as empty, and equal texts score the same. An empty table gives an
    empty result.
    """
    statistics, names = text_statistics(docs, id_col, text_col)
    statistics = statistics.checkpoint()
    labels = labels.where(F.col(label_col).isNotNull())
    share = min(1.0, most_rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    drawn = drawn.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    labelled = statistics.join(drawn, "id").checkpoint()
    model = fit_rules(labelled, names)
    return statistics.select(F.col("id").alias(id_col), model.score().alias("score"))
