"""Quality score of texts by a sparse ensemble of rules.

Shallow trees on text statistics propose rules: every path from a root is a conjunction of
comparisons. A lasso logistic regression on these rules keeps the few that matter. The model
is a list of weighted rules and compiles into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidrored.llm.text_stats import text_counts

#: Score from which a document counts as good.
ACCEPTED = 0.3

TREES = 20
DEPTH = 3
PENALTY = 0.001
#: Far more steps than the lasso fit takes until it converges.
STEPS = 10_000

#: Statistics by name: all are shares or averages, so long and short texts compare.
STATISTICS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}

#: A comparison: statistic, whether it must exceed the limit, limit.
Test = tuple[str, bool, float]


def _statistics() -> list[Column]:
    return [F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).alias(name)
            for name, (part, whole) in STATISTICS.items()]


@dataclass
class RuleModel:
    """Weighted rules; the score is the logistic function of the weights that apply."""

    intercept: float
    rules: list[tuple[tuple[Test, ...], float]]

    def score(self) -> Column:
        total = sum((weight * applies(rule).cast("double") for rule, weight in self.rules),
                    F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def applies(rule: tuple[Test, ...]) -> Column:
    """Whether a row meets all comparisons of a rule."""
    met = F.lit(True)
    for name, above, limit in rule:
        met = met & (F.col(name) > limit if above else F.col(name) <= limit)
    return met


def tree_rules(description: str) -> list[tuple[Test, ...]]:
    """All distinct paths in the text form of a tree ensemble, inner ones included."""
    names, rules, path = list(STATISTICS), {}, []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(found[2])], found[3] == ">", float(found[4]))))
            rules[tuple(test for _, test in path)] = None
    return list(rules)


def patterns(rows: DataFrame, rules: list[tuple[Test, ...]]) -> DataFrame:
    """Which rules apply, as features, with the number of rows of each label as weight.

    There are few patterns however many rows, so each step of a fit is one small task.
    """
    met = F.array(*(applies(rule).cast("double") for rule in rules))
    found = rows.select("label", met.alias("met")).groupBy("label", "met").count()
    return found.coalesce(1).select("label", array_to_vector("met").alias("features"),
                                        F.col("count").cast("double").alias("weight"))


def fit(counts: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit rules and weights on all rows of ``counts`` whose doc_id has a quality label.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are left out; of contradicting
    labels the bad one holds). With fewer than two kinds of label there is nothing to tell
    apart: the score is then the share of good ones, one half without any.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label"))
    rows = counts.join(marked, "doc_id").select("label", *_statistics()).persist()
    try:
        kinds = {r["label"] for r in rows.select("label").distinct().collect()}
        if len(kinds) < 2:
            return RuleModel({(): 0.0, (0.0,): -20.0, (1.0,): 20.0}[tuple(kinds)], [])
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(
            rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
        rules = tree_rules(forest.toDebugString)
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                                   maxIter=STEPS, weightCol="weight")
        fitted = lasso.fit(patterns(rows, rules))
        weights = fitted.coefficients.toArray().tolist()
        return RuleModel(fitted.intercept, [(r, w) for r, w in zip(rules, weights) if w])
    finally:
        rows.unpersist()


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score from 0 to 1 for every row of ``documents`` (doc_id, text): doc_id, row, score.

    Only the text decides; the higher the score, the likelier a good document. Null and
    empty texts are scored like any other, with all statistics zero.
    """
    counts = text_counts(documents)
    model = fit(counts, labels)
    return (counts.select("doc_id", "row", *_statistics())
            .select("doc_id", "row", model.score().alias("score")))


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` with a score of ``ACCEPTED`` or more, columns unchanged."""
    counts = text_counts(documents, whole=True)
    accepted = fit(counts, labels).score() >= ACCEPTED
    return counts.select("document", *_statistics()).where(accepted).select("document.*")
