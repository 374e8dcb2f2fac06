"""A quality classifier made of readable rules over statistics of a text.

Short decision trees propose rules (conjunctions of comparisons), a logistic regression with an
L1 penalty keeps the few that matter, and these become one Spark column expression. Scoring a
corpus therefore needs no Python and no model files.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Comparisons that must all hold: (statistic, "<=" or ">", threshold).
Rule = tuple[tuple[str, str, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; a NULL text counts as empty, and an empty one gives 0 everywhere."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), r"\s+")
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "words": F.when(F.length(text) > 0, F.size(words)).otherwise(0).cast("double"),
        "word_length": F.length(text) / F.size(words),
        # Distinct words grow as a power of all words; the power hardly depends on the length.
        "variety": F.when(F.size(words) > 1, F.log(F.size(F.array_distinct(words))) / F.log(F.size(words))).otherwise(0.0),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "stops": share(r"[.,;:!?]"),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s.,;:!?]"),
        "lines": share(r"\n"),
    }


@dataclass
class RuleModel:
    """Weighted rules. The score of a text is the logistic function of ``base`` plus its rules' weights."""

    rules: list[tuple[Rule, float]]
    base: float

    def score(self, statistics: dict[str, Column]) -> Column:
        total = F.lit(self.base)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, statistics: dict[str, Column]) -> Column:
    found = F.lit(True)
    for name, sign, threshold in rule:
        found = found & (statistics[name] <= threshold if sign == "<=" else statistics[name] > threshold)
    return found


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The conjunctions on the way to every node of the trees in a forest's text description."""
    rules, path = {}, []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            if path and len(found[1]) <= path[-1][0]:
                path = [step for step in path if step[0] < len(found[1])]
            path.append((len(found[1]), (names[int(found[2])], found[3], float(found[4]))))
            rules[tuple(step for _, step in path)] = None
    return list(rules)


def fit_quality_rules(labelled: DataFrame, label_col: str = "quality", text_col: str = "text", trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn rules from labelled texts (label 1: good, 0: bad); rows without a label are left out.

    The rows are read once, reduced to their statistics and written to the checkpoint folder, so
    their number is the caller's choice. Where only one label occurs there is nothing to tell
    apart, and the score is the same for every text.
    """
    checkpoint_root(labelled.sparkSession)
    statistics = text_statistics(F.col(text_col))
    names = list(statistics)
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("double").alias("label"), *[c.alias(n) for n, c in statistics.items()])
    rows = rows.checkpoint()
    good, count = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    share = (good + 1) / (count + 2)
    constant = RuleModel([], math.log(share / (1 - share)))
    if good in (0, count):
        return constant
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=max(1, count // 1000), seed=1)
    found = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("label", "features"))
    rules = tree_rules(found.toDebugString, names)
    if not rules:
        return constant
    columns = {name: F.col(name) for name in names}
    fired = rows.select("label", *[holds(rule, columns).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    vectors = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=30).fit(vectors)
    return RuleModel([(rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w], float(lasso.intercept))


def score_quality(df: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) of every row: ``predicted`` is 1 where the score is at least one half.

    A NULL text counts as empty. Repeated rows each give a row; other columns are not read.
    """
    statistics = text_statistics(F.col(text_col))
    rows = df.select(F.col(id_col), *[column.alias(name) for name, column in statistics.items()])
    # A filter on the score stays above the generator. Below it, every rule would count its statistics anew.
    rows = rows.select(id_col, F.inline(F.array(F.struct(*statistics))))
    scored = rows.select(id_col, model.score({name: F.col(name) for name in statistics}).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
