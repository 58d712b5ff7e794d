"""A quality classifier made of few readable rules.

Shallow trees over text statistics suggest conjunctions such as "many capitals and few
distinct words"; a logistic regression with an L1 penalty keeps the useful ones.  The
result is a list of weighted rules and is compiled to one Spark column, so scoring a
corpus is a projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import SPACE, WORD
from tidewater.session import materialize

#: Comparisons that must all hold: (statistic, "<=" or ">", threshold).
Rule = tuple[tuple[str, str, float], ...]


def text_parts(text: Column) -> dict[str, Column]:
    """A text with its words and lines; a null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    return {"text": text, "words": F.split(F.lower(text), SPACE), "lines": F.split(text, "\n")}


def text_statistics(text: Column, parts: Column | None = None) -> dict[str, Column]:
    """Statistics of a whole text; ``parts`` is a struct of its :func:`text_parts`, if at hand."""
    text, words, lines = (parts[n] if parts is not None else c for n, c in text_parts(text).items())

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))
    return {
        "words": F.size(words).cast("double"),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_words": F.size(words) / F.size(lines),
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"[0-9]+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:'\"()-]+"),
        "stops": share(r"[.?!]+"),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a score is the logistic function of the weights that hold."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        total = reduce(lambda a, b: a + b, [F.when(holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
                                            for rule, weight in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def score_text(model: RuleModel, text: Column) -> Column:
    """A model's score of a text as one column.

    Words and statistics are bound to variables: many rules use each, and written out in
    every rule they would be computed as often.
    """
    def once(columns: dict[str, Column]) -> Column:
        return F.struct(*[c.alias(n) for n, c in columns.items()])
    names = list(text_statistics(text))
    statistics = F.transform(F.array(once(text_parts(text))), lambda p: once(text_statistics(text, p)))
    return F.get(F.transform(statistics, lambda s: model.score({n: s[n] for n in names})), F.lit(0))


def holds(rule: Rule, statistics: dict[str, Column]) -> Column:
    """Whether all comparisons of a rule hold."""
    return reduce(lambda a, b: a & b, [statistics[name] <= limit if sign == "<=" else statistics[name] > limit
                                       for name, sign, limit in rule])


def tree_rules(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The path to every node of a fitted tree but its root."""
    rules = [path] if path else []
    if node.numDescendants():
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        rules += tree_rules(node.leftChild(), names, (*path, (name, "<=", limit)))
        rules += tree_rules(node.rightChild(), names, (*path, (name, ">", limit)))
    return rules


def fit_rules(labelled: DataFrame, names: list[str], max_rows: int = 50_000, trees: int = 12, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit rules to ``label`` (0 or 1) from the statistics ``names``.

    About ``max_rows`` rows, chosen by a hash of their statistics, are used: a few rules
    need no more.  Without rows of both labels the model has no rules and scores every
    text by the share of label 1 (one half without any row).
    """
    spark = labelled.sparkSession
    labelled = labelled.where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return RuleModel({0: -4.0, 1: 4.0}[next(iter(counts))] if counts else 0.0, ())
    chosen = F.pmod(F.xxhash64(*names), F.lit(1_000_000)) < int(1_000_000 * min(1, max_rows / total))
    rows = materialize(spark, labelled.where(chosen).select(F.col("label").cast("double").alias("label"), *names), "labelled")
    vectors = rows.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird",
                                    minInstancesPerNode=5).fit(vectors)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree._call_java("rootNode"), names)})
    columns = {name: F.col(name) for name in names}
    fired = rows.select("label", array_to_vector(F.array(*[
        holds(rule, columns).cast("double") for rule in rules])).alias("features"))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50).fit(fired)
    kept = [(rule, float(w)) for rule, w in zip(rules, fit.coefficients.toArray()) if abs(w) > 1e-6]
    return RuleModel(float(fit.intercept), tuple(kept))
