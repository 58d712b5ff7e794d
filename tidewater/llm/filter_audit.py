"""How text filters overlap and what each removes, for every order of applying them.

A document is described by the set of filters that it fails, so a part of the corpus is
a count per set.  Over a matrix that holds 0 where a set fails a filter and infinity
elsewhere, and one with each filter's position in each order, the min-plus product is the
step at which each order removes each set.  All figures are counts scattered by that step.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import SPACE
from tidewater.session import materialize

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Whether a text fails each filter: too short, repetitive, shouted or with odd marks."""
    count = F.size(words)
    return {
        "A": count < 50,
        "B": F.size(F.array_distinct(words)) * 100 < count * 65,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and one column per filter that says if the document fails it.

    To the filters of :func:`text_failures` comes E: another document with a smaller id has
    the same text.  A null text counts as empty and a null source as ``""``.  Repeated rows
    stay; a row without an id is no repeat and makes none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                       F.array_remove(F.split(text, SPACE), "").alias("words"))
    rows = materialize(spark, rows.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        *[c.alias(name) for name, c in text_failures(F.col("text"), F.col("words")).items()]), "failures")
    # joined by id and text, so that a text with very many copies is no common key
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return rows.join(firsts, ["doc_id", "digest"], "left").withColumn(
        "E", F.col("doc_id").isNotNull() & F.col("first").isNull()).drop("digest", "first")


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order removes each set; the number of filters if none does.

    ``fails`` is sets by filters, ``positions`` orders by filters; the result is sets by orders.
    """
    cost = np.where(fails, 0, positions.shape[1])
    return np.minimum((cost[:, None, :] + positions[None, :, :]).min(axis=2), positions.shape[1])


def audit_part(part: str, filters: Sequence[str], fails: np.ndarray, weights: np.ndarray) -> pd.DataFrame:
    """All figures of one part.

    ``fails`` is sets by filters; ``weights`` holds three counts for each set: its documents,
    its good ones and its toxic ones.
    """
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    steps = removal_steps(fails, np.argsort(orders, axis=1))
    at = np.arange(len(orders))
    lost = np.zeros((3, len(orders), n + 1), np.int64)
    for row, step in enumerate(steps):
        lost[:, at, step] += weights[row][:, None]
    removed = lost[0, :, :n]
    earlier = steps[:, :, None] < np.arange(n)
    redundant = np.einsum("sok,sok,s->ok", earlier, fails[:, orders], weights[:, 0])
    alone = (fails & (fails.sum(axis=1) == 1)[:, None]).T @ weights[:, 0]
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders, removed)
    return pd.DataFrame({
        "part": part,
        "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1), len(orders)),
        "kept": (weights[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(), "redundant": redundant.ravel(), "unique_fails": alone[orders].ravel(),
        "good_lost": lost[1, :, :n].ravel(), "toxic_lost": lost[2, :, :n].ravel(),
        "shapley": shapley[orders].ravel()})


def audit_filters(failures: DataFrame, labels: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step, with the counts of ``AUDIT``.

    ``failures`` has ``doc_id``, ``part`` and a boolean column for each filter; null counts as
    passed.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document with several labels
    counts as good, or as toxic, if one of them says so.  The number of orders is the factorial
    of the number of filters.  An empty table gives no rows.
    """
    filters = list(filters)
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    fails = F.array(*[F.coalesce(F.col(f), F.lit(False)) for f in filters]).alias("fails")
    sets = (failures.select("doc_id", "part", fails).join(known, "doc_id", "left").groupBy("part", "fails")
            .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    def audited(rows: pd.DataFrame) -> pd.DataFrame:
        return audit_part(rows["part"].iloc[0], filters, np.array(rows["fails"].tolist(), bool),
                          rows[["n", "good", "toxic"]].to_numpy(np.int64))
    return sets.groupBy("part").applyInPandas(audited, AUDIT)
