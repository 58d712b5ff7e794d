"""Helpers shared by the corpus operators: words, totals and components.

Words are runs of characters other than ASCII white space, in every operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Rows that one window partition of a running total is sized for.
ROWS_PER_BUCKET = 10_000


def count_words(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spread(rows: int, *keys: str | Column) -> Column:
    """A bucket number that deals rows out so each bucket holds about ROWS_PER_BUCKET."""
    return F.pmod(F.xxhash64(*keys), F.lit(rows // ROWS_PER_BUCKET + 1))


def running_total(rows: DataFrame, group: list[str], bucket: Column, order: list[str | Column],
                  value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``bucket`` and, within it, by ``order``.  Each bucket is
    summed on its own and starts from the total of the buckets before it, so a
    group that holds most rows is still shared out among tasks.  ``group``
    columns must not be null.
    """
    keys = [*group, "__bucket"]
    rows = rows.withColumn("__bucket", bucket)
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = before.partitionBy(*group) if group else before
    starts = (rows.groupBy(*keys).agg(F.sum(value).alias("__sum"))
              .select(*keys, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start")))
    inside = (Window.partitionBy(*keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, keys)
            .withColumn(out, (F.col("__start") + F.col("__inside")).cast("long"))
            .drop("__bucket", "__start", "__inside"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``node`` and ``component``, its smallest node.

    ``links`` holds two long columns, ``a`` and ``b``, one row per link in either
    direction.  Every round points all neighbours of a node at its smallest
    neighbour, first the larger ones and then the smaller ones, which leaves one
    star per component after a number of rounds that grows with the logarithm of
    the longest path.  Minima are aggregated before the shuffle and rounds are
    written to shared storage, so neither a hub nor a lost executor stops it.
    Nodes without links are absent.
    """
    stars = materialize(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("low", "a").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        stars = materialize(spark, smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(least.select("a", "low")).distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
