"""Nearest-in-time (as-of, either direction) join without a per-series window.

Each candidate of a series owns the times closer to it than to its
neighbours: reading time ``t`` belongs to candidate ``c`` when
``2t > prev + c`` and ``2t <= c + next`` (ties go to the earlier one).
These half-open intervals are cut into day buckets, so the join with the
readings is an equi join on (series, day) plus a range filter.  A series
with many readings spreads over many join keys; each reading matches
exactly one interval.  The only window runs over the candidate table,
which holds at most one row per station hour of each series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def nearest_in_time(readings: DataFrame, candidates: DataFrame, key: str, time_col: str,
                    cand_time: str, payload) -> DataFrame:
    """Attach to each reading the candidate of its series nearest in time.

    ``readings`` has ``key`` and ``time_col``; ``candidates`` has ``key``,
    ``cand_time`` (unique per series) and the ``payload`` columns.  Readings
    with no candidate keep null payload and candidate time.
    """
    payload = list(payload)
    w = Window.partitionBy(key).orderBy("__c")
    c = candidates.select(
        key, F.unix_micros(F.col(cand_time)).alias("__c"), F.col(cand_time).alias("__ctime"),
        *payload)
    c = c.withColumn("__prev", F.lag("__c").over(w)).withColumn("__next", F.lead("__c").over(w))
    # Interval [lo, hi] in microseconds (bounds rounded outwards for bucketing).
    lo = F.when(F.col("__prev").isNull(), F.col("__c")).otherwise(F.floor((F.col("__prev") + F.col("__c")) / 2))
    hi = F.when(F.col("__next").isNull(), F.col("__c")).otherwise(F.ceil((F.col("__c") + F.col("__next")) / 2))
    c = c.withColumn("__lo_day", F.floor(lo / _DAY_US)).withColumn("__hi_day", F.floor(hi / _DAY_US))
    r = readings.withColumn("__t", F.unix_micros(F.col(time_col))) \
        .withColumn("__day", F.floor(F.col("__t") / _DAY_US))
    # Open-ended first and last intervals cover the whole reading range of the series.
    span = r.groupBy(key).agg(F.min("__day").alias("__rmin"), F.max("__day").alias("__rmax"))
    c = c.join(span, key).withColumn(
        "__lo_day", F.when(F.col("__prev").isNull(), F.least("__lo_day", "__rmin")).otherwise(F.col("__lo_day"))
    ).withColumn(
        "__hi_day", F.when(F.col("__next").isNull(), F.greatest("__hi_day", "__rmax")).otherwise(F.col("__hi_day"))
    ).withColumn(
        "__day", F.explode(F.sequence(F.col("__lo_day"), F.col("__hi_day")))
    ).drop("__lo_day", "__hi_day", "__rmin", "__rmax")
    cond = (
        (F.col("r.__day") == F.col("c.__day")) & (F.col(f"r.{key}") == F.col(f"c.{key}"))
        & (F.col("c.__prev").isNull() | (2 * F.col("r.__t") > F.col("c.__prev") + F.col("c.__c")))
        & (F.col("c.__next").isNull() | (2 * F.col("r.__t") <= F.col("c.__c") + F.col("c.__next")))
    )
    joined = r.alias("r").join(c.alias("c"), cond, "left")
    return joined.select(
        *[F.col(f"r.{x}") for x in readings.columns],
        F.col("c.__ctime").alias(cand_time), *[F.col(f"c.{p}") for p in payload])
