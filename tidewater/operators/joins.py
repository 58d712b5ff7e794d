"""Join helpers.

No side is broadcast on a guess.  Joins are written as plain equi joins and
adaptive query execution measures each side after its shuffle stage: a side
whose materialized size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
is broadcast, anything larger stays a shuffled sort-merge join, and skewed
partitions of that join are split (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key.

    The right side's key columns are renamed first so that frames derived
    from the same source never produce ambiguous references.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])
