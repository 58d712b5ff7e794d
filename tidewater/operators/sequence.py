"""Row numbers and previous-row values within ordered groups, skew-safe.

A plain ``Window.partitionBy(group)`` sends a whole group to one task, and
one station or series may hold a large share of all rows.  Here each group
is first cut into time buckets sized from its own row count, so no window
partition holds much more than ``rows_per_bucket`` rows:

1. per group: row count and time range (an aggregation);
2. bucket = the row's slice of its group's time range, ``ceil(n / target)``
   slices; buckets are monotone in time, so bucket order plus the order
   inside a bucket is the group order;
3. per (group, bucket): row count, last row (aggregations over a small
   table); running sums and lags over that small table give each bucket its
   offset and its predecessor's last row;
4. ``row_number`` / ``dense_rank`` / ``lag`` over (group, bucket), plus the offset.

Groups smaller than ``rows_per_bucket`` form a single bucket, for which step 3 has nothing to add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import join_null_safe

ROWS_PER_BUCKET = 2_000_000


def _small(df: DataFrame) -> DataFrame:
    """Write a small per-group table, so joins see its real size and broadcast it
    instead of shuffling the large side by a possibly hot group key."""
    from tidewater.session import materialize
    return materialize(df.sparkSession, df, "group-stats")


def _bucketed(df: DataFrame, group, time_col: str, rows_per_bucket: int) -> DataFrame:
    """Add ``__bucket`` and ``__nb``, the number of buckets of the row's group."""
    stats = _small(df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(F.unix_micros(F.col(time_col))).alias("__t0"),
        F.max(F.unix_micros(F.col(time_col))).alias("__t1"),
    ).withColumn("__nb", F.ceil(F.col("__n") / F.lit(rows_per_bucket)).cast("long")))
    out = join_null_safe(df, stats.select(*group, "__t0", "__t1", "__nb"), list(group))
    span = (F.col("__t1") - F.col("__t0") + 1).cast("double")
    raw = F.floor((F.unix_micros(F.col(time_col)) - F.col("__t0")) * F.col("__nb") / span)
    return out.withColumn(
        "__bucket", F.least(F.greatest(raw, F.lit(0)), F.col("__nb") - 1).cast("long")
    ).drop("__t0", "__t1")


def _offsets(sizes: DataFrame, group) -> DataFrame:
    """Sum of ``__size`` over the earlier buckets of each group."""
    return _small(sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__size").over(
            Window.partitionBy(*group).orderBy("__bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__size"))


def number_within(df: DataFrame, group, order, time_col: str, seq_col: str = "seq",
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``seq_col``: 1, 2, ... within each group in ``order``.

    ``time_col`` must be the leading (timestamp) column of ``order`` and
    non-null.  Null group keys form their own group.
    """
    group = list(group)
    b = _bucketed(df, group, time_col, rows_per_bucket)
    sizes = b.where("__nb > 1").groupBy(*group, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    b = join_null_safe(b, _offsets(sizes, group), group + ["__bucket"], "left")
    rn = F.row_number().over(Window.partitionBy(*group, "__bucket").orderBy(*order))
    return b.withColumn(seq_col, (rn + F.coalesce("__offset", F.lit(0))).cast("long")).drop("__bucket", "__nb", "__offset")


def rank_times_within(df: DataFrame, group, time_col: str, rank_col: str = "rank",
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``rank_col``: 1, 2, ... for the distinct times of each group; null for a null time.

    The rows are written once with their rank in the bucket, so what reads them several
    times sorts them once.
    """
    from tidewater.session import materialize

    group = list(group)
    w = Window.partitionBy(*group, "__bucket").orderBy(F.col(time_col).asc_nulls_last())
    b = _bucketed(df, group, time_col, rows_per_bucket).withColumn("__in", F.dense_rank().over(w))
    b = materialize(df.sparkSession, b.withColumn("__in", F.when(F.col(time_col).isNotNull(), F.col("__in"))), "ranked-times")
    sizes = b.where("__nb > 1").groupBy(*group, "__bucket").agg(F.max("__in").alias("__size"))
    b = join_null_safe(b, _offsets(sizes, group), group + ["__bucket"], "left")
    return b.withColumn(rank_col, F.col("__in") + F.coalesce("__offset", F.lit(0))).drop("__bucket", "__nb", "__in", "__offset")


def previous_within(df: DataFrame, group, order, time_col: str, value_cols,
                    prefix: str = "prev_", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``<prefix><col>`` holding the previous row's values in each group.

    The first row of a group gets nulls and ``<prefix>exists`` false.  Order
    columns must give a strict order for the result to be deterministic.
    """
    group = list(group)
    order_names = [o if isinstance(o, str) else None for o in order]
    if any(n is None for n in order_names):
        raise ValueError("order must be column names")
    value_cols = list(value_cols)
    b = _bucketed(df, group, time_col, rows_per_bucket)
    last = b.where("__nb > 1").groupBy(*group, "__bucket").agg(
        F.max(F.struct(*order_names, *[F.col(c).alias(f"v_{c}") for c in value_cols])).alias("__last"))
    carry = _small(last.withColumn(
        "__carry", F.lag("__last").over(Window.partitionBy(*group).orderBy("__bucket"))
    ).drop("__last"))
    b = join_null_safe(b, carry, group + ["__bucket"], "left")
    w = Window.partitionBy(*group, "__bucket").orderBy(*order_names)
    first_in_bucket = F.row_number().over(w) == 1
    cols = {}
    for c in value_cols:
        cols[f"{prefix}{c}"] = F.when(first_in_bucket, F.col(f"__carry.v_{c}")).otherwise(F.lag(c).over(w))
    cols[f"{prefix}exists"] = F.when(first_in_bucket, F.col("__carry").isNotNull()).otherwise(F.lit(True))
    return b.withColumns(cols).drop("__bucket", "__nb", "__carry")


def number_in_order(df: DataFrame, group, order, seq_col: str = "seq") -> DataFrame:
    """Add ``seq_col``: 1, 2, ... within each group in ``order``, for any order.

    No window runs over a group.  A global sort on (group, order) is range
    partitioned, so a group holding a large share of the rows spreads over
    many partitions.  The sorted rows are written once (fixing partition
    order and row ids), each row's global position is its partition's
    offset plus its index in the partition, and a group's numbers count from
    its smallest position.  Only the per-partition counts, one row per
    partition, pass through a single-partition running sum.
    """
    from tidewater.session import materialize

    group, order = list(group), list(order)
    ordered = df.orderBy(*group, *order).withColumn("__p", F.spark_partition_id()) \
        .withColumn("__m", F.monotonically_increasing_id())
    ordered = materialize(df.sparkSession, ordered, "ordered")
    counts = ordered.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__p", F.coalesce(F.sum("__n").over(
        Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    local = F.col("__m") - F.shiftleft(F.col("__p").cast("long"), 33)
    indexed = ordered.join(offsets, "__p").withColumn("__i", F.col("__off") + local)
    starts = indexed.groupBy(*group).agg(F.min("__i").alias("__s"))
    out = join_null_safe(indexed, starts, group)
    return out.withColumn(seq_col, (F.col("__i") - F.col("__s") + 1).cast("long")) \
        .drop("__p", "__m", "__off", "__i", "__s")
