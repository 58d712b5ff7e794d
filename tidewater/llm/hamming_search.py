"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments and indexed by each.  A search looks up a query's segments,
then all values one bit away, two bits away and so on.  Once every segment was searched
to radius r, any code within ``segments * (r + 1) - 1`` bits has been met, so a query is
done when its k-th best verified distance is covered.  Segment i at radius r finds codes
``segments * r + i`` bits away or more that no earlier segment or radius finds, so those
beyond a query's k-th best distance are not looked up.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

BITS = 64

#: Cost of looking up one value of a segment, in comparisons of codes.
LOOKUP = 10


def sign_code(vector: Column) -> Column:
    """A vector's 64-bit code: bit i is set if component i is positive.

    Null for vectors that are null, hold a null or non-finite component or do not have 64.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(0))
    return F.when((F.size(vector) == BITS) & good, F.aggregate(
        bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


def segment_edges(codes: int, k: int) -> list[int]:
    """The bits where segments begin and end, for the cheapest search of evenly spread codes.

    Short segments have few values near a query's but many codes for each value.  None is
    longer than a quarter of a code, which bounds the values at any radius.
    """
    near, distance = codes / 2 ** BITS, 0
    while near < k + 1 and distance < BITS:
        distance += 1
        near += codes * comb(BITS, distance) / 2 ** BITS

    def cost(parts: int) -> float:
        width = BITS / parts
        values = sum(comb(round(width), r) for i in range(parts) for r in range((distance - i) // parts + 1))
        return values * (LOOKUP + codes / 2 ** width)

    parts = min(range(4, 17), key=cost)
    return [round(i * BITS / parts) for i in range(parts + 1)]


def segments(code: Column, edges: list[int]) -> list[Column]:
    """A code's segments; ``edges`` are the bits where they begin and end."""
    return [F.shiftrightunsigned(code, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])]


def numbered(columns: list[Column]) -> Column:
    """One row per segment: its number and value."""
    return F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), c.alias("value")) for i, c in enumerate(columns)]))


def nearest_codes(spark: SparkSession, codes: DataFrame, queries: Column, k: int = 10,
                  first_radius: int = 2) -> DataFrame:
    """The ``k`` nearest other rows of every query by Hamming distance, ties to the smaller id.

    ``codes`` has long columns ``id`` and ``code``; ``queries`` is a condition on ``id``.
    Rows without id or code take no part and repeated rows count once.  Equal codes are
    searched once and keep their ``k + 1`` smallest ids, all that a result can name.
    The first round searches all radii below ``first_radius``, each later one a bit further.  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``distance``; fewer rows if there are no more.
    """
    codes = materialize(spark, codes.where("id is not null and code is not null").select("id", "code").distinct(), "codes")
    smallest = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = materialize(spark, codes.withColumn("place", smallest).where(F.col("place") <= k + 1)
                        .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")), "index")
    size = index.agg(F.count("*").alias("codes"), F.coalesce(F.sum(F.size("ids")), F.lit(0)).alias("ids")).first()
    edges = segment_edges(size["codes"], k)
    widths = [hi - lo for lo, hi in zip(edges, edges[1:])]
    parts = len(widths)
    table = materialize(spark, index.select("code", F.col("ids")[0].alias("first"), F.size("ids").alias("ids"),
                                            numbered(segments(F.col("code"), edges)).alias("s"))
                        .select("code", "first", "ids", "s.*"), "segments")

    asked = codes.where(queries)
    waiting = materialize(spark, asked.select(F.col("code").alias("query"), F.lit(BITS).alias("bound")).distinct(), "queries")
    best, done = None, []
    for radius in range(max(first_radius - 1, 0), max(widths) + 1):
        rings = range(radius + 1) if best is None else [radius]
        flips = spark.createDataFrame([(i, sum(1 << b for b in c)) for i, w in enumerate(widths) for r in rings
                                       for c in combinations(range(w), r)], "segment int, flip long")
        # a query has thousands of values to look up, so the few rows of queries are dealt out to all tasks
        dealt = waiting.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "query")
        probes = (dealt.select("query", "bound", numbered(segments(F.col("query"), edges)).alias("s"))
                  .select("query", "bound", "s.segment", F.col("s.value").alias("own"))
                  .join(F.broadcast(flips), "segment")  # as many rows as a segment has values at this radius
                  .withColumn("step", F.bit_count("flip") * parts + F.col("segment")).where("step <= bound")
                  .select("query", "bound", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"), "step"))
        # a code may be met through several segments: its nearest one counts, the first of equals
        apart = segments(F.col("query").bitwiseXOR(F.col("code")), edges)
        first_step = F.least(*[F.bit_count(s) * parts + i for i, s in enumerate(apart)])
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        met = (probes.join(table, ["segment", "value"])
               .where((distance <= F.col("bound")) & (first_step == F.col("step")))
               .select("query", "code", "first", "ids", distance.alias("distance")))
        met = met if best is None else met.union(best.join(waiting.select("query"), "query", "left_semi"))
        order = Window.partitionBy("query").orderBy("distance", "first")
        best = materialize(spark, met.withColumn("place", F.row_number().over(order))
                           .where(F.col("place") <= k + 1).drop("place"), "best")
        covered = parts * (radius + 1) - 1
        state = best.groupBy("query").agg(
            F.sum(F.when(F.col("distance") <= covered, F.col("ids")).otherwise(0)).alias("sure"),
            F.when(F.count("*") > k, F.max("distance")).otherwise(BITS).alias("bound"))
        state = materialize(spark, state.withColumn("over", F.col("sure") >= min(k + 1, size["ids"])), "state")
        done.append(best.join(state.where("over").select("query"), "query", "left_semi"))
        waiting = state.where("not over").select("query", "bound")
        if waiting.isEmpty():
            break
    found = reduce(DataFrame.union, done)
    ids = (found.select("query", "code", "distance").join(index, "code")
           .select("query", "distance", F.explode("ids").alias("id")))
    lists = (ids.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")))
             .where(F.col("place") <= k + 1).groupBy("query")
             .agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(lists, "query")
            .select("query_id", F.posexplode(others).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.id", "hit.distance"))
