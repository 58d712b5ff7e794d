"""Mixing sources to target weights with fixed-length blocks of words.

The documents of a source, end to end, are one stream of words cut into blocks.
Targets say how many blocks each source gives; every draw falls on an output shard at
random, so a shard's source counts are a multinomial draw while the totals over all
shards are kept.  The draws of a source walk through a pseudorandom permutation of its
blocks, and the drawn blocks are joined to the documents in them by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import SPACE, WORD, count_words, running_total, spread
from tidewater.session import materialize

#: Rounds of the permutation; in each, about half of all places change.
ROUNDS = 16
#: Draws that one row of the first expansion stands for.
DRAWS_PER_ROW = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words each source should give: its weight's share of all words, up to a limit.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last,
    take the weights in turn.  A target stops at ``max_repeats`` times the source's
    size and the rest is shared by weight among the others.  Returns ``source_no``,
    ``source``, ``source_size`` and ``target``, one row per source.
    """
    # one row per source: ordering them all in one window is bounded by their number
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * max_repeats))
    # Sources reach their limits in order of limit per weight.  With all before one at their
    # limits, the rest is shared at some rate per weight; that rate rises from source to source
    # until the first that stays below its limit, and falls after it.
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    past = earlier.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rate = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(past), F.lit(0)))
            / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(past), F.lit(0))))
    rated = sources.withColumn("rate", rate)
    level = F.max("rate").over(whole)
    return rated.select("source_no", "source", "source_size", F.least(
        F.col("limit").cast("double"), level * F.col("weight")).alias("target"))


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0..size-1, chosen by ``seed``.

    Every round pairs all places, by a sum that its key fixes, and swaps a pair if a hash of
    the round and the pair's larger place is odd.
    """
    def swapped(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(seed, turn), size) - x, size)
        return F.when(F.xxhash64(seed, turn, F.greatest(x, other)) % 2 == 0, x).otherwise(other)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swapped)


def draw_blocks(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """Deal each source's draws to shards and map them to its blocks.

    Returns ``source_no``, ``draw``, ``cycle`` (how often the source was used up
    before), ``block`` and ``shard``.  No block is drawn twice in a cycle.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    draws = F.round(F.col("target") * F.col("blocks") / F.col("source_size"))
    sources = (targets.where("source_size > 0").withColumn("blocks", blocks.cast("long"))
               .withColumn("draws", draws.cast("long"))
               .withColumn("shards", F.ceil(F.sum("draws").over(Window.partitionBy()) / shard_blocks)))
    rows = (sources.where("draws > 0")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("draws") - 1) / DRAWS_PER_ROW))))
            .repartition("source_no", "part"))
    first = F.col("part") * DRAWS_PER_ROW
    return (rows.withColumn("draw", F.explode(F.sequence(first, F.least(first + DRAWS_PER_ROW, F.col("draws")) - 1)))
            .withColumn("cycle", F.floor(F.col("draw") / F.col("blocks")))
            .select("source_no", "draw", "cycle",
                    permuted(F.col("draw") % F.col("blocks"), F.col("blocks"),
                             F.xxhash64("source_no", "cycle", F.lit(seed))).alias("block"),
                    F.pmod(F.xxhash64("source_no", "draw", F.lit(seed)), "shards").alias("shard")))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = 128, shard_blocks: int = 8192, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Choose which words of which documents the mix takes.

    Returns two tables that share the columns ``doc_id``, ``text_hash``, ``source_no`` and
    ``at``.  The first adds ``size`` in words, ``source_size`` and ``target``, one row per row of
    ``docs``.  The second has one row per document part in a drawn block, with ``shard``,
    ``cycle``, ``start`` (first word) and ``length``.  A document's words come at most once per cycle, so at
    most ``max_repeats`` times.  Null texts have size 0 and no spans; a source of null is
    a source; repeated rows are separate documents.  The same rows give the same mix.
    """
    sized = materialize(spark, docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                           count_words(F.col("text")).alias("size")), "sizes")
    targets = materialize(spark, source_targets(sized, weights, max_repeats), "targets")
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    order = ["doc_id", "text_hash"]
    placed = materialize(spark, running_total(known, ["source_no"], spread(sized.count(), *order), order,
                                              "size", "at"), "placed")
    last = F.floor((F.col("at") + F.col("size") - 1) / block_words)
    parts = (placed.where("size > 0")
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block_words), last)))
             .withColumn("from", F.greatest("at", F.col("block") * block_words))
             .withColumn("to", F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words)))
    # draws come from a row per source, but are as many as the corpus has blocks: never broadcast them
    draws = draw_blocks(targets, block_words, shard_blocks, seed).hint("merge")
    spans = parts.join(draws, ["source_no", "block"]).select(
        "doc_id", "text_hash", "source_no", "at", "shard", "cycle", (F.col("from") - F.col("at")).alias("start"),
        (F.col("to") - F.col("from")).alias("length"))
    return placed, spans


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: one row per document and cycle with the words it takes.

    Columns are those of ``docs``, whatever their names; ``text`` holds the taken words with
    the white space after them, in their order, and ``n_chars``, if present, is its length.  A
    document that no block was drawn from is absent, one that is taken twice comes twice.
    Rows are dealt to partitions by the shard of their first words, so written files hold
    random parts of the mix.
    """
    _, spans = mix_sources(spark, docs, **options)
    taken = spans.groupBy("doc_id", "text_hash", "source_no", "at", "cycle").agg(
        F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans"), F.min_by("shard", "start").alias("shard"))
    # a repeated row has spans of its own but the same text: one row finds the text of both
    texts = docs.select(F.col("doc_id").alias("id_of_text"), F.xxhash64("text").alias("hash_of_text"),
                        F.struct("*").alias("row")).dropDuplicates(["id_of_text", "hash_of_text"])
    rows = taken.join(texts, taken["doc_id"].eqNullSafe(texts["id_of_text"])
                      & (taken["text_hash"] == texts["hash_of_text"]))
    words = F.split("text", rf"(?<={SPACE[:-1]})(?={WORD[:-1]})")
    rows = rows.select("row", "spans", "shard", F.regexp_replace("row.text", rf"^{SPACE}", "").alias("text"))
    # bound to a variable, or the text would be split again for every span
    text = F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform("spans", lambda s: F.slice(
        w, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""))
    rows = rows.withColumn("text", F.get(text, F.lit(0))).repartition("shard")
    return rows.select(*[F.length("text").cast(t).alias(c) if c == "n_chars" else F.col("text") if c == "text"
                         else F.col("row").getField(c).alias(c) for c, t in docs.dtypes])
