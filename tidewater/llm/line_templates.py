"""Dropping lines whose template recurs across documents.

Lines are parsed down a tree of fixed depth: by their number of tokens, then by their
leading tokens.  Tokens with digits count as a variable field.  A leaf holds as many
templates as it needs, each with an example: a line belongs to the first example that it
agrees with in most places, the places where they differ are variable fields too, and a
line that fits no example becomes one.  In leaves with very many lines only those that agree
on a block of places are compared, and lines that agree belong to one template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import connected_components
from tidewater.session import materialize

#: Lines up to which all examples of a leaf are held together; leaves with more compare lines that share a block.
LEAF_LINES = 1000


def with_tokens(lines: DataFrame) -> DataFrame:
    """Add ``tokens``: those of ``line``, with those that hold a digit replaced by a wildcard.

    A line of nothing but such tokens, like a row of figures, has no fixed part and is
    taken literally.
    """
    # columns of their own are computed once; the patterns skip single spaces and the middle of tokens
    plain = F.trim(F.regexp_replace("line", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    masked = F.regexp_replace("plain", r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", "<*>")
    literal = F.col("masked").rlike(r"^<\*>( <\*>)*$")
    return lines.withColumn("plain", plain).withColumn("masked", masked).withColumn(
        "tokens", F.split(F.when(literal, F.col("plain")).otherwise(F.col("masked")), " "))


def parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """One narrow row per line that is not blank: its leaf, exact template and token marks.

    ``line_no`` counts all lines of the text and ``place`` those that are not blank.
    ``marks`` has one byte per token, enough to count the places where lines agree.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(
        F.filter(numbered, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))).alias("place", "at")).select("*", "at.*")
    tokens = F.col("tokens")
    return (with_tokens(lines)
            .select("doc_id", "text_hash", "line_no", "place", F.size(tokens).alias("n"),
                    F.xxhash64(F.size(tokens), F.slice(tokens, 1, depth)).alias("leaf"),
                    F.xxhash64(tokens).alias("template"),
                    F.transform(tokens, lambda t: F.hash(t).bitwiseAND(127).cast("tinyint")).alias("marks")))


def agrees(marks: Column, example: Column, depth: int, agree: float) -> Column:
    """Whether a line of more than ``depth`` tokens has enough of the places after them in common with an example."""
    same = F.aggregate(F.zip_with(marks, example, lambda a, b: (a == b).cast("int")), F.lit(0), lambda a, b: a + b)
    return same - depth >= (F.size(marks) - depth) * agree


def may_differ(depth: int, agree: float) -> Column:
    """Whether a line is long enough to differ from its template's example in some place."""
    return (F.col("n") - depth) * (1 - agree) >= 1


def leaf_examples(lines: DataFrame, busy: DataFrame, depth: int, agree: float) -> DataFrame:
    """The examples of each leaf that several documents have: ``leaf`` and ``examples``.

    Lines so short that no place may differ have none, nor have the leaves in ``busy``; the
    lines' own template decides.
    """
    doc = F.xxhash64("doc_id", "text_hash")
    few = may_differ(depth, agree) & F.col("busy").isNull()
    leaves = (lines.join(busy.withColumn("busy", F.lit(True)), "leaf", "left").groupBy("leaf")
              .agg(F.collect_set(F.when(few, F.col("marks"))).alias("all"), F.min(doc).alias("low"), F.max(doc).alias("high"))
              .where("low <> high"))
    examples = F.aggregate(F.sort_array("all"), F.slice("all", 1, 0), lambda found, marks: F.when(
        F.exists(found, lambda e: agrees(marks, e, depth, agree)), found).otherwise(F.array_append(found, marks)))
    return leaves.select("leaf", examples.alias("examples"))


def joined_templates(spark: SparkSession, lines: DataFrame, depth: int, agree: float) -> DataFrame:
    """Exact templates that are one template, found without comparing all lines of a leaf.

    Lines that differ in at most m places agree on one of m + 1 blocks of places, so only
    lines that share a block are compared: first with one example per block, and those that
    do not fit it with each other.  Returns ``template`` and ``joined``, the same for all
    templates that belong together; templates that fit no other are absent.
    """
    places = F.col("n") - depth
    blocks = F.floor(places - places * agree + 1e-9).cast("int") + 1

    def block(i: Column) -> Column:
        start, end = F.floor(i * places / blocks).cast("int"), F.floor((i + 1) * places / blocks).cast("int")
        return F.xxhash64("leaf", i, F.slice("marks", start + depth + 1, end - start))

    line = F.struct("marks", "template")
    forms = lines.where(may_differ(depth, agree)).select("leaf", "n", "template", "marks").distinct()
    keyed = materialize(spark, forms.select(line.alias("line"), F.explode(
        F.transform(F.sequence(F.lit(0), blocks - 1), block)).alias("block")), "blocks")
    examples = keyed.groupBy("block").agg(F.min("line").alias("example"), F.count("*").alias("lines")).where("lines > 1")
    met = materialize(spark, keyed.join(examples, "block").select("block", "line", "example", agrees(
        F.col("line.marks"), F.col("example.marks"), depth, agree).alias("fits")), "met")
    rest = met.where("not fits").groupBy("block").agg(F.sort_array(F.collect_set("line")).alias("all")).where(F.size("all") > 1)

    def fitting(found: Column, x: Column) -> Column:
        return F.filter(found, lambda e: agrees(x["marks"], e["marks"], depth, agree))

    rest = rest.withColumn("examples", F.aggregate("all", F.slice("all", 1, 0), lambda found, x: F.when(
        F.size(fitting(found, x)) > 0, found).otherwise(F.array_append(found, x))))
    pairs = rest.select(F.explode(F.transform("all", lambda x: F.struct(
        x["template"].alias("a"), fitting(F.col("examples"), x)[0]["template"].alias("b")))).alias("pair")).select("pair.*")
    links = met.where("fits").select(F.col("line.template").alias("a"), F.col("example.template").alias("b")).union(pairs)
    return connected_components(spark, links).select(F.col("node").alias("template"), F.col("component").alias("joined"))


def copy_groups(spark: SparkSession, lines: DataFrame, share: float) -> DataFrame:
    """Texts that share more than ``share`` of their words with one other text, in groups.

    All lines count, however short, and the longer text's words are the measure.  Each text
    is compared with two others: the one that it shares most words with, of those that stand
    for a template, and the one that stands for its rarest shared template.  Returns
    ``text_hash`` and ``unit``, the same for all texts of a group.
    """
    texts = materialize(spark, lines.groupBy("text_hash", "template", "n").agg(
        (F.col("n") * F.size(F.collect_set("line_no"))).alias("words")), "texts")
    sizes = texts.groupBy("text_hash").agg(F.sum("words").alias("size"))
    stands = (texts.groupBy("template", "n").agg(F.min("text_hash").alias("other"), F.count("*").alias("texts"))
              .where("texts > 1"))
    met = (texts.join(stands, ["template", "n"]).where("text_hash <> other").groupBy("text_hash", "other")
           .agg(F.sum("words").alias("words"), F.min(F.struct("texts", -F.col("n"))).alias("rarest")))
    pairs = materialize(spark, met.groupBy("text_hash").agg(F.array_distinct(F.array(
        F.max_by("other", "words"), F.min_by("other", "rarest"))).alias("others"))
        .select("text_hash", F.explode("others").alias("other")), "pairs")
    theirs = texts.select(F.col("text_hash").alias("other"), "template", "n", F.col("words").alias("their_words"))
    shared = (texts.join(pairs, "text_hash").join(theirs, ["other", "template", "n"])
              .groupBy("text_hash", "other").agg(F.sum(F.least("words", "their_words")).alias("shared")))
    links = (shared.join(sizes, "text_hash").join(sizes.select(F.col("text_hash").alias("other"), F.col("size").alias("their_size")), "other")
             .where(F.col("shared") > share * F.greatest("size", "their_size")))
    return connected_components(spark, links.select(F.col("text_hash").alias("a"), F.col("other").alias("b"))).select(
        F.col("node").alias("text_hash"), F.col("component").alias("unit"))


def recurring_passages(spark: SparkSession, lines: DataFrame, words: int) -> DataFrame:
    """Lines of passages of ``words`` tokens or more that another document has in the same order.

    ``lines`` are those whose template is in several documents.  From every line on, and from
    every line back, the shortest run of neighbours with enough tokens is compared; together
    these runs cover all of a longer passage.  The first document keeps a passage.
    """
    line = F.struct("place", "line_no", "n", "template")
    back = F.struct((-F.col("place")).alias("place"), "line_no", "n", "template")
    texts = (lines.groupBy("unit", "doc_id", "text_hash").agg(F.collect_list(line).alias("on"), F.collect_list(back).alias("back"))
             .select("unit", "doc_id", "text_hash", F.posexplode(F.array(F.sort_array("on"), F.sort_array("back"))).alias("way", "run")))

    def shortest(first: Column, i: Column) -> Column:
        def longer(run: Column, x: Column) -> Column:
            return F.when((run["total"] < words) & (x["place"] == first["place"] + run["count"]), F.struct(
                (run["count"] + 1).alias("count"), (run["total"] + x["n"]).alias("total"),
                F.xxhash64(run["key"], x["template"], x["n"]).alias("key"))).otherwise(run)
        none = F.struct(F.lit(0).alias("count"), F.lit(0).alias("total"), F.col("way").cast("long").alias("key"))
        found = F.aggregate(F.slice("run", i + 1, words), none, longer)
        return F.struct(i.alias("start"), found.alias("found"))

    runs = F.filter(F.transform("run", shortest), lambda x: (x["found"]["total"] >= words) & (x["found"]["count"] > 1))
    passages = materialize(spark, texts.select("unit", "doc_id", "text_hash", "run", F.explode(runs).alias("at")).select(
        "unit", "doc_id", "text_hash", F.col("at.found.key").alias("key"),
        F.slice("run", F.col("at.start") + 1, F.col("at.found.count"))["line_no"].alias("line_nos")), "passages")
    shared = (passages.groupBy("key").agg(F.min_by("unit", F.struct("doc_id", "text_hash")).alias("keeper"),
                                          F.min("unit").alias("low"), F.max("unit").alias("high"))
              .where("low <> high").select("key", "keeper"))
    return passages.join(shared, "key").where("unit <> keeper").select(
        "doc_id", "text_hash", F.explode("line_nos").alias("line_no"))


def recurring_lines(spark: SparkSession, docs: DataFrame, depth: int = 3, agree: float = 0.7,
                    repeated_words: int = 40, copy_share: float = 1.0) -> DataFrame:
    """Lines to drop: all but the first of each template that recurs across documents.

    A template recurs if it is in at least two documents and its tokens times its
    documents come to ``repeated_words`` or more, so a long passage counts from its second
    document on and a short line only when it is frequent.  Neighbouring lines that two
    documents share in the same order count together.  ``agree`` is the share of
    places after the leading ones that a line has in common with its template's example.  With a
    ``copy_share`` below 1, the copies that :func:`copy_groups` finds count as one document
    and keep or lose a template together.  Returns ``doc_id``, ``text_hash`` and ``line_no``.
    """
    lines = materialize(spark, parse_lines(docs, depth), "lines")
    busy = materialize(spark, lines.where(may_differ(depth, agree)).groupBy("leaf").agg(F.count("*").alias("lines"))
                       .where(F.col("lines") > LEAF_LINES).select("leaf"), "busy")
    leaves = materialize(spark, leaf_examples(lines, busy, depth, agree), "leaves")
    joined = materialize(spark, joined_templates(spark, lines.join(busy, "leaf"), depth, agree), "joined")
    near = lines.join(leaves, "leaf").join(joined, "template", "left")
    fits = F.when(F.size("examples") == 1, 1).otherwise(F.array_position(
        F.transform("examples", lambda e: agrees(F.col("marks"), e, depth, agree)), True))
    near = near.withColumn("template", F.when(F.size("examples") == 0, F.coalesce("joined", "template")).otherwise(F.xxhash64("leaf", fits)))
    near = near.select("doc_id", "text_hash", "line_no", "place", "n", "template")
    if copy_share < 1:
        # lines of a leaf that only one document has count for the size of its text
        alone = lines.join(leaves, "leaf", "left_anti").select(*near.columns)
        near = materialize(spark, near.union(alone), "near")
        near = near.join(copy_groups(spark, near, copy_share), "text_hash", "left").withColumn("unit", F.coalesce("unit", "text_hash"))
    else:
        near = near.withColumn("unit", F.xxhash64("doc_id", "text_hash"))
    # a document counts once for a template, however often it repeats the line
    by_doc = materialize(spark, near.groupBy("template", "n", "unit", "doc_id", "text_hash").agg(
        F.collect_set(F.struct("line_no", "place")).alias("at")), "by_doc")
    units = by_doc.groupBy("template", "n", "unit").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    kept = (units.groupBy("template", "n").agg(F.count("*").alias("documents"), F.min_by("unit", "first").alias("keeper"))
            .where(F.col("documents") > 1))
    shared = materialize(spark, by_doc.join(kept, ["template", "n"]), "shared")
    again = F.array_except("at", F.array(F.array_min("at")))
    single = shared.where(F.col("documents") * F.col("n") >= repeated_words).select("doc_id", "text_hash", F.explode(
        F.when(F.col("unit") == F.col("keeper"), again).otherwise(F.col("at"))["line_no"]).alias("line_no"))
    lines = shared.select("unit", "doc_id", "text_hash", "template", "n", F.explode("at").alias("at")).select("*", "at.*")
    return single.union(recurring_passages(spark, lines, -(-repeated_words // 2)))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, depth: int = 3, agree: float = 0.7,
                         repeated_words: int = 40, copy_share: float = 1.0) -> DataFrame:
    """Documents without the lines that :func:`recurring_lines` finds.

    All columns of ``docs`` are returned, whatever their names, with ``text`` (and ``n_chars``,
    if present) brought up to date, plus ``dropped_lines``, which replaces one of that name.  Documents that share more than
    ``copy_share`` of their words with one other document are copies rather than pages with
    boilerplate: they keep what they share with each other, for document deduplication, and
    lose the same recurring lines.  Null texts stay null; a text whose lines all go becomes
    empty.  Repeated rows are one document.
    """
    found = recurring_lines(spark, docs, depth, agree, repeated_words, copy_share)
    gone = found.groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("gone"))
    gone = gone.withColumnRenamed("doc_id", "id_of_lines").withColumnRenamed("text_hash", "hash_of_lines")
    rows = docs.select(F.struct("*").alias("row"), "text", F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    rows = rows.join(gone, F.col("id").eqNullSafe(F.col("id_of_lines")) & (F.col("hash") == F.col("hash_of_lines")), "left")
    cut = F.col("gone").isNotNull()
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    rows = rows.withColumn("text", F.when(cut, left).otherwise(F.col("text")))
    return rows.select(
        *[F.length("text").cast(t).alias(c) if c == "n_chars" else F.col("text") if c == "text"
          else F.col("row").getField(c).alias(c) for c, t in docs.dtypes if c != "dropped_lines"],
        F.when(cut, F.size("gone")).otherwise(0).alias("dropped_lines"))
