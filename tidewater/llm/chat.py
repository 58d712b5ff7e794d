"""Formatting conversations as training windows of bounded length.

Prefix sums of turn lengths place every turn on its conversation's token axis, which is
cut into cells.  A window holds the turns that lie within a cell, or the one turn that
reaches over its end, so windows are aligned to turns and are found without walking
through a conversation.  Each later window starts with the conversation's system turn
and the last few turns before it, which are masked: only an assistant text's first
appearance is a target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import count_words, running_total
from tidewater.session import materialize

#: Every turn is ``<s>role``, a line end, the text and ``</s>``.
OPEN, CLOSE = "<s>", "</s>"
#: Strings that would act as control marks inside a text, cut after their first character.
CONTROL = r"/?s>|/?INST\]|/?SYS>>|\|[A-Za-z_]+\|>"
#: Tokens that a turn's marks count for.
MARK_TOKENS = 3
#: Turns that one task adds up.
TURNS_PER_BUCKET = 1024


def escape(text: Column) -> Column:
    """Break control strings by a backslash after their first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`, whatever the text held before."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def rendered(turn: Column) -> Column:
    """A turn as it stands in a window.  Line ends in roles are percent-encoded."""
    role = F.replace(F.replace(turn["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(OPEN), escape(role), F.lit("\n"), escape(turn["text"]), F.lit(CLOSE))


def format_conversations(spark: SparkSession, turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format conversations as windows of about ``budget`` tokens.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Tokens are words plus the
    turn's marks.  Turns are ordered by number, then role and text, nulls first; null
    texts and roles count as empty and repeated rows are turns of their own.  A window
    stays within the budget unless its system turn or a single turn is too long by
    itself.  Up to ``history`` tokens of the turns before a window are repeated, as far as
    the budget allows.

    Returns ``conv_id``, ``window`` (rising along the conversation), ``formatted``,
    ``new_from`` (characters of repeated turns at its start) and ``targets``, the spans
    (``start``, ``length`` in characters) of assistant texts to learn from.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", count_words(F.col("text")) + MARK_TOKENS)
    rows = rows.withColumn("conv_id", F.struct("conv_id"))  # a null id is a key like any other
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    placed = materialize(spark, running_total(rows, ["conv_id"], F.coalesce(F.floor(
        F.col("turn") / TURNS_PER_BUCKET), F.lit(-2 ** 62)), order, "tokens", "at"), "turns")

    system = placed.where("at = 0 and role = 'system'").select(
        "conv_id", F.col("text").alias("system"), F.col("tokens").alias("system_tokens"))
    # a quarter of the budget is left for new turns even if the system turn takes more
    room = F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(max(budget // 4, history)))
    placed = placed.join(system, "conv_id", "left").withColumn("room", room.cast("long"))
    cell, end = F.floor(F.col("at") / F.col("room")), F.col("at") + F.col("tokens")
    # turns within reach of the next cell are sent there too, as its history
    near = (F.col("cell") + 1) * F.col("room") - F.col("at") <= history
    turn = F.struct("at", "role", "text", "tokens", (end > (F.col("cell") + 1) * F.col("room")).alias("over"))
    cells = (placed.withColumn("cell", cell).withColumn("turn", turn)
             .withColumn("to", F.explode(F.when(near, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
             .groupBy("conv_id", (F.col("cell") + F.col("to")).alias("cell"))
             .agg(F.coalesce(F.first("system_tokens"), F.lit(0)).alias("system_tokens"),
                  F.array_sort(F.collect_list(F.when(F.col("to") == 0, F.col("turn")))).alias("own"),
                  F.array_sort(F.collect_list(F.when(F.col("to") == 1, F.col("turn")))).alias("past"),
                  F.first("system").alias("system"))
             .where(F.size("own") > 0))

    within, over = F.filter("own", lambda t: ~t["over"]), F.filter("own", lambda t: t["over"])
    windows = cells.select("conv_id", "cell", "system", "system_tokens", F.explode(F.array(
        F.struct(F.lit(0).alias("k"), within.alias("new"), F.col("past").alias("past")),
        F.struct(F.lit(1).alias("k"), over.alias("new"), F.concat("past", within).alias("past")))).alias("w"))
    # history gives way to the system turn and the new ones
    said = F.aggregate("w.new", F.lit(0).cast("long"), lambda total, t: total + t["tokens"])
    windows = windows.where(F.size("w.new") > 0).withColumn("left", F.least(F.lit(history), F.lit(budget) - F.col("system_tokens") - said))
    windows = windows.select(
        "conv_id", "system", (F.col("cell") * 2 + F.col("w.k")).alias("window"), F.col("w.new").alias("new"),
        F.filter("w.past", lambda t: (F.col("w.new")[0]["at"] - t["at"] <= F.col("left"))).alias("past"))
    opening = F.when(F.col("system").isNotNull() & (F.col("new")[0]["at"] > 0) & (
        F.coalesce(F.get("past", F.lit(0))["at"], F.lit(1)) > 0), rendered(
            F.struct(F.lit("system").alias("role"), F.col("system").alias("text")))).otherwise("")
    windows = windows.withColumn("repeated", F.concat(opening, F.array_join(F.transform("past", rendered), "")))
    windows = windows.withColumn("parts", F.transform("new", lambda t: F.struct(
        t["role"].alias("role"), rendered(t).alias("whole"), F.length(escape(t["text"])).alias("length"))))

    start = F.struct(F.length("repeated").alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    targets = F.aggregate("parts", start, lambda acc, p: F.struct(
        (acc["at"] + F.length(p["whole"])).alias("at"),
        F.when(p["role"] == "assistant", F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + F.length(p["whole"]) - len(CLOSE) - p["length"]).alias("start"), p["length"].alias("length")))))
        .otherwise(acc["spans"]).alias("spans")), lambda acc: acc["spans"])
    return windows.select(
        "conv_id.conv_id", "window",
        F.concat("repeated", F.array_join(F.transform("parts", lambda p: p["whole"]), "")).alias("formatted"),
        F.length("repeated").alias("new_from"), targets.alias("targets"))


def read_back(windows: DataFrame) -> DataFrame:
    """What each conversation's windows say: turns and targets, digested.

    Everything is parsed from ``formatted``: new turns after ``new_from`` and the text
    under ``targets``.  Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line end,
    text, line end per turn), ``loss_chars``, ``loss_sha256`` (all target text) and
    ``formatted_chars``.  A digest needs its whole conversation in one row.
    """
    body = F.expr("substring(formatted, new_from + 1)")
    turns = F.transform(F.filter(F.split(body, CLOSE), lambda t: t != ""), lambda t: F.concat(
        F.replace(F.replace(unescape(F.substring_index(F.substring(t, len(OPEN) + 1, 2 ** 30), "\n", 1)),
                            F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")),
        F.lit("\n"), unescape(F.element_at(F.split(t, "\n", 2), 2)), F.lit("\n")))
    targets = F.transform("targets", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    read = windows.select("conv_id", "window", F.length("formatted").alias("chars"), turns.alias("turns"),
                          F.array_join(targets, "").alias("loss"))

    def whole(part: Column) -> Column:
        parts = F.array_sort(F.collect_list(F.struct("window", part.alias("part"))))
        return F.array_join(F.transform(parts, lambda x: x["part"]), "")
    return (read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), whole(F.array_join("turns", "")).alias("said"),
        whole(F.col("loss")).alias("loss"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                "formatted_chars"))
