"""Conversations rebuilt from messages that quote each other.

Quoted lines start with one ">" for each level. All that a message quotes at a level, and each line of
it, is normalised and hashed, and led to the nearest earlier message that wrote the same. A message
answers the writer of its least nested quotes: the one whose whole text is quoted, or else the one
that wrote most of the lines. A line counts less the more messages wrote it, so a common greeting
doesn't decide. Following the answers back leads to the message that opened the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.session import cut_lineage

# Ranges of ids over which the messages that hold a common passage are spread.
ID_RANGES = 64
_MARKS = r"^((?:[ \t]{0,3}>)+)"


def quote_level(line: Column) -> Column:
    return F.regexp_count(F.regexp_extract(line, _MARKS, 1), F.lit(">"))


def _normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"[\s\p{Z}]+", " "))


def without_quotes(text: Column) -> Column:
    """The text without quoted lines and the lines such as "Ann wrote:" that lead into them."""
    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n")
    quoted = lambda x: F.coalesce(x.rlike(_MARKS), F.lit(False))
    own = F.filter(lines, lambda x, i: ~quoted(x) & ~(x.rlike(r":[ \t]*$") & quoted(F.get(lines, i + 1))))
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def message_passages(messages: DataFrame) -> DataFrame:
    """(message_id, level, whole, passage): a hash of all lines of each level, and of each line; level 0 is the writer's own.

    Only lines that hold a letter or digit count, and none that lead into a quote.
    """
    cut = F.transform(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\r?\n"), lambda x: F.struct(quote_level(x).alias("level"), _normalised(x).alias("line")))
    leads = lambda x, i: x["line"].endswith(":") & F.coalesce(F.get(F.col("_cut"), i + 1)["level"] > x["level"], F.lit(False))
    lines = F.filter("_cut", lambda x, i: x["line"].rlike(r"[\p{L}\p{N}]") & ~leads(x, i))
    passage = lambda level, whole, text: F.struct(level.alias("level"), F.lit(whole).alias("whole"), F.xxhash64(F.lit(whole), text).alias("passage"))
    at_level = lambda level: F.array_join(F.transform(F.filter("_lines", lambda x: x["level"] == level), lambda x: x["line"]), "\n")
    wholes = F.transform(F.array_distinct(F.col("_lines.level")), lambda level: passage(level, True, at_level(level)))
    single = F.transform("_lines", lambda x: passage(x["level"], False, x["line"]))
    held = messages.where("message_id IS NOT NULL").select("message_id", cut.alias("_cut")).select("message_id", lines.alias("_lines"))
    return held.select("message_id", F.explode(F.array_distinct(F.concat(wholes, single))).alias("_p")).select("message_id", "_p.*")


def nearest_writers(passages: DataFrame, splits: list[int]) -> DataFrame:
    """(message_id, level, whole, parent_id, n): for each quoted passage its nearest earlier writer, and how many wrote it.

    Each passage's messages are sorted in ranges of ids that end at splits, so that a common
    passage is spread over many tasks; the last writer of a range is handed to the later ones.
    """
    span = F.size(F.filter(F.array(*[F.lit(x) for x in splits]), lambda x: x <= F.col("message_id"))) if splits else F.lit(0)
    writer = F.when(F.col("level") == 0, F.col("message_id"))
    spread = passages.withColumns({"_span": span, "_writer": writer})
    earlier = Window.partitionBy("passage", "_span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = spread.withColumn("_near", F.max("_writer").over(earlier)).where("level > 0")
    before = Window.partitionBy("passage").orderBy("_span")
    ranges = (
        spread.groupBy("passage", "_span").agg(F.max("_writer").alias("_last"), F.count("_writer").alias("_n"))
        .withColumn("_before", F.max("_last").over(before.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("n", F.sum("_n").over(Window.partitionBy("passage"))).where("n > 0").select("passage", "_span", "_before", "n")
    )
    found = near.join(ranges, ["passage", "_span"]).withColumn("parent_id", F.coalesce("_near", "_before"))
    return found.where("parent_id IS NOT NULL").select("message_id", "level", "whole", "parent_id", "n")


def answered_messages(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) for each message that quotes an earlier one; ids ascend with time."""
    ranks = [i / ID_RANGES for i in range(1, ID_RANGES)]
    splits = messages.agg(F.percentile_approx(F.col("message_id").cast("long"), ranks)).first()[0] or []
    passages = message_passages(messages.withColumn("message_id", F.col("message_id").cast("long")))
    votes = (
        nearest_writers(passages, sorted(set(splits))).groupBy("message_id", "level", "parent_id")
        .agg(F.max("whole").alias("_whole"), F.sum(1 / F.col("n")).alias("_votes"))
    )
    best = votes.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "_whole", "_votes", "parent_id")).alias("_best"))
    return best.select("message_id", F.col("_best.parent_id").alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, text) for every row of messages, without quotes.

    conversation_id is the message that opened the conversation, and depth the number of answers
    from it, so sorting by depth and message_id gives the reply order. Messages that quote nothing
    known open their own. Null texts are empty; repeated rows stay; rows without a message_id form
    no conversation and have null ids.
    """
    links = answered_messages(messages)
    up = cut_lineage(links.select("message_id", "parent_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth")))
    while True:
        # Each round doubles the number of answers that are followed.
        above = up.select(F.col("message_id").alias("_m"), F.col("top").alias("_top"), F.col("depth").alias("_depth"))
        further = cut_lineage(up.join(above, F.col("top") == F.col("_m"), "left"))
        if further.where("_m IS NOT NULL").limit(1).count() == 0:
            break
        up = further.select("message_id", "parent_id", F.coalesce("_top", "top").alias("top"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"))
    rows = messages.select(F.col("message_id").alias("_id"), without_quotes(F.col("text").cast("string")).alias("text"))
    return rows.join(up, F.col("_id") == F.col("message_id"), "left").select(
        F.coalesce("top", "_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("_id").alias("message_id"), "parent_id", "text"
    )
