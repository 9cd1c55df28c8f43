"""Pairs of stored articles of one ticker whose texts nearly repeat each other.

An exact set-similarity join. Two word sets are similar enough only if at most a ninth of their
words, counted over both, is in one of them alone. So if words are dealt by hash into more parts than
that, some part is the same in both sets, and only sets with an equal part meet. A part holds about
four words, which unrelated texts seldom share, even if they use the same few hundred words. Those
that do are told apart within the join by a bit pattern of each set. Articles with equal word sets
are one set in the join and are paired off at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import distinct_words
from tickerpulse.session import save_and_read

# The words of two sets together fall into one of these levels, each a quarter above the one before.
_LEVEL = "CAST(floor(ln({}) / ln(1.25)) AS INT)"


def likely_pairs(words: DataFrame) -> DataFrame:
    """(a, b) with every pair of a ticker's word sets that can be alike to 0.8 or more, the smaller set first; words is (set, Ticker, words)."""
    hashed = words.select("set", "Ticker", F.size("words").alias("n"), F.transform("words", lambda w: F.xxhash64(w)).alias("_h"))
    # Differing bits are differing words, if not all of them.
    bits = F.expr("aggregate(_h, 0L, (x, h) -> x ^ shiftleft(1L, CAST(shiftrightunsigned(h, 58) AS INT)))")
    levels = F.expr(f"sequence({_LEVEL.format('n + (4 * n + 4) DIV 5')}, {_LEVEL.format('n + 5 * n DIV 4')})")
    parts = F.expr("CAST(floor(pow(1.25, _level + 1) / 9) AS INT)")
    part = F.expr("transform(sequence(0, _last), p -> struct(p, aggregate(filter(_h, h -> pmod(h, _last + 1) = p), 0L, (x, h) -> x ^ h)))")
    keys = (
        hashed.select("*", bits.alias("bits"), F.explode(levels).alias("_level")).withColumn("_last", parts)
        .select("set", "Ticker", "n", "bits", "_level", F.explode(part).alias("_part"))
        .select(F.xxhash64("Ticker", "_level", "_part").alias("key"), "set", "n", "bits")
    )
    keys = keys.repartition("key")
    a, b = keys.alias("a"), keys.alias("b")
    ordered = "(a.n < b.n OR a.n = b.n AND a.set < b.set) AND 5 * a.n >= 4 * b.n"
    return (
        a.join(b, F.expr(f"a.key = b.key AND {ordered} AND bit_count(a.bits ^ b.bits) <= (a.n + b.n) DIV 9"))
        .select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()
    )


def similar_word_sets(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(Ticker, set, arrival_seq) of every row with words, and (a, b, similarity) of sets alike to 0.8 or more.

    A set is named for its first row. Rows with equal sets are not paired.
    """
    rows = (
        store.where("Ticker IS NOT NULL").dropDuplicates(["arrival_seq"])
        .select("arrival_seq", "Ticker", F.array_sort(distinct_words("title", "description")).alias("words")).where(F.size("words") > 0)
    )
    rows = rows.withColumn("_key", F.sha2(F.array_join("words", " "), 256))
    rows = save_and_read(rows, "story-words")
    sets = rows.groupBy("Ticker", "_key").agg(F.min("arrival_seq").alias("set"))
    members = save_and_read(rows.select("Ticker", "_key", "arrival_seq").join(sets, ["Ticker", "_key"]).select("Ticker", "set", "arrival_seq"), "story-sets")
    words = rows.join(sets.select("set"), F.col("arrival_seq") == F.col("set")).select("set", "Ticker", "words")
    both = (
        save_and_read(likely_pairs(words), "story-pairs").join(words.select(F.col("set").alias("a"), F.col("words").alias("_a")), "a")
        .join(words.select(F.col("set").alias("b"), F.col("words").alias("_b")), "b")
        .select("a", "b", F.size(F.array_intersect("_a", "_b")).alias("_n"), (F.size("_a") + F.size("_b")).alias("_all"))
        .where(5 * F.col("_n") >= 4 * (F.col("_all") - F.col("_n")))
        .select("a", "b", (F.col("_n") / (F.col("_all") - F.col("_n"))).alias("similarity"))
    )
    return members, both

def near_duplicate_stories(store: DataFrame) -> DataFrame:
    """(Ticker, arrival_seq_a, arrival_seq_b, similarity) for every pair of a ticker's rows with similarity of 0.8 or more.

    Similarity is the share of words in both texts among those in either, counting each lower-cased
    run of letters and digits of title and description once. Copied rows count once; rows without
    a ticker or without words are in no pair.
    """
    members, both = similar_word_sets(store)
    same = members.select(F.col("set").alias("a"), F.col("set").alias("b"), F.lit(1.0).alias("similarity")).distinct()
    first = members.select(F.col("set").alias("a"), "Ticker", F.col("arrival_seq").alias("_x"))
    second = members.select(F.col("set").alias("b"), F.col("arrival_seq").alias("_y"))
    pairs = both.unionByName(same).join(first, "a").join(second, "b").where((F.col("a") != F.col("b")) | (F.col("_x") < F.col("_y")))
    return pairs.select("Ticker", F.least("_x", "_y").alias("arrival_seq_a"), F.greatest("_x", "_y").alias("arrival_seq_b"), "similarity")
