"""Benchmark items found inside documents, by containment of their word shingles.

A document may be a thousand times longer than the item it holds, so likeness of the whole texts
says nothing, while a MinHash sketch of the item alone does. Items are partitioned by their number
of distinct shingles; a partition's size fixes how many of an item's smallest shingle hashes form
its sketch: one more than may be missing. A document that contains enough of an item must then
hold at least one hash of the sketch, so the search loses nothing. Every document and item that
meet are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.session import save_and_read

SHINGLE = 5
CONTAINMENT = 0.8
_APART = r"[^\p{L}\p{M}\p{N}]+"


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits, so that marks put between words hide nothing."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _APART), "")


def _starts(n: Column) -> Column:
    """Positions at which shingles start; a shorter text is one shingle, an empty one has none."""
    last = F.greatest(F.size("_w") - n, F.lit(0))
    return F.when(F.size("_w") > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _hashes(n: int) -> Column:
    return F.transform(_starts(F.lit(n)), lambda i: F.xxhash64(*[F.get("_w", i + k) for k in range(n)]))


def _shingles(n: int) -> Column:
    return F.transform(_starts(F.lit(n)), lambda i: F.array_join(F.slice("_w", i + 1, n), " "))


def item_sketches(items: DataFrame, shingle: int = SHINGLE, containment: float = CONTAINMENT) -> DataFrame:
    """(item_id, size, hash): each item's sketch; its length depends on the size partition, a power of two."""
    hashed = (
        items.select("item_id", plain_words(F.col("text")).alias("_w"))
        .select("item_id", F.array_sort(F.array_distinct(_hashes(shingle))).alias("_h"))
        .withColumn("size", F.size("_h")).where("size > 0")
    )
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("size"))))  # the partition's largest size
    missing = F.floor(upper * (1 - containment) + 1e-9).cast("int")
    return hashed.select("item_id", "size", F.explode(F.slice("_h", F.lit(1), missing + 1)).alias("hash"))


def contaminated(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for each document that holds at least that share of an item's distinct shingles.

    An item shorter than a shingle must appear as a document of its own words. Null or empty
    texts, and rows without an id, match nothing; rows that repeat an id count as one text.
    """
    items = items.where("item_id IS NOT NULL")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    words = plain_words(F.col("text")).alias("_w")
    probes = texts.select("doc_id", words).select("doc_id", F.explode(_hashes(shingle)).alias("hash"))
    sketches = item_sketches(items, shingle, containment)
    # Saved, so that the few pairs that meet are found once and can be broadcast to the texts.
    met = save_and_read(probes.join(sketches, "hash").select("doc_id", "item_id").distinct(), "items-met")

    wanted = (
        items.select("item_id", plain_words(F.col("text")).alias("_w"))
        .select("item_id", F.explode(F.array_distinct(_shingles(shingle))).alias("shingle")).distinct()
    )
    sizes = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"))
    held = (
        texts.join(met.select("doc_id"), "doc_id", "left_semi").select("doc_id", words)
        .select("doc_id", F.explode(F.array_distinct(_shingles(shingle))).alias("shingle"))
    )
    shared = held.join(wanted, "shingle").join(met, ["doc_id", "item_id"], "left_semi").distinct()
    return (
        shared.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("_n")).join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("_n") / F.col("size")).alias("containment"))
        .where(F.col("containment") >= containment)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of docs in which no benchmark item is found, with all their columns."""
    found = save_and_read(contaminated(docs, items, shingle, containment).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
