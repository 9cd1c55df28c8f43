"""Phrases that occur more often than their parts suggest, by dynamic itemset counting.

The documents are cut into shards that are scanned in turn, over and over. Words are counted from
the first scan on. A longer phrase is counted from the scan after the one in which both phrases
one word shorter have reached the threshold, and for one full cycle, so it is counted in every
shard exactly once. Long phrases thus start while short ones are still being counted, and phrases
with a rare part are never counted at all.

Scans learn what to count from a table of fixed size that holds, for each hash slot, the scan from
which phrases built on it count. Phrases that share a slot with a frequent one may be counted
needlessly. Their counts are exact all the same, and the threshold drops them at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.texts import mixed, slices, word_hashes
from tickerpulse.session import save_and_read

SHARDS = 4
MAX_WORDS = 4
_SLOTS = 1 << 24
_NEVER = 255  # no scan has this number: there are at most MAX_WORDS * SHARDS
_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8))
_SEPARATORS = _BREAKS | np.isin(np.arange(256), [9, 32])
_COUNTS = "lang string, phrase string, since int, slot int, n long"


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray, words: int) -> pa.Array:
    """Phrases of so many words, given each one's first word, with single spaces."""
    at = (first[:, None] + np.arange(words)).ravel()
    size = end[at] - start[at] + 1
    size[words - 1 :: words] -= 1
    stop = np.cumsum(size)
    source = np.arange(stop[-1]) - np.repeat(stop - size - start[at], size)
    out = data[np.minimum(source, len(data) - 1)]
    inner = np.ones(len(at), dtype=bool)
    inner[words - 1 :: words] = False
    out[stop[inner] - 1] = 32
    offsets = np.concatenate(([0], stop[words - 1 :: words])).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def _count_slice(part: pa.RecordBatch, since: np.ndarray, scan: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of a few texts that this scan has to count."""
    text = pc.ascii_lower(pc.fill_null(part["text"], "")).cast(pa.large_string())
    langs = pc.dictionary_encode(part["lang"])
    code = langs.indices.to_numpy().astype(np.int64)
    row, hashes, first, end = word_hashes(text, _SEPARATORS)
    if not len(row):
        return
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    start, end = first + (offsets[row] - offsets[0]), end + (offsets[row] - offsets[0])
    piece = np.cumsum(_BREAKS[data])[start] + row  # grows at every break and every new text
    lang = code[row]

    def counted(words: int, at: np.ndarray, grams: np.ndarray, begun: np.ndarray) -> pa.RecordBatch:
        key = mixed(grams[at] + lang[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, one, n = np.unique(key, return_index=True, return_counts=True)
        one = at[one]
        return pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(pa.array(lang[one])).cast(pa.string()), _joined(data, start, end, one, words),
                pa.array(begun[one], pa.int32()), pa.array((grams[one] & np.uint64(len(since) - 1)).astype(np.int32)), pa.array(n, pa.int64()),
            ],
            names=["lang", "phrase", "since", "slot", "n"],
        )

    if scan < SHARDS:
        total = np.bincount(lang, minlength=len(langs.dictionary))
        none = np.zeros(len(total), dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.cast(pa.string()), pa.array([""] * len(total)), none, none, pa.array(total, pa.int64())],
            names=["lang", "phrase", "since", "slot", "n"],
        )
        yield counted(1, np.arange(len(row)), hashes, np.zeros(len(row), dtype=np.int32))
    grams = hashes
    for words in range(2, MAX_WORDS + 1):
        if len(grams) < 2:
            return
        reached = since[(grams & np.uint64(len(since) - 1)).astype(np.int64)]
        begun = np.maximum(reached[:-1], reached[1:]).astype(np.int32)
        grams = mixed(grams[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[words - 1 :] + np.uint64(words))
        whole = piece[: len(grams)] == piece[words - 1 :]
        at = np.flatnonzero(whole & (begun <= scan) & (scan < begun + SHARDS))
        if len(at):
            yield counted(words, at, grams, begun)


def phrase_counts(docs: DataFrame, threshold: int = 30) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to 4 words found at least threshold times in its language.

    An empty phrase of 0 words holds the number of all words of the language.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    since = np.full(_SLOTS, _NEVER, dtype=np.uint8)
    parts, done, scan, latest = [], [], 0, 0
    # A phrase found threshold times in all was found this often in some shard, so few phrases need adding up.
    often = (F.col("n") >= -(-threshold // SHARDS)) | (F.col("phrase") == "")
    shorter = _size(F.col("phrase")).between(1, MAX_WORDS - 1)
    while scan < latest + SHARDS:
        table = spark.sparkContext.broadcast(since)

        def run(batches: Iterator[pa.RecordBatch], table=table, scan=scan) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    yield from _count_slice(part, table.value, scan)

        shard = rows.where(F.pmod(F.xxhash64("text"), F.lit(SHARDS)) == scan % SHARDS).mapInArrow(run, _COUNTS)
        parts = [*parts[1 - SHARDS :], save_and_read(_added(shard), "phrase-counts")]
        table.destroy()
        cycle = reduce(DataFrame.unionByName, parts)
        # Phrases that have been counted in every shard are done, and the threshold decides.
        counted = cycle.where(F.col("since") == scan + 1 - SHARDS)
        total = save_and_read(_added(_in_slots(counted, _slots(counted.where(often)))).where((F.col("n") >= threshold) | (F.col("phrase") == "")), "phrases-done")
        done.append(total)
        # Others may have reached it already.
        going = _added(cycle.where((F.col("since") > scan + 1 - SHARDS) & often)).where(F.col("n") >= threshold)
        slots = _slots(total.unionByName(going).where(shorter))
        new = slots[since[slots] == _NEVER]
        scan += 1
        if len(new):
            since = since.copy()
            since[new] = scan
            latest = scan
    return reduce(DataFrame.unionByName, done).select("lang", "phrase", _size(F.col("phrase")).alias("words"), "n")


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.min("since").alias("since"), F.min("slot").alias("slot"), F.sum("n").alias("n"))


def _slots(counts: DataFrame) -> np.ndarray:
    """The slots of some phrases: at most as many as the table has."""
    return counts.select("slot").distinct().toArrow()["slot"].to_numpy()


def _in_slots(counts: DataFrame, slots: np.ndarray) -> DataFrame:
    """The rows in these slots, picked where they lie, so that the many rare phrases are not shuffled again."""
    wanted = np.zeros(_SLOTS, dtype=bool)
    wanted[slots] = True
    table = counts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(table.value).view(bool)
        for batch in batches:
            yield batch.filter(pa.array(wanted[batch["slot"].to_numpy()]))

    return counts.mapInArrow(run, counts.schema)


def _size(phrase: Column) -> Column:
    return F.when(phrase == "", 0).otherwise(F.regexp_count(phrase, F.lit(" ")) + 1)


def _words(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("_w", first, size), " ")


def collocations(docs: DataFrame, threshold: int = 30, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of 2 to 4 words that hold together best.

    Text is lower-cased (A-Z) and cut at . , ; : ! ? and line ends; words are parted by spaces and
    tabs. a counts the phrase, n all words of the language. A phrase scores by its weakest cut into
    two parts, found l and r times: floor(2000000 * a / (l + r)), the first such cut if several tie.
    A phrase is left out if a longer one that holds it is found at least 0.8 times as often. Ties
    go by a, then by phrase in code-point order.

    A null language counts as "und"; null and empty texts hold no words; repeated rows count each
    time; an empty table gives no rows. Other columns of docs are ignored.
    """
    counts = save_and_read(phrase_counts(docs, threshold), "phrases")
    known = counts.where("words > 0").select("lang", "phrase", "n")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("_w"))

    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _words(at, size)),
    ))
    longer = (
        phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("_f"))
        .groupBy("lang", "phrase").agg(F.max("_f").alias("_f"))
    )
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("_f IS NULL OR 100 * _f < 80 * a")

    cuts = kept.select(
        "lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "_w", "words",
    ).select("lang", "phrase", "a", "k", _words(F.lit(1), F.col("k")).alias("_l"), _words(F.col("k") + 1, F.col("words") - F.col("k")).alias("_r"))
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("_l"), F.col("n").alias("l")), ["lang", "_l"])
        .join(known.select("lang", F.col("phrase").alias("_r"), F.col("n").alias("r")), ["lang", "_r"])
        .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(18,0)) * CAST(a AS DECIMAL(19,0)) DIV (l + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_c"))
        .select("lang", "phrase", "a", "_c.l", "_c.r", "_c.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
