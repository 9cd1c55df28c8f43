"""Documents that share most of their word n-grams, by a blocked sparse matrix product.

Documents are the rows of a 0/1 matrix, distinct n-grams its columns. The product of the matrix
with its transpose holds the number of n-grams that two documents share. It is never formed whole:

* Documents with the same set of n-grams are one row.
* Columns are ordered, common ones last. If two rows are similar enough, some column among the
  first of both is shared. How many are first follows from the row's size, so only those columns
  are multiplied, in blocks by hash, and overlaps are added up over the blocks.
* A pair goes on only if its sizes and its overlap so far leave the required similarity possible,
  and if a bit pattern of each whole row doesn't show too many differences. The product over all
  columns is then taken for those pairs alone.

Rows that are already linked, directly or through others, need no product. So each row first meets
the one of its columns' rows that has the fewest columns of its own. That links large groups of
near copies to their common original without pairing them off. Every other pair that a column holds
follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.texts import mixed, slices, word_hashes
from tickerpulse.operators.components import connected_components
from tickerpulse.session import save_and_read

_BUCKETS = 1 << 20  # columns are counted in so many buckets, enough to tell common ones
_MERGERS = 16
_LEVEL_BITS = 6
_PATTERN = [f"bits{i}" for i in range(8)]  # 64 bits each
_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


def _ngrams(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every n-gram of a few texts, repeats included; a text with fewer words is one n-gram."""
    row, hashes, _, _ = word_hashes(pc.ascii_lower(pc.fill_null(part["text"], "")))
    n = np.bincount(row, minlength=len(part))
    first = np.cumsum(n) - n
    short = np.flatnonzero((n > 0) & (n < size))
    grams = np.zeros(max(0, len(row) - size + 1), dtype=np.uint64)
    for i in range(size if len(grams) else 0):
        grams = mixed(grams * _MULTIPLIER + hashes[i : i + len(grams)])
    inside = row[: len(grams)] == row[size - 1 :] if len(grams) else np.zeros(0, dtype=bool)
    whole = np.zeros(len(short), dtype=np.uint64)
    for at, r in enumerate(short):
        for h in hashes[first[r] : first[r] + n[r]]:
            whole[at] = mixed(whole[at : at + 1] * _MULTIPLIER + h)[0]
        whole[at] = mixed(whole[at : at + 1] + np.uint64(n[r]))[0]
    rows = np.concatenate((row[: len(grams)][inside], short))
    order = np.argsort(rows, kind="stable")
    return rows[order], np.concatenate((grams[inside], whole))[order]


def _rarity(docs: DataFrame, size: int) -> np.ndarray:
    """A level for each bucket of columns: 0 for usual ones, more for each very common n-gram in it.

    Counts all documents. It only orders the columns; any order finds the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount((_ngrams(part, size)[1] & np.uint64(_BUCKETS - 1)).astype(np.int64), minlength=_BUCKETS)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])  # mostly zeros, which compress

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, dtype=np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    merged = docs.select("text").mapInArrow(count, "counts binary")
    for tasks in (_MERGERS, 1):
        merged = merged.repartition(tasks).mapInArrow(add, "counts binary")
    total = np.frombuffer(merged.collect()[0][0], dtype=np.int64)
    usual = np.median(total)
    above = np.maximum(1.0, (total - usual) / np.sqrt(usual + 1))
    return np.minimum((1 << _LEVEL_BITS) - 1, 3 * np.log2(above)).astype(np.uint8)


def _sets(docs: DataFrame, size: int, levels: np.ndarray) -> DataFrame:
    """(doc_id, n, high, low, columns, bits0, ...) for every row of docs.

    That is its distinct columns in order, a 128-bit key of the set, and a pattern of it: each bit
    tells whether an odd number of columns fall on it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, grams = _ngrams(part, size)
                level = levels[(grams & np.uint64(_BUCKETS - 1)).astype(np.int64)].astype(np.uint64)
                columns = (level << np.uint64(63 - _LEVEL_BITS)) | (grams >> np.uint64(1 + _LEVEL_BITS))
                edges = np.searchsorted(row, np.arange(len(part) + 1))
                found = [np.unique(columns[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                high, low = ([int(mixed(c ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for c in found] for salt in (1, 2))
                offsets = np.concatenate(([0], np.cumsum([len(c) for c in found]))).astype(np.int32)
                values = np.concatenate(found).astype(np.int64)
                width = 64 * len(_PATTERN)
                bit = np.repeat(np.arange(len(part)), np.diff(offsets)) * width + (mixed(values.view(np.uint64)) % np.uint64(width)).astype(np.int64)
                odd = (np.bincount(bit, minlength=len(part) * width) & 1).astype(np.uint8).reshape(-1, width)
                pattern = np.packbits(odd, axis=1).view(np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].cast(pa.int64()), pa.array(np.diff(offsets), pa.int64()), pa.array(high, pa.int64()),
                        pa.array(low, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                        *(pa.array(np.ascontiguousarray(p)) for p in pattern),
                    ],
                    names=["doc_id", "n", "high", "low", "columns", *_PATTERN],
                )

    schema = "doc_id long, n long, high long, low long, columns array<long>, " + ", ".join(f"{p} long" for p in _PATTERN)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _may_reach(na: Column, nb: Column, percent: int) -> Column:
    return 100 * F.least(na, nb) >= percent * F.greatest(na, nb)


def _may_be_alike(percent: int) -> Column:
    """Whether the patterns _a and _b leave the similarity possible: each bit that differs stands for a column in one row only."""
    differ = sum((F.bit_count(F.col(f"_a.{p}").bitwiseXOR(F.col(f"_b.{p}"))) for p in _PATTERN), F.lit(0))
    both = F.col("na") + F.col("nb")
    return 100 * (both - differ) >= percent * (both + differ)


def ngram_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs.

    Two documents link when the n-grams in both are at least percent of those in either, compared
    as sets of lower-cased words (A-Z). A text of fewer words is one n-gram as a whole. component_id
    is the smallest doc_id that a document reaches through links, itself included. Null texts and
    texts without words have no n-grams and no links. Repeated rows stay repeated, an empty table
    gives an empty one, and other columns of docs are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    levels = _rarity(docs, size)
    # Two sets with enough in common share one of the first n - ceil(percent * n / 100) + 1 columns.
    first = F.expr(f"slice(columns, 1, CAST(n - ({percent} * n + 99) DIV 100 + 1 AS INT))")
    rows = save_and_read(
        _sets(docs, size, levels).select(F.monotonically_increasing_id().alias("row"), "doc_id", "n", "high", "low", first.alias("columns"), F.struct(*_PATTERN).alias("pattern")),
        "ngram-sets",
    )
    sets = rows.where("n > 0").groupBy("high", "low", "n").agg(F.min("row").alias("id"))
    copies = rows.where("n > 0").select("row", "high", "low", "n").join(sets, ["high", "low", "n"]).select("row", "id")
    copies = save_and_read(copies, "ngram-copies")

    column = Window.partitionBy("column").orderBy("id")
    entries = (
        rows.where("n > 0").join(copies.where("row != id").select("row"), "row", "left_anti")
        .select(F.explode("columns").alias("column"), F.col("row").alias("id"), "n", F.size("columns").alias("_own"))
    )
    near = entries.select("*", F.lag("id").over(column).alias("_before"), F.lead("id").over(column).alias("_after"))
    shared = save_and_read(near.where("_before IS NOT NULL OR _after IS NOT NULL").drop("_before", "_after"), "ngram-columns")
    # _n of the first columns are shared. Of the others, at most ceil(percent * n / 100) - 1 of the larger row can be.
    rest = F.expr(f"({percent} * greatest(na, nb) + 99) DIV 100 - 1")

    def possible(n: Column) -> Column:
        return (100 + percent) * (n + rest) >= percent * (F.col("na") + F.col("nb"))

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, na, b, nb) that are similar enough over all columns."""
        either = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
        wanted = save_and_read(rows.join(either, "row").select("row", "doc_id", "high", "low"), "ngram-wanted")
        texts = docs.join(wanted.select("doc_id").distinct().withColumnRenamed("doc_id", "_d"), F.col("doc_id").eqNullSafe(F.col("_d")), "left_semi")
        full = _sets(texts, size, levels).join(wanted.drop("doc_id"), ["high", "low"]).select("row", "columns")
        full = save_and_read(full, "ngram-rows")
        both = (
            pairs.join(full.select(F.col("row").alias("b"), F.col("columns").alias("_b")), "b")
            .join(full.select(F.col("row").alias("a"), F.col("columns").alias("_a")), "a")
            .withColumn("_n", F.size(F.array_intersect("_a", "_b")))
        )
        return save_and_read(both.where(100 * F.col("_n") >= percent * (F.col("na") + F.col("nb") - F.col("_n"))).select("a", "b"), "ngram-links")

    held = shared.groupBy("id").agg(F.count(F.lit(1)).alias("held"), (F.first("_own") - F.count(F.lit(1))).alias("_own"))
    shared = shared.drop("_own").join(held, "id")
    plainest = F.first(F.struct("id", "n")).over(Window.partitionBy("column").orderBy("_own", "n", "id"))
    firsts = (
        shared.withColumn("_first", plainest)
        .where("_first.id != id").where(_may_reach(F.col("_first.n"), F.col("n"), percent))
        .groupBy(F.col("id").alias("b"), F.col("n").alias("nb"), "_first").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("b", "nb").agg(F.max(F.struct("_n", "_first")).alias("_m"))
        .select(F.col("_m._first.id").alias("a"), F.col("_m._first.n").alias("na"), "b", "nb", "_m._n")
        .where(possible(F.col("_n"))).drop("_n")
    )
    patterns = rows.select("row", "pattern")
    for end in ("a", "b"):
        firsts = firsts.join(patterns.select(F.col("row").alias(end), F.col("pattern").alias(f"_{end}")), end)
    firsts = firsts.where(_may_be_alike(percent)).drop("_a", "_b")
    links = linked(save_and_read(firsts, "ngram-pairs"))
    groups = save_and_read(connected_components(links, "a", "b"), "ngram-groups")

    # Columns whose rows are all one group are done. Elsewhere, the rows outside the column's largest group meet all others.
    member = shared.join(groups, F.col("id") == F.col("node"), "left").select("column", "id", "n", "held", F.coalesce("component", "id").alias("group"))
    sizes = member.groupBy("column", "group").agg(F.count(F.lit(1)).alias("_n"))
    main = sizes.groupBy("column").agg(F.max(F.struct("_n", "group")).alias("_m"), F.count(F.lit(1)).alias("_g")).where("_g > 1")
    open_rows = save_and_read(member.join(main.select("column", F.col("_m.group").alias("main")), "column"), "ngram-open")
    # Columns of the same rows, as those of a passage that many texts hold, are multiplied once and counted as often as they stand.
    alike = open_rows.groupBy("column").agg(*(F.sum(F.xxhash64("id", F.lit(salt)).cast("decimal(20,0)")).alias(f"_{salt}") for salt in (1, 2)))
    alike = alike.groupBy("_1", "_2").agg(F.min("column").alias("column"), F.count(F.lit(1)).alias("times")).drop("_1", "_2")
    open_rows = save_and_read(open_rows.join(alike, "column").join(patterns.withColumnRenamed("row", "id"), "id"), "ngram-alike")
    a = open_rows.where("group != main").select("column", F.col("id").alias("a"), F.col("n").alias("na"), F.col("held").alias("ha"), F.col("group").alias("ga"), F.col("pattern").alias("_a"))
    b = open_rows.select("column", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("held").alias("hb"), F.col("group").alias("gb"), "main", "times", F.col("pattern").alias("_b"))
    overlap = (
        a.join(b, "column")
        .where((F.col("ga") != F.col("gb")) & ((F.col("gb") == F.col("main")) | (F.col("a") < F.col("b"))))
        .where(_may_reach(F.col("na"), F.col("nb"), percent) & possible(F.least("ha", "hb")) & _may_be_alike(percent))
        .select(F.least("a", "b").alias("a"), F.when(F.col("a") < F.col("b"), F.col("na")).otherwise(F.col("nb")).alias("na"),
                F.greatest("a", "b").alias("b"), F.when(F.col("a") < F.col("b"), F.col("nb")).otherwise(F.col("na")).alias("nb"), "times")
        .groupBy("a", "na", "b", "nb").agg(F.sum("times").alias("_n"))
    )
    links = links.unionByName(linked(save_and_read(overlap.where(possible(F.col("_n"))).drop("_n"), "ngram-pairs")))

    groups = connected_components(links, "a", "b")
    found = rows.join(copies, "row", "left").join(groups, F.col("id") == F.col("node"), "left")
    found = found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "row").alias("_group"))
    first_id = found.groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    return found.join(first_id, "_group").select("doc_id", "n_shingles", "component_id")
