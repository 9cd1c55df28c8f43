"""Multi-line passages that are repeated anywhere in a corpus, kept once.

Every line that holds words forms a pair with the next such line, so the repeats found don't depend
on where a text is cut: a passage of two lines or more that stands in two texts has all its pairs in
both, whatever the lines around it. Of each pair, the first in doc_id order stays and later ones go,
once their bytes are found equal. Neighbouring pairs share a line, so together they take away the
repeated passage as a whole. The first writing of a line always stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.texts import slices
from tickerpulse.session import cut_lineage


def line_pairs(text: str | None) -> tuple[list[str], dict[int, int]]:
    """The lines of a text, and for each line with words the next one, if there is any."""
    lines = (text or "").split("\n")
    worded = [i for i, line in enumerate(lines) if line.strip()]
    return lines, dict(zip(worded, worded[1:]))


def _key(pair: str) -> int:
    return xxhash.xxh64_intdigest(pair.encode("utf-8"), 1) - (1 << 63)


def pair_keys(texts: DataFrame) -> DataFrame:
    """(key, doc_id, n): a hash of each pair's text, and the line that it starts at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys, ids, places = [], [], []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    lines, pairs = line_pairs(text)
                    keys += [_key("\n".join(lines[n : end + 1])) for n, end in pairs.items()]
                    ids += [doc_id] * len(pairs)
                    places += pairs
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(places, pa.int32())], names=["key", "doc_id", "n"])

    return texts.mapInArrow(run, "key long, doc_id long, n int")


def _pair_texts(texts: DataFrame, places: DataFrame) -> DataFrame:
    """(key, doc_id, n, own, pair): the text of the pairs at the given places."""
    listed = places.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("n", "key", "own")).alias("_places"))
    fields = {"key": pa.int64(), "doc_id": pa.int64(), "n": pa.int32(), "own": pa.int32(), "pair": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text, wanted in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), part["_places"].to_pylist(), strict=True):
                    lines, pairs = line_pairs(text)
                    for p in wanted:
                        pair = "\n".join(lines[p["n"] : pairs.get(p["n"], -1) + 1])
                        if _key(pair) == p["key"]:
                            rows.append((p["key"], doc_id, p["n"], p["own"], pair))
                columns = list(zip(*rows, strict=True)) if rows else [[]] * len(fields)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], names=list(fields))

    joined = texts.join(listed, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_places")
    return joined.mapInArrow(run, "key long, doc_id long, n int, own int, pair string")


def repeated_pairs(texts: DataFrame, by_id: DataFrame) -> DataFrame:
    """(doc_id, n, key, own) of every pair whose bytes equal those of an earlier one, by doc_id and place.

    own is the line at which the first such pair starts, if it stands in the same text. by_id holds
    the same texts, dealt out by doc_id.
    """
    place = F.struct("doc_id", "n")
    keys = pair_keys(texts)
    firsts = keys.groupBy("key").agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where("_first < _last").select("key", "_first")
    own = F.when(F.col("_first.doc_id") == F.col("doc_id"), F.col("_first.n"))
    places = cut_lineage(keys.join(firsts, "key").select("key", "doc_id", "n", own.alias("own"), (place == F.col("_first")).alias("_is_first")))
    first = _pair_texts(by_id, places.where("_is_first")).select("key", F.col("pair").alias("_kept")).dropDuplicates(["key"])
    later = _pair_texts(by_id, places.where("NOT _is_first"))
    return later.join(first, "key").where(F.col("pair") == F.col("_kept")).select("doc_id", "n", "key", "own")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, the text without passages of several lines repeated from earlier on, and n_removed_lines, for every row.

    A line without words goes if it stands inside such a passage. Null texts stay null; a text of
    which everything is repeated becomes empty. Rows that repeat a doc_id count as one document and
    lose the same passages; rows without a doc_id stay whole. Other columns of docs are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = rows.where("doc_id IS NOT NULL")
    # Every join on doc_id reads the same exchange, so the texts move only once.
    by_id = texts.repartition("doc_id")
    gone = repeated_pairs(texts, by_id).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("n", "key", "own")).alias("_gone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, removed = part["text"].to_pylist(), [0] * len(part)
                for i, gone in enumerate(part["_gone"].to_pylist()):
                    if gone and texts[i] is not None:
                        lines, pairs = line_pairs(texts[i])
                        drop: set[int] = set()
                        for p in gone:
                            n, end, own = p["n"], pairs.get(p["n"], -1), p["own"]
                            if _key("\n".join(lines[n : end + 1])) == p["key"]:
                                # A pair may overlap the first one like it, as in a line written three times.
                                drop.update(range(n + (own is not None and pairs.get(own) == n), end + 1))
                        texts[i] = "\n".join(line for n, line in enumerate(lines) if n not in drop)
                        removed[i] = len(drop)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string()), pa.array(removed, pa.int64())], names=["doc_id", "text", "n_removed_lines"])

    joined = by_id.join(gone, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "_gone")
    kept = rows.where("doc_id IS NULL").select("doc_id", "text", F.lit(0).cast("long").alias("n_removed_lines"))
    return joined.mapInArrow(run, "doc_id long, text string, n_removed_lines long").unionByName(kept)
