"""Token ids as length-delimited binary records with an offset index.

Data files hold one record per document: the payload's length (8 bytes), the length's masked
checksum, the payload, and its masked checksum (4 bytes each, all little-endian). The payload is
the doc_id (8 bytes), the width of an id (1 byte: 2 or 4, by the vocabulary's size) and the ids.
Checksums are CRC-32, rotated right by 15 bits plus a constant, so that data that itself holds
checksums can't pass for a record. An index file beside each data file lists every record's byte
offset, so that readers can fetch records in any order. A manifest names the files of the data.

Paths may be of any store that Arrow's file systems know: file, hdfs, s3 and others.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm.texts import slices

END_ID = 2
# Encodings of words that a task remembers; a full memory starts anew.
CACHED_WORDS = 1_000_000
# Bytes of records that a reader asks for at once.
READ_BYTES = 8 << 20
_HEAD, _FOOT = struct.Struct("<QI"), struct.Struct("<I")
_TAIL = b".,;:!?#*$%&|"


def id_type(ids: int) -> np.dtype:
    """The smallest unsigned type of 2 or 4 bytes that holds so many ids."""
    return np.dtype("<u2" if ids <= 1 << 16 else "<u4")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, _FOOT.pack(masked_crc(size)), payload, _FOOT.pack(masked_crc(payload))))


def unframed(data: memoryview, at: int) -> bytes:
    """The payload of the record that starts at a byte; raises ValueError if a checksum is wrong."""
    length, check = _HEAD.unpack_from(data, at)
    if masked_crc(bytes(data[at : at + 8])) != check:
        raise ValueError("a record's length is damaged")
    payload = bytes(data[at + 12 : at + 12 + length])
    if len(payload) < length or masked_crc(payload) != _FOOT.unpack_from(data, at + 12 + length)[0]:
        raise ValueError("a record's payload is damaged")
    return payload


def parsed(payload: bytes) -> tuple[int, np.ndarray]:
    """(doc_id, ids as unsigned 32-bit integers) of a record's payload."""
    doc_id, width = struct.unpack_from("<qB", payload)
    return doc_id, np.frombuffer(payload, dtype=f"<u{width}", offset=9).astype("<u4")


class WordEncoder:
    """Encodes texts word by word, each different word once.

    Right for tokenizers that ignore the case of ASCII letters, never join characters across white
    space, and part letters and digits from punctuation after them, as word-level BPE here.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = tuple(t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values())
        self.id_type = id_type(self._tokenizer.get_vocab_size())
        self.width = self.id_type.itemsize
        self._known: dict[bytes, bytes] = {}
        self._parted: dict[str, bool] = {}

    def _parts(self, letter: str) -> bool:
        """Whether the tokenizer parts a letter or digit from punctuation after it.

        Some letters fall into a letter and a mark when they are normalised, and marks join punctuation.
        """
        if letter.isascii():
            return letter.isalnum()
        if letter not in self._parted:
            alone, dot, both = (self._tokenizer.encode(x, add_special_tokens=False).ids for x in (letter, ".", letter + "."))
            self._parted[letter] = letter.isalnum() and alone + dot == both
        return self._parted[letter]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words, or the two parts of those that end in punctuation after a letter or digit."""
        known, cut, parts = self._known, {}, set()
        for word in words:
            core = word.rstrip(_TAIL)
            if core and len(core) < len(word) and self._parts(core.decode("utf-8")[-1]) and not any(s in word for s in self._special):
                cut[word] = core, word[len(core) :]
                parts.update(cut[word])
            else:
                parts.add(word)
        new = [p for p in parts if p not in known]
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            for part, got in zip(some, self._tokenizer.encode_batch_fast([p.decode("utf-8") for p in some], add_special_tokens=False), strict=True):
                known[part] = np.array(got.ids, dtype=self.id_type).tobytes()
        for word, (core, tail) in cut.items():
            known[word] = known[core] + known[tail]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Each UTF-8 text's ids as little-endian integers of the vocabulary's width."""
        cut = []
        for text in texts:
            small = (text or b"").lower()
            # Special tokens are matched before letters are made small.
            cut.append((text if any(s in small for s in self._special) else small).split())
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        self._learn([w for w in set().union(*cut) if w not in self._known])
        known = self._known.__getitem__
        return [b"".join(map(known, words)) for words in cut]


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """Python workers are kept from task to task, and so are the words that they know."""
    return WordEncoder(tokenizer_file)


def write_token_records(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts, end each with end_id, and write them in ascending doc_id order under path.

    Returns the manifest, also saved as path/manifest: (part, file, n_docs, n_tokens, start) with the
    number of ids in earlier parts. A task that is run again writes a file of its own name, and the
    manifest only lists those of finished tasks. Null texts count as empty; a null doc_id comes
    first and is written as the smallest 64-bit integer; equal ids keep all their rows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = _encoder(tokenizer_file)
        width, end = encoder.width, np.array([end_id], dtype=encoder.id_type).tobytes()
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(path)
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        n_docs = n_tokens = at = 0
        data = index = None
        for batch in batches:
            for rows in slices(batch, "text", 1 << 20):
                if data is None:
                    store.create_dir(f"{base}/data", recursive=True)
                    data, index = (store.open_output_stream(f"{base}/data/{name}.{x}") for x in ("records", "index"))
                offsets = []
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"].cast(pa.binary()).to_pylist()), strict=True):
                    record = framed(struct.pack("<qB", doc_id, width) + ids + end)
                    data.write(record)
                    offsets.append(at)
                    at += len(record)
                    n_tokens += len(ids) // width + 1
                index.write(np.array(offsets, dtype="<u8").tobytes())
                n_docs += len(rows)
        if data is not None:
            data.close()
            index.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}, schema=pa.schema({"part": pa.int32(), "file": pa.string(), "n_docs": pa.int64(), "n_tokens": pa.int64()}))

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ordered = docs.select(ids.alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "part int, file string, n_docs long, n_tokens long")
    # One row per file, in a fixed folder: later reads never encode again.
    written.write.mode("errorifexists").parquet(f"{path}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(written.schema).parquet(f"{path}/files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    manifest.write.mode("errorifexists").parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record under path, read from its files and checked.

    start counts the ids of all records before it; ids_crc32 is the CRC-32 of the ids as unsigned 32-bit integers.
    """
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def table(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(path)
        for row in (r for batch in batches for r in batch.to_pylist()):
            start, rows = row["start"], []
            for payload in records(store, f"{base}/data/{row['file']}"):
                doc_id, ids = parsed(payload)
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                start += len(ids)
                if len(rows) == 10_000:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)

    files = spark.read.parquet(f"{path}/manifest").select("file", "start")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = files.repartition(parts, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return out.withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")))


def records(store: fs.FileSystem, name: str) -> Iterator[bytes]:
    """All payloads of a data file, in order, some megabytes at a time, by the offsets in its index."""
    with store.open_input_file(f"{name}.index") as f:
        offsets = np.frombuffer(f.read(), dtype="<u8").astype(np.int64)
    with store.open_input_file(f"{name}.records") as f:
        ends = np.append(offsets[1:], f.size())
        i = 0
        while i < len(offsets):
            j = max(i + 1, int(np.searchsorted(ends, offsets[i] + READ_BYTES, side="right")))
            data = memoryview(f.read_at(int(ends[j - 1] - offsets[i]), int(offsets[i])))
            for k in range(i, j):
                yield unframed(data, int(offsets[k] - offsets[i]))
            i = j


def read_record(path: str, file: str, n: int) -> tuple[int, np.ndarray]:
    """(doc_id, ids) of the n-th record of one file, by a single read at its offset."""
    store, base = fs.FileSystem.from_uri(path)
    with store.open_input_file(f"{base}/data/{file}.index") as f:
        at = int(np.frombuffer(f.read_at(8, 8 * n), dtype="<u8")[0])
    with store.open_input_file(f"{base}/data/{file}.records") as f:
        head = f.read_at(12, at)
        payload = unframed(memoryview(head + f.read_at(_HEAD.unpack(head)[0] + 4, at + 12)), 0)
    return parsed(payload)
