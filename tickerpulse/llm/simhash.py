"""Near-duplicate groups by SimHash fingerprints a few bits apart.

Fingerprints within d bits are found by the general pigeonhole principle. The 64 bits are dealt
into m parts, correlated bits together, and part i gets a threshold t_i with
t_1 + ... + t_m = d - m + 1 (-1: the part is not probed). Two fingerprints within d bits then
differ by at most t_i bits in some part i. Dynamic programming picks the thresholds with the
fewest estimated candidates. Each fingerprint probes every part's values within t_i bits, and
candidates are verified on all 64 bits.

A part's value that very many fingerprints share isn't paired off. Those fingerprints are listed
under every 64-bit value within half of d bits instead. All under one value are within d bits of
each other, so linking them to the smallest gives the same groups, with rows that grow with the
number of fingerprints and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.texts import slices
from tickerpulse.operators.components import connected_components
from tickerpulse.session import cut_lineage

BITS = 64
# Rows of a bounded sample from which bit correlation and candidate counts are estimated. They
# only steer the choice of parts; every choice finds the same links.
SAMPLE_ROWS = 4_000
_BLOCK = 256  # sampled rows compared with all others at once
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the word shingles' XXH64 hashes (seed 42)."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        grams = [b" ".join(words[i : i + shingle]) for i in range(start, min(n, start + (1 << 16)))]
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), dtype=np.uint64, count=len(grams))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint), all long, for every row; an empty or null text has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = pa.array([fingerprint(t, shingle) for t in part["text"].to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], found], names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def correlated_parts(bits: np.ndarray, m: int) -> list[list[int]]:
    """Deal the columns of a 0/1 matrix into m parts of about equal size, correlated ones together."""
    centred = bits - bits.mean(axis=0) if len(bits) else np.zeros((1, BITS))
    scale = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    likeness = np.abs(centred.T @ centred) / np.outer(scale, scale)
    left, parts = list(range(BITS)), []
    for i in range(m):
        size = len(left) // (m - i)
        part = [max(left, key=lambda b: (likeness[b, left].sum(), -b))]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda b: (likeness[b, part].sum(), -b)))
            left.remove(part[-1])
        parts.append(sorted(part))
    return parts


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of least cost that add up to total; costs[i][t] is part i's cost at threshold t, and -1 costs nothing."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, len(part)):
                new = (cost + (part[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t not in step or new < step[used + t]:
                    step[used + t] = new
        best = step
    return best[total]


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part to probe, by estimated rows probed and candidates met."""
    bits = np.unpackbits(sample.astype(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    pairs = max(1, len(sample) * (len(sample) - 1) // 2)
    choices = []
    for m in range(1, distance + 2):
        parts, costs = correlated_parts(bits, m), []
        for part in parts:
            own = bits[:, part]
            ones = own.sum(axis=1)
            near = np.full(distance + 1, -float(len(sample)))  # a row is not its own neighbour
            for at in range(0, len(own), _BLOCK):
                far = ones[at : at + _BLOCK, None] + ones - 2 * own[at : at + _BLOCK] @ own.T
                near += [np.count_nonzero(far <= t) for t in range(distance + 1)]
            near /= 2
            balls = np.cumsum([len(list(combinations(range(len(part)), t))) for t in range(distance + 1)])
            costs.append([near[t] / pairs * rows * (rows - 1) / 2 + float(balls[t]) * rows for t in range(distance + 1)])
        cost, thresholds = allocate(costs, distance - m + 1)
        choices.append((cost, m, [(p, t) for p, t in zip(parts, thresholds, strict=True) if t >= 0]))
    return min(choices)[2]


def _long(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _within(bits: list[int], t: int) -> list[int]:
    """All masks of at most t of the bits, as signed 64-bit values."""
    return [_long(sum(1 << b for b in some)) for k in range(t + 1) for some in combinations(bits, k)]


def _flipped(value: Column, masks: list[int]) -> Column:
    return F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: value.bitwiseXOR(m)))


def fingerprint_links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints reachable through steps of up to distance bits."""
    rows = distinct.count()
    every = max(1, -(-rows // SAMPLE_ROWS))
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).limit(SAMPLE_ROWS)
    parts = plan_parts(np.array([r[0] for r in sample.collect()], dtype=np.int64), rows, distance)

    held = distinct.select(
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(_long(sum(1 << b for b in bits))).alias("value"))
            for i, (bits, _) in enumerate(parts)
        ])),
        "fingerprint",
    )
    probes = None
    for i, (bits, t) in enumerate(parts):
        own = held.where(F.col("part") == i)
        own = own if t == 0 else own.select("part", _flipped(F.col("value"), _within(bits, t)).alias("value"), "fingerprint")
        probes = own if probes is None else probes.unionByName(own)

    near, wide = _within(list(range(BITS)), distance // 2), _within(list(range(BITS)), (distance + 1) // 2)
    sizes = held.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    exact = all(t == 0 for _, t in parts)
    shared = probes.join(sizes.where("n > 1") if exact else sizes, ["part", "value"])
    crowded = F.col("n") > 2 * len(wide)  # pairing off n rows costs more than listing them
    a, b = F.col("a"), F.col("b")
    pairs = (
        shared.where(~crowded).select("part", "value", F.col("fingerprint").alias("a"))
        .join(held.select("part", "value", F.col("fingerprint").alias("b")), ["part", "value"])
        .where((a < b) & (F.bit_count(a.bitwiseXOR(b)) <= distance))
        .select("a", "b")
    )
    many = shared.where(crowded).select("fingerprint").distinct()
    centres = (
        many.select("fingerprint", _flipped(F.col("fingerprint"), near).alias("value"))
        .groupBy("value").agg(F.min("fingerprint").alias("a"))
    )
    stars = (
        many.select(F.col("fingerprint").alias("b"), _flipped(F.col("fingerprint"), wide).alias("value"))
        .join(centres, "value").where(a != b).select("a", "b")
    )
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, group, component_id) for every row of docs.

    Rows whose fingerprints are linked, directly or through others, share a group (its smallest
    fingerprint); component_id is the smallest doc_id in it. Null texts count as empty, empty texts
    are one group, repeated rows stay repeated, and an empty table gives an empty one. Other
    columns of docs are ignored.
    """
    found = _grouped(docs, shingle, distance)
    return found.select("doc_id", "fingerprint", "group", F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, group, first) for every row; first is the smallest (doc_id, text_hash) of its group."""
    prints = cut_lineage(fingerprints(docs, shingle))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    firsts = prints.groupBy("fingerprint").agg(F.min(named).alias("_first"))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), distance), "a", "b")
    joined = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("group")
    )
    ids = joined.groupBy("group").agg(F.min("_first").alias("first"))
    labels = joined.join(ids, "group").select("fingerprint", "group", "first")
    return prints.join(labels, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "first")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of docs with one document of each near-duplicate group: the one with the smallest doc_id.

    Different texts that share a doc_id are different documents. Of repeated rows one stays; rows
    without a doc_id stay as they are.
    """
    key = ["doc_id", "_text_hash"]
    spare = _grouped(docs, shingle, distance).where(F.struct("doc_id", "text_hash") != F.col("first")).select("doc_id", F.col("text_hash").alias("_text_hash"))
    named = docs.where("doc_id IS NOT NULL").withColumn("_text_hash", F.xxhash64("text"))
    kept = named.join(spare, key, "left_anti").dropDuplicates(key)
    return kept.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
