"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms. A factorization machine also gives each term a
short vector, and the product of two terms' vectors weighs their meeting in one text, so an insult
counts more beside the mention of a group than alone.

Terms are the lower-case words of a text and their first letters, hashed to buckets. The buckets
that tell toxic from other labelled documents best become the model's features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.texts import slices
from tickerpulse.session import cut_lineage

BUCKETS = 1 << 20
PREFIXES = (3, 4, 5, 7)
# At most about so many labelled rows are learnt from, picked by a hash of their doc_id.
TRAINING_ROWS = 20_000
FEATURES = 1_000
LEAST_CHI2 = 15.0
FACTORS = 4
# Different words that a task remembers; a full memory starts anew.
CACHED_WORDS = 500_000
_WORD = re.compile(r"[^\W\d_]+")


def word_buckets(word: str) -> list[int]:
    terms = [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)]
    return [zlib.crc32(t.encode("utf-8")) % BUCKETS for t in terms]


@dataclass(frozen=True)
class ToxicityModel:
    """index: the feature of a bucket; a text's features are 1 if one of its terms falls into their bucket."""

    index: dict[int, int]
    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, features: set[int]) -> float:
        at = sorted(features)
        own = self.factors[at]
        pairs = 0.5 * float((own.sum(axis=0) ** 2 - (own**2).sum(axis=0)).sum())
        margin = self.intercept + float(self.linear[at].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _features(texts: list[str | None], index: dict[int, int] | None, known: dict[str, frozenset[int]]) -> Iterator[set[int]]:
    """The buckets of each text's terms, or their features; known remembers words."""
    if len(known) > CACHED_WORDS:
        known.clear()
    for text in texts:
        found: set[int] = set()
        for word in set(_WORD.findall((text or "").lower())):
            got = known.get(word)
            if got is None:
                buckets = word_buckets(word)
                got = known[word] = frozenset(buckets if index is None else [index[b] for b in buckets if b in index])
            found |= got
        yield found


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model to labels (doc_id, toxic 0 or 1). Labels that are null or without a document are left out.

    With only one kind of label, or none, the model scores every text with their share.
    """
    given = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    every = max(1, round(given.count() / rows))
    picked = given.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [sorted(x) for x in _features(part["text"].to_pylist(), None, {})]
                yield pa.RecordBatch.from_arrays([part["label"], pa.array(found, pa.list_(pa.int32()))], names=["label", "buckets"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(picked, "doc_id").select("label", "text")
    seen = cut_lineage(texts.mapInArrow(run, "label double, buckets array<int>"))
    n, toxic = seen.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = (toxic + 0.5) / (n + 1)
    plain = ToxicityModel({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
    if not 0 < toxic < n:
        return plain
    t, c = F.col("_t"), F.col("_n")
    # Chi-squared of a bucket's presence against the label.
    chi2 = n * (t * n - c * toxic) ** 2 / (c * (n - c) * toxic * (n - toxic))
    best = (
        seen.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.sum("label").alias("_t"), F.count(F.lit(1)).cast("double").alias("_n"))
        .where(c < n).withColumn("_chi2", chi2).where(F.col("_chi2") >= LEAST_CHI2)
        .orderBy(F.desc("_chi2"), "bucket").limit(FEATURES)
    )
    index = {r["bucket"]: i for i, r in enumerate(best.select("bucket").collect())}
    if not index:
        return plain
    size = len(index)

    @F.udf(VectorUDT())
    def vector(buckets):
        at = sorted({index[b] for b in buckets if b in index})
        return SparseVector(size, at, [1.0] * len(at))

    training = seen.select("label", vector("buckets").alias("features")).coalesce(8).cache()
    fitted = FMClassifier(factorSize=FACTORS, maxIter=120, stepSize=0.05, regParam=1e-4, initStd=0.01, tol=1e-7, seed=1).fit(training)
    training.unpersist()
    return ToxicityModel(index, float(fitted.intercept), fitted.linear.toArray(), fitted.factors.toArray())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of docs, by the text alone; null and empty texts get the score of no terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                scores = [model.score(x) for x in _features(part["text"].to_pylist(), model.index, known)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
