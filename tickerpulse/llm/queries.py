"""One query for each operator of this package, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import (
    decontaminate, line_chunks, mixing, ngram_join, phrases, quality, simhash, token_records, toxicity, whitening,
)
from tickerpulse.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix of weighted sources takes from each document."""
    return mixing.mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's words, symbols and repeats, and the verdict of the quality rules."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its shingles found."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded and written as binary records, then read back: place, length and checksum of each."""
    path = run_dir(spark, "token-records")
    token_records.write_token_records(_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_records.read_token_records(spark, path)


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the multi-line chunks that an earlier document holds."""
    return line_chunks.drop_repeated_chunks(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a third of the labels is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.learn(docs, _table(spark, data_dir, "labels").where(~held_out))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's place on the 32 strongest components, in standard deviations."""
    found = whitening.whitened_components(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def shared_ngram_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of 5-word shingles and the smallest doc_id among those that share 80 % of them."""
    return ngram_join.ngram_groups(_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
