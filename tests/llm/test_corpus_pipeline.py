"""The whole pipeline on a small table of made-up documents, and the steps it relies on."""

import os
import random
import tracemalloc
import unicodedata

import numpy as np
import pytest

import corpus_pipeline
from tickerpulse.llm import simhash, token_records
from tickerpulse.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_pipeline_keeps_good_documents_and_writes_them(spark, scratch_dir):
    item = prose(900, 40)
    texts = {i: prose(i, 150) for i in range(40)}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    rows += [(100, texts[1], "en", "s0", 0), (101, "too short", "en", "s1", 0), (102, None, None, None, None), (103, "", "en", "s1", 0)]
    rows += [(104, prose(50, 80) + " " + item + " " + prose(51, 80), "en", "s2", 0), (5, prose(60, 150), "en", "s2", 0), rows[7], (None, prose(61, 150), "en", "s1", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in docs.collect())
    expected = [(False, i, t) for i, t in texts.items()] + [(False, 5, prose(60, 150)), (True, 0, prose(61, 150))]
    assert kept == sorted(expected)  # two texts share a doc_id and both stay
    written = corpus_pipeline.run(spark, scratch_dir)
    assert 0 < written.count() <= 2 * len(expected)


def test_choosing_parts_takes_little_memory():
    sample = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, simhash.SAMPLE_ROWS)
    tracemalloc.start()
    parts = simhash.plan_parts(sample, 10**7, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert parts and peak < 60 << 20


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_every_letter_before_punctuation_is_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    encoder, tokenizer = token_records.WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    marks = ".,;:!?#*$%&|"
    letters = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c))[0] in "LN"]
    texts = [f"a{c}{marks[i % len(marks)]}" for i, c in enumerate(letters)]
    got = encoder.encode([t.encode() for t in texts])
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, g, e in zip(texts, got, expected, strict=True) if np.frombuffer(g, encoder.id_type).tolist() != e.ids]
    assert wrong == []
