"""Mixing, tokens, pages, conversations and toxicity on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import mixing, quotations, token_records, toxicity

DOCS = "doc_id long, text string, source string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")


def docs_of(spark, rows):
    return spark.createDataFrame(rows, DOCS).withColumn("_row", F.lit(1)).withColumn("size", F.lit("x")).withColumn("start", F.lit(0))


def brute_targets(sizes):
    """Water filling: share by weight, stop at twice a source's size, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(names)
    while True:
        rate = left / max(sum(weight[s] for s in open_), 1e-9)
        over = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: rate * weight[s] for s in open_}
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= over


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([0, 3, 40, 400, 900]), rng.choice(["a", "a", "a", "b", "B", "é", None])) for i in range(1500)]
    rows += [(2000, None, "a"), (2001, "", None), (None, "w w", "b"), (5, rows[5][1], rows[5][2])]
    docs = docs_of(spark, rows)
    got = mixing.mix(docs, block=64).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = brute_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["taken"] for r in own) - targets[source]) <= 64 * 5
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    again = mixing.mix(docs.repartition(5), block=64).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    whole = mixing.mixed_documents(docs)
    assert whole.columns == docs.columns and max(r["count"] for r in whole.where("doc_id > 5").groupBy("doc_id").count().collect()) <= 2
    assert mixing.mix(docs.limit(0)).count() == 0


def test_apportionment_follows_highest_quotients(spark):
    rng = random.Random(2)
    weights = [rng.randint(1, 500) for _ in range(12)]
    limits = [rng.choice([3, 10, 1000]) for _ in weights]
    seats = 150
    given = [0] * 12
    for _ in range(seats):
        best = max((i for i in range(12) if given[i] < limits[i]), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))
        given[best] += 1
    # Exact shares by water filling, as the caller has them.
    low, high = 0.0, 1000.0
    for _ in range(200):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(limit, rate * w) for w, limit in zip(weights, limits)) < seats else (low, rate)
    df = spark.createDataFrame([(i, w, x, min(float(x), low * w)) for i, (w, x) in enumerate(zip(weights, limits))], "i int, w int, x int, e double")
    got = mixing.apportion(df, [], "n", F.col("w"), F.col("e"), F.col("x"), F.lit(seats), [F.col("i")]).orderBy("i").collect()
    assert [r["n"] for r in got] == given


@needs_tokenizer
def test_records_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(TOKENIZER)
    texts = ["It's 42 cafés here,\n\tnow", "", None, "ΑΣ ΟΔΟΣ ＡＢ ﬁ 東京  x", "<|endoftext|> a", "é word " * 5000, "x\x1cy\x85z"]
    rows = [(i * 3 % 7, t, "s") for i, t in enumerate(texts)]
    path = f"file://{scratch_dir}/records"
    manifest = token_records.write_token_records(docs_of(spark, rows), path, TOKENIZER)
    start = 0
    got = {r["doc_id"]: tuple(r) for r in token_records.read_token_records(spark, path).collect()}
    for doc_id, text, _ in sorted(rows):
        ids = np.array(direct.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert got[doc_id] == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    file = manifest.orderBy("part").first()["file"]
    doc_id, ids = token_records.read_record(path, file, 0)
    assert doc_id == 0 and len(ids) == got[0][2]
    empty = token_records.write_token_records(docs_of(spark, rows).limit(0), f"{path}-none", TOKENIZER)
    assert empty.count() == 0 and token_records.read_token_records(spark, f"{path}-none").count() == 0


def test_damaged_records_are_noticed():
    record = bytearray(token_records.framed(b"12345678abcd"))
    assert token_records.unframed(memoryview(record), 0) == b"12345678abcd"
    for at in (0, 9, 13, len(record) - 1):
        bad = bytearray(record)
        bad[at] ^= 1
        with pytest.raises(ValueError):
            token_records.unframed(memoryview(bad), 0)



def test_documents_without_an_id_are_mixed(spark):
    rows = [(None if i % 2 else i, f"w{i} " * (5 + i % 7), "a") for i in range(400)] + [(None, None, "a")]
    words = {bool(r["none"]): r["n"] for r in mixing.mixed_documents(docs_of(spark, rows)).groupBy(F.isnull("doc_id").alias("none")).agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert 0.8 < words[True] / words[False] < 1.25


PAGES = "page_id long, url string, html string"


def test_conversations_from_quotes(spark):
    """Made-up messages that quote each other."""
    rows = [
        (1, "Shall we meet on Monday?\nBring the plans."),
        (2, "Ann wrote:\n> Shall we meet on Monday?\n> Bring the plans.\n\nYes, at ten."),
        (3, "> > shall we  MEET on monday?\n> Yes, at ten.\nFine."),
        (4, ">> Bring the plans.\n> A message nobody kept\nWhich plans?"),
        (5, "Unrelated"), (6, None), (None, "> Unrelated"), (7, "> Fine.\nGood."), (5, "Unrelated"),
    ]
    df = spark.createDataFrame(rows, "message_id long, text string").withColumn("depth", F.lit("x"))
    got = quotations.conversations(df).collect()
    assert len(got) == len(rows)
    by_id = {r["message_id"]: (r["conversation_id"], r["parent_id"], r["depth"], r["text"]) for r in got}
    assert by_id == {
        1: (1, None, 0, "Shall we meet on Monday?\nBring the plans."), 2: (1, 1, 1, "Yes, at ten."), 3: (1, 2, 2, "Fine."),
        4: (1, 1, 1, "Which plans?"), 5: (5, None, 0, "Unrelated"), 6: (6, None, 0, ""), None: (None, None, 0, ""), 7: (1, 3, 3, "Good."),
    }


@pytest.mark.parametrize("ranges", [1, 4])
def test_replies_to_repeated_messages_go_to_the_nearest_writer(spark, monkeypatch, ranges):
    """Made-up conversations of which one is a copy, and messages that hold only lines written before."""
    monkeypatch.setattr(quotations, "ID_RANGES", ranges)
    first = ["Lunch?\nAt noon.", "> Lunch?\n> At noon.\nThanks!", "> > Lunch?\n> > At noon.\n> Thanks!\nSee you."]
    rows = [(10 * k + i, text) for k in range(1, 6) for i, text in enumerate(first)]
    rows += [(100, "At noon."), (101, "Lunch?"), (102, "Lunch?\nAt noon."), (103, "At noon."), (104, "> Lunch?\n> At noon.\nNo.")]
    got = {r["message_id"]: r["parent_id"] for r in quotations.answered_messages(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {10 * k + i: 10 * k + i - 1 for k in range(1, 6) for i in (1, 2)} | {104: 102}


def test_toxicity_on_held_out_rows(spark):
    """Made-up words: an insult is toxic only beside a group's name, which no sum of weights can tell."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        insult, group = i % 2, i // 2 % 2
        words = [f"word{rng.randrange(300)}" for _ in range(20)] + ["grubber"] * insult + ["martians"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), "s"))
        labels.append((i, insult & group))
    rows += [(5000, None, None), (5001, "", None), (None, "grubber martians", None)]
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(7000, 1), (1, None)], "doc_id long, toxic int")
    docs = docs_of(spark, rows).withColumn("label", F.lit("x")).withColumn("score", F.lit("x"))
    model = toxicity.learn(docs, known)
    got = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, model).collect()}
    held = [(got[i], y) for i, y in labels if i % 3 == 0]
    assert sum((s >= 0.7) == bool(y) for s, y in held) >= 0.97 * len(held)
    assert got[5000] == got[5001] < 0.7
    assert toxicity.learn(docs, known.limit(0)).score(set()) > 0
