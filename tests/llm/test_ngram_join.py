"""Documents linked by shared n-grams, against comparing all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import ngram_join


def plain_groups(rows, size, percent):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    ids = {}
    for (i, _), g in zip(rows, group, strict=True):
        ids[g] = min(x for x in (ids.get(g), i) if x is not None) if i is not None or g in ids else None
    return sorted(((i, len(s), ids[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def made_up_documents(seed):
    """Made-up texts: families of edited copies near the limit, a passage that most of them hold, and odd rows."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("abcdeé") for _ in range(4))

    common = " ".join(word() for _ in range(30))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, "one"), (6, "a b c"), (7, "a b  C"), (8, "x " * 9_000), (None, "a b c"), (4, "other")]
    for family in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 200]))]
        for copy in range(8):
            text = base[:]
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                text[rng.randrange(len(text))] = word()
            text = text[: rng.randint(len(text) - len(text) // 12, len(text))]
            rows.append((1000 - 10 * family - copy, " ".join(text) + (" " + common if family % 2 else "")))
    return rows


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 60), (1, 95)])
def test_groups_match_all_pairs(spark, size, percent):
    rows = made_up_documents(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x")).withColumn("n", F.lit(None)).withColumn("id", F.lit(1))
    got = ngram_join.ngram_groups(docs, size, percent)
    assert sorted(map(tuple, got.collect()), key=str) == plain_groups(rows, size, percent)


def test_no_documents_give_no_groups(spark):
    assert ngram_join.ngram_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_around_a_common_passage_are_not_compared_in_full(spark, monkeypatch):
    """Made-up texts that hold one passage between an opening and an ending, each of which others use too, but no two are alike."""
    rng, compared, save = random.Random(3), [], ngram_join.save_and_read

    def some(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))

    def watch(df, job):
        saved = save(df, job)
        compared.append(saved.count() if job == "ngram-pairs" else 0)
        return saved

    monkeypatch.setattr(ngram_join, "save_and_read", watch)
    openings, passage, endings = [some(12) for _ in range(6)], some(60), [some(12) for _ in range(6)]
    rows = [(6 * i + j, f"{a} {passage} {b}") for i, a in enumerate(openings) for j, b in enumerate(endings)]
    got = ngram_join.ngram_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == plain_groups(rows, 5, 80)
    assert all(r["component_id"] == r["doc_id"] for r in got)
    assert sum(compared) <= 5
