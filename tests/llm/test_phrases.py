"""Phrase collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import phrases

DOCS = "doc_id long, text string, lang string"


def plain_collocations(rows, threshold, top):
    """Count every phrase of every piece, then score, filter and rank as the docstring says."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, out = defaultdict(Counter), set()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= threshold}
        inside = {
            p[i : i + k] for p, c in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * c >= 80 * found[p[i : i + k]]
        }
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n, -score))
    return out


def made_up_rows(seed):
    """Made-up texts: few words, so that phrases repeat, with all kinds of breaks and spaces between them."""
    rng = random.Random(seed)
    words = ["new", "York", "city", "of", "the", "ÉTÉ", "été", "a", "b c", "x-y", "€"]
    seps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ! ", "?"]

    def text(n):
        return "".join(rng.choice(words[: rng.choice([3, 11])]) + rng.choice(seps) for _ in range(n))

    rows = [(i, text(rng.choice([0, 1, 5, 60])), rng.choice(["en", "en", "en", "de", None, "und", ""])) for i in range(150)]
    return rows + [(1, None, "en"), (None, "new york", None), (2, " \t\n", "fr"), rows[3], rows[3], (900, text(20_000), "en")]


@pytest.mark.parametrize(("threshold", "top"), [(30, 2000), (3, 7)])
def test_collocations_match_plain_counting(spark, threshold, top):
    rows = made_up_rows(threshold)
    docs = spark.createDataFrame(rows, DOCS).withColumn("phrase", F.lit("x")).withColumn("n", F.lit(None)).withColumn("slot", F.lit(1))
    got = phrases.collocations(docs, threshold, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, threshold, top))


def test_phrases_that_become_frequent_late_are_counted_in_full(spark, monkeypatch):
    """All slots but a few shared: needless counting changes nothing."""
    rows = made_up_rows(5)
    monkeypatch.setattr(phrases, "_SLOTS", 8)
    got = phrases.collocations(spark.createDataFrame(rows, DOCS), 10, 50)
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, 10, 50))


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
