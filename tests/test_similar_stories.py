"""Stories with nearly the same words, against comparing all pairs."""

import random

from pyspark.sql import functions as F

from tickerpulse.operators import similar_stories


def made_up_sets(seed, families, vocabulary):
    """Made-up word sets of 1 to 60 words from a small vocabulary, each with copies that differ in a few words."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    sets = []
    for _ in range(families):
        base = set(rng.sample(words, rng.choice([1, 3, 5, 9, 30, 60])))
        for changes in (0, len(base) // 9, len(base) // 5):
            sets.append((base - set(rng.sample(sorted(base), changes // 2))) | set(rng.sample(words, changes - changes // 2)))
    return sets


def test_similar_sets_match_all_pairs(spark):
    sets = made_up_sets(1, 80, 200)
    rows = [(i, "AB"[i % 7 == 0], " ".join(sorted(s)), None) for i, s in enumerate(sets)]
    store = spark.createDataFrame(rows, "arrival_seq long, Ticker string, title string, description string")
    got = {(r["arrival_seq_a"], r["arrival_seq_b"]): r["similarity"] for r in similar_stories.near_duplicate_stories(store).collect()}
    assert got == {
        (i, j): len(a & b) / len(a | b)
        for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if rows[i][1] == rows[j][1] and 5 * len(a & b) >= 4 * len(a | b)
    }


def test_unrelated_texts_of_few_words_do_not_meet(spark):
    """Made-up texts of one ticker that all draw on the same 200 words: hardly any pair is worth comparing."""
    rng = random.Random(2)
    rows = [(i, "A", rng.sample([f"w{k}" for k in range(200)], 30)) for i in range(1000)]
    words = spark.createDataFrame(rows, "set long, Ticker string, words array<string>")
    assert similar_stories.likely_pairs(words).count() <= 10
    twice = words.unionByName(words.select((F.col("set") + 1000).alias("set"), "Ticker", F.slice("words", 1, 27).alias("words")))
    assert similar_stories.likely_pairs(twice).count() >= 1000
