"""Quality rules for documents, tried in the order that rejects most for the least work.

Each rule's cost and share of rejections are measured on a sample; the rule with the most
rejections per second goes first. Rules are joined by AND, which stops at the first that rejects,
so later rules only cost something for documents that are still in. Everything is column
expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.texts import words

# Rows of the sample on which rules are measured. They decide the order in which rules are tried,
# never the verdict.
SAMPLE_ROWS = 2_000
WINDOW = 3
# Up to so many different repeated windows are looked up one by one; more are found by sorting.
FEW = 100


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_in_repeated_windows(tokens: Column) -> Column:
    """Words inside windows of WINDOW words that are found twice or more in the text, the first included."""
    false = F.lit(False)
    # The last windows are cut short by the text's end, and so equal no other.
    grams = F.transform(tokens, lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, WINDOW)]))

    def looked_up(g: Column, repeated: Column) -> Column:
        starts = F.transform(g, lambda h: F.array_contains(repeated, h))
        return let(starts, lambda s: F.size(F.filter(s, lambda x, i: x | F.coalesce(F.get(s, i - 1), false) | F.coalesce(F.get(s, i - 2), false))))

    def sorted_out(s: Column) -> Column:
        same = lambda e, k: F.coalesce(e["h"] == F.get(s, k)["h"], false)
        twice = F.filter(s, lambda e, k: same(e, k - 1) | same(e, k + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda e: F.array(*[e["i"] + k for k in range(WINDOW)])))))

    def counted(g: Column) -> Column:
        repeated = let(F.sort_array(g), lambda s: F.array_distinct(F.filter(s, lambda h, k: h == F.get(s, k - 1))))
        by_hash = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        some = let(repeated, lambda r: F.when(F.size(r) <= FEW, looked_up(g, r)).otherwise(let(by_hash, sorted_out)))
        return F.when(F.size(F.array_distinct(g)) < F.size(g), some).otherwise(0)

    return let(grams, counted)


WORD_COUNTS: dict[str, Callable[[Column], Column]] = {
    "n_words": F.size,
    "word_chars": lambda tokens: F.char_length(F.array_join(tokens, "")),
    "n_repeat_words": words_in_repeated_windows,
}
LINE_COUNTS: dict[str, Callable[[Column], Column]] = {
    "n_lines": F.size,
    "n_dup_lines": lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
}


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def _symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]"))


def counts(text: Column, *names: str) -> Column:
    """A struct of the named counts over a text; its words and lines are cut once."""
    fields = []

    def add(parts: Column, known: dict[str, Callable[[Column], Column]]) -> None:
        if some := [n for n in names if n in known]:
            fields.append((some, let(parts, lambda x: F.struct(*[known[n](x).cast("long").alias(n) for n in some]))))

    add(words(text), WORD_COUNTS)
    add(_lines(text), LINE_COUNTS)
    if "n_symbols" in names:
        fields.append((["n_symbols"], F.struct(_symbols(text).cast("long").alias("n_symbols"))))
    if len(fields) == 1:
        return fields[0][1]
    return F.struct(*[made[n].alias(n) for some, made in fields for n in some])


@dataclass(frozen=True)
class Rule:
    """Rejects a document when its condition over a struct of the named counts is true."""

    name: str
    needs: tuple[str, ...]
    rejects: Callable[[Column], Column]

    def on(self, text: Column) -> Column:
        return let(counts(text, *self.needs), self.rejects)


BASE_RULES = (
    Rule("few_words", ("n_words",), lambda c: c["n_words"] < 50),
    Rule("repeated_windows", ("n_words", "n_repeat_words"), lambda c: 100 * c["n_repeat_words"] > 50 * c["n_words"]),
)
MORE_RULES = (
    Rule("symbols", ("n_words", "n_symbols"), lambda c: 10 * c["n_symbols"] > c["n_words"]),
    Rule("repeated_lines", ("n_lines", "n_dup_lines"), lambda c: (c["n_dup_lines"] >= 5) & (10 * c["n_dup_lines"] > 3 * c["n_lines"])),
    Rule("word_length", ("n_words", "word_chars"), lambda c: ~c["word_chars"].between(2 * c["n_words"], 12 * c["n_words"])),
)
RULES = BASE_RULES + MORE_RULES


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by share of a sample rejected per second of work, largest first."""
    sample = docs.select(_text().alias("text")).sample(min(1.0, SAMPLE_ROWS / max(docs.count(), 1)), seed=7).cache()
    sample.count()

    def measure(value: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(value.cast("double"))).first()[0] or 0.0
        return share, time.perf_counter() - began

    _, idle = measure(F.length("text"))
    rates = {}
    for rule in rules:
        share, took = measure(rule.on(F.col("text")))
        rates[rule.name] = share / max(took - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda r: -rates[r.name])


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of docs that pass every rule, with all their columns. Null texts count as empty."""
    passes = F.lit(True)
    for rule in order_rules(docs, rules):
        passes = passes & ~rule.on(_text())
    return docs.where(passes)


def quality_report(docs: DataFrame, rules: Sequence[Rule] = MORE_RULES) -> DataFrame:
    """doc_id, counts and verdicts of every row: base_failed by BASE_RULES; kept if no rule rejects either.

    Null and empty texts have no words and fail; repeated rows are judged alike; other columns of
    docs are ignored.
    """
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    counted = docs.select("doc_id", counts(_text(), *shown, "n_lines").alias("_c"))
    c = F.col("_c")
    failed = F.lit(False)
    for rule in BASE_RULES:
        failed = failed | rule.rejects(c)
    kept = ~failed
    for rule in order_rules(docs, rules):
        kept = kept & ~rule.rejects(c)
    return counted.select("doc_id", *[c[n].alias(n) for n in shown], failed.alias("base_failed"), kept.alias("kept"))
