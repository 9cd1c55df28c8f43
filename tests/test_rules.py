"""Small hand-built cases for the text, time, key, alias, window, label and summary rules."""

import datetime as dt

from pyspark.sql import functions as F

from tickerpulse.functions.keys import article_key, news_id
from tickerpulse.functions.text import STRIP_CHARS, strip
from tickerpulse.functions.times import parse_published_at
from tickerpulse.operators import report, sentiment_labels
from tickerpulse.operators.ordering import global_rank, keep_first


def one(spark, expr, schema="x string", rows=(("",),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()]


def test_hash_vectors(spark):
    df = spark.createDataFrame(
        [("KALX", "https://ledgerwire.example.net/a", "2025-10-01T09:30:00Z", " Kalux Rally\n"), ("KALX", None, None, None)],
        "t string, u string, p string, title string",
    )
    got = df.select(news_id("t", "u", "p").alias("n"), article_key("t", "title", "p").alias("a")).collect()
    assert got[0]["n"] == "243453a2d3b51408dfff5b01b79af730fcd383bf77dbea67c5715bcd71999701"
    assert got[0]["a"] == "30c9b93fa5400c205ad86ed05e525cacebaf34b8d7123b61225f559007700907"
    assert got[1]["n"] == "331eb8343ed7bfdf673276235ff3387d3c29c8de963f72294fddb09c9a2d2573"
    assert got[1]["a"] == "331eb8343ed7bfdf673276235ff3387d3c29c8de963f72294fddb09c9a2d2573"


def test_strip_matches_python(spark):
    samples = [STRIP_CHARS + "a b" + STRIP_CHARS, "　x ", "\x1fy\x1c", "  ", "", "z​"]
    got = one(spark, strip("x"), rows=[(s,) for s in samples])
    assert got == [s.strip() for s in samples]
    assert len(STRIP_CHARS) == 29 and all(c.isspace() for c in STRIP_CHARS)


def test_parse_published_at_examples(spark):
    cases = {
        "2024-01-31T14:00:00+02:00": dt.datetime(2024, 1, 31, 12, 0),
        "2024-01-31": dt.datetime(2024, 1, 31),
        " 2024-01-31 08:15 \n": dt.datetime(2024, 1, 31, 8, 15),
        "2024-01-31T08:15:30.1234567Z": dt.datetime(2024, 1, 31, 8, 15, 30, 123456),
        "2024-02-01T01:00:00-03:30": dt.datetime(2024, 2, 1, 4, 30),
        "N/A": None,
        "yesterday": None,
        "2025-13-45T00:00:00Z": None,
        "31/01/2024 12:00": None,
        "2024-02-30": None,
        "": None,
        None: None,
    }
    got = one(spark, parse_published_at("x"), rows=[(k,) for k in cases])
    assert got == list(cases.values())


def test_label_and_highlight_bounds(spark):
    scores = [0.0501, 0.05, 0.0499, 0.0, -0.0499, -0.05, -0.0501, None, float("nan")]
    labels = one(spark, sentiment_labels.label_for("x"), "x double", [(s,) for s in scores])
    assert labels == ["positive", "positive", "neutral", "neutral", "neutral", "negative", "negative", None, None]
    lights = one(spark, sentiment_labels.highlight_for("x"), "x double", [(s,) for s in scores])
    assert lights == ["green", None, None, None, None, None, "red", None, None]


def test_summary_example(spark):
    rows = [
        ("AAA", "2024-01-31T12:00:00Z", 0.5, "positive"),
        ("AAA", "2024-01-30T12:00:00Z", -0.375, "negative"),
        ("AAA", "2024-01-30T11:59:59Z", 0.05, "positive"),
        ("AAA", "2024-01-24T12:00:00Z", None, None),
        ("BBB", "2024-01-01T12:00:00Z", 0.0, "neutral"),
        ("BBB", "2024-01-01T11:59:59Z", -0.05, "negative"),
        (None, "junk", 0.9, "positive"),  # made-up row without ticker
    ]
    store = spark.createDataFrame(rows, "Ticker string, publishedAt string, sentiment_score double, sentiment_label string")
    got = {r["Ticker"]: tuple(r)[1:9] for r in report.ticker_summary(store).collect()}
    assert got["AAA"] == (2, 4, 4, 4, 0.062, 0.058, 0.058, 0.058)
    assert got["BBB"] == (None, None, 1, 2, None, None, 0.0, -0.025)
    assert set(got) == {"AAA", "BBB"}


def test_keep_first_and_global_rank(spark):
    df = spark.createDataFrame(
        [("a", 3, "x"), ("a", 1, "y"), (None, 2, "z"), (None, 1, "w"), ("b", 5, "v")], "k string, o int, v string"
    )
    kept = {(r["k"], r["v"]) for r in keep_first(df, ["k"], [F.col("o")]).collect()}
    assert kept == {("a", "y"), (None, "w"), ("b", "v")}
    ranked = global_rank(df, [F.col("o"), F.col("v")]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    assert [r["v"] for r in ranked] == ["w", "y", "z", "x", "v"]
