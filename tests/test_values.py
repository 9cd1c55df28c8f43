"""Merge, report, store and stream results against values worked out by hand, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerpulse.operators import analytics, clusters, merge, report
from tickerpulse.operators.ordering import global_rank, without_repeats
from tickerpulse.plans import jobs
from tickerpulse.sources.tables import PAGE_SCHEMA, STORE_SCHEMA
from tickerpulse.streaming import queries as streaming

T1, T2, T3 = "2025-10-01T10:00:00Z", "2025-10-02T10:00:00Z", "2025-10-03T10:00:00Z"
DAY, NEXT = dt.date(2025, 10, 1), dt.date(2025, 10, 6)


def stored(spark, rows):
    """rows: (Ticker, url, title, time, score, label, batch_id, arrival_seq), with right keys."""
    named = "Ticker string, url string, title string, publishedAt string, sentiment_score double, sentiment_label string, batch_id long, arrival_seq long"
    df = merge.with_batch_keys(spark.createDataFrame(rows, named))
    for c in ("source", "author", "description", "content_snippet"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*STORE_SCHEMA.names)


def landed(spark, batch_id, pages):
    """pages: (Ticker, from_date, [(url, title, time)], code)."""
    rows = []
    for ticker, day, articles, code in pages:
        items = [({"name": "Wire"}, None, title, None, url, time, None) for url, title, time in articles]
        rows.append((batch_id, ticker, day, day + dt.timedelta(5), 1, 200 if code is None else 500, dt.datetime(2025, 11, 1), code, None, items))
    by_name = dict(zip("batch_id Ticker from_date to_date page http_status fetched_at code message articles".split(), range(10)))
    return spark.createDataFrame([tuple(r[by_name[f]] for f in PAGE_SCHEMA.names) for r in rows], PAGE_SCHEMA)


@pytest.fixture()
def words(spark):
    lexicon = spark.createDataFrame([("rally", 2.0), ("loss", -2.0)], "token string, valence double")
    return lexicon, spark.createDataFrame([("not", "negator")], "token string, kind string")


@pytest.fixture()
def watchlist(spark):
    return spark.createDataFrame([("NVDA", 0), ("MSFT", 1), ("LAST", 2)], "Ticker string, ticker_pos int")


NVDA = [("u1", "Chips rally (edited)", T1), ("u2", "CHIPS RALLY", T1), ("u3", "New plant", T2), ("u3", "New plant update", T3),
        ("u3 ", "Other title", T2), (None, "A", T2), (None, "B", T3)]


@pytest.fixture()
def run(spark, watchlist):
    """A run that the service stopped at its last ticker."""
    pages = landed(spark, 7, [("NVDA", DAY, NVDA, None), ("MSFT", DAY, [("u3", "New plant", T2)], None), ("LAST", DAY, [("u9", "x", T1)], None), ("LAST", NEXT, [], "rateLimited")])
    store = stored(spark, [("NVDA", "u1", "Chips rally", T1, 0.5, "positive", 1, 10)])
    return merge.RunMerge(pages, store, watchlist, 7)


def test_merge_steps(run):
    urls = lambda df: sorted((r["Ticker"], r["url"] or "", r["title"]) for r in df.collect())
    new = [("MSFT", "u3", "New plant"), ("NVDA", "", "A"), ("NVDA", "u2", "CHIPS RALLY"), ("NVDA", "u3", "New plant"), ("NVDA", "u3 ", "Other title")]
    old = ("NVDA", "u1", "Chips rally")
    assert urls(run.new_rows) == new
    assert urls(run.combined) == sorted([*new, old])
    by_id = sorted([*new[:4], old])
    assert urls(run.by_news_id) == by_id
    assert urls(run.final) == sorted([new[0], new[1], new[3], old])
    seqs = [(r["origin"], r["arrival_seq"], r["url"]) for r in run.combined.orderBy("arrival_seq").collect()]
    assert seqs == [("stored", 10, "u1"), ("batch", 12, "u2"), ("batch", 13, "u3"), ("batch", 14, "u3 "), ("batch", 15, None), ("batch", 16, "u3")]


def test_merge_metrics_and_audit(run):
    got = {(r["level"], r["Ticker"]): (r["retrieved"], r["stored"], r["new"], r["final"]) for r in run.metrics().collect()}
    assert got == {("total", None): (6, 1, 5, 4), ("ticker", "NVDA"): (5, 1, 4, 3), ("ticker", "MSFT"): (1, 0, 1, 1)}
    audit = {(r["origin"], r["entry"], r["pos"]): r["stage"] for r in run.audit().collect()}
    assert audit == {
        ("stored", None, None): "kept", ("batch", "NVDA", 0): "stored", ("batch", "NVDA", 1): "article_key", ("batch", "NVDA", 2): "kept",
        ("batch", "NVDA", 3): "url", ("batch", "NVDA", 4): "news_id", ("batch", "NVDA", 5): "kept", ("batch", "NVDA", 6): "url", ("batch", "MSFT", 0): "kept",
    }


def test_ranks_are_positions_in_a_large_table(spark, scratch_dir):
    n = 200_000
    rows = spark.range(n).select(
        "id", F.concat(F.lit("T"), F.pmod(F.xxhash64("id"), F.lit(7))).alias("Ticker"), F.pmod(F.xxhash64(F.col("id") + 1), F.lit(1000)).alias("v"),
        F.repeat(F.lit("wide "), 20).alias("text"),
    )
    order = ["Ticker", F.col("v").desc(), "id"]
    global_rank(rows, [F.col(o) if isinstance(o, str) else o for o in order]).write.parquet(f"{scratch_dir}/ranked")
    got = spark.read.parquet(f"{scratch_dir}/ranked")
    assert got.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first() == (1, n, n)
    in_order = [r["id"] for r in rows.select("id", "Ticker", "v").orderBy(*order).collect()]
    assert [r["id"] for r in got.select("id", "rank").orderBy("rank").collect()] == in_order


def test_listing_and_slices(spark, scratch_dir):
    store = stored(spark, [("B", "u1", "x", T1, 0.5, "positive", 1, 1), ("A", "u2", "y", T1, -0.5, "negative", 1, 2),
                           ("A", "u3", "z", T3, float("nan"), None, 1, 3), (None, "u4", "w", T3, None, None, 1, 4), ("A", "u5", "v", "N/A", 0.01, "neutral", 1, 5)])
    got = [(r["rank"], r["url"], r["sentiment_score"], r["highlight"]) for r in report.news_listing(store).orderBy("rank").collect()]
    assert got == [(1, "u3", None, None), (2, "u2", -0.5, "red"), (3, "u5", 0.01, None), (4, "u1", 0.5, "green"), (5, "u4", None, None)]
    assert jobs.build_report(store, f"{scratch_dir}/report")
    slices = spark.read.parquet(f"{scratch_dir}/report/tickers").orderBy("Ticker", "slice_rank").collect()
    assert [(r["Ticker"], r["slice_rank"], r["title"]) for r in slices] == [("A", 1, "z"), ("A", 2, "y"), ("A", 3, "v"), ("B", 1, "x")]
    assert spark.read.parquet(f"{scratch_dir}/report/listing").count() == 5


def test_windows_end_at_the_newest_row_even_without_a_ticker(spark):
    store = stored(spark, [("A", "u1", "x", T1, 0.5, "positive", 1, 1), (None, "u2", "y", "2025-10-05T10:00:00Z", None, None, 1, 2)])
    assert [tuple(r) for r in report.trailing_window_stats(store).orderBy("days").collect()] == [("A", 7, 1, 0.5), ("A", 30, 1, 0.5)]


def test_tickers_without_stories_are_counted(spark):
    store = stored(spark, [("A", "u1", "x", T1, None, None, 1, 1), ("B", "u2", "y", T1, None, None, 1, 2)])
    store = store.withColumn("ArticleKey", F.when(F.col("Ticker") == "A", F.col("ArticleKey")))
    assert {tuple(r) for r in analytics.approx_story_counts(store).collect()} == {("A", 1.0), ("B", 0.0)}


def test_long_chains_are_one_cluster(spark):
    chain = spark.range(600).select(
        F.col("id").alias("arrival_seq"), F.concat(F.lit("n"), F.floor(F.col("id") / 2)).alias("NewsID"), F.concat(F.lit("a"), F.floor((F.col("id") + 1) / 2)).alias("ArticleKey")
    )
    alone = spark.createDataFrame([(900, None, None), (901, None, "z")], chain.schema)
    got = clusters.story_clusters(chain.unionByName(alone)).groupBy("cluster_id", "cluster_size").count().collect()
    assert {tuple(r) for r in got} == {(0, 600, 600), (900, 1, 1), (901, 1, 1)}


def test_missing_csv_store(spark, words, watchlist, scratch_dir):
    root = f"{scratch_dir}/none"
    void = landed(spark, 1, [("NVDA", DAY, [], "unexpectedError")])
    assert jobs.apply_runs_to_csv_store(spark, root, void, watchlist, *words) is None
    with pytest.raises(FileNotFoundError):
        jobs.write_csv_store_report(spark, root, f"{scratch_dir}/summary")
    runs = landed(spark, 2, [("NVDA", DAY, NVDA[:1], None)]).unionByName(landed(spark, 3, [("NVDA", DAY, NVDA[:3], None)]))
    got = jobs.apply_runs_to_csv_store(spark, root, runs, watchlist, *words).orderBy("arrival_seq").collect()
    assert [(r["url"], r["title"], r["batch_id"]) for r in got] == [("u1", "Chips rally (edited)", 2), ("u2", "CHIPS RALLY", 3), ("u3", "New plant", 3)]


def test_hourly_mentions_hold_the_newest_hour(spark, scratch_dir):
    wrong = ("u9", "from the future", "2031-01-01T00:00:00Z")
    streaming.land_run(landed(spark, 1, [("nvda", DAY, [*NVDA[:3], wrong], None)]), f"{scratch_dir}/landing")
    got = streaming.hourly_mentions_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out").collect()
    assert {(r["Ticker"], r["hour_start"].isoformat(), r["n_articles"]) for r in got} == {("NVDA", "2025-10-01T10:00:00", 2), ("NVDA", "2025-10-02T10:00:00", 1)}


def test_hourly_mentions_do_not_depend_on_the_files_of_a_run(spark, scratch_dir):
    days = [T3, T1, T2, T1]
    pages = [landed(spark, 1, [("nvda", DAY + dt.timedelta(i), [(f"u{i}", "Chips", t)], None)]) for i, t in enumerate(days)]
    for page in pages:
        page.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing/pages")
    got = streaming.hourly_mentions_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out").collect()
    assert {r["hour_start"].isoformat() + "Z": r["n_articles"] for r in got} == {T1: 2, T2: 1, T3: 1}


def test_repeats_are_judged_on_keys_alone(spark):
    rows = [(1, "a", "x", "p"), (1, "a", "x", "p"), (2, "a", "y", "q"), (3, "b", "x", "r"), (4, None, "y", "s"), (5, None, "z", "t"), (6, "c", None, "u")]
    df = spark.createDataFrame(rows, "seq int, k string, m string, text string")
    kept = lambda keys: sorted(r["seq"] for r in without_repeats(df, keys, "seq").collect())
    assert kept(["k"]) == [1, 3, 4, 6] and kept(["k", "m"]) == [1, 4, 6]
    assert without_repeats(df.where("false"), ["k"], "seq").count() == 0
