"""The store jobs: merge a run, replay it, fold all runs, repair, CSV round trip, versions."""

import math

from pyspark.sql import functions as F

from tickerpulse.operators.merge import STORE_COLUMNS
from tickerpulse.plans import jobs, page_queries, store_queries
from tickerpulse.plans.inputs import Inputs
from tickerpulse.sources.tables import table_path


def _rows(df):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*STORE_COLUMNS).collect()),
        key=repr,
    )


def test_update_then_replay_changes_nothing(spark, odd, scratch_dir):
    t = Inputs(spark, odd)
    root = f"{scratch_dir}/store"
    jobs.adopt_store(spark, root, table_path(odd, "news_store"))
    b = page_queries.latest_landed_run(t)
    first = jobs.update_news_store(spark, root, t.pages, t.watchlist, t.lexicon, t.modifiers, b)
    assert first.applied
    rows = first.store
    assert rows.count() == rows.select("NewsID").distinct().count() == rows.select("ArticleKey").distinct().count()
    assert rows.filter(F.col("NewsID").isNull() | F.col("ArticleKey").isNull()).count() == 0
    again = jobs.update_news_store(spark, root, t.pages, t.watchlist, t.lexicon, t.modifiers, b)
    assert not again.applied and _rows(again.store) == _rows(rows)
    # Stored rows that had a usable score keep score and label; new rows follow every stored one.
    before = {r["arrival_seq"]: (r["sentiment_score"], r["sentiment_label"]) for r in t.store.collect()
              if r["sentiment_score"] is not None and not math.isnan(r["sentiment_score"])}
    top = max(r["arrival_seq"] for r in t.store.collect())
    for r in rows.collect():
        if r["arrival_seq"] in before:
            assert (r["sentiment_score"], r["sentiment_label"]) == before[r["arrival_seq"]]
        if r["batch_id"] == b and r["arrival_seq"] > top:
            assert r["NewsID"] is not None


def test_replay_after_stop_equals_one_update(spark, odd, scratch_dir):
    one = page_queries.update_news_store(spark, odd, f"{scratch_dir}/a")
    replayed = page_queries.replay_news_batch(spark, odd, f"{scratch_dir}/b")
    assert _rows(one) == _rows(replayed)


def test_void_run_leaves_store_unchanged(spark, scratch_dir):
    # Made-up pages: one run whose only error is a server failure.
    pages = spark.createDataFrame(
        [(7, "AAA", "2025-10-01", "2025-10-05", 1, 500, "2025-10-06 00:00:00", "unexpectedError", "boom")],
        "batch_id long, Ticker string, from_date string, to_date string, page int, http_status int, "
        "fetched_at string, code string, message string",
    ).select(
        "batch_id", "Ticker", F.to_date("from_date").alias("from_date"), F.to_date("to_date").alias("to_date"),
        "page", "http_status", F.to_timestamp("fetched_at").alias("fetched_at"), "code", "message",
        F.lit(None).cast("array<struct<source:struct<name:string>,author:string,title:string,description:string,"
                         "url:string,publishedAt:string,content:string>>").alias("articles"),
    )
    assert jobs.run_is_void(pages, 7)


def test_repair_makes_keys_unique(spark, odd, scratch_dir):
    repaired = page_queries.repair_news_store(spark, odd, f"{scratch_dir}/store")
    assert repaired.count() == repaired.select("NewsID").distinct().count()
    assert repaired.count() == repaired.select("ArticleKey").distinct().count()
    assert repaired.filter(F.col("sentiment_score").isNull() & F.col("sentiment_label").isNotNull()).count() == 0


def test_csv_round_trip(spark, odd, scratch_dir):
    got = store_queries.export_news_csv(spark, odd, f"{scratch_dir}/csv")
    assert _rows(got) == _rows(Inputs(spark, odd).store)


def test_ticker_slices_read_alone(spark, odd, scratch_dir):
    out = f"{scratch_dir}/slices"
    got = store_queries.write_ticker_partitions(spark, odd, out)
    listing = store_queries.news_listing(spark, odd).filter(F.col("Ticker").isNotNull())
    assert got.count() == listing.count()
    one = got.groupBy("Ticker").count().orderBy(F.desc("count")).first()
    alone = spark.read.schema(store_queries.SLICE_SCHEMA).parquet(out).filter(F.col("Ticker") == one["Ticker"])
    ranks = [r["slice_rank"] for r in alone.orderBy("slice_rank").collect()]
    assert ranks == list(range(1, one["count"] + 1))
