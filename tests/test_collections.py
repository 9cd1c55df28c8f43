"""Collecting runs from the corpus and following revisions, against plain Python on the odd-rows tables."""

from pyspark.sql import functions as F

from tickerpulse.operators import pages
from tickerpulse.plans.inputs import Inputs
from tickerpulse.sources.tables import read_pages
from tickerpulse.streaming import queries as streaming

TEXT = ["Ticker", "source", "author", "title", "description", "url", "publishedAt", "content_snippet", "NewsID", "ArticleKey"]


def first_by(rows, key):
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def plain_revisions(landed, watchlist):
    """Each url's first row per run in arrival order, then a revision wherever its texts change."""
    positions = {}
    for r in watchlist.collect():
        positions[r["Ticker"]] = min(r["ticker_pos"], positions.get(r["Ticker"], r["ticker_pos"]))
    rows, _ = pages.ingest_article_pages(landed)
    first = {}
    for r in rows.where("url IS NOT NULL").collect():
        on_list = r["Ticker"] in positions
        place = (not on_list, positions.get(r["Ticker"], 0), r["Ticker"], r["from_date"], r["page"], r["pos"], r["to_date"])
        key = (r["url"], r["batch_id"])
        if key not in first or place < first[key][0]:
            first[key] = (place, (r["title"], r["description"], r["publishedAt"]))
    out = []
    for (url, run), (_, text) in sorted(first.items()):
        if out and out[-1][0] == url and out[-1][4:] == text:
            out[-1] = (*out[-1][:3], run, *text)
        else:
            number = out[-1][1] + 1 if out and out[-1][0] == url else 1
            out.append((url, number, run, run, *text))
    return out


def test_revisions_do_not_depend_on_how_pages_arrive(spark, odd, scratch_dir):
    landed, watchlist = read_pages(spark, odd, "run_pages"), Inputs(spark, odd).watchlist
    expected = sorted(plain_revisions(landed, watchlist), key=str)
    assert max(r[1] for r in expected) > 1
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    # Newest windows land first, split over all runs; the stream stops, then the rest lands with copies.
    part = F.pmod(F.xxhash64("Ticker", "from_date", "batch_id"), F.lit(3))
    landed.where(part == 2).orderBy(F.desc("from_date")).repartition(2).write.mode("append").parquet(f"{landing}/pages")
    streaming.article_revisions_stream(spark, landing, out, watchlist)
    landed.where(part != 1).write.mode("append").parquet(f"{landing}/pages")
    landed.where(part == 1).write.mode("append").parquet(f"{landing}/pages")
    got = streaming.article_revisions_stream(spark, landing, out, watchlist)
    assert got.columns == ["url", "revision", "first_batch_id", "last_batch_id", "title", "description", "publishedAt"]
    assert sorted(map(tuple, got.collect()), key=str) == expected
    again = streaming.article_revisions_stream(spark, landing, out, watchlist)
    assert sorted(map(tuple, again.collect()), key=str) == expected


def test_a_page_landed_twice_does_not_stand_for_a_late_one(spark, odd, scratch_dir):
    run = read_pages(spark, odd, "run_pages")
    run = run.where(F.col("batch_id") == run.agg(F.min("batch_id")).first()[0]).dropDuplicates(pages.PAGE_KEY).limit(3).checkpoint()
    early, late = run.limit(2).checkpoint(), run.subtract(run.limit(2)).checkpoint()
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    streaming.end_run(run, landing)
    early.unionByName(early).write.parquet(f"{landing}/pages")
    streaming.ingest_pages_stream(spark, landing, out)
    assert streaming.complete_runs(spark, landing, out) == []
    late.write.mode("append").parquet(f"{landing}/pages")
    streaming.ingest_pages_stream(spark, landing, out)
    assert len(streaming.complete_runs(spark, landing, out)) == 1
