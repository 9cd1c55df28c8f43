"""The stories of the last days that most publishers carried, for each ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.numeric import clean_score, exact_mean
from tickerpulse.functions.times import days_before, parse_published_at
from tickerpulse.operators.components import connected_components
from tickerpulse.operators.ordering import top_n_per_group
from tickerpulse.operators.report import reference_date
from tickerpulse.operators.similar_stories import similar_word_sets
from tickerpulse.session import save_and_read


def weekly_news_digest(store: DataFrame, days: int = 7, top: int = 5) -> DataFrame:
    """(Ticker, rank, lead_seq, title, n_sources, n_rows, first_ts, last_ts, avg_sentiment): each ticker's top stories.

    A story is all rows of the period whose texts nearly repeat each other, directly or through other
    rows; lead_seq and title are those of its earliest row. Stories rank by publishers, rows and latest
    time. The period ends at the latest time of the whole store. Rows without a ticker or a usable time
    are left out, copied rows count once, and a row without words is a story of its own.
    """
    rows = store.where("Ticker IS NOT NULL").dropDuplicates(["arrival_seq"]).withColumn("_ts", parse_published_at("publishedAt"))
    recent = rows.crossJoin(F.broadcast(reference_date(store))).where(F.col("_ts") >= days_before(F.col("ref_ts"), days))
    recent = save_and_read(recent.select("arrival_seq", "Ticker", "title", "description", "source", "sentiment_score", "_ts"), "recent-news")
    members, links = similar_word_sets(recent)
    groups = connected_components(links, "a", "b")
    found = members.join(groups, F.col("set") == F.col("node"), "left").select("arrival_seq", F.coalesce("component", "set").alias("_story"))
    stories = (
        recent.join(found, "arrival_seq", "left").groupBy("Ticker", F.coalesce("_story", "arrival_seq").alias("_story"))
        .agg(
            F.min(F.struct("_ts", "arrival_seq", "title")).alias("_lead"), F.count_distinct("source").alias("n_sources"), F.count(F.lit(1)).alias("n_rows"),
            F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"), exact_mean(clean_score("sentiment_score")).cast("double").alias("avg_sentiment"),
        )
        .select("*", F.col("_lead.arrival_seq").alias("lead_seq"), F.col("_lead.title").alias("title"))
    )
    best = top_n_per_group(stories, ["Ticker"], [F.desc("n_sources"), F.desc("n_rows"), F.desc("last_ts"), F.asc("lead_seq")], top)
    return best.select("Ticker", "rank", "lead_seq", "title", "n_sources", "n_rows", "first_ts", "last_ts", "avg_sentiment")
