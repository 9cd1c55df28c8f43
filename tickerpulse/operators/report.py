"""Report operators over the news store: parsed times, totals, trailing windows, summary, listing.

The summary is one grouped aggregate: trailing 1/7/30-day counts and means are conditional
aggregates against a one-row reference time, so the store is scanned twice (once for the
reference time, pruned to one column) and shuffled once, on Ticker, after map-side partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.numeric import clean_score, exact_mean, mean_rounded, round_even
from tickerpulse.functions.times import days_before, parse_published_at
from tickerpulse.operators.ordering import global_rank
from tickerpulse.operators.sentiment_labels import highlight_for, label_for

# Trailing window lengths of the summary, in 24-hour periods.
WINDOW_DAYS = (1, 7, 30)
LABELS = ("positive", "neutral", "negative")

# Report columns shown first, in this order, when present.
PREFERRED_COLUMNS = (
    "publishedAt", "Ticker", "source", "author", "title", "description",
    "sentiment_score", "sentiment_label", "url",
)

SUMMARY_COLUMNS = [
    "Ticker",
    "article_count_1d", "article_count_7d", "article_count_30d", "article_count_total",
    "avg_sentiment_1d", "avg_sentiment_7d", "avg_sentiment_30d", "avg_sentiment_total",
    "positive_total", "neutral_total", "negative_total",
]


def with_published_ts(df: DataFrame, source: str = "publishedAt", target: str = "published_ts") -> DataFrame:
    return df.withColumn(target, parse_published_at(source))


def parsed_times(store: DataFrame) -> DataFrame:
    rows = store.select("arrival_seq", "publishedAt").dropDuplicates(["arrival_seq"])
    return rows.select("arrival_seq", "publishedAt", parse_published_at("publishedAt").alias("published_ts"))


def order_report_columns(columns: Sequence[str]) -> list[str]:
    """Preferred columns that exist, in fixed order, then the rest in their input order."""
    first = [c for c in PREFERRED_COLUMNS if c in columns]
    return first + [c for c in columns if c not in first]


def reference_date(store: DataFrame) -> DataFrame:
    """One row: the latest parsed publication time over the whole store (null Tickers included)."""
    return store.select(F.max(parse_published_at("publishedAt")).alias("ref_ts"))


def with_label_column(store: DataFrame) -> DataFrame:
    if "sentiment_label" in store.columns:
        return store
    return store.withColumn("sentiment_label", label_for("sentiment_score"))


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment_label") == lab).alias(f"{lab}_total") for lab in LABELS]


def ticker_totals(store: DataFrame) -> DataFrame:
    store = with_label_column(store)
    return (
        store.filter(F.col("Ticker").isNotNull())
        .groupBy("Ticker")
        .agg(
            F.count(F.lit(1)).alias("article_count_total"),
            exact_mean(clean_score("sentiment_score")).cast("double").alias("avg_sentiment_total"),
            *_label_counts(),
        )
    )


def _with_window_flags(store: DataFrame) -> DataFrame:
    """Rows with a Ticker, flagged by trailing window; the windows end at the latest time of any row."""
    ref = reference_date(store)
    rows = store.filter(F.col("Ticker").isNotNull())
    flagged = rows.crossJoin(F.broadcast(ref)).withColumn("_ts", parse_published_at("publishedAt"))
    for d in WINDOW_DAYS:
        flagged = flagged.withColumn(f"_in_{d}", F.col("_ts") >= days_before(F.col("ref_ts"), d))
    return flagged


def _window_aggs(d: int) -> list[Column]:
    inside = F.col(f"_in_{d}")
    return [
        F.nullif(F.count_if(inside), F.lit(0)).alias(f"article_count_{d}d"),
        mean_rounded(F.when(inside, clean_score("sentiment_score"))).alias(f"avg_sentiment_{d}d"),
    ]


def trailing_window_stats(store: DataFrame) -> DataFrame:
    """Long form: one row per (Ticker, days) with at least one row in the window."""
    flagged = _with_window_flags(store)
    wide = flagged.groupBy("Ticker").agg(*[a for d in WINDOW_DAYS for a in _window_aggs(d)])
    stacked = wide.select(
        "Ticker",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(d).alias("days"),
                        F.col(f"article_count_{d}d").alias("article_count"),
                        F.col(f"avg_sentiment_{d}d").alias("avg_sentiment"),
                    )
                    for d in WINDOW_DAYS
                ]
            )
        ).alias("w"),
    )
    return stacked.select("Ticker", "w.days", "w.article_count", "w.avg_sentiment").filter(
        F.col("article_count").isNotNull()
    )


def ticker_summary(store: DataFrame) -> DataFrame:
    """The 12-column per-ticker summary: 1/7/30-day and total counts and means, label counts."""
    agg = _with_window_flags(with_label_column(store)).groupBy("Ticker").agg(
        *[a for d in WINDOW_DAYS for a in _window_aggs(d)],
        F.count(F.lit(1)).alias("article_count_total"),
        mean_rounded(clean_score("sentiment_score")).alias("avg_sentiment_total"),
        *_label_counts(),
    )
    return agg.select(*SUMMARY_COLUMNS)


def sorted_news(store: DataFrame) -> DataFrame:
    """Report order: Ticker ascending, newest first, nulls last, ties in store order."""
    rows = store.select("arrival_seq", "Ticker", parse_published_at("publishedAt").alias("published_ts"))
    ranked = global_rank(rows, _report_order())
    return ranked.select("rank", "arrival_seq", "Ticker", "published_ts")


def _report_order() -> list[Column]:
    return [
        F.col("Ticker").asc_nulls_last(),
        F.col("published_ts").desc_nulls_last(),
        F.col("arrival_seq").asc(),
    ]


LISTING_COLUMNS = [
    "rank", "publishedAt", "Ticker", "source", "author", "title", "description", "sentiment_score",
    "sentiment_label", "url", "content_snippet", "NewsID", "ArticleKey", "highlight",
]


def news_listing(store: DataFrame) -> DataFrame:
    """Every stored row in report order, with parsed times, report column order and highlight."""
    store = with_label_column(store)
    rows = store.withColumn("published_ts", parse_published_at("publishedAt"))
    ranked = global_rank(rows, _report_order())
    shown = ranked.select(
        F.col("rank"),
        F.col("published_ts").alias("publishedAt"),
        *[c for c in store.columns if c not in ("publishedAt", "sentiment_score", "batch_id", "arrival_seq")],
        clean_score("sentiment_score").alias("sentiment_score"),
        highlight_for("sentiment_score").alias("highlight"),
    )
    ordered = order_report_columns([c for c in shown.columns if c not in ("rank", "highlight")])
    return shown.select("rank", *ordered, "highlight")


def sentiment_momentum(summary: DataFrame) -> DataFrame:
    """7-day versus 30-day mean sentiment per ticker, from the summary."""
    return summary.select(
        "Ticker",
        "article_count_7d",
        "article_count_30d",
        "avg_sentiment_7d",
        "avg_sentiment_30d",
        round_even(
            F.col("avg_sentiment_7d").cast("decimal(20,6)") - F.col("avg_sentiment_30d").cast("decimal(20,6)"), 3
        ).alias("momentum"),
    )


def ticker_sentiment_rank(summary: DataFrame, min_count: int = 5) -> DataFrame:
    """Competition rank (1, 1, 3) of tickers by 7-day mean among those with enough articles.

    The summary has one row per ticker, so ranking it is a small final step.
    """
    from pyspark.sql import Window

    eligible = summary.filter(
        F.col("avg_sentiment_7d").isNotNull() & (F.col("article_count_7d") >= min_count)
    )
    return eligible.select(
        "Ticker",
        F.rank().over(Window.orderBy(F.col("avg_sentiment_7d").desc())).cast("int").alias("rank"),
        "avg_sentiment_7d",
        "article_count_7d",
    )
