"""Landed search-service pages: good and error pages, run error rules, article rows and checks.

A landed page is one response of the search service for one (run, ticker, window, page). Copies
of a page may land more than once; error pages carry `code` and `message`. Everything here is
keyed on the page key, so it partitions by run and ticker and never needs a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.times import parse_published_at
from tickerpulse.operators.ordering import keep_first

PAGE_KEY = ["batch_id", "Ticker", "from_date", "to_date", "page"]
WINDOW_KEY = ["batch_id", "Ticker", "from_date", "to_date"]
RATE_LIMITED = "rateLimited"
ARTICLE_COLUMNS = ["source", "author", "title", "description", "url", "publishedAt", "content"]


def distinct_watchlist(watchlist: DataFrame) -> DataFrame:
    """The watchlist with copied rows (equal ticker_pos) collapsed to one."""
    return watchlist.select("ticker_pos", "Ticker").dropDuplicates(["ticker_pos"])


def watchlist_order(watchlist: DataFrame, entry_col: str = "Ticker") -> DataFrame:
    """Landed spelling -> its watchlist position (the first, if listed more than once)."""
    return distinct_watchlist(watchlist).groupBy(F.col("Ticker").alias(entry_col)).agg(
        F.min("ticker_pos").alias("wl_pos")
    )


def with_arrival_rank(df: DataFrame, watchlist: DataFrame, entry_col: str = "Ticker") -> DataFrame:
    """Add `wl_rank`, a struct ordering landed tickers: watchlist ones by position, then the
    others by their text. The watchlist side is a dimension table (one row per symbol)."""
    joined = df.join(watchlist_order(watchlist, entry_col), entry_col, "left")
    return joined.withColumn(
        "wl_rank",
        F.struct(
            F.col("wl_pos").isNull().cast("int").alias("off_list"),
            F.coalesce(F.col("wl_pos"), F.lit(0)).alias("pos"),
            F.col(entry_col).alias("entry"),
        ),
    ).drop("wl_pos")


def n_articles(articles: Column) -> Column:
    """Non-null elements of the articles list; 0 for a null or empty list."""
    return F.coalesce(F.size(F.filter(articles, lambda a: a.isNotNull())), F.lit(0))


def good_pages(pages: DataFrame) -> DataFrame:
    """One row per good page key: identical copies once, of differing copies the latest fetch."""
    good = pages.filter(F.col("code").isNull())
    # The latest fetch sorts first; ties between differing copies fall to the row contents.
    return keep_first(good, PAGE_KEY, [F.negative(F.unix_micros("fetched_at"))])


def error_pages(pages: DataFrame) -> DataFrame:
    """Rejects: every distinct error page, with its key, status, code and message."""
    return (
        pages.filter(F.col("code").isNotNull())
        .select(*PAGE_KEY, "http_status", "code", "message")
        .distinct()
    )


def live_errors(pages: DataFrame) -> DataFrame:
    """Error rows without a good copy of the same page."""
    good_keys = pages.filter(F.col("code").isNull()).select(*PAGE_KEY).distinct()
    errs = pages.filter(F.col("code").isNotNull()).select(*PAGE_KEY, "code")
    return errs.join(good_keys, PAGE_KEY, "left_anti")


def cut_pages(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Good pages left after a run's error rules.

    A run with a live error other than a rate limit is void. Otherwise the first rate-limited
    ticker in watchlist order and every later ticker lose their pages; earlier tickers keep them.
    The per-run rule table has one row per run that hit an error.
    """
    errs = with_arrival_rank(live_errors(pages), watchlist)
    rules = errs.groupBy("batch_id").agg(
        F.bool_or(F.col("code") != RATE_LIMITED).alias("void"),
        F.min(F.when(F.col("code") == RATE_LIMITED, F.col("wl_rank"))).alias("cut_at"),
    )
    kept = with_arrival_rank(good_pages(pages), watchlist).join(rules, "batch_id", "left")
    keep = F.col("void").isNull() | (
        ~F.col("void") & (F.col("cut_at").isNull() | (F.col("wl_rank") < F.col("cut_at")))
    )
    return kept.filter(keep).drop("void", "cut_at")


def cut_rate_limited_run(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    return cut_pages(pages, watchlist).select(*PAGE_KEY, n_articles(F.col("articles")).alias("n_articles"))


def article_rows(pages: DataFrame, *more: str) -> DataFrame:
    """One row per non-null element of each page's articles, with its 0-based position and more columns of the page."""
    exploded = pages.select(*PAGE_KEY, *more, F.posexplode("articles").alias("pos", "a")).filter(F.col("a").isNotNull())
    return exploded.select(
        *PAGE_KEY,
        *more,
        F.col("pos").cast("int").alias("pos"),
        F.col("a.source.name").alias("source"),
        *[F.col(f"a.{c}").alias(c) for c in ARTICLE_COLUMNS[1:]],
    )


def ingest_article_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(article rows of every good page, rejects table of error pages)."""
    return article_rows(good_pages(pages)), error_pages(pages)


def late_articles(articles: DataFrame) -> DataFrame:
    """Landed articles dated outside their page's window, or with unusable times."""
    ts = parse_published_at("publishedAt")
    rows = articles.select(*PAGE_KEY, "pos", "url", ts.alias("published_ts"))
    day = F.to_date("published_ts")
    lag = (
        F.when(day < F.col("from_date"), F.datediff("from_date", day))
        .when(day > F.col("to_date"), F.datediff("to_date", day))
    )
    return rows.filter(
        F.col("published_ts").isNull() | (day < F.col("from_date")) | (day > F.col("to_date"))
    ).select(*PAGE_KEY, "pos", "url", "published_ts", lag.cast("int").alias("lag_days"))


def saturated_pages(pages: DataFrame, watchlist: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Windows whose last allowed page came back full, so more articles likely existed."""
    kept = cut_rate_limited_run(pages, watchlist).join(
        fetch_runs.select("batch_id", "page_size", "max_pages"), "batch_id"
    )
    per_window = kept.groupBy(*WINDOW_KEY).agg(
        F.sum("n_articles").cast("long").alias("n_articles"),
        F.bool_or((F.col("page") == F.col("max_pages")) & (F.col("n_articles") == F.col("page_size"))).alias("_full"),
    )
    return per_window.filter("_full").select(*WINDOW_KEY, "n_articles")


def fetch_error_summary(pages: DataFrame) -> DataFrame:
    """Error responses per run, ticker and code, and how many a good copy superseded."""
    errs = pages.filter(F.col("code").isNotNull()).dropDuplicates()
    good_keys = pages.filter(F.col("code").isNull()).select(*PAGE_KEY).distinct().withColumn("_good", F.lit(True))
    flagged = errs.join(good_keys, PAGE_KEY, "left")
    return flagged.groupBy("batch_id", "Ticker", "code").agg(
        F.count(F.lit(1)).alias("n_errors"),
        F.count_if(F.col("_good").isNotNull()).alias("n_superseded"),
        F.min("http_status").alias("http_status"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


# The search service's plan limits: requests per trailing 24 hours and per trailing 12 hours.
QUOTA_24H = 100
QUOTA_12H = 50
_DAY_US = 86_400_000_000
_HALF_DAY_US = 43_200_000_000


def request_quota_usage(pages: DataFrame) -> DataFrame:
    """Requests in the trailing (t - 24 h, t] and (t - 12 h, t] for each distinct fetch time t.

    Counts per instant are sent to the UTC day they fall in and to the next day, so each
    instant's trailing 24 hours lie in one day bucket; the window runs within a bucket (two
    days of instants), never over the whole history.
    """
    per_t = pages.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("_n"))
    us = F.unix_micros("fetched_at")
    spread = per_t.select(
        "fetched_at",
        "_n",
        us.alias("_us"),
        F.explode(F.array(F.floor(us / _DAY_US), F.floor(us / _DAY_US) + 1)).alias("_bucket"),
    )
    w24 = Window.partitionBy("_bucket").orderBy("_us").rangeBetween(-(_DAY_US - 1), 0)
    w12 = Window.partitionBy("_bucket").orderBy("_us").rangeBetween(-(_HALF_DAY_US - 1), 0)
    counted = spread.select(
        "fetched_at",
        "_us",
        "_bucket",
        F.sum("_n").over(w24).alias("n_24h"),
        F.sum("_n").over(w12).alias("n_12h"),
    ).filter(F.col("_bucket") == F.floor(F.col("_us") / _DAY_US))
    return counted.select(
        "fetched_at",
        F.col("n_24h").cast("long").alias("n_24h"),
        F.col("n_12h").cast("long").alias("n_12h"),
        (F.col("n_24h") > QUOTA_24H).alias("over_24h"),
        (F.col("n_12h") > QUOTA_12H).alias("over_12h"),
    )
