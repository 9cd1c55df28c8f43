"""Landed-page and merge queries over a data folder: (spark, data_dir) -> DataFrame.

Queries about one run use the latest run that landed pages; the jobs take the run as a
parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.keys import article_key, news_id
from tickerpulse.operators import merge, pages
from tickerpulse.operators.ordering import global_rank, without_repeats
from tickerpulse.plans import jobs
from tickerpulse.plans.inputs import Inputs
from tickerpulse.plans.sql_parts import news_id as news_id_sql
from tickerpulse.plans.sql_parts import parsed_ts as parsed_ts_sql
from tickerpulse.session import run_dir
from tickerpulse.sources.tables import table_path


def latest_landed_run(t: Inputs) -> int:
    return t.pages.agg(F.max("batch_id")).first()[0]


def ingest_article_pages(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Article rows of every good landed page; error pages are written to a rejects table."""
    t = Inputs(spark, data_dir)
    rows, rejects = pages.ingest_article_pages(t.pages)
    rejects.write.mode("errorifexists").parquet(rejects_dir or run_dir(spark, "rejects"))
    return rows


def flatten_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    rows, _ = pages.ingest_article_pages(t.pages)
    return merge.flatten_articles(rows)


def cut_rate_limited_run(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return pages.cut_rate_limited_run(t.pages, t.watchlist)


def late_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = pages.ingest_article_pages(Inputs(spark, data_dir).pages)
    return pages.late_articles(rows)


def saturated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return pages.saturated_pages(t.pages, t.watchlist, t.fetch_runs)


def fetch_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.fetch_error_summary(Inputs(spark, data_dir).pages)


def request_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.request_quota_usage(Inputs(spark, data_dir).pages)


def _flattened_with(spark: SparkSession, data_dir: str, key: str):
    rows, _ = pages.ingest_article_pages(Inputs(spark, data_dir).pages)
    flat = merge.flatten_articles(rows)
    value = news_id("Ticker", "url", "publishedAt") if key == "NewsID" else article_key("Ticker", "title", "publishedAt")
    return flat.select(*merge.POSITION, value.alias(key))


def with_news_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flattened_with(spark, data_dir, "NewsID")


def with_article_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flattened_with(spark, data_dir, "ArticleKey")


def dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per url per run and landed ticker, over the pages every run keeps."""
    t = Inputs(spark, data_dir)
    return merge.dedup_by_url(merge.run_batch(t.pages, t.watchlist))


def union_ticker_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    deduped = merge.dedup_by_url(merge.run_batch(t.pages, t.watchlist))
    numbered = merge.union_ticker_batches(deduped, t.watchlist)
    return numbered.select("batch_id", "seq", "entry", "from_date", "page", "pos", "Ticker", "url")


def _latest_merge(spark: SparkSession, data_dir: str) -> merge.RunMerge:
    t = Inputs(spark, data_dir)
    return merge.RunMerge(t.pages, t.store, t.watchlist, latest_landed_run(t))


def new_articles_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest_merge(spark, data_dir).new_rows.select(*merge.POSITION, "NewsID")


_APPEND_COLUMNS = ["seq", "origin", "Ticker", "url", "NewsID", "ArticleKey"]


def _with_position(rows: DataFrame) -> DataFrame:
    """Number the combined rows 1.. in merge order (stored first, then new rows)."""
    return global_rank(rows, [F.col("_order")], rank_col="seq")


def append_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_position(_latest_merge(spark, data_dir).combined).select(*_APPEND_COLUMNS)


def dedup_by_news_id(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = _with_position(_latest_merge(spark, data_dir).combined)
    return without_repeats(numbered, ["NewsID"], "seq").select(*_APPEND_COLUMNS)


def dedup_by_article_key(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = _with_position(_latest_merge(spark, data_dir).combined)
    return without_repeats(numbered, ["NewsID", "ArticleKey"], "seq").select(*_APPEND_COLUMNS)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest_merge(spark, data_dir).metrics()


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest_merge(spark, data_dir).audit()


def verify_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.verify_store_keys(Inputs(spark, data_dir).store)


def _fresh_store(spark: SparkSession, data_dir: str, root: str | None) -> str:
    """A new store root whose first version is the folder's news_store (not copied)."""
    root = root or run_dir(spark, "store")
    jobs.adopt_store(spark, root, table_path(data_dir, "news_store"))
    return root


def update_news_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the latest landed run into the store and return the committed new version."""
    t = Inputs(spark, data_dir)
    root = _fresh_store(spark, data_dir, root)
    res = jobs.update_news_store(spark, root, t.pages, t.watchlist, t.lexicon, t.modifiers, latest_landed_run(t))
    return res.store


def repair_news_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    root = _fresh_store(spark, data_dir, root)
    return jobs.repair_news_store(spark, root, t.lexicon, t.modifiers)


def replay_news_batch(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Restart drill: a stop after the data write but before the commit, a rerun, then a repeat.

    The stopped attempt's folder is never committed, so the rerun starts from the previous
    version; the repeat finds the run committed and changes nothing.
    """
    from tickerpulse.sources import store as versioned

    t = Inputs(spark, data_dir)
    root = _fresh_store(spark, data_dir, root)
    b = latest_landed_run(t)
    cur = versioned.current_version(spark, root)
    rows, _ = jobs.merged_store(t.pages, versioned.read_version(spark, cur), t.watchlist, t.lexicon, t.modifiers, b)
    rows.write.parquet(f"{root}/data/stopped-{b}")  # written, never committed
    jobs.update_news_store(spark, root, t.pages, t.watchlist, t.lexicon, t.modifiers, b)
    again = jobs.update_news_store(spark, root, t.pages, t.watchlist, t.lexicon, t.modifiers, b)
    return again.store


def apply_landed_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    root = _fresh_store(spark, data_dir, root)
    return jobs.apply_landed_runs(spark, root, t.pages, t.watchlist, t.lexicon, t.modifiers)


def bootstrap_csv_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build a store kept as CSV from nothing out of consecutive runs, and report on it."""
    t = Inputs(spark, data_dir)
    root = root or run_dir(spark, "csv-store")
    runs = spark.read.schema(t.pages.schema).parquet(table_path(data_dir, "run_pages"))
    store = jobs.apply_runs_to_csv_store(spark, root, runs, t.watchlist, t.lexicon, t.modifiers)
    jobs.write_csv_store_report(spark, root, f"{root}/summary")
    return store


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------------

_PAGE_KEY = "batch_id, Ticker, from_date, to_date, page"

# Good pages, one per page key: the latest fetch, ties broken by the row's contents.
_GOOD_PAGES = f"""
good AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_PAGE_KEY} ORDER BY fetched_at DESC, articles) AS _rn
    FROM news_pages WHERE code IS NULL) WHERE _rn = 1)
"""

_WL = """
wl AS (SELECT Ticker, min(ticker_pos) AS wl_pos FROM (SELECT DISTINCT ticker_pos, Ticker FROM watchlist) GROUP BY Ticker)
"""

# Pages left after each run's error rules.
_KEPT_PAGES = f"""
WITH {_GOOD_PAGES}, {_WL},
live AS (SELECT e.* FROM news_pages e WHERE e.code IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM news_pages g WHERE g.code IS NULL AND g.batch_id = e.batch_id AND g.Ticker = e.Ticker
             AND g.from_date = e.from_date AND g.to_date = e.to_date AND g.page = e.page)),
ranked_live AS (SELECT live.*, wl.wl_pos FROM live LEFT JOIN wl USING (Ticker)),
rules AS (SELECT batch_id, bool_or(code <> 'rateLimited') AS void,
                 min(CASE WHEN code = 'rateLimited' THEN (wl_pos IS NULL, coalesce(wl_pos, 0), Ticker) END) AS cut_at
          FROM ranked_live GROUP BY batch_id),
kept AS (SELECT good.* FROM good LEFT JOIN wl USING (Ticker) LEFT JOIN rules USING (batch_id)
         WHERE rules.void IS NULL OR (NOT rules.void AND (rules.cut_at IS NULL
               OR (wl.wl_pos IS NULL, coalesce(wl.wl_pos, 0), good.Ticker) < rules.cut_at)))
"""

CUT_RATE_LIMITED_RUN_SQL = _KEPT_PAGES + f"""
SELECT {_PAGE_KEY}, CAST(coalesce(len(list_filter(articles, lambda a: a IS NOT NULL)), 0) AS INTEGER) AS n_articles FROM kept
"""

_ARTICLES_OF = """
SELECT batch_id, Ticker, from_date, to_date, page, CAST(pos - 1 AS INTEGER) AS pos, a.source.name AS source,
       a.author, a.title, a.description, a.url, a.publishedAt, a.content
FROM (SELECT *, unnest(articles) AS a, generate_subscripts(articles, 1) AS pos FROM {src}) WHERE a IS NOT NULL
"""

INGEST_ARTICLE_PAGES_SQL = f"WITH {_GOOD_PAGES} " + _ARTICLES_OF.format(src="good")

FLATTEN_ARTICLES_SQL = f"""
WITH {_GOOD_PAGES}, r AS ({_ARTICLES_OF.format(src="good")})
SELECT batch_id, Ticker AS entry, from_date, to_date, page, pos, upper(Ticker) AS Ticker, source, author, title,
       description, url, publishedAt, content AS content_snippet FROM r
"""

WITH_NEWS_ID_SQL = f"""
WITH f AS ({FLATTEN_ARTICLES_SQL})
SELECT batch_id, entry, from_date, to_date, page, pos, {news_id_sql('Ticker', 'url', 'publishedAt')} AS NewsID FROM f
"""

DEDUP_BY_URL_SQL = _KEPT_PAGES + f""",
r AS ({_ARTICLES_OF.format(src="kept")}),
f AS (SELECT batch_id, Ticker AS entry, from_date, to_date, page, pos, upper(Ticker) AS Ticker, source, author,
             title, description, url, publishedAt, content AS content_snippet FROM r)
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, entry, url ORDER BY from_date, page, pos) AS _rn FROM f)
WHERE _rn = 1
"""

UNION_TICKER_BATCHES_SQL = f"""
WITH d AS ({DEDUP_BY_URL_SQL}), {_WL}
SELECT batch_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY wl.wl_pos IS NULL, coalesce(wl.wl_pos, 0), d.entry,
                          from_date, page, pos) AS seq,
       entry, from_date, page, pos, d.Ticker, url
FROM d LEFT JOIN wl ON wl.Ticker = d.entry
"""

LATE_ARTICLES_SQL = f"""
WITH {_GOOD_PAGES}, r AS ({_ARTICLES_OF.format(src="good")}),
t AS (SELECT *, {parsed_ts_sql('publishedAt')} AS published_ts FROM r)
SELECT {_PAGE_KEY}, pos, url, published_ts,
       CAST(CASE WHEN CAST(published_ts AS DATE) < from_date THEN date_diff('day', CAST(published_ts AS DATE), from_date)
                 WHEN CAST(published_ts AS DATE) > to_date THEN date_diff('day', CAST(published_ts AS DATE), to_date)
            END AS INTEGER) AS lag_days
FROM t WHERE published_ts IS NULL OR CAST(published_ts AS DATE) < from_date OR CAST(published_ts AS DATE) > to_date
"""

FETCH_ERROR_SUMMARY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM news_pages WHERE code IS NOT NULL)
SELECT batch_id, Ticker, code, count(*) AS n_errors,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM news_pages g WHERE g.code IS NULL AND g.batch_id = e.batch_id
         AND g.Ticker = e.Ticker AND g.from_date = e.from_date AND g.to_date = e.to_date AND g.page = e.page))
         AS n_superseded,
       min(http_status) AS http_status, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM e GROUP BY batch_id, Ticker, code
"""

REQUEST_QUOTA_USAGE_SQL = """
WITH t AS (SELECT DISTINCT fetched_at FROM news_pages),
c AS (SELECT t.fetched_at,
        (SELECT count(*) FROM news_pages p WHERE p.fetched_at > t.fetched_at - INTERVAL 24 HOUR
           AND p.fetched_at <= t.fetched_at) AS n_24h,
        (SELECT count(*) FROM news_pages p WHERE p.fetched_at > t.fetched_at - INTERVAL 12 HOUR
           AND p.fetched_at <= t.fetched_at) AS n_12h
      FROM t)
SELECT fetched_at, n_24h, n_12h, n_24h > 100 AS over_24h, n_12h > 50 AS over_12h FROM c
"""

SATURATED_PAGES_SQL = _KEPT_PAGES + """,
k AS (SELECT kept.*, coalesce(len(list_filter(articles, lambda a: a IS NOT NULL)), 0) AS n, r.page_size, r.max_pages
      FROM kept JOIN fetch_runs r USING (batch_id))
SELECT batch_id, Ticker, from_date, to_date, CAST(sum(n) AS BIGINT) AS n_articles FROM k
GROUP BY batch_id, Ticker, from_date, to_date HAVING bool_or(page = max_pages AND n = page_size)
"""

REFERENCE_SQL = {
    "cut_rate_limited_run": CUT_RATE_LIMITED_RUN_SQL,
    "ingest_article_pages": INGEST_ARTICLE_PAGES_SQL,
    "flatten_articles": FLATTEN_ARTICLES_SQL,
    "with_news_id": WITH_NEWS_ID_SQL,
    "dedup_by_url": DEDUP_BY_URL_SQL,
    "union_ticker_batches": UNION_TICKER_BATCHES_SQL,
    "late_articles": LATE_ARTICLES_SQL,
    "fetch_error_summary": FETCH_ERROR_SUMMARY_SQL,
    "request_quota_usage": REQUEST_QUOTA_USAGE_SQL,
    "saturated_pages": SATURATED_PAGES_SQL,
}
