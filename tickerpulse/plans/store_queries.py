"""Report, sentiment and store-analytics queries over a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerpulse.operators import analytics, clusters, report, sentiment, sentiment_labels
from tickerpulse.plans import jobs
from tickerpulse.plans.inputs import Inputs
from tickerpulse.plans.sql_parts import clean_score as _clean
from tickerpulse.plans.sql_parts import parsed_ts as _ts
from tickerpulse.plans.sql_parts import round3_mean as _round3
from tickerpulse.plans.sql_parts import strip as _strip
from tickerpulse.session import run_dir
from tickerpulse.sources import store as versioned


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).store


# --- report -----------------------------------------------------------------------------------


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.parsed_times(_store(spark, data_dir))


def ticker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.ticker_totals(_store(spark, data_dir))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.reference_date(_store(spark, data_dir))


def trailing_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.trailing_window_stats(_store(spark, data_dir))


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.ticker_summary(_store(spark, data_dir))


def sorted_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.sorted_news(_store(spark, data_dir))


def news_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.news_listing(_store(spark, data_dir))


def sentiment_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.sentiment_momentum(report.ticker_summary(_store(spark, data_dir)))


def ticker_sentiment_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.ticker_sentiment_rank(report.ticker_summary(_store(spark, data_dir)))


SUMMARY_SCHEMA = (
    "Ticker string, article_count_1d bigint, article_count_7d bigint, article_count_30d bigint, "
    "article_count_total bigint, avg_sentiment_1d double, avg_sentiment_7d double, avg_sentiment_30d double, "
    "avg_sentiment_total double, positive_total bigint, neutral_total bigint, negative_total bigint"
)


def write_report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "report")
    if not jobs.write_report_tables(_store(spark, data_dir), out):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.parquet(f"{out}/summary")


def build_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "report")
    if not jobs.build_report(_store(spark, data_dir), out):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.parquet(f"{out}/summary")


SLICE_SCHEMA = T.StructType(
    [
        T.StructField("slice_rank", T.LongType()),
        T.StructField("NewsID", T.StringType()),
        T.StructField("publishedAt", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("highlight", T.StringType()),
        T.StructField("Ticker", T.StringType()),
    ]
)


def read_ticker_slices(spark: SparkSession, out_dir: str) -> DataFrame:
    """All slices; the Ticker folder value is read as text (so '0917' stays '0917')."""
    return spark.read.schema(SLICE_SCHEMA).parquet(out_dir)


def write_ticker_partitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "slices")
    jobs.write_ticker_partitions(_store(spark, data_dir), out)
    return read_ticker_slices(spark, out).select("Ticker", *jobs.SLICE_COLUMNS)


def write_news_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Save the folder's store as a new version of a fresh store root and read it back."""
    root = root or run_dir(spark, "store")
    record = versioned.write_store(_store(spark, data_dir), root)
    return versioned.read_version(spark, record)


def export_news_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "csv")
    versioned.export_news_csv(_store(spark, data_dir), out)
    rows, _ = versioned.read_news_csv(spark, out)
    return rows


def read_news_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of the folder's store through the CSV interchange format."""
    return export_news_csv(spark, data_dir, out_dir)


# --- sentiment --------------------------------------------------------------------------------


def sentiment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_text_rows(_store(spark, data_dir))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sentiment.score_sentiment(t.store, t.lexicon, t.modifiers)


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_labels.label_sentiment(_store(spark, data_dir))


def backfill_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sentiment.backfill_sentiment(t.store, t.lexicon, t.modifiers)


def sentiment_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_labels.sentiment_highlight(_store(spark, data_dir))


def label_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_labels.label_consistency_audit(_store(spark, data_dir))


def lexicon_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sentiment.lexicon_hit_counts(t.store, t.lexicon, t.modifiers)


# --- analytics --------------------------------------------------------------------------------


def daily_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_ticker_sentiment(_store(spark, data_dir))


def rolling_sentiment_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_sentiment_7d(_store(spark, data_dir))


def source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.source_breakdown(_store(spark, data_dir))


def top_sources_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_sources_per_ticker(_store(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_authors(_store(spark, data_dir))


def syndicated_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.syndicated_stories(_store(spark, data_dir))


def ticker_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ticker_comentions(_store(spark, data_dir))


def store_growth_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.store_growth_by_batch(_store(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return analytics.watchlist_coverage(t.watchlist, t.companies, t.store)


def published_at_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.published_at_quality(_store(spark, data_dir))


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sentiment_histogram(_store(spark, data_dir))


def extreme_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.extreme_articles(_store(spark, data_dir))


def approx_story_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_story_counts(_store(spark, data_dir))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_sentiment_quantiles(_store(spark, data_dir))


def approx_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_top_sources(Inputs(spark, data_dir).corpus)


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.story_clusters(_store(spark, data_dir))


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------------

PARSE_PUBLISHED_AT_SQL = f"""
SELECT DISTINCT arrival_seq, publishedAt, {_ts('publishedAt')} AS published_ts FROM news_store
"""

TICKER_TOTALS_SQL = f"""
SELECT Ticker, count(*) AS article_count_total, avg({_clean('sentiment_score')}) AS avg_sentiment_total,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_total,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_total,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_total
FROM news_store WHERE Ticker IS NOT NULL GROUP BY Ticker
"""

REFERENCE_DATE_SQL = f"SELECT max({_ts('publishedAt')}) AS ref_ts FROM news_store"

_WINDOWED = f"""
WITH s AS (SELECT Ticker, {_clean('sentiment_score')} AS score, {_ts('publishedAt')} AS ts FROM news_store),
ref AS (SELECT max(ts) AS ref_ts FROM s),
w AS (SELECT s.Ticker, d.days, s.score FROM s, ref, (VALUES (1), (7), (30)) d(days)
      WHERE s.Ticker IS NOT NULL AND s.ts >= ref.ref_ts - to_days(d.days))
"""

TRAILING_WINDOW_STATS_SQL = _WINDOWED + f"""
SELECT Ticker, CAST(days AS INTEGER) AS days, count(*) AS article_count, {_round3('score')} AS avg_sentiment
FROM w GROUP BY Ticker, days
"""

TICKER_SUMMARY_SQL = _WINDOWED + f""",
t AS (SELECT Ticker, count(*) AS n, {_round3(_clean('sentiment_score'))} AS m,
        count(*) FILTER (WHERE sentiment_label = 'positive') AS pos,
        count(*) FILTER (WHERE sentiment_label = 'neutral') AS neu,
        count(*) FILTER (WHERE sentiment_label = 'negative') AS neg
      FROM news_store WHERE Ticker IS NOT NULL GROUP BY Ticker),
ws AS (SELECT Ticker, days, count(*) AS n, {_round3('score')} AS m FROM w GROUP BY Ticker, days)
SELECT t.Ticker, w1.n AS article_count_1d, w7.n AS article_count_7d, w30.n AS article_count_30d,
       t.n AS article_count_total, w1.m AS avg_sentiment_1d, w7.m AS avg_sentiment_7d,
       w30.m AS avg_sentiment_30d, t.m AS avg_sentiment_total,
       t.pos AS positive_total, t.neu AS neutral_total, t.neg AS negative_total
FROM t
LEFT JOIN ws w1 ON w1.Ticker = t.Ticker AND w1.days = 1
LEFT JOIN ws w7 ON w7.Ticker = t.Ticker AND w7.days = 7
LEFT JOIN ws w30 ON w30.Ticker = t.Ticker AND w30.days = 30
"""

SORTED_NEWS_SQL = f"""
SELECT row_number() OVER (ORDER BY Ticker ASC NULLS LAST, ts DESC NULLS LAST, arrival_seq) AS rank,
       arrival_seq, Ticker, ts AS published_ts
FROM (SELECT arrival_seq, Ticker, {_ts('publishedAt')} AS ts FROM news_store)
"""

DAILY_TICKER_SENTIMENT_SQL = f"""
WITH s AS (SELECT Ticker, CAST({_ts('publishedAt')} AS DATE) AS day, {_clean('sentiment_score')} AS score,
                  sentiment_label FROM news_store)
SELECT Ticker, day, count(*) AS n, count(score) AS n_scored, avg(score) AS avg_sentiment,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative
FROM s WHERE Ticker IS NOT NULL AND day IS NOT NULL GROUP BY Ticker, day
"""

SOURCE_BREAKDOWN_SQL = f"""
SELECT Ticker, source, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY Ticker) AS share,
       avg({_clean('sentiment_score')}) AS avg_sentiment
FROM news_store WHERE Ticker IS NOT NULL GROUP BY Ticker, source
"""

TOP_SOURCES_PER_TICKER_SQL = f"""
WITH b AS ({SOURCE_BREAKDOWN_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY n DESC, source) AS rank FROM b WHERE source IS NOT NULL)
SELECT Ticker, CAST(rank AS INTEGER) AS rank, source, n, share FROM r WHERE rank <= 5
"""

TOP_AUTHORS_SQL = f"""
WITH a AS (SELECT Ticker, nullif({_strip('author')}, '') AS author, {_clean('sentiment_score')} AS score
           FROM news_store WHERE Ticker IS NOT NULL),
g AS (SELECT Ticker, author, count(*) AS n, avg(score) AS avg_sentiment FROM a WHERE author IS NOT NULL
      GROUP BY Ticker, author),
r AS (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY n DESC, author) AS rank FROM g)
SELECT Ticker, CAST(rank AS INTEGER) AS rank, author, n, avg_sentiment FROM r WHERE rank <= 5
"""

SYNDICATED_STORIES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (arrival_seq) arrival_seq, ArticleKey, Ticker, source, url FROM news_store
           WHERE ArticleKey IS NOT NULL ORDER BY arrival_seq)
SELECT ArticleKey, arg_min(Ticker, arrival_seq) AS Ticker, count(*) AS n_rows,
       count(DISTINCT {_strip('url')}) AS n_urls, count(DISTINCT source) AS n_sources,
       min(arrival_seq) AS first_arrival_seq
FROM d GROUP BY ArticleKey HAVING count(DISTINCT {_strip('url')}) >= 2
"""

TICKER_COMENTIONS_SQL = f"""
WITH a AS (SELECT DISTINCT {_strip('url')} AS u, {_strip('publishedAt')} AS p, Ticker FROM news_store
           WHERE url IS NOT NULL AND Ticker IS NOT NULL)
SELECT x.Ticker AS ticker_a, y.Ticker AS ticker_b, count(*) AS n_articles
FROM a x JOIN a y ON x.u = y.u AND x.p IS NOT DISTINCT FROM y.p AND x.Ticker < y.Ticker
GROUP BY x.Ticker, y.Ticker
"""

STORE_GROWTH_BY_BATCH_SQL = f"""
WITH g AS (SELECT batch_id, Ticker, count(*) AS n_rows, count({_clean('sentiment_score')}) AS n_scored,
                  min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq
           FROM news_store GROUP BY batch_id, Ticker)
SELECT *, sum(n_rows) OVER (PARTITION BY Ticker ORDER BY batch_id) AS cum_rows FROM g
"""

WATCHLIST_COVERAGE_SQL = f"""
WITH w AS (SELECT DISTINCT ticker_pos, Ticker FROM watchlist),
n AS (SELECT Ticker AS symbol, count(*) AS n_rows, max({_ts('publishedAt')}) AS latest_ts FROM news_store
      GROUP BY Ticker)
SELECT w.ticker_pos, w.Ticker, upper(w.Ticker) AS symbol,
       EXISTS (SELECT 1 FROM companies c WHERE c.Ticker = upper(w.Ticker)) AS has_company,
       coalesce(n.n_rows, 0) AS n_rows, n.latest_ts
FROM w LEFT JOIN n ON n.symbol = upper(w.Ticker)
"""

PUBLISHED_AT_QUALITY_SQL = f"""
WITH s AS (SELECT Ticker, publishedAt AS raw, {_strip('publishedAt')} AS t, {_ts('publishedAt')} AS ts FROM news_store)
SELECT Ticker, CASE WHEN raw IS NULL THEN 'null' WHEN t = '' THEN 'blank' WHEN ts IS NULL THEN 'unparsed'
                    WHEN t LIKE '%Z' THEN 'utc'
                    WHEN regexp_matches(t, '[+-][0-9][0-9]:[0-9][0-9]$') AND length(t) > 10 THEN 'offset'
                    ELSE 'no_zone' END AS status, count(*) AS n
FROM s GROUP BY ALL
"""

SENTIMENT_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT ON (arrival_seq) arrival_seq, Ticker, sentiment_score FROM news_store
           WHERE Ticker IS NOT NULL AND sentiment_score IS NOT NULL AND NOT isnan(sentiment_score)),
b AS (SELECT Ticker, CAST(least(floor((CAST(round(sentiment_score, 4) AS DECIMAL(10,4)) + 1) * 10), 19) AS INTEGER) AS bin
      FROM d)
SELECT Ticker, bin, -1 + bin / 10.0 AS lower, count(*) AS n FROM b GROUP BY Ticker, bin
"""

EXTREME_ARTICLES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (arrival_seq) arrival_seq, Ticker, title, sentiment_score,
                  {_ts('publishedAt')} AS published_ts FROM news_store
           WHERE Ticker IS NOT NULL AND sentiment_score IS NOT NULL AND NOT isnan(sentiment_score)),
ref AS (SELECT max({_ts('publishedAt')}) AS ref_ts FROM news_store),
r AS (SELECT d.*, row_number() OVER (PARTITION BY Ticker ORDER BY sentiment_score DESC, arrival_seq) AS rp,
             row_number() OVER (PARTITION BY Ticker ORDER BY sentiment_score ASC, arrival_seq) AS rn
      FROM d, ref WHERE published_ts >= ref.ref_ts - INTERVAL 7 DAY)
SELECT Ticker, 'positive' AS side, CAST(rp AS INTEGER) AS rank, arrival_seq, published_ts, title, sentiment_score
FROM r WHERE rp <= 5
UNION ALL
SELECT Ticker, 'negative', CAST(rn AS INTEGER), arrival_seq, published_ts, title, sentiment_score FROM r WHERE rn <= 5
"""

LABEL_SENTIMENT_SQL = f"""
SELECT DISTINCT arrival_seq, {_clean('sentiment_score')} AS sentiment_score,
  CASE WHEN {_clean('sentiment_score')} >= 0.05 THEN 'positive' WHEN {_clean('sentiment_score')} <= -0.05 THEN 'negative'
       WHEN {_clean('sentiment_score')} IS NOT NULL THEN 'neutral' END AS label
FROM news_store
"""

SENTIMENT_HIGHLIGHT_SQL = f"""
SELECT DISTINCT arrival_seq, {_clean('sentiment_score')} AS sentiment_score,
  CASE WHEN {_clean('sentiment_score')} > 0.05 THEN 'green' WHEN {_clean('sentiment_score')} < -0.05 THEN 'red' END
    AS highlight
FROM news_store
"""

LABEL_CONSISTENCY_AUDIT_SQL = f"""
WITH l AS (SELECT DISTINCT arrival_seq, Ticker, {_clean('sentiment_score')} AS s, sentiment_label,
  CASE WHEN {_clean('sentiment_score')} >= 0.05 THEN 'positive' WHEN {_clean('sentiment_score')} <= -0.05 THEN 'negative'
       WHEN {_clean('sentiment_score')} IS NOT NULL THEN 'neutral' END AS expected FROM news_store)
SELECT arrival_seq, Ticker, s AS sentiment_score, sentiment_label, expected,
       CASE WHEN sentiment_label IS NOT NULL AND expected IS NOT NULL THEN 'stale'
            WHEN expected IS NOT NULL THEN 'label_missing' ELSE 'score_missing' END AS issue
FROM l WHERE sentiment_label IS DISTINCT FROM expected
"""

SENTIMENT_TEXT_SQL = f"""
SELECT DISTINCT arrival_seq,
  concat_ws(' ', nullif({_strip('title')}, ''), nullif({_strip('description')}, ''),
            nullif({_strip('content_snippet')}, '')) AS text
FROM news_store
"""

REFERENCE_SQL = {
    "parse_published_at": PARSE_PUBLISHED_AT_SQL,
    "ticker_totals": TICKER_TOTALS_SQL,
    "reference_date": REFERENCE_DATE_SQL,
    "trailing_window_stats": TRAILING_WINDOW_STATS_SQL,
    "ticker_summary": TICKER_SUMMARY_SQL,
    "sorted_news": SORTED_NEWS_SQL,
    "daily_ticker_sentiment": DAILY_TICKER_SENTIMENT_SQL,
    "source_breakdown": SOURCE_BREAKDOWN_SQL,
    "top_sources_per_ticker": TOP_SOURCES_PER_TICKER_SQL,
    "top_authors": TOP_AUTHORS_SQL,
    "syndicated_stories": SYNDICATED_STORIES_SQL,
    "ticker_comentions": TICKER_COMENTIONS_SQL,
    "store_growth_by_batch": STORE_GROWTH_BY_BATCH_SQL,
    "watchlist_coverage": WATCHLIST_COVERAGE_SQL,
    "published_at_quality": PUBLISHED_AT_QUALITY_SQL,
    "sentiment_histogram": SENTIMENT_HISTOGRAM_SQL,
    "extreme_articles": EXTREME_ARTICLES_SQL,
    "label_sentiment": LABEL_SENTIMENT_SQL,
    "sentiment_highlight": SENTIMENT_HIGHLIGHT_SQL,
    "label_consistency_audit": LABEL_CONSISTENCY_AUDIT_SQL,
    "sentiment_text": SENTIMENT_TEXT_SQL,
}
