"""Queries over the stored news that look for near copies, rising words and busy days, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators import digest, similar_stories, trends
from tickerpulse.plans.inputs import Inputs
from tickerpulse.plans.sql_parts import parsed_ts


def near_duplicate_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_stories.near_duplicate_stories(Inputs(spark, data_dir).store)


def ticker_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trending_words(Inputs(spark, data_dir).store)


def ticker_news_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.volume_anomalies(Inputs(spark, data_dir).store)


def weekly_news_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return digest.weekly_news_digest(Inputs(spark, data_dir).store)


_ROWS = f"""
s AS (SELECT DISTINCT ON (arrival_seq) arrival_seq, Ticker, {parsed_ts('publishedAt')} AS ts,
             list_distinct(list_transform(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(description, ''), '[\\p{{L}}\\p{{Nd}}]+'),
                                          lambda w: lower(w))) AS words FROM news_store)
"""

NEAR_DUPLICATE_STORIES_SQL = f"""
WITH {_ROWS},
w AS (SELECT arrival_seq, Ticker, len(words) AS n, unnest(words) AS word FROM s WHERE Ticker IS NOT NULL),
p AS (SELECT a.Ticker, a.arrival_seq AS x, b.arrival_seq AS y, count(*) AS k, any_value(a.n + b.n) AS m
      FROM w a JOIN w b ON a.Ticker = b.Ticker AND a.word = b.word AND a.arrival_seq < b.arrival_seq GROUP BY ALL)
SELECT Ticker, x AS arrival_seq_a, y AS arrival_seq_b, k / (m - k) AS similarity FROM p WHERE 5 * k >= 4 * (m - k)
"""

TICKER_TRENDING_WORDS_SQL = f"""
WITH {_ROWS},
ref AS (SELECT max(ts) AS r FROM s),
d AS (SELECT Ticker, ts >= r - INTERVAL 7 DAY AS new, words FROM s, ref WHERE Ticker IS NOT NULL AND ts >= r - INTERVAL 37 DAY),
t AS (SELECT Ticker, count(*) FILTER (new) AS nr, count(*) FILTER (NOT new) AS ne FROM d GROUP BY Ticker),
w AS (SELECT Ticker, word, count(*) FILTER (new) AS a, count(*) FILTER (NOT new) AS b
      FROM (SELECT Ticker, new, unnest(words) AS word FROM d) GROUP BY Ticker, word),
k AS (SELECT *, a * greatest(ne, 1) - b * nr AS rise FROM w JOIN t USING (Ticker)),
o AS (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY rise DESC, word) AS rank FROM k WHERE rise > 0)
SELECT Ticker, CAST(rank AS INTEGER) AS rank, word, a AS n_recent, b AS n_earlier,
       a / nr - CASE WHEN ne > 0 THEN b / ne ELSE 0 END AS lift FROM o WHERE rank <= 10
"""

TICKER_NEWS_VOLUME_ANOMALIES_SQL = f"""
WITH {_ROWS},
c AS (SELECT Ticker, CAST(ts AS DATE) AS day, count(*) AS n FROM s WHERE Ticker IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
f AS (SELECT Ticker, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM c GROUP BY Ticker),
z AS (SELECT f.Ticker, f.day, coalesce(c.n, 0) AS n FROM f LEFT JOIN c ON c.Ticker = f.Ticker AND c.day = f.day),
l AS (SELECT *, sum(n) OVER b AS s, sum(n * n) OVER b AS q, count(*) OVER b AS k FROM z
      WINDOW b AS (PARTITION BY Ticker ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT Ticker, day, n, s / 30 AS mean_30d, sqrt(30 * q - s * s) / 30 AS sd_30d FROM l
WHERE k = 30 AND n >= 3 AND 30 * n > s AND (30 * n - s) * (30 * n - s) > 9 * (30 * q - s * s)
"""

WEEKLY_NEWS_DIGEST_SQL = f"""
WITH RECURSIVE {_ROWS},
d AS (SELECT s.*, n.title, n.source, n.sentiment_score AS score FROM s
      JOIN (SELECT DISTINCT ON (arrival_seq) * FROM news_store) n USING (arrival_seq)
      WHERE s.Ticker IS NOT NULL AND ts >= (SELECT max(ts) FROM s) - INTERVAL 7 DAY),
w AS (SELECT arrival_seq, Ticker, len(words) AS n, unnest(words) AS word FROM d),
l AS (SELECT a.arrival_seq AS x, b.arrival_seq AS y FROM w a JOIN w b ON a.Ticker = b.Ticker AND a.word = b.word
      GROUP BY ALL HAVING 5 * count(*) >= 4 * (any_value(a.n + b.n) - count(*))),
c AS (SELECT arrival_seq AS x, arrival_seq AS y FROM d UNION SELECT c.x, l.y FROM c JOIN l ON c.y = l.x),
g AS (SELECT x AS arrival_seq, min(y) AS story FROM c GROUP BY x),
t AS (SELECT Ticker, arg_min(arrival_seq, (ts, arrival_seq)) AS lead_seq, count(DISTINCT source) AS n_sources, count(*) AS n_rows,
             min(ts) AS first_ts, max(ts) AS last_ts, avg(score) FILTER (NOT isnan(score)) AS avg_sentiment
      FROM d JOIN g USING (arrival_seq) GROUP BY Ticker, story),
r AS (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY n_sources DESC, n_rows DESC, last_ts DESC, lead_seq) AS rank FROM t)
SELECT r.Ticker, CAST(rank AS INTEGER) AS rank, lead_seq, title, n_sources, n_rows, first_ts, last_ts, avg_sentiment
FROM r JOIN d ON d.arrival_seq = lead_seq WHERE rank <= 5
"""

REFERENCE_SQL = {
    "weekly_news_digest": WEEKLY_NEWS_DIGEST_SQL,
    "near_duplicate_stories": NEAR_DUPLICATE_STORIES_SQL,
    "ticker_trending_words": TICKER_TRENDING_WORDS_SQL,
    "ticker_news_volume_anomalies": TICKER_NEWS_VOLUME_ANOMALIES_SQL,
}
