"""Store analytics: daily and rolling sentiment, publishers, authors, syndication, co-mentions,
growth per run, coverage, time quality, histograms, extremes and approximate summaries.

Every operator is a grouped aggregate (partial aggregation before the shuffle) or a per-group
top-k (Spark inserts a per-group limit before the shuffle), so hot tickers or publishers shrink
on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numeric import EXACT, clean_score, exact_mean, is_scored
from tickerpulse.functions.text import non_blank_or_null, strip
from tickerpulse.functions.frequent import MG_SCHEMA, misra_gries
from tickerpulse.functions.times import days_before, parse_published_at, zone_kind
from tickerpulse.operators.ordering import top_n_per_group
from tickerpulse.operators.report import LABELS, reference_date


def daily_ticker_sentiment(store: DataFrame) -> DataFrame:
    rows = store.select(
        "Ticker",
        F.to_date(parse_published_at("publishedAt")).alias("day"),
        clean_score("sentiment_score").alias("score"),
        "sentiment_label",
    ).filter(F.col("Ticker").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("Ticker", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("score").alias("n_scored"),
        exact_mean("score").cast("double").alias("avg_sentiment"),
        *[F.count_if(F.col("sentiment_label") == lab).alias(lab) for lab in LABELS],
    )


def rolling_sentiment_7d(store: DataFrame) -> DataFrame:
    """Seven-day rolling count and mean per ticker for every calendar day of its coverage.

    Each day's partial sums are sent to the seven days they count for (a fixed fan-out of 7)
    and re-aggregated, so no window runs over a whole ticker.
    """
    daily = (
        store.select(
            "Ticker",
            F.to_date(parse_published_at("publishedAt")).alias("day"),
            clean_score("sentiment_score").cast(EXACT).alias("score"),
        )
        .filter(F.col("Ticker").isNotNull() & F.col("day").isNotNull())
        .groupBy("Ticker", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.count("score").alias("k"))
    )
    spans = daily.groupBy("Ticker").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    calendar = spans.select("Ticker", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    spread = daily.select(
        "Ticker", F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"), "n", "s", "k"
    )
    sums = spread.groupBy("Ticker", "day").agg(
        F.sum("n").alias("n_7d"), F.sum("s").alias("s_7d"), F.sum("k").alias("k_7d")
    )
    joined = calendar.join(sums, ["Ticker", "day"], "left")
    return joined.select(
        "Ticker",
        "day",
        F.coalesce(F.col("n_7d"), F.lit(0)).cast("long").alias("n_7d"),
        F.when(F.col("k_7d") > 0, (F.col("s_7d") / F.col("k_7d")).cast("double")).alias("avg_7d"),
    )


def source_breakdown(store: DataFrame) -> DataFrame:
    rows = store.filter(F.col("Ticker").isNotNull()).select(
        "Ticker", "source", clean_score("sentiment_score").alias("score")
    )
    per_source = rows.groupBy("Ticker", "source").agg(
        F.count(F.lit(1)).alias("n"), exact_mean("score").cast("double").alias("avg_sentiment")
    )
    totals = rows.groupBy("Ticker").agg(F.count(F.lit(1)).alias("_total"))
    return per_source.join(totals, "Ticker").select(
        "Ticker", "source", "n", (F.col("n") / F.col("_total")).alias("share"), "avg_sentiment"
    )


def top_sources_per_ticker(store: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_n_per_group(
        source_breakdown(store).filter(F.col("source").isNotNull()),
        ["Ticker"],
        [F.col("n").desc(), F.col("source").asc()],
        n,
    )
    return ranked.select("Ticker", F.col("rank").cast("int"), "source", "n", "share")


def top_authors(store: DataFrame, n: int = 5) -> DataFrame:
    rows = store.filter(F.col("Ticker").isNotNull()).select(
        "Ticker", non_blank_or_null("author").alias("author"), clean_score("sentiment_score").alias("score")
    )
    per_author = (
        rows.filter(F.col("author").isNotNull())
        .groupBy("Ticker", "author")
        .agg(F.count(F.lit(1)).alias("n"), exact_mean("score").cast("double").alias("avg_sentiment"))
    )
    ranked = top_n_per_group(per_author, ["Ticker"], [F.col("n").desc(), F.col("author").asc()], n)
    return ranked.select("Ticker", F.col("rank").cast("int"), "author", "n", "avg_sentiment")


def syndicated_stories(store: DataFrame) -> DataFrame:
    """Stories (ArticleKey) held under at least two distinct stripped URLs."""
    rows = (
        store.filter(F.col("ArticleKey").isNotNull())
        .select("arrival_seq", "ArticleKey", "Ticker", "source", strip("url").alias("_url"))
        .dropDuplicates(["arrival_seq"])
    )
    agg = rows.groupBy("ArticleKey").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_url").alias("n_urls"),
        F.count_distinct("source").alias("n_sources"),
        F.min(F.struct("arrival_seq", "Ticker")).alias("_first"),
    )
    return agg.filter(F.col("n_urls") >= 2).select(
        "ArticleKey",
        F.col("_first.Ticker").alias("Ticker"),
        "n_rows",
        "n_urls",
        "n_sources",
        F.col("_first.arrival_seq").alias("first_arrival_seq"),
    )


def ticker_comentions(store: DataFrame) -> DataFrame:
    """Per pair of tickers, the distinct articles (stripped url and time) that both hold.

    The self-join is on the article, after reducing to distinct (article, Ticker); the pairs
    per article are bounded by the number of watched tickers that one article names.
    """
    pairs = (
        store.filter(F.col("url").isNotNull() & F.col("Ticker").isNotNull())
        .select(
            F.sha2(F.concat_ws("\u0000", strip("url"), F.coalesce(strip("publishedAt"), F.lit("\u0001"))), 256).alias(
                "_article"
            ),
            "Ticker",
        )
        .distinct()
    )
    a = pairs.select("_article", F.col("Ticker").alias("ticker_a"))
    b = pairs.select("_article", F.col("Ticker").alias("ticker_b"))
    return (
        a.join(b, "_article")
        .filter(F.col("ticker_a") < F.col("ticker_b"))
        .groupBy("ticker_a", "ticker_b")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )


def store_growth_by_batch(store: DataFrame) -> DataFrame:
    per_batch = store.groupBy("batch_id", "Ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_scored("sentiment_score")).alias("n_scored"),
        F.min("arrival_seq").alias("first_arrival_seq"),
        F.max("arrival_seq").alias("last_arrival_seq"),
    )
    # One row per (run, ticker): the running total is a window over a ticker's runs, not its rows.
    running = Window.partitionBy("Ticker").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.withColumn("cum_rows", F.sum("n_rows").over(running))


def watchlist_coverage(watchlist: DataFrame, companies: DataFrame, store: DataFrame) -> DataFrame:
    symbols = watchlist.select("ticker_pos", "Ticker", F.upper("Ticker").alias("symbol"))
    has_company = companies.select(F.col("Ticker").alias("symbol")).distinct().withColumn("has_company", F.lit(True))
    news = store.groupBy(F.col("Ticker").alias("symbol")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(parse_published_at("publishedAt")).alias("latest_ts")
    )
    return (
        symbols.join(has_company, "symbol", "left")
        .join(news, "symbol", "left")
        .select(
            "ticker_pos",
            "Ticker",
            "symbol",
            F.coalesce("has_company", F.lit(False)).alias("has_company"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            "latest_ts",
        )
    )


def published_at_quality(store: DataFrame) -> DataFrame:
    raw = F.col("publishedAt")
    status = (
        F.when(raw.isNull(), "null")
        .when(strip(raw) == "", "blank")
        .otherwise(F.coalesce(zone_kind(raw), F.lit("unparsed")))
    )
    return store.groupBy("Ticker", status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def sentiment_histogram(store: DataFrame) -> DataFrame:
    rows = (
        store.filter(F.col("Ticker").isNotNull() & is_scored("sentiment_score"))
        .select("arrival_seq", "Ticker", "sentiment_score")
        .dropDuplicates(["arrival_seq"])
    )
    score4 = F.round(F.col("sentiment_score").cast("decimal(20,10)"), 4)
    raw_bin = F.floor((score4 + F.lit(1)) * F.lit(10)).cast("int")
    bin_ = F.least(raw_bin, F.lit(19))
    return (
        rows.groupBy("Ticker", bin_.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("Ticker", "bin", (F.lit(-1.0) + F.col("bin") / F.lit(10.0)).alias("lower"), "n")
    )


def extreme_articles(store: DataFrame, n: int = 5, days: int = 7) -> DataFrame:
    """Each ticker's n most positive and n most negative scored articles of the last `days`."""
    ref = reference_date(store)
    rows = (
        store.filter(F.col("Ticker").isNotNull() & is_scored("sentiment_score"))
        .select("arrival_seq", "Ticker", "title", "sentiment_score", parse_published_at("publishedAt").alias("published_ts"))
        .dropDuplicates(["arrival_seq"])
        .crossJoin(F.broadcast(ref))
        .filter(F.col("published_ts") >= days_before(F.col("ref_ts"), days))
    )
    pos = top_n_per_group(rows, ["Ticker"], [F.col("sentiment_score").desc(), F.col("arrival_seq")], n)
    neg = top_n_per_group(rows, ["Ticker"], [F.col("sentiment_score").asc(), F.col("arrival_seq")], n)
    cols = ["Ticker", "side", F.col("rank").cast("int").alias("rank"), "arrival_seq", "published_ts", "title", "sentiment_score"]
    return pos.withColumn("side", F.lit("positive")).select(*cols).unionByName(
        neg.withColumn("side", F.lit("negative")).select(*cols)
    )


def approx_story_counts(store: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct stories per ticker from an HLL sketch (about 0.8% error; exact for small sets)."""
    stories = F.hll_sketch_estimate(F.hll_sketch_agg("ArticleKey", lg_k))
    return (
        store.filter(F.col("Ticker").isNotNull())
        .groupBy("Ticker")
        .agg(F.coalesce(stories, F.lit(0)).cast("double").alias("est_stories"))
    )


def approx_sentiment_quantiles(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p10/p50/p90 per ticker with rank error at most 1/accuracy of the ticker's scores."""
    rows = store.filter(F.col("Ticker").isNotNull() & is_scored("sentiment_score"))
    q = F.percentile_approx("sentiment_score", [0.1, 0.5, 0.9], accuracy)
    return (
        rows.groupBy("Ticker")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("Ticker", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_top_sources(corpus: DataFrame, share: float = 0.01) -> DataFrame:
    """Publishers carrying at least `share` of the corpus, in one bounded-memory pass.

    Each partition keeps at most MG_COUNTERS counters; summing the partition summaries
    undercounts any publisher by at most N / (MG_COUNTERS + 1) = 0.0025 N and never overcounts,
    so keeping estimates >= share / 2 * N returns every publisher at >= share and none below
    share / 2.
    """
    names = corpus.select(F.col("source.name").alias("source"))
    summaries = names.mapInPandas(misra_gries, MG_SCHEMA)
    merged = summaries.groupBy("is_total", "source").agg(F.sum("count").alias("est_count"))
    total = merged.filter("is_total").select(F.col("est_count").alias("_n"))
    return (
        merged.filter(~F.col("is_total"))
        .crossJoin(F.broadcast(total))
        .filter(F.col("est_count") >= F.col("_n") * F.lit(share / 2))
        .select("source", F.col("est_count").cast("long").alias("est_count"))
    )
