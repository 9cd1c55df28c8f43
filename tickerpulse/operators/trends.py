"""What is new in a ticker's news: words on the rise and days with unusually many articles.

Both compare whole numbers, so a tie or a value right at the limit never depends on rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.text import distinct_words
from tickerpulse.functions.times import days_before, parse_published_at
from tickerpulse.operators.ordering import top_n_per_group
from tickerpulse.operators.report import reference_date


def _dated(store: DataFrame, *columns: str) -> DataFrame:
    """Rows with a ticker and a usable time, copies once."""
    rows = store.where("Ticker IS NOT NULL").dropDuplicates(["arrival_seq"])
    return rows.select("Ticker", parse_published_at("publishedAt").alias("_ts"), *columns).where("_ts IS NOT NULL")


def _exact(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")


def trending_words(store: DataFrame, recent_days: int = 7, earlier_days: int = 30, top: int = 10) -> DataFrame:
    """(Ticker, rank, word, n_recent, n_earlier, lift): the words whose share of a ticker's articles rose most.

    lift is the share of the articles of the last recent_days that hold the word, less its share of
    those of the earlier_days before (0 if there are none). Time runs back from the latest article
    of the whole store. Equal lifts go by word; words that didn't rise are left out.
    """
    ref = reference_date(store)
    rows = _dated(store, "title", "description").crossJoin(F.broadcast(ref)).where(F.col("_ts") >= days_before(F.col("ref_ts"), recent_days + earlier_days))
    rows = rows.select("Ticker", (F.col("_ts") >= days_before(F.col("ref_ts"), recent_days)).alias("_new"), distinct_words("title", "description").alias("_words"))
    counts = [F.count_if("_new").alias("n_recent"), F.count_if(~F.col("_new")).alias("n_earlier")]
    totals = rows.groupBy("Ticker").agg(*counts).toDF("Ticker", "_recent", "_earlier")
    words = rows.select("Ticker", "_new", F.explode("_words").alias("word")).groupBy("Ticker", "word").agg(*counts)
    # All lifts of a ticker have the same denominator, so their numerators order them.
    rise = _exact("n_recent") * _exact(F.greatest("_earlier", F.lit(1))) - _exact("n_earlier") * _exact("_recent")
    risen = words.join(totals, "Ticker").withColumn("_rise", rise).where("_rise > 0")
    best = top_n_per_group(risen, ["Ticker"], [F.desc("_rise"), F.asc("word")], top)
    earlier = F.when(F.col("_earlier") > 0, F.col("n_earlier") / F.col("_earlier")).otherwise(0.0)
    return best.select("Ticker", "rank", "word", "n_recent", "n_earlier", (F.col("n_recent") / F.col("_recent") - earlier).alias("lift"))


def volume_anomalies(store: DataFrame, days: int = 30, least: int = 3) -> DataFrame:
    """(Ticker, day, n, mean_30d, sd_30d): days with more articles than the mean of the days before plus three standard deviations.

    The mean and the population deviation are those of the 30 calendar days before, days without
    articles included. Days with fewer of them since the ticker's first article are not judged.
    """
    daily = _dated(store).groupBy("Ticker", F.to_date("_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    daily = daily.withColumn("_day", F.unix_date("day"))
    ticker = Window.partitionBy("Ticker")
    before = ticker.orderBy("_day").rangeBetween(-days, -1)
    sums = daily.select(
        "*", F.min("_day").over(ticker).alias("_first"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0)).alias("_q"),
    )
    # n > mean + 3 * sd, times the number of days and squared
    above = days * _exact("n") - _exact("_s")
    spread = days * _exact("_q") - _exact("_s") * _exact("_s")
    found = sums.where((F.col("_day") - days >= F.col("_first")) & (F.col("n") >= least) & (above > 0) & (above * above > 9 * spread))
    return found.select(
        "Ticker", "day", "n", (F.col("_s") / days).alias("mean_30d"), (F.sqrt(spread.cast("double")) / days).alias("sd_30d")
    )
