"""The report summary of every version of a growing store, from one pass over its rows."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numeric import EXACT, clean_score, round_even
from tickerpulse.functions.times import parse_published_at
from tickerpulse.operators.report import LABELS, SUMMARY_COLUMNS, WINDOW_DAYS, with_label_column

DAY = 86_400_000_000
# Microseconds that stand for a row without a usable time, and for a version without any: later, so the row is in no window.
_NO_TIME, _NO_REFERENCE = -(1 << 62), -(1 << 61)


def successive_summaries(rows: DataFrame, versions: list[int]) -> DataFrame:
    """ticker_summary of each version, with its version; rows holds each row of the last with the first version that has it.

    A row enters the totals and windows with its version, and leaves a window at the version whose
    reference time is too late for it. Scores are summed as decimals, so subtracting what left is
    exact, and the work doesn't grow with the number of versions times the size of the store.
    """
    spark = rows.sparkSession
    rows = with_label_column(rows).where("publishedAt IS NOT NULL OR Ticker IS NOT NULL")
    rows = rows.withColumn("_ts", F.unix_micros(parse_published_at("publishedAt").cast("timestamp")))
    newest = {r["version"]: r["ts"] for r in rows.groupBy("version").agg(F.max("_ts").alias("ts")).where("ts IS NOT NULL").collect()}
    references = np.array(list(accumulate((newest.get(v, _NO_REFERENCE) for v in versions), max)), dtype=np.int64)

    @F.pandas_udf("long")
    def versions_until(latest: pd.Series) -> pd.Series:
        """How many versions have a reference time up to the latest one that still counts a row."""
        return pd.Series(np.searchsorted(references, latest.to_numpy(np.int64), side="right"))

    places = F.broadcast(spark.createDataFrame(list(enumerate(versions)), "at long, version long"))

    def change(at: Column | str, days: int, sign: int) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(days).alias("days"), F.lit(sign).alias("sign"))

    ends = {f"_end_{d}": versions_until(F.coalesce("_ts", F.lit(_NO_TIME)) + F.lit(d * DAY)) for d in WINDOW_DAYS}
    windows = [F.when(F.col(f"_end_{d}") > F.col("at"), F.array(change("at", d, 1), change(f"_end_{d}", d, -1))) for d in WINDOW_DAYS]
    score = clean_score("sentiment_score").cast(EXACT).alias("score")
    changes = (
        rows.where("Ticker IS NOT NULL").join(places, "version").select("Ticker", "at", "_ts", score, "sentiment_label").withColumns(ends)
        .select("Ticker", "score", "sentiment_label", F.explode(F.flatten(F.array_compact(F.array(F.array(change("at", 0, 1)), *windows)))).alias("c"))
        .select("Ticker", "score", "sentiment_label", "c.*")
    )
    sums = {
        "n": F.sum("sign"), "scored": F.sum(F.when(F.col("score").isNotNull(), F.col("sign"))),
        "score": F.sum(F.when(F.col("sign") > 0, F.col("score")).otherwise(-F.col("score"))),
        **{lab: F.sum(F.when(F.col("sentiment_label") == lab, F.col("sign"))) for lab in LABELS},
    }
    changed = changes.groupBy("Ticker", "at", "days").agg(*[F.coalesce(c, F.lit(0)).alias(name) for name, c in sums.items()])
    every = changed.select("Ticker").distinct().crossJoin(places).withColumn("days", F.explode(F.array(*[F.lit(d) for d in (0, *WINDOW_DAYS)])))
    so_far = Window.partitionBy("Ticker", "days").orderBy("at")
    running = every.join(changed, ["Ticker", "at", "days"], "left").withColumns({name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in sums})
    mean = F.when(F.col("scored") > 0, (F.col("score").cast("decimal(28,10)") / F.col("scored").cast("decimal(12,0)")).cast("decimal(38,14)"))

    def of(days: int, c: Column | str) -> Column:
        return F.max(F.when(F.col("days") == days, c))

    wide = running.groupBy("version", "Ticker").agg(
        of(0, F.col("n")).alias("article_count_total"), round_even(of(0, mean), 3).alias("avg_sentiment_total"),
        *[F.nullif(of(d, F.col("n")), F.lit(0)).alias(f"article_count_{d}d") for d in WINDOW_DAYS],
        *[round_even(of(d, mean), 3).alias(f"avg_sentiment_{d}d") for d in WINDOW_DAYS],
        *[of(0, F.col(lab)).alias(f"{lab}_total") for lab in LABELS],
    )
    return wide.where("article_count_total > 0").select(*SUMMARY_COLUMNS, "version")
