"""Structured Streaming jobs over a folder where search-service pages land as Parquet files.

Landed pages are first persisted exactly once per micro-batch (the folder of a micro-batch is
overwritten when Spark replays it after a restart, so nothing is counted twice), then the
batch operators run over what has landed. The news store itself is the memory of seen keys:
runs are merged with the versioned-store job, whose version log records every applied run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.times import parse_published_at
from tickerpulse.operators import pages as page_ops
from tickerpulse.operators.growth import successive_summaries
from tickerpulse.plans import jobs
from tickerpulse.sources.tables import PAGE_SCHEMA, read_if_there


ENDED_SCHEMA = "batch_id long, n_pages long"


def land_run(pages: DataFrame, landing_dir: str) -> None:
    """Land pages of one or more runs, then the record that ends each: how many pages it has in all."""
    pages.write.mode("append").parquet(f"{landing_dir}/pages")
    end_run(pages, landing_dir)


def page_counts(pages: DataFrame) -> DataFrame:
    """How many different pages each run has. A page that landed twice is one, a failed and a good response are two."""
    pages = pages.select(*page_ops.PAGE_KEY, "code").distinct()
    return pages.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_pages"))


def end_run(pages: DataFrame, landing_dir: str) -> None:
    counts = page_counts(pages)
    counts.write.mode("append").parquet(f"{landing_dir}/ended")


def page_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages. All that landed since the last start is one micro-batch, unless the files in one are limited."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{landing_dir}/pages")


def _persist_pages(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/pages/epoch={epoch_id}")
        page_ops.error_pages(batch).write.mode("overwrite").parquet(f"{out_dir}/rejects/epoch={epoch_id}")

    return write


def _landed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{out_dir}/pages")


def ingest_pages_stream(spark: SparkSession, landing_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the page stream to the end of what has landed; return (article rows, rejects)."""
    query = (
        page_stream(spark, landing_dir)
        .writeStream.foreachBatch(_persist_pages(out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    landed = _landed(spark, out_dir)
    rows, _ = page_ops.ingest_article_pages(landed)
    rejects = spark.read.parquet(f"{out_dir}/rejects").drop("epoch").distinct()
    return rows, rejects


def complete_runs(spark: SparkSession, landing_dir: str, out_dir: str) -> list[int]:
    """Runs of which every page has been read, in order, up to the first that still lacks some.

    A run is complete when the record that ends it has landed and so many of its pages were read.
    """
    read = page_counts(_landed(spark, out_dir))
    ended = {r["batch_id"]: r["n_pages"] for r in read_if_there(spark, f"{landing_dir}/ended", ENDED_SCHEMA).collect()}
    runs = []
    for row in read.orderBy("batch_id").collect():
        if row["n_pages"] < ended.get(row["batch_id"], float("inf")):
            break
        runs.append(row["batch_id"])
    return runs


# Files of one micro-batch where the watermark matters: it moves on between batches only.
FILES_AT_ONCE = 8


def hourly_mentions_stream(spark: SparkSession, landing_dir: str, out_dir: str, lateness: str = "6 hours") -> DataFrame:
    """Articles per upper-cased ticker and publication hour, from good landed pages.

    The watermark trails the newest fetch time seen by `lateness`; a page fetched before it arrives
    too late and is dropped, however old or new its articles are. So `lateness` must be longer than
    a run takes to fetch its pages, which may land as any number of files in any order. Times after
    the page's fetch are wrong, and left out. Repeated copies of an article within the watermark
    count once. Each micro-batch saves the hours that it changed, so the newest hours are there too.
    """
    stream = page_stream(spark, landing_dir, files_per_trigger=FILES_AT_ONCE).filter(F.col("code").isNull())
    articles = page_ops.article_rows(stream, "fetched_at").withColumns(
        {"published_ts": parse_published_at("publishedAt").cast("timestamp"), "fetched_ts": F.col("fetched_at").cast("timestamp")}
    )
    counted = (
        articles.filter(F.col("published_ts") <= F.col("fetched_ts"))
        .withWatermark("fetched_ts", lateness)
        .dropDuplicatesWithinWatermark(["batch_id", "Ticker", "from_date", "to_date", "page", "pos"])
        .groupBy(F.upper("Ticker").alias("Ticker"), F.window("published_ts", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .select("Ticker", F.col("hour.start").alias("hour_start"), "n_articles")
    )

    def save(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/mentions/epoch={epoch_id}")

    query = (
        counted.writeStream.outputMode("update").foreachBatch(save)
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    # An hour's count only grows, so its largest is its latest.
    return spark.read.parquet(f"{out_dir}/mentions").groupBy("Ticker", "hour_start").agg(F.max("n_articles").alias("n_articles"))


def revisions(landed: DataFrame) -> DataFrame:
    """(url, revision, first_batch_id, last_batch_id, title, description, publishedAt) from one row per url and run.

    A new revision begins at the url's first run and wherever one of the three texts differs from the run before.
    """
    runs = Window.partitionBy("url").orderBy("batch_id")
    texts = F.struct("title", "description", "publishedAt")
    changed = F.lag(texts).over(runs).isNull() | ~F.lag(texts).over(runs).eqNullSafe(texts)
    numbered = landed.withColumn("_new", changed.cast("int")).withColumn("revision", F.sum("_new").over(runs).cast("int"))
    return numbered.groupBy("url", "revision", "title", "description", "publishedAt").agg(
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id")
    ).select("url", "revision", "first_batch_id", "last_batch_id", "title", "description", "publishedAt")


def article_revisions_stream(spark: SparkSession, landing_dir: str, out_dir: str, watchlist: DataFrame) -> DataFrame:
    """How each article was edited from run to run, from good landed pages.

    The state holds one row per url and run: the first in the run's arrival order. A smaller one that
    arrives later takes its place, so pages may land in any order, in any number of files, and more
    than once. Each micro-batch saves the rows it changed in a folder of its own, which a replay
    after a restart overwrites.
    """
    articles = page_ops.article_rows(page_stream(spark, landing_dir).where("code IS NULL")).where("url IS NOT NULL")
    place = F.struct("wl_rank", "from_date", "page", "pos", "to_date", "title", "description", "publishedAt")
    first = page_ops.with_arrival_rank(articles, watchlist).groupBy("url", "batch_id").agg(F.min(place).alias("first"))

    def save(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/first/epoch={epoch_id}")

    query = (
        first.writeStream.outputMode("update").foreachBatch(save)
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    latest = spark.read.parquet(f"{out_dir}/first").groupBy("url", "batch_id").agg(F.min("first").alias("first"))
    return revisions(latest.select("url", "batch_id", "first.title", "first.description", "first.publishedAt"))
