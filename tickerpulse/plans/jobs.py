"""End-to-end jobs: merge a run into the versioned store, repair it, fold all landed runs,
and write the report tables.

Each job is a lazy DataFrame plan that Spark runs at the write; the driver only reads a few
scalars (the current version, whether a run is void or already applied).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.merge import (
    Merge,
    RunMerge,
    added_rows,
    incremental_merge,
    merge_metrics,
    numbered_articles,
    numbered_by_run,
    repair_store,
    store_ordered,
    successive_merges,
    successive_metrics,
    with_batch_keys,
)
from tickerpulse.operators.pages import RATE_LIMITED, live_errors
from tickerpulse.operators.report import news_listing, ticker_summary
from tickerpulse.operators.selection import select_ticker_news
from tickerpulse.operators.sentiment import backfill_sentiment
from tickerpulse.session import cut_lineage, save_and_read
from tickerpulse.sources import store as versioned
from tickerpulse.sources.tables import read_if_there


@dataclass
class UpdateResult:
    store: DataFrame
    metrics: DataFrame | None
    version: dict | None
    applied: bool


def adopt_store(spark: SparkSession, root: str, path: str) -> dict:
    """Make an existing Parquet store the first committed version of `root`, without copying."""
    cur = versioned.current_version(spark, root)
    if cur is not None:
        return cur
    return versioned.commit_existing(spark, root, path)


def run_is_void(pages: DataFrame, batch_id: int) -> bool:
    """A run with a live error other than a rate limit lands nothing."""
    errs = live_errors(pages.filter(F.col("batch_id") == F.lit(batch_id)))
    return not errs.filter(F.col("code") != RATE_LIMITED).isEmpty()


def _unvoided(pages: DataFrame, batch_ids: list[int]) -> list[int]:
    """Those of the runs that aren't void, in order."""
    if not batch_ids:
        return []
    errors = live_errors(pages.where(F.col("batch_id").isin(batch_ids))).where(F.col("code") != RATE_LIMITED)
    void = {r["batch_id"] for r in errors.select("batch_id").distinct().collect()}
    return sorted(set(batch_ids) - void)


def merged_store(
    pages: DataFrame,
    store: DataFrame | None,
    watchlist: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    batch_id: int,
) -> tuple[DataFrame, RunMerge]:
    """The new store rows for run `batch_id`: merged, deduplicated and backfilled."""
    merge = RunMerge(pages, store, watchlist, batch_id)
    return backfilled(merge, lexicon, modifiers), merge


def backfilled(merge: Merge, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    # Backfill reads its input twice (scored rows pass through, unscored ones are scored), so
    # the merged rows are materialised once in the shared checkpoint folder first.
    return store_ordered(backfill_sentiment(cut_lineage(merge.result()), lexicon, modifiers))


def update_news_store(
    spark: SparkSession,
    root: str,
    pages: DataFrame,
    watchlist: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    batch_id: int,
) -> UpdateResult:
    """Merge run `batch_id` into the store at `root` and commit a new version.

    A run already committed, or a void run, leaves the current version as it is. A clean current
    version (one this job wrote) gets the new rows as one more delta folder; any other store is
    merged in full once and rewritten, which makes it clean. The counts of stored rows per ticker
    are kept with each version, so an update of a clean store doesn't count it again.
    """
    cur = versioned.current_version(spark, root)
    store = versioned.read_version(spark, cur) if cur is not None else None
    if batch_id in versioned.applied_batches(spark, root) or run_is_void(pages, batch_id):
        return UpdateResult(store, None, cur, False)
    merge = RunMerge(pages, store, watchlist, batch_id)
    record, new = _commit_merge(root, merge, cur, lexicon, modifiers)
    before = None if cur is None else _ticker_counts(spark, root, cur)
    after = versioned.newest_folder(spark, record).groupBy(F.upper("Ticker").alias("Ticker")).agg(F.count(F.lit(1)).alias("_n"))
    if len(record["paths"]) > 1:
        after = after.unionByName(before)
    path = _metrics_path(root, record)
    merge_metrics(batch_id, merge.deduped, before, new, after).write.mode("errorifexists").parquet(path)
    return UpdateResult(versioned.read_version(spark, record), spark.read.schema(METRICS_SCHEMA).parquet(path), record, True)


METRICS_SCHEMA = "batch_id long, level string, Ticker string, retrieved long, stored long, new long, final long"


def _metrics_path(root: str, record: dict) -> str:
    return f"{root.rstrip('/')}/_metrics/version={record['version']}"


def _ticker_counts(spark: SparkSession, root: str, record: dict) -> DataFrame:
    """(Ticker, _n) of a version: as its update counted them, or counted now if no update wrote it."""
    known = read_if_there(spark, _metrics_path(root, record), METRICS_SCHEMA)
    if known.isEmpty():
        return versioned.read_version(spark, record).groupBy(F.upper("Ticker").alias("Ticker")).agg(F.count(F.lit(1)).alias("_n"))
    return known.where("level = 'ticker'").select("Ticker", F.col("final").alias("_n"))


def _commit_merge(root: str, merge: Merge, cur: dict | None, lexicon: DataFrame, modifiers: DataFrame) -> tuple[dict, DataFrame]:
    """Save a merge as the store's next version; return its record and the run's rows that were not stored yet."""
    if cur is not None and cur["clean"]:
        store = _part_of_store(merge.numbered, cur)
        delta, new = incremental_merge(merge.numbered, store, cur["max_seq"])
        scored = store_ordered(backfill_sentiment(cut_lineage(delta), lexicon, modifiers))
        return versioned.append_delta(scored, root, merge.batch_id, cur["max_seq"]), new
    return versioned.write_store(backfilled(merge, lexicon, modifiers), root, batch_id=merge.batch_id, clean=True), merge.new_rows


def _part_of_store(rows: DataFrame, cur: dict) -> DataFrame:
    """The stored rows that may share a key with some of rows."""
    if not cur["dated"]:
        return versioned.read_version(rows.sparkSession, cur)
    months = rows.select(versioned.publication_month("publishedAt").alias("month")).distinct().collect()
    return versioned.read_months(rows.sparkSession, cur, [r["month"] for r in months])


# Runs merged in one pass. A stopped job repeats at most so many.
RUNS_AT_ONCE = 60


def _merge_keys(numbered: DataFrame) -> DataFrame:
    return numbered.select("batch_id", "seq", F.upper("Ticker").alias("Ticker"), "publishedAt", "NewsID", "ArticleKey")


def _numbered_on(numbered: DataFrame, added: DataFrame, batch_ids: list[int], max_seq: int | None) -> tuple[DataFrame, dict[int, int]]:
    """The store rows of added ones, run after run from max_seq on, and each run's largest arrival_seq."""
    last = {r["batch_id"]: r["seq"] for r in added.groupBy("batch_id").agg(F.max("seq").alias("seq")).collect()}
    top, bases, tops = max_seq or 0, [], {}
    for batch_id in (b for b in batch_ids if b in last):
        bases.append((batch_id, top))
        top = tops[batch_id] = top + last[batch_id]
    return added_rows(numbered, added, numbered.sparkSession.createDataFrame(bases, "batch_id long, _base long")), tops


def _append_runs(root: str, numbered: DataFrame, batch_ids: list[int], lexicon: DataFrame, modifiers: DataFrame) -> list[dict]:
    """Merge runs into a clean store in one pass, with the result of merging one after another; one version and its counts per run."""
    spark = numbered.sparkSession
    cur = versioned.current_version(spark, root)
    keys = save_and_read(_merge_keys(numbered), "run-keys")
    store = _part_of_store(keys, cur)
    added = successive_merges(keys, store)
    delta, tops = _numbered_on(numbered, added, batch_ids, cur["max_seq"])
    before = _ticker_counts(spark, root, cur)
    records = versioned.append_deltas(store_ordered(backfill_sentiment(cut_lineage(delta), lexicon, modifiers)), root, batch_ids, tops)
    runs = spark.createDataFrame([(r["batch_id"], r["version"]) for r in records], "batch_id long, version long")
    successive_metrics(keys, store, added, before, runs).write.partitionBy("version").mode("append").parquet(f"{root.rstrip('/')}/_metrics")
    return records


def apply_runs(
    spark: SparkSession, root: str, pages: DataFrame, watchlist: DataFrame, lexicon: DataFrame, modifiers: DataFrame, batch_ids: list[int]
) -> list[dict]:
    """Merge landed runs into the store in batch_id order; return the new versions, one per applied run.

    Gives what update_news_store gives run after run: committed and void runs are passed over. The first
    run to meet a store that isn't clean is merged by itself, the others together.
    """
    applied = versioned.applied_batches(spark, root)
    runs = _unvoided(pages, [b for b in batch_ids if b not in applied])
    records = []
    cur = versioned.current_version(spark, root)
    if runs and (cur is None or not cur["clean"]):
        records.append(update_news_store(spark, root, pages, watchlist, lexicon, modifiers, runs.pop(0)).version)
    for at in range(0, len(runs), RUNS_AT_ONCE):
        some = runs[at : at + RUNS_AT_ONCE]
        records += _append_runs(root, numbered_articles(pages.where(F.col("batch_id").isin(some)), watchlist), some, lexicon, modifiers)
    return records


def collect_ticker_news(
    spark: SparkSession,
    root: str,
    corpus: DataFrame,
    watchlist: DataFrame,
    companies: DataFrame,
    fetch_runs: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
) -> DataFrame | None:
    """Collect every run's articles from the corpus and merge them into the store at `root`, oldest run first.

    All runs are selected in one pass over the corpus and landed as article rows under the store, one
    folder a run. Each run then becomes one store version; those that meet a clean store are merged
    together. Runs already committed are skipped, so a restarted job goes on after the last one. A run
    without articles still repairs and scores a store that needs it.
    """
    applied = versioned.applied_batches(spark, root)
    runs = [r["batch_id"] for r in fetch_runs.select("batch_id").distinct().orderBy("batch_id").collect() if r["batch_id"] not in applied]
    if runs:
        batches = select_ticker_news(corpus, watchlist, companies, fetch_runs.where(F.col("batch_id").isin(runs)))
        landed = f"{root.rstrip('/')}/landed/{uuid.uuid4().hex}"
        rows = with_batch_keys(numbered_by_run(batches, [F.col("ticker_pos"), F.col("window_idx"), F.col("rank")]))
        rows.write.partitionBy("batch_id").parquet(landed)
        rows = spark.read.schema(rows.schema).parquet(landed)
        cur = versioned.current_version(spark, root)
        if cur is None or not cur["clean"]:
            store = versioned.read_version(spark, cur) if cur is not None else None
            batch_id = runs.pop(0)
            _commit_merge(root, Merge(batch_id, rows.where(F.col("batch_id") == batch_id), store), cur, lexicon, modifiers)
        for at in range(0, len(runs), RUNS_AT_ONCE):
            some = runs[at : at + RUNS_AT_ONCE]
            _append_runs(root, rows.where(F.col("batch_id").isin(some)), some, lexicon, modifiers)
    return versioned.read_store(spark, root)


def repair_news_store(spark: SparkSession, root: str, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame | None:
    """Repair keys, drop duplicate keys and score unscored rows; commit as a new version.

    An empty store writes nothing.
    """
    cur = versioned.current_version(spark, root)
    if cur is None:
        return None
    store = versioned.read_version(spark, cur)
    if store.isEmpty():
        return store
    rows = store_ordered(backfill_sentiment(cut_lineage(repair_store(store)), lexicon, modifiers))
    record = versioned.write_store(rows, root, clean=True)
    return versioned.read_version(spark, record)


def compact_store(spark: SparkSession, root: str) -> DataFrame | None:
    """Rewrite the current version's folders as one, with the same rows, and make it current.

    The old version stays current until the new folder is written. An unwritten store has none.
    """
    cur = versioned.current_version(spark, root)
    if cur is None:
        return None
    return versioned.read_version(spark, versioned.write_compacted(spark, root, cur))


def apply_landed_runs(
    spark: SparkSession,
    root: str,
    pages: DataFrame,
    watchlist: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
) -> DataFrame | None:
    """Fold every landed run into the store in batch_id order, one committed version per run.

    Runs already committed are skipped, so a restarted job resumes after the last one.
    """
    batch_ids = [r["batch_id"] for r in pages.select("batch_id").distinct().collect()]
    apply_runs(spark, root, pages, watchlist, lexicon, modifiers, batch_ids)
    return versioned.read_store(spark, root)


def apply_runs_to_csv_store(
    spark: SparkSession, root: str, pages: DataFrame, watchlist: DataFrame, lexicon: DataFrame, modifiers: DataFrame
) -> DataFrame | None:
    """Merge every landed run, oldest first, into a store kept as CSV, saved after each run.

    A store that doesn't exist counts as empty, and void runs don't make one. A save adds a run's rows
    as further files, since a merge leaves the rows of a clean store as they are.
    """
    runs = _unvoided(pages, [r["batch_id"] for r in pages.select("batch_id").distinct().collect()])
    newest = versioned.csv_version(spark, root)
    if runs and (newest is None or not newest[2]):
        rows, _ = merged_store(pages, versioned.read_csv_store(spark, root), watchlist, lexicon, modifiers, runs[0])
        versioned.save_csv_store(rows, root, clean=True)
        runs = runs[1:]
    for at in range(0, len(runs), RUNS_AT_ONCE):
        some = runs[at : at + RUNS_AT_ONCE]
        store = versioned.read_csv_store(spark, root)
        store = save_and_read(store.select("NewsID", "ArticleKey", "arrival_seq"), "stored-keys")
        numbered = numbered_articles(pages.where(F.col("batch_id").isin(some)), watchlist)
        added = successive_merges(save_and_read(_merge_keys(numbered), "run-keys"), store)
        delta, tops = _numbered_on(numbered, added, some, store.agg(F.max("arrival_seq")).first()[0])
        rows = save_and_read(store_ordered(backfill_sentiment(cut_lineage(delta), lexicon, modifiers)).repartition("batch_id"), "run-rows")
        for batch_id in some:
            versioned.save_csv_store(rows.where(F.col("batch_id") == batch_id), root, added=True, clean=True)
    return versioned.read_csv_store(spark, root)


def write_csv_store_report(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the ticker summary of a store kept as CSV; fails if there is none."""
    ticker_summary(versioned.read_csv_store(spark, root, required=True)).write.mode("errorifexists").parquet(out_dir)


def write_report_tables(store: DataFrame, out_dir: str, include_all: bool = True) -> bool:
    """Write `summary` and, if include_all, `listing`; an empty store writes neither."""
    if store.isEmpty():
        return False
    ticker_summary(store).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    if include_all:
        news_listing(store).write.mode("errorifexists").parquet(f"{out_dir}/listing")
    return True


SLICE_COLUMNS = ["slice_rank", "NewsID", "publishedAt", "title", "sentiment_score", "highlight"]


def write_ticker_partitions(store: DataFrame, out_dir: str) -> None:
    """One folder per non-null Ticker (Ticker=<value>), rows newest first within it.

    Slices are range-partitioned on (Ticker, listing rank) so a hot ticker spreads over several
    tasks; each slice keeps its listing order through slice_rank.
    """
    _write_slices(news_listing(store.select("arrival_seq", "Ticker", "NewsID", "publishedAt", "title", "sentiment_score")), out_dir)


def _write_slices(listing: DataFrame, out_dir: str) -> None:
    listing = listing.filter(F.col("Ticker").isNotNull())
    firsts = listing.groupBy("Ticker").agg(F.min("rank").alias("_first"))
    sliced = listing.join(firsts, "Ticker").withColumn("slice_rank", (F.col("rank") - F.col("_first") + 1).cast("long"))
    n = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        sliced.select("Ticker", *SLICE_COLUMNS)
        .repartitionByRange(n, "Ticker", "slice_rank")
        .sortWithinPartitions("Ticker", "slice_rank")
        .write.partitionBy("Ticker")
        .mode("errorifexists")
        .parquet(out_dir)
    )


def build_report(store: DataFrame, out_dir: str, include_all: bool = True) -> bool:
    """Summary, full listing (unless switched off) and one slice per ticker, cut from the written listing."""
    if not write_report_tables(store, out_dir, include_all):
        return False
    if include_all:
        _write_slices(store.sparkSession.read.parquet(f"{out_dir}/listing"), f"{out_dir}/tickers")
    else:
        write_ticker_partitions(store, f"{out_dir}/tickers")
    return True
