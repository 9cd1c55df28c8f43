"""Incremental merge of one collection run into the news store.

Steps, each a DataFrame -> DataFrame function:
  flatten -> first row per URL per landed ticker -> NewsID and ArticleKey -> drop rows whose
  NewsID is stored -> stored rows then new rows -> first per NewsID -> first per ArticleKey.

"First" is always an explicit order (stored rows by arrival_seq, then batch rows in arrival
order) and is decided on the keys alone, as a grouped min, so copies and hot keys collapse map-side
before the shuffle and article texts are not shuffled. Key repair needs one bit for the whole store (is any key null?), computed as a one-row
aggregate and broadcast.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.keys import article_key, news_id
from tickerpulse.operators.ordering import global_rank, keep_first, without_repeats
from tickerpulse.operators.pages import article_rows, cut_pages, with_arrival_rank
from tickerpulse.session import cut_lineage

POSITION = ["batch_id", "entry", "from_date", "to_date", "page", "pos"]
BATCH_TEXT = ["source", "author", "title", "description", "url", "publishedAt", "content_snippet"]
STORE_TEXT = ["Ticker", *BATCH_TEXT]
STORE_COLUMNS = [
    *STORE_TEXT, "NewsID", "ArticleKey", "sentiment_score", "sentiment_label", "batch_id", "arrival_seq",
]


def flatten_articles(articles: DataFrame) -> DataFrame:
    """Landed article rows -> the store's first eight columns, tagged with the upper-cased ticker."""
    return articles.select(
        "batch_id",
        F.col("Ticker").alias("entry"),
        "from_date",
        "to_date",
        "page",
        "pos",
        F.upper("Ticker").alias("Ticker"),
        "source", "author", "title", "description", "url", "publishedAt",
        F.col("content").alias("content_snippet"),
    )


def with_batch_keys(batch: DataFrame) -> DataFrame:
    return batch.withColumn("NewsID", news_id("Ticker", "url", "publishedAt")).withColumn(
        "ArticleKey", article_key("Ticker", "title", "publishedAt")
    )


def run_batch(pages: DataFrame, watchlist: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Flattened article rows of the pages a run keeps after its error rules (all runs if None)."""
    if batch_id is not None:
        pages = pages.filter(F.col("batch_id") == F.lit(batch_id))
    return flatten_articles(article_rows(cut_pages(pages, watchlist)))


def dedup_by_url(batch: DataFrame) -> DataFrame:
    """First row per exact url (nulls equal) within each run and landed ticker."""
    return keep_first(batch, ["batch_id", "entry", "url"], [F.col("from_date"), F.col("page"), F.col("pos")])


def with_arrival(batch: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add `arrival`, the sortable arrival position of a batch row within its run."""
    ranked = with_arrival_rank(batch, watchlist, entry_col="entry")
    return ranked.withColumn("arrival", F.struct("wl_rank", "from_date", "page", "pos")).drop("wl_rank")


def union_ticker_batches(deduped: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Number each run's rows from 1 in arrival order, without a window over a whole run."""
    return numbered_by_run(with_arrival(deduped, watchlist), [F.col("arrival")])


def numbered_by_run(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add seq, each row's place in its run from 1."""
    ranked = global_rank(rows, [F.col("batch_id"), *order], rank_col="_g")
    # Rows of earlier runs come first in the global order; subtract their count per run.
    firsts = ranked.groupBy("batch_id").agg(F.min("_g").alias("_first"))
    return ranked.join(firsts, "batch_id").withColumn("seq", (F.col("_g") - F.col("_first") + 1).cast("long")).drop(
        "_g", "_first"
    )


def _any_null(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.coalesce(F.bool_or(F.col(col).isNull()), F.lit(False)).alias(f"_redo_{col}"))


def repaired_store_keys(store: DataFrame) -> DataFrame:
    """Stored rows with NewsID (ArticleKey) recomputed for every row if any stored one is null."""
    flags = _any_null(store, "NewsID").crossJoin(_any_null(store, "ArticleKey"))
    joined = store.crossJoin(F.broadcast(flags))
    return (
        joined.withColumn(
            "NewsID",
            F.when(F.col("_redo_NewsID"), news_id("Ticker", "url", "publishedAt")).otherwise(F.col("NewsID")),
        )
        .withColumn(
            "ArticleKey",
            F.when(F.col("_redo_ArticleKey"), article_key("Ticker", "title", "publishedAt")).otherwise(
                F.col("ArticleKey")
            ),
        )
        .drop("_redo_NewsID", "_redo_ArticleKey")
    )


def new_articles_only(batch_keyed: DataFrame, store_keyed: DataFrame) -> DataFrame:
    """Batch rows whose NewsID is not stored (anti join; stored rows are never touched)."""
    stored_ids = store_keyed.select("NewsID").distinct()
    return batch_keyed.join(stored_ids, "NewsID", "left_anti")


def _stored_side(store_keyed: DataFrame) -> DataFrame:
    return store_keyed.withColumn("origin", F.lit("stored")).withColumn(
        "_order", F.struct(F.lit(0).alias("side"), F.col("arrival_seq").alias("seq"))
    )


def _batch_side(new_rows: DataFrame, batch_id: int | Column, base_seq: Column) -> DataFrame:
    """New batch rows shaped as store rows, with arrival_seq after every stored one."""
    return new_rows.select(
        *STORE_TEXT,
        "NewsID",
        "ArticleKey",
        F.lit(None).cast(T.DoubleType()).alias("sentiment_score"),
        F.lit(None).cast(T.StringType()).alias("sentiment_label"),
        F.col("batch_id").cast("long").alias("batch_id"),
        (base_seq + F.col("seq")).cast("long").alias("arrival_seq"),
        F.lit("batch").alias("origin"),
        F.struct(F.lit(1).alias("side"), F.col("seq").alias("seq")).alias("_order"),
    )


def append_to_store(store_keyed: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Stored rows (arrival_seq order), then new batch rows (seq order), columns by name.

    Each row carries `origin` and an `_order` struct; arrival_seq of new rows continues after
    the largest stored one.
    """
    if store_keyed is None:
        return _batch_side(new_rows, F.col("batch_id"), F.lit(0))
    top = store_keyed.agg(F.coalesce(F.max("arrival_seq"), F.lit(0)).alias("_top"))
    batch = _batch_side(new_rows.crossJoin(F.broadcast(top)), F.col("batch_id"), F.col("_top"))
    return _stored_side(store_keyed).unionByName(batch, allowMissingColumns=True)


def dedup_by_news_id(combined: DataFrame) -> DataFrame:
    return without_repeats(combined, ["NewsID"], "_order")


def dedup_by_both_keys(combined: DataFrame) -> DataFrame:
    """First row per NewsID, then of those the first per ArticleKey."""
    return without_repeats(combined, ["NewsID", "ArticleKey"], "_order")


def numbered_articles(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The article rows of landed runs as they are merged: first per url, numbered, with both keys."""
    return with_batch_keys(union_ticker_batches(dedup_by_url(run_batch(pages, watchlist)), watchlist))


class Merge:
    """Every intermediate of merging one run's numbered article rows into `store`.

    by_news_id and final run a job on the keys when first used; everything else is lazy.
    """

    def __init__(self, batch_id: int, numbered: DataFrame, store: DataFrame | None):
        self.batch_id = batch_id
        self.numbered = numbered
        self.store = store
        self.store_keyed = repaired_store_keys(store) if store is not None else None
        if self.store_keyed is not None:
            self.new_rows = new_articles_only(self.numbered, self.store_keyed)
        else:
            self.new_rows = self.numbered
        self.combined = append_to_store(self.store_keyed, self.new_rows)

    @cached_property
    def by_news_id(self) -> DataFrame:
        return dedup_by_news_id(self.combined)

    @cached_property
    def final(self) -> DataFrame:
        return dedup_by_both_keys(self.combined)

    def result(self) -> DataFrame:
        """The merged store rows (before sentiment backfill), in store column order."""
        extra = [c for c in self.final.columns if c not in STORE_COLUMNS and c not in ("origin", "_order")]
        return self.final.select(*STORE_COLUMNS, *extra)


class RunMerge(Merge):
    """The merge of run `batch_id` of landed pages."""

    def __init__(self, pages: DataFrame, store: DataFrame | None, watchlist: DataFrame, batch_id: int):
        self.flattened = run_batch(pages, watchlist, batch_id)
        self.deduped = dedup_by_url(self.flattened)
        super().__init__(batch_id, with_batch_keys(union_ticker_batches(self.deduped, watchlist)), store)

    def metrics(self) -> DataFrame:
        """Rows retrieved, stored, new and final per upper-cased ticker and in total."""
        return merge_metrics(self.batch_id, self.deduped, self.store, self.new_rows, self.final)

    def audit(self) -> DataFrame:
        """For every batch and stored row, the step that dropped it, or 'kept'.

        Works on the two keys and the merge order alone, saved once, so the store is read once
        for them whatever the number of steps.
        """
        numbered = self.numbered.select(*POSITION, "seq", "NewsID", "ArticleKey")
        if self.store_keyed is None:
            stored = None
            rows = numbered.select(F.lit(1).alias("side"), "seq", "NewsID", "ArticleKey")
        else:
            stored = cut_lineage(self.store_keyed.select(F.lit(0).alias("side"), F.col("arrival_seq").alias("seq"), "NewsID", "ArticleKey"))
            new = new_articles_only(numbered, stored).select(F.lit(1).alias("side"), "seq", "NewsID", "ArticleKey")
            rows = stored.unionByName(new)
        place = F.struct("side", "seq")
        # Stored copies share arrival_seq; the first takes the merge's verdict and every further
        # copy is dropped by the NewsID pass.
        rows = rows.groupBy("side", "seq", "NewsID", "ArticleKey").agg(F.count(F.lit(1)).cast("int").alias("_copies"))
        by_id = rows.join(rows.groupBy("NewsID").agg(F.min(place).alias("_id")), "NewsID")
        by_key = by_id.where(place == F.col("_id")).groupBy("ArticleKey").agg(F.min(place).alias("_key"))
        stage = F.when(place != F.col("_id"), "news_id").when(place != F.col("_key"), "article_key").otherwise("kept")
        staged = cut_lineage(by_id.join(by_key, "ArticleKey", "left").select("side", "seq", "NewsID", "_copies", stage.alias("stage")))

        batch = with_batch_keys(self.flattened).select(*POSITION, "NewsID").join(numbered.select(*POSITION, "seq"), POSITION, "left")
        verdicts = staged.where("side = 1").select("seq", "stage")
        batch_out = batch.join(verdicts, "seq", "left").select(
            F.lit("batch").alias("origin"),
            F.lit(None).cast("long").alias("arrival_seq"),
            "entry", "from_date", "page", "pos", "NewsID",
            F.when(F.col("seq").isNull(), "url").otherwise(F.coalesce("stage", F.lit("stored"))).alias("stage"),
        )
        if stored is None:
            return batch_out
        stages = F.concat(F.array("stage"), F.array_repeat(F.lit("news_id"), F.col("_copies") - 1))
        stored_out = staged.where("side = 0").select(
            F.lit("stored").alias("origin"),
            F.col("seq").alias("arrival_seq"),
            F.lit(None).cast("string").alias("entry"),
            F.lit(None).cast("date").alias("from_date"),
            F.lit(None).cast("int").alias("page"),
            F.lit(None).cast("int").alias("pos"),
            "NewsID",
            F.explode(stages).alias("stage"),
        )
        return batch_out.unionByName(stored_out)


def merge_metrics(
    batch_id: int, retrieved: DataFrame, stored: DataFrame | None, new: DataFrame, final: DataFrame
) -> DataFrame:
    """Per upper-cased ticker (null its own group) and in total: rows retrieved, stored before the
    merge, new and in the final store. One stage-tagged union and one rollup.

    Each table has one row per article, or counted ones with their number in `_n`.
    """
    stages = {"retrieved": retrieved, "stored": stored, "new": new, "final": final}
    tagged = [
        rows.select(F.upper("Ticker").alias("Ticker"), F.lit(stage).alias("stage"), (F.col("_n") if "_n" in rows.columns else F.lit(1)).cast("long").alias("_n"))
        for stage, rows in stages.items() if rows is not None
    ]
    counts = reduce(DataFrame.unionByName, tagged).rollup("Ticker").agg(
        F.grouping("Ticker").alias("_g"),
        *[F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("_n"))), F.lit(0)).alias(s) for s in stages],
    )
    return counts.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.when(F.col("_g") == 1, "total").otherwise("ticker").alias("level"),
        F.when(F.col("_g") == 0, F.col("Ticker")).alias("Ticker"),
        "retrieved", "stored", "new", "final",
    )


def _stored_matches(store: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Stored values of `col` that some batch row also has."""
    return store.select(col).join(keys.select(col).distinct(), col, "left_semi").distinct()


def incremental_merge(numbered: DataFrame, store: DataFrame, max_seq: int | None) -> tuple[DataFrame, DataFrame]:
    """(new store rows, new rows before article-key deduplication) for a clean store.

    A clean store has unique, non-null NewsID and ArticleKey (every version this library writes
    after a merge is clean). Then no stored row can lose either deduplication, so the merge only
    decides which batch rows to add: those whose NewsID is not stored, first per NewsID, then
    those whose ArticleKey is not stored, first per ArticleKey, in arrival order. This equals
    the full merge's result and reads two columns of the store, or of the part of it that can hold
    a row's keys.
    """
    new = numbered.join(_stored_matches(store, numbered, "NewsID"), "NewsID", "left_anti")
    first_ids = keep_first(new, ["NewsID"], [F.col("seq")])
    fresh = first_ids.join(_stored_matches(store, first_ids, "ArticleKey"), "ArticleKey", "left_anti")
    kept = keep_first(fresh, ["ArticleKey"], [F.col("seq")])
    rows = _batch_side(kept, F.col("batch_id"), F.lit(max_seq or 0)).drop("origin", "_order")
    return rows, new


def successive_merges(keys: DataFrame, store: DataFrame) -> DataFrame:
    """(batch_id, seq, NewsID, ArticleKey): the rows that merging runs one after another adds to a clean store.

    Does for many runs at once what incremental_merge does for one. Each run offers its first row per
    NewsID. In order of run and seq, an offered row is added unless a stored row or one added before
    has its NewsID or its ArticleKey. Each round adds the rows that are first for both of their keys
    and drops those that share one with them. Rows without a rival, nearly all, need one round.
    """
    both = ["NewsID", "ArticleKey"]
    offered = keys.groupBy("batch_id", "NewsID").agg(F.min(F.struct("seq", "ArticleKey")).alias("_f"))
    open_rows = offered.groupBy("NewsID", F.col("_f.ArticleKey").alias("ArticleKey")).agg(
        F.min(F.struct("batch_id", F.col("_f.seq").alias("seq"))).alias("_place")
    )
    for key in both:
        open_rows = open_rows.join(_stored_matches(store, keys, key), key, "left_anti")
    open_rows = cut_lineage(open_rows)
    added = [open_rows.limit(0)]
    while not open_rows.isEmpty():
        first = open_rows
        for key in both:
            first = first.join(open_rows.groupBy(key).agg(F.min("_place").alias("_first")), key).where("_place = _first").drop("_first")
        added.append(cut_lineage(first))
        for key in both:
            open_rows = open_rows.join(added[-1].select(key), key, "left_anti")
        open_rows = cut_lineage(open_rows)
    return reduce(DataFrame.unionByName, added).select("_place.batch_id", "_place.seq", *both)


def added_rows(numbered: DataFrame, added: DataFrame, bases: DataFrame) -> DataFrame:
    """The store rows of added ones; bases holds what each run's seq counts on from (batch_id, _base)."""
    rows = numbered.join(added.select("batch_id", "seq"), ["batch_id", "seq"], "left_semi").join(F.broadcast(bases), "batch_id")
    return _batch_side(rows, F.col("batch_id"), F.col("_base")).drop("origin", "_order")


def successive_metrics(keys: DataFrame, store: DataFrame, added: DataFrame, before: DataFrame, runs: DataFrame) -> DataFrame:
    """merge_metrics of each of the runs (batch_id, version) that successive_merges merged, with its version.

    before counts the rows stored per ticker (Ticker, _n) ahead of the first run.
    """
    stored = _stored_matches(store, keys, "NewsID").select("NewsID", F.lit(-(1 << 63)).alias("_run"), F.lit(None).cast("long").alias("_seq"))
    known = stored.unionByName(added.select("NewsID", F.col("batch_id").alias("_run"), F.col("seq").alias("_seq")))
    stages = {
        "retrieved": F.lit(True), "new": F.coalesce(F.col("_run") >= F.col("batch_id"), F.lit(True)),
        "added": (F.col("_run") == F.col("batch_id")) & (F.col("_seq") == F.col("seq")),
    }
    counts = keys.join(known, "NewsID", "left").groupBy("batch_id", "Ticker").agg(*[F.count_if(c).alias(s) for s, c in stages.items()], F.lit(0).cast("long").alias("old"))
    none = {s: F.lit(0).cast("long") for s in stages}
    first = runs.agg(F.min("batch_id").alias("batch_id"))
    old = before.withColumnRenamed("_n", "old").crossJoin(F.broadcast(first)).withColumns(none)
    tickers = counts.select("Ticker").unionByName(before.select("Ticker")).distinct()
    every = tickers.crossJoin(F.broadcast(runs.select("batch_id"))).withColumns({**none, "old": F.lit(0).cast("long")})
    so_far = Window.partitionBy("Ticker").orderBy("batch_id")
    rows = (
        counts.unionByName(old).unionByName(every).groupBy("batch_id", "Ticker").agg(*[F.sum(c).alias(c) for c in (*stages, "old")])
        .withColumn("final", F.sum(F.col("old") + F.col("added")).over(so_far)).withColumn("stored", F.col("final") - F.col("added"))
        .where("retrieved + final > 0")
    )
    shown = ["retrieved", "stored", "new", "final"]
    total = rows.groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in shown])
    levels = rows.select("batch_id", F.lit("ticker").alias("level"), "Ticker", *shown).unionByName(
        total.select("batch_id", F.lit("total").alias("level"), F.lit(None).cast("string").alias("Ticker"), *shown)
    )
    return levels.join(F.broadcast(runs), "batch_id")


def verify_store_keys(store: DataFrame) -> DataFrame:
    """Stored rows whose NewsID or ArticleKey is missing or not what the key rules give."""
    rows = store.dropDuplicates(["arrival_seq"]).select(
        "arrival_seq",
        "NewsID",
        news_id("Ticker", "url", "publishedAt").alias("expected_news_id"),
        "ArticleKey",
        article_key("Ticker", "title", "publishedAt").alias("expected_article_key"),
    )

    def status(actual: str, expected: str) -> Column:
        return F.when(F.col(actual).isNull(), "null").when(F.col(actual) != F.col(expected), "differs").otherwise("ok")

    out = rows.select(
        "arrival_seq",
        "NewsID",
        "expected_news_id",
        status("NewsID", "expected_news_id").alias("news_id_status"),
        "ArticleKey",
        "expected_article_key",
        status("ArticleKey", "expected_article_key").alias("article_key_status"),
    )
    return out.filter((F.col("news_id_status") != "ok") | (F.col("article_key_status") != "ok"))


def repair_store(store: DataFrame) -> DataFrame:
    """Recompute missing keys, then keep the first row per NewsID and per ArticleKey."""
    keyed = _stored_side(repaired_store_keys(store))
    return dedup_by_both_keys(keyed).drop("origin", "_order")


def store_ordered(df: DataFrame) -> DataFrame:
    extra = [c for c in df.columns if c not in STORE_COLUMNS]
    return df.select(*STORE_COLUMNS, *extra)
