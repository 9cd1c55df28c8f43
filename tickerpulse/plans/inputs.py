"""Loading the input tables of a data folder, shaped as the jobs expect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators.pages import distinct_watchlist
from tickerpulse.session import ensure_utc
from tickerpulse.sources.tables import read_pages, read_store_table, read_table


class Inputs:
    """Lazy readers for one folder of tables (`<name>.parquet` each)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def watchlist(self) -> DataFrame:
        """One row per ticker_pos (copied rows collapse)."""
        return distinct_watchlist(self.table("watchlist"))

    @property
    def companies(self) -> DataFrame:
        return self.table("companies")

    @property
    def lexicon(self) -> DataFrame:
        return self.table("sentiment_lexicon")

    @property
    def modifiers(self) -> DataFrame:
        return self.table("sentiment_modifiers")

    @property
    def fetch_runs(self) -> DataFrame:
        return self.table("fetch_runs")

    @property
    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.data_dir)

    @property
    def corpus(self) -> DataFrame:
        return self.table("news_corpus")

    @property
    def store(self) -> DataFrame:
        return read_store_table(self.spark, self.data_dir)
