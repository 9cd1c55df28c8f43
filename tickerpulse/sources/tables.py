"""Readers for the Parquet tables the jobs run over, with declared schemas for nested pages."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_ARTICLE = T.StructType(
    [
        T.StructField("source", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# One landed response page of the search service.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("articles", T.ArrayType(RAW_ARTICLE)),
    ]
)

STORE_COLUMNS = [
    "Ticker", "source", "author", "title", "description", "url", "publishedAt", "content_snippet",
    "NewsID", "ArticleKey", "sentiment_score", "sentiment_label", "batch_id", "arrival_seq",
]

STORE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STORE_COLUMNS[:10]]
    + [
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("sentiment_label", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrival_seq", T.LongType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str, source: str = "parquet") -> DataFrame:
    """The files under a path, or no rows if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).format(source).load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_pages(spark: SparkSession, base_dir: str, name: str = "news_pages") -> DataFrame:
    """Landed pages, bound to the declared nested schema."""
    return spark.read.schema(PAGE_SCHEMA).parquet(table_path(base_dir, name))


def read_store_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(table_path(base_dir, "news_store"))
