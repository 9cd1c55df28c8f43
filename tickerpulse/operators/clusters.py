"""Story clusters: connected components of stored rows linked by a shared NewsID or ArticleKey.

Every row is linked to the first row that holds one of its keys, so a key held by very many rows
adds one link for each, never one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.components import connected_components


def key_edges(store: DataFrame) -> DataFrame:
    """(arrival_seq, key) for every non-null NewsID and ArticleKey of every distinct row."""
    rows = store.select("arrival_seq", "NewsID", "ArticleKey").dropDuplicates(["arrival_seq"])
    return rows.select(
        "arrival_seq",
        F.explode(
            F.filter(
                F.array(F.concat(F.lit("n:"), "NewsID"), F.concat(F.lit("a:"), "ArticleKey")),
                lambda k: k.isNotNull(),
            )
        ).alias("key"),
    )


def story_clusters(store: DataFrame) -> DataFrame:
    nodes = store.select("arrival_seq").distinct()
    edges = key_edges(store)
    firsts = edges.groupBy("key").agg(F.min("arrival_seq").alias("first"), F.max("arrival_seq").alias("_last")).where("first < _last")
    groups = connected_components(edges.join(firsts, "key").select("arrival_seq", "first"), "arrival_seq", "first")
    labels = nodes.join(groups, F.col("arrival_seq") == F.col("node"), "left").select(
        "arrival_seq", F.coalesce("component", "arrival_seq").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("arrival_seq", "cluster_id", "cluster_size")
