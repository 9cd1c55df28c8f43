"""Distributed keep-first and global ranking.

Both avoid a window over the whole table in one task: keep-first is an aggregate with map-side
partial aggregation (so a hot key or a large group of copies collapses before the shuffle), on
keys alone where rows are wide, and a global rank is a range-partitioned sort plus per-partition
offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.session import cut_lineage, save_and_read


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, for each key, the row that is smallest in `order` (null keys compare equal).

    Implemented as min(struct(order..., row)) per key: Spark aggregates partially on each map
    task, so repeated rows and hot keys shrink before they are shuffled.
    """
    cols = df.columns
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return picked.select(*[F.col(f"_first._row.{c}").alias(c) for c in cols])


def without_repeats(df: DataFrame, keys: Sequence[str], place: str) -> DataFrame:
    """Keep the first row in `place` for each value of the first key, then of those rows for each value of the next.

    For wide rows of which few must go: winners are picked on keys and place alone, the other places
    are saved, and an anti join takes them out. Spark broadcasts them if they are small, so the wide
    rows stay where they are. Rows that share a place must be copies of one row and leave one. Null
    keys compare equal; places are not null.
    """
    rows = df.groupBy(place).agg(F.count(F.lit(1)).alias("_copies"), *[F.min(k).alias(k) for k in keys])
    first = rows
    for i, key in enumerate(keys):
        rest = [place, *keys[i + 1 :]]
        first = first.groupBy(key).agg(F.min(F.struct(*rest)).alias("_first")).select(*[F.col(f"_first.{c}").alias(c) for c in rest])
    judged = rows.select(place, "_copies").join(first.withColumn("_kept", F.lit(True)), place, "left")
    out = save_and_read(judged.where("_kept IS NULL OR _copies > 1").select(place, "_kept"), "repeated-rows")
    copied = df.join(out.where("_kept"), place, "left_semi").dropDuplicates([place])
    return df.join(out, place, "left_anti").select(*df.columns).unionByName(copied.select(*df.columns))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based position in `order` without funnelling the table through one task.

    Rows are range-partitioned on the order keys and sorted within each partition; a row's
    position inside its partition comes from monotonically_increasing_id (partition index in the
    upper bits, row index in the lower ones), and is shifted by the row count of all earlier
    partitions, a table with one row per partition. The numbered partitions are saved before they
    are counted: range bounds come from a sample, so planning them twice could split rows
    differently.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rn", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33) + 1)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_pid", "_rn", "_off")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """row_number within each group, keeping ranks 1..n (Spark plans a per-group limit first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
