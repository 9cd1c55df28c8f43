"""A training mix of sources by target weights, in whole blocks of words.

Sainte-Lague apportionment deals out blocks of equal size: the next block always goes to the
source with the highest quotient weight / (2 * blocks so far + 1), unless it has all it may get.
The same rule then splits a source's blocks over its shards. Within a shard, documents stand in
seeded random order, their words run on from one to the next and are cut into blocks, and the
shard's quota picks blocks from a seeded start on. A block is taken at most twice.

A shard holds a bounded share of one source, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.texts import count_words

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_WORDS = 64
SHARD_WORDS = 2_000_000
SHARD_DOCS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Add weight and target to (source, source_size): words that each source should give.

    Sources in code point order, null last, weigh the given weights in turn. They divide
    share * all words by weight, but none gives more than most times its size; what is over goes
    to the others by weight. With sources in order of most * size / weight, those before some
    point give their most and the rest divide what is left, so no loop is needed.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    every = Window.partitionBy(F.lit(0))
    full = Window.orderBy("_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("_at", F.col("source").isNull(), "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("_i", (F.row_number().over(order) - 1) % len(weights))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("_i")))
        .withColumn("_at", most * F.col("source_size") / F.col("weight"))
        .withColumn("_total", share * F.sum("source_size").over(every))
        .withColumn("_level", (F.col("_total") - F.coalesce(F.sum(most * F.col("source_size")).over(full), F.lit(0))) / F.sum("weight").over(rest))
        # The level at the first source that stays below its most holds for all after it.
        .withColumn("_rate", F.min(F.when(F.col("_level") <= F.col("_at"), F.struct("_at", "_level"))).over(every)["_level"])
    )
    target = F.least(most * F.col("source_size").cast("double"), F.coalesce(F.col("_rate") * F.col("weight"), most * F.col("source_size").cast("double")))
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def apportion(df: DataFrame, within: list[str], name: str, weight: Column, exact: Column, limit: Column, seats: Column, ties: list[Column]) -> DataFrame:
    """Add the number of seats (column name) that Sainte-Lague gives each row of a group.

    Every row first gets the seats that it is sure of, a little below its exact share; the highest
    quotients of the few seats after those then decide. Columns: weight, exact (its share as a
    fraction), limit (seats it may have), seats (for the group, the same in all its rows).
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    part = F.col("_exact") / F.greatest(F.sum("_exact").over(group), F.lit(1e-9))
    spare = F.ceil(part * F.count(F.lit(1)).over(group)) + 2
    sure = F.greatest(F.lit(0), F.least(F.col("_limit"), F.floor("_exact").cast("long") - spare))
    base = (
        df.withColumns({"_weight": weight.cast("double"), "_exact": exact.cast("double"), "_limit": limit.cast("long"), "_seats": seats.cast("long")})
        .withColumn("_spare", spare).withColumn("_sure", sure)
        .withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    )
    ask = F.least(F.col("_limit"), F.col("_sure") + 2 * F.col("_spare") + 4)
    more = base.select("*", F.explode_outer(F.when(ask > F.col("_sure"), F.sequence(F.col("_sure"), ask - 1))).alias("_k"))
    order = [(F.col("_weight") / (2 * F.col("_k") + 1)).desc_nulls_last(), *ties]
    turn = F.row_number().over((Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))).orderBy(*order))
    won = more.withColumn("_won", (F.col("_k").isNotNull() & (turn <= F.col("_left"))).cast("long"))
    return won.groupBy(*df.columns, "_sure").agg(F.sum("_won").alias("_w")).withColumn(name, F.col("_sure") + F.col("_w")).drop("_sure", "_w")


def _random(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def mix(docs: DataFrame, seed: int = 1, block: int = BLOCK_WORDS, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of docs.

    size counts the text's words (null: 0), taken the words that the mix takes from it, repeats
    included: at most MOST_COPIES times its size. Sources may be null; repeated rows count each.
    The result depends only on the rows and the seed.
    """
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text").cast("string")).alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.ceil(F.col("_docs") / SHARD_DOCS), F.lit(1))
    plan = source_targets(totals.select("source", "source_size"), weights, share).join(
        totals.select(F.col("source").alias("_s"), shards.alias("_shards")), F.col("source").eqNullSafe(F.col("_s"))
    ).drop("_s")

    dealt = sized.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn(
        "_shard", F.pmod(_random(seed, "doc_id"), F.col("_shards"))
    )
    blocks = F.ceil(F.col("_size") / block)
    held = dealt.groupBy("source", "_shard").agg(F.sum("size").alias("_size")).withColumn("_blocks", blocks)
    by_source = held.groupBy("source").agg(F.sum("_blocks").alias("_all")).join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    every = Window.partitionBy(F.lit(0))
    quotas = apportion(
        by_source.withColumn("_n", F.round(F.sum("target").over(every) / block)),
        [], "_quota", F.col("weight"), F.col("target") / block,
        F.least(MOST_COPIES * F.col("_all"), F.ceil(MOST_COPIES * F.col("source_size") / block)), F.col("_n"), [F.col("source").asc_nulls_last()],
    ).select(F.col("source").alias("_s"), "_quota", "_all")
    per_shard = apportion(
        held.join(quotas, F.col("source").eqNullSafe(F.col("_s"))).drop("_s"),
        ["source"], "_take", F.col("_blocks"), F.col("_quota") * F.col("_blocks") / F.greatest(F.col("_all"), F.lit(1)),
        MOST_COPIES * F.col("_blocks"), F.col("_quota"), [F.col("_shard")],
    ).select(F.col("source").alias("_s"), F.col("_shard").alias("_h"), "_take", "_blocks")

    turn = Window.partitionBy("source", "_shard").orderBy(_random(seed + 1, "doc_id"), "doc_id", "size")
    placed = dealt.withColumn("_end", F.sum("size").over(turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = placed.join(per_shard, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h")))

    n = F.greatest(F.col("_blocks"), F.lit(1))
    every_time, extra = F.floor(F.col("_take") / n), F.col("_take") % n
    start = F.pmod(_random(seed + 2, "source", "_shard"), n)
    picked = lambda i: F.floor((i * extra + start) / n)  # of the first i blocks, those taken once more

    def taken(words: Column) -> Column:
        i = F.floor(words / block)
        return every_time * words + block * picked(i) + (words % block) * (picked(i + 1) - picked(i))

    return joined.select(
        "doc_id", "source", "size", "source_size", "target",
        (taken(F.col("_end")) - taken(F.col("_end") - F.col("size"))).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix as whole documents: each row of docs 0, 1 or 2 times, with all its columns.

    A document of which the mix takes a part is rounded up or down at random by that part, so
    that each source's words still come near its target. An empty document is taken once. Documents
    without a doc_id are told apart by their text and source.
    """
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string"), F.col("source").cast("string")))
    shares = mix(docs.select(own.alias("doc_id"), "source", "text"), seed).dropDuplicates(["doc_id"])
    chance = F.pmod(_random(seed + 3, "doc_id"), F.lit(1_000_000)) / 1_000_000
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + chance)).otherwise(1)
    times = shares.select(F.col("doc_id").alias("_id"), copies.cast("int").alias("_copies")).where("_copies > 0")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    joined = docs.select(row, own.alias("_d")).join(times, F.col("_d") == F.col("_id"))
    return joined.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select("_row.*")
