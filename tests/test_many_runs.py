"""Many runs at once give what they give one after another, on made-up rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from test_values import DAY, T1, landed, stored, watchlist

from tickerpulse.operators import merge
from tickerpulse.operators.report import ticker_summary
from tickerpulse.streaming import queries as streaming


def one_by_one(rows, stored_keys):
    """(added places, counts of new rows per run) of merging runs in order, in plain Python."""
    ids, keys = {i for i, _ in stored_keys}, {k for _, k in stored_keys}
    added, new = [], {}
    for run in sorted({r[0] for r in rows}):
        fresh = sorted(r for r in rows if r[0] == run and r[2] not in ids)
        new[run] = len(fresh)
        first = {r[2]: r for r in reversed(fresh)}
        for r in sorted(first.values()):
            if r[3] not in keys:
                keys.add(r[3])
                ids.add(r[2])
                added.append(r[:2])
    return added, new


@pytest.mark.parametrize("seed", [1, 2])
def test_successive_merges_equal_merging_one_by_one(spark, seed):
    draw = random.Random(seed)
    rows = [(run, seq, f"n{draw.randrange(60)}", f"a{draw.randrange(60)}") for run in range(1, 6) for seq in range(1, 31)]
    old = [(f"n{i}", f"a{i}") for i in range(8)]
    keys = spark.createDataFrame(rows, "batch_id long, seq long, NewsID string, ArticleKey string").withColumn("Ticker", F.lit("A"))
    store = spark.createDataFrame(old, "NewsID string, ArticleKey string")
    added = merge.successive_merges(keys, store)
    places, new = one_by_one(rows, old)
    assert sorted((r["batch_id"], r["seq"]) for r in added.collect()) == sorted(places)
    runs = spark.createDataFrame([(run, run + 1) for run in range(1, 7)], "batch_id long, version long")
    before = spark.createDataFrame([("A", 8), ("B", 2)], "Ticker string, _n long")
    got = merge.successive_metrics(keys, store, added, before, runs).where("level = 'total'").orderBy("batch_id").collect()
    final = [10 + sum(p[0] <= run for p in places) for run in range(1, 7)]
    assert [(r["retrieved"], r["stored"], r["new"], r["final"]) for r in got] == [
        (30 if run < 6 else 0, [10, *final][run - 1], new.get(run, 0), final[run - 1]) for run in range(1, 7)
    ]


def jobs_so_far(spark):
    spark.sparkContext.setJobGroup("probe", "probe")
    spark.range(1).count()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup("probe"))


def test_all_landed_files_are_one_micro_batch(spark, scratch_dir):
    pages = [landed(spark, run, [("NVDA", DAY + dt.timedelta(run), [(f"u{run}", "Chips", T1)], None)]) for run in range(1, 5)]
    for page in pages:
        streaming.land_run(page, f"{scratch_dir}/landing")
    rows, _ = streaming.ingest_pages_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    assert rows.count() == 4
    assert [d for d in os.listdir(f"{scratch_dir}/out/pages") if d.startswith("epoch=")] == ["epoch=0"]
