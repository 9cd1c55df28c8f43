"""Frequent-items summary (Misra-Gries) of one partition, run by mapInPandas.

The module is shipped to Python workers by value, so executors need no copy of this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T

# Counters kept per partition by the frequent-items summary; the undercount of any publisher
# is at most N / (MG_COUNTERS + 1).
MG_COUNTERS = 399

MG_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("count", T.LongType()), T.StructField("is_total", T.BooleanType())]
)


def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mergeable Misra-Gries summary of one partition, folded one Arrow batch at a time."""
    summary = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        names = batch["source"].dropna()
        total += len(names)
        merged = summary.add(names.value_counts(), fill_value=0).astype("int64")
        if len(merged) > MG_COUNTERS:
            cut = merged.nlargest(MG_COUNTERS + 1).iloc[-1]
            merged = merged[merged > cut] - cut
        summary = merged
    out = pd.DataFrame({"source": summary.index.astype(object), "count": summary.values.astype("int64"), "is_total": False})
    yield pd.concat([out, pd.DataFrame({"source": [None], "count": [total], "is_total": [True]})], ignore_index=True)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
