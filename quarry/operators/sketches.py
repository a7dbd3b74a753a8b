"""Bounded-memory frequency summaries.

``frequent_items`` finds heavy hitters with Misra-Gries summaries: every task
keeps at most ``capacity`` counters over its Arrow batches; the summaries are
merged by a grouped sum, which Spark partially aggregates before the shuffle.
Each estimate undercounts by at most N / (capacity + 1) over the whole input,
however the rows are spread over tasks, and a key holding a third of all rows
costs one counter, not one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summary_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("key", key_type, True),
                         T.StructField("est", T.LongType(), False),
                         T.StructField("is_total", T.BooleanType(), False)])


def _misra_gries(capacity: int):
    def summarize(batches):
        counters = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            keys = pdf["key"]
            seen += len(keys)
            batch = keys.value_counts(dropna=True)
            counters = counters.add(batch, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.to_series(index=None).reset_index(drop=True),
                            "est": counters.to_numpy(dtype="int64"), "is_total": False})
        total = pd.DataFrame({"key": [None], "est": [seen], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)
    return summarize


def frequent_items(df: DataFrame, column: str, capacity: int = 2000) -> DataFrame:
    """(key, est, is_total): merged Misra-Gries counters plus the total row count.

    The row with ``is_total`` true carries N, the number of summarised rows.
    """
    key_type = df.schema[column].dataType
    keyed = df.select(F.col(column).alias("key"))
    summaries = keyed.mapInPandas(_misra_gries(capacity), _summary_schema(key_type))
    return summaries.groupBy("is_total", "key").agg(F.sum("est").alias("est"))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, capacity: int = 2000,
                  out_count: str = "count") -> DataFrame:
    """Keys whose estimated share is at least three quarters of ``support``.

    With ``capacity`` 2000 the undercount is below 0.05 % of N, so every key
    holding ``support`` of the rows is kept and no key below ``support`` / 2 is.
    """
    merged = frequent_items(df, column, capacity)
    n = merged.where(F.col("is_total")).select(F.sum("est")).scalar()
    keep = merged.where(~F.col("is_total") & (F.col("est") >= F.lit(0.75 * support) * n))
    return keep.select(F.col("key").alias(column), F.col("est").cast("bigint").alias(out_count))
