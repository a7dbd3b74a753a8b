"""Running totals over a global order without funnelling rows into one task.

Rows are cut into value ranges by approximate quantiles of the order column
(only the boundaries reach the Spark driver, never the rows). Each range is
summed in order by its own window partition; range totals, one row per
range, give each range its starting offset. The range of a row is a pure
function of its value, so a recomputed task assigns rows exactly as before,
and rows with equal values always share a range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], descending: bool = True,
                   rows_in_range: int = 200_000) -> DataFrame:
    """Adds ``cum_<c>``: the sum of ``c`` over rows at or before each row in the order.

    ``order_col`` is a number and must be unique per row (aggregate ties first);
    the order is descending by default. The number of ranges grows with the rows.
    """
    ranges = -(-df.count() // rows_in_range)
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(df.approxQuantile(order_col, cuts, 0.1 / ranges))) if cuts else []
    splits = [-float("inf"), *[b for b in bounds if abs(b) < float("inf")], float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_value", outputCol="_range").transform(
        df.withColumn("_value", F.col(order_col).cast("double"))) if len(splits) > 2 else df.withColumn("_range", F.lit(0.0))
    if descending:
        ranged = ranged.withColumn("_range", -F.col("_range"))
    order = F.desc(order_col) if descending else F.asc(order_col)
    w = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_local_{c}") for c in sum_cols])
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                        for c in sum_cols])
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, *[(F.col(f"_local_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}")
                                        for c in sum_cols])
