"""Exact top-k search by inner product, by reading sorted lists without random access.

For each dimension, a list holds the vectors' components in order. A query
reads every list from the end that raises its score. After some depth, each
vector's score lies between two bounds: components read so far count as they
are; for the others, the last value read is the best case and the far end of the list the
worst. Vectors whose upper bound is below the k-th best lower bound can't
qualify. Reading stops when few others are left, and their scores are resolved.

Vectors come in blocks, and a block of queries reads the lists of a block of
vectors at once: with unread components replaced by their limits, both bounds
are products of matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import prepare
from quarry.sources.tables import read_table

DEPTHS = (7 / 8, 15 / 16)  # shares of the lists after which bounds are compared; with many dimensions, earlier ones settle nothing
BLOCK = 8192
QUERY_BLOCK = 1024


def _number_type(queries: np.ndarray, vectors: np.ndarray):
    """A type that adds up these products without rounding; the floating ones are faster."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * 2 * max(1, vectors.shape[1])
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """For each query the best ``k`` of ``vectors`` but itself: query id, vector id, score, and the share of the lists it read."""
    kind = _number_type(queries, vectors)
    vectors = vectors.astype(kind)
    weights = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1).astype(kind)
    lists = np.sort(vectors, axis=0)
    low, high, last = lists[0], lists[-1], len(lists) - 1
    out, open_queries = [], np.arange(len(queries))
    worst = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    for depth in (*DEPTHS, 1):
        read = int(depth * last)
        down, up = lists[last - read], lists[read]  # the last values read from either end
        best = np.concatenate([np.maximum(vectors, down), np.minimum(vectors, up)], axis=1)
        least = np.concatenate([np.where(vectors >= down, vectors, low), np.where(vectors <= up, vectors, high)], axis=1)
        own = query_ids[open_queries][:, None] == ids
        lower = np.where(own, worst, weights[open_queries] @ least.T)
        upper = np.where(own, worst, weights[open_queries] @ best.T)
        kth = np.partition(lower, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        may = (upper >= kth[:, None]) & ~own
        done = (may.sum(axis=1) <= max(8 * k, len(ids) // 64)) | (depth == 1)
        for row in np.flatnonzero(done):
            left, query = np.flatnonzero(may[row]), open_queries[row]
            scores = (vectors[left] @ queries[query].astype(kind)).astype(np.int64)
            first = np.lexsort((ids[left], -scores))[:k]
            out.append((np.full(len(first), query_ids[query]), ids[left][first], scores[first], np.full(len(first), depth)))
        open_queries = open_queries[~done]
        if not len(open_queries):
            break
    return [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 4


def _packed(table: pa.Table) -> pa.Table:
    """The ids and components of one block as two binary values."""
    values = table["values"].combine_chunks()
    return pa.table({"block": table["block"][:1], "width": table["width"][:1],
                     "ids": pa.array([table["id"].to_numpy().tobytes()]),
                     "matrix": pa.array([values.flatten().to_numpy().tobytes()], pa.binary())})


def _blocks(vectors: DataFrame, rows: int, size: int) -> DataFrame:
    count = max(1, -(-rows // size))
    return (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))).groupBy("block", "width")
            .applyInArrow(_packed, "block long, width int, ids binary, matrix binary"))


def _search(batches, k: int):
    for batch in batches:
        for query_ids, queries, ids, matrix, width in zip(*(batch.column(i).to_pylist() for i in range(5))):
            query_ids, queries, ids, matrix = (np.frombuffer(x, np.int64) for x in (query_ids, queries, ids, matrix))
            found = search_block(query_ids, queries.reshape(-1, width), ids, matrix.reshape(-1, width), k)
            yield pa.record_batch([pa.array(x) for x in found[:3]], ["query_id", "vec_id", "score"])


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``, so scores are exact integers; ties
    go to the smaller id. ``is_query`` is a condition on the rows of
    ``vectors``. Rows without an id, and vectors that are NULL, empty or hold
    NULL or non-finite components take no part. Rows that share an id count
    once, with the least of their vectors. Vectors only meet those as long.
    """
    prepare(vectors.sparkSession)
    x = F.col(vector_column)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = vectors.filter(usable & (F.size(x) > 0) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.expr(is_query).alias("asks"), whole.alias("values"))
    rows = rows.groupBy("id").agg(F.min("values").alias("values"), F.max("asks").alias("asks"))
    rows = rows.withColumn("width", F.size("values"))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    count = max(1, -(-total // BLOCK))
    queries = _blocks(rows.filter("asks"), asked, QUERY_BLOCK).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("block"), "width",
        F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))
    # Spark takes packed blocks for small rows and would broadcast all copies of the queries through its driver.
    pairs = queries.hint("merge").join(_blocks(rows, total, BLOCK), ["block", "width"])
    found = pairs.select("query_ids", "queries", "ids", "matrix", "width").mapInArrow(
        lambda b: _search(b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_inner_products(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")
