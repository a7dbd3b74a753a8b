"""A text quality classifier on learned subword embeddings.

Words, word pairs and byte sequences of a text are hashed to buckets; so is, for
each word, whether the word before it was the same. Each bucket has a learned
vector, a text is the mean of its vectors (each kind of n-gram weighs the same),
and a softmax over that mean gives the label. Training is plain stochastic gradient descent
in numpy on a bounded sample of labelled rows. With two labels the output only
depends on one number for each bucket, so scoring a corpus takes one pass that
looks up and averages those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.frames import prepare, with_fields
from quarry.llm.words import hash_runs, hash_words, row_blocks, split_words
from quarry.sources.tables import read_table

WORD_GRAMS = (1, 2)
BYTE_GRAMS = (3, 5)
KINDS = len(WORD_GRAMS) + len(BYTE_GRAMS) + 1
BITS = 17


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log-odds of label 1, and the log-odds of a text without words."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of one kind, with each row's first and last place among them."""
    starts, ends, bounds = split_words(data, offsets)
    words = hash_words(data, starts, ends)
    units = [(words, bounds, n) for n in WORD_GRAMS]
    units.append(((words[1:] == words[:-1]).astype(np.uint64), np.minimum(bounds, max(0, len(words) - 1)), 1))
    units += [(data.astype(np.uint64), offsets, n) for n in BYTE_GRAMS]
    for values, edges, n in units:
        buckets = (hash_runs(values, n, seed=50 + n) >> np.uint64(64 - BITS)).astype(np.int64)
        last = np.maximum(edges[1:] - n + 1, edges[:-1])
        yield buckets, np.minimum(edges[:-1], len(buckets)), np.minimum(last, len(buckets))


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text and the share of each."""
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = [np.unique(found[first[0]:last[0]].astype(np.int32), return_counts=True)
             for found, first, last in _features(data, np.array([0, len(data)]))]
    shares = [counts / max(1, counts.sum()) / KINDS for _, counts in kinds]
    return np.concatenate([buckets for buckets, _ in kinds]), np.concatenate(shares).astype(np.float32)


def fit_quality_model(labelled: DataFrame, text_column: str = "text", label_column: str = "label",
                      sample_rows: int = 3000, dimensions: int = 16, epochs: int = 8, rate: float = 0.5,
                      seed: int = 5) -> QualityModel:
    """Train on at most ``sample_rows`` labelled rows, chosen by a hash of their text.

    The sample is all that reaches the driver. Rows with a NULL text or label
    take no part; labels are 0 and 1. Without any row, every text scores 0.5.
    """
    rows = (labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
            .dropna().orderBy(F.xxhash64("text", F.lit(seed)), "label").limit(sample_rows).toArrow())
    labels = rows["label"].to_numpy()
    texts = [_counted(text.as_py()) for text in rows["text"]]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (1 << BITS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, step = max(1, epochs * len(texts)), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            buckets, shares = texts[i]
            now = rate * (1 - step / steps)
            mean = shares @ vectors[buckets]
            odds = np.exp((z := mean @ output + bias) - z.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
            # Shares are small, so each vector moves as if its bucket stood alone, as in word-by-word updates.
            vectors[buckets] -= now * np.outer(np.minimum(1, shares * 100), back)
            step += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _score(batches, text: int, model, schema: pa.Schema):
    weights, bias = model.value.weights, model.value.bias
    for batch in batches:
        scores = []
        for _, data, offsets in row_blocks(batch.column(text)):
            total = np.zeros(len(offsets) - 1)
            for buckets, first, last in _features(data, offsets):
                sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
                total += (sums[last] - sums[first]) / np.maximum(last - first, 1) / KINDS
            scores.append(1 / (1 + np.exp(-np.clip(total + bias, -500, 500))))
        columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        columns["score"] = pa.array(np.concatenate([*scores, []]), pa.float64())
        yield pa.record_batch([columns[name] for name in schema.names], schema=schema)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 for the whole text.

    NULL and empty texts get the score of a text without any n-gram. A column
    named ``score`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = with_fields(docs.schema, score=T.DoubleType())
    text, arrow = docs.columns.index(text_column), to_arrow_schema(out)
    return docs.mapInArrow(lambda b: _score(b, text, shared, arrow), out)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fixed quarter of the ids is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = (read_table(spark, folder, "labels").filter("quality is not null").filter(~held_out)
              .groupBy("doc_id").agg(F.round(F.avg("quality")).alias("label")))
    chosen = labels.orderBy(F.xxhash64("doc_id")).limit(3000)
    model = fit_quality_model(docs.join(F.broadcast(chosen), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
