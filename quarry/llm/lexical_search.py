"""Ranked lexical search: the documents with the highest term scores for each query.

A document is an impact vector with an entry for each term: how much an
occurrence-weighted match adds to a score. A score is the inner product with the
query's term counts, so this is a search for the largest inner products, done by
vector length (LEMP): vectors are ordered by length and cut into buckets of
similar length. By Cauchy and Schwarz, no vector of a bucket scores more
than the lengths of query and longest vector multiplied; buckets below a query's
present tenth-best score are skipped. Inside a bucket, the query's few
heaviest coordinates are added up exactly and the rest is bounded by what remains
of both lengths. Scores of the vectors left over are computed in integers.

Terms are letters, digits and all characters beyond ASCII; A to Z count as lower
case. They are compared by 64-bit hashes. Queries are searched in blocks of
bounded size, so what tasks are sent doesn't grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import prepare, stored
from quarry.llm.words import hash_words, row_blocks, split_words, string_buffers
from quarry.sources.tables import read_table

QUERY_BYTES = 8 << 20  # text of the queries that are searched together
FIRST_BUCKET = 10_000  # documents that give the first limits
BUCKET = 4096
FOCUS = 6  # coordinates that are added up before the others are bounded
ROUNDING = 1 + 1e-9  # bounds are floating-point numbers

# Lower case; what belongs to no term becomes a blank.
_FOLDED = np.full(256, ord(" "), np.uint8)
_FOLDED[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_FOLDED[ord("a"):ord("z") + 1] = _FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[128:] = np.arange(128, 256)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the number of terms before each row."""
    data = _FOLDED[data]
    starts, ends, bounds = split_words(data, offsets)
    return hash_words(data, starts, ends), bounds


@dataclass
class Queries:
    """Queries over a common list of terms: for query ``i``, the places of its terms and their counts."""

    ids: np.ndarray
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Queries:
        hashes, bounds = _terms(*string_buffers(pa.array(texts, pa.large_string())))
        vocabulary, places = np.unique(hashes, return_inverse=True)
        found = [np.unique(places[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
        return cls(np.array(ids, np.int64), vocabulary, [t for t, _ in found], [c for _, c in found])


def _query_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[Queries]:
    """Queries in blocks of bounded size. The texts of rows that share an id are one query."""
    rows = (items.filter(F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("id"))
            .agg(F.concat_ws(" ", F.collect_list(text_column)).alias("text")))
    ids, texts, size = [], [], 0
    for row in rows.toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= QUERY_BYTES:
            yield Queries.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Queries.of(ids, texts)


def _count_terms(batches, vocabulary):
    """For each document its number of terms, and the places and counts of those in the vocabulary."""
    known = vocabulary.value
    for batch in batches:
        for row, data, offsets in row_blocks(batch.column(1)):
            hashes, bounds = _terms(data, offsets)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1) if len(known) else np.zeros(len(hashes), np.int64)
            hit = np.flatnonzero(known[place] == hashes) if len(known) else place[:0]
            owner = np.searchsorted(bounds, hit, "right") - 1
            keys, counts = np.unique(owner * max(1, len(known)) + place[hit], return_counts=True)
            edges = np.searchsorted(keys, np.arange(len(bounds)) * max(1, len(known))).astype(np.int32)
            yield pa.record_batch(
                [batch.column(0).slice(row, len(bounds) - 1), pa.array(np.diff(bounds).astype(np.int64)),
                 pa.ListArray.from_arrays(edges, pa.array((keys % max(1, len(known))).astype(np.int32))),
                 pa.ListArray.from_arrays(edges, pa.array(counts.astype(np.int64)))], ["id", "n", "terms", "counts"])


def _document_counts(batches, size: int):
    """How many documents hold each term of the vocabulary."""
    found = np.zeros(size, np.int64)
    for batch in batches:
        found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
    held = np.flatnonzero(found)
    yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(found[held])], ["term", "documents"])


@dataclass
class Corpus:
    """What the scores need to know of all documents together."""

    documents: int
    terms: int
    weights: np.ndarray  # of each term of the vocabulary


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


def _impacts(batches, corpus):
    """Impact vectors and their lengths."""
    corpus = corpus.value
    root = np.sqrt(corpus.weights)
    for batch in batches:
        lists = batch.column(2)
        sizes = np.diff(lists.offsets.to_numpy())
        terms, counts = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
        longer = np.array([25 + 75 * n * corpus.documents // corpus.terms for n in batch.column(1).to_pylist()], np.int64)
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(longer, sizes))
        squares = np.concatenate([[0.0], np.cumsum((root[terms] * impacts) ** 2)])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        lengths = np.sqrt(np.maximum(squares[edges[1:]] - squares[edges[:-1]], 0))
        yield pa.record_batch([batch.column(0), pa.array(lengths), lists, pa.ListArray.from_arrays(
            edges.astype(np.int32), pa.array(impacts))], ["id", "length", "terms", "impacts"])


class _Search:
    """The best documents of each query so far."""

    def __init__(self, queries: Queries, weights: np.ndarray, limits: np.ndarray, k: int):
        self.k, self.limits = k, limits.copy()
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        root = np.sqrt(weights)
        self.queries = []
        for terms, counts in zip(queries.terms, queries.counts):
            heavy = np.argsort(-root[terms] * counts, kind="stable")
            self.queries.append((terms[heavy], (root[terms] * counts)[heavy], (weights[terms] * counts)[heavy]))
        self.lengths = np.array([np.sqrt((x * x).sum()) for _, x, _ in self.queries])
        self.root = root

    def bucket(self, ids: np.ndarray, lengths: np.ndarray, edges: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        wanted = np.flatnonzero(self.lengths * lengths.max(initial=0) * ROUNDING >= np.maximum(self.limits, 1))
        if not len(wanted):
            return
        order = np.argsort(terms, kind="stable")
        lists = np.searchsorted(terms[order], np.arange(len(self.root) + 1))
        holders = np.repeat(np.arange(len(ids)), np.diff(edges))[order]
        impacts = impacts[order]
        for query in wanted:
            names, entries, weights = self.queries[query]
            done, seen, left = np.zeros(len(ids)), np.zeros(len(ids)), self.lengths[query] ** 2
            for name, entry in zip(names[:FOCUS], entries):
                at = slice(lists[name], lists[name + 1])
                values = self.root[name] * impacts[at]
                done[holders[at]] += entry * values
                seen[holders[at]] += values * values
                left -= entry * entry
            most = done + np.sqrt(max(left, 0) * np.maximum(lengths * lengths * ROUNDING - seen, 0))
            may = most * ROUNDING >= max(self.limits[query], 1)
            if may.any():
                scores = np.zeros(len(ids), np.int64)
                for name, weight in zip(names, weights):
                    at = np.arange(lists[name], lists[name + 1])
                    at = at[may[holders[at]]]
                    scores[holders[at]] += weight * impacts[at]
                self._keep(query, ids[may], scores[may])

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.limits[query])
        ids, scores = (np.concatenate(x) for x in zip(self.best[query], (ids[good], scores[good])))
        first = np.lexsort((ids, -scores))[:self.k]
        self.best[query] = ids[first], scores[first]
        if len(first) == self.k:
            self.limits[query] = max(self.limits[query], scores[first[-1]])


def _search(batches, queries, weights: np.ndarray, limits: np.ndarray, k: int):
    search = _Search(queries.value, weights, limits, k)
    for batch in batches:
        lists = batch.column(2)
        edges = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        lengths, ids = (batch.column(i).to_numpy() for i in (1, 0))
        terms, impacts = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
        for a in range(0, len(ids), BUCKET):
            b = min(a + BUCKET, len(ids))
            part = slice(edges[a], edges[b])
            search.bucket(ids[a:b], lengths[a:b], edges[a:b + 1] - edges[a], terms[part], impacts[part])
    for place, (ids, scores) in enumerate(search.best):
        if len(ids):
            yield pa.record_batch([pa.array(np.full(len(ids), place, np.int32)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])


def _search_all(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = documents.sparkSession
    context = spark.sparkContext
    shared = context.broadcast(queries.vocabulary)
    counted = stored(documents.mapInArrow(lambda b: _count_terms(b, shared), "id long, n long, terms array<int>, counts array<long>"))
    size = len(queries.vocabulary)
    holding = np.zeros(size, np.int64)
    held = counted.select("terms").mapInArrow(lambda b: _document_counts(b, size), "term int, documents long")
    for row in held.groupBy("term").agg(F.sum("documents").alias("documents")).collect():  # bounded by the queries' terms
        holding[row["term"]] = row["documents"]
    total, terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = term_weights(total, holding)
    corpus = context.broadcast(Corpus(total, max(1, terms or 0), weights))
    vectors = counted.filter(F.size("terms") > 0).mapInArrow(
        lambda b: _impacts(b, corpus), "id long, length double, terms array<int>, impacts array<long>")
    asked = context.broadcast(queries)
    found = "query int, doc_id long, score long"

    def search(rows: DataFrame, limits: np.ndarray) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = rows.mapInArrow(lambda b: _search(b, asked, weights, limits, k), found)
        return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    # The longest vectors are searched first; their k-th scores are limits for all others.
    limits = np.zeros(len(queries.ids), np.int64)
    cut = vectors.approxQuantile("length", [max(0.0, 1 - FIRST_BUCKET / max(1, total))], 0.001) if total > 2 * FIRST_BUCKET else []
    if cut:
        for row in search(vectors.filter(F.col("length") >= cut[0]), limits).filter(F.col("rank") == k).collect():
            limits[row["query"]] = row["score"]
    asking = np.array([np.sqrt((weights[t] * c * c).sum()) for t, c in zip(queries.terms, queries.counts)])
    shortest = float((np.maximum(limits, 1) / np.maximum(asking, 1e-300)).min()) / ROUNDING
    ordered = (vectors.filter(F.col("length") >= shortest).repartitionByRange(F.desc("length"), "id")
               .sortWithinPartitions(F.desc("length")))
    names = spark.createDataFrame(list(enumerate(queries.ids.tolist())), "query int, item_id long")
    return search(ordered, limits).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents of highest score for each item: item_id, rank, doc_id, score.

    Rare terms weigh more, further occurrences in a document add less and less, and those in
    long documents count for less. Only scores above 0 are returned; ties go to the smaller id.
    NULL texts have no terms. Rows without an id take no part. Documents that
    share an id are ranked each; items that share one are one query.
    """
    prepare(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    answers = None
    for queries in _query_blocks(items, item_column, item_text_column):
        part = _search_all(rows, queries, k)
        answers = part if answers is None else answers.union(part)
    empty = "item_id long, rank int, doc_id long, score long"
    return answers if answers is not None else documents.sparkSession.createDataFrame([], empty)


def benchmark_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item, to see where benchmark texts have leaked to."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
