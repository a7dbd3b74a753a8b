"""Ranked lexical search against scores computed one by one, on texts made up for the tests."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from quarry.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def plain_ranking(docs, items, k):
    docs = [(i, terms(t)) for i, t in docs if i is not None]
    total, length = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, count in docs:
            m = 100 - 75 + 75 * count.total() * total // max(1, length)
            score = sum(n * weight[t] * (10 ** 9 * count[t] // (1000 * count[t] + 8 * m)) for t, n in terms(text).items() if t in count)
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("first", [20, 10_000])
def test_ranking_equals_plain_scores(spark, monkeypatch, first):
    monkeypatch.setattr(lexical_search, "FIRST_BUCKET", first)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 3000)  # several blocks of queries
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "Été", "été", "7", "Ab", "aB", "日本"]

    def text(n):
        return "".join(draw.choice(vocabulary[:draw.choice([20, 300, 307])]) + draw.choice([" ", ", ", "\n", "_", "\x7f"]) for _ in range(n))

    docs = [(i, text(draw.choice([3, 30, 300]))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "!?"), (None, docs[5][1]), (2003, "w1 " * 20_000)]
    items = [(i, text(40)) for i in range(12)] + [(50, docs[5][1]), (51, None), (52, ""), (53, "nowhere"), (54, "ab été")]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, length int, terms string").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)  # several buckets in a task
    try:
        got = lexical_search.rank_documents(df, asked, k=10).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == plain_ranking(docs, items, 10)


def test_buckets_of_short_vectors_are_skipped():
    queries = lexical_search.Queries.of([1], ["a b"])
    search = lexical_search._Search(queries, np.array([100, 100]), np.array([150_000]), 1)
    search.bucket(np.array([5]), np.array([1000.0]), np.array([0, 1]), np.array([0]), np.array([100]))
    assert not len(search.best[0][0])
    search.bucket(np.array([6]), np.array([1e5]), np.array([0, 2]), np.array([0, 1]), np.array([1000, 1000]))
    assert search.best[0][0].tolist() == [6] and search.limits.tolist() == [200_000]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs, items).count() == 1
