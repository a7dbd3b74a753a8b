"""Groups of near-duplicate documents by weighted MinHash.

A document is the weighted set of its runs of five words; the weight is how
often a run occurs. Signatures come from darts (DartMinHash): each unit of
weight of each element is hit by hashed darts, one for each unit of rank, and each dart has a
coordinate. A coordinate keeps its earliest dart. As only darts up to a rank
that suits the document's total weight are thrown, a signature takes about as
long as its elements and coordinates together, not as their product. Two documents agree in a
coordinate with the probability of their weighted Jaccard similarity.

Documents that agree in all coordinates of a band meet in a bucket. There, a
spanning tree of the highest estimated similarities links them, so that a
bucket gives no more links than it has documents. Links whose estimate isn't
clear are checked on the texts. A rejected link may leave documents apart that
another pair would have joined, so the parts around rejected links are then
compared with each other on all their texts. Connected documents form a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.frames import free_name, prepare, stored
from quarry.llm.words import hash_runs, hash_words, mix, row_blocks, split_words
from quarry.sources.tables import read_table

BANDS, BAND_ROWS = 38, 6  # misses a pair of similarity 0.8 once in 100,000
COORDINATES = BANDS * BAND_ROWS
SKETCHED = 128  # coordinates of which a byte is kept, to estimate similarities
UNSURE = 0.11  # three standard deviations of such an estimate
TOGETHER = 2048  # documents of a bucket that are compared at once
RUNS_TOGETHER = 1 << 20  # runs of words in texts that are compared at once
SHINGLE = 5


def _elements(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each unit of weight; texts under five words are one run."""
    starts, ends, bounds = split_words(data, offsets)
    words = hash_words(data, starts, ends)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = np.flatnonzero(rows[:len(rows) - SHINGLE + 1] == rows[SHINGLE - 1:]) if len(rows) >= SHINGLE else rows[:0]
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE))
    runs = [hash_runs(words[bounds[r]:bounds[r + 1]], int(bounds[r + 1] - bounds[r]), seed=41) for r in short]
    owners = np.concatenate([rows[whole], short])
    hashes = np.concatenate([hash_runs(words, SHINGLE, seed=41)[whole], *runs])
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[:len(hashes)]
    place = np.arange(len(hashes))
    nth = place - np.maximum.accumulate(np.where(new, place, 0))  # the n-th unit of the same run
    return owners, mix(hashes + mix(nth.astype(np.uint64), 5), 6)


def signatures(owners: np.ndarray, elements: np.ndarray, rows: int) -> np.ndarray:
    """The earliest dart of each coordinate; ``owners`` is sorted. Rows without elements keep the largest number."""
    none = np.iinfo(np.uint64).max
    out = np.full((rows, COORDINATES), none, np.uint64)
    weight = np.bincount(owners, minlength=rows)
    reach = COORDINATES * (np.log(COORDINATES) + 4) / np.maximum(weight, 1)
    while len(owners):
        throws = np.ceil(reach[owners]).astype(np.int64)
        at = np.cumsum(throws)
        for first in range(0, len(owners), 1 << 14):  # bounds the darts in memory
            part = slice(first, first + (1 << 14))
            turn = np.arange(at[part][-1] - at[part][0] + throws[first]) - np.repeat(at[part] - throws[part] - at[first] + throws[first], throws[part])
            darts = mix(np.repeat(elements[part], throws[part]) + mix(turn.astype(np.uint64), 71), 72)
            owner = np.repeat(owners[part], throws[part])
            early = turn + (darts >> np.uint64(20)) * 2.0 ** -44 < reach[owner]
            darts, turn, owner = darts[early], turn[early].astype(np.uint64), owner[early]
            coordinate = ((darts & np.uint64(0xFFFFF)) * np.uint64(COORDINATES)) >> np.uint64(20)
            np.minimum.at(out.reshape(-1), owner * COORDINATES + coordinate.astype(np.int64),
                          (turn << np.uint64(44)) | (darts >> np.uint64(20)))
        left = (out == none).any(axis=1)[owners]  # some coordinate was not hit: throw further
        owners, elements, reach = owners[left], elements[left], reach * 3
    return out


def _sign(batches):
    odd = mix(np.arange(BAND_ROWS, dtype=np.uint64), 81) | np.uint64(1)
    for batch in batches:
        for row, data, offsets in row_blocks(batch.column(1), 1 << 20):
            rows = len(offsets) - 1
            owners, elements = _elements(data, offsets)
            weight = np.bincount(owners, minlength=rows)
            found = np.flatnonzero(weight)
            drawn = signatures(owners, elements, rows)[found]
            bands = mix((mix(drawn, 82).reshape(-1, BANDS, BAND_ROWS) * odd).sum(axis=2)
                        + np.arange(BANDS, dtype=np.uint64), 83).view(np.int64)
            marks = (mix(drawn[:, :SKETCHED], 84) >> np.uint64(56)).astype(np.uint8)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row + found)),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.reshape(-1))),
                 pa.array([m.tobytes() for m in marks], pa.binary()), pa.array(weight[found], pa.int64())],
                ["id", "bands", "marks", "weight"])


def _tree(ids: np.ndarray, marks: np.ndarray, least: float):
    """Links of a spanning forest with the highest estimates, none below ``least``."""
    left = np.arange(1, len(ids))
    nearest, best = np.zeros(len(left), np.int64), (marks[left] == marks[0]).mean(axis=1)
    while len(left):
        i = int(best.argmax())
        node = left[i]
        if best[i] >= least:
            yield ids[node], ids[nearest[i]], best[i]
        left, nearest, best = np.delete(left, i), np.delete(nearest, i), np.delete(best, i)
        near = (marks[left] == marks[node]).mean(axis=1)
        nearest, best = np.where(near > best, node, nearest), np.maximum(near, best)


def _whole_buckets(batches):
    """Tables of whole buckets. Rows come sorted by bucket; a bucket may run on into the next batch."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not len(table):
            continue
        buckets = table["bucket"].to_numpy()
        whole = int(np.flatnonzero(buckets != buckets[-1])[-1]) + 1 if (buckets != buckets[-1]).any() else 0
        rest = table.slice(whole)
        if whole:
            yield table.slice(0, whole)
    if rest is not None:
        yield rest


def _edges(buckets: np.ndarray):
    """First and last place of each bucket."""
    edges = np.concatenate([[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, [len(buckets)]])
    return zip(edges, edges[1:])


def _link(batches, least: float):
    kinds = {"a": pa.int64(), "b": pa.int64(), "estimate": pa.float64()}
    for table in _whole_buckets(batches):
        ids = table["id"].to_numpy()
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, SKETCHED)
        found = [x for a, b in _edges(table["bucket"].to_numpy()) if b - a > 1 for x in _tree(ids[a:b], marks[a:b], least)]
        columns = zip(*found) if found else ((), (), ())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _similar(batches):
    """Exact weighted Jaccard similarity of two texts."""
    for batch in batches:
        found = []
        for pair in zip(*(batch.column(i).to_pylist() for i in (2, 3))):
            a, b = (_elements(data := np.frombuffer(t.encode(), np.uint8), np.array([0, len(data)]))[1] for t in pair)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(both / max(1, len(a) + len(b) - both))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def _joins(texts: pa.ChunkedArray, parts: np.ndarray, asks: np.ndarray, least: float):
    """Places of pairs of similarity ``least`` or more that join all parts which such pairs join.

    The texts that ask are compared with all others.
    """
    blocks = [(row, len(offsets) - 1, *_elements(data, offsets)) for row, data, offsets in row_blocks(texts.combine_chunks(), 1 << 20)]
    owners = np.concatenate([row + owner for row, _, owner, _ in blocks])
    _, elements = np.unique(np.concatenate([e for *_, e in blocks]), return_inverse=True)
    weight = np.bincount(owners, minlength=len(texts))
    bounds = np.concatenate([[0], np.cumsum(weight)])
    parts = np.unique(parts, return_inverse=True)[1]
    has = np.zeros(len(elements) + 1, np.uint8)
    for i in np.flatnonzero(asks):
        if (parts == parts[i]).all():
            continue
        own = elements[bounds[i]:bounds[i + 1]]
        has[own] = 1
        both = np.diff(np.concatenate([[0], np.cumsum(has[elements], dtype=np.int64)])[bounds])
        has[own] = 0
        near = np.flatnonzero((both / np.maximum(1, weight + weight[i] - both) >= least) & (parts != parts[i]))
        joined, first = np.unique(parts[near], return_index=True)
        yield from ((i, j) for j in near[first])
        parts[np.isin(parts, joined)] = parts[i]


def _join(batches, least: float):
    for table in _whole_buckets(batches):
        ids, parts, asks = (table[c].to_numpy() for c in ("id", "part", "asks"))
        found = [(ids[a + i], ids[a + j]) for a, b in _edges(table["bucket"].to_numpy())
                 for i, j in _joins(table["text"].slice(a, b - a), parts[a:b], asks[a:b], least)]
        yield pa.record_batch([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _links_between_parts(texts: DataFrame, weights: DataFrame, near: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that the trees ``near`` left out, between parts that ``links`` leave apart.

    Trees connect all documents of high enough estimates, so parts that a
    missing link could join are connected by rejected links: they are a family.
    All documents outside the largest part of a family are compared with the
    whole family. Large families are dealt over many tasks.
    """
    parts = stored(connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("part")))
    of = [parts.select(F.col("id").alias(end), F.col("part").alias(f"part_{end}")) for end in ("a", "b")]
    apart = (near.join(of[0], "a", "left").join(of[1], "b", "left")
             .select(F.coalesce("part_a", "a").alias("a"), F.coalesce("part_b", "b").alias("b")).filter("a != b"))
    families = connected_components(apart).select(F.col("node").alias("part"), F.col("component").alias("family"))
    members = stored(families.join(parts, "part", "left").select(F.coalesce("id", "part").alias("id"), "part", "family")
                     .join(weights, "id"))
    sizes = members.groupBy("family", "part").agg(F.count("*").alias("n"), F.sum("weight").alias("w"))
    sizes = sizes.groupBy("family").agg(F.sum("n").alias("n"), F.sum("w").alias("w"),
                                        F.max(F.struct("n", "w", "part")).alias("top")).filter("n > 2")  # a pair is checked already

    def shares(n, w):
        return F.greatest(F.ceil(n / TOGETHER), F.ceil(w / RUNS_TOGETHER))

    sizes = sizes.select("family", F.col("top.part").alias("top"), shares(F.col("n"), F.col("w")).alias("all_shares"),
                         shares(F.col("n") - F.col("top.n"), F.col("w") - F.col("top.w")).alias("ask_shares"))
    asks = F.col("part") != F.col("top")
    ask, answer = F.pmod(F.xxhash64("id"), "ask_shares"), F.pmod(F.xxhash64(F.lit(1), "id"), "all_shares")
    answering = F.transform(F.sequence(F.lit(0).cast("long"), F.col("ask_shares") - 1), lambda i: F.xxhash64("family", i, answer))
    asking = F.transform(F.sequence(F.lit(0).cast("long"), F.col("all_shares") - 1), lambda i: F.xxhash64("family", ask, i))
    dealt = members.join(sizes, "family").select(
        "id", "part", asks.alias("asks"), F.explode(F.when(asks, F.array_union(answering, asking)).otherwise(answering)).alias("bucket"))
    return (dealt.join(texts, "id").select("bucket", "id", "part", "asks", "text")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda b: _join(b, least), "a long, b long"))


def near_duplicate_links(texts: DataFrame, least: float = 0.8) -> DataFrame:
    """Links (a, b) that connect all texts (id, text) of similarity ``least`` or more; ids are unique."""
    signed = stored(texts.mapInArrow(_sign, "id long, bands array<long>, marks binary, weight long"))
    banded = signed.select("id", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"),
                                          F.min("id").alias("first"), F.max("id").alias("last")).filter("n > 1"))
    # Buckets with the same members need only one look.
    buckets = buckets.groupBy("n", "who", "first", "last").agg(F.min("band").alias("band"))
    parts = F.ceil(F.col("n") / TOGETHER)
    own = F.pmod(F.xxhash64("id"), "parts")
    members = (banded.join(buckets.select("band", parts.alias("parts")), "band")
               .select("id", "band", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
               .select("id", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))
    near = (members.join(signed.select("id", "marks"), "id").select("bucket", "id", "marks")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda b: _link(b, least - UNSURE), "a long, b long, estimate double"))
    near = stored(near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "estimate").distinct())
    unsure = near.filter(F.col("estimate") < least + UNSURE)
    ends = unsure.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    pairs = (ends.join(texts, "id").groupBy("a", "b").agg(F.min("text").alias("x"), F.max("text").alias("y"))
             .mapInArrow(_similar, "a long, b long, similarity double").filter(F.col("similarity") >= least))
    links = stored(near.filter(F.col("estimate") >= least + UNSURE).select("a", "b").union(pairs.select("a", "b")))
    return links.union(_links_between_parts(texts, signed.select("id", "weight"), near, links, least))


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          least: float = 0.8, name: str = "group_id") -> DataFrame:
    """``docs`` with ``group_id``, the smallest id among the near duplicates of each row.

    Texts count as near duplicates from a similarity of ``least`` in their runs
    of five words, and so do texts that others connect. Equal texts always share a group; they are
    compared as one. Texts without words, NULL among them, and rows without an
    id are alone: their group is their own id. Rows that share an id share a
    group. A column called ``name`` is replaced.
    """
    prepare(docs.sparkSession)
    docs = docs.drop(name)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter(
        F.col("id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    hashes = rows.select("id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    firsts = hashes.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = stored(hashes.join(firsts.filter("copies > 1"), ["h1", "h2"]).filter("id != first")
                    .select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    single = rows.join(copies.select(F.col("b").alias("id")).distinct(), "id", "left_anti")
    links = near_duplicate_links(single, least)
    group, node = free_name(docs, "found_group"), free_name(docs, "found_node")
    groups = connected_components(links.union(copies)).select(F.col("node").alias(node), F.col("component").alias(group))
    return docs.join(groups, F.col(id_column) == F.col(node), "left").withColumn(
        name, F.coalesce(group, F.col(id_column).cast("long"))).drop(group, node)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("keep"))
