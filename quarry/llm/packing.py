"""Packing tokenised documents into sequences of fixed length, with little room left over.

Best-fit packing looks at one item after the other. Here it looks at one length
after the other: a histogram says how many pieces have each length, and all
pieces of a length go at once to the open sequences that they fill best. The
plan is as small as the histogram, whatever the number of documents, and gives
slots by rank within a length. Pieces then take their slots in a join.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import SPLIT_PATTERN, read_ranks
from quarry.llm.frames import free_name, prepare, stored
from quarry.sources.tables import read_table

PIECES = "id long, piece int, start long, length long, ids_crc32 long"
ROWS_IN_GROUP = 20_000  # rows that are ranked together, however many share a length


def _cut(batches, ranks, capacity: int, end_id: int):
    """Tokenise, end each document with ``end_id`` and cut what is longer than a sequence."""
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks.value),
                                 special_tokens={})
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            tokens = np.array([*encoding.encode_ordinary(text.as_py() or ""), end_id], "<u4")
            start, length = 0, len(tokens) % capacity or capacity
            while start < len(tokens):
                piece = -(-start // capacity)  # only the first can be shorter
                rows.append((doc, piece, start, length, zlib.crc32(tokens[start:start + length])))
                start, length = start + length, capacity
        names = ["id", "piece", "start", "length", "ids_crc32"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 5, kinds)], names)


def cut_documents(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
                  capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of each tokenised document, none longer than ``capacity`` tokens.

    ``ranks`` is the content of a ``.tiktoken`` file. Each document ends with
    ``end_id``, so NULL and empty texts are one token long. Only documents over
    ``capacity`` are cut; the first piece takes the remainder. Columns: the id,
    piece, start, length, ids_crc32.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    cut = docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        lambda b: _cut(b, shared, capacity, end_id), PIECES)
    return cut.withColumnRenamed("id", id_column)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Rows (length, first rank, count, items for each sequence, first sequence,
    first offset): the piece of rank ``first rank + i`` goes to sequence
    ``first sequence + i // items`` at ``first offset + i % items * length``.
    """
    plan = []
    open_by_room: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, count)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        for room in sorted(r for r in open_by_room if r >= length):
            items = room // length
            while left and open_by_room.get(room):
                first, count = open_by_room[room].pop()
                full = min(count, left // items)
                if full:
                    plan.append((length, rank, full * items, items, first, capacity - room))
                    open_by_room.setdefault(room - items * length, []).append((first, full))
                    rank, left = rank + full * items, left - full * items
                elif left:
                    plan.append((length, rank, left, left, first, capacity - room))
                    open_by_room.setdefault(room - left * length, []).append((first, 1))
                    full, left = 1, 0
                if count > full:
                    open_by_room[room].append((first + full, count - full))
        items = capacity // length
        for count, each in ((left // items, items), (min(1, left % items), left % items)):
            if count:
                plan.append((length, rank, count * each, each, sequences, 0))
                open_by_room.setdefault(capacity - each * length, []).append((sequences, count))
                sequences, rank = sequences + count, rank + count * each
    return plan


def pack(pieces: DataFrame, length_column: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity``.

    Lengths run from 1 to ``capacity``; rows of other or NULL lengths can't be
    packed and raise an error. Pieces of one length are ranked in groups of
    bounded size, so a length that many share doesn't meet in one task. The
    rows are written to the checkpoint folder first, as they are read twice.
    Existing columns named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    group, order = free_name(pieces, "rank_group"), free_name(pieces, "rank_order")
    rows = stored(pieces.select(*kept).withColumn(order, F.monotonically_increasing_id()))
    histogram = {r[0]: r[1] for r in rows.groupBy(length_column).count().limit(capacity + 2).collect()}
    if any(n is None or not 1 <= n <= capacity for n in histogram):
        raise ValueError(f"{length_column} must be from 1 to {capacity} in every row")
    groups = max(1, -(-max(histogram.values(), default=0) // ROWS_IN_GROUP))
    rows = rows.withColumn(group, F.pmod(F.xxhash64(order), F.lit(groups)))
    sizes = rows.groupBy(F.col(length_column).alias("l"), F.col(group).alias("g")).count()
    before = sizes.select("l", "g", (F.sum("count").over(Window.partitionBy("l").orderBy("g")) - F.col("count"))
                          .alias("before"))
    slots = spark.createDataFrame(plan_slots(histogram, capacity),
                                  "l long, first_rank long, n long, items long, first_sequence long, first_offset long")
    place = F.row_number().over(Window.partitionBy(length_column, group).orderBy(order)) - 1
    ranked = rows.withColumn("_place", place).alias("rows").join(
        before.alias("b"), (F.col(f"rows.{length_column}") == F.col("b.l")) & (F.col(f"rows.{group}") == F.col("b.g")))
    i = F.col("_place") + F.col("before") - F.col("first_rank")
    return ranked.join(F.broadcast(slots.alias("s")), (F.col(f"rows.{length_column}") == F.col("s.l")) & (i >= 0)
                       & (i < F.col("n"))).select(
        *[F.col(f"rows.{c}") for c in kept], (F.col("first_sequence") + F.floor(i / F.col("items"))).alias("sequence_id"),
        (F.col("first_offset") + i % F.col("items") * F.col("s.l")).alias("offset"))


def packed_documents_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack ``docs``; one row for each piece."""
    ranks = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return pack(cut_documents(docs, ranks, capacity=capacity), capacity=capacity)
