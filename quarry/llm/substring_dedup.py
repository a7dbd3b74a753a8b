"""Removal of long passages that earlier documents already hold.

A passage is a window of ``window`` consecutive words. Counting every window
exactly would shuffle a row for each word of the corpus, so a count-min sketch
goes first:

1. Each window is represented by its anchor, the least hash among its runs of
   ``gram`` words. Equal windows have equal anchors, and neighbouring windows
   mostly share one, so a document has about one anchor for twenty words. Each
   partition counts its anchors in the cells of a sketch; the sums of the
   partition sketches never underestimate how many documents hold a window.
2. Only windows whose every cell was counted twice or more are grouped
   exactly, by 80 bits of hash. A window that repeats is always among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.frames import free_name, prepare, stored, with_fields
from quarry.llm.words import (hash_runs, hash_words, mix, row_blocks, sliding_minimum, split_words)
from quarry.sources.tables import read_table

SKETCH_ROWS = 2
SLICE_BITS = 20


def _anchors(words: np.ndarray, window: int, gram: int) -> np.ndarray:
    return sliding_minimum(hash_runs(words, gram, seed=11), window - gram + 1)


def _whole_windows(bounds: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Positions at which a window lies within one row."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return np.flatnonzero(rows[:n_words - window + 1] == rows[window - 1:]) if n_words >= window \
        else np.zeros(0, np.int64)


def _cells(anchors: np.ndarray, width_bits: int) -> Iterator[np.ndarray]:
    for row in range(SKETCH_ROWS):
        yield (mix(anchors, 100 + row) >> np.uint64(64 - width_bits)).astype(np.int64)


def _sketch(batches, window: int, gram: int, width_bits: int):
    """The cells that each document counts up, once for each of its different anchors."""
    for batch in batches:
        for _, data, offsets in row_blocks(batch.column(0)):
            starts, ends, bounds = split_words(data, offsets)
            at = _whole_windows(bounds, len(starts), window)
            if not len(at):
                continue
            anchors = _anchors(hash_words(data, starts, ends), window, gram)[at]
            rows = np.searchsorted(bounds, at, "right").astype(np.uint64)
            _, first = np.unique(anchors ^ mix(rows), return_index=True)
            for row, cells in enumerate(_cells(anchors[first], width_bits)):
                yield pa.record_batch([pa.array(cells + (row << width_bits))], ["cell"])


def _pack(table: pa.Table) -> pa.Table:
    """The cells of one slice as a bit map."""
    bits = np.zeros(1 << SLICE_BITS, bool)
    bits[table["cell"].to_numpy() & ((1 << SLICE_BITS) - 1)] = True
    return pa.table({"slice": table["slice"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})


def _repeated_cells(texts: DataFrame, window: int, gram: int, width_bits: int, map_bits: int) -> np.ndarray:
    """One bit map for each row of the sketch: the cells counted at least twice.

    The maps have up to ``2**map_bits`` bits each, whatever the size of the
    corpus. They are cut from the front bits of the cell numbers, and sized so
    that about one bit in sixteen is set.
    """
    counted = (texts.mapInArrow(lambda b: _sketch(b, window, gram, width_bits), "cell long")
               .groupBy("cell").count().filter("count >= 2").select("cell"))
    counted = stored(counted)
    bits = min(map_bits, max(SLICE_BITS, (counted.count() * 8).bit_length()))
    folded = counted.select(F.shiftright("cell", width_bits - bits).alias("cell"))
    packed = (folded.withColumn("slice", F.shiftright("cell", SLICE_BITS)).distinct()
              .groupBy("slice").applyInArrow(_pack, "slice long, bits binary"))
    maps = np.zeros((SKETCH_ROWS << bits) >> 3, np.uint8)
    for row in packed.toLocalIterator():
        at = row["slice"] << (SLICE_BITS - 3)
        maps[at:at + (1 << (SLICE_BITS - 3))] = np.frombuffer(row["bits"], np.uint8)
    return maps.reshape(SKETCH_ROWS, -1)


def _estimated_repeated(anchors: np.ndarray, maps: np.ndarray) -> np.ndarray:
    bits = (maps.shape[1] * 8).bit_length() - 1
    found = np.ones(len(anchors), bool)
    for bitmap, cells in zip(maps, _cells(anchors, bits)):
        found &= (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return found


def _candidates(batches, window: int, gram: int, maps):
    """The windows estimated to repeat, with their hashes and places."""
    for batch in batches:
        ids, keys = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
        for row, data, offsets in row_blocks(batch.column(2)):
            starts, ends, bounds = split_words(data, offsets)
            at = _whole_windows(bounds, len(starts), window)
            if not len(at):
                continue
            words = hash_words(data, starts, ends)
            at = at[_estimated_repeated(_anchors(words, window, gram)[at], maps.value)]
            owner = np.searchsorted(bounds, at, "right") - 1
            yield pa.record_batch(
                [pa.array(hash_runs(words, window, seed=21)[at].view(np.int64)),
                 pa.array((hash_runs(words, window, seed=31)[at] >> np.uint64(48)).astype(np.int32)),
                 pa.array(ids[row + owner].astype(np.int64)), pa.array(keys[row + owner]),
                 pa.array((at - bounds[owner]).astype(np.int32))],
                ["h1", "h2", "id", "key", "place"])


def _cut(batches, text: int, places: int, schema: pa.Schema, window: int):
    """Take the covered words out of each text and count words."""
    for batch in batches:
        n_words, n_removed, texts = [], [], batch.column(text).to_pylist()
        covered = batch.column(places)
        has_cover = covered.is_valid().to_numpy(zero_copy_only=False)
        for row, data, offsets in row_blocks(batch.column(text)):
            starts, _, bounds = split_words(data, offsets)
            counts = np.diff(bounds)
            removed = np.zeros(len(counts), np.int64)
            for i in np.flatnonzero(has_cover[row:row + len(counts)]):
                change = np.zeros(counts[i] + 1, np.int64)
                at = np.unique(covered[row + i].values.to_numpy())
                change[at] += 1
                change[at + window] -= 1
                gone = np.cumsum(change)[:-1] > 0
                removed[i] = gone.sum()
                own = np.append(starts[bounds[i]:bounds[i + 1]], offsets[i + 1])
                keep = np.concatenate([np.ones(own[0] - offsets[i], bool), np.repeat(~gone, np.diff(own))])
                texts[row + i] = data[offsets[i]:offsets[i + 1]][keep].tobytes().decode()
            n_words.append(counts)
            n_removed.append(removed)
        columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        columns |= {batch.schema.names[text]: pa.array(texts, schema.field(batch.schema.names[text]).type),
                    "n_words": pa.array(np.concatenate([*n_words, []]).astype(np.int64)),
                    "n_removed": pa.array(np.concatenate([*n_removed, []]).astype(np.int64))}
        yield pa.record_batch([columns[name] for name in schema.names], schema=schema)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 50, gram: int = 10, width_bits: int = 36,
                             map_bits: int = 29) -> DataFrame:
    """``docs`` without the words of any window that also starts in a document of smaller id.

    All windows are judged on the texts as given. The result has the columns of
    ``docs``, with the text cut, and ``n_words`` and ``n_removed``; these two
    replace columns of the same names. White space after a removed word goes
    with it; texts that lose nothing stay as they are.

    NULL and empty texts have no words and stay. Rows without an id lose
    nothing and take nothing from others. Rows that share an id never take
    from each other. ``width_bits`` is the width of each sketch row and
    ``map_bits`` bounds the broadcast maps (64 MiB each at 29); where either is
    too narrow for a corpus, more windows are grouped and the result is the same.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    prepare(spark)
    key, places = free_name(docs, "row_key"), free_name(docs, "covered_places")
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    texts = texts.filter("id is not null and text is not null")
    maps = spark.sparkContext.broadcast(
        _repeated_cells(texts.select("text"), window, gram, width_bits, map_bits))
    windows = texts.mapInArrow(lambda b: _candidates(b, window, gram, maps),
                               "h1 long, h2 int, id long, key long, place int")
    firsts = (windows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .filter("first < last").select("h1", "h2", "first"))
    covered = (windows.join(firsts, ["h1", "h2"]).filter("id > first")
               .groupBy(F.col("key").alias(key)).agg(F.collect_list("place").alias(places)))
    joined = docs.withColumn(key, F.xxhash64(id_column, text_column)).join(covered, key, "left").drop(key)
    out = with_fields(docs.schema, n_words=T.LongType(), n_removed=T.LongType())
    text_at, places_at, arrow = joined.columns.index(text_column), joined.columns.index(places), to_arrow_schema(out)
    return joined.mapInArrow(lambda b: _cut(b, text_at, places_at, arrow, window), out)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 50-word passages of earlier documents are removed, as a digest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
