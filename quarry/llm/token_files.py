"""Token-id files compressed by a grammar of repeated pairs, with random access.

Documents are tokenised in the order of their ids. Consecutive ones form a
shard, and each shard is compressed by itself (Re-Pair): a pair of neighbouring
ids that occurs often gives way to a new symbol with a rule, then pairs of the
new sequence do, until no pair occurs often enough. All pairs at least a quarter
as frequent as the most frequent one are replaced in one pass, so a shard takes
a few passes instead of one for each rule.

A file holds the rules, how many ids each expands to, and the sequence that is
left. With these numbers a reader finds the symbols that cover any range of ids
and expands no others. Spark writes and reads the files as Parquet tables
of one row for each shard, so they can be in any store that Spark reaches.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.frames import prepare
from quarry.llm.words import row_blocks
from quarry.session import fresh_path
from quarry.sources.tables import read_table

SHARD_BYTES = 4 << 20  # of text, about a million ids
LEAST = 4  # a pair that occurs less often costs more than it saves
REMEMBERED = 400_000  # words whose ids a worker keeps
SHARD = ("part int, first long, doc_ids array<long>, lengths array<long>, terminals int, rules binary, "
         "rule_lengths binary, symbols binary")

# Kinds of bytes. No token runs over a change between two ASCII kinds, but for
# an apostrophe, which may belong to the letters after it. Other characters
# can merge with their neighbours, so texts aren't cut next to them.
_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _SPACE, _OTHER = range(6)
_LOWER = bytes(range(256)).lower()
_KIND = bytes(_LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit() else _APOSTROPHE if c == ord("'") else
              _SPACE if c in b" \t\n\v\f\r" else _SIGN for c in range(128)) + bytes([_OTHER]) * 128
_CUT = bytearray(256)  # at 8 * kind before + kind after
for _before, _after in ((_LETTER, [_DIGIT, _SIGN, _APOSTROPHE]), (_DIGIT, [_LETTER, _DIGIT, _SIGN, _APOSTROPHE]),
                        (_SIGN, [_LETTER, _DIGIT]), (_APOSTROPHE, [_DIGIT]), (_SPACE, range(6))):
    for _kind in _after:
        _CUT[8 * _before + _kind] = 1


def _mapped(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all items of runs, given by first place and length, one run after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class WordEncoder:
    """Ids of texts by a tokenizer that ignores case and white space, such as ``word_bpe_49k.json``.

    Texts are cut where no token can run on, and the library tokenises each
    different piece once. Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _tokenise(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each word. Words of letters are tokenised as one text, as the last tokens of words are marked."""
        whole = [w.isalpha() and w == w.lower() for w in words]
        letters, others = ([w for w, x in zip(words, whole) if x == y] for y in (True, False))
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, np.uint32)
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) == len(letters):
            ids = ids.tobytes()
            yield from ((w, ids[a:b]) for w, a, b in zip(letters, [0, *ends], ends))
        else:  # some letter stands for a letter and a sign
            others = words
        yield from ((w, array("I", e.ids).tobytes())
                    for w, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)))

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update(self._tokenise([w for w in words if w not in self.known]))
        return [self.known[w] for w in words]

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive UTF-8 texts, each with ``end_id`` after it, and how many each text has."""
        data = _mapped(data, _LOWER)
        kind = _mapped(data, _KIND)
        first = np.ones(len(data), bool)
        first[1:] = _mapped(kind[:-1] * np.uint8(8) + kind[1:], _CUT)
        first[offsets[offsets < len(data)]] = True
        kept = kind != _SPACE
        rows = np.searchsorted(np.flatnonzero(first & kept), offsets)
        data = data[kept]
        places = np.append(np.flatnonzero(first[kept]), len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(places) - 1,
                                      [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
        ids = [*self._ids(words.dictionary.to_pylist()), array("I", [end_id]).tobytes()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        word = np.insert(words.indices.to_numpy().astype(np.int64), rows[1:], len(ids) - 1)
        found = lengths[word]
        flat = np.frombuffer(b"".join(ids), np.uint32)[_ragged((np.cumsum(lengths) - lengths)[word], found)]
        ends = np.cumsum(found)[rows[1:] + np.arange(len(rows) - 1)]
        return flat, np.diff(ends, prepend=0)


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task of its own
    return WordEncoder(definition)


def compress(ids: np.ndarray, terminals: int, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules: symbol ``terminals + i`` stands for the pair ``rules[i]``.

    Counts of hashed pairs, which are never too low, leave few places where the
    exact counts matter.
    """
    symbols, rules, often = ids.astype(np.uint32), [np.zeros(0, np.uint64)], None
    n = terminals
    while len(symbols) > 1:
        left, right = symbols[:-1], symbols[1:]
        hashes = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(12)
        counts = np.bincount(hashes)
        often = max(least, (int(counts.max()) if often is None else often) // 4)
        place = np.flatnonzero(counts[hashes] >= often)
        pairs = left[place].astype(np.uint64) << np.uint64(32) | right[place]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(pairs) else np.zeros(1, np.int64)
        new = ordered[edges[:-1][np.diff(edges) >= often]]
        if len(new):
            rule = np.minimum(np.searchsorted(new, pairs), len(new) - 1)
            chosen = new[rule] == pairs
            place, rule = place[chosen], rule[chosen]
            # Of chosen pairs that overlap, every other one is replaced.
            turn = np.arange(len(place))
            fresh = np.append(True, np.diff(place) > 1)
            chosen = (turn - np.maximum.accumulate(np.where(fresh, turn, 0))) % 2 == 0
            place, rule = place[chosen], rule[chosen]
            symbols[place] = rule + n
            symbols = np.delete(symbols, place + 1)
            rules.append(new)
            n += len(new)
        if often == least:
            break
    flat = np.concatenate(rules)
    return symbols, np.stack([flat >> np.uint64(32), flat & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)


def rule_lengths(rules: np.ndarray, terminals: int) -> np.ndarray:
    """How many ids each rule expands to. A rule only names earlier ones."""
    lengths = np.zeros(len(rules), np.int64)
    while len(rules) and not lengths.all():
        parts = np.where(rules < terminals, 1, lengths[np.maximum(rules, terminals).astype(np.int64) - terminals])
        lengths = np.where(parts.all(axis=1), parts.sum(axis=1), 0)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, terminals: int) -> np.ndarray:
    """The ids that ``symbols`` stand for. Each rule they need is expanded once."""
    used, place = np.unique(symbols, return_inverse=True)
    flat = used
    while len(deep := np.flatnonzero(flat >= terminals)):
        wide = np.ones(len(flat), np.int64)
        wide[deep] = 2
        at = np.cumsum(wide) - wide
        grown = np.repeat(flat, wide)
        grown[at[deep]], grown[at[deep] + 1] = rules[flat[deep] - terminals].T
        flat = grown
    wide = symbol_lengths(used, lengths, terminals)
    return flat[_ragged((np.cumsum(wide) - wide)[place], wide[place])]


def symbol_lengths(symbols: np.ndarray, lengths: np.ndarray, terminals: int) -> np.ndarray:
    return np.concatenate([[1], lengths])[np.maximum(symbols.astype(np.int64) - terminals + 1, 0)]


def expand_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, terminals: int, first: int, last: int) -> np.ndarray:
    """The ids from place ``first`` up to ``last``; symbols that don't cover them stay packed."""
    ends = np.cumsum(symbol_lengths(symbols, lengths, terminals))
    a, b = np.searchsorted(ends, first, "right"), np.searchsorted(ends, last, "left") + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, lengths, terminals)[first - before:last - before]


def _shards(batches, definition, end_id: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    encoder, part, first = _encoder(definition.value), TaskContext.get().partitionId(), 0
    for batch in batches:
        for row, data, offsets in row_blocks(batch.column(1), shard_bytes):
            ids, lengths = encoder.encode(data, offsets, end_id)
            terminals = max(encoder.size, end_id + 1)
            symbols, rules = compress(ids, terminals)
            values = [part, first, batch.column(0).slice(row, len(lengths)).to_pylist(), lengths.tolist(), terminals,
                      rules.tobytes(), rule_lengths(rules, terminals).tobytes(), symbols.tobytes()]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 3]
            yield pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], [f.split()[0] for f in SHARD.split(", ")])
            first += int(lengths.sum())


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", shard_bytes: int = SHARD_BYTES) -> None:
    """Tokenise ``docs`` in ascending order of their ids and write compressed files to the new folder ``path``.

    ``definition`` is the content of a tokenizer's JSON file, see ``WordEncoder``.
    A shard takes whole documents with about ``shard_bytes`` of text.
    Each document ends with ``end_id``; NULL and empty texts have nothing else.
    Rows without an id come first; rows that share an id are ordered by their text.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shards = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        lambda b: _shards(b, shared, end_id, shard_bytes), SHARD)
    # A row holds a whole shard, so the writer looks at its memory after each one.
    shards.write.option("parquet.page.size.row.check.min", 1).parquet(path)


def token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of the files in ``path``; ``start`` counts the ids in all shards before each."""
    shards = spark.read.parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = shards.groupBy("part").agg(F.sum(size).alias("ids"))  # as many rows as tasks wrote files
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    return shards.join(F.broadcast(parts.select("part", before.alias("before"))), "part").withColumn(
        "start", F.col("before") + F.col("first")).drop("before")


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Start, document ids, lengths and (symbols, rules, lengths of rules, terminals) of each shard."""
    for row in batch.to_pylist():
        grammar = (np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["rules"], np.uint32).reshape(-1, 2),
                   np.frombuffer(row["rule_lengths"], np.int64), row["terminals"])
        yield row["start"], row["doc_ids"], row["lengths"], grammar


def _documents(batches):
    for batch in batches:
        for start, docs, lengths, grammar in _unpack(batch):
            ids = expand(*grammar)
            ends = np.cumsum(lengths)
            places = np.concatenate([[0], ends]).astype(np.int64)
            packed = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(places * 4), pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(places[:-1] + start), pa.array(lengths, pa.int64()),
                                   packed.cast(pa.binary())], ["doc_id", "start", "n_tokens", "token_ids"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: doc_id, start (ids before it), n_tokens, token_ids (little-endian, 32 bits each)."""
    prepare(spark)
    return token_shards(spark, path).mapInArrow(_documents, "doc_id long, start long, n_tokens long, token_ids binary")


def _ranges(batches, first: int, last: int):
    for batch in batches:
        for start, _, lengths, grammar in _unpack(batch):
            a, b = max(first - start, 0), min(last - start, sum(lengths))
            ids = expand_range(*grammar, a, b)
            yield pa.record_batch([pa.array([start + a]), pa.array([ids.astype("<u4").tobytes()], pa.binary())], ["start", "token_ids"])


def read_range(spark: SparkSession, path: str, start: int, length: int) -> DataFrame:
    """The ids from place ``start`` on, in pieces (start, token_ids), one for each shard that holds some of them."""
    prepare(spark)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    shards = token_shards(spark, path).filter((F.col("start") < start + length) & (F.col("start") + size > start))
    return shards.mapInArrow(lambda b: _ranges(b, start, start + length), "start long, token_ids binary")


def token_files_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token-id files and read them back: their places, lengths and checksums."""
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    path = fresh_path(spark, "token-ids")
    write_token_files(read_table(spark, folder, "documents"), path, definition, end_id=2)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
