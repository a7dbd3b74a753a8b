"""Byte-level BPE: text to token ids and back.

A text's tokens are found without replaying merges. An Aho-Corasick automaton,
over bytes written as Latin-1 characters, lists every vocabulary token at every
place of a word. From the left, the longest token is taken; if it can't follow
the one before, the next shorter is tried, and if none can, the one before is
taken back. Two tokens can stand side by side exactly if BPE applied to both
together yields these two; a sequence whose neighbours all agree is the one
that the merges produce. The answers for pairs are remembered, and no place is
visited twice, so the time is linear.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import struct
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.frames import prepare, with_fields
from quarry.sources.tables import read_table

#: How texts are split before BPE; no token reaches across a split. This is the pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
REMEMBERED = 300_000  # entries of a worker's tables; what was used since the last clearing is kept


def split_chunks(text: str) -> list[str]:
    """Parts of ``text`` that can be encoded one by one; cheap, and made to recur.

    A single blank or line feed always starts a new match of the split
    pattern, so texts are cut there. Longer white space is left to the pattern.
    """
    if "\0" in text or _LONG_SPACE.search(text):
        return _SPLIT.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the text of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class BytePairEncoder:
    """Encodes pieces of text by a table of token ranks, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pairs: dict[int, bool] = {}  # by left << 32 | right
        self._halves: dict[int, list[int]] = {}  # what a token was merged from
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()

    def merge(self, piece: bytes, until: int = 1) -> list[int]:
        """BPE by its definition: join the neighbours of lowest rank until none, or ``until`` parts, are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > until:
            rank, i = min((self.ranks.get(a + b, len(self.ranks) + 1 << 32), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if parts[i] + parts[i + 1] not in self.ranks:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def _agree(self, left: int, right: int) -> bool:
        if len(self._pairs) >= 2 * REMEMBERED:
            self._pairs.clear()
        known = self._pairs[left << 32 | right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging both tokens' bytes together gives these two tokens.

        Goes back through the merges next to the border, the latest first. The
        neighbours there must not have been due to merge before the one undone;
        of equal merges, the leftmost comes first.
        """
        tokens, ranks, halves = self.tokens, self.ranks, self._halves
        due = len(ranks) + 1 << 32
        while True:
            if ranks.get(tokens[left] + tokens[right], due) < due:
                return False
            latest = left if left > right else right
            if len(tokens[latest]) == 1:
                return True
            if latest not in halves:
                halves[latest] = self.merge(tokens[latest], until=2)
            if left > right:
                due, left = left, halves[left][1]
            else:
                due, right = right + 1, halves[right][0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text = piece.decode("latin-1")
        known = self._pairs.get
        longest: list[int] = []
        before = -1
        for _, (_, rank) in self._automaton.iter_long(text):
            if before >= 0:
                fits = known(before << 32 | rank)
                if not (self._agree(before, rank) if fits is None else fits):
                    return self._backtrack(text)
            longest.append(rank)
            before = rank
        return longest

    def _backtrack(self, text: str) -> list[int]:
        """For pieces whose longest matches don't all agree."""
        options: list[list[tuple[int, int]]] = [[] for _ in text]  # by start, shortest first
        for end, match in self._automaton.iter(text):
            options[end - match[0] + 1].append(match)
        known = self._pairs.get
        taken: list[int] = []
        starts: list[int] = []
        at, size = 0, len(text)
        dead = bytearray(size + 1)  # places from which no way leads on
        while at < size:
            left = options[at]
            while left:
                length, rank = left.pop()
                if dead[at + length]:
                    continue
                if taken:
                    fits = known(taken[-1] << 32 | rank)
                    if not (self._agree(taken[-1], rank) if fits is None else fits):
                        continue
                taken.append(rank)
                starts.append(at)
                at += length
                break
            else:
                dead[at] = 1
                at = starts.pop()
                taken.pop()
        return taken


class _Chunks(dict):
    """Encoded chunks as little-endian 32-bit ids, made when first asked for."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder
        self.packed = {rank: struct.pack("<I", rank) for rank in encoder.tokens}
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        made = self.older.get(chunk)
        if made is None:
            pieces = [chunk] if chunk[1:].isalpha() and chunk.isascii() and chunk[0] == " " else _SPLIT.findall(chunk)
            if len(pieces) > 1:  # such as a word and its comma; the word recurs without it
                made = b"".join(map(self.__getitem__, pieces))
            else:
                made = b"".join(map(self.packed.__getitem__, self.encoder.encode_piece(chunk.encode())))
        self[chunk] = made
        return made


@functools.lru_cache(2)
def _chunks(ranks: bytes) -> _Chunks:
    return _Chunks(BytePairEncoder(read_ranks(ranks)))


def _in_parts(batches, rows: int = 500):
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _replaced(batch: pa.RecordBatch, name: str, values: pa.Array, schema: pa.Schema) -> pa.RecordBatch:
    columns = {c: batch.column(i) for i, c in enumerate(batch.schema.names)} | {name: values}
    return pa.record_batch([columns[c] for c in schema.names], schema=schema)


def _encode(batches, text: int, name: str, ranks, schema: pa.Schema):
    chunks = _chunks(ranks.value)
    for batch in _in_parts(batches):
        ids = [b"".join(map(chunks.__getitem__, split_chunks(t))) if t else b"" for t in batch.column(text).to_pylist()]
        yield _replaced(batch, name, pa.array(ids, pa.binary()), schema)


def _decode(batches, ids: int, name: str, ranks, schema: pa.Schema):
    tokens = _chunks(ranks.value).encoder.tokens
    for batch in _in_parts(batches):
        texts = [b"".join(map(tokens.__getitem__, np.frombuffer(x or b"", "<u4").tolist()))
                 for x in batch.column(ids).to_pylist()]
        yield _replaced(batch, name, pa.array(texts, pa.binary()), schema)


def _apply(df: DataFrame, function, source: str, name: str, ranks: bytes) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    prepare(df.sparkSession)
    out = with_fields(df.schema, **{name: T.BinaryType()})
    at, arrow, shared = df.columns.index(source), to_arrow_schema(out), df.sparkSession.sparkContext.broadcast(ranks)
    return df.mapInArrow(lambda b: function(b, at, name, shared, arrow), out)


def encode_texts(df: DataFrame, ranks: bytes, text_column: str = "text", name: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text, as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a ``.tiktoken`` file. Strings that look like
    special tokens are ordinary text. NULL and empty texts have no ids. A
    column called ``name`` is replaced.
    """
    return _apply(df, _encode, text_column, name, ranks)


def decode_ids(df: DataFrame, ranks: bytes, ids_column: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``df`` with the bytes that each row's token ids stand for; NULL counts as no ids."""
    return _apply(df, _decode, ids_column, name, ranks)


def token_ids_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    ranks = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_ids(encoded, ranks).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
