"""Document fingerprints from terms of middling document frequency (I-Match).

Very common terms say nothing about a document, and very rare ones are often
typing errors, so only terms within a band of inverse document frequency count.
One hash over all of them would change with any edit. Each of several random
subsets of that lexicon therefore gives a hash of its own, over the sorted
distinct terms of the document that fall into it. Subsets come in levels, from
a quarter of the lexicon to a thousandth, so that short and long documents both
have subsets that hold one or two of their terms; those survive an edit about
as often as the terms of both texts agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.frames import prepare, with_fields
from quarry.llm.words import hash_words, mix, row_blocks, split_words

LEVELS = 5
SUBSETS = 16  # in each level; level n keeps one term in 4**n
ENOUGH = 6  # subsets with terms that a likeness needs before it leaves out denser levels


@dataclass(frozen=True)
class Lexicon:
    """The term buckets in use, as a bit map of fixed size."""

    bits: int
    members: bytes


def _terms(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of the distinct terms of each row, sorted."""
    starts, ends, bounds = split_words(data, offsets)
    buckets = (hash_words(data, starts, ends) >> np.uint64(64 - bits)).astype(np.int64)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    terms = np.unique((rows << bits) | buckets)
    return terms >> bits, terms & ((1 << bits) - 1)


def _count_terms(batches, bits: int):
    """Documents for each term bucket in one partition; bucket -1 counts all documents."""
    counts = np.zeros((1 << bits) + 1, np.int64)
    for batch in batches:
        counts[-1] += batch.num_rows
        for _, data, offsets in row_blocks(batch.column(0)):
            counts[:-1] += np.bincount(_terms(data, offsets, bits)[1], minlength=1 << bits)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(np.where(used == 1 << bits, -1, used)), pa.array(counts[used])],
                          ["bucket", "documents"])


def build_lexicon(docs: DataFrame, text_column: str = "text", least: float = 0.001, most: float = 0.2,
                  bits: int = 18) -> Lexicon:
    """The terms that between ``least`` and ``most`` of all documents hold, from every document.

    Terms are hashed to ``2**bits`` buckets, so the lexicon has the same size for
    any corpus. An empty table gives an empty lexicon.
    """
    prepare(docs.sparkSession)
    counts = (docs.select(text_column).mapInArrow(lambda b: _count_terms(b, bits), "bucket long, documents long")
              .groupBy("bucket").agg(F.sum("documents").alias("documents")))
    total = docs.count()
    used = counts.filter(F.col("bucket") >= 0).filter(
        F.col("documents").between(max(2.0, least * total), most * total)).select("bucket").toArrow()
    members = np.zeros(1 << bits, bool)
    members[used["bucket"].to_numpy()] = True
    return Lexicon(bits, np.packbits(members).tobytes())


def _codes(column: pa.Array, lexicon: Lexicon, members: np.ndarray) -> np.ndarray:
    """16 bits for each row and subset; 0 where the subset has none of the row's terms."""
    out = np.zeros((len(column), LEVELS * SUBSETS), np.uint16)
    for at, data, offsets in row_blocks(column):
        rows, terms = _terms(data, offsets, lexicon.bits)
        kept = members[terms]
        rows, terms = rows[kept], terms[kept].astype(np.uint64)
        if not len(rows):
            continue
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        values = mix(terms, 7)
        for group in range(LEVELS * SUBSETS // 4):
            draws = mix(terms, 1000 + group)
            for part in range(4):
                subset = 4 * group + part
                chosen = (draws >> np.uint64(16 * part)) & np.uint64(4 ** (subset // SUBSETS + 1) - 1) == 0
                sums = np.add.reduceat(values * chosen, first)
                codes = (mix(sums, 8) >> np.uint64(48)).astype(np.uint16)
                out[at + rows[first], subset] = np.where(sums == 0, 0, np.maximum(codes, 1))
    return out


def _fingerprint(batches, columns: dict[str, int], lexicon: Lexicon, schema: pa.Schema):
    import hashlib

    members = np.unpackbits(np.frombuffer(lexicon.members, np.uint8)).astype(bool)
    for batch in batches:
        out = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        for name, at in columns.items():
            codes = _codes(batch.column(at), lexicon, members)
            hexed = codes.astype(">u2").tobytes().hex()
            width = 4 * codes.shape[1]
            prints = [hexed[i:i + width] for i in range(0, len(hexed), width)]
            for i in np.flatnonzero(~codes.any(axis=1)):  # no term of the lexicon: only equal texts agree
                text = batch.column(at)[int(i)].as_py() or ""
                prints[i] = "=" + hashlib.sha256(text.encode()).hexdigest()
            out[name] = pa.array(prints, pa.string())
        yield pa.record_batch([out[name] for name in schema.names], schema=schema)


def add_fingerprints(df: DataFrame, lexicon: Lexicon, columns: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint of each text column; ``columns`` maps new names to text columns.

    Equal texts have equal fingerprints; NULL counts as empty. A text without
    any term of the lexicon has the hash of the whole text as its fingerprint.
    New columns replace columns of the same names.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    prepare(df.sparkSession)
    out = with_fields(df.schema, **{name: T.StringType() for name in columns})
    places = {name: df.columns.index(text) for name, text in columns.items()}
    arrow = to_arrow_schema(out)
    return df.mapInArrow(lambda b: _fingerprint(b, places, lexicon, arrow), out)


def _likeness(left: str, right: str) -> float:
    if left == right:
        return 1.0
    if left[0] == "=" or right[0] == "=":
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u2").reshape(LEVELS, SUBSETS) for x in (left, right))
    used, same = ((a | b) > 0).sum(axis=1), ((a == b) & (a > 0)).sum(axis=1)
    among = agree = 0
    for level in reversed(range(LEVELS)):  # from the sparsest
        among, agree = among + used[level], agree + same[level]
        if among >= ENOUGH:
            break
    return float(agree / among)


def add_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with the likeness, 0 to 1, of two fingerprint columns for each new name in ``pairs``.

    It is the share of lexicon subsets that give both texts the same hash,
    among the sparsest subsets in which either text has terms.
    """
    prepare(df.sparkSession)

    @F.pandas_udf("double")
    def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_likeness(a, b) for a, b in zip(left, right)], dtype="float64")

    return df.withColumns({name: likeness(*map(F.col, both)) for name, both in pairs.items()})
