"""Token-id files against plain tokenising, on texts made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import token_files
from quarry.llm.words import string_buffers

MIXED = "aAbsSdDtTrReEvVmMlL''''..,(57 \t\n\x0b\x1c\x85\xa0́ÅéßİſK日😀_-<|>"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def plain_ids(encoder, text):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_pieces_give_the_ids_of_whole_texts(definition):
    encoder, draw = token_files.WordEncoder(definition), random.Random(5)
    texts = ["".join(draw.choice(MIXED) for _ in range(draw.randint(0, 30))) for _ in range(20_000)]
    texts += ["<|endoftext|> it's 'tis ,'s", "", None]
    ids, lengths = encoder.encode(*string_buffers(pa.array(texts)), end_id=2)
    expected = [plain_ids(encoder, t) for t in texts]
    assert lengths.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("ids", [[], [1], [1] * 1000, [1, 2] * 9, [1, 1, 2] * 50 + [3] * 7,
                                 np.random.default_rng(1).integers(0, 9, 5000).tolist()])
def test_grammar_gives_back_all_ids_and_any_range(ids):
    symbols, rules = token_files.compress(np.array(ids, np.uint32), terminals=10)
    grammar = symbols, rules, token_files.rule_lengths(rules, 10), 10
    assert token_files.expand(*grammar).tolist() == ids
    for first, last in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) // 2, len(ids) // 2)):
        assert token_files.expand_range(*grammar, first, last).tolist() == ids[first:last]
    assert len(ids) < 18 or len(symbols) < len(ids)


def test_files_hold_all_documents_in_order(spark, tmp_path, definition):
    encoder = token_files.WordEncoder(definition)
    rows = [(i, " ".join(f"word{i * j % 7}" for j in range(i % 50))) for i in range(300)]
    rows += [(-5, None), (400, "same"), (400, "same"), (401, "long words " * 40_000), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in random.Random(2).sample(rows, len(rows))],
                                 "doc_id long, text string, part int, symbols string")  # names that the files use
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs.repartition(5), path, definition, end_id=2, shard_bytes=300)
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    flat = []
    for row, (_, text) in zip(found, rows):
        assert row.start == len(flat)
        flat += plain_ids(encoder, text)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == flat[row.start:] and row.n_tokens == len(flat) - row.start
    pieces = sorted(token_files.read_range(spark, path, 1000, 5000).collect())
    assert pieces[0].start == 1000 and len(pieces) > 1
    assert np.frombuffer(b"".join(p.token_ids for p in pieces), "<u4").tolist() == flat[1000:6000]


def test_empty_table(spark, tmp_path, definition):
    path = str(tmp_path / "ids")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, definition, end_id=2)
    assert token_files.read_documents(spark, path).count() == 0
