"""Encoding, decoding and token files against the tokenizers library."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshore.llm import bpe, token_files
from lakeshore.session import ship_package

TEXTS = [None, "", " ", "\n", "a", "  a  b \n\n c\t\td ", "don't we'll 's  123 4567", "ñandú 日本語 😀😀 　 \xa0a\x1c b\x85c",
         "<|endoftext|>", "x <|endoftext|> y<|endoftext|>", "a" * 3000, "aaaa aaaaa aaaaaaa", "word " * 5000, "    def f(x):\n        return x  "]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary)


def test_automaton_encodes_and_decodes_like_the_library(vocabulary, library):
    built, draw = bpe.automaton(vocabulary), random.Random(1)
    mixed = ["".join(draw.choices("ab 'st\n\té日.1  ", k=draw.randint(1, 60))) for _ in range(3000)]
    for text in [*filter(None, TEXTS), *mixed]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert built.encode(text) == ids
        assert built.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_digests_and_ids(spark, vocabulary, library):
    ship_package(spark)
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    ids = {i if i else None: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.ids for r in bpe.encode_documents(docs, vocabulary).collect()} == ids
    for row in bpe.bpe_digests(docs, vocabulary).collect():
        own = ids[row.doc_id]
        assert row.n_tokens == len(own)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[row.doc_id or 0] or "").encode()).hexdigest()


def test_token_files_give_back_every_document(spark, vocabulary, library):
    ship_package(spark)
    rows = [(i * 3, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (6, "again")]
    random.Random(2).shuffle(rows)
    files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert [-1 if r.doc_id is None else r.doc_id for r in got] == sorted(-1 if i is None else i for i, _ in rows)
    expected = sorted((-1 if i is None else i, zlib.crc32(np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()))
                      for i, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in got) == expected
    empty = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary)
    assert token_files.read_token_files(empty).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [3, 3, 9, 1000000], list(range(0, 5000, 7)), [2 ** 40, 2 ** 41]])
def test_elias_fano_selects_every_value(values):
    held = token_files.EliasFano.of(np.array(values, np.int64))
    assert held.select(np.arange(len(values))).tolist() == values
    if len(values) > 100:
        assert len(held.low) + len(held.high) < len(values)
