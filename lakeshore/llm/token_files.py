"""Token ids in binary files, with document boundaries in near-minimal space.

A file holds, little-endian and in this order:

* the ids of its documents, one after another, as unsigned 16-bit integers where the
  vocabulary allows, else 32-bit;
* two Elias-Fano sequences, one of the positions where documents end, one of their ids
  (less the smallest of them): the low bits of all numbers packed together, then a bit
  string with a one for each number at its high part plus its rank;
* a JSON trailer with the sizes of all parts, and its length in the last 8 bytes.

An Elias-Fano sequence of n numbers up to u takes about 2 + log2(u / n) bits a number.
The k-th one of the bit string gives the k-th number, so the bounds of any document come
from two look-ups.

Files are written by tasks over ranges of ``doc_id`` and named only in the rows that
successful tasks return, so a lost or repeated task leaves no trace in the result.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.units import UnitMemo
from lakeshore.session import materialize, work_dir



class EliasFano:
    """A non-decreasing sequence of natural numbers."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        self._before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values, n = np.asarray(values, np.uint64), len(values)
        most = int(values[-1]) if n else 0
        width = max(0, (most // max(n, 1)).bit_length() - 1)
        bits = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros((most >> width) + n + 1, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(bits, bitorder="little"), np.packbits(high, bitorder="little"))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The numbers at the given ranks."""
        ranks = np.asarray(ranks, np.int64)
        byte = np.searchsorted(self._before, ranks, side="right") - 1
        bits = np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little")
        inside = (np.cumsum(bits, axis=1) == (ranks - self._before[byte] + 1)[:, None]).argmax(axis=1)
        value = (byte * 8 + inside - ranks) << self.low_bits
        for i in range(self.low_bits):
            at = ranks * self.low_bits + i
            value |= ((self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.int64) << i
        return value


class TokenFile:
    """Reads one file through any file system that pyarrow knows."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "little")
        head = json.loads(self._file.read_at(length, size - 8 - length))
        at = head["ids_bytes"]
        self.width, self.docs, self.unnamed, self.base = head["width"], head["docs"], head["unnamed"], head["first_id"]
        self._sequences = []
        for count, low_bits, low, high in head["sequences"]:
            self._sequences.append(EliasFano(count, low_bits, np.frombuffer(self._file.read_at(low, at), np.uint8),
                                             np.frombuffer(self._file.read_at(high, at + low), np.uint8)))
            at += low + high

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Where documents ``first`` to ``last - 1`` start, and where the last one ends."""
        ends = self._sequences[0].select(np.arange(max(first - 1, 0), last))
        return ends if first else np.concatenate([[0], ends])

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        named = self._sequences[1].select(np.arange(max(first - self.unnamed, 0), max(last - self.unnamed, 0)))
        return [None] * max(0, min(last, self.unnamed) - first) + (named + self.base).tolist()

    def ids(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")


def _write(uri: str, width: int, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Writes one file; its numbers of documents and of ids."""
    system, name = fs.FileSystem.from_uri(uri)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    ends, names, total, unnamed = [], [], 0, 0
    with system.open_output_stream(name) as out:
        for doc_id, ids in documents:
            out.write(ids)
            total += len(ids) // width
            ends.append(total)
            if doc_id is None:
                unnamed += 1
            else:
                names.append(doc_id)
        first = names[0] if names else 0
        parts = [EliasFano.of(np.array(ends)), EliasFano.of(np.array(names, np.int64) - first)]
        for part in parts:
            out.write(part.low.tobytes())
            out.write(part.high.tobytes())
        head = json.dumps({"width": width, "docs": len(ends), "unnamed": unnamed, "first_id": first, "ids_bytes": total * width,
                           "sequences": [[p.count, p.low_bits, len(p.low), len(p.high)] for p in parts]}).encode()
        out.write(head)
        out.write(len(head).to_bytes(8, "little"))
    return len(ends), total


_ENCODERS: dict[int, Callable[[str], bytes]] = {}


def library_encoder(vocabulary: str, end_id: int) -> tuple[int, Callable[[str], bytes]]:
    """Bytes per id, and a function from a text to its ids, with the end id, as bytes.

    The tokenizers library does the encoding; units that repeat are encoded once."""
    from tokenizers import Tokenizer

    key = hash(vocabulary)
    width = 2 if json.loads(vocabulary)["model"]["vocab"].__len__() <= 1 << 16 else 4
    if key not in _ENCODERS:
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = [t["content"] for t in json.loads(vocabulary).get("added_tokens", [])]

        def direct(text: str) -> bytes:
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, f"<u{width}").tobytes()

        memo = UnitMemo(direct)

        def encode(text: str) -> bytes:
            return direct(text) if any(s in text for s in special) else memo.text(text)

        _ENCODERS[key] = encode
    end = end_id.to_bytes(width, "little")
    return width, lambda text: (_ENCODERS[key](text) if text else b"") + end


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Encodes every text of ``docs`` (``doc_id, text``) into files in ascending order of
    ``doc_id``, nulls first; each document ends with ``end_id``, so an empty or null text
    has one id.  Returns ``path, docs, tokens, start`` per file, ``start`` being the ids
    in all files before it.  The files lie under the session's shared folder."""
    folder = work_dir(docs.sparkSession, "token-files")
    folder = "file://" + folder.removeprefix("file:").removeprefix("//") if folder.startswith(("file:", "/")) else folder
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width, encode = library_encoder(shared.value, end_id)
        first: list[str | None] = []

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    if not first:
                        first.append(doc_id)
                    yield None if doc_id is None else int(doc_id), encode(text or "")

        path = f"{folder}/{uuid.uuid4().hex}.ids"
        count, tokens = _write(path, width, documents())
        if count:
            yield pd.DataFrame({"path": [path], "first_id": first, "docs": [count], "tokens": [tokens]})

    files = materialize(
        docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").selectExpr("cast(doc_id as string) doc_id", "text")
        .mapInPandas(write, "path string, first_id string, docs long, tokens long"), "token-file-list")
    before = Window.orderBy(F.col("first_id").cast("long").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "docs", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document, read from the files."""
    at_once = 4096

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["start"]):
                with TokenFile(path) as file:
                    for first in range(0, file.docs, at_once):
                        last = min(first + at_once, file.docs)
                        bounds = file.bounds(first, last)
                        sums = [zlib.crc32(file.ids(a, b).astype("<u4").tobytes())
                                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                        yield pd.DataFrame({"doc_id": [None if i is None else str(i) for i in file.doc_ids(first, last)],
                                            "start": bounds[:-1] + before, "n_tokens": np.diff(bounds), "ids_crc32": sums})

    count = files.count()
    return files.repartition(max(1, count), "path").mapInPandas(
        read, "doc_id string, start long, n_tokens long, ids_crc32 long").withColumn("doc_id", F.col("doc_id").cast("long"))
