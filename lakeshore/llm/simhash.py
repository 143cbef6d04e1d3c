"""Near-duplicate groups by SimHash, found with covering locality-sensitive hashing.

A text's fingerprint has a bit set where more than half of its word-shingle hashes
have it set.  Two texts link when their fingerprints differ in at most ``radius``
bits, and a group is everything reachable over links.

Links are searched in 2^(radius+1) - 1 tables.  Every bit position carries a nonzero
vector of radius+1 bits; table ``v`` keeps the positions whose vector has an odd
overlap with ``v``.  Any ``radius`` positions span too small a space to meet every
``v``, so some table drops all of them: two fingerprints within the radius agree in
that table, always.

Only distinct fingerprints are compared, so exact copies cost nothing.  A table entry
with few fingerprints is compared in memory and yields a spanning forest, not pairs.
An entry with many is split by the bits that may differ: fingerprints that agree
outside ``radius`` of the dropped bits form sets of at most 2^radius members, each
linked to its smallest.  Both ways are exact.

Defined results: a null text counts as empty; an empty text has fingerprint zero and
links like any other; a text shorter than a shingle is hashed whole; repeated rows
link to each other; rows with a null id join a group without naming it (a group of
nothing but null ids has a null id); other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.session import materialize

BITS = 64
#: Table entries with up to this many distinct fingerprints are compared in memory.
COMPARED_AT_ONCE = 512
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of one text.

    ASCII letters are lower-cased; words are separated by ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        part = hashes[start:start + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text, shingle_words: int = 3):
    """Column of fingerprints as signed longs (the same 64 bits)."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        bits = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(bits.view(np.int64))
    return simhash(text)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def covering_positions(radius: int) -> list[list[int]]:
    """For each table, the bit positions it keeps."""
    tables = (1 << (radius + 1)) - 1
    vectors = [i % tables + 1 for i in range(BITS)]
    return [[i for i in range(BITS) if (vectors[i] & v).bit_count() % 2] for v in range(1, tables + 1)]


def _mask(positions: Iterable[int]) -> int:
    return sum(1 << i for i in positions)


def _forest(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a small set, the position of the smallest one it reaches."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label[None, :], len(prints)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within the radius."""
    kept = covering_positions(radius)
    entries = prints.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(_signed(_mask(p)))) for p in kept])).alias("table", "key"))
    sizes = entries.groupBy("table", "key").count().where("count > 1")
    shared = materialize(entries.join(sizes, ["table", "key"]), "simhash-entries")

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def forest(groups: pd.Series) -> pd.Series:
        out = []
        for group in groups:
            own = np.sort(np.asarray(group, np.int64))
            label = _forest(own.view(np.uint64), radius)
            out.append([{"a": int(own[i]), "b": int(own[k])} for i, k in enumerate(label) if i != k])
        return pd.Series(out)

    small = (shared.where(F.col("count") <= COMPARED_AT_ONCE).groupBy("table", "key")
             .agg(F.collect_list("fp").alias("prints")).select(F.inline(forest("prints"))))

    free = [(t, _signed(_mask(pair))) for t, p in enumerate(kept)
            for pair in combinations([i for i in range(BITS) if i not in p], radius)]
    masks = prints.sparkSession.createDataFrame(free, "table int, free long")
    split = (shared.where(F.col("count") > COMPARED_AT_ONCE).join(masks, "table")
             .groupBy("free", F.col("fp").bitwiseAND(F.bitwise_not("free")).alias("rest"))
             .agg(F.collect_set("fp").alias("prints")).where(F.size("prints") > 1)
             .select(F.explode("prints").alias("a"), F.array_min("prints").alias("b")).where("a <> b"))
    return small.union(split).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (``doc_id``, ``text``);
    ``component_id`` is the smallest id reachable over links."""
    prints = materialize(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fp")), "simhash")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(near_links(distinct, radius))
    joined = distinct.join(groups.select(F.col("node").alias("fp"), "root"), "fp", "left") \
        .withColumn("root", F.coalesce("root", "fp"))
    named = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = joined.join(named, "root").select("fp", "component_id")
    return prints.join(ids, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the one
    with the smallest id.  Columns stay as they are."""
    wrapped = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    printed = materialize(wrapped.withColumn("fp", fingerprint_column(F.col("row.text"), shingle_words)), "simhash-docs")
    # An id can repeat with other content, so a document is an id and its fingerprint.
    distinct = materialize(printed.groupBy("fp").agg(F.min("row.doc_id").alias("first_id"), F.count("*").alias("rows"),
                                                     F.count_if(F.col("row.doc_id").isNull()).alias("nulls")),
                           "simhash-distinct")
    groups = connected_components(near_links(distinct, radius))
    best = (distinct.join(groups.select(F.col("node").alias("fp"), "root"), "fp", "left")
            .groupBy(F.coalesce("root", "fp").alias("root"))
            .agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "fp")).alias("best"))
            .select("best.fp", "best.first_id"))
    kept = printed.join(best, (printed.fp == best.fp) & printed["row.doc_id"].eqNullSafe(best.first_id), "left_semi")
    repeated = kept.groupBy("fp").count().where("count > 1")
    if repeated.isEmpty():
        return kept.select("row.*")
    return kept.groupBy("fp").agg(F.min("row").alias("row")).select("row.*")
