"""Removal of passages that a document shares, line for line, with an earlier one.

A common block is a run of lines, contiguous in both documents, with at least ``min_words``
words.  Every such block is covered by the shortest runs with that many words that start or
end at each of its lines, so each document gives two short runs per line, and a run that an
earlier document holds too is deleted.  All earlier documents count, in whatever order they
hold their passages, and a run in a million documents gives a million rows and no pairs.
A line is rare enough to prove copying only as part of such a block: short formulas that
many texts use (greetings, licence lines) are left alone.

Defined results: "later" means a larger ``doc_id``; null ids come last.  Blank lines
neither match nor break a block and stay.  The k-th copy of a run in one document needs a
k-th copy in an earlier one, so what a text repeats more often is its own.  Rows repeated with the same id and text count
as one document and get the same result.  A document whose every line goes keeps an
empty text; null texts stay null.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence (patience sorting)."""
    tops: list[int] = []
    ends: list[int] = []
    back = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        back[i] = ends[pile - 1] if pile else -1
        if pile == len(tops):
            tops.append(value)
            ends.append(i)
        else:
            tops[pile], ends[pile] = value, i
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def align(matches: list[tuple[int, int, bool]]) -> list[int]:
    """Lines of the later document on its patience alignment with an earlier one.

    ``matches`` holds (line here, line there, unique in both), ordered by line here."""
    unique = [m for m in matches if m[2]]
    anchors = [unique[i] for i in longest_increasing([m[1] for m in unique])]
    aligned = [m[0] for m in anchors]
    rest = [m for m in matches if not m[2]]
    if rest:
        starts = np.searchsorted([m[0] for m in anchors], [m[0] for m in rest]).tolist()
        gaps: dict[int, list[tuple[int, int, bool]]] = {}
        for gap, match in zip(starts, rest):
            low = anchors[gap - 1][1] if gap else -1
            high = anchors[gap][1] if gap < len(anchors) else float("inf")
            if low < match[1] < high:
                gaps.setdefault(gap, []).append(match)
        for inside in gaps.values():
            aligned += [inside[i][0] for i in longest_increasing([m[1] for m in inside])]
    return aligned


_ODD = 0x9E3779B97F4A7C15


def shortest_runs(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, copy number, first line and line after the last of each shortest run with ``min_words``
    words; ``lines`` has the hashes of a document's lines and ``words`` their numbers of words."""
    before, number = np.concatenate([[0], np.cumsum(words, dtype=np.int64)]), np.arange(len(words), dtype=np.int64)
    end = np.searchsorted(before, before[:-1] + min_words)
    start = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    runs = np.unique(np.concatenate([(number << 32 | end)[end <= len(words)], (start << 32 | number + 1)[start >= 0]]))
    start, end = runs >> 32, runs & 0xFFFFFFFF
    # Sums of hashes times powers of an odd number, shifted to the run's start, depend on its lines and their order only.
    powers, back = (np.cumprod(np.array([1, *[odd] * len(words)], np.uint64), dtype=np.uint64) for odd in (_ODD, pow(_ODD, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.view(np.uint64) * powers[:-1], dtype=np.uint64)])
    run = ((sums[end] - sums[start]) * back[start] + powers[end - start]).view(np.int64)
    order = np.argsort(run, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(run[order]) != 0])) if len(run) else order
    copy = np.empty(len(run), np.int64)
    copy[order] = np.arange(len(run)) - np.repeat(first, np.diff(np.append(first, len(run))))
    return run, copy, start, end


def _without(text: str, deleted) -> str:
    """The text without its non-blank lines number ``deleted``."""
    gone, kept, number = set(deleted), [], 0
    for line in text.split("\n"):
        if line.strip(" \t\r\x0b\x0c"):
            number += 1
            if number - 1 in gone:
                continue
        kept.append(line)
    return "\n".join(kept)


def repeated_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``doc_id, content, deleted``: for documents with common blocks, the numbers of the
    non-blank lines to delete; ``content`` is a hash that tells texts under one id apart."""
    line = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\r\x0b\x0c"))) > 0)
    doc = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content")).alias("doc")
    lines = docs.select(doc, line.alias("lines")).select(
        "doc", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"),
        F.transform("lines", lambda x: F.regexp_count(x, F.lit(r"\S+"))).alias("words")).where(F.size("lines") > 0)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, words = batch.column("lines"), batch.column("words")
            found = [shortest_runs(hashes[i].values.to_numpy(), words[i].values.to_numpy(), min_words) for i in range(len(batch))]
            if found:
                owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(owner), *(pa.array(np.concatenate(c)) for c in zip(*found))],
                                                 ["doc", "run", "copy", "start", "end"])

    kind = f"doc {lines.schema['doc'].dataType.simpleString()}, run long, copy long, start long, end long"
    held = materialize(lines.mapInArrow(runs, kind), "line-runs")
    first = held.groupBy("run", "copy").agg(F.min("doc").alias("first"), F.max("doc").alias("last")) \
        .where("first != last").select("run", "copy", "first")
    shared = held.join(first, ["run", "copy"]).where(F.col("doc") != F.col("first"))
    spans = shared.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s.start.cast("int"), s.end.cast("int") - 1)))
    return spans.select("doc.doc_id", "doc.content", F.array_sort(F.array_distinct(inside)).alias("deleted"))


def _join_deleted(docs: DataFrame, min_words: int) -> DataFrame:
    # Deletions grow with the corpus, so they are joined the same way at every size.
    gone = materialize(repeated_lines(docs, min_words), "line-blocks").hint("merge")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(gone, rows["row.doc_id"].eqNullSafe(gone.doc_id) & (F.xxhash64("row.text") == gone.content), "left")


def _cut():
    @F.pandas_udf("string")
    def cut(text: pd.Series, deleted: pd.Series) -> pd.Series:
        return pd.Series([t if d is None or t is None else _without(t, d) for t, d in zip(text, deleted)], dtype=object)
    return cut("row.text", "deleted")


def drop_repeated_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with common blocks deleted from ``text``; ``n_chars``, if there, follows."""
    cut = _join_deleted(docs, min_words).select("row", _cut().alias("cut"))
    own = {"text": F.col("cut"), "n_chars": F.coalesce(F.length("cut"), F.lit(0)).cast("long")}
    return cut.select(*[own[c].alias(c) if c in own else F.col(f"row.`{c}`") for c in docs.columns])


def line_dedup_report(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``doc_id, text, deleted_lines, n_chars`` for every row, after the deletion."""
    return _join_deleted(docs, min_words).select(
        "row.doc_id", _cut().alias("text"), F.when(F.col("deleted").isNull(), 0).otherwise(F.size("deleted")).alias("deleted_lines")
    ).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
