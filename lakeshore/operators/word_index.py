"""A word index with positions: which documents hold a word, and where.

Tasks turn texts into one list per word and document: how often the word occurs and the
distances from one place to the next, which are small numbers and compress well.  The lists
are stored in the order of their words, in files of equal size, so a very common word fills
many files and a lookup reads only the parts of files that can hold its words.

A phrase occurs where its words follow each other.  Each word's places, less its own place
in the phrase, name the start that it speaks for; a start that all words speak for is a hit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import ship_package

LISTS = "word string, doc_id long, gaps array<int>"
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    """Unbroken runs of letters, marks and numbers, with A to Z as a to z."""
    return _WORD.findall((text or "").translate(_LOWER))


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            gaps: dict[str, list[int]] = {}
            last: dict[str, int] = {}
            for at, word in enumerate(words_of(text), 1):
                gaps.setdefault(word, []).append(at - last.get(word, 0))
                last[word] = at
            if gaps:
                yield pa.RecordBatch.from_arrays([pa.array(list(gaps)), pa.array([doc_id] * len(gaps), pa.int64()),
                                                  pa.array(list(gaps.values()), pa.list_(pa.int32()))], ["word", "doc_id", "gaps"])


def write_index(docs: DataFrame, path: str) -> str:
    """Index the texts of ``docs`` (``doc_id``, ``text``) under ``path``."""
    ship_package(docs.sparkSession)
    lists = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_lists, LISTS)
    lists.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id").write.parquet(path)
    return path


def _hits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for phrase, doc_id, lists in frame.itertuples(index=False):
            starts = [np.cumsum(held["gaps"]) - held["place"] for held in lists]
            found = reduce(lambda one, other: np.intersect1d(one, other, assume_unique=True), starts)
            if len(found):
                rows.append((phrase, doc_id, len(found), int(found[0])))
        yield pd.DataFrame(rows, columns=["phrase", "doc_id", "hits", "first_word"])


def find_phrases(spark: SparkSession, path: str, phrases: Sequence[str]) -> DataFrame:
    """``phrase, doc_id, hits, first_word``: the documents that hold a phrase, how often, and
    the place of the first hit, counted in words from 1.  A phrase without words is nowhere.

    ``doc_id`` is unique in the indexed table."""
    asked = [(phrase, at, word, len(words_of(phrase))) for phrase in dict.fromkeys(phrases) for at, word in enumerate(words_of(phrase))]
    words = spark.createDataFrame(asked, "phrase string, place int, word string, n_words int")
    lists = spark.read.schema(LISTS).parquet(path).where(F.col("word").isin(*sorted({word for _, _, word, _ in asked})))
    met = lists.join(F.broadcast(words), "word")
    # A document without all of the words holds no hit, so its places are never counted out.
    whole = met.groupBy("phrase", "doc_id", "n_words").agg(F.collect_list(F.struct("place", "gaps")).alias("lists")).where(F.size("lists") == F.col("n_words"))
    return whole.select("phrase", "doc_id", "lists").mapInPandas(_hits, "phrase string, doc_id long, hits long, first_word long")
