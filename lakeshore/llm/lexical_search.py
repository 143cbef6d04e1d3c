"""Ranked lexical search: the best documents for each of a set of texts, exactly.

A document is a vector with one impact per term, an item one with a weight per term, and
the score their inner product, in whole numbers.  Documents are searched the way LEMP
does: in order of their vectors' length, in buckets.  With ``kth`` the worst score that
still counts for an item,

* an item leaves a bucket whose longest vector, by Cauchy and Schwarz, cannot reach it;
* inside, each bucket knows the largest impact of every term.  Terms that together cannot
  reach ``kth`` don't make a candidate, so only documents with one of the other terms are
  looked at, and of those only the ones whose known part plus that bound reaches ``kth``;
* what is left is scored exactly.

Only the terms of the items enter the vectors: what else a document holds counts for its
number of terms alone.  Items come in blocks of bounded size, each met by all documents.
Every task keeps its own best ones, and Spark ranks those.

Defined results: terms are runs of ASCII letters and digits and of all other characters
above ASCII, with only A to Z lower-cased; null texts have none; items that share an id
are one item; equal scores go to the smaller id, null last; documents that score 0 are not
ranked.  Documents that share an id are ranked one by one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.topk import top_k_per_group
from lakeshore.session import materialize

#: Characters of items in one block, vectors searched together, and vectors in a bucket.
BLOCK_CHARS, SHARD, BUCKET = 1_000_000, 16384, 2048
#: Stands for a null id where ids are compared, so that it comes last.
NO_ID = np.iinfo(np.int64).max

_FOLD = bytes(code if code >= 0x80 or chr(code).isalnum() else 0x20 for code in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_FOLD).split()


class Items:
    """A block of items: their terms, numbered over the block, and each term's weight."""

    def __init__(self, rows: list[tuple[int | None, str | None]]):
        terms: dict[int | None, dict[bytes, None]] = {}
        for item_id, text in rows:
            terms.setdefault(item_id, {}).update(dict.fromkeys(terms_of((text or "").encode())))
        self.ids = list(terms)
        self.numbers = {term: i for i, term in enumerate(dict.fromkeys(t for own in terms.values() for t in own))}
        self.terms = [np.array([self.numbers[t] for t in own], np.int64) for own in terms.values()]
        self.weights = np.zeros(len(self.numbers), np.int64)

    def weigh(self, documents: int, holders: dict[int, int]) -> None:
        """``holders``: how many of the ``documents`` hold a term, by its number."""
        for number, held in holders.items():
            self.weights[number] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
        # Heaviest first; a term that no document holds has no weight and is never met.
        self.terms = [own[np.argsort(-self.weights[own], kind="stable")] for own in self.terms]
        self.lengths = np.array([np.linalg.norm(self.weights[own].astype(float)) for own in self.terms])


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: how many terms a document has, and which of the
    numbered ones how many times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = terms_of(text)
                held = Counter(map(numbers.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                terms.append(list(held))
                times.append(list(held.values()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class Bucket:
    """Vectors of similar length: ``terms`` and ``impacts`` end to end, vector i's from
    ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, ids: np.ndarray, longest: float, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.longest, self.starts, self.terms, self.impacts = ids, longest, starts, terms, impacts
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), np.diff(starts))[order]
        self.held_impacts = impacts[order]
        self.lists = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.largest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.largest, terms, impacts)

    def reaching(self, own: np.ndarray, weights: np.ndarray, kth: int) -> np.ndarray:
        """The vectors that the bounds of single terms cannot keep below ``kth``."""
        bounds = weights[own] * self.largest[own]
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # rest[j]: most that the terms from j on can add
        leading = int(np.argmax(rest < kth))  # documents without one of these terms stay below kth
        known = np.zeros(len(self.ids), np.int64)
        for term in own[:leading]:
            start, end = self.lists[term], self.lists[term + 1]
            known[self.holders[start:end]] += weights[term] * self.held_impacts[start:end]
        return np.flatnonzero((known > 0) & (known + rest[leading] >= kth))

    def scores(self, chosen: np.ndarray, own_weights: np.ndarray) -> np.ndarray:
        """Exact scores of chosen vectors, none of them empty."""
        sizes = self.starts[chosen + 1] - self.starts[chosen]
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - first, sizes)
        return np.add.reduceat(own_weights[self.terms[places]] * self.impacts[places], first)


def _buckets(ids: np.ndarray, n: np.ndarray, starts: np.ndarray, terms: np.ndarray, times: np.ndarray,
             documents: int, all_terms: int, vocabulary: int) -> Iterator[Bucket]:
    """The buckets of a shard, longest vectors first."""
    sizes = np.diff(starts)
    damping = np.repeat(10 + 90 * n * documents // max(all_terms, 1), sizes)
    impacts = 1_000_000_000 * times // (1000 * times + 8 * damping)
    owner = np.repeat(np.arange(len(ids)), sizes)
    lengths = np.sqrt(np.bincount(owner, impacts.astype(float) ** 2, len(ids)))
    order = np.argsort(-lengths, kind="stable")
    order = order[sizes[order] > 0]
    for at in range(0, len(order), BUCKET):
        chosen = order[at:at + BUCKET]
        first = np.cumsum(sizes[chosen]) - sizes[chosen]
        places = np.arange(sizes[chosen].sum()) + np.repeat(starts[chosen] - first, sizes[chosen])
        yield Bucket(ids[chosen], lengths[chosen[0]], np.append(first, len(places)), terms[places], impacts[places], vocabulary)


class Best:
    """The k best documents of every item so far."""

    def __init__(self, items: Items, k: int):
        self.items, self.k = items, k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items.ids)
        self.kth = np.ones(len(items.ids), np.int64)
        self.own_weights = np.zeros(len(items.weights), np.int64)

    def search(self, bucket: Bucket) -> None:
        # A hair above, so that rounding cannot put a bound below a true score.
        for i in np.flatnonzero(self.items.lengths * bucket.longest * (1 + 1e-9) >= self.kth):
            own = self.items.terms[i]
            chosen = bucket.reaching(own, self.items.weights, int(self.kth[i]))
            if not len(chosen):
                continue
            self.own_weights[own] = self.items.weights[own]
            scores = np.concatenate([self.found[i][0], bucket.scores(chosen, self.own_weights)])
            self.own_weights[own] = 0
            ids = np.concatenate([self.found[i][1], bucket.ids[chosen]])
            best = np.lexsort((ids, -scores))[:self.k]
            self.found[i] = scores[best], ids[best]
            if len(best) == self.k:
                self.kth[i] = scores[best[-1]]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in self.found]
        ids = np.concatenate([ids for _, ids in self.found])
        return pa.RecordBatch.from_arrays(
            [pa.array([item for item, size in zip(self.items.ids, sizes) for _ in range(size)], pa.int64()),
             pa.array(ids, pa.int64(), mask=ids == NO_ID), pa.array(np.concatenate([scores for scores, _ in self.found]))],
            ["item_id", "doc_id", "score"])


def _searched(vectors: DataFrame, items: Items, k: int, documents: int, all_terms: int) -> DataFrame:
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= SHARD:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(items, k)
        for shard in shards(batches):
            terms, times = [shard[name].combine_chunks() for name in ("terms", "times")]
            starts = np.append(0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
            for bucket in _buckets(shard["doc_id"].fill_null(NO_ID).to_numpy(), shard["n"].to_numpy(), starts,
                                   terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64),
                                   documents, all_terms, len(items.weights)):
                best.search(bucket)
        if items.ids:
            yield best.rows()

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best of ``docs`` (``doc_id``, ``text``) for
    each item (``item_id``, ``text``)."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    dealt = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for block in range(blocks):
        asked = Items([tuple(row) for row in items.where(dealt == block).select("item_id", "text").collect()])
        vectors = materialize(_counted(docs.select(F.col("doc_id").cast("long"), "text"), asked.numbers), "term-vectors")
        documents, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
        asked.weigh(documents, {row[0]: row[1] for row in holders.collect()})
        own = materialize(_searched(vectors, asked, k, documents, all_terms), "best-of-tasks")
        found = own if found is None else found.union(own)
    best = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, pos_col="rank")
    return best.select("item_id", "rank", "doc_id", "score")
