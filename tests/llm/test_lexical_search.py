"""Ranked search against scoring every document for every item."""

import math
import random
import re

import pytest

from lakeshore.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, rank string", "item_id long, text string, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, k):
    held = [(doc_id, terms(text)) for doc_id, text, _ in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    asked = {}
    for item_id, text, _ in items:
        asked.setdefault(item_id, set()).update(terms(text))
    holders = {t: sum(t in own for _, own in held) for own in asked.values() for t in own}
    rows = []
    for item_id, own in asked.items():
        scores = []
        for doc_id, found in held:
            m = 10 + 90 * len(found) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * found.count(t) // (1000 * found.count(t) + 8 * m)) for t in own)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, i, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


def in_order(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Éte", "ÉTE", "straße", "A_b", "x-Y", "日本語", "😀ok"]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 3, " ".join(draw.choices(words, odds, k=draw.choice([1, 5, 30, 300]))), "z") for i in range(400)]
    docs += [(5000 + i, docs[7][1], "z") for i in range(30)]  # ties
    docs += [(6000, None, "z"), (6001, "", "z"), (6002, " ,;\x7f", "z"), (None, docs[7][1], "z"), (0, "w1 w59", "z")]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 25))), "z") for i in range(40)]
    return docs, items + [(3, "w2 w3", "z"), (90, None, "z"), (91, "unheard", "z"), (None, "w5 straße", "z"), (92, docs[7][1], "z")]


@pytest.mark.parametrize("shard, bucket, chars", [(16384, 2048, 10**6), (50, 7, 1500)])
def test_ranks_equal_scoring_everything(spark, tables, monkeypatch, shard, bucket, chars):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", chars)
    docs, items = tables
    found = lexical_search.rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 6)
    assert in_order(map(tuple, found.collect())) == in_order(plain_ranks(docs, items, 6))


def test_bounds_leave_most_vectors_unscored(tables):
    docs, items = tables
    asked = lexical_search.Items([(i, t) for i, t, _ in items])
    assert all(len(set(own)) == len(own) for own in asked.terms)
    bucket = lexical_search.Bucket(*map(lexical_search.np.array, ([1, 2, 3], 9, [0, 1, 2, 4], [0, 1, 0, 1], [5, 5, 4, 4])), 2)
    weights = lexical_search.np.array([10, 1])
    assert list(bucket.reaching(lexical_search.np.array([0, 1]), weights, 1)) == [0, 1, 2]
    assert list(bucket.reaching(lexical_search.np.array([0, 1]), weights, 44)) == [0, 2]
    assert list(bucket.reaching(lexical_search.np.array([0, 1]), weights, 56)) == []


def test_empty_tables(spark, tables):
    docs, items = spark.createDataFrame(tables[0], DOCS), spark.createDataFrame(tables[1], ITEMS)
    assert lexical_search.rank_documents(docs.limit(0), items).isEmpty()
    assert lexical_search.rank_documents(docs, items.limit(0)).isEmpty()
