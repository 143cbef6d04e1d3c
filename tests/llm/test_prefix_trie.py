"""The trie of rebuilt conversations against one built from whole rebuilt texts."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def head_turns():
    return F.crc32(F.col("conv_id").cast("string")) % 6


def plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own = {conv: [turn[1:] for turn in sorted(turns)] for conv, turns in own.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 6
        rebuilt = tuple(own.get(conv - conv % 100, [])[:h] + turns[h:])
        for depth in range(len(rebuilt) + 1):
            members[rebuilt[:depth]].append(conv)
            if depth:
                children[rebuilt[:depth - 1]].add(rebuilt[:depth])
        ends[rebuilt].append(conv)

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                   sum(not children[x] for x in subtree(node)),
                   sum((len(members[x]) - 1) * len(x[-1][1]) for x in subtree(node) if x),
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, convs in list(members.items()))


@pytest.fixture(scope="module")
def rows():
    # Made-up chat turns, short so that many conversations start alike.
    draw = random.Random(5)
    rows = [(conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "né 😀", "", None]), "x")
            for conv in [*range(0, 40), *range(101, 130), *range(200, 215)] for turn in range(draw.randint(1, 9))]
    rows += [(250, turn, "user", f"step {turn % 3}", None) for turn in range(60)]  # spans many blocks below
    rows += [(7, None, "system", "first", "x")] + [rows[3]] * 2 + [(None, 0, "user", "lost", "x")]
    return rows


def compare(spark, rows, **options):
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), head_turns(), **options)
    assert sorted(map(tuple, found.collect())) == plain_trie(rows)


def test_trie_equals_one_of_whole_texts(spark, rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 7)
    compare(spark, rows)


def test_clashing_fingerprints_are_noticed_and_replaced(spark, rows):
    compare(spark, rows, primes=(2, prefix_trie.PRIME))
    with pytest.raises(RuntimeError):
        prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), head_turns(), primes=(2,))


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA), head_turns()).isEmpty()
