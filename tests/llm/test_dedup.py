"""SimHash groups, components and line dedup against brute force."""

import random

import pytest
import xxhash

from lakeshore.llm import line_dedup, simhash
from lakeshore.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, fp string, component_id string"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 40, 200]))) for _ in range(40)]
    near = [t.replace("w1", "W1", 1) + draw.choice(["", " tail", " one more tail"]) for t in base]
    return [*base, *near, None, "", " \t\n", "x", "x", "Ünï cödé", base[3]]


def test_covering_tables_meet_every_pair_within_the_radius():
    for radius in (1, 2, 3):
        kept = [set(p) for p in simhash.covering_positions(radius)]
        assert len(kept) == 2 ** (radius + 1) - 1
        draw = random.Random(radius)
        for _ in range(2000):
            bits = set(draw.sample(range(64), radius))
            assert any(not bits & table for table in kept)


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i * 7 % 1000, t, None, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    prints = {i * 7 % 1000: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = reachable(prints, 2)
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], expected[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_links_of_a_crowded_table_entry_are_whole(spark, monkeypatch):
    draw = random.Random(1)
    near = {0} | {sum(1 << b for b in draw.sample(range(64), draw.choice([1, 2, 3, 4]))) for _ in range(150)}
    prints = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in near], "fp long")
    expected = len(set(reachable({p: p for p in near}, 2).values()))
    for most in (512, 1):
        monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", most)
        groups = connected_components(simhash.near_links(prints, 2)).collect()
        assert len(near) - len(groups) == expected


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, None), (7, "other words here now")], "doc_id long, text string")
    rows = simhash.near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("5", "5"), ("5", "5"), ("7", "7"), ("None", "5"), ("None", "None")]
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(docs).collect()) == ["5", "7", "None"]
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)} | {201: 200}


def passage(name: str, words: int = 30) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


def test_common_blocks_go_from_later_documents(spark):
    shared, second = passage("s"), passage("t", 12) + "\n" + passage("u", 12)
    rows = [
        (1, f"intro one\n{shared}\nend one\n{second}"),
        (2, f"intro two\n{second}\n\nmiddle\n{shared}\n"),   # blocks in another order
        (3, f"All rights reserved.\n{shared}"), (4, "All rights reserved.\nown words"),
        (5, f"intro one\n{shared}\nend one\n{second}"), (6, None), (7, ""), (None, shared), (8, f"{shared}\n{shared}")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, deleted string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[1] == rows[0][1] and got[4] == rows[3][1] and got[6] is None and got[7] == ""
    assert got[3] == "All rights reserved." and got[5] == "" and got[None] == ""
    assert got[8] == shared  # its second copy is its own, not an earlier document's
    assert got[2] == "intro two\n\nmiddle\n"
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0


def test_deleted_lines_are_those_of_common_blocks(spark):
    draw = random.Random(8)
    lines = [passage(f"l{i}x", draw.choice([1, 3, 8, 15, 25])) for i in range(40)]
    texts = []
    for _ in range(60):  # no line twice in a text, passages of earlier texts in any order
        parts = [draw.sample(lines, draw.randint(1, 6))]
        for earlier in draw.sample(texts, min(len(texts), 3)):
            at = draw.randrange(len(earlier))
            parts.append(earlier[at:at + draw.randint(1, 5)])
        draw.shuffle(parts)
        texts.append(list(dict.fromkeys(line for part in parts for line in part)))
    expected = {}
    for n, text in enumerate(texts):
        gone = set()
        for earlier in texts[:n]:
            for i in range(len(text)):
                for j in range(i + 1, len(text) + 1):
                    if sum(len(x.split()) for x in text[i:j]) >= 20 and any(earlier[k:k + j - i] == text[i:j] for k in range(len(earlier))):
                        gone.update(range(i, j))
        expected[n] = "\n".join(x for i, x in enumerate(text) if i not in gone)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == expected


def test_repeated_rows_get_one_result(spark):
    docs = spark.createDataFrame([(1, passage("a")), (2, passage("a")), (2, passage("a")), (2, "another text")], "doc_id long, text string")
    rows = sorted((r.doc_id, r.text, r.deleted_lines) for r in line_dedup.line_dedup_report(docs).collect())
    assert rows == [(1, passage("a"), 0), (2, "", 1), (2, "", 1), (2, "another text", 0)]


def test_patience_alignment():
    assert line_dedup.longest_increasing([5, 1, 2, 9, 3]) == [1, 2, 4]
    assert line_dedup.longest_increasing([]) == []
    # The repeated line 1 lies between anchors only in its first copy.
    assert sorted(line_dedup.align([(0, 0, True), (1, 1, False), (2, 9, False), (3, 2, True)])) == [0, 1, 3]
