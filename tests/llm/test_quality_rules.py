"""Counts of the quality rules against plain loops, and what the rules reject."""

import random
import re
from collections import Counter

from lakeshore.llm.quality_rules import COUNTS, STOP_WORDS, apply_quality_rules

SCHEMA = "doc_id long, text string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    repeated = {j for i, window in enumerate(windows) if found[window] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(w in STOP_WORDS or w[:1].lower() + w[1:] in STOP_WORDS and w == w.capitalize() for w in words),
            len(lines), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_loops(spark):
    draw = random.Random(3)
    words = ["a", "the", "The", "THE", "né", "😀", "b|c", "##", " ", " x", "de", "one", "two"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "\n", "\t", " \r\n", "\x0b"]) for _ in range(n))
             for n in [*range(12), 30, 80, 400, 5000] for _ in range(4)]
    texts += [None, "", " ", "\n\n", "a a a", "a a a a", "x\n x\nx", "x\x1cy x\x1cy"]
    found = apply_quality_rules(spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], SCHEMA))
    got = {row.doc_id: tuple(row[name] for name in COUNTS) for row in found.collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_rules_reject_junk_and_keep_prose(spark):
    draw = random.Random(8)
    # Made-up prose and junk.
    nouns = [f"{a}{b}" for a in ("riv", "mount", "gard", "wint", "harb") for b in ("er", "ain", "en", "our", "ow", "ing")]
    names = [a + b for a in nouns for b in nouns[:8]]
    draw.shuffle(names)
    prose = [f"the {names[i]} of {names[i + 60]} was {names[i + 120]}" for i in range(30)]
    texts = {"prose": "\n".join(prose), "short": "the end of it", "loop": "buy it now " * 40, "marks": " $$$ ".join(prose),
             "names": " ".join(names[:90]), "digits": " ".join(map(str, range(80))), "nothing": None}
    kinds = list(texts)
    rows = apply_quality_rules(spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts.values())], SCHEMA)).collect()
    verdicts = {kinds[row.doc_id]: row for row in rows}
    assert [name for name in kinds if verdicts[name].kept] == ["prose"]
    assert {name for name in kinds if verdicts[name].base_failed} == {"short", "loop", "nothing"}
    assert verdicts["marks"].failed == ["symbols"] and "stop_words" in verdicts["names"].failed


def test_filters_on_the_verdict_do_not_split_texts_again_for_every_word(spark):
    docs = spark.createDataFrame([(1, " ".join(f"the{i} of" for i in range(20_000)), "z")], SCHEMA)
    assert apply_quality_rules(docs).where("not base_failed and kept").count() == 1
    assert apply_quality_rules(docs.limit(0)).where("kept").isEmpty()
