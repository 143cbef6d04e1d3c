"""Phrases found by the index against a search of the texts."""

import os
import random

import regex

from lakeshore.operators.word_index import find_phrases, write_index
from lakeshore.plans.phrases import PHRASES, document_phrase_search
from lakeshore.session import work_dir
from lakeshore.sources.tables import read_table

SCHEMA = "doc_id long, text string, word string"


def plain_search(docs, phrases):
    found = set()
    for doc_id, text in docs:
        words = [regex.sub("[A-Z]", lambda m: m[0].lower(), w) for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")]
        for phrase in phrases:
            parts = phrase.lower().split()
            starts = [i + 1 for i in range(len(words) - len(parts) + 1) if parts and words[i:i + len(parts)] == parts]
            if starts:
                found.add((phrase, doc_id, len(starts), starts[0]))
    return found


def test_phrases_equal_a_text_search(spark):
    draw = random.Random(6)
    parts = ["the", "The", "THE", "of", "a", "né", "né", "٣", "日本", "Éa", "x_y", "b2"]
    docs = [(i, "".join(draw.choice(parts) + draw.choice([" ", "\n", ", ", "--", "​"]) for _ in range(draw.choice([0, 1, 3, 40, 400]))))
            for i in range(150)] + [(900, None), (901, ""), (902, "of the of the of")]
    phrases = ["of the", "the of the", "a", "né a", "the the", "of the of the", "b2 日本", "not here", "x", "", "of the"]
    path = write_index(spark.createDataFrame([(*doc, "z") for doc in docs], SCHEMA), work_dir(spark, "index"))
    found = [tuple(row) for row in find_phrases(spark, path, phrases).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(docs, phrases)


def test_document_phrases(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = [tuple(row) for row in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    assert {tuple(row) for row in document_phrase_search(spark, folder).collect()} == plain_search(docs, PHRASES)
