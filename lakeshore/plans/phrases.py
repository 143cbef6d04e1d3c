"""Phrases in documents, found through a stored word index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators.word_index import find_phrases, write_index
from lakeshore.session import work_dir
from lakeshore.sources.tables import read_table

#: Phrases of licences, and one that most English texts hold.
PHRASES = ("licensed under", "released under the", "all rights reserved", "of the")


def document_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold the phrases that licences are known by."""
    return find_phrases(spark, write_index(read_table(spark, data_dir, "documents"), work_dir(spark, "word-index")), PHRASES)
