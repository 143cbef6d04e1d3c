"""From raw documents to token ids: a training corpus in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table, which is written and read
back before the next stage.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm import bpe, line_dedup, mixing, simhash, toxicity
from lakeshore.llm.queries import read_table
from lakeshore.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network rejects go."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that an earlier document already holds go."""
    return line_dedup.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return simhash.drop_near_duplicates(docs, 3, 2)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are repeated or left out until sources have their target weights."""
    return mixing.mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts become token ids."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES = [("toxicity", without_toxic), ("line dedup", without_repeated_lines), ("near duplicates", without_near_duplicates),
          ("mixing", mixed), ("tokens", tokenized)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
