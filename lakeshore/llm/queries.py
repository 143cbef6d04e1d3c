"""The operators applied to whole tables, with production parameters.

Each function takes ``(spark, data_dir)``, the folder holding ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (bpe, html_text, labels, lexical_search, line_dedup, mixing, prefix_trie, quality, quality_rules,
                           simhash, token_files, topk, toxicity)
from lakeshore.session import ship_package
from lakeshore.sources import tables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table, for operators that run Python functions on it."""
    ship_package(spark)
    return tables.read_table(spark, data_dir, name)


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds."""
    return line_dedup.line_dedup_report(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group: 3-word shingles, at most 2 bits apart."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"), 3, 2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, from a network fitted outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.bpe_digests(read_table(spark, data_dir, "documents"), bpe.read_vocabulary())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, from rules fitted outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners, among all vectors, of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20, steps=64)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files written from all documents."""
    files = token_files.write_token_files(read_table(spark, data_dir, "documents").select("doc_id", "text"), bpe.read_vocabulary())
    return token_files.read_token_files(files)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times all words takes from every document."""
    plan = mixing.mix_plan(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its terms."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and what the quality rules make of them."""
    judged = quality_rules.apply_quality_rules(tables.read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """What conversations rebuilt on the head of their family's first one share."""
    head_turns = F.crc32(F.col("conv_id").cast("string")) % (prefix_trie.LONGEST_HEAD + 1)
    return prefix_trie.prefix_trie(read_table(spark, data_dir, "conversations"), head_turns)
