"""Labelled samples for fitting classifiers, with a fixed third held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: crc32 of its id mod 3 is 1.
    False for a null id, which has no label."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_chars: int = 200_000) -> DataFrame:
    """``text, label`` of at most ``per_class`` documents with label 1 and as many with
    label 0, drawn by a hash of the id, never from the held-out third.  The bounds on
    rows and on ``most_chars`` keep what a driver gathers for fitting the same at any
    corpus size."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    classes = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id")).limit(per_class) for value in (0, 1)]
    drawn = materialize(classes[0].union(classes[1]), "labels")
    texts = docs.select("doc_id", "text").where(F.length("text") <= most_chars)
    return texts.join(drawn, "doc_id").select("text", F.col("label").cast("int").alias("label"))
