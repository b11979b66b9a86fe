"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int) -> DataFrame:
    """``text`` and ``y`` of at most ``per_class`` documents of each label, 0 and 1.

    Only labels of rows where ``learn`` holds are looked at. The choice follows a hash of the
    id, so it is even over the corpus and the same in every run. The chosen ids are few by
    that bound and are broadcast, so the documents are read in one pass without a shuffle.
    """
    known = labels.where(learn).where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    picked = reduce(DataFrame.union, (known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)))
    return docs.join(F.broadcast(picked), "doc_id").where("text is not null").select("doc_id", "text", "y").limit(4 * per_class)
