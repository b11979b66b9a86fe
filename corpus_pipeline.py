"""From raw documents to packed training sequences, in stages that each reread what the last one wrote.

``python corpus_pipeline.py TABLES OUT`` runs all stages over the folder of corpus tables.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontamination import find_contamination
from farebox.llm.jobs import pack_texts
from farebox.llm.quality_rules import keep_good
from farebox.llm.repeats import remove_repeats
from farebox.llm.scratch import scratch, stored
from farebox.llm.simhash import near_duplicates
from farebox.sources.tables import read_table
from farebox.workspace import new_folder


def drop_bad(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and blank texts have too few words and go."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near copies, the row with the smallest id; rows with one id, or without any, are told apart."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    rows = stored(rows, scratch(spark, "near-copies"), "rows")  # a number must not change between reads
    groups = near_duplicates(rows, "row", "doc.text").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    first = groups.join(rows.select("row", order.alias("order")), "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without passages of over 50 words, or of 400 bytes or more, that stand in several places.

    Null texts become empty, and a text of which nothing is left stays as an empty one.
    """
    cut = remove_repeats(docs, words=51, carry=tuple(c for c in docs.columns if c not in ("text", "n_chars")))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*(new.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a word copied from the benchmark; rows with one id, or without any, share their fate."""
    found = find_contamination(docs, read_table(spark, base, "benchmark")).where("n_hit > 0").select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaked"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Places of all tokens in training sequences; a null or empty text is its end token alone."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", drop_bad),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``; each stage's result is kept as Parquet in the shared folder."""
    docs, folder = read_table(spark, base, "documents"), new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
