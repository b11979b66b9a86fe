"""Corpus jobs: each takes a SparkSession and the folder of corpus tables and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.byte_pairs import decode, encode, encoding_report
from farebox.llm.decontamination import contamination_report, find_contamination
from farebox.llm.license_scan import license_report, scan_licenses
from farebox.llm.packing import pack
from farebox.llm.quality_neighbours import score_quality
from farebox.llm.quality_rules import quality_rules
from farebox.llm.repeats import remove_repeats
from farebox.llm.samples import fold
from farebox.llm.simhash import near_duplicates
from farebox.llm.toxicity import score_toxicity
from farebox.llm.url_filter import filter_urls
from farebox.llm.warc import page_records, read_archives, write_archives
from farebox.sources.tables import read_table

#: Verdict, host and start of the path.
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))

#: Tokenizer file below the folder in TOKENIZER_DIR, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 1

#: Rank file in the same folder.
RANKS = "byte_bpe_multi_50k.tiktoken"


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Compression and repetition figures of every document, and whether it is kept."""
    return quality_rules(read_table(spark, base, "documents"))


def judge_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of the allow and block list for every page's address."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return filter_urls(read_table(spark, base, "pages"), rules)


def find_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in every document, exact and with small edits."""
    return license_report(scan_licenses(read_table(spark, base, "documents")))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, base, "documents"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads once, and report every record as it reads back."""
    return page_records(read_archives(write_archives(read_table(spark, base, "pages"))))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Sequences of all documents."""
    return pack_texts(read_table(spark, base, "documents"))


def tokenize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of every document's byte-pair ids, and the digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return encoding_report(decode(encode(read_table(spark, base, "documents"), ranks), ranks))


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand elsewhere too, and how many passages of over 50 words it shares."""
    return remove_repeats(read_table(spark, base, "documents"), count_words=51).drop("kept", "carried")


def find_benchmark_copies(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that are copied from benchmark items."""
    return contamination_report(find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark")))


def _with_fold(scores: DataFrame, held_out: Column) -> DataFrame:
    """Scores with the row's fold and a prediction, which is 1 from a score of 0.3 on."""
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def classify_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; one of five folds is held out from learning."""
    held_out = fold(5) == 0
    return _with_fold(score_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"), ~held_out), held_out)


def classify_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; one of four folds is held out from learning."""
    held_out = fold(4) == 2
    return _with_fold(score_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"), ~held_out), held_out)
