"""Reported figures and digests against plain statements of each, on random made-up rows and on empty tables."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.llm import decontamination, license_scan, quality_neighbours, quality_rules, repeats, toxicity, url_filter, warc
from farebox.llm.samples import fold

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    parts = [*("under the mit license Apache License Version 2 cc by nc é漢 # * | \x1c \x0b".split(" ")), "\n", "\n", "a b c d e", "under the mit license"]
    made = ["".join(rng.choice(parts) + rng.choice((" ", " ", "", "-")) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [*enumerate([*made, None, "", " "])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(2).cache()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_figures(docs, texts):
    found = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    for i, text in texts:
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), Counter()
        repeated = sum((lines.update([line]) or lines[line] > 1) for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen, again = Counter(windows), set()
        for k, window in enumerate(windows):
            again |= set(range(k, k + 5)) if seen[window] > 1 else set()
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or ""))), text
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (repeated, len(again), failed) and not (failed and r.kept), text


def test_licence_places(docs, texts):
    found = {r.doc_id: r for r in license_scan.license_report(license_scan.scan_licenses(docs)).collect()}
    for i, text in texts:
        words = WORDS.findall(_lower(text))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_address_rules(spark):
    rng = random.Random(4)
    rules = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("allow", "a.org", "/x/y"), ("block", "net", "/x")]
    urls = ["http://" + ".".join(rng.choices(["a", "b", "ORG", "org", "net"], k=rng.randrange(1, 4))) + "".join(rng.choices(["/x", "/y", "/", "?", "#", "y"], k=rng.randrange(5))) for _ in range(400)]
    found = url_filter.filter_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), spark.createDataFrame(rules, "verdict string, host string, path string"))
    for r in found.collect():
        host, path = re.fullmatch(r"http://([^/?#]*)([^?#]*).*", urls[r.page_id]).groups()
        host = _lower(host)
        fits = [(len(h), len(p), v, h + p) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[3] if fits else None)
        assert not fits or r.verdict == max(fits)[2]


def test_archive_digests(spark):
    pages = [(1, "u", "x" * 9), (2, "u", "é"), (3, "u", "x" * 9), (4, "u", None)]
    found = warc.page_records(warc.read_archives(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))))
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found.collect()} == {i: (len((h or "").encode()), digest(h)) for i, _, h in pages}


def test_item_digests_and_removed_runs(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    a, b = words(80), words(80)
    docs = spark.createDataFrame([(1, f"{a} mid {b}"), (2, f"{b} end"), (3, f"{a}"), (4, words(30))], "doc_id long, text string")
    items = spark.createDataFrame([(9, a[:200]), (10, b[:200]), (11, words(20))], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination_report(decontamination.find_contamination(docs, items)).collect()}
    names = {1: "10,9", 2: "10", 3: "9", 4: ""}
    assert {i: (r.items_sha256, r.n_items, r.contaminated) for i, r in found.items()} == {
        i: (hashlib.sha256(n.encode()).hexdigest(), len(n.split(",")) if n else 0, bool(n)) for i, n in names.items()
    }
    assert {r.doc_id: r.n_spans for r in repeats.remove_repeats(docs).collect()} == {1: 2, 2: 1, 3: 1, 4: 0}


def test_folds_follow_the_checksum_of_the_id(spark):
    ids = [*range(-5, 300), 10**12]
    found = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", fold(5).alias("five"), fold(4).alias("four")).collect()
    assert all((r.five, r.four) == (zlib.crc32(str(r.doc_id).encode()) % 5, zlib.crc32(str(r.doc_id).encode()) % 4) for r in found)


def test_empty_tables_give_empty_results(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (quality_neighbours.score_quality, toxicity.score_toxicity):
        assert score(none, labels, F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.page_records(warc.read_archives(warc.write_archives(pages))).count() == 0
    assert url_filter.filter_urls(pages, spark.createDataFrame([], "verdict string, host string, path string")).count() == 0
