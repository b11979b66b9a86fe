"""Corpus operators against plain statements of what they compute, on small rows with odd cases among them."""

import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farebox.llm import decontamination, license_scan, packing, quality_neighbours, quality_rules, repeats, simhash, toxicity, url_filter, warc
from farebox.llm.samples import fold
from farebox.llm.scratch import scratch as scratch_at
from farebox.llm.text import blocks

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row long, score double, spans string, n_words int"


def _prose(seed, n):
    """Made-up words with accents, commas and stops."""
    rng = random.Random(seed)
    return " ".join(rng.choice(("ta", "Re", "mó", "lin", "ou")) + rng.choice(("sté", "n", "ver", "dor")) + rng.choice((" ", ", ", ". ", "ing ", "\n")) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts by id: prose, copies, near copies, a shared passage, and null, empty, blank, short and long ones."""
    shared = _prose(99, 70)
    own = [_prose(i, 90) for i in range(12)]
    own += [own[0], own[0] + " x", own[1] + shared, shared + own[2], None, "", " \n ", "Hi there", "a b " * 9000 + own[3], "é\0" * 300]
    return list(enumerate(own))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those of results, one row twice and one without an id."""
    rows = [(i, t, None, "s", None, 1, 0.5, "x", 3) for i, t in [*texts, texts[3], (None, texts[4][1])]]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def _words(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_repeated_passages_match_a_search_of_all_strings(docs, texts, monkeypatch):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(x[i : i + 400] for _, x in rows for i in range(len(x) - 399))
    for group in (512, 1):  # as usual, and with every anchor dealt out anew
        monkeypatch.setattr(repeats, "GROUP", group)
        results = [[(r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs, count_words=n).collect()] for n in (None, 51)]
        wanted = []
        for doc, x in rows:
            gone = {j for i in range(len(x) - 399) if seen[x[i : i + 400]] > 1 for j in range(i, i + 400)}
            kept = bytes(b for j, b in enumerate(x) if j not in gone)
            wanted.append((doc is None, doc or 0, len(x), len(gone), hashlib.sha256(kept).hexdigest()))
        assert [sorted(found) for found in results] == [sorted(wanted)] * 2


def test_passages_of_many_words_match_a_search_of_all_strings(spark, docs, monkeypatch):
    """Strings of 51 whole words or 400 bytes, whichever is shorter."""
    few = " ".join(_prose(98, 60).split()[:55])
    more = spark.createDataFrame([(50, _prose(60, 20) + "\n" + few + " " + _prose(61, 9)), (51, few), (52, _prose(62, 9) + "s" + few[:-1])], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(more)
    string, white = re.compile(rb"[^ ]*(?: +[^ ]+){51} "), re.compile(rb"[\t-\r\x1c-\x1f]")
    rows, seen = [], Counter()
    for doc, text in table.collect():
        x = b" " + white.sub(b" ", (text or "").encode()) + b" "
        ends = [min(m.end() if (m := string.match(x, i)) else len(x) + 1, i + 400) for i in range(len(x))]
        ends = [(i, end) for i, end in enumerate(ends) if end <= len(x)]
        seen.update(x[i:end] for i, end in ends)
        rows.append((doc, x, ends))
    wanted, passages = [], []
    for doc, x, ends in rows:
        gone = {j for i, end in ends if seen[x[i:end]] > 1 for j in range(i, end)}
        passages.append((doc or 0, sum(j - 1 not in gone for j in gone)))
        wanted.append((doc or 0, bytes(b for j, b in enumerate(x) if j not in gone).replace(b" ", b"")))
    assert len(few) < 400 and (51, b"") in wanted
    for group in (512, 1):
        monkeypatch.setattr(repeats, "GROUP", group)
        found = repeats.remove_repeats(table, words=51).select("doc_id", "kept").collect()
        assert sorted((doc or 0, white.sub(b"", kept.encode()).replace(b" ", b"")) for doc, kept in found) == sorted((d, k.decode(errors="ignore").encode()) for d, k in wanted)
        counted = repeats.remove_repeats(table, count_words=51).select("doc_id", "n_removed", "n_passages").collect()
        assert sorted((r.doc_id or 0, r.n_passages) for r in counted) == sorted(passages)


@pytest.mark.parametrize("group", [512, 1])
def test_each_place_of_a_word_passage_counts_once(spark, monkeypatch, group):
    """Many short made-up texts of few words, in which strings of several anchors end at the same blank."""
    monkeypatch.setattr(repeats, "GROUP", group)
    length, words, rng = 48, 4, random.Random(3)
    vocabulary = ["a", "bcd", "efghij", "klmnopqrstu", *(f"w{i}" * (1 + i % 4) for i in range(12))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(4, 40))).encode() for _ in range(200)]
    string, seen, rows = re.compile(rb"[^ ]*(?: +[^ ]+){%d} " % words), Counter(), []
    for x in (b" " + t + b" " for t in texts):
        ends = [(i, min(m.end() if (m := string.match(x, i)) else len(x) + 1, i + length)) for i in range(len(x))]
        rows.append((x, [(i, end) for i, end in ends if end <= len(x)]))
        seen.update(x[i:end] for i, end in rows[-1][1])
    table = repeats.squeezed(iter([pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], names=["row", "text"])]))
    table = spark.createDataFrame(pa.Table.from_batches(table).to_pandas(), "row long, text binary, size long").repartition(3)
    found = repeats.repeated_starts(table.withColumn("copies", F.lit(1)), scratch_at(spark, "starts"), length, length // 4, words, repeats.spaced)
    got = sorted((r.row, i) for r in found.collect() for i in range(r.first, r.first + r.n))
    assert got == [(row, i) for row, (x, ends) in enumerate(rows) for i, end in ends if seen[x[i:end]] > 1]


def test_near_copies_are_dropped_by_row_whatever_their_ids(spark):
    a, b = _prose(1, 90), _prose(2, 90)
    rows = [(7, a), (7, b), (3, a), (None, b), (None, _prose(3, 90)), (None, _prose(3, 90))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, a), (7, b), (None, _prose(3, 90))], key=str)


def test_pipeline_cuts_passages_of_over_50_words(spark):
    short, long = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 50), ("b", 51)))
    rows = [(1, f"one {short} two {long} three"), (2, f"four\n{long}\nfive {short} six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.cut_repeats(spark, docs, "").collect())) == [(1, f"one {short} two three"), (2, f"four\nfive {short} six")]
    counted = repeats.remove_repeats(docs, count_words=51).select("n_removed", "n_passages")
    assert list(map(tuple, counted.collect())) == [(0, 1), (0, 1)]  # too short to be removed by bytes alone


def test_longest_matches_equal_all_pairs():
    rng = random.Random(5)
    for _ in range(30):
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(14))) for _ in range(rng.randrange(1, 6))]
        places = [(t, i) for t in texts for i in range(len(t) + 1)]
        alike = lambda a, b: len(os.path.commonprefix([a[0][a[1] :], b[0][b[1] :]]))
        wanted = [max((alike(a, b) for k, b in enumerate(places) if k != j), default=0) for j, a in enumerate(places)]
        assert repeats.longest_matches(texts)[0].tolist() == wanted


def test_longest_matches_of_texts_with_words_equal_all_pairs():
    rng = random.Random(6)
    for _ in range(60):
        texts = [b"".join(rng.choices((b"a", b"ab", b" ", b"b ", b"aba a", b"\xff"), k=rng.randrange(9))) for _ in range(rng.randrange(1, 6))]
        places = [t[i:] for t in texts for i in range(len(t) + 1)]
        wanted = [max((len(os.path.commonprefix([a, b])) for k, b in enumerate(places) if k != j), default=0) for j, a in enumerate(places)]
        assert repeats.longest_matches(texts)[0].tolist() == wanted


def test_long_passages_are_compared_by_words(monkeypatch):
    """Texts that share long passages take few sorted keys a letter, however long the passages are."""
    shared, keys, sort = _prose(97, 120).encode(), [], np.sort
    texts = [_prose(i, 5).encode() + shared + _prose(i + 20, 5).encode() for i in range(20)]
    monkeypatch.setattr(np, "sort", lambda a, *args, **kwargs: keys.append(len(a)) or sort(a, *args, **kwargs))
    longest, begins = repeats.longest_matches(texts)
    assert longest.max() >= len(shared)
    assert sum(keys) < 4 * len(longest)


def test_near_duplicates_match_all_pairs(docs, texts):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: bits(t) for i, t in texts}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    found = _by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{marks[i]:016x}", group[i]) for i in marks}


@pytest.mark.parametrize("anchors", [decontamination.ANCHORS, 2])
def test_benchmark_windows_match_a_plain_search(spark, docs, texts, monkeypatch, anchors):
    monkeypatch.setattr(decontamination, "ANCHORS", anchors)  # 2: every window is followed up by itself
    source = _words(texts[5][1])
    items = [(1, " ".join(source[10:35])), (2, "hi THERE"), (3, None), (4, ""), (10, " ".join(source[30:50]) + " zz"), (5, "no such words here")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = _by_id(decontamination.find_contamination(docs, bench))
    for i, text in texts:
        words, hit, names = _words(text), set(), set()
        for name, item in items:
            w = _words(item)
            for at in range(len(w) - min(10, len(w)) + 1) if w else ():
                window = w[at : at + 10]
                for j in range(len(words) - len(window) + 1):
                    if words[j : j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        names.add(name)
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(words), len(hit), sorted(names))


def test_near_matches_are_reported_apart(spark):
    docs = spark.createDataFrame([(1, "one two x three four five"), (2, "one two three four five"), (3, "one five")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "one two three four five")], "item_id long, text string")
    found = _by_id(decontamination.find_contamination(docs, bench, size=5))
    assert [(found[i].items, found[i].near_items) for i in (1, 2, 3)] == [([], [7]), ([7], []), ([], [])]


def test_near_matches_stay_within_a_document(spark):
    docs = spark.createDataFrame([(1, "alpha one two three"), (2, "zzz four five omega"), (3, "one two x three four five")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(9, "one two three four five")], "item_id long, text string")
    found = decontamination.find_contamination(docs, items, size=5).collect()
    assert {r.doc_id: (r.n_hit, r.near_items) for r in found} == {1: (0, []), 2: (0, []), 3: (0, [9])}


def test_ids_of_control_characters_equal_the_tokenizer(docs):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(1)
    plain, own = Tokenizer.from_file(path), packing.WordTokenizer(path)
    signs = [*map(chr, range(256)), *".,.,  \n'sa1" * 8]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(8))) for _ in range(20_000)] + ["\x1c."]
    assert [ids.tolist() for ids in own.encode(texts, 1)] == [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_words_of_a_large_partition_are_tokenized_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, own, learned = Tokenizer.from_file(path), packing.WordTokenizer(path), []
    digits = str.maketrans("0123456789", "aeiouélnrs")
    text = " ".join(str(i * 7919).translate(digits) + "漢" * (i % 5 == 0) + "-7" * (i % 3 == 0) for i in range(160_000))  # made-up words
    tokenize = own.tokenize
    own.tokenize = lambda texts, *tokenizer: (learned.append(len(texts)), tokenize(texts, *tokenizer))[1]
    first, calls = own.encode([text], 1), len(learned)
    second = own.encode([text], 1)
    assert first[0].tolist() == second[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]
    assert len(own.known) >= 160_000 and len(learned) == calls


def test_short_texts_are_counted_in_bounded_blocks():
    batch = pa.record_batch([pa.array(["hi"] * 1000)], names=["text"])
    assert [b.num_rows for b in blocks(iter([batch]), "text", rows=300)] == [300, 300, 300, 100]


def test_packing_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    rows = packing.pack(docs, path, 1, open_windows=2).collect()
    pieces, windows = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id is not None:
            raw = b"".join(x.to_bytes(4, "little") for x in ids[r.doc_id][r.start : r.start + r.length])
            assert r.ids_crc32 == zlib.crc32(raw) and r.doc_tokens == len(ids[r.doc_id])
    gapless = lambda spans: sum(n for _, n in spans) if all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:], strict=False)) else -1
    assert all(gapless(pieces[i]) == len(ids[i]) for i in ids if i != 3)  # row 3 is there twice
    sizes = [gapless(w) for w in windows.values()]
    assert all(n == 2048 or n.bit_count() == 1 and 0 < n < 2048 for n in sizes)


def test_archives_round_trip(spark):
    rows = [(1, "http://a/1", "x"), (2, None, "x"), (3, "http://a/ 3\n", ""), (4, "u", None), (5, "u", "é"), (None, "u", "x"), (5, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.page_records(warc.read_archives(warc.write_archives(pages)))
    found = sorted(((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found.collect()), key=str)
    assert found == [(0, 1, "revisit", 2), (1, 1, "revisit", 2), (2, 1, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None), (5, 2, "response", None), (5, 2, "response", None)]


@pytest.mark.parametrize("url", ["data:," + "a" * 300_000, "http://a/" + "页" * 8000])
def test_records_with_very_long_addresses_are_read(url):
    data = warc.record("r", url, b"x", warc.sha1_text(b"x"), None, "2024-01-01T00:00:00Z")
    for archive in (data, zlib.compress(data, wbits=31)):
        (row,) = warc.salvage(io.BytesIO(archive))
        assert row["payload"] == b"x" and unquote(row["target_uri"]) == url


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_damaged_records(packed):
    """The bytes are damaged on purpose."""
    squeeze = lambda data: (z := zlib.compressobj(wbits=31)).compress(data) + z.flush() if packed else data
    payloads = [bytes([65 + i]) * 5000 + os.urandom(3000) for i in range(5)]
    records = [squeeze(warc.record(f"r{i}", "u", p, warc.sha1_text(p), None, "2024-01-01T00:00:00Z")) for i, p in enumerate(payloads)]
    broken = bytearray(records[1])
    broken[len(broken) // 2] ^= 255
    data = b"junk" + records[0] + bytes(broken) + records[2] + records[3][:-900] + records[4]
    rows = list(warc.salvage(io.BytesIO(data)))
    assert [r["payload"] for r in rows if "payload" in r] == [payloads[i] for i in (0, 2, 4)]
    gaps = [(r["offset"], r["length"]) for r in rows if "damage" in r]
    assert gaps == [(0, 4), (4 + len(records[0]), len(records[1])), (4 + sum(map(len, records[:3])), len(records[3]) - 900)]


def test_damage_within_a_shared_member_costs_only_the_damaged_records():
    """Five records in one compressed member, damaged on purpose before and after compression."""
    payloads = [os.urandom(40_000) + bytes([65 + i]) * 5000 for i in range(5)]
    plain = [warc.record(f"r{i}", "u", p, warc.sha1_text(p), None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    found = lambda data: [[payloads.index(r["payload"]) for r in rows if "payload" in r] + [r["damage"][:6] for r in rows if "damage" in r] for rows in [list(warc.salvage(io.BytesIO(data)))]][0]
    whole = zlib.compress(b"".join(plain), wbits=31)
    other = zlib.compress(plain[4], wbits=31)
    assert found(whole) == [0, 1, 2, 3, 4]
    changed = bytearray(b"".join(plain))
    changed[len(plain[0]) + 30_000] ^= 255
    assert found(zlib.compress(bytes(changed), wbits=31) + other) == [0, 2, 3, 4, 4, "payloa"]
    assert found(whole[: len(whole) // 2] + other) == [0, 1, 4, "member"]
    assert found(whole[: len(whole) // 2]) == [0, 1, "member"]
    assert found(zlib.compress(b"", wbits=31) + other) == [4, "empty "]


def test_licences_exact_and_with_edits(spark):
    texts = ["Released under the MIT License.", "under the MIT-license; under the mit license", "Licensed undr the Apache Licence, Version 2", "gnu general public license version 4", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(license_scan.license_report(license_scan.scan_licenses(docs)))
    got = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for _, r in sorted(found.items())]
    assert got == [(5, 1, 1, 1, "mit", "mit"), (8, 2, 0, 4, "mit", "mit"), (7, 0, None, None, "", "apache-2"), (6, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", "")]
    assert found[0].score == 1 > found[2].score > 0 == found[3].score


def test_adjacent_notices_are_all_found():
    text = b" released undr the mit license released under the mit license released under the mit licence "
    assert [hit[:4] for hit in license_scan.fuzzy_notices(text)] == [("mit", 0, 4, 1), ("mit", 5, 9, 0), ("mit", 10, 14, 1)]
    assert license_scan.exact_phrases(text) == [("mit", 6)]


def test_url_rules(spark):
    rules = spark.createDataFrame([("allow", "org", "/"), ("block", "a.org", "/x"), ("block", "b.org", "/"), ("allow", "b.org", "/")], "verdict string, host string, path string")
    urls = ["http://A.org/xy?q", "http://c.a.org/y", "https://ba.org/x#", "b.org/", None, "x://b.org/", "http://org", "http://z.net/://b.org/", "http://a.org/xy?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in url_filter.filter_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [
        ("a.org", "/xy", "a.org/x", "block"), ("c.a.org", "/y", "org/", "allow"), ("ba.org", "/x", "org/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.org", "/", "b.org/", "block"), ("org", "", None, "allow"), ("z.net", "/://b.org/", None, "allow"), ("a.org", "/xy", "a.org/x", "block"),
    ]


def test_quality_rules(spark, docs):
    same = "word " * 40
    rows = [(1, _prose(1, 300)), (2, same), (3, "a\n\na\n b#\na"), (4, None), (5, "".join(chr(random.Random(1).randrange(33, 126)) for _ in range(1)) * 3)]
    found = _by_id(quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert (found[2].n_words, found[2].n_repeat_words, found[2].word_chars) == (40, 40, 160)
    assert (found[3].n_dup_lines, found[3].n_symbols, found[3].word_chars) == (2, 1, 5)
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_classifiers_find_held_out_rows(spark):
    """Rude and junk texts are made up."""
    rng = random.Random(2)
    rows = [(i, _prose(i, 60) + (" you rotten scum" if i % 3 == 0 else ""), i % 3 == 0, i % 4 == 1) for i in range(400)]
    rows = [(i, re.sub(" ", " %% ", t) if junk else t, rude, junk) for i, t, rude, junk in rows] + [(900, None, False, True), (901, "", False, True)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not junk), int(rude)) for i, _, rude, junk in rows] + [(1, None, None)], "doc_id long, quality int, toxic int")
    held_out = fold(4) == 2
    for score, label in ((quality_neighbours.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        got = score(docs, labels, ~held_out).where(held_out).join(labels, "doc_id").where(f"{label} is not null")
        assert got.select(F.avg(((F.col("score") >= 0.3).cast("int") == F.col(label)).cast("int"))).first()[0] > 0.95
        nothing = score(docs, labels.limit(0), ~held_out)
        assert nothing.count() == len(rows) and nothing.where("score between 0 and 1").count() == len(rows)


def test_empty_tables_and_pipeline(spark, docs, scratch):
    none = docs.limit(0)
    for run in (repeats.remove_repeats, simhash.near_duplicates, quality_rules.quality_rules, license_scan.scan_licenses):
        assert run(none).isEmpty()
    spark.createDataFrame([(1, "such words are nowhere")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for step in (table.limit(0), table):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            step = stage(spark, step, scratch)
            assert step.columns == table.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, step, scratch)
        assert packed.select("doc_id").distinct().count() == step.select("doc_id").distinct().count()
    assert {0, 1, 2, 3} <= {r.doc_id for r in step.collect()} and 12 not in {r.doc_id for r in step.collect()}
