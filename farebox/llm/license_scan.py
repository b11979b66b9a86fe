"""Search for short licence notices that tolerates small edits.

A notice with at most k edits leaves at least one of k + 1 pieces untouched
(the pigeonhole principle). So exact search for the pieces finds every place
where the notice can stand, and only there the ``regex`` library matches the
whole notice with a bound on its edits and reports the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import blocks, identified, mapped, plain_words

#: Wordings that must stand word for word.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

#: Short notices as people write them, with the label each stands for.
NOTICES = (
    ("apache-2", "licensed under the apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc0", "dedicated to the public domain under cc0"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person"),
    ("mpl-2", "mozilla public license version 2"),
)

#: Letters of a notice for each edit that is allowed.
LETTERS_PER_EDIT = 14

HIT = "struct<label: string, first_word: long, last_word: long, edits: int, matched: string>"


def allowed_edits(notice: str) -> int:
    return len(notice) // LETTERS_PER_EDIT


def pieces(notice: str, edits: int) -> list[tuple[int, bytes]]:
    """``edits + 1`` pieces that make up the notice, each with its place."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache
def _searches(notices: tuple) -> list[tuple]:
    """Numbers tell versions and licences apart, so the pattern lets no edit touch a digit."""
    found = []
    for label, notice in notices:
        edits = allowed_edits(notice)
        stem = notice.rstrip("0123456789")
        pattern = b"\\b(?:%s){e<=%d}%s\\b" % (stem.encode(), edits, notice[len(stem) :].encode())
        found.append((label, len(notice), edits, pieces(stem, edits), regex.compile(pattern, regex.ENHANCEMATCH)))
    return found


def places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def word_numbers(text: bytes, ascending: list[int]) -> list[int]:
    """Number of the word at each place, or of the one after a blank; one pass over the text, however many places there are."""
    numbers, word, upto = [], -1, 0
    for at in ascending:
        word += text.count(b" ", upto, at + 1)
        upto = at + 1
        numbers.append(word)
    return numbers


def exact_phrases(text: bytes, phrases: tuple = PHRASES) -> list[tuple[str, int]]:
    """Label and first word of every place where a phrase's words stand in a row; ``text`` is blank-joined between blanks."""
    return [(label, word) for label, phrase in phrases for word in word_numbers(text, list(places(text, b" %s " % phrase.encode())))]


def fuzzy_notices(text: bytes, notices: tuple = NOTICES) -> list[tuple]:
    """Label, first and last word, edits and wording of every notice found within its edits."""
    hits = []
    for label, size, edits, seeds, pattern in _searches(notices):
        windows: list[list[int]] = []
        for start in sorted({at - offset for offset, piece in seeds for at in places(text, piece)}):
            a, b = max(0, start - edits - 1), start + size + 2 * edits + 2
            if windows and a <= windows[-1][1]:
                windows[-1][1] = b
            else:
                windows.append([a, b])
        found = [(a + m.start(), m[0].strip(), sum(m.fuzzy_counts)) for a, b in windows for m in pattern.finditer(text[a:b])]
        for first, (_, wording, n) in zip(word_numbers(text, [at for at, _, _ in found]), found, strict=True):
            hits.append((label, first, first + wording.count(b" "), n, wording.decode(errors="replace")))
    return sorted(set(hits), key=lambda hit: hit[1:3])


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """Word count, exact phrases and tolerant notices of every row of ``docs``.

    ``exact`` lists label and first word of each phrase, ``notices`` the label, the span in
    words, the number of edits and the wording of each notice. Texts are compared as
    lower-cased words. A null or empty text has no words and no hits; repeated rows and null
    ids are scanned like any other, and other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            n_words, exact, fuzzy = [], [], []
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                joined = b" %s " % b" ".join(words)
                n_words.append(len(words))
                exact.append([{"label": a, "first_word": b} for a, b in exact_phrases(joined, phrases)])
                fuzzy.append([dict(zip(names, hit, strict=True)) for hit in fuzzy_notices(joined, notices)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(exact, exact_type), pa.array(fuzzy, fuzzy_type)], names=["doc_id", "n_words", "exact", "notices"])

    names = ("label", "first_word", "last_word", "edits", "matched")
    exact_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
    fuzzy_type = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.string()), strict=True))))
    return mapped(docs, identified(docs, id_column, text_column), run, f"doc_id long, n_words long, exact array<struct<label: string, first_word: long>>, notices array<{HIT}>")


def license_report(scanned: DataFrame) -> DataFrame:
    """One row per scanned row: exact places, the labels of both searches, and how sure the best hit is.

    ``score`` is 1 for an exact phrase, else it falls with the edits of the closest notice, and is 0 without a hit.
    """
    starts = F.transform("exact", lambda x: x.first_word)
    labels = lambda column: F.transform(column, lambda x: x.label)
    listed = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    closeness = F.array_max(F.transform("notices", lambda x: 1 - x.edits / (F.length(x.matched) + 1)))
    return scanned.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(labels("exact")).alias("base_labels"), listed(F.concat(labels("exact"), labels("notices"))).alias("labels"),
        F.when(F.size("exact") > 0, 1.0).otherwise(F.coalesce(closeness, F.lit(0.0))).alias("score"), "notices",
    )
