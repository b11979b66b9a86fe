"""Heuristic quality rules for documents, led by how well their text compresses.

Repetitive text shrinks far more than prose, and random or encoded text hardly at
all. Every document is compressed whole and in fixed chunks with Zstandard; the share
that is left must lie inside a band that depends on the length, since short texts
carry relatively more overhead. Two plain rules (too few words, too many repeated
five-word windows) reject a document whatever the ratios say.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from farebox.llm.text import identified, mapped

#: Least bytes of a text or chunk, and the lowest and highest share that compression may leave of it.
BANDS = ((0, 0.0, float("inf")), (100, 0.15, 1.2), (200, 0.22, 0.95), (1000, 0.2, 0.85), (4000, 0.16, 0.8), (16000, 0.12, 0.75))

CHUNK_BYTES = 4096
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, lowest_chunk_ratio double, highest_chunk_ratio double, n_bad_chunks long, n_chunks long, "
    "base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    windows = lambda: zip(*(words[i:] for i in range(size)), strict=False)
    seen = Counter(windows())
    if len(seen) == max(0, len(words) - size + 1):
        return 0
    covered = upto = 0
    for at, window in enumerate(windows()):
        if seen[window] > 1:
            covered += at + size - max(at, upto)
            upto = at + size
    return covered


def duplicate_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def in_band(n_bytes: int, ratio: float, bands: tuple = BANDS) -> bool:
    """Whether a text of this length may compress to this share of itself."""
    _, low, high = max(band for band in bands if band[0] <= n_bytes)
    return low <= ratio <= high


def judge(text: str | None, squeeze: zstandard.ZstdCompressor, bands: tuple = BANDS, chunk_bytes: int = CHUNK_BYTES) -> tuple:
    """The figures and the verdict of one text, in the order of :data:`SCHEMA` after the id."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n_repeat = repeated_words(words)
    ratio = len(squeeze.compress(raw)) / max(1, len(raw))
    chunks = [raw[i : i + chunk_bytes] for i in range(0, len(raw), chunk_bytes)]
    ratios = [(len(c), len(squeeze.compress(c)) / len(c)) for c in chunks] if len(chunks) > 1 else [(len(raw), ratio)]
    bad = sum(not in_band(n, r, bands) for n, r in ratios)
    base_failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        duplicate_lines(raw),
        n_repeat,
        ratio,
        min(r for _, r in ratios),
        max(r for _, r in ratios),
        bad,
        len(ratios),
        base_failed,
        not base_failed and in_band(len(raw), ratio, bands) and 2 * bad <= len(ratios),
    )


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bands: tuple = BANDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row of figures and a verdict per row of ``docs``.

    A text is kept if it passes the plain rules, its whole compression ratio lies in
    the band of its length and at most half of its chunks fall outside theirs. A null
    or empty text has no words and is not kept; repeated rows and null ids are judged
    like any other row, and an empty table gives an empty result. Other columns of
    ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                rows = [judge(text.as_py(), squeeze, bands, chunk_bytes) for text in batch.column("text")]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], names=names)

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return mapped(docs, identified(docs, id_column, text_column), run, SCHEMA)


def keep_good(docs: DataFrame, text_column: str = "text", bands: tuple = BANDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text :func:`quality_rules` would keep, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield batch.filter(pa.array([judge(text.as_py(), squeeze, bands, chunk_bytes)[-1] for text in batch.column(text_column)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
