"""Texts of Arrow batches as flat byte arrays, so that NumPy works on many texts in one pass."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text worked on at once; one longer text is still taken whole.
BLOCK_BYTES = 1 << 20

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def letters_and_digits() -> bytes:
    """Byte table that lower-cases A-Z and turns every ASCII byte but letters and digits into a blank."""
    keep = lambda b: b >= 128 or chr(b).isalnum()
    return bytes(ord(chr(b).lower()) if b < 128 and keep(b) else b if keep(b) else 32 for b in range(256))


def plain_words(text: str | None, table: bytes = letters_and_digits()) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters; none for null."""
    return (text or "").encode().translate(table).split()


def frugal(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, with freed memory given back to the system behind each partition, since Spark keeps its workers for later stages."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU library holds memory back
            trim(0)

    return whole


def mapped(docs: DataFrame, columns: list[Column], run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """``run`` over only the named columns, batch by batch."""
    return docs.select(*columns).mapInArrow(frugal(run), schema)


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of at most ``limit`` bytes in ``column``, one row at least and ``rows`` at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, min(int(np.searchsorted(ends, before + limit, side="right")), at + (rows or batch.num_rows)))
            yield batch.slice(at, end - at)
            at = end


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each row begins (with the end as last); null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return data, offsets - first


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept for the usual block size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that low bits and order look random."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes of one class (0 separates) that stays within its row."""
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def identified(docs: DataFrame, id_column: str, text_column: str) -> list[Column]:
    """The id and the text under fixed names, whatever else the table holds."""
    return [docs[id_column].cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")]


#: Bytes with A-Z lower-cased, and the class of each: 1 in words (letters, digits, non-ASCII), else 0.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)


def word_hashes(column: pa.Array, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every plain word of a text column, in order; with ``most``, of its first bytes alone."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, rows = tokens(data, offsets, WORD)
    return spans_hash(data, starts, ends if most is None else np.minimum(ends, starts + most)), rows
