"""Byte-level BPE encoding and decoding with the rank files of public tokenizers.

Texts are first parted into pieces: short English endings behind an apostrophe, runs of
letters, of digits or of other characters with at most one blank before them, and runs of
white space. Every character stands for a function between four states, and running
compositions of these functions, which may be grouped in any way, tell the state at each
character of a whole block of texts at once. Pieces seen before are looked up; the bytes of
new ones are merged pair by pair.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import blocks, flat, frugal, identified

#: Classes of characters, the last three by what follows: a blank that the next piece takes along,
#: other white space that stands alone, and an apostrophe before an ending of one or two letters.
OTHER, LETTER, DIGIT, SPACE, BLANK, ALONE, ENDING_1, ENDING_2 = range(8)

#: The split pattern's endings of one letter and of two.
ENDINGS = ("s", "t", "m", "d"), ("re", "ve", "ll")

#: State behind a character of each class, by the state before it. 0: a new piece may begin with
#: an apostrophe; 1: an apostrophe would join; 2 and 3: so many letters less one belong to an ending.
STATES = {OTHER: (1, 1, 1, 1), LETTER: (0, 0, 0, 2), DIGIT: (0,) * 4, SPACE: (0,) * 4, BLANK: (1,) * 4, ALONE: (0,) * 4, ENDING_1: (2, 1, 2, 2), ENDING_2: (3, 1, 3, 3)}

#: Which classes stay in one piece with the class before them.
MARKS = (OTHER, ENDING_1, ENDING_2)
JOINED = {(LETTER, LETTER), (DIGIT, DIGIT), (SPACE, SPACE), (BLANK, LETTER), (BLANK, DIGIT)} | {(a, b) for a in (*MARKS, BLANK) for b in MARKS}

#: Characters composed one after another; the runs themselves are composed in doubling steps.
RUN = 64

#: Pieces that a worker remembers before it starts anew.
REMEMBERED = 100_000

#: Bytes of text that are encoded at once.
ENCODED_BYTES = 1 << 18


def _packed(function: tuple) -> int:
    """A function between four states in one byte, two bits for each value."""
    return sum(to << 2 * state for state, to in enumerate(function))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of every code point, function of every class, composition of any two functions, and whether two classes are joined.

    Which characters are letters, digits or white space is asked of the tokenizer library
    itself, whose edition of Unicode may differ from Python's.
    """
    classes, single = np.full(0x110000, OTHER, np.uint8), {bytes([b]): b for b in range(256)}
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        found = bytes(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every))
        classes[np.frombuffer(found.decode().encode("utf-32-le"), "<u4")] = kind
    functions = np.array([_packed(STATES[kind]) for kind in range(len(STATES))], np.uint8)
    f, g = np.divmod(np.arange(1 << 16), 256)
    composed = sum(((g >> 2 * ((f >> 2 * state) & 3)) & 3) << 2 * state for state in range(4))
    joined = np.array([[(a, b) in JOINED for b in range(len(STATES))] for a in range(len(STATES))])
    return classes, functions, composed.astype(np.uint8), joined


def running(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each place."""
    join = lambda f, g: composed[(f.astype(np.uint16) << 8) | g]
    n, same = len(functions), _packed((0, 1, 2, 3))
    rows = np.r_[functions, np.full(-n % RUN, same, np.uint8)].reshape(-1, RUN).T.copy()
    for i in range(1, RUN):
        rows[i] = join(rows[i - 1], rows[i])
    before, step = np.r_[np.full(1, same, np.uint8), rows[-1, :-1]][: rows.shape[1]], 1
    while step < len(before):
        before[step:] = join(before[:-step], before[step:])
        step *= 2
    return join(before, rows).T.reshape(-1)[:n]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte at which each piece begins, in texts that ``offsets`` cuts out of ``data``; no piece crosses texts."""
    classes, functions, composed, joined = _tables()
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    places = np.flatnonzero((data & 0xC0) != 0x80)
    n, first = len(points), np.zeros(len(points) + 3, bool)
    first[np.searchsorted(places, offsets)] = True
    first[n:] = True
    kinds = classes[points]
    white = kinds == SPACE
    follows = ~first[1 : n + 1] & ~np.r_[white[1:], True]
    kinds[white & follows] = ALONE
    kinds[white & follows & (points == ord(" "))] = BLANK
    marks = np.flatnonzero((points == ord("'")) & ~first[1 : n + 1])
    after = np.r_[points, 0, 0]
    one, two = after[marks + 1], np.where(first[marks + 2], 0, after[marks + 2])
    kinds[marks[np.isin(one, [ord(c) for c in ENDINGS[0]])]] = ENDING_1
    for a, b in ENDINGS[1]:
        kinds[marks[(one == ord(a)) & (two == ord(b))]] = ENDING_2
    steps = functions[kinds]
    anew = first[:n]
    steps[anew] = (steps[anew] & 3) * 0b01010101  # whatever came before, a text begins in state 0
    state = np.r_[0, running(steps, composed)[:-1] & 3][:n]
    state[anew] = 0
    begins = ~joined[np.r_[0, kinds[:-1]][:n], kinds] | (np.r_[0, state[:-1]][:n] == 2)
    return places[(begins & (state < 2)) | anew]


class Vocabulary:
    """Ranks of byte strings, which are their ids, and the pieces encoded so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = dict(zip(self.ranks.values(), self.ranks, strict=True))
        tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.merger = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})  # takes a text as one piece
        self.known: dict[bytes, tuple[int, ...]] = {}

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Ids of a piece: neighbours with the least rank are joined, leftmost first, until no two make a known string."""
        known = self.ranks.get(piece)
        return tuple(self.merger.encode_ordinary(piece.decode())) if known is None else (known,)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many come before each text."""
        starts = piece_starts(data, offsets)
        text = data.tobytes()
        pieces = [text[a:b] for a, b in pairwise([*starts.tolist(), len(text)])]
        if len(self.known) > REMEMBERED:
            self.known = {}
        for piece in set(pieces).difference(self.known):
            self.known[piece] = self.merged(piece)
        found = list(map(self.known.__getitem__, pieces))
        before = np.r_[0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))]
        return np.fromiter(chain.from_iterable(found), np.int32, int(before[-1])), before[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Bytes of the ids, each put where it begins."""
        sizes = self.sizes[ids]
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out = np.zeros(len(inside), np.uint8)
        out[np.repeat(begins, sizes) + inside] = self.bytes[np.repeat(self.begins[ids], sizes) + inside]
        return out


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary for each Python worker."""
    return Vocabulary(path)


def encode(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets`` of every row: its text's token ids, and the byte at which each token begins.

    ``ranks`` is the path of a rank file, readable on every executor, that holds every single
    byte. Special tokens are not looked for. A null or empty text has no ids; bytes that aren't
    UTF-8 count as replacement characters. Repeated rows and null ids are kept, an empty table
    gives an empty result, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", ENCODED_BYTES):
            known = vocabulary(ranks)
            data, rows = flat(batch.column("text"))
            ids, before = known.encode(data, rows)
            sizes = known.sizes[ids]
            begins = np.cumsum(sizes) - sizes - np.repeat(rows[:-1], np.diff(before))
            lists = [pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(values, pa.int32())) for values in (ids, begins)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "ids", "offsets"])

    doc_id, text = identified(docs, id_column, text_column)
    return docs.select(doc_id, text).select("doc_id", F.make_valid_utf8("text").alias("text")).mapInArrow(frugal(run), "doc_id long, ids array<int>, offsets array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of :func:`encode` with ``decoded``, the bytes that the ids stand for; no ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, n in _runs(np.asarray(batch.column("ids").value_lengths())):
                part = batch.slice(a, n)
                known, ids, begins = vocabulary(ranks), part.column("ids").flatten().to_numpy(), part.column("offsets").flatten().to_numpy()
                before = np.r_[0, np.cumsum(np.asarray(part.column("ids").value_lengths()))]
                ends = np.r_[0, np.cumsum(known.sizes[ids])][before]
                data = known.decode(ids, begins + np.repeat(ends[:-1], np.diff(before)))
                texts = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield part.append_column("decoded", texts.cast(pa.binary()))

    return encoded.mapInArrow(frugal(run), "doc_id long, ids array<int>, offsets array<int>, decoded binary")


def _runs(sizes: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Begin and length of runs of rows with about ``limit`` ids each."""
    part = np.cumsum(sizes) // limit
    for a, b in pairwise(np.flatnonzero(np.r_[True, part[1:] != part[:-1], True][: len(part) + 1]).tolist() if len(part) else []):
        yield a, b - a


def encoding_report(decoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the ids, written with commas between them, and of the decoded bytes."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
