"""Packing of tokenized documents into training sequences of fixed length.

Every partition keeps a small number of windows open. A document's full windows leave at
once; what remains goes to the open window with the least room that still takes it. When
none does, the fullest window is topped up with the head of the newcomer and leaves. What
is open at the end is merged, first within a partition and then across partitions.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.text import blocks, identified, mapped
from farebox.workspace import shared_root

#: Partitions whose last windows one task merges; each brings less than one window.
MERGED_PARTITIONS = 256

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


#: Latin-1 bytes by kind: blank, letter or digit, anything else. Unlike Python, Unicode doesn't count 1C to 1F as white space.
KINDS = bytes(32 if chr(b).isspace() and not 0x1C <= b <= 0x1F else 97 if chr(b).isalnum() else 33 for b in range(256))


def simplified(text: str) -> str:
    """``text`` with blanks where its words part, changed only in ways that leave its ids alone.

    Letter case doesn't matter to the tokenizer, nor does a blank between a letter and a full
    stop or comma. Texts outside Latin-1, with marks in a row or with a possible special token stay as they are.
    """
    text = text.replace("\n", " ")
    try:
        kinds = text.encode("latin-1").translate(KINDS)
    except UnicodeEncodeError:
        return text
    if b"!! " in kinds or kinds.endswith(b"!!") or "<|" in text:
        return text
    return f"{text} ".lower().replace(". ", " . ").replace(", ", " , ")


class WordTokenizer:
    """Ids of texts by a lower-casing tokenizer that never joins what white space parts, remembering words it has seen.

    Beyond ``limit`` remembered words the memory starts anew.
    """

    def __init__(self, path: str, limit: int = 400_000):
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        unchanged = lambda c: self.tokenizer.normalizer is None or self.tokenizer.normalizer.normalize_str(c) == c
        self.letters = "".join(c for c in map(chr, range(256)) if c.isalpha() and unchanged(c))
        self.bare = Tokenizer.from_file(path)  # for words of these letters, which need no normalizing
        self.bare.normalizer = None
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.is_last[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.learned, self.used = defaultdict(count().__next__), 0, 0  # words are numbered when first asked for
        self.ids, self.starts, self.sizes = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32)

    def tokenize(self, texts: list[str], tokenizer: Tokenizer | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        found = [x.ids for x in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def tokenize_letters(self, words: list[str], together: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`tokenize` for words of ``letters`` alone: many go in as one text, which costs less, and are told apart by their last ids."""
        ids, _ = self.tokenize([" ".join(words[i : i + together]) for i in range(0, len(words), together)], self.bare)
        ends = np.flatnonzero(self.is_last[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self.tokenize(words)

    def learn(self) -> None:
        """Tokenize the new words and append their ids to the table."""
        first, self.learned = self.learned, len(self.known)
        words = [*islice(reversed(self.known), self.learned - first)][::-1]
        letters = np.array([word != "" and not word.strip(self.letters) for word in words], bool)
        while len(self.known) > len(self.starts):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        for chosen, tokenize in ((letters, self.tokenize_letters), (~letters, self.tokenize)):
            at = np.flatnonzero(chosen)
            ids, sizes = tokenize([words[i] for i in at])
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used : self.used + len(ids)] = ids
            at += first
            self.starts[at], self.sizes[at] = self.used + np.cumsum(sizes) - sizes, sizes
            self.used += len(ids)

    def encode(self, texts: list[str], last: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``last``."""
        if len(self.known) > self.limit:
            self.forget()
        split = [simplified(text).split(" ") for text in texts]
        counts = np.cumsum([0, *map(len, split)])
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(counts[-1]))
        if len(self.known) > self.learned:
            self.learn()
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(self.starts[codes] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.r_[0, ends][counts]
        return [np.append(ids[a:b], np.uint32(last)) for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into at most ``width`` open windows of ``size`` ids.

    Windows that leave are collected in ``done``.
    """

    def __init__(self, size: int, width: int):
        self.size, self.width = size, width
        self.free: list[tuple[int, int]] = []  # room and number of each open window, in order
        self.open: dict[int, list[tuple]] = {}
        self.opened = 0
        self.done: list[list[tuple]] = []

    def add(self, piece: tuple) -> None:
        while len(piece[2]) >= self.size:
            head, piece = cut(piece, self.size)
            self.done.append([head])
        n = len(piece[2])
        if not n:
            return
        at = bisect_left(self.free, (n, -1))
        if at < len(self.free):
            self._put(self.free.pop(at), piece)
        elif len(self.free) < self.width:
            self._open(piece)
        else:
            room, window = self.free.pop(0)
            head, rest = cut(piece, room)
            self.done.append([*self.open.pop(window), head])
            self._open(rest)

    def _open(self, piece: tuple) -> None:
        self.opened += 1
        self.open[self.opened] = []
        self._put((self.size, self.opened), piece)

    def _put(self, place: tuple[int, int], piece: tuple) -> None:
        room, window = place
        self.open[window].append(piece)
        if room > len(piece[2]):
            insort(self.free, (room - len(piece[2]), window))
        else:
            self.done.append(self.open.pop(window))

    def merge(self) -> list[tuple]:
        """Top up the fullest windows from the emptiest until at most one is left open; return its pieces."""
        while len(self.free) > 1:
            (room, window), (_, last) = self.free.pop(0), self.free.pop()
            spare = self.open.pop(last)
            while room and spare:
                head, rest = cut(spare.pop(), room)
                self.open[window].append(head)
                room -= len(head[2])
                if len(rest[2]):
                    spare.append(rest)
            if room:
                insort(self.free, (room, window))
            else:
                self.done.append(self.open.pop(window))
            if spare:
                self.open[last] = spare
                insort(self.free, (self.size - sum(len(p[2]) for p in spare), last))
        return self.open.pop(self.free.pop()[1]) if self.free else []


def cut(piece: tuple, n: int) -> tuple[tuple, tuple]:
    doc, start, ids, total = piece
    return (doc, start, ids[:n], total), (doc, start + n, ids[n:], total)


def powers_of_two(pieces: list[tuple]) -> list[list[tuple]]:
    """The pieces in windows whose lengths are powers of two, largest first, which need no padding."""
    left, windows = sum(len(p[2]) for p in pieces), []
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        windows.append([])
        while room:
            head, rest = cut(pieces.pop(), room)
            windows[-1].append(head)
            room -= len(head[2])
            if len(rest[2]):
                pieces.append(rest)
    return windows


def _rows(windows: list[list[tuple]], first: int) -> dict[str, list]:
    """Columns of :data:`PIECE` for windows numbered from ``first``."""
    rows = []
    for number, window in enumerate(windows, first):
        offset = 0
        for doc, start, ids, total in window:
            rows.append((doc, start, len(ids), zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes()), total, number, offset))
            offset += len(ids)
    names = [field.split()[0] for field in PIECE.split(", ")]
    return dict(zip(names, map(list, zip(*rows, strict=True)) if rows else ([] for _ in names), strict=True))


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, open_windows: int = 64, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space, readable on
    every executor; each document is followed by ``end_id``. A piece holds the ids from
    ``start`` on and stands at ``offset`` in its sequence. All sequences are full but for the
    last few of each set of merged partitions, whose lengths are powers of two. A null or
    empty text is a document of the end id alone; repeated rows and null ids are packed like
    any other row, an empty table gives an empty result, and other columns are ignored.
    """
    schema = f"{PIECE}, ids binary, part int"
    target = pa.schema([(f.split()[0], pa.int64()) for f in PIECE.split(", ")] + [("ids", pa.binary()), ("part", pa.int32())])

    def table(columns: dict[str, list], ids: list, part: int) -> pa.RecordBatch:
        n = len(columns["doc_id"])
        return pa.RecordBatch.from_pydict(columns | {"ids": ids or [None] * n, "part": [part] * n}, schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, packer, sent = TaskContext.get().partitionId(), Packer(size, open_windows), 0
        for batch in blocks(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("doc_id").to_pylist(), word_tokenizer(tokenizer).encode(texts, end_id), strict=True):
                packer.add((doc, 0, ids, len(ids)))
            yield table(_rows(packer.done, (part << 32) + sent), [], part)
            sent += len(packer.done)
            packer.done = []
        word_tokenizer(tokenizer).forget()
        left = packer.merge()
        yield table(_rows(packer.done, (part << 32) + sent), [], part)
        yield table(_rows([left], 0), [ids.astype("<u4").tobytes() for _, _, ids, _ in left], part)

    def join_parts(key: tuple, rows: pa.Table) -> pa.Table:
        packer, group = Packer(size, open_windows), key[0].as_py()
        for row in rows.sort_by([("part", "ascending"), ("offset", "ascending")]).to_pylist():
            packer.add((row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"]))
        last = powers_of_two(packer.merge())
        return pa.Table.from_batches([table(_rows(packer.done + last, (1 << 62) + (group << 32)), [], 0)]).select(range(7))

    shared_root(docs.sparkSession)
    packed = mapped(docs, identified(docs, id_column, text_column), run, schema).checkpoint()
    group = (F.col("part") / MERGED_PARTITIONS).cast("int").alias("group")
    merged = packed.where("ids is not null").groupBy(group).applyInArrow(join_parts, PIECE)
    return packed.where("ids is null").drop("ids", "part").union(merged)
