"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where most hashes of its word shingles have it.
Fingerprints that differ in few bits are linked, and linked documents form groups.

To find the links, fingerprints are dealt out by each of ``distance + 1`` equal bit
bands, one of which must agree between close fingerprints. Within a band's value they
are sorted by Gray rank, which puts similar bit patterns side by side, and bundled into
a tree whose nodes hold the bits that all fingerprints below them share. Two nodes whose
shared bits already differ too much are dropped with all that lies below them; nodes
whose members are all close to each other are linked without looking at pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.text import identified, mapped

SEED = 42
#: Children of a node of the tree.
FANOUT = 8
#: Pairs of nodes looked at in one go, and fingerprints read before whole groups are searched.
PAIRS = 1 << 14
ROWS = 1 << 19


def fingerprint(text: str | None, shingle: int = 3, at_once: int = 1 << 15) -> int:
    """64-bit SimHash of a text's word shingles; a shorter text is one shingle, and one without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) > shingle else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for done in range(0, total, at_once):
        part = np.fromiter(hashes, ">u8", min(at_once, total - done))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return mapped(docs, identified(docs, id_column, text_column), run, "doc_id long, bits long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each pattern in the Gray code, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


def close_groups(keys: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the first one it is linked to, directly or not, among those with its key.

    Both arrays must be sorted by key and then by Gray rank.
    """
    # The tree: level 0 holds the fingerprints; ``all_`` and ``any_`` are the bits set in all or any below a node.
    levels = [(keys, bits, bits, np.arange(len(bits) + 1))]
    while len(levels[-1][0]) > len(np.unique(keys)):
        own, all_, any_, _ = levels[-1]
        begins = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        place = np.arange(len(own)) - np.repeat(begins, np.diff(np.r_[begins, len(own)]))
        first = np.flatnonzero(place % FANOUT == 0)
        levels.append((own[first], np.bitwise_and.reduceat(all_, first), np.bitwise_or.reduceat(any_, first), np.r_[first, len(own)]))

    links: list[tuple[np.ndarray, np.ndarray]] = []
    roots = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, part, part) for part in np.split(roots, range(PAIRS, len(roots), PAIRS))]
    while todo:
        level, a, b = todo.pop()
        _, all_, any_, children = levels[level]
        apart = np.bitwise_count((all_[a] & ~any_[b]) | (all_[b] & ~any_[a]))
        a, b = a[apart <= distance], b[apart <= distance]
        near = np.bitwise_count((any_[a] | any_[b]) & ~(all_[a] & all_[b])) <= distance
        links.append((_leaf(levels, level, a[near]), _leaf(levels, level, b[near])))
        whole = a[near & (a == b)]
        first, sizes = _leaf(levels, level, whole), _leaf(levels, level, whole + 1) - _leaf(levels, level, whole)
        below = np.repeat(first, sizes)
        links.append((below, below + np.arange(len(below)) - np.repeat(np.cumsum(sizes) - sizes, sizes)))
        a, b = a[~near], b[~near]
        if level and len(a):
            i, j = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            x, y = children[a][:, None] + i, children[b][:, None] + j
            real = (x < children[a + 1][:, None]) & (y < children[b + 1][:, None]) & (x <= y)
            x, y = x[real], y[real]
            todo += [(level - 1, x[k : k + PAIRS], y[k : k + PAIRS]) for k in range(0, len(x), PAIRS)]
    return smallest_linked(len(bits), *(np.concatenate(side) for side in zip(*links, strict=True)))


def _leaf(levels: list, level: int, nodes: np.ndarray) -> np.ndarray:
    """First fingerprint below each node."""
    for _, _, _, children in levels[level:0:-1]:
        nodes = children[nodes]
    return nodes


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest of ``n`` items that each can reach over the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            return root


def link_fingerprints(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints ``bits`` at most ``distance`` apart, one per member of a group and band."""
    width = -(-64 // (distance + 1))
    band = lambda i: F.shiftrightunsigned("bits", i * width).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
    keys = F.array(*(F.struct(F.lit(i).alias("band"), band(i).alias("value")) for i in range(distance + 1)))
    dealt = distinct.select("bits", F.explode(keys).alias("k")).select((F.col("k.value") * (distance + 1) + F.col("k.band")).alias("key"), "bits")

    def search(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        bits = bits.view(np.uint64)
        order = np.lexsort((gray_rank(bits), keys))
        keys, bits = keys[order], bits[order]
        root = close_groups(keys, bits, distance)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(bits[linked].view(np.int64)), pa.array(bits[root[linked]].view(np.int64))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy() for c in ("key", "bits")]))
            if sum(x.shape[1] for x in held) >= ROWS:
                rows = np.concatenate(held, axis=1)
                whole = int(np.searchsorted(rows[0], rows[0, -1]))  # the last group may go on
                if whole:
                    yield search(*rows[:, :whole])
                held = [rows[:, whole:]]
        if held and sum(x.shape[1] for x in held):
            yield search(*np.concatenate(held, axis=1))

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of every row of ``docs``.

    ``component_id`` is the smallest id among all rows that can be reached over links of at
    most ``distance`` differing bits, the row itself included. Null, empty and blank texts have
    fingerprint zero and are linked like others; a null id never names a group unless all
    its ids are null. Equal texts share one fingerprint and are linked once, however many
    there are. An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    marked = fingerprints(docs, id_column, text_column, shingle).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = components(link_fingerprints(distinct.select("bits"), distance)).withColumnRenamed("node", "bits")
    grouped = distinct.join(roots, "bits", "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = grouped.join(lowest, "root").select("bits", "component_id").checkpoint()
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
